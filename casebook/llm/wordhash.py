"""Words of whole Arrow text columns as arrays of 64-bit hashes.

Workers receive documents as Arrow batches. These helpers find the words of
many documents at once on the UTF-8 bytes, so no Python object is made for
each word. A word is a run of bytes that a 256-entry table maps to non-zero;
the table also lower-cases ASCII letters. Bytes of non-ASCII characters are
all 128 or above, so a table can treat such characters as parts of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Documents are handled in slices of about this many bytes, which bounds the
# memory of the work arrays; one longer document makes a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


class Words(NamedTuple):
    """Words of a slice of documents, in document order."""

    hashes: np.ndarray  # one 64-bit hash per word
    bounds: np.ndarray  # words of document i are bounds[i]:bounds[i + 1]


def byte_table(separators: bytes) -> np.ndarray:
    """A table that lower-cases A-Z and maps ``separators``, and nothing else, to zero."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[0] = 65  # free, as capitals have moved
    table[list(separators)] = 0
    return table


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes and document offsets of consecutive slices of a text column.

    A null text counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def find_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """Hash every word of the documents that ``offsets`` cuts ``data`` into."""
    mapped = np.take(table, data)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = mapped != 0
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (first[:-1] | ~inside[:-2]))
    end = np.flatnonzero(inside[1:-1] & (first[1:] | ~inside[2:])) + 1
    return Words(hash_spans(np.take(_CODES, mapped), start, end), np.searchsorted(start, offsets))


def hash_spans(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One hash for each span of a sequence of byte codes."""
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power(_BASE, len(codes)), out=total[1:])
    return mix((total[end] - total[start]) * _power(_BASE_INVERSE, len(codes) + 1)[start])


def find_units(data: np.ndarray, offsets: np.ndarray, begins: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
    """Cut documents into units and hash them; also returns where each begins and ends.

    A unit begins with each document and at each byte that ``begins`` marks.
    """
    start = np.flatnonzero(begins | _starts(offsets, len(data)))
    end = np.append(start[1:], len(data)) if len(start) else start
    return Words(hash_spans(_CODES[data], start, end), np.searchsorted(start, offsets)), start, end


def spread(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All indexes of runs that begin at ``first`` and have ``counts`` members."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(first - before, counts)


def _starts(offsets: np.ndarray, size: int) -> np.ndarray:
    first = np.zeros(size + 1, bool)
    first[offsets] = True
    return first[:-1]


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for every ``n`` consecutive words, documents run together."""
    count = max(len(hashes) - n + 1, 0)
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total = (total + hashes[i : i + count]) * np.uint64(0xC2B2AE3D27D4EB4F)
    return mix(total)


def _power(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2**64."""
    if len(_powers[base]) < count:
        factors = np.full(max(count, SLICE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return _powers[base][:count]
