"""Sums by 64-bit key, kept as sorted arrays that workers map into memory.

A table is cut into shards by the leading bits of its keys, which must be
spread evenly, as those of hashes are. Shards are bounded, as each is added up in
memory. Neighbours share a file, so that a look-up of many keys opens a bounded
number of files however large the table is. As a shard implies the leading bits,
only the next 46 of each key are stored: the first 14 of them as an index into
the sorted rest. Few distinct rows of values occur, so each key has the number
of its row.
"""

from __future__ import annotations

import io
import json
import math
import mmap
import tempfile
import uuid
from collections.abc import Callable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.llm.store import open_store
from casebook.llm.wordhash import mix

# Keys that one row of a shuffle holds at most.
PACKED_KEYS = 500
# Shards that one table keeps open at once; each takes one of the process's open files.
OPEN_SHARDS = 64
# Files of a table at most.
FILES = 256
# Bits of a key that the index of a shard, and its sorted array, stand for.
INDEX_BITS, SORTED_BITS = 14, 32
# Columns of the rows that keyed_rows makes.
KEYED = "shard int, n int, keys binary, sums binary"

Derive = Callable[[np.ndarray, np.ndarray], Iterator[pa.RecordBatch]]


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each key; shards hold rising ranges of keys."""
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int32)


def shards_in_file(shards: int) -> int:
    """How many neighbouring shards of a table share a file."""
    return -(-shards // FILES)


def sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stable order that sorts 64-bit keys, and the sorted keys.

    Each key's place is put into its last bits, so that plain numbers are
    sorted, which is several times faster. Where keys differ in these bits
    alone, the order may come out wrong, and they are sorted again in full.
    """
    bits = np.uint64(len(keys).bit_length())
    places = (np.uint64(1) << bits) - np.uint64(1)
    order = (np.sort(keys & ~places | np.arange(len(keys), dtype=np.uint64)) & places).astype(np.int64)
    found = np.take(keys, order)
    if (found[1:] < found[:-1]).any():
        order = np.argsort(keys, kind="stable")
        found = np.take(keys, order)
    return order, found


def group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, where each occurs first, and the number of each key among them."""
    order, found = sort_keys(keys)
    new = np.append(True, found[1:] != found[:-1])[: len(keys)]
    number = np.empty(len(keys), np.int64)
    number[order] = np.cumsum(new) - 1
    return found[new], order[new], number


def pick_rows(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Some rows of a table that is stored column by column."""
    return np.stack([np.take(column, places) for column in table.T]).T


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct ``keys`` with the sums of their rows of ``values``.

    The first column of ``keys`` tells them apart; others go along with it.
    """
    if not len(keys):
        return keys, values
    order, found = sort_keys(keys[:, 0])
    first = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
    sums = [np.add.reduceat(np.take(column, order), first) for column in values.T]
    return pick_rows(keys, order[first]), np.stack(sums).T


def keyed_rows(keys: np.ndarray, values: np.ndarray, shards: int) -> pa.RecordBatch:
    """Rows for :func:`store_sums` from what :func:`sum_by_key` returns.

    Each row packs keys of one shard with their values, in as few bytes as
    these need, since most sums are small.
    """
    shard = shard_of(keys[:, 0], shards)
    starts = np.union1d(np.flatnonzero(np.diff(shard, prepend=-1)), np.arange(0, len(keys), PACKED_KEYS))
    ends = np.append(starts[1:], len(keys))[: len(starts)]
    small = [values[a:b].astype(np.min_scalar_type(values[a:b].max(initial=0))) for a, b in zip(starts, ends)]
    columns = [
        pa.array(shard[starts], pa.int32()),
        pa.array(ends - starts, pa.int32()),
        pa.array([keys[a:b].T.tobytes() for a, b in zip(starts, ends)], pa.binary()),
        pa.array([v.T.tobytes() for v in small], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["shard", "n", "keys", "sums"])


def store_sums(rows: DataFrame, folder: str, shards: int, columns: int, stored: int, derive: Derive, schema: str) -> DataFrame:
    """Add up ``rows`` by key, store the shards, and return what ``derive`` makes of each.

    Rows have ``columns`` values, of which the first ``stored`` are stored. The
    files are written when the returned rows are computed. A repeated task
    writes the same content and puts it in place whole.
    """
    joined = shards_in_file(shards)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root)
        file, held = -1, {}
        for shard, keys, values in _by_shard(batches, columns):
            if held and shard // joined != file:
                put_arrays(store, f"{root}/{file}", _file_arrays(held, joined))
                held = {}
            file = shard // joined
            keys, values = sum_by_key(keys, values)
            held[shard % joined] = _shard_arrays(keys[:, 0], values[:, :stored], shards)
            yield from derive(keys, values)
        if held:
            put_arrays(store, f"{root}/{file}", _file_arrays(held, joined))

    return rows.repartition(F.floor(F.col("shard") / joined)).sortWithinPartitions("shard").mapInArrow(run, schema)


def _by_shard(batches: Iterator[pa.RecordBatch], columns: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Gather the rows of one shard after the other from batches sorted by shard."""
    last, keys, values = -1, [], []

    def gathered() -> tuple[int, np.ndarray, np.ndarray]:
        return last, np.concatenate(keys), np.concatenate(values).astype(np.int64)

    for batch in batches:
        for shard, n, own, sums in zip(*(c.to_pylist() for c in batch.columns)):
            if shard != last and keys:
                yield gathered()
                keys, values = [], []
            last = shard
            keys.append(np.frombuffer(own, np.uint64).reshape(-1, n).T)
            values.append(np.frombuffer(sums, f"u{len(sums) // (n * columns)}").reshape(columns, n).T)
    if keys:
        yield gathered()


def _places(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where keys belong within their shard: their number in its index, and the bits that follow."""
    return keys * np.uint64(shards) >> np.uint64(64 - INDEX_BITS - SORTED_BITS)


def _shard_arrays(keys: np.ndarray, values: np.ndarray, shards: int) -> list[np.ndarray]:
    """How many keys each number of the index has, the sorted keys, the row number of each, and the distinct rows of values."""
    order, places = sort_keys(_places(keys, shards) << np.uint64(64 - INDEX_BITS - SORTED_BITS))
    places >>= np.uint64(64 - INDEX_BITS - SORTED_BITS)
    counts = np.bincount((places >> np.uint64(SORTED_BITS)).astype(np.int64), minlength=1 << INDEX_BITS)
    number, rows = _number_rows(values)
    return [counts, places.astype(np.uint32), np.take(number, order), rows]


def _number_rows(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each row among the distinct ones, and these."""
    mixed = np.zeros(len(values), np.uint64)
    for column in values.T.astype(np.uint64):
        mixed = mix(mixed + column + np.uint64(1))
    _, first, number = group_keys(mixed)
    return number.astype(np.min_scalar_type(len(first))), values[first]


def _file_arrays(held: dict[int, list[np.ndarray]], joined: int) -> list[np.ndarray]:
    """One table from those of neighbouring shards: where each number of the index begins, keys, row numbers and rows."""
    none = np.zeros(1 << INDEX_BITS, np.int64)
    counts = np.concatenate([held[i][0] if i in held else none for i in range(joined)])
    starts = np.append(0, np.cumsum(counts)).astype(np.uint32)
    _, keys, numbers, rows = zip(*(held[i] for i in sorted(held)))
    again, distinct = _number_rows(np.concatenate(rows))
    parts = np.split(again, np.cumsum([len(r) for r in rows])[:-1])
    return [starts, np.concatenate(keys), np.concatenate([np.take(new, own) for new, own in zip(parts, numbers)]), distinct]


def put_arrays(store: fs.FileSystem, path: str, arrays: list[np.ndarray]) -> None:
    """Write some arrays into one file and put it in place whole."""
    own = f"{path}.{uuid.uuid4().hex}"
    buffer = io.BytesIO()
    head = json.dumps([(array.dtype.str, array.shape) for array in arrays]).encode()
    for part in (len(head).to_bytes(8, "little") + head, *map(np.ascontiguousarray, arrays)):
        buffer.write(part)
        buffer.write(bytes(-buffer.tell() % 64))
    with store.open_output_stream(own) as out:
        out.write(buffer.getbuffer())
    store.move(own, path)


class OpenShards:
    """The arrays of a table's shards, mapped into memory; those opened longest ago are closed."""

    def __init__(self, folder: str):
        self.store, self.root = open_store(folder)
        self.open: dict[int, list[np.ndarray]] = {}

    def get(self, shard: int) -> list[np.ndarray]:
        """The arrays of a shard; none if no key fell into it."""
        if shard not in self.open:
            if len(self.open) >= OPEN_SHARDS:
                del self.open[next(iter(self.open))]
            path = f"{self.root}/{shard}"
            absent = self.store.get_file_info(path).type == fs.FileType.NotFound
            self.open[shard] = [] if absent else map_arrays(self.store, path)
        return self.open[shard]


class MappedSums:
    """Looks keys up in the shards of a stored table."""

    def __init__(self, folder: str, shards: int, columns: int):
        self.shards, self.columns, self.joined = shards, columns, shards_in_file(shards)
        self.files = OpenShards(folder)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The values of each key, zeros for absent ones. Keys must be sorted."""
        found = np.zeros((len(keys), self.columns))
        shard = shard_of(keys, self.shards)
        places = (shard % self.joined).astype(np.uint64) << np.uint64(INDEX_BITS + SORTED_BITS) | _places(keys, self.shards)
        cuts = np.searchsorted(shard, np.arange(0, self.shards + self.joined, self.joined))
        for file in np.flatnonzero(np.diff(cuts)):
            if arrays := self.files.get(int(file)):
                starts, own, numbers, rows = arrays
                at, there = _search(starts, own, places[cuts[file] : cuts[file + 1]])
                values = np.take(rows, np.take(numbers, at, mode="clip"), axis=0)
                found[cuts[file] : cuts[file + 1]] = values * there[:, None]
        return found


def _search(starts: np.ndarray, own: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where in ``own`` each wanted key is, by ever shorter steps through its part of the array, and whether it is there."""
    index, wanted = (places >> np.uint64(SORTED_BITS)).astype(np.int64), places.astype(np.uint32)
    at, end = np.take(starts, index).astype(np.int64), np.take(starts, index + 1).astype(np.int64)
    at -= 1  # the last key that is known to be smaller
    for power in reversed(range(int((end - at).max(initial=0)).bit_length())):
        ahead = at + (1 << power)
        below = (np.take(own, ahead, mode="clip") < wanted) & (ahead < end)
        at += below.astype(np.int64) << power
    at += 1
    return at, (at < end) & (np.take(own, at, mode="clip") == wanted)


def map_arrays(store: fs.FileSystem, path: str) -> list[np.ndarray]:
    """Map what :func:`put_arrays` wrote; a file in a remote store by way of an unnamed local copy."""
    if isinstance(store, fs.LocalFileSystem):
        with open(path, "rb") as file:
            return _views(file)
    with store.open_input_stream(path) as source, tempfile.TemporaryFile() as copy:
        while part := source.read(1 << 24):
            copy.write(part)
        copy.flush()
        return _views(copy)


def _views(file: BinaryIO) -> list[np.ndarray]:
    data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    at, arrays = 8 + int.from_bytes(data[:8], "little"), []
    for dtype, shape in json.loads(data[8:at]):
        at += -at % 64
        size = math.prod(shape)
        arrays.append(np.frombuffer(data, dtype, size, at).reshape(shape) if size else np.zeros(shape, dtype))
        at += arrays[-1].nbytes
    return arrays
