"""Finds benchmark passages in documents by winnowed word fingerprints.

Ten consecutive words form a window. Each window is represented by the
smallest hash of the five-word grams inside it. Equal windows have equal
smallest hashes, so every shared passage of at least ten words is found, while
neighbouring windows mostly share one fingerprint and cost one look-up.
Windows whose fingerprint occurs in the benchmark are then compared whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.wordhash import Words, byte_table, find_words, gram_hashes, text_slices
from casebook.sources.store import write_table

WINDOW = 10
GRAM = 5
# The benchmark is read in blocks of about this many bytes of text; each block
# is sent to the workers and held against all documents.
BLOCK_BYTES = 32 << 20

# Everything in ASCII but digits and letters separates words.
WORD_BYTES = byte_table(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


class PassageIndex:
    """Windows of some benchmark items as sorted hash arrays."""

    def __init__(self, item_ids: list, texts: list):
        self.item_ids = [None if pd.isna(i) else str(i) for i in item_ids]
        windows: dict[int, list[np.ndarray]] = {}
        items: dict[int, list[np.ndarray]] = {}
        marks = [np.zeros(0, np.uint64)]
        item = 0
        for data, offsets in text_slices(pa.array(texts, pa.large_string())):
            words = find_words(data, offsets, WORD_BYTES)
            for start, end in zip(words.bounds, words.bounds[1:]):
                size = min(end - start, WINDOW)
                if size:
                    own = words.hashes[start:end]
                    hashes = gram_hashes(own, size)
                    windows.setdefault(size, []).append(hashes)
                    items.setdefault(size, []).append(np.full(len(hashes), item))
                    if size == WINDOW:
                        marks.append(np.unique(_fingerprints(own)))
                item += 1
        self.marks = np.unique(np.concatenate(marks))
        self.windows = {}
        for size, found in windows.items():
            hashes, owner = np.concatenate(found), np.concatenate(items[size])
            order = np.argsort(hashes, kind="stable")
            self.windows[size] = hashes[order], owner[order]

    def hits(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, size and hash of every window of ``words`` that an item holds."""
        limit = np.repeat(words.bounds[1:], np.diff(words.bounds))
        found = []
        for size, (known, _) in self.windows.items():
            if size == WINDOW:
                prints = _fingerprints(words.hashes)
                fresh = np.ones(len(prints), bool)
                fresh[1:] = prints[1:] != prints[:-1]
                runs = np.flatnonzero(fresh)
                lengths = np.diff(np.append(runs, len(prints)))
                at = np.flatnonzero(np.repeat(_among(prints[runs], self.marks), lengths))
            else:
                at = np.arange(max(len(words.hashes) - size + 1, 0))
            at = at[at + size <= limit[at]]
            hashes = gram_hashes_at(words.hashes, at, size)
            true = _among(hashes, known)
            found.append((at[true], np.full(true.sum(), size), hashes[true]))
        if not found:
            return np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.uint64)
        return tuple(np.concatenate(x) for x in zip(*found))

    def owners(self, size: int, hashes: np.ndarray) -> set[str]:
        """Ids of the items that hold any of the windows ``hashes``."""
        known, owner = self.windows[size]
        hashes = np.unique(hashes)
        spans = zip(np.searchsorted(known, hashes), np.searchsorted(known, hashes, side="right"))
        return {self.item_ids[i] for a, b in spans for i in np.unique(owner[a:b])} - {None}


def gram_hashes_at(hashes: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the ``n`` words that begin at each position of ``at``."""
    if not len(at):
        return np.zeros(0, np.uint64)
    return gram_hashes(hashes[at[:, None] + np.arange(n)].T, n)[0]


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    """The smallest gram hash of every window."""
    grams = gram_hashes(hashes, GRAM)
    count = max(len(hashes) - WINDOW + 1, 0)
    least = grams[:count].copy()
    for i in range(1, WINDOW - GRAM + 1):
        np.minimum(least, grams[i : i + count], out=least)
    return least


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` occur in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    at = np.searchsorted(known, values)
    return known[np.minimum(at, len(known) - 1)] == values


def _merge(start: np.ndarray, end: np.ndarray) -> list[dict]:
    """Join overlapping or touching spans."""
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    fresh = np.ones(len(start), bool)
    fresh[1:] = start[1:] > end[:-1]
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(start)) - 1
    return [{"start": int(a), "end": int(b)} for a, b in zip(start[first], end[last])]


def _matcher(block) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = block.value
        for batch in batches:
            n_words, hit, items = [], batch.column("hit").to_pylist(), batch.column("items").to_pylist()
            row = 0
            for data, offsets in text_slices(batch.column("text")):
                words = find_words(data, offsets, WORD_BYTES)
                n_words.extend(np.diff(words.bounds).tolist())
                at, size, hashes = index.hits(words)
                doc = np.searchsorted(words.bounds, at, side="right") - 1
                for i in np.unique(doc):
                    mine = doc == i
                    begin = at[mine] - words.bounds[i]
                    old = hit[row + i]
                    hit[row + i] = _merge(
                        np.append(begin, [x["start"] for x in old]).astype(int),
                        np.append(begin + size[mine], [x["end"] for x in old]).astype(int),
                    )
                    found = set(items[row + i])
                    for n in np.unique(size[mine]):
                        found |= index.owners(n, hashes[mine & (size == n)])
                    items[row + i] = sorted(found)
                row += len(offsets) - 1
            new = {"n_words": n_words, "hit": hit, "items": items}
            yield pa.RecordBatch.from_arrays(
                [pa.array(new[f.name], f.type) if f.name in new else batch.column(f.name) for f in batch.schema],
                schema=batch.schema,
            )

    return match


def mark_passages(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with the benchmark passages each text holds.

    Adds ``n_words``, ``hit`` (spans of word numbers, end exclusive, that
    benchmark windows cover) and ``items`` (sorted ids of the items found).
    Words are runs of digits, letters and non-ASCII characters, with A-Z in
    lower case. An item shorter than a window counts as one window.

    Documents are never shuffled: each block of the benchmark goes to the
    workers as a broadcast of bounded size and the documents stream past it.
    With several blocks the documents are stored in between.

    Null or empty texts and items have no words and match nothing. Items
    without an id mark words but are not listed; rows that repeat an item id
    count as one item. Repeated documents each get their own row.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    spans = "array<struct<start: int, end: int>>"
    marked = docs.select(
        "doc_id",
        "text",
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast(spans).alias("hit"),
        F.array().cast("array<string>").alias("items"),
    )
    for i in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == i).collect()
        block = spark.sparkContext.broadcast(PassageIndex([r[0] for r in rows], [r[1] for r in rows]))
        marked = marked.mapInArrow(_matcher(block), marked.schema)
        if i + 1 < blocks:
            marked = write_table(marked, "passages")
    return marked


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    whole = docs.select("text", F.struct(*others).alias("doc_id"))
    clean = mark_passages(whole, benchmark).filter(F.size("hit") == 0)
    return clean.select(*["text" if c == "text" else F.col(f"doc_id.`{c}`") for c in docs.columns])


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    marked = mark_passages(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
    n_hit = F.aggregate("hit", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return marked.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.array_size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
