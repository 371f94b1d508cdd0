"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, so documents link when their fingerprints differ
in few bits. The number of set bits in each 2-bit segment places a
fingerprint in a 32-dimensional grid. Two fingerprints differ in at least as
many bits as their grid points are apart (Manhattan distance), so only
neighbouring points can link: each fingerprint is entered at the points around
its own, an equi-join on points finds the candidates, and the bits decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.components import connected_components
from casebook.operators import partition_by_rows
from casebook.sources.store import write_table

HASH_SEED = 42
SEGMENTS = 32
# Shingle hashes whose bits are counted at once.
COUNT_AT_ONCE = 1 << 14
# Fingerprints whose neighbouring grid points one task lists, up to 65 for each.
PRINTS_PER_TASK = 100_000


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text as an unsigned 64-bit integer.

    Words are cut at ASCII white space, with A-Z in lower case. Each run of
    ``shingle_words`` words, repeats included, is hashed; a text with fewer
    words is one shingle. A bit is set when more than half of the hashes have
    it set. Null and texts without words give zero.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    count = len(words) - n + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", count)
    ones = np.zeros(64, np.int64)
    for i in range(0, count, COUNT_AT_ONCE):
        some = hashes[i : i + COUNT_AT_ONCE].view(np.uint8)
        ones += np.unpackbits(some, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def _fingerprints(shingle_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return run


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of each document."""
    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_fingerprints(shingle_words), f"doc_id {kind}, fingerprint long")


def _grid_point(value: Column) -> Column:
    """Bits set in each 2-bit segment, written into the same segments."""
    low = F.lit(0x5555555555555555)
    other = F.shiftrightunsigned(value, 1)
    both, one = value.bitwiseAND(other).bitwiseAND(low), value.bitwiseXOR(other).bitwiseAND(low)
    return F.shiftleft(both, 1).bitwiseOR(one)


def _signed(bits: int) -> Column:
    return F.lit(bits - (1 << 64) if bits >> 63 else bits)


def _around(point: Column, radius: int) -> Column:
    """All grid points within ``radius`` steps of ``point``."""

    def near(p: Column) -> Column:
        steps = []
        for at in range(0, 2 * SEGMENTS, 2):
            level = F.shiftrightunsigned(p, at).bitwiseAND(F.lit(3))
            # Swapping the low bit goes between 0 and 1, swapping both between 1 and 2.
            steps.append(F.when(level < 2, p.bitwiseXOR(_signed(1 << at))))
            steps.append(F.when(level > 0, p.bitwiseXOR(_signed(3 << at))))
        return F.array_compact(F.array(p, *steps))

    points = near(point) if radius else F.array(point)
    for _ in range(radius - 1):
        points = F.array_distinct(F.flatten(F.transform(points, near)))
    return points


def near_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints that differ in at most ``max_bits`` bits.

    A fingerprint has a fixed number of neighbours within that distance, so
    the pairs grow no faster than the fingerprints, however many documents
    are near copies of each other. The entries at grid points outnumber the
    fingerprints many times, which Spark's size estimates leave out, so the
    join is told to shuffle them instead of sending them through the driver.
    """
    own = partition_by_rows(prints.select("fingerprint"), "fingerprint", rows_per_task=PRINTS_PER_TASK).distinct()
    point = _grid_point(F.col("fingerprint"))
    left = own.select(F.col("fingerprint").alias("a"), F.explode(_around(point, max_bits // 2)).alias("point"))
    right = own.select(F.col("fingerprint").alias("b"), F.explode(_around(point, -(-max_bits // 2))).alias("point"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return left.join(right.hint("merge"), "point").filter((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def near_copy_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of each document.

    Documents link when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id that a document can reach over
    links, its own included. Equal fingerprints are joined as one, so exact
    copies never make pairs among themselves. Texts without words have
    fingerprint zero and link like any other. Null ids never name a component
    unless it has no other; repeated rows each get their own row.
    """
    prints = write_table(fingerprints(docs, shingle_words), "fingerprints")
    roots = connected_components(near_fingerprints(prints, max_bits))
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    classes = smallest.join(roots.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    classes = write_table(classes, "fingerprint-classes")
    named = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    by_print = classes.join(named.hint("merge"), "root").select("fingerprint", "component_id")
    return prints.join(by_print.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each group of near copies.

    Ids should be unique. Documents without an id stay only where their group
    has no other id.
    """
    groups = near_copy_groups(docs, shingle_words, max_bits)
    kept = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("__kept"))
    return docs.join(kept.hint("merge"), F.col("doc_id").eqNullSafe(F.col("__kept")), "left_semi")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies in the documents table: three-word shingles, two bits."""
    groups = near_copy_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
