"""Ranked search for documents that share words with given items.

A document's score for an item is the sum, over the item's terms, of the
term's weight and of its saturated frequency in the document. So a document is
a vector with one coordinate per term, and a score is an inner product.

Each task indexes a shard of the documents. The documents that hold a term
form its posting list, which is cut into blocks of similar documents. A block's
summary holds, for each coordinate, the largest value of its documents: its
product with an item is never below that of any of them. A block is skipped only
when this bound is below the item's k-th best score so far, so results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.llm.store import use_small_batches
from casebook.llm.wordhash import byte_table, find_words, spread, text_slices
from casebook.sources.store import write_table

# Text of the items that are searched for in one pass over the documents.
ITEM_BYTES = 1 << 20
# Postings that a shard holds, unless one document has more.
SHARD_POSTINGS = 1 << 21
# Cells of the summaries that are built at once.
SUMMARY_CELLS = 1 << 23
# Documents in a block, on average.
BLOCK_DOCUMENTS = 32
# Dimensions in which documents are compared when blocks are formed.
SKETCH = 16

# Everything in ASCII but digits and letters separates terms.
TERM_BYTES = byte_table(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def item_terms(item_ids: list, texts: list) -> tuple[list, list[np.ndarray], np.ndarray]:
    """Ids of the items, the term numbers of each, and the sorted hashes of all their terms."""
    found: dict = {}
    row = 0
    for data, offsets in text_slices(pa.array(texts, pa.large_string())):
        words = find_words(data, offsets, TERM_BYTES)
        for start, end in zip(words.bounds, words.bounds[1:]):
            found.setdefault(item_ids[row], []).append(words.hashes[start:end])
            row += 1
    own = [np.unique(np.concatenate(parts)) for parts in found.values()]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *own]))
    return list(found), [np.searchsorted(vocabulary, terms) for terms in own], vocabulary


def _counter(vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            row = 0
            for data, offsets in text_slices(batch.column("text")):
                words = find_words(data, offsets, TERM_BYTES)
                docs = len(offsets) - 1
                term = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
                doc = np.repeat(np.arange(docs), np.diff(words.bounds))
                cell, counts = np.unique((doc * len(known) + term)[known[term] == words.hashes], return_counts=True)
                bounds = pa.array(np.searchsorted(cell, np.arange(docs + 1) * len(known)), pa.int32())
                columns = [
                    batch.column("doc_id").slice(row, docs),
                    pa.array(np.diff(words.bounds), pa.int64()),
                    pa.ListArray.from_arrays(bounds, pa.array(cell % len(known), pa.int32())),
                    pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int32())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "counts"])
                row += docs

    return run


class Shard:
    """Some documents as sparse vectors, with the posting list of each term.

    Terms are numbered from the strongest to the weakest. A document's entries
    are in that order too, so those from a posting to the document's end belong
    to terms that are no stronger.
    """

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray, weights: np.ndarray):
        self.ids = ids
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.holder = np.repeat(np.arange(len(ids)), sizes)
        order = np.argsort(self.holder * len(weights) + terms)
        self.terms, self.values = terms[order], values[order]
        self.postings = np.argsort(self.terms, kind="stable")
        self.lists = np.append(0, np.cumsum(np.bincount(self.terms, minlength=len(weights))))
        self.largest = np.zeros(len(weights), np.int64)
        np.maximum.at(self.largest, self.terms, self.values)
        self.sketch = np.empty((len(ids), SKETCH), np.float32)
        strength = self.values * weights[self.terms].astype(np.float32)
        for axis in range(SKETCH):
            direction = np.random.default_rng(axis).standard_normal(len(weights), np.float32)
            self.sketch[:, axis] = np.add.reduceat(strength * direction[self.terms], self.starts)
        self.sketch /= np.maximum(np.linalg.norm(self.sketch, axis=1, keepdims=True), 1e-12)

    def blocks(self, term: int) -> list[np.ndarray]:
        """The postings of ``term``, cut into blocks of similar documents."""
        postings = self.postings[self.lists[term] : self.lists[term + 1]]
        count = -(-len(postings) // BLOCK_DOCUMENTS)
        if count < 2:
            return [postings]
        sketch = self.sketch[self.holder[postings]]
        nearest = np.argmax(sketch @ sketch[:: len(postings) // count].T, axis=1)
        order = np.argsort(nearest, kind="stable")
        return np.split(postings[order], np.flatnonzero(np.diff(nearest[order])) + 1)

    def summaries(self, blocks: list[np.ndarray], column: np.ndarray, columns: int) -> np.ndarray:
        """The largest value in each block of the list's term and weaker ones; ``column`` places those that matter."""
        postings = np.concatenate(blocks)
        sizes = self.ends[self.holder[postings]] - postings
        entries = spread(postings, sizes)
        block = np.repeat(np.repeat(np.arange(len(blocks)), [len(b) for b in blocks]), sizes)
        place = column[self.terms[entries]]
        matter = np.flatnonzero(place >= 0)
        largest = np.zeros(len(blocks) * columns, np.int64)
        np.maximum.at(largest, block[matter] * columns + place[matter], self.values[entries[matter]])
        return largest.reshape(len(blocks), columns)

    def scores(self, docs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        sizes = self.ends[docs] - self.starts[docs]
        entries = spread(self.starts[docs], sizes)
        return np.add.reduceat(weights[self.terms[entries]] * self.values[entries], np.cumsum(sizes) - sizes)


class Ranking:
    """The best documents of a shard for one item, as far as they are known."""

    def __init__(self, shard: Shard, terms: np.ndarray, weights: np.ndarray, k: int):
        self.shard, self.k, self.terms = shard, k, terms
        self.weights = np.zeros(len(weights), np.int64)
        self.weights[terms] = weights[terms]
        # No document without the terms before one can pass that term's limit.
        self.limits = np.cumsum((weights[terms] * shard.largest[terms])[::-1])[::-1]
        self.seen = np.zeros(len(shard.ids), bool)
        self.docs, self.scores = np.zeros(0, int), np.zeros(0, np.int64)
        # The least score that still changes the ranking.
        self.least = 1

    def offer(self, blocks: list[np.ndarray], bounds: np.ndarray) -> None:
        """Score the unseen documents of the blocks whose bound reaches the ranking."""
        reached = np.flatnonzero(bounds >= self.least)
        if not len(reached):
            return
        docs = self.shard.holder[np.concatenate([blocks[i] for i in reached])]
        docs = docs[~self.seen[docs]]
        if not len(docs):
            return
        self.seen[docs] = True
        scores = self.shard.scores(docs, self.weights)
        good = scores >= self.least
        docs, scores = np.append(self.docs, docs[good]), np.append(self.scores, scores[good])
        best = np.lexsort((self.shard.ids[docs], -scores))[: self.k]
        self.docs, self.scores = docs[best], scores[best]
        if len(best) == self.k:
            self.least = int(self.scores[-1])


def search_shard(shard: Shard, items: list[np.ndarray], weights: np.ndarray, k: int) -> list[Ranking]:
    """The ``k`` best documents of the shard for each item.

    Posting lists are read from the strongest term to the weakest. Documents
    that hold a stronger term of an item have then been scored or ruled out,
    so bounds leave out the item's terms before the list's own.
    """
    rankings = [Ranking(shard, terms, weights, k) for terms in items]
    owners: dict[int, list[tuple[Ranking, int]]] = {}
    for ranking in rankings:
        for i, term in enumerate(ranking.terms.tolist()):
            owners.setdefault(term, []).append((ranking, i))
    column = np.full(len(weights), -1)
    for term in sorted(owners):
        asking = [(r, r.terms[i:]) for r, i in owners[term] if r.limits[i] >= r.least]
        if not asking or not shard.largest[term]:
            continue
        matter = np.unique(np.concatenate([rest for _, rest in asking]))
        column[matter] = np.arange(len(matter))
        blocks = shard.blocks(term)
        step = max(1, SUMMARY_CELLS // len(matter))
        for first in range(0, len(blocks), step):
            some = blocks[first : first + step]
            largest = shard.summaries(some, column, len(matter))
            for ranking, rest in asking:
                ranking.offer(some, largest[:, column[rest]] @ weights[rest])
        column[matter] = -1
    return rankings


def _searcher(shared, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights, number, n_docs, n_terms = shared.value
        held, size = [], 0

        def found() -> pa.RecordBatch:
            shard = Shard(*(np.concatenate(x) for x in zip(*held)), weights)
            rankings = search_shard(shard, items, weights, k)
            columns = [
                np.repeat(np.arange(len(items), dtype=np.int32), [len(r.docs) for r in rankings]),
                shard.ids[np.concatenate([r.docs for r in rankings])],
                np.concatenate([r.scores for r in rankings]),
            ]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "doc_id", "score"])

        for batch in batches:
            # Whole numbers of any size: these products can pass 64 bits.
            length = np.array([50 + 50 * n * n_docs // n_terms for n in batch.column("n").to_pylist()], np.int64)
            sizes = np.asarray(batch.column("terms").value_lengths(), np.int64)
            counts = batch.column("counts").flatten().to_numpy().astype(np.int64)
            values = 1_000_000_000 * counts // (1000 * counts + 20 * np.repeat(length, sizes))
            held.append((batch.column("doc_id").to_numpy(), sizes, number[batch.column("terms").flatten().to_numpy()], values))
            size += len(values)
            if size > SHARD_POSTINGS:
                yield found()
                held, size = [], 0
        if held:
            yield found()

    return run


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` holds ``doc_id`` (an integer) and ``text``, ``items`` holds
    ``item_id`` and ``text``. Terms are runs of digits, letters and non-ASCII
    characters, with A-Z in lower case. Documents with a score of 0 are left
    out; equal scores rank by ascending ``doc_id``.

    The items go to the workers in blocks of at most about ``item_bytes`` of
    text. For each block the documents are read once, and their counts of the
    block's terms are stored. Documents are never shuffled; each shard sends
    its best ``k`` per item.

    Null texts have no terms. Documents without an id count in the statistics
    but are never found; repeated rows are found one by one. Rows that repeat
    an item id are one item with the terms of all; items without an id are
    left out. Terms are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    asked = items.filter(F.col("item_id").isNotNull()).select("item_id", "text")
    total = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // item_bytes) or 1
    kind = asked.schema["item_id"].dataType
    ranked = None
    for i in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i).collect()
        found = _rank_block(docs, [r[0] for r in rows], [r[1] for r in rows], k, kind)
        ranked = found if ranked is None else ranked.unionByName(found)
    return ranked


def _rank_block(docs: DataFrame, item_ids: list, texts: list, k: int, kind) -> DataFrame:
    spark = docs.sparkSession
    names, items, vocabulary = item_terms(item_ids, texts)
    if not len(vocabulary):
        return spark.createDataFrame([], f"item_id {kind.simpleString()}, rank int, doc_id long, score long")
    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _counter(spark.sparkContext.broadcast(vocabulary)), "doc_id long, n long, terms array<int>, counts array<int>"
    )
    vectors = write_table(counted.filter("n > 0"), "term-counts")
    n_docs, n_terms = vectors.agg(F.count(F.lit(1)), F.sum("n")).first()
    weights = np.zeros(len(vocabulary), np.int64)
    # One row per term of the items.
    for term, holders in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))
    strongest = np.argsort(-weights, kind="stable")
    number = np.argsort(strongest)
    shared = spark.sparkContext.broadcast(([np.sort(number[terms]) for terms in items], weights[strongest], number, n_docs, n_terms))
    usable = vectors.filter(F.col("doc_id").isNotNull() & (F.size("terms") > 0))
    found = usable.mapInArrow(_searcher(shared, k), "item int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    ids = spark.createDataFrame(pd.DataFrame({"item": np.arange(len(names), dtype=np.int32), "item_id": names}))
    return ranked.join(F.broadcast(ids), "item").select(F.col("item_id").cast(kind).alias("item_id"), "rank", "doc_id", "score")


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


BENCHMARK_RANKINGS_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), sizes AS (
    SELECT doc_id, count(*) AS n, count(*) OVER () AS docs, sum(count(*)) OVER () AS terms FROM words GROUP BY doc_id
), asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), counts AS (
    SELECT doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df FROM words GROUP BY doc_id, term
), parts AS (
    SELECT doc_id, term, floor(1000 * ln((2 * docs + 2) / (2 * df + 1)))::BIGINT
        * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // terms))) AS part
    FROM counts JOIN sizes USING (doc_id)
), scored AS (
    SELECT item_id, doc_id, sum(part)::BIGINT AS score FROM asked JOIN parts USING (term) GROUP BY item_id, doc_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank FROM scored WHERE score > 0
)
SELECT item_id, rank::INTEGER AS rank, doc_id, score FROM ranked WHERE rank <= 50
"""
