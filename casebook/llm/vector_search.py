"""Exact nearest vectors by integer inner product.

Every query is compared with every vector. A vector's components are like the
weighted terms of a text, so a search accumulates term by term: each task turns
its rows into one posting list per component, and each non-zero component of a
query adds its weighted list to an array with one score per row. The best rows
of every task are then merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.llm.store import open_store
from casebook.session import shared_dir
from casebook.sources.store import new_folder, write_table

# Components that a task holds at once, and rows whose scores are accumulated at once.
HELD_COMPONENTS = 1 << 23
ROWS_AT_ONCE = 1 << 14
# Queries read from the shared folder at once.
QUERIES_AT_ONCE = 1 << 10
FOUND = "query_id long, vec_id long, score long"


def whole_components(vector: Column, scale: float) -> Column:
    """Each component times ``scale``, rounded down; null for a vector with null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of integers as rows of one matrix, the shorter ones filled up with zeros."""
    sizes = np.asarray(column.value_lengths(), np.int64)
    rows = np.zeros((len(column), sizes.max(initial=0)), np.int64)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return rows


def _largest(values: np.ndarray) -> int:
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


class Postings:
    """One posting list per component, over rows in ascending order of their ids."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.largest = ids[order], _largest(rows)
        self.small = rows[order].T.astype(np.int32 if self.largest < 1 << 31 else np.int64)
        self.lists: dict[type, list[tuple]] = {}

    def _typed(self, kind: type) -> list[tuple]:
        """Places and values of each component; a list that names most rows names all."""
        if kind not in self.lists:
            self.lists[kind] = []
            for values in self.small:
                places = np.flatnonzero(values)
                at = slice(None) if 4 * len(places) > len(values) else places
                self.lists[kind].append((at, values[at].astype(kind)))
        return self.lists[kind]

    def scores(self, query: np.ndarray) -> np.ndarray:
        """The inner product of ``query`` with each row, held to the range of 64 bits."""
        terms = np.flatnonzero(query[: len(self.small)]).tolist()
        bound = self.largest * _largest(query) * len(terms)
        kind = np.int32 if bound < 1 << 31 else np.int64 if bound < 1 << 63 else object
        total = np.zeros(len(self.ids), kind)
        lists = self._typed(kind)
        for term, weight in zip(terms, query[terms].tolist()):
            places, values = lists[term]
            total[places] += values * kind(weight) if kind is not object else values * weight
        if kind is object:
            return np.array([min(max(x, -(1 << 63)), (1 << 63) - 1) for x in total], np.int64)
        return total

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows but the query's own; smaller ids win ties."""
        scores, ids = self.scores(query), self.ids
        own = slice(*np.searchsorted(ids, [query_id, query_id + 1]))
        if own.start < own.stop:
            scores, ids = np.delete(scores, own), np.delete(ids, own)
        if len(ids) > k:
            least = np.partition(scores, len(ids) - k)[len(ids) - k]
            above = np.flatnonzero(scores > least)
            chosen = np.append(above, np.flatnonzero(scores == least)[: k - len(above)])
            scores, ids = scores[chosen], ids[chosen]
        return ids, scores


def _searcher(folder: str, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(held: list[Postings]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        stored = ds.dataset(root, filesystem=store, format="parquet")
        for some in stored.to_batches(batch_size=QUERIES_AT_ONCE, batch_readahead=1, fragment_readahead=1):
            found = []
            for query_id, query in zip(some.column("query_id").to_pylist(), _matrix(some.column("vector"))):
                ids, scores = (np.concatenate(x) for x in zip(*(p.best(query_id, query, k) for p in held)))
                best = np.lexsort((ids, -scores.astype(object) if scores.min(initial=0) == -(1 << 63) else -scores))[:k]
                found.append((np.full(len(best), query_id), ids[best], scores[best].astype(np.int64)))
            if found:
                columns = [pa.array(np.concatenate(x), pa.int64()) for x in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Postings] = []
        size = 0
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE):
                some = batch.slice(first, ROWS_AT_ONCE)
                rows = _matrix(some.column("vector"))
                held.append(Postings(some.column("vec_id").to_numpy(), rows))
                size += rows.size
            if size > HELD_COMPONENTS:
                yield from search(held)
                held, size = [], 0
        if held:
            yield from search(held)

    return run


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 5, scale: float = 256) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables hold ``vec_id`` (an integer) and ``embedding`` (an array of
    numbers). Components are multiplied by ``scale`` and rounded down, so
    scores are exact integers; those beyond 64 bits count as the largest or
    smallest one. Equal scores rank by ascending ``vec_id``. A query never
    finds rows with its own id.

    Queries are stored in the shared folder and each task reads them in
    blocks, so neither side has to fit into memory, and the vectors are never
    shuffled: only the best ``k`` rows of each task are.

    Rows without an id, and null vectors or ones with null or non-finite
    components, take no part. An empty vector scores 0 with every other; where
    lengths differ, missing components count as 0. Rows that repeat an id are
    found one by one, but as queries the smallest of their vectors counts.
    """
    spark = vectors.sparkSession
    usable = [
        table.select(F.col("vec_id").cast("long").alias("vec_id"), whole_components(F.col("embedding"), scale).alias("vector"))
        .filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
        for table in (queries, vectors)
    ]
    folder = new_folder(shared_dir(spark), "vector-queries")
    asked = usable[0].groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector"))
    write_table(asked, "vector-queries", path=folder)
    found = usable[1].mapInArrow(_searcher(folder, k), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest rows of the embeddings table for each of its rows whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors(vectors.filter(F.col("vec_id") % 50 == 0), vectors)


NEAREST_EMBEDDINGS_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM usable q JOIN usable c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 50 = 0
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank FROM scored
)
SELECT query_id, rank::INTEGER AS rank, vec_id, score FROM ranked WHERE rank <= 5
"""
