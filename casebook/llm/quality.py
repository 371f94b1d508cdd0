"""Rates the quality of texts by the labels of their nearest neighbours.

A text's terms are its words, hashed, the three-character patterns of its
writing (letters, capitals, digits, white space and each mark apart), and its
words that repeat the word before. A truncated singular value decomposition of labelled texts
turns term weights into short latent vectors. Every text is compared with all
labelled vectors, and the nearest ones vote with their cosine as weight.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.folds import in_fold, sample_share
from casebook.llm.store import use_small_batches
from casebook.llm.wordhash import byte_table, find_words, text_slices

# Bound of the model: labelled documents learned from per label.
SAMPLE_DOCUMENTS = 1500
PATTERNS = 2048
WORDS = 4096
TERMS = PATTERNS + WORDS
LATENT = 64
NEIGHBOURS = 25
THRESHOLD = 0.7

# Share of all terms' weight that repeated words can take.
_REPEATED, _FRESH = PATTERNS - 2, PATTERNS - 1
_WORDS = byte_table(b" \t\n\r\x0b\x0c")
# Vocabulary: runs of letters.
_LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalpha()))
_SHAPE = np.arange(256, dtype=np.int64)
_SHAPE[97:123] = _SHAPE[128:] = 1
_SHAPE[65:91] = 2
_SHAPE[48:58] = 3


class QualityModel(NamedTuple):
    """Term weights, the projection to latent space, and labelled unit vectors there."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def term_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How often each document of a slice has each term."""
    docs = len(offsets) - 1
    counts = np.zeros((docs, TERMS), np.float32)
    shape = _SHAPE[data]
    codes = ((shape[:-2] * 31 + shape[1:-1]) * 37 + shape[2:]) * 0x9E3779B1 % (1 << 32) * (PATTERNS - 2) >> 32
    for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
        if b - a > 2:
            counts[i, :PATTERNS] = np.bincount(codes[a : b - 2], minlength=PATTERNS)
    words = find_words(data, offsets, _WORDS)
    again = np.zeros(len(words.hashes) + 1, int)
    again[2:] = np.cumsum(words.hashes[1:] == words.hashes[:-1])
    n_words = np.diff(words.bounds)
    first = np.minimum(words.bounds[:-1] + 1, words.bounds[1:])
    repeated = again[words.bounds[1:]] - again[first]
    length = np.maximum(np.diff(offsets), 1) / np.maximum(n_words, 1)
    counts[:, _REPEATED] = repeated * length
    counts[:, _FRESH] = (n_words - repeated) * length
    vocabulary = find_words(data, offsets, _LETTERS)
    places = PATTERNS + ((vocabulary.hashes >> np.uint64(32)) * np.uint64(WORDS) >> np.uint64(32)).astype(int)
    np.add.at(counts, (np.repeat(np.arange(docs), np.diff(vocabulary.bounds)), places), 1)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Unit vectors, to which writing patterns and vocabulary add equal parts."""
    terms = np.sqrt(counts)
    terms *= weights
    for part in (terms[:, :PATTERNS], terms[:, PATTERNS:], terms):
        part /= np.maximum(np.sqrt(np.einsum("ij,ij->i", part, part)), 1e-12)[:, None]
    return terms


def fit_quality(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Learn from the ``quality`` (0 or 1) that ``labels`` give to ``docs``.

    About ``sample_documents`` labelled documents of each quality are read,
    chosen by a hash of their ids. Labels that are null, or that contradict
    each other for one id, teach nothing; null texts count as empty.
    """
    agreed = (
        labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
        .filter(F.col("quality") == F.col("other"))
        .select("doc_id", "quality")
    )
    sizes = {r.quality: r["count"] for r in agreed.groupBy("quality").count().collect()}
    if not sizes:
        return _fitted([], [])
    rows = F.coalesce(*[F.when(F.col("quality") == q, F.lit(float(n))) for q, n in sizes.items()])
    chosen = agreed.filter(sample_share(rows, sample_documents, F.col("doc_id")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [zlib.compress(row.tobytes(), 1) for data, offsets in text_slices(batch.column(1)) for row in term_counts(data, offsets)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["quality", "counts"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))]
        # Sorted, so that the model doesn't depend on the order of the rows.
        labels, counts = zip(*sorted(learned)) if learned else ([], [])
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(tuple(_fitted(labels, counts)))], pa.binary())], ["model"])

    # The sample's size is bounded, whatever the number of documents, so one task can learn from it.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("quality").cast("int").alias("quality"), "text")
    model = sample.mapInArrow(count, "quality int, counts binary").repartition(1).mapInArrow(fit, "model binary")
    return QualityModel(*pickle.loads(model.first().model))


def _fitted(labels: Sequence[int], packed: Sequence[bytes]) -> QualityModel:
    """The model from the packed term counts of labelled documents."""
    if not labels:
        return QualityModel(np.ones(TERMS, np.float32), np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0))
    counts = np.stack([np.frombuffer(zlib.decompress(row), np.float32) for row in packed])
    weights = (1 + np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0)))).astype(np.float32)
    terms = _weighted(counts, weights)
    del counts
    # The documents are fewer than the terms, so the decomposition starts from their products.
    squares, axes = np.linalg.eigh(terms @ terms.T)
    strong = np.flatnonzero(squares > 1e-6 * squares.max(initial=0))[::-1][:LATENT]
    projection = np.ascontiguousarray(terms.T @ (axes[:, strong] / np.sqrt(squares[strong])), np.float32)
    return QualityModel(weights, projection, _unit(terms @ projection), np.array(labels, float))


def _vote(counts: np.ndarray, model: QualityModel) -> np.ndarray:
    """Share of good labels among each row's nearest neighbours, weighted by cosine.

    A row without terms is like no neighbour, so all labelled texts vote.
    """
    cosines = _unit(_weighted(counts, model.weights) @ model.projection) @ model.vectors.T
    k = min(NEIGHBOURS, len(model.labels))
    near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(cosines, near, axis=1), 1e-6)
    share = (weight * model.labels[near]).sum(axis=1) / weight.sum(axis=1)
    return np.where(counts.any(axis=1), share, model.labels.mean())


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a column ``score`` from 0 (poor) to 1 (good) for each whole text.

    Null texts count as empty. Empty texts are like no other text, so they get
    the share of good ones among all labelled texts. Without any learned label
    the score is 1: nothing speaks against a text. Repeated rows each get the
    same score, and columns are kept whatever their names.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "score")]
    schema = docs.select(*others, "text", F.lit(1.0).alias("score")).schema
    use_small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for data, offsets in text_slices(batch.column("text")):
                rows = len(offsets) - 1
                scores.append(_vote(term_counts(data, offsets), shared.value) if len(shared.value.labels) else np.ones(rows))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores))], [*batch.schema.names, "score"])

    return docs.select(*others, "text").mapInArrow(rate, schema)


def drop_poor(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` whose texts reach ``threshold``."""
    packed = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"))
    good = quality_scores(packed, model).filter(F.col("score") >= threshold)
    return good.select(*["text" if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def held_out() -> Column:
    """The quarter of the documents that the registered runs don't learn from."""
    return in_fold(4, 2)


def learned_quality(spark: SparkSession, data_dir: str) -> QualityModel:
    """The model from the labels of three quarters of the documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out()))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of three quarters of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = quality_scores(docs, learned_quality(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
