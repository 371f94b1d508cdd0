"""Cleans the documents table into training data: poor texts, copies and benchmark passages go, the rest is encoded."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm import benchmark_overlap, exact_copies, pieces, quality, simhash
from casebook.sources.store import write_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.drop_poor(docs, quality.learned_quality(spark, sf_dir))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return exact_copies.drop_copies(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of near copies: three-word shingles, two bits."""
    return simhash.drop_near_copies(docs, shingle_words=3, max_bits=2)


def keep_free_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return benchmark_overlap.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of each document and their number."""
    model = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode_pieces(docs, model).select("doc_id", F.array_size("ids").cast("long").alias("n_pieces"), "ids")


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", keep_distinct_texts),
    ("near copies", keep_one_of_near_copies),
    ("benchmark passages", keep_free_of_benchmark),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
