"""Exact de-duplication of documents by content hash with a byte comparison."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def copy_groups(
    docs: DataFrame,
    keep: str = "largest",
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """One row per document with the group of equal texts it belongs to.

    Columns: ``doc_id``, ``keep_id`` (id of the document that stays),
    ``group_size``, ``kept``, ``text_sha256``. ``keep`` is ``"largest"`` or
    ``"smallest"`` and picks the id that stays.

    Texts are grouped by their 128-bit ``content_hash`` and, within a hash, by
    their bytes, so texts whose hashes collide stay apart. The grouping
    combines copies before the shuffle: a text that a third of all rows hold
    costs one row per task. The documents then find their group by digests,
    without their texts, in a join whose hot keys adaptive execution splits.

    A null text counts as empty. Null ids never stay while their group has
    another id; a group of null ids only keeps them all. Rows that repeat both
    id and text count in ``group_size`` and share one decision.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    pick = {"largest": F.max, "smallest": F.min}[keep]
    groups = (
        docs.select("doc_id", text.alias("text"), content_hash(text).alias("content_hash"))
        .groupBy("content_hash", "text")
        .agg(pick("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("content_hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    members = docs.select(
        "doc_id", content_hash(text).alias("content_hash"), F.sha2(text, 256).alias("text_sha256")
    )
    return members.join(groups, ["content_hash", "text_sha256"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """``docs`` with one whole row for each distinct text.

    The row with the largest (or smallest) ``doc_id`` stays; of rows that
    repeat the id as well, one stays. Null and empty texts are equal. All
    columns are kept, whatever their names.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    pick = {"largest": F.max_by, "smallest": F.min_by}[keep]
    # A struct orders null ids too, which the aggregate would otherwise skip.
    order = F.struct(F.col("doc_id").isNotNull() == F.lit(keep == "largest"), "doc_id")
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    kept = (
        docs.select(text.alias("text"), F.md5(text).alias("hash"), order.alias("order"), F.struct(*others, F.col("text").isNull().alias("__null")).alias("row"))
        .groupBy("hash", "text")
        .agg(pick("row", "order").alias("row"))
    )
    whole = {"text": F.when(~F.col("row.__null"), F.col("text"))}
    return kept.select(*[whole.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts in the documents table; the largest id stays."""
    return copy_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
