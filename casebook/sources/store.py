"""Writer for jobs that store their result as a table.

Every write goes to a new folder below the shared folder, so a run never
replaces or removes what an earlier run stored, and readers of an earlier
result are never disturbed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame

from casebook.session import shared_dir


def new_folder(base: str, name: str) -> str:
    """A folder name below ``base`` that no earlier run has used."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{base}/casebook/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def write_table(
    df: DataFrame,
    name: str,
    partition_by: list[str] | None = None,
    path: str | None = None,
) -> DataFrame:
    """Store ``df`` as Parquet and return the stored table for later jobs.

    Without ``path`` the table goes to a new folder below the session's
    shared folder. Returning the re-read table cuts the lineage, so later
    jobs start from the stored files instead of recomputing the plan.
    """
    spark = df.sparkSession
    target = path or new_folder(shared_dir(spark), name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    stored = spark.read.schema(df.schema).parquet(target)
    return stored.select(*[stored[f"`{c}`"] for c in df.columns])
