"""Files that tasks write and read by themselves in the cluster's shared folder."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import SparkSession

# Rows that Python workers receive at once. Texts can be long, and Spark's own bound is 10,000 rows.
ROWS_AT_ONCE = 1000


def use_small_batches(spark: SparkSession) -> None:
    """Bound the memory of Python workers in this session by handing them fewer rows at once."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)


@contextmanager
def released_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query as soon as it ends, not when memory is next cleaned."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The store of a folder named by URI or by an absolute path, and the path there."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", folder))
