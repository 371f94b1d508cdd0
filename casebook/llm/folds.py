"""Splits documents into learning and held-out folds by their ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_fold(folds: int, fold: int, id_column: str = "doc_id") -> Column:
    """Whether the id's CRC-32 falls into ``fold`` of ``folds``; false for a null id."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_column).cast("string")), F.lit(folds)) == fold, F.lit(False))


def sample_share(rows: Column, wanted: int, *on: Column) -> Column:
    """Picks about ``wanted`` of ``rows`` rows, the same ones in every run, by a hash of ``on``."""
    return F.pmod(F.xxhash64(F.lit("sample"), *on), F.lit(1 << 30)) < F.lit(float(wanted) * (1 << 30)) / rows
