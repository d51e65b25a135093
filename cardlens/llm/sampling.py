"""Rows that models learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def learning_sample(rows: DataFrame, most: int) -> DataFrame:
    """All rows, or about ``most`` of them chosen by a hash of ``doc_id`` (the same at every run)."""
    part = most / max(1, rows.count())
    return rows if part >= 1 else rows.where(F.pmod(F.xxhash64(F.lit("learn"), "doc_id"), F.lit(1 << 20)) < int(part * (1 << 20)))
