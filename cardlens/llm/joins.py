"""Joins with tables that are small most of the time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.session import shared_root

#: Bytes that a broadcast table may have, counted as JSON text.
BROADCAST_BYTES = 64 << 20


def if_small(df: DataFrame) -> DataFrame:
    """``df``, computed once and marked for a broadcast if it has BROADCAST_BYTES or fewer."""
    shared_root(df.sparkSession)
    df = df.checkpoint()
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df
