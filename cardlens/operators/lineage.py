"""Lineage stamping: which run date, file, time and load each staged row came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.sources.feeds import FEEDS


def stamp_lineage(feed_rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Raw value columns unchanged, plus ``_run_date``, ``_source_file``, ``_ingested_at``, ``_batch_id``.

    ``_run_date`` is the drop folder's date, ``_source_file`` the file's base
    name and ``_ingested_at`` the file's delivery time, so stamping the same
    rows again gives identical values.
    """
    cols = columns if columns is not None else [
        c for c in feed_rows.columns if c not in ("drop_date", "file_name", "batch_id", "delivered_at")
    ]
    return feed_rows.select(
        *cols,
        F.to_date("drop_date").alias("_run_date"),
        F.col("file_name").alias("_source_file"),
        F.col("delivered_at").alias("_ingested_at"),
        F.col("batch_id").alias("_batch_id"),
    )


def stamp_feed(feed_rows: DataFrame, feed: str) -> DataFrame:
    """``stamp_lineage`` with the feed's own value columns in table order."""
    return stamp_lineage(feed_rows, FEEDS[feed].raw_columns)
