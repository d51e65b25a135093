"""The clean layer: one typed row per key and run date.

Each clean table is latest-wins deduplication over staged rows (see
``dedup``) followed by a fixed projection: missing tokens become null, ids and
categories stay exact text, scores and flags become lenient integers, amounts
lenient reals and dates real calendar dates.  No row is dropped for failing a
quality rule; the quality report says what is wrong.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions.text import lenient_int, lenient_real, null_if_missing, to_valid_date
from cardlens.operators.dedup import dedup_latest
from cardlens.operators.lineage import stamp_feed
from cardlens.sources.feeds import FEEDS

_CONVERT = {
    "text": null_if_missing,
    "int": lenient_int,
    "real": lenient_real,
    "date": to_valid_date,
}

_SPARK_TYPES = {"text": "string", "int": "bigint", "real": "double", "date": "date"}


def _typed(spec, column: str) -> Column:
    kind = spec.clean_types.get(column, "text")
    return _CONVERT[kind](column).cast(_SPARK_TYPES[kind]).alias(column)


def clean_columns(feed: str) -> list[Column]:
    """The columns of a feed's clean table, from those of its delivered rows."""
    return [_typed(FEEDS[feed], c) for c in FEEDS[feed].clean_columns]


def clean_feed(staged: DataFrame, feed: str) -> DataFrame:
    """Typed, latest-wins rows of one feed from its staged rows.

    ``staged`` has the feed's raw columns (absent ones are read as null) and
    the lineage columns ``_run_date``, ``_ingested_at`` and ``_batch_id``.
    """
    spec = FEEDS[feed]
    for c in spec.raw_columns:
        if c not in staged.columns:
            staged = staged.withColumn(c, F.lit(None).cast("string"))
    latest = dedup_latest(
        staged.select(*spec.raw_columns, "_run_date", "_ingested_at", "_batch_id"),
        key=spec.key,
        tie_breakers=spec.tie_breakers,
        run_date="_run_date",
        delivered_at="_ingested_at",
        batch_id="_batch_id",
    )
    return latest.select(*clean_columns(feed), "_run_date", "_ingested_at")


def clean_from_feed(feed_rows: DataFrame, feed: str) -> DataFrame:
    """``clean_feed`` straight from a delivered feed table (stamps lineage first)."""
    return clean_feed(stamp_feed(feed_rows, feed), feed)


def filter_run_date(clean: DataFrame, run_date, version: str | None = None) -> DataFrame:
    """One run date's clean rows, optionally of one scorecard version (exact text)."""
    out = clean.where(F.col("_run_date") == F.lit(run_date).cast("date"))
    if version is not None:
        out = out.where(F.col("scorecard_version") == F.lit(version))
    return out
