"""Merging loads into a clean table, and keeping the delivered rows behind it small."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.functions.text import null_if_missing
from cardlens.operators.clean import clean_columns, clean_feed
from cardlens.operators.dedup import dedup_latest
from cardlens.operators.lineage import stamp_feed
from cardlens.plans.layers import append_by_day, overwrite_partitions, read_days, staged_schema, table_exists
from cardlens.sources.feeds import FEEDS


def deliveries_path(path: str) -> str:
    """Where the delivered rows behind the clean table at ``path`` are kept."""
    return f"{path.rstrip('/')}_deliveries"


def _kept_path(path: str) -> str:
    """Where ``compact_deliveries`` puts the rows to keep while it replaces the others."""
    return f"{path.rstrip('/')}_kept"


def delivered_rows(spark: SparkSession, path: str, feed: str, days: list[_dt.date]) -> DataFrame:
    """The delivered rows of the given run dates, also in the middle of a compaction; some may come twice."""
    stores = [read_days(spark, store, "", days, staged_schema(feed)) for store in (deliveries_path(path), _kept_path(path))]
    return stores[0].unionByName(stores[1])


def in_parts(loads: list) -> list[list]:
    """Loads in their order, cut into ten parts at most (of eight or more), so that passes over the tables don't grow in number with the loads."""
    size = max(8, -(-len(loads) // 10))
    return [loads[i : i + size] for i in range(0, len(loads), size)]


def upsert_load(spark: SparkSession, load_rows: DataFrame, feed: str, path: str) -> list[_dt.date]:
    """Merge one load's rows into the clean table at ``path``; the run dates that it brought.

    The load is first appended to a table of delivered rows; then the run dates that it
    touches are rebuilt from there.  A stop at any point loses nothing: merging the load
    again completes the table.  Merging a load twice, or loads in another order, gives
    the same table, because delivered rows keep everything that the latest-wins choice compares.
    """
    days = sorted(append_by_day(stamp_feed(load_rows, feed), deliveries_path(path)))
    if days:
        overwrite_partitions(clean_feed(delivered_rows(spark, path, feed, days), feed), path, days)
    return days


def turns(spark: SparkSession, batch_ids: list[str]) -> DataFrame:
    """Loads with their turns, for ``load_changes``."""
    return spark.createDataFrame([(b, i) for i, b in enumerate(batch_ids, 1)], "_batch_id string, _turn int")


def load_changes(delivered: DataFrame, feed: str, loads: DataFrame) -> DataFrame:
    """The clean rows that each of ``loads`` (``_batch_id, _turn`` from 1) made new or different, merged one after another.

    ``delivered`` has all delivered rows of the run dates concerned; those of other loads were
    there before.  Returns ``_batch_id, _run_date, change`` (``new`` or ``changed``), the clean columns, and
    the values before as ``previous_<column>``.  All loads take one pass: the latest row after a load is
    the greatest one up to its turn.
    """
    spec = FEEDS[feed]
    order = ["_ingested_at", "_batch_id", *spec.tie_breakers, spec.key]  # as in dedup_latest, nulls lowest
    by_turn = delivered.join(loads, "_batch_id", "left").groupBy("_run_date", null_if_missing(spec.key).alias("_key"), F.coalesce("_turn", F.lit(0)).alias("_turn"))
    in_turn = Window.partitionBy("_run_date", "_key").orderBy("_turn")
    latest = by_turn.agg(F.max(F.struct(*order)).alias("row")).withColumn("row", F.max("row").over(in_turn))
    clean = latest.select("_run_date", "_key", "_turn", "row.*").select("_run_date", "_key", "_turn", F.struct(*clean_columns(feed)).alias("now"))
    changed = clean.withColumn("was", F.lag("now").over(in_turn)).where((F.col("_turn") > 0) & ~F.col("now").eqNullSafe(F.col("was")))
    change = F.when(F.col("was").isNull(), "new").otherwise("changed").alias("change")
    previous = [F.col(f"was.{c}").alias(f"previous_{c}") for c in spec.clean_columns if c != spec.key]
    return changed.join(loads, "_turn").select("_batch_id", "_run_date", change, "now.*", *previous)


def upsert_loads(spark: SparkSession, rows: DataFrame, feed: str, path: str, changes_path: str) -> None:
    """Merge the rows of several loads into the clean table at ``path``, in order of delivery.

    What each load changed (``load_changes``) becomes a partition ``batch_id=<load>`` of ``changes_path``.  It is worked out from
    the delivered rows, so loads that are merged again after a stop give the same changes and replace their partitions.
    """
    times = rows.groupBy("batch_id").agg(F.min("delivered_at").alias("t")).orderBy("t", "batch_id").collect()  # one row per load
    if days := upsert_load(spark, rows, feed, path):
        loads = turns(spark, [r["batch_id"] for r in times])
        changed = load_changes(delivered_rows(spark, path, feed, days), feed, loads).withColumnRenamed("_batch_id", "batch_id")
        by_load = changed.hint("rebalance", "batch_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        by_load.partitionBy("batch_id").parquet(changes_path)


def compact_deliveries(spark: SparkSession, feed: str, path: str) -> DataFrame:
    """Keep of the delivered rows behind the clean table at ``path`` only those that it shows; rows per run date before and after.

    Later loads are merged as if all rows were still there, since the latest row of each key stays.  The rows to
    keep are written apart before any is replaced, and readers look there too, so a stop half-way loses none.
    """
    store, kept, spec = deliveries_path(path), _kept_path(path), FEEDS[feed]
    if not table_exists(spark, store):
        return spark.createDataFrame([], "_run_date date, n_before bigint, n_after bigint")

    def rows() -> DataFrame:
        return spark.read.schema(staged_schema(feed)).parquet(store)

    if table_exists(spark, kept):  # what a stopped compaction may not have put back
        spark.read.schema(staged_schema(feed)).parquet(kept).write.mode("append").partitionBy("_run_date").parquet(store)
    before = {r["_run_date"]: r["count"] for r in rows().groupBy("_run_date").count().collect()}  # one row per run date
    latest = dedup_latest(rows(), spec.key, spec.tie_breakers, "_run_date", "_ingested_at", "_batch_id")
    latest.write.mode("overwrite").partitionBy("_run_date").parquet(kept)
    overwrite_partitions(spark.read.schema(staged_schema(feed)).parquet(kept), store, list(before))
    spark.createDataFrame([], staged_schema(feed)).write.mode("overwrite").parquet(kept)
    after = {r["_run_date"]: r["count"] for r in rows().groupBy("_run_date").count().collect()}
    return spark.createDataFrame([(d, n, after[d]) for d, n in before.items()], "_run_date date, n_before bigint, n_after bigint")
