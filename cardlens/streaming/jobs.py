"""Streaming jobs over landing folders of load files."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.operators.fact import application_performance_from_totals
from cardlens.operators.lineage import stamp_feed
from cardlens.operators.metrics import scorecard_comparison
from cardlens.plans import layers
from cardlens.plans.daily import Warehouse, merge_totals
from cardlens.plans.upsert import delivered_rows, upsert_load, upsert_loads
from cardlens.sources.feeds import FEEDS


#: Bytes of landing files that a micro-batch takes (one at least).  Loads that wait are merged together,
#: so the number of merges follows the data, not the number of loads.
BATCH_BYTES = 1 << 30


def _load_stream(spark: SparkSession, landing: str, schema) -> DataFrame:
    # one file per load, oldest first
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .option("latestFirst", False)
        .parquet(landing)
    )


def stream_staging(spark: SparkSession, landing: str, staging_path: str, checkpoint: str, schema) -> None:
    """Append each arriving transaction load to staging, exactly once across restarts.

    The Parquet file sink commits each micro-batch in its metadata log, so a
    load's rows become visible together and a restarted query never appends
    a committed load again.  Runs until the landing folder is drained.
    """
    rows = stamp_feed(_load_stream(spark, landing, schema), "transactions")
    q = (
        rows.writeStream.format("parquet")
        .partitionBy("_run_date")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(staging_path)
    )
    q.awaitTermination()


def stream_clean_upsert(spark: SparkSession, landing: str, clean_path: str, checkpoint: str, schema) -> None:
    """Upsert arriving transaction loads into the clean table.

    Latest-wins merging is a maximum, so merging the loads of a micro-batch
    together equals merging them one by one in delivery order, and
    replaying a micro-batch after a failure leaves the same table.
    """

    def apply(batch: DataFrame, _epoch: int) -> None:
        upsert_load(spark, batch, "transactions", clean_path)

    q = (
        _load_stream(spark, landing, schema)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def stream_clean_changes(spark: SparkSession, landing: str, clean_path: str, changes_path: str, checkpoint: str, schema) -> None:
    """Upsert arriving transaction loads, and pass on what each changed in the clean table.

    Each load that changes anything gives a partition ``batch_id=<load>`` of ``changes_path`` with its new and corrected
    rows, as if loads were merged one by one.  Landing files hold one load each.
    """

    def apply(batch: DataFrame, _epoch: int) -> None:
        batch = batch.persist()
        upsert_loads(spark, batch, "transactions", clean_path, changes_path)
        batch.unpersist()

    q = (
        _load_stream(spark, landing, schema)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _affected_run_dates(spark: SparkSession, clean_root: str, own: list, totals: DataFrame) -> list:
    """Run dates whose fact can change with loads of the run dates ``own``: those, and all that share an account with them.

    Accounts are looked up among all rows ever delivered for ``own``.  So a row that moved to another
    account still leads to its former one, also when a stopped batch is merged again.
    """
    touched = [
        delivered_rows(spark, f"{clean_root}/{FEEDS[f].clean_table}", f, own).select("account_id")
        for f in ("accounts", "transactions", "payments", "delinquency")
    ]
    shared = totals.join(reduce(DataFrame.unionByName, touched).distinct(), "account_id", "left_semi")
    return sorted({r["d"] for r in shared.select(F.explode("opened").alias("d")).distinct().collect()}.union(own))


def stream_scorecard_comparison(spark: SparkSession, landing: str, warehouse: str, checkpoint: str, schema) -> None:
    """Keep clean tables, fact and comparison report current as loads of all five feeds arrive.

    Each landing file holds one load with a ``_feed`` column naming the feed
    of every row.  Per micro-batch of loads: upsert the five clean tables, then rebuild the
    fact and report of every run date the load can affect, which includes
    earlier run dates whose accounts receive late transactions or payments.
    """
    clean_root = f"{warehouse}/clean"
    fact_path = f"{warehouse}/marts/application_performance"
    report_path = f"{warehouse}/marts/scorecard_comparison"

    def apply(batch: DataFrame, _epoch: int) -> None:
        # Merging is free of order, so the loads of one micro-batch are merged together.
        batch = batch.persist()
        brought = batch.select("batch_id", F.to_date("drop_date").alias("d")).distinct().collect()
        own, loads = sorted({r["d"] for r in brought}), sorted({r["batch_id"] for r in brought})

        def upsert(feed: str) -> None:
            spec = FEEDS[feed]
            rows = batch.where(F.col("_feed") == feed).select(*spec.raw_columns, "drop_date", "file_name", "batch_id", "delivered_at")
            upsert_load(spark, rows, feed, f"{clean_root}/{spec.clean_table}")

        # The five tables don't depend on each other: merged at the same time, they keep all cores busy.
        with ThreadPoolExecutor(len(FEEDS)) as pool:
            for merged in [pool.submit(inheritable_thread_target(spark)(upsert), feed) for feed in FEEDS]:
                merged.result()
        batch.unpersist()
        totals = merge_totals(spark, Warehouse(warehouse), own, loads).read()
        days = _affected_run_dates(spark, clean_root, own, totals)
        apps, accounts, *_ = layers.read_clean(spark, clean_root, days)
        layers.overwrite_partitions(application_performance_from_totals(apps, accounts, totals), fact_path, days)
        current = F.col("_run_date").isin(days)
        report = scorecard_comparison(spark.read.parquet(fact_path).where(current)).withColumn("_run_date", F.col("run_date"))
        layers.overwrite_partitions(report, report_path, days)

    q = (
        _load_stream(spark, landing, schema)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """The continuously maintained comparison report."""
    cols = ["run_date", "scorecard_version", "product", "channel", "segment", "total_applications",
            "approval_rate_pct", "activation_rate_pct", "avg_credit_score", "default_rate_pct",
            "avg_spend_amount_30d", "avg_payment_amount_30d"]
    return spark.read.parquet(f"{warehouse}/marts/scorecard_comparison").select(*cols)
