"""Stored layers: partition rebuilds, idempotent upserts and plan shape."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from cardlens.operators.clean import clean_from_feed
from cardlens.plans.layers import overwrite_partitions
from cardlens.plans.tables import FeedTables
from cardlens.plans.upsert import upsert_load


def test_overwrite_only_named_partitions(spark):
    path = tempfile.mkdtemp(prefix="cardlens-test-") + "/t"
    d1, d2 = dt.date(2026, 2, 1), dt.date(2026, 2, 2)
    df = spark.createDataFrame([(1, d1), (2, d2)], "v int, _run_date date")
    overwrite_partitions(df, path, None)
    overwrite_partitions(spark.createDataFrame([(3, d2)], "v int, _run_date date"), path, [d2])
    overwrite_partitions(spark.createDataFrame([], "v int, _run_date date"), path, [d1])
    got = sorted((r.v, r._run_date) for r in spark.read.parquet(path).collect())
    assert got == [(3, d2)]


def test_upsert_any_order_and_twice(spark, sf001):
    t = FeedTables(spark, sf001)
    feed = t.feed("transactions").where(F.col("drop_date").isin("2026-02-03", "2026-02-04"))
    batches = [r.batch_id for r in feed.select("batch_id").distinct().orderBy("batch_id").collect()]
    expected = clean_from_feed(feed, "transactions")
    for order in (batches, list(reversed(batches)) + batches[:1]):
        path = tempfile.mkdtemp(prefix="cardlens-test-") + "/clean"
        for b in order:
            upsert_load(spark, feed.where(F.col("batch_id") == b), "transactions", path)
        got = spark.read.parquet(path).select(*expected.columns)
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_fact_plan_has_no_python(spark, sf001):
    plan = FeedTables(spark, sf001).fact._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "InPandas" not in plan


def test_run_date_filter_goes_below_the_shuffle(spark, sf001):
    one_day = FeedTables(spark, sf001).transactions.where(F.col("_run_date") == F.lit(dt.date(2026, 2, 3)))
    above, below = one_day._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")
    assert "2026-02-03" in below and "2026-02-03" not in above


def test_run_date_filter_reaches_stored_partitions(spark, sf001):
    path = tempfile.mkdtemp(prefix="cardlens-test-") + "/clean_applications"
    overwrite_partitions(FeedTables(spark, sf001).applications, path, None)
    q = spark.read.parquet(path).where(F.col("_run_date") == F.lit(dt.date(2026, 2, 3)))
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_run_date" in plan
