"""Jobs that write: what they leave behind, and how they go on after a stop."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from cardlens.operators.clean import clean_from_feed
from cardlens.operators.fact import application_performance
from cardlens.operators.metrics import scorecard_comparison
from cardlens.plans import daily, jobs, layers, upsert
from cardlens.plans.tables import FeedTables
from cardlens.sources.feeds import FEEDS, read_feed, read_table
from cardlens.streaming import jobs as streams


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def rows(df):
    return sorted(map(str, df.collect()))


def broken(*args, **kwargs):
    raise OSError("no space left (made up for the test)")


def test_staging_and_clean_layer_hold_every_row(spark, odd):
    staged = {r.table_name: r.n for r in jobs.stage_drop(spark, odd).groupBy("table_name").agg(F.sum("inserted_rows").alias("n")).collect()}
    assert staged == {f"stg_{f}": read_feed(spark, odd, f).count() for f in FEEDS}
    assert rows(jobs.append_staging(spark, odd)) == rows(jobs.stamp_lineage(spark, odd))
    built = {r.table_name: r.n for r in jobs.build_clean_layer(spark, odd).groupBy("table_name").agg(F.sum("n_rows").alias("n")).collect()}
    assert built == {spec.clean_table: FeedTables(spark, odd).clean(f).count() for f, spec in FEEDS.items()}


def test_upsert_stopped_before_the_rewrite_loses_nothing(spark, odd, tmp_path, monkeypatch):
    feed, path = read_feed(spark, odd, "transactions"), str(tmp_path / "clean")
    order = [b for b, _ in daily.loads_in_order(spark, odd)][:3]
    load = lambda b: feed.where(F.col("batch_id") == b)
    upsert.upsert_load(spark, load(order[0]), "transactions", path)
    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(upsert, "overwrite_partitions", broken)
        upsert.upsert_load(spark, load(order[1]), "transactions", path)
    for b in order[1:]:
        upsert.upsert_load(spark, load(b), "transactions", path)
    expected = clean_from_feed(feed.where(F.col("batch_id").isin(order)), "transactions")
    assert rows(spark.read.parquet(path).select(expected.columns)) == rows(expected)


def test_streamed_report_stopped_after_the_merge_is_complete(spark, data_dir, tmp_path, monkeypatch):
    root, landing = os.path.join(data_dir, "sf0.001"), str(tmp_path / "landing")
    columns = list(dict.fromkeys(c for spec in FEEDS.values() for c in spec.raw_columns))
    delivery = ["drop_date", "file_name", "batch_id", "delivered_at"]
    order = [b for b, _ in daily.loads_in_order(spark, root)][:12]
    for i, ids in enumerate((order[:6], order[6:])):
        for feed, spec in FEEDS.items():
            t = read_feed(spark, root, feed).where(F.col("batch_id").isin(ids))
            shaped = t.select(*[(F.col(c) if c in spec.raw_columns else F.lit(None).cast("string")).alias(c) for c in columns], *delivery, F.lit(feed).alias("_feed"))
            shaped.coalesce(1).write.mode("append").parquet(landing)
        run = lambda: streams.stream_scorecard_comparison(spark, landing, str(tmp_path / "wh"), str(tmp_path / "progress"), shaped.schema)
        if i:
            with monkeypatch.context() as m, pytest.raises(Exception, match="no space left"):
                m.setattr(streams, "application_performance_from_totals", broken)
                run()
        run()
    clean = [clean_from_feed(read_feed(spark, root, f).where(F.col("batch_id").isin(order)), f) for f in FEEDS]
    expected = scorecard_comparison(application_performance(*clean))
    assert rows(streams.read_report(spark, str(tmp_path / "wh"))) == rows(expected)


def test_failed_save_is_reported(spark, tmp_path):
    fact = spark.createDataFrame([(1,)], "v int").select(F.raise_error(F.lit("made up for the test")).cast("int").alias("v"), F.current_date().alias("_run_date"))
    with pytest.raises(layers.FactNotSaved) as e:
        layers.save_fact(fact, str(tmp_path))
    assert e.value.report["status"] == "error" and "made up for the test" in e.value.report["message"]


def test_reference_tables_of_a_wrong_type_are_refused(spark, odd, tmp_path):
    refs = {d.table: read_table(spark, odd, d.table) for d in daily.REF_DIMENSIONS}
    assert all(r.passed for r in daily.load_dimensions(spark, refs, str(tmp_path)).collect())
    refs["ref_products"] = refs["ref_products"].withColumn("credit_limit_min", F.col("credit_limit_min").cast("string"))
    with pytest.raises(ValueError, match="credit_limit_min"):
        daily.load_dimensions(spark, refs, str(tmp_path))
