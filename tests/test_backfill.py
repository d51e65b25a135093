"""The backfill: what it returns, what it stages, and how it goes on after a stop."""

import os

import pytest
from pyspark.sql import functions as F

from cardlens.operators.clean import clean_from_feed
from cardlens.operators.fact import application_performance
from cardlens.operators.metrics import scorecard_comparison
from cardlens.plans import daily, layers
from cardlens.sources.feeds import FEEDS, read_feed


def rows(df):
    return sorted(map(str, df.collect()))


def test_backfill_goes_on_after_a_stop(spark, data_dir, tmp_path, monkeypatch):
    root, wh = os.path.join(data_dir, "sf0.001"), daily.Warehouse(str(tmp_path / "run"))
    order = daily.loads_in_order(spark, root)
    daily.backfill(spark, root, wh, stop_after=10)

    def broken(*args, **kwargs):
        raise OSError("no space left (made up for the test)")

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(layers, "save_fact", broken)
        daily.backfill(spark, root, wh)
    assert {r.status for r in daily.ledger(spark, wh).collect()} == {"success", "failed"}
    report = daily.backfill(spark, root, wh).cache()
    assert {r.status for r in daily.ledger(spark, wh).collect()} == {"success"}

    staged = layers.read_staged(spark, wh.staging, "transactions").groupBy("_batch_id").count()
    given = read_feed(spark, root, "transactions").groupBy(F.col("batch_id").alias("_batch_id")).agg(F.count("*").alias("n"))
    times = {r._batch_id: r["count"] / r.n for r in staged.join(given, "_batch_id").collect()}
    first = {b for b, _ in order[:10]}
    assert all(n == (1 if b in first else 2) for b, n in times.items())

    # Each run date's report equals one made from nothing but the loads up to its last.
    for day in (order[3][1], order[len(order) // 2][1]):
        last = max(i for i, (_, d) in enumerate(order) if d == day)
        ids = [b for b, _ in order[: last + 1]]
        clean = [clean_from_feed(read_feed(spark, root, f).where(F.col("batch_id").isin(ids)), f) for f in FEEDS]
        expected = scorecard_comparison(application_performance(clean[0].where(F.col("_run_date") == day), *clean[1:]))
        assert rows(report.where(F.col("run_date") == day)) == rows(expected)


def test_only_run_dates_with_late_loads_are_read_again():
    # Made-up loads: b belongs to a's run date and comes before the next one's, e comes after it; f is still to come.
    order = [("a", "d1"), ("b", "d1"), ("c", "d2"), ("d", "d3"), ("e", "d2"), ("f", "d4")]
    assert daily.load_cuts(order, 5) == ([1, 1, 3, 3, 4], {"d1": 1, "d2": 4, "d3": 3}, {"d1": 1, "d3": 3})
    assert daily.load_cuts([*order, ("g", "d1")], 5)[2] == {"d3": 3}
