"""Reports on the scorecards: hand-counted cases, and agreement with the reports that they build on."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cardlens.operators import scorecard_analysis as analysis
from cardlens.operators.clean import clean_from_feed
from cardlens.operators.fact import application_performance
from cardlens.operators.metrics import DIMENSIONS, MetricColumnError, SourceMetric, scorecard_comparison
from cardlens.plans import jobs
from cardlens.plans.daily import first_reports, loads_in_order
from cardlens.sources.feeds import FEEDS, read_feed


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def rows(df):
    return sorted(map(str, df.collect()))


def test_significance_of_hand_counted_rates(spark):
    cases = [("existing", 60, 100), ("pilot", 80, 100)]
    fact = [(v, "approved" if i < k else "declined", 0, 0, "gold", None, "retail") for v, k, n in cases for i in range(n)]
    got = analysis.scorecard_significance(
        spark.createDataFrame(fact, "scorecard_version string, decision string, activated_flag int, default_flag int, product string, channel string, segment string")
    ).collect()
    assert len(got) == 6
    for r in got:
        if r.measure == "approval":
            assert (r.existing_rate, r.pilot_rate, r.significant) == (0.6, 0.8, True)
            assert r.z_score == pytest.approx(0.2 / (0.7 * 0.3 * 0.02) ** 0.5)
        else:
            assert (r.difference, r.z_score, r.significant) == (0.0, None, None)


def test_revisions_of_two_reports(spark):
    kpis = "approval_rate_pct double, activation_rate_pct double, avg_credit_score double, default_rate_pct double, avg_spend_amount_30d double, avg_payment_amount_30d double"
    schema = f"run_date date, scorecard_version string, product string, channel string, segment string, total_applications long, {kpis}"
    day = dt.date(2026, 2, 1)
    first = spark.createDataFrame([(day, "pilot", None, "web", "x", 3, 33.33, None, 1.0, 0.0, 0.0, 0.0)], schema)
    final = spark.createDataFrame([(day, "pilot", None, "web", "x", 4, 33.33, 50.0, 1.0, 0.0, 0.0, 0.0)], schema)
    got = {r.kpi: (r.first_value, r.final_value, r.difference) for r in analysis.report_revisions(first, final).collect()}
    assert got == {"total_applications": (3.0, 4.0, 1.0), "activation_rate_pct": (None, 50.0, None)}


def test_first_reports_see_only_earlier_loads(spark, odd):
    order, report = loads_in_order(spark, odd), first_reports(spark, odd).cache()
    for day in (order[0][1], order[len(order) // 2][1], order[-1][1]):
        first = min(i for i, (_, d) in enumerate(order) if d == day)
        ids = [b for b, _ in order[: first + 1]]
        clean = [clean_from_feed(read_feed(spark, odd, f).where(F.col("batch_id").isin(ids)), f) for f in FEEDS]
        expected = scorecard_comparison(application_performance(clean[0].where(F.col("_run_date") == day), *clean[1:]))
        assert rows(report.where(F.col("run_date") == day)) == rows(expected)


def test_configured_report_holds_every_measure(spark, odd):
    report = jobs.configured_report(spark, odd).cache()
    core = jobs.scorecard_comparison(spark, odd)
    assert rows(report.select(core.columns)) == rows(core)
    for name in ("avg_transaction_frequency", "payment_consistency_rate", "delinquency_severity_score"):
        keys = ["run_date", *DIMENSIONS, name]
        alone = getattr(jobs, name)(spark, odd).select(keys).where(F.col(name).isNotNull())
        assert rows(report.select(keys).where(F.col(name).isNotNull())) == rows(alone)


@pytest.mark.parametrize("source, column", [("no_table", "account_id"), ("clean_payments", "no_column")])
def test_configured_report_names_a_wrong_metric(spark, odd, source, column):
    wrong = SourceMetric("lost", source, ("account_id",), {"n": f"COUNT({column})"}, "SUM(n)")
    with pytest.raises(MetricColumnError, match="lost"):
        jobs.configured_report(spark, odd, source_metrics=[wrong])


def test_quarantine_keeps_every_row(spark, odd):
    counts = jobs.quarantine_bad_rows(spark, odd).cache()
    delivered = {f: read_feed(spark, odd, f).count() for f in FEEDS}
    assert {r["table"]: r.n for r in counts.groupBy("table").agg(F.sum("n_rows").alias("n")).collect()} == delivered
    failed = {(r.batch_id, r["table"], c): 0 for r in counts.collect() for c in r.failed_checks.split("; ") if c}
    for r in counts.collect():
        for c in filter(None, r.failed_checks.split("; ")):
            failed[r.batch_id, r["table"], c] += r.n_rows
    checks = jobs.dq_suite(spark, odd).where("n_affected > 0").collect()
    by_rule = {(r.batch_id, r["table"], r.check): r.n_affected for r in checks if "(" in r.check and "duplicate" not in r.check}
    assert {k: n for k, n in failed.items() if "(" in k[2]} == by_rule
