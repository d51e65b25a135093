"""The fact and KPIs on a hand-built five-application drop."""

import datetime as dt

from cardlens.operators.fact import application_performance, application_performance_one_row
from cardlens.operators.metrics import configured_metrics, Metric, MetricColumnError, scorecard_comparison

D = dt.date(2026, 2, 1)
TS = dt.datetime(2026, 2, 1, 6)


def _inputs(spark):
    apps = spark.createDataFrame(
        [
            ("A1", "pilot", "approved", 700, "gold", "online", "retail", D, TS),
            ("A2", "pilot", "approved", 650, "gold", "online", "retail", D, TS),
            ("A3", "pilot", "declined", None, "gold", "online", "retail", D, TS),
            ("A4", "existing", "Approved", 600, "gold", "online", "retail", D, TS),
            ("A5", "existing", "approved", 601, "gold", "online", "retail", D, TS),
        ],
        "application_id string, scorecard_version string, decision string, bureau_score bigint, product string, "
        "channel string, segment string, _run_date date, _ingested_at timestamp",
    )
    accounts = spark.createDataFrame(
        [("C1", "A1", D, D, TS), ("C2", "A2", D, D, TS), ("C3", "A2", None, D, TS), ("C4", "A4", D, D, TS)],
        "account_id string, application_id string, activation_date date, _run_date date, _ingested_at timestamp",
    )
    txns = spark.createDataFrame(
        [("T1", "C1", D, 10.005, D, TS), ("T2", "C1", D, 20.0, D, TS), ("T3", "C2", D, None, D, TS), (None, "C2", D, 5.0, D, TS)],
        "transaction_id string, account_id string, transaction_date date, amount double, _run_date date, _ingested_at timestamp",
    )
    pays = spark.createDataFrame(
        [("P1", "C1", D, 15.0, "on_time", D, TS)],
        "payment_id string, account_id string, payment_date date, amount double, payment_status string, _run_date date, _ingested_at timestamp",
    )
    delinq = spark.createDataFrame(
        [("C2", 30, 0, D, TS), ("C3", 60, 1, D, TS), ("C1", None, 1, D, TS)],
        "account_id string, days_past_due bigint, default_flag bigint, _run_date date, _ingested_at timestamp",
    )
    return apps, accounts, txns, pays, delinq


def test_fact_rows_and_values(spark):
    fact = application_performance(*_inputs(spark))
    rows = fact.collect()
    by_app = {}
    for r in rows:
        by_app.setdefault(r.application_id, []).append(r)
    # two accounts with one delinquency row each: 2 x 2 rows
    assert len(by_app["A2"]) == 4
    a1 = by_app["A1"][0]
    assert (a1.txn_count_30d, a1.txn_amount_30d, a1.pmt_amount_30d) == (2, 30.01, 15.0)
    assert a1.avg_txn_amount == 15.005
    assert a1.payment_ratio == 0.5
    assert (a1.days_past_due, a1.default_flag) == (0, 1)
    a3 = by_app["A3"][0]
    assert a3.account_id is None and a3.activated_flag == 0 and a3.txn_count_30d == 0 and a3.days_past_due == 0
    a4 = by_app["A4"][0]
    assert a4.activated_flag == 1 and a4.activation_success == 0  # 'Approved' is not 'approved'
    # null transaction id is not counted, but its amount is summed
    a2 = by_app["A2"][0]
    assert a2.txn_count_30d == 1 and a2.txn_amount_30d == 5.0
    assert len(rows) == 1 + 4 + 1 + 1 + 1


def test_one_row_per_application(spark):
    fact = application_performance_one_row(*_inputs(spark))
    assert fact.count() == 5
    a2 = [r for r in fact.collect() if r.application_id == "A2"][0]
    assert a2.account_id == "C2" and a2.days_past_due == 30


def test_comparison_kpis(spark):
    report = scorecard_comparison(application_performance(*_inputs(spark))).collect()
    pilot = [r for r in report if r.scorecard_version == "pilot"][0]
    assert pilot.total_applications == 6
    assert pilot.approval_rate_pct == 83.33
    assert pilot.activation_rate_pct == 100.0
    assert pilot.avg_credit_score == 660.0  # (700 + 4 * 650) / 5: repeated rows count again
    existing = [r for r in report if r.scorecard_version == "existing"][0]
    assert existing.activation_rate_pct == 0.0  # A5 approved without account; A4 is 'Approved'


def test_configured_metric_missing_column_fails(spark):
    fact = application_performance(*_inputs(spark))
    try:
        configured_metrics(fact, [Metric("bad_metric", "avg(no_such_col)", ("no_such_col",))])
    except MetricColumnError as e:
        assert "bad_metric" in str(e)
    else:
        raise AssertionError("expected a failure naming the metric")


def test_default_metrics_equal_comparison(spark):
    fact = application_performance(*_inputs(spark))
    a = configured_metrics(fact)
    b = scorecard_comparison(fact).select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
