"""Quality checks on the delivered tables and on hand-built files."""

import datetime as dt

from pyspark.sql import functions as F

from cardlens.operators.quality import Rule, quality_results, gate
from cardlens.plans import jobs

TS = dt.datetime(2026, 2, 1, 6)


def test_first_valid_load_gives_nineteen_results(spark, sf001):
    suite = jobs.dq_suite(spark, sf001)
    first = suite.where(F.col("drop_date") == "2026-02-01").groupBy("batch_id").count().collect()
    assert [r["count"] for r in first] == [19]
    positions = [r.position for r in suite.where(F.col("drop_date") == "2026-02-01").orderBy("position").collect()]
    assert positions == list(range(1, 20))


def test_gate_counts_match_suite(spark, sf001):
    g = jobs.dq_gate(spark, sf001)
    s = jobs.dq_suite(spark, sf001)
    assert g.agg(F.sum("n_results")).first()[0] == s.count()
    assert g.where(F.col("passed") != (F.col("n_failed") == 0)).count() == 0


def _files(spark, rows):
    return spark.createDataFrame(
        rows, "drop_date string, feed string, file_name string, batch_id string, delivered_at timestamp, n_bytes bigint, header array<string>"
    )


def test_dirty_values_hand_built(spark):
    # made-up delinquency rows with deliberately broken values
    rules = [
        Rule("delinquency", "required", "account_id", None, None, None, 0),
        Rule("delinquency", "required", "days_past_due", None, None, None, 1),
        Rule("delinquency", "enum", "days_past_due", ("0", "30", "60", "90"), None, None, 2),
        Rule("delinquency", "range", "days_past_due", None, 0.0, 90.0, 3),
        Rule("delinquency", "non_negative", "days_past_due", None, None, None, 4),
        Rule("delinquency", "dup_id", "account_id", None, None, None, 5),
    ]
    rows = spark.createDataFrame(
        [("x", "30.0", "b"), ("x", "Y", "b"), ("NA", "-1", "b"), (None, "120", "b"), ("y", None, "b"), ("z", "12abc", "b")],
        "account_id string, days_past_due string, batch_id string",
    )
    files = _files(spark, [("2026-02-01", "delinquency", "delinquency.csv", "b", TS, 10, ["account_id", "days_past_due", "extra"])])
    res = {r.check: r for r in quality_results({"delinquency": rows}, files, rules).collect()}
    assert res["invalid_enum(days_past_due)"].n_affected == 5  # only '30.0' passes
    assert res["invalid_enum(days_past_due)"].details == "allowed=[0, 30, 60, 90]"
    assert res["out_of_range(days_past_due)"].n_affected == 5
    assert res["out_of_range(days_past_due)"].details == "expected 0-90"
    assert res["negative_values(days_past_due)"].n_affected == 3  # Y, -1, 12abc
    assert res["duplicate_id(account_id)"].n_affected == 4  # x twice, NA and null as one value
    assert res["extra_columns_present"].details == "['extra']" and res["extra_columns_present"].severity == "INFO"
    assert res["required_columns_missing"].n_affected == 0
    assert res["table_in_schema"].table in ("applications", "accounts", "transactions", "payments")
    assert "file_exists" not in res  # feeds without rules report only that, though their files are missing
    assert gate(quality_results({"delinquency": rows}, files, rules)).first()["passed"] is False
