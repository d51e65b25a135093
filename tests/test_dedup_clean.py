"""Latest-wins deduplication and the clean layer on hand-built deliveries."""

import datetime as dt

from pyspark.sql import functions as F

from cardlens.operators.clean import clean_from_feed
from cardlens.operators.dedup import dedup_latest

T1 = dt.datetime(2026, 2, 1, 6, 0)
T2 = dt.datetime(2026, 2, 2, 6, 0)
SCHEMA = (
    "transaction_id string, account_id string, transaction_date string, amount string, merchant_name string, "
    "drop_date string, file_name string, batch_id string, delivered_at timestamp"
)
ROWS = [
    # exact copy within one file
    ("t1", "a1", "2026-01-30", "10.00", None, "2026-02-01", "transactions.csv", "b1", T1),
    ("t1", "a1", "2026-01-30", "10.00", None, "2026-02-01", "transactions.csv", "b1", T1),
    # re-sent in a later load with a corrected amount
    ("t1", "a1", "2026-01-30", "12abc", None, "2026-02-01", "transactions.csv", "b2", T2),
    # same key on another drop date never interferes
    ("t1", "a9", "2026-02-01", "99", None, "2026-02-02", "transactions.csv", "b3", T2),
    # two versions in one file: tie broken on value columns, greatest wins
    ("t2", "a1", "2026-1-5", "5", None, "2026-02-01", "transactions.csv", "b1", T1),
    ("t2", "a2", "2026-02-30", "-5", None, "2026-02-01", "transactions.csv", "b1", T1),
    # missing-token and null keys form one group
    ("NA", "a3", None, "1", None, "2026-02-01", "transactions.csv", "b1", T1),
    (None, "a4", None, "2", None, "2026-02-01", "transactions.csv", "b1", T1),
    # a key missing from the later load keeps its earlier row
    ("t3", "a5", "2026-01-01", "N/A", None, "2026-02-01", "transactions.csv", "b1", T1),
]


def test_dedup_latest_hand_computed(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {(r.drop_date, r.transaction_id, r.amount, r.account_id) for r in dedup_latest(df, "transaction_id", ["account_id", "transaction_date", "amount", "merchant_name"]).collect()}
    assert got == {
        ("2026-02-01", "t1", "12abc", "a1"),
        ("2026-02-02", "t1", "99", "a9"),
        ("2026-02-01", "t2", "-5", "a2"),
        ("2026-02-01", None, "2", "a4"),
        ("2026-02-01", "t3", "N/A", "a5"),
    }


def test_dedup_ignores_input_order(spark):
    a = spark.createDataFrame(ROWS, SCHEMA)
    b = spark.createDataFrame(list(reversed(ROWS)), SCHEMA).repartition(3)
    cols = ["transaction_id", "account_id", "transaction_date", "amount", "merchant_name"]
    ra = sorted(map(tuple, dedup_latest(a, "transaction_id", cols[1:]).collect()), key=str)
    rb = sorted(map(tuple, dedup_latest(b, "transaction_id", cols[1:]).collect()), key=str)
    assert ra == rb


def test_clean_transactions_types(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = {(str(r._run_date), r.transaction_id): r for r in clean_from_feed(df, "transactions").collect()}
    assert out[("2026-02-01", "t1")].amount == 12.0
    assert out[("2026-02-01", "t2")].transaction_date is None  # 2026-02-30 is not a day
    assert out[("2026-02-01", "t3")].amount is None  # N/A is missing
    assert ("2026-02-01", None) in out
    assert set(clean_from_feed(df, "transactions").columns) == {
        "transaction_id", "account_id", "transaction_date", "amount", "_run_date", "_ingested_at"
    }


def test_clean_keys_unique(spark, sf001):
    from cardlens.plans.tables import FeedTables

    t = FeedTables(spark, sf001)
    for name, key in [("applications", "application_id"), ("accounts", "account_id"), ("transactions", "transaction_id"),
                      ("payments", "payment_id"), ("delinquency", "account_id")]:
        c = t.clean(name)
        assert c.groupBy("_run_date", key).count().where(F.col("count") > 1).count() == 0
