"""Many loads that wait are merged together, with the result of merging them one by one."""

import datetime as dt
import os
import threading

from cardlens.plans.upsert import in_parts
from cardlens.sources.feeds import FEEDS
from cardlens.streaming import jobs
from cardlens.streaming.jobs import stream_clean_changes

SCHEMA = (
    "transaction_id string, account_id string, transaction_date string, amount string, merchant_name string, "
    "drop_date string, file_name string, batch_id string, delivered_at timestamp"
)


def test_number_of_passes_is_bounded():
    for n in (0, 1, 8, 44, 4400):
        parts = in_parts(list(range(n)))
        assert len(parts) <= 10 and [x for p in parts for x in p] == list(range(n))


def test_a_micro_batch_tells_what_each_load_changed(spark, tmp_path):
    # Made-up loads: b2 corrects t1 and repeats t2, b3 sends t1's first amount again.
    loads = {"b1": [("t1", "5"), ("t2", "7"), (None, "1")], "b2": [("t1", "6"), ("t2", "7")], "b3": [("t1", "5")]}
    for hour, (batch, sent) in enumerate(loads.items()):
        rows = [(t, "A", "2026-02-01", a, None, "2026-02-01", "f.csv", batch, dt.datetime(2026, 2, 2, hour)) for t, a in sent]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
    schema = spark.createDataFrame([], SCHEMA).schema
    stream_clean_changes(spark, *[str(tmp_path / n) for n in ("landing", "clean", "changes", "checkpoint")], schema)
    found = {(r.batch_id, r.transaction_id, r.change, r.amount, r.previous_amount) for r in spark.read.parquet(str(tmp_path / "changes")).collect()}
    assert found == {
        ("b1", "t1", "new", 5.0, None), ("b1", "t2", "new", 7.0, None), ("b1", None, "new", 1.0, None),
        ("b2", "t1", "changed", 6.0, 5.0), ("b3", "t1", "changed", 5.0, 6.0),
    }
    assert [f for f in os.listdir(tmp_path / "checkpoint" / "commits") if f.isdigit()] == ["0"]


def test_a_micro_batch_merges_all_feeds_at_the_same_time(spark, tmp_path, monkeypatch):
    # One made-up load with an application, its account and a transaction.
    columns = list(dict.fromkeys(c for spec in FEEDS.values() for c in spec.raw_columns))
    schema = ", ".join(f"{c} string" for c in columns) + ", drop_date string, file_name string, batch_id string, delivered_at timestamp, _feed string"
    sent = {
        "applications": {"application_id": "p", "decision": "approved"},
        "accounts": {"account_id": "A", "application_id": "p"},
        "transactions": {"transaction_id": "t", "account_id": "A", "amount": "5"},
    }
    given = {"drop_date": "2026-02-01", "file_name": "f.csv", "batch_id": "b", "delivered_at": dt.datetime(2026, 2, 2)}
    load = spark.createDataFrame([{**dict.fromkeys(columns), **row, **given, "_feed": f} for f, row in sent.items()], schema)
    load.coalesce(1).write.parquet(str(tmp_path / "landing"))
    together, merge = threading.Barrier(len(FEEDS), timeout=60), jobs.upsert_load

    def meet(*args):
        together.wait()
        return merge(*args)

    monkeypatch.setattr(jobs, "upsert_load", meet)
    jobs.stream_scorecard_comparison(spark, *[str(tmp_path / n) for n in ("landing", "warehouse", "checkpoint")], load.schema)
    assert [(r.total_applications, r.avg_spend_amount_30d) for r in jobs.read_report(spark, str(tmp_path / "warehouse")).collect()] == [(1, 5.0)]
