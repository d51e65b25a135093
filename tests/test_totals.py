"""Totals per account, maintained load by load, and the daily run that uses them."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.operators.clean import clean_from_feed
from cardlens.operators.fact import application_performance
from cardlens.operators.metrics import scorecard_comparison
from cardlens.plans import daily, jobs, layers
from cardlens.sources.feeds import FEEDS, read_feed

TRANSACTIONS = "transaction_id string, account_id string, transaction_date string, amount string, merchant_name string"
PAYMENTS = "payment_id string, account_id string, payment_date string, amount string, payment_status string"
DELIVERY = ", drop_date string, file_name string, batch_id string, delivered_at timestamp"


@pytest.fixture
def loads(spark):
    """Four small loads; the third corrects the first: t1 costs less, t2 moves to another account, p1 loses its account."""

    def load(batch, day, hour, spent, paid):
        given = (day, "f.csv", batch, dt.datetime(2026, 2, 5, hour))
        return {
            "transactions": spark.createDataFrame([(*r, "2026-02-01", a, None, *given) for *r, a in spent], TRANSACTIONS + DELIVERY),
            "payments": spark.createDataFrame([(*r, "2026-02-01", a, None, *given) for *r, a in paid], PAYMENTS + DELIVERY),
        }

    return {
        "b1": load("b1", "2026-02-01", 1, [("t1", "A", "10.10"), ("t2", "B", "5"), ("t2", "B", "5"), (None, "A", "1")], [("p1", "C", "7")]),
        "b2": load("b2", "2026-02-02", 2, [("t1", "A", "10.10"), ("t3", "A", "N/A"), ("t4", None, "9")], []),
        "b3": load("b3", "2026-02-01", 3, [("t1", "A", "8.05"), ("t2", "D", "5")], [("p1", None, "7"), ("p2", "A", "-3")]),
        "b4": load("b4", "2026-02-03", 4, [], []),
    }


def test_daily_run_reads_its_own_run_date_and_the_totals(spark, data_dir, tmp_path):
    root, wh = os.path.join(data_dir, "sf0.001"), daily.Warehouse(str(tmp_path))
    order = daily.loads_in_order(spark, root)
    at = next(i for i, (_, d) in enumerate(order) if i > 4 and d in [x for _, x in order[:i]])  # a second load of its drop
    earlier, (batch, day) = order[:at], order[at]
    daily.run_loads(spark, root, wh, earlier, order)
    others = [p for t in ("staging", "clean", "marts") for p in glob.glob(f"{wh.path(t)}/*/_run_date=*/*.parquet") if day not in p]
    assert others
    for path in others:
        open(path, "wb").close()  # any attempt to read these fails
    report = daily.run_day(spark, root, batch, wh)
    ids = [b for b, _ in order[: at + 1]]
    clean = [clean_from_feed(read_feed(spark, root, f).where(F.col("batch_id").isin(ids)), f) for f in FEEDS]
    expected = scorecard_comparison(application_performance(clean[0].where(F.col("_run_date") == day), *clean[1:]))
    assert sorted(map(str, report.collect())) == sorted(map(str, expected.collect()))
