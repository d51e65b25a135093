"""How many accounts are active in given periods, answered from stored summaries per day."""

from __future__ import annotations

import datetime as _dt
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hashes that a summary keeps, as a power of two: its standard error is 0.4 percent, its size at most 512 KB.
PRECISION = 16

Period = tuple[_dt.date, _dt.date]


def daily_activity(transactions: DataFrame) -> DataFrame:
    """A summary (theta sketch) of the accounts with transactions on each day."""
    known = transactions.where(F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull())
    return known.groupBy(F.col("transaction_date").alias("day")).agg(F.theta_sketch_agg("account_id", PRECISION).alias("accounts"))


def pairs_of_weeks(days: DataFrame) -> list[tuple[Period, Period]]:
    """Every two weeks, Monday to Sunday, that have summaries."""
    mondays = sorted(r["d"] for r in days.select(F.trunc("day", "week").alias("d")).distinct().collect())
    weeks = [(d, d + _dt.timedelta(6)) for d in mondays]
    return list(combinations(weeks, 2))


def active_account_overlap(days: DataFrame, pairs: list[tuple[Period, Period]]) -> DataFrame:
    """Estimated accounts active in either and in both of two periods (first and last day), for each given pair.

    Reads the summaries of ``daily_activity`` only.  A period without any gives no row.
    """
    periods = sorted({p for pair in pairs for p in pair})
    number = {p: i for i, p in enumerate(periods)}
    spark = days.sparkSession
    spans = spark.createDataFrame([(i, *p) for p, i in number.items()], "period int, first date, last date")
    summaries = (
        spans.select("period", F.explode(F.sequence("first", "last")).alias("day"))
        .join(days, "day")
        .groupBy("period")
        .agg(F.theta_union_agg("accounts", PRECISION).alias("accounts"))
    )
    asked = spark.createDataFrame([(number[a], number[b], a[0], b[0]) for a, b in pairs], "a int, b int, first_start date, second_start date")
    side = lambda name: summaries.select(F.col("period").alias(name), F.col("accounts").alias(f"accounts_{name}"))
    found = asked.join(side("a"), "a").join(side("b"), "b")
    estimate = lambda combine: F.theta_sketch_estimate(combine).cast("double")
    return found.select(
        "first_start",
        "second_start",
        estimate(F.theta_union("accounts_a", "accounts_b", PRECISION)).alias("accounts_either"),
        estimate(F.theta_intersection("accounts_a", "accounts_b")).alias("accounts_both"),
    )
