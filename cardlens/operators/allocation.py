"""Which payments paid for which purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.rounding import cents, cents_to_double
from cardlens.operators.running import carried, last_known, running_sum, sorted_rows


def _amounts(rows: DataFrame, key: str, date: str, kind: int) -> DataFrame:
    """The latest run date's row of each id, if it has an account and an amount above 0."""
    latest = Window.partitionBy(key).orderBy(F.desc("_run_date"))
    found = rows.where(F.col(key).isNotNull()).withColumn("_place", F.row_number().over(latest)).where("_place = 1")
    money = cents("amount").cast("bigint")
    return found.where(F.col("account_id").isNotNull() & (money > 0)).select(
        "account_id", F.lit(kind).alias("kind"), F.col(date).alias("date"), F.col(key).alias("id"), money.alias("cents")
    )


def payment_allocation(transactions: DataFrame, payments: DataFrame) -> DataFrame:
    """Each account's payments matched to its oldest unpaid purchases: a row for each purchase and payment that share money.

    All purchases of an account are laid end to end along a line of money, oldest first, and so are its payments.
    Where two of them overlap, one paid for the other.  An overlap begins where one of the two begins, so looking up
    what the other side has there finds every overlap once, and no rows are paired.  What is left of a purchase or
    payment has a null partner.
    """
    both = _amounts(transactions, "transaction_id", "transaction_date", 0).unionByName(_amounts(payments, "payment_id", "payment_date", 1))
    laid = carried(sorted_rows(both, ["account_id", "kind"], [F.col("date").asc_nulls_last(), "id"]), ["account_id", "kind"], {"end": running_sum("cents")})
    spans = laid.select("account_id", "kind", "date", "id", (F.col("end") - F.col("cents")).alias("start"), "end")
    span = F.struct("id", "date", "start", "end")
    sides = spans.withColumns({"purchase": F.when(F.col("kind") == 0, span), "payment": F.when(F.col("kind") == 1, span)})
    met = carried(
        sorted_rows(sides, ["account_id"], ["start", "kind"]), ["account_id"], {"purchase_there": last_known("purchase"), "payment_there": last_known("payment")}
    ).select("account_id", F.col("purchase_there").alias("p"), F.col("payment_there").alias("q"))
    shared = F.least("p.end", "q.end") - F.greatest("p.start", "q.start")

    def row(purchase: Column, payment: Column, money: Column, days: Column) -> list[Column]:
        return ["account_id", purchase.alias("transaction_id"), payment.alias("payment_id"), cents_to_double(money).alias("applied_amount"), days.cast("bigint").alias("days_to_pay")]

    matched = met.where(F.col("p").isNotNull() & F.col("q").isNotNull() & (shared > 0)).select(*row(F.col("p.id"), F.col("q.id"), shared, F.datediff("q.date", "p.date")))
    # What lies beyond the other side's end has no partner.
    totals = spans.groupBy("account_id").agg(*[F.coalesce(F.max(F.when(F.col("kind") == k, F.col("end"))), F.lit(0)).alias(f"all_{k}") for k in (0, 1)])
    other = F.when(F.col("kind") == 0, F.col("all_1")).otherwise(F.col("all_0"))
    rest = F.col("end") - F.greatest("start", other)
    nobody = F.lit(None).cast("string")
    left = spans.join(totals, "account_id").where(rest > 0).select(
        *row(F.when(F.col("kind") == 0, F.col("id")).otherwise(nobody), F.when(F.col("kind") == 1, F.col("id")).otherwise(nobody), rest, F.lit(None))
    )
    return matched.unionByName(left)
