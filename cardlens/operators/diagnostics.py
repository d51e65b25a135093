"""Checks on the clean layer: orphan rows and approximate distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def referential_orphans(
    apps: DataFrame, accounts: DataFrame, transactions: DataFrame, payments: DataFrame, delinquency: DataFrame
) -> DataFrame:
    """Per run date and relation: rows checked and rows whose parent key is absent.

    Accounts must name an application of the same run date; transactions,
    payments and delinquency an account of any run date.  Parent keys are
    deduplicated before the join, so the check is one left join per relation.
    """
    app_keys = apps.where(F.col("application_id").isNotNull()).select("_run_date", "application_id").distinct().withColumn("_p", F.lit(True))
    acct_keys = accounts.where(F.col("account_id").isNotNull()).select("account_id").distinct().withColumn("_p", F.lit(True))

    def count(rel: str, child: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
        # Rows are counted per key first, so that a busy account is one row in the join.
        counted = child.groupBy("_run_date", *[c for c in on if c != "_run_date"]).agg(F.count("*").alias("_n"))
        return counted.join(keys, on, "left").groupBy("_run_date").agg(
            F.lit(rel).alias("relation"),
            F.sum("_n").alias("n_rows"),
            F.sum(F.when(F.col("_p").isNull(), F.col("_n")).otherwise(0)).alias("n_orphans"),
        )

    parts = [
        count("account_application", accounts, app_keys, ["_run_date", "application_id"]),
        count("transaction_account", transactions, acct_keys, ["account_id"]),
        count("payment_account", payments.select("_run_date", "account_id"), acct_keys, ["account_id"]),
        count("delinquency_account", delinquency.select("_run_date", "account_id"), acct_keys, ["account_id"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("_run_date", "relation", F.col("n_rows").cast("bigint"), F.col("n_orphans").cast("bigint"))


def approx_score_quantiles(apps: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate bureau-score percentiles per run date and version, with the exact count.

    Uses Spark's mergeable quantile sketch, so each group is summarised in
    bounded memory however many applications it holds.
    """
    q = F.percentile_approx("bureau_score", [0.1, 0.25, 0.5, 0.75, 0.9], accuracy)
    agg = (
        apps.where(F.col("bureau_score").isNotNull())
        .groupBy("_run_date", "scorecard_version")
        .agg(F.count("bureau_score").alias("n_scores"), q.alias("_q"))
    )
    return agg.select(
        "_run_date",
        "scorecard_version",
        F.col("n_scores").cast("bigint"),
        *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p10", "p25", "p50", "p75", "p90"])],
    )


def approx_distinct_accounts(transactions: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct accounts and transactions per transaction date (HyperLogLog++)."""
    return (
        transactions.where(F.col("transaction_date").isNotNull())
        .groupBy("transaction_date")
        .agg(
            F.approx_count_distinct("account_id", rsd).cast("double").alias("accounts_est"),
            F.approx_count_distinct("transaction_id", rsd).cast("double").alias("transactions_est"),
        )
    )
