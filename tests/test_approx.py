"""Approximate sketches against exact brute-force answers (2% relative error allowed)."""

from pyspark.sql import functions as F

from cardlens.operators.diagnostics import approx_distinct_accounts, approx_score_quantiles
from cardlens.plans.tables import FeedTables


def _exact_percentile(values, q):
    values = sorted(values)
    n = len(values)
    for i, v in enumerate(values, start=1):
        if i >= q * n:
            return v
    return values[-1]


def test_score_quantiles_within_two_percent(spark, sf001):
    apps = FeedTables(spark, sf001).applications
    approx = {(r._run_date, r.scorecard_version): r for r in approx_score_quantiles(apps).collect()}
    groups = apps.where(F.col("bureau_score").isNotNull()).groupBy("_run_date", "scorecard_version").agg(
        F.collect_list("bureau_score").alias("s")
    )
    for g in groups.collect():
        r = approx[(g._run_date, g.scorecard_version)]
        assert r.n_scores == len(g.s)
        for q, name in [(0.1, "p10"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            exact = _exact_percentile(g.s, q)
            assert abs(r[name] - exact) <= 0.02 * abs(exact), (g._run_date, name, r[name], exact)


def test_distinct_estimates_within_two_percent(spark, sf001):
    tx = FeedTables(spark, sf001).transactions
    est = {r.transaction_date: r for r in approx_distinct_accounts(tx).collect()}
    exact = (
        tx.where(F.col("transaction_date").isNotNull())
        .groupBy("transaction_date")
        .agg(F.count_distinct("account_id").alias("a"), F.count_distinct("transaction_id").alias("t"))
        .collect()
    )
    assert len(exact) == len(est)
    for r in exact:
        e = est[r.transaction_date]
        assert abs(e.accounts_est - r.a) <= 0.02 * r.a
        assert abs(e.transactions_est - r.t) <= 0.02 * r.t
