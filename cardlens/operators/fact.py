"""The per-application performance fact.

For each run date the day's clean applications are joined to that day's
accounts, then to spend, payment and delinquency figures of those accounts.

Spend and payments are aggregated per account *before* any join: one row
per account carries its count, exact cent total and count of amounts.  A
corporate account that holds a large share of all transactions therefore
collapses to one row in the map-side partial aggregate, and the joins that
follow are one-to-one on account.  Delinquency is looked up row by row
(never aggregated), so k accounts with one snapshot each give k*k fact rows
and an account with two snapshots doubles its row, as the fact has always
behaved; ``application_performance_one_row`` gives one row per application.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.rounding import cents, cents_to_double, half_up_ratio

APP_COLUMNS = [
    "application_id", "scorecard_version", "decision", "bureau_score",
    "product", "channel", "segment",
]

FACT_COLUMNS = [
    *APP_COLUMNS,
    "account_id", "activation_date", "activated_flag",
    "txn_count_30d", "txn_amount_30d", "avg_txn_amount",
    "pmt_count_30d", "pmt_amount_30d", "avg_pmt_amount",
    "days_past_due", "default_flag", "payment_ratio", "activation_success",
    "_run_date",
]

DAY_APP = ["_run_date", "application_id"]


def join_accounts(apps: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each application of a run date with each account of the same run date naming it.

    Ids compare as exact text and null ids never match; an application
    without an account keeps one row with null account columns.
    """
    acc = accounts.select("_run_date", "application_id", "account_id", "activation_date")
    return apps.join(acc, on=DAY_APP, how="left")


def money_by_account(rows: DataFrame, id_col: str, amount_col: str = "amount") -> DataFrame:
    """Per account over clean rows of every run date: id count, exact cent total, amount count."""
    c = cents(amount_col)
    return (
        rows.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count(id_col).alias("n_ids"),
            F.sum(c).alias("total_cents"),
            F.count(c).alias("n_amounts"),
        )
    )


def money_summary(accounts: DataFrame, per_account: DataFrame, prefix: str) -> DataFrame:
    """Per run date and application over the day's accounts: count, total and mean.

    Null application ids form one group.  Each figure is 0 without matching
    rows; totals are exact cent sums, means exact and unrounded.
    """
    joined = accounts.select("_run_date", "application_id", "account_id").join(
        per_account, on="account_id", how="left"
    )
    return _finish_summary(joined, prefix)


def transaction_summary(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Spend per run date and application over its accounts' transactions of every run date."""
    return money_summary(accounts, money_by_account(transactions, "transaction_id"), "txn")


def payment_summary(accounts: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments per run date and application over its accounts' payments of every run date."""
    return money_summary(accounts, money_by_account(payments, "payment_id"), "pmt")


def delinquency_summary(accounts: DataFrame, delinquency: DataFrame) -> DataFrame:
    """Each account of a run date with each of its delinquency rows of any run date.

    Nulls become 0, and an account without a row gets one row of zeros.
    """
    d = delinquency.select("account_id", "days_past_due", "default_flag")
    return accounts.select("_run_date", "application_id", "account_id").join(
        d, on="account_id", how="left"
    ).select(
        "_run_date",
        "application_id",
        "account_id",
        F.coalesce("days_past_due", F.lit(0)).cast("bigint").alias("days_past_due"),
        F.coalesce("default_flag", F.lit(0)).cast("bigint").alias("default_flag"),
    )


def payment_ratio_column(txn_cents: Column, pmt_cents: Column) -> Column:
    """Payments over spend, half-up to 3 places, when both are above 0; else 0."""
    return F.when(
        (txn_cents > 0) & (pmt_cents > 0), half_up_ratio(pmt_cents, txn_cents, 3)
    ).otherwise(F.lit(0.0))


def assemble_fact(
    apps: DataFrame,
    accounts: DataFrame,
    txn_summary: DataFrame,
    pmt_summary: DataFrame | None,
    delinquency_rows: DataFrame,
) -> DataFrame:
    """Join applications, accounts and summaries into fact rows.

    Without ``pmt_summary``, ``txn_summary`` has the payment columns too.
    ``delinquency_rows`` has ``_run_date``, ``application_id``,
    ``days_past_due`` and ``default_flag`` and is joined on the application,
    so each of its rows multiplies the fact rows of that application.
    """
    base = join_accounts(apps.select(*APP_COLUMNS, "_run_date"), accounts)
    delinq = delinquency_rows.select(*DAY_APP, "days_past_due", "default_flag")
    joined = base.join(txn_summary, on=DAY_APP, how="left")
    if pmt_summary is not None:
        joined = joined.join(pmt_summary, on=DAY_APP, how="left")
    joined = joined.join(delinq, on=DAY_APP, how="left")
    zero_cents = F.lit(0).cast("decimal(38,0)")
    txn_c = F.coalesce(F.col("_txn_cents"), zero_cents)
    pmt_c = F.coalesce(F.col("_pmt_cents"), zero_cents)
    activated = F.col("account_id").isNotNull()
    cols = [
        *APP_COLUMNS,
        "account_id",
        "activation_date",
        F.when(activated, 1).otherwise(0).cast("bigint").alias("activated_flag"),
        F.coalesce("txn_count_30d", F.lit(0)).cast("bigint").alias("txn_count_30d"),
        F.coalesce("txn_amount_30d", F.lit(0.0)).alias("txn_amount_30d"),
        F.coalesce("avg_txn_amount", F.lit(0.0)).alias("avg_txn_amount"),
        F.coalesce("pmt_count_30d", F.lit(0)).cast("bigint").alias("pmt_count_30d"),
        F.coalesce("pmt_amount_30d", F.lit(0.0)).alias("pmt_amount_30d"),
        F.coalesce("avg_pmt_amount", F.lit(0.0)).alias("avg_pmt_amount"),
        F.coalesce("days_past_due", F.lit(0)).cast("bigint").alias("days_past_due"),
        F.coalesce("default_flag", F.lit(0)).cast("bigint").alias("default_flag"),
        payment_ratio_column(txn_c, pmt_c).alias("payment_ratio"),
        F.when(activated & (F.col("decision") == "approved"), 1)
        .otherwise(0)
        .cast("bigint")
        .alias("activation_success"),
        "_run_date",
    ]
    return joined.select(*cols)


def application_performance(
    apps: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    payments: DataFrame,
    delinquency: DataFrame,
) -> DataFrame:
    """The 21-column fact for every run date present in the clean applications."""
    return assemble_fact(
        apps,
        accounts,
        transaction_summary(accounts, transactions),
        payment_summary(accounts, payments),
        delinquency_summary(accounts, delinquency),
    )


def application_performance_from_totals(apps: DataFrame, accounts: DataFrame, totals: DataFrame) -> DataFrame:
    """``application_performance`` from stored totals per account instead of all transactions, payments and snapshots.

    ``totals`` has for each account the counts ``<txn|pmt>_ids`` and ``_amounts``, the sums ``_cents`` and its delinquency ``snapshots``.
    """

    def money(prefix: str) -> DataFrame:
        names = {f"{prefix}_ids": "n_ids", f"{prefix}_cents": "total_cents", f"{prefix}_amounts": "n_amounts"}
        return money_summary(accounts, totals.select("account_id", *[F.col(c).alias(n) for c, n in names.items()]), prefix)

    snapshots = totals.select("account_id", F.inline("snapshots")).drop("_run_date")
    return assemble_fact(apps, accounts, money("txn"), money("pmt"), delinquency_summary(accounts, snapshots))


def _money_deltas(rows: DataFrame, key: list[str], id_col: str) -> DataFrame:
    """Per account and run date, the change in (id count, cents, amount count) as of that date.

    Each key's clean rows are its versions, one per delivery run date.  A
    version counts from its run date until the key's next version, so it
    adds its figures at its own run date and removes them at the next one.
    Versions per key are bounded by the number of run dates.
    """
    c = cents("amount")
    w = Window.partitionBy(*key).orderBy("_run_date")
    v = rows.select(
        "account_id",
        "_run_date",
        F.when(F.col(id_col).isNotNull(), 1).otherwise(0).alias("n"),
        c.alias("c"),
        F.when(c.isNotNull(), 1).otherwise(0).alias("m"),
        F.lead("_run_date").over(w).alias("_until"),
    ).where(F.col("account_id").isNotNull())
    start = v.select("account_id", F.col("_run_date").alias("_at"), "n", "c", "m")
    stop = v.where(F.col("_until").isNotNull()).select(
        "account_id", F.col("_until").alias("_at"), (-F.col("n")).alias("n"), (-F.col("c")).alias("c"), (-F.col("m")).alias("m")
    )
    return (
        start.unionByName(stop)
        .groupBy("account_id", "_at")
        .agg(F.sum("n").alias("n"), F.sum("c").alias("c"), F.sum("m").alias("m"))
    )


def _timeline(deltas: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """Running totals per account with the interval [_at, _next) each one holds for.

    ``names`` gives the columns to add up their new names.  Several changes of an account at
    the same ``_at`` are fine: all but the last one get an empty interval.
    """
    names = names or {"n": "n_ids", "c": "total_cents", "m": "n_amounts"}
    w = Window.partitionBy("account_id").orderBy("_at")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return deltas.select(
        "account_id",
        "_at",
        F.lead("_at").over(w).alias("_next"),
        *[F.sum(c).over(running).alias(n) for c, n in names.items()],
    )


def _as_of_join(accounts: DataFrame, intervals: DataFrame, cols: list[str], at: str = "_run_date") -> DataFrame:
    """Each account row with the interval of its account that holds at its ``at`` column (the run date).

    Intervals of one account do not overlap, so every account row meets at
    most one interval; the join never emits pairs beyond that.
    """
    a = accounts.select(*dict.fromkeys(["_run_date", "application_id", "account_id", at])).alias("a")
    t = intervals.alias("t")
    cond = (
        (F.col("a.account_id") == F.col("t.account_id"))
        & (F.col("t._at") <= F.col(f"a.{at}"))
        & (F.col("t._next").isNull() | (F.col("t._next") > F.col(f"a.{at}")))
    )
    return a.join(t, cond, "left").select(
        "a._run_date", "a.application_id", "a.account_id", *[F.col(f"t.{c}") for c in cols]
    )


def application_performance_as_of(
    apps: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    payments: DataFrame,
    delinquency: DataFrame,
) -> DataFrame:
    """The fact with history as of each run date.

    For run date d only transactions, payments and delinquency delivered on
    run dates up to d count, and of those only the latest delivery per key,
    so a re-delivered transaction counts once and an account has at most one
    delinquency row.  Figures are kept as per-account running totals over
    delivery dates and looked up as of d, never by pairing rows.
    """
    money_cols = ["n_ids", "total_cents", "n_amounts"]
    txn = _as_of_join(accounts, _timeline(_money_deltas(transactions, ["transaction_id"], "transaction_id")), money_cols)
    pmt = _as_of_join(accounts, _timeline(_money_deltas(payments, ["payment_id"], "payment_id")), money_cols)
    w = Window.partitionBy("account_id").orderBy("_run_date")
    dlq = delinquency.where(F.col("account_id").isNotNull()).select(
        "account_id",
        F.col("_run_date").alias("_at"),
        F.lead("_run_date").over(w).alias("_next"),
        "days_past_due",
        "default_flag",
    )
    delinq_rows = _as_of_join(accounts, dlq, ["days_past_due", "default_flag"])
    return assemble_fact(
        apps,
        accounts,
        _finish_summary(txn, "txn"),
        _finish_summary(pmt, "pmt"),
        delinq_rows,
    )


def application_performance_by_load(
    apps: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    payments: DataFrame,
    delinquency: DataFrame,
    last_loads: DataFrame,
    settled: DataFrame | None = None,
) -> DataFrame:
    """The fact of each run date as it stood after that date's last load.

    ``last_loads`` gives each ``_run_date`` the number of its last load (``_load``).
    ``transactions``, ``payments`` and ``delinquency`` hold the latest row per run
    date, key and load, with the load's number.  Of later loads nothing counts, and of
    the others the latest row of each run date and key; spend and payments are looked
    up in per-account running totals.

    ``settled`` has what whole run dates add to each account (``plans.totals.DAY_FIGURES``), with the
    load from which that counts; the rows of those run dates are not needed then.
    """
    cut = accounts.join(last_loads, "_run_date")
    money = [f"{prefix}_{c}" for prefix in ("txn", "pmt") for c in ("ids", "cents", "amounts")]
    deltas = []
    for prefix, rows, key in (("txn", transactions, "transaction_id"), ("pmt", payments, "payment_id")):
        versions = rows.withColumn("_day", F.col("_run_date")).withColumn("_run_date", F.col("_load"))
        names = {"n": f"{prefix}_ids", "c": f"{prefix}_cents", "m": f"{prefix}_amounts"}
        deltas.append(_money_deltas(versions, ["_day", key], key).withColumnsRenamed(names))
    until = F.lead("_load").over(Window.partitionBy("_run_date", "account_id").orderBy("_load"))
    snapshots = delinquency.where(F.col("account_id").isNotNull()).select(
        "account_id", F.col("_load").alias("_at"), until.alias("_next"), "days_past_due", "default_flag"
    )
    if settled is not None:
        at = F.col("_load").alias("_at")
        deltas.append(settled.where("txn_rows > 0 or pmt_rows > 0").select("account_id", at, *money))
        whole = settled.where("n_snapshots > 0").select("account_id", at, F.lit(None).cast("int").alias("_next"), "days_past_due", "default_flag")
        snapshots = snapshots.unionByName(whole)
    totals = _timeline(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), deltas), {c: c for c in money})
    sums = _as_of_join(cut, totals, money, "_load").groupBy(*DAY_APP).agg(*[F.sum(c).alias(c) for c in money])
    summary = sums.select(*DAY_APP, *_summary_columns("txn", *money[:3]), *_summary_columns("pmt", *money[3:]))
    return assemble_fact(apps, accounts, summary, None, _as_of_join(cut, snapshots, ["days_past_due", "default_flag"], "_load"))


def _finish_summary(joined: DataFrame, prefix: str) -> DataFrame:
    agg = joined.groupBy(*DAY_APP).agg(
        F.sum("n_ids").alias("n"), F.sum("total_cents").alias("c"), F.sum("n_amounts").alias("m")
    )
    return agg.select(*DAY_APP, *_summary_columns(prefix, "n", "c", "m"))


def _summary_columns(prefix: str, n: str, c: str, m: str) -> list[Column]:
    """Count, total, mean and exact cents from the summed id count, cents and amount count."""
    total_cents = F.coalesce(F.col(c), F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)")
    mean = F.when(
        F.col(m) > 0, total_cents.cast("double") / (F.col(m) * F.lit(100.0))
    ).otherwise(F.lit(0.0))
    return [
        F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(f"{prefix}_count_30d"),
        cents_to_double(total_cents).alias(f"{prefix}_amount_30d"),
        mean.alias(f"avg_{prefix}_amount"),
        total_cents.alias(f"_{prefix}_cents"),
    ]


def application_performance_window(
    apps: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    payments: DataFrame,
    delinquency: DataFrame,
    window_days: int = 30,
) -> DataFrame:
    """The fact counting only spend and payments dated within ``window_days`` up to each run date.

    Rows with null or out-of-window dates are removed before the join, so
    affected applications get zero counts and sums.  Spend is first summed
    per account and calendar day, so each account row of a run date meets at
    most ``window_days + 1`` daily totals however busy the account is.
    """

    def summary(rows: DataFrame, id_col: str, date_col: str, prefix: str) -> DataFrame:
        c = cents("amount")
        daily = (
            rows.where(F.col("account_id").isNotNull() & F.col(date_col).isNotNull())
            .groupBy("account_id", F.col(date_col).alias("_d"))
            .agg(F.count(id_col).alias("n_ids"), F.sum(c).alias("total_cents"), F.count(c).alias("n_amounts"))
        )
        acc = accounts.select("_run_date", "application_id", "account_id").alias("a")
        joined = acc.join(
            daily.alias("r"),
            (F.col("a.account_id") == F.col("r.account_id"))
            & (F.col("r._d") >= F.date_sub(F.col("a._run_date"), window_days))
            & (F.col("r._d") <= F.col("a._run_date")),
            "left",
        ).select("a._run_date", "a.application_id", "r.n_ids", "r.total_cents", "r.n_amounts")
        return _finish_summary(joined, prefix)

    return assemble_fact(
        apps,
        accounts,
        summary(transactions, "transaction_id", "transaction_date", "txn"),
        summary(payments, "payment_id", "payment_date", "pmt"),
        delinquency_summary(accounts, delinquency),
    )


def application_performance_one_row(
    apps: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    payments: DataFrame,
    delinquency: DataFrame,
) -> DataFrame:
    """The fact with exactly one row per application and run date.

    An application's account is its earliest-activated account of the day
    (nulls last), then the smallest account id; its figures use that account
    alone, and delinquency is the greatest days past due and default flag
    among the account's rows of any run date (0 when none).
    """
    acc = accounts.where(F.col("application_id").isNotNull())
    first = acc.groupBy("_run_date", "application_id").agg(
        F.min(
            F.struct(
                F.col("activation_date").isNull().alias("_nulls_last"),
                F.col("activation_date"),
                F.col("account_id").isNull().alias("_id_nulls_last"),
                F.col("account_id"),
            )
        ).alias("_a")
    ).select("_run_date", "application_id", "_a.account_id", "_a.activation_date")
    worst = (
        delinquency.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.max("days_past_due").alias("days_past_due"), F.max("default_flag").alias("default_flag"))
    )
    delinq_rows = first.join(worst, on="account_id", how="left").select(
        "_run_date", "application_id", "days_past_due", "default_flag"
    )
    return assemble_fact(
        apps,
        first,
        transaction_summary(first, transactions),
        payment_summary(first, payments),
        delinq_rows,
    )


def fill_defaults_view(fact: DataFrame) -> DataFrame:
    """The fact's keys with its eight behaviour and risk columns (never null)."""
    return fact.select(
        "_run_date", "application_id", "account_id",
        "txn_count_30d", "txn_amount_30d", "avg_txn_amount",
        "pmt_count_30d", "pmt_amount_30d", "avg_pmt_amount",
        "days_past_due", "default_flag",
    )


def activation_flags(apps: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per join_accounts row: whether an account was opened, and whether it followed an approval."""
    j = join_accounts(apps.select("_run_date", "application_id", "decision"), accounts)
    activated = F.col("account_id").isNotNull()
    return j.select(
        "_run_date",
        "application_id",
        "decision",
        "account_id",
        F.when(activated, 1).otherwise(0).cast("bigint").alias("activated_flag"),
        F.when(activated & (F.col("decision") == "approved"), 1).otherwise(0).cast("bigint").alias("activation_success"),
    )


def payment_ratio(accounts: DataFrame, transactions: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments over spend per run date and application with spend figures."""
    t = transaction_summary(accounts, transactions)
    p = payment_summary(accounts, payments).select(*DAY_APP, "pmt_amount_30d", "_pmt_cents")
    # null application ids form one group on both sides, so match them null-safely
    cond = (t["_run_date"] == p["_run_date"]) & t["application_id"].eqNullSafe(p["application_id"])
    j = t.join(p, cond, how="left").select(t["_run_date"], t["application_id"], t["txn_amount_30d"], t["_txn_cents"], p["pmt_amount_30d"], p["_pmt_cents"])
    zero = F.lit(0).cast("decimal(38,0)")
    pc = F.coalesce(F.col("_pmt_cents"), zero)
    return j.select(
        *DAY_APP,
        "txn_amount_30d",
        F.coalesce("pmt_amount_30d", F.lit(0.0)).alias("pmt_amount_30d"),
        payment_ratio_column(F.col("_txn_cents"), pc).alias("payment_ratio"),
    )


def fact_row_inflation(fact: DataFrame) -> DataFrame:
    """Applications that the fact repeats within a run date, with row and account counts."""
    return (
        fact.groupBy(*DAY_APP)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("account_id").alias("n_accounts"))
        .where(F.col("n_rows") > 1)
        .select(*DAY_APP, "n_rows", F.col("n_accounts").cast("bigint"))
    )
