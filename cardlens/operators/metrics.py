"""Scorecard KPIs over the performance fact.

Every KPI is a ratio of two sums, so each report is one grouped aggregate
of a handful of sums (combined map-side before the shuffle) followed by an
exact half-up division.  Averages are never re-averaged: slices and period
totals are aggregated from fact rows.

KPIs (percentages and means over the rows of a group):

- total_applications: fact rows
- approval_rate_pct: rows with decision exactly 'approved' (2 places)
- activation_rate_pct: approved rows with an account, of approved rows (2)
- avg_credit_score: mean of non-null bureau scores (1)
- default_rate_pct: mean default flag times 100 (2)
- avg_spend_amount_30d / avg_payment_amount_30d: mean total over rows with
  an account (2)
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions.rounding import cents_from_double, half_up_ratio

DIMENSIONS = ["scorecard_version", "product", "channel", "segment"]
KPI_NAMES = [
    "total_applications",
    "approval_rate_pct",
    "activation_rate_pct",
    "avg_credit_score",
    "default_rate_pct",
    "avg_spend_amount_30d",
    "avg_payment_amount_30d",
]
VERSIONS = ["existing", "pilot"]


def kpi_sums() -> list[Column]:
    """The sums every KPI is built from, as aggregate expressions."""
    approved = F.col("decision") == "approved"
    active = F.col("activated_flag") == 1
    return [
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.coalesce(approved, F.lit(False))).alias("_approved"),
        F.sum(F.when(approved, F.col("activated_flag"))).alias("_approved_active"),
        F.sum("bureau_score").cast("decimal(38,0)").alias("_score_sum"),
        F.count("bureau_score").alias("_score_n"),
        F.sum("default_flag").cast("decimal(38,0)").alias("_default_sum"),
        F.count_if(F.coalesce(active, F.lit(False))).alias("_active"),
        F.sum(F.when(active, cents_from_double("txn_amount_30d"))).alias("_spend_cents"),
        F.sum(F.when(active, cents_from_double("pmt_amount_30d"))).alias("_pay_cents"),
    ]


def summed_again() -> list[Column]:
    """The same sums for larger groups, from rows that hold the sums of smaller ones."""
    names = ["_n", "_approved", "_approved_active", "_score_sum", "_score_n", "_default_sum", "_active", "_spend_cents", "_pay_cents"]
    return [F.sum(n).alias(n) for n in names]


def kpi_columns() -> list[Column]:
    """The seven KPIs from the columns ``kpi_sums`` produces."""
    n = F.col("_n")
    return [
        n.cast("bigint").alias("total_applications"),
        half_up_ratio(F.col("_approved") * 100, n, 2).alias("approval_rate_pct"),
        half_up_ratio(F.col("_approved_active") * 100, F.col("_approved"), 2).alias("activation_rate_pct"),
        half_up_ratio(F.col("_score_sum"), F.col("_score_n"), 1).alias("avg_credit_score"),
        half_up_ratio(F.col("_default_sum") * 100, n, 2).alias("default_rate_pct"),
        half_up_ratio(F.col("_spend_cents"), F.col("_active") * 100, 2).alias("avg_spend_amount_30d"),
        half_up_ratio(F.col("_pay_cents"), F.col("_active") * 100, 2).alias("avg_payment_amount_30d"),
    ]


def scorecard_comparison(fact: DataFrame) -> DataFrame:
    """KPIs per run date and observed (version, product, channel, segment); undefined KPIs stay null."""
    return (
        fact.groupBy(F.col("_run_date").alias("run_date"), *DIMENSIONS)
        .agg(*kpi_sums())
        .select("run_date", *DIMENSIONS, *kpi_columns())
    )


def ordered_report(report: DataFrame) -> DataFrame:
    """The comparison in export order: run date and the four dimensions ascending, nulls first."""
    return report.orderBy(*[F.col(c).asc_nulls_first() for c in ["run_date", *DIMENSIONS]])


def ordered_fact(fact: DataFrame) -> DataFrame:
    """The fact in export order: run date, then application id, ascending, nulls first."""
    return fact.orderBy(F.col("_run_date").asc_nulls_first(), F.col("application_id").asc_nulls_first())


def scorecard_metrics(fact: DataFrame, versions: list[str] | None = None) -> DataFrame:
    """One summary record per run date and version, even for a version without rows.

    Undefined activation, spend and payment KPIs are 0; undefined approval,
    score and default KPIs are null; an empty slice has count 0.
    """
    versions = versions or VERSIONS
    days = fact.select("_run_date").distinct()
    slots = days.select(
        F.col("_run_date").alias("run_date"),
        F.explode(F.array(*[F.lit(v) for v in versions])).alias("scorecard_version"),
    )
    agg = (
        fact.where(F.col("scorecard_version").isin(versions))
        .groupBy(F.col("_run_date").alias("run_date"), "scorecard_version")
        .agg(*kpi_sums())
        .select("run_date", "scorecard_version", *kpi_columns())
    )
    j = slots.join(agg, on=["run_date", "scorecard_version"], how="left")
    return j.select(
        "scorecard_version",
        "run_date",
        F.coalesce("total_applications", F.lit(0)).cast("bigint").alias("total_applications"),
        F.col("approval_rate_pct").alias("approval_rate"),
        F.coalesce("activation_rate_pct", F.lit(0.0)).alias("activation_rate"),
        F.col("avg_credit_score"),
        F.col("default_rate_pct").alias("default_rate"),
        F.coalesce("avg_spend_amount_30d", F.lit(0.0)).alias("avg_spend_amount"),
        F.coalesce("avg_payment_amount_30d", F.lit(0.0)).alias("avg_payment_amount"),
    )


def scorecard_slices(fact: DataFrame) -> DataFrame:
    """KPIs for all 16 subsets of the four dimensions per run date.

    Fact rows are summed once at the finest level; the subsets add up those sums.
    ``grouping_level`` marks dropped dimensions: 8 version, 4 product,
    2 channel, 1 segment; 0 is the full comparison and 15 the whole day.
    """
    sets = [[d for i, d in enumerate(DIMENSIONS) if not level & (8 >> i)] for level in range(16)]
    finest = fact.groupBy(F.col("_run_date").alias("run_date"), *DIMENSIONS).agg(*kpi_sums())
    agg = finest.groupingSets(
        [[F.col("run_date"), *[F.col(d) for d in s]] for s in sets],
        F.col("run_date"),
        *[F.col(d) for d in DIMENSIONS],
    ).agg(*summed_again(), F.grouping_id().alias("grouping_level"))
    return agg.select("run_date", *DIMENSIONS, *kpi_columns(), F.col("grouping_level").cast("bigint"))


def scorecard_side_by_side(report: DataFrame) -> DataFrame:
    """Pilot next to existing for every KPI and (product, channel, segment) slice.

    ``difference`` is pilot minus existing, exact on the rounded values.
    Rows of other version labels are ignored.
    """
    pairs = report.where(F.col("scorecard_version").isin(VERSIONS))
    long = pairs.select(
        "run_date",
        "product",
        "channel",
        "segment",
        "scorecard_version",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(k).alias("kpi"), F.col(k).cast("double").alias("value"))
                    for k in KPI_NAMES
                ]
            )
        ).alias("_k"),
    ).select("run_date", "product", "channel", "segment", "scorecard_version", "_k.kpi", "_k.value")
    wide = long.groupBy("run_date", "product", "channel", "segment", "kpi").agg(
        F.max(F.when(F.col("scorecard_version") == "existing", F.col("value"))).alias("existing"),
        F.max(F.when(F.col("scorecard_version") == "pilot", F.col("value"))).alias("pilot"),
    )
    exact = "decimal(38,4)"
    diff = (F.col("pilot").cast(exact) - F.col("existing").cast(exact)).cast("double")
    return wide.select(
        "run_date", "product", "channel", "segment", "kpi", "existing", "pilot", diff.alias("difference")
    )


def scorecard_period_summary(fact: DataFrame) -> DataFrame:
    """KPIs per scorecard version over every run date pooled, with the first and last run date."""
    return (
        fact.groupBy("scorecard_version")
        .agg(
            F.min("_run_date").alias("first_run_date"),
            F.max("_run_date").alias("last_run_date"),
            *kpi_sums(),
        )
        .select("scorecard_version", "first_run_date", "last_run_date", *kpi_columns())
    )


@dataclass(frozen=True)
class Metric:
    """A metric given as data: an aggregate SQL expression over fact columns."""

    name: str
    expression: str
    columns: tuple[str, ...] = field(default_factory=tuple)


def _ratio_sql(num: str, den: str, places: int) -> str:
    scale = 10 ** places
    n = f"CAST(({num}) AS DECIMAL(38,0))"
    d = f"NULLIF(CAST(({den}) AS DECIMAL(38,0)), 0)"
    return f"CAST(SIGN({n}) * ((ABS({n}) * {2 * scale} + {d}) DIV ({d} * 2)) AS DOUBLE) / {float(scale)}"


def _cents_sql(c: str) -> str:
    return f"CAST(ROUND({c} * 100, 0) AS DECIMAL(38,0))"


# The default metric list: the seven comparison KPIs as SQL aggregates.
DEFAULT_METRICS = [
    Metric("total_applications", "COUNT(*)", ()),
    Metric(
        "approval_rate_pct",
        _ratio_sql("COUNT_IF(decision = 'approved') * 100", "COUNT(*)", 2),
        ("decision",),
    ),
    Metric(
        "activation_rate_pct",
        _ratio_sql(
            "SUM(CASE WHEN decision = 'approved' THEN activated_flag END) * 100",
            "COUNT_IF(decision = 'approved')",
            2,
        ),
        ("decision", "activated_flag"),
    ),
    Metric("avg_credit_score", _ratio_sql("SUM(bureau_score)", "COUNT(bureau_score)", 1), ("bureau_score",)),
    Metric("default_rate_pct", _ratio_sql("SUM(default_flag) * 100", "COUNT(*)", 2), ("default_flag",)),
    Metric(
        "avg_spend_amount_30d",
        _ratio_sql(
            f"SUM(CASE WHEN activated_flag = 1 THEN {_cents_sql('txn_amount_30d')} END)",
            "COUNT_IF(activated_flag = 1) * 100",
            2,
        ),
        ("activated_flag", "txn_amount_30d"),
    ),
    Metric(
        "avg_payment_amount_30d",
        _ratio_sql(
            f"SUM(CASE WHEN activated_flag = 1 THEN {_cents_sql('pmt_amount_30d')} END)",
            "COUNT_IF(activated_flag = 1) * 100",
            2,
        ),
        ("activated_flag", "pmt_amount_30d"),
    ),
]


class MetricColumnError(ValueError):
    """A configured metric names a column that the fact does not have."""


def configured_metrics(fact: DataFrame, metrics: list[Metric] | None = None) -> DataFrame:
    """Evaluate metric definitions given as data, per run date and the four dimensions.

    Each metric's declared columns are checked against the fact first; a
    missing column fails the job with the metric's name before any work runs.
    """
    metrics = DEFAULT_METRICS if metrics is None else metrics
    have = set(fact.columns)
    for m in metrics:
        missing = [c for c in m.columns if c not in have]
        if missing:
            raise MetricColumnError(f"metric {m.name!r} reads columns the fact lacks: {missing}")
    groups = fact.groupBy(F.col("_run_date").alias("run_date"), *DIMENSIONS)
    aggs = {m.name: F.expr(m.expression).alias(m.name) for m in metrics}
    try:
        out = groups.agg(*aggs.values())
    except AnalysisException:
        for name, agg in aggs.items():  # find the one to blame
            try:
                groups.agg(agg)
            except AnalysisException as e:
                raise MetricColumnError(f"metric {name!r} can't be computed: {e}") from e
        raise
    if any(m.name == "total_applications" for m in metrics):
        out = out.withColumn("total_applications", F.col("total_applications").cast("bigint"))
    return out


@dataclass(frozen=True)
class SourceMetric:
    """A metric over a table of its own, joined to the fact on equal columns ``on``.

    ``per_key`` names SQL aggregates over the source rows that share a key.
    ``expression`` is a SQL aggregate of those values over a report group's keys,
    where ``n_rows`` is the number of the group's fact rows that hold the key.  So
    source rows are never repeated for each fact row.
    """

    name: str
    source: str
    on: tuple[str, ...]
    per_key: dict[str, str]
    expression: str


DEFAULT_SOURCE_METRICS = [
    SourceMetric(
        "avg_transaction_frequency",
        "clean_transactions",
        ("account_id",),
        {"n_spent": "COUNT(transaction_date)", "n_months": "COUNT(DISTINCT TRUNC(transaction_date, 'MONTH'))"},
        _ratio_sql("SUM(n_rows * n_spent)", "SUM(n_months)", 1),
    ),
    SourceMetric(
        "payment_consistency_rate",
        "clean_payments",
        ("account_id",),
        {"n_paid": "COUNT(*)", "n_on_time": "COUNT_IF(payment_status = 'on_time')"},
        _ratio_sql("SUM(n_rows * n_on_time) * 100", "SUM(n_rows * n_paid)", 2),
    ),
    SourceMetric(
        "delinquency_severity_score",
        "clean_delinquency",
        ("account_id",),
        {"days": "SUM(days_past_due)", "n_known": "COUNT(days_past_due)"},
        _ratio_sql("SUM(n_rows * days)", "SUM(n_rows * n_known)", 1),
    ),
]


def configured_report(
    fact: DataFrame,
    sources: dict[str, DataFrame],
    metrics: list[Metric] | None = None,
    source_metrics: list[SourceMetric] | None = None,
) -> DataFrame:
    """``configured_metrics`` with further metrics from ``sources``, null where a group has none of their rows.

    A metric that names an unknown table or column fails the job, by its name, before any work runs.
    """
    groups = ["run_date", *DIMENSIONS]
    report = configured_metrics(fact, metrics)
    names = [c for c in report.columns if c not in groups]
    for m in DEFAULT_SOURCE_METRICS if source_metrics is None else source_metrics:
        if m.source not in sources:
            raise MetricColumnError(f"metric {m.name!r} reads a table that does not exist: {m.source}")
        try:
            per_key = sources[m.source].groupBy(*m.on).agg(*[F.expr(e).alias(n) for n, e in m.per_key.items()])
            held = fact.groupBy(F.col("_run_date").alias("run_date"), *DIMENSIONS, *m.on).agg(F.count("*").alias("n_rows"))
            value = held.join(per_key, list(m.on)).groupBy(*groups).agg(F.expr(m.expression).alias(m.name))
        except AnalysisException as e:
            raise MetricColumnError(f"metric {m.name!r} can't be computed: {e}") from e
        report = report.unionByName(value, allowMissingColumns=True)
        names.append(m.name)
    # Each group has one value of each metric; grouping also matches null dimensions.
    return report.groupBy(*groups).agg(*[F.max(n).alias(n) for n in names])


@dataclass(frozen=True)
class JoinMetric:
    """A metric over pairs of fact and source rows that meet any ``condition``.

    ``condition`` is SQL over the two sides ``fact`` and ``source``; equalities in it decide how rows are brought together.
    ``expression`` is a SQL aggregate over the pairs, and ``without_pairs`` its value where a group has none.
    """

    name: str
    source: str
    condition: str
    expression: str
    without_pairs: int | None = None


DEFAULT_JOIN_METRICS = [
    JoinMetric(
        "avg_early_purchase",
        "clean_transactions",
        "fact.account_id = source.account_id "
        "AND source.transaction_date BETWEEN fact.activation_date AND DATE_ADD(fact.activation_date, 30)",
        _ratio_sql("SUM(CAST(CAST(ROUND(source.amount, 2) AS DECIMAL(38,2)) * 100 AS DECIMAL(38,0)))", "COUNT(source.amount) * 100", 2),
    ),
    JoinMetric(
        "n_below_threshold",
        "ref_scorecards",
        "fact.scorecard_version = source.scorecard_version AND fact.bureau_score < source.approval_threshold",
        "COUNT(*)",
        0,
    ),
]


def configured_join_metrics(fact: DataFrame, sources: dict[str, DataFrame], metrics: list[JoinMetric] | None = None) -> DataFrame:
    """Metrics whose definitions join the fact to ``sources`` on any condition, per run date and the four dimensions.

    Repeated rows count each time.  A metric that names an unknown table or column fails the job, by its name, before any work runs.
    """
    groups, left = ["run_date", *DIMENSIONS], fact.withColumn("run_date", F.col("_run_date")).alias("fact")
    metrics = DEFAULT_JOIN_METRICS if metrics is None else metrics
    report = fact.select(F.col("_run_date").alias("run_date"), *DIMENSIONS).distinct()
    for m in metrics:
        if m.source not in sources:
            raise MetricColumnError(f"metric {m.name!r} reads a table that does not exist: {m.source}")
        try:
            pairs = left.join(sources[m.source].alias("source"), F.expr(m.condition))
            value = pairs.groupBy(*[F.col(f"fact.{g}").alias(g) for g in groups]).agg(F.expr(m.expression).alias(m.name))
        except AnalysisException as e:
            raise MetricColumnError(f"metric {m.name!r} can't be computed: {e}") from e
        report = report.unionByName(value, allowMissingColumns=True)
    # Each group has one value of each metric; grouping also matches null dimensions.
    values = [F.max(m.name) if m.without_pairs is None else F.coalesce(F.max(m.name), F.lit(m.without_pairs)) for m in metrics]
    return report.groupBy(*groups).agg(*[v.alias(m.name) for v, m in zip(values, metrics)])


def _fact_accounts(fact: DataFrame) -> DataFrame:
    """Fact rows with an account, counted per report group and account."""
    return (
        fact.where(F.col("account_id").isNotNull())
        .groupBy(F.col("_run_date").alias("run_date"), *DIMENSIONS, "account_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )


def avg_transaction_frequency(fact: DataFrame, transactions: DataFrame) -> DataFrame:
    """Mean monthly transaction count of active account-months per report group (1 place).

    Transactions are counted per account and month first; a group then
    weighs each account's months by how many fact rows carry the account.
    """
    months = (
        transactions.where(F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("account_id", F.trunc("transaction_date", "month").alias("_month"))
        .agg(F.count(F.lit(1)).alias("_txns"))
        .groupBy("account_id")
        .agg(F.sum("_txns").alias("_txns"), F.count(F.lit(1)).alias("_months"))
    )
    j = _fact_accounts(fact).join(months, on="account_id", how="inner")
    return j.groupBy("run_date", *DIMENSIONS).agg(
        half_up_ratio(F.sum(F.col("_rows") * F.col("_txns")), F.sum("_months"), 1).alias(
            "avg_transaction_frequency"
        )
    )


def payment_consistency_rate(fact: DataFrame, payments: DataFrame) -> DataFrame:
    """Percent of joined payments whose status is exactly 'on_time', per report group (2 places)."""
    per = (
        payments.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("_pays"),
            F.count_if(F.coalesce(F.col("payment_status") == "on_time", F.lit(False))).alias("_on_time"),
        )
    )
    j = _fact_accounts(fact).join(per, on="account_id", how="inner")
    return j.groupBy("run_date", *DIMENSIONS).agg(
        half_up_ratio(
            F.sum(F.col("_rows") * F.col("_on_time")) * 100, F.sum(F.col("_rows") * F.col("_pays")), 2
        ).alias("payment_consistency_rate")
    )


def delinquency_severity_score(fact: DataFrame, delinquency: DataFrame) -> DataFrame:
    """Mean days past due of joined delinquency rows per report group (1 place)."""
    per = (
        delinquency.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.sum("days_past_due").alias("_dpd"), F.count("days_past_due").alias("_dpd_n"))
    )
    j = _fact_accounts(fact).join(per, on="account_id", how="inner")
    return j.groupBy("run_date", *DIMENSIONS).agg(
        half_up_ratio(
            F.sum(F.col("_rows") * F.col("_dpd")), F.sum(F.col("_rows") * F.col("_dpd_n")), 1
        ).alias("delinquency_severity_score")
    )
