"""One job per report or table: each takes a SparkSession and the folder of input tables.

These are the entry points a scheduler calls.  Jobs that only read return a
lazy DataFrame; jobs that write put their tables under the session's shared
checkpoint folder (see ``cardlens.session.workspace``) and return a summary.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.text import lenient_int, lenient_real
from cardlens.operators import fact as fact_ops
from cardlens.operators import metrics as metric_ops
from cardlens.operators import scorecard_analysis as analysis
from cardlens.operators import scorecard_inference as inference
from cardlens.operators.clean import filter_run_date as _filter_run_date
from cardlens.operators.dedup import dedup_latest as _dedup_latest
from cardlens.operators.lineage import stamp_feed
from cardlens.plans.layers import table_exists
from cardlens.plans.tables import FeedTables
from cardlens.sources.feeds import FEEDS


# --- raw feed handling -------------------------------------------------------

def cast_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Raw transaction amounts beside their lenient numeric value."""
    t = FeedTables(spark, root).feed("transactions")
    return t.select(
        "transaction_id",
        "batch_id",
        F.col("amount").alias("amount_raw"),
        lenient_real("amount").alias("amount"),
    )


def stamp_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Delivered transactions stamped with run date, source file, ingest time and batch."""
    return stamp_feed(FeedTables(spark, root).feed("transactions"), "transactions")


def dedup_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest delivered transaction per (drop date, transaction id), raw columns unchanged."""
    t = FeedTables(spark, root).feed("transactions")
    spec = FEEDS["transactions"]
    return _dedup_latest(t, spec.key, spec.tie_breakers)


def filter_run_date(spark: SparkSession, root: str, run_date=None, version: str | None = None) -> DataFrame:
    """Clean applications of one run date (default: the latest drop), optionally one version."""
    tables = FeedTables(spark, root)
    apps = tables.applications
    if run_date is None:
        run_date = _latest_drop_date(tables)
    return _filter_run_date(apps, run_date, version)


def _latest_drop_date(tables: FeedTables) -> _dt.date:
    row = tables.table("drop_files").agg(F.max("drop_date").alias("d")).first()
    return _dt.date.fromisoformat(row["d"])


# --- clean layer ----------------------------------------------------------------

def clean_applications(spark: SparkSession, root: str) -> DataFrame:
    """Typed, latest-wins applications per run date."""
    return FeedTables(spark, root).applications


def clean_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Latest-wins accounts per run date with typed activation dates."""
    return FeedTables(spark, root).accounts


def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Latest-wins card transactions per run date with typed dates and amounts."""
    return FeedTables(spark, root).transactions


def clean_payments(spark: SparkSession, root: str) -> DataFrame:
    """Latest-wins payments per run date, keeping payment status."""
    return FeedTables(spark, root).payments


def clean_delinquency(spark: SparkSession, root: str) -> DataFrame:
    """Latest-wins delinquency snapshot per account and run date."""
    return FeedTables(spark, root).delinquency


# --- fact --------------------------------------------------------------------------

def join_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Each run date's applications with that run date's accounts."""
    t = FeedTables(spark, root)
    return fact_ops.join_accounts(
        t.applications.select("_run_date", "application_id"), t.accounts
    ).select("_run_date", "application_id", "account_id", "activation_date")


def transaction_summary(spark: SparkSession, root: str) -> DataFrame:
    """Spend count, total and mean per run date and application."""
    t = FeedTables(spark, root)
    return fact_ops.transaction_summary(t.accounts, t.transactions).drop("_txn_cents")


def payment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Payment count, total and mean per run date and application."""
    t = FeedTables(spark, root)
    return fact_ops.payment_summary(t.accounts, t.payments).drop("_pmt_cents")


def delinquency_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each account of a run date with its delinquency rows, zero when none."""
    t = FeedTables(spark, root)
    return fact_ops.delinquency_summary(t.accounts, t.delinquency)


def application_performance(spark: SparkSession, root: str) -> DataFrame:
    """The per-application performance fact for every run date."""
    return FeedTables(spark, root).fact


def fill_defaults(spark: SparkSession, root: str) -> DataFrame:
    """The fact's behaviour and risk columns, zero for unmatched applications."""
    return fact_ops.fill_defaults_view(FeedTables(spark, root).fact)


def activation_flags(spark: SparkSession, root: str) -> DataFrame:
    """Account-opened and opened-after-approval flags per application and account."""
    t = FeedTables(spark, root)
    return fact_ops.activation_flags(t.applications, t.accounts)


def payment_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Payments over spend per run date and application."""
    t = FeedTables(spark, root)
    return fact_ops.payment_ratio(t.accounts, t.transactions, t.payments)


def application_performance_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The fact with history as of each run date."""
    return fact_ops.application_performance_as_of(*FeedTables(spark, root).clean_inputs)


def application_performance_window_30d(spark: SparkSession, root: str) -> DataFrame:
    """The fact counting spend and payments dated within 30 days up to the run date."""
    return fact_ops.application_performance_window(*FeedTables(spark, root).clean_inputs, window_days=30)


def application_performance_one_row(spark: SparkSession, root: str) -> DataFrame:
    """The fact with one row per application and run date."""
    return fact_ops.application_performance_one_row(*FeedTables(spark, root).clean_inputs)


def fact_row_inflation(spark: SparkSession, root: str) -> DataFrame:
    """Applications that the fact repeats, with row and account counts."""
    return fact_ops.fact_row_inflation(FeedTables(spark, root).fact)


# --- reports -------------------------------------------------------------------------

def scorecard_comparison(spark: SparkSession, root: str) -> DataFrame:
    """KPIs per run date, scorecard version, product, channel and segment."""
    return metric_ops.scorecard_comparison(FeedTables(spark, root).fact)


def ordered_output(spark: SparkSession, root: str) -> DataFrame:
    """The comparison report in its export order."""
    return metric_ops.ordered_report(scorecard_comparison(spark, root))


def scorecard_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One KPI record per run date and scorecard version."""
    return metric_ops.scorecard_metrics(FeedTables(spark, root).fact)


def configured_metrics(spark: SparkSession, root: str, metrics=None) -> DataFrame:
    """Metric definitions given as data, evaluated per report group."""
    return metric_ops.configured_metrics(FeedTables(spark, root).fact, metrics)


def scorecard_slices(spark: SparkSession, root: str) -> DataFrame:
    """KPIs for every subset of the four report dimensions."""
    return metric_ops.scorecard_slices(FeedTables(spark, root).fact)


def scorecard_side_by_side(spark: SparkSession, root: str) -> DataFrame:
    """Pilot beside existing for each KPI and slice."""
    return metric_ops.scorecard_side_by_side(scorecard_comparison(spark, root))


def scorecard_period_summary(spark: SparkSession, root: str) -> DataFrame:
    """KPIs per scorecard version over the whole period."""
    return metric_ops.scorecard_period_summary(FeedTables(spark, root).fact)


def avg_transaction_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Mean monthly transactions of active account-months per report group."""
    t = FeedTables(spark, root)
    return metric_ops.avg_transaction_frequency(t.fact, t.transactions)


def payment_consistency_rate(spark: SparkSession, root: str) -> DataFrame:
    """Percent of payments made on time per report group."""
    t = FeedTables(spark, root)
    return metric_ops.payment_consistency_rate(t.fact, t.payments)


def delinquency_severity_score(spark: SparkSession, root: str) -> DataFrame:
    """Mean days past due per report group."""
    t = FeedTables(spark, root)
    return metric_ops.delinquency_severity_score(t.fact, t.delinquency)


def configured_report(spark: SparkSession, root: str, metrics=None, source_metrics=None) -> DataFrame:
    """The comparison report with metrics given as data, some from tables of their own."""
    t = FeedTables(spark, root)
    sources = {spec.clean_table: t.clean(f) for f, spec in FEEDS.items()}
    return metric_ops.configured_report(t.fact, sources, metrics, source_metrics)


def configured_join_metrics(spark: SparkSession, root: str, metrics=None) -> DataFrame:
    """Metrics given as data that join the fact to a clean or reference table on any condition."""
    t = FeedTables(spark, root)
    sources = {spec.clean_table: t.clean(f) for f, spec in FEEDS.items()} | _refs(t)
    return metric_ops.configured_join_metrics(t.fact, sources, metrics)


def score_band_comparison(spark: SparkSession, root: str, width: int = 50) -> DataFrame:
    """Approval, activation and default rates per bureau-score band and version."""
    return analysis.score_band_comparison(FeedTables(spark, root).fact, width)


def approval_threshold_check(spark: SparkSession, root: str) -> DataFrame:
    """Share of approved applications below their scorecard's threshold."""
    t = FeedTables(spark, root)
    return analysis.approval_threshold_check(t.applications, t.table("ref_scorecards"))


def target_attainment(spark: SparkSession, root: str) -> DataFrame:
    """Approval and default rates beside their targets."""
    t = FeedTables(spark, root)
    return analysis.target_attainment(t.fact, t.table("ref_scorecards"), t.table("ref_segments"))


def delinquency_roll_rates(spark: SparkSession, root: str) -> DataFrame:
    """Moves of accounts between days-past-due levels."""
    return analysis.delinquency_roll_rates(FeedTables(spark, root).delinquency)


def score_discrimination(spark: SparkSession, root: str) -> DataFrame:
    """How well the bureau score separates defaulting from good accounts."""
    return analysis.score_discrimination(application_performance_one_row(spark, root))


def scorecard_significance(spark: SparkSession, root: str) -> DataFrame:
    """Differences of the two scorecards' rates, tested against chance."""
    return analysis.scorecard_significance(application_performance_one_row(spark, root))


def scorecard_like_for_like(spark: SparkSession, root: str) -> DataFrame:
    """The scorecards' rates as if both had received the same mix of applicants."""
    return inference.scorecard_like_for_like(application_performance_one_row(spark, root))


def spend_payment_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Confidence intervals of mean spend and payments per scorecard."""
    return inference.spend_payment_intervals(application_performance_one_row(spark, root))


def kpi_change_points(spark: SparkSession, root: str) -> DataFrame:
    """The run date on which each scorecard's approval, activation or default rate changed."""
    return inference.kpi_change_points(application_performance_one_row(spark, root))


def default_survival(spark: SparkSession, root: str) -> DataFrame:
    """How soon after activation accounts default under each scorecard."""
    return inference.default_survival(application_performance_one_row(spark, root), FeedTables(spark, root).delinquency)


def scorecard_swap_set(spark: SparkSession, root: str) -> DataFrame:
    """Applications that only one scorecard's threshold would accept, and how they performed."""
    scorecards = FeedTables(spark, root).table("ref_scorecards")
    return inference.scorecard_swap_set(application_performance_one_row(spark, root), scorecards)


def payment_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Payments matched to each account's oldest unpaid purchases."""
    from cardlens.operators.allocation import payment_allocation as _allocate

    t = FeedTables(spark, root)
    return _allocate(t.transactions, t.payments)


def active_account_overlap(spark: SparkSession, root: str, pairs=None) -> DataFrame:
    """Accounts active in either and both of two periods (default: every two weeks), from summaries stored per day."""
    from cardlens.operators import activity

    path = _warehouse(spark, "activity").path("daily_activity")
    activity.daily_activity(FeedTables(spark, root).transactions).write.parquet(path)
    days = spark.read.parquet(path)
    found = activity.active_account_overlap(days, activity.pairs_of_weeks(days) if pairs is None else pairs)
    return found.withColumnsRenamed({"first_start": "first_week", "second_start": "second_week"})


def report_revisions(spark: SparkSession, root: str) -> DataFrame:
    """KPIs that later deliveries changed since each run date's first report."""
    from cardlens.plans.daily import first_reports

    return analysis.report_revisions(first_reports(spark, root), scorecard_comparison(spark, root))


# --- data quality --------------------------------------------------------------------

def _quality_inputs(spark: SparkSession, root: str):
    from cardlens.operators.quality import load_rules

    t = FeedTables(spark, root)
    feeds = {f: t.feed(f) for f in FEEDS}
    return t, feeds, t.table("drop_files"), load_rules(t.table("quality_rules"))


def dq_suite(spark: SparkSession, root: str) -> DataFrame:
    """Every quality check of every load, in the fixed check order."""
    from cardlens.operators.quality import quality_results

    _, feeds, files, rules = _quality_inputs(spark, root)
    return quality_results(feeds, files, rules)


def _checks_of(*kinds: str, doc: str):
    """A job that runs one kind of quality check on every file."""

    def run(spark: SparkSession, root: str) -> DataFrame:
        from cardlens.operators.quality import VALUE_RULES, quality_checks

        t, feeds, files, rules = _quality_inputs(spark, root)
        return quality_checks(feeds if set(kinds) & set(VALUE_RULES) else {}, files, rules, kinds).drop("position")

    run.__doc__ = doc
    return run


dq_file_exists = _checks_of("file_exists", doc="Feeds whose file is missing or empty in a load.")
dq_table_in_schema = _checks_of("table_in_schema", doc="Expected feeds that the rule set does not describe.")
dq_required_columns = _checks_of("required", doc="Required columns each delivered file's header lacks.")
dq_extra_columns = _checks_of("extra", doc="Header columns of each file that no rule requires.")
dq_enum = _checks_of("enum", doc="Rows outside each enum rule's allowed set, per file.")
dq_range = _checks_of("range", doc="Rows outside each range rule's inclusive bounds, per file.")
dq_non_negative = _checks_of("non_negative", doc="Rows with a negative or unreadable value, per file.")
dq_date_format = _checks_of("date", doc="Rows whose date text is not a valid calendar date, per file.")
dq_duplicate_ids = _checks_of("dup_id", doc="Rows whose identifier repeats within the same file.")


def dq_samples(spark: SparkSession, root: str) -> DataFrame:
    """The offending values behind each failing value check."""
    from cardlens.operators.quality import offending_values

    _, feeds, files, rules = _quality_inputs(spark, root)
    return offending_values(feeds, files, rules)


def dq_trend(spark: SparkSession, root: str) -> DataFrame:
    """Quality failures per drop date, feed and check over all loads."""
    from cardlens.operators.quality import quality_trend

    return quality_trend(dq_suite(spark, root))


# --- audit and diagnostics ------------------------------------------------------------

def run_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every load's run from its start and end events."""
    from cardlens.operators.audit import run_ledger as _ledger

    return _ledger(FeedTables(spark, root).table("run_events"))


def load_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows staged per load and staging table, before deduplication."""
    from cardlens.operators.audit import load_stats as _stats

    t = FeedTables(spark, root)
    return _stats({f: t.feed(f) for f in FEEDS}, t.table("drop_files"))


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every load's delivered rows: kept, repeated, or replaced by another load."""
    from cardlens.operators.audit import load_reconciliation as _reconcile

    t = FeedTables(spark, root)
    return reduce(DataFrame.unionByName, [_reconcile(t.feed(f), f) for f in FEEDS])


def late_loads(spark: SparkSession, root: str) -> DataFrame:
    """Loads delivered after their drop date, with lateness and contents."""
    from cardlens.operators.audit import late_loads as _late

    t = FeedTables(spark, root)
    return _late(t.table("drop_files"), {f: t.feed(f) for f in FEEDS})


def evolve_schema(spark: SparkSession, root: str) -> DataFrame:
    """Each staging table's column list as header columns appear over time."""
    from cardlens.operators.audit import evolve_schema as _evolve
    from cardlens.operators.quality import required_columns, load_rules

    t = FeedTables(spark, root)
    req = required_columns(load_rules(t.table("quality_rules")))
    return _evolve(t.table("drop_files"), req)


def redelivered_keys(spark: SparkSession, root: str) -> DataFrame:
    """Transactions re-delivered within a drop date, and whether they changed."""
    from cardlens.operators.audit import redelivered_keys as _redelivered

    return _redelivered(FeedTables(spark, root).feed("transactions"))


def referential_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows whose parent key is absent, per run date and relation."""
    from cardlens.operators.diagnostics import referential_orphans as _orphans

    return _orphans(*FeedTables(spark, root).clean_inputs)


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate bureau-score percentiles per run date and version."""
    from cardlens.operators.diagnostics import approx_score_quantiles as _q

    return _q(FeedTables(spark, root).applications)


def approx_distinct_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct accounts and transactions per transaction date."""
    from cardlens.operators.diagnostics import approx_distinct_accounts as _d

    return _d(FeedTables(spark, root).transactions)


def _refs(t: FeedTables) -> dict[str, DataFrame]:
    from cardlens.operators.dimensions import DIMENSIONS as REFS

    return {d.table: t.table(d.table) for d in REFS}


def enrich_performance(spark: SparkSession, root: str) -> DataFrame:
    """The fact with product, channel, segment and scorecard attributes."""
    from cardlens.operators.dimensions import enrich

    t = FeedTables(spark, root)
    return enrich(t.fact, _refs(t))


def unknown_dimension_codes(spark: SparkSession, root: str) -> DataFrame:
    """Fact codes that no reference table describes, per run date."""
    from cardlens.operators.dimensions import unknown_codes

    t = FeedTables(spark, root)
    return unknown_codes(t.fact, _refs(t))


# --- jobs that write ---------------------------------------------------------------------

def _warehouse(spark: SparkSession, name: str):
    from cardlens.plans.daily import Warehouse
    from cardlens.session import workspace

    return Warehouse(workspace(spark, name))


def load_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Validate the reference tables and replace the stored copies in full."""
    from cardlens.plans.daily import load_dimensions as _load

    wh = _warehouse(spark, "dimensions")
    return _load(spark, _refs(FeedTables(spark, root)), wh.reference)


def stage_drop(spark: SparkSession, root: str) -> DataFrame:
    """Stage every delivered file into stg_<feed> with lineage; rows appended per load and table."""
    from cardlens.plans.layers import append_staging

    t = FeedTables(spark, root)
    wh = _warehouse(spark, "staging")
    manifest = t.table("drop_files")
    out = None
    for f in FEEDS:
        s = append_staging(t.feed(f), f, manifest, wh.staging)
        out = s if out is None else out.unionByName(s)
    stats = f"{wh.audit}/load_stats"
    out.withColumn("created_at", F.current_timestamp()).write.parquet(stats)
    return spark.read.parquet(stats).drop("created_at")


def append_staging(spark: SparkSession, root: str) -> DataFrame:
    """Append every load's transactions to staging and read the staging table back."""
    from cardlens.plans.layers import append_staging as _append
    from cardlens.plans.layers import read_layer

    t = FeedTables(spark, root)
    wh = _warehouse(spark, "append")
    _append(t.feed("transactions"), "transactions", t.table("drop_files"), wh.staging).collect()
    spec = FEEDS["transactions"]
    staged = read_layer(spark, wh.staging, "stg_transactions")
    return staged.select(*spec.raw_columns, "_run_date", "_source_file", "_ingested_at", "_batch_id")


def build_clean_layer(spark: SparkSession, root: str) -> DataFrame:
    """Stage everything, then rebuild the five clean tables; rows per table and run date."""
    from cardlens.plans.layers import append_staging as _append
    from cardlens.plans.layers import build_clean_tables

    t = FeedTables(spark, root)
    wh = _warehouse(spark, "clean")
    manifest = t.table("drop_files")
    for f in FEEDS:
        _append(t.feed(f), f, manifest, wh.staging).collect()
    return build_clean_tables(spark, wh.staging, wh.clean)


def overwrite_run_partition(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Rebuild one run date of clean transactions after staging its loads a second time."""
    from cardlens.operators.clean import clean_feed
    from cardlens.plans.layers import append_staging as _append
    from cardlens.plans.layers import overwrite_partitions, read_layer, table_path

    t = FeedTables(spark, root)
    wh = _warehouse(spark, "overwrite")
    manifest = t.table("drop_files")
    tx = t.feed("transactions")
    _append(tx, "transactions", manifest, wh.staging).collect()
    path = table_path(wh.clean, "clean_transactions")
    overwrite_partitions(clean_feed(read_layer(spark, wh.staging, "stg_transactions"), "transactions"), path, None)
    day = run_date or _latest_drop_date(t)
    day_s = day.isoformat() if hasattr(day, "isoformat") else str(day)
    _append(tx.where(F.col("drop_date") == day_s), "transactions", manifest.where(F.col("drop_date") == day_s), wh.staging).collect()
    staged = read_layer(spark, wh.staging, "stg_transactions")
    overwrite_partitions(clean_feed(staged, "transactions"), path, [day_s])
    return spark.read.parquet(path).select(*FEEDS["transactions"].clean_columns, "_run_date", "_ingested_at")


def upsert_clean_latest(spark: SparkSession, root: str) -> DataFrame:
    """Merge each load into clean transactions in delivery order; the final table.

    What each load changed is kept beside the table, in ``clean_transactions_changes``.
    """
    from cardlens.plans.daily import loads_in_order
    from cardlens.plans.upsert import in_parts, upsert_loads

    t = FeedTables(spark, root)
    wh = _warehouse(spark, "upsert")
    path = f"{wh.clean}/clean_transactions"
    tx = t.feed("transactions")
    for part in in_parts([b for b, _ in loads_in_order(spark, root)]):
        upsert_loads(spark, tx.where(F.col("batch_id").isin(part)), "transactions", path, f"{path}_changes")
    return spark.read.parquet(path).select(*FEEDS["transactions"].clean_columns, "_run_date", "_ingested_at")


def compact_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Store the deliveries of all feeds, then shrink them to the rows still needed; rows per feed and run date before and after."""
    from cardlens.plans.upsert import compact_deliveries as _compact
    from cardlens.plans.upsert import deliveries_path

    t, wh, counts = FeedTables(spark, root), _warehouse(spark, "compact"), []
    for f, spec in FEEDS.items():
        path = f"{wh.clean}/{spec.clean_table}"
        stamp_feed(t.feed(f), f).write.partitionBy("_run_date").parquet(deliveries_path(path))
        counts.append(_compact(spark, f, path).select(F.lit(f).alias("feed"), F.col("_run_date").cast("string").alias("drop_date"), "n_before", "n_after"))
    return reduce(DataFrame.unionByName, counts)


def account_totals(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Spend and payment totals per account after merging every load in delivery order.

    Given the ``folder`` of an earlier call, goes on after the loads merged there.
    """
    from cardlens.plans.daily import loads_in_order
    from cardlens.plans.totals import AccountTotals, merge_loads
    from cardlens.plans.totals import account_totals as _totals
    from cardlens.plans.upsert import in_parts

    t = FeedTables(spark, root)
    store = AccountTotals(spark, folder or _warehouse(spark, "totals").root)
    merged = store.loads
    for part in in_parts([b for b, _ in loads_in_order(spark, root) if b not in merged]):
        merge_loads(store, part, {f: t.feed(f).where(F.col("batch_id").isin(part)) for f in ("transactions", "payments")})
    return _totals(store.read())


def save_fact(spark: SparkSession, root: str) -> DataFrame:
    """Write the fact partitioned by run date and report per run date."""
    from cardlens.plans.layers import save_fact as _save

    wh = _warehouse(spark, "fact")
    return _save(FeedTables(spark, root).fact, wh.marts)


def export_metrics_csv(spark: SparkSession, root: str) -> DataFrame:
    """One headed comparison CSV per run date."""
    from cardlens.plans.exports import export_metrics_csv as _export

    wh = _warehouse(spark, "metrics-csv")
    return _export(scorecard_comparison(spark, root), wh.reports)


def export_performance(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact in export order, also written as one CSV file per run date."""
    from cardlens.plans.exports import export_performance as _export
    from cardlens.plans.layers import FACT_TABLE, table_path
    from cardlens.plans.layers import save_fact as _save

    wh = _warehouse(spark, "performance-csv")
    fact = FeedTables(spark, root).fact
    _save(fact, wh.marts)
    stored = spark.read.parquet(table_path(wh.marts, FACT_TABLE)).select(fact.columns)
    _export(stored, f"{wh.reports}/application_performance")
    return metric_ops.ordered_fact(stored)


def quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Store rows that break quality rules apart from the others, with their reasons; rows per load and set of reasons.

    Each feed's folder has two parts, ``state=quarantined`` and ``state=accepted``.
    """
    from cardlens.operators.quarantine import judge_rows

    _, feeds, files, rules = _quality_inputs(spark, root)
    wh, counts = _warehouse(spark, "quarantine"), []
    for f, rows in feeds.items():
        path = wh.path(f"judged/{f}")
        state = F.when(F.size("failed_checks") > 0, "quarantined").otherwise("accepted")
        judge_rows(rows, f, files, rules).withColumn("state", state).write.partitionBy("state").parquet(path)
        if table_exists(spark, path):
            reasons = F.array_join("failed_checks", "; ").alias("failed_checks")
            counts.append(spark.read.parquet(path).groupBy("batch_id", F.lit(f).alias("table"), reasons).agg(F.count("*").alias("n_rows")))
    empty = spark.createDataFrame([], "batch_id string, table string, failed_checks string, n_rows bigint")
    return reduce(DataFrame.unionByName, counts, empty)


def quarantine_followup(spark: SparkSession, root: str) -> DataFrame:
    """Per drop date and feed, how many quarantined keys a re-sent row has put right, and how many are still wrong.

    The rows that the clean layer shows for them are stored with the checks they fail,
    those still wrong under ``state=open``.
    """
    from cardlens.operators.quarantine import follow_up, judge_rows

    _, feeds, files, rules = _quality_inputs(spark, root)
    wh, counts = _warehouse(spark, "followup"), []
    for f, rows in feeds.items():
        path = wh.path(f"cases/{f}")
        follow_up(rows, judge_rows(rows, f, files, rules), f).write.partitionBy("state").parquet(path)
        if table_exists(spark, path):
            per_state = [F.count_if(F.col("state") == s).alias(f"n_{s}") for s in ("corrected", "open")]
            cases = spark.read.parquet(path).groupBy("drop_date", F.lit(f).alias("table"))
            counts.append(cases.agg(F.count("*").alias("n_cases"), *per_state))
    empty = spark.createDataFrame([], "drop_date string, table string, n_cases bigint, n_corrected bigint, n_open bigint")
    return reduce(DataFrame.unionByName, counts, empty)


def load_value_drift(spark: SparkSession, root: str) -> DataFrame:
    """Loads whose scores, amounts or categories are spread differently from those of all earlier loads."""
    from cardlens.operators.drift import load_drift

    t, amount = FeedTables(spark, root), {"amount": lenient_real("amount")}
    watched = {
        "applications": (["scorecard_version", "decision", "product", "channel", "segment"], {"bureau_score": lenient_int("bureau_score")}),
        "transactions": ([], amount),
        "payments": ([], amount),
    }
    found = [load_drift(t.feed(f), *w).withColumn("table", F.lit(f)) for f, w in watched.items()]
    return reduce(DataFrame.unionByName, found).select("batch_id", "table", "column_name", "n_rows", "n_earlier", "psi", "drifted")


def export_dq_report(spark: SparkSession, root: str) -> DataFrame:
    """Each load's quality results as a JSON array and a CSV file."""
    from cardlens.plans.exports import export_dq_report as _export

    wh = _warehouse(spark, "dq-report")
    return _export(dq_suite(spark, root), wh.reports)


def dq_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per load quality verdict; the reports are written as JSON and CSV on the way."""
    from cardlens.operators.quality import gate
    from cardlens.plans.exports import export_dq_report as _export

    wh = _warehouse(spark, "dq-gate")
    # the results are a few rows per load; keep them for the export and the verdict
    results = dq_suite(spark, root).cache()
    _export(results, wh.reports).collect()
    verdict = gate(results)
    loads = spark.createDataFrame(verdict.collect(), verdict.schema)
    results.unpersist()
    return loads


def run_day(spark: SparkSession, root: str, batch_id: str | None = None) -> DataFrame:
    """Run one load end to end (default: the last delivered load) after staging the loads before it."""
    from cardlens.plans.daily import loads_in_order, run_day as _run_day
    from cardlens.plans.layers import append_staging as _append

    wh = _warehouse(spark, "run-day")
    order = loads_in_order(spark, root)
    ids = [b for b, _ in order]
    batch_id = batch_id or ids[-1]
    earlier = ids[: ids.index(batch_id)]
    t = FeedTables(spark, root)
    if earlier:
        manifest = t.table("drop_files").where(F.col("batch_id").isin(earlier))
        for f in FEEDS:
            _append(t.feed(f).where(F.col("batch_id").isin(earlier)), f, manifest, wh.staging).collect()
        from cardlens.plans.layers import build_clean_tables

        build_clean_tables(spark, wh.staging, wh.clean).collect()
    return _run_day(spark, root, batch_id, wh)


def backfill_days(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every load in delivery order; the comparison report of each run date after its last load.

    A backfill that stopped goes on where it was if it gets the same ``folder`` again;
    without one, it starts in a new folder.
    """
    from cardlens.plans.daily import Warehouse, backfill

    return backfill(spark, root, Warehouse(folder) if folder else _warehouse(spark, "backfill"))
