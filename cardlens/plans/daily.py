"""The daily job: one load end to end, and a restartable backfill over all loads.

Per load B of drop date d: quality report, staging append, clean rebuild of
d, reference refresh, fact partition of d, comparison report and CSV, and
start/end events in the run ledger.  A failing stage records ``failed`` and
re-raises; the quality verdict is advisory unless ``on_failure="raise"``.
"""

from __future__ import annotations

import datetime as _dt
from bisect import bisect_left
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.operators.audit import run_ledger
from cardlens.operators.clean import clean_feed
from cardlens.operators.dimensions import DIMENSIONS as REF_DIMENSIONS
from cardlens.operators.dimensions import validate_dimension, wrong_types
from cardlens.operators.fact import application_performance_by_load, application_performance_from_totals
from cardlens.operators.lineage import stamp_feed
from cardlens.operators.metrics import scorecard_comparison
from cardlens.operators.quality import gate, load_rules, quality_results
from cardlens.plans import layers
from cardlens.plans.exports import export_dq_report, export_metrics_csv
from cardlens.plans.totals import AccountTotals, day_figures
from cardlens.sources.feeds import FEEDS, read_table

EVENTS_SCHEMA = "batch_id string, run_date date, event string, status string, message string, event_at timestamp"


class QualityGateError(RuntimeError):
    """The load failed its quality checks and the run was asked to stop."""


@dataclass
class Warehouse:
    """Folders of one deployment: staging, clean, fact, reference, reports and audit."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def staging(self) -> str:
        return self.path("staging")

    @property
    def clean(self) -> str:
        return self.path("clean")

    @property
    def marts(self) -> str:
        return self.path("marts")

    @property
    def reference(self) -> str:
        return self.path("reference")

    @property
    def reports(self) -> str:
        return self.path("reports")

    @property
    def audit(self) -> str:
        return self.path("audit")


def record_events(spark: SparkSession, wh: Warehouse, loads: list, event: str, status: str, message: str | None = None):
    """Append one event for each load (batch_id, run date) to the run ledger's table."""
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    rows = [(b, d if isinstance(d, _dt.date) else _dt.date.fromisoformat(d), event, status, message, now) for b, d in loads]
    spark.createDataFrame(rows, EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(wh.path("audit/run_events"))


def ledger(spark: SparkSession, wh: Warehouse) -> DataFrame:
    ev = layers.read_layer(spark, wh.audit, "run_events")
    if ev is None:
        ev = spark.createDataFrame([], EVENTS_SCHEMA)
    return run_ledger(ev)


def load_dimensions(spark: SparkSession, refs: dict[str, DataFrame], folder: str) -> DataFrame:
    """Check the four reference tables (types, non-null unique keys), then replace the stored copies in full."""
    wrong = {d.table: cols for d in REF_DIMENSIONS if (cols := wrong_types(refs[d.table], d))}
    if wrong:
        raise ValueError(f"reference tables without columns of these types: {wrong}")
    result = reduce(DataFrame.unionByName, [validate_dimension(refs[d.table], d) for d in REF_DIMENSIONS]).collect()  # four rows
    bad = [r["table_name"] for r in result if not r["passed"]]
    if bad:
        raise ValueError(f"reference tables with null or repeated keys: {bad}")
    for d in REF_DIMENSIONS:
        refs[d.table].select(*[f.split(" ")[0] for f in d.schema.split(", ")]).write.mode("overwrite").parquet(f"{folder}/{d.table}")
    return spark.createDataFrame([r.asDict() for r in result], "table_name string, n_rows long, passed boolean")


def merge_totals(spark: SparkSession, wh: Warehouse, days: list[_dt.date], batch_ids: list[str]) -> AccountTotals:
    """Bring the totals per account up to date with the clean tables of ``days``, or of all run dates if there are no totals yet."""
    store = AccountTotals(spark, wh.path("totals"))
    if not store.version:
        stored = reduce(DataFrame.unionByName, [t.select("_run_date") for t in layers.read_clean(spark, wh.clean)])
        days = sorted({r["_run_date"] for r in stored.distinct().collect()} | set(days))
    _, accounts, transactions, payments, delinquency = layers.read_clean(spark, wh.clean, days)
    store.merge(day_figures(transactions, payments, delinquency, accounts), days, batch_ids)
    return store


def run_day(
    spark: SparkSession,
    root: str,
    batch_id: str,
    wh: Warehouse,
    on_failure: str = "continue",
) -> DataFrame:
    """Run load ``batch_id`` end to end and return its run date's comparison report.

    Of the stored layers, it reads the load's run date and the totals per account only.
    """
    manifest = read_table(spark, root, "drop_files").where(F.col("batch_id") == batch_id)
    first = manifest.select("drop_date").first()
    if first is None:
        raise ValueError(f"unknown load {batch_id}")
    day = _dt.date.fromisoformat(first["drop_date"])
    record_events(spark, wh, [(batch_id, day)], "start", "started")
    try:
        feeds = {f: read_table(spark, root, FEEDS[f].table).where(F.col("batch_id") == batch_id) for f in FEEDS}
        rules = load_rules(read_table(spark, root, "quality_rules"))
        results = quality_results(feeds, manifest, rules).cache()
        export_dq_report(results, wh.reports).collect()
        verdict = gate(results).first()
        results.unpersist()
        if on_failure == "raise" and verdict is not None and not verdict["passed"]:
            raise QualityGateError(f"load {batch_id} failed {verdict['n_failed']} quality checks")
        stats = None
        for f in FEEDS:
            s = layers.append_staging(feeds[f], f, manifest, wh.staging)
            stats = s if stats is None else stats.unionByName(s)
        stats.withColumn("created_at", F.current_timestamp()).write.mode("append").parquet(wh.path("audit/load_stats"))
        layers.build_clean_tables(spark, wh.staging, wh.clean, [day])
        load_dimensions(spark, {d.table: read_table(spark, root, d.table) for d in REF_DIMENSIONS}, wh.reference)
        apps, accounts, *_ = layers.read_clean(spark, wh.clean, [day])
        fact = application_performance_from_totals(apps, accounts, merge_totals(spark, wh, [day], [batch_id]).read())
        layers.save_fact(fact, wh.marts, [day]).collect()
        report = scorecard_comparison(layers.read_days(spark, wh.marts, layers.FACT_TABLE, [day], fact.schema))
        export_metrics_csv(report, wh.reports).collect()
    except Exception as exc:
        record_events(spark, wh, [(batch_id, day)], "end", "failed", str(exc))
        raise
    record_events(spark, wh, [(batch_id, day)], "end", "success")
    return report


def loads_in_order(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """(batch_id, drop_date) of every load by first delivery time, then batch id.

    The manifest has one row per delivered file, so this list grows with the
    number of loads, not with data volume.
    """
    rows = (
        read_table(spark, root, "drop_files")
        .groupBy("batch_id")
        .agg(F.min("delivered_at").alias("t"), F.min("drop_date").alias("d"))
        .orderBy("t", "batch_id")
        .collect()
    )
    return [(r["batch_id"], r["d"]) for r in rows]


def clean_by_load(staged: DataFrame, feed: str, loads: DataFrame) -> DataFrame:
    """Clean rows of one feed, the latest per run date, key and load, with the load's number ``_load``."""
    numbered = staged.join(loads, "_batch_id").withColumn("_run_date", F.struct("_run_date", "_load"))
    clean = clean_feed(numbered, feed)
    return clean.withColumns({"_run_date": F.col("_run_date._run_date"), "_load": F.col("_run_date._load")})


def load_cuts(order: list[tuple[str, str]], n: int) -> tuple[list[int], dict[str, int], dict[str, int]]:
    """How the first ``n`` loads of ``order`` divide at the last load of each run date.

    Returns for each load the first such last load that counts it, the last load of each run date, and
    of these only the settled ones: run dates whose loads all begin to count at once, with none to come.
    """
    last = {d: i for i, (_, d) in enumerate(order[:n])}
    ends = sorted(last.values())
    counted = [ends[bisect_left(ends, i)] for i in range(n)]
    late = {d for i, (_, d) in enumerate(order) if i >= n or counted[i] != last[d]}
    return counted, last, {d: i for d, i in last.items() if d not in late}


def run_loads(spark: SparkSession, root: str, wh: Warehouse, loads: list[tuple[str, str]], order: list[tuple[str, str]]) -> None:
    """Run several loads (batch_id, drop_date) together, with every output of ``run_day``.

    Each feed is checked and staged in one pass.  The fact of a run date counts only
    loads up to that date's last one, ``order`` being the order of all loads.  Delivered rows are
    read again for that only where a run date got loads after another one's last; of
    the others, the figures per account are there already.
    """
    ids, days = [b for b, _ in loads], sorted({_dt.date.fromisoformat(d) for _, d in loads})
    record_events(spark, wh, loads, "start", "started")
    try:
        manifest = read_table(spark, root, "drop_files").where(F.col("batch_id").isin(ids))
        feeds = {f: read_table(spark, root, FEEDS[f].table).where(F.col("batch_id").isin(ids)) for f in FEEDS}
        results = quality_results(feeds, manifest, load_rules(read_table(spark, root, "quality_rules")))
        export_dq_report(results, wh.reports).collect()
        stats = [layers.append_staging(feeds[f], f, manifest, wh.staging) for f in FEEDS]
        reduce(DataFrame.unionByName, stats).withColumn("created_at", F.current_timestamp()).write.mode("append").parquet(
            wh.path("audit/load_stats")
        )
        layers.build_clean_tables(spark, wh.staging, wh.clean, days)
        store = merge_totals(spark, wh, days, ids)
        load_dimensions(spark, {d.table: read_table(spark, root, d.table) for d in REF_DIMENSIONS}, wh.reference)
        counted, last, settled = load_cuts(order, 1 + max(order.index(x) for x in loads))
        numbered = spark.createDataFrame([(b, i) for (b, _), i in zip(order, counted)], "_batch_id string, _load int")
        ends, whole = (
            spark.createDataFrame([(_dt.date.fromisoformat(d), i) for d, i in x.items()], "_run_date date, _load int") for x in (last, settled)
        )
        late = [_dt.date.fromisoformat(d) for d in last if d not in settled]
        apps, accounts = (t.where(F.col("_run_date").isin(days)) for t in layers.read_clean(spark, wh.clean)[:2])
        history = [
            clean_by_load(layers.read_days(spark, wh.staging, FEEDS[f].staging_table, late, layers.staged_schema(f)), f, numbered)
            for f in ("transactions", "payments", "delinquency")
        ]
        figures = store.figures({_dt.date.fromisoformat(d) for d in settled})
        fact = application_performance_by_load(apps, accounts, *history, ends, None if figures is None else figures.join(whole, "_run_date"))
        layers.save_fact(fact, wh.marts, days).collect()
        export_metrics_csv(read_reports(spark, wh).where(F.col("run_date").isin(days)), wh.reports).collect()
    except Exception as exc:
        record_events(spark, wh, loads, "end", "failed", str(exc))
        raise
    record_events(spark, wh, loads, "end", "success")


def backfill(spark: SparkSession, root: str, wh: Warehouse, at_once: int = 100, stop_after: int | None = None) -> DataFrame:
    """Run all loads in delivery order, ``at_once`` together, going on after those recorded ``success``.

    Returns, per run date, the report of its last load.  After a stop, only loads
    of the unfinished group are staged again; their repeated rows count once.
    ``stop_after`` runs at most that many loads in this call.
    """
    done = {r["batch_id"] for r in ledger(spark, wh).where(F.col("status") == "success").collect()}
    order = loads_in_order(spark, root)
    pending = [load for load in order if load[0] not in done][:stop_after]
    for i in range(0, len(pending), at_once):
        run_loads(spark, root, wh, pending[i : i + at_once], order)
    return read_reports(spark, wh)


def first_reports(spark: SparkSession, root: str) -> DataFrame:
    """The comparison report of every run date as it stood after that date's first load."""
    order = [(b, _dt.date.fromisoformat(d), i) for i, (b, d) in enumerate(loads_in_order(spark, root))]
    loads = spark.createDataFrame(order, "_batch_id string, _run_date date, _load int")
    first = loads.groupBy("_run_date").agg(F.min("_load").alias("_load"))
    staged = {f: stamp_feed(read_table(spark, root, FEEDS[f].table), f) for f in FEEDS}
    until = first.withColumnRenamed("_load", "_first")
    now = [
        clean_feed(staged[f].join(loads.drop("_run_date"), "_batch_id").join(until, "_run_date").where("_load <= _first"), f)
        for f in ("applications", "accounts")
    ]
    history = [clean_by_load(staged[f], f, loads.drop("_run_date")) for f in ("transactions", "payments", "delinquency")]
    return scorecard_comparison(application_performance_by_load(*now, *history, first))


def read_reports(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The comparison report of every run date from its stored fact partition."""
    return scorecard_comparison(spark.read.parquet(layers.table_path(wh.marts, layers.FACT_TABLE)))
