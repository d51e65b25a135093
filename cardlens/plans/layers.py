"""Persisted layers: staging (append-only), clean (one partition per run date) and the fact.

All tables are Parquet folders partitioned by ``_run_date``.  Staging only
ever appends; clean tables and the fact replace exactly the run-date
partitions they rebuild, so other dates are never touched.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlens.operators.clean import clean_feed
from cardlens.operators.lineage import stamp_lineage
from cardlens.sources.feeds import FEEDS, LINEAGE_COLUMNS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}".rstrip("/")


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def read_layer(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A stored table, with columns added over time merged by name; None if absent."""
    path = table_path(root, name)
    if not table_exists(spark, path):
        return None
    return spark.read.option("mergeSchema", "true").parquet(path)


def read_days(spark: SparkSession, root: str, name: str, run_dates: list, schema: StructType) -> DataFrame:
    """The given run dates of a stored table, in the columns of ``schema``; files of other dates are neither listed nor opened."""
    path, jvm = table_path(root, name), spark._jvm
    parts = [jvm.org.apache.hadoop.fs.Path(partition_path(path, d)) for d in run_dates]
    there = [p.toString() for p in parts if p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)]
    if not there:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*there)


def append_by_day(rows: DataFrame, path: str, within: list[str] = []) -> set[_dt.date]:
    """Append rows to a table partitioned by the columns ``within`` and ``_run_date``; the run dates that they have."""
    seen = Observation()
    rows.observe(seen, F.collect_set("_run_date").alias("days")).write.mode("append").partitionBy(*within, "_run_date").parquet(path)
    return set(seen.get["days"] or [])


def append_staging(feed_rows: DataFrame, feed: str, manifest: DataFrame, root: str) -> DataFrame:
    """Append delivered rows to ``stg_<feed>`` with lineage, one write per header layout.

    ``manifest`` lists the files to stage (drop_files rows).  Each file's
    columns are those of its header, or the feed's own where the manifest has no
    header, so a column first seen in a later file is added as text and is null
    for earlier rows.  Returns rows appended per
    (batch_id, table_name), zero for a header-only file.
    """
    spark = feed_rows.sparkSession
    own = F.array(*[F.lit(c) for c in FEEDS[feed].raw_columns])
    files = (
        manifest.where((F.col("feed") == feed) & (F.col("n_bytes") > 0))
        .groupBy("batch_id")
        .agg(F.coalesce(F.max("header"), own).alias("header"))
    )
    # Header layouts are few (they change when a sender changes its format).
    layouts = [r["header"] for r in files.select("header").distinct().collect()]
    path = table_path(root, f"stg_{feed}")
    for header in layouts:
        batches = files.where(F.col("header") == F.array(*[F.lit(h) for h in header])).select("batch_id")
        rows = feed_rows.join(batches, "batch_id", "left_semi")
        cols = [
            (F.col(h) if h in feed_rows.columns else F.lit(None).cast("string")).alias(h)
            for h in header
            if h not in LINEAGE_COLUMNS
        ]
        stamped = stamp_lineage(rows.select(*cols, "drop_date", "file_name", "batch_id", "delivered_at"), [c for c in header if c not in LINEAGE_COLUMNS])
        stamped.write.mode("append").option("compression", "zstd").partitionBy("_run_date").parquet(path)
    counts = feed_rows.join(files.select("batch_id"), "batch_id", "left_semi").groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return files.join(counts, "batch_id", "left").select(
        "batch_id",
        F.lit(f"stg_{feed}").alias("table_name"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("inserted_rows"),
    )


def partition_path(path: str, run_date) -> str:
    d = run_date if isinstance(run_date, str) else run_date.isoformat()
    return f"{path}/_run_date={d}"


def overwrite_partitions(df: DataFrame, path: str, run_dates: list | None) -> None:
    """Write ``df`` (with ``_run_date``) to ``path``.

    With ``run_dates`` None the whole table is replaced.  Otherwise exactly
    those run dates are replaced, each written to its own partition folder,
    so a date without rows ends up empty rather than keeping old rows.
    """
    if run_dates is None:
        df.write.mode("overwrite").partitionBy("_run_date").parquet(path)
        return
    days = {d if isinstance(d, _dt.date) else _dt.date.fromisoformat(str(d)) for d in run_dates}
    written = Observation()
    (
        df.where(F.col("_run_date").isin(*days))
        .observe(written, F.collect_set("_run_date").alias("days"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy("_run_date")
        .parquet(path)
    )
    for d in days - set(written.get["days"] or []):
        df.where("false").drop("_run_date").write.mode("overwrite").parquet(partition_path(path, d))


def build_clean_tables(spark: SparkSession, staging_root: str, clean_root: str, run_dates: list | None = None) -> DataFrame:
    """Rebuild the five clean tables from staging; only ``run_dates`` when given.

    Returns rows per (table_name, _run_date) of the rebuilt partitions.
    """
    for feed, spec in FEEDS.items():
        if run_dates is None:
            staged = read_staged(spark, staging_root, feed)
        else:
            staged = read_days(spark, staging_root, spec.staging_table, run_dates, staged_schema(feed))
        overwrite_partitions(clean_feed(staged, feed), table_path(clean_root, spec.clean_table), run_dates)
    return clean_counts(spark, clean_root, run_dates)


def read_staged(spark: SparkSession, staging_root: str, feed: str) -> DataFrame:
    """All staged rows of a feed; none if it was never staged."""
    staged = read_layer(spark, staging_root, FEEDS[feed].staging_table)
    return _empty_staged(spark, feed) if staged is None else staged


def staged_schema(feed: str) -> StructType:
    """The columns of a feed's staged rows that the clean layer needs."""
    lineage = "_run_date date, _source_file string, _ingested_at timestamp, _batch_id string"
    return StructType.fromDDL(", ".join([*(f"{c} string" for c in FEEDS[feed].raw_columns), lineage]))


def _empty_staged(spark: SparkSession, feed: str) -> DataFrame:
    return spark.createDataFrame([], staged_schema(feed))


def clean_counts(spark: SparkSession, clean_root: str, run_dates: list | None = None) -> DataFrame:
    """Rows per (table_name, _run_date) of the stored clean tables."""
    return reduce(
        DataFrame.unionByName,
        [
            t.groupBy("_run_date").agg(F.count("*").alias("n_rows")).select(F.lit(spec.clean_table).alias("table_name"), "_run_date", "n_rows")
            for spec, t in zip(FEEDS.values(), read_clean(spark, clean_root, run_dates))
        ],
    )


def read_clean(spark: SparkSession, clean_root: str, run_dates: list | None = None) -> tuple[DataFrame, ...]:
    """The five stored clean tables in feed order, of all run dates or only the given ones."""
    out = []
    for feed, spec in FEEDS.items():
        if run_dates is not None:
            out.append(read_days(spark, clean_root, spec.clean_table, run_dates, clean_feed(_empty_staged(spark, feed), feed).schema))
            continue
        t = read_layer(spark, clean_root, spec.clean_table)
        if t is None:
            t = clean_feed(_empty_staged(spark, feed), feed)
        out.append(t)
    return tuple(out)


FACT_TABLE = "application_performance"


class FactNotSaved(RuntimeError):
    """Saving the fact failed; ``report`` says so in the columns of ``save_fact``'s result."""

    def __init__(self, report: dict):
        super().__init__(report["message"])
        self.report = report


def save_fact(fact: DataFrame, root: str, run_dates: list | None = None) -> DataFrame:
    """Write the fact, replacing only the run-date partitions it builds; report per run date.

    A failure raises FactNotSaved, whose report has the status ``error``.
    """
    spark = fact.sparkSession
    path = table_path(root, FACT_TABLE)
    try:
        if run_dates is None:
            fact.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_run_date").parquet(path)
        else:
            overwrite_partitions(fact, path, run_dates)
    except Exception as e:
        failed = {"run_date": None, "status": "error", "message": str(e), "record_count": 0, "column_names": fact.columns}
        raise FactNotSaved(failed) from e
    stored = spark.read.parquet(path) if run_dates is None else read_days(spark, root, FACT_TABLE, run_dates, fact.schema)
    counts = stored.groupBy("_run_date").agg(F.count(F.lit(1)).alias("record_count"))
    return counts.select(
        F.col("_run_date").alias("run_date"),
        F.lit("success").alias("status"),
        F.concat(F.lit("saved "), F.col("record_count").cast("string"), F.lit(" rows to " + FACT_TABLE)).alias("message"),
        F.col("record_count").cast("bigint"),
        F.array(*[F.lit(c) for c in fact.columns]).alias("column_names"),
    )
