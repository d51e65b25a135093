"""Delivered rows judged one by one against the quality rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.text import null_if_missing
from cardlens.operators.dedup import dedup_latest
from cardlens.operators.quality import Rule, check_name, failing, present_files, required_columns
from cardlens.sources.feeds import FEEDS


def judge_rows(rows: DataFrame, feed: str, drop_files: DataFrame, rules: list[Rule]) -> DataFrame:
    """Every row of a feed's delivered files with ``failed_checks``, the sorted names of the checks it fails.

    A check applies to files whose header holds its column.  A header that lacks a
    required column, or is unknown, fails all rows of its file.  Repeated ids are no
    fault of a single row, and a feed without rules has no checks.
    """
    files = present_files(drop_files).where(F.col("feed") == feed).select("batch_id", F.col("header").alias("_header"))
    judged = rows.join(files, "batch_id")
    required = required_columns(rules).get(feed, [])
    checks = [F.when(F.size(F.array_except(F.array(*map(F.lit, required)), "_header")) > 0, "required_columns_missing")] if required else []
    for r in rules:
        if r.feed == feed and r.rule in ("enum", "range", "non_negative", "date"):
            if r.column not in judged.columns:
                judged = judged.withColumn(r.column, F.lit(None).cast("string"))
            checks.append(F.when(F.array_contains("_header", r.column) & failing(r), check_name(r)))
    failed = F.array_sort(F.array_compact(F.array(*checks))) if checks else F.array().cast("array<string>")
    return judged.withColumn("failed_checks", failed).drop("_header").select(*rows.columns, "failed_checks")


def follow_up(rows: DataFrame, judged: DataFrame, feed: str) -> DataFrame:
    """What the clean layer shows of every key and drop date with a quarantined row.

    ``judged`` comes from ``judge_rows``; rows of files that it leaves out fail nothing.
    One row per case: the delivered row that the clean layer keeps, with its
    ``failed_checks`` and ``state``, ``open`` if it fails any and ``corrected`` otherwise.
    """
    spec = FEEDS[feed]
    unjudged = rows.join(judged.select("batch_id").distinct(), "batch_id", "left_anti")
    every = judged.unionByName(unjudged.withColumn("failed_checks", F.array().cast("array<string>")))
    # No key is an empty text, since that counts as missing.
    group = {"_group": F.coalesce(null_if_missing(spec.key), F.lit(""))}
    cases = every.where(F.size("failed_checks") > 0).withColumns(group).select("drop_date", "_group").distinct()
    kept = dedup_latest(every.select(spec.key, *[c for c in every.columns if c != spec.key]), spec.key, spec.tie_breakers)
    state = F.when(F.size("failed_checks") > 0, "open").otherwise("corrected")
    return kept.withColumns(group).join(cases, ["drop_date", "_group"], "left_semi").drop("_group").withColumn("state", state)
