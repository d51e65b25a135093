"""Data-quality checks of every delivered file against a rule set.

A *file* is one manifest row (load ``batch_id``, feed); its rows are the
feed table's rows of that load.  The rule set is configuration (a handful of
rows), read once on the driver; the checks themselves run as Spark jobs:

- header checks (required and extra columns) work on the manifest alone;
- enum, range, non-negative and date rules of a feed are fused into one
  grouped aggregate per feed (one pass, combined map-side);
- duplicate-id rules count values per (load, value), again combined
  map-side, so a value that repeats in a third of all rows costs one
  partial row per task.

Every check yields ``(table, check, severity, passed, n_affected, details)``;
``quality_report`` unions them with each row's position within its load.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.text import (
    NUMBER_FULL,
    is_missing,
    is_number,
    is_valid_date,
    null_if_missing,
    number_value,
)
from cardlens.sources.feeds import FEED_ORDER

#: The kinds of checks in the order in which a feed's results come.
KINDS = ("file_exists", "table_in_schema", "required", "extra", "enum", "range", "non_negative", "date", "dup_id")
VALUE_RULES = KINDS[4:]
_CHECK = "struct<kind: int, rule: int, check: string, n: bigint, details: string>"


@dataclass(frozen=True)
class Rule:
    feed: str
    rule: str
    column: str
    allowed: tuple[str, ...] | None
    lo: float | None
    hi: float | None
    index: int


def load_rules(rules_df: DataFrame) -> list[Rule]:
    """The rule set as a list, in table order.  It is small, fixed configuration."""
    rows = rules_df.select("feed", "rule", "column_name", "allowed", "lo", "hi").collect()
    seen, out = set(), []
    for r in rows:
        allowed = tuple(r["allowed"]) if r["allowed"] is not None else None
        ident = (r["feed"], r["rule"], r["column_name"])
        if ident in seen:
            continue
        seen.add(ident)
        out.append(Rule(r["feed"], r["rule"], r["column_name"], allowed, r["lo"], r["hi"], len(out)))
    return out


def _num_text(x: float) -> str:
    return str(int(x)) if float(x).is_integer() else repr(float(x))


def _is_numeric_set(values) -> bool:
    return bool(values) and all(re.fullmatch(NUMBER_FULL, v.strip() if v else "") for v in values)


def check_name(rule: Rule) -> str:
    return {
        "enum": "invalid_enum",
        "range": "out_of_range",
        "non_negative": "negative_values",
        "date": "invalid_date",
        "dup_id": "duplicate_id",
    }[rule.rule] + f"({rule.column})"


def check_details(rule: Rule) -> str:
    if rule.rule == "enum":
        vals = list(rule.allowed or ())
        if _is_numeric_set(vals):
            nums = sorted(float(v) for v in vals)
            return "allowed=[" + ", ".join(_num_text(v) for v in nums) + "]"
        return "allowed=[" + ", ".join(repr(v) for v in sorted(vals)) + "]"
    if rule.rule == "range":
        return f"expected {_num_text(rule.lo)}-{_num_text(rule.hi)}"
    return ""


def failing(rule: Rule) -> Column:
    """True for a row that breaks a value rule (enum, range, non-negative, date)."""
    c = F.col(rule.column)
    if rule.rule == "enum":
        vals = list(rule.allowed or ())
        if _is_numeric_set(vals):
            ok = is_number(c) & number_value(c).isin([float(v) for v in vals])
        else:
            ok = ~is_missing(c) & c.isin(vals)
        return ~F.coalesce(ok, F.lit(False))
    if rule.rule == "range":
        v = number_value(c)
        return ~F.coalesce(v.between(F.lit(rule.lo), F.lit(rule.hi)), F.lit(False))
    if rule.rule == "non_negative":
        return (is_number(c) & (number_value(c) < 0)) | (~is_missing(c) & ~is_number(c))
    if rule.rule == "date":
        return ~is_valid_date(c)
    raise ValueError(f"not a row rule: {rule.rule}")


def present_files(drop_files: DataFrame) -> DataFrame:
    """Manifest rows of delivered, non-empty files: (batch_id, drop_date, feed, header).

    A file whose header is unknown counts as one that names no column.
    """
    return (
        drop_files.where("n_bytes > 0")
        .select("batch_id", "drop_date", "feed", F.coalesce("header", F.array().cast("array<string>")).alias("header"))
        .dropDuplicates(["batch_id", "feed"])
    )


def required_columns(rules: list[Rule]) -> dict[str, list[str]]:
    """The columns that each feed's files must have, in rule order."""
    req: dict[str, list[str]] = {}
    for r in rules:
        if r.rule == "required":
            req.setdefault(r.feed, []).append(r.column)
    return req


def _texts(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def _check(kind: str, check: str, n: Column, details: Column, rule: Rule | None = None) -> Column:
    """A check of one file; ``n`` is null until a rule's rows are counted."""
    index = F.lit(rule.index if rule else None).cast("int")
    return F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), index.alias("rule"), F.lit(check).alias("check"), n.cast("bigint").alias("n"), details.alias("details")
    )


def _names_check(kind: str, check: str, names: Column) -> Column:
    inner = F.array_join(F.transform(names, lambda x: F.concat(F.lit("'"), x, F.lit("'"))), ", ")
    return _check(kind, check, F.size(names), F.concat(F.lit("["), inner, F.lit("]")))


def _file_checks(feed: str, header: Column, rules: list[Rule], kinds: set[str]) -> Column:
    """The checks that a file of ``feed`` gets, given its header, which is null for a missing file."""
    required = _texts(required_columns(rules).get(feed, []))
    missing = F.filter(required, lambda x: ~F.array_contains(header, x))
    extra = F.filter(header, lambda x: ~F.array_contains(required, x))
    counted = sorted((r for r in rules if r.feed == feed and r.rule in kinds & set(VALUE_RULES)), key=lambda r: (KINDS.index(r.rule), r.index))
    none = F.lit(None)
    checks = [
        _names_check("required", "required_columns_missing", missing) if "required" in kinds else none,
        F.when(F.size(extra) > 0, _names_check("extra", "extra_columns_present", extra)) if "extra" in kinds else none,
        *[F.when(F.array_contains(header, r.column), _check(r.rule, check_name(r), none, F.lit(check_details(r)), r)) for r in counted],
    ]
    absent = F.concat(F.lit("Missing file: "), F.col("drop_date"), F.lit(f"/{feed}.csv"))
    lost = [_check("file_exists", "file_exists", F.lit(1), absent)] if "file_exists" in kinds else [none]
    return F.when(header.isNull(), F.array(*[c.cast(_CHECK) for c in lost])).otherwise(F.array(*[c.cast(_CHECK) for c in checks]))


def _rule_counts(rows: DataFrame, feed: str, rules: list[Rule]) -> list[DataFrame]:
    """Failing rows per load and rule of one feed, from one read unless several columns must be unique.

    Rows are grouped by the unique column first, so a value that repeats in a large share of them costs one row per task.
    """
    by_row = [r for r in rules if r.feed == feed and r.rule in ("enum", "range", "non_negative", "date")]
    unique = [r for r in rules if r.feed == feed and r.rule == "dup_id"]
    rows = rows.withColumns({r.column: F.lit(None).cast("string") for r in (*by_row, *unique) if r.column not in rows.columns})
    found = []
    for i, u in enumerate(unique or [None]):
        own = by_row if i == 0 else []
        sums = {r.index: F.count_if(failing(r)) for r in own}
        if not sums and u is None:
            continue
        if u is not None:
            rows_of_value = rows.groupBy("batch_id", null_if_missing(u.column).alias("_value")).agg(F.count("*").alias("_n"), *[c.alias(f"_{k}") for k, c in sums.items()])
            sums = {k: F.sum(f"_{k}") for k in sums} | {u.index: F.sum(F.when(F.col("_n") > 1, F.col("_n")))}
        counts = (rows if u is None else rows_of_value).groupBy("batch_id").agg(*[c.alias(f"_{k}") for k, c in sums.items()])
        pairs = F.array(*[F.struct(F.lit(k).alias("rule"), F.col(f"_{k}").alias("counted")) for k in sums])
        found.append(counts.select("batch_id", F.inline(pairs)))
    return found


def quality_checks(feeds: dict[str, DataFrame], drop_files: DataFrame, rules: list[Rule], kinds: Collection[str] = KINDS) -> DataFrame:
    """The checks of the given ``kinds`` for every load, each row with ``position``, its rank within the load.

    A feed without rules reports only that, whether or not its file is there; a missing file reports only that.  Without
    ``table_in_schema`` among the kinds, missing files of such feeds are reported too.  Feeds come in the
    fixed feed order; within a feed: file_exists or table_in_schema, else required columns, extra columns, enum, range,
    non-negative, date and duplicate checks in rule order.  The manifest and each feed are read once.
    """
    kinds, described = set(kinds), {r.feed for r in rules}
    delivered = F.when(F.col("n_bytes") > 0, F.struct("feed", F.coalesce("header", F.array().cast("array<string>")).alias("header")))
    loads = drop_files.groupBy("batch_id").agg(F.min("drop_date").alias("drop_date"), F.sort_array(F.collect_list(delivered)).alias("files"))
    blocks = []
    for place, feed in enumerate(FEED_ORDER):
        header = F.get(F.filter("files", lambda f: f["feed"] == feed), F.lit(0))["header"]
        if feed in described or "table_in_schema" not in kinds:
            checks = _file_checks(feed, header, rules, kinds if feed in described else kinds & {"file_exists"})
        else:
            checks = F.array(_check("table_in_schema", "table_in_schema", F.lit(1), F.lit(f"Table {feed} missing from schema")).cast(_CHECK))
        blocks.append(F.struct(F.lit(place).alias("place"), F.lit(feed).alias("table"), F.array_compact(checks).alias("checks")))
    checks = loads.select("batch_id", "drop_date", F.inline(F.array(*blocks))).select("batch_id", "drop_date", "place", "table", F.inline("checks"))
    some = [r for r in rules if r.rule in kinds]
    counts = [c for f in FEED_ORDER if f in feeds for c in _rule_counts(feeds[f], f, some)]
    if counts:
        checks = checks.join(reduce(DataFrame.unionByName, counts), ["batch_id", "rule"], "left")
    n = F.coalesce("n", *(["counted"] if counts else []), F.lit(0)).cast("bigint")
    is_info = F.col("check") == "extra_columns_present"
    order = Window.partitionBy("batch_id").orderBy("place", "kind", "rule")
    return checks.withColumn("n_affected", n).select(
        "batch_id",
        "drop_date",
        "table",
        "check",
        F.when(is_info, "INFO").otherwise("ERROR").alias("severity"),
        (is_info | (F.col("n_affected") == 0)).alias("passed"),
        "n_affected",
        "details",
        F.row_number().over(order).cast("bigint").alias("position"),
    )


def quality_results(feeds: dict[str, DataFrame], drop_files: DataFrame, rules: list[Rule], check_duplicates: bool = True) -> DataFrame:
    """All checks of every load, those for repeated ids only if asked for."""
    return quality_checks(feeds, drop_files, rules, [k for k in KINDS if check_duplicates or k != "dup_id"])


def gate(results: DataFrame) -> DataFrame:
    """Per load: results, failures (not passed and not INFO) and the verdict."""
    failed = (~F.col("passed")) & (F.col("severity") != "INFO")
    return results.groupBy("batch_id").agg(
        F.min("drop_date").alias("drop_date"),
        F.count(F.lit(1)).alias("n_results"),
        F.count_if(failed).alias("n_failed"),
    ).select(
        "batch_id", "drop_date", "n_results", "n_failed", (F.col("n_failed") == 0).alias("passed")
    )


def quality_trend(results: DataFrame) -> DataFrame:
    """Per drop date, feed and check: loads with the check, failed loads and rows affected."""
    failed = ~F.col("passed")
    return results.groupBy("drop_date", "table", "check").agg(
        F.count_distinct("batch_id").alias("n_loads"),
        F.count_distinct(F.when(failed & (F.col("severity") != "INFO"), F.col("batch_id"))).alias("n_failed_loads"),
        F.coalesce(F.sum("n_affected"), F.lit(0)).alias("n_affected"),
    ).select(
        "drop_date", "table", "check",
        F.col("n_loads").cast("bigint"), F.col("n_failed_loads").cast("bigint"), F.col("n_affected").cast("bigint"),
    )


def offending_values(
    feeds: dict[str, DataFrame], drop_files: DataFrame, rules: list[Rule], top: int = 10
) -> DataFrame:
    """The values behind each failing value check of each delivered file.

    Enum, non-negative and date checks list every distinct offending value;
    range and duplicate checks the ``top`` smallest (text order, missing
    first).  Missing values show as null.  ``n_rows`` counts the file's rows
    holding the value and failing.
    """
    files = present_files(drop_files).select("batch_id", F.col("feed").alias("table"), "header")

    def found(kinds: list[str]) -> DataFrame:
        parts = []
        for feed, rows in feeds.items():
            some = [r for r in rules if r.feed == feed and r.rule in kinds and r.column in rows.columns]
            if some:
                values = [
                    F.struct(F.lit(check_name(r)).alias("check"), F.lit(r.column).alias("col"), null_if_missing(r.column).alias("value"), (F.lit(True) if r.rule == "dup_id" else failing(r)).alias("bad"))
                    for r in some
                ]
                parts.append(rows.select("batch_id", F.lit(feed).alias("table"), F.inline(F.array(*values))).where("bad"))
        if not parts:
            return files.where("false").select("batch_id", "table", F.lit("").alias("check"), F.lit("").alias("value"), F.lit(0).cast("bigint").alias("n_rows"))
        counted = reduce(DataFrame.unionByName, parts).groupBy("batch_id", "table", "check", "col", "value").agg(F.count("*").alias("n_rows"))
        repeated = ~F.startswith("check", F.lit("duplicate_id")) | (F.col("n_rows") > 1)
        return counted.where(repeated).join(files, ["batch_id", "table"]).where(F.array_contains("header", F.col("col"))).drop("col", "header")

    least = Window.partitionBy("batch_id", "table", "check").orderBy(F.col("value").asc_nulls_first())
    ranked = found(["range", "dup_id"]).withColumn("_place", F.row_number().over(least)).where(F.col("_place") <= top)
    return found(["enum", "non_negative", "date"]).unionByName(ranked.drop("_place"))
