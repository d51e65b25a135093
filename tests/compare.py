"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = [
    "card_applications", "card_accounts", "card_transactions", "card_payments", "card_delinquency",
    "drop_files", "run_events", "quality_rules", "ref_products", "ref_channels", "ref_segments", "ref_scorecards",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def diff(spark_rows, duck_rows, limit=5):
    a, b = Counter(spark_rows), Counter(duck_rows)
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    return only_spark, only_duck


def assert_same(df, con, sql, columns=None):
    columns = columns or df.columns
    s = rows_of_spark(df, columns)
    d = rows_of_duck(con, sql, columns)
    only_s, only_d = diff(s, d)
    assert not only_s and not only_d, (
        f"{len(s)} spark rows vs {len(d)} duckdb rows\nonly spark: {only_s}\nonly duckdb: {only_d}"
    )
