"""Column helpers on hand-built odd values."""

import datetime as dt

from pyspark.sql import functions as F

from cardlens.functions import (
    half_up_ratio,
    is_number,
    lenient_int,
    lenient_real,
    null_if_missing,
    to_valid_date,
)
from cardlens.functions.rounding import cents


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_lenient_real(spark):
    vals = ["12abc", "1e3", "80,50", " 45.10", "-5.00", "abc", "NA", "", None, "+.5", "  ", "N/A"]
    assert _one(spark, vals, lenient_real) == [12.0, 1000.0, 80.0, 45.1, -5.0, 0.0, None, None, None, 0.5, 0.0, None]


def test_lenient_int(spark):
    vals = ["700.0", "1e3", " 1", "Y", "-1", "30.0", "null", "0"]
    assert _one(spark, vals, lenient_int) == [700, 1, 1, 0, -1, 30, None, 0]


def test_missing_tokens_are_exact(spark):
    vals = ["NA", " NA", "nan", "NaN ", "#N/A", "none", "None"]
    assert _one(spark, vals, null_if_missing) == [None, " NA", None, "NaN ", None, "none", None]


def test_is_number(spark):
    vals = ["700.0", " 712", "12abc", "1e3", "", None, ".5", "5.", "80,50"]
    assert _one(spark, vals, is_number) == [True, True, False, True, False, False, True, True, False]


def test_valid_dates(spark):
    vals = ["2026-2-5", "2026-02-30", "02/05/2026", "2026/01/04", "2026-02-05", " 2026-02-05", "12026-02-05", None, "NA"]
    assert _one(spark, vals, to_valid_date) == [dt.date(2026, 2, 5), None, None, None, dt.date(2026, 2, 5), None, None, None, None]


def test_half_up_ratio_exact(spark):
    df = spark.createDataFrame([(1005, 1000), (-1005, 1000), (1, 3), (2, 3), (5, 0), (None, 2), (15, 10)], "n long, d long")
    got = [r[0] for r in df.select(half_up_ratio("n", "d", 2)).collect()]
    assert got == [1.01, -1.01, 0.33, 0.67, None, None, 1.5]
    got0 = [r[0] for r in df.select(half_up_ratio("n", "d", 0)).collect()]
    assert got0 == [1.0, -1.0, 0.0, 1.0, None, None, 2.0]


def test_cents_round_half_up_on_decimal_text(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (-0.125,), (None,)], "a double")
    assert [r[0] for r in df.select(cents("a")).collect()] == [101, 268, -13, None]
