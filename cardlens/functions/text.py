"""Raw-text handling shared by the quality checks and the clean layer.

Feeds arrive as CSV text.  Values are kept as text in staging; these helpers
decide when a value counts as missing, how text becomes a number without ever
failing, and when text is a valid calendar date.  All of them are plain
Spark SQL expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values read as missing (the default NA markers of the common CSV
# readers).  Compared exactly, without trimming.
NULL_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND",
    "1.#QNAN", "-1.#QNAN",
]

# Longest numeric prefix after leading white space: sign, digits with an
# optional point and digits (or point and digits), optional exponent.
REAL_PREFIX = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"
# Integer prefix: sign and digits only.
INT_PREFIX = r"^\s*([+-]?\d+)"
# A whole value that is a number (applied after trimming spaces).
NUMBER_FULL = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$"
# Year-month-day with a four-digit year and one- or two-digit month and day.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


_TOKENS_SQL = "(" + ", ".join(_sql_text(t) for t in NULL_TOKENS) + ")"


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _missing_sql(name: str) -> str:
    c = _ident(name)
    return f"({c} IS NULL OR {c} IN {_TOKENS_SQL})"


# Helpers given a column *name* build one SQL expression (one call into the
# JVM); given a Column they compose Column objects.  The results are equal.


def is_missing(c: Column | str) -> Column:
    """True when the value is null or exactly one of ``NULL_TOKENS``."""
    if isinstance(c, str):
        return F.expr(_missing_sql(c))
    return c.isNull() | c.isin(NULL_TOKENS)


def null_if_missing(c: Column | str) -> Column:
    """The value itself, or null when it is missing."""
    if isinstance(c, str):
        return F.expr(f"CASE WHEN {_missing_sql(c)} THEN NULL ELSE {_ident(c)} END")
    return F.when(~is_missing(c), c)


def _lenient_sql(name: str, pattern: str, sql_type: str, zero: str) -> str:
    prefix = f"regexp_extract({_ident(name)}, {_sql_text(pattern)}, 1)"
    return (
        f"CASE WHEN {_missing_sql(name)} THEN NULL WHEN {prefix} = '' THEN {zero} "
        f"ELSE try_cast({prefix} AS {sql_type}) END"
    )


def lenient_real(c: Column | str) -> Column:
    """Text to double without failing: longest numeric prefix, else 0; missing gives null.

    '12abc' -> 12, '1e3' -> 1000, '80,50' -> 80, ' 45.10' -> 45.1, 'abc' -> 0.
    """
    if isinstance(c, str):
        return F.expr(_lenient_sql(c, REAL_PREFIX, "DOUBLE", "CAST(0 AS DOUBLE)"))
    prefix = F.regexp_extract(c, REAL_PREFIX, 1)
    value = F.when(prefix == "", F.lit(0.0)).otherwise(prefix.try_cast("double"))
    return F.when(~is_missing(c), value)


def lenient_int(c: Column | str) -> Column:
    """Text to bigint without failing: longest integer prefix, else 0; missing gives null.

    '700.0' -> 700, '1e3' -> 1, ' 1' -> 1, 'Y' -> 0.
    """
    if isinstance(c, str):
        return F.expr(_lenient_sql(c, INT_PREFIX, "BIGINT", "CAST(0 AS BIGINT)"))
    prefix = F.regexp_extract(c, INT_PREFIX, 1)
    value = F.when(prefix == "", F.lit(0).cast("bigint")).otherwise(prefix.try_cast("bigint"))
    return F.when(~is_missing(c), value)


def is_number(c: Column | str) -> Column:
    """True when the whole text, after trimming spaces, is a number (never null)."""
    c = _col(c)
    return F.coalesce(~is_missing(c) & F.trim(c).rlike(NUMBER_FULL), F.lit(False))


def number_value(c: Column | str) -> Column:
    """The numeric value of text that ``is_number``; null otherwise."""
    c = _col(c)
    return F.when(is_number(c), F.trim(c).try_cast("double"))


def to_valid_date(c: Column | str) -> Column:
    """A date when the text is year-month-day naming a real calendar day, else null."""
    if isinstance(c, str):
        i = _ident(c)
        return F.expr(
            f"CASE WHEN NOT {_missing_sql(c)} AND {i} RLIKE {_sql_text(DATE_SHAPE)} "
            f"THEN try_to_date({i}, 'yyyy-M-d') END"
        )
    c = _col(c)
    return F.when(
        ~is_missing(c) & c.rlike(DATE_SHAPE), F.try_to_date(c, "yyyy-M-d")
    )


def is_valid_date(c: Column | str) -> Column:
    """True when ``to_valid_date`` gives a date (never null)."""
    return to_valid_date(c).isNotNull()
