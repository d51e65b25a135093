"""Exact money and ratio arithmetic.

Money is summed as whole cents in decimals, so totals do not depend on the
order of addition.  Ratios are rounded half away from zero with integer
arithmetic: for a non-negative ratio n/d to p places the result is
floor((2*n*10^p + d) / (2*d)) / 10^p, which never meets a binary tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"
WHOLE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(amount: Column | str) -> Column:
    """A double amount rounded half-up to cents, as whole cents (decimal(38,0))."""
    money = F.round(_col(amount), 2).try_cast(MONEY)
    return (money * 100).cast(WHOLE)


def cents_from_double(amount: Column | str) -> Column:
    """Whole cents of a double that already holds a cent value (e.g. a stored total)."""
    return F.round(_col(amount) * 100, 0).try_cast(WHOLE)


def cents_to_double(total_cents: Column | str) -> Column:
    """Whole cents to a double amount (correctly rounded)."""
    return _col(total_cents).cast("double") / F.lit(100.0)


def half_up_ratio(num: Column | str, den: Column | str, places: int) -> Column:
    """num / den rounded half away from zero to ``places``, as double; null when den is 0 or null.

    Both inputs must be whole numbers (integers or decimal(38,0)).  Negative
    numerators round their magnitude and keep the sign.
    """
    n = _col(num).cast(WHOLE)
    d = F.nullif(_col(den).cast(WHOLE), F.lit(0).cast(WHOLE))
    scale = 10 ** places
    q = F.call_function("div", F.abs(n) * F.lit(2 * scale) + d, d * F.lit(2))
    return (F.signum(n) * q).cast("double") / F.lit(float(scale))
