"""Column-level helpers: missing-value tokens, lenient casts, date checks, exact rounding."""

from cardlens.functions.text import (
    NULL_TOKENS,
    is_missing,
    is_number,
    lenient_int,
    lenient_real,
    null_if_missing,
    number_value,
    to_valid_date,
    is_valid_date,
)
from cardlens.functions.rounding import cents, half_up_ratio, cents_to_double

__all__ = [
    "NULL_TOKENS",
    "is_missing",
    "is_number",
    "lenient_int",
    "lenient_real",
    "null_if_missing",
    "number_value",
    "to_valid_date",
    "is_valid_date",
    "cents",
    "half_up_ratio",
    "cents_to_double",
]
