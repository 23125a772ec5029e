"""Column expressions shared by the operators; all are built-in Spark functions."""

from fundrisk.functions.accounts import excluded, in_set, kept_account, product_of
from fundrisk.functions.dates import (
    day_from_text,
    day_from_timestamp,
    day_from_yyyymmdd,
    normalize_day,
    raw_day_text,
    tdate_of,
)
from fundrisk.functions.numeric import ieee_divide, nan_as_zero, nan_to_null, z

__all__ = [
    "day_from_text",
    "day_from_timestamp",
    "day_from_yyyymmdd",
    "excluded",
    "ieee_divide",
    "in_set",
    "kept_account",
    "nan_as_zero",
    "nan_to_null",
    "normalize_day",
    "product_of",
    "raw_day_text",
    "tdate_of",
    "z",
]
