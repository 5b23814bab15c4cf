"""Column expressions shared by every layer (all built-in Spark functions)."""

from ledgerlake.functions.parsing import (
    delivery_date_of,
    exact_money,
    feed_of,
    file_date,
    normalize_name,
    parse_amount,
    parse_date,
    parse_number,
    parse_rounded_int,
    parse_strict_bool,
    skip_nan,
)

__all__ = [
    "delivery_date_of",
    "exact_money",
    "feed_of",
    "file_date",
    "normalize_name",
    "parse_amount",
    "parse_date",
    "parse_rounded_int",
    "parse_strict_bool",
    "skip_nan",
]
