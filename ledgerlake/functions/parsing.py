"""Lenient parsing of delivered text into typed values.

Every delivered field is text.  A value that does not parse becomes NULL and
the row is kept; nothing is quarantined at this stage.  All helpers return
Spark Column expressions so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional surrounding white space, optional sign,
# digits with an optional fraction (or a bare fraction), optional exponent.
NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
# Not-a-number as written by common exporters.
NAN_PATTERN = r"^\s*[+-]?(?i:nan)\s*$"
# A calendar date written year-month-day with '-' or '/' between the parts.
DATE_PATTERN = r"^([0-9]{4})([-/])([0-9]{2})\2([0-9]{2})$"
# The first ISO date inside a file name.
FILE_DATE_PATTERN = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"
# The sending feed: the three digits before the extension of a dated file.
FEED_PATTERN = r"_([0-9]{3})\.[A-Za-z0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(c) -> Column:
    """Text to double: a plain number or NaN, else NULL.

    Thousands separators (``1,234.50``), type suffixes (``12.50d``), ``n/a``
    and ``''`` give NULL.  Spark's own cast would accept suffixes, so the
    text is matched against a strict pattern first.
    """
    return F.when(_col(c).rlike(NAN_PATTERN), F.lit(float("nan"))).otherwise(parse_number(c))


def parse_number(c) -> Column:
    """Text to double: a plain number, else NULL (``NaN`` too)."""
    digits = F.regexp_extract(_col(c), NUMBER_PATTERN, 1)
    return F.when(digits != "", digits.cast("double"))


def parse_date(c) -> Column:
    """Text to date: ``YYYY-MM-DD`` or ``YYYY/MM/DD`` naming a real day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(F.translate(c, "/", "-"), "yyyy-MM-dd"))


def parse_rounded_int(c) -> Column:
    """Text to int: any plain number, rounded half away from zero; else NULL.

    ``'12.0'`` is 12, ``' 31'`` is 31, ``'x'`` is NULL; values outside the
    int range are NULL as well.
    """
    c = _col(c)
    digits = F.regexp_extract(c, NUMBER_PATTERN, 1)
    as_decimal = F.when(digits != "", digits).try_cast("decimal(38,9)")
    return F.round(as_decimal, 0).try_cast("int")


def parse_strict_bool(c) -> Column:
    """``true``/``false`` in any letter case; anything else (even ``yes``) is NULL."""
    lowered = F.lower(_col(c))
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def file_date(c) -> Column:
    """The first ISO date in a file name, as a date; NULL if absent or not a real day."""
    found = F.regexp_extract(_col(c), FILE_DATE_PATTERN, 1)
    return F.when(found != "", F.try_to_date(found, "yyyy-MM-dd"))


# The delivery date of a dated file is the date in its name.
delivery_date_of = file_date


def feed_of(c) -> Column:
    """The three-digit sending feed at the end of a dated file name ('' if none)."""
    return F.regexp_extract(_col(c), FEED_PATTERN, 1)


def normalize_name(c) -> Column:
    """Trim outer white space, collapse inner runs to one space, upper-case.

    NULL stays NULL and an all-blank name becomes ''.  Accents are kept.
    """
    c = _col(c)
    collapsed = F.regexp_replace(c, r"\s+", " ")
    trimmed = F.regexp_replace(collapsed, r"^ | $", "")
    return F.upper(trimmed)


def skip_nan(c) -> Column:
    """NaN becomes NULL so that sums and means skip it like a missing value."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def exact_money(c) -> Column:
    """A double amount as an exact 4-place decimal.

    NaN, NULL and amounts beyond 34 digits before the point give NULL.

    Sums of these are exact; the result is cast back to double only at the end.
    """
    return skip_nan(c).try_cast("decimal(38,4)")
