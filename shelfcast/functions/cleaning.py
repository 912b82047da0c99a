"""Text cleaning of export fields: missing tokens, numbers and dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that mean "no value" in the exports (the common spreadsheet and
# dataframe spellings of a missing value).
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "nan", "NaN", "#N/A", "<NA>")

# Accepted invoice-date forms, tried in order: month/day/four-digit year with
# one or two digit month and day, then ISO year-month-day.
DATE_FORMATS = ("M/d/yyyy", "yyyy-MM-dd")

# Digits that are neither a day or month (one or two) nor a year (four).
LONG_NUMBER = r"(?<!\d)(?:\d{3}|\d{5,})(?!\d)"

# A plain decimal: optional sign, digits, optional fraction. No exponent,
# currency sign, letters, or NaN / infinity spellings.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


# White space removed from both ends of a field: space, tab, line feed,
# carriage return, vertical tab and form feed.
WHITE_SPACE = " \t\n\r\x0b\x0c"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included.

    Plain ``F.trim`` only removes spaces, so the characters are given.
    """
    return F.trim(c, F.lit(WHITE_SPACE))


def null_if_missing(c: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """The field text as read, or null when it is exactly a missing token."""
    return F.when(~c.isin(*tokens), c)


def parse_decimal(c: Column, dtype: str = "decimal(18,6)") -> Column:
    """Commas dropped, outer white space trimmed, then a plain decimal or null."""
    s = strip_ws(F.regexp_replace(c, ",", ""))
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast(dtype))


def parse_date(c: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Trimmed text read with the first format that fits; null when none does.

    Impossible days (04/31) and two-digit years fail every default format.
    """
    s = strip_ws(c)
    # try_to_date takes any number of leading zeros, so the digits are counted first.
    return F.when(~s.rlike(LONG_NUMBER), F.coalesce(*[F.try_to_date(s, fmt) for fmt in formats]))
