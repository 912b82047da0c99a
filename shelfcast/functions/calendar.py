"""Calendar expressions on dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(d: Column) -> Column:
    """The Monday on or before ``d``, as a date."""
    return F.trunc(d, "week")


def month_of(d: Column) -> Column:
    return F.month(d)


def iso_week(d: Column) -> Column:
    """ISO 8601 week number (1-53): 2020-12-28 is week 53."""
    return F.weekofyear(d)
