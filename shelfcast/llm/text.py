"""Plain words of a text as column expressions: A-Z in lower case, ASCII marks and spaces as gaps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
# Every ASCII character but digits and letters. All other characters belong to words.
GAPS = "".join(chr(i) for i in range(128) if not chr(i).isalnum())


def plain(text: Column) -> Column:
    """The text with A-Z in lower case and a space for every ASCII mark; null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER + GAPS, UPPER.lower() + " " * len(GAPS))


def words(text: Column) -> Column:
    """The array of words of ``text``; empty for null."""
    return F.array_remove(F.split(plain(text), " "), "")
