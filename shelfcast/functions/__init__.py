"""Column expressions used across the jobs; all are built-in Spark functions."""

from shelfcast.functions.cleaning import (
    DATE_FORMATS, MISSING_TOKENS, null_if_missing, parse_date, parse_decimal, strip_ws,
)
from shelfcast.functions.pricing import PROMO_THRESHOLD, discount_pct, promo_flag
from shelfcast.functions.calendar import iso_week, month_of, week_start
from shelfcast.functions.errors import (
    PERCENT_EDGES, FRACTION_EDGES, BUCKET_LABELS, abs_error, discount_bucket, squared_error,
)

__all__ = [
    "DATE_FORMATS", "MISSING_TOKENS", "null_if_missing", "parse_date", "parse_decimal", "strip_ws",
    "PROMO_THRESHOLD", "discount_pct", "promo_flag", "iso_week", "month_of", "week_start",
    "PERCENT_EDGES", "FRACTION_EDGES", "BUCKET_LABELS", "abs_error", "discount_bucket", "squared_error",
]
