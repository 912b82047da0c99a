"""Discount percent and promotion flag of an invoice line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line is a promotion when its rounded discount is strictly above this.
PROMO_THRESHOLD = 30


def discount_pct(reg: Column, net: Column) -> Column:
    """Whole-number discount percent from regular and net unit prices.

    ``(reg - net) / reg * 100`` in double precision and in that order, when
    ``reg > 0`` and ``net`` is present, else 0; floored at 0, rounded half to
    even, no upper cap. Doubles matter: 2.00 / 1.39 gives 30.500000000000004
    and so 31, where decimal arithmetic would give 30.
    """
    r = reg.cast("double")
    n = net.cast("double")
    raw = F.when((r > 0) & n.isNotNull(), (r - n) / r * F.lit(100.0)).otherwise(F.lit(0.0))
    return F.bround(F.greatest(raw, F.lit(0.0)), 0).try_cast("int")


def promo_flag(pct: Column, threshold: int = PROMO_THRESHOLD) -> Column:
    """1 when the rounded discount percent is above ``threshold``, else 0."""
    return F.when(pct > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))
