"""Forecast error expressions and discount buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bucket labels and two edge sets. The first edges are fractions: the error
# report's default, kept so its figures stay comparable, although discounts are
# stored in percent (so every week above 1% falls outside). The second are
# the percent edges the labels describe.
BUCKET_LABELS = ("0%", "0-5%", "5-10%", "10-20%", "20%+")
FRACTION_EDGES = (-0.0001, 0.0, 0.05, 0.10, 0.20, 1.00)
PERCENT_EDGES = (-0.0001, 0.0, 5.0, 10.0, 20.0, 100.0)


def abs_error(actual: Column, prediction: Column) -> Column:
    return F.abs(actual - prediction)


def squared_error(actual: Column, prediction: Column) -> Column:
    d = actual - prediction
    return d * d


def discount_bucket(c: Column, edges: Sequence[float] = FRACTION_EDGES,
                    labels: Sequence[str] = BUCKET_LABELS) -> Column:
    """Label of the right-closed bin ``lo < v <= hi`` holding ``c``, else null."""
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(float(lo))) & (c <= F.lit(float(hi)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
