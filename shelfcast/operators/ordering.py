"""Distributed global ordering: ranks, cumulative counts, exact quantiles.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task. These helpers instead range-partition the data, number rows inside each
sorted partition, and add the counts of all earlier partitions, which form a
table with one row per partition (a proven bound for a broadcast).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import ensure_checkpoint_dir


def _sort_keys(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def with_global_position(df: DataFrame, order: Sequence[Column | str],
                         weight: str | None = None, num_partitions: int | None = None) -> DataFrame:
    """Adds ``_before``: total weight (or rows) of all rows ahead in ``order``.

    ``order`` must be a total order (ties broken by a unique key), so the
    position of every row is deterministic. The 1-based rank of an
    unweighted row is ``_before + 1``.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = _sort_keys(order)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    sorted_df = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = sorted_df.select("*", F.spark_partition_id().alias("_part"), w.alias("_w"))
    # Freeze partition ids and contents before two plans read them.
    tagged = tagged.checkpoint(eager=True)
    local = Window.partitionBy("_part").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    within = tagged.withColumn("_local", F.coalesce(F.sum("_w").over(local), F.lit(0)).cast("long"))
    sizes = tagged.groupBy("_part").agg(F.sum("_w").alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).cast("long").alias("_offset"))
    # offsets has one row per partition, at most n rows.
    return (within.join(F.broadcast(offsets), "_part")
            .withColumn("_before", F.col("_offset") + F.col("_local"))
            .drop("_part", "_w", "_local", "_offset"))


def with_rank(df: DataFrame, order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """Dense 1..n rank in ``order`` without an unpartitioned window."""
    return (with_global_position(df, order)
            .withColumn(name, (F.col("_before") + 1).cast("int")).drop("_before"))


def top_k(df: DataFrame, order: Sequence[Column | str], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with rank 1..k.

    ``orderBy().limit(k)`` plans as a per-partition top-k and a merge of at
    most ``k`` rows per partition; numbering those k rows is then trivial.
    """
    keys = _sort_keys(order)
    head = df.orderBy(*keys).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*keys)).cast("int"))


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float]) -> dict[float, float | None]:
    """Linear-interpolation quantiles at position ``(n - 1) * p``.

    Values are first reduced to ``(value, count)`` by a partial aggregate, so
    a value held by a third of all rows costs one row. The cumulative counts
    come from :func:`with_global_position`; only the at most two values per
    probability that bracket its position reach the driver.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_cnt"))
    placed = with_global_position(counts, [col], weight="_cnt")
    n_row = placed.agg(F.sum("_cnt").alias("n")).collect()[0]
    n = int(n_row["n"] or 0)
    if n == 0:
        return {p: None for p in probs}
    wanted = set()
    for p in probs:
        q = (n - 1) * p
        wanted.add(int(math.floor(q)))
        wanted.add(int(math.ceil(q)))
    cond = F.lit(False)
    for i in sorted(wanted):
        cond = cond | ((F.col("_before") <= i) & (F.col("_before") + F.col("_cnt") > i))
    picked = placed.filter(cond).select(col, "_before", "_cnt").collect()

    def value_at(i: int) -> float:
        for r in picked:
            if r["_before"] <= i < r["_before"] + r["_cnt"]:
                return float(r[col])
        raise RuntimeError("quantile position not found")

    out = {}
    for p in probs:
        q = (n - 1) * p
        lo, hi = int(math.floor(q)), int(math.ceil(q))
        a, b = value_at(lo), value_at(hi)
        out[p] = a + (b - a) * (q - lo)
    return out


STATISTICS = ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]


def describe(df: DataFrame, col: str, approx_accuracy: int | None = None) -> DataFrame:
    """``(statistic, value)``: count, mean, sample std, min, quartiles, max.

    Exact quartiles interpolate linearly; with ``approx_accuracy`` they come
    from ``percentile_approx`` instead (rank error about 1 / accuracy).
    """
    spark = df.sparkSession
    aggs = [F.count(col).cast("double").alias("count"), F.avg(col).alias("mean"),
            F.stddev_samp(col).alias("std"), F.min(col).cast("double").alias("min"),
            F.max(col).cast("double").alias("max")]
    if approx_accuracy:
        aggs.append(F.percentile_approx(col, [0.25, 0.5, 0.75], approx_accuracy).alias("_q"))
    row = df.agg(*aggs).collect()[0]
    if approx_accuracy:
        qs = dict(zip((0.25, 0.5, 0.75), [float(v) for v in row["_q"]] if row["_q"] else [None] * 3))
    else:
        qs = exact_quantiles(df, col, [0.25, 0.5, 0.75])
    values = {"count": row["count"], "mean": row["mean"], "std": row["std"], "min": row["min"],
              "25%": qs[0.25], "50%": qs[0.5], "75%": qs[0.75], "max": row["max"]}
    return spark.createDataFrame([(s, None if values[s] is None else float(values[s])) for s in STATISTICS],
                                 "statistic string, value double")
