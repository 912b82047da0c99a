"""Scoring and error reports for any forecast over the test rows.

Reports take a *scored* DataFrame: model rows plus ``prediction``,
``abs_error`` and ``squared_error``. Ties in rankings break by ascending
``sku_id`` and then ``week_start``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.errors import (
    BUCKET_LABELS, FRACTION_EDGES, abs_error, discount_bucket, squared_error,
)
from shelfcast.operators.ordering import describe, top_k, with_rank

ACTUAL = "target_next_week"


def naive_forecast(rows: DataFrame, source: str = "lag_1") -> DataFrame:
    """``prediction`` = ``lag_1`` (default) or ``units_week``, unrounded.

    ``lag_1`` is the row before the current one, so against the next row's
    target the default rule is two rows stale; it is the rule the published
    baseline figures use.
    """
    if source not in ("lag_1", "units_week"):
        raise ValueError("source must be 'lag_1' or 'units_week'")
    return rows.withColumn("prediction", F.col(source).cast("double"))


def row_errors(predicted: DataFrame, actual: str = ACTUAL) -> DataFrame:
    """Adds ``abs_error`` and ``squared_error`` of ``prediction``."""
    return (predicted.withColumn("abs_error", abs_error(F.col(actual), F.col("prediction")))
            .withColumn("squared_error", squared_error(F.col(actual), F.col("prediction"))))


def score_naive(rows: DataFrame, source: str = "lag_1") -> DataFrame:
    return row_errors(naive_forecast(rows, source))


def forecast_metrics(scored: DataFrame) -> DataFrame:
    """One row: ``n_rows``, ``mae``, ``rmse``; every row weighs the same."""
    return scored.agg(F.count(F.lit(1)).alias("n_rows"), F.avg("abs_error").alias("mae"),
                      F.sqrt(F.avg("squared_error")).alias("rmse"))


def sku_scorecard(scored: DataFrame, actual: str = ACTUAL) -> DataFrame:
    """Per product: n_rows, mean_actual, mean_prediction, mae, rmse."""
    return scored.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(actual).alias("mean_actual"),
        F.avg("prediction").alias("mean_prediction"), F.avg("abs_error").alias("mae"),
        F.sqrt(F.avg("squared_error")).alias("rmse"))


def mae_by_sku(scored: DataFrame) -> DataFrame:
    """Per product MAE with rank 1..n from worst to best (ties by sku_id)."""
    per = scored.groupBy("sku_id").agg(F.avg("abs_error").alias("mae"))
    return with_rank(per, [F.desc("mae"), F.asc("sku_id")]).select("sku_id", "mae", "rank")


def worst_skus(scored: DataFrame, k: int = 15) -> DataFrame:
    card = sku_scorecard(scored)
    return top_k(card, [F.desc("mae"), F.asc("sku_id")], k).select(
        "rank", "sku_id", "n_rows", "mean_actual", "mean_prediction", "mae", "rmse")


def best_skus(scored: DataFrame, k: int = 15) -> DataFrame:
    card = sku_scorecard(scored)
    return top_k(card, [F.asc("mae"), F.asc("sku_id")], k).select(
        "rank", "sku_id", "n_rows", "mean_actual", "mean_prediction", "mae", "rmse")


def top_mae(scored: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, sku_id, mae)`` of the ``k`` products with highest MAE."""
    per = scored.groupBy("sku_id").agg(F.avg("abs_error").alias("mae"))
    return top_k(per, [F.desc("mae"), F.asc("sku_id")], k).select("rank", "sku_id", "mae")


def largest_errors(scored: DataFrame, k: int = 20) -> DataFrame:
    return top_k(scored, [F.desc("abs_error"), F.asc("sku_id"), F.asc("week_start")], k).select(
        "rank", "week_start", "sku_id", "target_next_week", "prediction", "abs_error",
        "avg_net_price", "avg_discount_pct", "promo_flag_week")


def first_skus(rows: DataFrame, k: int = 4) -> DataFrame:
    """The ``k`` smallest distinct product ids (a fixed sample, not random)."""
    ids = rows.select("sku_id").distinct()
    return top_k(ids, [F.asc("sku_id")], k).select("rank", "sku_id")


def preview_rows(scored: DataFrame, n: int = 18) -> DataFrame:
    return top_k(scored, [F.asc("sku_id"), F.asc("week_start")], n).select(
        "rank", "week_start", "sku_id", "units_week", "lag_1", "target_next_week",
        "prediction", "abs_error")


def worst_sku_series(scored: DataFrame) -> DataFrame:
    """Test rows of the product with the highest MAE (ties by sku_id)."""
    worst = top_mae(scored, 1).select("sku_id")
    # worst has at most one row.
    return scored.join(F.broadcast(worst), "sku_id", "left_semi").select(
        "week_start", "sku_id", "units_week", "lag_1", "target_next_week", "prediction",
        "abs_error", "avg_net_price", "avg_discount_pct", "promo_flag_week")


def sample_sku_series(scored: DataFrame, k: int = 4) -> DataFrame:
    chosen = first_skus(scored, k).select("sku_id")
    # chosen has at most k rows.
    return scored.join(F.broadcast(chosen), "sku_id", "left_semi").select(
        "week_start", "sku_id", F.col("target_next_week").alias("actual"), "prediction")


def error_summary(scored: DataFrame) -> DataFrame:
    return describe(scored, "abs_error")


def approx_error_summary(scored: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """As :func:`error_summary` with quartiles from ``percentile_approx``."""
    return describe(scored, "abs_error", approx_accuracy=accuracy)


def error_value_counts(scored: DataFrame) -> DataFrame:
    counts = scored.groupBy("abs_error").agg(F.count(F.lit(1)).alias("n_rows"))
    return with_rank(counts, [F.asc("abs_error")]).select("abs_error", "n_rows", "rank")


def error_histogram(scored: DataFrame, bins: int = 20) -> DataFrame:
    """Counts in ``bins`` equal bins from min to max; the last bin holds the max.

    A constant column spans ``v - 0.5`` to ``v + 0.5``. Bin ``i`` holds
    ``lo + (i-1)w <= v < lo + iw``; the index from division is corrected by
    comparing with those edges so rounding never moves a value.
    """
    spark = scored.sparkSession
    bounds = scored.agg(F.min("abs_error").alias("_lo0"), F.max("abs_error").alias("_hi0")).select(
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"))
    bounds = bounds.withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    v = F.col("abs_error")
    lo, w = F.col("_lo"), F.col("_w")
    i0 = F.least(F.greatest(F.floor((v - lo) / w).cast("int"), F.lit(0)), F.lit(bins - 1))
    i1 = (F.when(v < lo + i0 * w, i0 - 1)
          .when((i0 < bins - 1) & (v >= lo + (i0 + 1) * w), i0 + 1).otherwise(i0))
    # bounds is a single row.
    counts = (scored.select("abs_error").crossJoin(F.broadcast(bounds))
              .groupBy((i1 + 1).alias("bin")).agg(F.count(F.lit(1)).alias("n_rows")))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(bounds))
    # counts has at most `bins` rows.
    return (grid.join(F.broadcast(counts), "bin", "left")
            .select("bin", (lo + (F.col("bin") - 1) * w).alias("bin_start"),
                    (lo + F.col("bin") * w).alias("bin_end"),
                    F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))
            .orderBy("bin"))


def error_by_promo(scored: DataFrame, actual: str = ACTUAL) -> DataFrame:
    return scored.groupBy("promo_flag_week").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("abs_error").alias("mean_abs_error"),
        F.avg(actual).alias("mean_actual"), F.avg("prediction").alias("mean_prediction"),
    ).orderBy("promo_flag_week")


def with_discount_bucket(rows: DataFrame, edges: Sequence[float] = FRACTION_EDGES,
                         labels: Sequence[str] = BUCKET_LABELS) -> DataFrame:
    return rows.withColumn("discount_bucket", discount_bucket(F.col("avg_discount_pct"), edges, labels))


def error_by_discount(scored: DataFrame, edges: Sequence[float] = FRACTION_EDGES,
                      labels: Sequence[str] = BUCKET_LABELS, actual: str = ACTUAL) -> DataFrame:
    """Per bucket: rows, mean error, mean actual; empty buckets shown with 0 rows."""
    spark = scored.sparkSession
    agg = (with_discount_bucket(scored, edges, labels).filter(F.col("discount_bucket").isNotNull())
           .groupBy("discount_bucket").agg(F.count(F.lit(1)).alias("n_rows"),
                                           F.avg("abs_error").alias("mean_abs_error"),
                                           F.avg(actual).alias("mean_actual")))
    names = spark.createDataFrame([(lab, i) for i, lab in enumerate(labels)], "discount_bucket string, _ord int")
    # agg has at most one row per label.
    return (names.join(F.broadcast(agg), "discount_bucket", "left")
            .select("discount_bucket", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                    "mean_abs_error", "mean_actual", "_ord").orderBy("_ord").drop("_ord"))


def error_by_week(scored: DataFrame, actual: str = ACTUAL) -> DataFrame:
    return scored.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("abs_error").alias("mean_abs_error"),
        F.sum(actual).alias("total_actual"), F.sum("prediction").alias("total_prediction"),
    ).orderBy("week_start")


def actual_vs_predicted(scored: DataFrame, actual: str = ACTUAL) -> DataFrame:
    top = scored.agg(F.greatest(F.max(actual), F.max("prediction")).alias("max_val"))
    # top is a single row.
    return scored.select("week_start", "sku_id", F.col(actual).alias("actual"), "prediction").crossJoin(
        F.broadcast(top))


def evaluation_summary(scored: DataFrame) -> DataFrame:
    """One row: mae, rmse, n_rows, n_skus, worst_sku and its MAE.

    Products are counted from the per-product aggregate, not a distinct count.
    """
    per = scored.groupBy("sku_id").agg(F.count(F.lit(1)).alias("n"), F.sum("abs_error").alias("s_abs"),
                                       F.sum("squared_error").alias("s_sq"),
                                       F.avg("abs_error").alias("mae"))
    totals = per.agg((F.sum("s_abs") / F.sum("n")).alias("mae"), F.sqrt(F.sum("s_sq") / F.sum("n")).alias("rmse"),
                     F.sum("n").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_skus"))
    worst = top_k(per, [F.desc("mae"), F.asc("sku_id")], 1).select(
        F.col("sku_id").alias("worst_sku"), F.col("mae").alias("worst_sku_mae"))
    # both sides are single rows.
    return totals.crossJoin(F.broadcast(worst)).select(
        "mae", "rmse", "n_rows", "n_skus", "worst_sku", "worst_sku_mae")


def prediction_intervals(train: DataFrame, test: DataFrame, lower: float = 0.1,
                         upper: float = 0.9) -> DataFrame:
    """Bounds from each product's own training residuals ``target - lag_1``.

    Per-product exact percentiles are safe to collect per group: a product
    has at most one training row per week.
    """
    resid = train.select("sku_id", (F.col(ACTUAL) - F.col("lag_1")).alias("r"))
    qs = resid.groupBy("sku_id").agg(F.percentile("r", F.array(F.lit(lower), F.lit(upper))).alias("_q"))
    scored = naive_forecast(test)
    return (scored.join(qs, "sku_id", "left")
            .select("week_start", "sku_id", "prediction",
                    (F.col("prediction") + F.col("_q")[0]).alias("lower"),
                    (F.col("prediction") + F.col("_q")[1]).alias("upper")))


def reorder_points(scored: DataFrame, lead_time_weeks: float = 1.0, service_z: float = 1.645) -> DataFrame:
    """Per product: expected demand over the lead time plus safety stock.

    ``reorder_point = mean_forecast * L + z * std(error) * sqrt(L)``, with the
    forecast error ``target - prediction`` measured on the scored rows.
    """
    err = F.col(ACTUAL) - F.col("prediction")
    per = scored.groupBy("sku_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                       F.avg("prediction").alias("mean_forecast"),
                                       F.coalesce(F.stddev_samp(err), F.lit(0.0)).alias("error_std"))
    return per.select(
        "sku_id", "n_rows", "mean_forecast", "error_std",
        (F.col("mean_forecast") * F.lit(lead_time_weeks)).alias("lead_time_demand"),
        (F.lit(service_z) * F.col("error_std") * F.lit(lead_time_weeks ** 0.5)).alias("safety_stock"),
    ).withColumn("reorder_point", F.col("lead_time_demand") + F.col("safety_stock"))


def weekly_reorder_points(rows: DataFrame, lead_weeks: float = 2.0, service_z: float = 1.645) -> DataFrame:
    """Per product: mean weekly demand over the lead time, plus stock against naive errors."""
    return rows.groupBy("sku_id").agg(
        F.max("week_start").alias("last_week"), F.avg("units_week").alias("avg_weekly_demand"),
        (F.stddev_samp(F.col(ACTUAL) - F.col("lag_1")) * service_z).alias("safety_stock"),
    ).withColumn("reorder_point", F.col("avg_weekly_demand") * lead_weeks + F.col("safety_stock"))


def walk_forward(rows: DataFrame, folds: int = 4, test_weeks: int = 6, min_weeks: int = 8) -> DataFrame:
    """Naive-forecast error on successive ``test_weeks``-row windows per product.

    Fold ``f`` tests the rows at positions ``test_weeks*(f-1)+1`` to
    ``test_weeks*f`` counted back from the product's last row, and keeps a
    product only if at least ``min_weeks`` rows precede the window.
    """
    from pyspark.sql import Window

    back = F.row_number().over(Window.partitionBy("sku_id").orderBy(F.desc("week_start")))
    total = F.count(F.lit(1)).over(Window.partitionBy("sku_id"))
    placed = (score_naive(rows).withColumn("_back", back).withColumn("_n", total)
              .withColumn("fold", F.ceil(F.col("_back") / test_weeks).cast("int"))
              .filter((F.col("fold") <= folds) & (F.col("_n") - F.col("fold") * test_weeks >= min_weeks)))
    per = placed.groupBy("fold", "sku_id").agg(F.count(F.lit(1)).alias("n"), F.sum("abs_error").alias("s_abs"),
                                               F.sum("squared_error").alias("s_sq"))
    return per.groupBy("fold").agg(
        F.sum("n").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_skus"),
        (F.sum("s_abs") / F.sum("n")).alias("mae"), F.sqrt(F.sum("s_sq") / F.sum("n")).alias("rmse"),
    ).orderBy("fold")
