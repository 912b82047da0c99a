"""Naive-forecast reports over the saved test rows of a folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.errors import PERCENT_EDGES, FRACTION_EDGES
from shelfcast.operators import evaluate as ev
from shelfcast.session import ensure_checkpoint_dir
from shelfcast.sources.tables import TableFolder


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    return ev.score_naive(TableFolder(spark, folder).test_rows)


def naive_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Every test row forecast with last week's (lag-one) demand."""
    return ev.naive_forecast(TableFolder(spark, folder).test_rows).select(
        "week_start", "sku_id", "target_next_week", "prediction")


def row_errors(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder).select("week_start", "sku_id", "target_next_week", "prediction",
                                         "abs_error", "squared_error")


def forecast_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return ev.forecast_metrics(_scored(spark, folder))


def mae_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    return ev.mae_by_sku(_scored(spark, folder))


def sku_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return ev.sku_scorecard(_scored(spark, folder))


def worst_skus(spark: SparkSession, folder: str) -> DataFrame:
    return ev.worst_skus(_scored(spark, folder), k=15)


def best_skus(spark: SparkSession, folder: str) -> DataFrame:
    return ev.best_skus(_scored(spark, folder), k=15)


def largest_errors(spark: SparkSession, folder: str) -> DataFrame:
    return ev.largest_errors(_scored(spark, folder), k=20)


def first_skus(spark: SparkSession, folder: str) -> DataFrame:
    return ev.first_skus(TableFolder(spark, folder).test_rows, k=4)


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ev.preview_rows(_scored(spark, folder), n=18)


def worst_sku_series(spark: SparkSession, folder: str) -> DataFrame:
    return ev.worst_sku_series(_scored(spark, folder))


def sample_sku_series(spark: SparkSession, folder: str) -> DataFrame:
    return ev.sample_sku_series(_scored(spark, folder), k=4)


def error_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ev.error_summary(_scored(spark, folder))


def approx_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ev.approx_error_summary(_scored(spark, folder))


def error_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ev.error_value_counts(_scored(spark, folder))


def error_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return ev.error_histogram(_scored(spark, folder), bins=20)


def error_by_promo(spark: SparkSession, folder: str) -> DataFrame:
    return ev.error_by_promo(_scored(spark, folder))


def discount_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Buckets with the fractional edges (see :mod:`functions.errors`)."""
    return ev.with_discount_bucket(TableFolder(spark, folder).test_rows, FRACTION_EDGES).select(
        "week_start", "sku_id", "avg_discount_pct", "discount_bucket")


def discount_bucket_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Buckets with percent edges, which match the labels."""
    return ev.with_discount_bucket(TableFolder(spark, folder).test_rows, PERCENT_EDGES).select(
        "week_start", "sku_id", "avg_discount_pct", "discount_bucket")


def error_by_discount(spark: SparkSession, folder: str) -> DataFrame:
    return ev.error_by_discount(_scored(spark, folder), FRACTION_EDGES)


def error_by_week(spark: SparkSession, folder: str) -> DataFrame:
    return ev.error_by_week(_scored(spark, folder))


def actual_vs_predicted(spark: SparkSession, folder: str) -> DataFrame:
    return ev.actual_vs_predicted(_scored(spark, folder))


def evaluation_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ev.evaluation_summary(_scored(spark, folder))


def naive_baseline_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products the naive rule gets most wrong; overall MAE / RMSE logged."""
    t = TableFolder(spark, folder)
    train_rows = t.train_rows.count()
    scored = ev.score_naive(t.test_rows)
    m = ev.forecast_metrics(scored).collect()[0]
    print(f"naive baseline: train rows {train_rows}, test rows {m['n_rows']}, "
          f"MAE {m['mae']}, RMSE {m['rmse']}")
    return ev.top_mae(scored, k=10)


def prediction_intervals(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return ev.prediction_intervals(t.train_rows, t.test_rows)


def reorder_points(spark: SparkSession, folder: str) -> DataFrame:
    return ev.reorder_points(_scored(spark, folder))


def _long(section: str, report: DataFrame) -> DataFrame:
    """A report with one row for each of its figures; what names a row stays in columns."""
    names = {"rank": "int", "sku_id": "string", "week_start": "date", "label": "string"}
    figures = [c for c in report.columns if c not in names]
    kept = [(F.col(c) if c in report.columns else F.lit(None)).cast(t).alias(c) for c, t in names.items()]
    wide = report.select(*kept, *(F.col(c).cast("double").alias(c) for c in figures))
    return wide.unpivot(list(names), figures, "metric", "value").select(F.lit(section).alias("section"), "*")


def naive_error_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Every table and chart of the naive errors, as one long table of sections.

    Each figure is a row ``(section, rank, sku_id, week_start, label, metric, value)``;
    columns that a section doesn't use are null.
    """
    ensure_checkpoint_dir(spark)
    scored = _scored(spark, folder).cache()
    try:
        sections = {
            "preview": ev.preview_rows(scored),
            "metrics": ev.forecast_metrics(scored),
            "error_summary": ev.error_summary(scored).withColumnRenamed("statistic", "label"),
            "error_counts": ev.error_value_counts(scored),
            "error_histogram": ev.error_histogram(scored).withColumnRenamed("bin", "rank"),
            "actual_vs_predicted": ev.actual_vs_predicted(scored),
            "scorecard": ev.sku_scorecard(scored),
            "worst": ev.worst_skus(scored, 15),
            "best": ev.best_skus(scored, 15),
            "worst_series": ev.worst_sku_series(scored),
            "by_promo": ev.error_by_promo(scored).withColumnRenamed("promo_flag_week", "label"),
            "by_discount": ev.error_by_discount(scored, FRACTION_EDGES).withColumnRenamed("discount_bucket", "label"),
            "by_discount_percent": ev.error_by_discount(scored, PERCENT_EDGES).withColumnRenamed("discount_bucket", "label"),
            "by_week": ev.error_by_week(scored),
            "sample_series": ev.sample_sku_series(scored, 4),
            "largest": ev.largest_errors(scored, 20),
            "summary": ev.evaluation_summary(scored).withColumnRenamed("worst_sku", "sku_id"),
        }
        return reduce(DataFrame.unionByName, (_long(n, r) for n, r in sections.items())).checkpoint()
    finally:
        scored.unpersist()
