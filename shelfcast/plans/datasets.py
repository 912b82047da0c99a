"""Model datasets from weekly demand, and their profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import evaluate as ev
from shelfcast.operators import features as fx
from shelfcast.operators.ordering import describe
from shelfcast.schemas import MODEL_COLUMNS
from shelfcast.session import new_work_dir
from shelfcast.sources import tables
from shelfcast.sources.tables import TableFolder


def _weekly(spark: SparkSession, folder: str) -> DataFrame:
    return TableFolder(spark, folder).sku_weeks


def scan_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return fx.scan_weekly(_weekly(spark, folder))


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    w = fx.scan_weekly(_weekly(spark, folder))
    return w.select("week_start", "sku_id", *fx.lag_columns())


def rolling_means(spark: SparkSession, folder: str) -> DataFrame:
    w = fx.scan_weekly(_weekly(spark, folder))
    return w.select("week_start", "sku_id", *fx.rolling_columns())


def next_week_target(spark: SparkSession, folder: str) -> DataFrame:
    w = fx.scan_weekly(_weekly(spark, folder))
    return w.select("week_start", "sku_id", fx.target_column())


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    return _weekly(spark, folder).select("week_start", "sku_id", *fx.calendar_columns())


def filter_min_history(spark: SparkSession, folder: str) -> DataFrame:
    return fx.filter_min_history(_weekly(spark, folder), fx.MIN_WEEKS).select("week_start", "sku_id", "n_weeks")


def drop_untrainable_rows(spark: SparkSession, folder: str) -> DataFrame:
    return fx.drop_untrainable(fx.make_features(_weekly(spark, folder)))


def _trainable(spark: SparkSession, folder: str) -> DataFrame:
    rows = fx.drop_untrainable(fx.make_features(_weekly(spark, folder)))
    return fx.filter_min_trainable(rows, fx.MIN_WEEKS, fx.TEST_WEEKS)


def filter_min_trainable(spark: SparkSession, folder: str) -> DataFrame:
    rows = fx.drop_untrainable(fx.make_features(_weekly(spark, folder)))
    per = rows.groupBy("sku_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return per.filter(F.col("n_rows") >= fx.MIN_WEEKS + fx.TEST_WEEKS)


def split_per_sku(spark: SparkSession, folder: str) -> DataFrame:
    return fx.split_per_sku(_trainable(spark, folder), fx.TEST_WEEKS).select("week_start", "sku_id", "split")


def split_global_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    return fx.split_global_cutoff(_trainable(spark, folder), fx.TEST_WEEKS).select("week_start", "sku_id", "split")


def build_and_save(weekly: DataFrame, out_dir: str, min_weeks: int = fx.MIN_WEEKS,
                   test_weeks: int = fx.TEST_WEEKS) -> DataFrame:
    """Build the datasets, overwrite train and test under ``out_dir``, read back.

    The rows are kept while the two sets are written, so the build runs once.
    """
    built = fx.build_datasets(weekly, min_weeks, test_weeks).persist()
    try:
        tables.write_datasets(built.where("split = 'train'"), built.where("split = 'test'"), out_dir)
    finally:
        built.unpersist()
    train, test = tables.read_datasets(weekly.sparkSession, out_dir)
    return tables.with_split(train, test)


def build_model_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly demand -> train and test sets, written and read back, with a profile."""
    out = new_work_dir(spark, "datasets")
    weekly = _weekly(spark, folder)
    result = build_and_save(weekly, out)
    for r in fx.dataset_profile(weekly).collect():
        print(f"dataset stage {r['stage']}: rows {r['n_rows']}, products {r['n_skus']}, "
              f"weeks {r['first_week']} to {r['last_week']}")
    return result


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    return fx.dataset_profile(_weekly(spark, folder))


def history_profile(spark: SparkSession, folder: str) -> DataFrame:
    per = _weekly(spark, folder).groupBy("sku_id").agg(F.count(F.lit(1)).alias("n"))
    return describe(per, "n")


def intermittent_demand(spark: SparkSession, folder: str) -> DataFrame:
    """How regularly each product sells, to choose a forecast that suits it."""
    return fx.intermittent_demand(_weekly(spark, folder))


def promo_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each product sells above its usual level in promotion weeks, to plan stock for the next."""
    return fx.promo_uplift(_weekly(spark, folder))


def intermittent_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The coming week of every product from how much and how often it sells."""
    return fx.intermittent_forecast(_weekly(spark, folder))


def read_datasets(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return tables.with_split(t.train_rows, t.test_rows)


def write_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sets twice to a fresh folder (overwrite) and read them back."""
    t = TableFolder(spark, folder)
    out = new_work_dir(spark, "write_datasets")
    for _ in range(2):
        tables.write_datasets(t.train_rows, t.test_rows, out)
    train, test = tables.read_datasets(spark, out)
    return tables.with_split(train, test).select(*MODEL_COLUMNS, "split")


def walk_forward_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Naive-forecast error on four successive six-row windows per product."""
    rows = fx.drop_untrainable(fx.make_features(_weekly(spark, folder)))
    return ev.walk_forward(rows, folds=4, test_weeks=fx.TEST_WEEKS, min_weeks=fx.MIN_WEEKS)
