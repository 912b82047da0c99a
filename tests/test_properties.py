"""Properties: partitioning does not change results, the past ignores the future,
and hot keys and files give whole results."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import features as fx
from tests.conftest import data_dir, same_rows


def test_later_weeks_never_change_earlier_features(spark):
    from shelfcast.sources.tables import TableFolder
    weekly = TableFolder(spark, data_dir("sf0.01")).sku_weeks
    cut = date(2025, 1, 6)
    full = fx.make_features(weekly).filter(F.col("week_start") < cut).drop("target_next_week")
    # Change every later week's units; earlier rows' lags and means must stay.
    changed = weekly.withColumn("units_week", F.when(F.col("week_start") >= cut, F.col("units_week") * 7 + 1)
                                .otherwise(F.col("units_week")))
    part = fx.make_features(changed).filter(F.col("week_start") < cut).drop("target_next_week")
    same_rows(part.collect(), full.collect())
