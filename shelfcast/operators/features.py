"""Model features, row filters and time splits over weekly demand.

Every window is partitioned by ``sku_id`` and ordered by ``week_start``, so
the whole dataset build shuffles once, on the product. "Previous" and "next"
are rows, not calendar weeks: a week without sales has no row and is skipped,
never filled with zero. A product has at most one row per week, so no window
partition can grow beyond the number of weeks in the history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import iso_week, month_of
from shelfcast.schemas import MODEL_COLUMNS

LAGS = (1, 2, 4)
ROLLING = (4, 8)
MIN_WEEKS = 8
TEST_WEEKS = 6

# Columns that must all be present for a row to train or score on.
REQUIRED = ["lag_1", "lag_2", "lag_4", "roll_mean_4", "roll_mean_8", "avg_net_price",
            "avg_discount_pct", "promo_flag_week", "month", "weekofyear", "target_next_week"]


def _series() -> Window:
    return Window.partitionBy("sku_id").orderBy("week_start")


def _product() -> Window:
    return Window.partitionBy("sku_id")


def scan_weekly(weekly: DataFrame) -> DataFrame:
    """The six weekly columns with ``units_week`` as double."""
    return weekly.select("week_start", "sku_id", F.col("units_week").cast("double").alias("units_week"),
                         "avg_net_price", "avg_discount_pct", "promo_flag_week")


def lag_columns(lags: Sequence[int] = LAGS) -> list[Column]:
    return [F.lag("units_week", k).over(_series()).alias(f"lag_{k}") for k in lags]


def rolling_columns(sizes: Sequence[int] = ROLLING) -> list[Column]:
    """Mean of the ``n`` previous rows, null until ``n`` earlier values exist."""
    out = []
    for n in sizes:
        frame = _series().rowsBetween(-n, -1)
        out.append(F.when(F.count("units_week").over(frame) == n,
                          F.avg("units_week").over(frame)).alias(f"roll_mean_{n}"))
    return out


def target_column() -> Column:
    return F.lead("units_week", 1).over(_series()).alias("target_next_week")


def calendar_columns() -> list[Column]:
    return [month_of(F.col("week_start")).alias("month"),
            iso_week(F.col("week_start")).alias("weekofyear")]


def make_features(weekly: DataFrame) -> DataFrame:
    """All 14 model columns for every weekly row (nothing dropped yet)."""
    base = scan_weekly(weekly)
    return base.select(*base.columns, *lag_columns(), *rolling_columns(), *calendar_columns(),
                       target_column()).select(*MODEL_COLUMNS)


def with_history(df: DataFrame, name: str = "n_weeks") -> DataFrame:
    """Each row with its product's number of rows."""
    return df.withColumn(name, F.count(F.lit(1)).over(_product()))


def filter_min_history(weekly: DataFrame, min_weeks: int = MIN_WEEKS) -> DataFrame:
    """Rows of products with at least ``min_weeks`` rows, with that count."""
    return with_history(weekly).filter(F.col("n_weeks") >= min_weeks)


def trainable(featured: DataFrame) -> Column:
    cond = F.lit(True)
    for c in REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_untrainable(featured: DataFrame) -> DataFrame:
    """Rows with every feature and the target present.

    Features are computed before this drop, so a dropped week still serves
    as its neighbours' lag or target.
    """
    return featured.filter(trainable(featured))


def filter_min_trainable(rows: DataFrame, min_weeks: int = MIN_WEEKS,
                         test_weeks: int = TEST_WEEKS) -> DataFrame:
    """Rows of products with at least ``min_weeks + test_weeks`` rows left."""
    return (rows.withColumn("_n", F.count(F.lit(1)).over(_product()))
            .filter(F.col("_n") >= min_weeks + test_weeks).drop("_n"))


def _check_test_weeks(test_weeks: int) -> None:
    if test_weeks < 1:
        raise ValueError("test_weeks must be at least 1")


def split_per_sku(rows: DataFrame, test_weeks: int = TEST_WEEKS) -> DataFrame:
    """Each product's last ``test_weeks`` rows are 'test', earlier ones 'train'."""
    _check_test_weeks(test_weeks)
    back = F.row_number().over(Window.partitionBy("sku_id").orderBy(F.desc("week_start")))
    return rows.withColumn("split", F.when(back <= test_weeks, F.lit("test")).otherwise(F.lit("train")))


def split_global_cutoff(rows: DataFrame, test_weeks: int = TEST_WEEKS) -> DataFrame:
    """One cut-off for all products: weeks after ``max - 7 * test_weeks`` days are test.

    The maximum is a one-row aggregate joined back by broadcast, not an
    unpartitioned window.
    """
    _check_test_weeks(test_weeks)
    latest = rows.agg(F.max("week_start").alias("_latest"))
    return (rows.crossJoin(F.broadcast(latest))
            .withColumn("split", F.when(F.col("week_start") > F.date_sub("_latest", 7 * test_weeks),
                                        F.lit("test")).otherwise(F.lit("train")))
            .drop("_latest"))


def build_datasets(weekly: DataFrame, min_weeks: int = MIN_WEEKS,
                   test_weeks: int = TEST_WEEKS) -> DataFrame:
    """Weekly demand -> model rows with a ``split`` column, in one lazy plan."""
    _check_test_weeks(test_weeks)
    featured = make_features(filter_min_history(weekly, min_weeks).drop("n_weeks"))
    kept = filter_min_trainable(drop_untrainable(featured), min_weeks, test_weeks)
    return split_per_sku(kept, test_weeks)


def intermittent_demand(weekly: DataFrame) -> DataFrame:
    """Per product: how many weeks of its span had demand, and how the units spread.

    The span runs from a product's first to its last row. A week without a row counts as zero
    units, but is never made into a row: gaps come from the distance between weeks that sold.
    Returns and zeros are no demand, but count as they are in the mean and deviation.
    """
    week = F.floor(F.datediff("week_start", F.lit("1970-01-05").cast("date")) / 7)
    units = F.col("units_week").cast("double")
    earlier = _series().rowsBetween(Window.unboundedPreceding, -1)
    rows = weekly.select("sku_id", "week_start", week.alias("week"), units.alias("units"),
                         F.when(units > 0, week).alias("sold"))
    rows = rows.withColumn("gap", F.col("sold") - F.last("sold", ignorenulls=True).over(earlier) - 1)
    per = rows.groupBy("sku_id").agg(
        F.min("week").alias("first"), F.max("week").alias("last"), F.count("sold").alias("n_demand_weeks"),
        F.min("sold").alias("first_sold"), F.max("sold").alias("last_sold"), F.max("gap").alias("gap"),
        F.count("units").alias("k"), F.avg("units").alias("m"), F.var_pop("units").alias("v"))
    per = per.withColumn("n_weeks", F.col("last") - F.col("first") + 1)
    per = per.withColumn("mean_units", F.col("m") * F.col("k") / F.col("n_weeks"))
    # Squares around the mean over all weeks, from those around the mean of the rows.
    squares = F.expr("k * v + k * pow(m - mean_units, 2) + (n_weeks - k) * pow(mean_units, 2)")
    gap = F.when(F.col("n_demand_weeks") == 0, F.col("n_weeks")).otherwise(
        F.greatest("gap", F.col("first_sold") - F.col("first"), F.col("last") - F.col("last_sold")))
    return per.select("sku_id", "n_weeks", "n_demand_weeks", (1 - F.col("n_demand_weeks") / F.col("n_weeks")).alias("zero_share"),
                      "mean_units", F.when(F.col("n_weeks") > 1, F.sqrt(squares / (F.col("n_weeks") - 1))).alias("std_units"),
                      gap.cast("long").alias("longest_gap"))


def promo_uplift(weekly: DataFrame, level_weeks: int = 4) -> DataFrame:
    """Per product: how far demand in promotion weeks rises above its usual level.

    The usual level is the mean of the ``level_weeks`` latest earlier rows without a promotion,
    so a long promotion is measured against the time before it. Promotion weeks with fewer
    such rows are left out, and so are products without any other.
    """
    units, promo = F.col("units_week").cast("double"), F.col("promo_flag_week") == 1
    usual = Window.partitionBy("sku_id", "promo").orderBy("week_start").rowsBetween(1 - level_weeks, 0)
    earlier = _series().rowsBetween(Window.unboundedPreceding, -1)
    # Dealt by product first, which serves both windows and the totals.
    rows = weekly.select("sku_id", "week_start", units.alias("units"), promo.alias("promo")).repartition("sku_id")
    level = F.when(~F.col("promo") & (F.count("units").over(usual) == level_weeks), F.avg("units").over(usual))
    rows = rows.withColumn("level", level).withColumn("usual", F.last("level", ignorenulls=True).over(earlier))
    per = rows.where("promo and usual is not null").groupBy("sku_id").agg(
        F.count("*").alias("n_promo_weeks"), F.avg("units").alias("promo_units"), F.avg("usual").alias("usual_units"))
    return per.withColumn("uplift", F.when(F.col("usual_units") > 0, F.col("promo_units") / F.col("usual_units") - 1))


def intermittent_forecast(weekly: DataFrame, smoothing: float = 0.1) -> DataFrame:
    """Forecast the coming week of products that sell irregularly, and its past error beside the naive rule's.

    How much a week with demand sells and how many weeks lie between such weeks are smoothed
    apart (Croston's method); the forecast is their ratio. A week without a row counts as zero
    units. Such weeks are added up and never made into rows. Both errors are over all weeks after
    the first with demand. One product's weeks are folded in order: at most one per week of its history.
    """
    week = F.floor(F.datediff("week_start", F.lit("1970-01-05").cast("date")) / 7).cast("double")
    series = weekly.groupBy("sku_id").agg(F.sort_array(F.collect_list(F.struct(week.alias("week"), F.col("units_week").cast("double").alias("units")))).alias("weeks"))
    fields = ["size", "interval", "sold", "week", "units", "n", "error", "naive"]
    state = lambda *values: F.struct(*(v.cast("double").alias(name) for name, v in zip(fields, values)))

    def step(s, x):
        begun, sells = s["size"].isNotNull(), x["units"] > 0
        gap, forecast = x["week"] - s["week"] - 1, s["size"] / s["interval"]
        smooth = lambda old, new: old + smoothing * (new - old)
        jump = F.when(gap > 0, F.abs(s["units"]) + F.abs(x["units"])).otherwise(F.abs(x["units"] - s["units"]))
        return state(
            F.when(sells & begun, smooth(s["size"], x["units"])).when(sells, x["units"]).otherwise(s["size"]),
            F.when(sells & begun, smooth(s["interval"], x["week"] - s["sold"])).when(sells, x["week"] - s["sold"]).otherwise(s["interval"]),
            F.when(sells, x["week"]).otherwise(s["sold"]), x["week"], x["units"],
            s["n"] + F.when(begun, gap + 1).otherwise(0),
            s["error"] + F.when(begun, gap * forecast + F.abs(x["units"] - forecast)).otherwise(0),
            s["naive"] + F.when(begun, jump).otherwise(0))

    nothing, zero, before = F.lit(None), F.lit(0.0), F.element_at("weeks", 1)["week"] - 1
    done = series.select("sku_id", F.aggregate("weeks", state(nothing, nothing, before, before, zero, zero, zero, zero), step).alias("s"))
    mean = lambda total: F.when(F.col("s.n") > 0, F.col(total) / F.col("s.n"))
    return done.select("sku_id", F.coalesce(F.col("s.size") / F.col("s.interval"), F.lit(0.0)).alias("forecast"),
                       mean("s.error").alias("mae"), mean("s.naive").alias("naive_mae"))


def staged_datasets(weekly: DataFrame, min_weeks: int = MIN_WEEKS,
                    test_weeks: int = TEST_WEEKS) -> DataFrame:
    """Every weekly row with its stage flags, for profiles (one window pass).

    Adds ``in_history``, ``is_trainable`` and ``split`` (null unless the row
    reaches the datasets).
    """
    _check_test_weeks(test_weeks)
    featured = with_history(make_features(weekly)).withColumn("in_history", F.col("n_weeks") >= min_weeks)
    ok = F.col("in_history") & trainable(featured)
    n_ok = F.sum(F.when(ok, 1).otherwise(0)).over(_product())
    flagged = featured.withColumn("is_trainable", ok & (n_ok >= min_weeks + test_weeks))
    back = F.row_number().over(Window.partitionBy("sku_id", "is_trainable").orderBy(F.desc("week_start")))
    return flagged.withColumn(
        "split", F.when(F.col("is_trainable"),
                        F.when(back <= test_weeks, F.lit("test")).otherwise(F.lit("train"))))


def dataset_profile(weekly: DataFrame, min_weeks: int = MIN_WEEKS,
                    test_weeks: int = TEST_WEEKS) -> DataFrame:
    """Rows, products and first / last week at each stage of the build.

    Stages: loaded, min_history, trainable, train, test. Products are counted
    from a per-(stage, product) pre-aggregate instead of a distinct count.
    """
    staged = staged_datasets(weekly, min_weeks, test_weeks)
    stages = F.filter(F.array(
        F.lit("loaded"),
        F.when(F.col("in_history"), F.lit("min_history")),
        F.when(F.col("is_trainable"), F.lit("trainable")),
        F.col("split"),
    ), lambda s: s.isNotNull())
    per_sku = (staged.select("sku_id", "week_start", F.explode(stages).alias("stage"))
               .groupBy("stage", "sku_id")
               .agg(F.count(F.lit(1)).alias("n"), F.min("week_start").alias("lo"),
                    F.max("week_start").alias("hi")))
    agg = per_sku.groupBy("stage").agg(F.sum("n").cast("long").alias("n_rows"),
                                       F.count(F.lit(1)).cast("long").alias("n_skus"),
                                       F.min("lo").alias("first_week"), F.max("hi").alias("last_week"))
    spark = weekly.sparkSession
    names = spark.createDataFrame([(s, i) for i, s in enumerate(
        ["loaded", "min_history", "trainable", "train", "test"])], "stage string, _ord int")
    # agg has at most one row per stage, a proven bound for the broadcast.
    return (names.join(F.broadcast(agg), "stage", "left")
            .select("stage", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                    F.coalesce("n_skus", F.lit(0)).cast("long").alias("n_skus"),
                    "first_week", "last_week", "_ord")
            .orderBy("_ord").drop("_ord"))
