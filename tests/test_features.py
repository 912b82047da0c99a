"""Features, splits and the published baseline on made-up weekly series."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from shelfcast.functions.errors import PERCENT_EDGES, FRACTION_EDGES
from shelfcast.operators import evaluate as ev
from shelfcast.operators import features as fx

START = date(2020, 11, 2)


def _weekly(spark, series):
    rows = []
    for sku, weeks, price_null in series:
        for i, wk in enumerate(weeks, start=1):
            rows.append((START + timedelta(weeks=wk), sku, float(i), None if i == price_null else 1.0, 0.0, 0))
    return spark.createDataFrame(rows, "week_start date, sku_id string, units_week double, "
                                       "avg_net_price double, avg_discount_pct double, promo_flag_week int")


@pytest.fixture()
def weekly(spark):
    return _weekly(spark, [("A", range(23), None), ("B", range(22), None),
                           ("C", range(0, 46, 2), None), ("D", range(24), 12)])


def test_lags_means_calendar_target(weekly):
    row = fx.make_features(weekly).filter((F.col("sku_id") == "A") & (F.col("week_start") == date(2020, 12, 28))).collect()[0]
    assert (row["lag_1"], row["lag_2"], row["lag_4"]) == (8.0, 7.0, 5.0)
    assert (row["roll_mean_4"], row["roll_mean_8"]) == (6.5, 4.5)
    assert (row["month"], row["weekofyear"], row["target_next_week"]) == (12, 53, 10.0)


def test_gaps_are_rows_not_weeks(weekly):
    f = {r["sku_id"]: r for r in fx.make_features(weekly).filter(F.col("units_week") == 9.0).collect()}
    assert (f["A"]["lag_1"], f["A"]["roll_mean_8"], f["A"]["target_next_week"]) == \
           (f["C"]["lag_1"], f["C"]["roll_mean_8"], f["C"]["target_next_week"])


def test_split_counts_and_dropped_week(weekly):
    built = fx.build_datasets(weekly)
    counts = {(r["sku_id"], r["split"]): r["count"] for r in built.groupBy("sku_id", "split").count().collect()}
    assert counts == {("A", "train"): 8, ("A", "test"): 6, ("C", "train"): 8, ("C", "test"): 6,
                      ("D", "train"): 8, ("D", "test"): 6}
    d13 = built.filter((F.col("sku_id") == "D") & (F.col("units_week") == 13.0)).collect()[0]
    assert d13["lag_1"] == 12.0
    assert built.filter((F.col("sku_id") == "D") & (F.col("units_week") == 12.0)).count() == 0


def test_global_cutoff_on_c(weekly):
    rows = fx.filter_min_trainable(fx.drop_untrainable(fx.make_features(weekly.filter(F.col("sku_id") == "C"))))
    split = {r["split"]: r["count"] for r in fx.split_global_cutoff(rows).groupBy("split").count().collect()}
    assert split == {"train": 11, "test": 3}


def test_naive_rule_choice(weekly):
    test = fx.build_datasets(weekly).filter(F.col("split") == "test")
    assert ev.forecast_metrics(ev.score_naive(test, "lag_1")).collect()[0]["mae"] == pytest.approx(2.0)
    assert ev.forecast_metrics(ev.score_naive(test, "units_week")).collect()[0]["mae"] == pytest.approx(1.0)


def test_rejects_bad_test_weeks(weekly):
    with pytest.raises(ValueError):
        fx.build_datasets(weekly, test_weeks=0)


@pytest.fixture()
def published(spark):
    """17 made-up products whose single 6-unit miss gives the published figures."""
    rows = []
    for n, sku in enumerate(range(1644764, 1644781)):
        weeks = 31 if n < 4 else 30
        for i in range(weeks):
            units = 6.0 if (sku != 1644764 or i == weeks - 1) else 12.0
            promo = 1 if i == weeks - 2 else 0
            rows.append((date(2025, 1, 6) + timedelta(weeks=i), str(sku), units, 1.0, 35.0 * promo, promo))
    return spark.createDataFrame(rows, "week_start date, sku_id string, units_week double, "
                                       "avg_net_price double, avg_discount_pct double, promo_flag_week int")


def test_published_figures(published):
    built = fx.build_datasets(published)
    assert built.filter("split = 'train'").count() == 259
    test = built.filter("split = 'test'")
    assert test.count() == 102
    scored = ev.score_naive(test)
    m = ev.forecast_metrics(scored).collect()[0]
    assert (round(m["mae"], 6), round(m["rmse"], 6)) == (0.058824, 0.594089)
    promo = {r["promo_flag_week"]: (r["n_rows"], round(r["mean_abs_error"], 6))
             for r in ev.error_by_promo(scored).collect()}
    assert promo == {1: (17, 0.352941), 0: (85, 0.0)}
    assert fx.build_datasets(published, min_weeks=20).count() == 0
    ref = {r["discount_bucket"]: r["n_rows"] for r in ev.error_by_discount(scored, FRACTION_EDGES).collect()}
    assert ref == {"0%": 85, "0-5%": 0, "5-10%": 0, "10-20%": 0, "20%+": 0}
    pct = {r["discount_bucket"]: r["n_rows"] for r in ev.error_by_discount(scored, PERCENT_EDGES).collect()}
    assert pct["20%+"] == 17
    hist = [r["n_rows"] for r in ev.error_histogram(scored).collect()]
    assert hist[0] == 101 and hist[-1] == 1 and hist.count(0) == 18 and sum(hist) == 102


def test_buckets_and_constant_histogram(spark):
    from shelfcast.functions.errors import discount_bucket
    df = spark.createDataFrame([(v,) for v in (0.0, 0.5, 5.0, 10.0, 20.0, 35.0, 150.0)], "avg_discount_pct double")
    ref = [r[0] for r in df.select(discount_bucket(F.col("avg_discount_pct"), FRACTION_EDGES)).collect()]
    pct = [r[0] for r in df.select(discount_bucket(F.col("avg_discount_pct"), PERCENT_EDGES)).collect()]
    assert ref == ["0%", "20%+", None, None, None, None, None]
    assert pct == ["0%", "0-5%", "0-5%", "5-10%", "10-20%", "20%+", None]
    const = spark.createDataFrame([(2.0,), (2.0,)], "abs_error double")
    h = ev.error_histogram(const).collect()
    assert h[0]["bin_start"] == 1.5 and h[-1]["bin_end"] == 2.5 and sum(r["n_rows"] for r in h) == 2


def test_ranks_do_not_depend_on_partitions(spark):
    from shelfcast.operators.ordering import exact_quantiles, with_rank
    df = spark.createDataFrame([(f"s{i:03d}", float(i % 7)) for i in range(200)], "sku_id string, mae double")
    a = with_rank(df.repartition(1), [F.desc("mae"), F.asc("sku_id")]).orderBy("rank").collect()
    b = with_rank(df.repartition(13), [F.desc("mae"), F.asc("sku_id")]).orderBy("rank").collect()
    assert [r["sku_id"] for r in a] == [r["sku_id"] for r in b] and a[-1]["rank"] == 200
    q = exact_quantiles(df, "mae", [0.25, 0.5, 0.9])
    import numpy as np
    vals = np.array([i % 7 for i in range(200)], dtype=float)
    assert q[0.25] == pytest.approx(np.quantile(vals, 0.25)) and q[0.9] == pytest.approx(np.quantile(vals, 0.9))
