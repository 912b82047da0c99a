"""Jobs without expected-result SQL, checked against plain pandas / NumPy."""

import numpy as np
import pandas as pd
import pytest

from shelfcast.plans import ingest, reports
from tests.conftest import data_dir, same_rows


def _test_rows(scale="sf0.01"):
    df = pd.read_parquet(f"{data_dir(scale)}/test_rows.parquet")
    df["prediction"] = df["lag_1"]
    df["abs_error"] = (df["target_next_week"] - df["prediction"]).abs()
    return df


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_error_summary_within_rank_error(spark, scale):
    got = {r["statistic"]: r["value"] for r in reports.approx_error_summary(spark, data_dir(scale)).collect()}
    e = np.sort(_test_rows(scale)["abs_error"].to_numpy())
    n = len(e)
    assert got["count"] == n and got["min"] == e[0] and got["max"] == e[-1]
    assert got["mean"] == pytest.approx(e.mean(), rel=1e-9)
    assert got["std"] == pytest.approx(e.std(ddof=1), rel=1e-9)
    for name, p in (("25%", 0.25), ("50%", 0.5), ("75%", 0.75)):
        ranks = np.nonzero(e == got[name])[0]
        assert len(ranks) and np.min(np.abs(ranks - (n - 1) * p)) <= 0.01 * n


def test_reorder_points_by_hand(spark):
    got = {r["sku_id"]: r for r in reports.reorder_points(spark, data_dir("sf0.01")).collect()}
    df = _test_rows()
    err = df["target_next_week"] - df["prediction"]
    per = df.assign(err=err).groupby("sku_id").agg(mean_forecast=("prediction", "mean"), error_std=("err", "std"))
    assert set(got) == set(per.index)
    for sku, row in per.iterrows():
        std = 0.0 if np.isnan(row["error_std"]) else row["error_std"]
        assert got[sku]["reorder_point"] == pytest.approx(row["mean_forecast"] + 1.645 * std, rel=1e-9)


def test_create_tables_is_idempotent_and_notices_an_old_staging_table(spark, tmp_path):
    from shelfcast.schemas import STAGING
    from shelfcast.sources.tables import Warehouse, _with_partition
    wh = Warehouse(spark, str(tmp_path / "wh"))
    first = {r["table"]: r["created"] for r in wh.create_tables().collect()}
    assert first == {"staging": True, "line_items": True, "sku_weekly": True}
    assert not any(r["created"] for r in wh.create_tables().collect())
    old = Warehouse(spark, str(tmp_path / "old"))
    # An older staging table, written before the brand column existed.
    spark.createDataFrame([("a.csv", 3, "1", "x")], "source_file string, line_no long, inv_num string, load_id string") \
        .write.partitionBy("load_id").parquet(old.path("staging"))
    flags = {r["table"]: r["brand_column_added"] for r in old.create_tables().collect()}
    assert flags["staging"] is True
    assert old._read("staging", _with_partition(STAGING, "load_id")).select("brand_raw").first()[0] is None


def test_error_analysis_holds_every_report(spark):
    folder = data_dir("sf0.01")
    found = reports.naive_error_analysis(spark, folder).collect()
    alone = {
        "preview": reports.preview_rows, "metrics": reports.forecast_metrics, "error_summary": reports.error_summary,
        "error_counts": reports.error_value_counts, "error_histogram": reports.error_histogram,
        "actual_vs_predicted": reports.actual_vs_predicted, "scorecard": reports.sku_scorecard,
        "worst": reports.worst_skus, "best": reports.best_skus, "worst_series": reports.worst_sku_series,
        "by_promo": reports.error_by_promo, "by_discount": reports.error_by_discount, "by_week": reports.error_by_week,
        "sample_series": reports.sample_sku_series, "largest": reports.largest_errors, "summary": reports.evaluation_summary,
    }
    assert {r["section"] for r in found} == set(alone) | {"by_discount_percent"}
    for section, job in alone.items():
        rows = job(spark, folder).collect()
        for metric in {r["metric"] for r in found if r["section"] == section}:
            values = [(r["value"],) for r in found if (r["section"], r["metric"]) == (section, metric)]
            same_rows(values, [(None if r[metric] is None else float(r[metric]),) for r in rows])
    assert all(r["sku_id"] for r in found if r["section"] in ("worst", "best", "largest", "summary"))
