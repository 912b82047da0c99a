"""Physical plans: no Python, no single-partition shuffles, pruned scans."""

import contextlib
import io

import pytest

from shelfcast.plans import datasets, ingest, reports
from tests.conftest import data_dir


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


WHOLE_TABLE_JOBS = [
    ingest.weekly_demand, ingest.dedupe_line_items, ingest.worst_skus_from_invoices, ingest.skip_loaded_files,
    reports.sku_scorecard, reports.row_errors, reports.error_by_week, reports.prediction_intervals,
    datasets.build_model_datasets, datasets.lag_features, datasets.rolling_means, datasets.drop_untrainable_rows,
    datasets.split_per_sku, datasets.walk_forward_validation, reports.mae_by_sku, reports.error_value_counts,
]


@pytest.mark.parametrize("job", WHOLE_TABLE_JOBS, ids=[j.__name__ for j in WHOLE_TABLE_JOBS])
def test_no_python_and_no_single_task_stage(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    # The only single-partition exchange allowed carries the table of
    # per-partition row counts of a global ranking: one row per partition.
    for section in plan.split("\n\n"):
        if section.lstrip().startswith("(") and "Exchange" in section.split("\n")[0] and "SinglePartition" in section:
            assert "_part" in section and "_size" in section, section


@pytest.mark.parametrize("job", [reports.worst_skus, reports.largest_errors, reports.preview_rows])
def test_top_k_is_bounded(spark, job):
    assert "TakeOrderedAndProject" in _plan(job(spark, data_dir("sf0.01")))


def test_weekly_roll_up_reads_only_its_columns_and_aggregates_map_side(spark):
    plan = _plan(ingest.weekly_demand(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<invoice_date:date,sku_id:string,units:decimal(18,6),net_unit_price:decimal(18,6)," \
           "discount_pct:int,promo_flag:int>" in plan
    assert plan.count("HashAggregate") >= 2 and plan.count("Exchange (") == 1


def test_dataset_build_shuffles_once(spark):
    from shelfcast.operators import features as fx
    from shelfcast.sources.tables import TableFolder
    plan = _plan(fx.build_datasets(TableFolder(spark, data_dir("sf0.01")).sku_weeks))
    assert plan.count("Exchange (") == 1
