"""Command line for spark-submit: ``python -m shelfcast <command> ...``.

Commands:
    reload    --exports DIR --warehouse DIR      empty the tables, load every export, rebuild weekly
    load-new  --exports DIR --warehouse DIR      add new exports on top of the stored lines (resumable)
    load-one  --exports DIR --warehouse DIR --file NAME   load one export onto the stored lines
    weekly    --warehouse DIR                    rebuild the weekly table from the stored lines
    datasets  --warehouse DIR --out DIR          build and write train / test from the weekly table
    baseline  --datasets DIR                     naive forecast: MAE, RMSE, ten worst products
    train     --datasets DIR --model DIR         boosted trees with early stopping, evaluate, save
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


# Rows of a report that a command prints; the tables have them all.
EXAMPLES = 20


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="shelfcast")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("reload", "load-new"):
        s = sub.add_parser(name)
        s.add_argument("--exports", required=True, help="folder of invoice export CSV files")
        s.add_argument("--warehouse", required=True, help="root folder of the stored tables")
    s = sub.add_parser("load-one")
    s.add_argument("--exports", required=True)
    s.add_argument("--warehouse", required=True)
    s.add_argument("--file", required=True, help="name of the export to load")
    s = sub.add_parser("weekly")
    s.add_argument("--warehouse", required=True)
    s = sub.add_parser("datasets")
    s.add_argument("--warehouse", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--min-weeks", type=int, default=8)
    s.add_argument("--test-weeks", type=int, default=6)
    s = sub.add_parser("baseline")
    s.add_argument("--datasets", required=True)
    s = sub.add_parser("train")
    s.add_argument("--datasets", required=True)
    s.add_argument("--model", required=True)
    return p


def run(argv: list[str], spark: SparkSession | None = None) -> dict:
    """Run one command; returns its summary figures (also printed)."""
    from shelfcast.operators import evaluate as ev
    from shelfcast.operators import model as gbm
    from shelfcast.operators.weekly import weekly_demand
    from shelfcast.plans.datasets import build_and_save
    from shelfcast.plans.loading import ExportSet, load_new, load_one_file, reload_all
    from shelfcast.sources.tables import Warehouse, read_datasets

    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"shelfcast {args.command}").getOrCreate()
    out: dict = {}
    if args.command in ("reload", "load-new"):
        exp = ExportSet.read_folder(spark, args.exports)
        wh = Warehouse(spark, args.warehouse)
        if args.command == "reload":
            load_id = reload_all(spark, exp, wh)["load_id"]
        else:
            load_id = load_new(spark, exp, wh)
            wh.refresh_weeks(load_id, weekly_demand)
        rejected, audit = wh.report("rejected_files", load_id), wh.report("load_audit", load_id)
        out["n_rejected"], out["n_loaded"] = rejected.count(), audit.count()
        out["rejected"] = [(r["source_file"], r["reason"]) for r in rejected.limit(EXAMPLES).collect()]
        out["audit"] = [tuple(r) for r in audit.drop("load_id").limit(EXAMPLES).collect()]
        out["line_items"] = wh.line_items().count()
    elif args.command == "load-one":
        wh = Warehouse(spark, args.warehouse)
        out["load_id"] = load_one_file(spark, ExportSet.read_folder(spark, args.exports), wh, args.file)
        out["line_items"] = wh.line_items().count()
    elif args.command == "weekly":
        wh = Warehouse(spark, args.warehouse)
        wh.write_weekly(weekly_demand(wh.line_items()))
        out["weekly_rows"] = wh.weekly().count()
    elif args.command == "datasets":
        built = build_and_save(Warehouse(spark, args.warehouse).weekly(), args.out, args.min_weeks, args.test_weeks)
        out.update({r["split"]: r["count"] for r in built.groupBy("split").count().collect()})
    elif args.command == "baseline":
        _, test = read_datasets(spark, args.datasets)
        scored = ev.score_naive(test)
        m = ev.forecast_metrics(scored).first()
        out.update(mae=m["mae"], rmse=m["rmse"], worst=[(r["sku_id"], r["mae"]) for r in ev.top_mae(scored, 10).collect()])
    elif args.command == "train":
        train, test = read_datasets(spark, args.datasets)
        fitted = gbm.fit_forecaster(train, test)
        scored = gbm.scored(fitted, test)
        m = ev.forecast_metrics(scored).first()
        fitted.save(args.model)
        out.update(best_round=fitted.best_round, mae=m["mae"], rmse=m["rmse"],
                   worst=[(r["sku_id"], r["mae"]) for r in ev.top_mae(scored, 10).collect()])
    for k, v in out.items():
        print(f"{k}: {v}")
    return out


if __name__ == "__main__":
    run(sys.argv[1:])
    sys.exit(0)
