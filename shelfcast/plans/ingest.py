"""Invoice-export jobs over a folder of tables.

``invoice_records`` stands for the export folder's contents (one row per CSV
record), ``export_files`` for its listing, and ``invoice_lines`` for line
items stored by earlier loads. Jobs that write do so under a fresh warehouse
folder in the shared folder; stored ``invoice_lines`` are read, never changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import ingest
from shelfcast.operators import evaluate as ev
from shelfcast.operators import features as fx
from shelfcast.operators.weekly import weekly_demand as weekly_rollup
from shelfcast.operators.weekly import with_week_start
from shelfcast.plans.datasets import build_and_save
from shelfcast.plans.loading import BATCH_PREFIX, ExportSet, load_new, load_one_file, reload_all
from shelfcast.schemas import LINE_ITEM_COLUMNS
from shelfcast.session import new_work_dir
from shelfcast.sources import exports
from shelfcast.sources.tables import TableFolder, Warehouse


def _exports(spark: SparkSession, folder: str) -> ExportSet:
    t = TableFolder(spark, folder)
    return ExportSet.read(t.invoice_records, t.export_files)


def scan_invoice_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every '.csv' export split into its CSV fields."""
    return exports.parse_records(exports.csv_records(TableFolder(spark, folder).invoice_records))


def _all_csv_layouts(spark: SparkSession, folder: str):
    records = exports.csv_records(TableFolder(spark, folder).invoice_records)
    cells = exports.parse_records(records)
    layouts = exports.file_layouts(cells)
    return cells, layouts, layouts.count()


def filter_detail_records(spark: SparkSession, folder: str) -> DataFrame:
    cells, layouts, bound = _all_csv_layouts(spark, folder)
    return exports.detail_records(cells, layouts, bound)


def map_detail_columns(spark: SparkSession, folder: str) -> DataFrame:
    cells, layouts, bound = _all_csv_layouts(spark, folder)
    return exports.detail_fields(cells, layouts, bound).select(
        "source_file", "line_no", "inv_num", "invoice_date_raw", "sku_id_raw", "brand_raw",
        "description_raw", "qty_raw", "reg_unit_raw", "net_unit_raw")


def clean_numeric_columns(spark: SparkSession, folder: str) -> DataFrame:
    cells, layouts, bound = _all_csv_layouts(spark, folder)
    return ingest.clean_numbers(exports.detail_fields(cells, layouts, bound))


def clean_invoice_dates(spark: SparkSession, folder: str) -> DataFrame:
    cells, layouts, bound = _all_csv_layouts(spark, folder)
    return ingest.clean_dates(exports.detail_fields(cells, layouts, bound))


def validate_invoice_files(spark: SparkSession, folder: str) -> DataFrame:
    return _exports(spark, folder).validation()


def drop_incomplete_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _exports(spark, folder).staging().select("source_file", "line_no")


def discount_pct(spark: SparkSession, folder: str) -> DataFrame:
    return _exports(spark, folder).lines().select("source_file", "line_no", "discount_pct")


def promo_flag(spark: SparkSession, folder: str) -> DataFrame:
    return _exports(spark, folder).lines().select("source_file", "line_no", "discount_pct", "promo_flag")


def dedupe_line_items(spark: SparkSession, folder: str) -> DataFrame:
    """First line per (invoice, product) by file name then line, over all exports."""
    return ingest.first_wins(_exports(spark, folder).lines()).select(*LINE_ITEM_COLUMNS)


def insert_new_line_items(spark: SparkSession, folder: str) -> DataFrame:
    """First-wins incoming lines whose key is not stored, appended to the store."""
    t = TableFolder(spark, folder)
    exp = ExportSet.read(t.invoice_records, t.export_files)
    wh = Warehouse(spark, new_work_dir(spark, "insert_new_line_items"), seed_line_items=t.invoice_lines)
    inserted = ingest.not_stored(ingest.first_wins(exp.lines()), wh.line_items())
    wh.write_line_items(inserted, "insert")
    return wh.own_line_items().filter(F.col("load_id") == "insert").select(*LINE_ITEM_COLUMNS)


def replace_staging_file(spark: SparkSession, folder: str) -> DataFrame:
    """Stage every accepted export twice into one warehouse; rows stay single."""
    exp = _exports(spark, folder)
    wh = Warehouse(spark, new_work_dir(spark, "replace_staging_file"))
    exp.persist()  # the checks and both loads read the same parsed records
    try:
        ok = exp.validation().filter(F.col("status") == "accepted").select("source_file").persist()
        for load_id in ("stage-1", "stage-2"):
            wh.replace_staging(exp.staging(ok), ok, load_id)
        ok.unpersist()
    finally:
        exp.unpersist()
    return wh.staging()


def _reload(spark: SparkSession, folder: str, name: str) -> Warehouse:
    wh = Warehouse(spark, new_work_dir(spark, name))
    reload_all(spark, _exports(spark, folder), wh)
    return wh


def print_rejected(wh: Warehouse, examples: int = 5) -> None:
    """Print how many exports each reason rejects, and a few; the table has them all."""
    rejected = wh.report("rejected_files")
    for r in rejected.groupBy("reason").count().orderBy("reason").limit(20).collect():
        print(f"rejected {r['count']}: {r['reason']}")
    for r in rejected.limit(examples).collect():
        print(f"for example {r['source_file']}: {r['reason']}")


def reload_all_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Full reload into empty tables; returns the rebuilt weekly table."""
    wh = _reload(spark, folder, "reload_all_invoices")
    print_rejected(wh)
    return wh.weekly()


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    wh = _reload(spark, folder, "load_audit")
    total = wh.line_items().count()
    print(f"line items after the load: {total}")
    return wh.report("load_audit").drop("load_id")


def _newest_accepted(exp: ExportSet) -> str:
    checks = exp.validation().filter(F.col("status") == "accepted")
    return checks.agg(F.max("source_file")).collect()[0][0]


def load_new_exports(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    exp = ExportSet.read(t.invoice_records, t.export_files)
    wh = Warehouse(spark, new_work_dir(spark, "load_new_exports"), seed_line_items=t.invoice_lines)
    load_id = load_new(spark, exp, wh)
    return wh.own_line_items().filter(F.col("load_id") == load_id).select(*LINE_ITEM_COLUMNS)


def load_invoice_file(spark: SparkSession, folder: str) -> DataFrame:
    """Load the newest accepted export by name, as the single-file command does."""
    t = TableFolder(spark, folder)
    name = _newest_accepted(ExportSet.read(t.invoice_records, t.export_files))
    # Only the named file's records are read: the filter reaches the scan.
    one = ExportSet.read(t.invoice_records.filter(F.col("source_file") == name),
                         t.export_files.filter(F.col("file_name") == name))
    wh = Warehouse(spark, new_work_dir(spark, "load_invoice_file"), seed_line_items=t.invoice_lines)
    load_id = load_one_file(spark, one, wh, name)
    for r in wh.report("load_audit", load_id).collect() if load_id else []:
        print(f"{r['source_file']}: staged {r['staged_rows']}, inserted {r['inserted_rows']}, "
              f"skipped {r['skipped_rows']}")
    if load_id is None:
        return spark.createDataFrame([], wh.own_line_items().select(*LINE_ITEM_COLUMNS).schema)
    return wh.own_line_items().filter(F.col("load_id") == load_id).select(*LINE_ITEM_COLUMNS)


def restart_ingest_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """A load of new exports stopped part-way, then started again to the end.

    The stop is reproduced the way a crash leaves the warehouse: the load
    is logged as started, staging holds the first half of the files, and the
    line-item partition holds a partial write. Two restarts follow (the
    second finds nothing pending and adds nothing).
    """
    t = TableFolder(spark, folder)
    exp = ExportSet.read(t.invoice_records, t.export_files)
    wh = Warehouse(spark, new_work_dir(spark, "restart_ingest_after_stop"), seed_line_items=t.invoice_lines)
    load_id = f"{BATCH_PREFIX}interrupted"
    wh.log_load(load_id, "started")
    names = exp.listing.select("source_file")
    first_half = names.orderBy("source_file").limit(max(1, exp.bound // 2))
    wh.replace_staging(exp.staging(first_half), first_half, load_id)
    partial = ingest.first_wins(exp.lines(first_half)).filter(F.col("line_no") % 2 == 0)
    wh.write_line_items(partial, load_id)
    resumed = load_new(spark, exp, wh)
    again = load_new(spark, exp, wh)
    added = wh.own_line_items()
    n_again = added.filter(F.col("load_id") == again).count()
    print(f"resumed load {resumed}; a further restart added {n_again} lines")
    return added.select(*LINE_ITEM_COLUMNS)


def exports_to_naive_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Raw exports -> tables -> datasets -> naive forecast error, end to end."""
    wh = _reload(spark, folder, "exports_to_naive_metrics")
    print_rejected(wh)
    both = build_and_save(wh.weekly(), f"{wh.root}/datasets")
    test = both.filter(F.col("split") == "test")
    scored = ev.score_naive(test)
    per = scored.groupBy("sku_id").agg(F.count(F.lit(1)).alias("n"), F.sum("abs_error").alias("a"),
                                       F.sum("squared_error").alias("s"))
    return per.agg(F.sum("n").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_skus"),
                   (F.sum("a") / F.sum("n")).alias("mae"), F.sqrt(F.sum("s") / F.sum("n")).alias("rmse"))


def weekly_reorder_run(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly run: load new exports, rebuild demand and datasets, and set reorder points."""
    t = TableFolder(spark, folder)
    wh = Warehouse(spark, new_work_dir(spark, "weekly_reorder_run"), seed_line_items=t.invoice_lines)
    load_new(spark, _exports(spark, folder), wh)
    print_rejected(wh)
    wh.write_weekly(weekly_rollup(wh.line_items()))
    both = build_and_save(wh.weekly(), f"{wh.root}/datasets")
    return ev.weekly_reorder_points(both.where("split = 'test'"))


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the tables in a fresh warehouse, then again (nothing new the second time)."""
    wh = Warehouse(spark, new_work_dir(spark, "create_tables"))
    wh.create_tables()
    return wh.create_tables()


# -- stored line items -------------------------------------------------------

def skip_loaded_files(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return ingest.stored_file_counts(exports.csv_listing(t.export_files), t.invoice_lines)


def week_start(spark: SparkSession, folder: str) -> DataFrame:
    lines = TableFolder(spark, folder).invoice_lines
    return with_week_start(lines).select("invoice_num", "sku_id", "invoice_date", "week_start")


def weekly_demand(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_rollup(TableFolder(spark, folder).invoice_lines)


def rebuild_weekly_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the weekly table twice from the stored lines; read it back."""
    wh = Warehouse(spark, new_work_dir(spark, "rebuild_weekly_table"),
                   seed_line_items=TableFolder(spark, folder).invoice_lines)
    for _ in range(2):
        wh.write_weekly(weekly_rollup(wh.line_items()))
    return wh.weekly()


def worst_skus_from_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Stored lines -> weekly -> datasets -> ten worst products for the naive rule."""
    weekly = weekly_rollup(TableFolder(spark, folder).invoice_lines)
    test = fx.build_datasets(weekly).filter(F.col("split") == "test")
    return ev.top_mae(ev.score_naive(test), k=10).select("sku_id", "mae")


def jdbc_table_io(spark: SparkSession, folder: str) -> DataFrame:
    """Append stored lines and their weekly roll-up to a database; read back.

    The database is an embedded Derby database created in a fresh folder of
    the shared folder; it lives inside this Spark process and opens no port.
    Any JDBC URL works the same way.
    """
    from shelfcast.sources import jdbc

    lines = TableFolder(spark, folder).invoice_lines
    url = f"jdbc:derby:{new_work_dir(spark, 'jdbc')}/db;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    jdbc.append_line_items(lines, url, properties=props)
    jdbc.append_weekly(weekly_rollup(jdbc.read_table(spark, url, "line_items", props)), url, properties=props)
    weekly = jdbc.read_table(spark, url, "sku_weekly", props)
    return weekly.select(
        "week_start", "sku_id", F.col("units_week").cast("decimal(28,6)").alias("units_week"),
        "avg_net_price", "avg_discount_pct", F.col("promo_flag_week").cast("int").alias("promo_flag_week"))
