"""Loading small made-up invoice exports with the awkward cases written in."""

import csv
import io
import uuid
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from shelfcast.functions.pricing import discount_pct, promo_flag
from shelfcast.operators import ingest
from shelfcast.plans.loading import ExportSet, load_new, reload_all
from shelfcast.sources import exports
from shelfcast.sources.tables import Warehouse
from tests.conftest import data_dir, same_rows

FULL = ["RecType", "InvNum", "InvoiceDate", "CustAddr1", "CustAddr2", "Trip", "ZipCode"] + \
       [f"Pad{i}" for i in range(7, 28)] + ["", ""]
NO_BRAND = ["RecType", "InvNum", "InvoiceDate", "CustAddr2", "Trip", "ZipCode"] + \
           [f"Pad{i}" for i in range(6, 28)] + ["", ""]
NO_TRIP = ["RecType", "InvNum", "InvoiceDate", "CustAddr1", "CustAddr2", "ZipCode"] + \
          [f"Pad{i}" for i in range(6, 28)] + ["", ""]


def _record(cells):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(cells)
    return buf.getvalue()


def _detail(names, rec, inv, day, sku, qty, reg, net, brand="Acme", desc="Thing"):
    values = {"RecType": rec, "InvNum": inv, "InvoiceDate": sku, "CustAddr1": brand,
              "CustAddr2": desc, "Trip": reg, "ZipCode": net}
    cells = [values.get(n, "") for n in names]
    cells[28], cells[29] = day, qty
    return cells


def _file(names, details):
    rows = [names, ["Header", "H1"] + [""] * 28, ["RecType", "InvNum", "ProductID"] + [""] * 27]
    return [_record(r) for r in rows + details]


# Made-up exports: a.csv and b.csv load; c.csv has no detail rows; d.csv lacks Trip.
FILES = {
    "a.csv": _file(FULL, [
        _detail(FULL, "Detail", "1001", "02/16/2026", "007", "1,200", "10.00", "6.50"),
        _detail(FULL, "Detail", "1001", "02/16/2026", "007", "5", "10.00", "10.00"),
        _detail(FULL, "  Detail ", "1002", "02/22/2026", "007", "6", "10.00", "9.00"),
        _detail(FULL, "Detail", "1003", "02/23/2026", "007", "-2", "10.00", ""),
        _detail(FULL, "Detail", "1003", "02/30/2026", "008", "1", "1", "1"),
        _detail(FULL, "Detail", "1003", "02/23/2026", "009", "$5", "1", "1"),
        _detail(FULL, "Detail", "1003", "02/23/2026", "NA", "1", "1", "1"),
        _detail(FULL, "detail", "1003", "02/23/2026", "011", "1", "1", "1"),
    ]),
    "b.csv": _file(NO_BRAND, [
        _detail(NO_BRAND, "Detail", "1001", "02/16/2026", "007", "99", "10.00", "10.00"),
        _detail(NO_BRAND, "Detail", "1004", "02/17/2026", "010", "3", "2.00", "1.39"),
    ]),
    "c.csv": _file(FULL, []),
    "d.csv": _file(NO_TRIP, [_detail(NO_TRIP, "Detail", "1005", "02/17/2026", "012", "1", "", "1")]),
}


@pytest.fixture()
def exports_df(spark):
    rows = [(name, i, rec) for name, recs in FILES.items() for i, rec in enumerate(recs)]
    records = spark.createDataFrame(rows, "source_file string, line_no long, record string")
    listing = spark.createDataFrame([(n, datetime(2026, 3, 1, i), 100) for i, n in enumerate(FILES)],
                                    "file_name string, arrived_at timestamp, size_bytes long")
    return records, listing


def _warehouse(spark, tmp_path, seed=None):
    return Warehouse(spark, str(tmp_path / uuid.uuid4().hex), seed_line_items=seed)


def test_validation(spark, exports_df):
    exp = ExportSet.read(*exports_df)
    got = {r["source_file"]: r["status"] for r in exp.validation().collect()}
    assert got == {"a.csv": "accepted", "b.csv": "accepted", "c.csv": "rejected", "d.csv": "rejected"}


def test_reload_weekly_and_audit(spark, exports_df, tmp_path):
    exp = ExportSet.read(*exports_df)
    wh = _warehouse(spark, tmp_path)
    reload_all(spark, exp, wh)
    weekly = {(r["week_start"], r["sku_id"]): r for r in wh.weekly().collect()}
    assert set(weekly) == {(date(2026, 2, 16), "007"), (date(2026, 2, 23), "007"), (date(2026, 2, 16), "010")}
    w = weekly[(date(2026, 2, 16), "007")]
    assert float(w["units_week"]) == 1206 and w["avg_net_price"] == pytest.approx(7.75)
    assert w["avg_discount_pct"] == pytest.approx(22.5) and w["promo_flag_week"] == 1
    w = weekly[(date(2026, 2, 23), "007")]
    assert float(w["units_week"]) == -2 and w["avg_net_price"] is None and w["promo_flag_week"] == 0
    w = weekly[(date(2026, 2, 16), "010")]
    assert w["avg_discount_pct"] == 31 and w["promo_flag_week"] == 1
    audit = {r["source_file"]: (r["staged_rows"], r["inserted_rows"], r["skipped_rows"])
             for r in wh.report("load_audit").collect()}
    assert audit == {"a.csv": (4, 3, 1), "b.csv": (2, 1, 1)}
    rejected = {r["source_file"] for r in wh.report("rejected_files").collect()}
    assert rejected == {"c.csv", "d.csv"}


def test_second_load_changes_nothing(spark, exports_df, tmp_path):
    exp = ExportSet.read(*exports_df)
    wh = _warehouse(spark, tmp_path)
    first = load_new(spark, exp, wh)
    before = sorted(map(tuple, wh.line_items().collect()))
    second = load_new(spark, exp, wh)
    assert wh.own_line_items().filter(F.col("load_id") == second).count() == 0
    assert sorted(map(tuple, wh.line_items().collect())) == before
    assert first != second and len(before) == 4
    staged = wh.staging().groupBy("source_file").count().collect()
    assert {r["source_file"]: r["count"] for r in staged} == {"a.csv": 4, "b.csv": 2}


def test_stored_rows_win_and_files_skip(spark, exports_df, tmp_path):
    exp = ExportSet.read(*exports_df)
    stored = ingest.first_wins(exp.lines()).filter(F.col("source_file") == "b.csv")
    wh = _warehouse(spark, tmp_path, seed=stored)
    load_id = load_new(spark, exp, wh)
    added = wh.own_line_items().filter(F.col("load_id") == load_id)
    # b.csv is stored already: skipped. a.csv's (1001, 007) is inserted since b's copy
    # of that key was not stored (b's first-wins row for it lost to a's).
    assert {r["source_file"] for r in added.collect()} == {"a.csv"}


def test_restart_after_partial_load_equals_one_run(spark, exports_df, tmp_path):
    exp = ExportSet.read(*exports_df)
    clean = _warehouse(spark, tmp_path)
    load_new(spark, exp, clean)
    expected = sorted(map(tuple, clean.line_items().collect()))
    wh = _warehouse(spark, tmp_path)
    wh.log_load("load-stopped", "started")
    first = exp.listing.filter(F.col("source_file") == "a.csv")
    wh.replace_staging(exp.staging(first), first, "load-stopped")
    wh.write_line_items(ingest.first_wins(exp.lines(first)).limit(1), "load-stopped")
    assert load_new(spark, exp, wh) == "load-stopped"
    assert sorted(map(tuple, wh.line_items().collect())) == expected
    assert wh.staging().count() == clean.staging().count()


def test_restart_after_staging_does_not_parse_again(spark, exports_df, tmp_path, monkeypatch):
    exp = ExportSet.read(*exports_df)
    clean = _warehouse(spark, tmp_path)
    load_new(spark, exp, clean)
    wh = _warehouse(spark, tmp_path)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(wh, "write_line_items", stop)
        load_new(spark, exp, wh)
    monkeypatch.setattr(ExportSet, "details", stop)
    load_new(spark, exp, wh)
    assert sorted(map(tuple, wh.line_items().collect())) == sorted(map(tuple, clean.line_items().collect()))


def test_a_week_is_one_file(spark, tmp_path):
    wh = _warehouse(spark, tmp_path)
    rows = spark.range(4000).selectExpr(
        "date_add(date'2024-01-01', cast(id % 4 * 7 as int)) week_start", "cast(id as string) sku_id",
        "cast(1 as decimal(28,6)) units_week", "1D avg_net_price", "0D avg_discount_pct", "0 promo_flag_week")
    wh.write_weekly(rows.repartition(16))
    assert len(wh.weekly().inputFiles()) == 4


@pytest.mark.parametrize("reg,net,pct,flag", [
    ("10.00", "6.50", 35, 1), ("10.00", "7.00", 30, 0), ("10.00", "6.95", 30, 0), ("2.00", "1.39", 31, 1),
    ("8.00", "7.00", 12, 0), ("5.00", "6.00", 0, 0), ("0", "1.00", 0, 0), (None, "1.00", 0, 0),
    ("10.00", None, 0, 0), ("10.00", "-5.00", 150, 1),
])
def test_discount_and_promo(spark, reg, net, pct, flag):
    df = spark.createDataFrame([(reg, net)], "reg string, net string").select(
        F.col("reg").cast("decimal(18,6)").alias("reg"), F.col("net").cast("decimal(18,6)").alias("net"))
    row = df.select(discount_pct(F.col("reg"), F.col("net")).alias("p")).select(
        "p", promo_flag(F.col("p")).alias("f")).collect()[0]
    assert (row["p"], row["f"]) == (pct, flag)


def test_numbers_dates_and_tokens(spark):
    from shelfcast.functions.cleaning import null_if_missing, parse_date, parse_decimal
    vals = [("1,200", "02/16/2026"), (" 3 ", " 2026-02-16"), ("$5", "04/31/2026"), ("12f", "02/16/26"),
            ("NaN", "2/3/2026"), ("NA", ""), ("1e3", None)]
    df = spark.createDataFrame(vals, "q string, d string")
    got = df.select(parse_decimal(F.col("q")).alias("q"), parse_date(F.col("d")).alias("d"),
                    null_if_missing(F.col("q")).alias("t")).collect()
    assert [None if r["q"] is None else float(r["q"]) for r in got] == [1200, 3, None, None, None, None, None]
    assert [r["d"] for r in got] == [date(2026, 2, 16), date(2026, 2, 16), None, None, date(2026, 2, 3), None, None]
    assert [r["t"] for r in got][3:6] == ["12f", None, None]


def test_folder_of_files_loads_like_the_records_table(spark, exports_df, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    for name, recs in FILES.items():
        (folder / name).write_text("\n".join(recs) + "\n")
    (folder / "e.csv").write_text("")  # an empty export
    (folder / "f.csv.part").write_text("\n".join(FILES["a.csv"]) + "\n")  # not an export yet
    from_folder = ExportSet.read_folder(spark, str(folder))
    from_table = ExportSet.read(*exports_df)
    status = {r["source_file"]: r["status"] for r in from_folder.validation().collect()}
    assert status == {"a.csv": "accepted", "b.csv": "accepted", "c.csv": "rejected",
                      "d.csv": "rejected", "e.csv": "rejected"}
    same_rows(from_folder.lines().collect(), from_table.lines().collect())


def test_records_keep_all_fields_and_stray_quotes(spark):
    wide = ",".join(f"f{i}" for i in range(38)) + ",Trip,ZipCode"
    rows = [("a.csv", 0, wide), ("a.csv", 1, '5" pipe,b,6" c,d'), ("a.csv", 2, 'x,"a ""b"", c\nd",,"",'), ("a.csv", 3, ""),
            ("a.csv", 4, '"' + "long, " * 50_000 + '",end')]
    cells = {r.line_no: r.cells for r in exports.parse_records(spark.createDataFrame(rows, "source_file string, line_no long, record string")).collect()}
    assert cells[0] == wide.split(",")
    assert cells[1] == ['5" pipe', "b", '6" c', "d"]
    assert cells[2] == ["x", 'a "b", c\nd', None, None, None] and cells[3] == [None]
    assert len(cells[4]) == 2 and len(cells[4][0]) == 300_000


def test_mended_export_loads_on_the_next_reload(spark, tmp_path):
    folder, wh = tmp_path / "exports", Warehouse(spark, str(tmp_path / "wh"))
    folder.mkdir()
    (folder / "a.csv").write_text("\n".join(FILES["a.csv"]) + "\n")
    (folder / "b.csv").write_text("")
    reload_all(spark, ExportSet.read_folder(spark, str(folder)), wh)
    assert [r.source_file for r in wh.report("rejected_files").collect()] == ["b.csv"]
    (folder / "b.csv").write_text("\n".join(FILES["b.csv"]) + "\n")
    reload_all(spark, ExportSet.read_folder(spark, str(folder)), wh)
    assert wh.report("rejected_files").count() == 0
    assert wh.line_items().where("source_file = 'b.csv'").count() > 0


def test_empty_rewrite_leaves_no_old_rows(spark, exports_df, tmp_path):
    exp, wh = ExportSet.read(*exports_df), Warehouse(spark, str(tmp_path / "wh"))
    lines = ingest.first_wins(exp.lines())
    wh.write_line_items(lines, "load-1")
    wh.write_line_items(lines, "stream-x-1")
    wh.write_line_items(lines.limit(0), "load-1")
    assert {r.load_id for r in wh.own_line_items().select("load_id").distinct().collect()} == {"stream-x-1"}
    wh.log_load("stream-x-1", "started")
    assert load_new(spark, exp, wh).startswith("load-")
    assert wh.own_line_items().where("load_id = 'stream-x-1'").count() == lines.count()


def test_records_of_a_folder_keep_their_fields_and_numbers(spark, tmp_path):
    from shelfcast.sources.export_folder import list_folder, read_folder_cells
    long = "x" * 200_000
    # Made-up records with quotes out of place, line breaks inside fields and one field alone.
    (tmp_path / "a.csv").write_text(f'h1,h2\n"a\nb, ""q""",{long},late\n\n"one, ""field"""\n5" pipe,6" c,\n')
    (tmp_path / "b.csv").write_bytes(b'x,y\r\nx2,"y\r\n2"\r\n')
    (tmp_path / "c.csv").write_text("")
    (tmp_path / "inner").mkdir()
    (tmp_path / "inner" / "d.csv").write_text("not,listed\n")
    assert sorted((r.file_name, r.size_bytes) for r in list_folder(spark, str(tmp_path)).collect()) == [
        (p.name, p.stat().st_size) for p in sorted(tmp_path.glob("*.csv"))]
    for n_files in (3, 10**9):
        rows = {(r.source_file, r.line_no): r.cells for r in read_folder_cells(spark, str(tmp_path), n_files).collect()}
        assert rows == {("a.csv", 0): ["h1", "h2"], ("a.csv", 1): ['a\nb, "q"', long, "late"], ("a.csv", 2): ['one, "field"'],
                        ("a.csv", 3): ['5" pipe', '6" c', None], ("b.csv", 0): ["x", "y"], ("b.csv", 1): ["x2", "y\n2"]}


def test_new_exports_load_after_a_stopped_load_and_a_reload(spark, exports_df, tmp_path, monkeypatch):
    records, listing = exports_df
    wh = Warehouse(spark, str(tmp_path / "wh"))
    old = ExportSet.read(records, listing.where("file_name <> 'b.csv'"))
    with monkeypatch.context() as stopped:
        stopped.setattr(ingest, "not_stored", lambda *a, **k: 1 / 0)  # stops after staging
        with pytest.raises(ZeroDivisionError):
            load_new(spark, old, wh)
    assert wh.pending_load("load-")
    reload_all(spark, old, wh)
    assert wh.pending_load("load-") is None
    before = wh.line_items().count()
    load_new(spark, ExportSet.read(records, listing), wh)
    assert wh.line_items().count() > before


def test_staging_twice_parses_the_exports_once(spark, monkeypatch):
    from shelfcast.plans import ingest as plans
    from shelfcast.sources import exports
    parses, parse = [], exports.detail_fields
    monkeypatch.setattr(exports, "detail_fields", lambda *a, **k: parses.append(1) or parse(*a, **k))
    assert plans.replace_staging_file(spark, data_dir("sf0.001")).count() > 0
    assert len(parses) == 1
