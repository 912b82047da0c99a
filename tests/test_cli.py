"""The command line, end to end on made-up export files."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from shelfcast.__main__ import run
from shelfcast.sources.tables import Warehouse
from tests.test_ingest import FILES, FULL, _detail, _file


def test_reload_datasets_baseline(spark, tmp_path):
    exports = tmp_path / "exports"
    exports.mkdir()
    for name, recs in FILES.items():
        (exports / name).write_text("\n".join(recs) + "\n")
    # A made-up product sold every week for 30 weeks, in one extra export.
    rows = [_detail(FULL, "Detail", f"2{i:03d}", (date(2026, 1, 5) + timedelta(weeks=i)).strftime("%m/%d/%Y"),
                    "100", str(5 + i % 3), "2.00", "2.00") for i in range(30)]
    (exports / "e.csv").write_text("\n".join(_file(FULL, rows)) + "\n")
    wh = str(tmp_path / "wh")
    out = run(["reload", "--exports", str(exports), "--warehouse", wh], spark)
    assert {f for f, _ in out["rejected"]} == {"c.csv", "d.csv"}
    assert out["line_items"] == 4 + 30
    again = run(["load-new", "--exports", str(exports), "--warehouse", wh], spark)
    assert again["line_items"] == 34 and again["audit"] == []
    (exports / "f.csv").write_text("\n".join(_file(FULL, [_detail(FULL, "Detail", "3001", "08/03/2026", "101", "1", "2.00", "2.00")])) + "\n")
    one = run(["load-one", "--exports", str(exports), "--warehouse", wh, "--file", "f.csv"], spark)
    assert one["load_id"] and one["line_items"] == 35
    assert run(["weekly", "--warehouse", wh], spark)["weekly_rows"] == Warehouse(spark, wh).line_items().select(
        F.trunc("invoice_date", "week"), "sku_id").distinct().count()
    ds = run(["datasets", "--warehouse", wh, "--out", str(tmp_path / "ds")], spark)
    assert ds == {"train": 15, "test": 6}
    base = run(["baseline", "--datasets", str(tmp_path / "ds")], spark)
    assert base["worst"][0][0] == "100" and base["mae"] >= 0
