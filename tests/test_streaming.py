"""Streaming roll-up and streaming export load on small made-up inputs."""

import uuid
from datetime import date, datetime
from decimal import Decimal
from shelfcast.plans.loading import ExportSet
from shelfcast.sources.tables import Warehouse
from shelfcast.streaming import exports as export_stream
from tests.test_ingest import FULL, _detail, _file


def _line(i, day, sku, units, net, pct):
    return (f"f{i % 3}.csv", i, f"inv{i}", day, sku, None, Decimal(units), Decimal("2"),
            None if net is None else Decimal(net), pct, 1 if pct > 30 else 0)


def test_export_stream_arrival_order_decides(spark, tmp_path):
    # Made-up exports: z.csv arrives first, so its copy of (1001, 007) wins.
    files = {
        "a.csv": _file(FULL, [_detail(FULL, "Detail", "1001", "02/16/2026", "007", "5", "10.00", "10.00")]),
        "z.csv": _file(FULL, [_detail(FULL, "Detail", "1001", "02/16/2026", "007", "9", "10.00", "10.00"),
                              _detail(FULL, "Detail", "1002", "02/17/2026", "008", "1", "10.00", "10.00")]),
    }
    records = spark.createDataFrame([(n, i, r) for n, rs in files.items() for i, r in enumerate(rs)],
                                    "source_file string, line_no long, record string")
    arrivals = [("z.csv", datetime(2026, 3, 1), 10), ("a.csv", datetime(2026, 3, 2), 10)]
    listing_dir = tmp_path / "listing"
    spark.createDataFrame(arrivals, "file_name string, arrived_at timestamp, size_bytes long") \
        .coalesce(1).write.parquet(str(listing_dir))
    wh = Warehouse(spark, str(tmp_path / uuid.uuid4().hex))
    schema = "file_name string, arrived_at timestamp, size_bytes long"
    for _ in range(2):  # a restart must not load anything twice
        stream = spark.readStream.schema(schema).parquet(str(listing_dir))
        export_stream.start_export_stream(stream, records, wh, str(tmp_path / "ckpt")).awaitTermination()
    got = {(r["invoice_num"], r["sku_id"]): (r["source_file"], float(r["units"]))
           for r in export_stream.streamed_lines(wh).collect()}
    assert got == {("1001", "007"): ("z.csv", 9.0), ("1002", "008"): ("z.csv", 1.0)}
    assert export_stream.streamed_lines(wh).count() == 2


def test_each_checkpoint_has_its_own_series(spark, tmp_path):
    first = export_stream.checkpoint_series(spark, str(tmp_path / "a"))
    assert export_stream.checkpoint_series(spark, str(tmp_path / "a")) == first
    assert export_stream.checkpoint_series(spark, str(tmp_path / "b")) != first
