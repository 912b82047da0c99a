"""Loading invoice exports as they arrive.

The stream carries the folder listing (one row per arriving file). Each
micro-batch loads its new '.csv' files exactly like a batch load of new
exports, under the load id ``stream-<series>-<batch id>``. The series is stored
with the checkpoint, so another stream into the same store never reuses an id: files are taken in arrival
order, already-stored names are skipped, and a line is inserted only if its
(invoice, product) is not stored yet. A replayed batch re-runs under the same
id, reads the store without its own earlier partial output and overwrites it,
so every file is processed exactly once across restarts. After the lines are
appended, every week they touch is re-aggregated and its partition of the
weekly table overwritten (``Warehouse.refresh_weeks``).
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.operators.weekly import weekly_demand
from shelfcast.plans.loading import ExportSet, load_new
from shelfcast.sources import exports
from shelfcast.sources.tables import Warehouse

STREAM_PREFIX = "stream-"


def checkpoint_series(spark: SparkSession, checkpoint: str) -> str:
    """The id of the stream that a checkpoint folder belongs to, made on first use."""
    path = f"{checkpoint}/series"
    try:
        return spark.read.schema("series string").parquet(path).first()["series"]
    except (AnalysisException, TypeError):
        spark.createDataFrame([(uuid.uuid4().hex,)], "series string").coalesce(1).write.mode("overwrite").parquet(path)
        return spark.read.schema("series string").parquet(path).first()["series"]


def load_arrivals(batch: DataFrame, batch_id: int, records: DataFrame, wh: Warehouse, series: str) -> None:
    """Load one micro-batch of arrived files into the warehouse."""
    spark = batch.sparkSession
    files = exports.csv_listing(batch)
    bound = files.count()
    if bound == 0:
        return
    cells = exports.parse_records(exports.csv_records(records.join(files.select("source_file"), "source_file", "left_semi")))
    layouts = exports.file_layouts(cells).join(files.select("source_file"), "source_file", "left_semi")
    exp = ExportSet(files, cells, layouts, bound)
    load_id = f"{STREAM_PREFIX}{series}-{batch_id:012d}"
    load_new(spark, exp, wh, order="arrival", load_id=load_id)
    wh.refresh_weeks(load_id, weekly_demand)


def start_export_stream(listing_stream: DataFrame, records: DataFrame, wh: Warehouse, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start loading arrivals from a streaming listing DataFrame."""
    stream = listing_stream.select("file_name", "arrived_at", "size_bytes")
    series = checkpoint_series(records.sparkSession, checkpoint)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: load_arrivals(df, batch_id, records, wh, series)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def streamed_lines(wh: Warehouse) -> DataFrame:
    """Every line the stream has inserted so far."""
    return wh.own_line_items().filter(F.col("load_id").startswith(STREAM_PREFIX))


def initialise_weekly(spark: SparkSession, wh: Warehouse) -> None:
    """Roll up the lines stored before the stream started (once)."""
    wh.write_weekly(weekly_demand(wh.line_items()))
