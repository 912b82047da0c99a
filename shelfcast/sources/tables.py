"""Stored tables: the input folder, the warehouse the jobs write, datasets.

The warehouse keeps Parquet tables under one root folder:

* ``staging``: cleaned detail lines, duplicates kept, partitioned by
  ``load_id``, with a manifest ``staged_files`` of ``(source_file, load_id,
  staged_at)``. Staging is keyed by file: readers see each file's rows from
  its latest load only, so reloading a file replaces its rows, also when it
  now yields none. One partition per load, not per file, keeps the number of
  output folders independent of the number of exports.
* ``line_items``: first-wins line items, partitioned by ``load_id``. A load
  overwrites only its own partition, so running it again is idempotent. An
  optional read-only *seed* DataFrame holds lines stored before the warehouse.
* ``sku_weekly``: weekly demand, always fully overwritten.
* ``load_audit`` and ``rejected_files``: per-load reports, partitioned by
  ``load_id``.
* ``loads``: an append-only log of load ids and their state, used to resume
  a stopped load.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.schemas import LINE_ITEM_COLUMNS, LINE_ITEMS, MODEL_COLUMNS, STAGING, STAGING_COLUMNS, WEEKLY

INPUT_TABLES = ("invoice_records", "export_files", "invoice_lines", "sku_weeks", "train_rows", "test_rows")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class TableFolder:
    """The input tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


LOADS_SCHEMA = T.StructType([
    T.StructField("load_id", T.StringType(), False),
    T.StructField("state", T.StringType(), False),
    T.StructField("at", T.TimestampType(), False),
])
AUDIT_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType(), False),
    T.StructField("staged_rows", T.LongType(), False),
    T.StructField("inserted_rows", T.LongType(), False),
    T.StructField("skipped_rows", T.LongType(), False),
])
STAGED_FILES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType(), False),
    T.StructField("staged_at", T.TimestampType(), False),
    T.StructField("load_id", T.StringType(), False),
])
REJECTED_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("reason", T.StringType()),
])


def _with_partition(schema: T.StructType, name: str) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(name, T.StringType(), False)])


class Warehouse:
    """Staging, line-item and weekly tables under ``root`` (see module doc)."""

    def __init__(self, spark: SparkSession, root: str, seed_line_items: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed_line_items

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _exists(self, table: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path(table))
        return p.getFileSystem(conf).exists(p)

    def _read(self, table: str, schema: T.StructType) -> DataFrame:
        if not self._exists(table):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(table))

    # -- DDL ---------------------------------------------------------------
    def create_tables(self) -> DataFrame:
        """Create absent tables empty; report each table and whether it was new.

        Tables are read with their declared schema, so a staging table
        written before the brand column existed reads ``brand_raw`` as null,
        and the next write of a file adds the column to its partition.
        """
        out = []
        for table, schema, part in (("staging", _with_partition(STAGING, "load_id"), "load_id"),
                                    ("line_items", _with_partition(LINE_ITEMS, "load_id"), "load_id"),
                                    ("sku_weekly", WEEKLY, None)):
            created = not self._exists(table)
            if created:
                w = self.spark.createDataFrame([], schema).write.mode("overwrite")
                if part:
                    w = w.partitionBy(part)
                w.parquet(self.path(table))
            out.append((table, self.path(table), created))
        try:
            stored_columns = self.spark.read.parquet(self.path("staging")).columns
        except AnalysisException:  # no data files yet: the declared schema applies
            stored_columns = [f.name for f in STAGING.fields]
        added = "brand_raw" not in stored_columns
        rows = [(t, p, c, t == "staging" and added) for t, p, c in out]
        return self.spark.createDataFrame(rows, "table string, path string, created boolean, brand_column_added boolean")

    # -- staging -----------------------------------------------------------
    def _staged_files(self) -> DataFrame:
        return self._read("staged_files", STAGED_FILES_SCHEMA)

    def current_staging_loads(self) -> DataFrame:
        """``(source_file, load_id)``: the latest load that staged each file."""
        m = self._staged_files()
        return m.groupBy("source_file").agg(F.max_by("load_id", F.struct("staged_at", "load_id")).alias("load_id"))

    def staged_files(self, load_id: str) -> DataFrame:
        """``source_file`` of every file that a load staged."""
        return self._staged_files().filter(F.col("load_id") == load_id).select("source_file")

    def staging(self, load_id: str | None = None) -> DataFrame:
        """Staging rows of one load, or else of each file's latest load."""
        rows = self._read("staging", _with_partition(STAGING, "load_id"))
        if load_id is not None:
            return rows.filter(F.col("load_id") == load_id).select(*STAGING_COLUMNS)
        return rows.join(self.current_staging_loads(), ["source_file", "load_id"], "left_semi").select(*STAGING_COLUMNS)

    def replace_staging(self, rows: DataFrame, files: DataFrame, load_id: str, full: bool = False) -> None:
        """Stage ``rows`` for every file in ``files`` under ``load_id``.

        Every listed file is recorded in the manifest, also when it has no
        rows now, so its earlier rows stop being current. Re-running the
        same load overwrites its own partition. ``full`` empties the table.
        """
        self._write_load("staging", rows.select(*STAGING_COLUMNS), load_id, full)
        manifest = files.select("source_file").distinct().withColumn("staged_at", F.current_timestamp())
        self._write_load("staged_files", manifest, load_id, full)

    def _write_load(self, table: str, rows: DataFrame, load_id: str, full: bool = False) -> None:
        """Make ``rows`` all that ``load_id`` has in ``table``, also when there are none.

        ``full`` empties the table of every other load as well.
        """
        if full:
            (rows.withColumn("load_id", F.lit(load_id)).write.partitionBy("load_id").mode("overwrite")
             .parquet(self.path(table)))
        else:
            rows.write.mode("overwrite").parquet(f"{self.path(table)}/load_id={load_id}")

    # -- line items --------------------------------------------------------
    def own_line_items(self, exclude_load: str | None = None) -> DataFrame:
        df = self._read("line_items", _with_partition(LINE_ITEMS, "load_id"))
        if exclude_load is not None:
            df = df.filter(F.col("load_id") != exclude_load)
        return df

    def line_items(self, exclude_load: str | None = None) -> DataFrame:
        """All stored line items: the seed plus every load but ``exclude_load``."""
        own = self.own_line_items(exclude_load).select(*LINE_ITEM_COLUMNS)
        if self.seed is None:
            return own
        return self.seed.select(*LINE_ITEM_COLUMNS).unionByName(own)

    def write_line_items(self, rows: DataFrame, load_id: str, full: bool = False) -> None:
        self._write_load("line_items", rows.select(*LINE_ITEM_COLUMNS), load_id, full)

    # -- weekly ------------------------------------------------------------
    def weekly(self) -> DataFrame:
        return self._read("sku_weekly", WEEKLY).select(*[f.name for f in WEEKLY.fields])

    def write_weekly(self, weekly: DataFrame) -> None:
        """Overwrite, never append: the table always equals one fresh roll-up.

        Partitioned by week, so a later load can replace only its weeks.
        """
        self._by_week(weekly).mode("overwrite").partitionBy("week_start").parquet(self.path("sku_weekly"))

    @staticmethod
    def _by_week(weekly: DataFrame) -> DataFrameWriter:
        """Gathers each week's rows first, so that a week is a few files, not one for every task."""
        return weekly.select(*[f.name for f in WEEKLY.fields]).hint("rebalance", F.col("week_start")).write

    def refresh_weeks(self, load_id: str, rollup) -> None:
        """Recompute and replace only the weeks that ``load_id``'s lines touch.

        ``rollup`` turns line items into weekly rows. The stored lines are
        first cut to the touched dates with literal bounds (so scans can skip
        old data), then exactly the touched weeks are re-aggregated from all
        their lines and their partitions overwritten; other weeks are left.
        """
        new = self.own_line_items().filter(F.col("load_id") == load_id)
        weeks = new.select(F.trunc("invoice_date", "week").alias("week_start")).distinct()
        lo, hi = weeks.agg(F.min("week_start"), F.max("week_start")).first()
        if lo is None:
            return
        lines = self.line_items().filter(F.col("invoice_date").between(F.lit(lo), F.date_add(F.lit(hi), 6)))
        touched = lines.join(weeks, F.trunc(lines["invoice_date"], "week") == weeks["week_start"], "left_semi")
        (self._by_week(rollup(touched)).mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("week_start").parquet(self.path("sku_weekly")))

    # -- reports and load log ------------------------------------------------
    def write_report(self, table: str, rows: DataFrame, load_id: str) -> None:
        self._write_load(table, rows, load_id)

    def report(self, table: str, load_id: str | None = None) -> DataFrame:
        schema = {"load_audit": AUDIT_SCHEMA, "rejected_files": REJECTED_SCHEMA}[table]
        df = self._read(table, _with_partition(schema, "load_id"))
        if load_id is not None:
            df = df.filter(F.col("load_id") == load_id)
        return df

    def log_load(self, load_id: str, state: str) -> None:
        (self.spark.createDataFrame([(load_id, state)], "load_id string, state string")
         .withColumn("at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(self.path("loads")))

    def reached(self, load_id: str, state: str) -> bool:
        """Whether a load has logged a state."""
        log = self._read("loads", LOADS_SCHEMA)
        return not log.filter((F.col("load_id") == load_id) & (F.col("state") == state)).isEmpty()

    def _open_loads(self) -> DataFrame:
        log = self._read("loads", LOADS_SCHEMA)
        done = log.filter(F.col("state").isin("committed", "closed")).select("load_id")
        return log.filter(F.col("state") == "started").select("load_id", "at").join(done, "load_id", "left_anti")

    def pending_load(self, prefix: str) -> str | None:
        """The id, beginning with ``prefix``, of a load that started and never ended, if any."""
        rows = self._open_loads().filter(F.col("load_id").startswith(prefix)).orderBy("at").limit(1).collect()
        return rows[0]["load_id"] if rows else None

    def close_loads(self) -> None:
        """Log that no load that has stopped so far is to be taken up again."""
        for row in self._open_loads().select("load_id").distinct().collect():
            self.log_load(row["load_id"], "closed")


def write_datasets(train: DataFrame, test: DataFrame, folder: str) -> None:
    """Overwrite ``<folder>/train.parquet`` and ``<folder>/test.parquet``."""
    train.select(*MODEL_COLUMNS).write.mode("overwrite").parquet(f"{folder}/train.parquet")
    test.select(*MODEL_COLUMNS).write.mode("overwrite").parquet(f"{folder}/test.parquet")


def read_datasets(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return (spark.read.parquet(f"{folder}/train.parquet"), spark.read.parquet(f"{folder}/test.parquet"))


def with_split(train: DataFrame, test: DataFrame) -> DataFrame:
    """Both sets in one DataFrame with a ``split`` column."""
    return (train.select(*MODEL_COLUMNS).withColumn("split", F.lit("train"))
            .unionByName(test.select(*MODEL_COLUMNS).withColumn("split", F.lit("test"))))
