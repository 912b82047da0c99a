"""Reading a folder of invoice export CSV files directly.

Produces the same ``(source_file, line_no, cells)`` records and folder
listing that the rest of the load works on, so a folder of files and a
table of records load identically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import broadcast_if_small
from shelfcast.sources.exports import parse_records


def list_folder(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, arrived_at, size_bytes)`` of the files directly in ``path``.

    Taken from the file system, so empty files are listed too (a data scan
    would not see them). Sub-folders are not entered.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    rows = []
    for st in p.getFileSystem(conf).listStatus(p):
        if st.isFile():
            rows.append((st.getPath().getName(), st.getModificationTime(), st.getLen()))
    df = spark.createDataFrame(rows, "file_name string, modified_ms long, size_bytes long")
    return df.select("file_name", F.timestamp_millis("modified_ms").alias("arrived_at"), "size_bytes")


def read_folder_cells(spark: SparkSession, path: str, n_files: int, glob: str = "*.csv") -> DataFrame:
    """Records of the ``glob`` files in ``path`` as ``(source_file, line_no, cells)``.

    The CSV reader finds where records end, quoted line breaks included, and hands them over
    one by one, so an export may be of any size. It is told to expect one field: longer records
    then come with their text, which is split like any other and keeps all its fields. Blank
    lines are skipped.

    A file's records stay in order in one task, so they are numbered by a rising id, less the
    first id of their file. ``n_files`` bounds the table of first ids.
    """
    raw = (spark.read.schema("only string, record string").option("columnNameOfCorruptRecord", "record")
           .option("multiLine", True).option("escape", '"').option("maxCharsPerColumn", -1)
           .option("pathGlobFilter", glob).csv(path))
    alone = F.concat(F.lit('"'), F.replace("only", F.lit('"'), F.lit('""')), F.lit('"'))
    text = F.regexp_replace(F.coalesce("record", alone), "\r\n?", "\n")
    rows = raw.select(F.col("_metadata.file_name").alias("source_file"), F.monotonically_increasing_id().alias("id"), text.alias("record"))
    first = rows.groupBy("source_file").agg(F.min("id").alias("first"))
    numbered = rows.join(broadcast_if_small(first, n_files), "source_file")
    return parse_records(numbered.select("source_file", (F.col("id") - F.col("first")).alias("line_no"), "record"))
