"""Intermediate tables and files in the folder that all executors share."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame

from shelfcast.session import new_work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    Later steps then read a stable table: nothing upstream runs again, also not
    when an executor is lost.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder URI, for files that tasks write themselves."""
    return fs.FileSystem.from_uri(uri if "://" in uri or not uri.startswith("file:") else uri[5:])
