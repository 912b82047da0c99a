"""Session helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh local folder is created and
    registered; on a cluster the setting is required, because executors
    must all see the folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="shelfcast-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/shelfcast/{name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable target."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")


# Largest row count a side may have to be broadcast. The sides broadcast here
# (file layouts, new line keys) are tens of bytes per row, so this keeps a
# broadcast under roughly 100 MB.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, bound_rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only when a proven row bound is under ``max_rows``.

    ``bound_rows`` must be an upper bound on the rows of ``df`` (for example
    a count of the folder listing it was derived from). Above the limit the
    plain DataFrame is returned and Spark / AQE choose a shuffle join.
    """
    return F.broadcast(df) if bound_rows <= max_rows else df
