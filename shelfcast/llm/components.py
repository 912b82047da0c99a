"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.session import ensure_checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches: columns ``node`` and ``component``.

    ``edges`` has the columns ``a`` and ``b``, two comparable nodes each. Rows with a null
    end and loops don't count; repeated rows don't matter. Only nodes of an edge appear.

    Alternates two steps until nothing changes: every node links its larger neighbours,
    then its smaller ones, to the smallest node it sees. The number of steps grows with the
    logarithm of the graph's size. A node's neighbours are never gathered: the minimum is
    pre-aggregated, and the rewrite is a join that Spark can split at a hot node. Each step
    is checkpointed in the shared folder, and only its row count and checksum reach the
    driver.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = _kept(edges.distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges, _ = _kept(_to_smallest(both, F.col("b") > F.col("a")))
        edges, after = _kept(_to_smallest(edges, F.lit(True)))
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _to_smallest(edges: DataFrame, moved) -> DataFrame:
    """Link the ``moved`` neighbours b of each a, and a itself, to the smallest node around a."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    links = edges.where(moved).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return links.unionByName(own).where("a <> b").distinct()


def _kept(edges: DataFrame) -> tuple[DataFrame, tuple]:
    edges = edges.checkpoint()
    return edges, tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
