"""Shards of nearly equal bytes: a distributed sort whose boundaries are found by counting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.storage import written

# Low bits of a key that come from the id; the bits above come from the text.
ID_BITS = 24
# Candidates tried for each boundary in one count.
PROBES = 32
# A shard's boundary may miss its aim by this share of a shard, one within a shard by more.
TOLERANCE, LOOSE = 0.0005, 0.1
# Bytes of text that one task sorts, and tasks that a shard has at least.
PART_BYTES, MIN_PARTS = 256 << 20, 4
ROW_BITS = 33  # of monotonically_increasing_id, for the row in its partition


def _below(keys: DataFrame, probes: np.ndarray) -> np.ndarray:
    """Exact bytes and rows with a key under each of the ascending ``probes``.

    Every task sums its rows between the probes, so a row per probe comes back at most.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(probes) + 1, 2), np.int64)
        for batch in batches:
            place = np.searchsorted(probes, batch["key"].to_numpy(), "right")
            np.add.at(sums[:, 0], place, batch["size"].to_numpy())
            sums[:, 1] += np.bincount(place, minlength=len(sums))
        met = np.flatnonzero(sums[:, 1])
        yield pa.record_batch([pa.array(met), pa.array(sums[met, 0]), pa.array(sums[met, 1])], ["place", "bytes", "n"])

    sums = np.zeros((len(probes) + 1, 2), np.int64)
    for place, size, n in keys.mapInArrow(count, "place long, bytes long, n long").groupBy("place").agg(F.sum("bytes"), F.sum("n")).collect():
        sums[place] = size, n
    return np.cumsum(sums, axis=0)[:-1]


def find_boundaries(keys: DataFrame, aims: np.ndarray, slack: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys with about ``aims`` bytes below them, and the exact rows below them.

    Counts all open boundaries' probes together, then narrows each to the two probes
    around its aim, until it is within its ``slack`` or no key lies between.
    """
    low = np.full(len(aims), -(1 << 62), object) * 2
    high = -low - 1
    best = low.copy()
    miss, rows = aims.astype(object), np.zeros(len(aims), np.int64)
    todo = np.flatnonzero(miss > slack)
    while len(todo):
        tried = []
        for i in todo:
            width = high[i] - low[i]
            # Wide steps stop between texts, so that equal ones stay together if they can.
            unit = 1 << ID_BITS if width >> ID_BITS > PROBES else 1
            tried += [(low[i] + width * k // PROBES) // unit * unit for k in range(1, PROBES)]
            tried += [(low[i] >> ID_BITS) + 1 << ID_BITS] if width >> ID_BITS else []
            tried += [high[i]]
        probes = np.unique(np.array([p for p in tried if p < 1 << 63], np.int64))
        below = _below(keys, probes)
        for i in todo:
            a, b = np.searchsorted(probes, [low[i], high[i]], "left")
            for p, (size, n) in zip(probes[a : b + 1].tolist(), below[a : b + 1].tolist()):
                if abs(size - aims[i]) < miss[i]:
                    best[i], miss[i], rows[i] = p, abs(size - aims[i]), n
                if size <= aims[i]:
                    low[i] = max(low[i], p)
                else:
                    high[i] = min(high[i], p)
        todo = np.array([i for i in todo if miss[i] > slack[i] and high[i] - low[i] > 1], int)
    return best.astype(np.int64), rows


def shard_by_bytes(docs: DataFrame, shards: int, part_bytes: int = PART_BYTES) -> DataFrame:
    """Deal ``docs`` into ``shards`` of nearly equal bytes, in an order that mixes sources.

    The order is that of a hash of the text and then of the id: random, but the same in
    every run, with equal texts side by side. They share a shard unless that would upset
    its size. A row counts its text's UTF-8 bytes and one more; a null text counts one.

    Boundaries are found by counting, so one exchange brings every row to its place. Each shard
    comes in parts of about ``part_bytes`` at most, so a task's work does not grow with the table. Rows return with all their columns, and ``size``,
    ``shard`` (from 0) and ``slot`` (place in the shard, from 0, without gaps) in place of
    any columns of those names. Nulls and repeated rows are dealt like all others; an empty
    table gives no rows.
    """
    text_bits = F.xxhash64(F.coalesce("text", F.lit(""))).bitwiseAND(F.lit(-(1 << ID_BITS)))
    key = text_bits.bitwiseOR(F.xxhash64("doc_id").bitwiseAND(F.lit((1 << ID_BITS) - 1)))
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    keys = written(docs.select(key.alias("key"), size.alias("size")), "shard-keys")
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    tasks_per_shard = max(MIN_PARTS, -(-total // (shards * part_bytes)))
    parts = shards * tasks_per_shard
    aims = np.array([total * i // parts for i in range(1, parts)], np.int64)
    share = np.where(np.arange(1, parts) % tasks_per_shard == 0, TOLERANCE, LOOSE / tasks_per_shard)
    boundaries, rows = find_boundaries(keys, aims, share * total / shards)
    order = np.maximum.accumulate(boundaries)
    before = np.concatenate([[0], np.maximum.accumulate(rows)])
    before -= before[np.arange(parts) // tasks_per_shard * tasks_per_shard]

    @F.pandas_udf("part int, first_slot long")
    def place(keys: pd.Series) -> pd.DataFrame:
        part = np.searchsorted(order, keys.to_numpy(), "right")
        return pd.DataFrame({"part": part.astype("int32"), "first_slot": before[part]})

    own = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("size", "shard", "slot")]
    moved = (docs.select(F.struct("*").alias("row"), key.alias("key"), size.alias("bytes"))
             .withColumn("place", place("key")).select("row", "key", "bytes", "place.*").repartitionById(parts, F.col("part"))
             .sortWithinPartitions("key", "row.doc_id", F.xxhash64("row.text")))
    nth = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return moved.select(*own, F.col("bytes").alias("size"), F.floor(F.col("part") / tasks_per_shard).cast("int").alias("shard"),
                        (nth + F.col("first_slot")).cast("long").alias("slot"))
