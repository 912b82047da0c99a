"""Near-duplicate vectors by lattice hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import components
from shelfcast.llm.storage import written
from shelfcast.session import ensure_checkpoint_dir

MIN_COSINE = 0.9
# Independent projections. A pair at cosine 0.9 shares a cell or a probed neighbour in one
# with probability 0.37, in at least one of twelve with 0.996; closer pairs more often.
TABLES = 12
# Lattice units per unit length after projection, for vectors of 64 numbers: larger means
# smaller cells.
SCALE = 4.0
BLOCK_ROWS = 1024


def nearest_e8(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 lattice point to each row of 8 numbers, and the nearest in its other half.

    E8 is the integer points with an even sum together with the same shifted by one half.
    """

    def even(x: np.ndarray) -> np.ndarray:
        near = np.rint(x)
        off = x - near
        worst = np.abs(off).argmax(-1)
        odd = np.flatnonzero(near.sum(-1) % 2)
        near[odd, worst[odd]] += np.where(off[odd, worst[odd]] >= 0, 1, -1)
        return near

    whole, half = even(x), even(x - 0.5) + 0.5
    closer = (((x - whole) ** 2).sum(-1) <= ((x - half) ** 2).sum(-1))[:, None]
    return np.where(closer, whole, half), np.where(closer, half, whole)


def cell_codes(unit: np.ndarray, tables: int = TABLES, scale: float = SCALE) -> np.ndarray:
    """Codes (rows, tables, 2) of each unit vector's own cell and of its nearest neighbour cell.

    Of a longer vector the 8 projected numbers hold a smaller part, so the scale grows with the
    root of the length and cells hold as many vectors at every length.
    """
    scale *= np.sqrt(max(unit.shape[1], 8) / 64)
    rng = np.random.default_rng(8)
    mix = rng.integers(1, 1 << 62, 8, np.int64) | 1
    codes = np.empty((len(unit), tables, 2), np.int64)
    for t in range(tables):
        normal = rng.normal(size=(unit.shape[1], 8))
        turned = np.linalg.qr(normal)[0] if unit.shape[1] >= 8 else normal / np.sqrt(8)
        for k, point in enumerate(nearest_e8(unit @ turned * scale)):
            with np.errstate(over="ignore"):
                codes[:, t, k] = ((2 * point).astype(np.int64) * mix).sum(-1)
    return codes


def _unit(rows: list) -> np.ndarray:
    x = np.array(rows, np.float64)
    x /= np.abs(x).max(1, keepdims=True)  # keeps the squares of huge and tiny numbers in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _usable(v: Column) -> Column:
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(sound & F.exists(v, lambda x: x != 0), F.lit(False))


def _hashed(classes: DataFrame, kind: str) -> DataFrame:
    """A row for each vector, table and cell, own (``home``) and neighbouring."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 2000) for i in range(0, whole.num_rows, 2000)):
                vectors, sizes = batch["embedding"].to_pylist(), np.array([len(v) for v in batch["embedding"]])
                for size in np.unique(sizes):
                    rows = np.flatnonzero(sizes == size)
                    own = [vectors[i] for i in rows]
                    codes = (cell_codes(_unit(own)) ^ int(size)).astype("<i4")
                    each = codes.shape[1] * 2
                    take = pa.array(np.repeat(rows, each))
                    texts = [np.array(v, kind).tobytes() for v in own]
                    yield pa.record_batch([
                        pa.array(np.tile(np.repeat(np.arange(codes.shape[1], dtype="i4"), 2), len(rows))),
                        pa.array(codes.reshape(-1)), pa.array(np.tile([True, False], len(rows) * codes.shape[1])),
                        batch["id"].take(take), batch["weight"].take(take),
                        pa.array([x for x in texts for _ in range(each)], pa.binary()),
                        pa.array([x.tobytes() for x in codes for _ in range(each)], pa.binary()),
                    ], ["table", "cell", "home", "id", "weight", "vector", "codes"])

    return classes.mapInArrow(cells, "table int, cell int, home boolean, id long, weight long, vector binary, codes binary")


def _links(table: int, members: list[dict], kind: str, min_cosine: float) -> Iterator[tuple[int, int, int]]:
    """Id, links found here first, and smallest id reached here, for each linked member of a cell."""
    ids = np.array([m["id"] for m in members], np.int64)
    roles = np.array([m["roles"] for m in members])
    weights = np.array([m["weight"] for m in members], np.int64)
    codes = np.frombuffer(b"".join(m["codes"] for m in members), "<i4").reshape(len(members), -1, 2)
    sizes = {len(m["vector"]) for m in members}
    if len(sizes) > 1:  # vectors of other lengths, by a chance collision of codes
        for size in sizes:
            yield from _links(table, [m for m in members if len(m["vector"]) == size], kind, min_cosine)
        return
    unit = _unit(np.frombuffer(b"".join(m["vector"] for m in members), kind).reshape(len(members), -1))
    asks, held = np.flatnonzero(roles & 1), np.flatnonzero(roles & 2)
    a, b = np.nonzero(unit[asks] @ unit[held].T >= min_cosine)
    a, b = asks[a], held[b]
    a, b = a[ids[a] != ids[b]], b[ids[a] != ids[b]]
    # Each link counts at both ends, in the first table where one end finds the other.
    new = np.ones(len(a), bool)
    for t in range(table):
        new &= (codes[b, t, 0] != codes[a, t, 0]) & (codes[b, t, 0] != codes[a, t, 1]) & (codes[a, t, 0] != codes[b, t, 1])
    a, b = a[new], b[new]
    home = codes[a, table, 0]
    alone = (codes[b, table, 0] != home) & (codes[b, table, 1] != home)  # then b doesn't find a here
    found = np.bincount(a, weights[b], len(ids)) + np.bincount(b[alone], weights[a[alone]], len(ids))
    least = ids.copy()
    while len(a):
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, before[a])
        if (least == before).all():
            break
    for i in np.unique(np.concatenate([a, b])).tolist():
        yield int(ids[i]), round(found[i]), int(least[i])


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link vectors whose cosine is at least ``min_cosine``, and group what is linked.

    Every vector is projected to 8 dimensions in several random ways and rounded to the E8
    lattice. It is held in its own cell and looks for partners there and in the nearest
    neighbour cell; each meeting is checked by the cosine in double precision. Equal
    vectors search once, with their number as weight. Cells of many vectors are compared
    block by block, so no task gathers a whole cell, and a comparison returns a row per
    vector, not per pair.

    Uses ``vec_id`` and ``embedding``; other columns are ignored. A vector links with none
    if it or its id is null, if it is zero or if it holds a null or non-finite number.
    Vectors of different lengths never link. Repeated rows keep a row each. An empty table
    gives no rows. Returns ``vec_id``, ``n_links``, ``component_id`` (smallest id reached,
    its own included) and ``kept``, true for the one that stays of each group.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    kind = "<f4" if "float" in vectors.schema["embedding"].dataType.simpleString() else "<f8"
    own = vectors.select(F.col("vec_id").cast("long"), "embedding")
    sound = own.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
    classes = written(sound.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight")), "vector-classes")
    rows = _hashed(classes, kind)
    large = rows.groupBy("table", "cell").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK_ROWS)
    blocks = F.coalesce(F.ceil(F.col("n") / BLOCK_ROWS), F.lit(1)).cast("int")
    dealt = rows.join(large, ["table", "cell"], "left").withColumn("blocks", blocks).withColumn(
        "own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    # Bit 1: looks for partners in this pair of blocks. Bit 2: can be found in it.
    pair = lambda a, b, roles: F.struct(a.alias("asking"), b.alias("held"), roles.alias("roles"))
    asking = F.transform(every, lambda k: pair(F.col("own"), k, F.when(F.col("home") & (k == F.col("own")), 3).otherwise(1)))
    held = F.transform(F.filter(every, lambda k: F.col("home") & (k != F.col("own"))), lambda k: pair(k, F.col("own"), F.lit(2)))
    met = (dealt.withColumn("pair", F.explode(F.concat(asking, held)))
           .groupBy("table", "cell", "pair.asking", "pair.held")
           .agg(F.collect_list(F.struct("id", "weight", "pair.roles", "vector", "codes")).alias("members"))
           .where(F.size("members") > 1).select("table", "members"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 50) for i in range(0, whole.num_rows, 50)):
                found = [x for table, members in zip(batch["table"].to_pylist(), batch["members"].to_pylist())
                         for x in _links(table, members, kind, min_cosine)]
                yield pa.record_batch([pa.array([x[i] for x in found], pa.int64()) for i in range(3)], ["id", "links", "root"])

    found = written(met.mapInArrow(compare, "id long, links long, root long"), "vector-links")
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = classes.join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    linked = F.col("vec_id").isNotNull() & F.col("n_links").isNotNull()
    return own.join(named, "embedding", "left").select(
        "vec_id", F.when(linked, F.col("n_links")).otherwise(0).cast("long").alias("n_links"),
        F.when(linked, F.col("component")).otherwise(F.col("vec_id")).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
