"""Near-duplicate documents by the Hamming distance of 64-bit fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfcast.llm.components import components
from shelfcast.llm.storage import written

BITS = 64
SEED = 42
# Shingles whose bits are counted at once.
STRIDE = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The text's fingerprint as a signed 64-bit integer; 0 if it has no words.

    Words lie between ASCII white space, with A-Z in lower case. A bit is 1 if it is set in
    over half the hashes of all runs of ``shingle`` words, repeats included; fewer words
    are one run.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    stops = (ends - 1)[shingle - 1 :].tolist() or [len(line)]
    hashes = np.array([xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, stops)], "<u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), STRIDE):
        octets = hashes[i : i + STRIDE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long) of every row."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, shingle) for t in batch["text"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of, "doc_id long, fingerprint long")


def close_pairs(prints: DataFrame, max_bits: int, spare_blocks: int = 3) -> DataFrame:
    """Pairs (``a``, ``b``) of different fingerprints at most ``max_bits`` bits apart.

    ``prints`` holds each ``fingerprint`` once. It is split into ``max_bits`` +
    ``spare_blocks`` blocks: a close pair differs in at most ``max_bits`` of them and so
    agrees in ``spare_blocks`` at least. The join is on every choice of that many blocks,
    half the fingerprint with three of six, which keeps chance meetings rare in billions of
    documents. The distance is checked inside the join, so only close pairs leave it.
    """
    blocks = max_bits + spare_blocks
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    choices = [sum(x) for x in combinations(masks, spare_blocks)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in choices]
    keyed = prints.select("fingerprint", F.posexplode(
        F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in signed))).alias("choice", "key"))
    a, b = keyed.alias("a"), keyed.alias("b")
    distance = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint")))
    near = (F.col("a.choice") == F.col("b.choice")) & (F.col("a.key") == F.col("b.key")) & (
        F.col("a.fingerprint") < F.col("b.fingerprint")) & (distance <= max_bits)
    return a.join(b, near).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Uses ``doc_id`` and ``text``; other columns are ignored. Null and empty texts have
    fingerprint 0 and link like any other. Rows that repeat an id keep a row each. A null
    ``doc_id`` never names a group: such a row joins the group of its fingerprint, with a
    null ``component_id`` if no row with an id is in it. An empty table gives no rows.

    Copies share a fingerprint and so count once in the search, whatever their number.
    Returns ``doc_id``, ``fingerprint`` (signed long) and ``component_id``, the smallest
    ``doc_id`` of the group.
    """
    prints = written(fingerprints(docs, shingle), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    linked = components(close_pairs(distinct.select("fingerprint"), max_bits))
    groups = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    groups = written(groups, "fingerprint-groups")
    names = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
