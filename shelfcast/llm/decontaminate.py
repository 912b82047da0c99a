"""Finding benchmark passages in training documents, with built-in column functions only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.storage import written
from shelfcast.llm.text import words
from shelfcast.session import broadcast_if_small

WINDOW = 10
# Rows and list entries up to which a table is broadcast (under a hundred bytes each); beyond
# it Spark shuffles both sides.
BROADCAST_ENTRIES = 400_000


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Every run of ``window`` words of the items, once: ``run`` (its words) and ``items``
    (the ids, as text, of all items with it). An item of fewer words is one run; items
    without words or id have none."""
    item = benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("w"))
    run = F.transform(F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1))), lambda i: F.slice("w", i, window))
    return (item.where(F.size("w") > 0).select("item", F.explode(run).alias("run"))
            .groupBy("run").agg(F.collect_set("item").alias("items")))


def _tile(n: int) -> int:
    """The longest tile of which every run of ``n`` words holds a whole one, wherever it starts."""
    return (n + 1) // 2


def _tiles(w: Column, size: int) -> Column:
    """Each whole tile of ``size`` words, laid end to end from the first word: where it starts, and its hash."""
    whole = F.floor(F.size(w) / size).cast("int")
    tile = F.transform(F.sequence(F.lit(0), whole - 1), lambda i: F.struct(
        F.lit(size).alias("size"), (i * size).alias("at"), F.xxhash64(F.slice(w, i * size + 1, size)).alias("hash")))
    return F.when(whole > 0, tile).otherwise(F.array().cast("array<struct<size:int,at:int,hash:bigint>>"))


def _known_tiles(runs: DataFrame, n: int) -> DataFrame:
    """Hashes of all tiles, wherever they start, in the runs of ``n`` words."""
    size = _tile(n)
    hashes = F.transform(F.sequence(F.lit(1), F.lit(n - size + 1)), lambda i: F.xxhash64(F.slice("run", i, size)))
    return runs.where(F.size("run") == n).select(
        F.lit(size).alias("known_size"), F.lit(n).alias("n"), F.explode(hashes).alias("known_hash")).distinct()


def matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, broadcast_entries: int = BROADCAST_ENTRIES) -> DataFrame:
    """The texts that repeat ``window`` consecutive words of a benchmark item.

    A document is cut into tiles of half a window, so every match, wherever it starts,
    holds a whole tile. Tile hashes are looked up in the benchmark's; that moves ids, places
    and hashes only. Texts with a hit are then read again, and full windows compared, word by
    word, around their hits.

    Returns ``match_id`` and ``match_hash`` (the document's id and its text's hash),
    ``items`` (ids of matched items as text, sorted) and ``spans`` (start and length of each
    match, in words from 0). Rows equal in id and text give one row. Tables of the benchmark and
    of hits are broadcast up to ``broadcast_entries`` rows and list entries.
    """
    runs = written(benchmark_windows(benchmark, window), "benchmark-windows")
    lengths = sorted(r["n"] for r in runs.select(F.size("run").alias("n")).distinct().collect()) or [window]

    def small(df: DataFrame, lists: str, each: int = 1) -> DataFrame:
        entries = df.agg(F.coalesce(F.sum(F.size(lists) + each), F.lit(0))).first()[0]
        return broadcast_if_small(df, entries, broadcast_entries)

    known = written(reduce(DataFrame.unionByName, [_known_tiles(runs, n) for n in lengths]), "benchmark-tiles")
    # A column of its own: inside the tiles' expressions a text would be cut into words for every tile.
    text = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("w"))
    tiles = text.select("doc_id", "text_hash", F.explode(
        F.concat(*(_tiles(F.col("w"), size) for size in sorted({_tile(n) for n in lengths})))).alias("t"))
    met = tiles.join(broadcast_if_small(known, known.count(), broadcast_entries),
                     (F.col("t.hash") == F.col("known_hash")) & (F.col("t.size") == F.col("known_size")))
    hits = written(met.groupBy(F.col("doc_id").alias("match_id"), F.col("text_hash").alias("match_hash")).agg(
        F.collect_set(F.struct("n", "t.at", "t.size")).alias("near")), "benchmark-hits")

    own = docs.select("doc_id", "text").join(small(hits, "near"), _same_text("doc_id", "text"))
    around = own.select("match_id", "match_hash", words(F.col("text")).alias("w"), "near").select("match_id", "match_hash", "w", F.explode("near").alias("near"))
    # Starts (from 0) of the runs of n words that hold the tile and lie in the document.
    n, at = F.col("near.n"), F.col("near.at")
    first, last = F.greatest(at + F.col("near.size") - n, F.lit(0)), F.least(at, F.size("w") - n)
    run = F.when(last >= first, F.transform(F.sequence(first, F.greatest(first, last)), lambda s: F.struct(
        s.alias("start"), F.slice("w", s + 1, n).alias("run"))))
    hit = around.select("match_id", "match_hash", F.explode(run).alias("own")).join(
        small(runs, "items", window), F.col("own.run") == F.col("run"))
    return hit.groupBy("match_id", "match_hash").agg(
        F.array_sort(F.collect_set(F.struct(F.col("own.start").alias("start"), F.size("own.run").alias("length")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))


def _same_text(doc_id: str, text: str) -> Column:
    """Whether a row of :func:`matches` belongs to a document; rows without an id are known by their text."""
    return F.col(doc_id).eqNullSafe(F.col("match_id")) & (F.xxhash64(text) == F.col("match_hash"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document repeats ``window`` consecutive words of a benchmark item.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case. An
    item of fewer words matches as a whole.

    Uses ``doc_id`` and ``text``; other columns are ignored. Returns a row for each row:
    ``doc_id``, ``n_words``, ``n_hit`` (words inside any match), ``items`` (ids of matched
    items as text, sorted) and ``spans`` (start and length of each match, in words from 0).
    Null and empty texts have no words and no match. An empty benchmark matches nothing.
    """
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))
    found = matches(docs, benchmark, window).withColumn("n_hit", F.size(covered).cast("long"))
    # The counts are taken before the join, so that it moves no texts.
    counted = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("match_id")) & (F.col("text_hash") == F.col("match_hash"))
    none = lambda kind: F.array().cast(kind)
    return counted.join(found, same, "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", none("array<string>")).alias("items"),
        F.coalesce("spans", none("array<struct<start:int,length:int>>")).alias("spans"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents without any match, with all their columns.

    A row with a null ``doc_id`` is judged by its text like any other.
    """
    bad = matches(docs, benchmark, window).select("match_id", "match_hash")
    return docs.alias("own").join(bad, _same_text("own.doc_id", "own.text"), "left_anti")


def cut_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """All documents, with matched words taken out.

    A text with matches returns as its other words, between single spaces and in lower
    case; all others stay as they are.
    """
    bad = matches(docs, benchmark, window).select("match_id", "match_hash", F.col("spans").alias("match_spans"))
    left = F.filter(words(F.col("own.text")), lambda w, i: ~F.exists("match_spans", lambda s: (i >= s["start"]) & (i < s["start"] + s["length"])))
    cut = F.when(F.col("match_spans").isNull(), F.col("own.text")).otherwise(F.array_join(left, " "))
    return docs.alias("own").join(bad, _same_text("own.doc_id", "own.text"), "left").select(
        *(cut.alias(c) if c == "text" else F.col(f"own.`{c}`") for c in docs.columns))
