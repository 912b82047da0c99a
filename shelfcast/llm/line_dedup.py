"""Removing passages of whole lines that an earlier document already has."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.storage import written


# Words that a passage must have before it goes; shorter ones are headings, licence lines and
# the like, which a document may share by right.
MIN_WORDS = 30
# Odd, so that it has an inverse among the 64-bit numbers.
BASE = 0x9E3779B97F4A7C15


def shortest_runs(words: np.ndarray, bounds: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of the shortest runs of lines with ``min_words`` words.

    ``words`` has the count of each line, at least 1, and ``bounds`` where each document
    begins and the last one ends. From every line one run begins and at every line one ends,
    if the document has words enough. All lines of a longer run lie in such runs within it.
    """
    total = np.concatenate([[0], np.cumsum(words)])
    line, sizes = np.arange(len(words)), np.diff(bounds)
    end = np.maximum(np.searchsorted(total, total[:-1] + min_words), line + 1)
    start = np.minimum(np.searchsorted(total, total[1:] - min_words, "right") - 1, line)
    onward, back = end <= np.repeat(bounds[1:], sizes), start >= np.repeat(bounds[:-1], sizes)
    pairs = np.unique(np.concatenate([line[onward] * (len(words) + 1) + end[onward], start[back] * (len(words) + 1) + line[back] + 1]))
    return pairs // (len(words) + 1), pairs % (len(words) + 1)


def run_hashes(lines: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each run of line hashes, the same wherever the run stands."""

    def powers(base: int) -> np.ndarray:
        factors = np.full(len(lines) + 1, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors)

    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(lines.astype(np.uint64) * powers(BASE)[:-1])])
    return ((sums[end] - sums[start]) * powers(pow(BASE, -1, 1 << 64))[start]).view(np.int64)


def _joined(spans: Column) -> Column:
    """Sorted spans of lines with those that touch or overlap made one."""
    last = lambda done: F.element_at(done, -1)
    grown = lambda done, x: F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
        last(done)["first"].alias("first"), F.greatest(last(done)["last"], x["last"]).alias("last"))))
    return F.aggregate(F.slice(spans, 2, F.size(spans)), F.slice(spans, 1, 1), lambda done, x: F.when(
        x["first"] <= last(done)["last"] + 1, grown(done, x)).otherwise(F.concat(done, F.array(x))))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete from each document the passages that an earlier one has.

    Documents are in the order of ``doc_id``. Lines are equal if their text is, spaces at
    the ends aside. A passage is a run of lines with at least ``min_words`` words; it goes if
    its lines also follow each other in one earlier document, wherever they stand there.
    Lines without text don't count: they neither break a passage nor go with it.

    Any such passage consists of shortest runs with ``min_words`` words, which are the same
    in both documents. So each run is looked up by its hash, no line is too frequent to
    count, and a passage of thousands of documents makes one link for each, not one for each
    pair. The first document with a run keeps it, so one copy of everything stays.

    ``docs`` has ``doc_id`` and ``text``. All its columns return with the text cut, and
    with ``removed_lines``, the number of lines deleted, in place of any column of that
    name. A text stays as it is if nothing goes, null and empty texts always. A text that
    is repeated as a whole becomes empty. Rows without an id stay as they are. Rows equal
    in id and text count as one document, and each gets its result; a second text under
    the same id is a later document. An empty table gives no rows.
    """
    full = F.filter(
        F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("line"), F.trim(x).alias("content"))),
        lambda x: x["content"] != "")
    lines = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.transform(full, lambda x: F.struct(
            x["line"].alias("line"), F.xxhash64(x["content"]).alias("hash"), F.hash(x["content"]).alias("check"),
            F.size(F.split(x["content"], " ")).alias("words"))).alias("lines"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, whole.num_rows, 1000)):
                each = batch["lines"].flatten()
                line, hashes, checks, words = (each.field(k).to_numpy(zero_copy_only=False) for k in ("line", "hash", "check", "words"))
                bounds = np.concatenate([[0], np.cumsum(batch["lines"].value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
                start, end = shortest_runs(words, bounds, min_words)
                doc = pa.array(np.searchsorted(bounds, start, "right") - 1)
                yield pa.record_batch(
                    [pa.array(run_hashes(hashes, start, end)), pa.array((run_hashes(checks, start, end) >> 32).astype(np.int32)),
                     batch["doc_id"].take(doc), batch["text_hash"].take(doc), pa.array(line[start]), pa.array(line[end - 1])],
                    ["hash", "check", "doc_id", "text_hash", "first", "last"])

    own = lines.mapInArrow(runs, "hash long, check int, doc_id long, text_hash long, first int, last int")
    # Stored, so that the join below has the runs alone to deal and can split a frequent one.
    own = written(own, "document-runs")
    document = F.struct("doc_id", "text_hash")
    owner = own.groupBy("hash", "check").agg(F.min(document).alias("owner"), F.max(document).alias("latest")).where("owner <> latest")
    later = own.join(owner.drop("latest"), ["hash", "check"]).where(document != F.col("owner"))
    repeated = later.groupBy("doc_id", "text_hash").agg(_joined(F.sort_array(F.collect_set(F.struct("first", "last")))).alias("gone"))
    found = docs.alias("d").join(repeated.alias("r"), (F.col("d.doc_id") == F.col("r.doc_id")) & (
        F.xxhash64("d.text") == F.col("r.text_hash")), "left")
    lines_of = F.split("d.text", "\n")
    kept = F.filter(lines_of, lambda x, i: (F.trim(x) == "") | ~F.exists("r.gone", lambda s: i.between(s["first"], s["last"])))
    cut = found.withColumn("_kept", F.when(F.col("r.gone").isNotNull(), kept))
    return cut.select(
        *(F.when(F.col("_kept").isNull(), F.col("d.text")).otherwise(F.array_join("_kept", "\n")).alias("text") if c == "text" else F.col(f"d.`{c}`")
          for c in docs.columns if c != "removed_lines"),
        F.when(F.col("_kept").isNull(), 0).otherwise(F.size(lines_of) - F.size("_kept")).alias("removed_lines"))
