"""Ranked lexical search of many questions at once, by streaming the documents past them.

The items asked about are few and the documents many, so the index is built over the items'
terms and sent to the tasks. Each task looks up its documents' term counts there, keeps the best
documents of every item, and the tasks' lists are merged. Items beyond what one index may hold
are searched in further blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.storage import written
from shelfcast.llm.text import GAPS, UPPER, words

BEST = 20
# Pairs of an item and one of its different terms in one index: some 30 MB for a task.
INDEX_PAIRS = 1_000_000
# Scores held at once, one for each document and item.
SCORES = 1 << 21
PLAIN = bytes.maketrans((UPPER + GAPS).encode(), (UPPER.lower() + " " * len(GAPS)).encode())
FOUND = "row long, doc_id long, score long"
NO_ID = (1 << 63) - 1  # sorts rows without an id behind all others


def _term_counts(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms, and which of ``terms`` it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            lengths, places, times = [], [], []
            for text in batch["text"].to_pylist():
                own = (text or b"").translate(PLAIN).split()
                found = np.array([x for x in map(number, own) if x is not None], np.int32)
                term, n = np.unique(found, return_counts=True)
                lengths.append(len(own))
                places.append(term)
                times.append(n)
            yield pa.record_batch([batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(places, pa.list_(pa.int32())),
                                   pa.array(times, pa.list_(pa.int64()))], ["doc_id", "length", "terms", "times"])

    return docs.mapInArrow(count, "doc_id long, length long, terms array<int>, times array<long>")


class BestDocuments:
    """The ``size`` best documents of each item so far; equal scores by ascending document."""

    def __init__(self, items: int, size: int):
        self.size = size
        self.scores = np.zeros((items, size), np.int64)
        self.docs = np.full((items, size), NO_ID)

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` has a row for each document and a column for each item."""
        hopeful = (scores > 0) & (scores >= self.scores[:, -1])
        for item in np.flatnonzero(hopeful.any(0)).tolist():
            new = np.flatnonzero(hopeful[:, item])
            score, doc = np.append(self.scores[item], scores[new, item]), np.append(self.docs[item], docs[new])
            best = np.lexsort((doc, -score))[: self.size]
            self.scores[item], self.docs[item] = score[best], doc[best]


def _search_block(docs: DataFrame, items: DataFrame, best: int) -> DataFrame:
    """Best documents of ``items`` (``row`` and its ``terms`` with their ``times``)."""
    asked = items.collect()
    if not asked:
        return docs.sparkSession.createDataFrame([], FOUND)
    vocabulary = sorted({term for item in asked for term in item["terms"]})
    number = {term: i for i, term in enumerate(vocabulary)}
    counts = written(_term_counts(docs, {term.encode(): i for term, i in number.items()}), "term-counts")

    about = counts.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    n_docs, all_terms = about
    holding = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*")).collect())
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64)

    # The index: for term t the items asking for it and how often, from begin[t] up to begin[t + 1].
    asks = sorted((number[t], i, n) for i, item in enumerate(asked) for t, n in zip(item["terms"], item["times"]))
    term, item, times = np.array(asks, np.int64).reshape(-1, 3).T
    begin = np.searchsorted(term, np.arange(len(vocabulary) + 1))
    index = docs.sparkSession.sparkContext.broadcast((begin, item, times * weights[term]))
    rows = [x["row"] for x in asked]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin, item, worth = index.value
        found, at_once = BestDocuments(len(rows), best), max(1, SCORES // len(rows))
        for whole in batches:
            for batch in (whole.slice(i, at_once) for i in range(0, whole.num_rows, at_once)):
                doc = np.repeat(np.arange(batch.num_rows), batch["terms"].value_lengths().to_numpy())
                term, tf = batch["terms"].flatten().to_numpy(), batch["times"].flatten().to_numpy()
                length = batch["length"].to_numpy()
                norm = 100 - 25 + 25 * length * n_docs // max(all_terms, 1)
                frequency = 1_000_000_000 * tf // (1000 * tf + 12 * norm[doc])
                scores = np.zeros((batch.num_rows, len(rows)), np.int64)
                asking = begin[term + 1] - begin[term]
                ends = np.cumsum(asking)
                # Some documents' terms at a time, so that long texts and busy terms stay in bounds.
                cuts = np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, SCORES), "right").tolist()
                for a, b in zip(cuts, cuts[1:] + [len(term)]):
                    each = np.repeat(np.arange(a, b), asking[a:b])
                    entry = begin[term[each]] + np.arange(len(each)) - np.repeat(ends[a:b] - asking[a:b] - (ends[a - 1] if a else 0), asking[a:b])
                    np.add.at(scores, (doc[each], item[entry]), worth[entry] * frequency[each])
                found.add(batch["doc_id"].to_numpy(), scores)
        own, place = np.nonzero(found.scores)
        yield pa.record_batch([pa.array(np.array(rows, np.int64)[own]), pa.array(found.docs[own, place]), pa.array(found.scores[own, place])],
                              ["row", "doc_id", "score"])

    return counts.mapInArrow(search, FOUND)


def search_documents(docs: DataFrame, items: DataFrame, best: int = BEST, index_pairs: int = INDEX_PAIRS) -> DataFrame:
    """Rank all documents for each item and return the ``best`` of them.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z in lower case. A term
    counts by how few documents hold it and by how often this one does, for its length (BM25 in
    whole numbers, so that every run gives the same ranks).

    Uses ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of ``items``; other
    columns are ignored. Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; of
    equal scores the smaller ``doc_id`` comes first, a null one last. Only scores above 0
    count, so an item whose terms no document holds, or a null or empty one, has no row.
    Repeated rows of either table are each ranked for themselves. Empty tables give no rows.
    """
    w = words(F.col("text"))
    own = items.select(F.monotonically_increasing_id().alias("row"), "item_id", w.alias("w"))
    pairs = own.select("row", "item_id", F.explode("w").alias("term")).groupBy("row", "item_id", "term").agg(F.count("*").alias("n"))
    asked = written(pairs.groupBy("row", "item_id").agg(F.collect_list("term").alias("terms"), F.collect_list("n").alias("times")), "asked-items")

    sizes = asked.select("row", F.size("terms").alias("n"))
    blocks = max(1, math.ceil((sizes.agg(F.sum("n")).first()[0] or 0) / index_pairs))
    own = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("binary").alias("text"))
    found = [_search_block(own, asked.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == i).select("row", "terms", "times"), best) for i in range(blocks)]
    order = Window.partitionBy("row").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(asked.select("row", "item_id"), "row").select(
        "item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score")
