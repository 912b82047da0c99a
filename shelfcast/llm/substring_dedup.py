"""Removing word sequences that start earlier in the corpus, by recompression.

Recompression shortens a text in rounds: a run of one symbol gets a name, and then each pair
whose first symbol is on one side of a random split and whose second is on the other. Names are
hashes of what they stand for, so equal passages are cut and named alike in every task, except
near their ends. A Spark round counts the names of the upper level; only where a name is shared
can a passage repeat, and only there are whole passages compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfcast.llm.line_dedup import run_hashes
from shelfcast.llm.storage import written

WINDOW = 20
# After two rounds a name stands for two words on average and depends on ten: few enough to lie
# in every window of twenty, and enough to be rare.
ROUNDS = 2
# Words handled at once, and different words whose hashes a worker remembers.
STRIDE, REMEMBERED_WORDS = 1 << 18, 500_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found = xxh64_intdigest(word)
        return found


def mixed(x: np.ndarray) -> np.ndarray:
    """A hash of each unsigned 64-bit number; none share one."""
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def recompressed(words: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the symbols that ``words`` (hashes) have after some rounds, and for each the
    first word and the end (exclusive) of the words that decide it.

    Wherever just those words stand, the same symbol arises. The first and last symbols depend
    on words outside the array, so their ranges reach beyond it.
    """
    name, low, high = words, np.arange(len(words)), np.arange(1, len(words) + 1)
    before = lambda x: np.concatenate([[-1], x[:-1]])
    after = lambda x: np.concatenate([x[1:], [len(words) + 1]])
    for i in range(rounds):
        first = np.flatnonzero(np.concatenate([[True], name[1:] != name[:-1]]))
        length = np.diff(np.append(first, len(name)))
        low, high = before(low)[first], after(high)[first + length - 1]
        name = np.where(length > 1, mixed(name[first] + mixed(length.astype(np.uint64))), name[first])
        left = mixed(name + np.uint64(i)) & np.uint64(1) == 1
        opens = np.append(left[:-1] & ~left[1:], False)
        closes = before(opens) == 1
        low = np.where(opens | closes, low, before(low))
        high = after(high)  # a pair ends with the next symbol; a single one is single because of it
        following = np.append(name[1:], np.uint64(0))
        name = np.where(opens, mixed(name + mixed(mixed(following))), name)
        name, low, high = name[~closes], low[~closes], high[~closes]
    return name, low, high


def _lowest(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Where the first of the smallest ``values`` from ``begin`` up to ``end`` stands; no range is empty."""
    size = end - begin
    best, out = np.arange(len(values)), np.empty(len(begin), np.int64)
    span = 1
    while len(size) and span <= size.max():
        here = np.flatnonzero((size >= span) & (size < 2 * span))
        a, b = best[begin[here]], best[end[here] - span]
        out[here] = np.where(values[b] < values[a], b, a)
        later = np.concatenate([best[span:], best[-1:].repeat(min(span, len(best)))])[: len(best)]
        best = np.where(values[later] < values[best], later, best)
        span *= 2
    return out


def blocks(words: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Key, content hash, first and last start of runs of windows.

    ``starts`` are the ascending places where a window starts. Each window takes as its key
    the words that decide its rarest-looking symbol, and all of its words if it holds no whole
    symbol, as in long repeats of one word. So equal windows have equal keys.
    """
    name, low, high = recompressed(words)
    begin, end = np.searchsorted(low, starts), np.searchsorted(high, starts + window, "right")
    begins, ends, whole = starts.copy(), starts + window, begin < end
    pick = _lowest(mixed(name), begin[whole], end[whole])
    begins[whole], ends[whole] = low[pick], high[pick]
    new = np.ones(len(starts), bool)
    new[1:] = (begins[1:] != begins[:-1]) | (ends[1:] != ends[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    last = starts[np.append(first[1:], len(starts)) - 1] if len(starts) else starts
    return (run_hashes(words, begins[first], ends[first]), run_hashes(words, starts[first], last + window), starts[first], last)


def _hashes(text: bytes | None, memory: _WordHashes) -> np.ndarray:
    return np.array(list(map(memory.__getitem__, (text or b"").split())), np.uint64)


def _find_blocks(docs: DataFrame, window: int) -> DataFrame:
    """Blocks of all documents: ``key``, ``content``, the document, ``first`` and ``last``."""

    def found(texts: list, memory: _WordHashes) -> Iterator[tuple]:
        """Place of the document in ``texts``, and key, content, first and last of its blocks."""
        waiting, n = [], 0
        for i, text in enumerate(texts):
            own = _hashes(text, memory)
            for at in range(0, max(len(own) - window + 1, 0), STRIDE):
                piece = own[at : at + STRIDE + window - 1]
                waiting.append((i, at, piece))
                n += len(piece)
                if n >= STRIDE:
                    yield _joined(waiting, window)
                    waiting, n = [], 0
        if waiting:
            yield _joined(waiting, window)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _WordHashes()
        for batch in batches:
            for doc, *columns in found(batch["text"].to_pylist(), memory):
                yield pa.record_batch([*map(pa.array, columns[:2]), batch["doc_id"].take(pa.array(doc)), batch["text_hash"].take(pa.array(doc)),
                                       *map(pa.array, columns[2:])], ["key", "content", "doc_id", "text_hash", "first", "last"])

    return docs.mapInArrow(of, "key long, content long, doc_id long, text_hash int, first long, last long")


def _joined(pieces: list[tuple[int, int, np.ndarray]], window: int) -> tuple[np.ndarray, ...]:
    sizes = np.array([len(p) for _, _, p in pieces])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    starts = np.arange(bounds[-1])
    starts = starts[np.repeat(bounds[1:], sizes) - starts >= window]
    key, content, first, last = blocks(np.concatenate([p for _, _, p in pieces]), starts, window)
    piece = np.searchsorted(bounds, first, "right") - 1
    shift = np.array([at for _, at, _ in pieces]) - bounds[:-1]
    return np.array([i for i, _, _ in pieces])[piece], key, content, first + shift[piece], last + shift[piece]


def _find_windows(docs: DataFrame, window: int) -> DataFrame:
    """Every window that starts within the ``spans`` of a document, by two hashes of its words."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _WordHashes()
        for batch in batches:
            for i, (text, spans) in enumerate(zip(batch["text"].to_pylist(), batch["spans"].to_pylist())):
                own = _hashes(text, memory)
                starts = np.concatenate([np.arange(s["first"], s["last"] + 1) for s in spans])
                doc = pa.array(np.full(len(starts), i))
                yield pa.record_batch([
                    pa.array(run_hashes(own, starts, starts + window)), pa.array(run_hashes(mixed(own), starts, starts + window)),
                    batch["doc_id"].take(doc), batch["text_hash"].take(doc), pa.array(starts)], ["hash", "check", "doc_id", "text_hash", "first"])

    return docs.mapInArrow(of, "hash long, check long, doc_id long, text_hash int, first long")


def _keep_rest(docs: DataFrame, window: int) -> DataFrame:
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, gone in zip(batch["text"].to_pylist(), batch["gone"].to_pylist()):
                own = (text or b"").split()
                counts.append(len(own))
                if gone:
                    edges = np.zeros(len(own) + 1, np.int64)
                    np.add.at(edges, [s["first"] for s in gone], 1)
                    np.add.at(edges, [s["last"] + window for s in gone], -1)
                    own = [own[k] for k in np.flatnonzero(np.cumsum(edges)[:-1] == 0).tolist()]
                texts.append(b" ".join(own))
                removed.append(counts[-1] - len(own))
            yield pa.record_batch([batch["doc_id"], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()),
                                   pa.array(removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])

    return docs.mapInArrow(of, "doc_id long, text string, n_words long, n_removed long")


def drop_repeated_substrings(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Delete every word that lies in ``window`` consecutive words which also start earlier.

    Earlier is a smaller ``doc_id``, or an earlier place in the same document. Words stand
    between ASCII white space. All windows are judged on the texts as they came, so of each
    passage the first copy stays.

    Neighbouring windows that hold the same symbol form a block. A block that repeats an
    earlier one goes as a whole, however many copies there are. Only the first copies of
    different blocks with the same symbol are taken apart into windows and compared one by one.

    Uses ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, ``text`` (the
    words kept, with one space between), ``n_words`` and ``n_removed``. Null and empty texts
    have no words. Rows equal in id and text count as one document, and each gets its result;
    other texts of the same id are documents of their own, in a fixed order. Rows without an
    id lose nothing and take nothing away. An empty table gives no rows.
    """
    own = docs.select(F.col("doc_id").cast("long"), F.hash("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    known = own.where("doc_id is not null")
    every = written(_find_blocks(known, window), "text-blocks")
    shared = every.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    shared = written(every.join(shared, "key"), "shared-blocks")
    place = F.struct("doc_id", "text_hash", "first")
    owners = shared.groupBy("key", "content").agg(F.min(F.struct("doc_id", "text_hash", "first", "last")).alias("owner"))
    owners = written(owners, "first-blocks")
    earliest = owners.select("key", "content", F.struct("owner.doc_id", "owner.text_hash", "owner.first").alias("earliest"))
    repeated = shared.join(earliest, ["key", "content"]).where(place > F.col("earliest")).select("doc_id", "text_hash", "first", "last")

    several = owners.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    spans = owners.join(several, "key").groupBy("owner.doc_id", "owner.text_hash").agg(
        F.collect_list(F.struct("owner.first", "owner.last")).alias("spans"))
    windows = written(_find_windows(known.join(spans, ["doc_id", "text_hash"]), window), "shared-windows")
    first = windows.groupBy("hash", "check").agg(F.min(place).alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = windows.join(first, ["hash", "check"]).where(place > F.col("earliest")).select("doc_id", "text_hash", "first", F.col("first").alias("last"))

    gone = repeated.unionByName(later).groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("first", "last")).alias("gone"))
    return _keep_rest(own.join(gone, ["doc_id", "text_hash"], "left"), window)
