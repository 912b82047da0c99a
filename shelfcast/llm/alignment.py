"""Which tokens of two tokenizers stand for the same bytes of a text."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from shelfcast.llm.storage import written
from shelfcast.session import broadcast_if_small

# Tokens whose ends are compared at once.
STRIDE = 1 << 14
# Where byte-level vocabularies part a text before they merge bytes: English endings, letters,
# digits, marks and spaces.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for
    themselves, all others in order from character 256 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevel:
    """Ids and their bytes by the byte-level vocabulary in a ``tokenizers`` file.

    Its ids rise in the order of its merges, which is all that ``tiktoken`` needs to encode
    alike, several times as fast. No special tokens: their strings are plain text.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            known = json.load(file)
        special = {t["id"] for t in known["added_tokens"]}
        byte = byte_of_character()
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in known["model"]["vocab"].items() if i not in special}
        self.encoding = Encoding("byte-level", pat_str=PARTS, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode_ordinary(" " + text)


class Pieces:
    """Ids and their bytes by a ``sentencepiece`` model that puts a space before the text."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.tokens = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in pieces]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text, num_threads=1)


@lru_cache(maxsize=2)
def _tokenizers(byte_level: str, pieces: str) -> tuple[ByteLevel, Pieces]:
    """One pair per worker process, kept between its tasks."""
    return ByteLevel(byte_level), Pieces(pieces)


def shared_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places, in order, of the tokens of both lists that end at the same byte.

    A stretch of one list is looked up in the other at a time, so long texts stay in bounds.
    """
    found_a, found_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for i in range(0, len(ends_a), STRIDE):
        own = ends_a[i : i + STRIDE]
        low, high = np.searchsorted(ends_b, own[0]), np.searchsorted(ends_b, own[-1], "right")
        place_a = dict(zip(own.tolist(), range(i, i + len(own))))
        place_b = dict(zip(ends_b[low:high].tolist(), range(low, high)))
        both = sorted(place_a.keys() & place_b.keys())
        found_a.append(np.fromiter(map(place_a.__getitem__, both), np.int64, len(both)))
        found_b.append(np.fromiter(map(place_b.__getitem__, both), np.int64, len(both)))
    return np.concatenate(found_a), np.concatenate(found_b)


class Aligner:
    """Aligns the ids of some texts at a time."""

    def __init__(self, byte_level: str, pieces: str):
        self.both = _tokenizers(byte_level, pieces)
        self.sizes = [np.array([len(t) for t in x.tokens], np.int64) for x in self.both]
        # Every id as text, with each mark that can follow it.
        self.names = np.array([f"{i}{mark}" for i in range(max(map(len, self.sizes))) for mark in ",|;"], object)

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids by both tokenizers; none if the text is empty or one of them changes it."""
        if not text:
            return [], []
        whole, ids = (" " + text).encode(), tuple(x.encode(text) for x in self.both)
        same = all(b"".join(map(x.tokens.__getitem__, own)) == whole for x, own in zip(self.both, ids))
        return ids if same else ([], [])

    def align(self, texts: list[str | None]) -> Iterator[tuple]:
        """Ids by either tokenizer, groups, the groups as text, and the linked ids of each text."""
        encoded = [self.encode(t) for t in texts]
        counts = [np.array([len(x[k]) for x in encoded]) for k in (0, 1)]
        a, b = (np.concatenate([np.array(x[k], np.int64) for x in encoded]) for k in (0, 1))
        # The texts' bytes lie end to end, so each text ends with a group.
        last_a, last_b = shared_ends(np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b]))
        mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        mark_a[last_a], mark_b[last_b] = 1, 2
        # A group's ids of the first kind stand before those of the second.
        sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        text = np.empty(len(a) + len(b), object)
        text[np.arange(len(a)) + np.repeat(last_b + 1 - sizes_b, sizes_a)] = self.names[3 * a + mark_a]
        text[np.arange(len(b)) + np.repeat(last_a + 1, sizes_b)] = self.names[3 * b + mark_b]
        text = text.tolist()
        ends_a = np.cumsum(counts[0])
        ends, groups = ends_a + np.cumsum(counts[1]), np.searchsorted(last_a, ends_a)
        links = a[last_a] << 32 | b[last_b]
        start = first = 0
        for n_a, n_b, end, group in zip(*(x.tolist() for x in (*counts, ends, groups))):
            yield n_a, n_b, group - first, "".join(text[start:end])[:-1], links[first:group]
            start, first = end, group


def align_texts(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align the ids that two tokenizers give to each text.

    ``byte_level`` names a vocabulary of the ``tokenizers`` library, which gets the text with a
    space before it, and ``pieces`` a ``sentencepiece`` model, which adds that space itself.
    Special tokens are never added, and their strings in a text are plain text. Wherever tokens
    of both end at the same byte, both lists of ids are cut, and the two tokens are linked.

    Uses ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, ``n_a`` and
    ``n_b`` (ids), ``n_groups``, ``groups`` (``a1,a2|b1;a3|b2,b3``), and ``links``: which ids
    are linked, as ``a * 2**32 + b``, and how many ``times``. Null and empty texts, and those
    that one tokenizer changes, have no ids, no groups and no links. Repeated rows and null ids keep
    a row each; an empty table gives no rows.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level, pieces)
        for whole in batches:
            for batch in (whole.slice(i, 200) for i in range(0, whole.num_rows, 200)):
                *counts, groups, links = zip(*aligner.align(batch["text"].to_pylist()))
                pairs, times = zip(*(np.unique(x, return_counts=True) for x in links))
                sizes = np.cumsum([0, *map(len, pairs)]).astype(np.int32)
                entry = pa.StructArray.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in (pairs, times)], ["pair", "times"])
                yield pa.record_batch([batch["doc_id"], *(pa.array(x, pa.int64()) for x in counts), pa.array(groups, pa.string()),
                                       pa.ListArray.from_arrays(pa.array(sizes), entry)], ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        of, "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<struct<pair:bigint,times:bigint>>")


def weigh_links(aligned: DataFrame, broadcast_pairs: int = 1_000_000) -> DataFrame:
    """Tell from all texts together how well each text's links are borne out.

    ``aligned`` has ``links`` as :func:`align_texts` gives them. In their place return
    ``n_links``, ``n_best`` (links of an id to the one that it is linked to most often in all
    texts, ties included, seen from the second tokenizer) and ``count_sum`` (over the links,
    how often their ids are linked in all texts). Rows without links have zeros.

    The table of linked ids grows with the vocabularies and is broadcast up to
    ``broadcast_pairs`` rows; beyond, Spark shuffles the links.
    """
    stored = written(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    links = stored.select("row", F.explode("links").alias("link")).select("row", "link.*")
    counts = written(links.groupBy("pair").agg(F.sum("times").alias("count")), "linked-ids")
    second = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)).alias("second")
    most = counts.groupBy(second).agg(F.max("count").alias("most"))
    judged = counts.withColumn("second", second).join(most, "second").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    sums = links.join(broadcast_if_small(judged, counts.count(), broadcast_pairs), "pair").groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    return stored.drop("links").join(sums, "row", "left").drop("row").fillna(0, ["n_links", "n_best", "count_sum"])
