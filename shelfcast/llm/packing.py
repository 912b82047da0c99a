"""Packing pieces of token ids into sequences of a fixed capacity.

The plan depends only on how many pieces there are of each length, at most ``capacity``
numbers, so the driver makes it at any size of the corpus; pieces then look up their place
by length and rank.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.packed_ids import bits_for, pack, unpack
from shelfcast.llm.storage import written
from shelfcast.llm.tokens import encode, vocabulary_size


class _Plan:
    """Pieces still available by length, and the places given so far."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = np.zeros(capacity + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self.used = np.zeros(capacity + 1, np.int64)
        # Sums that two available lengths may reach. Supplies only shrink, so a sum found
        # out of reach once stays out.
        self.pair_sums = np.ones(capacity + 1, bool)
        self.slots: list[tuple[int, int, int, int]] = []
        self.sequences = 0

    def place(self, length: int, n: int, sequence: int, offset: int) -> None:
        """Give the next ``n`` pieces of ``length`` the place ``offset`` in ``n`` sequences."""
        self.slots.append((length, int(self.used[length]), sequence, offset))
        self.used[length] += n
        self.left[length] -= n

    def single(self, gap: int) -> tuple[int, ...] | None:
        return (gap,) if self.left[gap] else None

    def pair(self, gap: int) -> tuple[int, ...] | None:
        if gap < 2 or not self.pair_sums[gap]:
            return None
        small = np.arange(1, gap // 2 + 1)
        both = (self.left[small] > 0) & (self.left[gap - small] > 0)
        if gap % 2 == 0 and self.left[gap // 2] < 2:
            both[-1] = False
        found = np.flatnonzero(both)
        if not len(found):
            self.pair_sums[gap] = False
            return None
        return gap - int(small[found[0]]), int(small[found[0]])

    def triple(self, gap: int) -> tuple[int, ...] | None:
        firsts = np.arange(1, gap)
        for first in firsts[(self.left[firsts] > 0) & self.pair_sums[gap - firsts]][::-1].tolist():
            rest = self.pair(gap - first)
            if rest and self.left[first] > rest.count(first):
                return first, *rest
        return None


def plan_sequences(counts: dict[int, int], capacity: int) -> tuple[pd.DataFrame, int]:
    """Places for ``counts[length]`` pieces of each length (1 to ``capacity``).

    From the longest down, a piece's gap is filled exactly by one, two or three others,
    each combination for as many sequences as its supplies last. Pieces without an exact
    complement then go, longest first, into the fullest sequence that still has room.

    Returns slots (length, first_rank, sequence, offset): the piece of rank ``r`` in its
    length takes the last slot with ``first_rank <= r``, in sequence ``sequence + r -
    first_rank``; and the number of sequences.
    """
    plan = _Plan(counts, capacity)
    left, unmatched = plan.left, np.zeros(capacity + 1, np.int64)
    for length in range(capacity, 0, -1):
        while left[length]:
            left[length] -= 1  # the piece itself is not its own complement
            gap = capacity - length
            others = () if gap == 0 else plan.single(gap) or plan.pair(gap) or plan.triple(gap)
            left[length] += 1
            if others is None:  # then no later piece can need it for an exact fill either
                unmatched[length], left[length] = left[length], 0
                break
            members = (length, *others)
            n = min(int(left[m]) // members.count(m) for m in members)
            offset = 0
            for m in members:
                plan.place(m, n, plan.sequences, offset)
                offset += m
            plan.sequences += n

    left[:] = unmatched
    room: dict[int, list[tuple[int, int]]] = {}  # gap: runs of sequences (first, how many)
    for length in range(capacity, 0, -1):
        while left[length]:
            gap = min((g for g in room if g >= length), default=None)
            if gap is None:
                each = capacity // length
                n = max(1, int(left[length]) // each)
                first, filled = plan.sequences, min(each, int(left[length]))
                plan.sequences += n
                for k in range(filled):
                    plan.place(length, n, first, k * length)
                rest = capacity - filled * length
            else:
                first, there = room[gap].pop()
                n = min(there, int(left[length]))
                if n < there:
                    room[gap].append((first + n, there - n))
                if not room[gap]:
                    del room[gap]
                plan.place(length, n, first, capacity - gap)
                rest = gap - length
            if rest:
                room.setdefault(rest, []).append((first, n))
    slots = pd.DataFrame(plan.slots, columns=["length", "first_rank", "sequence", "offset"], dtype="int64")
    return slots.sort_values(["length", "first_rank"], ignore_index=True), plan.sequences


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, by_word: bool = False) -> DataFrame:
    """Encode each document and cut those longer than ``capacity``.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (its document's ids before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers), ``ids``
    (packed, see :func:`token_ids`), and ``part`` and ``nth``: the piece is number ``nth`` of its
    length in that part of the table.
    """
    bits = bits_for(max(vocabulary_size(tokenizer), end_id + 1))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, whole.num_rows, 1000)):
                rows, own = [], []
                for key, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                    ids = encode(text, tokenizer, end_id, by_word).tobytes()
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        data = ids[start : start + 4 * capacity]
                        length = len(data) // 4
                        rows.append((key, piece, start // 4, length, crc32(data), part, seen[length]))
                        own.append(data)
                        own.append(bytes(-len(data) % 32))  # eight ids are packed together
                        seen[length] += 1
                # All pieces are packed in one call, which costs as much as for a single one.
                packed = pack(np.frombuffer(b"".join(own), "<u4"), bits)
                keys, pieces, starts, lengths, crcs, parts, nths = zip(*rows)
                ends = np.cumsum([0, *(-(-n // 8) * bits for n in lengths)]).astype(np.int32)
                ids = pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(packed)])
                columns = [keys, pieces, starts, lengths, crcs, ids, parts, nths]
                yield pa.record_batch([x if x is ids else pa.array(x, t) for x, t in zip(columns, PIECE.types)], schema=PIECE)

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, part int, nth long")


PIECE = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                   ("ids", pa.binary()), ("part", pa.int32()), ("nth", pa.int64())])


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces.

    ``pieces`` has ``length``, ``part`` and ``nth`` as :func:`cut_pieces` makes them; they
    must not change between reads. A piece's rank in its length is its number in the part
    plus the pieces of that length in the parts before, so no length's pieces ever meet in
    one task, however many there are.
    """
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    per_part = per_part.withColumn("before", before).select("length", "part", "before")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots, _ = plan_sequences(counts, capacity)
    lengths, first_rank = slots["length"].to_numpy(), slots["first_rank"].to_numpy()
    sequence, offset = slots["sequence"].to_numpy(), slots["offset"].to_numpy()
    begin = np.searchsorted(lengths, np.arange(capacity + 2))

    @F.pandas_udf("sequence_id long, offset long")
    def look_up(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        at = np.empty(len(length), np.int64)
        for own in np.unique(length):
            here = length == own
            a, b = begin[own], begin[own + 1]
            at[here] = a + np.searchsorted(first_rank[a:b], rank[here], "right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + rank - first_rank[at], "offset": offset[at]})

    placed = pieces.join(per_part, ["length", "part"]).withColumn("place", look_up("length", F.col("nth") + F.col("before")))
    return placed.select(*(c for c in pieces.columns if c not in ("part", "nth")), "place.*")


def token_ids(tokenizer: str, end_id: int):
    """A column function from packed ``ids`` and their ``length`` to an array of ids."""
    bits = bits_for(max(vocabulary_size(tokenizer), end_id + 1))

    @F.pandas_udf("array<int>")
    def ids_of(ids: pd.Series, length: pd.Series) -> pd.Series:
        return pd.Series([unpack(x, bits, n).astype("int32") for x, n in zip(ids, length)], dtype=object)

    return ids_of


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, by_word: bool = False) -> DataFrame:
    """Pack all texts into as few sequences of at most ``capacity`` ids as the plan finds.

    Uses ``doc_id`` and ``text``; other columns are ignored. A null or empty text is a
    piece of one id, the end id. Rows that repeat an id, and null ids, are packed like any
    other row. An empty table gives no rows. Only texts longer than ``capacity`` are cut.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, packed ``ids``, ``sequence_id``
    and ``offset``, the piece's place there; the places of a sequence have no gaps.
    """
    return place_pieces(written(cut_pieces(docs, tokenizer, end_id, capacity, by_word), "pieces"), capacity)
