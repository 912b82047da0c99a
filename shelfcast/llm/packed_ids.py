"""Token ids in files with a fixed number of bits per id.

A file holds a header, blocks of packed ids, and a footer with the block offsets and the
documents' places. Every block but the last holds ``BLOCK_IDS`` ids, so the id at place
``i`` is in block ``i // BLOCK_IDS``: a reader maps the file and unpacks only the blocks
that it needs.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.storage import open_folder
from shelfcast.llm.tokens import encode, vocabulary_size

MAGIC = b"PACKEDID"
BLOCK_IDS = 1 << 16


def bits_for(vocabulary: int) -> int:
    """The fewest bits that hold every id below ``vocabulary``."""
    return max(1, int(vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids (below 2**bits, bits up to 32); eight ids take ``bits`` bytes, the last eight are padded."""
    lanes = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    lanes.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(lanes), bits), np.uint8)
    for lane in range(8):
        first, shift = divmod(lane * bits, 8)
        value = lanes[:, lane] << np.uint64(shift)
        for byte in range((shift + bits + 7) // 8):
            out[:, first + byte] |= (value >> np.uint64(8 * byte)).astype(np.uint8)
    return out.tobytes()


def unpack(data, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed ``data``, as unsigned 32-bit integers."""
    rows = np.frombuffer(data, np.uint8, -(-count // 8) * bits).reshape(-1, bits)
    out = np.empty((len(rows), 8), np.uint32)
    for lane in range(8):
        first, shift = divmod(lane * bits, 8)
        value = np.zeros(len(rows), np.uint64)
        for byte in range((shift + bits + 7) // 8):
            value |= rows[:, first + byte].astype(np.uint64) << np.uint64(8 * byte)
        out[:, lane] = (value >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return out.reshape(-1)[:count]


class PackedWriter:
    """Writes one file; holds one block of ids and the documents' places in memory."""

    def __init__(self, sink, bits: int):
        self.sink, self.bits = sink, bits
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = 0
        self.offsets, self.starts, self.keys = [], [0], []
        self.sink.write(MAGIC)
        self.at = len(MAGIC)

    def add(self, key: int | None, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n_ids += len(ids)
        self.starts.append(self.n_ids)
        self.keys.append(key)
        if self.n_waiting >= BLOCK_IDS:
            self._flush(last=False)

    def _flush(self, last: bool) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.empty(0, np.uint32)
        whole = len(ids) if last else len(ids) // BLOCK_IDS * BLOCK_IDS
        for i in range(0, whole, BLOCK_IDS):
            data = pack(ids[i : min(i + BLOCK_IDS, whole)], self.bits)
            self.offsets.append(self.at)
            self.sink.write(data)
            self.at += len(data)
        self.waiting, self.n_waiting = [ids[whole:]], len(ids) - whole

    def close(self) -> None:
        self._flush(last=True)
        keyless = [i for i, k in enumerate(self.keys) if k is None]
        arrays = [np.array(x, "<i8").tobytes() for x in (self.offsets, self.starts, [k or 0 for k in self.keys], keyless)]
        about = json.dumps({"bits": self.bits, "block_ids": BLOCK_IDS, "sizes": [len(x) // 8 for x in arrays]}).encode()
        self.sink.write(b"".join(arrays) + about + np.array([self.at, len(about)], "<i8").tobytes())


class PackedFile:
    """Random access to the ids of one file, given as a buffer (bytes or a memory map)."""

    def __init__(self, data):
        self.data = memoryview(data)
        if bytes(self.data[: len(MAGIC)]) != MAGIC:
            raise ValueError("not a file of packed ids")
        at, about = np.frombuffer(self.data[-16:], "<i8")
        head = json.loads(bytes(self.data[len(self.data) - 16 - about : len(self.data) - 16]))
        self.bits, self.block_ids = head["bits"], head["block_ids"]
        ends = np.cumsum([0, *head["sizes"]]) * 8 + at
        self.offsets, self.starts, self.keys, self.keyless = (np.frombuffer(self.data[a:b], "<i8") for a, b in zip(ends, ends[1:]))

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids from place ``start`` up to ``stop``; unpacks only their blocks."""
        if stop <= start:
            return np.empty(0, np.uint32)
        first, last = start // self.block_ids, (stop - 1) // self.block_ids
        blocks = [
            unpack(self.data[self.offsets[b] :], self.bits, min(self.block_ids, int(self.starts[-1]) - b * self.block_ids))
            for b in range(first, last + 1)
        ]
        return np.concatenate(blocks)[start - first * self.block_ids : stop - first * self.block_ids]

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Each document's key, first place and ids, a block's worth of documents at a time."""
        keyless, i = set(self.keyless.tolist()), 0
        while i < len(self.keys):
            stop = max(i + 1, int(np.searchsorted(self.starts, self.starts[i] + self.block_ids, "right")) - 1)
            ids = self.ids(int(self.starts[i]), int(self.starts[stop]))
            for k in range(i, stop):
                a, b = self.starts[k] - self.starts[i], self.starts[k + 1] - self.starts[i]
                yield None if k in keyless else int(self.keys[k]), int(self.starts[k]), ids[a:b]
            i = stop


def write_packed(docs: DataFrame, folder: str, tokenizer: str, end_id: int, by_word: bool = False) -> list[dict]:
    """Encode every text of ``docs`` and write packed files in ascending ``doc_id`` order.

    Uses the columns ``doc_id`` and ``text``; others are ignored. A null text counts as
    empty and has the end id alone; a null ``doc_id`` comes first; rows that repeat an id
    are all written, next to each other. An empty table writes no file.

    One file per range of ids, written under a task's own name and then renamed, so a
    repeated task replaces its file by the same content. Returns the files in order: path,
    documents, ids, and ``start``, the ids in all files before it. That list has a row per
    file, not per document.
    """
    bits = bits_for(max(vocabulary_size(tokenizer), end_id + 1))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, writer = TaskContext.get().partitionId(), None
        for batch in batches:
            if writer is None and batch.num_rows:
                store, root = open_folder(folder)
                store.create_dir(root)
                own = f"{root}/.{part:06d}-{uuid.uuid4().hex}"
                sink = store.open_output_stream(own)
                writer = PackedWriter(sink, bits)
            for key, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                writer.add(key, encode(text, tokenizer, end_id, by_word))
        if writer:
            writer.close()
            sink.close()
            store.move(own, f"{root}/{part:06d}.ids")
            yield pa.RecordBatch.from_pydict({"part": [part], "n_docs": [len(writer.keys)], "n_ids": [writer.n_ids]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows = sorted(ordered.mapInArrow(write, "part long, n_docs long, n_ids long").collect())
    starts = np.cumsum([0, *(r.n_ids for r in rows)]).tolist()
    return [{"path": f"{r.part:06d}.ids", "n_docs": r.n_docs, "n_ids": r.n_ids, "start": s} for r, s in zip(rows, starts)]


def read_packed(spark: SparkSession, folder: str, files: list[dict]) -> DataFrame:
    """Read packed files back: ``doc_id``, ``start`` (ids of all documents before it) and
    ``ids``, the document's ids as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                store, root = open_folder(folder)
                with store.open_input_file(f"{root}/{path}") as source:
                    found, size = [], 0
                    for key, start, ids in PackedFile(source.read_buffer()).documents():
                        found.append((key, before + start, ids.tobytes()))
                        size += len(ids)
                        if size >= 16 * BLOCK_IDS:
                            yield _batch(found)
                            found, size = [], 0
                    yield _batch(found)

    schema = "doc_id long, start long, ids binary"
    if not files:
        return spark.createDataFrame([], schema)
    listing = spark.createDataFrame([(f["path"], f["start"]) for f in files], "path string, start long")
    return listing.repartition(len(files)).mapInArrow(read, schema)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    keys, starts, ids = zip(*rows) if rows else ((), (), ())
    return pa.record_batch([pa.array(keys, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])
