"""Packed token files and packed sequences give back exactly the tokenizer's ids."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfcast.llm import packing, queries
from shelfcast.llm.packed_ids import PackedFile, pack, read_packed, unpack, write_packed
from shelfcast.llm.tokens import encode

# Made-up texts: odd white space, special tokens as text, other scripts, long words.
ODD = ["", None, " ", "\n\n", "Hello, World!", "it's  THE\tend.", "<|endoftext|> a<|ENDOFTEXT|>b", "ΑΣ ΣΑΣ Ärger été  x y",
       "a\u0085b\x1cc", "日本語 テスト", "x" * 5000, "ab " * 9000, "don't 12345 --- ...", "́ lead"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def plain(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_word_by_word_equals_whole_text(path, plain):
    for text in ODD:
        assert encode(text, path, 1, by_word=True).tolist() == plain(text), text
        assert encode(text, path, 1, by_word=False).tolist() == plain(text), text


def test_marks_and_letters_in_any_order(path, plain):
    rng = random.Random(9)
    for _ in range(300):
        text = "".join(rng.choice("ab''sS.,!<|>É£ºµ1é \n\u0301\xa0\xad") for _ in range(60))
        assert encode(text, path, 1, by_word=True).tolist() == plain(text), text


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 32])
def test_bits_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1003).astype("u4")
    for n in (0, 1, 8, 1003):
        assert unpack(pack(ids[:n], bits), bits, n).tolist() == ids[:n].tolist()
    assert len(pack(ids, bits)) == -(-1003 // 8) * bits


def test_files_hold_all_ids_in_order(spark, documents, tmp_path, path, plain):
    rows = [(None, "no id"), *((i * 7 % 50, f"{ODD[i % len(ODD)] or ''} {i}") for i in range(50)), (3, "again"), (90, None)]
    folder = f"file://{tmp_path}/ids"
    files = write_packed(documents(rows), folder, path, 1, by_word=True)
    got = sorted(read_packed(spark, folder, files).collect(), key=lambda r: r.start)
    assert sorted((r.doc_id or -1, np.frombuffer(r.ids, "<u4").tolist()) for r in got) == sorted((i or -1, plain(t)) for i, t in rows)
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    start = 0
    for r in got:
        assert r.start == start
        start += len(r.ids) // 4
    assert start == sum(f["n_ids"] for f in files)
    first = PackedFile((tmp_path / "ids" / files[0]["path"]).read_bytes())
    every = np.concatenate([np.frombuffer(r.ids, "<u4") for r in got])
    assert first.ids(3, 9).tolist() == every[3:9].tolist()


def test_long_file_reads_any_place(tmp_path):
    from shelfcast.llm.packed_ids import PackedWriter

    ids = np.random.default_rng(1).integers(0, 49408, 200_001).astype("u4")
    with open(tmp_path / "x", "wb") as out:
        writer = PackedWriter(out, 16)
        for i in range(0, len(ids), 70_001):
            writer.add(i, ids[i : i + 70_001])
        writer.close()
    found = PackedFile((tmp_path / "x").read_bytes())
    for a, b in ((0, 1), (65_535, 65_537), (100_000, 200_001), (5, 5)):
        assert found.ids(a, b).tolist() == ids[a:b].tolist()
    assert [k for k, _, _ in found.documents()] == [0, 70_001, 140_002]


def test_no_documents(spark, documents, tmp_path, path):
    assert write_packed(documents([]), f"file://{tmp_path}/none", path, 1) == []
    assert read_packed(spark, f"file://{tmp_path}/none", []).count() == 0
    assert packing.pack_documents(documents([]), path, 1, 16).count() == 0


def check_sequences(rows, capacity):
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence)


@pytest.mark.parametrize("seed", range(6))
def test_plan_places_every_piece_once(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 64, 300])
    counts = {n: rng.choice([1, 2, 5, 1000]) for n in rng.sample(range(1, capacity + 1), capacity // 2)}
    slots, sequences = packing.plan_sequences(counts, capacity)
    rows = []
    for length, n in counts.items():
        own = slots[slots.length == length]
        for slot, end in zip(own.itertuples(), [*own.first_rank[1:], n]):
            rows += [{"sequence_id": slot.sequence + k, "offset": slot.offset, "length": length} for k in range(end - slot.first_rank)]
    assert len(rows) == sum(counts.values())
    assert check_sequences(rows, capacity) == sequences
    total = sum(n * c for n, c in counts.items())
    assert sequences <= 1.25 * total / capacity + 1


def test_exact_complements_leave_no_gap():
    slots, sequences = packing.plan_sequences({7: 4, 3: 2, 2: 1, 1: 3, 10: 5}, 10)
    assert sequences == (7 * 4 + 3 * 2 + 2 + 3 + 50 + 9) // 10


def test_pack_documents(spark, documents, path, plain):
    rows = [(i, ODD[i % len(ODD)]) for i in range(60)] + [(None, "no id"), (5, "again")]
    packed = packing.pack_documents(documents(rows), path, 1, 100, by_word=True)
    ids = packing.token_ids(path, 1)
    got = packed.withColumn("all", ids("ids", "length")).collect()
    check_sequences([r.asDict() for r in got], 100)
    pieces = defaultdict(list)
    for r in sorted(got, key=lambda r: r.piece):
        assert r.start == r.piece * 100 and r.length == len(r["all"])
        pieces[r.doc_id].append(r)
    for i, text in rows[:60]:
        if i != 5:
            assert [x for r in pieces[i] for x in r["all"]] == plain(text)


def test_sample_tables(spark, path, plain):
    from tests.conftest import data_dir
    from zlib import crc32

    docs = {r.doc_id: plain(r.text) for r in queries.table(spark, data_dir("sf0.001"), "documents").collect()}
    digest = lambda ids: crc32(np.array(ids, "<u4").tobytes())
    start = 0
    for r in sorted(queries.packed_token_files(spark, data_dir("sf0.001")).collect()):
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(docs[r.doc_id]), digest(docs[r.doc_id]))
        start += r.n_tokens
    got = queries.packed_sequences(spark, data_dir("sf0.001")).collect()
    for r in got:
        assert r.ids_crc32 == digest(docs[r.doc_id][r.start : r.start + r.length])
    assert sum(r.length for r in got) == start
    assert check_sequences([r.asDict() for r in got], 4096) <= -(-start // 4096) + 1
