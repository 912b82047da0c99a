"""Near-duplicate search against comparisons of every pair, on made-up rows."""

import random

import numpy as np
import pytest
import xxhash

from shelfcast.llm import queries
from shelfcast.llm.components import components
from shelfcast.llm.embeddings import cell_codes, near_vectors
from shelfcast.llm.line_dedup import drop_repeated_lines
from shelfcast.llm.simhash import fingerprint, near_duplicates


def reach(nodes, edges):
    """Smallest node reachable from each, by plain search."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(least[a], least[b])
            if least[a] != low or least[b] != low:
                least[a] = least[b] = low
                changed = True
    return least


def test_components(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(100, 160)] + [(rng.randrange(90), rng.randrange(90)) for _ in range(60)]
    edges += [(500, i) for i in range(501, 600)] + [(7, 7), (7, None), (1, 2), (2, 1)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    real = [(a, b) for a, b in edges if b is not None and a != b]
    assert got == reach({x for e in real for x in e}, real)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text, n=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    value = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def test_fingerprint():
    for text in (None, "", " \n", "One", "one two", "A b c", "É É É x y z É É É", "a  b\tc\x0bd\x85e " * 40):
        assert fingerprint(text, 3) == plain_fingerprint(text), text


def test_near_duplicates(documents):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    base = [" ".join(word() for _ in range(400)) for _ in range(6)]
    rows = [(None, base[0]), (70, None), (71, ""), (72, " "), (73, "short"), (73, "another")]
    for i in range(60):
        words = rng.choice(base).split(" ")
        for _ in range(rng.choice([0, 0, 1, 3])):
            words[rng.randrange(400)] = word()
        rows.append((i, " ".join(words)))
    got = near_duplicates(documents(rows), 3, 3).collect()
    assert len(got) == len(rows)
    prints = {(i, plain_fingerprint(t)) for i, t in rows if i is not None}
    links = [(i, j) for i, a in prints for j, b in prints if i < j and bin((a ^ b) & (2**64 - 1)).count("1") <= 3]
    least = reach({i for i, _ in prints}, links)
    assert {(r.doc_id, r.component_id) for r in got if r.doc_id is not None} == set(least.items())
    assert len(set(least.values())) < 40
    assert near_duplicates(documents([]), 3, 3).count() == 0


def test_near_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 64))
    rows = []
    for i in range(700):
        v = centres[i % 12] + rng.normal(size=64) * rng.choice([0.05, 0.2, 0.4, 3]) if i % 5 else rng.normal(size=64)
        rows.append((i, [float(np.float32(x)) for x in v]))
    rows += [(800 + i, rows[3][1]) for i in range(40)]
    bad = [(900, None), (901, [0.0] * 64), (902, [None] + [1.0] * 63), (903, [float("nan")] * 64), (904, [float("inf")] * 64),
           (905, []), (906, [1.0, 2.0]), (None, rows[3][1])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + bad], "vec_id long, embedding array<float>, n_links string").repartition(3)
    got = near_vectors(table).collect()
    assert len(got) == len(rows + bad)
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    ids = [i for i, _ in rows]
    links = [(ids[a], ids[b]) for a, b in zip(*np.nonzero(x @ x.T >= 0.9)) if a != b]
    found = {r.vec_id: r for r in got}
    assert sum(found[i].n_links for i in ids) >= 0.98 * len(links)
    assert all(found[i].n_links <= sum(1 for a, _ in links if a == i) for i in ids[::20])
    least = reach(ids, links)
    assert sum(found[i].component_id == least[i] for i in ids) >= 0.99 * len(ids)
    for i, _ in bad:
        assert found[i].n_links == 0 and found[i].component_id == i
    assert not found[None].kept and found[900].kept
    assert near_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("length", [16, 64, 384])
def test_close_vectors_share_cells(length):
    rng = np.random.default_rng(0)
    a = rng.normal(size=(2000, length))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b = rng.normal(size=a.shape)
    b -= (a * b).sum(1, keepdims=True) * a
    b = 0.9 * a + np.sqrt(1 - 0.81) * b / np.linalg.norm(b, axis=1, keepdims=True)
    asking, held = cell_codes(a), cell_codes(b)[:, :, :1]
    assert (asking == held).any((1, 2)).mean() > 0.985
    assert (asking == np.roll(held, 1, 0)).any((1, 2)).mean() < 0.15  # unrelated vectors


PASSAGE = " ".join(f"word{i}" for i in range(55))
PARTS = [" ".join(f"part{k}x{i}" for i in range(20)) for k in range(3)]


def test_repeated_lines_go_from_later_documents(documents):
    rows = [
        (5, f"start\n{PASSAGE}\nend"), (2, f"Intro\n  {PASSAGE} \nmore"), (9, PASSAGE), (7, "\n\n".join(PARTS)),
        (8, "own line\n" + "\n".join(PARTS) + "\nown end"), (10, "own line\nIntro\nmore"), (11, PARTS[1] + "\nnew"),
        (12, None), (13, ""), (None, PASSAGE), (14, "a\r\n\n b"), (20, f"{PASSAGE}\nthen\n{PASSAGE}"), (9, PASSAGE),
        (15, "\n".join([PARTS[2], PASSAGE, PARTS[0]])),
    ]
    got = drop_repeated_lines(documents(rows))
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "size", "removed_lines"]
    found = {(r.doc_id, r.text, r.removed_lines) for r in got.collect()}
    assert found == {
        (5, "start\nend", 1), (2, f"Intro\n  {PASSAGE} \nmore", 0), (9, "", 1), (7, "\n\n".join(PARTS), 0),
        (8, "own line\nown end", 3), (10, "own line\nIntro\nmore", 0), (11, PARTS[1] + "\nnew", 0), (12, None, 0),
        (13, "", 0), (None, PASSAGE, 0), (14, "a\r\n\n b", 0), (20, "then", 2), (15, f"{PARTS[2]}\n{PARTS[0]}", 1),
    }
    assert got.count() == len(rows)
    assert drop_repeated_lines(documents([])).count() == 0


def test_sample_tables(spark):
    from tests.conftest import data_dir

    folder = data_dir("sf0.001")
    docs = {r.doc_id: r.text for r in queries.table(spark, folder, "documents").collect()}
    got = queries.near_duplicate_documents(spark, folder).collect()
    for r in got:
        assert int(r.fingerprint, 16) == plain_fingerprint(docs[r.doc_id]) % 2**64 and len(r.fingerprint) == 16
    prints = [(r.doc_id, int(r.fingerprint, 16)) for r in got]
    least = reach(docs, [(i, j) for i, a in prints for j, b in prints if i < j and (a ^ b).bit_count() <= 3])
    assert {r.doc_id: r.component_id for r in got} == least
    assert queries.documents_without_repeated_lines(spark, folder).count() == len(docs)
    assert queries.near_duplicate_vectors(spark, folder).count() == queries.table(spark, folder, "embeddings").count()


def test_moved_and_repeated_passages_go(documents):
    line = {k: " ".join(f"line{k}x{i}" for i in range(16)) for k in range(10)}
    text = lambda *numbers: "\n".join(line[k] for k in numbers)
    got = drop_repeated_lines(documents([(1, text(5, 5, 6, 7, 1, 2, 3)), (2, text(9, 1, 2, 3, 8, 5, 5, 6, 1, 2))]))
    assert {r.doc_id: r.text for r in got.collect()} == {1: text(5, 5, 6, 7, 1, 2, 3), 2: text(9, 8)}


def test_lines_of_unrelated_documents_stay(documents):
    single = [" ".join(f"single{k}x{i}" for i in range(n)) for k, n in enumerate((13, 12, 9))]
    rows = [(k, f"own {k}\n{x}\nend {k}") for k, x in enumerate(single)] + [(3, "\n".join(single))]
    assert {(r.doc_id, r.text) for r in drop_repeated_lines(documents(rows)).collect()} == set(rows)


def test_repeated_lines_against_every_run(documents):
    """Lines few and short, so that passages cross, share lines with older documents and touch."""
    rng = random.Random(6)
    stock = [" ".join(f"s{k}x{i}" for i in range(rng.choice([1, 4, 9, 14, 33]))) for k in range(14)] + [""]
    texts = [[rng.choice(stock) for _ in range(rng.randrange(12))] for _ in range(40)]
    for _ in range(80):
        a = rng.choice(texts)
        i = rng.randrange(len(a) + 1)
        texts.append(rng.choices(stock, k=2) + a[i : i + rng.randrange(9)] + rng.choices(stock, k=2))
    expected, earlier = {}, set()
    for n, text in enumerate(texts):
        full = [i for i, x in enumerate(text) if x]
        runs = {(a, b): tuple(text[i] for i in full[a:b]) for a in range(len(full)) for b in range(a + 1, len(full) + 1)}
        gone = {i for (a, b), run in runs.items() if run in earlier and len(" ".join(run).split(" ")) >= 30 for i in full[a:b]}
        expected[n] = ("\n".join(x for i, x in enumerate(text) if i not in gone), len(gone))
        earlier |= set(runs.values())
    got = drop_repeated_lines(documents([(n, "\n".join(x)) for n, x in enumerate(texts)]))
    assert {r.doc_id: (r.text, r.removed_lines) for r in got.collect()} == expected
    assert sum(n > 0 for _, n in expected.values()) > 30


def test_links_count_at_both_ends(spark):
    """Pairs at a cosine of just over 0.9 and nothing else: either both ends have the link or none."""
    rng = np.random.default_rng(11)
    a, b = rng.normal(size=(2, 3000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = 0.9001 * a + np.sqrt(1 - 0.9001**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    rows = [(i, x.tolist()) for i, x in enumerate(np.stack([a, b], 1).reshape(-1, 64))]
    links = {r.vec_id: r.n_links for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert all(links[i] == links[i + 1] for i in range(0, 6000, 2))
    assert sum(links.values()) > 0.98 * 6000
