"""Ranked search, token alignment and repeated substrings, against plain versions of each."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfcast.llm.alignment import align_texts, weigh_links
from shelfcast.llm.lexical_search import search_documents
from shelfcast.llm.substring_dedup import drop_repeated_substrings, recompressed


def ranked(docs, items, best):
    """Every item's best documents, by scoring all of them one by one."""
    terms = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, all_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    holding = Counter(w for _, c in counts for w in c)
    found = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 75 + (25 * c.total() * n_docs) // all_terms if all_terms else 75
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1))) * ((10**9 * c[w]) // (1000 * c[w] + 12 * m)) for w in terms(text))
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        found += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scores)[:best], 1)]
    return sorted(found, key=str)


def test_search_ranks_as_scoring_every_document(spark, documents):
    r = random.Random(3)
    word = lambda: r.choice(["Ä", "the", "The", "x1", "größe"]) if r.random() < 0.3 else f"w{int(r.paretovariate(0.7)) % 300}"
    docs = [(i, " ".join(word() for _ in range(r.choice([0, 1, 3, 30, 400])))) for i in range(250)]
    docs += [(300, docs[5][1]), (301, docs[5][1]), (301, docs[5][1]), (None, docs[5][1]), (400, None), (401, "... !"), (402, "w1 " * 5000)]
    items = [("a", "The w1, w2 w2 größe!"), ("b", None), ("c", "nowhere"), ("d", docs[5][1]), ("e", docs[9][1] + " w3 w3"), (None, "x1 Ä")]
    table = spark.createDataFrame([(i, t, 7) for i, t in items], "item_id string, text string, doc_id int")
    for index_pairs in (1_000_000, 5):
        got = [tuple(x) for x in search_documents(documents(docs), table, 6, index_pairs).collect()]
        assert sorted(got, key=str) == ranked(docs, items, 6)


def test_search_of_empty_tables(spark, documents):
    items = spark.createDataFrame([("a", "word")], "item_id string, text string")
    assert search_documents(documents([]), items).count() == 0
    assert search_documents(documents([(1, "word")]), items.limit(0)).count() == 0


ODD_TEXTS = [
    "Plain words, and MORE words.", "  two  spaces\tand\n\nlines ", "Größe, naïve 漢字 🙂🙂 ​", "It's we've 12345 ...!!", "", None, "<|endoftext|> <s> <0x41> </s>",
    "a ▁ the first tokenizer keeps this mark, the second makes it a space", "\x00\x01\x7f", " ", "x" * 3000, "word " * 9000, "Plain words, and MORE words.",
]


def test_alignment_groups_share_their_bytes(documents):
    folder = os.environ["TOKENIZER_DIR"]
    first, second = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    first.encode_special_tokens = True
    docs = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id"), (3, "again")]
    aligned = align_texts(documents(docs), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").cache()
    rows = {(x["doc_id"], x["n_a"], x["n_b"]): x for x in aligned.collect()}
    links, expected = {}, {}
    for key, text in docs:
        a = first.encode(" " + text, add_special_tokens=False) if text else None
        b = second.encode(text) if text else []
        pieces = [second.id_to_piece(i) for i in b]
        size = [1 if re.fullmatch("<0x..>", p) else len(p.replace("▁", " ").encode()) for p in pieces]
        if not text or "▁" in text:
            expected[key, 0, 0] = ""
            links[key, 0, 0] = []
            continue
        # A token's bytes, by what decoding all ids up to it gives more than up to the one before.
        level = {c: 1 for c in "".join(a.tokens)}
        ends_a, ends_b = np.cumsum([sum(level[c] for c in t) for t in a.tokens]).tolist(), np.cumsum(size).tolist()
        assert ends_a[-1] == ends_b[-1] == len(text.encode()) + 1
        groups, own, i, j = [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            k, m = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, a.ids[i:k])) + "|" + ",".join(map(str, b[j:m])))
            own.append((a.ids[k - 1], b[m - 1]))
            i, j = k, m
        expected[key, len(a.ids), len(b)] = ";".join(groups)
        links[key, len(a.ids), len(b)] = own
    assert {k: x["groups"] for k, x in rows.items()} == expected
    count = Counter(pair for k, own in links.items() for pair in own)
    most = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}
    for broadcast_pairs in (1_000_000, 0):
        got = {(x["doc_id"], x["n_a"], x["n_b"]): (x["n_links"], x["n_best"], x["count_sum"]) for x in weigh_links(aligned, broadcast_pairs).collect()}
        assert got == {k: (len(own), sum(count[p] == most[p[1]] for p in own), sum(count[p] for p in own)) for k, own in links.items()}


def without_repeats(docs, window):
    """Words kept of each document, by a set of all windows seen so far."""
    seen, kept = set(), {}
    for key, text in sorted(docs):
        own = (text or "").encode().split()
        gone = [False] * len(own)
        for i in range(len(own) - window + 1):
            if (run := tuple(own[i : i + window])) in seen:
                gone[i : i + window] = [True] * window
            seen.add(run)
        kept[key] = (b" ".join(w for w, g in zip(own, gone) if not g).decode(), len(own), sum(gone))
    return kept


def repetitive_texts(seed, n):
    """Texts made of passages of earlier ones, runs of one or a few words, and new words."""
    r, texts = random.Random(seed), []
    for _ in range(n):
        own, length = [], r.choice([0, 5, 19, 20, 21, 60, 300])
        while len(own) < length:
            kind = r.random()
            if texts and kind < 0.4:
                old = r.choice(texts).split()
                at = r.randrange(len(old) + 1)
                own += old[at : at + r.randrange(1, 60)]
            elif kind < 0.6:
                own += ["a", "b", "c"][: r.randrange(1, 4)] * r.randrange(1, 60)
            else:
                own += [f"w{r.randrange(50)}" for _ in range(r.randrange(1, 40))]
        texts.append(" ".join(own))
    return texts


@pytest.mark.parametrize("window", [20, 7])
def test_repeated_substrings_go_as_by_comparing_all_windows(documents, window):
    docs = list(enumerate(repetitive_texts(window, 250)))
    docs += [(900, None), (901, ""), (902, docs[40][1]), (903, " \t\n "), (904, " ".join("abc") + "\tÜ\x0bé")]
    got = {x["doc_id"]: (x["text"], x["n_words"], x["n_removed"]) for x in drop_repeated_substrings(documents(docs), window).collect()}
    assert got == without_repeats(docs, window)


def test_repeated_substrings_of_odd_rows(documents):
    passage = " ".join(f"p{i}" for i in range(30))
    docs = [(1, passage), (1, passage), (None, passage), (2, passage + " end"), (3, "own words")]
    rows = sorted(((x["doc_id"], x["n_removed"]) for x in drop_repeated_substrings(documents(docs)).collect()), key=str)
    assert rows == [(1, 0), (1, 0), (2, 30), (3, 0), (None, 0)]
    assert drop_repeated_substrings(documents([])).count() == 0


def test_the_same_words_get_the_same_names():
    """Wherever the words that decide a symbol stand, the symbol is there too."""
    r = np.random.default_rng(5)
    words = r.integers(0, 6, 400).astype(np.uint64)
    name, low, high = recompressed(words)
    for before, after in ((3, 0), (0, 9), (40, 40)):
        longer = np.concatenate([r.integers(0, 6, before), words, r.integers(0, 6, after)]).astype(np.uint64)
        found = set(zip(*(x.tolist() for x in recompressed(longer))))
        inner = (low >= 0) & (high <= len(words))
        assert inner.sum() > 100
        assert {(n, a + before, b + before) for n, a, b in zip(name[inner].tolist(), low[inner].tolist(), high[inner].tolist())} <= found
