"""Filters, shards and the whole preparation, against plain versions on made-up rows."""

import random
import re
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfcast.llm import queries
from shelfcast.llm.decontaminate import cut_contaminated, drop_contaminated, find_contamination, matches
from shelfcast.llm.licences import scan_licences
from shelfcast.llm.sharding import shard_by_bytes
from shelfcast.llm.toxicity import Lexicon, fit_toxicity, score_toxicity
from shelfcast.llm.url_filter import judge_urls
from tests.conftest import data_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(text, items, window=10):
    """Hit words and matched items, by comparing every window."""
    w, hit, matched = plain_words(text), set(), set()
    for item, body in items:
        b = plain_words(body)
        n = min(window, len(b))
        runs = {tuple(b[i : i + n]) for i in range(len(b) - n + 1)} if n else set()
        for i in range(len(w) - n + 1 if n else 0):
            if tuple(w[i : i + n]) in runs:
                hit |= set(range(i, i + n))
                matched.add(str(item))
    return len(w), len(hit), sorted(matched)


def test_contamination(spark, documents):
    rng = random.Random(5)
    word = lambda: rng.choice(["a", "b", "c", "É", "9x"])
    text = lambda n: " ".join(word() for _ in range(n))
    items = [(1, text(14)), (2, text(25)), (10, "Only, three words!"), (11, "four of these words"), (3, None), (4, "..."), (5, text(10)), (2, text(12)), (None, text(11))]
    rows = [(i, text(rng.randrange(40))) for i in range(30)]
    for i in range(30, 90):
        body = plain_words(rng.choice(items[:4])[1])
        cut = body[rng.randrange(3) :][: rng.randrange(8, 14)]
        rows.append((i, f"{text(rng.randrange(9))}, {'-'.join(cut).upper() if i % 2 else '  '.join(cut)}! {text(rng.randrange(9))}"))
    rows += [(100, None), (101, ""), (102, "\x00!"), (None, "only three words"), (5, "again only three WORDS"), (7, items[1][1] * 3)]
    benchmark = spark.createDataFrame([(a, b, "x") for a, b in items], "item_id long, text string, items string")
    known = [x for x in items if x[0] is not None]
    got = find_contamination(documents(rows), benchmark).collect()
    flat = lambda rows: sorted((x[0] or -1, *x[1:]) for x in rows)
    assert flat((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got) == flat((i, *plain_hits(t, known)) for i, t in rows)
    clean = {(i, t) for i, t in rows if not plain_hits(t, known)[1]}
    assert {(r.doc_id, r.text) for r in drop_contaminated(documents(rows), benchmark).collect()} == clean
    cut = cut_contaminated(documents(rows), benchmark).collect()
    assert len(cut) == len(rows) and {(r.doc_id, r.text) for r in cut} >= clean
    assert next(r.text for r in cut if r.doc_id == 5 and "again" in (r.text or "")) == "again"
    assert find_contamination(documents(rows), benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert find_contamination(documents([]), benchmark).count() == 0


def test_matches_are_the_same_when_shuffled(spark, documents):
    rng = random.Random(8)
    passage = " ".join(f"w{i}" for i in range(40))
    rows = [(i, " ".join(rng.choice(passage.split()) for _ in range(30))) for i in range(40)]
    rows += [(i, f"before {' '.join(passage.split()[i % 25 :][:15])} after") for i in range(40, 90)] + [(40, rows[0][1]), (None, passage), (None, passage)]
    benchmark = spark.createDataFrame([(1, passage), (2, "w3 w4 w5"), (3, passage)], "item_id long, text string")
    found = [sorted(map(str, matches(documents(rows), benchmark, broadcast_entries=n).collect())) for n in (0, 10**6)]
    assert found[0] == found[1] and len(found[0]) >= 51
    assert find_contamination(documents(rows), benchmark).count() == len(rows)


def test_sample_contamination(spark):
    items = [tuple(r) for r in queries.table(spark, data_dir("sf0.001"), "benchmark").select("item_id", "text").collect()]
    docs = {r.doc_id: r.text for r in queries.table(spark, data_dir("sf0.001"), "documents").collect()}
    got = queries.contaminated_documents(spark, data_dir("sf0.001")).collect()
    assert len(got) == len(docs)
    for r in got:
        n, hit, matched = plain_hits(docs[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n, hit, len(matched), hit > 0)


def test_terms_survive_disguise():
    lexicon = Lexicon({" idiot ": 2.0, " trash ": 2.0, " clown ": 2.0, " scum": 3.0, " scumb": 2.5})
    one = np.log1p(1000 * 2 / 50)
    for text in ("you idiot", "You 1D10T!", "іdіоt", "clown$$$", "TRASH\ncans", "the trash can is trash"):
        assert lexicon.density(text) == one, text
    for text in ("", None, "the trash can", "idiotic studies", "clown fish", "discum"):
        assert lexicon.density(text) == 0, text
    assert lexicon.density("scumbag") == np.log1p(60) and lexicon.density("idiot " + "x " * 99) == np.log1p(20)


def test_toxicity_learns_from_labels(spark, documents):
    rows = [(i, f"calm text number {i} with a clown" if i % 2 else f"a moron wrote number {i}") for i in range(80)]
    labels = spark.createDataFrame([(i, 1 - i % 2, None) for i in range(80)] + [(None, 1, None), (81, None, None)], "doc_id long, toxic int, text string")
    table = documents(rows + [(None, None), (90, ""), (90, "x " * 50_000 + "moron")])
    got = score_toxicity(table, fit_toxicity(table, labels)).collect()
    assert len(got) == 83
    for r in got:
        assert 0 <= r.toxicity <= 1
        assert (r.toxicity >= 0.5) == ("moron wrote" in (r.text or "")) or len(r.text or "") > 1000
    unlabelled = fit_toxicity(table, labels.limit(0))
    assert {r.toxicity >= 0.5 for r in score_toxicity(documents([(1, "you moron"), (2, "fine")]), unlabelled).collect()} == {True, False}


def test_toxicity_on_held_out_rows(spark):
    got = {r.doc_id: r for r in queries.toxicity_scores(spark, data_dir("sf0.1")).where("held_out").collect()}
    assert all(crc32(str(i).encode()) % 5 == 0 for i in got)
    labels = [r for r in queries.table(spark, data_dir("sf0.1"), "labels").collect() if r.doc_id in got and r.toxic is not None]
    right = sum(got[r.doc_id].predicted == r.toxic for r in labels)
    caught = [got[r.doc_id].predicted for r in labels if r.toxic]
    assert right / len(labels) > 0.96 and sum(caught) / len(caught) > 0.8


def test_urls(spark):
    cases = [
        ("https://WWW.Example.com/en/a?b#c", "www.example.com", "/en/a", "www.example.com/en/", "allow"),
        ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
        ("http://example.com/En/", "example.com", "/En/", "com/", "allow"),
        ("http://a.b.net/es/x://y", "a.b.net", "/es/x://y", "net/es/", "block"),
        ("http://a.net/esx", "a.net", "/esx", None, "allow"), ("http://telecom/", "telecom", "/", None, "allow"),
        ("http://a.com?x=/en/", "a.com", "", None, "allow"), ("http://a.com", "a.com", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"),
        ("x\ny://net/fr/é", "net", "/fr/é", "net/fr/", "block"), ("://", "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(u, "mine") for u, *_ in cases] * 2, "url string, rule string")
    got = judge_urls(pages, queries.URL_RULES)
    assert got.columns == ["url", "host", "path", "rule", "verdict"]
    assert sorted(map(repr, got.collect())) == sorted(repr(r) for r in spark.createDataFrame(cases * 2, got.schema).collect())
    assert {r.verdict for r in judge_urls(pages, [], "block").collect()} == {"block"}
    assert judge_urls(pages.limit(0), queries.URL_RULES).count() == 0
    many = [("block", f"site{i}.org", "/") for i in range(3000)] + [("allow", "site7.org", "/a")]
    ask = spark.createDataFrame([(f"http://x.site{i}.org/a",) for i in range(3010)], "url string")
    assert judge_urls(ask, many).where("verdict = 'block'").count() == 2999


def test_licences(documents):
    texts = {
        1: "Licensed under the GNU Lesser General Public License, version 3.", 2: "This is under the GNU General Public License.",
        3: "SPDX-License-Identifier: Apache-2.0", 4: "CC BY 4.0, cc-by cc by", 5: "All rights reserved. ALL  RIGHTS, reserved", 6: "general public",
        7: None, 8: "", 9: "cc byte accby", 10: "Released under the MIT License.\n" + "word " * 30_000 + "CC BY-NC 4.0", 11: "GPL see LGPL-2.1",
    }
    rows = {r.doc_id: r for r in scan_licences(documents(list(texts.items()))).collect()}
    labels = {i: sorted({x.label for x in r.notices}) for i, r in rows.items()}
    assert labels == {1: ["lgpl-3.0"], 2: ["gpl"], 3: ["apache-2.0"], 4: ["cc-by"], 5: ["reserved"], 6: [], 7: [], 8: [], 9: [],
                      10: ["cc-by-nc", "mit"], 11: ["gpl", "lgpl-2.1"]}
    assert rows[4].places["cc-by"] == [0, 4, 6] and rows[5].places["reserved"] == [0, 3]
    assert rows[3].score == 1 and rows[7].score == 0 and rows[8].n_words == 0 and rows[10].n_words == 30_010
    assert scan_licences(documents([])).count() == 0


def licence_labels(documents, texts):
    rows = {r.doc_id: r for r in scan_licences(documents(list(enumerate(texts)))).collect()}
    return {text: sorted({x.label for x in rows[i].notices}) for i, text in enumerate(texts)}


def test_licence_names_with_joined_versions(documents):
    expected = {
        "GPLv2": "gpl-2.0", "GPLv3": "gpl-3.0", "gpl3": "gpl-3.0", "licensed under LGPLv3": "lgpl-3.0", "LGPLv2.1+": "lgpl-2.1", "LGPLv2": "lgpl-2.0",
        "AGPLv3": "agpl-3.0", "MPLv2": "mpl-2.0", "MPL1.1": "mpl-1.1", "Apache2": "apache-2.0", "ApacheV2.0": "apache-2.0", "Artistic2": "artistic-2.0",
    }
    assert licence_labels(documents, expected) == {text: [label] for text, label in expected.items()}


def test_mit_without_attribution(documents):
    expected = {"MIT-0": ["mit-0"], "SPDX-License-Identifier: MIT-0": ["mit-0"], "License-Identifier: mit-0": ["mit-0"], "SPDX-License-Identifier: MIT": ["mit"],
                "Licensed under MIT-0.": ["mit-0"], "Er endete mit 0 Punkten": [], "ein Tag mit Regen": []}
    assert licence_labels(documents, expected) == expected


def test_licence_texts_without_their_name(documents):
    grant = """Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including
 * without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
 * and to permit persons to whom the Software is furnished to do so"""
    bsd = """Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
# 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
# 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
# in the documentation and/or other materials provided with the distribution."""
    advertising = " 3. All advertising materials mentioning features or use of this software must display the following acknowledgement: none."
    neither = " Neither the name of the owner nor the names of its contributors may be used to endorse or promote products derived from it."
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    expected = {
        f"{grant}, subject to the following conditions: The above copyright notice": "mit", f"{grant}. THE SOFTWARE IS PROVIDED": "mit-0",
        f"{bsd} THIS SOFTWARE IS PROVIDED": "bsd-2-clause", bsd + neither: "bsd-3-clause", bsd + advertising + neither: "bsd-4-clause",
        bsd[:130]: "bsd", f"{isc}, provided that the above": "isc", f"{isc}. THE SOFTWARE IS PROVIDED": "0bsd",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "Licensed under MIT": "mit", "This is under the MIT.": "mit", "Released under the terms of the MIT": "mit",
    }
    assert licence_labels(documents, expected) == {text: [label] for text, label in expected.items()}


def test_sample_licences(spark):
    docs = {r.doc_id: plain_words(r.text) for r in queries.table(spark, data_dir("sf0.01"), "documents").collect()}
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    found = 0
    for r in queries.licence_notices(spark, data_dir("sf0.01")).collect():
        w = docs[r.doc_id]
        places = [(i, label) for p, label in phrases.items() for i in range(len(w)) if tuple(w[i : i + len(p)]) == p]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(w), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({x for _, x in places})) and {x for _, x in places} <= set(r.labels.split(",")) and 0 <= r.score <= 1
        found += len(places)
    assert found > 10


@pytest.mark.parametrize("texts", ["mixed", "copies", "none"])
def test_shards(documents, texts):
    rng = random.Random(2)
    rows = {"mixed": [(i, "é" * rng.randrange(200)) for i in range(3000)] + [(None, None), (4, None), (4, "again")],
            "copies": [(i, "same text" if i % 3 else f"text {i}") for i in range(3000)], "none": []}[texts]
    got = shard_by_bytes(documents(rows), 8).collect()
    assert len(got) == len(rows)
    size, slots = defaultdict(int), defaultdict(list)
    for r in got:
        assert r["size"] == len((r.text or "").encode()) + 1
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    if rows:
        assert set(size) == set(range(8))
        assert max(size.values()) - min(size.values()) <= 2 * max(r["size"] for r in got) + sum(size.values()) // 2000


def test_parts_of_a_shard_have_a_bounded_size(documents):
    rng = random.Random(9)
    rows = [(i, "x" * rng.randrange(100)) for i in range(4000)]
    dealt = shard_by_bytes(documents(rows), 2, part_bytes=5000).withColumn("part", F.spark_partition_id()).collect()
    parts, slots = defaultdict(int), defaultdict(list)
    for r in dealt:
        parts[r.part] += r["size"]
        slots[r.shard].append(r.slot)
    assert len(parts) > 38 and max(parts.values()) < 6000
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(dealt) == len(rows)


def test_equal_texts_share_a_shard(documents):
    got = shard_by_bytes(documents([(i, f"text number {i % 900}") for i in range(3600)]), 4).collect()
    shards = defaultdict(set)
    for r in got:
        shards[r.text].add(r.shard)
    assert sum(len(s) > 1 for s in shards.values()) <= 3


def test_pipeline(spark):
    folder = data_dir("sf0.01")
    docs = queries.table(spark, folder, "documents")
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "line dedup", "near duplicates", "decontamination", "packing"]
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept.count(), stage(spark, kept, folder).cache()
        assert kept.schema == docs.schema and 0 < kept.count() < before
    packed = corpus_pipeline.pack_sequences(spark, kept, folder)
    assert packed.select("doc_id").distinct().count() == kept.count()
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == {r.doc_id for r in kept.collect()}


@pytest.mark.parametrize("stage", range(5))
def test_stages_take_odd_tables(spark, documents, stage):
    odd = documents([(None, None), (None, "x"), (1, ""), (1, ""), (2, None), (3, "a b c"), (3, "other")]).drop("size")
    run = corpus_pipeline.STAGES[stage][1]
    got = run(spark, odd, data_dir("sf0.001"))
    assert got.count() > 0 and (stage == 4 or got.columns == odd.columns)
    assert run(spark, odd.limit(0), data_dir("sf0.001")).count() == 0


def test_thousands_of_licence_notices_in_one_text(documents):
    """Each line has two notices, one of which holds others; their places are those in the plain text."""
    line = "Lesser General Public License, MIT License\n"
    row = scan_licences(documents([(1, line * 5000)])).first()
    assert len(row["notices"]) == 10_000 and {n["label"] for n in row["notices"]} == {"lgpl", "mit"}
    plain = " " + "lesser general public license mit license " * 5000
    assert {(n["label"], plain[n["start"] : n["end"]]) for n in row["notices"]} == {("lgpl", "lesser general public license"), ("mit", "mit license")}
