"""Licence notices in texts, by ordered signature rules and built-in column functions only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text import words

# Phrases whose every place is reported, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Label, a word that every match holds, and the licence's name as a pattern over plain words
# (lower case, marks as single spaces: "Apache-2.0" reads "apache 2 0"). Special ones first.
V = r"(?: license)?(?: version| v)? ?v?"
NAMES = (
    ("agpl-3.0", "affero", rf"(?:gnu )?affero general public{V}3(?: 0)?"),
    ("agpl-3.0", "agpl", rf"(?:gnu )?agpl{V}3(?: 0)?"),
    ("agpl", "affero", r"(?:gnu )?affero general public license"),
    ("lgpl-2.1", "lesser", rf"(?:gnu )?lesser general public{V}2 1"),
    ("lgpl-2.1", "lgpl", rf"(?:gnu )?lgpl{V}2 1"),
    ("lgpl-2.0", "lgpl", rf"(?:gnu )?lgpl{V}2(?: 0)?"),
    ("lgpl-3.0", "lesser", rf"(?:gnu )?lesser general public{V}3(?: 0)?"),
    ("lgpl-3.0", "lgpl", rf"(?:gnu )?lgpl{V}3(?: 0)?"),
    ("lgpl-2.0", "library", rf"(?:gnu )?library general public{V}2(?: 0)?"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public license"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("gpl-2.0", "general", rf"(?:gnu )?general public{V}2(?: 0)?"),
    ("gpl-2.0", "gpl", rf"(?:gnu )?gpl{V}2(?: 0)?"),
    ("gpl-3.0", "general", rf"(?:gnu )?general public{V}3(?: 0)?"),
    ("gpl-3.0", "gpl", rf"(?:gnu )?gpl{V}3(?: 0)?"),
    ("gpl", "general", r"(?:gnu )?general public license"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation license"),
    ("apache-2.0", "apache", rf"apache(?: software)?{V}2(?: 0)?"),
    ("apache-1.1", "apache", rf"apache(?: software)?{V}1 1"),
    ("apache", "apache", r"apache(?: software)? license"),
    ("mit-0", "mit 0", r"(?:license identifier )?mit 0"),
    ("mit-0", "attribution", r"mit no attribution"),
    ("mit", "license", r"mit(?: x11)? license"),
    ("mit", "under mit", r"(?<=under |under the |terms of |terms of the )mit"),
    ("mit", "expat", r"expat license"),
    ("mit", "identifier", r"license identifier mit"),
    ("bsd-4-clause", "bsd", r"bsd 4 clause|4 clause bsd|original bsd license"),
    ("bsd-3-clause", "bsd", r"bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd license"),
    ("bsd-2-clause", "bsd", r"bsd 2 clause|2 clause bsd|(?:simplified|freebsd) bsd license"),
    ("bsd", "bsd", r"bsd(?: style)? license"),
    ("isc", "isc", r"isc license"),
    ("zlib", "zlib", r"zlib(?: libpng)? license"),
    ("mpl-2.0", "mozilla", rf"mozilla public{V}2(?: 0)?"),
    ("mpl-2.0", "mpl", rf"mpl{V}2(?: 0)?"),
    ("mpl-1.1", "mozilla", rf"mozilla public{V}1 1"),
    ("mpl-1.1", "mpl", rf"mpl{V}1 1"),
    ("mpl", "mozilla", r"mozilla public license"),
    ("epl-2.0", "eclipse", rf"eclipse public{V}2(?: 0)?"),
    ("epl-1.0", "eclipse", rf"eclipse public{V}1(?: 0)?"),
    ("cddl", "cddl", r"cddl(?: 1 [01])?"),
    ("cddl", "common", r"common development and distribution license"),
    ("eupl", "union", r"european union public licen[cs]e"),
    ("artistic-2.0", "artistic", rf"artistic{V}2(?: 0)?"),
    ("artistic", "artistic", r"(?:perl )?artistic license"),
    ("boost", "boost", r"boost software license"),
    ("postgresql", "postgresql", r"postgresql license"),
    ("python", "python", r"python software foundation license"),
    ("ofl", "font", r"(?:sil )?open font license"),
    ("odbl", "database", r"open database license"),
    ("ms-pl", "microsoft", r"microsoft public license"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("cc0", "cc0", r"cc0(?: 1 0)?"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc", "cc", r"cc by nc(?: [1-4] [05])?"),
    ("cc-by-nd", "cc", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by-sa", "cc", r"cc by sa(?: [1-4] [05])?"),
    ("cc-by", "cc", r"cc by(?: [1-4] [05])?"),
    ("cc-by-nc", "creative", r"creative commons attribution non ?commercial"),
    ("cc-by-sa", "creative", r"creative commons attribution share ?alike"),
    ("cc-by", "creative", r"creative commons attribution"),
    ("cc", "creativecommons", r"creativecommons org licenses [a-z]+(?: [a-z]+)*"),
    ("public-domain", "domain", r"public domain"),
    ("reserved", "reserved", r"(?:all|some) rights reserved"),
)
# "mit" is a common word in German, so the words beside it open its rules, and for "MIT-0" the
# text as written: "mit 0 Punkten" names no licence.
SPOTTED = {
    "mit 0": lambda text, line: F.contains(line, F.lit(" mit 0 ")) & F.regexp_like(text, F.lit("(?i:mit-0)|MIT 0")),
    "under mit": lambda text, line: F.contains(line, F.lit(" mit ")) & F.regexp_like(line, F.lit(" (?:under|terms of) (?:the )?mit ")),
}
# How a name may be used, and how sure that makes a notice of a licence.
FORMS = (
    (r"spdx license identifier {}", 1.0),
    (r"(?:licensed|released|distributed|published|available|provided) under (?:the )?(?:terms of (?:the )?)?{}", 0.95),
    (r"(?:subject to|governed by|covered by|see) (?:the )?(?:terms of (?:the )?)?{}", 0.8),
    (r"{}", 0.6),
)

# Sentences of the licences themselves, for files that carry the text without its name.
SOME = r"(?: [^ ]+){0,150}?"
GRANTED = "permission is hereby granted free of charge to any person"
BSD = "redistribution and use in source and binary forms with or without modification are permitted"
ISC = "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"
TEXTS = (
    ("mit-0", "hereby", f"{GRANTED} obtaining a copy of this software{SOME} is furnished to do so the software is provided"),
    ("mit", "hereby", f"{GRANTED} obtaining a copy of this software(?:{SOME} sell copies of the software)?"),
    ("mit", "sublicense", "to use copy modify merge publish distribute sublicense and or sell copies of the software"),
    ("ofl", "hereby", f"{GRANTED} obtaining a copy of the font software"),
    ("boost", "hereby", f"{GRANTED} or organization obtaining a copy of the software and accompanying documentation"),
    ("apache-1.1", "redistribution", f"{BSD}{SOME} the names apache and apache software foundation"),
    ("bsd-4-clause", "redistribution", f"{BSD}{SOME} all advertising materials mentioning features(?:{SOME} endorse or promote products)?"),
    ("bsd-3-clause", "redistribution", f"{BSD}{SOME} neither the names? of{SOME} endorse or promote products"),
    ("bsd-2-clause", "redistribution", f"{BSD}{SOME} provided with the distribution this software is provided"),
    ("bsd", "redistribution", BSD),
    ("isc", "hereby", f"{ISC} provided that"),
    ("0bsd", "hereby", f"{ISC} the software is provided"),
    ("postgresql", "hereby", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and "
                             "without a written agreement is hereby granted"),
    ("apache-2.0", "hereby", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable"),
    ("zlib", "redistribute", "permission is granted to anyone to use this software for any purpose including commercial applications and to "
                             "alter it and redistribute it freely"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
)


def _gates(word: str, name: str) -> tuple[str, ...]:
    """Words of which every match of ``name`` holds one: ``word``, also with the version joined on, as in "gplv3"."""
    version = name.partition(V)[2][:1]
    return (word, f"{word}{version}", f"{word}v{version}") if version else (word,)


# In their order: a rule suppresses later ones whose match lies inside its own.
RULES = (*((label, (word,), f"(?<= ){sentence}(?= )", 0.95) for label, word, sentence in TEXTS),
         *((label, _gates(word, name), f"(?<= ){form.format(f'(?:{name})')}(?= )", sure) for form, sure in FORMS for label, word, name in NAMES))


def phrase_places(w: Column, phrase: str) -> Column:
    """Where the words of ``phrase`` stand consecutively in ``w``, counted from 0."""
    parts = phrase.split(" ")
    starts = F.filter(F.sequence(F.lit(0), F.size(w) - len(parts)), lambda i: F.slice(w, i + 1, len(parts)) == F.array(*map(F.lit, parts)))
    return F.when(reduce(Column.__and__, (F.array_contains(w, p) for p in parts), F.size(w) >= len(parts)), starts).otherwise(F.array().cast("array<int>"))


def _detections(line: Column, hints: Column) -> Column:
    """All matches of the rules that ``hints`` open in ``line``: see ``FOUND``."""
    rules = F.array(*(F.struct(F.lit(i).alias("rule"), F.lit(label).alias("label"), F.array(*map(F.lit, gates)).alias("gates"),
                               F.lit(pattern).alias("pattern"), F.lit(sure).alias("sure")) for i, (label, gates, pattern, sure) in enumerate(RULES)))
    # The hints as an element of an array, so that they are found once and not for each rule.
    opened = F.flatten(F.transform(F.array(hints), lambda h: F.filter(rules, lambda r: F.arrays_overlap(r["gates"], h))))
    fitting = F.filter(opened, lambda r: F.regexp_like(line, r["pattern"]))

    def places(r: Column) -> Column:
        matches = F.regexp_extract_all(line, r["pattern"], F.lit(0))
        parts = F.arrays_zip(F.slice(F.split(line, r["pattern"]), 1, F.size(matches)).alias("gap"), matches.alias("match"))
        # One pass over the matches, which carries the end of the last one.
        nothing = F.struct(F.lit(0).alias("at"), F.array().cast(FOUND).alias("found"))
        start = lambda done, x: done["at"] + F.length(x["gap"])
        end = lambda done, x: start(done, x) + F.length(x["match"])
        own = lambda done, x: F.struct(start(done, x).alias("start"), (-end(done, x)).alias("back"), r["rule"].alias("rule"), r["label"].alias("label"), r["sure"].alias("sure"))
        return F.aggregate(parts, nothing, lambda done, x: F.struct(
            end(done, x).alias("at"), F.array_append(done["found"], own(done, x)).alias("found")), lambda done: done["found"])

    return F.flatten(F.transform(fitting, places))


# A match: start and negative end, so that of matches in order each comes after those around it.
FOUND = "array<struct<start:int,back:int,rule:int,label:string,sure:double>>"


def _outermost(found: Column) -> Column:
    """Matches that lie in no other; of equal ones that of the first rule."""
    nothing = F.struct(F.lit(1).alias("back"), F.array().cast(FOUND).alias("kept"))
    return F.aggregate(F.array_sort(found), nothing, lambda done, x: F.struct(
        F.least(done["back"], x["back"]).alias("back"),
        F.when(x["back"] < done["back"], F.array_append(done["kept"], x)).otherwise(done["kept"]).alias("kept")), lambda done: done["kept"])


def scan_licences(docs: DataFrame) -> DataFrame:
    """Find licence notices in every text.

    A few words that every notice holds one of tell which texts the rules look at. A match
    that lies inside that of an earlier rule, or inside a longer one, is dropped: "Lesser
    General Public License" doesn't also count as the general one.

    Uses ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``n_words``, ``places`` (per phrase of ``PHRASES``, the places of its words),
    ``notices`` (label, confidence, and start and end in the plain text) and ``score``, the
    highest confidence. Null and empty texts have no words, no notice and score 0. Repeated
    rows each keep their result; an empty table gives no rows.
    """
    text = docs.select("doc_id", "text", words(F.col("text")).alias("w")).withColumn("line", F.concat(F.lit(" "), F.array_join("w", " "), F.lit(" ")))
    # The rules' words cover the phrases too: "cc", "general" and "reserved".
    hints = F.array(*map(F.lit, sorted({gate for _, gates, _, _ in RULES for gate in gates})))
    spotted = {gate: seen(F.coalesce("text", F.lit("")), F.col("line")) for gate, seen in SPOTTED.items()}
    # One pass over the words finds texts without any hint; most texts end here.
    hinted = text.withColumn("hinted", reduce(Column.__or__, spotted.values(), F.arrays_overlap("w", hints)))
    none = F.array().cast(FOUND)
    found = hinted.select("doc_id", F.size("w").cast("long").alias("n_words"),
                          F.struct(*(F.when(F.col("hinted"), phrase_places(F.col("w"), p)).otherwise(F.array().cast("array<int>")).alias(label)
                                     for p, label in PHRASES.items())).alias("places"),
                          F.when(F.col("hinted"), _detections(F.col("line"), F.concat(
                              F.array_intersect("w", hints), *(F.when(seen, F.array(F.lit(gate))).otherwise(F.array().cast("array<string>")) for gate, seen in spotted.items())))).otherwise(none).alias("all"))
    kept = found.withColumn("notices", F.when(F.size("all") > 0, _outermost(F.col("all"))).otherwise(F.col("all")))
    sure = F.coalesce(F.array_max(F.transform("notices", lambda x: x["sure"])), F.lit(0.0))
    return kept.select("doc_id", "n_words", "places", F.transform("notices", lambda x: F.struct(
        x["label"].alias("label"), x["sure"].alias("confidence"), x["start"].alias("start"), (-x["back"]).alias("end"))).alias("notices"), sure.alias("score"))
