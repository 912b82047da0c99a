"""Toxicity of texts by a weighted lexicon, robust to look-alike spellings.

The lexicon is a list of known insults and of what labelled texts add to it: words, and
beginnings of words, that toxic texts have far more often than others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.storage import written

# Insults and abuse, as they read after folding (plain lower-case letters).
LEXICON = (
    "abschaum", "arschloch", "basura humana", "bastard", "braindead", "clown", "connard", "coward", "creep", "cretin",
    "degenerate", "despicable", "dimwit", "disgusting", "drop dead", "dumb", "dumbass", "dummkopf", "escoria",
    "estupido", "filthy", "fool", "freak", "garbage", "go to hell", "halfwit", "hate you", "idiot", "idiots", "imbecil",
    "imbecile", "jerk", "kill yourself", "loser", "losers", "lowlife", "maggot", "moron", "morons", "nobody likes you",
    "parasite", "pathetic", "retard", "scum", "scumbag", "shut up", "stupid", "trash", "ugly", "vermin", "worthless",
)
# Harmless phrases that hold a lexicon term.
EXCEPTIONS = (
    "april fool", "class clown", "clown fish", "dumb waiter", "garbage collection", "garbage collector", "garbage truck",
    "jerk chicken", "parasite drag", "stupid mistake", "trash bag", "trash bin", "trash can", "ugly duckling",
)
# Letters of other scripts that look like Latin ones, and digits written for letters, with
# the letters that they stand for. Accents stay: they tell words apart.
LOOKALIKES = ("аеорсухікјѕԁӏвнмтαειοκρτυνχ013457", "aeopcyxikjsdlbhmtaeiokptuvxoieast")
FOLDING = str.maketrans(*LOOKALIKES)
WORD = re.compile(r"[^\W_]+")

# Labelled rows to learn from at most, about.
SAMPLE_ROWS = 20_000
# A learned term needs this many toxic texts, and this log of how much more often they have it.
MIN_TEXTS, MIN_WEIGHT = 6, 2.0
STEM_LETTERS = range(4, 13)


def folded(text: str | None) -> str:
    """The words of ``text`` in lower case, with look-alikes replaced, each between single spaces."""
    return f" {' '.join(WORD.findall((text or '').lower().translate(FOLDING)))} "


def stems(text: str | None) -> set[str]:
    """All words of a text, with a space at both ends, and their beginnings, with one in front."""
    found = set()
    for word in set(folded(text).split()):
        found.add(f" {word} ")
        found.update(f" {word[:n]}" for n in STEM_LETTERS if n < len(word))
    return found


class Lexicon:
    """Weighted terms and harmless phrases in one automaton."""

    def __init__(self, weights: dict[str, float], exceptions=EXCEPTIONS):
        self.found = ahocorasick.Automaton()
        for term, weight in weights.items():
            self.found.add_word(term, (len(term), weight))
        for phrase in exceptions:
            self.found.add_word(f" {phrase} ", (len(phrase) + 2, None))
        self.found.make_automaton()

    def density(self, text: str | None) -> float:
        """Weight per thousand words, damped; short texts count as 50 words at least.

        Of the terms that begin at one word the heaviest counts, unless a harmless phrase
        covers it.
        """
        line = folded(text)
        best: dict[int, float] = {}
        free: list[tuple[int, int]] = []
        for end, (length, weight) in self.found.iter(line):
            start = end + 1 - length
            if weight is None:
                free.append((start, end))
            elif weight > best.get(start, 0.0):
                best[start] = weight
        total = sum(w for at, w in best.items() if not any(a <= at < b for a, b in free))
        return float(np.log1p(1000 * total / max(50, line.count(" ") - 1)))


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the lexicon's terms, and the line from density to log-odds."""

    weights: dict[str, float]
    intercept: float = -6.0
    slope: float = 2.0

    def score(self, text: str | None, lexicon: Lexicon) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.intercept + self.slope * lexicon.density(text), -30, 30))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn terms, their weights and the score's scale from labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null in either don't
    count. Of more than ``sample_rows`` labelled rows, about that many are taken by a hash
    of the id; equal texts count once. Only terms that pass, and a number per sampled text,
    reach the driver. Without labels of both kinds the known insults weigh ``MIN_WEIGHT``
    each, on a fixed scale.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, sample_rows / max(1, known.count()))
    sampled = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).distinct()
    texts = written(docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id").select("text", "toxic").distinct(), "labelled-texts")
    n = {bool(r.toxic): r["count"] for r in texts.groupBy("toxic").count().collect()}
    weights = {f" {term} ": MIN_WEIGHT for term in LEXICON}
    if len(n) < 2:
        return ToxicityModel(weights)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            having = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                having[int(toxic != 0)].update(stems(text))
            terms = list(having[0].keys() | having[1].keys())
            yield pa.record_batch([pa.array(terms, pa.string()), *(pa.array([having[k][x] for x in terms], pa.int64()) for k in (1, 0))],
                                  ["term", "toxic", "clean"])

    rate = lambda c, toxic: F.log((F.col(c) + 0.5) / (n[toxic] + 1))
    learned = (texts.mapInArrow(count, "term string, toxic long, clean long").groupBy("term")
               .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
               .select("term", "toxic", "clean", (rate("toxic", True) - rate("clean", False)).alias("weight"))
               .where((F.col("toxic") >= MIN_TEXTS) & (F.col("weight") >= MIN_WEIGHT)
                      | F.col("term").isin(list(weights)) & (F.col("toxic") + F.col("clean") >= MIN_TEXTS)))
    weights |= {r.term: max(0.0, r.weight) for r in learned.collect()}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(weights)
        for batch in batches:
            yield pa.record_batch([batch["toxic"], pa.array([lexicon.density(x) for x in batch["text"].to_pylist()], pa.float64())], ["toxic", "density"])

    rows = texts.mapInArrow(measure, "toxic int, density double").collect()
    return ToxicityModel(weights, *_logistic(np.array([r.density for r in rows]), np.array([float(r.toxic != 0) for r in rows])))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope by Newton's method, with a light pull of the slope towards 0."""
    middle, spread = x.mean(), x.std() or 1.0
    design, line, pull = np.stack([np.ones_like(x), (x - middle) / spread], 1), np.zeros(2), np.diag([1e-6, 1e-2])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ line, -30, 30)))
        step = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + pull, design.T @ (y - p) - pull @ line)
        line = line + np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-8:
            break
    return float(line[0] - line[1] * middle / spread), float(line[1] / spread)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to every row of ``docs``, in place of any such column.

    Only ``text`` is read. Null and empty texts score like any text without a term. Repeated
    rows each keep their score; an empty table gives no rows.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(model.weights)
        for texts in batches:
            yield texts.map(lambda text: model.score(text, lexicon), na_action=None)

    return docs.withColumn("toxicity", score("text"))
