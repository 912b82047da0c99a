"""Allow and block rules for URLs, looked up in a memory-mapped array of sorted digests."""

from __future__ import annotations

import mmap
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfcast.llm.storage import open_folder
from shelfcast.session import new_work_dir

ALLOW, BLOCK = "allow", "block"
SEED = 42  # of Spark's xxhash64


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end,
    with A-Z in lower case; empty without ``://`` and for null."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def write_rules(rules: list[tuple[str, str, str]], path: str) -> None:
    """Write rules (verdict, host, path) as one file for :class:`RuleFile`.

    Sorted 64-bit digests of host and path come first, then the places of the full texts,
    then the texts. A later rule for the same host and path replaces an earlier one.
    """
    texts = {host + way: verdict for verdict, host, way in rules}
    lengths = sorted({len(way.encode()) for _, _, way in rules})
    order = sorted((xxh64_intdigest(t.encode(), SEED), t.encode(), verdict) for t, verdict in texts.items())
    places = np.cumsum([0, *(len(t) for _, t, _ in order)])
    with open_folder(path)[0].open_output_stream(open_folder(path)[1]) as out:
        out.write(np.array([len(order), len(lengths), *lengths], "<u8").tobytes())
        out.write(np.array([d for d, _, _ in order], "<u8").tobytes())
        out.write(places.astype("<u8").tobytes())
        out.write(bytes(v == ALLOW for _, _, v in order))
        out.write(b"".join(t for _, t, _ in order))


class RuleFile:
    """The rules of one file, mapped into memory: workers of a machine share its pages."""

    def __init__(self, path: str):
        with open(path, "rb") as source:
            self.data = mmap.mmap(source.fileno(), 0, access=mmap.ACCESS_READ)
        n, kinds = np.frombuffer(self.data, "<u8", 2).tolist()
        self.path_lengths = np.frombuffer(self.data, "<u8", kinds, 16).tolist()
        at = 16 + 8 * kinds
        self.digests = np.frombuffer(self.data, "<u8", n, at)
        self.places = np.frombuffer(self.data, "<u8", n + 1, at + 8 * n)
        self.allows = np.frombuffer(self.data, np.uint8, n, at + 8 * (2 * n + 1))
        self.texts = at + 8 * (2 * n + 1) + n

    def find(self, keys: list[bytes]) -> np.ndarray:
        """Number of the rule that equals each key; -1 if none does."""
        digests = np.fromiter((xxh64_intdigest(k, SEED) for k in keys), "<u8", len(keys))
        found = np.full(len(keys), -1)
        if not len(self.digests):
            return found
        at = np.searchsorted(self.digests, digests)
        for i in np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == digests):
            j = at[i]
            while j < len(self.digests) and self.digests[j] == digests[i]:  # equal digests of unequal texts
                if self.text(j) == keys[i]:
                    found[i] = j
                    break
                j += 1
        return found

    def text(self, rule: int) -> bytes:
        return self.data[self.texts + int(self.places[rule]) : self.texts + int(self.places[rule + 1])]


def candidate_keys(host: str, path: str, lengths: list[int]) -> list[bytes]:
    """Texts of all rules that could fit: the host and its parents, with the path's beginnings."""
    labels, way = host.split("."), path.encode()
    hosts = [".".join(labels[i:]).encode() for i in range(len(labels))]
    return [h + way[:n] for h in hosts if h for n in lengths if n <= len(way)]


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], otherwise: str = ALLOW) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` are (verdict, host, path). A rule fits its host and all subdomains, for paths
    that begin with its own; the longest fitting rule decides. Without one, ``rule`` is
    null and the verdict is ``otherwise``. The rules become one file, which Spark copies to
    each executor once; tasks map it instead of loading it, so long lists cost no heap.

    Uses ``url``; the four columns replace any of the same names. A null url, or one
    without ``://``, has an empty host and path and fits no rule. Repeated rows are each
    judged; an empty table gives no rows.
    """
    spark = pages.sparkSession
    name = f"url-rules-{uuid.uuid4().hex}"
    folder = new_work_dir(spark, "url-rules")
    store, root = open_folder(folder)
    store.create_dir(root)
    write_rules(rules, f"{folder}/{name}")
    spark.sparkContext.addFile(f"{folder}/{name}")

    @F.pandas_udf("rule string, verdict string")
    def judge(frames: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        known = RuleFile(os.path.join(SparkFiles.getRootDirectory(), name))
        for hosts, paths in frames:
            keys, owner = [], []
            for i, (host, path) in enumerate(zip(hosts, paths)):
                own = candidate_keys(host, path, known.path_lengths)
                keys += own
                owner += [i] * len(own)
            best: dict[int, int] = {}
            for i, rule in zip(owner, known.find(keys).tolist()):
                if rule >= 0 and (i not in best or len(known.text(rule)) > len(known.text(best[i]))):
                    best[i] = rule
            yield pd.DataFrame({
                "rule": [known.text(best[i]).decode() if i in best else None for i in range(len(hosts))],
                "verdict": [(ALLOW if known.allows[best[i]] else BLOCK) if i in best else otherwise for i in range(len(hosts))],
            }, dtype=object)

    split = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    own = [F.col(f"`{c}`") for c in split.columns if c not in ("rule", "verdict")]
    return split.select(*own, judge("host", "path").alias("judged")).select(*own, "judged.rule", "judged.verdict")
