"""From raw documents to packed training sequences, in five stages.

Each stage works on what the one before kept. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import packing, queries
from shelfcast.llm.decontaminate import drop_contaminated
from shelfcast.llm.line_dedup import drop_repeated_lines
from shelfcast.llm.simhash import near_duplicates
from shelfcast.llm.storage import written
from shelfcast.llm.toxicity import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is under one half. The model learns from the labels beside them."""
    labels = queries.table(spark, sf_dir, "labels").where(~queries.held_out())
    return score_toxicity(docs, fit_toxicity(docs, labels)).where("toxicity < 0.5").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those with nothing left go."""
    cut = drop_repeated_lines(docs).where("removed_lines = 0 or trim(text) <> ''")
    length = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")).alias("n_chars")
    return cut.select(*(length if c == "n_chars" else c for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates; rows without an id stay, and of
    rows that repeat an id all stay or go."""
    found = near_duplicates(docs, queries.SHINGLE_WORDS, queries.SHINGLE_BITS)
    later = found.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return drop_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of token ids with their sequence and place in it."""
    pieces = packing.pack_documents(docs, queries.vocabulary(), queries.END_ID, queries.SEQUENCE_IDS, by_word=True)
    ids = packing.token_ids(queries.vocabulary(), queries.END_ID)
    return pieces.select("doc_id", "piece", "start", "length", "sequence_id", "offset", ids("ids", "length").alias("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder; every result is stored before the next begins."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
