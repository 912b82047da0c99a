"""Jobs over a folder of corpus tables: ``documents``, ``embeddings``, ``pages``, ``benchmark``, ``labels``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import packing
from shelfcast.llm.alignment import align_texts, weigh_links
from shelfcast.llm.decontaminate import find_contamination
from shelfcast.llm.embeddings import near_vectors
from shelfcast.llm.licences import PHRASES, scan_licences
from shelfcast.llm.lexical_search import search_documents
from shelfcast.llm.line_dedup import drop_repeated_lines
from shelfcast.llm.packed_ids import read_packed, write_packed
from shelfcast.llm.sharding import shard_by_bytes
from shelfcast.llm.simhash import near_duplicates
from shelfcast.llm.substring_dedup import drop_repeated_substrings
from shelfcast.llm.toxicity import fit_toxicity, score_toxicity
from shelfcast.llm.url_filter import judge_urls
from shelfcast.session import new_work_dir

VOCABULARY = "word_bpe_49k.json"  # drops white space, so it encodes word by word
BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
END_ID = 1
SEQUENCE_IDS = 4096
SHARDS = 8
SHINGLE_WORDS, SHINGLE_BITS = 3, 3
URL_RULES = [
    ("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"), ("block", "net", "/fr/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str = VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all texts as packed token files and account for each document as read back."""
    folder = new_work_dir(spark, "packed-ids")
    files = write_packed(table(spark, sf_dir, "documents"), folder, vocabulary(), END_ID, by_word=True)
    return read_packed(spark, folder, files).select(
        "doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all texts into training sequences and report each piece's place."""
    pieces = packing.pack_documents(table(spark, sf_dir, "documents"), vocabulary(), END_ID, SEQUENCE_IDS, by_word=True)
    return pieces.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = find_contamination(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one has."""
    return drop_repeated_lines(table(spark, sf_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and group of every embedding."""
    return near_vectors(table(spark, sf_dir, "embeddings"))


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and place of every document."""
    dealt = shard_by_bytes(table(spark, sf_dir, "documents"), SHARDS)
    return dealt.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    return judge_urls(table(spark, sf_dir, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def licence_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = scan_licences(table(spark, sf_dir, "documents"))
    by_label = {label: F.col(f"places.{label}") for label in PHRASES.values()}
    everywhere = F.concat(*by_label.values())
    base = F.filter(F.array(*(F.when(F.size(p) > 0, F.lit(label)) for label, p in sorted(by_label.items(), key=lambda x: x[0]))), lambda x: x.isNotNull())
    labels = F.array_sort(F.array_distinct(F.concat(base, F.transform("notices", lambda x: x["label"]))))
    return found.select("doc_id", "n_words", F.size(everywhere).cast("long").alias("n_base"),
                        F.array_min(everywhere).cast("long").alias("first_word"), F.array_max(everywhere).cast("long").alias("last_word"),
                        F.array_join(base, ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"), "score")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    found = near_duplicates(table(spark, sf_dir, "documents"), SHINGLE_WORDS, SHINGLE_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def held_out() -> Column:
    """One document in five, by a checksum of its id, from which no label is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that saw four fifths of the labels."""
    docs = table(spark, sf_dir, "documents")
    model = fit_toxicity(docs, table(spark, sf_dir, "labels").where(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                                              (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def documents_without_repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document starts earlier in the corpus, and a digest of the rest."""
    kept = drop_repeated_substrings(table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def aligned_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the ids of two tokenizers fit together in every document."""
    aligned = align_texts(table(spark, sf_dir, "documents"), vocabulary(BYTE_LEVEL), vocabulary(PIECES))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return weigh_links(aligned.withColumn("groups", digest)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that fit each benchmark item best."""
    return search_documents(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
