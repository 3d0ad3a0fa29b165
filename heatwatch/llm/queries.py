"""The corpus operators, applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.llm import (
    decontamination,
    jaccard,
    mixing,
    neighbours,
    page_text,
    personal_data,
    phrases,
    quality_rules,
    repeats,
    simhash,
    token_counts,
    toxicity,
)
from heatwatch.session import fresh_location


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), width=3, radius=2)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by category."""
    return toxicity.toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources at weights 1, 2 and 3 takes from each document."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"), weights=[1, 2, 3], most=3)
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the share of it they contain."""
    return decontamination.contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the fixed kinds, and all spans."""
    marked = personal_data.personal_spans(_table(spark, folder, "documents")).select("doc_id", "found")
    counts = [
        F.size(personal_data.spans_of(kind)).cast("long").alias(f"n_{kind}")
        for kind in personal_data.KINDS
    ]
    fixed = personal_data.span_list(personal_data.spans_of(*personal_data.KINDS))
    return marked.select(
        "doc_id", *counts, F.sha2(fixed, 256).alias("base_sha256"), personal_data.span_list(F.col("found")).alias("spans")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from training, for testing."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    scored = quality_rules.score_quality(
        _table(spark, folder, "documents"), _table(spark, folder, "labels").where(~held_out)
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", page_text.main_text_column(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def token_totals(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, from a new rollup of all documents.

    The vocabulary file is by default the byte-level one in the folder that ``TOKENIZER_DIR`` names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    rollup = token_counts.TokenRollup(spark, fresh_location(spark, "token-rollup"))
    counts = token_counts.counted(_table(spark, folder, "documents"), vocabulary)
    rollup.commit("documents", token_counts.signed_deltas(added=counts))
    return rollup.totals()


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing passages of 50 bytes and more that an earlier document holds leaves of every document."""
    cut = repeats.remove_repeats(_table(spark, folder, "documents"), least=50)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector, searched among all."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their 5-word shingles."""
    return jaccard.similar_documents(_table(spark, folder, "documents"), width=5, percent=80)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language among phrases that occur 100 times or more."""
    return phrases.collocations(_table(spark, folder, "documents"), longest=5, least=100, covered=100, most=2000)
