"""Jobs over a folder of Parquet tables: each applies one operator with its
production settings to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.common import load
from strandline.llm import contamination, filter_audit, languages, lexical_search, near_duplicates, packing, pages, repeats, repetition, sharding, tokens, toxicity

SHARDS = 24


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def report_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contamination.contamination_report(load(spark, folder, "documents"), load(spark, folder, "benchmark"))


def assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A stable shard and a slot in it for every document."""
    return sharding.shard_documents(load(spark, folder, "documents"), SHARDS)


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in as few training sequences as possible."""
    return packing.pack_documents(load(spark, folder, "documents"), tokenizer_file())


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document."""
    return tokens.count_tokens(load(spark, folder, "documents"), tokenizer_file())


def judge_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures of every document and whether it is kept."""
    return repetition.repetition_report(load(spark, folder, "documents"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    found = repeats.remove_repeats(load(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(load(spark, folder, "documents"), width=3, percent=85)


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones."""
    return toxicity.score_toxicity(load(spark, folder, "documents"), load(spark, folder, "labels"))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return pages.extract_pages(load(spark, folder, "pages"))


def identify_record_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every page and every document. A document has no markup or
    address; its source stands for the host."""
    docs = load(spark, folder, "documents")
    address = F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1))
    host = F.nullif(address, F.lit(""))
    path = F.nullif(F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://[^/]+/([a-zA-Z]{2})(?:[/?#-]|$)", 1)), F.lit(""))
    found = pages.extract_pages(load(spark, folder, "pages")).select(
        F.lit(None).cast("long").alias("doc_id"),
        "page_id",
        "text",
        "declared",
        F.coalesce(path, F.substring_index(host, ".", -1)).alias("suffix"),
        host.alias("host"),
        F.substring_index(host, ".", -2).alias("domain"),
    )
    none = F.lit(None).cast("string")
    texts = docs.select(F.col("doc_id").cast("long"), F.lit(None).cast("long"), "text", none, none, F.col("source"), none)
    return languages.identify_languages(found.union(texts), languages.sample_likelihoods(docs)).drop("declared", "suffix", "host", "domain")


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return lexical_search.search(load(spark, folder, "documents"), load(spark, folder, "benchmark"))


def audit_quality_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, in every order."""
    return filter_audit.audit_filters(load(spark, folder, "documents"), load(spark, folder, "labels"))
