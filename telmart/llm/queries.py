"""Document jobs over stored tables: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telmart.llm import (chat_format, decontaminate, divergence, fingerprints, language_model, mixing, near_dup, quality,
                         secret_scan, surrogates, token_counts, toxicity)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document gives to a mix of all sources at their target weights."""
    mixed = mixing.mix_sources(read(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "placed")


def decontaminate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in each document."""
    return decontaminate.find_contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all conversations, read back from their formatted texts."""
    return chat_format.digest_chats(chat_format.format_chats(read(spark, data_dir, "conversations")))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document."""
    return token_counts.count_tokens(read(spark, data_dir, "documents"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and quality verdict of each document."""
    judged = quality.judge_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return judged.select("doc_id", *quality.COUNTS, "base_failed", "kept", "path_length")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and offending spans of each document."""
    return toxicity.score_toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in each document."""
    return secret_scan.find_secrets(read(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of each document, by shingles of four words."""
    return near_dup.near_duplicates(read(spark, data_dir, "documents"), shingle_words=4)


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document."""
    return language_model.score_documents(read(spark, data_dir, "documents"))


def replace_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with surrogates for its personal data."""
    return surrogates.replace_personal_data(read(spark, data_dir, "documents"))


def similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and the component of documents with similar ones."""
    return fingerprints.similar_fingerprints(read(spark, data_dir, "documents"))


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the vocabularies of the sources differ, by language."""
    return divergence.source_divergence(read(spark, data_dir, "documents"))
