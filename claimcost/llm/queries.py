"""Every operator applied to its whole table: ``function(spark, source_dir) -> DataFrame``.

``source_dir`` holds ``documents.parquet``, ``labels.parquet`` and
``embeddings.parquet``.  Vocabulary files come from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from claimcost.llm import (alignment, byte_pairs, embeddings, language, packing, perplexity, quality_rules, secrets, simhash,
                           substring_dedup, suffix_dedup)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document, each distinct text scanned once."""
    return secrets.secret_spans(_table(spark, source_dir, "documents"))


def sequence_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, as places and digests of their pieces."""
    return packing.piece_digests(packing.packed_sequences(_table(spark, source_dir, "documents"),
                                                          vocabulary("byte_bpe_50k.tiktoken")))


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests."""
    return byte_pairs.round_trip_digests(_table(spark, source_dir, "documents"),
                                         vocabulary("byte_bpe_multi_50k.tiktoken"))


def token_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of two tokenizers aligned in every document, and how usual their links are."""
    return alignment.link_statistics(_table(spark, source_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"),
                                     vocabulary("piece_bpe_32k.model"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    return quality_rules.judged_documents(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word passages that an earlier document has, removed from every document, as counts and digests."""
    return substring_dedup.removal_digests(_table(spark, source_dir, "documents"))


def repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strings of 50 bytes that an earlier document has, removed from every document, as counts and digests."""
    return suffix_dedup.removal_digests(_table(spark, source_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, source_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embeddings.near_duplicates(_table(spark, source_dir, "embeddings"))


def language_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    return language.predictions(_table(spark, source_dir, "documents"))


def perplexity_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it is kept."""
    return perplexity.judged_documents(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))
