"""A training corpus from raw documents: five stages, each applied to all that the one before it kept.

Quality rules and near-duplicate removal drop documents; repeated passages and
secrets are cut out of the texts; packing turns the rest into sequences.
Every stage is written to the shared store and read back, so a lost executor
never costs more than the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimcost.llm import packing, quality_rules, secrets, simhash, substring_dedup
from claimcost.llm.queries import vocabulary
from claimcost.llm.scratch import stored


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.kept_documents(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Texts without the passages that an earlier document has."""
    return substring_dedup.without_repeats(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Texts with passwords, keys and tokens replaced."""
    return secrets.redacted(docs)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Sequences of 2048 token ids, with the place of every piece of every document."""
    return packing.packed_sequences(docs, vocabulary("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_copy),
    ("repeated passages", cut_repeats),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "_"))
    return docs
