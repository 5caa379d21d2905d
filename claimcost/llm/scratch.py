"""Intermediate tables of multi-step operators, and reading of documents."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcost.sources.store import store_root


def stored(df: DataFrame, name: str, **options) -> DataFrame:
    """Write ``df`` to a new folder of the shared store and read it back.

    This cuts the lineage: what follows survives lost executors without
    repeating the steps before it.  ``options`` are those of the Parquet writer.
    """
    spark = df.sparkSession
    path = f"{store_root(spark)}/text-{uuid.uuid4().hex}/{name}"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def texts(docs: DataFrame, *columns: str) -> DataFrame:
    """``doc_id``, ``text`` (NULL becomes empty) and the named other columns."""
    # Without a new name where none is needed: it would keep Spark from reusing an exchange of the texts.
    doc_id = F.col("doc_id") if dict(docs.dtypes)["doc_id"] == "bigint" else F.col("doc_id").cast("long").alias("doc_id")
    return docs.select(doc_id, F.coalesce(F.col("text"), F.lit("")).alias("text"), *columns)


def reading_tasks(df: DataFrame) -> int:
    """The number of partitions that the session's shuffles use."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
