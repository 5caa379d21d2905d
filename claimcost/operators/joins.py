"""Join helpers that keep the physical plan safe at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of tasks the NULL-key rows of a left join are spread over.
NULL_KEY_SPREAD = 256


def lookup(df: DataFrame, bounded: bool) -> DataFrame:
    """Mark a lookup for broadcast only when its size was checked.

    ``bounded`` comes from a measured row count (``Sources.bounded``).  An
    unbounded lookup is left to the planner: a shuffle join, or a broadcast
    that adaptive execution picks from runtime sizes.
    """
    return F.broadcast(df) if bounded else df


def left_join_spread_nulls(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                           spread_by: list[str], buckets: int = NULL_KEY_SPREAD,
                           key_as: str | None = None, parts: int | None = None) -> DataFrame:
    """Left join against a large table on a nullable key, without a NULL hot spot.

    A NULL key never matches, but hash partitioning would still send every
    such row to the same task.  The join key is therefore the pair
    (key, salt): the salt is 0 for every non-NULL key on both sides, and a
    hash of ``spread_by`` for the NULL-key rows, which then spread over
    ``buckets`` partitions and still match nothing.  Hot non-NULL keys are
    split by adaptive execution's skew-join handling.  ``right_key`` must not
    be NULL on the right side (such rows are dropped: they could not match).
    ``key_as`` keeps the pair as a column of that name, so that a grouping by it
    and other columns needs no further shuffle; ``parts`` is then the number of
    partitions.
    """
    salt = F.when(F.col(left_key).isNull(), F.pmod(F.xxhash64(*spread_by), F.lit(buckets))) \
        .otherwise(F.lit(0)).cast("int")
    lk = F.struct(F.col(left_key).alias("k"), salt.alias("s"))
    rk = F.struct(F.col(right_key).alias("k"), F.lit(0).alias("s"))
    key = key_as or "_join_key"
    l = left.withColumn(key, lk)
    if parts:
        l = l.repartition(parts, key)
    r = right.where(F.col(right_key).isNotNull()).withColumn("_join_key_r", rk).drop(right_key)
    joined = l.join(r, l[key] == r["_join_key_r"], "left").drop("_join_key_r")
    return joined if key_as else joined.drop(key)
