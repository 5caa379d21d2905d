"""Connected components of links, on Spark and inside a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcost.llm.scratch import stored


def forest(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` points the smallest point that it is linked with, directly or not."""
    label = np.arange(n)
    while len(left):
        low = np.minimum(label[left], label[right])
        new = label.copy()
        for side in (left, right, label[left], label[right]):
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    return label


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every id in ``links`` (``a``, ``b``).

    Alternates large-star and small-star steps, which hang every point below
    the smallest known point of its component; the number of rounds grows with
    the logarithm of the longest path.  Every round is stored.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a <> b").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(lowest, "a")
        small = (joined.select("a", F.col("low").alias("b"))
                 .unionByName(joined.filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))))
        edges = stored(small.distinct(), "links")
