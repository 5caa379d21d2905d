"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with a cosine of at least ``c`` lie within ``sqrt(2 - 2c)`` of
each other, in whatever directions one looks.  Vectors are sorted by the grid
cells, of that width, of their leading principal components, and the sorted
sequence is cut into intervals.  Pairs of intervals are joined recursively:
a pair whose bounding boxes are farther apart than the width is dropped with
everything below it, others are split, down to blocks whose vectors are
compared by matrix products.  The principal directions only decide the order
and the boxes; no link depends on them.

Where few boxes lie apart, most pairs of blocks have to be compared.  They are
gathered by pairs of tiles, long stretches of the sequence: a task gets every
block of its two tiles once, so a vector moves as often as there are tiles, not
as often as there are blocks.

Equal vectors are one class from the start.  Blocks return counts of links and
a spanning forest of them, never all pairs.

Defined results: vectors that are NULL, zero, or hold NULL or non-finite
components link with nothing; vectors of different lengths are compared among
their own; repeated rows count as vectors of their own; no vectors, no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimcost.llm.components import components, forest
from claimcost.llm.scratch import reading_tasks, stored

BLOCK_VECTORS = 2048
FAN_OUT = 16
LEADING = 8
TILE_BYTES = 16 << 20  # vectors that a task holds while others pass by
LEAST_TILES = 6  # so that small tables are compared by several tasks, too


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _unit(batch: pa.RecordBatch) -> np.ndarray:
    values = np.array(batch.column("embedding").to_pylist(), np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)  # keeps huge and tiny vectors in range
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _blocks(classes: DataFrame, width: float, count: int) -> DataFrame:
    """The classes in grid order, as blocks of vectors with bounding boxes."""
    size = len(classes.select("embedding").first()[0])
    k = min(LEADING, size)
    # Scaled first: the squares of huge components would not be finite.
    largest = F.array_max(F.transform("embedding", F.abs))
    scaled = classes.select("embedding", largest.alias("largest")).select(
        array_to_vector(F.transform("embedding", lambda x: x / F.col("largest"))).alias("v"))
    directions = PCA(k=k, inputCol="v", outputCol="p").fit(scaled).pc.toArray()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                unit = _unit(batch)
                places = unit @ directions
                yield pa.record_batch({
                    "first_vec": batch.column("first_vec"), "copies": batch.column("copies"),
                    "cells": pa.array(np.floor(places / width).astype(np.int32).tolist(), pa.list_(pa.int32())),
                    "places": pa.array(places.tolist(), pa.list_(pa.float64())),
                    "unit": pa.array([row.tobytes() for row in unit], pa.binary())})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
            while held.num_rows >= BLOCK_VECTORS:
                yield _block(held.slice(0, BLOCK_VECTORS))
                held = held.slice(BLOCK_VECTORS)
        if held is not None and held.num_rows:
            yield _block(held)

    tasks = min(reading_tasks(classes), max(1, count // BLOCK_VECTORS))
    ordered = (classes.mapInArrow(project, "first_vec long, copies long, cells array<int>, places array<double>, unit binary")
               .repartitionByRange(tasks, "cells").sortWithinPartitions("cells").coalesce(tasks))
    return ordered.mapInArrow(cut, "low array<double>, high array<double>, ids binary, copies binary, units binary")


def _block(rows: pa.Table) -> pa.RecordBatch:
    places = np.array(rows.column("places").to_pylist())
    return pa.record_batch({
        "low": pa.array([places.min(axis=0).tolist()]), "high": pa.array([places.max(axis=0).tolist()]),
        "ids": pa.array([rows.column("first_vec").to_numpy().tobytes()]),
        "copies": pa.array([rows.column("copies").to_numpy().tobytes()]),
        "units": pa.array([b"".join(rows.column("unit").to_pylist())])})


def _apart(width: float) -> Column:
    """Whether the boxes of two intervals are more than ``width`` apart."""
    gaps = F.zip_with(F.zip_with("a_low", "b_high", lambda x, y: x - y),
                      F.zip_with("b_low", "a_high", lambda x, y: x - y), lambda x, y: F.greatest(x, y, F.lit(0.0)))
    return F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap) > width * width * (1 + 1e-9)


def _near_intervals(boxes: DataFrame, count: int, width: float) -> DataFrame:
    """Pairs ``a <= b`` of blocks that are not provably distant, found from the whole sequence downwards."""
    levels = max(1, math.ceil(math.log(max(count, 2), FAN_OUT)))
    pairs = None
    for level in range(levels - 1, -1, -1):
        span = FAN_OUT**level
        inside = boxes.select(F.floor(F.col("block") / span).cast("long").alias("i"), F.posexplode(
            F.arrays_zip("low", "high")).alias("dim", "side"))
        bounds = (inside.groupBy("i", "dim").agg(F.min("side.low").alias("low"), F.max("side.high").alias("high"))
                  .groupBy("i").agg(F.array_sort(F.collect_list(F.struct("dim", "low", "high"))).alias("box"))
                  .select("i", F.floor(F.col("i") / FAN_OUT).cast("long").alias("up"),
                          F.col("box.low").alias("low"), F.col("box.high").alias("high")))
        side = lambda name: bounds.select(*[F.col(c).alias(f"{name}_{c}") for c in ("i", "up", "low", "high")])
        if pairs is None:
            joined = side("a").join(side("b"), F.col("a_up") == F.col("b_up"))
        else:
            joined = pairs.join(side("a"), F.col("a") == F.col("a_up")).join(side("b"), F.col("b") == F.col("b_up"))
        pairs = stored(joined.filter((F.col("a_i") <= F.col("b_i")) & ~_apart(width))
                       .select(F.col("a_i").alias("a"), F.col("b_i").alias("b")), "intervals")
    return pairs


def _tile_pairs(near: DataFrame, tile: int) -> DataFrame:
    """The blocks that each pair of tiles needs, and which earlier ``others`` each is compared with there."""
    first, second = (F.floor(F.col(name) / tile).cast("long") for name in ("a", "b"))
    pair = (second * (second + 1) / 2 + first).cast("int").alias("pair")
    return (near.select(pair, F.explode(F.array(F.struct(F.col("a").alias("block"), F.lit(None).cast("long").alias("other")),
                                                F.struct(F.col("b").alias("block"), F.col("a").alias("other")))).alias("use"))
            .groupBy("pair", "use.block").agg(F.collect_set("use.other").alias("others"),
                                              F.max(F.col("use.other").isNull()).alias("held")))


def _linked(a: tuple, b: tuple, same: bool, least: float) -> pa.RecordBatch:
    """Numbers of links between two blocks, and a spanning forest of them."""
    # Single precision finds the candidates, double precision decides.
    left, right = np.nonzero(a[3] @ b[3].T >= least - 1e-4)
    if same:
        left, right = left[left < right], right[left < right]
    linked = np.concatenate([np.einsum("ij,ij->i", a[2][left[i:i + 65536]], b[2][right[i:i + 65536]]) >= least
                             for i in range(0, len(left) + 1, 65536)])
    left, right = left[linked], right[linked]
    n = len(a[0])
    both = np.concatenate([a[0], b[0]])
    links = np.concatenate([np.bincount(left, b[1][right], n), np.bincount(right, a[1][left], len(b[0]))])
    root = forest(len(both), left, right + n)
    used = np.flatnonzero(links > 0)
    return pa.record_batch({"a": pa.array(both[used]), "b": pa.array(both[root[used]]),
                            "links": pa.array(links[used].astype(np.int64))})


def _compare(least: float):
    """Compare the blocks of each pair of tiles, which arrive in order: those to hold come first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, held = None, {}
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                if row["pair"].as_py() != pair:
                    pair, held = row["pair"].as_py(), {}
                ids, copies = (np.frombuffer(row[name].as_buffer(), np.int64) for name in ("ids", "copies"))
                units = np.frombuffer(row["units"].as_buffer(), np.float64).reshape(len(ids), -1)
                number, own = row["block"].as_py(), (ids, copies, units, units.astype(np.float32))
                if row["held"].as_py():
                    held[number] = own
                for other in row["others"].as_py():
                    found = _linked(held[other], own, other == number, least)
                    if found.num_rows:
                        yield found
    return run


def _links(classes: DataFrame, count: int, min_cosine: float) -> DataFrame:
    """Numbers of links, and a spanning forest of them, among classes whose vectors have the same length."""
    width = math.sqrt(2 - 2 * min_cosine)
    blocks = stored(_blocks(classes, width, count).withColumn("made", F.monotonically_increasing_id()), "blocks")
    order = blocks.select("made", "low", "high")
    # Consecutive numbers for a few thousand vectors each.
    numbered = stored(order.join(_numbers(order), "made"), "numbered")
    n_blocks = numbered.count()
    near = _near_intervals(numbered, n_blocks, width)
    block_bytes = 8 * BLOCK_VECTORS * len(classes.select("embedding").first()[0])
    tile = max(1, min(TILE_BYTES // block_bytes, math.ceil(n_blocks / LEAST_TILES)))
    tiles = math.ceil(n_blocks / tile)
    needed = _tile_pairs(near, tile).join(numbered.select("made", "block"), "block")
    dealt = (blocks.select("made", "ids", "copies", "units").join(needed, "made").drop("made")
             .repartitionById(tiles * (tiles + 1) // 2, F.col("pair")).sortWithinPartitions("pair", "block"))
    return stored(dealt.mapInArrow(_compare(min_cosine), "a long, b long, links long"), "found")


def near_duplicates(vectors: DataFrame, min_cosine: float = 0.9) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` (the smallest vec_id linked with it) and ``kept``."""
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    classes = stored(vectors.filter(_usable(F.col("embedding"))).groupBy("embedding").agg(
        F.min("vec_id").alias("first_vec"), F.count(F.lit(1)).alias("copies")).filter("first_vec is not null"), "classes")
    lengths = classes.groupBy(F.size("embedding").alias("n")).count().filter("count > 1").orderBy("n").collect()
    found = classes.sparkSession.createDataFrame([], "a long, b long, links long")
    for row in lengths:
        found = found.unionByName(_links(classes.filter(F.size("embedding") == row["n"]), row["count"], min_cosine))
    named = classes
    if lengths:
        counts = found.groupBy(F.col("a").alias("first_vec")).agg(F.sum("links").alias("links"))
        joined = components(found.select("a", "b")).withColumnRenamed("id", "first_vec")
        named = named.join(counts, "first_vec", "left").join(joined, "first_vec", "left")
    else:
        named = named.withColumn("links", F.lit(0)).withColumn("component", F.col("first_vec"))
    named = named.select(F.col("embedding"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component", "first_vec").alias("component"))
    component = F.coalesce("component", "vec_id")
    return vectors.join(named, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))


def _numbers(blocks: DataFrame) -> DataFrame:
    """Number the blocks in order: their partition's share before them, plus their place in it."""
    placed = blocks.select("made", F.shiftright("made", 33).alias("part"), F.col("made").bitwiseAND((1 << 33) - 1).alias("place"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    return placed.join(before, "part").select("made", (F.col("before") + F.col("place")).alias("block"))
