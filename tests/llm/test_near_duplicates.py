"""SimHash groups and vector links against all pairs."""

import math

import numpy as np
import xxhash
from pyspark.sql import functions as F

from claimcost.llm import embeddings, simhash
from tests.llm.texts import documents, frame, groups


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark):
    rows = documents()
    marks = {i: plain_fingerprint(t) for i, t in zip(rows["doc_id"], rows["text"])}
    root = groups(marks, [(a, b) for a in marks for b in marks if a < b and (marks[a] ^ marks[b]).bit_count() <= 2])
    docs = frame(spark, rows)
    found = simhash.near_duplicates(docs).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == {i: (f"{m:016x}", root[i]) for i, m in marks.items()}
    assert {r["doc_id"] for r in simhash.one_of_each(docs).collect()} == set(root.values())
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    # A made-up row under the id of a copy, but with a text of its own, stays.
    copy = next(i for i in marks if root[i] != i)
    other = docs.filter(F.col("doc_id") == copy).withColumn("text", F.lit("a text that no other document has at all"))
    kept = simhash.one_of_each(docs.unionByName(other)).filter(F.col("doc_id") == copy).collect()
    assert [row["text"] for row in kept] == ["a text that no other document has at all"]


def test_bit_sliced_pairs_are_all_pairs():
    draw = np.random.default_rng(3)
    values = np.uint64(12345) ^ (np.uint64(1) << draw.integers(0, 64, 300, np.uint64)) ^ (
        np.uint64(1) << draw.integers(0, 8, 300, np.uint64))
    bucket = np.sort(draw.integers(0, 4, 300))
    for radius in (0, 1, 2, 3):
        found = {(int(a), int(b)) for x, y in simhash.close_pairs(bucket, values, radius) for a, b in zip(x, y)}
        assert found == {(a, b) for a in range(300) for b in range(a + 1, 300)
                         if bucket[a] == bucket[b] and int(values[a] ^ values[b]).bit_count() <= radius}


def test_vector_links(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 16)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 12))
    vectors = [(centres[i % 6] + draw.normal(size=12) * 0.25).tolist() for i in range(150)]
    vectors += [vectors[3]] * 4 + [[2.0 * x for x in vectors[5]], [0.0] * 12, None, [math.nan] * 12, [None] + [1.0] * 11,
                                   [1.0, 2.0], [1.01, 2.0], [2.0, -1.0], [1e200] * 12, []]
    table = spark.createDataFrame([(1000 - i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, links string")
    unit = {1000 - i: np.array(v) / max(map(abs, v)) for i, v in enumerate(vectors)
            if v and None not in v and all(map(math.isfinite, v)) and any(v)}
    unit = {i: v / np.linalg.norm(v) for i, v in unit.items()}
    links = [(a, b) for a in unit for b in unit
             if a < b and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.9]
    ids = [1000 - i for i in range(len(vectors))]
    root = groups(ids, links)
    expected = {i: (sum(i in pair for pair in links), root[i], root[i] == i) for i in ids}
    assert len(links) > 500
    assert {r[0]: tuple(r[1:]) for r in embeddings.near_duplicates(table).collect()} == expected
    assert embeddings.near_duplicates(table.limit(0)).count() == 0


def test_blocks_move_once_per_tile(spark):
    blocks, tile = 24, 6
    near = spark.range(blocks).selectExpr("id as a").join(spark.range(blocks).selectExpr("id as b")).filter("a <= b")
    needed = embeddings._tile_pairs(near, tile).collect()
    assert len(needed) == blocks * blocks // tile
    compared = [(other, row["block"]) for row in needed for other in row["others"]]
    assert sorted(compared) == [(a, b) for a in range(blocks) for b in range(a, blocks)]
    held = {(row["pair"], row["block"]) for row in needed if row["held"]}
    assert all((row["pair"], other) in held for row in needed for other in row["others"])
