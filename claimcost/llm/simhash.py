"""Near-duplicate documents by SimHash fingerprints, compared bit-sliced.

A fingerprint has a bit for each of the 64 bits of the hashes of a document's
word shingles: set where more than half of the hashes have it.  Documents
whose fingerprints differ in few bits are linked.

Equal fingerprints are one class from the start.  Two classes within
the radius agree in whole blocks of bits, so classes meet in buckets of equal
blocks.  A task stores its sorted buckets as vertical bit planes: one machine
word holds the same bit of 64 fingerprints.  It compares the sequence with
itself shifted by 1, 2, ... places: differing planes are added into
carry-save counters, 64 distances at a time, and words in which all
distances have passed the radius are abandoned early.  Each task returns a
spanning forest of its links, never all pairs.

Defined results: a NULL or blank text has fingerprint zero, linked like any
other; a text shorter than a shingle is one shingle; repeated rows and copies
share a component; other columns of the input do not matter.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcost.llm.components import components, forest
from claimcost.llm.scratch import reading_tasks, stored, texts

BITS = 64
_SEED = 42


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The SimHash of a text's shingles, with A-Z in lower case."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = (ends - [len(word) + 1 for word in words]).tolist()
    ends = (ends - 1).tolist()[shingle_words - 1:] or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], _SEED) for a, b in zip(starts, ends)), np.uint64, len(ends))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    set_bits = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(set_bits, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``bits``, the fingerprint as a signed 64-bit integer, and ``text_hash``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [fingerprint(text.as_py(), shingle_words) for text in batch.column("text")]
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "bits": pa.array(np.array(own, np.uint64).view(np.int64)), "text_hash": batch.column("text_hash")})

    return texts(docs, F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")).mapInArrow(
        run, "doc_id long, bits long, text_hash long")


def _planes(values: np.ndarray) -> np.ndarray:
    """Bit planes: word w of plane b has bit b of values 64 w to 64 w + 63; one more word of zeros follows."""
    words = len(values) // 64 + 2
    out = np.zeros((BITS, words), np.uint64)
    for bit in range(BITS):
        packed = np.packbits((values >> np.uint64(bit) & np.uint64(1)).astype(bool), bitorder="little")
        out[bit].view(np.uint8)[:len(packed)] = packed
    return out


def _shifted(plane: np.ndarray, words: np.ndarray, shift: int) -> np.ndarray:
    """The given words of a plane that is moved ``shift`` places down."""
    whole, part = divmod(shift, 64)
    low = plane[np.minimum(words + whole, len(plane) - 1)]
    if not part:
        return low
    return low >> np.uint64(part) | plane[np.minimum(words + whole + 1, len(plane) - 1)] << np.uint64(64 - part)


def close_pairs(bucket: np.ndarray, values: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places in the same bucket (sorted) whose values differ in at most ``radius`` bits."""
    n, planes = len(bucket), _planes(values)
    every = ~np.uint64(0)
    size = max(1, int(radius).bit_length())
    preset = 2**size - 1 - radius  # counters overflow with the first bit beyond the radius
    for shift in range(1, n):
        same = np.packbits(bucket[:-shift] == bucket[shift:], bitorder="little")
        if not same.any():
            return  # the sequence is sorted: no bucket is longer
        valid = np.zeros(planes.shape[1], np.uint64)
        valid.view(np.uint8)[:len(same)] = same
        words = np.flatnonzero(valid)
        near = valid[words]
        counters = [np.full(len(words), every if preset >> i & 1 else 0, np.uint64) for i in range(size)]
        for bit in range(BITS):
            carry = planes[bit][words] ^ _shifted(planes[bit], words, shift)
            for i in range(size):
                counters[i], carry = counters[i] ^ carry, counters[i] & carry
            near &= ~carry
            if bit % 8 == 7:
                alive = near != 0
                if not alive.all():
                    words, near, counters = words[alive], near[alive], [c[alive] for c in counters]
                if not len(words):
                    break
        if len(words):
            hits = np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            word, bit = np.nonzero(hits)
            first = words[word] * 64 + bit
            yield first, first + shift


def _linked(batches: Iterator[pa.RecordBatch], radius: int, held: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    none = np.zeros(0, np.int64)
    columns = [[none, none, none]] + [[column.to_numpy() for column in batch.columns] for batch in batches]
    bucket, bits, doc = map(np.concatenate, zip(*columns, strict=True))
    order = np.lexsort((bits, bucket))
    bucket, bits, doc = bucket[order], bits[order].view(np.uint64), doc[order]
    left, right, waiting = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for a, b in close_pairs(bucket, bits, radius):
        left.append(a)
        right.append(b)
        waiting += len(a)
        if waiting > held:
            root = forest(len(doc), np.concatenate(left), np.concatenate(right))
            below = np.flatnonzero(root != np.arange(len(root)))
            left, right, waiting = [below], [root[below]], 0
    root = forest(len(doc), np.concatenate(left), np.concatenate(right))
    below = np.flatnonzero(root != np.arange(len(root)))
    yield pa.record_batch({"a": pa.array(doc[below]), "b": pa.array(doc[root[below]])})


def _buckets(radius: int) -> list[int]:
    """Masks of which two fingerprints within the radius share at least one.

    The bits are cut into ``radius + 2`` blocks; at most ``radius`` of them
    differ, so two whole blocks agree.
    """
    cuts = np.linspace(0, BITS, radius + 3).astype(int).tolist()
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [a | b for a, b in itertools.combinations(parts, 2)]


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest doc_id linked with it."""
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    classes = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first_doc"))
                     .filter(F.col("first_doc").isNotNull()), "classes")

    def signed(mask: int) -> int:
        return mask - (1 << 64) if mask >> 63 else mask

    keys = F.array(*[F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(signed(mask))))
                     for i, mask in enumerate(_buckets(max_bits))])
    links = (classes.select(F.explode(keys).alias("bucket"), "bits", "first_doc")
             .repartition(reading_tasks(docs), "bucket")
             .mapInArrow(lambda batches: _linked(batches, max_bits), "a long, b long"))
    joined = components(links)
    named = (classes.join(joined, F.col("first_doc") == F.col("id"), "left")
             .select("bits", F.coalesce("component", "first_doc").alias("component_id")))
    return (marked.join(named, "bits", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id", "text_hash"))


def one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without those that are near copies of one with a smaller id.

    Rows that share an id are judged one by one, by their texts; NULL ids stay.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    copies = groups.filter(F.col("doc_id") != F.col("component_id")).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    return docs.join(copies, (F.col("doc_id") == F.col("_id")) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("_hash")),
                     "left_anti").select(docs.columns)
