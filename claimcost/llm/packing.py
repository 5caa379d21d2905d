"""Packing of tokenized documents into sequences of a fixed length.

A document's tokens end with a separator.  Only documents longer than a
sequence are cut.  Pieces are packed hierarchically: every partition packs its
own pieces by best fit, largest first, and emits the sequences that are nearly
full.  The others travel on as single items, into fewer partitions, where best
fit joins them with the leftovers of other partitions; this repeats until one
partition has seen all that is left, or merging no longer fills anything.
Token ids travel with their pieces, so only those of underfull sequences move
between partitions, and no task holds more than a fixed number of them.

Defined results: a NULL or empty text is one separator; every piece appears
exactly once; ties between equally good sequences go to the most recent one;
repeated rows are packed as often as they occur; no documents, no sequences.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcost.llm.byte_pairs import encode, encoding, rank_lines
from claimcost.llm.scratch import stored, texts

SEPARATOR_ID = 0
# A piece as four 64-bit integers: document, piece, start, length.
_FIELDS = 4
_BIN = ("size int, ids array<int>, "
        "pieces array<struct<doc_id:long,piece:int,start:long,length:long,offset:long>>")
_NO_ID = np.iinfo(np.int64).min  # stands for a NULL doc_id while packed
_BATCH_BINS = 1000
Item = tuple[int, bytes, bytes]  # number of tokens, pieces, ids as little-endian 32-bit integers


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Indices of the items in each bin; every item goes where it leaves the least room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room r
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
            bins[chosen].append(item)
        else:
            room, chosen = capacity, len(bins)
            bins.append([item])
        by_room[room - size].append(chosen)
        rooms |= 1 << (room - size)
    return bins


def pieces_of(doc_id: int, ids: np.ndarray, capacity: int) -> list[Item]:
    """Cut one document's ids into pieces, the odd one first."""
    cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
    return [(end - start, np.array([doc_id, piece, start, end - start], np.int64).tobytes(),
             ids[start:end].astype("<u4").tobytes())
            for piece, (start, end) in enumerate(zip(cuts, cuts[1:]))]


def _joined(items: list[Item], capacity: int) -> list[list[Item]]:
    return [[items[i] for i in own] for own in best_fit(np.array([item[0] for item in items], np.int64), capacity)]


def _opened(items: list[Item]) -> list[Item]:
    """The single pieces of underfull bins."""
    out = []
    for _, pieces, ids in items:
        at = 0
        for piece in np.frombuffer(pieces, np.int64).reshape(-1, _FIELDS):
            size = int(piece[3])
            out.append((size, piece.tobytes(), ids[4 * at:4 * (at + size)]))
            at += size
    return out


def _batches(bins: list[list[Item]]) -> Iterator[pa.RecordBatch]:
    ends = lambda lengths: pa.array(np.cumsum([0, *lengths]).astype(np.int32))
    for i in range(0, len(bins), _BATCH_BINS):
        some = bins[i:i + _BATCH_BINS]
        sizes = [sum(item[0] for item in own) for own in some]
        own = [np.frombuffer(b"".join(item[1] for item in own), np.int64).reshape(-1, _FIELDS) for own in some]
        table = np.concatenate(own)
        offsets = np.concatenate([np.cumsum(x[:, 3]) - x[:, 3] for x in own])
        ids = np.frombuffer(b"".join(item[2] for own in some for item in own), "<i4")
        pieces = pa.StructArray.from_arrays(
            [pa.array(table[:, 0], mask=table[:, 0] == _NO_ID), pa.array(table[:, 1].astype(np.int32)),
             pa.array(table[:, 2]), pa.array(table[:, 3]), pa.array(offsets)],
            names=["doc_id", "piece", "start", "length", "offset"])
        yield pa.record_batch({"size": pa.array(sizes, pa.int32()), "ids": pa.ListArray.from_arrays(ends(sizes), pa.array(ids)),
                               "pieces": pa.ListArray.from_arrays(ends(map(len, own)), pieces)})


def _items(batch: pa.RecordBatch) -> Iterator[Item]:
    for size, ids, pieces in zip(batch.column("size").to_pylist(), batch.column("ids"), batch.column("pieces").to_pylist(),
                                 strict=True):
        places = [[_NO_ID if x["doc_id"] is None else x["doc_id"], x["piece"], x["start"], x["length"]] for x in pieces]
        yield size, np.array(places, np.int64).tobytes(), ids.values.to_numpy().astype("<i4").tobytes()


def _repacked(items: list[Item], capacity: int) -> Iterator[pa.RecordBatch]:
    """Join underfull bins as they are or opened up into their pieces, whichever takes fewer sequences."""
    return _batches(min(_joined(items, capacity), _joined(_opened(items), capacity), key=len))


def packed_sequences(docs: DataFrame, rank_file: str, capacity: int = 2048, spare: int = 8,
                     max_items: int = 100_000, max_tokens: int = 16_000_000) -> DataFrame:
    """One row per sequence: its token ids, and which piece of which document lies where in it.

    A sequence with at most ``spare`` tokens of room is final; others are
    packed again.  ``max_items`` and ``max_tokens`` bound what one task packs
    at a time.
    """
    ranks = rank_lines(rank_file)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, items, held = encoding(ranks), [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.append(encode(tokenizer, text.as_py()), np.uint32(SEPARATOR_ID))
                items += pieces_of(_NO_ID if doc_id is None else doc_id, ids, capacity)
                held += len(ids)
                if len(items) >= max_items or held >= max_tokens:
                    yield from _batches(_joined(items, capacity))
                    items, held = [], 0
        yield from _batches(_joined(items, capacity))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, held = [], 0
        for batch in batches:
            for item in _items(batch):
                items.append(item)
                held += item[0]
                if len(items) >= max_items or held >= max_tokens:
                    yield from _repacked(items, capacity)
                    items, held = [], 0
        yield from _repacked(items, capacity)

    level = stored(texts(docs).mapInArrow(tokenize, _BIN), "packed_0")
    full = F.col("size") >= capacity - spare
    done = level.filter(full)
    groups, before = None, None
    while True:
        left = level.filter(~full)
        count, tokens = left.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
        # Merge about eight partitions' leftovers at a time, within the bounds.
        groups = max(math.ceil(2 * count / max_items), math.ceil(2 * tokens / max_tokens),
                     (groups or left.rdd.getNumPartitions()) // 8, 1)
        if not count or before is not None and count > 0.98 * before and groups > 1:
            break
        level = stored(left.repartition(groups).mapInArrow(pack, _BIN), "packed_next")
        if groups == 1:
            left = level.filter(~full)
            done = done.unionByName(level.filter(full))
            break
        done, before = done.unionByName(level.filter(full)), count
    return done.unionByName(left).select(F.monotonically_increasing_id().alias("sequence_id"), "ids", "pieces")


def piece_digests(sequences: DataFrame) -> DataFrame:
    """One row per piece of packed sequences: its place, and the CRC-32 of its ids as little-endian 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for sequence, ids, pieces in zip(batch.column("sequence_id").to_pylist(), batch.column("ids"),
                                             batch.column("pieces").to_pylist(), strict=True):
                data = ids.values.to_numpy().astype("<i4").tobytes()
                rows += [piece | {"sequence_id": sequence, "ids_crc32": zlib.crc32(
                    data[4 * piece["offset"]:4 * (piece["offset"] + piece["length"])])} for piece in pieces]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                ("ids_crc32", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]))

    return sequences.mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
