"""Matching of keys between documents: packed columns in, matched places out.

Operators that look for repeated strings make a key for almost every place of
every text.  One row per key would cost far more than the key itself, so a
task packs the keys of a few megabytes of text into one row per shard of the
key space, sorted and delta-coded.  Every shard then finds its matches.

A key that many documents share never piles up: each packed block settles its
own repeats and sends at most one document's entries on, so a shard gets a hot
key once per block and not once per document.

Three questions can be asked about a set of places:

* ``SHARED``: does the key occur at another place as well?
* ``LATER``: does the key (with its check, a second hash) occur in a document with a smaller id?
* ``OPEN``: the same for strings that are parts of buckets; where it doesn't, is there another string in the bucket?

Texts are joined with the matches of one question to ask the next.  All these
joins move the texts by ``doc_id``; in one plan Spark does so once and reuses
the result, so a plan should not be cut between the questions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimcost.llm.scratch import reading_tasks

SHARED, LATER, OPEN, OPEN_STRING = 0, 1, 2, 3
SETTLED = 10  # added to the question: the places of this row are matches already
BLOCK_BYTES = 2_000_000
CHARS_PER_SHARD = 32_000_000
_PACKED = "question int, shard int, key binary, check binary, doc binary, start binary, width binary"
_ANSWERS = "question int, home int, doc binary, start binary, width binary"
MATCHES = "doc_id long, start array<{start}>, width array<short>, open array<boolean>"
_GAP = 1000  # longer than any string that is looked for

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_29, _16 = np.uint64(29), np.uint64(16)


class Places(NamedTuple):
    """Places in documents and their keys; all arrays have the same length."""

    key: np.ndarray
    check: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    width: np.ndarray

    def take(self, which: np.ndarray) -> Places:
        return Places(*(column[which] for column in self))


def joined_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Identifiers of the strings made of two neighbouring (or overlapping) strings each."""
    mixed = left * _A
    return (mixed ^ (mixed >> _29)) + right * _B


def spread(ids: np.ndarray) -> np.ndarray:
    """Make all bits of an identifier, the leading ones too, depend on all of it."""
    ids = (ids ^ (ids >> np.uint64(32))) * _A
    return (ids ^ (ids >> _29)) * _B


def _packed(column: np.ndarray, ascending: bool = False) -> bytes:
    """Numbers as byte planes, without the high planes that small numbers leave empty.

    What is stored are distances from the smallest number or, in an ascending
    column, from the number before.
    """
    column = column.astype(np.uint64)
    base = column[:1] if ascending else column.min(keepdims=True)
    steps = np.diff(column, prepend=base) if ascending else column - base
    used = max(1, (int(steps.max()).bit_length() + 7) // 8)
    planes = np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8)[:, :used].T)
    return bytes([used, ascending]) + base.tobytes() + planes.tobytes()


def _unpacked(column: bytes) -> np.ndarray:
    used, ascending = column[:2]
    base = np.frombuffer(column, np.uint64, 1, 2)
    planes = np.frombuffer(column, np.uint8, offset=10).reshape(used, -1)
    steps = np.zeros((planes.shape[1], 8), np.uint8)
    steps[:, :used] = planes.T
    steps = steps.view(np.uint64).ravel()
    return base + (np.cumsum(steps, dtype=np.uint64) if ascending else steps)


def _groups(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that sorts by the columns, the first place of each group in it, and each place's group."""
    order = np.lexsort(columns[::-1]) if len(columns) > 1 else np.argsort(columns[0], kind="stable")
    new = np.zeros(len(order), bool)
    new[:1] = True
    for column in columns:
        own = column[order]
        new[1:] |= own[1:] != own[:-1]
    return order, np.flatnonzero(new), np.cumsum(new) - 1


def _smallest_doc(places: Places) -> np.ndarray:
    """For each place, the smallest document with the same key and check."""
    order, first, group = _groups(places.key, places.check)
    smallest = np.empty(len(order), np.int64)
    if len(order):
        smallest[order] = np.minimum.reduceat(places.doc[order], first)[group]
    return smallest


def _check_range(places: Places) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the smallest and largest check of its key."""
    order, first, group = _groups(places.key)
    low, high = np.empty(len(order), np.uint64), np.empty(len(order), np.uint64)
    if len(order):
        low[order] = np.minimum.reduceat(places.check[order], first)[group]
        high[order] = np.maximum.reduceat(places.check[order], first)[group]
    return low, high


class Block:
    """What one block of text sends: packed rows, after settling the repeats inside the block."""

    def __init__(self, shards: int):
        self.shards, self.rows = shards, []

    def _send(self, question: int, places: Places, located: bool = True) -> None:
        order = np.argsort(places.key, kind="stable")
        places = places.take(order)
        shard = ((places.key >> np.uint64(40 if question != SHARED else 24)) * np.uint64(self.shards) >> np.uint64(24)
                 ).astype(np.int64)
        cuts = np.flatnonzero(np.diff(shard, prepend=-1, append=-1)) if len(shard) else np.zeros(0, np.int64)
        for a, b in zip(cuts, cuts[1:]):
            part = [_packed(places.key[a:b], ascending=True), None if question == SHARED else _packed(places.check[a:b])]
            part += [_packed(column[a:b]) for column in places[2:]] if located else [None] * 3
            self.rows.append((question, int(shard[a]), *part))

    def _settle(self, question: int, places: Places) -> None:
        if len(places.key):
            # Any shard will do; the first document of a block spreads them evenly.
            shard = int(spread(places.doc[:1].astype(np.uint64))[0] % np.uint64(self.shards))
            self.rows.append((question + SETTLED, shard, None, None,
                              *(_packed(column) for column in places[2:])))

    def shared(self, places: Places, probes: np.ndarray) -> None:
        """Ask ``SHARED`` for places; probes are keys of further places that need no answer."""
        places = places._replace(key=places.key >> _16)  # 48 bits: a rare false match is sorted out later
        keys = np.concatenate([places.key, probes >> _16])
        found, inverse, count = np.unique(keys, return_inverse=True, return_counts=True)
        repeated = count[inverse[:len(places.key)]] > 1
        self._settle(SHARED, places.take(repeated))
        places = places.take(~repeated)
        self._send(SHARED, places)
        asked = np.zeros(len(found), bool)
        asked[inverse[:len(repeated)][~repeated]] = True
        rest = found[~asked]
        self._send(SHARED, Places(rest, rest, rest, rest, rest), located=False)

    def later(self, places: Places) -> None:
        """Ask ``LATER`` for places."""
        first = places.doc == _smallest_doc(places)
        self._settle(LATER, places.take(~first))
        self._send(LATER, places.take(first))

    def open(self, places: Places) -> None:
        """Ask ``OPEN`` for places; the key is the bucket, the check the string.

        A bucket with several strings in this block is open anyway: its places
        are sorted by string, so that a hot bucket spreads over the shards.
        """
        first = places.doc == _smallest_doc(places)
        self._settle(LATER, places.take(~first))
        places = places.take(first)
        low, high = _check_range(places)
        mixed = low != high
        self._send(OPEN, places.take(~mixed))
        some = places.take(mixed)
        self._send(OPEN_STRING, some._replace(key=some.check, check=some.key))
        if len(some.key):
            keys, at = np.unique(some.key, return_index=True)
            both = np.concatenate([keys, keys])
            self._send(OPEN, Places(both, np.concatenate([low[mixed][at], high[mixed][at]]), both, both, both),
                       located=False)

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True)) or [[]] * 7
        types = [pa.int32(), pa.int32()] + [pa.binary()] * 5
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                               names=["question", "shard", "key", "check", "doc", "start", "width"])


def blocks(batches: Iterator[pa.RecordBatch], size: int = BLOCK_BYTES) -> Iterator[list[dict]]:
    """Rows in groups of about ``size`` bytes of text, so that a task's arrays stay small."""
    rows, held = [], 0
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            row["text"] = row["text"].encode()
            rows.append(row)
            held += len(row["text"])
            if held >= size:
                yield rows
                rows, held = [], 0
    if rows:
        yield rows


def _answers(question: int, rows: list[dict]) -> Iterator[tuple[int, Places]]:
    """The matches among the packed rows of one question."""
    none = np.zeros(0, np.uint64)
    columns = [[], [], [], [], []]
    probes, probe_checks = [none], [none]
    for row in rows:
        key = _unpacked(row["key"])
        check = none if row["check"] is None else _unpacked(row["check"])
        if row["doc"] is None:
            probes.append(key)
            probe_checks.append(check)
        else:
            for column, part in zip(columns, (key, check if len(check) else key, *(
                    _unpacked(row[name]) for name in ("doc", "start", "width")))):
                column.append(part)
    if not columns[0]:
        return
    places = Places(*map(np.concatenate, columns))
    places = places._replace(doc=places.doc.view(np.int64))
    if question == SHARED:
        order, first, group = _groups(places.key)
        match = np.empty(len(order), bool)
        match[order] = np.diff(first, append=len(order))[group] > 1
        probes = np.sort(np.concatenate(probes))
        if len(probes):
            match |= probes[np.minimum(np.searchsorted(probes, places.key), len(probes) - 1)] == places.key
        yield SHARED, places.take(match)
        return
    later = places.doc > _smallest_doc(places)
    yield LATER, places.take(later)
    if question == OPEN_STRING:
        yield OPEN, places.take(~later)
    elif question == OPEN:
        extra = np.concatenate(probes)
        pad = np.zeros(len(extra), np.uint64)
        low, high = _check_range(Places(np.concatenate([places.key, extra]), np.concatenate(
            [places.check, *probe_checks]), pad, pad, pad))
        yield OPEN, places.take(~later & (low != high)[:len(places.key)])


def _matched(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Answer the questions of one shard; answers are packed by the shard that gathers their document's."""
    asked: dict[int, list[dict]] = {}
    matches: dict[int, list[list[np.ndarray]]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            if row["question"] >= SETTLED:
                matches.setdefault(row["question"] - SETTLED, []).append(
                    [_unpacked(row[name]) for name in ("doc", "start", "width")])
            else:
                asked.setdefault(row["question"], []).append(row)
    for question, rows in asked.items():
        for answer, found in _answers(question, rows):
            matches.setdefault(answer, []).append([found.doc.view(np.uint64), found.start, found.width])
    out = []
    for question, parts in matches.items():
        doc, start, width = map(np.concatenate, zip(*parts, strict=True))
        home = (spread(doc) % np.uint64(shards)).astype(np.int64)
        order = np.lexsort((start, doc, home))
        home = home[order]
        cuts = np.flatnonzero(np.diff(home, prepend=-1, append=-1))
        for a, b in zip(cuts, cuts[1:]):
            out.append((question, int(home[a]), *(_packed(column[order[a:b]]) for column in (doc, start, width))))
    columns = list(zip(*out, strict=True)) or [[]] * 5
    yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, [pa.int32()] * 2 + [pa.binary()] * 3)],
                          names=["question", "home", "doc", "start", "width"])


def _gathered(batches: Iterator[pa.RecordBatch], start_type: type) -> Iterator[pa.RecordBatch]:
    """One row per document."""
    parts = []
    for batch in batches:
        for row in batch.to_pylist():
            places = [_unpacked(row[name]) for name in ("doc", "start", "width")]
            parts.append([*places, np.full(len(places[0]), row["question"] != LATER)])
    if parts:
        doc, start, width, undecided = map(np.concatenate, zip(*parts, strict=True))
        order, first, _ = _groups(doc)
        offsets = pa.array(np.append(first, len(order)).astype(np.int32))
        yield pa.record_batch({
            "doc_id": pa.array(doc[order][first].view(np.int64)),
            "start": pa.ListArray.from_arrays(offsets, pa.array(start[order].astype(start_type))),
            "width": pa.ListArray.from_arrays(offsets, pa.array(width[order].astype(np.int16))),
            "open": pa.ListArray.from_arrays(offsets, pa.array(undecided[order]))})


def told_apart(docs: DataFrame) -> DataFrame:
    """Give rows that share a ``doc_id`` places of their own: ``base`` is what the places of a row are counted from.

    An id on several rows stands for one document with all their texts, one
    after the other; equal texts lie at the same places.  Without such ids the
    documents stay as they are.
    """
    shared = docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if not shared.head(1):
        return docs
    text_hash = F.xxhash64("text").alias("_hash")
    own = docs.join(shared, "doc_id").select("doc_id", text_hash, F.octet_length("text").alias("size")).distinct()
    earlier = Window.partitionBy("doc_id").orderBy("_hash").rowsBetween(Window.unboundedPreceding, -1)
    bases = own.select("doc_id", "_hash", F.coalesce(F.sum(F.col("size") + _GAP).over(earlier), F.lit(0)).alias("base"))
    return docs.select("*", text_hash).join(bases, ["doc_id", "_hash"], "left").select(
        docs["doc_id"], "text", F.coalesce("base", F.lit(0)).cast("long").alias("base"))


def in_row(row: dict, start: np.ndarray, *others: np.ndarray) -> tuple[np.ndarray, ...]:
    """Those places of a document that lie in this row's text, counted from its beginning."""
    start = np.asarray(start, np.int64) - row.get("base", 0)
    inside = (start >= 0) & (start <= len(row["text"]))
    return start[inside], *(np.asarray(column)[inside] for column in others)


def placed_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch: texts as bytes, places as arrays or None."""
    names = set(batch.schema.names)
    for i in range(batch.num_rows):
        row = {name: batch.column(name)[i] for name in names if name.startswith(("start", "width", "open"))}
        row = {name: value.values.to_numpy(zero_copy_only=False) if value.is_valid else None for name, value in row.items()}
        base = batch.column("base")[i].as_py() if "base" in names else 0
        yield row | {"doc_id": batch.column("doc_id")[i].as_py(), "text": batch.column("text")[i].as_py().encode(), "base": base or 0}


def bases(rows: list[dict]) -> np.ndarray:
    return np.array([row.get("base", 0) for row in rows], np.int64)


def matched_places(docs: DataFrame, ask: Callable[[Block, list[dict]], None], shards: int,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Run ``ask`` on blocks of documents and return the matching places of each document."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(batches, block_bytes):
            block = Block(shards)
            ask(block, rows)
            yield block.batch()

    long_ids = "base" in docs.columns  # several texts under one id
    start_type = np.int64 if long_ids else np.int32
    return (docs.mapInArrow(pack, _PACKED).repartitionById(shards, F.col("shard"))
            .mapInArrow(lambda batches: _matched(batches, shards), _ANSWERS).repartitionById(shards, F.col("home"))
            .mapInArrow(lambda batches: _gathered(batches, start_type), MATCHES.format(start="long" if long_ids else "int")))


def with_places(docs: DataFrame, known: DataFrame, places: DataFrame) -> DataFrame:
    """All documents with the places of those that have any; ``known`` are the ones that have an id."""
    nameless = docs.filter(F.col("doc_id").isNull())
    return known.join(places.hint("shuffle_hash"), "doc_id", "left").unionByName(nameless, allowMissingColumns=True)


def shards_for(docs: DataFrame, chars_per_shard: int = CHARS_PER_SHARD) -> int:
    """Enough shards for each to fit one task, and no fewer than the session's shuffles have."""
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    return max(reading_tasks(docs), math.ceil(chars / chars_per_shard))


def covered(starts: np.ndarray, widths: np.ndarray, length: int) -> np.ndarray:
    """Which of ``length`` tokens the given windows cover."""
    edges = np.zeros(length + 1, np.int64)
    np.add.at(edges, np.minimum(starts, length), 1)
    np.add.at(edges, np.minimum(starts + widths, length), -1)
    return np.cumsum(edges[:length]) > 0
