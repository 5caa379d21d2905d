"""Removal of byte strings that an earlier document already has, by suffix buckets.

Bucket-pointer refinement: suffixes of all texts start in the bucket of their
first 24 bytes.  A bucket's identifier joined with that of a later offset is
the identifier of a longer prefix, and refined identifiers are used again in
the next refinement (8 + 8 = 16, 16 + 8 = 24, 16 + 16 = 32, 32 + 18 = 50
bytes), until suffixes agree on 50 bytes.  Buckets with a single suffix are
done at once, which takes almost all text out after the first round.

Neighbouring 50-byte strings are handled in runs: each string belongs to the
smallest 24-byte bucket inside it, so equal strings belong to equal buckets
wherever they stand.  A run is refined as a whole by the bucket identifiers of
its first and last string.  That settles every run that an earlier document
has as well.  Those whose bucket still holds unequal runs are cut into parts,
always at the same distance from their bucket, and a part's next bucket is the
44 bytes that all its strings share.  Parts alone in theirs are done; only
what then still lies beside unequal parts is refined string by string.

Defined results: a NULL or empty text has no bytes; repeats within one
document stay; a NULL doc_id keeps its text and removes nobody's; rows that
share a doc_id remove nothing from each other, and each is judged by its own
text; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcost.llm.exchange import (Block, Places, bases, covered, in_row, joined_ids, matched_places, placed_rows, shards_for,
                                    spread, told_apart)
from claimcost.llm.scratch import texts

STRING, BUCKET = 50, 24
CHARS_PER_SHARD = 8_000_000
BLOCK_BYTES = 500_000  # a task needs some 200 times as much memory at most, with every string open
RUN = STRING - BUCKET + 1  # a run has at most so many strings, so its ends overlap
PART = 7  # strings in a part of a run at most


def refined(ids: np.ndarray, later: np.ndarray, offset: int) -> np.ndarray:
    """Split the buckets of suffixes by the buckets that ``offset`` bytes later suffixes are in."""
    n = max(0, min(len(ids), len(later) - offset))
    return joined_ids(ids[:n], later[offset:offset + n])


def first_buckets(text: np.ndarray, salt: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Identifiers of the first 8 and 16 bytes of every suffix; those of 8 bytes are exact."""
    ids = text.astype(np.uint64)
    for width in (1, 2, 4):
        n = max(0, len(ids) - width)
        ids = ids[:n] | (ids[width:width + n] << np.uint64(8 * width))
    ids = ids ^ np.uint64(salt)
    return ids, refined(ids, ids, 8)


def string_ids(text: np.ndarray, salt: int, size: int = STRING) -> np.ndarray:
    """Identifiers of the string of 32 to 64 bytes that every suffix starts with."""
    sixteen = first_buckets(text, salt)[1]
    longer = refined(sixteen, sixteen, 16)
    return refined(longer, longer, size - 32)


class Suffixes:
    """The texts of a block as one byte string, and the runs of 50-byte strings in it."""

    def __init__(self, rows: list[dict]):
        self.text = np.frombuffer(b"".join(row["text"] for row in rows), np.uint8)
        lengths = np.array([len(row["text"]) for row in rows])
        self.first = np.cumsum(lengths) - lengths
        eight, sixteen = first_buckets(self.text)
        buckets = spread(refined(sixteen, eight, 16))
        # The smallest bucket inside each string, over 27 suffixes, by doubling.
        smallest = buckets
        for step in (1, 2, 4, 8, RUN - 16):
            smallest = np.minimum(smallest[:max(0, len(smallest) - step)], smallest[step:])
        strings = np.maximum(lengths - STRING + 1, 0)
        fits = np.repeat(np.arange(len(rows)), strings)
        rank = np.arange(len(fits)) - np.repeat(np.cumsum(strings) - strings, strings)
        at = self.first[fits] + rank
        own = smallest[at]
        new = np.ones(len(at), bool)
        new[1:] = (own[1:] != own[:-1]) | (fits[1:] != fits[:-1])
        head = np.flatnonzero(new)
        size = np.diff(head, append=len(at))
        # Cut the long runs of periodic text.
        pieces = -(-size // RUN)
        piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        head, size = np.repeat(head, pieces) + piece * RUN, np.repeat(size, pieces) - piece * RUN
        self.at, self.size = at[head], np.minimum(size, RUN)
        self.owner, self.start, self.bucket = fits[head], rank[head], own[head]


_SALTS = (0x5851F42D4C957F2D, 0x14057B7EF767814F)


def _ids(rows: list[dict]) -> np.ndarray:
    return np.array([row["doc_id"] for row in rows], np.int64)


def fill_buckets(block: Block, rows: list[dict]) -> None:
    """Put every run into the bucket of its smallest suffix; runs alone in theirs are done."""
    s = Suffixes(rows)
    block.shared(Places(s.bucket, s.bucket, _ids(rows)[s.owner], s.start + bases(rows)[s.owner], s.size + STRING - 1), s.bucket[:0])


def refine_runs(block: Block, rows: list[dict]) -> None:
    """Refine the buckets by whole runs: equal runs are settled, unequal ones in one bucket stay open."""
    s = Suffixes(rows)
    near = np.concatenate([s.first[i] + in_row(row, row["near"])[0] for i, row in enumerate(rows)])
    chosen = np.isin(s.at, near)
    at, last = s.at[chosen], (s.at + s.size - 1)[chosen]
    ids = string_ids(s.text, _SALTS[0])
    runs = spread(joined_ids(joined_ids(ids[at], ids[last]), s.size[chosen].astype(np.uint64)))
    owner = s.owner[chosen]
    block.open(Places(s.bucket[chosen], runs, _ids(rows)[owner], s.start[chosen] + bases(rows)[owner], s.size[chosen] + STRING - 1))


class OpenStrings:
    """The single strings of a block that are still open, and only the text that they cover."""

    def __init__(self, rows: list[dict]):
        texts_, at, starts, owners, length = [], [], [], [], 0
        for i, row in enumerate(rows):
            text = np.frombuffer(row["text"], np.uint8)
            begin, width, undecided = in_row(row, row["start"], row["width"], row["open"])
            begin, width = begin[undecided.astype(bool)], width[undecided.astype(bool)].astype(np.int64)
            count = width - STRING + 1
            inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            own = np.repeat(begin, count) + inside
            used = covered(begin, width, len(text))
            place = np.cumsum(used) - 1
            texts_.append(text[used])
            at.append(length + place[own])
            length += len(texts_[-1])
            starts.append(own)
            owners.append(np.full(len(own), i))
        self.text, self.at = np.concatenate(texts_), np.concatenate(at)
        owner = np.concatenate(owners)
        self.doc, self.start = _ids(rows)[owner], np.concatenate(starts) + bases(rows)[owner]


def refine_parts(block: Block, rows: list[dict]) -> None:
    """Refine open runs by parts: what the strings of a part share is its next bucket."""
    s = OpenStrings(rows)
    eight, sixteen = first_buckets(s.text)
    buckets = spread(refined(sixteen, eight, 16))
    # How far into each string its smallest bucket lies; of equal ones the first counts.
    smallest, distance = buckets[s.at], np.zeros(len(s.at), np.int64)
    for step in range(1, RUN):
        other = buckets[s.at + step]
        smaller = other < smallest
        smallest[smaller], distance[smaller] = other[smaller], step
    group = distance // PART
    shared = s.at + distance - PART * group
    # A part is a row of neighbouring strings with the same shared bytes at the same distance from their bucket.
    new = np.ones(len(s.at), bool)
    new[1:] = (np.diff(s.start) != 1) | (np.diff(shared) != 0) | (np.diff(group) != 0) | (s.doc[1:] != s.doc[:-1])
    head = np.flatnonzero(new)
    size = np.diff(head, append=len(s.at))
    ids = string_ids(s.text, _SALTS[0])
    strings = spread(joined_ids(joined_ids(ids[s.at[head]], ids[s.at[head] + size - 1]), size.astype(np.uint64)))
    core = string_ids(s.text, _SALTS[0], STRING - PART + 1)[shared[head]]
    bucket = spread(joined_ids(core, group[head].astype(np.uint64)))
    block.open(Places(bucket, strings, s.doc[head], s.start[head], size + STRING - 1))


def refine_strings(block: Block, rows: list[dict]) -> None:
    """Refine what is still open by single strings."""
    s = OpenStrings(rows)
    key, check = (spread(string_ids(s.text, salt)[s.at]) for salt in _SALTS)
    block.later(Places(key, check >> np.uint64(32), s.doc, s.start, np.full(len(s.at), STRING)))


_RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _repeats(docs: DataFrame, shards: int) -> list[DataFrame]:
    """The repeated places of each document, as every refinement settled them; places marked open are not."""
    near = matched_places(docs, fill_buckets, shards, BLOCK_BYTES).select("doc_id", F.col("start").alias("near"))
    found = [matched_places(docs.join(near.hint("shuffle_hash"), "doc_id"), refine_runs, shards, BLOCK_BYTES)]
    for refine in (refine_parts, refine_strings):
        found.append(matched_places(docs.join(found[-1].hint("shuffle_hash"), "doc_id"), refine, shards, BLOCK_BYTES))
    return found


def removal_digests(docs: DataFrame) -> DataFrame:
    """Per document its bytes, how many of them go and in how many runs, and the SHA-256 of the rest."""
    docs = texts(docs)
    known = told_apart(docs.filter(F.col("doc_id").isNotNull()))
    joined, found = known, []
    for i, places in enumerate(_repeats(known, shards_for(docs, CHARS_PER_SHARD))):
        # New names come after the join: the places were dealt out by document before and are not moved again.
        joined = joined.join(places.hint("shuffle_hash"), "doc_id", "left").select(
            *known.columns, *found, *[places[name].alias(f"{name}_{i}") for name in ("start", "width", "open")])
        found += [f"{name}_{i}" for name in ("start", "width", "open")]
    nameless = docs.filter(F.col("doc_id").isNull())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in placed_rows(batch):
                raw = np.frombuffer(row["text"], np.uint8)
                gone = np.zeros(len(raw), bool)
                for i in range(len(found) // 3):
                    if row[f"start_{i}"] is not None:
                        begin, width, undecided = in_row(row, *(row[f"{name}_{i}"] for name in ("start", "width", "open")))
                        gone |= covered(begin[~undecided], width[~undecided], len(raw))
                spans = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
                rows.append((row["doc_id"], len(raw), int(gone.sum()), spans,
                             hashlib.sha256(raw[~gone].tobytes()).hexdigest()))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                                  names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return joined.unionByName(nameless, allowMissingColumns=True).mapInArrow(run, _RESULT)
