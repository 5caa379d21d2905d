"""Removal of word passages that an earlier document already has.

Fixed-block anchors: the reference index holds every document's text cut into
non-overlapping blocks of seven words.  All rolling windows of seven words
probe it.  A repeated passage of thirteen words contains a whole block of
each of its copies, so a block that no probe of another place hits cannot lie
in one.  The hits are extended to every window of thirteen words around them;
a window is removed where the same words start in a document with a smaller
id, and neighbouring windows join to maximal repeats.

Words are runs of anything but ASCII white space, compared as they are.

Defined results: a NULL, blank or short text keeps everything; of a repeat
within one document nothing goes; a NULL doc_id keeps its text and removes
nobody's; rows that share a doc_id remove nothing from each other, and each is
judged by its own text; other columns pass through.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcost.llm.exchange import (Block, Places, bases, covered, in_row, joined_ids, matched_places, placed_rows, shards_for, spread,
                                    told_apart, with_places)
from claimcost.llm.scratch import texts

WINDOW, BLOCK = 13, 7
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Random weights of byte values, and two bases for the places in a word.
_WEIGHTS = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def word_ids(text: np.ndarray, base: int = _BASES[0]) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a byte string start, and an identifier of each word."""
    inside = ~_SPACE[text]
    start = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(start):
        return start, np.zeros(0, np.uint64)
    used = np.flatnonzero(inside)
    lengths = np.diff(np.searchsorted(used, start), append=len(used))
    first = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(int(lengths.max()), base, np.uint64), dtype=np.uint64)
    place = np.arange(len(used)) - np.repeat(first, lengths)
    ids = np.add.reduceat(_WEIGHTS[text[used]] * powers[place], first)
    return start, joined_ids(ids, lengths.astype(np.uint64))


class Words:
    """The words of a block of documents as one sequence."""

    def __init__(self, rows: list[dict], base: int = _BASES[0]):
        self.text = np.frombuffer(b" ".join(row["text"] for row in rows) + b" ", np.uint8)
        begins = np.cumsum([0] + [len(row["text"]) + 1 for row in rows])
        start, self.ids = word_ids(self.text, base)
        first = np.searchsorted(start, begins)  # each document's first word
        self.first, self.count = first[:-1], np.diff(first)
        self.owner = np.repeat(np.arange(len(rows)), self.count)
        self.place = np.arange(len(start)) - self.first[self.owner]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Places where a window of 7 or 13 words of one document starts, and the windows' identifiers."""
        ids, width = self.ids, 1
        while 2 * width <= size:
            ids, width = joined_ids(ids[:-width], ids[width:]) if len(ids) > width else ids[:0], 2 * width
        rest = size - width
        ids = joined_ids(ids[:-rest], ids[rest:]) if len(ids) > rest else ids[:0]
        fits = np.flatnonzero(self.place[:len(ids)] + size <= self.count[self.owner[:len(ids)]])
        return fits, spread(ids[fits])


def probe_blocks(block: Block, rows: list[dict]) -> None:
    """Index the non-overlapping blocks and probe with every other window."""
    words = Words(rows)
    at, ids = words.windows(BLOCK)
    reference = words.place[at] % BLOCK == 0
    docs = np.array([row["doc_id"] for row in rows], np.int64)
    own = at[reference]
    key = ids[reference]
    block.shared(Places(key, key, docs[words.owner[own]], words.place[own] + bases(rows)[words.owner[own]], np.full(len(own), BLOCK)), ids[~reference])


def extend_hits(block: Block, rows: list[dict]) -> None:
    """Ask for every full window around the blocks that were hit."""
    words, again = Words(rows), Words(rows, _BASES[1])
    at, ids = words.windows(WINDOW)
    checks = again.windows(WINDOW)[1] >> np.uint64(32)  # 96 bits in all
    near = np.zeros(len(words.place) + WINDOW, np.int64)
    for first, row in zip(words.first, rows, strict=True):
        hits, = in_row(row, row["near"])
        np.add.at(near, first + np.maximum(hits + BLOCK - WINDOW, 0), 1)
        np.add.at(near, first + hits + 1, -1)
    chosen = np.cumsum(near)[at] > 0
    docs = np.array([row["doc_id"] for row in rows], np.int64)
    at = at[chosen]
    block.later(Places(ids[chosen], checks[chosen], docs[words.owner[at]], words.place[at] + bases(rows)[words.owner[at]], np.full(len(at), WINDOW)))


def digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


_RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string"


def _repeats(docs: DataFrame, shards: int) -> DataFrame:
    """Where the repeated windows of each document start."""
    hits = matched_places(docs, probe_blocks, shards).select("doc_id", F.col("start").alias("near"))
    # The hits are small: hash them, and leave the texts unsorted.
    return matched_places(docs.join(hits.hint("shuffle_hash"), "doc_id"), extend_hits, shards).select("doc_id", "start")


def removal_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of words, how many of them go, and the SHA-256 of those that stay."""
    docs = texts(docs)
    known = told_apart(docs.filter(F.col("doc_id").isNotNull()))
    repeats = _repeats(known, shards_for(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in placed_rows(batch):
                words, removed = row["text"].split(), 0
                total = len(words)
                if row["start"] is not None:
                    gone = covered(in_row(row, row["start"])[0], WINDOW, total)
                    removed = int(gone.sum())
                    words = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
                rows.append((row["doc_id"], total, removed, digest(words)))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                                  names=["doc_id", "n_words", "n_removed", "kept_sha256"])

    return with_places(docs, known, repeats).mapInArrow(run, _RESULT)


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out of their texts; all other text stays as it is."""
    plain = texts(docs)
    known = told_apart(plain.filter(F.col("doc_id").isNotNull()))
    repeats = _repeats(known, shards_for(plain))
    cut, same = repeats.select(F.col("doc_id").alias("_id"), F.col("start").alias("_start")), F.col("doc_id") == F.col("_id")
    if "base" in known.columns:
        end = F.col("base") + F.octet_length("text")
        cut = known.join(repeats, "doc_id").select(
            F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"), F.transform(F.filter(
                "start", lambda x: x.between(F.col("base"), end)), lambda x: x - F.col("base")).alias("_start")).distinct()
        same &= F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("_hash")

    @F.pandas_udf("string")
    def shortened(text, start):
        out = []
        for own, places in zip(text, start, strict=True):
            if places is not None:
                raw = np.frombuffer((own or "").encode(), np.uint8)
                begins = word_ids(raw)[0]
                gone = covered(np.asarray(places, np.int64), WINDOW, len(begins))
                # A word goes together with the white space after it.
                lengths = np.diff(begins, append=len(raw))
                keep = np.concatenate([np.ones(begins[0] if len(begins) else len(raw), bool), np.repeat(~gone, lengths)])
                own = raw[keep].tobytes().decode()
            out.append(own)
        return pd.Series(out, dtype=object)

    joined = docs.join(cut.hint("shuffle_hash"), same, "left")
    text = F.when(F.col("_start").isNull(), F.col("text")).otherwise(shortened("text", "_start"))
    out = joined.withColumn("text", text).select(docs.columns)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out
