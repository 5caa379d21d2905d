"""Grouping of spelling variants: words one letter apart, and the usual form of each.

The vocabulary is every word of the texts that is long and frequent enough.
Two words are near if one inserted, deleted or replaced letter separates them.
A word's form is its most frequent near word, if that is much more frequent;
following forms leads to the word that a group of variants stands for.

Bloom-guided neighbourhoods: every word's possible edits are generated as
numbers, without building strings, and looked up in Bloom filters of the
vocabulary, one per word length, of which every task has a copy.  An edit sets
and tests bits of a single 64-bit block, so a look-up reads memory once.  Only
edits that the filters know are spelled out and shuffled to a join with the
vocabulary, which removes what the filters took for words by mistake.

The filters have a fixed largest size.  A vocabulary that needs more is
searched in several passes, each with the filters of a share of its words.

Defined results: NULL and empty texts have no words; repeated rows count
repeatedly; of equally frequent near words the first in code-point order is
the form; no documents, no rows; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcost.llm.scratch import stored, texts

WORD = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS_PER_BLOCK = 2  # 32 bits of filter for each word
MAX_BLOCKS = 1 << 23  # 64 MB of filters at a time
_COUNTED = 300_000  # distinct words that a task counts before it passes them on
_EDITS = 1 << 21  # edits looked up at a time
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _letters(words: list[str]) -> np.ndarray:
    """The code points of words of one length, a row for each word."""
    return np.array(words, f"U{len(words[0])}").view(np.uint32).reshape(len(words), -1)


def _prefixes(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base, and every prefix as a number: the sum of its letters times the powers of their places."""
    powers = np.cumprod(np.append(np.uint64(1), np.full(letters.shape[1] - 1, _BASE)), dtype=np.uint64)
    return powers, np.cumsum(_mixed(letters.astype(np.uint64)) * powers, axis=1, dtype=np.uint64)


def _marks(words: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each word and its bits there, six at most."""
    x = _mixed(words)
    bits = np.zeros(len(x), np.uint64)
    for i in range(6):
        bits |= np.uint64(1) << (x >> np.uint64(6 * i) & np.uint64(63))
    return (x >> np.uint64(36)) * np.uint64(blocks) >> np.uint64(28), bits


def _by_length(words: list[str]) -> Iterator[np.ndarray]:
    """Places in a list of words, those of one length together."""
    lengths = np.array(list(map(len, words)), np.int64)
    order = np.argsort(lengths, kind="stable")
    yield from np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else ()


class Filters:
    """Bloom filters by word length, side by side in one array; one pass holds one share of the words."""

    def __init__(self, counts: dict[int, int], passes: int = 1):
        self.passes = passes
        sizes = {length: -(-n // (WORDS_PER_BLOCK * passes)) for length, n in sorted(counts.items())}
        ends = np.cumsum(list(sizes.values()), dtype=np.int64)
        self.places = {length: (int(end) - size, size) for (length, size), end in zip(sizes.items(), ends)}
        self.blocks = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)

    def marks(self, length: int, words: np.ndarray, which: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of the words belong to this pass, and the blocks and bits of those."""
        own = np.arange(len(words)) if self.passes == 1 else np.flatnonzero(
            _mixed(words ^ _BASE) % np.uint64(self.passes) == which)
        first, size = self.places[length]
        block, bits = _marks(words[own], size)
        return own, block.astype(np.int64) + first, bits

    def known(self, length: int, words: np.ndarray, which: int) -> np.ndarray:
        """Places of the words that may be in the vocabulary."""
        own, block, bits = self.marks(length, words, which)
        return own[self.blocks[block] & bits == bits]


def likely_neighbours(words: list[str], filters: Filters, alphabet: np.ndarray,
                      which: int = 0) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Edits of words that the filters know: the word's place in the list, and the edit.

    Letters are deleted, or replaced by a later one of the alphabet; the
    opposite edits are found from the other word.
    """
    codes = _mixed(alphabet.astype(np.uint64))
    for group in _by_length(words):
        length = len(words[group[0]])
        step = max(1, _EDITS // length // len(alphabet))
        for some in np.array_split(group, -(-len(group) // step)):
            letters = _letters([words[i] for i in some])
            powers, prefixes = _prefixes(letters)
            whole = prefixes[:, -1:]
            if length - 1 in filters.places:
                # Of equal letters in a row, deleting the last one is enough.
                last = np.append(letters[:, 1:] != letters[:, :-1], np.ones((len(some), 1), bool), axis=1)
                row, at = np.nonzero(last)
                before = np.where(at > 0, prefixes[row, at - 1], np.uint64(0))
                shorter = before + (whole[row, 0] - prefixes[row, at]) * _INVERSE
                hit = filters.known(length - 1, shorter, which)
                yield some[row[hit]], [words[some[r]][:i] + words[some[r]][i + 1:]
                                       for r, i in zip(row[hit].tolist(), at[hit].tolist())]
            # Places of all words in a row, so that very long words are taken piece by piece.
            flat = letters.ravel()
            for places in np.array_split(np.arange(len(flat)), -(-len(flat) * len(alphabet) // _EDITS)):
                row, at = places // length, places % length
                later = alphabet > flat[places, None]
                changed = whole[row] + (codes - _mixed(flat[places, None].astype(np.uint64))) * powers[at, None]
                place, letter = np.nonzero(later)
                hit = filters.known(length, changed[place, letter], which)
                place, letter = place[hit], letter[hit]
                yield some[row[place]], [words[some[r]][:i] + chr(c) + words[some[r]][i + 1:] for r, i, c in zip(
                    row[place].tolist(), at[place].tolist(), alphabet[letter].tolist())]


def vocabulary(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n``, its number of occurrences, for all words long and frequent enough."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def batch() -> pa.RecordBatch:
            return pa.record_batch({"word": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})

        for texts_ in batches:
            for text in texts_.column("text"):
                found.update(word for word in WORD.findall(text.as_py().translate(_LOWER)) if len(word) >= min_length)
                if len(found) >= _COUNTED:
                    yield batch()
                    found.clear()
        yield batch()

    return (texts(docs).select("text").mapInArrow(count, "word string, n long").groupBy("word")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _filters(words: DataFrame, counts: dict[int, int], passes: int, which: int) -> Filters:
    """The filters of one pass; their size, and so what reaches the driver, is bounded."""
    filters = Filters(counts, passes)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("word").to_pylist()
            for group in _by_length(own):
                numbers = _prefixes(_letters([own[i] for i in group]))[1][:, -1]
                _, block, bits = filters.marks(len(own[group[0]]), numbers, which)
                yield pa.record_batch({"block": pa.array(block), "bits": pa.array(bits.view(np.int64))})

    marked = words.select("word").mapInArrow(mark, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits"))
    table = marked.toArrow()
    filters.blocks[table["block"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return filters


def near_words(words: DataFrame, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """All pairs of words one letter apart, once: ``word``, ``n``, ``near`` and ``near_n``."""
    spark = words.sparkSession
    counts = {row["length"]: row["count"] for row in words.groupBy(F.length("word").alias("length")).count().collect()}
    alphabet = np.array(sorted(ord(row[0]) for row in words.select(
        F.explode(F.split("word", "")).alias("letter")).where("letter != ''").distinct().collect()), np.uint32)
    passes = max(1, -(-sum(counts.values()) // (WORDS_PER_BLOCK * max_blocks)))
    found = None
    for which in range(passes):
        filters = spark.sparkContext.broadcast(_filters(words, counts, passes, which))

        def probe(batches: Iterator[pa.RecordBatch], filters=filters, which=which) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = batch.column("word").to_pylist()
                for places, edits in likely_neighbours(own, filters.value, alphabet, which):
                    taken = batch.take(pa.array(places))
                    yield pa.record_batch([*taken.select(["word", "n"]).columns, pa.array(edits, pa.string())],
                                          names=["word", "n", "near"])

        own = words.select("word", "n").mapInArrow(probe, "word string, n long, near string")
        found = own if found is None else found.unionByName(own)
    return found.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near") \
        .select("word", "n", "near", "near_n")


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, factor: int = 10,
                      max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Every word with its ``form``, its ``root`` and how many near words it has.

    ``form`` is the most frequent near word if it occurs at least ``factor``
    times as often, else NULL; ``root`` is where following the forms ends.
    """
    words = stored(vocabulary(docs, min_length, min_count), "vocabulary")
    pairs = near_words(words, max_blocks)
    both = pairs.select(F.explode(F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
        .alias("p")).select("p.*")
    none = words.select("word", "n", F.lit(None).cast("string").alias("near"), F.lit(None).cast("long").alias("near_n"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("n"), "near")))
    grouped = both.unionByName(none).groupBy("word").agg(
        F.max("n").alias("n"), F.count("near").alias("n_near"), best.alias("best"))
    usual = -F.col("best.n") >= factor * F.col("n")
    judged = stored(grouped.select("word", "n", "n_near", F.when(usual, F.col("best.near")).alias("form"),
                                   F.when(usual, -F.col("best.n")).alias("form_n")), "variants")
    # A form is much more frequent than its word, so chains are short; each step doubles the distance covered.
    steps = stored(judged.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = steps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next")
        moved = stored(moved, "roots")
        if not moved.where(F.col("next").isNotNull()).head(1):
            break
        steps = moved.drop("next")
    return judged.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
