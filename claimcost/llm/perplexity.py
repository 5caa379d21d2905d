"""Quality of documents by the perplexity of a language model trained on trusted text.

The model is an interpolated modified Kneser-Ney model of sequences of up to
five bytes, so no letter of any script is foreign to it.  Its counts cover all
trusted text and grow with it: they are tables, sharded by sequence, that are
never gathered anywhere.  Documents are dealt into blocks of bounded size.  A
block sends each different sequence once, with its count in the block's
trusted documents; the sums are the model's counts, and the finished numbers
are joined with the same rows and go back to the blocks that sent them.  The
texts themselves are moved once.

There are two models, each trained on one half of the documents and applied to
the other.  So no document is judged by a model that has seen it, and trusted
documents look as surprising as others of their kind.

A document is rejected if its perplexity lies outside the quantiles of trusted
documents of its language.  The fewer of them a language has, the more its
limits follow the spread that is usual in all languages, and the wider they
are (see ``limits``); this changes gradually, not at some number of documents.

Defined results: a NULL or empty text has no perplexity and is rejected; in a
language without trusted documents (a NULL language counts as one) nothing else
is rejected; a NULL ``doc_id`` is never trusted; repeated rows are judged alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimcost.llm.scratch import reading_tasks, stored, texts

ORDER = 5  # bytes in a sequence; seven fit a number
BLOCK_CHARS, CHUNK_BYTES = 32 << 20, 4 << 20
USUAL_CUTS = 0.5, 1.0, 1.5  # discounts of an order in which too few sequences are rare to work them out
UNSURE = 5.0  # how much wider, as a logarithm, the limits are with a single trusted document

# A sequence is a number: a one, then its bytes. Without the last byte it is the context, one order shorter.


def _ending(sequence, order: int):
    """The last ``order`` bytes of sequences, given as an array or a column."""
    low = (1 << 8 * order) - 1
    if isinstance(sequence, np.ndarray):
        return sequence & low | 1 << 8 * order
    return sequence.bitwiseAND(F.lit(low).cast("long")).bitwiseOR(F.lit(1 << 8 * order).cast("long"))


def sequences(text: bytes) -> np.ndarray:
    """For each byte of a text, the sequence that ends there; blanks precede the text."""
    symbols = np.frombuffer(b" " * (ORDER - 1) + text, np.uint8).astype(np.int64)
    out = np.ones(len(text), np.int64)
    for i in range(ORDER):
        out = out << 8 | symbols[i:i + len(text)]
    return out


def _dealt(docs: DataFrame, count: int) -> DataFrame:
    """``block``, ``doc_id``, ``lang`` and the compressed text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor()
        for batch in batches:
            packed = [pack.compress(text.as_py().encode()) for text in batch["text"]]
            yield pa.record_batch([batch["block"], batch["doc_id"], batch["lang"], pa.array(packed, pa.binary())],
                                  ["block", "doc_id", "lang", "packed"])

    own = texts(docs, F.col("lang").cast("string").alias("lang"))
    block = _block(F.coalesce("doc_id", F.xxhash64("text")), count)
    return own.select(block, "doc_id", "lang", "text").mapInArrow(run, "block int, doc_id long, lang string, packed binary")


def _block(doc_id, count: int):
    return F.pmod(F.xxhash64(doc_id), F.lit(count)).cast("int").alias("block")


def _opened(docs: pa.Table) -> Iterator[list[dict]]:
    """The documents of a block, a few megabytes of text at a time."""
    unpack = zstandard.ZstdDecompressor()
    rows, held = [], 0
    for doc_id, lang, packed in zip(docs["doc_id"], docs["lang"], docs["packed"]):
        rows.append({"doc_id": doc_id.as_py(), "lang": lang.as_py(), "text": unpack.decompress(packed.as_py())})
        held += len(rows[-1]["text"])
        if held >= CHUNK_BYTES:
            yield rows
            rows, held = [], 0
    if rows:
        yield rows


def _sent(docs: pa.Table, trusted: pa.Table) -> pa.Table:
    """Every different sequence of a block, of all orders, with the count of the longest in trusted documents."""
    good = set(trusted["doc_id"].to_pylist())
    seen, counted, counts = [np.ones(1, np.int64)], [], []
    for rows in _opened(docs):
        for wanted in (True, False):
            found = [sequences(row["text"]) for row in rows if (row["doc_id"] in good) == wanted]
            if found:
                own, n = np.unique(np.concatenate(found), return_counts=True)
                seen.append(own)
                if wanted:
                    counted.append(own)
                    counts.append(n)
    longest = np.unique(np.concatenate(seen[1:] or [np.zeros(0, np.int64)]))
    total = np.zeros(len(longest), np.int64)
    for own, n in zip(counted, counts):
        total[np.searchsorted(longest, own)] += n
    # Contexts are shorter sequences that the block has too, but for those at the beginning of a text.
    shorter = np.unique(np.concatenate([seen[0]] + [np.unique(part) for order in range(1, ORDER) for part in
                                                    (_ending(longest, order), _ending(longest >> 8, order))]))
    block = (docs if len(docs) else trusted)["block"][0].as_py()
    out = np.concatenate([longest, shorter])
    return pa.table({"block": pa.array(np.full(len(out), block, np.int32)), "sequence": out,
                     "n": np.concatenate([total, np.zeros(len(shorter), np.int64)])})


def kneser_ney(counts: DataFrame) -> DataFrame:
    """Turn counts of the longest sequences (``half``, ``sequence``, ``n``) into a model for each half.

    ``part`` is the discounted share of a sequence in its context; ``rest`` is
    the weight that a sequence, as a context, leaves to shorter ones.  Shorter
    sequences count the different bytes seen before them.
    """
    sequence = F.col("sequence")
    endings = F.explode(F.array(*[F.struct(
        F.lit(order).alias("order"), _ending(sequence, order).alias("sequence"), _ending(sequence, min(order + 1, ORDER)).alias("longer"),
        (F.col("n") if order == ORDER else F.lit(1).cast("long")).alias("n")) for order in range(1, ORDER + 1)]))
    every = (counts.select("half", endings.alias("of")).groupBy("half", "of.order", "of.sequence", "of.longer")
             .agg(F.max("of.n").alias("n")).groupBy("half", "order", "sequence").agg(F.sum("n").alias("n")))

    ones = every.groupBy("half", "order").agg(*[F.count(F.when(F.col("n") == i, 1)).alias(f"n{i}") for i in range(1, 5)])
    ones = ones.select("half", "order", *[F.nullif(F.col(f"n{i}"), F.lit(0)).alias(f"n{i}") for i in range(1, 5)])  # NULL: unusable
    share = F.col("n1") / (F.col("n1") + 2 * F.col("n2"))
    cut = [i - (i + 1) * share * F.col(f"n{i + 1}") / F.col(f"n{i}") for i in (1, 2, 3)]
    usable = (cut[0] > 0) & (cut[1] > 0) & (cut[2] > 0)
    cuts = ones.select("half", "order", *[F.when(F.coalesce(usable, F.lit(False)), own).otherwise(usual).alias(f"cut{i}")
                                          for i, (own, usual) in enumerate(zip(cut, USUAL_CUTS), 1)])

    context = Window.partitionBy("half", "context")  # at most 256 sequences
    discounted = (every.join(F.broadcast(cuts), ["half", "order"])  # two rows for each order
                  .select("half", "sequence", "n", F.shiftright("sequence", 8).alias("context"),
                          F.when(F.col("n") == 1, F.col("cut1")).when(F.col("n") == 2, F.col("cut2")).otherwise(F.col("cut3")).alias("cut"))
                  .withColumn("total", F.sum("n").over(context)).withColumn("left_over", F.sum("cut").over(context)))
    nothing = F.lit(None).cast("double")
    numbers = F.explode(F.array(
        F.struct(F.col("sequence"), ((F.col("n") - F.col("cut")) / F.col("total")).alias("part"), nothing.alias("rest")),
        F.struct(F.col("context").alias("sequence"), nothing.alias("part"), (F.col("left_over") / F.col("total")).alias("rest"))))
    return (discounted.select("half", numbers.alias("of")).select("half", "of.*")
            .groupBy("half", "sequence").agg(F.max("part").alias("part"), F.max("rest").alias("rest")))


def chances(longest: np.ndarray, known: np.ndarray, part: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """The chance of the last byte of each sequence after the others; ``known`` sequences are in order."""

    def looked_up(wanted: np.ndarray, values: np.ndarray, otherwise: float) -> np.ndarray:
        if not len(known):
            return np.full(len(wanted), otherwise)
        at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
        return np.where((known[at] == wanted) & ~np.isnan(values[at]), values[at], otherwise)

    chance = np.full(len(longest), 1 / 256)
    for order in range(1, ORDER + 1):
        own = _ending(longest, order)
        chance = looked_up(own, part, 0.0) + looked_up(own >> 8, rest, 1.0) * chance
    return np.maximum(chance, 1e-12)


def _scored(docs: pa.Table, numbers: pa.Table) -> pa.Table:
    """The perplexity per byte of each document of a block."""
    numbers = numbers.sort_by("sequence")
    known, part, rest = (numbers[name].to_numpy() for name in ("sequence", "part", "rest"))
    ids, languages, found = [], [], []
    for rows in _opened(docs):
        lengths = np.array([len(row["text"]) for row in rows])
        longest, place = np.unique(np.concatenate([sequences(row["text"]) for row in rows]), return_inverse=True)
        bits = np.bincount(np.repeat(np.arange(len(rows)), lengths), -np.log2(chances(longest, known, part, rest))[place], len(rows))
        found += [float(2 ** (b / n)) if n else None for b, n in zip(bits, lengths)]
        ids += [row["doc_id"] for row in rows]
        languages += [row["lang"] for row in rows]
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "lang": pa.array(languages, pa.string()),
                     "perplexity": pa.array(found, pa.float64())})


def perplexities(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity`` of every document; ``trusted`` holds the ids to learn from."""
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    count = 2 * max(1, math.ceil(chars / BLOCK_CHARS / 2))  # blocks of even and of odd number are the two halves
    tasks = max(count, reading_tasks(docs))
    dealt = _dealt(docs, count).repartition(tasks, "block")
    good = trusted.select(_block(F.col("doc_id"), count), "doc_id")
    # One plan from here on, in which the dealt texts are moved once and read twice.
    sent = (dealt.groupBy("block").cogroup(good.groupBy("block")).applyInArrow(_sent, "block int, sequence long, n long")
            .withColumn("half", F.col("block") % 2).repartition(tasks, "sequence"))
    # What one half has counted serves the other.
    counts = sent.filter("n > 0").groupBy("sequence", (1 - F.col("half")).alias("half")).agg(F.sum("n").alias("n"))
    numbers = (sent.select("block", "half", "sequence").join(kneser_ney(counts).hint("shuffle_hash"), ["sequence", "half"])
               .select("block", "sequence", F.col("part").cast("float"), F.col("rest").cast("float")))
    return (dealt.groupBy("block").cogroup(numbers.groupBy("block"))
            .applyInArrow(_scored, "doc_id long, lang string, perplexity double"))


def limits(known: DataFrame, tail: float) -> DataFrame:
    """``of`` (a language), ``low`` and ``high``, from the perplexities of trusted documents.

    With n documents, a limit is the language's own quantile with weight
    n / (n + 1 / tail), and else the quantile of all languages' documents
    relative to the middle of their language.  It lies further out by a factor
    of exp(UNSURE / n), which vanishes as n grows.
    """
    known = known.select(F.col("lang").alias("of"), F.log("perplexity").alias("x"))
    quantiles = lambda column: [F.percentile_approx(column, share, 10_000).alias(name) for name, share in
                                (("own_low", tail), ("middle", 0.5), ("own_high", 1 - tail))]
    own = known.groupBy("of").agg(*quantiles("x"), F.count(F.lit(1)).alias("n"))
    relative = known.join(F.broadcast(own.select(F.col("of").alias("_of"), "middle")), F.col("of").eqNullSafe(F.col("_of")))
    usual = relative.select((F.col("x") - F.col("middle")).alias("x")).agg(
        F.percentile_approx("x", tail, 10_000).alias("below"), F.percentile_approx("x", 1 - tail, 10_000).alias("above"))
    weight = F.col("n") / (F.col("n") + 1 / tail)
    mixed = lambda own, usual: weight * F.col(own) + (1 - weight) * (F.col("middle") + F.col(usual))
    return own.join(F.broadcast(usual), F.lit(True)).select(  # one row
        "of", F.exp(mixed("own_low", "below") - UNSURE / F.col("n")).alias("low"),
        F.exp(mixed("own_high", "above") + UNSURE / F.col("n")).alias("high"))


def judged_documents(docs: DataFrame, labels: DataFrame, tail: float = 0.002) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity`` and ``kept``.

    Trusted are the documents labelled as good and not toxic.  ``tail`` is the
    share of them that lies outside the limits, on either side.
    """
    good = (labels.filter("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null")
            .select(F.col("doc_id").cast("long").alias("doc_id")).distinct())
    scores = stored(perplexities(docs, good), "perplexities")
    known = scores.join(good, "doc_id").filter("perplexity is not null")
    judged = scores.join(limits(known, tail), F.col("lang").eqNullSafe(F.col("of")), "left")
    inside = F.coalesce(F.col("perplexity").between(F.col("low"), F.col("high")), F.lit(True))
    return judged.select("doc_id", "lang", "perplexity", (F.col("perplexity").isNotNull() & inside).alias("kept"))
