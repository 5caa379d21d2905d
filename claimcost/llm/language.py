"""Language of documents, also of those that mix several.

Every word gets a score in every known language from its letter triples and
from itself.  Scripts narrow the candidates first: a language that is never
written in a word's script is out.  A Viterbi pass over the words of a text
then finds the best labelling, in which every change of language costs a
penalty; its runs are the spans of mixed-language text, and the language with
the most letters is that of the document.

The model is counts of hashed features per language, of a fixed size, learned
from at most ``max_training_documents`` labelled documents.

Defined results: a NULL text or one without a letter is ``und`` with score 0,
and so is every text when there is nothing to learn from; ties go to the
language that sorts first; repeated rows are labelled alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimcost.llm.exchange import blocks
from claimcost.llm.scratch import texts
from claimcost.llm.substring_dedup import word_ids

UNKNOWN = "und"
FEATURES = 1 << 16
# First UTF-8 bytes of letters beyond ASCII, and the scripts they mostly belong to.
SCRIPT_BYTES = (
    (0xC3, 0xCD, "Latin"), (0xCE, 0xCF, "Greek"), (0xD0, 0xD3, "Cyrillic"), (0xD4, 0xD6, "Armenian"),
    (0xD7, 0xD7, "Hebrew"), (0xD8, 0xDF, "Arabic"), (0xE0, 0xE0, "Indic"), (0xE1, 0xE1, "Georgian"),
    (0xE3, 0xE3, "Kana"), (0xE4, 0xE9, "Han"), (0xEA, 0xED, "Hangul"))
SCRIPTS = ("Latin", *sorted({name for *_, name in SCRIPT_BYTES} - {"Latin"}))
_SCRIPT_OF = np.zeros(256, np.uint8)
for _first, _last, _name in SCRIPT_BYTES:
    _SCRIPT_OF[_first:_last + 1] = SCRIPTS.index(_name)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Scored:
    """The words of a block of lower-cased texts: features of their letters, their own feature, their script."""

    def __init__(self, rows: list[dict]):
        lowered = [row["text"].decode().lower().encode() for row in rows]
        text = np.frombuffer(b" " + b" ".join(lowered) + b"  ", np.uint8)
        begins = np.cumsum([1] + [len(own) + 1 for own in lowered])
        self.start, ids = word_ids(text)
        first = np.searchsorted(self.start, begins)
        self.first, self.count = first[:-1], np.diff(first)
        self.word = ((ids * _MULTIPLIER) >> np.uint64(48)).astype(np.int64)
        wide = text.astype(np.uint64)
        triples = wide[:-2] | wide[1:-1] << np.uint64(8) | wide[2:] << np.uint64(16)
        self.triple = ((triples * _MULTIPLIER) >> np.uint64(48)).astype(np.int64)
        if len(self.start):
            self.script = np.maximum.reduceat(_SCRIPT_OF[text], self.start).astype(np.int64)
            self.length = np.diff(self.start, append=len(text) - 1)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """For every word, the sum of the weights of its triples and of itself."""
        per_byte = weights[self.triple]
        return np.add.reduceat(per_byte, np.maximum(self.start - 1, 0)) + weights[self.word]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Feature counts per language of one task; scripts follow the hashed features."""
    counts: dict[str, np.ndarray] = {}
    for rows in blocks(batches):
        for language in {row["lang"] for row in rows}:
            own = Scored([row for row in rows if row["lang"] == language])
            if len(own.start):
                total = counts.setdefault(language, np.zeros(FEATURES + len(SCRIPTS), np.int64))
                total += np.bincount(np.concatenate([own.triple, own.word, FEATURES + own.script]), minlength=len(total))
    for language, total in counts.items():
        used = np.flatnonzero(total)
        yield pa.record_batch({"lang": pa.array([language] * len(used)), "feature": pa.array(used.astype(np.int32)),
                               "n": pa.array(total[used])})


def trained(docs: DataFrame, max_training_documents: int = 20_000) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, their log-likelihoods per feature, and whether they are written in each script.

    docs: text and lang.  Of a language with more documents than
    ``max_training_documents`` a sample of about that many is read, chosen by
    a hash of the id.
    """
    docs = texts(docs.filter("lang is not null and text is not null"), F.col("lang").cast("string").alias("lang"))
    large = {row["lang"]: max_training_documents / row["count"]
             for row in docs.groupBy("lang").count().filter(F.col("count") > max_training_documents).collect()}
    if large:
        share = F.coalesce(F.create_map(*[F.lit(x) for pair in large.items() for x in pair])[F.col("lang")], F.lit(1.0))
        docs = docs.filter(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000)) < share * 1_000_000)
    counts = (docs.mapInArrow(_counted, "lang string, feature int, n long").groupBy("lang", "feature")
              .agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), FEATURES + len(SCRIPTS)))
    for i, language in enumerate(languages):
        own = counts[counts["lang"] == language]
        table[i, own["feature"]] = own["n"]
    hashed, scripts = table[:, :FEATURES] + 0.1, table[:, FEATURES:]
    likelihood = np.log(hashed / hashed.sum(axis=1, keepdims=True)).astype(np.float32)
    written = scripts > 0.001 * scripts.sum(axis=1, keepdims=True)
    return languages, likelihood, written


def best_labels(scores: np.ndarray, first: np.ndarray, count: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels of all words, for many texts at a time.

    scores: languages x words.  Texts are sorted by length, so that step t
    works on the texts that still have a word t.
    """
    order = np.argsort(-count, kind="stable")
    first, count = first[order], count[order]
    steps = int(count[0]) if len(count) else 0
    active = np.searchsorted(-count, -np.arange(steps), side="left")  # texts longer than t
    labels = np.zeros(scores.shape[1], np.int64)
    came = np.zeros(scores.shape, np.min_scalar_type(len(scores)))
    value = np.zeros((scores.shape[0], len(count)))
    for t in range(steps):
        n = active[t]
        words = first[:n] + t
        held = value[:, :n]
        best = held.argmax(axis=0)
        switched = held[best, np.arange(n)] - penalty
        stays = held >= switched
        came[:, words] = np.where(stays, np.arange(len(held))[:, None], best)
        value[:, :n] = np.where(stays, held, switched) + scores[:, words]
    state = value.argmax(axis=0)
    for t in range(steps - 1, -1, -1):
        n = active[t]
        words = first[:n] + t
        labels[words] = state[:n]
        state[:n] = came[state[:n], words]
    return labels


def labelled(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray], penalty: float = 12.0) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (share of letters in that language) and ``spans``.

    spans lists ``language:first word:end word`` for every run of words.
    """
    languages, likelihood, written = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(batches):
            words = Scored(rows)
            out = [(row["doc_id"], UNKNOWN, 0.0, "") for row in rows]
            if len(words.start) and languages:
                scores = np.stack([words.sums(own) for own in likelihood])
                possible = written[:, words.script]
                scores[~possible & possible.any(axis=0)] -= 1000
                labels = best_labels(scores, words.first, words.count, penalty)
                for i, (row, first, count) in enumerate(zip(rows, words.first.tolist(), words.count.tolist())):
                    if count and any(map(str.isalpha, row["text"].decode())):
                        own = labels[first:first + count]
                        letters = np.bincount(own, words.length[first:first + count], len(languages))
                        best = int(letters.argmax())
                        cuts = np.flatnonzero(np.diff(own, prepend=-1, append=-1)).tolist()
                        spans = ",".join(f"{languages[own[a]]}:{a}:{b}" for a, b in zip(cuts, cuts[1:]))
                        out[i] = (row["doc_id"], languages[best], float(letters[best] / letters.sum()), spans)
            columns = zip(*out, strict=True)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.float64(), pa.string()))],
                                  names=["doc_id", "lang_pred", "score", "spans"])

    return texts(docs).mapInArrow(run, "doc_id long, lang_pred string, score double, spans string")


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the third that is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def predictions(docs: DataFrame) -> DataFrame:
    """Learn from two thirds of the labelled documents and label all; ``held_out`` marks the other third."""
    model = trained(docs.filter(~held_out(F.col("doc_id"))))
    return labelled(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "spans")
