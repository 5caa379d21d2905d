"""Alignment of two tokenizers' tokens over the same text.

A document is encoded by a byte-level BPE (A) and by a SentencePiece model (B),
which puts a space before the text; A gets the same space.  Both token
sequences then cover the same bytes.  Where a token of each ends at the same
byte, the text is cut into groups; tokens of one group are linked.  Links show
which token of one vocabulary stands for which of the other, for example to
carry embeddings or probabilities over.

Merge-path partitioning finds the groups: the end positions of both sides are
two sorted lists, and binary searches along diagonals cut their merge into
pieces of equal work, however unevenly the tokens lie.  Every piece finds by
itself in which B token each of its A tokens ends.  An end that two
neighbouring pieces share is found when the pieces are stitched together.

How many documents link an id pair is counted over the whole corpus: a block
of documents counts its own pairs first, the counts are added up by pair, and
every block gets back the totals of its own pairs only.

Defined results: NULL and empty texts, and texts that a tokenizer doesn't
reproduce byte by byte, have no tokens and no groups; repeated rows are aligned
and counted one by one; special tokens spelled out in a text are plain text;
no documents, no rows; other columns are ignored.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcost.llm.byte_pairs import PART_CHARS, encode, encoding, parts, rank_lines
from claimcost.llm.scratch import stored, texts

BLOCK_CHARS = 4_000_000
PIECE = 1 << 16  # merge steps in one piece
_CHUNK = 1 << 22  # links listed at a time
_SPACE_MARK = "▁"


@functools.lru_cache(maxsize=2)
def piece_model(content: bytes) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """A SentencePiece model and the bytes that each of its pieces stands for."""
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return model, [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace(_SPACE_MARK, " ").encode()
                   for i, piece in enumerate(pieces)]


@functools.lru_cache(maxsize=2)
def rank_bytes(ranks: bytes) -> tuple[tiktoken.Encoding, list[bytes]]:
    """A byte-level BPE and the bytes of each of its tokens."""
    tokenizer = encoding(ranks)
    known = {tokenizer._mergeable_ranks[token]: token for token in tokenizer._mergeable_ranks}
    return tokenizer, [known.get(i, b"") for i in range(max(known) + 1)]


def encode_pieces(model: sentencepiece.SentencePieceProcessor, text: str) -> np.ndarray:
    """The piece ids of a whole text; a long one is encoded part by part."""
    if len(text) <= PART_CHARS:
        return np.array(model.encode(text, num_threads=1), np.int64)
    # No piece continues over a space between two words, and every call puts the space back that a part lacks.
    cut = [part if i == 0 else part[1:] for i, part in enumerate(parts(text))]
    return np.concatenate([np.array(ids, np.int64) for ids in model.encode(cut, num_threads=1)])


def merge_path(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Cut the merge of two ascending lists into pieces of ``piece`` steps.

    Returns how many elements of each list lie before every cut, the outer
    ones included.  Of equal elements that of ``a`` comes first.
    """
    diagonal = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        # On the diagonal, a[middle] belongs before the cut if it is no larger than the last b before it.
        before = np.zeros(len(diagonal), bool)
        before[open_] = a[middle[open_]] <= b[diagonal[open_] - middle[open_] - 1]
        low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
    return low, diagonal - low


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The places in two strictly ascending lists of the elements that both have."""
    cut_a, cut_b = merge_path(a, b, piece)
    left, right = [], []
    for i0, i1, j0, j1 in zip(cut_a, cut_a[1:], cut_b, cut_b[1:]):
        own, other = a[i0:i1], b[j0:j1]
        overlap = np.searchsorted(other, own)  # the B token in which each A token ends
        inside = np.flatnonzero(overlap < len(other))
        same = inside[other[overlap[inside]] == own[inside]]
        left.append(i0 + same)
        right.append(j0 + overlap[same])
        # Stitching: the last A end of a piece may equal the first B end after it.
        if i1 > i0 and j1 < len(b) and b[j1] == a[i1 - 1]:
            left.append([i1 - 1])
            right.append([j1])
    return np.concatenate([[], *left]).astype(np.int64), np.concatenate([[], *right]).astype(np.int64)


def _digits(size: int) -> np.ndarray:
    """The decimal digits of all ids below ``size`` as rows of characters, padded with zero bytes."""
    width = len(str(size))
    return np.arange(size).astype(f"S{width}").view(np.uint8).reshape(size, width)


_NUMBERS = functools.lru_cache(maxsize=4)(_digits)


class Aligned:
    """The tokens of a block of texts and the groups that they form."""

    def __init__(self, values: list[str | None], ranks: bytes, pieces: bytes):
        tokenizer, a_bytes = rank_bytes(ranks)
        model, b_bytes = piece_model(pieces)
        self.sizes = len(a_bytes), len(b_bytes)
        a_ids, b_ids = [], []
        for text in values:
            a = b = np.zeros(0, np.int64)
            if text:
                b = encode_pieces(model, text)
                # A byte-level BPE always gives the text back; pieces may be normalized or unknown.
                if b"".join(map(b_bytes.__getitem__, b.tolist())) == b" " + text.encode():
                    a = encode(tokenizer, " " + text)
                else:
                    b = a
            a_ids.append(a)
            b_ids.append(b)
        self.n_a, self.n_b = np.array(list(map(len, a_ids)), np.int64), np.array(list(map(len, b_ids)), np.int64)
        none = [np.zeros(0, np.int64)]
        self.a, self.b = np.concatenate(none + a_ids).astype(np.int64), np.concatenate(none + b_ids).astype(np.int64)
        # All texts as one: the tokens of a text end together, so groups never cross texts.
        ends = [np.cumsum(np.array(list(map(len, table)), np.int64)[ids])
                for table, ids in ((a_bytes, self.a), (b_bytes, self.b))]
        self.a_last, self.b_last = common_ends(*ends)
        self.a_size, self.b_size = np.diff(self.a_last, prepend=-1), np.diff(self.b_last, prepend=-1)
        # Each text's first group, and one more.
        self.first = np.searchsorted(self.a_last, np.cumsum(np.append(0, self.n_a)))
        self.n_groups = np.diff(self.first)
        links = np.append(0, np.cumsum(self.a_size * self.b_size))
        self.n_links = links[self.first[1:]] - links[self.first[:-1]]

    def notation(self) -> list[bytes]:
        """Every text's groups as ``a1,a2|b1;a3|b2,b3``."""
        width = max(_NUMBERS(size).shape[1] for size in self.sizes)
        rows = np.zeros((len(self.a) + len(self.b), width + 1), np.uint8)
        rows[:, -1] = ord(",")
        at_a = np.arange(len(self.a)) + np.repeat(np.cumsum(self.b_size) - self.b_size, self.a_size)
        at_b = np.arange(len(self.b)) + np.repeat(np.cumsum(self.a_size), self.b_size)
        for at, ids, size in ((at_a, self.a, self.sizes[0]), (at_b, self.b, self.sizes[1])):
            numbers = _NUMBERS(size)
            rows[at, :numbers.shape[1]] = numbers[ids]
        rows[at_a[self.a_last], -1] = ord("|")
        rows[at_b[self.b_last], -1] = ord(";")
        ends = np.cumsum(self.n_a + self.n_b)
        rows[ends[self.n_a > 0] - 1, -1] = 0
        return [own[own != 0].tobytes() for own in np.split(rows, ends[:-1])]

    def _links(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Text, id pair and number of links; a text's pair may come several times."""
        owner = np.repeat(np.arange(len(self.n_groups)), self.n_groups)
        a_first, b_first = self.a_last - self.a_size + 1, self.b_last - self.b_size + 1
        count = self.a_size * self.b_size
        large = np.flatnonzero(count > 4096)
        small = np.flatnonzero(count <= 4096)
        step = np.cumsum(count[small]) // _CHUNK
        for own in np.split(small, np.flatnonzero(np.diff(step)) + 1):
            group = np.repeat(own, count[own])
            rank = np.arange(len(group)) - np.repeat(np.cumsum(count[own]) - count[own], count[own])
            pair = (self.a[a_first[group] + rank // self.b_size[group]] * self.sizes[1]
                    + self.b[b_first[group] + rank % self.b_size[group]])
            yield owner[group], pair, np.ones(len(pair), np.int64)
        for g in large.tolist():
            # Long groups repeat few ids: link each id once, with the product of how often both occur.
            a, a_times = np.unique(self.a[a_first[g]:self.a_last[g] + 1], return_counts=True)
            b, b_times = np.unique(self.b[b_first[g]:self.b_last[g] + 1], return_counts=True)
            for some in np.array_split(np.arange(len(a)), len(a) * len(b) // _CHUNK + 1):
                pair = (a[some, None] * self.sizes[1] + b).ravel()
                yield np.full(len(pair), owner[g]), pair, np.outer(a_times[some], b_times).ravel()

    def linked_pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, id pair and number of links, sorted by text, each pair once per text."""
        bits = int(self.sizes[0] * self.sizes[1]).bit_length()
        keys, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for owner, pair, count in self._links():
            key = owner << bits | pair
            if count.max(initial=1) == 1:
                key.sort()
            else:
                order = np.argsort(key)
                key, count = key[order], count[order]
            new = np.flatnonzero(np.diff(key, prepend=-1))
            keys.append(key[new])
            times.append(np.add.reduceat(count, new) if len(new) else count[:0])
        key, times = np.concatenate(keys), np.concatenate(times)
        if len(keys) > 2:
            order = np.argsort(key, kind="stable")
            key, times = key[order], times[order]
            new = np.flatnonzero(np.diff(key, prepend=-1))
            key, times = key[new], np.add.reduceat(times, new) if len(new) else times
        return key >> bits, key & ((1 << bits) - 1), times


def _blocks(batches: Iterator[pa.RecordBatch], size: int = BLOCK_CHARS) -> Iterator[tuple[list, list]]:
    """Ids and texts of a few megabytes of documents at a time."""
    ids, held, chars = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            ids.append(doc_id)
            held.append(text.as_py())
            chars += len(held[-1])
            if chars >= size:
                yield ids, held
                ids, held, chars = [], [], 0
    if ids:
        yield ids, held


def _model_file(path: str) -> bytes:
    """A model file's content; it has a fixed size of a few hundred kilobytes."""
    with open(path, "rb") as file:
        return file.read()


def aligned_documents(docs: DataFrame, rank_file: str, piece_file: str) -> DataFrame:
    """``doc_id``, the ids of both tokenizers, and how many tokens of each form every group."""
    ranks, pieces = rank_lines(rank_file), _model_file(piece_file)

    def split(column: np.ndarray, sizes: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.append(0, sizes)).astype(np.int32)),
                                        pa.array(column.astype(np.int32)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values in _blocks(batches):
            own = Aligned(values, ranks, pieces)
            yield pa.record_batch({
                "doc_id": pa.array(ids, pa.int64()), "a_ids": split(own.a, own.n_a), "b_ids": split(own.b, own.n_b),
                "a_sizes": split(own.a_size, own.n_groups), "b_sizes": split(own.b_size, own.n_groups)})

    return texts(docs).mapInArrow(
        run, "doc_id long, a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>")


# One row per document: which of its block's id pairs it links how often.  The block's id pairs themselves, with the
# number of documents that link them, are dealt out over the rows, so that no row holds a whole block.
_DOCUMENT = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
_ALIGNED = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
            "link array<int>, times array<long>, pair array<long>, documents array<int>")
_ROW_GROUP = 16 << 20  # Spark reads thousands of rows at once, but never more than a row group


def _lists(values: np.ndarray, first: np.ndarray, kind: pa.DataType) -> pa.Array:
    """One list per row; ``first`` has each row's first place in ``values``, and the end."""
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values, kind))


def link_statistics(docs: DataFrame, rank_file: str, piece_file: str) -> DataFrame:
    """Per document the sizes of its alignment, a digest of its groups, and how usual its links are in the corpus.

    ``n_best`` counts the links whose id pair is linked in more documents than
    any other pair of the same A id (or as many), ``count_sum`` adds up the
    number of documents over all links.
    """
    ranks, pieces = rank_lines(rank_file), _model_file(piece_file)
    b_size = len(piece_model(pieces)[1])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, (ids, values) in enumerate(_blocks(batches)):
            own = Aligned(values, ranks, pieces)
            digests = [hashlib.sha256(x).hexdigest() if x else "" for x in own.notation()]
            owner, pair, times = own.linked_pairs()
            known, place, documents = np.unique(pair, return_inverse=True, return_counts=True)
            block = np.full(len(ids), (TaskContext.get().partitionId() << 32) + n)
            linked = np.cumsum(np.append(0, np.bincount(owner, minlength=len(ids))))
            dealt = np.arange(len(ids) + 1) * len(known) // len(ids)
            yield pa.record_batch({
                "block": pa.array(block, pa.int64()), "doc_id": pa.array(ids, pa.int64()), "n_a": pa.array(own.n_a),
                "n_b": pa.array(own.n_b), "n_groups": pa.array(own.n_groups, pa.int64()),
                "n_links": pa.array(own.n_links, pa.int64()), "groups_sha256": pa.array(digests, pa.string()),
                "link": _lists(place, linked, pa.int32()), "times": _lists(times, linked, pa.int64()),
                "pair": _lists(known, dealt, pa.int64()), "documents": _lists(documents, dealt, pa.int32())})

    aligned = stored(texts(docs).mapInArrow(align, _ALIGNED), "aligned", **{"parquet.block.size": _ROW_GROUP})
    pairs = aligned.select("block", F.explode(F.arrays_zip("pair", "documents")).alias("p")).select("block", "p.*")
    totals = pairs.groupBy("pair").agg(F.sum("documents").alias("count"))
    a_id = F.floor(F.col("pair") / b_size)
    highest = totals.groupBy(a_id.alias("a_id")).agg(F.max("count").alias("highest"))
    judged = totals.withColumn("a_id", a_id).join(highest, "a_id").select(
        "pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    # A block has each pair once, so no pair is frequent here.
    answers = pairs.select(F.col("block").alias("asked_by"), "pair").join(judged, "pair")

    def add_up(rows: pa.Table, known: pa.Table) -> pa.Table:
        """The documents of one block, with the totals of its id pairs."""
        known = known.sort_by("pair")
        link, times = (rows.column(name).combine_chunks() for name in ("link", "times"))
        owner = np.repeat(np.arange(len(rows)), link.value_lengths().to_numpy())
        link, times = link.flatten().to_numpy(), times.flatten().to_numpy()
        sums = {}
        for name, column in (("n_best", "best"), ("count_sum", "count")):
            total = np.zeros(len(rows), np.int64)
            np.add.at(total, owner, times * known.column(column).to_numpy()[link].astype(np.int64))
            sums[name] = pa.array(total)
        return pa.table({name: rows.column(name) for name in _DOCUMENT} | sums)

    return (aligned.drop("pair", "documents").groupBy("block").cogroup(answers.groupBy("asked_by"))
            .applyInArrow(add_up, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                                  "n_best long, count_sum long"))
