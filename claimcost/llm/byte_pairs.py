"""Byte-level BPE encoding and decoding with a local rank file.

Texts are encoded inside Spark tasks with tiktoken.  A long text is first cut
at safe boundaries: the split pattern always starts a new match at a space
between two word characters, so encoding the parts one by one gives the ids of
the whole text.  A very long run of white space, which the pattern's look-ahead
can't get through, is taken out and encoded as the single match that it is.

Defined results: a NULL or empty text has no tokens; repeated rows are encoded
alike; a stretch of text without any safe boundary is encoded in one call.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from claimcost.llm.scratch import texts

# How these vocabularies cut a text before merging bytes.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
PART_CHARS = 50_000
_SAFE = re.compile(r"(?<=\w) (?=\w)")
# Long runs of what the split pattern takes for white space.
_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def rank_lines(path: str) -> bytes:
    """The rank file, read once; it has a fixed size of about a megabyte."""
    with open(path, "rb") as file:
        return file.read()


@functools.lru_cache(maxsize=4)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content, built once per Python worker."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a text at the first safe boundary after every ``size`` characters."""
    start = 0
    while len(text) - start > size and (cut := _SAFE.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def _encode_prose(tokenizer: tiktoken.Encoding, text: str, size: int) -> list[np.ndarray]:
    return [np.array(tokenizer.encode_ordinary(part), np.uint32) for part in parts(text, size)]


def encode(tokenizer: tiktoken.Encoding, text: str, size: int = PART_CHARS) -> np.ndarray:
    """The ids of a whole text as unsigned 32-bit integers."""
    if len(text) <= size:
        return np.array(tokenizer.encode_ordinary(text), np.uint32)
    ids, start = [], 0
    for run in _BLANKS.finditer(text):
        ids += _encode_prose(tokenizer, text[start:run.start()], size)
        # The last blank before a word belongs to the word's match.
        start = run.end() - (run.end() < len(text))
        ids.append(np.array(tokenizer._encode_single_piece(text[run.start():start]), np.uint32))
    return np.concatenate(ids + _encode_prose(tokenizer, text[start:], size))


def decode(tokenizer: tiktoken.Encoding, ids: np.ndarray) -> bytes:
    """The raw bytes behind ids, also where they do not form whole characters."""
    return tokenizer.decode_bytes(ids.tolist())


def encoded_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id``, ``ids`` (array of 32-bit ids) and ``decoded`` (the bytes that the ids stand for)."""
    ranks = rank_lines(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(ranks)
        for batch in batches:
            ids = [encode(tokenizer, text) for text in batch.column("text").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.list_(pa.int32())),
                                   "decoded": pa.array([decode(tokenizer, x) for x in ids], pa.binary())})

    return texts(docs).mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def round_trip_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Per document the number of tokens and the SHA-256 of its ids and of the bytes decoded from them.

    The ids themselves stay in the task; they are hashed as little-endian
    unsigned 32-bit integers.
    """
    ranks = rank_lines(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(ranks)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = encode(tokenizer, text.as_py())
                rows.append((doc_id, len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                             hashlib.sha256(decode(tokenizer, ids)).hexdigest()))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            yield pa.record_batch([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                   pa.array(columns[2], pa.string()), pa.array(columns[3], pa.string())],
                                  names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return texts(docs).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
