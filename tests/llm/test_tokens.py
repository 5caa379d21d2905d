"""Encoding, decoding and packing: exact round trips and complete sequences."""

import hashlib
import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from claimcost.llm import byte_pairs, packing
from claimcost.llm.scratch import stored
from tests.llm.texts import documents, frame

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
TOKENIZER = byte_pairs.encoding(byte_pairs.rank_lines(RANKS))


@settings(deadline=None, max_examples=200)
@given(st.text(st.sampled_from("ab é'sтд1 \n\t!世_"), max_size=80), st.integers(1, 20))
def test_parts_encode_like_the_whole(text, size):
    ids = byte_pairs.encode(TOKENIZER, text, size)
    assert ids.tolist() == TOKENIZER.encode_ordinary(text)
    assert byte_pairs.decode(TOKENIZER, ids) == text.encode()


def test_long_white_space():
    for run in (" ", "\n", "\r\n", "\u3000 "):
        for text in (f"a{run * 20_000}b c", run * 20_000, f"{run * 20_000}- x{run * 20_000}"):
            assert byte_pairs.encode(TOKENIZER, text).tolist() == TOKENIZER.encode_ordinary(text)
        text = "word " * 20_000 + run * 3_000_000 + "end"
        assert byte_pairs.decode(TOKENIZER, byte_pairs.encode(TOKENIZER, text)) == text.encode()


def test_digests(spark):
    rows = documents()
    found = {r[0]: r for r in byte_pairs.round_trip_digests(frame(spark, rows), RANKS).collect()}
    for doc_id, text in zip(rows["doc_id"], rows["text"]):
        ids = TOKENIZER.encode_ordinary(text or "")
        assert found[doc_id][1:] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                                     hashlib.sha256((text or "").encode()).hexdigest())


def test_every_piece_is_packed_once(spark):
    rows = documents()
    docs = frame(spark, rows)
    sequences = stored(packing.packed_sequences(docs, RANKS, capacity=256), "sequences")
    pieces = packing.piece_digests(sequences).toPandas().sort_values(["sequence_id", "offset"])
    ends = pieces.groupby("sequence_id")["length"].cumsum()
    assert (pieces["offset"] == ends - pieces["length"]).all() and ends.max() <= 256
    lengths = pieces.groupby("doc_id")["length"].sum()
    for doc_id, text in zip(rows["doc_id"], rows["text"]):
        assert lengths[doc_id] == len(TOKENIZER.encode_ordinary(text or "")) + 1
    assert pieces["sequence_id"].nunique() <= len(packing.best_fit(pieces["length"].to_numpy(), 256))
    assert packing.packed_sequences(docs.limit(0), RANKS).count() == 0
    # The sequences hold every document's ids.
    ids = {row["sequence_id"]: row["ids"] for row in sequences.collect()}
    found = {}
    for row in pieces.sort_values(["doc_id", "start"]).itertuples():
        own = ids[row.sequence_id][row.offset:row.offset + row.length]
        assert zlib.crc32(np.array(own, "<u4").tobytes()) == row.ids_crc32
        found.setdefault(row.doc_id, []).extend(own)
    for doc_id, text in zip(rows["doc_id"], rows["text"]):
        assert found[doc_id] == [*TOKENIZER.encode_ordinary(text or ""), packing.SEPARATOR_ID]
