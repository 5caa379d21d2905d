"""Alignment of two tokenizers against plain walks over both token lists."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from claimcost.llm import alignment, scratch
from tests.llm.texts import documents, frame

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@settings(deadline=None, max_examples=300)
@given(st.sets(st.integers(0, 60)), st.sets(st.integers(0, 60)), st.integers(1, 9))
def test_common_ends_in_any_pieces(a, b, piece):
    a, b = np.array(sorted(a), np.int64), np.array(sorted(b), np.int64)
    left, right = alignment.common_ends(a, b, piece)
    assert a[left].tolist() == b[right].tolist() == np.intersect1d(a, b).tolist()
    cut_a, cut_b = alignment.merge_path(a, b, piece)
    steps = np.diff(cut_a + cut_b)
    assert (steps[:-1] == piece).all() and (np.diff(cut_a) >= 0).all() and (np.diff(cut_b) >= 0).all()


def plain_groups(text):
    """Groups as lists of A and B ids, found by walking through both lists."""
    tokenizer, a_bytes = alignment.rank_bytes(alignment.rank_lines(RANKS))
    with open(PIECES, "rb") as file:
        model, b_bytes = alignment.piece_model(file.read())
    if not text:
        return []
    a, b = tokenizer.encode_ordinary(" " + text), model.encode(text)
    if b"".join(b_bytes[i] for i in b) != (" " + text).encode():
        return []
    groups, own, other, a_end, b_end, j = [], [], [], 0, 0, 0
    for token in a:
        own.append(token)
        a_end += len(a_bytes[token])
        while b_end < a_end:
            b_end += len(b_bytes[b[j]])
            other.append(b[j])
            j += 1
        if a_end == b_end:
            groups.append((own, other))
            own, other = [], []
    return groups


def test_equals_plain_walk(spark):
    rows = documents()
    # Made-up odd texts: special tokens spelled out, the space mark, long blanks, one long group, emoji.
    odd = ["<s> </s> <|endoftext|> <0x0A>", "a ▁ b", " " * 30_000 + "x", "\n" * 30_000, "€́" * 900, "🙂 ok 🙂", "\x00"]
    rows.loc[rows.index[-len(odd):], "text"] = odd
    groups = {doc_id: plain_groups(text) for doc_id, text in zip(rows["doc_id"], rows["text"])}
    count = Counter(pair for own in groups.values() for pair in {(a, b) for x, y in own for a in x for b in y})
    highest = defaultdict(int)
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)
    found = {row["doc_id"]: row for row in alignment.link_statistics(frame(spark, rows), RANKS, PIECES).collect()}
    assert len(found) == len(rows)
    for doc_id, own in groups.items():
        links = [(a, b) for x, y in own for a in x for b in y]
        notation = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in own)
        assert tuple(found[doc_id]) == (
            doc_id, sum(len(x) for x, _ in own), sum(len(y) for _, y in own), len(own), len(links),
            hashlib.sha256(notation.encode()).hexdigest() if own else "",
            sum(count[pair] == highest[pair[0]] for pair in links), sum(count[pair] for pair in links))
    aligned = {row["doc_id"]: row for row in alignment.aligned_documents(frame(spark, rows), RANKS, PIECES).collect()}
    for doc_id, own in groups.items():
        assert aligned[doc_id]["a_ids"] == [a for x, _ in own for a in x]
        assert aligned[doc_id]["b_sizes"] == [len(y) for _, y in own]


def test_no_documents_and_null_ids(spark):
    docs = frame(spark, documents())
    assert alignment.link_statistics(docs.limit(0), RANKS, PIECES).count() == 0
    assert alignment.link_statistics(docs.selectExpr("cast(null as long) as doc_id", "text"), RANKS, PIECES).count() == docs.count()


def test_no_stored_row_holds_a_whole_block(spark, monkeypatch):
    kept = []

    def stored(df, name, **options):
        kept.append(scratch.stored(df, name, **options))
        return kept[-1]

    monkeypatch.setattr(alignment, "stored", stored)
    docs = frame(spark, documents()).coalesce(1)
    assert alignment.link_statistics(docs, RANKS, PIECES).count() == docs.count()
    rows = [(len(row["link"]), len(row["pair"])) for row in kept[0].collect()]
    assert len(rows) == docs.count()
    assert max(pairs for _, pairs in rows) <= sum(pairs for _, pairs in rows) / len(rows) + 1
