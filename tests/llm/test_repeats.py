"""Repeated passages and strings against plain scans of all windows."""

import hashlib
import random
from types import SimpleNamespace

import numpy as np
import pytest

from claimcost.llm import substring_dedup, suffix_dedup
from tests.llm.texts import documents, frame


def expected(rows, tokens, window, glue):
    parts = {doc_id: tokens(text or "") for doc_id, text in zip(rows["doc_id"], rows["text"])}
    first = {}
    for doc_id in sorted(parts):
        own = parts[doc_id]
        for i in range(len(own) - window + 1):
            first.setdefault(glue.join(own[i:i + window]), doc_id)
    out = {}
    for doc_id, own in parts.items():
        gone = [False] * len(own)
        for i in range(len(own) - window + 1):
            if first[glue.join(own[i:i + window])] < doc_id:
                gone[i:i + window] = [True] * window
        kept = glue.join(t for t, g in zip(own, gone) if not g)
        out[doc_id] = (len(own), sum(gone), hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("module, tokens, window, glue", [
    (substring_dedup, lambda text: text.encode().split(), 13, b" "),
    (suffix_dedup, lambda text: [bytes([b]) for b in text.encode()], 50, b"")])
def test_equals_plain_scan(spark, module, tokens, window, glue):
    rows = documents()
    found = module.removal_digests(frame(spark, rows)).collect()
    assert {r[0]: (r[1], r[2], r["kept_sha256"]) for r in found} == expected(rows, tokens, window, glue)


def test_slightly_changed_copies(spark):
    """Made-up prose with single letters changed, moved and repeated, so that runs agree in part only."""
    draw = random.Random(8)
    base = "".join(draw.choice("abcde fgh ijk") for _ in range(1500)) + "xyz " * 60
    rows = documents()
    texts = []
    for _ in range(len(rows)):
        own = list(base)
        for _ in range(draw.randrange(25)):
            own[draw.randrange(len(own))] = draw.choice(["", "q", "ab", " "])
        texts.append("".join(own)[draw.randrange(200):])
    rows["text"] = texts
    found = suffix_dedup.removal_digests(frame(spark, rows)).collect()
    assert {r[0]: (r[1], r[2], r["kept_sha256"]) for r in found} == expected(
        rows, lambda text: [bytes([b]) for b in text.encode()], 50, b"")


@pytest.mark.parametrize("module, count", [(substring_dedup, "n_words"), (suffix_dedup, "n_bytes")])
def test_rows_with_one_id_are_judged_by_their_own_text(spark, module, count):
    copied, unique = (" ".join(f"{letter}{i}" for i in range(90)) for letter in "ab")
    docs = spark.createDataFrame([(1, copied), (2, copied), (2, unique), (2, unique + " end"), (3, unique), (2, None)],
                                 "doc_id long, text string")
    removed = sorted((r["doc_id"], r[count], r["n_removed"]) for r in module.removal_digests(docs).collect())
    size = {1: 90, 2: 91} if count == "n_words" else {1: len(copied), 2: len(copied) + 4}
    assert removed == [(1, size[1], 0), (2, 0, 0), (2, size[1], 0), (2, size[1], size[1]), (2, size[2], 0), (3, size[1], size[1])]
    if module is substring_dedup:
        left = sorted((r["doc_id"], r["text"] or "") for r in module.without_repeats(docs).collect())
        assert left == sorted([(1, copied), (2, ""), (2, unique), (2, unique + " end"), (2, ""), (3, "")])


@pytest.mark.parametrize("module", [substring_dedup, suffix_dedup])
def test_empty_table_and_null_ids(spark, module):
    docs = frame(spark, documents())
    assert module.removal_digests(docs.limit(0)).count() == 0
    lost = module.removal_digests(docs.selectExpr("cast(null as long) as doc_id", "text"))
    assert {r["n_removed"] for r in lost.collect()} == {0}


def test_only_repeats_are_cut_from_texts(spark):
    rows = documents()
    docs = frame(spark, rows)
    removed = {r["doc_id"]: r["n_removed"] for r in substring_dedup.removal_digests(docs).collect()}
    out = substring_dedup.without_repeats(docs)
    assert out.columns == docs.columns
    for row in out.collect():
        was = rows.loc[rows["doc_id"] == row["doc_id"], "text"].iloc[0]
        if removed[row["doc_id"]]:
            assert len(row["text"].split()) == len(was.split()) - removed[row["doc_id"]]
        else:
            assert row["text"] == was


def test_an_open_string_has_one_bucket_wherever_its_open_place_begins():
    """Made-up prose; equal strings of two documents must meet in one bucket, however much around them is open."""
    draw = random.Random(3)
    text = "".join(draw.choice("abcde fgh ijk") for _ in range(3000)).encode()

    def buckets(begin):
        caught = []
        block = SimpleNamespace(open=caught.append)
        suffix_dedup.refine_parts(block, [{"doc_id": 1, "text": text, "start": np.array([begin]), "width": np.array([len(text) - begin]),
                                           "open": np.array([True])}])
        places = caught[0]
        return {start + i: key for key, start, width in zip(places.key, places.start, places.width) for i in range(width - 49)}

    whole = buckets(0)
    for begin in range(1, 400):
        assert all(whole[place] == key for place, key in buckets(begin).items())
