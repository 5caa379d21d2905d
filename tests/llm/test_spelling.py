"""Spelling variants against a comparison of all words with each other."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimcost.llm import spelling
from tests.llm.texts import documents, frame


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@settings(deadline=None, max_examples=150)
@given(st.sets(st.text("abzéÿ", min_size=1, max_size=5), min_size=1), st.integers(1, 3))
def test_all_neighbours_are_proposed(words, passes):
    words = sorted(words)
    alphabet = np.array(sorted({ord(c) for w in words for c in w}), np.uint32)
    counts = {n: sum(len(w) == n for w in words) for n in map(len, words)}
    found = []
    for which in range(passes):
        filters = spelling.Filters(counts, passes)
        for word in words:
            number = spelling._prefixes(spelling._letters([word]))[1][:, -1]
            _, block, bits = filters.marks(len(word), number, which)
            filters.blocks[block] |= bits
        for places, edits in spelling.likely_neighbours(words, filters, alphabet, which):
            found += [frozenset((words[i], edit)) for i, edit in zip(places, edits) if edit in words]
    wanted = {frozenset((a, b)) for a in words for b in words if one_edit(a, b)}
    assert len(found) == len(set(found)) and set(found) == wanted


def expected(texts):
    count = {}
    for text in texts:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for word in "".join(c if "a" <= c <= "z" or "À" <= c <= "ÿ" else " " for c in lower).split(" "):
            if len(word) >= 7:
                count[word] = count.get(word, 0) + 1
    count = {w: n for w, n in count.items() if n >= 2}
    near = {w: sorted((-count[v], v) for v in count if one_edit(w, v)) for w in count}
    form = {w: own[0][1] for w, own in near.items() if own and -own[0][0] >= 10 * count[w]}

    def root(word):
        while word in form:
            word = form[word]
        return word
    return {(w, form.get(w), root(w), n, len(near[w]), count.get(form.get(w))) for w, n in count.items()}


@pytest.mark.parametrize("max_blocks", [spelling.MAX_BLOCKS, 3])
def test_equals_comparison_of_all_words(spark, max_blocks):
    # Made-up text: a few words with random slips, chains of ever rarer forms, long words, capitals, other scripts.
    draw = random.Random(3)
    words = ["thinking", "Éternité", "mississippi", "straßenbahn", "aaaaaaaa", "abcdefgh" * 400]
    slip = lambda w, i: draw.choice([w[:i] + w[i + 1:], w[:i] + draw.choice("aéz") + w[i + 1:], w[:i] + "s" + w[i:]])
    texts = ["thinking " * 300 + "thinkins,thinkins " * 12 + "thinkios " * 2 + "Thinking мостмост thinking7thinkin thinkin"]
    for _ in range(60):
        chosen = [draw.choice(words) for _ in range(30)]
        texts.append(" ".join(slip(w, draw.randrange(9 if len(w) > 9 else len(w))) if draw.random() < .4 else w for w in chosen))
    rows = documents()
    texts += [None, "", "a b"]
    rows = rows.loc[rows.index.repeat(len(texts) // len(rows) + 1)].head(len(texts)).assign(text=texts)
    found = spelling.spelling_variants(frame(spark, rows), max_blocks=max_blocks).collect()
    assert len(found) == len(set(found)) and {tuple(row) for row in found} == expected(texts)


def test_no_documents(spark):
    assert spelling.spelling_variants(frame(spark, documents()).limit(0)).count() == 0
