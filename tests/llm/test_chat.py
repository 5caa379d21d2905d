"""Formatted conversations against their source: every turn must come back."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimcost.llm import chat

PIECES = ["<|im_end|>", "<|im_start|>", "<\\|im_end|>", "<\\\\|im_start|>", "<", "|", "\\", "\n", "im_end|>", "n", "user", "é"]
made_up = st.lists(st.sampled_from(PIECES), max_size=6).map("".join)


@settings(deadline=None, max_examples=500)
@given(st.lists(st.tuples(made_up, made_up), max_size=4))
def test_every_turn_comes_back(turns):
    written = [chat.rendered(turn) for turn in turns]
    whole = "".join(text for text, _, _ in written)
    assert chat.parsed(whole) == turns
    assert whole.count(chat.START) == whole.count(chat.END) == len(turns)
    assert [chat.unescaped(text[start:end]) for text, start, end in written] == [text for _, text in turns]


def test_plain_text_stays_as_it_is():
    assert chat.rendered(("user", "a <| b |> \\n"))[0] == "<|im_start|>user\na <| b |> \\n<|im_end|>\n"
    assert chat.parsed("<|im_start|>user\nno end") is None


@pytest.mark.parametrize("part_chars", [60, chat.PART_CHARS])
def test_conversations(spark, part_chars):
    # Made-up conversations, one of them with most of the turns; NULLs and repeated turns among them.
    draw = random.Random(4)
    rows = [(0, t, draw.choice(["user", "assistant"]), draw.choice(PIECES) * 3) for t in range(900)]
    rows += [(draw.randrange(1, 60), draw.randrange(5), draw.choice(["user", "assistant", "a\nb"]), draw.choice(PIECES)) for _ in range(400)]
    rows += [(None, 1, "assistant", "x"), (None, None, None, None), (70, 0, "assistant", None), (71, None, "user", "<|im_end|>"),
             (72, 1, "assistant", "same"), (72, 1, "assistant", "same")]
    draw.shuffle(rows)
    given_rows = spark.createDataFrame([(*row, "clash") for row in rows], "conv_id long, turn int, role string, text string, part string")
    found = {row["conv_id"]: row for row in chat.read_back_digests(chat.formatted_conversations(given_rows, part_chars)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    groups = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (-1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        groups.setdefault(conv, []).append((role or "", text or ""))
    assert set(found) == set(groups)
    for conv, turns in groups.items():
        loss = "".join(text for role, text in turns if role == "assistant")
        row = found[conv]
        assert (row["n_turns"], row["turns_sha256"]) == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(loss), sha(loss))
        assert row["formatted_chars"] == sum(len(chat.rendered(turn)[0]) for turn in turns)
    assert chat.read_back_digests(chat.formatted_conversations(given_rows.limit(0))).count() == 0
