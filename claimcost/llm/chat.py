"""Chat formatting that can be read back exactly.

A turn is written as ``<|im_start|>role``, a line end, the text, ``<|im_end|>``
and a line end.  A deterministic parser reads the grammar of that template.
Every turn goes through a round trip: it is written as it is and parsed again,
and where role and text don't come back identical, because they spell out a
control string or look like an escape, they are written again with escapes,
which add one backslash to a control string (``<\\|im_end|>``).  The parser takes
one backslash away, so texts of any depth of escaping survive, and most texts
stay untouched.

Conversations are dealt out by ranges of (conversation, turn) and written in
parts of bounded length.  A conversation of any length is so spread over many
tasks; only its finished parts are read in one sequence where a digest asks
for that.

Defined results: a NULL text or role is empty; a NULL conversation id or turn
is a value of its own, first in order; repeated turns are all written, ordered
by role and text; no rows, no conversations; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
PART_CHARS = 1_000_000
_PLAIN = re.compile(r"<(\\*\|im_(?:start|end)\|>)")
_ESCAPED = re.compile(r"<\\(\\*\|im_(?:start|end)\|>)")
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
Turn = tuple[str, str]


def escaped(text: str) -> str:
    return _PLAIN.sub(r"<\\\1", text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"<\1", text)


def _escaped_role(role: str) -> str:
    return escaped(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescaped_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(role))


def parsed(formatted: str) -> list[Turn] | None:
    """The turns of a formatted text; None where it doesn't follow the grammar."""
    turns, at = [], 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        if not turn or any(control in part for control in (START, END) for part in turn.groups()):
            return None
        turns.append((_unescaped_role(turn[1]), unescaped(turn[2])))
        at = turn.end()
    return turns


def rendered(turn: Turn) -> tuple[str, int, int]:
    """A turn as written, and where its text starts and ends there."""
    role, text = turn
    for own_role, own_text in ((role, text), (role, escaped(text)), (_escaped_role(role), text),
                               (_escaped_role(role), escaped(text))):
        head = f"{START}{own_role}\n"
        written = f"{head}{own_text}{END}\n"
        if parsed(written) == [turn]:
            return written, len(head), len(head) + len(own_text)
    raise AssertionError("escaped turns are always read back")


_FORMATTED = "conv_id long, part long, whole boolean, text string, loss array<struct<start:int,end:int>>"


def formatted_conversations(turns: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """Formatted text with its loss mask.

    ``text`` in the order of ``part`` is the conversation; ``whole`` says that
    this row has all of it.  ``loss`` holds the places of the texts to learn.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    dealt = rows.repartitionByRange("conv_id", "turn", "role").sortWithinPartitions("conv_id", "turn", "role", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        conv_id, texts, loss, length, alone, first = None, [], [], 0, False, True

        def row(whole: bool) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, "part": part, "whole": whole, "text": "".join(texts), "loss": loss}], _SCHEMA)

        for batch in batches:
            for own, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if texts and (own != conv_id or length >= part_chars):
                    # The first and the last conversation of a task may go on in its neighbours.
                    yield row(alone and own != conv_id)
                    alone = own != conv_id
                    part, texts, loss, length = part + 1, [], [], 0
                conv_id = own
                written, start, end = rendered((role, text))
                if role == LEARNED_ROLE:
                    loss.append({"start": length + start, "end": length + end})
                texts.append(written)
                length += len(written)
        if texts:
            yield row(False)

    return dealt.mapInArrow(write, _FORMATTED)


_SCHEMA = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("whole", pa.bool_()), ("text", pa.string()),
                     ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
_COUNTS = ("n_turns", "loss_chars", "formatted_chars")
_READ = ("conv_id long, part long, n_turns long, loss_chars long, formatted_chars long, turns_sha256 string, "
         "loss_sha256 string, turns string, loss string")
_DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def read_back_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation what the parser and the loss mask give back, as counts and SHA-256 digests.

    Conversations within one part are finished where they are; the parts of
    others are put in sequence and hashed one after the other.
    """
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                own = parsed(row["text"])
                turns = "".join(f"{role}\n{text}\n" for role, text in own)
                loss = "".join(unescaped(row["text"][span["start"]:span["end"]]) for span in row["loss"])
                kept = ({"turns_sha256": sha(turns), "loss_sha256": sha(loss)} if row["whole"]
                        else {"turns": turns, "loss": loss})
                out.append({"conv_id": row["conv_id"], "part": row["part"], "n_turns": len(own), "loss_chars": len(loss),
                            "formatted_chars": len(row["text"])} | kept)
            yield pa.RecordBatch.from_pylist(out, _READ_SCHEMA)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, turns, loss = None, None, None

        def done() -> dict:
            return {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()} | held

        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if held and held["conv_id"] != row["conv_id"]:
                    out.append(done())
                    held = None
                if row["turns"] is None:
                    out.append(row)
                    continue
                if not held:
                    held, turns, loss = {"conv_id": row["conv_id"]} | dict.fromkeys(_COUNTS, 0), hashlib.sha256(), hashlib.sha256()
                for name in _COUNTS:
                    held[name] += row[name]
                turns.update(row["turns"].encode())
                loss.update(row["loss"].encode())
            yield pa.RecordBatch.from_pylist(out, _DIGEST_SCHEMA)
        if held:
            yield pa.RecordBatch.from_pylist([done()], _DIGEST_SCHEMA)

    return (formatted.mapInArrow(read, _READ).repartition("conv_id").sortWithinPartitions("conv_id", "part")
            .mapInArrow(finish, _DIGESTS))


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


_READ_SCHEMA, _DIGEST_SCHEMA = _arrow(_READ), _arrow(_DIGESTS)
