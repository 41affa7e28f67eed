"""Conversations as training sequences that hold shared beginnings once.

Conversations that begin with the same turns form a prefix tree. A sequence
holds one tree, or a part of one, in depth-first order: the text of a turn
appears once, followed by everything that continues it. Each turn has a
position that counts from the start of its conversation, and the intervals of
the sequence that it may attend to, its own turn and the ones before it. So
every conversation is seen by the model as if it stood alone.

In sorted order, conversations with a common beginning are neighbours and the
tree needs no building: what a conversation shares with the one before it is
in the sequence already. The order is cut into sequences at SEQUENCE_CHARS,
where the shared beginning is repeated, so a beginning that very many
conversations share is spread over many sequences and tasks.

The template writes a turn as ``<|turn|>role<|text|>text<|end|>``. Inside roles
and texts, control strings of this and of other common templates get a
backslash after their first character, one more if they had some already,
which can be undone exactly.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"
#: Characters of a sequence; a longer conversation has a sequence of its own.
SEQUENCE_CHARS = 32_768

#: What follows the first character of a control string.
_TAIL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
_CONTROL = re.compile(rf"([<\[])(\\*){_TAIL}")
_ESCAPED = re.compile(rf"([<\[])\\(\\*){_TAIL}")
_FORMATTED = re.compile(rf"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)

_SPAN = "struct<start:int,end:int>"
_SEGMENT = f"struct<start:int,end:int,position:int,attends:array<{_SPAN}>,learned:{_SPAN}>"
SEQUENCE_SCHEMA = f"text string, segments array<{_SEGMENT}>, conversations array<struct<conv_id:bigint,segments:array<int>>>"


def escaped(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2", text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def formatted_turn(role: str, text: str) -> tuple[str, tuple[int, int] | None]:
    """A turn in the template, and the part of it that is learned, if any."""
    head, body = f"{TURN}{escaped(role)}{TEXT}", escaped(text)
    return f"{head}{body}{END}", (len(head), len(head) + len(body)) if role == LEARNED_ROLE else None


class _Sequence:
    """A sequence under construction, and the path from its root to the last turn."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.size = 0
        self.segments: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []

    def shared(self, turns: list[tuple[str, str]]) -> int:
        same = 0
        while same < min(len(turns), len(self.path)) and self.path[same][0] == turns[same]:
            same += 1
        return same

    def add(self, conv_id: int, turns: list[tuple[str, str]]) -> None:
        del self.path[self.shared(turns) :]
        for turn in turns[len(self.path) :]:
            text, learned = formatted_turn(*turn)
            above = self.segments[self.path[-1][1]] if self.path else {"attends": [], "position": 0, "start": 0, "end": 0}
            start, end = self.size, self.size + len(text)
            attends = [*above["attends"], {"start": start, "end": end}]
            if above["attends"] and above["end"] == start:
                attends[-2:] = [{"start": above["attends"][-1]["start"], "end": end}]
            self.segments.append(
                {
                    "start": start,
                    "end": end,
                    "position": above["position"] + above["end"] - above["start"],
                    "attends": attends,
                    "learned": learned and {"start": start + learned[0], "end": start + learned[1]},
                }
            )
            self.path.append((turn, len(self.segments) - 1))
            self.parts.append(text)
            self.size = end
        self.conversations.append({"conv_id": conv_id, "segments": [place for _, place in self.path]})

    def row(self) -> dict:
        return {"text": "".join(self.parts), "segments": self.segments, "conversations": self.conversations}


def format_conversations(turns: DataFrame) -> DataFrame:
    """Training sequences of all conversations.

    ``turns`` has ``conv_id`` (bigint), ``turn``, ``role`` and ``text``; other
    columns are ignored. The rows of a conversation are ordered by turn, nulls
    first, then by role and text; repeated rows are repeated turns. A null role
    or text is empty. Rows with a null conv_id form one conversation.

    A row is one sequence: its ``text``; its turns in ``segments``, each with
    ``start`` and ``end`` in the text, the ``position`` of its first character,
    the intervals it ``attends`` to (the last one ends with the turn itself,
    which sees its own characters up to each one) and the part that is
    ``learned``, null if none; and its ``conversations``, each with the places
    of its turns in ``segments``. All offsets count characters.
    """
    own = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(own)).alias("turns"))
        .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
        .withColumn("path", F.transform("turns", lambda t: F.xxhash64(t)))
    )

    kind = to_arrow_schema(StructType.fromDDL(SEQUENCE_SCHEMA))

    def build(batches):
        sequence = _Sequence()
        for batch in batches:
            for conv_id, talk in zip(batch.column("conv_id").to_pylist(), batch.column("turns").to_pylist()):
                talk = [(t["role"], t["text"]) for t in talk]
                new = sum(len(formatted_turn(*t)[0]) for t in talk[sequence.shared(talk) :])
                if sequence.conversations and sequence.size + new > SEQUENCE_CHARS:
                    yield pa.RecordBatch.from_pylist([sequence.row()], kind)
                    sequence = _Sequence()
                sequence.add(conv_id, talk)
        if sequence.conversations:
            yield pa.RecordBatch.from_pylist([sequence.row()], kind)

    return talks.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(build, SEQUENCE_SCHEMA)


def read_conversations(sequences: DataFrame) -> DataFrame:
    """The conversations of training sequences, taken from nothing but the sequences.

    Returns for each ``conv_id``, ``turns`` (array of role and text, as they
    were before formatting), ``learned`` (the learned texts in order) and
    ``formatted_chars``, the length of the conversation in the template.
    """
    schema = "conv_id bigint, turns array<struct<role:string,text:string>>, learned array<string>, formatted_chars bigint"
    kind = to_arrow_schema(StructType.fromDDL(schema))

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                found = []
                for talk in row["conversations"]:
                    own = [row["segments"][place] for place in talk["segments"]]
                    text = "".join(row["text"][s["start"] : s["end"]] for s in own)
                    masks = [s["learned"] for s in own if s["learned"]]
                    found.append(
                        {
                            "conv_id": talk["conv_id"],
                            "turns": [dict(zip(("role", "text"), map(unescaped, t))) for t in _FORMATTED.findall(text)],
                            "learned": [unescaped(row["text"][m["start"] : m["end"]]) for m in masks],
                            "formatted_chars": len(text),
                        }
                    )
                yield pa.RecordBatch.from_pylist(found, kind)

    return sequences.mapInArrow(read, schema)
