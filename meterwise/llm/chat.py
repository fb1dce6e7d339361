"""Chat formatting: conversations become marked text segments with loss flags.

A small state machine walks each conversation's roles and notes turns out of
order.  A declarative template gives the marks around each role's text.  Marks
inside texts are escaped, so formatted conversations can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

ESCAPE = "\\"
FORMATTED = "conv_id bigint, position bigint, segments array<struct<text: string, loss: boolean>>, in_order boolean"
DIGESTS = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, in_order boolean"
)


@dataclass(frozen=True)
class Template:
    """Marks around each role's text, the roles to learn from, and which role may follow which."""

    begin: str = "<s>"
    marks: dict[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("<<SYS>>\n", "\n<</SYS>>\n"),
            "user": ("[INST] ", " [/INST]"),
            "assistant": ("[ANSWER] ", "</s>"),
        }
    )
    other: tuple[str, str, str] = ("[ROLE] ", " [SAYS] ", " [/ROLE]")
    learnt: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(
        default_factory=lambda: {
            "": frozenset({"system", "user"}),
            "system": frozenset({"user"}),
            "user": frozenset({"assistant"}),
            "assistant": frozenset({"user"}),
        }
    )

    def controls(self) -> list[str]:
        """All strings that must not appear in an escaped text."""
        marks = [self.begin, *self.other, *(mark for pair in self.marks.values() for mark in pair)]
        return sorted({mark.strip() for mark in marks})


class ChatFormat:
    """Formats single turns by a template and reads them back."""

    def __init__(self, template: Template):
        self.template = template
        starts = "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in template.controls())
        self.unsafe = re.compile(f"{re.escape(ESCAPE)}|{starts}")

    def escape(self, text: str) -> str:
        """``text`` with an escape after the first character of each control string; escapes are doubled."""
        return self.unsafe.sub(lambda m: m[0] + ESCAPE, text)

    def unescape(self, text: str) -> str:
        return re.sub(r"(?s)\\(\\?)", r"\1", text)

    def segments(self, role: str, text: str, first: bool) -> list[dict]:
        """A turn as segments; only a learnt role's text itself counts for the loss."""
        if role in self.template.marks:
            before, after = self.template.marks[role]
        else:
            opening, says, after = self.template.other
            before = opening + self.escape(role) + says
        begin = self.template.begin if first else ""
        return [
            {"text": begin + before, "loss": False},
            {"text": self.escape(text), "loss": role in self.template.learnt},
            {"text": after, "loss": False},
        ]

    def role_of(self, before: str) -> str:
        """The role that an opening segment stands for."""
        before = before.removeprefix(self.template.begin)
        for role, (mark, _) in self.template.marks.items():
            if before == mark:
                return role
        opening, says, _ = self.template.other
        return self.unescape(before.removeprefix(opening).removesuffix(says))


def format_conversations(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text), each conversation ordered by turn.

    Returns conv_id, position, segments (text and loss flag) and in_order (no
    turn so far broke the template's order of roles); a conversation's rows lie
    together, in order.  Conversations out of order are formatted too.  NULL
    roles and texts count as empty; rows without a conv_id form one
    conversation; rows with the same turn follow each other by role, then text.
    Rows are read as a stream, so a conversation of any length takes little memory.
    """
    chat = ChatFormat(template or Template())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, position, state, in_order = object(), 0, "", True
        for batch in batches:
            out = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in range(3)), strict=True):
                role = role or ""
                if conv_id != current:
                    current, position, state, in_order = conv_id, 0, "", True
                in_order = in_order and role in chat.template.follows.get(state, ())
                segments = chat.segments(role, text or "", position == 0)
                out.append({"conv_id": conv_id, "position": position, "segments": segments, "in_order": in_order})
                position, state = position + 1, role
            segment = pa.struct([("text", pa.string()), ("loss", pa.bool_())])
            types = {"conv_id": pa.int64(), "position": pa.int64(), "segments": pa.list_(segment), "in_order": pa.bool_()}
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema(types.items()))

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, FORMATTED)


def read_conversations(formatted: DataFrame, template: Template | None = None) -> DataFrame:
    """Digests of each conversation, read back from the rows of ``format_conversations`` as it returns them.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed per
    turn), loss_chars and loss_sha256 (all text that counts for the loss),
    formatted_chars, and in_order for the whole conversation.
    """
    chat = ChatFormat(template or Template())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in DIGESTS.split(", ")]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
        schema = pa.schema(zip(names, types, strict=True))
        row = turns = loss = None

        def ended() -> list[dict]:
            return [row | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}] if row else []

        for batch in batches:
            out = []
            for turn in batch.to_pylist():
                if turn["position"] == 0:
                    out += ended()
                    row = {"conv_id": turn["conv_id"], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                before, body, _ = turn["segments"]
                text = chat.unescape(body["text"])
                turns.update(f"{chat.role_of(before['text'])}\n{text}\n".encode())
                if body["loss"]:
                    loss.update(text.encode())
                    row["loss_chars"] += len(text)
                row["n_turns"] += 1
                row["formatted_chars"] += sum(len(segment["text"]) for segment in turn["segments"])
                row["in_order"] = turn["in_order"]
            yield pa.RecordBatch.from_pylist(out, schema=schema)
        yield pa.RecordBatch.from_pylist(ended(), schema=schema)

    return formatted.mapInArrow(run, DIGESTS)
