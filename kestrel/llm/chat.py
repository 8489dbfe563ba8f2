r"""Turns conversations into training text, with attachments as placeholders and a loss mask.

A turn is written as ``<turn>role``, a line break, its content and ``</turn>``. Its content is a list of
typed parts: a visitor writes texts as they are and an image, a recording or a document as a numbered
placeholder such as ``<image 0>``, and records what the placeholder stands for and how many tokens it
becomes. Control strings inside a text get a backslash after their ``<``, and one more if they have some
already, so any text can be read back exactly. Only what assistants write counts for the loss.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

#: One part of a turn. ``ref`` names an attachment's file.
PART = "struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
#: Side of the square of pixels that becomes one token, tokens per second of sound and per page.
PIXELS, PER_SECOND, PER_PAGE = 28, 25, 1000
#: A conversation longer than this many characters goes on in further rows, cut between turns.
BLOCK_CHARS = 1 << 24

_CONTROL = r"/?(?:turn|image|audio|document)\b"
_TO_ESCAPE = re.compile(rf"<(?=\\*{_CONTROL})")
_ESCAPED = re.compile(rf"<\\(?=\\*{_CONTROL})")
_TURN = re.compile(r"<turn>(.*?)\n(.*?)</turn>\n", re.DOTALL)
_PLACEHOLDER = re.compile(r"(<(?:image|audio|document) \d+>)")


def escaped(text: str) -> str:
    """``text`` with its control strings made harmless."""
    return _TO_ESCAPE.sub(r"<\\", text)


def unescaped(text: str) -> str:
    """The text that :func:`escaped` was given."""
    return _ESCAPED.sub("<", text)


@dataclass
class Block:
    """Formatted turns, and the visitor of their parts."""

    known: int = 0
    written: list[str] = field(default_factory=list)
    size: int = 0
    loss: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.written.append(text)
        self.size += len(text)

    def visit_turn(self, role: str | None, parts: list[dict | None]) -> None:
        self.write("<turn>" + escaped(role or "").replace("\\", "\\\\").replace("\n", "\\n") + "\n")
        for part in filter(None, parts):
            start = self.size
            getattr(self, f"visit_{part['kind']}", self.visit_unknown)(part)
            if role == "assistant" and part["kind"] == "text" and self.size > start:
                self.loss.append({"start": start, "end": self.size})
        self.write("</turn>\n")

    def visit_text(self, part: dict) -> None:
        self.write(escaped(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        self.attach(part, math.ceil((part["width"] or 0) / PIXELS) * math.ceil((part["height"] or 0) / PIXELS))

    def visit_audio(self, part: dict) -> None:
        self.attach(part, math.ceil((part["seconds"] or 0) * PER_SECOND))

    def visit_document(self, part: dict) -> None:
        self.attach(part, (part["pages"] or 0) * PER_PAGE)

    def visit_unknown(self, part: dict) -> None:
        raise ValueError(f"a part of a turn can't be of kind {part['kind']!r}")

    def attach(self, part: dict, tokens: int) -> None:
        number = self.known + len(self.attachments)
        self.attachments.append({"number": number, "kind": part["kind"], "ref": part["ref"], "position": self.size, "tokens": tokens})
        self.write(f"<{part['kind']} {number}>")


def text_part(text: Column) -> Column:
    """A turn that is one text, as a list of parts."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"))).cast(
        "array<struct<kind: string, text: string>>"
    )


def format_conversations(turns: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, and ``parts`` of type PART or ``text``), in order of ``turn``.

    One row per conversation: conv_id, ``block`` 0, ``n_turns``, ``text``, ``loss`` (the spans of what assistants
    write, in code points), ``attachments`` (number, kind, ref, position, tokens) and ``n_attached``, the tokens of
    all of them. A conversation of more than ``block_chars`` goes on in blocks 1, 2 and so on, which follow each
    other within a partition; their texts joined are the whole.

    Turns are sorted by Spark and written one after the other, so a task never holds more than a block. A null
    text or role is empty. Turns with the same number are ordered by role, then content, nulls first, and repeated
    ones stay. Turns without a conv_id form one conversation. Other columns are ignored.
    """
    if "parts" not in turns.columns:
        turns = turns.withColumn("parts", text_part(F.col("text")))
    attachment = "struct<number: int, kind: string, ref: string, position: bigint, tokens: bigint>"
    schema = (
        f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, block int, n_turns bigint, text string, "
        f"loss array<struct<start: bigint, end: bigint>>, attachments array<{attachment}>, n_attached bigint"
    )
    arrow = to_arrow_schema(turns.sparkSession.createDataFrame([], schema).schema)
    gaps = {"ref": None, "width": None, "height": None, "seconds": None, "pages": None}

    def row(conv_id, number: int, n_turns: int, block: Block) -> pa.RecordBatch:
        tokens = sum(a["tokens"] for a in block.attachments)
        values = [conv_id, number, n_turns, "".join(block.written), block.loss, block.attachments, tokens]
        return pa.RecordBatch.from_pylist([dict(zip(arrow.names, values))], arrow)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, own, number, n_turns, ready = Block(), None, 0, 0, []
        for batch in batches:
            for turn in batch.to_pylist():
                if n_turns and (turn["conv_id"] != own or block.size > block_chars):
                    ready.append(row(own, number, n_turns, block))
                    same = turn["conv_id"] == own
                    number = number + 1 if same else 0
                    block, n_turns = Block(block.known + len(block.attachments) if same else 0), 0
                own, n_turns = turn["conv_id"], n_turns + 1
                block.visit_turn(turn["role"], [part and gaps | part for part in turn["parts"] or []])
            if ready:
                yield from pa.Table.from_batches(ready).combine_chunks().to_batches()
                ready = []
        if n_turns:
            yield row(own, number, n_turns, block)

    ordered = turns.select("conv_id", "turn", "role", "parts").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "turn", "role", "parts").mapInArrow(write, schema)


def read_turns(text: str) -> Iterator[tuple[str, list[str]]]:
    """The turns of a formatted text: role, and its content with texts and placeholders apart."""
    for role, content in _TURN.findall(text):
        name = re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], role)
        parts = _PLACEHOLDER.split(content)
        yield unescaped(name), [part if i % 2 else unescaped(part) for i, part in enumerate(parts)]
