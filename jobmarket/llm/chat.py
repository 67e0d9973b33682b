"""Conversations as training samples: one text, a loss mask and attachments.

A message is a list of typed parts.  A visitor flattens them in order: text is
written out, and an image, a piece of audio or a document leaves a placeholder in
the text, its reference, and the number of tokens that a model expands it to.

Turns are marked with control strings that begin with ``<|``.  Where a text holds
such a string, or one that a tokenizer may take for a special token, a backslash
goes behind its first character.  ``unescape`` takes it out again, so every text
can be read back exactly.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# What no text may contain as it is: "<|", "<s>", "<<SYS>>", "[INST]" and their
# closing forms, behind any number of backslashes.
_CONTROL = re.compile(r"([<\[]\\*)(?=\||/?s>|</?SYS>>|/?INST\])")
_ESCAPED = re.compile(r"([<\[]\\*)\\(?=\||/?s>|</?SYS>>|/?INST\])")
_TURN = re.compile(r"<\|start\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
_PLACEHOLDER = re.compile(r"<\|(\w+)\|>")

# A conversation continues in a further row once it has so many characters.
ROW_CHARS = 1 << 24

def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def text_parts(text: Column) -> Column:
    """The parts of a message that is plain text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text")))


@dataclass(frozen=True)
class PartFlattener:
    """Visits parts by type; each method returns the tokens that a part expands to.

    Images are cut into square patches of ``patch`` pixels.
    """

    patch: int = 28
    audio_tokens_a_second: float = 25.0
    page_tokens: int = 256

    def image(self, part: dict) -> int:
        sides = [math.ceil((part.get(side) or 0) / self.patch) for side in ("width", "height")]
        return max(sides[0] * sides[1], 1)

    def audio(self, part: dict) -> int:
        return max(math.ceil((part.get("seconds") or 0) * self.audio_tokens_a_second), 1)

    def document(self, part: dict) -> int:
        return max(part.get("pages") or 0, 1) * self.page_tokens

    def flatten(self, parts: list[dict] | None) -> Iterator[tuple[str, dict | None]]:
        """Formatted strings in order, each with the attachment that it stands for.

        Neighbouring texts are one text, so that no control string can arise
        where they meet.
        """
        present = [p for p in parts or [] if p is not None]
        for kind, run in groupby(present, key=lambda p: p.get("type") or "text"):
            if kind == "text":
                yield escape("".join(p.get("text") or "" for p in run)), None
                continue
            if kind not in ("image", "audio", "document"):
                raise ValueError(f"unknown type of message part: {kind!r}")
            for part in run:
                tokens = getattr(self, kind)(part)
                yield f"<|{kind}|>", {"type": kind, "ref": part.get("ref"), "tokens": tokens}


class _Sample:
    """One output row while its turns are added."""

    def __init__(self, keys: dict):
        self.keys, self.size = keys, 0
        self.text, self.spans, self.attachments = [], [], []

    def write(self, text: str) -> None:
        self.text.append(text)
        self.size += len(text)

    def add_turn(self, role: str | None, parts: Iterator[tuple[str, dict | None]],
                 learned: bool) -> None:
        self.write(f"<|start|>{escape(role or '')}<|text|>")
        for text, attachment in parts:
            if attachment:
                self.attachments.append(attachment)
            elif learned:
                self.spans.append({"start": self.size, "end": self.size + len(text)})
            self.write(text)
        self.write("<|end|>")

    def row(self) -> dict:
        return self.keys | {"text": "".join(self.text), "loss_spans": self.spans,
                            "attachments": self.attachments}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            yield from batch.slice(start, 1000).to_pylist()


def _in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Batches of rows with about ROW_CHARS of text, or fewer, each."""
    part, size = [], 0
    for row in rows:
        part.append(row)
        size += len(row.get("text", "")) + 1000
        if size >= ROW_CHARS:
            yield pa.RecordBatch.from_pylist(part, schema)
            part, size = [], 0
    if part:
        yield pa.RecordBatch.from_pylist(part, schema)


def _map_rows(df: DataFrame, id_col: str, convert, fields: str) -> DataFrame:
    """``convert`` applied to the rows of each partition; the id column keeps its type."""
    result = df.select(id_col).schema
    for name_and_type in T.StructType.fromDDL(fields):
        result = result.add(name_and_type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches(convert(_rows(batches)), to_arrow_schema(result))

    return df.mapInArrow(run, result)


def format_conversations(
    messages: DataFrame, parts: Column, id_col: str = "conv_id", turn_col: str = "turn",
    role_col: str = "role", learned_role: str = "assistant",
    flattener: PartFlattener = PartFlattener(), row_chars: int = ROW_CHARS,
) -> DataFrame:
    """One row per conversation: its text, what to learn of it, and its attachments.

    ``parts`` holds a message's parts: structs with type and text, and for
    attachments ref, width and height, seconds, or pages.  Turns stand in order,
    those without a number first and equal ones by role and content; a repeated row
    is a turn of its own.  A NULL role, text or list of parts is empty, a NULL part
    is left out, and messages without an id are one conversation.

    Turns are written as they are read, and a conversation longer than
    ``row_chars`` goes on in a further row, numbered by ``piece``, so memory is
    bounded by the longest message.  Pieces follow each other in one partition.

    Returns the id column, piece, text, loss_spans (start and end of every text
    that has ``learned_role``) and attachments, the n-th of which belongs to the
    n-th placeholder.
    """
    turns = messages.select(
        messages[id_col], messages[turn_col].alias("turn_no"),
        messages[role_col].cast("string").alias("said_by"), parts.alias("said"),
    ).repartition(id_col).sortWithinPartitions(id_col, "turn_no", "said_by", "said")

    def write(rows: Iterator[dict]) -> Iterator[dict]:
        for key, messages_of_key in groupby(rows, key=lambda row: row[id_col]):
            sample = _Sample({id_col: key, "piece": 0})
            for row in messages_of_key:
                if sample.size >= row_chars:
                    yield sample.row()
                    sample = _Sample({id_col: key, "piece": sample.keys["piece"] + 1})
                sample.add_turn(row["said_by"], flattener.flatten(row["said"]),
                                learned=row["said_by"] == learned_role)
            yield sample.row()

    return _map_rows(turns, id_col, write, """
        piece int, text string, loss_spans array<struct<start:int,end:int>>,
        attachments array<struct<type:string,ref:string,tokens:bigint>>""")


def read_turns(text: str) -> Iterator[tuple[str, list[tuple[str, str]]]]:
    """Role and parts of every turn in a formatted text: ("text", text) or the type
    of an attachment with an empty string."""
    for role, content in _TURN.findall(text):
        # Splitting gives texts and placeholder names in turn.
        found = _PLACEHOLDER.split(content)
        parts = [("text", unescape(t)) if i % 2 == 0 else (t, "") for i, t in enumerate(found)]
        yield unescape(role), [p for p in parts if p != ("text", "")]


def read_back(samples: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Per conversation, digests of what its formatted text says.

    ``samples`` is what ``format_conversations`` returns, pieces in order.

    Returns the id column, n_turns, turns_sha256 (role and text of every turn, each
    with a line break behind it), loss_chars and loss_sha256 (all learned text, end
    to end) and formatted_chars.
    """
    def read(rows: Iterator[dict]) -> Iterator[dict]:
        for key, pieces in groupby(rows, key=lambda row: row[id_col]):
            turns, learned = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = 0
            for piece in pieces:
                text = piece["text"]
                chars += len(text)
                for role, parts in read_turns(text):
                    n_turns += 1
                    said = "".join(value for _, value in parts)
                    turns.update(f"{role}\n{said}\n".encode())
                for span in piece["loss_spans"]:
                    said = unescape(text[span["start"]:span["end"]])
                    loss_chars += len(said)
                    learned.update(said.encode())
            yield {id_col: key, "n_turns": n_turns, "turns_sha256": turns.hexdigest(),
                   "loss_chars": loss_chars, "loss_sha256": learned.hexdigest(),
                   "formatted_chars": chars}

    return _map_rows(samples.select(id_col, "text", "loss_spans"), id_col, read, """
        n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
        formatted_chars long""")
