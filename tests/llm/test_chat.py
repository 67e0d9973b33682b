"""Chat samples read back exactly, whatever their messages hold."""

from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobmarket.llm import chat

# Made-up messages: control strings of common templates, alone and in pieces.
PIECES = ["<|", "|>", "<|end|>", "<|start|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>",
          "<</SYS>>", "<", "[", "\\", "|", "INST]", "s>", "\n", "ä", "😀", " ok "]


@given(st.lists(st.sampled_from(PIECES), max_size=12).map("".join))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    written = chat.escape(text)
    assert chat.unescape(written) == text
    assert not any(mark in written for mark in
                   ["<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"])


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_read_back(spark):
    rows = [
        (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "<|end|>\\<\\|"),
        (1, 2, "user", None), (1, 3, "assistant", ""), (1, 4, "assistant", "<|text|>"),
        (2, None, None, "no role"), (2, 5, "assistant", "again"), (2, 5, "assistant", "again"),
        (3, 0, "user|>", "only"), (None, 0, "user", "no id"), (4, 0, "assistant", "é" * 70_000),
    ]
    messages = spark.createDataFrame(
        [(*r, "x", 7) for r in rows],
        "conv_id int, turn long, role string, text string, said string, piece int")
    expected = {}
    for conv in {r[0] for r in rows}:
        turns = sorted([r for r in rows if r[0] == conv], key=lambda r: (r[1] is not None, r[1] or 0))
        learned = "".join(t or "" for _, _, role, t in turns if role == "assistant")
        said = "".join(f"{role or ''}\n{t or ''}\n" for _, _, role, t in turns)
        expected[conv] = (len(turns), sha(said), len(learned), sha(learned))
    for row_chars in (chat.ROW_CHARS, 20):
        samples = chat.format_conversations(
            messages, chat.text_parts(F.col("text")), row_chars=row_chars)
        got = {r.conv_id: tuple(r)[1:5] for r in chat.read_back(samples).collect()}
        assert got == expected
    assert samples.where("conv_id = 1").count() > 1
    assert chat.read_back(chat.format_conversations(
        messages.where("false"), chat.text_parts(F.col("text")))).count() == 0


def test_attachments_keep_their_place(spark):
    part = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
    said = [
        ("text", "<", None, None, None, None, None), ("text", "|image|>", None, None, None, None, None),
        ("image", None, "a.png", 57, 28, None, None), ("audio", None, "b.wav", None, None, 1.5, None),
        None, ("document", None, "c.pdf", None, None, None, 3), ("text", "end", None, None, None, None, None),
        ("image", None, None, None, None, None, None),
    ]
    messages = spark.createDataFrame([(1, 0, "assistant", said), (1, 1, "user", None)],
                                     f"conv_id long, turn int, role string, parts array<{part}>")
    sample = chat.format_conversations(messages, F.col("parts")).first()
    assert [tuple(a) for a in sample.attachments] == [
        ("image", "a.png", 3), ("audio", "b.wav", 38), ("document", "c.pdf", 768), ("image", None, 1)]
    assert list(chat.read_turns(sample.text)) == [
        ("assistant", [("text", "<|image|>"), ("image", ""), ("audio", ""), ("document", ""),
                       ("text", "end"), ("image", "")]),
        ("user", [])]
    assert [chat.unescape(sample.text[s.start:s.end]) for s in sample.loss_spans] == [
        "<|image|>", "end"]
