"""Removal of multi-line chunks that occur in several places of a corpus.

A hash rolls over the hashes of neighbouring lines and chooses where chunks
start, so the same lines are cut the same way wherever they stand.  A chunk runs
to the next start and has at least two lines.  Chunks whose hashes repeat are
candidates; they are then joined on their text, byte for byte, and all but the
first are removed.

Most repeated blocks are short, and a block of two lines is found only if a chunk
starts at its first line.  Starts are therefore dense: one line in SKIPPED has none.
Where a start is missing beside a repeated chunk, the chunk is also compared with the
next line on that side, which finds the edges of longer blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.llm.rows import keyed_texts, original_id, small_side
from jobmarket.llm.words import LINES, Words, slices, split_words
from jobmarket.session import new_run_dir
from jobmarket.sources.tables import write_table

# Lines of the rolling window, and of a chunk at least.
WINDOW_LINES = 2
# One window in so many starts no chunk.
SKIPPED = 16


@dataclass(frozen=True)
class Chunks:
    """Runs of lines ``first[i]:last[i]`` of text ``text[i]``.

    ``skipped[l]`` tells whether line ``l`` and the next one start no chunk.
    """

    first: np.ndarray
    last: np.ndarray
    text: np.ndarray
    skipped: np.ndarray

    def chosen(self, rows: np.ndarray) -> Chunks:
        return Chunks(self.first[rows], self.last[rows], self.text[rows], self.skipped)


def cut_chunks(lines: Words) -> Chunks:
    """Chunks of all texts; a text's first line always starts one."""
    window, offsets = lines.windows(WINDOW_LINES)
    text = np.repeat(np.arange(len(lines.counts)), np.diff(offsets))
    rolling = lines.spans(window, window + WINDOW_LINES, salt=41)
    skipped = np.zeros(len(lines.starts) + 1, bool)
    skipped[window] = rolling % np.uint64(SKIPPED) == 0
    starts = ~skipped[window] | (window == lines.first[text])
    first, text = window[starts], text[starts]
    following = np.append(first[1:], len(lines.starts))
    last = np.maximum(np.minimum(following, lines.first[text + 1] - 1), first + WINDOW_LINES)
    return Chunks(first, last, text, skipped)


def with_edges(chunks: Chunks, lines: Words) -> Chunks:
    """The chunks, and again with the line before or after where that line and its
    neighbour in the chunk start none."""
    before = (chunks.first > lines.first[chunks.text]) & chunks.skipped[chunks.first - 1]
    after = (chunks.last < lines.first[chunks.text + 1]) & chunks.skipped[chunks.last - 1]
    return Chunks(
        np.concatenate([chunks.first, chunks.first[before] - 1, chunks.first[after]]),
        np.concatenate([chunks.last, chunks.last[before], chunks.last[after] + 1]),
        np.concatenate([chunks.text, chunks.text[before], chunks.text[after]]), chunks.skipped)


def _hashes(chunks: Chunks, lines: Words) -> np.ndarray:
    return lines.spans(chunks.first, chunks.last, salt=42).view(np.int64)


def _hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            lines = split_words(part.column("text"), LINES)
            chunks = cut_chunks(lines)
            text = pa.array(chunks.text)
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(text), part.column("text_key").take(text),
                 pa.array(_hashes(chunks, lines))],
                names=["id", "text_key", "chunk_hash"])


def _read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Text and place of every chunk whose hash the document lists."""
    for batch in batches:
        for part in slices(batch, "text"):
            lines = split_words(part.column("text"), LINES)
            chunks = cut_chunks(lines)
            listed = [set(x) for x in part.column("hashes").to_pylist()]
            chunks = with_edges(chunks.chosen(np.array(
                [h in listed[t] for h, t in zip(_hashes(chunks, lines).tolist(), chunks.text)],
                bool)), lines)
            data = lines.data.tobytes()
            # Empty lines between the others do not count.
            said = [b"\n".join(filter(None, data[a:b].split(b"\n"))).decode()
                    for a, b in zip(lines.starts[chunks.first], lines.ends[chunks.last - 1])]
            text = pa.array(chunks.text)
            begin = lines.first[chunks.text]
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(text), part.column("text_key").take(text),
                 pa.array(chunks.first - begin), pa.array(chunks.last - begin),
                 pa.array(said, pa.string())],
                names=["id", "text_key", "first", "last", "chunk"])


def find_repeated_chunks(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Chunks whose text also stands earlier: rows (id, text_key, spans).

    ``spans`` lists [first, last) positions among the text's non-empty lines.
    The chunk with the smallest id stays, within a document the first one.
    """
    run_dir = new_run_dir(docs.sparkSession, "line_dedup")
    texts = keyed_texts(docs, id_col, text_col)
    chunks = write_table(
        texts.mapInArrow(_hash_chunks, "id long, text_key long, chunk_hash long"),
        f"{run_dir}/chunks.parquet")
    repeated = chunks.groupBy("chunk_hash").agg(F.count("*").alias("n")).where("n > 1")
    listed = write_table(
        chunks.join(repeated, "chunk_hash").groupBy("id", "text_key").agg(
            F.collect_set("chunk_hash").alias("hashes")),
        f"{run_dir}/listed.parquet")

    occurrences = write_table(
        texts.join(small_side(listed, "hashes"), ["id", "text_key"]).mapInArrow(
            _read_chunks, "id long, text_key long, first long, last long, chunk string"),
        f"{run_dir}/occurrences.parquet")
    place = F.struct("id", "text_key", "first")
    earliest = occurrences.groupBy("chunk").agg(
        F.min(place).alias("earliest"), F.count("*").alias("n")).where("n > 1")
    return (
        occurrences.join(earliest, "chunk").where(place != F.col("earliest"))
        .groupBy("id", "text_key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    )


def cut_lines(text: Column, spans: Column) -> Column:
    """Struct (text, n_lines, n_removed) without the non-empty lines in ``spans``."""

    @F.arrow_udf("text string, n_lines long, n_removed long")
    def cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for column, cuts in columns:
            kept, n_lines, n_removed = [], [], []
            for value, ranges in zip(column.to_pylist(), cuts.to_pylist()):
                lines = value.split("\n")
                gone = {i for span in ranges or () for i in range(span["first"], span["last"])}
                filled = -1
                stays = []
                for line in lines:
                    filled += line != ""
                    if line == "" or filled not in gone:
                        stays.append(line)
                kept.append("\n".join(stays) if gone else value)
                n_lines.append(filled + 1)
                n_removed.append(len(gone))
            yield pa.StructArray.from_arrays(
                [pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()),
                 pa.array(n_removed, pa.int64())], names=["text", "n_lines", "n_removed"])

    return cut.asNondeterministic()(text, spans)


def remove_repeated_chunks(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs`` without the line chunks that stand earlier.

    A non-empty line goes if a chunk with it also stands at an earlier place: in a
    document with a smaller id, or further up in the same one.  Rows without an id
    are last.  So repeated blocks of two lines or more go, single lines stay, and the
    first occurrence of any line stays.  About one block of two lines in SKIPPED stays
    too, and rarely an edge of a longer one.
    Repeats of a whole row count as one document.  NULL counts as an empty
    text, which has no lines.  Empty lines stay where they are.

    Returns the id column, text, n_lines (non-empty lines) and n_removed.
    """
    run_dir = new_run_dir(docs.sparkSession, "line_dedup")
    spans = write_table(
        find_repeated_chunks(docs, id_col, text_col), f"{run_dir}/spans.parquet")
    joined = keyed_texts(docs, id_col, text_col).join(
        small_side(spans, "spans"), ["id", "text_key"], "left")
    return joined.select(
        original_id().alias(id_col), cut_lines(F.col("text"), F.col("spans")).alias("cut"),
    ).select(id_col, "cut.*")
