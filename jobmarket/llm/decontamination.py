"""Benchmark decontamination with suffix arrays over the training texts.

Every task builds a suffix array of the words in its shard of the corpus and
looks up each benchmark suffix in it by binary search.  Words that occur in no
benchmark item end every match, so the array holds only the suffixes that stay
inside the benchmark's vocabulary for a whole window.  Matches give the words
of a document that a benchmark item also has, and the longest verbatim match.

The benchmark is sent to the tasks in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.llm.rows import packed
from jobmarket.llm.words import ALPHANUMERIC_FOLDED, Words, slice_bounds, split_words

WINDOW_WORDS = 13
# A document is contaminated when at least one word in MAX_CLEAN is covered.
MAX_CLEAN = 20
# Benchmark text that a task holds at a time.
BLOCK_BYTES = 8 << 20


@dataclass(frozen=True)
class Block:
    """Windows of some benchmark items.

    ``windows[i]`` holds the word numbers of window ``i``, its length in
    ``lengths``, its item in ``items`` and its place in the block's text in
    ``places``.  Word number 0 stands for every word that no item has.
    """

    vocabulary: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    places: np.ndarray
    names: list[str | None]


def make_block(names: list[str | None], texts: list[str | None], window: int) -> Block:
    words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC_FOLDED)
    vocabulary = np.unique(words.hashes)
    numbers = np.concatenate([np.searchsorted(vocabulary, words.hashes) + 1, np.zeros(window, int)])
    counts = words.counts
    n_windows = np.where(counts > 0, np.maximum(counts - window + 1, 1), 0)
    items = np.repeat(np.arange(len(counts)), n_windows)
    ordinal = np.arange(len(items)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
    starts = words.first[items] + ordinal
    lengths = np.minimum(counts[items], window)
    windows = numbers[starts[:, None] + np.arange(window)]
    windows[np.arange(window) >= lengths[:, None]] = 0
    return Block(vocabulary, windows.astype(np.int32), lengths, items, starts + items, names)


def _number_words(words: Words, block: Block) -> np.ndarray:
    place = np.searchsorted(block.vocabulary, words.hashes)
    place[place == len(block.vocabulary)] = 0
    return np.where(block.vocabulary[place] == words.hashes, place + 1, 0).astype(np.int32)


def suffix_array(words: Words, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the shard's suffixes in word order, and their leading words.

    Only suffixes whose first words, as many as the shortest window has, all
    belong to the benchmark's vocabulary and to one text.
    """
    numbers = _number_words(words, block)
    stops = np.union1d(np.flatnonzero(numbers == 0), words.first[1:])
    runs = stops[np.searchsorted(stops, np.arange(len(numbers)), side="right")
                 - (numbers == 0)] if len(numbers) else np.zeros(0, int)
    # A text's end is also the next text's start, so look strictly beyond it.
    room = runs - np.arange(len(numbers))
    starts = np.flatnonzero((numbers > 0) & (room >= block.lengths.min()))
    depth = block.windows.shape[1]
    padded = np.concatenate([numbers, np.zeros(depth, np.int32)])
    heads = padded[starts[:, None] + np.arange(depth)]
    heads[np.arange(depth) >= room[starts][:, None]] = 0
    order = np.lexsort(heads.T[::-1])
    return starts[order], heads[order]


def _bisect(column: np.ndarray, values: np.ndarray, lo: np.ndarray, hi: np.ndarray,
            right: bool) -> np.ndarray:
    """First place in column[lo:hi] not below (or above, if right) each value."""
    lo, hi = lo.copy(), hi.copy()
    while (open_ := lo < hi).any():
        mid = (lo + hi) // 2
        probe = column[np.minimum(mid, len(column) - 1)]
        below = (probe <= values) if right else (probe < values)
        lo = np.where(open_ & below, mid + 1, lo)
        hi = np.where(open_ & ~below, mid, hi)
    return lo


def find_windows(words: Words, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """All places where a benchmark window occurs: (window, start word) pairs."""
    none = np.zeros(0, int)
    if not len(block.windows) or not len(words.hashes):
        return none, none
    starts, heads = suffix_array(words, block)
    if not len(starts):
        return none, none
    open_ = np.arange(len(block.windows))
    lo = np.zeros(len(open_), int)
    hi = np.full(len(open_), len(starts))
    found, firsts, lasts = [], [], []
    for depth in range(heads.shape[1] + 1):
        done = block.lengths[open_] == depth
        found.append(open_[done])
        firsts.append(lo[done])
        lasts.append(hi[done])
        open_, lo, hi = open_[~done], lo[~done], hi[~done]
        if not len(open_):
            break
        column, values = heads[:, depth], block.windows[open_, depth]
        left = _bisect(column, values, lo, hi, right=False)
        hi = _bisect(column, values, left, hi, right=True)
        alive = left < hi
        open_, lo, hi = open_[alive], left[alive], hi[alive]
    window, first, last = map(np.concatenate, (found, firsts, lasts))
    counts = last - first
    places = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    return np.repeat(window, counts), starts[places]


def _longest(window: np.ndarray, start: np.ndarray, block: Block) -> tuple[int, int]:
    """Words in, and first word of, the longest match: windows that follow each
    other in both the document and the item."""
    place = block.places[window]
    order = np.lexsort((place, start - place))
    place, start, length = place[order], start[order], block.lengths[window[order]]
    breaks = np.flatnonzero((np.diff(place) != 1) | (np.diff(start) != 1)) + 1
    first = np.concatenate([[0], breaks])
    last = np.concatenate([breaks, [len(place)]]) - 1
    words = start[last] + length[last] - start[first]
    best = words.argmax()
    return int(words[best]), int(start[first[best]])


_MATCH = ("n_words long, spans array<struct<first:long,last:long>>, items array<string>, "
          "longest long, longest_at long")


def _matches(texts: pa.Array, block: Block) -> list[dict]:
    words = split_words(texts, ALPHANUMERIC_FOLDED)
    rows = [{"n_words": int(n), "spans": [], "items": [], "longest": 0, "longest_at": None}
            for n in words.counts]
    window, start = find_windows(words, block)
    text = np.searchsorted(words.first, start, side="right") - 1
    for d in np.unique(text):
        mine = text == d
        w, s = window[mine], start[mine] - words.first[d]
        edges = np.zeros(words.counts[d] + 1, int)
        np.add.at(edges, s, 1)
        np.add.at(edges, s + block.lengths[w], -1)
        change = np.diff(np.concatenate([[0], (np.cumsum(edges) > 0).astype(int)]))
        names = {block.names[i] for i in np.unique(block.items[w])}
        longest, at = _longest(w, s, block)
        rows[d] |= {
            "spans": [{"first": int(a), "last": int(b)} for a, b in
                      zip(np.flatnonzero(change == 1), np.flatnonzero(change == -1))],
            "items": sorted(names - {None}), "longest": longest, "longest_at": at,
        }
    return rows


def _match_block(text: Column, block: Block) -> Column:
    @F.arrow_udf(_MATCH)
    def match(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([
            ("n_words", pa.int64()),
            ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
            ("items", pa.list_(pa.string())), ("longest", pa.int64()), ("longest_at", pa.int64()),
        ])
        for column in columns:
            rows = [row for lo, hi in slice_bounds(column)
                    for row in _matches(column.slice(lo, hi - lo), block)]
            yield pa.array(rows, kind)

    return match.asNondeterministic()(text)


def _covered(spans: Column) -> Column:
    """Number of words in the union of [first, last) spans."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        F.array_sort(spans), start,
        lambda done, span: F.struct(
            F.greatest(done["end"], span["last"]).alias("end"),
            (done["n"] + F.greatest(
                F.lit(0), span["last"] - F.greatest(done["end"], span["first"]))).alias("n")),
        lambda done: done["n"],
    )


def benchmark_blocks(
    benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text",
    window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES,
) -> list[Block]:
    """The benchmark cut into blocks of about ``block_bytes`` of text."""
    items = benchmark.select(
        F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, -(-size // block_bytes))
    blocks = []
    for number in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == number).collect()
        blocks.append(make_block([r.item for r in rows], [r.text for r in rows], window))
    return blocks


def match_benchmark(text: Column, blocks: list[Block]) -> Column:
    """Array with one match record per block for a text column."""
    return F.array(*[_match_block(text, block) for block in blocks])


def summarise_matches(matches: Column) -> dict[str, Column]:
    """Columns that sum up the records of all blocks.

    n_words, n_hit (words inside any matching window), items (sorted ids of the
    items with a matching window), longest_match (words) and longest_match_at (the
    number of its first word, from 0; the first of several as long), contaminated.
    """
    n_words = matches[0]["n_words"]
    n_hit = _covered(F.flatten(matches["spans"]))
    longest = F.array_max(F.transform(matches, lambda m: F.struct(
        m["longest"].alias("words"), (-m["longest_at"]).alias("before"))))
    return {
        "n_words": n_words,
        "n_hit": n_hit,
        "items": F.array_sort(F.array_distinct(F.flatten(matches["items"]))),
        "longest_match": longest["words"],
        "longest_match_at": -longest["before"],
        "contaminated": (n_hit > 0) & (MAX_CLEAN * n_hit >= n_words),
    }


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """One row per row of ``docs``: how much of it a benchmark item also has.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z taken
    as a-z.  A window is ``window`` words of an item in a row, or a whole item
    that has fewer.  NULL and blank texts have no words and match nothing; an
    item without an id matches but is not listed.

    Returns the id column, n_words, n_hit, items, longest_match, longest_match_at (NULL
    without a match) and contaminated.
    """
    blocks = benchmark_blocks(benchmark, window=window)
    matched = docs.select(
        F.col(id_col), match_benchmark(F.col(text_col), blocks).alias("matches"))
    columns = summarise_matches(F.col("matches"))
    return matched.select(id_col, *[c.alias(name) for name, c in columns.items()])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without contaminated documents, columns unchanged."""
    matches = match_benchmark(F.col(text_col), benchmark_blocks(benchmark))
    keep = ~summarise_matches(F.col("matches"))["contaminated"]
    return packed(docs, matches=matches).where(keep).select("row.*")
