"""Words and word-window hashes of many texts at once.

A word is a maximal run of bytes that are not separators.  All separators used
here are ASCII, and UTF-8 never uses ASCII bytes inside longer characters, so
splitting bytes equals splitting characters.

Hashes are polynomials modulo 2**64 over random byte codes, computed from
running sums, then scrambled.  They are 64 bits wide and the same in every
process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled in one go; a longer text forms a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class WordRule:
    """Which bytes separate words, and the hash code of every other byte."""

    separator: np.ndarray
    code: np.ndarray


def _rule(separators: bytes, fold_case: bool) -> WordRule:
    separator = np.zeros(256, dtype=bool)
    separator[list(separators)] = True
    code = np.random.default_rng(71).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold_case:
        code[ord("A"):ord("Z") + 1] = code[ord("a"):ord("z") + 1]
    return WordRule(separator, code)


_SPACES = b" \t\n\v\f\r"
# Runs between white space, as written or with A-Z folded to a-z.
SPACED = _rule(_SPACES, fold_case=False)
SPACED_FOLDED = _rule(_SPACES, fold_case=True)
# Runs of letters, digits and non-ASCII characters, with A-Z folded to a-z.
ALPHANUMERIC_FOLDED = _rule(
    bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True)

# Non-empty lines, treated as words.
LINES = _rule(b"\n", fold_case=False)


def scramble(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A bijective 64-bit mix; different salts give independent hashes."""
    x = x ^ np.uint64(salt * _BASE % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if n <= SLICE_BYTES + 1:
            _powers[base] = table
    return table


def _running_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(_BASE, len(values))[:len(values)], out=sums[1:])
    return sums


def _span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    shift = _power_table(_BASE_INVERSE, len(sums))
    return scramble((sums[ends] - sums[starts]) * shift[starts])


@dataclass
class Words:
    """The words of several texts, in order.

    ``first[d]:first[d + 1]`` are the words of text ``d``; word ``w`` is
    ``data[starts[w]:ends[w]]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def spans(self, starts: np.ndarray, ends: np.ndarray, salt: int = 0) -> np.ndarray:
        """Hashes of word runs ``starts[i]:ends[i]``."""
        words = scramble(self.hashes, salt) if salt else self.hashes
        return _span_hashes(_running_sums(words), starts, ends)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all runs of ``size`` words, and the offset of each text's
        first one; texts with fewer words have none."""
        counts = np.maximum(self.counts - size + 1, 0)
        offsets = np.concatenate([[0], np.cumsum(counts)])
        starts = np.arange(offsets[-1]) + np.repeat(self.first[:-1] - offsets[:-1], counts)
        return starts, offsets


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and each text's offset."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + n + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, rule: WordRule) -> Words:
    data, offsets = text_buffer(texts)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~rule.separator[data]
    begins = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    # A text's edge also ends a word.
    edges = offsets[1:-1]
    joined = edges[inside[edges] & inside[edges + 1]]
    begins[joined] = True
    stops[joined] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    hashes = _span_hashes(_running_sums(rule.code[data]), starts, ends)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def slice_bounds(texts: pa.Array, max_rows: int | None = None) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive slices with about SLICE_BYTES of text, and at most
    ``max_rows`` rows, each."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    for lo, hi in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)]):
        step = max_rows or max(hi - lo, 1)
        for start in range(lo, hi, step):
            yield start, min(start + step, hi)


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` with about SLICE_BYTES of text each."""
    for lo, hi in slice_bounds(batch.column(column)):
        yield batch.slice(lo, hi - lo)
