"""Compression of vectors to short codes, one byte for each of their parts.

A vector is cut into parts, and every part is replaced by the number of the
nearest entry in a codebook of its position (product quantisation).  Components
are integers, so all sums and distances are exact and the codes do not depend on
how rows are spread over tasks.

Entries are searched in a geometric near-neighbour access tree (Brin, "Near
Neighbor Search in Large Metric Spaces").  A node keeps a few entries as split
points, and for each of them the range of its distances to the entries in every
subtree.  By the triangle inequality a query's distances to the split points rule
out subtrees that can hold nothing as near as the best entry so far.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.llm.rows import small_side
from jobmarket.session import new_run_dir
from jobmarket.sources.tables import table_path, write_table

SCALE = 256
# Squared distances of larger components would not fit into a long integer.
MAX_COMPONENT = 2**20
SPLITS = 8
_SLICE_ROWS = 8192
# Far more than the relative error of a few roots and sums.
_ROUNDING = 2.0**-44


def _squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - entries[None, :, :])**2).sum(axis=2)


class EntryTree:
    """Finds the nearest of some integer vectors, the first of several as near."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None):
        numbers = np.arange(len(entries)) if numbers is None else numbers
        splits = self._far_apart(entries)
        self.numbers, self.splits = numbers[splits], entries[splits]
        rest = np.setdiff1d(np.arange(len(entries)), splits)
        self.children: list[tuple[EntryTree, np.ndarray, np.ndarray]] = []
        distances = _squared_distances(entries[rest], self.splits)
        nearest = distances.argmin(axis=1) if len(rest) else rest
        for split in np.unique(nearest):
            inside = nearest == split
            ranges = np.sqrt(distances[inside])
            self.children.append((EntryTree(entries[rest[inside]], numbers[rest[inside]]),
                                  ranges.min(axis=0), ranges.max(axis=0)))

    @staticmethod
    def _far_apart(entries: np.ndarray) -> np.ndarray:
        """Ascending places of up to SPLITS entries, each far from those before it."""
        chosen = [0]
        gap = _squared_distances(entries, entries[:1])[:, 0]
        while len(chosen) < min(SPLITS, len(entries)):
            gap[chosen] = -1
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, _squared_distances(entries, entries[chosen[-1:]])[:, 0])
        return np.sort(chosen)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each point's nearest entry, and the squared distance to it."""
        number = np.full(len(points), np.iinfo(np.int64).max)
        squared = number.copy()
        self._search(points, np.arange(len(points)), number, squared)
        return number, squared

    def _search(self, points: np.ndarray, rows: np.ndarray, number: np.ndarray,
                squared: np.ndarray) -> None:
        distances = _squared_distances(points[rows], self.splits)
        first = distances.argmin(axis=1)
        found, at = distances[np.arange(len(rows)), first], self.numbers[first]
        # Integers decide, so equal distances are told from nearly equal ones.
        better = (found < squared[rows]) | ((found == squared[rows]) & (at < number[rows]))
        squared[rows[better]], number[rows[better]] = found[better], at[better]
        to_splits = np.sqrt(distances)
        for child, low, high in self.children:
            best = np.sqrt(squared[rows])
            least = np.maximum(low - to_splits, to_splits - high).max(axis=1)
            # A subtree goes only if all of it is farther away, rounding included:
            # one as near may hold an entry with a lower number.
            slack = _ROUNDING * (best + high.max() + to_splits.max(axis=1))
            open_ = least <= best + slack
            if open_.any():
                child._search(points, rows[open_], number, squared)


def _slices(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows with their vectors as an array of (row, part, position)."""
    for batch in batches:
        for start in range(0, batch.num_rows, _SLICE_ROWS):
            rows = batch.slice(start, _SLICE_ROWS)
            values = rows.column("vector").flatten().to_numpy().astype(np.int64)
            yield rows, values.reshape(rows.num_rows, parts, -1)


def _whole_vectors(vectors: DataFrame, vector: Column, parts: int) -> Column:
    """The integer components, NULL for a vector that cannot be coded."""
    wide = vector.cast("array<double>")
    usable = (F.size(wide) > 0) & (F.size(wide) % parts == 0) & F.forall(
        wide, lambda x: F.coalesce(F.abs(x) < MAX_COMPONENT, F.lit(False)))
    return F.when(usable, F.transform(wide, lambda x: F.floor(x * SCALE).cast("int")))


def fit_codebooks(kept: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks as an array of (part, entry, position) for ``kept(id, vector)``.

    They start from the vectors with the smallest ids.  Each round puts every entry
    in the middle of the parts nearest to it, rounded down; entries without any
    stay.  Only sums per entry leave the tasks.
    """
    first = kept.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    books = np.array([r.vector for r in first], np.int64).reshape(len(first), parts, -1)
    books = books.transpose(1, 0, 2).copy()
    size = books.shape[2]
    names = [f"sum{i}" for i in range(size)]

    for _ in range(rounds):
        def add_up(batches: Iterator[pa.RecordBatch], books=books) -> Iterator[pa.RecordBatch]:
            trees = [EntryTree(book) for book in books]
            sums = np.zeros((parts * len(first), size + 1), np.int64)
            for _, vectors in _slices(batches, parts):
                for part, tree in enumerate(trees):
                    slot = part * len(first) + tree.nearest(vectors[:, part])[0]
                    np.add.at(sums[:, 0], slot, 1)
                    np.add.at(sums[:, 1:], slot, vectors[:, part])
            used = np.flatnonzero(sums[:, 0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), *[pa.array(column) for column in sums[used].T]],
                names=["slot", "n", *names])

        sums = kept.select("vector").mapInArrow(
            add_up, ", ".join(f"{name} long" for name in ["slot", "n", *names]))
        books = books.copy()
        for row in sums.groupBy("slot").agg(*[F.sum(c).alias(c) for c in ["n", *names]]).collect():
            books[row.slot // len(first), row.slot % len(first)] = [row[c] // row.n for c in names]
    return books


def compress_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
    label_col: str = "label", parts: int = 16, entries: int = 64, rounds: int = 2,
) -> DataFrame:
    """One row per vector: its code, and what the code loses.

    Components are multiplied by SCALE and rounded down.  Vectors are left out that
    are NULL or empty, hold a missing, infinite or not-a-number component or one of
    MAX_COMPONENT or more in size, are not divisible into ``parts``, or differ in
    length from the one with the smallest id.  Of entries equally near, the first
    counts.  With fewer vectors than ``entries``, each is an entry.  Repeated rows
    are coded alike.

    Returns the id column, code (two hex digits for each part), error (squared
    distance between the vector and its code), label_error (the sum of errors over
    rows with the same label, those without one together) and codebooks_sha256.
    """
    run_dir = new_run_dir(vectors.sparkSession, "vector_codes")
    kept = write_table(
        vectors.select(
            vectors[id_col].alias("id"), vectors[label_col].alias("label"),
            _whole_vectors(vectors, vectors[vector_col], parts).alias("vector"),
        ).where(F.col("vector").isNotNull()), table_path(run_dir, "kept"))
    first = kept.orderBy(F.col("id").asc_nulls_last(), "vector").select(F.size("vector")).first()
    kept = kept.where(F.size("vector") == (first[0] if first else 0))
    # Without vectors there is nothing to code, whatever the codebooks hold.
    books = fit_codebooks(kept, parts, entries, rounds) if first else np.zeros((parts, 1, 1), int)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(book) for book in books]
        for rows, values in _slices(batches, parts):
            codes = np.zeros((len(values), parts), np.uint8)
            error = np.zeros(len(values), np.int64)
            for part, tree in enumerate(trees):
                codes[:, part], squared = tree.nearest(values[:, part])
                error += squared
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), rows.column("label"),
                 pa.array([code.tobytes().hex() for code in codes], pa.string()), pa.array(error)],
                names=["id", "label", "code", "error"])

    types = {f.name: f.dataType.simpleString() for f in kept.schema}
    coded = write_table(
        kept.mapInArrow(encode, f"id {types['id']}, label {types['label']}, code string, error long")
        .withColumn("label", F.struct("label")), table_path(run_dir, "coded"))
    labels = write_table(coded.groupBy("label").agg(F.sum("error").alias("label_error")),
                         table_path(run_dir, "labels"))
    return coded.join(small_side(labels), "label").select(
        F.col("id").alias(id_col), "code", "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))
