"""Near-duplicate grouping: fast similarity sketches, banding, exact checks.

A document is the set of its distinct word shingles.  Its sketch (Dahlgaard,
Knudsen and Thorup, "Fast Similarity Sketching") throws every shingle into one
of SKETCH bins and keeps each bin's smallest hash.  Bins still empty are filled
by further rounds with new hashes, and at last by one round per bin, so every
coordinate is filled whatever the set's size.

Documents that agree on a whole band of their sketches are candidates.  Linking
each one to its bucket's smallest member gives families: any two candidates are
in one family.  Inside a family the full shingle sets decide, but only sets that share
one of their rarest shingles are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.operators.components import connected_components
from jobmarket.llm.rows import (
    NO_ID,
    keyed_texts,
    original_id,
    packed,
    row_id,
    small_side,
    text_key,
)
from jobmarket.llm.words import SPACED_FOLDED, Words, scramble, slices, split_words
from jobmarket.session import new_run_dir
from jobmarket.sources.tables import write_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.75

# 32 bands of 4 coordinates: a pair at similarity 0.75 shares no band with a
# probability of about 5 in a million.
SKETCH = 128
BAND = 4
_BIN_SHIFT = np.uint64(64 - 7)
_EMPTY = np.uint64(2**64 - 1)

# Shingles that one task compares at a time; larger families are cut into
# blocks, and every pair of blocks is compared.
BLOCK_SHINGLES = 1_000_000

_PROFILE = "id long, text_key long, n_shingles long, set_a long, set_b long, bands array<long>"


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text with fewer than ``size`` words is one shingle of all of them; one
    without words has none.
    """
    starts, offsets = words.windows(size)
    hashes = words.spans(starts, starts + size)
    short = (words.counts > 0) & (words.counts < size)
    whole = words.spans(words.first[:-1], words.first[1:], salt=1)
    return [
        whole[d:d + 1] if short[d] else np.unique(hashes[offsets[d]:offsets[d + 1]])
        for d in range(len(short))
    ]


def sketch_sets(sets: list[np.ndarray]) -> np.ndarray:
    """One row of SKETCH coordinates per non-empty set."""
    n = len(sets)
    sketch = np.full(n * SKETCH, _EMPTY)
    shingles = np.concatenate(sets) if n else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    for step in range(2 * SKETCH):
        if not len(shingles):
            break
        value = scramble(shingles, salt=step + 1)
        if step < SKETCH:
            target = (value >> _BIN_SHIFT).astype(np.int64)
        else:
            target = step - SKETCH
        lowest = np.full(n * SKETCH, _EMPTY)
        np.minimum.at(lowest, owner * SKETCH + target, value)
        sketch = np.where(sketch == _EMPTY, lowest, sketch)
        unfilled = (sketch.reshape(n, SKETCH) == _EMPTY).any(axis=1)[owner]
        shingles, owner = shingles[unfilled], owner[unfilled]
    return sketch.reshape(n, SKETCH)


def _bands(sketches: np.ndarray) -> np.ndarray:
    parts = sketches.reshape(len(sketches), SKETCH // BAND, BAND)
    keys = np.broadcast_to(np.arange(SKETCH // BAND, dtype=np.uint64), parts.shape[:2])
    for i in range(BAND):
        keys = scramble(keys ^ parts[:, :, i], salt=7) + keys
    return keys.view(np.int64)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            sets = shingle_sets(split_words(part.column("text"), SPACED_FOLDED), SHINGLE_WORDS)
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            bands = _bands(sketch_sets([sets[i] for i in full]))
            offsets = np.concatenate([[0], np.cumsum(np.where(sizes > 0, bands.shape[1], 0))])
            # Two independent sums identify the set.
            marks = [np.array([scramble(s, salt).sum() for s in sets], dtype=np.uint64)
                     for salt in (300, 301)]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    part.column("text_key"),
                    pa.array(sizes, pa.int64()),
                    pa.array(marks[0].view(np.int64)),
                    pa.array(marks[1].view(np.int64)),
                    pa.ListArray.from_arrays(
                        pa.array(offsets, pa.int32()), pa.array(bands.ravel())),
                ],
                names=["id", "text_key", "n_shingles", "set_a", "set_b", "bands"],
            )


class SetIndex:
    """Finds the sets that may be similar enough to a given one.

    Shingles are ordered by how many sets have them.  Two similar sets share one of
    the first shingles of either, as many as may be missing from the other and one
    more.  Shingles of a page template come last, so pages that share only those are
    never compared.
    """

    def __init__(self, sets: list[np.ndarray], min_similarity: float):
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, number, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        order = np.lexsort((number, count[number], owner))
        number = number[order]
        place = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        first = sizes - np.ceil(min_similarity * sizes - 1e-9).astype(int) + 1
        used = (place < first[owner]) & (count[number] > 1)
        self.number, owner = number[used], owner[used]
        self.starts = np.searchsorted(owner, np.arange(len(sets) + 1))
        by_number = np.argsort(self.number, kind="stable")
        self.owners = owner[by_number]
        self.bounds = np.searchsorted(self.number[by_number], np.arange(len(count) + 1))

    def candidates(self, i: int) -> np.ndarray:
        """Sets that share one of the first shingles of set ``i``, itself included."""
        found = [self.owners[self.bounds[k]:self.bounds[k + 1]]
                 for k in self.number[self.starts[i]:self.starts[i + 1]]]
        return np.unique(np.concatenate(found)) if found else np.zeros(0, int)


def link_sets(ids: np.ndarray, sets: list[np.ndarray], min_similarity: float) -> np.ndarray:
    """Smallest id linked with each set, directly or through others.

    One set at a time is compared with its candidates.  Every link between two
    groups has an end outside the largest group, so the work ends once all sets
    outside it have had their turn.
    """
    index = SetIndex(sets, min_similarity)
    above, members = list(range(len(sets))), [1] * len(sets)

    def group(i: int) -> int:
        while above[i] != i:
            above[i] = i = above[above[i]]
        return i

    largest, waiting = 0, list(range(len(sets)))
    while turns := [i for i in waiting if group(i) != group(largest)]:
        done = set()
        for i in turns:
            if group(i) == group(largest):
                continue
            done.add(i)
            others = index.candidates(i)
            if not len(others):
                continue
            sizes = np.array([len(sets[k]) for k in others])
            place = np.searchsorted(sets[i], found := np.concatenate([sets[k] for k in others]))
            same = sets[i][np.minimum(place, len(sets[i]) - 1)] == found
            common = np.add.reduceat(same.astype(int), np.cumsum(sizes) - sizes)
            for k in others[common >= min_similarity * (sizes + len(sets[i]) - common)].tolist():
                a, b = group(i), group(k)
                if a != b:
                    above[b], members[a] = a, members[a] + members[b]
                if members[a] > members[group(largest)]:
                    largest = a
        waiting = [i for i in waiting if i not in done]
    groups = np.array([group(i) for i in range(len(sets))])
    smallest = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(smallest, groups, ids)
    return smallest[groups]


def _link_family(min_similarity: float):
    def link(table: pa.Table) -> pa.Table:
        sets = []
        for batch in table.to_batches():
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), SPACED_FOLDED)
                sets += shingle_sets(words, SHINGLE_WORDS)
        nodes = table.column("node").to_numpy()
        low = link_sets(nodes, sets, min_similarity)
        return pa.table({"a": nodes, "b": low})

    return link


def _mark_rows(
    docs: DataFrame, id_col: str, text_col: str, min_similarity: float, block_shingles: int,
) -> DataFrame:
    """Rows (id, text_key, n_shingles, survivor), one per row of ``docs``.

    ``survivor`` is the (id, text_key) that stays of the row's group; NULL for a
    text without words.
    """
    run_dir = new_run_dir(docs.sparkSession, "near_dedup")
    texts = keyed_texts(docs, id_col, text_col)
    profiles = write_table(texts.mapInArrow(_profiles, _PROFILE), f"{run_dir}/profiles.parquet")

    # Copies have equal sets: one document stands for all of them.  Ids may be
    # missing or shared, so every set gets a number of its own, fixed by writing.
    set_key = ["n_shingles", "set_a", "set_b"]
    sets = write_table(
        profiles.where("n_shingles > 0").groupBy(*set_key).agg(
            F.min(F.struct("id", "text_key")).alias("first"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id()),
        f"{run_dir}/sets.parquet",
    )
    banded = sets.select("node", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(
        F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    candidates = banded.join(buckets, "band").select(
        F.col("node").alias("a"), F.col("hub").alias("b"))
    families = connected_components(candidates, f"{run_dir}/families")
    members = write_table(
        _with_roots(families).join(sets.select("node", "n_shingles", "first"), "node"),
        f"{run_dir}/members.parquet",
    )

    # Families of bounded size go to one task; others to one task per pair of
    # their blocks.
    blocks = members.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / F.lit(block_shingles)).alias("n_blocks"))
    placed = write_table(
        members.select("node", "component", "first.*").join(blocks, "component")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("n_blocks")))
        .withColumn("other", F.explode(F.sequence(
            F.lit(0).cast("long"), F.greatest(F.lit(0), F.col("n_blocks") - 1))))
        .where("n_blocks = 1 or block <> other")
        .select("id", "text_key", "node", "component", F.least("block", "other").alias("low"),
                F.greatest("block", "other").alias("high")),
        f"{run_dir}/placed.parquet",
    )
    compared = (
        texts.join(small_side(placed), ["id", "text_key"])
        .select("component", "low", "high", "node", "text")
        .groupBy("component", "low", "high")
        .applyInArrow(_link_family(min_similarity), "a long, b long")
    )
    links = write_table(compared.where("a <> b"), f"{run_dir}/links.parquet")
    groups = write_table(
        _with_roots(connected_components(links, f"{run_dir}/components"))
        .join(sets.select("node", "first"), "node"), f"{run_dir}/groups.parquet")
    survivors = write_table(
        groups.groupBy("component").agg(F.min("first").alias("survivor")),
        f"{run_dir}/survivors.parquet")
    grouped = sets.select("node", "first", *set_key).join(
        groups.join(small_side(survivors), "component").select("node", "survivor"), "node", "left")
    return profiles.join(
        grouped.select(*set_key, F.coalesce("survivor", "first").alias("survivor")),
        set_key, "left").select("id", "text_key", "n_shingles", "survivor")


def _with_roots(components: DataFrame) -> DataFrame:
    """``components`` with a row for the smallest node of each, too."""
    return components.unionByName(
        components.select(F.col("component").alias("node"), "component").distinct())


def _is_kept() -> Column:
    return F.coalesce(F.struct("id", "text_key") == F.col("survivor"), F.lit(True))


def mark_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    min_similarity: float = MIN_SIMILARITY, block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """One row per row of ``docs``: its shingle count and near-duplicate group.

    Two documents are linked when the Jaccard similarity of their shingle sets
    is at least ``min_similarity``.  component_id is the smallest id reachable
    by links, the document's own included; kept marks the document that has it.
    A text without words (NULL, empty, blank) is linked with nothing.  Rows are
    told apart by id and text: ids may be missing or shared.  A row without an
    id takes its group's component_id and is kept only where no row of the group
    has an id.  Of several texts that could be kept, one is.  Repeats of a row
    get the same marks.

    Returns the id column, n_shingles, component_id and kept.
    """
    marks = _mark_rows(docs, id_col, text_col, min_similarity, block_shingles)
    return marks.select(
        original_id().alias(id_col), "n_shingles",
        F.nullif(F.coalesce("survivor.id", "id"), F.lit(NO_ID)).alias("component_id"),
        _is_kept().alias("kept"))


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, columns unchanged.

    The document with the group's smallest id stays, and so do its repeats.
    """
    run_dir = new_run_dir(docs.sparkSession, "near_dedup")
    marks = _mark_rows(docs, id_col, text_col, min_similarity, BLOCK_SHINGLES)
    dropped = write_table(
        marks.where(~_is_kept()).select("id", "text_key").distinct(), f"{run_dir}/dropped.parquet")
    keys = {"id": row_id(F.col(id_col)), "text_key": text_key(F.col(text_col))}
    return packed(docs, **keys).join(
        small_side(dropped), ["id", "text_key"], "left_anti").select("row.*")
