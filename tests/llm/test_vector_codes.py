"""Vector codes against a brute-force version in plain Python."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from conftest import data_root

from jobmarket.llm import vector_codes


@pytest.mark.parametrize("spread", [1, 3, 1000, 2**28])
@pytest.mark.parametrize("size", [1, 7, 64, 256])
def test_tree_finds_the_first_nearest_entry(spread, size):
    rng = np.random.default_rng(size + spread)
    entries = rng.integers(-spread, spread + 1, (size, 4))
    points = np.concatenate([rng.integers(-spread, spread + 1, (3000, 4)), entries])
    distances = ((points[:, None] - entries[None])**2).sum(axis=2)
    number, squared = vector_codes.EntryTree(entries).nearest(points)
    assert (number == distances.argmin(axis=1)).all() and (squared == distances.min(axis=1)).all()


def test_tree_looks_at_few_subtrees():
    rng = np.random.default_rng(5)
    centres = rng.integers(-10**6, 10**6, (8, 4))
    entries = np.repeat(centres, 32, axis=0) + rng.integers(-100, 100, (256, 4))
    tree = vector_codes.EntryTree(entries)
    seen = []
    for child, _, _ in tree.children:
        search = child._search
        child._search = lambda points, rows, *best, search=search: (
            seen.append(len(rows)), search(points, rows, *best))
    tree.nearest(entries)
    assert sum(seen) < 2 * len(entries)


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebook digest by comparing all parts with all entries."""
    kept = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // parts
    cut = [[v[p * size:(p + 1) * size] for p in range(parts)] for _, v, _ in kept]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(part, p):
        return min((sum((a - b)**2 for a, b in zip(part, e)), i) for i, e in enumerate(books[p]))

    for _ in range(rounds):
        fitted = []
        for p in range(parts):
            members = {}
            for v in cut:
                members.setdefault(nearest(v[p], p)[1], []).append(v[p])
            fitted.append([[sum(c) // len(c) for c in zip(*members[i])] if i in members else e
                           for i, e in enumerate(books[p])])
        books = fitted
    coded = []
    for (i, _, label), v in zip(kept, cut):
        found = [nearest(v[p], p) for p in range(parts)]
        coded.append((i, "".join(f"{n:02x}" for _, n in found), sum(d for d, _ in found), label))
    totals = {}
    for _, _, error, label in coded:
        totals[label] = totals.get(label, 0) + error
    digest = hashlib.sha256(",".join(
        str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return [(i, code, error, totals[label], digest) for i, code, error, label in coded]


def vectors_of(spark, rows):
    return spark.createDataFrame(
        [(*r, "x") for r in rows],
        "vec_id long, embedding array<float>, label int, vector string").repartition(4)


@pytest.mark.parametrize("n", [3, 400])
def test_matches_brute_force_on_odd_rows(spark, n):
    rng = random.Random(n)
    rows = [(i, [rng.randrange(-40, 40) / 64 for _ in range(8)], rng.choice([None, 1, 2]))
            for i in range(n)]
    rows += [(n, None, 1), (n + 1, [None] + [0.0] * 7, 1), (n + 2, [math.nan] + [0.0] * 7, 1),
             (n + 3, [math.inf] + [0.0] * 7, 1), (n + 4, [], 2), (n + 5, rows[0][1], None)]
    got = vector_codes.compress_vectors(vectors_of(spark, rows), parts=4, entries=16)
    assert sorted(map(tuple, got.collect())) == plain_codes(rows, 4, 16, 2)


def test_matches_brute_force_on_stored_vectors(spark):
    vectors = spark.read.parquet(f"{data_root()}/odd/embeddings.parquet")
    got = vector_codes.compress_vectors(vectors)
    assert sorted(map(tuple, got.collect())) == plain_codes(
        [tuple(r) for r in vectors.collect()], 16, 64, 2)


def test_vectors_that_cannot_be_coded_are_left_out(spark):
    rows = [(1, [0.5] * 8, 1), (2, [0.5] * 4, 1), (3, [0.5] * 7, 1), (4, [2.0**21] * 8, 1)]
    got = vector_codes.compress_vectors(vectors_of(spark, rows), parts=4, entries=2)
    assert [r.vec_id for r in got.collect()] == [1]
    assert vector_codes.compress_vectors(vectors_of(spark, rows).where("false")).count() == 0
