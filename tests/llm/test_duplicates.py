"""Exact, near, line and passage duplicates against brute-force versions."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from conftest import assert_matches_sql
from pyspark.sql import functions as F

from jobmarket.llm import exact_dedup, line_dedup, near_dedup, queries, substring_dedup
from jobmarket.operators.components import connected_components

SCHEMA = "doc_id long, text string, lang string, row string, id string, text_key int"


def documents(spark, texts):
    """Rows with columns whose names also occur inside the operators."""
    rows = [(i, t, "en", "r", "x", 1) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def words(n, seed):
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


@pytest.fixture(scope="module")
def odd_texts():
    base, other = words(120, 1), words(200, 2)
    edited = base.copy()
    edited[60] = "changed"
    return [
        (0, " ".join(base)), (1, " ".join(base)), (2, " ".join(edited).upper()),
        (3, None), (4, ""), (5, "  \n\t "), (6, "one two"), (7, "ONE  two"), (8, "one two three"),
        (9, " ".join(other)), (10, " ".join(base[:70] + other[:80])), (9, " ".join(other)),
        (11, "same again " * 3000), (12, "same again " * 3000), (None, " ".join(other)),
        (13, "é ü " * 60), (14, " ".join(other[50:])),
    ]


def test_exact_duplicates_match_sql(spark, odd, sf001):
    for tables in (odd, sf001):
        assert_matches_sql(
            queries.exact_duplicates(spark, tables), queries.EXACT_DUPLICATES_SQL, tables,
            ["documents"])


@pytest.mark.parametrize("heavy_share", [0.002, 0.12])
def test_exact_duplicates_on_odd_rows(spark, odd_texts, heavy_share):
    docs = documents(spark, odd_texts)
    marks = exact_dedup.mark_exact_duplicates(docs, heavy_share=heavy_share).collect()
    assert len(marks) == len(odd_texts)
    kept = [m for m in marks if m.kept]
    assert len(kept) == len({t or "" for _, t in odd_texts})
    blank = next(m for m in marks if m.doc_id == 3)
    assert (blank.keep_id, blank.group_size, blank.kept) == (4, 2, False)
    assert blank.text_sha256 == hashlib.sha256(b"").hexdigest()
    # A repeated row and a copy without an id: one row stays, the largest id wins.
    repeated = [m for m in marks if m.keep_id == 9]
    assert len(repeated) == 3 and sum(m.kept for m in repeated) == 1
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(kept)


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + 5]) for i in range(max(len(found) - 4, 1))} if found else set()


def brute_groups(texts):
    """Smallest id reachable from each row, over all pairs."""
    sets = [shingles(t) for _, t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = {g: [i for (i, _), h in zip(texts, group) if h == g and i is not None] for g in group}
    return [(i, len(s), min(ids[g], default=None)) for (i, _), s, g in zip(texts, sets, group)]


@pytest.mark.parametrize("block", [1_000_000, 200])
def test_near_duplicates_match_all_pairs(spark, odd_texts, block):
    # Made-up near copies: a chain of edits whose ends are not similar.
    chain = words(100, 5)
    texts = list(odd_texts)
    for i in range(12):
        chain = chain.copy()
        chain[i * 8:i * 8 + 2] = [f"e{i}", f"f{i}"]
        texts.append((100 + i, " ".join(chain)))
    marks = near_dedup.mark_near_duplicates(documents(spark, texts), block_shingles=block).collect()
    got = sorted(((m.doc_id, m.n_shingles, m.component_id) for m in marks), key=repr)
    assert got == sorted(brute_groups(texts), key=repr)
    assert all(m.kept == (m.doc_id == m.component_id) for m in marks if m.doc_id is not None)


def test_sketches_fill_every_coordinate_and_estimate_similarity():
    import numpy as np

    rng = np.random.default_rng(3)
    pool = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    sketches = near_dedup.sketch_sets([pool[:1], pool[:2000], pool[500:2500]])
    assert (sketches != near_dedup._EMPTY).all()
    assert abs((sketches[1] == sketches[2]).mean() - 1500 / 2500) < 0.2


def test_components_of_a_long_path(spark, scratch_dir):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (7, 7), (None, 3)]
    found = connected_components(
        spark.createDataFrame(links, "a long, b long"), f"{scratch_dir}/stars").collect()
    assert {(r.node, r.component) for r in found} == {(i, 0) for i in range(1, 61)} | {(101, 100)}


def brute_passages(texts, window):
    """Kept words of each row, judged on the whole input."""
    spaced = [(i if i is not None else 2**63 - 1, (t or "").encode().split()) for i, t in texts]
    first = {}
    for i, found in spaced:
        for p in range(len(found) - window + 1):
            key = tuple(found[p:p + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, found in spaced:
        gone = set()
        for p in range(len(found) - window + 1):
            if first[tuple(found[p:p + window])] < i:
                gone.update(range(p, p + window))
        out.append((len(found), b" ".join(w for p, w in enumerate(found) if p not in gone).decode()))
    return out


@pytest.mark.parametrize("sizes", [{}, {"bucket_docs": 2, "bucket_strings": 3}])
def test_passages_match_brute_force(spark, odd_texts, sizes, monkeypatch):
    find = substring_dedup.find_repeated_passages
    monkeypatch.setattr(
        substring_dedup, "find_repeated_passages",
        lambda docs, id_col, text_col, window: find(docs, id_col, text_col, window, **sizes))
    shared = words(70, 9)
    texts = odd_texts + [(50 + i, " ".join(words(30, i) + shared + words(20, -i))) for i in range(9)]
    rows = substring_dedup.remove_repeated_passages(documents(spark, texts)).collect()
    assert sorted((r.n_words, r.text) for r in rows) == sorted(brute_passages(texts, 50))


def test_repeated_line_chunks_go_and_single_lines_stay(spark):
    block = "\n".join(f"shared line {i} of the block" for i in range(400))
    texts = [(i, f"own first {i}\n\n{block}\nown last {i}") for i in range(6)]
    texts += [(10, "a single line"), (11, "a single line"), (12, None), (13, ""), (14, "\n\n")]
    rows = {r.doc_id: r for r in line_dedup.remove_repeated_chunks(documents(spark, texts)).collect()}
    assert rows[0].text == texts[0][1] and rows[0].n_removed == 0
    for i in range(1, 6):
        # Only chunks at the block's edges may differ between documents.
        assert rows[i].n_removed >= 300 and rows[i].n_lines == 402
        assert rows[i].text.startswith(f"own first {i}\n\n") and rows[i].text.endswith(f"own last {i}")
    assert rows[11].text == "a single line" and rows[12].text == "" and rows[14].text == "\n\n"


def brute_lines(texts):
    """Kept non-empty lines of each text, in order of the ids."""
    seen, out = set(), {}
    for i, text in texts:
        lines = [line for line in text.split("\n") if line]
        gone = set()
        for p, pair in enumerate(itertools.pairwise(lines)):
            if pair in seen:
                gone |= {p, p + 1}
            seen.add(pair)
        out[i] = [line for p, line in enumerate(lines) if p not in gone]
    return out


def test_short_repeated_blocks_go_wherever_they_stand(spark):
    """Of blocks with 2 to 10 lines, nine in ten go whole at every length, and no line
    goes that brute force keeps."""
    rng = random.Random(12)
    blocks = [[f"block {b} line {i}" for i in range(b % 9 + 2)] for b in range(1800)]
    texts = []
    for i in range(1200):
        lines = [f"own line {i}"]
        for b in rng.sample(range(1800), 3):
            lines += blocks[b] + [f"own line {i} after {b}"] * rng.randrange(2) + [""] * rng.randrange(2)
        texts.append((i, "\n".join(lines)))
    texts.append((1200, "twice a\ntwice b\nonce\ntwice a\n\ntwice b\nthrice\nthrice\nthrice"))
    rows = line_dedup.remove_repeated_chunks(documents(spark, texts)).collect()
    kept = {r.doc_id: [x for x in r.text.split("\n") if x] for r in rows}
    whole, caught = [0] * 11, [0] * 11
    for i, expected in brute_lines(texts).items():
        left = iter(kept[i])
        assert all(line in left for line in expected)
        repeated = {line.split(" line ")[0] for line in texts[i][1].split("\n") if line.startswith("block")}
        repeated -= {line.split(" line ")[0] for line in expected}
        stays = {line.split(" line ")[0] for line in kept[i]}
        for block in repeated:
            n = len(blocks[int(block.split()[1])])
            whole[n] += 1
            caught[n] += block not in stays
    assert all(n > 100 for n in whole[2:])
    assert all(c >= 0.9 * n for c, n in zip(caught[2:], whole[2:])), (caught, whole)


def test_empty_tables(spark):
    empty = documents(spark, [])
    for operator in (
        exact_dedup.mark_exact_duplicates, exact_dedup.drop_exact_duplicates,
        near_dedup.mark_near_duplicates, near_dedup.drop_near_duplicates,
        line_dedup.remove_repeated_chunks, substring_dedup.remove_repeated_passages,
    ):
        assert operator(empty).count() == 0


def test_larger_lists_are_joined_by_shuffle(spark, odd_texts, monkeypatch):
    docs = documents(spark, odd_texts)
    before = sorted(map(repr, substring_dedup.remove_repeated_passages(docs).collect()))
    small_side = substring_dedup.small_side
    monkeypatch.setattr(substring_dedup, "small_side", lambda stored, lists=None: small_side(stored, lists, -1))
    assert sorted(map(repr, substring_dedup.remove_repeated_passages(docs).collect())) == before


def test_near_copies_are_dropped_from_rows(spark, odd_texts):
    docs = documents(spark, odd_texts)
    left = near_dedup.drop_near_duplicates(docs).select("doc_id", F.length("text")).collect()
    ids = [r.doc_id for r in left]
    assert {0, 3, 4, 5, 6, 8, 9} <= set(ids) and not {1, 2, 7, 12} & set(ids)


def test_near_copies_with_missing_or_shared_ids(spark):
    base, shared, lone = words(100, 21), words(100, 22), words(100, 23)
    texts = [
        (1, " ".join(base)), (None, " ".join(base).upper()), (None, " ".join(lone)),
        (None, " ".join(lone[:-1] + ["edited"])), (None, "unique text of a row without an id"),
        (7, " ".join(shared)), (7, " ".join(shared[:-1] + ["edited"])), (7, "another text with the same id"),
        (None, None), (7, ""),
    ]
    docs = documents(spark, texts)
    left = near_dedup.drop_near_duplicates(docs).select("doc_id", "text").collect()
    kept = {(r.doc_id, r.text) for r in left}
    assert {texts[i] for i in (0, 4, 7, 8, 9)} <= kept and texts[1] not in kept
    assert len(kept & {texts[2], texts[3]}) == 1 and len(kept & {texts[5], texts[6]}) == 1
    assert len(left) == 7
    marks = near_dedup.mark_near_duplicates(docs)
    assert marks.where("kept").count() == 7
    assert marks.where("doc_id is null and component_id = 1 and not kept").count() == 1


@pytest.mark.parametrize("seed", range(6))
def test_linked_sets_match_all_pairs(seed):
    rng = np.random.default_rng(seed)
    sets = [np.unique(rng.integers(0, 60, rng.integers(1, 30)).astype(np.uint64)) for _ in range(60)]
    for i in range(60):
        # Near copies, some of copies.
        base = sets[rng.integers(0, len(sets))]
        sets.append(np.unique(np.where(rng.random(len(base)) < 0.1, 60 + i, base).astype(np.uint64)))
    ids = rng.permutation(len(sets)) * 10
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets)
             if 7 * len(np.intersect1d(a, b)) >= 3 * (len(a) + len(b))]
    expected, before = ids.copy(), None
    while before is None or (expected != before).any():
        before = expected.copy()
        for i, j in links:
            expected[i] = min(expected[i], expected[j])
    assert (near_dedup.link_sets(ids, sets, 0.75) == expected).all()


def test_pages_of_one_template_are_not_compared():
    """3,000 pages with 30% of their shingles in common, and two real copies."""
    rng = np.random.default_rng(1)
    template = rng.integers(0, 2**60, 140).astype(np.uint64)
    sets = [np.unique(np.concatenate([template, rng.integers(0, 2**60, 160).astype(np.uint64)]))
            for _ in range(3000)]
    sets += [sets[7][:-5]]
    index = near_dedup.SetIndex(sets, 0.75)
    assert sum(len(index.candidates(i)) for i in range(len(sets))) < 10
    found = near_dedup.link_sets(np.arange(len(sets)), sets, 0.75)
    assert found[-1] == 7 and (found[:-1] == np.arange(3000)).all()
