"""The Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest

from jobmarket.llm import manifest

FIELDS = ["doc_id", "source", "n_chars", "text"]
SCHEMA = "doc_id long, source string, n_chars int, text string, leaf string, lo int, received string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc_id, source, n_chars, text):
    values = [doc_id, source, n_chars, text]
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(leaves):
    """Root, and per leaf its siblings as (before, after), by hashing runs of three."""
    nodes = [(leaf, [i]) for i, leaf in enumerate(leaves)]
    paths = [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), 3):
            run = nodes[i:i + 3]
            for j, (_, below) in enumerate(run):
                step = ("".join(d for d, _ in run[:j]), "".join(d for d, _ in run[j + 1:]))
                for k in below:
                    paths[k].append(step)
            above.append((sha(*[d for d, _ in run]), [k for _, below in run for k in below]))
        nodes = above
    return nodes[0][0], paths


def plain_manifest(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for name, members in groups.items():
        leaves = sorted((r[0] is not None, r[0] or 0, leaf_of(*r[:4])) for r in members)
        trees[name] = ([(i if known else None, leaf) for known, i, leaf in leaves],
                       *plain_tree([leaf for _, _, leaf in leaves]))
    root, above = plain_tree([trees[name][1] for name in names])
    return sorted((repr(i), leaf, subroot, root, lower + upper)
                  for name, upper in zip(names, above)
                  for leaves, subroot, paths in [trees[name]]
                  for (i, leaf), lower in zip(leaves, paths))


def documents(sizes):
    rows, i = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            text = None if i % 11 == 3 else f"line {i}\nä 😀 {i % 7}" * (i % 5)
            rows.append((i * 37 % 1009, source, None if i % 13 == 5 else i, text))
            i += 1
    # A row without an id, two that share one, and one that is repeated whole.
    rows += [(None, "b", 1, "x"), (5, "b", 2, "y"), (5, "b", 3, "z"), rows[0], rows[0]]
    return [(*row, "clash", 0, row[3]) for row in rows]


@pytest.mark.parametrize("band_levels", [1, 2, 6])
def test_matches_a_plain_tree(spark, monkeypatch, band_levels):
    monkeypatch.setattr(manifest, "BAND_LEVELS", band_levels)
    monkeypatch.setattr(manifest, "BLOCK", 3**band_levels)
    rows = documents({"a": 60, "b": 9, None: 4, "": 1, "é": 10, "z": 28, "Z": 1, "c": 2})
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = manifest.dataset_manifest(docs, FIELDS).collect()
    assert sorted((repr(r.doc_id), r.leaf, r.subroot, r.root, [tuple(s) for s in r.path])
                  for r in got) == plain_manifest(rows)


def test_changed_rows_do_not_lead_to_the_root(spark):
    # Made-up second deliveries: some texts lost their line breaks on the way.
    rows = [(*r[:6], r[3].replace("\n", "") if r[3] and r[0] and r[0] % 2 else r[3])
            for r in documents({"a": 30, "b": 5})]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = manifest.verify_received(docs, FIELDS, {"text": "received"}).collect()
    changed = {leaf_of(*r[:4]) for r in rows if r[3] != r[6]}
    assert changed and all(r.verified == (r.leaf not in changed) for r in got)


def test_a_single_row_is_its_own_root(spark):
    docs = spark.createDataFrame([(1, "a", 1, "t", "", 0, "t")], SCHEMA)
    row = manifest.verify_received(docs, FIELDS, {"text": "received"}).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified
    assert row.proof_sha256 == sha("")
    assert manifest.dataset_manifest(docs.where("false"), FIELDS).count() == 0
