"""Closed sets of skills and tools against all intersections of ads."""

from __future__ import annotations

import random

import pytest

from conftest import data_root, rows_of, same_rows
from jobmarket.operators import dedup, stacks
from jobmarket.operators.tags import SPOKEN_LANGUAGES
from jobmarket.plans import market
from jobmarket.sources.tables import read_table


def plain_stacks(ads, min_ads=5, min_percent=2, min_size=3):
    """Every closed set is the intersection of the ads that list it."""
    lists = [frozenset(i for i in [*(a or []), *(b or [])]
                       if i is not None and i not in SPOKEN_LANGUAGES) for a, b in ads]
    closed = set()
    for items in set(lists):
        closed |= {items & other for other in closed} | {items}
    rows = []
    for items in closed:
        n = sum(items <= other for other in lists)
        if len(items) >= min_size and n >= min_ads and 100 * n >= min_percent * len(lists):
            rows.append((tuple(sorted(items)), len(items), n, 100 * n / len(lists)))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_intersections_on_stored_ads(spark, scale):
    tables_dir = f"{data_root()}/{scale}"
    ads = dedup.dedup_survivors(
        read_table(spark, tables_dir, "postings"), read_table(spark, tables_dir, "insights"),
        "first", ["skills", "frameworks_tools"])
    expected = plain_stacks([(r.skills, r.frameworks_tools) for r in ads.collect()])
    got = rows_of(market.skill_itemsets(spark, tables_dir))
    assert same_rows(sorted(got, key=repr), expected)


@pytest.mark.parametrize("everywhere", [[], ["git", "m"]])
def test_made_up_ads(spark, scratch_dir, monkeypatch, everywhere):
    monkeypatch.setattr(stacks, "_SETS_AT_ONCE", 7)
    rng = random.Random(len(everywhere))
    items = "abcdefghijklnop"
    ads = [(everywhere + rng.sample(items, rng.randrange(3, 9)), rng.choice([None, [], ["a", None]]))
           for _ in range(120)]
    # One list of forty items, repeated: its subsets are far too many to be listed.
    ads += [([f"long{i}" for i in range(40)] + everywhere, ["English"])] * 6
    survivors = spark.createDataFrame(ads, "skills array<string>, frameworks_tools array<string>")
    got = rows_of(stacks.skill_itemsets(survivors, f"{scratch_dir}/run"))
    assert any(size >= 40 for _, size, _, _ in got)
    assert same_rows(sorted(got, key=repr), plain_stacks(ads))


def test_no_ads_have_no_stacks(spark, scratch_dir):
    empty = spark.createDataFrame([], "skills array<string>, frameworks_tools array<string>")
    assert stacks.skill_itemsets(empty, f"{scratch_dir}/run").count() == 0
