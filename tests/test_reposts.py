"""Repost groups against all pairs, on stored postings and made-up families."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from conftest import assert_matches_sql, data_root
from jobmarket.operators import reposts
from jobmarket.plans import dedup

AT = dt.datetime(2026, 3, 1)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_all_pairs(spark, scale):
    tables_dir = f"{data_root()}/{scale}"
    assert_matches_sql(dedup.repost_groups(spark, tables_dir), dedup.REPOST_GROUPS_SQL,
                       tables_dir, ["postings"])


def test_chains_of_edits_and_short_texts(spark, scratch_dir):
    # Made-up ads: each version changes three words of the one before, so the ends
    # of a chain share too little to match by themselves.
    rng = random.Random(3)
    words = [f"w{i}" for i in range(150)]
    chain = []
    for _ in range(12):
        chain.append(" ".join(words))
        for place in rng.sample(range(150), 3):
            words[place] = f"x{rng.random()}"
    boilerplate = " ".join(f"b{i}" for i in range(60))
    shared = [boilerplate + " " + " ".join(f"own{n}-{i}" for i in range(60)) for n in range(20)]
    texts = chain + shared + ["Two  words", "two WORDS\n", "two words more", " \t ", None, ""]
    rows = [(f"{i:03}", AT - dt.timedelta(days=i), t) for i, t in enumerate(texts)]
    postings = spark.createDataFrame(rows, "id string, scraped_at timestamp, body string")
    got = {r.id: tuple(r)[1:] for r in reposts.repost_groups(postings, f"{scratch_dir}/run").collect()}
    assert {got[f"{i:03}"] for i in range(12)} == {("000", 12, "011")}
    assert all(got[f"{i:03}"] == (f"{i:03}", 1, f"{i:03}") for i in [*range(12, 32), 34])
    assert got["032"] == got["033"] == ("032", 2, "033")
    assert len(got) == 35


def test_a_family_of_copies_is_not_expanded_into_pairs(spark, scratch_dir):
    # Made-up reposts of one ad, each with a reference number of its own.
    text = " ".join(f"w{i}" for i in range(100))
    postings = spark.createDataFrame(
        [(f"{i:04}", AT, f"{text} ref {i}") for i in range(1500)],
        "id string, scraped_at timestamp, body string")
    groups = reposts.repost_groups(postings, f"{scratch_dir}/run")
    assert groups.select("group_id", "group_size").distinct().collect() == [("0000", 1500)]
    compared = [spark.read.parquet(f"{scratch_dir}/run/{t}.parquet").count() for t in ["near", "links"]]
    assert sum(compared) < 2 * 1500
