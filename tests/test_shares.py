"""Share intervals, employer profiles and reply agreement."""

from __future__ import annotations

import itertools
import random

import pytest

from conftest import assert_matches_sql, data_root
from jobmarket.operators import intervals
from jobmarket.plans import market
from jobmarket.sources.schemas import INSIGHTS

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job, sql", [
    (market.share_intervals, market.SHARE_INTERVALS_SQL),
    (market.employer_profiles, market.EMPLOYER_PROFILES_SQL),
], ids=["share_intervals", "employer_profiles"])
def test_matches_sql(spark, scale, job, sql):
    tables_dir = f"{data_root()}/{scale}"
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir, ["postings", "insights"])


def test_intervals_cover_the_true_share(spark):
    """Markets with a known share of 'Go', each ad copied up to 30 times."""
    rng = random.Random(8)
    insights, postings, n = [], [], 0
    for market_no in range(200):
        for ad in range(80):
            listed = rng.random() < 0.4
            for _ in range(rng.choice([1, 1, 2, 30])):
                # One skill per market stands for it, so that one job covers them all.
                skills = [f"Go{market_no}"] if listed else []
                insights.append((str(n), None, None, skills, None, None, None, None, None, None))
                postings.append((str(n), f"{market_no}-{ad}"))
                n += 1
    rows = len(insights)
    sizes = {}
    for _, text in postings:
        sizes[text.split("-")[0]] = sizes.get(text.split("-")[0], 0) + 1
    got = intervals.share_intervals(
        spark.createDataFrame(postings, "id string, content_hash string"),
        spark.createDataFrame(insights, INSIGHTS)).collect()
    true = {f"Go{m}": 40 * size / rows for m, size in sizes.items()}
    covered = sum(r.low <= true[r.item] <= r.high for r in got)
    assert 0.88 * 200 <= covered
