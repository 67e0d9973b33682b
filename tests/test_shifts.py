"""Planted changes in demand are found in their week, and chance gives hardly any."""

from __future__ import annotations

import datetime as dt
import random

from jobmarket.operators import shifts
from jobmarket.plans import dedup

SCHEMA = "scraped_at timestamp, skills array<string>, frameworks_tools array<string>"
MONDAY = dt.datetime(2026, 3, 2)


def made_up_ads(planted: bool):
    """120 steady skills, and four that change in the ninth of sixteen weeks."""
    rng = random.Random(5)
    ads = []
    for week in range(16):
        for _ in range(150):
            skills = [f"s{i}" for i in range(120) if rng.random() < 0.1]
            late = planted and week >= 8
            skills += [f"up{i}" for i in range(2) if rng.random() < (0.35 if late else 0.15)]
            skills += [f"down{i}" for i in range(2) if rng.random() < (0.1 if late else 0.3)]
            at = MONDAY + dt.timedelta(days=7 * week + rng.randrange(7))
            ads.append((at, [*skills, "English", None], rng.choice([None, [], ["git"]])))
    return ads


def test_planted_shifts_are_found(spark):
    found = {r.item: r for r in shifts.demand_shifts(spark.createDataFrame(made_up_ads(True), SCHEMA)).collect()}
    assert {"up0", "up1", "down0", "down1"} <= set(found) and len(found) <= 5
    for name in ("up0", "down0"):
        assert abs((found[name].week - dt.date(2026, 4, 27)).days) <= 7
    assert found["up0"].pct_after > 30 > 20 > found["up0"].pct_before


def test_steady_demand_shows_no_shift(spark):
    ads = spark.createDataFrame(made_up_ads(False), SCHEMA)
    assert shifts.demand_shifts(ads).count() <= 1
    assert shifts.demand_shifts(ads.where("false")).count() == 0


def test_stored_ads(spark, sf001):
    assert set(dedup.demand_shifts(spark, sf001).columns) == {
        "kind", "item", "week", "pct_before", "pct_after", "p_value"}
