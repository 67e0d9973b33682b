"""Integrity rules, the labelling sample and monthly trends on small tables."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from conftest import assert_matches_sql, data_root, rows_of
from jobmarket.operators import integrity, market, sampling
from jobmarket.plans import audits, dedup

TABLES = ["postings", "insights", "failures"]


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (audits.integrity_check, audits.INTEGRITY_CHECK_SQL),
    (audits.validation_sample, audits.VALIDATION_SAMPLE_SQL),
    (dedup.demand_trends, dedup.DEMAND_TRENDS_SQL),
    (dedup.dedup_bias, dedup.DEDUP_BIAS_SQL),
    (dedup.dedup_survivors, dedup.DEDUP_SURVIVORS_SQL),
], ids=lambda v: getattr(v, "__name__", ""))
def test_matches_sql(spark, scale, job, sql):
    tables_dir = f"{data_root()}/{scale}"
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir, TABLES)


def test_each_integrity_rule(spark):
    good = [(md5(u), u, s, md5("ä"), "ä") for u, s in
            [("a", "done"), ("b", "pending"), ("c", "failed")]]
    bad = [
        ("x", "d", "pending", None, None),
        (md5("e"), "e", "pending", None, ""),
        ("y", "e", "Done", md5(""), None),
        (md5("f"), "f", "done", "old", "text"),
        (md5("g"), "g", "pending", None, None),
        (md5("h"), "h", "done", None, None),
    ]
    postings = spark.createDataFrame(
        good + bad, "id string, url string, extraction_status string, content_hash string, "
                    "body string")
    insights = spark.createDataFrame([(md5("a"),), (md5("g"),), (md5("h"),), ("gone",)], "id string")
    failures = spark.createDataFrame([(md5("c"),), (md5("h"),), ("gone",)], "id string")
    assert rows_of(integrity.integrity_check(postings, insights, failures)) == sorted([
        ("id_not_url_hash", "x"), ("id_not_url_hash", "y"),
        ("url_repeated", md5("e")), ("url_repeated", "y"),
        ("status_unknown", "y"),
        ("hash_stale", md5("f")), ("done_without_insight", md5("f")),
        ("insight_not_done", md5("g")), ("failure_not_failed", md5("h")),
        ("insight_orphan", "gone"), ("failure_orphan", "gone"),
    ])


def test_sample_weights_add_up_to_the_population(spark):
    rows = [(str(i), [True, False, None][i % 3], i % 2 == 0) for i in range(100)]
    insights = spark.createDataFrame(
        rows, "id string, is_english boolean, finnish_language_required boolean")
    postings = spark.createDataFrame([(str(i), "t", "text" if i < 90 else "") for i in range(100)],
                                     "id string, title string, body string")
    sample = sampling.validation_sample(postings, insights, per_stratum=4)
    got = sample.collect()
    assert len(got) == 6 * 4
    assert sum(r.weight for r in got) == pytest.approx(90)
    again = sampling.validation_sample(postings.repartition(5), insights.repartition(3), 4)
    assert rows_of(again) == rows_of(sample)


def test_trends_skip_months_and_absent_items(spark):
    def on(month: int) -> dt.datetime:
        return dt.datetime(2026, month, 15)

    survivors = spark.createDataFrame(
        [
            (on(1), ["Go", "Go", "English", None], []),
            (on(1), ["SQL"], None),
            (on(2), ["SQL"], ["dbt"]),
            (on(4), ["SQL"], ["dbt"]),
            (None, ["SQL"], ["dbt"]),
        ],
        "scraped_at timestamp, skills array<string>, frameworks_tools array<string>")
    assert rows_of(market.demand_trends(survivors)) == [
        ("2026-01", "skill", "Go", 1, 50.0, None),
        ("2026-01", "skill", "SQL", 1, 50.0, None),
        ("2026-02", "skill", "SQL", 1, 100.0, 50.0),
        ("2026-02", "tool", "dbt", 1, 100.0, 100.0),
        ("2026-04", "skill", "SQL", 1, 100.0, None),
        ("2026-04", "tool", "dbt", 1, 100.0, None),
    ]


def test_trend_months_are_utc_in_any_session(spark, sf001):
    expected = rows_of(dedup.demand_trends(spark, sf001))
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        assert rows_of(dedup.demand_trends(spark, sf001)) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
