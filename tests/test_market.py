"""Market jobs: SQL comparison on the sf0.01 and odd tables, plus hand-worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, rows_of
from jobmarket.operators import market, tags
from jobmarket.plans import market as jobs
from jobmarket.sources.schemas import INSIGHTS

CASES = [
    ("explode_tags", jobs.explode_tags, jobs.EXPLODE_TAGS_SQL),
    ("top_skills", jobs.top_skills, jobs.TOP_SKILLS_SQL),
    ("top_frameworks_tools", jobs.top_frameworks_tools, jobs.TOP_FRAMEWORKS_TOOLS_SQL),
    ("skill_cooccurrence", jobs.skill_cooccurrence, jobs.SKILL_COOCCURRENCE_SQL),
    ("skills_by_seniority", jobs.skills_by_seniority, jobs.SKILLS_BY_SENIORITY_SQL),
    ("seniority_distribution", jobs.seniority_distribution, jobs.SENIORITY_DISTRIBUTION_SQL),
    ("experience_distribution", jobs.experience_distribution, jobs.EXPERIENCE_DISTRIBUTION_SQL),
    ("remote_distribution", jobs.remote_distribution, jobs.REMOTE_DISTRIBUTION_SQL),
    ("top_roles", jobs.top_roles, jobs.TOP_ROLES_SQL),
    ("posting_language_split", jobs.posting_language_split, jobs.POSTING_LANGUAGE_SPLIT_SQL),
    ("language_requirement", jobs.language_requirement, jobs.LANGUAGE_REQUIREMENT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir, ["insights", "postings"])


def _insights(spark, rows):
    """Made-up insights for the test, one per (skills, tools) pair."""
    full = []
    for i, (skills, tools) in enumerate(rows):
        full.append((str(i), "Other", "Mid", skills, tools, True, None, None, None, None))
    return spark.createDataFrame(full, INSIGHTS)


def test_top_skills_denominator_and_stop_list(spark):
    df = _insights(spark, [(["Go", "SQL", "Go"], []), (["Go", "Finnish"], []), ([], []),
                           (None, [])])
    got = rows_of(market.top_skills(df))
    assert got == [(1, "Go", 3, 100.0), (2, "SQL", 1, 33.33)]


def test_cooccurrence_pairs_multiply(spark):
    df = _insights(spark, [(["Go", "SQL", "Go"], []), (["Go", "Finnish"], []), ([], []),
                           (None, [])])
    got = rows_of(market.skill_cooccurrence(df, min_count=1))
    assert got == [(1, "Go", "SQL", 2, 50.0), (2, "Finnish", "Go", 1, 25.0)]


def test_rounding_is_half_up_on_exact_quotient(spark):
    # 100 * 201 / 20000 = 1.005 exactly, which binary doubles round down.
    rows = [(["X"], None)] * 201 + [(["Y"], None)] * (20000 - 201)
    df = _insights(spark, rows)
    got = dict((r.skill, r.pct) for r in market.top_skills(df).collect())
    assert got["X"] == 1.01


def test_explode_keeps_positions_case_and_repeats(spark):
    df = _insights(spark, [(["Python", "python", "Python"], ["AWS"]), (None, [])])
    got = rows_of(tags.explode_tags(df))
    assert got == [("0", "skill", 0, "Python"), ("0", "skill", 1, "python"),
                   ("0", "skill", 2, "Python"), ("0", "tool", 0, "AWS")]


def test_empty_insights_give_no_rows_and_zero_shares(spark):
    df = spark.createDataFrame([], INSIGHTS)
    assert market.top_skills(df).count() == 0
    assert market.skill_cooccurrence(df).count() == 0
    assert rows_of(market.language_requirement(df)) == [(0, 0, 0, 0, 0.0)]
    assert rows_of(market.posting_language_split(df)) == [(0, 0, 0.0)]


def test_pairs_plan_has_no_cartesian_product(spark, sf001):
    plan = jobs.skill_cooccurrence(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_skill_counts_do_not_depend_on_partitioning(spark, sf001):
    df = spark.read.schema(INSIGHTS).parquet(f"{sf001}/insights.parquet")
    a = rows_of(market.top_skills(df))
    b = rows_of(market.top_skills(df.repartition(13, F.col("id"))))
    assert a == b
