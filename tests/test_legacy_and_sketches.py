"""Older-export decoding, schema merge, and the bounded-memory estimates."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from jobmarket.operators import sketches
from jobmarket.plans import extraction as ex_jobs
from jobmarket.plans import reports
from jobmarket.sources import legacy
from jobmarket.sources.schemas import INSIGHTS, INSIGHTS_V1, POSTINGS
from jobmarket.sources.tables import read_table


def _plain_list(text):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    if not isinstance(v, list) or not all(isinstance(x, str) for x in v):
        return None
    return v


def _plain_time(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?", text):
        return None
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    try:
        return dt.datetime.strptime(text, fmt)
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_load_tables_equals_plain_python(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = {r.id: r for r in ex_jobs.load_tables(spark, tables_dir).collect()}
    for r in read_table(spark, tables_dir, "insights_v1").collect():
        g = got[r.id]
        assert g.skills == _plain_list(r.skills)
        assert g.frameworks_tools == _plain_list(r.frameworks_tools)
        assert g.is_english == {1: True, 0: False}.get(r.is_english)
        expected = _plain_time(r.extracted_at)
        if expected is None:
            assert g.extracted_at is None
        else:
            assert g.extracted_at.astimezone(dt.timezone.utc).replace(tzinfo=None) == expected


def test_load_rejects_odd_lists_and_times(spark):
    # Made-up older-export rows covering each decoding rule.
    rows = [("a", "Other", "Mid", '["Go", "\\u00e4ly"]', "[]", 1, "2026-05-01 10:00:00"),
            ("b", "Other", None, '["Go", 5]', "null", 0, "2026-05-01 10:00:00.123"),
            ("c", None, "Mid", '{"a": 1}', '"Go"', 2, "01/05/2026"),
            ("d", None, None, None, "not json", None, "2026-05-01T10:00:00")]
    df = spark.createDataFrame(rows, INSIGHTS_V1)
    got = {r.id: r for r in legacy.load_insights_v1(df).collect()}
    assert got["a"].skills == ["Go", "äly"] and got["a"].frameworks_tools == []
    assert got["b"].skills is None and got["b"].frameworks_tools is None
    assert got["c"].skills is None and got["c"].is_english is None
    assert got["d"].extracted_at is None and got["c"].extracted_at is None
    assert got["b"].extracted_at.microsecond == 123000 and got["b"].is_english is False


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_conform_schema_keeps_current_rows_and_adds_missing(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    merged = ex_jobs.conform_schema(spark, tables_dir)
    cur = read_table(spark, tables_dir, "insights")
    v1 = read_table(spark, tables_dir, "insights_v1")
    assert merged.columns == INSIGHTS.names
    assert merged.select("id").distinct().count() == merged.count()
    missing = v1.join(cur.select("id"), "id", "left_anti").count()
    assert merged.count() == cur.count() + missing
    assert rows_of(merged.join(cur.select("id"), "id", "left_semi")) == rows_of(cur)
    older = merged.join(cur.select("id"), "id", "left_anti")
    assert older.where(F.col("remote_work_available").isNotNull()).count() == 0


def _demand_check(result, mentions):
    counts = Counter(mentions)
    total = sum(counts.values())
    got = {r.skill: r for r in result.collect()}
    for skill, n in counts.items():
        if n >= 0.005 * total:
            assert skill in got, skill
    for skill, r in got.items():
        assert counts[skill] >= 0.0025 * total
        assert abs(r.n_est - counts[skill]) <= 0.02 * counts[skill]
        assert abs(r.pct_est - 100.0 * r.n_est / total) < 1e-9


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_skill_demand_bounds(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    ins = read_table(spark, tables_dir, "insights")
    mentions = [s for r in ins.select("skills").collect() if r.skills for s in r.skills]
    _demand_check(reports.approx_skill_demand(spark, tables_dir), mentions)


def test_skill_demand_with_one_hot_skill_and_a_long_tail(spark):
    # Made-up insights for the test: one skill in a third of rows, a long tail.
    rows = []
    for i in range(3000):
        skills = ["Python"] * 2 if i % 3 == 0 else [f"tail{i}", f"mid{i % 40}"]
        rows.append((str(i), None, None, skills, None, None, None, None, None, None))
    df = spark.createDataFrame(rows, INSIGHTS).repartition(7)
    mentions = [s for r in rows for s in r[3]]
    _demand_check(sketches.approx_skill_demand(df), mentions)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_companies_exact_when_small(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = {r.month: r.distinct_est for r in
           reports.approx_distinct_companies(spark, tables_dir).collect()}
    posts = read_table(spark, tables_dir, "postings").where(
        (F.col("body") != "") & F.col("company").isNotNull())
    by_month = {}
    for r in posts.select(F.date_format("scraped_at", "yyyy-MM").alias("m"), "company").collect():
        by_month.setdefault(r.m, set()).add(r.company)
    expected = {m: float(len(v)) for m, v in by_month.items()}
    expected["all"] = float(len({r.company for r in posts.select("company").collect()}))
    assert got == expected


def test_distinct_companies_large_count_within_two_percent(spark):
    n = 30000
    # Made-up postings for the test: 20,000 employers over three months.
    rows = [(str(i), f"u{i}", None, f"Company {i % 20000}", None, None, "body", None,
             dt.datetime(2026, 3 + i % 3, 2), "done") for i in range(n)]
    df = spark.createDataFrame(rows, POSTINGS)
    got = {r.month: r.distinct_est for r in sketches.approx_distinct_companies(df).collect()}
    assert abs(got["all"] - 20000) <= 0.02 * 20000
    assert set(got) == {"2026-03", "2026-04", "2026-05", "all"}
