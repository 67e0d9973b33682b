"""Small tables, made up for the test, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import rows_of, same_rows
from jobmarket.operators import crawl, market, quality
from jobmarket.sources.schemas import DETAIL_PAGES, FETCH_LOG, INSIGHTS, POSTINGS

AT = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _table(spark, schema, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


@pytest.fixture(scope="module")
def postings(spark):
    columns = ["id", "title", "company", "location", "body", "extraction_status"]
    return _table(spark, POSTINGS, [dict(zip(columns, r)) for r in [
        ("1", "Dev", "Acme", "Oulu", "a", "done"),
        ("2", "dev ", "Acme", "Oulu", "b", "done"),
        ("3", "Ops", "Unknown", "Unknown", "c", "done"),
        ("4", None, None, "Pending", "", "pending"),
        ("5", "Lead", "Beta", "Turku", "d", "failed"),
    ]])


@pytest.fixture(scope="module")
def insights(spark):
    return spark.createDataFrame([
        ("1", "Developer", "Senior", ["Go", "SQL"], ["dbt"], True, True, "2-5", "Remote", AT),
        ("2", "Developer", "Mid", ["Go"], None, False, False, None, None, AT),
        ("3", "Tester", "Mid", None, [], True, None, "2-5", "Hybrid", AT),
    ], INSIGHTS)


THIRD = 100 / 3
POSTING_TABLES = {
    quality.status_summary: [("done", 3, 60), ("failed", 1, 20), ("pending", 1, 20)],
    quality.company_quality: [(4, 1, 25, 3)],
    quality.location_quality: [(4, 1, 25, 3)],
    quality.geographic_distribution: [(1, "Oulu", 2, 2 * THIRD), (2, "Turku", 1, THIRD)],
    quality.location_completeness: [
        ("completeness", 1, "null", 0, 0), ("completeness", 2, "empty", 0, 0),
        ("completeness", 3, "pending", 0, 0), ("completeness", 4, "valid", 3, 100),
        ("top", 1, "Oulu", 2, 2 * THIRD), ("top", 2, "Unknown", 1, THIRD)],
}
INSIGHT_TABLES = {
    market.seniority_distribution: [("Mid", 2, 2 * THIRD), ("Senior", 1, THIRD)],
    market.experience_distribution: [("2-5", 2, 100)],
    market.remote_distribution: [("Hybrid", 1, 50), ("Remote", 1, 50)],
    market.top_roles: [(1, "Developer", 2, 2 * THIRD), (2, "Tester", 1, THIRD)],
    market.skills_by_seniority: [("Mid", 1, "Go", 1), ("Senior", 1, "Go", 1),
                                 ("Senior", 2, "SQL", 1)],
}
JOINT_TABLES = {
    quality.headline_metrics: [(5, 3, 1, 60, 2 * THIRD, "Go", "dbt", "Oulu", 2)],
    quality.progress_snapshot: [(1, 3, 1, 5, 3, 100)],
    quality.crawl_summary: [
        ("hydration", 1, "total", 5, 100), ("hydration", 2, "hydrated", 4, 80),
        ("hydration", 3, "failed", 1, 20), ("hydration", 4, "pending", 1, 20),
        ("roles", 1, "Developer", 2, 2 * THIRD), ("roles", 2, "Tester", 1, THIRD),
        ("skills", 1, "Go", 2, 2 * THIRD), ("skills", 2, "SQL", 1, THIRD)],
    quality.data_quality_report: sorted({
        "total": 5, "hydrated": 4, "hydrated_pct": 80, "extracted": 3, "extracted_pct": 60,
        "company_unknown": 1, "company_unknown_pct": 25, "distinct_companies": 3,
        "location_unknown": 1, "location_unknown_pct": 25, "distinct_locations": 3,
        "title_duplicates": 1, "finnish_required": 1, "finnish_not_required": 1,
        "finnish_unknown": 1, "finnish_required_pct": THIRD}.items()),
    quality.report_dataset: [
        ("experience", 1, "2-5", 2), ("locations", 1, "Oulu", 2), ("locations", 2, "Turku", 1),
        ("remote", 1, "Hybrid", 1), ("remote", 2, "Remote", 1), ("seniority", 1, "Mid", 2),
        ("seniority", 2, "Senior", 1), ("skills", 1, "Go", 2), ("skills", 2, "SQL", 1),
        ("tools", 1, "dbt", 1)],
}


def _assert_rows(df, expected):
    got = rows_of(df)
    # Shares may be rounded to two places.
    assert same_rows(got, expected, tol=1e-2), got


@pytest.mark.parametrize("table", POSTING_TABLES, ids=lambda f: f.__name__)
def test_tables_over_postings(postings, table):
    _assert_rows(table(postings), POSTING_TABLES[table])


@pytest.mark.parametrize("table", INSIGHT_TABLES, ids=lambda f: f.__name__)
def test_tables_over_insights(insights, table):
    _assert_rows(table(insights), INSIGHT_TABLES[table])


@pytest.mark.parametrize("table", JOINT_TABLES, ids=lambda f: f.__name__)
def test_tables_over_both(postings, insights, table):
    _assert_rows(table(postings, insights), JOINT_TABLES[table])


def _log(spark, answers: dict[str, list]):
    rows = [{"fetch_id": 10 * i + n, "url": url, "attempt": n, "status_code": code,
             "fetched_at": AT + dt.timedelta(minutes=n)}
            for i, (url, codes) in enumerate(answers.items()) for n, code in enumerate(codes, 1)]
    # Every attempt is logged twice.
    return _table(spark, FETCH_LOG, rows + rows)


def test_fetch_outcomes(spark):
    log = _log(spark, {
        "answered": [503, 200], "gone": [404], "gone-at-once": [404, 200],
        "given-up": [503, None, 429], "open": [None], "redirected": [301, 410]})
    assert rows_of(crawl.triage_fetches(log)) == [
        ("answered", "ok", 2, 200), ("given-up", "failed", 3, 429), ("gone", "shell", 1, 404),
        ("gone-at-once", "shell", 1, 404), ("open", "retry", 1, None),
        ("redirected", "shell", 2, 410)]


def test_hydration_of_single_shells(spark):
    suffix = "/lisaa_suosikkeihin"
    shells = ["both-spellings" + suffix, "given-up", "latest", "open", "walled"]
    stored = _table(spark, POSTINGS, [
        *[{"id": u, "url": u, "body": "", "extraction_status": "pending"} for u in shells],
        {"id": "full", "url": "full", "title": "Old", "body": "old", "extraction_status": "done"}])
    log = _log(spark, {"both-spellings": [200], "given-up": [503, 503, 503], "latest": [200],
                       "open": [503], "walled": [200], "full": [200]})

    def page(number, url, title, minute=0):
        text = f"<html><body><h1>{title}</h1><main>{title} {'work ' * 30}</main></body></html>"
        return {"page_id": number, "url": url, "html": text,
                "fetched_at": AT + dt.timedelta(minutes=minute)}

    pages = _table(spark, DETAIL_PAGES, [
        page(1, "both-spellings", "Coder"), page(2, "latest", "Newest", 5),
        page(3, "latest", "Older", 1), page(4, "full", "New"), page(5, "walled", "404 Not Found")])
    after = crawl.hydrate_details(stored, log, pages)
    assert rows_of(after.select("id", "title", "extraction_status")) == [
        ("both-spellings" + suffix, "Coder", "pending"), ("full", "Old", "done"),
        ("given-up", None, "failed"), ("latest", "Newest", "pending"), ("open", None, "pending"),
        ("walled", None, "pending")]
