"""Quality and dashboard jobs: SQL comparison plus hand-worked cases."""

from __future__ import annotations

import pytest

from conftest import assert_matches_sql, rows_of
from jobmarket.operators import quality
from jobmarket.plans import quality as jobs
from jobmarket.sources.schemas import POSTINGS

CASES = [
    ("geographic_distribution", jobs.geographic_distribution, jobs.GEOGRAPHIC_DISTRIBUTION_SQL),
    ("location_counts", jobs.location_counts, jobs.LOCATION_COUNTS_SQL),
    ("location_completeness", jobs.location_completeness, jobs.LOCATION_COMPLETENESS_SQL),
    ("location_quality", jobs.location_quality, jobs.LOCATION_QUALITY_SQL),
    ("company_quality", jobs.company_quality, jobs.COMPANY_QUALITY_SQL),
    ("status_summary", jobs.status_summary, jobs.STATUS_SUMMARY_SQL),
    ("hydration_summary", jobs.hydration_summary, jobs.HYDRATION_SUMMARY_SQL),
    ("duplicate_summary", jobs.duplicate_summary, jobs.DUPLICATE_SUMMARY_SQL),
    ("data_quality_report", jobs.data_quality_report, jobs.DATA_QUALITY_REPORT_SQL),
    ("headline_metrics", jobs.headline_metrics, jobs.HEADLINE_METRICS_SQL),
    ("progress_snapshot", jobs.progress_snapshot, jobs.PROGRESS_SNAPSHOT_SQL),
    ("crawl_summary", jobs.crawl_summary, jobs.CRAWL_SUMMARY_SQL),
    ("report_dataset", jobs.report_dataset, jobs.REPORT_DATASET_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir, ["insights", "postings"])


def _postings(spark, rows):
    """Made-up postings for the test, one per (title, location, body, status)."""
    full = [(str(i), f"https://x/{i}", title, "Acme", loc, None, body, None, None, status)
            for i, (title, loc, body, status) in enumerate(rows)]
    return spark.createDataFrame(full, POSTINGS)


def test_duplicate_summary_counts_case_and_ignored_titles(spark):
    df = _postings(spark, [("Dev", "X", "b", "done"), ("dev", "X", "b", "done"),
                           ("Ops", "X", "b", "done"), ("Unknown", "X", "b", "done"),
                           ("Dev", "X", "", "done")])
    assert rows_of(quality.duplicate_summary(df)) == [(4, 3, 2, 1)]


def test_location_counts_total_row_when_empty(spark):
    df = _postings(spark, [("Dev", "Pending", "b", "done"), ("Dev", "Oulu", "b", "pending")])
    assert rows_of(quality.location_counts(df)) == [(None, 0, True)]


def test_hydration_shells_and_failed_overlap(spark):
    df = _postings(spark, [("a", None, "", "failed"), ("b", None, "text", "done"),
                           ("c", None, None, "pending")])
    assert rows_of(quality.hydration_summary(df)) == [
        (3, 1, 100 / 3, 1, 100 / 3, 2, 200 / 3)]


def test_location_counts_all_reports_unknown_apart(spark):
    df = _postings(spark, [("a", "Unknown", "b", "pending"), ("b", "Unknown", "b", "done"),
                           ("c", "Oulu", "b", "pending"), ("d", None, "b", "done")])
    got = [tuple(r) for r in quality.location_counts(df, "all").collect()]
    assert got == [("Oulu", 1, False), ("Unknown", 2, False), (None, 3, True)]
