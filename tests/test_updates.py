"""Keyed table updates: whole-row upserts and status changes."""

from __future__ import annotations

import datetime as dt

from conftest import rows_of
from jobmarket.operators.updates import mark_status, requeue_failed, upsert_by_id
from jobmarket.sources.schemas import FAILURES, POSTINGS


def _failures(spark, rows):
    # Made-up failure rows for the test.
    return spark.createDataFrame(
        [(i, raw, msg, dt.datetime(2026, 5, d)) for i, raw, msg, d in rows], FAILURES)


def test_upsert_replaces_whole_rows_and_keeps_the_rest(spark):
    old = _failures(spark, [("a", "x", "old", 1), ("b", "y", "old", 1)])
    new = _failures(spark, [("b", "", "new", 2), ("c", "z", "new", 2)])
    got = rows_of(upsert_by_id(old, new).select("id", "raw_output", "error_message"))
    assert got == [("a", "x", "old"), ("b", "", "new"), ("c", "z", "new")]
    assert rows_of(upsert_by_id(upsert_by_id(old, new), new)) == rows_of(upsert_by_id(old, new))


def test_status_updates_ignore_unknown_ids_and_requeue_only_failed(spark):
    # Made-up postings for the test.
    posts = spark.createDataFrame(
        [(i, f"u{i}", None, None, None, None, "", None, None, s)
         for i, s in [("a", "pending"), ("b", "failed"), ("c", "done")]], POSTINGS)
    batch = spark.createDataFrame([("a", "done"), ("zz", "failed")], "id string, extraction_status string")
    got = rows_of(mark_status(posts, batch).select("id", "extraction_status"))
    assert got == [("a", "done"), ("b", "failed"), ("c", "done")]
    again = rows_of(requeue_failed(requeue_failed(posts)).select("id", "extraction_status"))
    assert again == [("a", "pending"), ("b", "pending"), ("c", "done")]
