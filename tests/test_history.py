"""Status periods, blocking episodes and listing lifetimes."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest

from conftest import assert_matches_sql, data_root, rows_of, same_rows
from jobmarket.operators import crawl, history
from jobmarket.plans import history as jobs
from jobmarket.sources.schemas import DETAIL_PAGES, FETCH_LOG, MODEL_OUTPUTS, STATUS_CHANGES
from jobmarket.sources.tables import read_table

SCALES = ["sf0.001", "sf0.01", "odd"]


def at(hour):
    return dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)


@pytest.mark.parametrize("scale", SCALES)
def test_status_intervals_match_sql(spark, scale):
    tables_dir = f"{data_root()}/{scale}"
    assert_matches_sql(jobs.status_intervals(spark, tables_dir), jobs.STATUS_INTERVALS_SQL,
                       tables_dir, ["status_changes", "model_outputs"])


def test_late_repeated_and_simultaneous_changes(spark):
    # Made-up feed in order of arrival.
    changes = spark.createDataFrame([
        (1, "p", None, "pending", at(0)), (2, "p", "x", "done", at(5)),
        (3, "p", "x", "failed", at(3)), (3, "p", "x", "failed", at(3)),
        (4, "p", "x", "done", at(3)), (5, "p", "x", "pending", at(9)),
    ], STATUS_CHANGES)
    replies = spark.createDataFrame([
        (1, "p", at(-1), ""), (2, "p", at(3), ""), (2, "p", at(3), ""), (3, "p", at(8.9), ""),
        (4, "p", at(99), ""), (5, "q", at(1), "")], MODEL_OUTPUTS)
    assert history.status_intervals(changes, replies).orderBy("valid_from").select(
        "status", "valid_from", "replies").collect() == [
        ("pending", at(0).replace(tzinfo=None), 0), ("done", at(3).replace(tzinfo=None), 2),
        ("pending", at(9).replace(tzinfo=None), 1)]


def replayed_episodes(log, good):
    """One pass over all attempts in order."""
    episodes, open_ = [], None
    for fetched_at, fetch_id, attempt, code in sorted(log):
        if code == 200 and fetch_id in good:
            if open_:
                episodes.append((*open_, fetched_at))
            open_ = None
            continue
        retryable = code is None or code in (429, 503) or (code < 400 and code != 200)
        if retryable and attempt < 3:
            continue
        first = open_ or (fetch_id, fetched_at, None, 0, 0)
        n = first[3] + 1
        open_ = (first[0], first[1], fetched_at, n, n // 30)
    if open_:
        episodes.append((*open_, None))
    return sorted(episodes)


@pytest.mark.parametrize("scale", SCALES)
def test_episodes_match_a_replay(spark, scale):
    tables_dir = f"{data_root()}/{scale}"
    log = {(r.fetched_at, r.fetch_id, r.attempt, r.status_code)
           for r in read_table(spark, tables_dir, "fetch_log").collect()}
    good = {r.fetch_id for r in history.good_fetches(
        read_table(spark, tables_dir, "detail_pages")).collect()}
    got = jobs.blocking_episodes(spark, tables_dir).collect()
    assert sorted(map(tuple, got)) == replayed_episodes(log, good)


def test_a_long_episode_spans_quiet_hours(spark):
    # Made-up attempts: 65 refusals over two days, ignored retries, then a page.
    page = f"<html><body><h1>Data Engineer</h1>{'text ' * 30}</body></html>"
    log = [(i, "u", 1, 403, at(i * 0.7)) for i in range(65)]
    log += [(100, "u", 1, 429, at(60)), (101, "u", 3, 429, at(61)), (102, "u", 1, 200, at(90)),
            (103, "v", 1, 200, at(91)), (104, "v", 1, 404, at(92))]
    pages = [(1, 103, "v", at(91), page), (2, 102, "u", at(90), "<h1>short</h1>")]
    got = history.blocking_episodes(spark.createDataFrame(log, FETCH_LOG),
                                    spark.createDataFrame(pages, DETAIL_PAGES))
    assert rows_of(got.select("first_fetch_id", "failures", "cooldowns", "recovered_at")) == [
        (0, 67, 2, at(91).replace(tzinfo=None)), (104, 1, 0, None)]


@pytest.mark.parametrize("scale", SCALES)
def test_lifetimes_match_plain_python(spark, scale):
    tables_dir = f"{data_root()}/{scale}"
    suffix = "/lisaa_suosikkeihin"
    index_pages, postings, insights = [
        read_table(spark, tables_dir, t) for t in ["index_pages", "postings", "insights"]]
    fetched = {r.page_id: r.fetched_at for r in index_pages.collect()}
    times: dict[str, list] = {}
    for r in crawl.posting_links(index_pages).collect():
        times.setdefault(r.url.removesuffix(suffix), []).append(fetched[r.page_id])
    roles = {r.id: r.standardized_role for r in insights.collect()}
    ads: dict[str, list] = {}
    for r in postings.collect():
        ads.setdefault(r.url.removesuffix(suffix), []).append(r.id)
    days: dict[str, list] = {}
    for ad in ads.keys() & times.keys():
        known = sorted(i for i in ads[ad] if i in roles)
        role = (roles[known[0]] if known else None) or "Unknown"
        days.setdefault(role, []).append((max(times[ad]) - min(times[ad])) / dt.timedelta(days=1))
    expected = sorted((role, len(d), statistics.median(d), max(d)) for role, d in days.items())
    assert same_rows(sorted(rows_of(jobs.listing_lifetimes(spark, tables_dir))), expected)
