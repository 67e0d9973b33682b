"""Streams equal their batch forms, also after a stop and restart midway."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pytest

from conftest import rows_of
from jobmarket.operators import crawl
from jobmarket.sources.schemas import TABLES
from jobmarket.sources.tables import read_table
from jobmarket.streaming import jobs


def _split_source(spark, tables_dir, table, scratch, parts=2):
    """Write ``table`` as ``parts`` folders of files, for feeding a stream in steps."""
    df = read_table(spark, tables_dir, table)
    pieces = df.randomSplit([1.0] * parts, seed=11)
    folders = []
    for i, piece in enumerate(pieces):
        folder = f"{scratch}/piece{i}"
        piece.repartition(3).write.parquet(folder)
        folders.append(folder)
    src = f"{scratch}/src"
    os.makedirs(src)
    return src, folders


def _arrive(src, folder, tag):
    for f in glob.glob(f"{folder}/*.parquet"):
        shutil.copy(f, f"{src}/{tag}-{os.path.basename(f)}")


def test_progress_equals_batch_after_restart(spark, sf001, scratch_dir):
    src, pieces = _split_source(spark, sf001, "status_changes", scratch_dir)
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    _arrive(src, pieces[0], "a")
    jobs.stream_progress(spark, sf001, source=src, out_dir=out, checkpoint=ck,
                         max_files_per_trigger=1)
    _arrive(src, pieces[1], "b")
    # Redeliver the first piece: repeated change ids must not count again.
    _arrive(src, pieces[0], "again")
    got = jobs.stream_progress(spark, sf001, source=src, out_dir=out, checkpoint=ck)
    expected = jobs.net_by_status(read_table(spark, sf001, "status_changes"))
    assert rows_of(got) == rows_of(expected)


def test_progress_whole_table_equals_batch(spark, odd):
    got = jobs.stream_progress(spark, odd)
    assert rows_of(got) == rows_of(jobs.net_by_status(read_table(spark, odd, "status_changes")))


def test_ingest_registers_each_url_once_across_restarts(spark, sf001, scratch_dir):
    src, pieces = _split_source(spark, sf001, "index_pages", scratch_dir)
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    _arrive(src, pieces[0], "a")
    jobs.stream_ingest(spark, sf001, source=src, out_dir=out, checkpoint=ck,
                       max_files_per_trigger=1)
    _arrive(src, pieces[1], "b")
    _arrive(src, pieces[0], "again")
    got = jobs.stream_ingest(spark, sf001, source=src, out_dir=out, checkpoint=ck)
    expected = crawl.register_new_urls(read_table(spark, sf001, "index_pages"),
                                       read_table(spark, sf001, "postings"))
    cols = ["id", "url", "title", "company", "location", "posted_date", "body", "content_hash",
            "extraction_status"]
    assert got.select("url").distinct().count() == got.count()
    assert rows_of(got.select(*cols)) == rows_of(expected.select(*cols))


@pytest.mark.parametrize("pages_first", [True, False])
def test_hydrate_equals_batch_after_restart(spark, odd, scratch_dir, pages_first):
    """Attempts and pages arrive in pieces, one feed far ahead of the other."""
    tables = {"fetch_log": "attempts", "detail_pages": "pages"}
    feeds = {}
    for table, name in tables.items():
        os.makedirs(f"{scratch_dir}/{table}")
        feeds[name] = _split_source(spark, odd, table, f"{scratch_dir}/{table}")
    ahead, behind = ("pages", "attempts") if pages_first else ("attempts", "pages")

    def run(merged: str):
        return jobs.stream_hydrate(
            spark, odd, feeds["attempts"][0], feeds["pages"][0], f"{scratch_dir}/out",
            f"{scratch_dir}/ck", max_files_per_trigger=2, merged_dir=f"{scratch_dir}/{merged}")

    # The later half of each feed first.
    _arrive(feeds[ahead][0], feeds[ahead][1][1], "a")
    run("first")
    _arrive(feeds[ahead][0], feeds[ahead][1][0], "b")
    _arrive(feeds[behind][0], feeds[behind][1][1], "a")
    run("second")
    _arrive(feeds[behind][0], feeds[behind][1][0], "b")
    _arrive(feeds[ahead][0], feeds[ahead][1][1], "again")
    got = run("third")
    expected = crawl.hydrate_details(*[read_table(spark, odd, t) for t in
                                       ["postings", "fetch_log", "detail_pages"]])
    assert rows_of(got) == rows_of(expected)


def test_later_pages_and_fetches_change_a_shell(spark, scratch_dir):
    # Made-up feeds: a shell fails, is then fetched, and gets a newer page.
    def at(day):
        return dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc)

    def arrive(table, rows):
        spark.createDataFrame(rows, TABLES[table]).write.mode("append").parquet(
            f"{scratch_dir}/{table}")

    def page(n, title):
        return (n, n, "u", at(n), f"<html><body><h1>{title}</h1><main>{'text ' * 30}</main></body>")

    spark.createDataFrame(
        [("1", "u", None, None, None, None, "", None, at(1), "pending")], TABLES["postings"]
    ).write.parquet(f"{scratch_dir}/postings.parquet")
    state = []
    for step, (attempts, pages) in enumerate([
            ([(1, "u", 1, 429, at(1)), (2, "u", 2, 503, at(1)), (3, "u", 3, None, at(1))], []),
            ([(5, "u/lisaa_suosikkeihin", 1, 200, at(5))], []),
            ([], [page(5, "Newer title")]),
            ([], [page(4, "Older title")]),
            ([], [page(6, "Sign in")])]):
        arrive("fetch_log", attempts)
        arrive("detail_pages", pages)
        row = jobs.stream_hydrate(
            spark, scratch_dir, f"{scratch_dir}/fetch_log", f"{scratch_dir}/detail_pages",
            f"{scratch_dir}/out", merged_dir=f"{scratch_dir}/merged{step}").first()
        state.append((row.title, row.extraction_status))
    assert state == [(None, "failed"), (None, "pending"), ("Newer title", "pending"),
                     ("Newer title", "pending"), (None, "pending")]
