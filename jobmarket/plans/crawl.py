"""Crawl jobs: listing pages to new posting shells, fetch logs to outcomes,
detail pages to hydrated postings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.operators import crawl
from jobmarket.session import new_run_dir
from jobmarket.sources.tables import (
    read_table,
    run_dir_for,
    table_path,
    write_table,
    write_tables,
)


def discover_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting links on the stored listing pages and whether each is stored."""
    return crawl.discover_links(read_table(spark, tables_dir, "index_pages"),
                                read_table(spark, tables_dir, "postings"))


def link_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting links found, new and already known on each stored listing page.

    The links are stored first: they are needed twice, and pages are parsed once.
    """
    index_pages = read_table(spark, tables_dir, "index_pages")
    links = write_table(crawl.posting_links(index_pages),
                        table_path(new_run_dir(spark, "link_counts"), "links"))
    return crawl.link_counts(links, index_pages, read_table(spark, tables_dir, "postings"))


def register_new_urls(spark: SparkSession, tables_dir: str,
                      run_time: dt.datetime | None = None) -> DataFrame:
    """The pending shells a crawl of the listing pages would add."""
    return crawl.register_new_urls(read_table(spark, tables_dir, "index_pages"),
                                   read_table(spark, tables_dir, "postings"), run_time)


def crawl_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                run_time: dt.datetime | None = None) -> DataFrame:
    """Add shells for new posting links and write the new postings table.

    A re-run on its own output adds nothing: every URL it would add is then
    stored.
    """
    index_pages = read_table(spark, tables_dir, "index_pages")
    postings = read_table(spark, tables_dir, "postings")
    shells = crawl.register_new_urls(index_pages, postings, run_time)
    run_dir = run_dir_for(spark, "crawl_index", out_dir)
    return write_tables({"postings": crawl.add_shells(postings, shells)}, run_dir)["postings"]


def triage_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fetch outcome per URL."""
    return crawl.triage_fetches(read_table(spark, tables_dir, "fetch_log"))


def fetch_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs and attempts per fetch outcome, with each outcome's share of URLs."""
    t = crawl.triage_fetches(read_table(spark, tables_dir, "fetch_log"))
    total = t.agg(F.count(F.lit(1))).scalar()
    return t.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("urls"), F.sum("attempts").cast("long").alias("attempts")
    ).select("outcome", "urls",
             (F.lit(100.0) * F.col("urls") / total.cast("double")).alias("pct"), "attempts")


def hydrate_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shells filled by stored detail pages, with their new fields."""
    return crawl.hydrate_postings(read_table(spark, tables_dir, "postings"),
                                  read_table(spark, tables_dir, "detail_pages"))


def hydrate_details(spark: SparkSession, tables_dir: str,
                    out_dir: str | None = None) -> DataFrame:
    """Apply fetch outcomes and pages to shells; write the new postings table."""
    new = crawl.hydrate_details(read_table(spark, tables_dir, "postings"),
                                read_table(spark, tables_dir, "fetch_log"),
                                read_table(spark, tables_dir, "detail_pages"))
    run_dir = run_dir_for(spark, "hydrate_details", out_dir)
    return write_tables({"postings": new}, run_dir)["postings"]


# --- The same results in SQL -------------------------------------------------

TRIAGE_FETCHES_SQL = """
WITH log AS (SELECT DISTINCT fetch_id, url, attempt, status_code, fetched_at FROM fetch_log),
k AS (SELECT *, (status_code IS NULL OR status_code IN (429, 503)
                 OR (status_code < 400 AND status_code <> 200)) AS retryable FROM log),
ends AS (SELECT url, first((attempt, fetched_at, fetch_id) ORDER BY attempt, fetched_at, fetch_id)
                AS end_key,
                first(status_code ORDER BY attempt, fetched_at, fetch_id) AS end_code
         FROM k WHERE NOT retryable GROUP BY url),
w AS (SELECT k.*, e.end_key, e.end_code FROM k LEFT JOIN ends e USING (url)
      WHERE e.end_key IS NULL OR (k.attempt, k.fetched_at, k.fetch_id) <= e.end_key)
SELECT url,
  CASE WHEN any_value(end_key) IS NOT NULL AND any_value(end_code) = 200 THEN 'ok'
       WHEN any_value(end_key) IS NOT NULL THEN 'shell'
       WHEN count_if(retryable) >= 3 THEN 'failed' ELSE 'retry' END AS outcome,
  count(*) AS attempts,
  CAST(last(status_code ORDER BY attempt, fetched_at, fetch_id) AS INTEGER) AS final_code
FROM w GROUP BY url
"""

FETCH_OUTCOME_SUMMARY_SQL = f"""
WITH t AS ({TRIAGE_FETCHES_SQL}),
n AS (SELECT count(*) AS n FROM t)
SELECT outcome, count(*) AS urls, CAST(100.0 AS DOUBLE) * count(*) / any_value(n) AS pct,
       CAST(sum(attempts) AS BIGINT) AS attempts
FROM t, n GROUP BY outcome
"""
