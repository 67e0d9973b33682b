"""Work-list and per-posting key jobs: URLs, titles, extraction and hydration queues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobmarket.functions.roles import (
    JUNIOR_TITLE_KEYWORDS,
    LEAD_TITLE_KEYWORDS,
    SENIOR_TITLE_KEYWORDS,
)
from jobmarket.functions.screens import FAVOURITES_SUFFIX, INVALID_TITLE_PHRASES
from jobmarket.functions.text import SQL_WHITESPACE
from jobmarket.operators import worklists
from jobmarket.sources.tables import read_table


def _postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "postings")


def canonicalize_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting URLs without the add-to-favourites suffix."""
    return worklists.canonicalize_urls(_postings(spark, tables_dir))


def flag_invalid_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each stored title would pass the title screen."""
    return worklists.flag_invalid_titles(_postings(spark, tables_dir))


def pending_extractions(spark: SparkSession, tables_dir: str,
                        limit: int | None = None) -> DataFrame:
    """Every pending posting with the columns extraction needs."""
    return worklists.pending_extractions(_postings(spark, tables_dir), limit)


def hydration_backlog(spark: SparkSession, tables_dir: str, batch_size: int = 500) -> DataFrame:
    """The next 500 shells to hydrate, with the backlog size and cycles."""
    return worklists.hydration_backlog(_postings(spark, tables_dir), batch_size)


def title_seniority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insight seniority after the title-keyword override."""
    return worklists.title_seniority(read_table(spark, tables_dir, "insights"),
                                     _postings(spark, tables_dir))


# --- The same results in SQL -------------------------------------------------


def _any(x: str, words: list[str]) -> str:
    return "(" + " OR ".join(f"contains({x}, '{w}')" for w in words) + ")"


CANONICALIZE_URLS_SQL = f"""
SELECT id, url,
       CASE WHEN ends_with(url, '{FAVOURITES_SUFFIX}')
            THEN left(url, length(url) - {len(FAVOURITES_SUFFIX)}) ELSE url END AS canonical_url
FROM postings
"""

FLAG_INVALID_TITLES_SQL = f"""
SELECT id, title,
       coalesce(title IS NOT NULL AND length(trim(title, {SQL_WHITESPACE})) >= 3
                AND NOT {_any('lower(title)', INVALID_TITLE_PHRASES)}, false) AS valid
FROM postings
"""

PENDING_EXTRACTIONS_SQL = """
SELECT id, url, title, company, location, body, content_hash FROM postings
WHERE extraction_status = 'pending'
"""

HYDRATION_BACKLOG_SQL = """
WITH s AS (SELECT id, url, scraped_at FROM postings WHERE body IS NULL OR body = ''),
b AS (SELECT count(*) AS backlog FROM s)
SELECT CAST(row_number() OVER (ORDER BY scraped_at NULLS LAST, id) AS INTEGER) AS batch_rank,
       id, url, backlog, CAST(ceil(backlog / 500.0) AS BIGINT) AS cycles
FROM s, b ORDER BY batch_rank LIMIT 500
"""

TITLE_SENIORITY_SQL = f"""
SELECT i.id,
  CASE WHEN i.seniority IN ('Mid', 'Unknown') AND p.title IS NOT NULL AND p.title <> ''
            AND p.title <> 'Unknown' THEN
    CASE WHEN {_any('lower(p.title)', LEAD_TITLE_KEYWORDS)} THEN 'Lead'
         WHEN {_any('lower(p.title)', SENIOR_TITLE_KEYWORDS)} THEN 'Senior'
         WHEN {_any('lower(p.title)', JUNIOR_TITLE_KEYWORDS)} THEN 'Junior'
         ELSE i.seniority END
  ELSE i.seniority END AS seniority
FROM insights i LEFT JOIN postings p USING (id)
"""
