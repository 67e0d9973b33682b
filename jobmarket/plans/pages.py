"""Page jobs over stored detail pages: screens, title, body, company, location,
registry id and prompt text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobmarket.functions.text import SQL_WHITESPACE
from jobmarket.operators import pages
from jobmarket.sources.tables import read_table


def _detail_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "detail_pages")


def flag_blocked_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that are empty, not a posting, or a login wall."""
    return pages.flag_blocked_pages(_detail_pages(spark, tables_dir))


def page_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.page_title(_detail_pages(spark, tables_dir))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.page_main_text(_detail_pages(spark, tables_dir))


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.clean_text(_detail_pages(spark, tables_dir))


def page_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.page_company(_detail_pages(spark, tables_dir))


def page_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.page_location(_detail_pages(spark, tables_dir))


def page_registry_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.page_registry_id(_detail_pages(spark, tables_dir))


# --- The same results in SQL -------------------------------------------------

FLAG_BLOCKED_PAGES_SQL = f"""
SELECT page_id, url,
  coalesce(html IS NULL
    OR length(trim(html, {SQL_WHITESPACE})) < 100
    OR (NOT contains(lower(html), '<h1') AND NOT contains(lower(html), '<body'))
    OR (contains(lower(html), '<form')
        AND (contains(lower(html), 'login') OR contains(lower(html), 'password'))
        AND (contains(lower(html), 'sign in') OR contains(lower(html), 'login button'))),
    true) AS blocked
FROM detail_pages
"""
