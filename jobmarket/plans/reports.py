"""Report jobs: the whole analytics run and the large-scale estimates."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.functions.text import has_text
from jobmarket.operators import market, quality, sketches
from jobmarket.sources.tables import read_table, run_dir_for, table_path


def approx_skill_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter skills (at least 0.5% of mentions) with their counts."""
    return sketches.approx_skill_demand(read_table(spark, tables_dir, "insights"))


def approx_distinct_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct employers per month of discovery and overall."""
    return sketches.approx_distinct_companies(read_table(spark, tables_dir, "postings"))


def _section(name: str, df: DataFrame, item: str, value: str | None = "pct",
             part: str | None = None) -> DataFrame:
    """``df`` as rows (section, part, item, rank, n, value), NULL where it has no such column."""
    def column(c: str | None, kind: str):
        return (F.col(c) if c in df.columns else F.lit(None)).cast(kind)

    return df.select(
        F.lit(name).alias("section"),
        (F.col(part) if part else F.lit("")).alias("part"),
        F.col(item).alias("item"),
        column("rank", "int").alias("rank"),
        column("n", "long").alias("n"),
        column(value, "double").alias("value"),
    )


def analytics_report(spark: SparkSession, tables_dir: str,
                     out_dir: str | None = None) -> DataFrame:
    """The data-quality report, the market tables, the extraction status and the
    dashboard's series, written together.

    All tables go out in one write as a long table (section, part, item, rank,
    n, value) partitioned by section, so each table is its own folder and the
    whole run is one job.  ``part`` tells equal items of a section apart: a
    seniority level, a pair's first skill or a dashboard series.  The two
    inputs are read once into narrow cached copies: posting bodies are replaced
    by a marker that keeps only NULL / empty / non-empty, so the cache holds no
    page text.
    """
    run_dir = run_dir_for(spark, "analytics_report", out_dir)
    body_marker = F.when(has_text("body"), F.lit("x")).otherwise(F.col("body")).alias("body")
    postings = read_table(spark, tables_dir, "postings").select(
        "id", "title", "company", "location", body_marker, "content_hash", "scraped_at",
        "extraction_status").persist(StorageLevel.MEMORY_AND_DISK)
    insights = read_table(spark, tables_dir, "insights").persist(StorageLevel.MEMORY_AND_DISK)
    totals = market.insight_totals(insights)
    t = totals.getField
    sections = [
        _section("data_quality_report",
                 quality.data_quality_report(postings, insights, totals), "metric", "value"),
        _section("top_skills", market.top_skills(insights, total=t("skills")), "skill"),
        _section("top_frameworks_tools",
                 market.top_frameworks_tools(insights, total=t("tools")), "tool"),
        _section("skill_cooccurrence", market.skill_cooccurrence(insights, total=t("rows")),
                 "skill_b", part="skill_a"),
        _section("skills_by_seniority", market.skills_by_seniority(insights), "skill",
                 part="seniority"),
        _section("seniority_distribution", market.seniority_distribution(insights, t("rows")),
                 "seniority"),
        _section("experience_distribution",
                 market.experience_distribution(insights, t("experience")),
                 "years_experience_required"),
        _section("remote_distribution", market.remote_distribution(insights, t("remote")),
                 "remote_work_available"),
        _section("top_roles", market.top_roles(insights, total=t("rows")), "role"),
        _section("geographic_distribution", quality.geographic_distribution(postings),
                 "location"),
        _section("status_summary", quality.status_summary(postings), "extraction_status"),
        _section("dashboard", quality.report_dataset(postings, insights), "label",
                 part="section"),
    ]
    report = reduce(DataFrame.unionByName, sections)
    path = table_path(run_dir, "analytics_report")
    try:
        report.write.mode("errorifexists").partitionBy("section").parquet(path)
    finally:
        postings.unpersist()
        insights.unpersist()
    return spark.read.schema(report.schema).parquet(path).select(*report.columns)


# --- The same results in SQL -------------------------------------------------

# Exact distinct counts; the estimate equals them while they are small.
APPROX_DISTINCT_COMPANIES_SQL = """
WITH p AS (SELECT strftime(timezone('UTC', scraped_at), '%Y-%m') AS month, company
           FROM postings
           WHERE body IS NOT NULL AND body <> '' AND company IS NOT NULL)
SELECT month, CAST(count(DISTINCT company) AS DOUBLE) AS distinct_est FROM p GROUP BY month
UNION ALL
SELECT 'all', CAST(count(DISTINCT company) AS DOUBLE) FROM p
"""
