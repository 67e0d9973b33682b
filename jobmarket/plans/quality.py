"""Data-quality, progress and dashboard jobs over postings and insights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobmarket.functions.text import SQL_WHITESPACE
from jobmarket.operators import quality
from jobmarket.sources.tables import read_table, run_dir_for, table_path


def _postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "postings")


def _insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "insights")


def geographic_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 15 known locations with their share (2 dp)."""
    return quality.geographic_distribution(_postings(spark, tables_dir))


def location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings per location among finished postings, with a total row."""
    return quality.location_counts(_postings(spark, tables_dir))


def location_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.location_completeness(_postings(spark, tables_dir))


def location_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.location_quality(_postings(spark, tables_dir))


def company_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.company_quality(_postings(spark, tables_dir))


def status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.status_summary(_postings(spark, tables_dir))


def hydration_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.hydration_summary(_postings(spark, tables_dir))


def duplicate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_summary(_postings(spark, tables_dir))


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.data_quality_report(_postings(spark, tables_dir), _insights(spark, tables_dir))


def headline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.headline_metrics(_postings(spark, tables_dir), _insights(spark, tables_dir))


def progress_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.progress_snapshot(_postings(spark, tables_dir), _insights(spark, tables_dir))


def crawl_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.crawl_summary(_postings(spark, tables_dir), _insights(spark, tables_dir))


def report_dataset(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The dashboard's six series, written as one JSON file per run.

    The series hold at most a few dozen rows (top lists and fixed
    vocabularies), so one output file is safe at any input size.
    """
    run_dir = run_dir_for(spark, "report_dataset", out_dir)
    data = quality.report_dataset(_postings(spark, tables_dir), _insights(spark, tables_dir))
    path = table_path(run_dir, "report_dataset")
    data.coalesce(1).write.mode("errorifexists").json(path)
    return spark.read.schema(data.schema).json(path)


# --- The same results in SQL -------------------------------------------------

_HYDRATED = "body IS NOT NULL AND body <> ''"
_KNOWN_LOCATION = "location IS NOT NULL AND location NOT IN ('', 'Pending', 'Unknown')"
_TITLE_HASH = f"md5(trim(lower(title), {SQL_WHITESPACE}))"
_ELIGIBLE = f"{_HYDRATED} AND title IS NOT NULL AND title <> '' AND title <> 'Unknown'"


def _pct(n: str, d: str) -> str:
    return f"CASE WHEN {d} = 0 THEN 0.0 ELSE CAST(100.0 AS DOUBLE) * {n} / {d} END"


GEOGRAPHIC_DISTRIBUTION_SQL = f"""
WITH pop AS (SELECT location FROM postings WHERE body IS NOT NULL AND {_KNOWN_LOCATION}),
d AS (SELECT count(*) AS d FROM pop),
c AS (SELECT location, count(*) AS n FROM pop GROUP BY location)
SELECT CAST(row_number() OVER (ORDER BY n DESC, location) AS INTEGER) AS rank, location, n,
       CASE WHEN d = 0 THEN 0.0 ELSE CAST((20000 * n + d) // (2 * d) AS DOUBLE) / 100 END AS pct
FROM c, d ORDER BY rank LIMIT 15
"""

LOCATION_COUNTS_SQL = """
WITH pop AS (SELECT location FROM postings WHERE extraction_status = 'done'
             AND location IS NOT NULL AND location NOT IN ('', 'Pending'))
SELECT location, count(*) AS n, false AS is_total FROM pop GROUP BY location
UNION ALL
SELECT NULL, count(*), true FROM pop
"""

LOCATION_COMPLETENESS_SQL = f"""
WITH done AS (SELECT location FROM postings WHERE extraction_status = 'done'),
c AS (SELECT count(*) AS d, count_if(location IS NULL) AS n_null,
             count_if(location = '') AS n_empty, count_if(location = 'Pending') AS n_pending,
             count_if(location IS NOT NULL AND location NOT IN ('', 'Pending')) AS n_valid
      FROM done),
comp AS (
  SELECT 1 AS rank, 'null' AS label, n_null AS n, d FROM c UNION ALL
  SELECT 2, 'empty', n_empty, d FROM c UNION ALL
  SELECT 3, 'pending', n_pending, d FROM c UNION ALL
  SELECT 4, 'valid', n_valid, d FROM c),
v AS (SELECT location FROM done WHERE location IS NOT NULL AND location NOT IN ('', 'Pending')),
vc AS (SELECT location AS label, count(*) AS n FROM v GROUP BY location),
top AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, label) AS INTEGER) AS rank, label, n,
               (SELECT count(*) FROM v) AS d
        FROM vc ORDER BY rank LIMIT 15)
SELECT 'completeness' AS section, CAST(rank AS INTEGER) AS rank, label, n,
       {_pct('n', 'd')} AS pct FROM comp
UNION ALL
SELECT 'top', rank, label, n, {_pct('n', 'd')} FROM top
"""


def _column_quality_sql(column: str, distinct_name: str) -> str:
    return f"""
WITH c AS (SELECT count(*) AS hydrated, count_if({column} = 'Unknown') AS unknown,
                  count(DISTINCT {column}) AS {distinct_name}
           FROM postings WHERE {_HYDRATED})
SELECT hydrated, unknown, {_pct('unknown', 'hydrated')} AS unknown_pct, {distinct_name} FROM c
"""


COMPANY_QUALITY_SQL = _column_quality_sql("company", "distinct_companies")
LOCATION_QUALITY_SQL = _column_quality_sql("location", "distinct_locations")

STATUS_SUMMARY_SQL = """
WITH t AS (SELECT count(*) AS t FROM postings)
SELECT extraction_status, count(*) AS n,
       CAST((20000 * count(*) + any_value(t)) // (2 * any_value(t)) AS DOUBLE) / 100 AS pct
FROM postings, t GROUP BY extraction_status
"""

HYDRATION_SUMMARY_SQL = f"""
WITH c AS (SELECT count(*) AS total, count_if({_HYDRATED}) AS hydrated,
                  count_if(extraction_status = 'failed') AS failed,
                  count_if(body IS NULL OR body = '') AS pending FROM postings)
SELECT total, hydrated, {_pct('hydrated', 'total')} AS hydrated_pct,
       failed, {_pct('failed', 'total')} AS failed_pct,
       pending, {_pct('pending', 'total')} AS pending_pct FROM c
"""

DUPLICATE_SUMMARY_SQL = f"""
WITH h AS (SELECT title, (title IS NOT NULL AND title <> '' AND title <> 'Unknown') AS elig
           FROM postings WHERE {_HYDRATED}),
c AS (SELECT count(*) AS hydrated, count_if(elig) AS eligible,
             count(DISTINCT CASE WHEN elig THEN {_TITLE_HASH} END) AS distinct_titles FROM h)
SELECT hydrated, eligible, distinct_titles, eligible - distinct_titles AS duplicates FROM c
"""

DATA_QUALITY_REPORT_SQL = f"""
WITH p AS (
  SELECT count(*) AS total, count_if({_HYDRATED}) AS hydrated,
         count_if({_HYDRATED} AND company = 'Unknown') AS company_unknown,
         count(DISTINCT CASE WHEN {_HYDRATED} THEN company END) AS distinct_companies,
         count_if({_HYDRATED} AND location = 'Unknown') AS location_unknown,
         count(DISTINCT CASE WHEN {_HYDRATED} THEN location END) AS distinct_locations,
         count_if({_ELIGIBLE}) AS eligible,
         count(DISTINCT CASE WHEN {_ELIGIBLE} THEN {_TITLE_HASH} END) AS titles
  FROM postings),
i AS (
  SELECT count(*) AS extracted, count_if(finnish_language_required) AS req,
         count_if(NOT finnish_language_required) AS not_req,
         count_if(finnish_language_required IS NULL) AS unk
  FROM insights),
m AS (
  SELECT 'total' AS metric, total AS value FROM p UNION ALL
  SELECT 'hydrated', hydrated FROM p UNION ALL
  SELECT 'hydrated_pct', {_pct('hydrated', 'total')} FROM p UNION ALL
  SELECT 'extracted', extracted FROM i UNION ALL
  SELECT 'extracted_pct', {_pct('extracted', 'total')} FROM p, i UNION ALL
  SELECT 'company_unknown', company_unknown FROM p UNION ALL
  SELECT 'company_unknown_pct', {_pct('company_unknown', 'hydrated')} FROM p UNION ALL
  SELECT 'distinct_companies', distinct_companies FROM p UNION ALL
  SELECT 'location_unknown', location_unknown FROM p UNION ALL
  SELECT 'location_unknown_pct', {_pct('location_unknown', 'hydrated')} FROM p UNION ALL
  SELECT 'distinct_locations', distinct_locations FROM p UNION ALL
  SELECT 'title_duplicates', eligible - titles FROM p UNION ALL
  SELECT 'finnish_required', req FROM i UNION ALL
  SELECT 'finnish_not_required', not_req FROM i UNION ALL
  SELECT 'finnish_unknown', unk FROM i UNION ALL
  SELECT 'finnish_required_pct', {_pct('req', 'extracted')} FROM i)
SELECT metric, CAST(value AS DOUBLE) AS value FROM m
"""

HEADLINE_METRICS_SQL = f"""
WITH p AS (SELECT count(*) AS total_jobs, count_if(extraction_status = 'done') AS extracted,
                  count_if(extraction_status = 'failed') AS failed FROM postings),
e AS (SELECT count_if(is_english) AS e, count_if(NOT is_english) AS f FROM insights),
s AS (SELECT skill FROM (SELECT unnest(skills) AS skill FROM insights)
      GROUP BY skill ORDER BY count(*) DESC, skill LIMIT 1),
t AS (SELECT tool FROM (SELECT unnest(frameworks_tools) AS tool FROM insights)
      GROUP BY tool ORDER BY count(*) DESC, tool LIMIT 1),
loc AS (SELECT location FROM postings WHERE {_HYDRATED} AND {_KNOWN_LOCATION}),
tl AS (SELECT location FROM loc GROUP BY location ORDER BY count(*) DESC, location LIMIT 1)
SELECT total_jobs, extracted, failed, {_pct('extracted', 'total_jobs')} AS extraction_rate,
       {_pct('e', '(e + f)')} AS english_pct,
       (SELECT skill FROM s) AS top_skill, (SELECT tool FROM t) AS top_tool,
       (SELECT location FROM tl) AS top_location,
       (SELECT count(DISTINCT location) FROM loc) AS locations
FROM p, e
"""

PROGRESS_SNAPSHOT_SQL = """
WITH p AS (SELECT count_if(extraction_status = 'pending') AS pending,
                  count_if(extraction_status = 'done') AS done,
                  count_if(extraction_status = 'failed') AS failed FROM postings),
i AS (SELECT count(*) AS insights FROM insights)
SELECT pending, done, failed, pending + done + failed AS total, insights,
       CAST(100.0 AS DOUBLE) * insights / greatest(done, 1) AS coverage
FROM p, i
"""

CRAWL_SUMMARY_SQL = f"""
WITH c AS (SELECT count(*) AS total, count_if({_HYDRATED}) AS hydrated,
                  count_if(extraction_status = 'failed') AS failed,
                  count_if(body IS NULL OR body = '') AS pending FROM postings),
n AS (SELECT count(*) AS n_ins FROM insights),
h AS (SELECT 1 AS rank, 'total' AS label, total AS n, total AS t FROM c UNION ALL
      SELECT 2, 'hydrated', hydrated, total FROM c UNION ALL
      SELECT 3, 'failed', failed, total FROM c UNION ALL
      SELECT 4, 'pending', pending, total FROM c),
r AS (SELECT standardized_role AS label, count(*) AS n FROM insights
      WHERE standardized_role IS NOT NULL AND standardized_role <> 'Unknown'
      GROUP BY standardized_role),
rt AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, label) AS INTEGER) AS rank, label, n
       FROM r ORDER BY rank LIMIT 10),
s AS (SELECT skill AS label, count(*) AS n FROM (SELECT unnest(skills) AS skill FROM insights)
      GROUP BY skill),
st AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, label) AS INTEGER) AS rank, label, n
       FROM s ORDER BY rank LIMIT 10)
SELECT 'hydration' AS section, CAST(rank AS INTEGER) AS rank, label, n, {_pct('n', 't')} AS pct
FROM h
UNION ALL SELECT 'roles', rank, label, n, {_pct('n', 'n_ins')} FROM rt, n
UNION ALL SELECT 'skills', rank, label, n, {_pct('n', 'n_ins')} FROM st, n
"""


def _series_sql(section: str, counts: str, limit: int | None) -> str:
    lim = f"LIMIT {limit}" if limit else ""
    return f"""SELECT * FROM (
  SELECT '{section}' AS section,
         CAST(row_number() OVER (ORDER BY n DESC, label NULLS FIRST) AS INTEGER) AS rank,
         label, n FROM ({counts}) ORDER BY rank {lim})"""


REPORT_DATASET_SQL = "\nUNION ALL\n".join([
    _series_sql("skills", "SELECT skill AS label, count(*) AS n FROM "
                "(SELECT unnest(skills) AS skill FROM insights) GROUP BY skill", 15),
    _series_sql("tools", "SELECT tool AS label, count(*) AS n FROM "
                "(SELECT unnest(frameworks_tools) AS tool FROM insights) GROUP BY tool", 15),
    _series_sql("seniority", "SELECT seniority AS label, count(*) AS n FROM insights "
                "GROUP BY seniority", None),
    _series_sql("locations", f"SELECT location AS label, count(*) AS n FROM postings "
                f"WHERE {_HYDRATED} AND {_KNOWN_LOCATION} GROUP BY location", 10),
    _series_sql("experience", "SELECT years_experience_required AS label, count(*) AS n "
                "FROM insights WHERE years_experience_required IS NOT NULL "
                "GROUP BY years_experience_required", None),
    _series_sql("remote", "SELECT remote_work_available AS label, count(*) AS n "
                "FROM insights WHERE remote_work_available IS NOT NULL "
                "GROUP BY remote_work_available", None),
])
