"""Duplicate-detection and reuse jobs over postings and insights."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.functions.text import SQL_WHITESPACE, WS_CLASS_RE2
from jobmarket.operators import bilingual, dedup, market, reposts, shifts
from jobmarket.operators.updates import mark_status, upsert_by_id
from jobmarket.session import new_run_dir
from jobmarket.sources.schemas import INSIGHT_FIELDS
from jobmarket.sources.tables import read_table, run_dir_for, write_tables


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "postings"), read_table(spark, tables_dir, "insights")


def fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URL, body and normalised-title hashes of every posting."""
    return dedup.fingerprint(read_table(spark, tables_dir, "postings"))


def title_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hydrated postings whose title repeats another's, with the original's id."""
    return dedup.title_duplicates(read_table(spark, tables_dir, "postings"))


def dedup_survivors(spark: SparkSession, tables_dir: str, policy: str = "first") -> DataFrame:
    """One insight per identical posting text."""
    return dedup.dedup_survivors(*_tables(spark, tables_dir), policy)


def dedup_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-requirement rate under no dedup, first seen and prefer-required."""
    return dedup.dedup_bias(*_tables(spark, tables_dir))


def top_skills_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top skills over first-seen survivors by content hash."""
    survivors = dedup.dedup_survivors(*_tables(spark, tables_dir), "first", ["skills"])
    return market.top_skills(survivors)


def demand_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly demand for each skill and tool, reposted texts counted once."""
    survivors = dedup.dedup_survivors(*_tables(spark, tables_dir), "first",
                                      ["skills", "frameworks_tools", "scraped_at"])
    return market.demand_trends(survivors)


def demand_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skills and tools whose demand changed for good, reposted texts counted once."""
    return shifts.demand_shifts(dedup.dedup_survivors(
        *_tables(spark, tables_dir), "first", ["skills", "frameworks_tools", "scraped_at"]))


def repost_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of postings whose texts are equal or nearly so."""
    return reposts.repost_groups(read_table(spark, tables_dir, "postings"),
                                 new_run_dir(spark, "repost_groups"))


def bilingual_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The English and the Finnish posting of the same job, each text once."""
    postings, insights = _tables(spark, tables_dir)
    texts = dedup.dedup_survivors(postings, insights, "first", [
        "standardized_role", "seniority", "skills", "frameworks_tools", "is_english",
        "years_experience_required", "remote_work_available"])
    return bilingual.bilingual_pairs(postings, texts, new_run_dir(spark, "bilingual_pairs"))


def skip_extracted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending postings still without an insight."""
    return dedup.skip_extracted(*_tables(spark, tables_dir))


def reuse_by_content_hash(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Copy donors' insights to pending postings with the same content hash.

    Writes the new insights table (copied rows stamped with ``run_time``) and
    then the postings table with the receivers marked done, to a new folder,
    and returns the copied rows.
    """
    postings, insights = _tables(spark, tables_dir)
    run_dir = run_dir_for(spark, "reuse_by_content_hash", out_dir)
    copied = write_tables({"copied": dedup.reuse_by_content_hash(postings, insights)},
                          run_dir)["copied"]
    stamp = F.lit(run_time) if run_time is not None else F.current_timestamp()
    new_rows = copied.select("id", *INSIGHT_FIELDS, stamp.cast("timestamp").alias("extracted_at"))
    statuses = copied.select("id", F.lit("done").alias("extraction_status"))
    write_tables({"insights": upsert_by_id(insights, new_rows),
                  "postings": mark_status(postings, statuses)}, run_dir)
    return copied


# --- The same results in SQL -------------------------------------------------

_TITLE_HASH = f"md5(trim(lower(title), {SQL_WHITESPACE}))"

FINGERPRINT_SQL = f"""
SELECT id, md5(url) AS url_hash,
       CASE WHEN body IS NULL OR body = '' THEN NULL ELSE md5(body) END AS body_hash,
       {_TITLE_HASH} AS title_hash
FROM postings
"""

TITLE_DUPLICATES_SQL = f"""
WITH e AS (SELECT id, title, {_TITLE_HASH} AS title_hash FROM postings
           WHERE body IS NOT NULL AND body <> '' AND title IS NOT NULL AND title <> ''
             AND title <> 'Unknown'),
o AS (SELECT title_hash, first(id ORDER BY title, id) AS original_id FROM e GROUP BY title_hash)
SELECT id, title_hash, CASE WHEN id <> original_id THEN original_id END AS duplicate_of
FROM e JOIN o USING (title_hash)
"""

DEDUP_SURVIVORS_SQL = """
WITH j AS (SELECT i.id, p.content_hash, p.scraped_at FROM insights i JOIN postings p USING (id))
SELECT first(id ORDER BY scraped_at NULLS LAST, id) AS id, content_hash FROM j
WHERE content_hash IS NOT NULL GROUP BY content_hash
UNION ALL
SELECT id, content_hash FROM j WHERE content_hash IS NULL
"""

DEDUP_BIAS_SQL = """
WITH j AS (SELECT i.id, i.finnish_language_required AS req, p.content_hash, p.scraped_at
           FROM insights i JOIN postings p USING (id)),
first_seen AS (
  SELECT first(req ORDER BY scraped_at NULLS LAST, id) AS req FROM j
  WHERE content_hash IS NOT NULL GROUP BY content_hash
  UNION ALL SELECT req FROM j WHERE content_hash IS NULL),
preferred AS (
  SELECT first(req ORDER BY coalesce(req, false) DESC, scraped_at NULLS LAST, id) AS req FROM j
  WHERE content_hash IS NOT NULL GROUP BY content_hash
  UNION ALL SELECT req FROM j WHERE content_hash IS NULL),
r AS (
  SELECT 'none' AS policy, count(*) AS rows, count_if(finnish_language_required) AS required
  FROM insights
  UNION ALL SELECT 'first', count(*), count_if(req) FROM first_seen
  UNION ALL SELECT 'prefer_required', count(*), count_if(req) FROM preferred)
SELECT policy, rows, required,
       CASE WHEN rows = 0 THEN 0.0 ELSE CAST(100.0 AS DOUBLE) * required / rows END AS rate
FROM r
"""

TOP_SKILLS_DEDUPED_SQL = """
WITH j AS (SELECT i.id, i.skills, p.content_hash, p.scraped_at
           FROM insights i JOIN postings p USING (id)),
pop AS (
  SELECT first(skills ORDER BY scraped_at NULLS LAST, id) AS skills FROM j
  WHERE content_hash IS NOT NULL GROUP BY content_hash
  UNION ALL SELECT skills FROM j WHERE content_hash IS NULL),
d AS (SELECT count(*) AS d FROM pop WHERE skills IS NOT NULL),
m AS (SELECT unnest(skills) AS skill FROM pop WHERE skills IS NOT NULL),
c AS (SELECT skill, count(*) AS n FROM m
      WHERE skill IS NULL OR skill NOT IN ('Finnish', 'English', 'Swedish', 'Norwegian',
            'Danish', 'German', 'French', 'Spanish', 'Russian')
      GROUP BY skill)
SELECT CAST(row_number() OVER (ORDER BY n DESC, skill) AS INTEGER) AS rank, skill, n,
       CASE WHEN d = 0 THEN 0.0 ELSE CAST((20000 * n + d) // (2 * d) AS DOUBLE) / 100 END AS pct
FROM c, d ORDER BY rank LIMIT 10
"""

DEMAND_TRENDS_SQL = f"""
WITH s AS ({DEDUP_SURVIVORS_SQL}),
rows AS (SELECT date_trunc('month', timezone('UTC', p.scraped_at)) AS month, i.id, i.skills,
                i.frameworks_tools
         FROM s JOIN insights i USING (id) JOIN postings p USING (id)),
lists AS (SELECT month, id, 'skill' AS kind, skills AS items FROM rows WHERE skills IS NOT NULL
          UNION ALL SELECT month, id, 'tool', frameworks_tools FROM rows
          WHERE frameworks_tools IS NOT NULL),
bases AS (SELECT month, kind, count(*) AS base FROM lists GROUP BY month, kind),
mentions AS (SELECT DISTINCT month, kind, id, unnest(items) AS item FROM lists),
shares AS (SELECT month, kind, item, count(*) AS n,
                  CAST(100.0 AS DOUBLE) * count(*) / any_value(base) AS pct
           FROM mentions JOIN bases USING (month, kind)
           WHERE item IS NOT NULL AND (kind = 'tool' OR item NOT IN ('Finnish', 'English',
                 'Swedish', 'Norwegian', 'Danish', 'German', 'French', 'Spanish', 'Russian'))
           GROUP BY month, kind, item)
SELECT strftime(c.month, '%Y-%m') AS month, c.kind, c.item, c.n, c.pct,
       CASE WHEN b.base IS NOT NULL THEN c.pct - coalesce(e.pct, 0) END AS change
FROM shares c
LEFT JOIN bases b ON b.kind = c.kind AND b.month = c.month - INTERVAL 1 MONTH
LEFT JOIN shares e ON e.kind = c.kind AND e.item = c.item AND e.month = b.month
"""

# All pairs of texts, so for small tables only.
REPOST_GROUPS_SQL = f"""
WITH RECURSIVE said AS (
  SELECT id, scraped_at, list_filter(regexp_split_to_array(lower(body), '{WS_CLASS_RE2}+'),
                                     lambda w: w <> '') AS words
  FROM postings),
texts AS (
  SELECT id, scraped_at, list_distinct(list_transform(
    range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i+4], ' '))) AS runs
  FROM said WHERE len(words) > 0),
pairs AS (
  SELECT a.id AS a, b.id AS b, len(list_intersect(a.runs, b.runs)) AS shared,
         len(a.runs) + len(b.runs) AS total
  FROM texts a JOIN texts b ON 5 * len(a.runs) >= 4 * len(b.runs)
                           AND 5 * len(b.runs) >= 4 * len(a.runs)),
links AS (SELECT a, b FROM pairs WHERE 9 * shared >= 4 * total),
reached AS (SELECT id, id AS other FROM texts
            UNION SELECT r.id, l.b FROM reached r JOIN links l ON r.other = l.a)
SELECT r.id, min(r.other) AS group_id, count(*) AS group_size,
       first(r.other ORDER BY t.scraped_at NULLS LAST, r.other) AS first_id
FROM reached r JOIN texts t ON t.id = r.other GROUP BY r.id
"""

SKIP_EXTRACTED_SQL = """
WITH p AS (SELECT id FROM postings WHERE extraction_status = 'pending'),
s AS (SELECT count(*) AS already_extracted FROM p WHERE id IN (SELECT id FROM insights))
SELECT id, already_extracted FROM p, s WHERE id NOT IN (SELECT id FROM insights)
"""

REUSE_BY_CONTENT_HASH_SQL = """
WITH r AS (SELECT id, coalesce(content_hash, md5(body)) AS h FROM postings
           WHERE extraction_status = 'pending' AND body IS NOT NULL AND body <> ''
             AND id NOT IN (SELECT id FROM insights)),
d AS (SELECT p.content_hash AS h, min(p.id) AS donor_id FROM postings p
      JOIN insights i USING (id) WHERE p.content_hash IS NOT NULL GROUP BY p.content_hash)
SELECT r.id, d.donor_id, i.standardized_role, i.seniority, i.skills, i.frameworks_tools,
       i.is_english, i.finnish_language_required, i.years_experience_required,
       i.remote_work_available
FROM r JOIN d USING (h) JOIN insights i ON i.id = d.donor_id
"""
