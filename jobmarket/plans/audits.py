"""Checks of the stored tables: broken links between them, a sample to label, and
how far the model agrees with itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobmarket.operators import integrity, replies, sampling
from jobmarket.sources.tables import read_table


def integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that break a rule linking postings, insights and failures."""
    return integrity.integrity_check(*[
        read_table(spark, tables_dir, t) for t in ["postings", "insights", "failures"]])


def validation_sample(spark: SparkSession, tables_dir: str, per_stratum: int = 50) -> DataFrame:
    """Extracted postings to label by hand, weighted to stand for all of them."""
    return sampling.validation_sample(read_table(spark, tables_dir, "postings"),
                                      read_table(spark, tables_dir, "insights"), per_stratum)


def reply_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the model answers the same when asked again about the same text."""
    return replies.reply_agreement(read_table(spark, tables_dir, "model_outputs"),
                                   read_table(spark, tables_dir, "postings"))


# --- The same results in SQL -------------------------------------------------

INTEGRITY_CHECK_SQL = """
SELECT 'id_not_url_hash' AS rule, id FROM postings WHERE id IS DISTINCT FROM md5(url)
UNION SELECT 'url_repeated', id FROM postings
  WHERE url IN (SELECT url FROM postings GROUP BY url HAVING count(*) > 1)
UNION SELECT 'status_unknown', id FROM postings
  WHERE coalesce(extraction_status, '') NOT IN ('pending', 'done', 'failed')
UNION SELECT 'hash_stale', id FROM postings WHERE content_hash <> md5(coalesce(body, ''))
UNION SELECT 'insight_orphan', id FROM insights WHERE id NOT IN (SELECT id FROM postings)
UNION SELECT 'failure_orphan', id FROM failures WHERE id NOT IN (SELECT id FROM postings)
UNION SELECT 'done_without_insight', id FROM postings
  WHERE extraction_status = 'done' AND id NOT IN (SELECT id FROM insights)
UNION SELECT 'insight_not_done', id FROM postings
  WHERE extraction_status IS DISTINCT FROM 'done' AND id IN (SELECT id FROM insights)
UNION SELECT 'failure_not_failed', id FROM postings
  WHERE extraction_status IS DISTINCT FROM 'failed' AND id IN (SELECT id FROM failures)
"""

VALIDATION_SAMPLE_SQL = """
WITH pop AS (
  SELECT i.id, i.is_english, i.finnish_language_required, p.title, p.body
  FROM insights i JOIN postings p USING (id) WHERE p.body <> ''),
r AS (
  SELECT *, row_number() OVER (PARTITION BY is_english, finnish_language_required
                               ORDER BY md5('42:' || id)) AS place,
         count(*) OVER (PARTITION BY is_english, finnish_language_required) AS stratum_size
  FROM pop)
SELECT id, is_english, finnish_language_required, title, body, stratum_size,
       CAST(stratum_size AS DOUBLE) / least(stratum_size, 50) AS weight
FROM r WHERE place <= 50
"""
