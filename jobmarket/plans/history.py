"""Jobs over event logs: status periods, blocking episodes and listing lifetimes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobmarket.operators import history
from jobmarket.sources.tables import read_table


def status_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each posting's status periods, with the model replies logged in each."""
    return history.status_intervals(read_table(spark, tables_dir, "status_changes"),
                                    read_table(spark, tables_dir, "model_outputs"))


def blocking_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the job board shut the crawler out, and when fetching worked again."""
    return history.blocking_episodes(read_table(spark, tables_dir, "fetch_log"),
                                     read_table(spark, tables_dir, "detail_pages"))


def listing_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long ads stay on the listing pages, by role."""
    return history.listing_lifetimes(*[
        read_table(spark, tables_dir, t) for t in ["index_pages", "postings", "insights"]])


# --- The same results in SQL -------------------------------------------------

STATUS_INTERVALS_SQL = """
WITH c AS (SELECT id, changed_at, first(new_status ORDER BY change_id DESC) AS status
           FROM status_changes GROUP BY id, changed_at),
m AS (SELECT *, lag(status) OVER (PARTITION BY id ORDER BY changed_at) AS before FROM c),
p AS (SELECT id, status, changed_at AS valid_from,
             lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at) AS valid_to
      FROM m WHERE before IS DISTINCT FROM status)
SELECT p.*, (SELECT count(DISTINCT reply_id) FROM model_outputs o
             WHERE o.id = p.id AND o.requested_at >= p.valid_from
               AND (p.valid_to IS NULL OR o.requested_at < p.valid_to)) AS replies
FROM p
"""
