"""Rules that link postings, insights and failures, and the rows that break them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.sources.schemas import EXTRACTION_STATUSES


def integrity_check(postings: DataFrame, insights: DataFrame, failures: DataFrame) -> DataFrame:
    """One row (rule, id) per broken rule; sound tables give none.

    * id_not_url_hash: the id is not the MD5 hex of the URL (a missing URL has none)
    * url_repeated: another posting has the same URL
    * status_unknown: the status is not pending, done or failed
    * hash_stale: the stored content hash is not that of the body
    * insight_orphan, failure_orphan: the posting does not exist
    * done_without_insight, insight_not_done, failure_not_failed: the status
      disagrees with the stored result

    A failed posting without a failure row is sound: its fetches ran out.
    Bodies are hashed where they are read, so only ids, URLs and flags are
    shuffled.
    """
    url, status = F.col("url"), F.col("extraction_status")
    facts = postings.select(
        "id", "url", status,
        F.lit(True).alias("stored"),
        (~F.col("id").eqNullSafe(F.md5("url"))).alias("id_wrong"),
        (F.col("content_hash") != F.md5(F.coalesce("body", F.lit("")))).alias("hash_wrong"),
    )
    repeated = facts.groupBy("url").agg(F.count(F.lit(1)).alias("n")).where(
        url.isNotNull() & (F.col("n") > 1)).select("url")
    shared_urls = facts.select("id", "url").join(repeated, "url", "left_semi").select(
        F.lit("url_repeated").alias("rule"), "id")

    linked = (
        facts.drop("url")
        .join(insights.select("id", F.lit(True).alias("insight")), "id", "full")
        .join(failures.select("id", F.lit(True).alias("failure")), "id", "full")
    )
    stored, insight, failure = F.col("stored"), F.col("insight"), F.col("failure")
    is_done, is_failed = status.eqNullSafe("done"), status.eqNullSafe("failed")
    known = F.coalesce(status.isin(EXTRACTION_STATUSES), F.lit(False))
    broken = {
        "id_not_url_hash": F.col("id_wrong"),
        "status_unknown": stored & ~known,
        "hash_stale": F.col("hash_wrong"),
        "insight_orphan": insight & stored.isNull(),
        "failure_orphan": failure & stored.isNull(),
        "done_without_insight": stored & is_done & insight.isNull(),
        "insight_not_done": stored & insight & ~is_done,
        "failure_not_failed": stored & failure & ~is_failed,
    }
    rules = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in broken.items()]))
    return linked.select(F.explode(rules).alias("rule"), "id").unionByName(shared_urls).distinct()
