"""Keyed table updates expressed as joins: upserts, status changes, requeues.

Tables are never modified in place.  An update is a new DataFrame (anti join
plus union, or a left join with ``coalesce``) that the caller writes to a new
path, results first and statuses last, so a run that stops half way can be
repeated and converges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.sources.schemas import EXTRACTION_STATUSES


def upsert_by_id(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of ``old`` whose id has no new row, plus every new row (whole-row replace)."""
    new = new.select(*old.columns)
    return old.join(new.select("id"), "id", "left_anti").select(*old.columns).unionByName(new)


def checked_statuses(batch: DataFrame) -> DataFrame:
    """The (id, extraction_status) batch, failing the job on any illegal value."""
    s = F.col("extraction_status")
    legal = F.coalesce(s.isin(EXTRACTION_STATUSES), F.lit(False))
    return batch.select(
        "id",
        F.when(legal, s).otherwise(F.raise_error(F.concat(
            F.lit("illegal extraction_status: "), F.coalesce(s, F.lit("NULL")),
            F.lit(" (allowed: pending, done, failed)"),
        ))).alias("extraction_status"),
    )


def mark_status(postings: DataFrame, batch: DataFrame) -> DataFrame:
    """Postings with the batch status where the id is in the batch.

    Ids in the batch but not in postings are ignored; an illegal value fails
    the job before anything is written.
    """
    updates = checked_statuses(batch).withColumnRenamed("extraction_status", "_new_status")
    joined = postings.join(updates, "id", "left")
    cols = [F.coalesce(F.col("_new_status"), F.col("extraction_status")).alias(c)
            if c == "extraction_status" else F.col(c) for c in postings.columns]
    return joined.select(*cols)


def set_status(postings: DataFrame, batch: DataFrame) -> DataFrame:
    """(id, extraction_status) for every posting after applying the batch."""
    return mark_status(postings, batch).select("id", "extraction_status")


def requeue_failed(postings: DataFrame) -> DataFrame:
    """Every 'failed' posting back to 'pending'; nothing else changes."""
    s = F.col("extraction_status")
    return postings.select(*[
        F.when(s == "failed", F.lit("pending")).otherwise(s).alias(c)
        if c == "extraction_status" else F.col(c) for c in postings.columns
    ])


def reset_statuses(postings: DataFrame) -> DataFrame:
    """Every posting set to 'pending', page data kept."""
    return postings.select(*[
        F.lit("pending").alias(c) if c == "extraction_status" else F.col(c)
        for c in postings.columns
    ])
