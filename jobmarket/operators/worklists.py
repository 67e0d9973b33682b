"""Work selection and per-posting keys: what to hydrate next, what to extract,
canonical URLs, title screens and the title-keyword seniority override."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.functions.roles import title_seniority as title_seniority_expr
from jobmarket.functions.screens import canonical_url, title_is_valid
from jobmarket.functions.text import is_blank
from jobmarket.operators.distribution import row_count

EXTRACTION_COLUMNS = ["id", "url", "title", "company", "location", "body", "content_hash"]


def canonicalize_urls(postings: DataFrame) -> DataFrame:
    """Each posting's URL with the favourites suffix removed."""
    return postings.select("id", "url", canonical_url("url").alias("canonical_url"))


def flag_invalid_titles(postings: DataFrame) -> DataFrame:
    return postings.select("id", "title", title_is_valid("title").alias("valid"))


def pending_extractions(postings: DataFrame, limit: int | None = None) -> DataFrame:
    """Pending postings (shells included) with the columns extraction needs.

    With ``limit`` only the ``limit`` smallest ids are kept.
    """
    rows = postings.where(F.col("extraction_status") == "pending").select(*EXTRACTION_COLUMNS)
    return rows.orderBy("id").limit(limit) if limit is not None else rows


def hydration_backlog(postings: DataFrame, batch_size: int = 500) -> DataFrame:
    """The oldest ``batch_size`` shells with the backlog size and cycles needed."""
    shells = postings.where(is_blank("body"))
    backlog = row_count(shells)
    order = [F.col("scraped_at").asc_nulls_last(), F.col("id").asc()]
    batch = shells.select("id", "url", "scraped_at").orderBy(*order).limit(batch_size)
    return batch.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("batch_rank"),
        "id", "url",
        backlog.alias("backlog"),
        F.ceil(backlog / F.lit(float(batch_size))).cast("long").alias("cycles"),
    )


def title_seniority(insights: DataFrame, postings: DataFrame) -> DataFrame:
    """Each insight's seniority after the title-keyword override."""
    titles = postings.select("id", "title")
    return insights.select("id", "seniority").join(titles, "id", "left").select(
        "id", title_seniority_expr("title", "seniority").alias("seniority"))
