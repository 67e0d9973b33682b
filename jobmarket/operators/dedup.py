"""Duplicate detection and content-hash reuse.

Every "first row per key" choice here is a grouped ``min`` over a struct of
the ordering columns, not a window: Spark reduces each key to one row per
task before the shuffle, so a key shared by a third of all rows (the one
empty body every shell shares, a staffing agency reposting the same ad)
costs one partial row per task.  The chosen row is joined back on the key,
and adaptive execution splits a skewed side of that join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.screens import body_hash, title_hash, url_hash
from jobmarket.functions.text import has_text
from jobmarket.operators.distribution import row_count
from jobmarket.operators.quality import eligible_title
from jobmarket.sources.schemas import INSIGHT_FIELDS

POLICIES = ["first", "prefer_required"]


def fingerprint(postings: DataFrame) -> DataFrame:
    """URL, body and normalised-title hashes per posting."""
    return postings.select(
        "id",
        url_hash("url").alias("url_hash"),
        body_hash("body").alias("body_hash"),
        title_hash("title").alias("title_hash"),
    )


def title_duplicates(postings: DataFrame) -> DataFrame:
    """Eligible postings with their title hash and the id of the original.

    Within a title hash the original is the row with the smallest raw title
    (by code point), then the smallest id; it has ``duplicate_of`` NULL.
    """
    eligible = postings.where(eligible_title()).select(
        "id", "title", title_hash("title").alias("title_hash"))
    originals = eligible.groupBy("title_hash").agg(
        F.min(F.struct("title", "id")).getField("id").alias("original_id"))
    return eligible.join(originals, "title_hash").select(
        "id", "title_hash",
        F.when(F.col("id") != F.col("original_id"), F.col("original_id")).alias("duplicate_of"),
    )


def survivor_order(policy: str) -> list[Column]:
    """Sort key of a dedup policy: smaller wins."""
    first = [F.col("scraped_at").isNull(), F.col("scraped_at"), F.col("id")]
    if policy == "first":
        return first
    if policy == "prefer_required":
        required = F.coalesce(F.col("finnish_language_required"), F.lit(False))
        return [~required, *first]
    raise ValueError(f"unknown dedup policy {policy!r}; use one of {POLICIES}")


def _with_postings(postings: DataFrame, insights: DataFrame, columns: list[str],
                   how: str = "inner") -> DataFrame:
    """Insights with their posting's hash and discovery time, and ``text_key``:
    the key under which copies of a text meet (a row without a hash is alone)."""
    found = postings.select("id", "content_hash", "scraped_at", F.lit(True).alias("stored"))
    alone = F.when(F.col("content_hash").isNull(), F.col("id"))
    return insights.select("id", *columns).join(found, "id", how).withColumn(
        "text_key", F.struct(F.col("content_hash"), alone.alias("alone")))


def dedup_survivors(
    postings: DataFrame,
    insights: DataFrame,
    policy: str = "first",
    carry: list[str] | None = None,
) -> DataFrame:
    """One insight per content hash (a NULL hash is its own key).

    Returns ``id``, ``content_hash`` and any ``carry`` columns of the
    surviving row: insight fields or ``scraped_at``.
    """
    carry = [c for c in (carry or []) if c != "id"]
    order = survivor_order(policy)
    needed = sorted((set(carry) | {"finnish_language_required"}) - {"scraped_at"})
    # The sort key ends with the unique id, so ties never reach the carried columns.
    keys = [c.alias(f"k{i}") for i, c in enumerate(order)]
    best = F.min(F.struct(*keys, *[F.col(c) for c in carry])).alias("best")
    picked = _with_postings(postings, insights, needed).groupBy("text_key").agg(best)
    return picked.select(F.col(f"best.k{len(order) - 1}").alias("id"), "text_key.content_hash",
                         *[F.col(f"best.{c}").alias(c) for c in carry])


def dedup_bias(postings: DataFrame, insights: DataFrame) -> DataFrame:
    """Language-requirement rate with no dedup and under each policy.

    One join and one pass per text key give the counts of every policy.
    """
    flag = F.coalesce(F.col("finnish_language_required"), F.lit(False))
    winners = [F.min(F.struct(*[c.alias(f"k{i}") for i, c in enumerate(survivor_order(p))],
                              flag.alias("required"))).getField("required").alias(p)
               for p in POLICIES]
    texts = _with_postings(postings, insights, ["finnish_language_required"], "left").groupBy(
        "text_key").agg(F.count(F.lit(1)).alias("rows"), F.count_if(flag).alias("required"),
                        F.max("stored").alias("stored"), *winners)
    # Insights without a posting count only where nothing is deduplicated.
    stored = F.coalesce(F.col("stored"), F.lit(False))
    totals = texts.agg(
        F.struct(F.sum("rows").alias("rows"), F.sum("required").alias("required")).alias("none"),
        *[F.struct(F.count_if(stored).alias("rows"),
                   F.count_if(stored & F.col(p)).alias("required")).alias(p) for p in POLICIES])
    counts = totals.select(F.inline(F.array(*[
        F.struct(F.lit(p).alias("policy"),
                 F.coalesce(F.col(f"{p}.rows"), F.lit(0)).alias("rows"),
                 F.coalesce(F.col(f"{p}.required"), F.lit(0)).alias("required"))
        for p in ["none", *POLICIES]])))
    return counts.withColumn("rate", F.coalesce(
        F.try_divide(F.lit(100.0) * F.col("required"), F.col("rows").cast("double")), F.lit(0.0)))


def lookup_hash() -> Column:
    """Stored content hash, or the body's MD5 when none was stored."""
    return F.coalesce(F.col("content_hash"), F.md5(F.col("body")))


def text_keys(postings: DataFrame) -> DataFrame:
    """What choosing insights to copy needs of each posting, without its text."""
    return postings.select(
        "id", "title", "extraction_status", "content_hash",
        has_text("body").alias("hydrated"), lookup_hash().alias("lookup_hash"))


def reuse_by_text_key(keys: DataFrame, insights: DataFrame) -> DataFrame:
    """``reuse_by_content_hash`` over the ``text_keys`` of the postings."""
    donors = (
        insights.select("id").join(
            keys.where(F.col("content_hash").isNotNull()).select("id", "content_hash"), "id")
        .groupBy(F.col("content_hash").alias("lookup_hash"))
        .agg(F.min("id").alias("donor_id"))
    )
    receivers = (
        keys.where((F.col("extraction_status") == "pending") & F.col("hydrated"))
        .join(insights.select("id"), "id", "left_anti")
        .select("id", "lookup_hash")
    )
    matched = receivers.join(donors, "lookup_hash")
    fields = insights.select(F.col("id").alias("donor_id"), *INSIGHT_FIELDS)
    return matched.join(fields, "donor_id").select("id", "donor_id", *INSIGHT_FIELDS)


def reuse_by_content_hash(postings: DataFrame, insights: DataFrame) -> DataFrame:
    """Pending hydrated postings without an insight, each with the smallest-id donor
    of the same content hash and its fields."""
    return reuse_by_text_key(text_keys(postings), insights)


def skip_extracted(postings: DataFrame, insights: DataFrame) -> DataFrame:
    """Pending postings without an insight, and how many were skipped for having one."""
    pending = postings.where(F.col("extraction_status") == "pending").select("id")
    skipped = row_count(pending.join(insights.select("id"), "id", "left_semi"))
    return pending.join(insights.select("id"), "id", "left_anti").select(
        "id", skipped.alias("already_extracted"))
