"""Histories out of event logs: status periods of postings, times when the job board
shut the crawler out, and how long ads stay listed.

Logs may arrive late and repeated, so everything follows the events' own times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.functions.screens import canonical_url, page_is_blocked, title_is_valid
from jobmarket.operators.crawl import MAX_RETRIES, fetch_outcome, posting_links
from jobmarket.operators.pages import TITLE_FACTS, page_facts, title_of

# The crawler pauses after so many failures in a row.
COOLDOWN_FAILURES = 30


def status_intervals(status_changes: DataFrame, model_outputs: DataFrame) -> DataFrame:
    """Each posting's periods of one status, and the model replies logged in each.

    A period lasts from its first change to the next period's (``valid_to``, NULL
    for the last).  Of several changes at one time the one with the highest id
    counts.  Replies are matched as of their time in one sorted pass over changes and
    replies together, so a posting with many of both is never joined with itself.
    """
    changes = status_changes.groupBy("id", F.col("changed_at").alias("at")).agg(
        F.max(F.struct("change_id", "new_status"))["new_status"].alias("status"))
    by_time = Window.partitionBy("id").orderBy("at")
    before = F.lag(F.struct("status")).over(by_time)
    periods = changes.withColumn("before", before).where(
        F.col("before").isNull() | ~F.col("before.status").eqNullSafe(F.col("status"))
    ).select("id", "status", "at", F.lead("at").over(by_time).alias("valid_to"))

    # A reply at the very time of a change belongs to the period that begins.
    replies = model_outputs.dropDuplicates(["reply_id"]).select(
        "id", F.col("requested_at").alias("at"), F.lit(1).alias("reply"))
    period = F.struct("status", F.col("at").alias("valid_from"), "valid_to")
    events = periods.select("id", "at", F.lit(0).alias("reply"), period.alias("period")).unionByName(
        replies, allowMissingColumns=True)
    so_far = Window.partitionBy("id").orderBy("at", "reply").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return events.withColumn("period", F.last("period", ignorenulls=True).over(so_far)).where(
        "period is not null").groupBy("id", "period").agg(F.sum("reply").alias("replies")).select(
        "id", "period.*", "replies")


def good_fetches(detail_pages: DataFrame) -> DataFrame:
    """(fetch_id) of attempts that brought a readable posting page."""
    pages = page_facts(detail_pages.where(~page_is_blocked("html")), TITLE_FACTS, keep=["fetch_id"])
    return pages.where(title_is_valid(title_of(F.col("facts")))).select("fetch_id").distinct()


def blocking_episodes(fetch_log: DataFrame, detail_pages: DataFrame,
                      cooldown_failures: int = COOLDOWN_FAILURES) -> DataFrame:
    """Runs of failed fetches, over all URLs, and the success that ends each.

    A fetch succeeds if it brings a readable posting page.  Answers that are worth
    another try fail only from the last try on and count for nothing before.

    All failures of an episode have the same next success.  It is found within the
    hour, else among the first successes of later hours, so that only one row per
    hour is ever put in one order.
    """
    order = F.struct("fetched_at", "fetch_id")
    good = good_fetches(detail_pages).withColumn("readable", F.lit(True))
    tries = fetch_log.dropDuplicates(["fetch_id"]).join(good, "fetch_id", "left").select(
        order.alias("key"), F.date_trunc("hour", "fetched_at").alias("hour"),
        (F.col("readable").isNotNull() & F.coalesce(F.col("status_code") == 200, F.lit(False))
         ).alias("success"), (fetch_outcome() & (F.col("attempt") < MAX_RETRIES)).alias("ignored"))
    success = F.when(F.col("success"), F.col("key"))

    latest_first = Window.orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    later = tries.groupBy("hour").agg(F.min(success).alias("first")).select(
        "hour", F.last("first", ignorenulls=True).over(latest_first).alias("later"))
    in_hour = Window.partitionBy("hour").orderBy(F.desc("key")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    failures = tries.withColumn("next", F.last(success, ignorenulls=True).over(in_hour)).where(
        ~F.col("success") & ~F.col("ignored")).join(F.broadcast(later), "hour").withColumn(
        "next", F.coalesce("next", "later"))
    return failures.groupBy("next").agg(
        F.min("key").alias("first"), F.max("key").alias("last"), F.count(F.lit(1)).alias("failures")
    ).select(
        F.col("first.fetch_id").alias("first_fetch_id"), F.col("first.fetched_at").alias("started_at"),
        F.col("last.fetched_at").alias("last_failure_at"), "failures",
        F.floor(F.col("failures") / cooldown_failures).alias("cooldowns"),
        F.col("next.fetched_at").alias("recovered_at"))


def listing_lifetimes(index_pages: DataFrame, postings: DataFrame,
                      insights: DataFrame) -> DataFrame:
    """How many days ads are linked from the listing pages, per role.

    An ad is a posting URL without its favourites suffix.  Its days run from the first
    to the last page that links it; ads without a link are left out.

    Returns role ('Unknown' without an insight), ads, median_days and longest_days.
    """
    pages = index_pages.select("page_id", "fetched_at")
    seen = posting_links(index_pages).select("page_id", canonical_url("url").alias("ad")).join(
        pages, "page_id").groupBy("ad").agg(
        F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    roles = insights.select("id", "standardized_role", F.lit(True).alias("extracted"))
    ads = postings.select("id", canonical_url("url").alias("ad")).join(roles, "id", "left").groupBy(
        "ad").agg(F.min(F.when(F.col("extracted"), F.struct("id", "standardized_role")))[
            "standardized_role"].alias("role"))
    days = (F.unix_micros("last") - F.unix_micros("first")) / 86_400e6
    return seen.join(ads, "ad").select(
        F.coalesce("role", F.lit("Unknown")).alias("role"), days.alias("days")).groupBy("role").agg(
        F.count(F.lit(1)).alias("ads"), F.median("days").alias("median_days"),
        F.max("days").alias("longest_days"))
