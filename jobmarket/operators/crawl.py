"""Crawl results to postings: links to new shells, fetch logs to outcomes,
detail pages to hydrated postings.

All URL matching is on the canonical URL (favourites suffix removed), and
every "latest per key" choice is a grouped ``max`` over a struct, which Spark
combines map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.screens import canonical_url, page_is_blocked, title_is_valid
from jobmarket.operators.pages import (
    COMPANY_FACTS,
    LOCATION_FACTS,
    TEXT_FACTS,
    TITLE_FACTS,
    main_text_of,
    page_facts,
    title_of,
    with_company,
    with_location,
)
from jobmarket.sources.schemas import POSTINGS

# The job board's origin and the path prefixes of posting links.
ORIGIN = "https://tyopaikat.example"
POSTING_PREFIXES = ["/tyopaikat/tyo/", "/tyopaikat/v/"]

# HTTP answers worth retrying besides transport errors and other codes below 400.
RETRYABLE_CODES = [429, 503]
MAX_RETRIES = 3

# Chosen pages that are broadcast by id and URL at most, about 150 bytes each.
BROADCAST_PAGES = 500_000


def posting_links(index_pages: DataFrame, origin: str = ORIGIN,
                  prefixes: list[str] | None = None) -> DataFrame:
    """(page_id, link_no, url): posting links of each listing page, made absolute."""
    prefixes = prefixes or POSTING_PREFIXES
    facts = page_facts(index_pages, ["links"], keep=["page_id"])
    links = F.filter(F.col("facts.links"),
                     lambda h: F.exists(F.array(*[F.lit(p) for p in prefixes]),
                                        lambda p: h.startswith(p)))
    return facts.select("page_id", F.posexplode(links).alias("pos", "href")).select(
        "page_id", (F.col("pos") + 1).cast("int").alias("link_no"),
        F.concat(F.lit(origin), F.col("href")).alias("url"))


def discover_links(index_pages: DataFrame, postings: DataFrame,
                   origin: str = ORIGIN, prefixes: list[str] | None = None) -> DataFrame:
    """Every posting link on the listing pages, made absolute, and whether it is stored."""
    found = posting_links(index_pages, origin, prefixes)
    stored = postings.select("url").where(F.col("url").isNotNull()).distinct() \
        .withColumn("known", F.lit(True))
    return found.join(stored, "url", "left").select(
        "page_id", "link_no", "url", F.coalesce(F.col("known"), F.lit(False)).alias("known"))


def link_counts(links: DataFrame, index_pages: DataFrame, postings: DataFrame) -> DataFrame:
    """Per listing page: its ``posting_links`` found, new to the table, already known.

    A link is new on the first page (by fetch time, then page id, then link
    position) where its canonical URL appears, if that URL is not stored;
    every other link is known, as a crawl that registers URLs page by page
    would report them.
    """
    pages = index_pages.select("page_id", "fetched_at")
    links = links.select(
        "page_id", "link_no", canonical_url("url").alias("canon")).join(pages, "page_id")
    key = F.struct("fetched_at", "page_id", "link_no")
    first = links.groupBy("canon").agg(F.min(key).alias("first"))
    stored = postings.select(F.col("url").alias("canon")).where(F.col("canon").isNotNull()) \
        .distinct().withColumn("stored", F.lit(True))
    marked = links.join(first, "canon").join(stored, "canon", "left").select(
        "page_id",
        ((key == F.col("first")) & F.col("stored").isNull()).alias("is_new"))
    return marked.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("found"),
        F.count_if("is_new").alias("new"),
        F.count_if(~F.col("is_new")).alias("known"),
    )


def shell_rows(urls: DataFrame, run_time: Column) -> DataFrame:
    """Pending shell postings for a column ``url`` of new URLs."""
    null = F.lit(None).cast("string")
    return urls.select(
        F.md5("url").alias("id"), "url", null.alias("title"), null.alias("company"),
        null.alias("location"), null.alias("posted_date"), F.lit("").alias("body"),
        null.alias("content_hash"), run_time.cast("timestamp").alias("scraped_at"),
        F.lit("pending").alias("extraction_status"),
    )


def default_run_time(index_pages: DataFrame) -> Column:
    """The crawl's time when none is given: the latest listing-page fetch."""
    return index_pages.agg(F.max("fetched_at")).scalar()


def register_new_urls(index_pages: DataFrame, postings: DataFrame,
                      run_time: dt.datetime | Column | None = None) -> DataFrame:
    """New pending shells for canonical posting URLs not yet stored."""
    t = run_time if isinstance(run_time, Column) else (
        F.lit(run_time) if run_time is not None else default_run_time(index_pages))
    candidates = posting_links(index_pages).select(canonical_url("url").alias("url")).distinct()
    new = candidates.join(postings.select("url"), "url", "left_anti")
    return shell_rows(new, t)


def add_shells(postings: DataFrame, shells: DataFrame) -> DataFrame:
    return postings.select(*POSTINGS.names).unionByName(shells.select(*POSTINGS.names))


def fetch_outcome() -> Column:
    """Whether an attempt's answer is retryable: 429, 503, transport error, other codes < 400."""
    code = F.col("status_code")
    return code.isNull() | code.isin(RETRYABLE_CODES) | ((code < 400) & (code != 200))


def triage_fetches(fetch_log: DataFrame, max_retries: int = MAX_RETRIES) -> DataFrame:
    """One outcome per URL: ok, shell, failed after retries, or retry.

    Attempts are walked by (attempt, fetched_at, fetch_id); the first
    non-retryable answer ends the walk.  Two grouped passes (the end of each
    walk, then the attempts up to it) keep a URL with millions of attempts
    from being held in one task.
    """
    log = fetch_log.dropDuplicates(["fetch_id"]).select(
        "url", "fetch_id", "status_code",
        F.struct("attempt", "fetched_at", "fetch_id").alias("key"),
        fetch_outcome().alias("retryable"))
    ends = log.where(~F.col("retryable")).groupBy("url").agg(
        F.min(F.struct("key", "status_code")).alias("end"))
    walked = log.join(ends, "url", "left").where(
        F.col("end").isNull() | (F.col("key") <= F.col("end.key")))
    agg = walked.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("retryable")).alias("retryable_attempts"),
        F.max(F.struct("key", "status_code")).alias("last"),
        F.first("end", ignorenulls=True).alias("end"),
    )
    end_code = F.col("end.status_code")
    outcome = (
        F.when(F.col("end").isNotNull() & (end_code == 200), F.lit("ok"))
        .when(F.col("end").isNotNull(), F.lit("shell"))
        .when(F.col("retryable_attempts") >= max_retries, F.lit("failed"))
        .otherwise(F.lit("retry"))
    )
    return agg.select("url", outcome.alias("outcome"), "attempts",
                      F.col("last.status_code").alias("final_code"))


def page_fields(pages: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` plus the columns that a shell receives from each page.

    ``fits`` is False for a page that must fill no shell: it is blocked, and then
    not parsed, or its title fails the title screen.
    """
    readable = pages.withColumn("html", F.when(~page_is_blocked("html"), F.col("html")))
    facts = page_facts(readable, TITLE_FACTS + TEXT_FACTS + COMPANY_FACTS + LOCATION_FACTS,
                       keep=keep)
    fx = F.col("facts")
    titled = facts.select(*keep, "facts", title_of(fx).alias("title"))
    named = with_location(with_company(titled, "facts", "company"), "facts", "location")
    return named.select(*keep, "title", "company", "location",
                        main_text_of(fx).alias("body"),
                        (fx.isNotNull() & title_is_valid("title")).alias("fits"),
                        ).withColumn("content_hash", F.md5("body"))


def latest_fields(detail_pages: DataFrame, keys: DataFrame,
                  broadcast_pages: int = BROADCAST_PAGES) -> DataFrame:
    """What the latest stored page (by fetched_at, then page_id) of each URL in
    ``keys(canon)`` gives a shell, if anything: (canon, title, ..., content_hash).

    Pages are chosen and counted by their keys alone.  Up to ``broadcast_pages`` page
    ids are broadcast, so that only chosen pages are parsed.  More would need a
    shuffle, so every page is parsed where it is read and only its fields move.  No
    HTML is shuffled either way.
    """
    listed = detail_pages.select(canonical_url("url").alias("canon"), "fetched_at", "page_id")
    chosen = listed.join(keys, "canon", "left_semi").groupBy("canon").agg(
        F.max(F.struct("fetched_at", "page_id")).getField("page_id").alias("page_id"))
    pages = detail_pages.select("page_id", "html").where(~page_is_blocked("html"))
    if chosen.count() <= broadcast_pages:
        found = page_fields(pages.join(F.broadcast(chosen), "page_id"), ["canon"])
    else:
        found = page_fields(pages, ["page_id"]).join(chosen, "page_id")
    return found.where("fits").select(
        "canon", "title", "company", "location", "body", "content_hash")


def shells_by_canon(postings: DataFrame) -> DataFrame:
    return postings.where(F.col("body").isNull() | (F.col("body") == "")).select(
        "id", canonical_url("url").alias("canon"))


def hydrate_postings(postings: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Shells that stored detail pages fill, with their new fields."""
    shells = shells_by_canon(postings)
    fields = latest_fields(detail_pages, shells.select("canon").distinct())
    return shells.join(fields, "canon").select(
        "id", "title", "company", "location", "body", "content_hash")


def hydrate_details(postings: DataFrame, fetch_log: DataFrame,
                    detail_pages: DataFrame) -> DataFrame:
    """The whole postings table after applying fetch outcomes and pages to shells."""
    # Pages exist only for answered fetches, so parsing the latest page of
    # every shell URL costs little more than parsing only the 'ok' ones and
    # keeps the plan a single pass; fields apply only where a URL was ok.
    listed = shells_by_canon(postings).select("canon").distinct()
    return fill_shells(postings, fetch_log, latest_fields(detail_pages, listed))


def fill_shells(postings: DataFrame, fetch_log: DataFrame, fields: DataFrame) -> DataFrame:
    """The postings table with each shell filled, failed or left as it is.

    ``fields`` holds at most one row per ``canon``, as ``latest_fields`` returns.
    """
    outcomes = triage_fetches(fetch_log).select(
        canonical_url("url").alias("canon"), "outcome").groupBy("canon").agg(
        F.max(F.col("outcome") == "ok").alias("has_ok"),
        F.max(F.col("outcome") == "failed").alias("has_failed"))
    changes = shells_by_canon(postings).join(outcomes, "canon").join(fields, "canon", "left").select(
        "id", "has_ok", "has_failed", "title", "company", "location", "body", "content_hash",
        F.col("body").isNotNull().alias("filled"))
    p = postings.join(changes.withColumnsRenamed({c: f"_{c}" for c in changes.columns
                                                  if c != "id"}), "id", "left")
    filled = F.coalesce(F.col("_filled") & F.col("_has_ok"), F.lit(False))
    fail = F.coalesce(~F.col("_has_ok") & F.col("_has_failed"), F.lit(False))
    out = []
    for c in POSTINGS.names:
        if c in ("title", "company", "location", "body", "content_hash"):
            out.append(F.when(filled, F.col(f"_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "extraction_status":
            out.append(F.when(fail, F.lit("failed")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return p.select(*out)
