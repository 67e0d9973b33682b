"""The whole run: stored pages to postings, insights and the market report."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.operators import crawl, dedup
from jobmarket.operators import replies as rp
from jobmarket.operators.updates import mark_status, upsert_by_id
from jobmarket.plans.reports import analytics_report
from jobmarket.sources.schemas import INSIGHT_FIELDS
from jobmarket.sources.tables import (
    read_table,
    run_dir_for,
    table_path,
    write_table,
    write_tables,
)


def full_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
             run_time: dt.datetime | None = None) -> DataFrame:
    """Crawl, hydrate, extract and analyse; returns the analytics report.

    New posting links become shells, and fetched pages fill them.  Pending
    postings take the insight of another posting with the same text, then the
    outcome of their latest logged reply, then again the insights that those
    replies gave to equal texts.

    Page texts are written twice, after hydration and at the end; between
    those, phases store only new insights and outcomes.  The final tables are
    written statuses last.  ``tables_dir`` is never changed, so a stopped run
    is repeated from the start, and a run over its own output changes nothing.
    """
    run_dir = run_dir_for(spark, "full_run", out_dir)
    index_pages, fetch_log, detail_pages, postings, insights, failures, replies = [
        read_table(spark, tables_dir, t) for t in [
            "index_pages", "fetch_log", "detail_pages", "postings", "insights", "failures",
            "model_outputs"]]

    def stored(df: DataFrame, step: str) -> DataFrame:
        return write_table(df, table_path(f"{run_dir}/steps", step))

    shells = crawl.register_new_urls(index_pages, postings)
    postings = stored(
        crawl.hydrate_details(crawl.add_shells(postings, shells), fetch_log, detail_pages),
        "hydrated")

    t = F.lit(run_time or dt.datetime.now(dt.timezone.utc)).cast("timestamp")

    # Phases read and mark these narrow rows.  A phase touches only pending postings
    # and leaves none of them pending, so each posting changes once.
    keys = stored(dedup.text_keys(postings), "keys")
    changes = []

    def settle(batch: DataFrame) -> None:
        nonlocal keys
        changes.append(batch)
        keys = mark_status(keys, batch)

    def reuse(step: str) -> DataFrame:
        """Insights after copying them between equal texts."""
        copied = stored(dedup.reuse_by_text_key(keys, insights), step)
        settle(copied.select("id", F.lit("done").alias("extraction_status")))
        return upsert_by_id(
            insights, copied.select("id", *INSIGHT_FIELDS, t.alias("extracted_at")))

    insights = reuse("reused")
    applied = stored(rp.apply_model_replies(keys, replies, insights), "applied")
    settle(rp.status_batch(applied))
    insights = upsert_by_id(insights, rp.new_insight_rows(applied, t))
    failures = upsert_by_id(failures, rp.new_failure_rows(applied, t))
    insights = reuse("reused_again")
    postings = mark_status(postings, reduce(DataFrame.unionByName, changes))

    write_tables({"insights": insights, "failures": failures, "postings": postings}, run_dir)
    return analytics_report(spark, run_dir, out_dir=run_dir)
