"""The written analytics report holds exactly the standalone tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import rows_of
from jobmarket.operators import quality as operators
from jobmarket.plans import (
    crawl,
    dedup,
    extraction,
    full_run,
    market,
    quality,
    reports,
)
from jobmarket.sources.tables import read_table


def test_analytics_report_parts_equal_standalone_jobs(spark, sf001, scratch_dir):
    report = reports.analytics_report(spark, sf001, out_dir=f"{scratch_dir}/a")
    part = {}
    for r in report.collect():
        part.setdefault(r.section, []).append(r)

    def same(name, df, label, n="n", value="pct", rank="rank", group=None):
        cols = [F.col(group) if group else F.lit(""),
                F.col(rank).cast("int") if rank else F.lit(None).cast("int"),
                F.col(label).cast("string"),
                F.col(n).cast("long") if n else F.lit(None).cast("long"),
                F.col(value).cast("double") if value else F.lit(None).cast("double")]
        expected = rows_of(df.select(*cols))
        got = sorted([(r.part, r.rank, r.item, r.n, r.value) for r in part.get(name, [])],
                     key=lambda x: tuple((v is None, repr(v)) for v in x))
        assert got == expected, name

    same("top_skills", market.top_skills(spark, sf001), "skill")
    same("top_frameworks_tools", market.top_frameworks_tools(spark, sf001), "tool")
    same("top_roles", market.top_roles(spark, sf001), "role")
    same("seniority_distribution", market.seniority_distribution(spark, sf001), "seniority",
         rank=None)
    same("experience_distribution", market.experience_distribution(spark, sf001),
         "years_experience_required", rank=None)
    same("remote_distribution", market.remote_distribution(spark, sf001),
         "remote_work_available", rank=None)
    same("geographic_distribution", quality.geographic_distribution(spark, sf001), "location")
    same("data_quality_report", quality.data_quality_report(spark, sf001), "metric", n=None,
         value="value", rank=None)
    same("status_summary", quality.status_summary(spark, sf001), "extraction_status", rank=None)
    dashboard = operators.report_dataset(
        read_table(spark, sf001, "postings"), read_table(spark, sf001, "insights"))
    same("dashboard", dashboard, "label", value=None, group="section")
    same("skill_cooccurrence", market.skill_cooccurrence(spark, sf001), "skill_b",
         group="skill_a")
    same("skills_by_seniority", market.skills_by_seniority(spark, sf001), "skill", value=None,
         group="seniority")


def test_full_run_is_the_jobs_in_order_and_repeats(spark, sf001, scratch_dir):
    """The single jobs, each over the tables the one before wrote, give the same report."""
    steps = [f"{scratch_dir}/{i}" for i in range(7)]

    def tables_for(folder, done):
        """Complete a job's output folder with the tables it left alone."""
        for t in ["index_pages", "fetch_log", "detail_pages", "model_outputs", "postings",
                  "insights", "failures"]:
            if not os.path.exists(f"{folder}/{t}.parquet"):
                read_table(spark, done, t).write.parquet(f"{folder}/{t}.parquet")
        return folder

    now = sf001
    for job, folder in zip(
            [crawl.crawl_index, crawl.hydrate_details, dedup.reuse_by_content_hash,
             extraction.apply_model_replies, dedup.reuse_by_content_hash], steps):
        job(spark, now, out_dir=folder)
        now = tables_for(folder, now)
    expected = rows_of(reports.analytics_report(spark, now, out_dir=steps[5]))

    out = f"{scratch_dir}/full"
    assert rows_of(full_run.full_run(spark, sf001, out_dir=out)) == expected
    for t in ["postings", "insights", "failures"]:
        drop = {"insights": "extracted_at", "failures": "failed_at"}.get(t, "posted_date")
        assert rows_of(read_table(spark, out, t).drop(drop)) == rows_of(
            read_table(spark, now, t).drop(drop)), t
    again = full_run.full_run(spark, tables_for(out, sf001), out_dir=steps[6])
    assert rows_of(again) == expected
