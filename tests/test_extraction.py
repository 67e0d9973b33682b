"""Extraction runs and table updates: invariants, idempotence and failure paths."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from conftest import rows_of
from jobmarket.operators.inference import instructions
from jobmarket.operators.updates import set_status
from jobmarket.plans import extraction as jobs
from jobmarket.sources.schemas import TABLES
from jobmarket.sources.tables import read_table


# Made up for the test.
REPLY = json.dumps({
    "standardized_role": "Software Developer", "seniority": "Mid",
    "skills": ["Python"], "frameworks_tools": [], "is_english": True,
    "finnish_language_required": False, "years_experience_required": "2-5",
    "remote_work_available": "Hybrid"})


def counting_model(prompt: str) -> str:
    """Made up for the test: a deterministic reply; every seventh prompt fails."""
    h = int(hashlib.md5(prompt.encode()).hexdigest(), 16)
    if h % 7 == 0:
        raise RuntimeError("model unavailable")
    if h % 7 == 1:
        return "I could not read this posting."
    return REPLY


def test_prompt_mentions_fields_roles_and_text(spark, sf001):
    prompts = jobs.build_prompts_job(spark, sf001)
    r = prompts.first()
    assert r.input_text in r.prompt and len(r.input_text) <= 2000
    text = instructions()
    for word in ["standardized_role", "seniority", "skills", "frameworks_tools", "is_english",
                 "finnish_language_required", "years_experience_required",
                 "remote_work_available", "Full Stack Developer", "IT Support / Helpdesk",
                 "Not specified", "On-site", "10+"]:
        assert word in text
    pending = read_table(spark, sf001, "postings").where(
        (F.col("extraction_status") == "pending") & (F.col("body") != ""))
    ids = pending.join(read_table(spark, sf001, "insights").select("id"), "id", "left_anti")
    assert prompts.count() == ids.count()


def test_extract_pending_invariants_and_rerun(spark, sf001, scratch_dir):
    out = f"{scratch_dir}/run1"
    report = jobs.extract_pending(spark, sf001, counting_model, out_dir=out).first()
    assert report.processed == report.successful + report.failed + report.skipped
    plan = spark.read.parquet(f"{out}/work_plan.parquet")
    calls = spark.read.parquet(f"{out}/model_outputs.parquet")
    postings = read_table(spark, sf001, "postings")
    # The model sees each content hash once.
    called = plan.where("action = 'call'")
    assert calls.count() == called.select("source_id").distinct().count()
    hashes = called.join(postings, "id").select(
        F.coalesce("content_hash", F.md5("body")).alias("h"))
    assert hashes.distinct().count() == calls.count()
    new_posts = spark.read.parquet(f"{out}/postings.parquet")
    new_ins = spark.read.parquet(f"{out}/insights.parquet")
    assert new_ins.select("id").distinct().count() == new_ins.count()
    assert new_posts.count() == postings.count()
    still = new_posts.where((F.col("extraction_status") == "pending") & (F.col("body") != ""))
    assert still.count() == 0
    failed_ids = spark.read.parquet(f"{out}/failures.parquet").select("id")
    assert new_posts.join(failed_ids, "id").where(
        F.col("extraction_status") != "failed").count() <= read_table(
        spark, sf001, "failures").count()
    # A second run over the result has nothing left to do.
    again = jobs.extract_pending(spark, out, counting_model, out_dir=f"{scratch_dir}/run2")
    assert rows_of(again) == [(0, 0, 0, 0, 0)]


def test_retry_until_settled_reports_each_round(spark, sf001, scratch_dir):
    rounds = jobs.retry_until_settled(spark, sf001, counting_model, max_rounds=2,
                                      out_dir=f"{scratch_dir}/r")
    rows = rounds.collect()
    assert 1 <= len(rows) <= 2
    assert [r["round"] for r in rows] == list(range(1, len(rows) + 1))


def test_retries_ask_only_for_what_failed_and_settle(spark, scratch_dir):
    tables = f"{scratch_dir}/tables"
    at = dt.datetime(2026, 3, 1)
    texts = {"a": "alpha", "b": "alpha", "c": "beta", "d": None, "e": "gamma"}
    hashes = {i: hashlib.md5(t.encode()).hexdigest() if t else None for i, t in texts.items()}
    spark.createDataFrame(
        [(i, i, "Developer", None, None, None, t, hashes[i], at, "failed" if i == "c" else "pending")
         for i, t in texts.items()], TABLES["postings"]).write.parquet(f"{tables}/postings.parquet")
    spark.createDataFrame([], TABLES["insights"]).write.parquet(f"{tables}/insights.parquet")
    log = f"{scratch_dir}/asked"
    os.makedirs(log)

    def flaky(prompt: str) -> str:
        """Made up for the test: each text but 'gamma' gets no answer at first."""
        word = prompt.split()[-1]
        with open(f"{log}/{word}", "a") as f:
            f.write("x")
        first = os.path.getsize(f"{log}/{word}") == 1
        return "" if first and word != "gamma" else REPLY

    out = f"{scratch_dir}/out"
    rounds = jobs.retry_until_settled(spark, tables, flaky, max_rounds=5, out_dir=out)
    assert rows_of(rounds) == [(1, 4, 1, 0, 3, 0), (2, 3, 3, 1, 0, 0)]
    assert {w: os.path.getsize(f"{log}/{w}") for w in os.listdir(log)} == {
        "alpha": 2, "beta": 2, "gamma": 1}
    assert rows_of(read_table(spark, out, "postings").select("id", "extraction_status")) == [
        ("a", "done"), ("b", "done"), ("c", "done"), ("d", "pending"), ("e", "done")]
    assert read_table(spark, out, "failures").count() == 0


def test_reply_jobs_write_consistent_tables(spark, sf001, scratch_dir):
    out = f"{scratch_dir}/apply"
    applied = jobs.apply_model_replies(spark, sf001, out_dir=out)
    ins = spark.read.parquet(f"{out}/insights.parquet")
    fails = spark.read.parquet(f"{out}/failures.parquet")
    posts = spark.read.parquet(f"{out}/postings.parquet")
    accepted = applied.where("outcome = 'accepted'").select("id")
    rejected = applied.where("outcome != 'accepted'").select("id")
    assert ins.join(accepted, "id", "left_semi").count() == accepted.count()
    assert fails.join(rejected, "id", "left_semi").count() == rejected.count()
    assert posts.join(accepted, "id", "left_semi").where(
        "extraction_status != 'done'").count() == 0
    assert posts.join(rejected, "id", "left_semi").where(
        "extraction_status != 'failed'").count() == 0
    assert ins.select("id").distinct().count() == ins.count()
    assert fails.select("id").distinct().count() == fails.count()
    msgs = rows_of(fails.join(rejected, "id", "left_semi").select("error_message").distinct())
    assert set(msgs) <= {("LLM API call failed",), ("Pydantic validation failed",)}


def test_upsert_twice_gives_the_same_table(spark, sf001, scratch_dir):
    a = jobs.upsert_insights(spark, sf001, out_dir=f"{scratch_dir}/a")
    # Apply the same replies again to the written tables.
    for t in ["model_outputs", "failures"]:
        read_table(spark, sf001, t).write.parquet(f"{scratch_dir}/a/{t}.parquet")
    b = jobs.upsert_insights(spark, f"{scratch_dir}/a", out_dir=f"{scratch_dir}/b")
    assert rows_of(a) == rows_of(b)


def test_set_status_refuses_illegal_values(spark, sf001):
    postings = read_table(spark, sf001, "postings")
    batch = postings.limit(3).select("id", F.lit("archived").alias("extraction_status"))
    with pytest.raises(PySparkException):
        set_status(postings, batch).collect()
    ok = postings.limit(3).select("id", F.lit("done").alias("extraction_status"))
    assert set_status(postings, ok).count() == postings.count()


def test_retry_and_reset(spark, sf001, scratch_dir):
    once = jobs.retry_failed(spark, sf001, out_dir=f"{scratch_dir}/r1")
    assert once.where("extraction_status = 'failed'").count() == 0
    assert spark.read.parquet(f"{scratch_dir}/r1/failures.parquet").count() == 0
    twice = jobs.retry_failed(spark, f"{scratch_dir}/r1", out_dir=f"{scratch_dir}/r2")
    assert rows_of(twice) == rows_of(once)
    report = jobs.reset_extraction(spark, sf001, out_dir=f"{scratch_dir}/z").first()
    postings = read_table(spark, sf001, "postings")
    assert report.insights_cleared == read_table(spark, sf001, "insights").count()
    assert report.failures_cleared == read_table(spark, sf001, "failures").count()
    assert report.postings_reset == postings.where("extraction_status != 'pending'").count()
    reset = spark.read.parquet(f"{scratch_dir}/z/postings.parquet")
    assert rows_of(reset.select("extraction_status").distinct()) == [("pending",)]
    assert rows_of(reset.drop("extraction_status")) == rows_of(postings.drop("extraction_status"))
    assert spark.read.parquet(f"{scratch_dir}/z/insights.parquet").count() == 0


def test_include_shells_sends_empty_postings_too(spark, sf001, scratch_dir):
    out = f"{scratch_dir}/shells"
    report = jobs.extract_pending(spark, sf001, counting_model, out_dir=out,
                                  include_shells=True).first()
    assert report.processed == report.successful + report.failed + report.skipped
    plan = spark.read.parquet(f"{out}/work_plan.parquet")
    shells = read_table(spark, sf001, "postings").where(
        (F.col("extraction_status") == "pending") & ((F.col("body") == "") | F.col("body").isNull()))
    planned = shells.join(plan, "id", "left_semi").count()
    with_insight = shells.join(read_table(spark, sf001, "insights").select("id"), "id", "left_semi")
    assert planned == shells.count()
    assert with_insight.count() <= planned
