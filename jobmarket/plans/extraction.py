"""Extraction jobs: model replies to insights and failures, status updates,
requeues, and the incremental extraction run around a caller-supplied model.

Every job that changes tables writes them to a new folder in this order:
model replies (when called), insights, failures, postings.  Statuses come
last, so a run that stops half way leaves the postings table as it was and a
re-run converges.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.functions.text import has_text
from jobmarket.operators import replies as rp
from jobmarket.operators.dedup import lookup_hash
from jobmarket.operators.inference import ModelFn, batch_infer, build_prompts, prompts_for
from jobmarket.operators.updates import (
    mark_status,
    requeue_failed,
    reset_statuses,
    upsert_by_id,
)
from jobmarket.sources import legacy
from jobmarket.sources.schemas import INSIGHT_FIELDS
from jobmarket.sources.tables import (
    empty_table,
    read_table,
    run_dir_for,
    table_path,
    write_table,
    write_tables,
)


def _read(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def _stamp(run_time: dt.datetime | None, default: Column) -> Column:
    return F.lit(run_time).cast("timestamp") if run_time is not None else default


# --- Replies -----------------------------------------------------------------

def parse_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reply: whether it holds one JSON object, the tools alias used, its keys."""
    (mo,) = _read(spark, tables_dir, "model_outputs")
    return rp.parse_replies(mo).select("reply_id", "id", "parsed", "tools_key", "keys")


def validate_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reply: whether it passes the type check, and its eight fields."""
    (mo,) = _read(spark, tables_dir, "model_outputs")
    return rp.validate_insights(mo).select("reply_id", "id", "valid", *INSIGHT_FIELDS)


def normalize_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    (mo,) = _read(spark, tables_dir, "model_outputs")
    return rp.normalize_roles(mo)


def clamp_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    (mo,) = _read(spark, tables_dir, "model_outputs")
    return rp.clamp_categories(mo)


def clean_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    (mo,) = _read(spark, tables_dir, "model_outputs")
    return rp.clean_lists(mo)


def _applied(spark: SparkSession, tables_dir: str) -> DataFrame:
    postings, mo, insights = _read(spark, tables_dir, "postings", "model_outputs", "insights")
    return rp.apply_model_replies(postings, mo, insights)


def _reply_time(spark: SparkSession, tables_dir: str) -> Column:
    """Default run time of reply jobs: the latest logged request."""
    (mo,) = _read(spark, tables_dir, "model_outputs")
    return mo.agg(F.max("requested_at")).scalar()


def apply_model_replies(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        run_time: dt.datetime | None = None) -> DataFrame:
    """Apply each pending posting's latest reply and write all three tables.

    Returns the applied rows (id, outcome, eight fields, raw_output).
    """
    postings, insights, failures = _read(spark, tables_dir, "postings", "insights", "failures")
    run_dir = run_dir_for(spark, "apply_model_replies", out_dir)
    applied = write_table(_applied(spark, tables_dir), table_path(run_dir, "applied"))
    t = _stamp(run_time, _reply_time(spark, tables_dir))
    write_tables({
        "insights": upsert_by_id(insights, rp.new_insight_rows(applied, t)),
        "failures": upsert_by_id(failures, rp.new_failure_rows(applied, t)),
        "postings": mark_status(postings, rp.status_batch(applied)),
    }, run_dir)
    return applied


def upsert_insights(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    run_time: dt.datetime | None = None) -> DataFrame:
    """Accepted replies replace or add insights by id; the postings are marked done."""
    postings, insights = _read(spark, tables_dir, "postings", "insights")
    run_dir = run_dir_for(spark, "upsert_insights", out_dir)
    applied = write_table(_applied(spark, tables_dir), table_path(run_dir, "applied"))
    t = _stamp(run_time, _reply_time(spark, tables_dir))
    new = write_tables({"insights": upsert_by_id(insights, rp.new_insight_rows(applied, t))},
                       run_dir)["insights"]
    done = applied.where(F.col("outcome") == "accepted").select(
        "id", F.lit("done").alias("extraction_status"))
    write_tables({"postings": mark_status(postings, done)}, run_dir)
    return new


def quarantine_failures(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        run_time: dt.datetime | None = None) -> DataFrame:
    """Rejected and failed replies replace or add failures by id; postings marked failed."""
    postings, failures = _read(spark, tables_dir, "postings", "failures")
    run_dir = run_dir_for(spark, "quarantine_failures", out_dir)
    applied = write_table(_applied(spark, tables_dir), table_path(run_dir, "applied"))
    t = _stamp(run_time, _reply_time(spark, tables_dir))
    new = write_tables({"failures": upsert_by_id(failures, rp.new_failure_rows(applied, t))},
                       run_dir)["failures"]
    failed = applied.where(F.col("outcome") != "accepted").select(
        "id", F.lit("failed").alias("extraction_status"))
    write_tables({"postings": mark_status(postings, failed)}, run_dir)
    return new


def set_status(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Statuses after applying the replies' outcomes; illegal values fail the job."""
    (postings,) = _read(spark, tables_dir, "postings")
    run_dir = run_dir_for(spark, "set_status", out_dir)
    batch = rp.status_batch(_applied(spark, tables_dir))
    new = write_tables({"postings": mark_status(postings, batch)}, run_dir)["postings"]
    return new.select("id", "extraction_status")


# --- Requeues ----------------------------------------------------------------

def retry_failed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Requeue every failed posting and empty the failures table."""
    (postings,) = _read(spark, tables_dir, "postings")
    run_dir = run_dir_for(spark, "retry_failed", out_dir)
    return write_tables({
        "failures": empty_table(spark, "failures"),
        "postings": requeue_failed(postings),
    }, run_dir)["postings"]


def reset_extraction(spark: SparkSession, tables_dir: str,
                     out_dir: str | None = None) -> DataFrame:
    """Empty insights and failures, set every posting pending; report what was cleared."""
    postings, insights, failures = _read(spark, tables_dir, "postings", "insights", "failures")
    run_dir = run_dir_for(spark, "reset_extraction", out_dir)
    status = F.col("extraction_status")
    report = postings.agg(
        F.count_if(status.isNull() | (status != "pending")).alias("postings_reset")).select(
        insights.agg(F.count(F.lit(1))).scalar().alias("insights_cleared"),
        failures.agg(F.count(F.lit(1))).scalar().alias("failures_cleared"),
        "postings_reset")
    stored = write_table(report, table_path(run_dir, "report"))
    write_tables({
        "insights": empty_table(spark, "insights"),
        "failures": empty_table(spark, "failures"),
        "postings": reset_statuses(postings),
    }, run_dir)
    return stored


# --- Older exports -----------------------------------------------------------

def load_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older insights export in the current types."""
    (v1,) = _read(spark, tables_dir, "insights_v1")
    return legacy.load_insights_v1(v1)


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current insights plus older rows the current table lacks."""
    insights, v1 = _read(spark, tables_dir, "insights", "insights_v1")
    return legacy.conform_schema(insights, v1)


# --- Prompts, model calls and the incremental run ----------------------------

def build_prompts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One model request per pending hydrated posting without an insight."""
    postings, insights = _read(spark, tables_dir, "postings", "insights")
    return build_prompts(postings, insights)


def batch_infer_job(spark: SparkSession, tables_dir: str, model: ModelFn,
                    out_dir: str | None = None, partitions: int | None = None,
                    concurrency: int = 1) -> DataFrame:
    """Call the model once per prompt and store the replies."""
    prompts = build_prompts_job(spark, tables_dir)
    run_dir = run_dir_for(spark, "batch_infer", out_dir)
    return write_table(batch_infer(prompts, model, partitions, concurrency),
                       table_path(run_dir, "replies"))


def extract_pending(
    spark: SparkSession,
    tables_dir: str,
    model: ModelFn,
    out_dir: str | None = None,
    run_time: dt.datetime | None = None,
    include_shells: bool = False,
    partitions: int | None = None,
    concurrency: int = 1,
) -> DataFrame:
    """One incremental extraction run; returns a one-row report.

    Pending postings that already have an insight are skipped and marked
    done.  A pending posting whose content hash matches a posting with an
    insight copies it.  The rest are grouped by content hash and the model
    is called once per group, for the smallest id; its result (or failure)
    goes to every member.  Shells are left pending unless ``include_shells``.

    Raises when no posting is pending or done; writes nothing when none is
    pending.  The written tables are insights, failures, then postings.
    """
    postings, insights, failures = _read(spark, tables_dir, "postings", "insights", "failures")
    run_dir = run_dir_for(spark, "extract_pending", out_dir)
    reports = extraction_rounds(spark, postings, insights, failures, model, run_dir, 1, run_time,
                                include_shells, partitions, concurrency)
    return reports[0]


def extraction_rounds(
    spark: SparkSession,
    postings: DataFrame,
    insights: DataFrame,
    failures: DataFrame,
    model: ModelFn,
    run_dir: str,
    max_rounds: int,
    run_time: dt.datetime | None = None,
    include_shells: bool = False,
    partitions: int | None = None,
    concurrency: int = 1,
) -> list[DataFrame]:
    """Extraction over given tables, asking again where the model failed.

    Returns one stored report per round.  Rounds pass on only ids and
    outcomes; the three tables are written once, after the last round.
    """
    status = F.col("extraction_status")
    # One small aggregate decides whether the run can start and has work.
    state = postings.agg(F.max(status.isin("pending", "done")).alias("usable"),
                         F.max(status == "pending").alias("pending")).first()
    if not state["usable"]:
        raise RuntimeError("no posting is pending or done: crawl and hydrate first")
    if not state["pending"]:
        zero = spark.createDataFrame(
            [(0, 0, 0, 0, 0)],
            "processed long, successful long, deduped long, failed long, skipped long")
        return [write_table(zero, table_path(run_dir, "report"))]

    work = write_table(work_plan(postings, insights, include_shells),
                       table_path(run_dir, "work_plan"))
    waiting = work.where(F.col("action") == "call").select("id", "source_id")
    asked = postings.select("id", "title", "body").join(
        waiting.where(F.col("id") == F.col("source_id")).select("id"), "id")
    prompts = write_table(prompts_for(asked), table_path(run_dir, "prompts"))
    titles = postings.select("id", "title")

    accepted = F.col("outcome") == "accepted"
    reports, settled = [], []
    for n in range(1, max_rounds + 1):
        folder = run_dir if n == 1 else f"{run_dir}/round-{n}"
        outcomes = _ask_model(prompts, waiting, titles, model, folder, partitions, concurrency)
        planned = work if n == 1 else work.where(F.lit(False))
        report = write_table(extraction_report(planned, outcomes), table_path(folder, "report"))
        reports.append(report)
        if n == max_rounds or report.first()["failed"] == 0:
            settled.append(outcomes)
            break
        settled.append(outcomes.where(accepted))
        waiting = outcomes.where(~accepted).select("id", "source_id")
        prompts = prompts.join(waiting.select("id"), "id", "left_semi")

    results = settled[0]
    for more in settled[1:]:
        results = results.unionByName(more)
    t = _stamp(run_time, F.current_timestamp())
    copied = work.where(F.col("action") == "reuse").join(
        insights.select(F.col("id").alias("source_id"), *INSIGHT_FIELDS), "source_id"
    ).select("id", *INSIGHT_FIELDS, t.alias("extracted_at"))
    statuses = (
        work.where(F.col("action").isin("skip", "reuse"))
        .select("id", F.lit("done").alias("extraction_status"))
        .unionByName(rp.status_batch(results))
    )
    write_tables({
        "insights": upsert_by_id(insights, copied.unionByName(rp.new_insight_rows(results, t))),
        "failures": upsert_by_id(failures, rp.new_failure_rows(results, t)),
        "postings": mark_status(postings, statuses),
    }, run_dir)
    return reports


def _ask_model(prompts: DataFrame, waiting: DataFrame, titles: DataFrame, model: ModelFn,
               folder: str, partitions: int | None, concurrency: int) -> DataFrame:
    """Call the model once per prompt; its outcome goes to every posting that
    waits for it: ``waiting`` (id, source_id)."""
    calls = write_table(batch_infer(prompts, model, partitions, concurrency),
                        table_path(folder, "model_outputs"))
    logged = calls.withColumn("reply_id", F.monotonically_increasing_id())
    answers = rp.outcomes_of(logged, titles).drop("requested_at", "reply_id")
    return write_table(waiting.join(answers.withColumnRenamed("id", "source_id"), "source_id"),
                       table_path(folder, "outcomes"))


def work_plan(postings: DataFrame, insights: DataFrame, include_shells: bool) -> DataFrame:
    """What an extraction run does with each pending posting: (id, action, source_id).

    ``skip``: it already has an insight.  ``reuse``: copy the insight of
    ``source_id``, the smallest id with an insight and the same content
    hash.  ``call``: ask the model; postings sharing a hash share one call,
    made for ``source_id``, the group's smallest id.
    """
    extracted, pending = F.col("extracted"), F.col("extraction_status") == "pending"
    wanted = pending & (F.lit(True) if include_shells else has_text("body"))
    known = postings.join(insights.select("id", F.lit(True).alias("extracted")), "id", "left")
    rows = known.where(extracted | wanted).select(
        "id", pending.alias("pending"),
        F.coalesce(extracted, F.lit(False)).alias("extracted"),
        F.col("content_hash").isNotNull().alias("hashed"),
        # A missing body counts as an empty one.
        F.coalesce(lookup_hash(), F.md5(F.lit(""))).alias("h"))
    sources = rows.groupBy("h").agg(
        F.min(F.when(extracted & F.col("hashed"), F.col("id"))).alias("donor_id"),
        F.min(F.when(~extracted, F.col("id"))).alias("caller_id"))
    donor = F.col("donor_id")
    return rows.where("pending").join(sources, "h").select(
        "id",
        F.when(extracted, "skip").when(donor.isNotNull(), "reuse").otherwise("call")
        .alias("action"),
        F.when(~extracted, F.coalesce(donor, "caller_id")).alias("source_id"))


def extraction_report(work: DataFrame, outcomes: DataFrame) -> DataFrame:
    """processed, successful (copies included), deduped, failed and skipped counts."""
    a = F.col("action")
    plan_counts = work.agg(
        F.count_if(a == "skip").alias("skipped"),
        F.count_if(a == "reuse").alias("reused"),
    )
    ok = F.col("outcome") == "accepted"
    counts = outcomes.agg(F.struct(
        F.count(F.lit(1)).alias("called"),
        F.count_if(ok).alias("accepted"),
        F.count_if(~ok).alias("failed"),
        F.count_if(ok & (F.col("id") != F.col("source_id"))).alias("accepted_copies"),
    ).alias("c")).scalar()
    called, accepted, failed, accepted_copies = (
        counts.getField(c) for c in ["called", "accepted", "failed", "accepted_copies"])
    return plan_counts.select(
        (called + F.col("reused") + F.col("skipped")).alias("processed"),
        (accepted + F.col("reused")).alias("successful"),
        (F.col("reused") + accepted_copies).alias("deduped"),
        failed.alias("failed"),
        F.col("skipped").alias("skipped"),
    )


def retry_until_settled(
    spark: SparkSession,
    tables_dir: str,
    model: ModelFn,
    max_rounds: int = 3,
    out_dir: str | None = None,
    **extract_args,
) -> DataFrame:
    """Requeue failed postings and extract until nothing fails or rounds run out.

    The first round covers every pending or failed posting, later ones those
    that failed in the round before.  Returns one report row per round.
    """
    run_dir = run_dir_for(spark, "retry_until_settled", out_dir)
    postings, insights = _read(spark, tables_dir, "postings", "insights")
    reports = extraction_rounds(spark, requeue_failed(postings), insights,
                                empty_table(spark, "failures"), model, run_dir, max_rounds,
                                **extract_args)
    numbered = [r.select(F.lit(n).alias("round"), "*") for n, r in enumerate(reports, 1)]
    out = numbered[0]
    for more in numbered[1:]:
        out = out.unionByName(more)
    return out


# --- The same results in SQL -------------------------------------------------


def _json_string_list_sql(c: str) -> str:
    return (
        f"CASE WHEN json_valid({c}) AND json_type({c}) = 'ARRAY' "
        f"AND json_array_length({c}) = len(list_filter(json_extract({c}, '$[*]'), "
        f"lambda x: json_type(x) = 'VARCHAR')) "
        f"THEN json_extract_string({c}, '$[*]') END"
    )


LOAD_TABLES_SQL = f"""
SELECT id, standardized_role, seniority,
       {_json_string_list_sql('skills')} AS skills,
       {_json_string_list_sql('frameworks_tools')} AS frameworks_tools,
       CASE is_english WHEN 1 THEN true WHEN 0 THEN false END AS is_english,
       CASE WHEN regexp_full_match(extracted_at,
                 '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?')
            THEN try_strptime(extracted_at, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])
       END AS extracted_at
FROM insights_v1
"""

CONFORM_SCHEMA_SQL = f"""
WITH v1 AS ({LOAD_TABLES_SQL})
SELECT id, standardized_role, seniority, skills, frameworks_tools, is_english,
       finnish_language_required, years_experience_required, remote_work_available,
       timezone('UTC', extracted_at) AS extracted_at
FROM insights
UNION ALL
SELECT id, standardized_role, seniority, skills, frameworks_tools, is_english,
       CAST(NULL AS BOOLEAN), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), extracted_at
FROM v1 WHERE id NOT IN (SELECT id FROM insights)
"""

RETRY_FAILED_SQL = """
SELECT id, url, title, company, location, posted_date, body, content_hash, scraped_at,
       CASE WHEN extraction_status = 'failed' THEN 'pending' ELSE extraction_status END
       AS extraction_status
FROM postings
"""

RESET_EXTRACTION_SQL = """
SELECT (SELECT count(*) FROM insights) AS insights_cleared,
       (SELECT count(*) FROM failures) AS failures_cleared,
       (SELECT count_if(extraction_status IS NULL OR extraction_status <> 'pending')
        FROM postings) AS postings_reset
"""
