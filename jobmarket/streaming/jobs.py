"""Structured Streaming forms of the incremental jobs.

All of them read arriving Parquet files with an explicit schema, keep their
progress in a checkpoint folder, and give after any number of stops and
restarts the same result as one uninterrupted run and as the batch job:

* ``stream_progress``: net postings per status from the status change feed.
  Redeliveries are dropped by an exact ``dropDuplicates`` on change_id (no
  watermark: late rows must count, so the state keeps every change id; use
  the RocksDB state store for large feeds).  Each batch appends its +1/-1
  rows through the exactly-once file sink; the counts are their sum.
* ``stream_ingest``: posting links from arriving listing pages become new
  shells.  A streaming ``dropDuplicates`` on the URL (no watermark: a URL is
  never added twice, however late it reappears) and a stream-static anti join
  with the stored postings pick the new URLs; the file sink's commit log
  makes every batch exactly-once.
* ``stream_apply_replies``: each micro-batch appends the outcomes of its
  latest replies to one table.  The latest outcome per posting by
  (requested_at, reply_id) counts, so neither an older reply arriving later nor
  a replayed batch changes anything, and the stream keeps no state.  Once the
  source is drained, insights, failures and then statuses are written.
* ``stream_hydrate``: arriving detail pages are parsed once, and attempts are
  kept as they come.  Neither stream waits for the other or keeps state, so an
  attempt and its page may lie any time apart.  The postings table is then
  derived from all that has arrived: the latest page and the outcome of all
  attempts count, whatever came first.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmarket.functions.screens import canonical_url
from jobmarket.operators import crawl, replies as rp
from jobmarket.operators.pages import page_facts
from jobmarket.operators.updates import mark_status, upsert_by_id
from jobmarket.sources.schemas import INSIGHT_FIELDS, INSIGHTS, TABLES
from jobmarket.sources.tables import read_table, run_dir_for, table_path, write_tables

APPLIED_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("outcome", T.StringType())]
    + [INSIGHTS[f] for f in INSIGHT_FIELDS]
    + [T.StructField("raw_output", T.StringType()),
       T.StructField("requested_at", T.TimestampType()),
       T.StructField("reply_id", T.LongType())]
)


def read_stream(spark: SparkSession, source: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving Parquet files of ``table`` under ``source``, with the table's schema.

    ``source`` may be a folder of files or one Parquet file.
    """
    reader = spark.readStream.schema(TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # As a pattern that matches only itself, the path may be a file or a folder.
    path = source.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


# --- Status progress ---------------------------------------------------------

def status_deltas(changes: DataFrame) -> DataFrame:
    """+1 for each change's new status, -1 for its old one (if any)."""
    moves = F.array(
        F.struct(F.col("new_status").alias("status"), F.lit(1).alias("delta")),
        F.struct(F.col("old_status").alias("status"), F.lit(-1).alias("delta")),
    )
    return changes.select(F.inline(moves)).where(F.col("status").isNotNull())


def net_by_status(changes: DataFrame) -> DataFrame:
    """Net change per status over distinct change ids (the batch form)."""
    return (status_deltas(changes.dropDuplicates(["change_id"]))
            .groupBy("status").agg(F.sum("delta").cast("long").alias("net")))


def stream_progress(spark: SparkSession, tables_dir: str, source: str | None = None,
                    out_dir: str | None = None, checkpoint: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Net postings per status from the change feed, kept current by a stream.

    Each micro-batch appends its (status, delta) rows through the file sink,
    whose commit log makes every batch count exactly once; the current net
    per status is the sum of the committed deltas.
    """
    run_dir = run_dir_for(spark, "stream_progress", out_dir)
    changes = read_stream(spark, source or table_path(tables_dir, "status_changes"),
                          "status_changes", max_files_per_trigger)
    deltas_path = f"{run_dir}/status_deltas"
    deltas = status_deltas(changes.dropDuplicates(["change_id"]))
    _run(deltas.writeStream.format("parquet").option("path", deltas_path).outputMode("append"),
         checkpoint or f"{run_dir}/_checkpoint")
    committed = _read_or_empty(spark, deltas_path,
                               T.StructType([T.StructField("status", T.StringType()),
                                             T.StructField("delta", T.IntegerType())]))
    return committed.groupBy("status").agg(F.sum("delta").cast("long").alias("net"))


# --- Link ingestion ----------------------------------------------------------

def canonical_links(pages: DataFrame) -> DataFrame:
    """Canonical absolute posting URLs linked from listing pages, once per page."""
    facts = page_facts(pages, ["links"], keep=["page_id"])
    prefixes = F.array(*[F.lit(p) for p in crawl.POSTING_PREFIXES])
    links = F.filter(F.col("facts.links"),
                     lambda h: F.exists(prefixes, lambda p: h.startswith(p)))
    # Repeats within a page are dropped before the stateful de-duplication, so
    # a link on every row of a page costs one row, not one per mention.
    urls = F.array_distinct(F.transform(
        links, lambda h: canonical_url(F.concat(F.lit(crawl.ORIGIN), h))))
    return facts.select(F.explode(urls).alias("url"))


def stream_ingest(spark: SparkSession, tables_dir: str, source: str | None = None,
                  out_dir: str | None = None, checkpoint: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """New posting shells from arriving listing pages; each URL exactly once."""
    run_dir = run_dir_for(spark, "stream_ingest", out_dir)
    stored = read_table(spark, tables_dir, "postings").select("url")
    pages = read_stream(spark, source or table_path(tables_dir, "index_pages"), "index_pages",
                        max_files_per_trigger)
    new_urls = canonical_links(pages).dropDuplicates(["url"]).join(stored, "url", "left_anti")
    shells = crawl.shell_rows(new_urls, F.current_timestamp())
    shells_path = f"{run_dir}/shells"
    _run(shells.writeStream.format("parquet").option("path", shells_path).outputMode("append"),
         checkpoint or f"{run_dir}/_checkpoint")
    return _read_or_empty(spark, shells_path, TABLES["postings"])


# --- Hydration ---------------------------------------------------------------

def stream_hydrate(spark: SparkSession, tables_dir: str, attempts: str | None = None,
                   pages: str | None = None, out_dir: str | None = None,
                   checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                   merged_dir: str | None = None) -> DataFrame:
    """The postings table, its shells filled from the attempts and pages so far.

    ``attempts`` and ``pages`` are the folders where rows of ``fetch_log`` and
    ``detail_pages`` arrive.  ``merged_dir``, a new folder, receives the table.
    Shells are those of ``tables_dir``: a later page replaces the text of an
    earlier one, and a posting marked failed is as before once a fetch succeeds.
    """
    run_dir = run_dir_for(spark, "stream_hydrate", out_dir)
    checkpoint = checkpoint or f"{run_dir}/_checkpoint"
    tried = read_stream(spark, attempts or table_path(tables_dir, "fetch_log"), "fetch_log",
                        max_files_per_trigger)
    _run(tried.writeStream.format("parquet").option("path", f"{run_dir}/attempts"),
         f"{checkpoint}/attempts")
    arrived = read_stream(spark, pages or table_path(tables_dir, "detail_pages"), "detail_pages",
                          max_files_per_trigger)
    parsed = crawl.page_fields(arrived.withColumn("canon", canonical_url("url")),
                               ["canon", "fetched_at", "page_id"])
    _run(parsed.writeStream.format("parquet").option("path", f"{run_dir}/pages"),
         f"{checkpoint}/pages")

    seen = _read_or_empty(spark, f"{run_dir}/pages", parsed.schema)
    # Pages are chosen by their keys; a page delivered twice is one.
    latest = seen.groupBy("canon").agg(F.max(F.struct("fetched_at", "page_id")).alias("key"))
    fields = seen.withColumn("key", F.struct("fetched_at", "page_id")).where("fits").join(
        latest, ["canon", "key"]).dropDuplicates(["canon"]).drop("key", "fetched_at", "page_id", "fits")
    tried_so_far = _read_or_empty(spark, f"{run_dir}/attempts", TABLES["fetch_log"])
    postings = crawl.fill_shells(read_table(spark, tables_dir, "postings"), tried_so_far, fields)
    return write_tables({"postings": postings},
                        run_dir_for(spark, "stream_hydrate_tables", merged_dir))["postings"]


# --- Reply application -------------------------------------------------------

def stream_apply_replies(spark: SparkSession, tables_dir: str, source: str | None = None,
                         out_dir: str | None = None, checkpoint: str | None = None,
                         max_files_per_trigger: int | None = None,
                         merged_dir: str | None = None) -> DataFrame:
    """Replies applied as they are logged; the result equals the batch job's rows.

    ``merged_dir``, a new folder, receives the insights, failures and postings
    tables with all replies so far applied, for batch jobs to read in place of
    ``tables_dir``.
    """
    run_dir = run_dir_for(spark, "stream_apply_replies", out_dir)
    scope = rp.apply_scope(read_table(spark, tables_dir, "postings"),
                           read_table(spark, tables_dir, "insights"))
    replies = read_stream(spark, source or table_path(tables_dir, "model_outputs"),
                          "model_outputs", max_files_per_trigger)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        latest = rp.latest_replies(batch.join(scope.select("id"), "id", "left_semi"))
        rp.outcomes_of(latest, scope).write.mode("append").parquet(_applied_path(run_dir))

    _run(replies.writeStream.foreachBatch(apply_batch), checkpoint or f"{run_dir}/_checkpoint")
    write_tables(current_tables(spark, tables_dir, run_dir),
                 run_dir_for(spark, "stream_apply_replies_tables", merged_dir))
    return applied_replies(spark, run_dir).drop("requested_at")


def _applied_path(run_dir: str) -> str:
    return table_path(run_dir, "applied")


def applied_replies(spark: SparkSession, run_dir: str) -> DataFrame:
    """For each posting the outcome of its latest reply so far, and when it was asked."""
    rows = _read_or_empty(spark, _applied_path(run_dir), APPLIED_SCHEMA)
    row = F.struct("requested_at", "reply_id", "outcome", *INSIGHT_FIELDS, "raw_output")
    latest = rows.groupBy("id").agg(F.max(row).alias("r"))
    return latest.select("id", "r.outcome", *[f"r.{f}" for f in INSIGHT_FIELDS], "r.raw_output",
                         "r.requested_at")


def current_tables(spark: SparkSession, tables_dir: str, run_dir: str) -> dict[str, DataFrame]:
    """Insights, failures and postings with all replies so far applied, statuses last."""
    latest = applied_replies(spark, run_dir)
    asked = F.col("requested_at")
    return {
        "insights": upsert_by_id(read_table(spark, tables_dir, "insights"),
                                 rp.new_insight_rows(latest, asked)),
        "failures": upsert_by_id(read_table(spark, tables_dir, "failures"),
                                 rp.new_failure_rows(latest, asked)),
        "postings": mark_status(read_table(spark, tables_dir, "postings"),
                                rp.status_batch(latest)),
    }


# --- The same results in SQL -------------------------------------------------

# The batch form of stream_progress, which the stream equals once all is read.
STREAM_PROGRESS_SQL = """
WITH c AS (SELECT DISTINCT change_id, old_status, new_status FROM status_changes),
d AS (SELECT new_status AS status, 1 AS delta FROM c
      UNION ALL SELECT old_status, -1 FROM c WHERE old_status IS NOT NULL)
SELECT status, CAST(sum(delta) AS BIGINT) AS net FROM d WHERE status IS NOT NULL GROUP BY status
"""
