"""Text that holds more than one JSON value is never taken for one, plans start
no jobs, and model calls are spread over tasks."""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import functions as F

from jobmarket.operators import inference, pages, sketches
from jobmarket.sources import legacy


def test_older_lists_must_be_one_array(spark):
    texts = ['["Go"]', '["Go"] x', '["Go"]]', '["Go"],["a"]', "[]", '"Go"', None, '["ä", "]"]']
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, raw string")
    lists = {r.i: r.v for r in rows.select("i", legacy.json_string_list("raw").alias("v")).collect()}
    assert lists == {0: ["Go"], 1: None, 2: None, 3: None, 4: [], 5: None, 6: None, 7: ["ä", "]"]}


def test_planning_a_page_parse_starts_no_job(spark):
    html = spark.range(50).repartition(2).select(F.lit("<h1>x</h1>").alias("html"))
    spark.sparkContext.setJobGroup("planning", "planning")
    try:
        pages.page_facts(html, ["h1"])
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_model_calls_run_in_several_tasks(spark):
    prompts = spark.createDataFrame([(str(i), "p") for i in range(64)], "id string, prompt string").coalesce(1)
    found = inference.batch_infer(prompts, lambda prompt: str(TaskContext.get().partitionId()))
    assert found.select("raw_output").distinct().count() > 1


def test_companies_without_discovery_time_count_only_overall(spark):
    postings = spark.createDataFrame(
        [("a", "text", "2026-03-01 10:00:00"), ("b", "text", None)],
        "company string, body string, at string").withColumn("scraped_at", F.to_timestamp("at"))
    found = {r.month: r.distinct_est for r in sketches.approx_distinct_companies(postings).collect()}
    assert found == {"2026-03": 1.0, "all": 2.0}
