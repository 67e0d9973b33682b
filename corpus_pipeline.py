"""From raw documents to a training mix.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame.  ``run``
writes every stage's result and reads it back, so a lost executor costs one
stage at most and no plan grows long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.llm import (
    decontamination,
    exact_dedup,
    language_id,
    mixing,
    near_dedup,
    queries,
)
from jobmarket.llm.rows import packed
from jobmarket.session import new_run_dir
from jobmarket.sources.tables import write_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts in no known language; fill in languages that are missing."""
    model = language_id.fit_languages(docs.where(~queries.held_out(F.col("doc_id"))))
    found = packed(docs, found=language_id.identify(model, F.col("text"))).where(
        "not found.rejected")
    lang = F.coalesce("row.lang", "found.lang").alias("lang")
    return found.select(*[lang if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns])


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of identical texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of nearly identical texts."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    return decontamination.drop_contaminated(docs, queries.read(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Choose documents, and how often to use each, to meet the target weights."""
    return mixing.mix_sources(docs, queries.document_domain(F.col("source")), queries.MIX_WEIGHTS)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = queries.read(spark, tables_dir, "documents")
    run_dir = new_run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, tables_dir), f"{run_dir}/{name}.parquet")
    return docs
