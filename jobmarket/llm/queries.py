"""Corpus jobs over a folder of tables: ``job(spark, tables_dir)``.

``documents`` holds texts with language and source, ``benchmark`` the items
that a trained model is tested on, ``labels`` quality judgements of some
documents, ``pages`` raw web pages, and ``embeddings`` vectors of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.llm import (
    decontamination,
    exact_dedup,
    html_text,
    language_id,
    line_dedup,
    mixing,
    near_dedup,
    quality,
    substring_dedup,
    vector_codes as codes,
)
from jobmarket.sources.tables import table_path

# The bulk crawl is one source; all others are curated.
CRAWL_SOURCE = "src0"
# Curated text counts three times as much as the crawl, English four times and
# German and French twice as much as any other language.
MIX_WEIGHTS = {
    "crawl": 1.0, "crawl/en": 4.0, "crawl/de": 2.0, "crawl/fr": 2.0,
    "curated": 3.0, "curated/en": 4.0, "curated/de": 2.0, "curated/fr": 2.0,
}

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by a checksum of the id, that no language model
    is fitted on."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(3)) == 1, F.lit(False))


def document_domain(source: Column) -> Column:
    return F.when(source == CRAWL_SOURCE, "crawl").otherwise("curated")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without blocks of lines that an earlier document has."""
    return line_dedup.remove_repeated_chunks(read(spark, tables_dir, "documents"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical texts and the document that stays of each."""
    return exact_dedup.mark_exact_duplicates(read(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = read(spark, tables_dir, "documents")
    out = held_out(F.col("doc_id"))
    model = language_id.fit_languages(docs.where(~out))
    return docs.select(
        "doc_id", out.alias("held_out"), language_id.identify(model, F.col("text")).alias("found"),
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
             "found.score", "found.rejected")


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents resampled towards those labelled good, as many as the share of
    good documents among all labelled ones."""
    labels = read(spark, tables_dir, "labels")
    share = labels.agg(F.avg("quality")).first()[0] or 0.0
    return quality.resample_by_quality(
        read(spark, tables_dir, "documents"), labels.where("quality = 1"), share)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark passages, and which items they are from."""
    marked = decontamination.mark_contaminated(
        read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated", "longest_match", "longest_match_at")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of nearly identical documents and the one that stays of each."""
    return near_dedup.mark_near_duplicates(read(spark, tables_dir, "documents"))


def weighted_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half of the corpus's tokens, mixed to the target weights."""
    docs = read(spark, tables_dir, "documents")
    return mixing.mix_sources(docs, document_domain(F.col("source")), MIX_WEIGHTS).drop("text")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in long passages that an earlier one has."""
    return substring_dedup.remove_repeated_passages(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return read(spark, tables_dir, "pages").select(
        "page_id", "url", html_text.extract_main_text(F.col("html")).alias("text"),
    ).select("*", F.char_length("text").cast("long").alias("n_chars"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as a code of 16 bytes, and the error of the code."""
    return codes.compress_vectors(read(spark, tables_dir, "embeddings"))
