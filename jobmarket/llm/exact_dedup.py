"""Exact duplicate removal that splits off very frequent texts.

One text may make up a third of a crawl, and grouping by digest would send all
of its copies to one task.  A Misra-Gries sketch (``freqItems``) names every
digest that could hold more than a given share of the rows.  Those few are
counted exactly, the true heavy hitters are broadcast with their winner, and
their copies are settled where they lie.  Only the remaining digests are
shuffled, none of which is frequent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.llm.rows import packed
from jobmarket.session import new_run_dir
from jobmarket.sources.tables import write_table

# A digest on more than this share of the rows is settled by broadcast, so at
# most 1 / HEAVY_SHARE digests are ever broadcast.
HEAVY_SHARE = 0.002


def mark_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    heavy_share: float = HEAVY_SHARE,
) -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Texts are equal when their bytes are; a NULL text counts as empty.  The row
    with the largest id stays, a NULL id being the smallest.  If a whole row is
    repeated, exactly one of the repeats stays.  An empty table gives no rows.

    Returns the id column, keep_id, group_size, kept and text_sha256.
    """
    spark = docs.sparkSession
    run_dir = new_run_dir(spark, "exact_dedup")
    digests = write_table(
        docs.select(
            F.col(id_col).alias("id"),
            F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("digest"),
            # Tells repeats of one row apart; fixed once written.
            F.monotonically_increasing_id().alias("row"),
        ),
        f"{run_dir}/digests.parquet",
    )

    # The sketch compares values, which works for strings but not for binaries.
    frequent = (
        digests.select(F.hex("digest").alias("digest")).stat.freqItems(["digest"], heavy_share)
        .select(F.explode("digest_freqItems").alias("digest"))
        .select(F.unhex("digest").alias("digest"))
    )
    winner = F.max(F.struct("id", "row")).alias("winner")
    candidates = digests.join(F.broadcast(frequent), "digest").groupBy("digest").agg(
        winner, F.count(F.lit(1)).alias("group_size"))
    total = digests.agg(F.count(F.lit(1)).alias("n"))
    heavy = write_table(
        candidates.where(
            F.col("group_size") > heavy_share * total.select("n").scalar()),
        f"{run_dir}/heavy.parquet",
    )

    marked = digests.join(F.broadcast(heavy), "digest", "left")
    settled = marked.where(F.col("winner").isNotNull())
    group = Window.partitionBy("digest")
    rest = (
        marked.where(F.col("winner").isNull())
        .withColumn("winner", F.max(F.struct("id", "row")).over(group))
        .withColumn("group_size", F.count(F.lit(1)).over(group))
    )
    return settled.unionByName(rest).select(
        F.col("id").alias(id_col),
        F.col("winner.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``docs`` without its exact copies, columns unchanged.

    Keeps the row that ``mark_exact_duplicates`` keeps.  Rows that share both
    id and text are one row afterwards.
    """
    marks = mark_exact_duplicates(docs, id_col, text_col)
    kept = marks.where("kept").select(F.struct(
        F.col(id_col).alias("id"), F.col("text_sha256").alias("digest")).alias("key"))
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    key = F.struct(F.col(id_col).alias("id"), digest.alias("digest"))
    return packed(docs, key=key).join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
