"""Samples of extracted postings for people to label."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.functions.text import has_text

STRATA = ["is_english", "finnish_language_required"]
SAMPLE_SEED = 42


def validation_sample(postings: DataFrame, insights: DataFrame, per_stratum: int = 50,
                      seed: int = SAMPLE_SEED) -> DataFrame:
    """Up to ``per_stratum`` insights of each pair of language flags, with weights.

    The rows with the smallest hash of seed and id are taken, so equal tables
    give equal samples.  ``weight`` is the number of insights of hydrated
    postings that a sampled row stands for; a NULL flag is a value of its own.

    The ranked window is planned with a group limit: a task forwards at most
    ``per_stratum`` rows per stratum, however large the stratum is.
    """
    hydrated = postings.where(has_text("body")).select("id")
    population = insights.select("id", *STRATA).join(hydrated, "id")
    ranked = Window.partitionBy(*STRATA).orderBy(
        F.md5(F.concat(F.lit(f"{seed}:"), F.col("id"))), "id")
    sample = population.withColumn("rank", F.row_number().over(ranked)).where(
        F.col("rank") <= per_stratum)
    # At most nine strata of per_stratum rows each, so both sides are small.
    sizes = population.groupBy(*[F.col(c).alias(f"_{c}") for c in STRATA]).agg(
        F.count(F.lit(1)).alias("stratum_size"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in STRATA]
    weighted = sample.join(F.broadcast(sizes), same[0] & same[1])
    texts = postings.select("id", "title", "body")
    taken = F.least("stratum_size", F.lit(per_stratum))
    return texts.join(F.broadcast(weighted), "id").select(
        "id", *STRATA, "title", "body", "stratum_size",
        (F.col("stratum_size") / taken).alias("weight"))
