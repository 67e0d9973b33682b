"""Bounded-memory demand and cardinality estimates for very large crawls.

* Heavy-hitter skills: Spark's ``freqItems`` (the Karp-Schenker-Papadimitriou
  frequent-items algorithm, at most 1/support counters per task) proposes
  candidates; their exact counts come from one more pass that keeps only
  candidate items.  The candidate list holds at most 1/support items, so
  broadcasting it is safe.  Estimates are exact for every returned skill.
* Distinct employers: one mergeable HLL sketch per month (Apache DataSketches
  through ``hll_sketch_agg``), unioned for the whole crawl.  Months whose
  estimate is small are recounted exactly, so small counts are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.text import has_text

# Share of all mentions a skill needs to be reported.
HEAVY_HITTER_SHARE = 0.005
# HLL sketch size: 2^16 registers, relative standard error about 0.4%.
HLL_LG_K = 16
# Estimates below this are replaced by exact counts.
EXACT_BELOW = 5000


def approx_skill_demand(insights: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Skills with at least ``share`` of all mentions, with their counts and shares."""
    mentions = insights.select(F.explode("skills").alias("skill"))
    total = mentions.agg(F.count(F.lit(1))).scalar()
    # Every item above support * N is among the candidates (no false negatives).
    candidates = mentions.freqItems(["skill"], support=share / 2).select(
        F.explode("skill_freqItems").alias("skill"))
    counts = (
        mentions.join(F.broadcast(candidates), "skill", "left_semi")
        .groupBy("skill").agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.where(F.col("n") >= F.lit(share) * total).select(
        "skill", F.col("n").cast("double").alias("n_est"),
        (F.lit(100.0) * F.col("n") / total.cast("double")).alias("pct_est"))


def approx_distinct_companies(postings: DataFrame, lg_k: int = HLL_LG_K,
                              exact_below: int = EXACT_BELOW) -> DataFrame:
    """Estimated distinct companies among hydrated postings per UTC month and overall."""
    tz = postings.sparkSession.conf.get("spark.sql.session.timeZone")
    month = F.date_format(F.to_utc_timestamp("scraped_at", tz), "yyyy-MM")
    pop = postings.where(has_text("body") & F.col("company").isNotNull()).select(
        month.alias("month"), "company")
    sketches = pop.groupBy("month").agg(F.hll_sketch_agg("company", lg_k).alias("sk"))
    # Postings without a discovery time count overall but belong to no month.
    per_month = sketches.where("month is not null").select("month", F.hll_sketch_estimate("sk").alias("est"))
    overall = sketches.agg(F.hll_union_agg("sk").alias("sk")).select(
        F.lit("all").alias("month"), F.hll_sketch_estimate("sk").alias("est"))

    small = per_month.where(F.col("est") < exact_below).select("month")
    exact_months = (
        pop.join(F.broadcast(small), "month", "left_semi")
        .groupBy("month").agg(F.count_distinct("company").alias("exact"))
    )
    overall_small = overall.select(F.col("est") < exact_below).scalar()
    exact_all = pop.where(overall_small).agg(F.count_distinct("company").alias("exact")) \
        .where(overall_small).select(F.lit("all").alias("month"), "exact")

    estimates = per_month.unionByName(overall)
    exact = exact_months.unionByName(exact_all)
    return estimates.join(exact, "month", "left").select(
        "month", F.coalesce(F.col("exact"), F.col("est")).cast("double").alias("distinct_est"))
