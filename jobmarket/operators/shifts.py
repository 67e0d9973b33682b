"""Skills and tools whose demand changed for good, and in which week.

For each item every week is tried as the first one of a new level, and the one that
parts the ads most clearly is kept.  Its p-value allows for all the weeks tried.  As
hundreds of items are tested at once, those reported are chosen so that on average no
more than a given share of them is due to chance (Benjamini and Hochberg).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.operators.tags import SPOKEN_LANGUAGES

FALSE_SHARE = 0.05
# Items that fewer ads list say too little about a change.
MIN_ADS = 20


def _two_sided(z: Column) -> Column:
    """Probability that a normal variable lies farther from 0 than ``z``."""

    @F.arrow_udf("double")
    def tail(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([math.erfc(abs(x) / math.sqrt(2)) for x in column.to_pylist()], pa.float64())

    return tail(z)


def demand_shifts(survivors: DataFrame, false_share: float = FALSE_SHARE,
                  min_ads: int = MIN_ADS) -> DataFrame:
    """(kind, item, week, pct_before, pct_after, p_value) of each shift in demand.

    ``survivors`` holds one insight per text with skills, frameworks_tools and
    ``scraped_at``.  ``week`` is the Monday (UTC) from which the new level holds.  Shares
    are of the ads that have a list of that kind.  Spoken languages are left out.
    """
    found_at = F.to_utc_timestamp("scraped_at", F.current_timezone())
    lists = survivors.where(F.col("scraped_at").isNotNull()).select(
        F.to_date(F.date_trunc("week", found_at)).alias("week"), F.inline(F.array(
            F.struct(F.lit("skill").alias("kind"), F.col("skills").alias("items")),
            F.struct(F.lit("tool").alias("kind"), F.col("frameworks_tools").alias("items")),
        ))).where("items is not null")
    # One row per week and kind, and at most that many per item.
    ads = lists.groupBy("kind", "week").agg(F.count(F.lit(1)).alias("ads"))
    counts = lists.select("kind", "week", F.explode(F.array_distinct(F.array_compact("items"))).alias(
        "item")).where(~F.col("item").isin(SPOKEN_LANGUAGES)).groupBy("kind", "item", "week").agg(
        F.count(F.lit(1)).alias("n"))
    items = counts.groupBy("kind", "item").agg(F.sum("n").alias("total")).where(F.col("total") >= min_ads)
    weekly = items.join(F.broadcast(ads), "kind").join(counts, ["kind", "item", "week"], "left")

    item = Window.partitionBy("kind", "item")
    before = item.orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    tried = weekly.withColumns({
        "n1": F.coalesce(F.sum("n").over(before), F.lit(0)), "m1": F.sum("ads").over(before),
        "m": F.sum("ads").over(item), "weeks": F.count(F.lit(1)).over(item) - 1,
    }).where("m1 is not null").withColumns({
        "m2": F.col("m") - F.col("m1"), "p1": F.col("n1") / F.col("m1"), "p": F.col("total") / F.col("m"),
    }).withColumn("p2", (F.col("total") - F.col("n1")) / F.col("m2"))
    error = F.sqrt(F.col("p") * (1 - F.col("p")) * (1 / F.col("m1") + 1 / F.col("m2")))
    clearest = tried.where("p < 1").withColumn("z", (F.col("p2") - F.col("p1")) / error).groupBy(
        "kind", "item", "weeks").agg(F.max(F.struct(
            F.abs("z").alias("size"), "week", "p1", "p2")).alias("best"))
    tested = clearest.withColumn("p_value", F.least(
        F.lit(1.0), F.col("weeks") * _two_sided(F.col("best.size"))))

    # No larger p-value can be reported, so only these few are put in order.
    number = clearest.agg(F.count(F.lit(1))).scalar()
    ranked = tested.where(F.col("p_value") <= false_share).withColumn(
        "rank", F.row_number().over(Window.orderBy("p_value")))
    passed = F.max(F.when(F.col("p_value") <= false_share * F.col("rank") / number, F.col("rank")))
    return ranked.withColumn("last", passed.over(Window.partitionBy())).where("rank <= last").select(
        "kind", "item", "best.week", (100 * F.col("best.p1")).alias("pct_before"),
        (100 * F.col("best.p2")).alias("pct_after"), "p_value")
