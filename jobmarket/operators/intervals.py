"""Market shares with confidence intervals that see through copied ads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIST_KINDS = ["skills", "frameworks_tools"]
VALUE_KINDS = ["standardized_role", "seniority", "finnish_language_required",
               "years_experience_required", "remote_work_available"]


def share_intervals(postings: DataFrame, insights: DataFrame, z: float = 1.96) -> DataFrame:
    """Share of each skill, tool and category, with the interval around it.

    Postings with the same text are one observation, however many there are: the
    variance is that of a ratio over groups of rows with equal hashes.  Shares are of
    the rows where the column isn't NULL.

    Groups with the same numbers of rows are counted together before any item's
    groups are looked at, so neither a common item nor a large group of copies
    gathers in one task.

    Returns kind, item, n, pct, low and high.
    """
    text = F.struct("content_hash", F.when(F.col("content_hash").isNull(), F.col("id")).alias("id"))
    values = [F.struct(F.lit(c).alias("kind"), F.array_distinct(F.array_compact(c)).alias("items"))
              for c in LIST_KINDS]
    values += [F.struct(F.lit(c).alias("kind"), F.when(F.col(c).isNotNull(), F.array(
        F.col(c).cast("string"))).alias("items")) for c in VALUE_KINDS]
    rows = insights.join(postings.select("id", "content_hash"), "id").select(
        text.alias("text"), F.inline(F.array(*values))).where("items is not null")

    sizes = rows.groupBy("kind", "text").agg(F.count(F.lit(1)).alias("b"))
    # Seven rows.
    kinds = sizes.groupBy("kind").agg(
        F.sum("b").alias("m"), F.sum(F.col("b") * F.col("b")).alias("b_squared"))
    mentions = rows.select("kind", "text", F.explode("items").alias("item")).groupBy(
        "kind", "text", "item").agg(F.count(F.lit(1)).alias("a"))
    shapes = mentions.join(sizes, ["kind", "text"]).groupBy("kind", "item", "a", "b").agg(
        F.count(F.lit(1)).alias("groups"))
    items = shapes.groupBy("kind", "item").agg(
        F.sum(F.col("a") * F.col("groups")).alias("n"),
        F.sum(F.col("b") * F.col("b") * F.col("groups")).alias("seen_squared"),
        F.sort_array(F.collect_list(F.struct("a", "b", "groups"))).alias("shapes"))
    p = F.col("n") / F.col("m")
    with_item = F.aggregate("shapes", F.lit(0.0), lambda total, g: total + g["groups"] * (
        g["a"] - F.col("p") * g["b"]) * (g["a"] - F.col("p") * g["b"]))
    without = F.col("p") * F.col("p") * (F.col("b_squared") - F.col("seen_squared"))
    error = z * F.sqrt(with_item + without) / F.col("m")
    return items.join(F.broadcast(kinds), "kind").withColumn("p", p).select(
        "kind", "item", "n", (100 * F.col("p")).alias("pct"),
        F.greatest(100 * (F.col("p") - error), F.lit(0.0)).alias("low"),
        F.least(100 * (F.col("p") + error), F.lit(100.0)).alias("high"))
