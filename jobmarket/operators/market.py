"""Market tables over insights: skill and tool demand, co-occurrence, and the
seniority, experience, remote-work, role and language spreads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.functions.text import pct
from jobmarket.operators.distribution import distribution, row_count, share
from jobmarket.operators.tags import SPOKEN_LANGUAGES, item_pairs, ranked_top, top_items

SENIORITY_LEVELS = ["Lead", "Senior", "Mid", "Junior"]


def top_list_items(
    insights: DataFrame,
    list_col: str,
    label: str,
    limit: int | None = 10,
    exclude: list[str] | None = None,
    places: int | None = 2,
    denominator: str = "listed",
    total: Column | None = None,
) -> DataFrame:
    """Top items of a list column by mentions with their share.

    ``denominator`` is ``"listed"`` (rows whose list is not NULL, empty lists
    included) or ``"all"`` (every insights row); ``total`` overrides it.
    """
    if total is None:
        listed = F.col(list_col).isNotNull() if denominator == "listed" else None
        total = row_count(insights, listed)
    top = top_items(insights, list_col, label, limit, exclude)
    return top.select("rank", label, "n", share(F.col("n"), total, places).alias("pct"))


def top_skills(insights: DataFrame, limit: int = 10,
               exclude: list[str] | None = None, total: Column | None = None) -> DataFrame:
    """Most mentioned skills, spoken languages excluded, % of rows listing skills (2 dp)."""
    stop = SPOKEN_LANGUAGES if exclude is None else exclude
    return top_list_items(insights, "skills", "skill", limit, stop, places=2, total=total)


def top_frameworks_tools(insights: DataFrame, limit: int = 10,
                         total: Column | None = None) -> DataFrame:
    """Most mentioned frameworks and tools, % of rows listing tools (2 dp)."""
    return top_list_items(insights, "frameworks_tools", "tool", limit, None, places=2,
                          total=total)


def skill_cooccurrence(insights: DataFrame, min_count: int = 5, limit: int = 20,
                       total: Column | None = None) -> DataFrame:
    """Skill pairs (a < b) listed together, n >= min_count, % of all insights."""
    total = row_count(insights) if total is None else total
    counts = (
        item_pairs(insights, "skills")
        .groupBy("skill_a", "skill_b")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_count)
    )
    order = [F.col("n").desc(), F.col("skill_a").asc(), F.col("skill_b").asc()]
    top = counts.orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "skill_a", "skill_b", "n", pct(F.col("n"), total).alias("pct"),
    )


def skills_by_seniority(insights: DataFrame, per_level: int = 5,
                        levels: list[str] | None = None) -> DataFrame:
    """Top skills by mentions within each seniority level.

    The per-level top-k is a ranked window that Spark plans with a group
    limit, so each task forwards at most ``per_level`` rows per level.
    """
    lv = levels or SENIORITY_LEVELS
    counts = (
        insights.where(F.col("seniority").isin(lv))
        .select("seniority", F.explode("skills").alias("skill"))
        .groupBy("seniority", "skill")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("seniority").orderBy(F.col("n").desc(), F.col("skill").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= per_level)
        .select("seniority", "rank", "skill", "n")
    )


def seniority_distribution(insights: DataFrame, total: Column | None = None) -> DataFrame:
    """Insights per seniority (NULL is a group), % of all insights (2 dp)."""
    return distribution(insights, "seniority", places=2, drop_nulls=False, total=total)


def experience_distribution(insights: DataFrame, total: Column | None = None) -> DataFrame:
    """Insights per required experience, % of answered rows (1 dp)."""
    return distribution(insights, "years_experience_required", places=1, drop_nulls=True,
                        total=total)


def remote_distribution(insights: DataFrame, total: Column | None = None) -> DataFrame:
    """Insights per work arrangement, % of answered rows (1 dp)."""
    return distribution(insights, "remote_work_available", places=1, drop_nulls=True,
                        total=total)


def top_roles(insights: DataFrame, limit: int = 10, total: Column | None = None) -> DataFrame:
    """Most common roles other than NULL and 'Unknown', % of all insights."""
    total = row_count(insights) if total is None else total
    counts = (
        insights.where(F.col("standardized_role").isNotNull()
                       & (F.col("standardized_role") != "Unknown"))
        .groupBy(F.col("standardized_role").alias("role"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return ranked_top(counts, "role", limit).select(
        "rank", "role", "n", pct(F.col("n"), total).alias("pct"))


def posting_language_split(insights: DataFrame) -> DataFrame:
    """English and Finnish postings and the English share of their sum."""
    agg = insights.agg(
        F.count_if(F.col("is_english")).alias("english"),
        F.count_if(~F.col("is_english")).alias("finnish"),
    )
    return agg.select(
        "english", "finnish",
        pct(F.col("english"), F.col("english") + F.col("finnish")).alias("english_pct"),
    )


def language_requirement(insights: DataFrame) -> DataFrame:
    """Rows requiring Finnish, not requiring it, and unknown, with the required share."""
    flag = F.col("finnish_language_required")
    agg = insights.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(flag).alias("required"),
        F.count_if(~flag).alias("not_required"),
        F.count_if(flag.isNull()).alias("unknown"),
    )
    return agg.select("total", "required", "not_required", "unknown",
                      pct(F.col("required"), F.col("total")).alias("required_pct"))


def insight_totals(insights: DataFrame) -> Column:
    """One scalar subquery holding every insights denominator as a struct field.

    Reports that need several denominators read fields of this one value, so
    Spark computes them in a single aggregate.
    """
    flag = F.col("finnish_language_required")
    return insights.agg(F.struct(
        F.count(F.lit(1)).alias("rows"),
        F.count("skills").alias("skills"),
        F.count("frameworks_tools").alias("tools"),
        F.count("years_experience_required").alias("experience"),
        F.count("remote_work_available").alias("remote"),
        F.count_if(flag).alias("required"),
        F.count_if(~flag).alias("not_required"),
        F.count_if(flag.isNull()).alias("unknown"),
    ).alias("t")).scalar()


def demand_trends(survivors: DataFrame) -> DataFrame:
    """Monthly demand per skill and tool: (month, kind, item, n, pct, change).

    ``survivors`` holds one insight per posting text with ``scraped_at``.  An
    item counts once per insight; pct is the share of the month's insights
    that have a list of that kind.  ``change`` compares with the calendar
    month before: an item absent there had 0%, and without any list there is
    nothing to compare with (NULL).  Months are those of UTC.  Rows without a discovery time have no
    month and are left out.
    """
    skills = F.filter("skills", lambda s: ~s.isin(SPOKEN_LANGUAGES))
    found_at = F.to_utc_timestamp("scraped_at", F.current_timezone())
    lists = survivors.where(F.col("scraped_at").isNotNull()).select(
        F.trunc(found_at, "month").alias("month"),
        F.inline(F.array(
            F.struct(F.lit("skill").alias("kind"), skills.alias("items")),
            F.struct(F.lit("tool").alias("kind"), F.col("frameworks_tools").alias("items")),
        ))).where(F.col("items").isNotNull())
    # Two rows per month at most.
    bases = lists.groupBy("month", "kind").agg(F.count(F.lit(1)).alias("base"))
    earlier = bases.select(F.add_months("month", 1).alias("month"), "kind",
                           F.lit(True).alias("comparable"))
    counts = lists.select(
        "month", "kind", F.explode(F.array_distinct(F.array_compact("items"))).alias("item")
    ).groupBy("month", "kind", "item").agg(F.count(F.lit(1)).alias("n"))
    shares = counts.join(F.broadcast(bases), ["month", "kind"]).join(
        F.broadcast(earlier), ["month", "kind"], "left").withColumn(
        "pct", F.lit(100.0) * F.col("n") / F.col("base"))
    # A window holds one item's months.
    months = Window.partitionBy("kind", "item").orderBy("month")
    last_month = F.add_months(F.lag("month").over(months), 1)
    before = F.when(last_month == F.col("month"), F.lag("pct").over(months)).otherwise(0.0)
    return shares.select(
        F.date_format("month", "yyyy-MM").alias("month"), "kind", "item", "n", "pct",
        F.when(F.col("comparable"), F.col("pct") - before).alias("change"))
