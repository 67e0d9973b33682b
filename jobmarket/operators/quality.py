"""Data-quality and progress tables over postings (and insights).

Populations used throughout:

* hydrated: body is neither NULL nor ''.
* known location: location not NULL and not '', 'Pending' or 'Unknown'.
* done with location: status 'done' and location not NULL, '' or 'Pending'.

Each table is one aggregate per input (or a grouped count with a scalar
total), so a report reads each table once per metric group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.screens import title_hash
from jobmarket.functions.text import has_text, is_blank, pct
from jobmarket.operators.distribution import distribution, row_count, share
from jobmarket.operators.tags import item_counts, ranked_top, top_items

UNKNOWN_LOCATIONS = ["", "Pending", "Unknown"]


def known_location(c: str = "location") -> Column:
    return F.col(c).isNotNull() & ~F.col(c).isin(UNKNOWN_LOCATIONS)


def done_with_location() -> Column:
    loc = F.col("location")
    return (F.col("extraction_status") == "done") & loc.isNotNull() & ~loc.isin("", "Pending")


def eligible_title() -> Column:
    """Hydrated postings whose title can be compared for duplicates."""
    t = F.col("title")
    return has_text("body") & t.isNotNull() & (t != "") & (t != "Unknown")


def geographic_distribution(postings: DataFrame, limit: int = 15) -> DataFrame:
    """Top known locations among postings with a non-NULL body ('' passes), 2 dp."""
    pop = postings.where(F.col("body").isNotNull() & known_location())
    total = row_count(pop)
    counts = pop.groupBy("location").agg(F.count(F.lit(1)).alias("n"))
    return ranked_top(counts, "location", limit).select(
        "rank", "location", "n", share(F.col("n"), total, 2).alias("pct"))


def location_counts(postings: DataFrame, population: str = "done") -> DataFrame:
    """Postings per location, descending, plus a total row (location NULL).

    ``population`` ``"done"``: finished postings with a location ('Unknown'
    counts as one).  ``"all"``: every non-NULL location, with 'Unknown'
    reported apart, after the named locations.
    """
    if population == "done":
        pop = postings.where(done_with_location())
    elif population == "all":
        pop = postings.where(F.col("location").isNotNull())
    else:
        raise ValueError(f"unknown population {population!r}; use 'done' or 'all'")
    per = pop.groupBy("location").agg(F.count(F.lit(1)).alias("n"))
    per = per.withColumn("is_total", F.lit(False))
    total = pop.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(None).cast("string").alias("location"), "n", F.lit(True).alias("is_total"))
    apart = (F.col("location") == "Unknown") if population == "all" else F.lit(False)
    return per.unionByName(total).orderBy(
        F.col("is_total").asc(), apart.asc_nulls_first(), F.col("n").desc(),
        F.col("location").asc())


def location_completeness(postings: DataFrame, limit: int = 15) -> DataFrame:
    """Missing-value counts on finished postings and the top valid locations."""
    done = postings.where(F.col("extraction_status") == "done")
    loc = F.col("location")
    valid = loc.isNotNull() & ~loc.isin("", "Pending")
    agg = done.agg(
        F.count(F.lit(1)).alias("d"),
        F.count_if(loc.isNull()).alias("null"),
        F.count_if(loc == "").alias("empty"),
        F.count_if(loc == "Pending").alias("pending"),
        F.count_if(valid).alias("valid"),
    )
    labels = ["null", "empty", "pending", "valid"]
    completeness = agg.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("rank"), F.lit(lab).alias("label"), F.col(lab).alias("n"),
                 pct(F.col(lab), F.col("d")).alias("pct"))
        for i, lab in enumerate(labels)
    ]))).select(F.lit("completeness").alias("section"), "rank", "label", "n", "pct")
    vpop = done.where(valid)
    v_total = row_count(vpop)
    counts = vpop.groupBy(F.col("location").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    top = ranked_top(counts, "label", limit).select(
        F.lit("top").alias("section"), "rank", "label", "n", pct(F.col("n"), v_total).alias("pct"))
    return completeness.unionByName(top)


def column_quality(postings: DataFrame, column: str, distinct_name: str) -> DataFrame:
    """Over hydrated postings: rows, 'Unknown' rows and share, distinct values.

    Distinct values are compared exactly; 'Unknown' counts as a value, NULL not.
    """
    hydrated = postings.where(has_text("body"))
    c = F.col(column)
    agg = hydrated.agg(
        F.count(F.lit(1)).alias("hydrated"),
        F.count_if(c == "Unknown").alias("unknown"),
        F.count_distinct(c).alias(distinct_name),
    )
    return agg.select("hydrated", "unknown", pct(F.col("unknown"), F.col("hydrated"))
                      .alias("unknown_pct"), distinct_name)


def company_quality(postings: DataFrame) -> DataFrame:
    return column_quality(postings, "company", "distinct_companies")


def location_quality(postings: DataFrame) -> DataFrame:
    return column_quality(postings, "location", "distinct_locations")


def status_summary(postings: DataFrame) -> DataFrame:
    """Postings per extraction status, % of all postings (2 dp)."""
    return distribution(postings, "extraction_status", places=2, drop_nulls=False)


def hydration_counts(postings: DataFrame) -> DataFrame:
    """One row: total, hydrated, failed and shells (pending)."""
    return postings.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(has_text("body")).alias("hydrated"),
        F.count_if(F.col("extraction_status") == "failed").alias("failed"),
        F.count_if(is_blank("body")).alias("pending"),
    )


def hydration_summary(postings: DataFrame) -> DataFrame:
    """Total, hydrated, failed and shell postings with their shares of the total."""
    c = hydration_counts(postings)
    t = F.col("total")
    return c.select(
        "total",
        "hydrated", pct(F.col("hydrated"), t).alias("hydrated_pct"),
        "failed", pct(F.col("failed"), t).alias("failed_pct"),
        "pending", pct(F.col("pending"), t).alias("pending_pct"),
    )


def duplicate_summary(postings: DataFrame) -> DataFrame:
    """Hydrated rows, title-eligible rows, distinct title hashes and duplicates."""
    agg = postings.where(has_text("body")).agg(
        F.count(F.lit(1)).alias("hydrated"),
        F.count_if(eligible_title()).alias("eligible"),
        F.count_distinct(F.when(eligible_title(), title_hash("title"))).alias("distinct_titles"),
    )
    return agg.select("hydrated", "eligible", "distinct_titles",
                      (F.col("eligible") - F.col("distinct_titles")).alias("duplicates"))


def data_quality_report(postings: DataFrame, insights: DataFrame,
                        totals: Column | None = None) -> DataFrame:
    """The integrity report as (metric, value) rows: 16 metrics.

    ``totals`` may carry the insights counts (see ``market.insight_totals``).
    """
    hyd = has_text("body")
    p = postings.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(hyd).alias("hydrated"),
        F.count_if(hyd & (F.col("company") == "Unknown")).alias("company_unknown"),
        F.count_distinct(F.when(hyd, F.col("company"))).alias("distinct_companies"),
        F.count_if(hyd & (F.col("location") == "Unknown")).alias("location_unknown"),
        F.count_distinct(F.when(hyd, F.col("location"))).alias("distinct_locations"),
        F.count_if(eligible_title()).alias("eligible"),
        F.count_distinct(F.when(eligible_title(), title_hash("title"))).alias("titles"),
    )
    if totals is None:
        lang = language_counts(insights)
        extracted = lang["total"]
    else:
        lang = {"total": totals.getField("rows"), "required": totals.getField("required"),
                "not_required": totals.getField("not_required"),
                "unknown": totals.getField("unknown")}
        extracted = totals.getField("rows")
    metrics = [
        ("total", F.col("total")),
        ("hydrated", F.col("hydrated")),
        ("hydrated_pct", pct(F.col("hydrated"), F.col("total"))),
        ("extracted", extracted),
        ("extracted_pct", pct(extracted, F.col("total"))),
        ("company_unknown", F.col("company_unknown")),
        ("company_unknown_pct", pct(F.col("company_unknown"), F.col("hydrated"))),
        ("distinct_companies", F.col("distinct_companies")),
        ("location_unknown", F.col("location_unknown")),
        ("location_unknown_pct", pct(F.col("location_unknown"), F.col("hydrated"))),
        ("distinct_locations", F.col("distinct_locations")),
        ("title_duplicates", F.col("eligible") - F.col("titles")),
        ("finnish_required", lang["required"]),
        ("finnish_not_required", lang["not_required"]),
        ("finnish_unknown", lang["unknown"]),
        ("finnish_required_pct", pct(lang["required"], lang["total"])),
    ]
    return p.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("metric"), value.cast("double").alias("value"))
        for name, value in metrics
    ])))


def language_counts(insights: DataFrame) -> dict[str, Column]:
    """Scalar subqueries for the language-requirement counts of insights."""
    flag = F.col("finnish_language_required")
    counts = insights.agg(F.struct(
        F.count(F.lit(1)).alias("total"),
        F.count_if(flag).alias("required"),
        F.count_if(~flag).alias("not_required"),
        F.count_if(flag.isNull()).alias("unknown"),
    ).alias("c")).scalar()
    return {c: counts.getField(c) for c in ["total", "required", "not_required", "unknown"]}


def top_label(df: DataFrame, label: str) -> Column:
    """Scalar subquery: the ``label`` of the first row of a ranked table, else NULL."""
    return df.where(F.col("rank") == 1).select(label).scalar()


def headline_metrics(postings: DataFrame, insights: DataFrame) -> DataFrame:
    """Dashboard headline figures in one row."""
    status = F.col("extraction_status")
    p = postings.agg(
        F.count(F.lit(1)).alias("total_jobs"),
        F.count_if(status == "done").alias("extracted"),
        F.count_if(status == "failed").alias("failed"),
    )
    english = insights.agg(
        F.count_if(F.col("is_english")).alias("e"),
        F.count_if(~F.col("is_english")).alias("f"),
    ).select(pct(F.col("e"), F.col("e") + F.col("f"))).scalar()
    top_skill = top_label(top_items(insights, "skills", "skill", 1), "skill")
    top_tool = top_label(top_items(insights, "frameworks_tools", "tool", 1), "tool")
    located = postings.where(has_text("body") & known_location())
    loc_counts = located.groupBy("location").agg(F.count(F.lit(1)).alias("n"))
    top_location = top_label(ranked_top(loc_counts, "location", 1), "location")
    locations = located.agg(F.count_distinct("location")).scalar()
    return p.select(
        "total_jobs", "extracted", "failed",
        pct(F.col("extracted"), F.col("total_jobs")).alias("extraction_rate"),
        english.alias("english_pct"),
        top_skill.alias("top_skill"),
        top_tool.alias("top_tool"),
        top_location.alias("top_location"),
        locations.alias("locations"),
    )


def progress_snapshot(postings: DataFrame, insights: DataFrame) -> DataFrame:
    """Postings per status, insights written, and insight coverage of done postings."""
    status = F.col("extraction_status")
    p = postings.agg(
        F.count_if(status == "pending").alias("pending"),
        F.count_if(status == "done").alias("done"),
        F.count_if(status == "failed").alias("failed"),
    )
    n_insights = row_count(insights)
    return p.select(
        "pending", "done", "failed",
        (F.col("pending") + F.col("done") + F.col("failed")).alias("total"),
        n_insights.alias("insights"),
        (F.lit(100.0) * n_insights / F.greatest(F.col("done"), F.lit(1)).cast("double"))
        .alias("coverage"),
    )


def crawl_summary(postings: DataFrame, insights: DataFrame) -> DataFrame:
    """Hydration counts, top roles and top skills as (section, rank, label, n, pct)."""
    c = hydration_counts(postings)
    labels = ["total", "hydrated", "failed", "pending"]
    hydration = c.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("rank"), F.lit(lab).alias("label"), F.col(lab).alias("n"),
                 pct(F.col(lab), F.col("total")).alias("pct"))
        for i, lab in enumerate(labels)
    ]))).select(F.lit("hydration").alias("section"), "rank", "label", "n", "pct")
    n_insights = row_count(insights)
    roles = (
        insights.where(F.col("standardized_role").isNotNull()
                       & (F.col("standardized_role") != "Unknown"))
        .groupBy(F.col("standardized_role").alias("label"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    roles = ranked_top(roles, "label", 10).select(
        F.lit("roles").alias("section"), "rank", "label", "n",
        pct(F.col("n"), n_insights).alias("pct"))
    skills = top_items(insights, "skills", "label", 10).select(
        F.lit("skills").alias("section"), "rank", "label", "n",
        pct(F.col("n"), n_insights).alias("pct"))
    return hydration.unionByName(roles).unionByName(skills)


def report_dataset(postings: DataFrame, insights: DataFrame, skills_k: int = 15,
                   tools_k: int = 15, locations_k: int = 10) -> DataFrame:
    """The dashboard's six series as one long table (section, rank, label, n).

    Skills, tools and locations are top lists of the given lengths; the
    seniority, experience and remote series keep every value.
    """
    def series(section: str, counts: DataFrame, k: int | None) -> DataFrame:
        return ranked_top(counts, "label", k).select(
            F.lit(section).alias("section"), "rank", "label", "n")

    def grouped(df: DataFrame, column: str, drop_nulls: bool) -> DataFrame:
        base = df.where(F.col(column).isNotNull()) if drop_nulls else df
        return base.groupBy(F.col(column).alias("label")).agg(F.count(F.lit(1)).alias("n"))

    located = postings.where(has_text("body") & known_location())
    parts = [
        series("skills", item_counts(insights, "skills", "label"), skills_k),
        series("tools", item_counts(insights, "frameworks_tools", "label"), tools_k),
        series("seniority", grouped(insights, "seniority", False), None),
        series("locations", grouped(located, "location", True), locations_k),
        series("experience", grouped(insights, "years_experience_required", True), None),
        series("remote", grouped(insights, "remote_work_available", True), None),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
