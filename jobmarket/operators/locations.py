"""Location tables: per-value mappings, backfills and audits.

Each job normalises the *distinct* location values and joins the mapping back
on the raw text.  The distinct values are few compared with the postings, but
their number still grows with the data, so the mapping is joined like any
other table and Spark chooses the join by its measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.locations import FINNISH_CITIES, normalize_location_simple, with_city
from jobmarket.functions.text import utrim
from jobmarket.operators.quality import done_with_location, known_location


def location_mapping(postings: DataFrame) -> DataFrame:
    """(original, normalized) for every distinct non-NULL location."""
    values = postings.where(F.col("location").isNotNull()).select(
        F.col("location").alias("original")).distinct()
    return with_city(values, "original", "normalized")


def normalize_locations(postings: DataFrame) -> DataFrame:
    """Distinct raw locations (NULL included) with their normalised city."""
    return with_city(postings.select("location").distinct(), "location", "normalized")


def normalize_locations_simple(postings: DataFrame) -> DataFrame:
    """Distinct raw locations (NULL included) with the light clean-up."""
    return (
        postings.select("location").distinct()
        .select("location", normalize_location_simple("location").alias("normalized"))
    )


def rewrite_locations(postings: DataFrame) -> DataFrame:
    """The postings table with every non-NULL location replaced by its city."""
    mapping = location_mapping(postings)
    joined = postings.join(mapping, postings["location"] == mapping["original"], "left")
    cols = [F.col("normalized").alias("location") if c == "location" else F.col(c)
            for c in postings.columns]
    return joined.select(*cols)


def rewrite_locations_simple(postings: DataFrame) -> DataFrame:
    """Location values seen on finished postings, rewritten wherever they occur.

    Only values whose light clean-up is not NULL and differs from the value
    change; every other row keeps its location.
    """
    seen = (
        postings.where(done_with_location())
        .select(F.col("location").alias("original")).distinct()
        .select("original", normalize_location_simple("original").alias("normalized"))
        .where(F.col("normalized").isNotNull() & (F.col("normalized") != F.col("original")))
    )
    joined = postings.join(seen, postings["location"] == seen["original"], "left")
    cols = [F.coalesce(F.col("normalized"), F.col("location")).alias("location")
            if c == "location" else F.col(c) for c in postings.columns]
    return joined.select(*cols)


def location_mapping_audit(postings: DataFrame) -> DataFrame:
    """Each distinct raw location, its city, whether it changes, and its postings."""
    counts = postings.where(F.col("location").isNotNull()).groupBy(
        F.col("location").alias("original")).agg(F.count(F.lit(1)).alias("n"))
    mapped = with_city(counts, "original", "normalized")
    return mapped.select(
        "original", "normalized", (F.col("normalized") != F.col("original")).alias("changed"), "n")


def location_audit_summary(audit: DataFrame) -> DataFrame:
    """One row from ``location_mapping_audit``: raw variants, changes, final cities.

    Final cities are the distinct normalised values other than 'Unknown'.
    """
    return audit.agg(
        F.count(F.lit(1)).alias("raw_variants"),
        F.count_if("changed").alias("changes"),
        F.count_distinct(F.when(F.col("normalized") != "Unknown", F.col("normalized")))
        .alias("final_cities"),
    )


def location_variants(postings: DataFrame) -> DataFrame:
    """Sorted distinct locations of finished postings with a location."""
    return (
        postings.where(done_with_location()).select("location").distinct()
        .orderBy("location")
    )


def _without_letters(text: Column, most: int) -> Column:
    """The text and all texts that are left when up to ``most`` of its letters go."""
    found = F.array(text)
    for _ in range(most):
        found = F.array_distinct(F.flatten(F.transform(found, lambda t: F.concat(F.array(t), F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))),
            lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))))))
    return found


def location_typos(postings: DataFrame, cities: list[str] | None = None) -> DataFrame:
    """Stored locations that name no city, with the city they nearly spell.

    Spellings one letter off count, and two letters off from seven letters on.  Two
    texts so close are equal once each has lost up to as many letters, so they are
    joined on what is left, and only those that meet are compared.  Of several cities
    the nearest counts, then the first name.

    Returns location, city, distance and n, the number of postings.
    """
    official = FINNISH_CITIES if cities is None else cities
    counts = postings.where(known_location()).groupBy("location").agg(F.count(F.lit(1)).alias("n"))
    unnamed = with_city(counts, "location", "found", official).where(~F.col("found").isin(official))
    spelled = unnamed.select("location", "n", F.lower(utrim(F.split("location", ",")[0])).alias("typed"))
    # A short name has few letters to lose, a long text is no misspelt city.
    longest = max(len(c) for c in official) + 2
    typed = spelled.where(F.length("typed").between(3, longest)).withColumn(
        "rest", F.explode(_without_letters(F.col("typed"), 2)))
    names = postings.sparkSession.createDataFrame([(c,) for c in sorted(set(official))], "city string")
    index = names.withColumn("rest", F.explode(_without_letters(F.lower("city"), 2)))
    distance = F.levenshtein("typed", F.lower("city"))
    near = typed.join(F.broadcast(index), "rest").select("location", "n", "city", distance.alias("distance")).where(
        F.col("distance") <= F.when(F.length("city") >= 7, 2).otherwise(1))
    return near.groupBy("location", "n").agg(F.min(F.struct("distance", "city")).alias("best")).select(
        "location", "best.city", "best.distance", "n")
