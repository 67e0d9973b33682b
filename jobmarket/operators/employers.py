"""Who is hiring: every employer with its ads, main role and cities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.companies import employer_key
from jobmarket.functions.locations import with_city
from jobmarket.functions.text import has_text


def employer_profiles(postings: DataFrame, insights: DataFrame) -> DataFrame:
    """(employer, postings, ads, pct, main_role, cities) per known employer with text.

    Names that differ in case or spacing are one employer.  ``ads`` counts equal
    texts once and ``pct`` is the share of all ads; ``main_role`` is the most common
    known role, the smallest of equals.  Every count is combined before it is
    shuffled, so one agency with a third of all postings is no burden.
    """
    rows = postings.where(has_text("body")).select(
        "id", employer_key("company").alias("employer"), F.md5("body").alias("text"), "location"
    ).where("employer is not null")
    # A text takes one row per employer, so copies are gone before ads are counted.
    ads = rows.groupBy("employer", "text").agg(F.count(F.lit(1)).alias("postings")).groupBy(
        "employer").agg(F.sum("postings").alias("postings"), F.count(F.lit(1)).alias("ads"))
    total = ads.agg(F.sum("ads")).scalar()

    roles = rows.select("id", "employer").join(
        insights.where("standardized_role <> 'Unknown'").select("id", "standardized_role"), "id"
    ).groupBy("employer", "standardized_role").agg(F.count(F.lit(1)).alias("n"))
    main_role = roles.groupBy("employer").agg(F.min(F.struct(
        -F.col("n"), "standardized_role"))["standardized_role"].alias("main_role"))

    places = with_city(rows.select("employer", "location").distinct(), "location", "city")
    cities = places.where("city <> 'Unknown'").select("employer", "city").distinct().groupBy(
        "employer").agg(F.count(F.lit(1)).alias("cities"))

    return ads.join(main_role, "employer", "left").join(cities, "employer", "left").select(
        "employer", "postings", "ads", (F.lit(100.0) * F.col("ads") / total).alias("pct"),
        "main_role", F.coalesce("cities", F.lit(0)).alias("cities"))
