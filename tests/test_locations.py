"""Location normalisation: worked examples and SQL statements of the city
cascade and the light clean-up over every stored value."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import assert_matches_sql, rows_of
from jobmarket.functions.locations import FINNISH_CITIES, normalize_location_simple, with_city
from jobmarket.operators.locations import location_audit_summary, location_typos
from jobmarket.plans import locations as jobs

# (input, cascade result, light clean-up result)
EXAMPLES = [
    ("HELSINKI", "Helsinki", "Helsinki"),
    ("Helsinki, Finland", "Helsinki", "Helsinki"),
    ("Helsinki, Tampere, Oulu", "Helsinki", "Helsinki"),
    ("Kouvola, Kouvola", "Kouvola", "Kouvola"),
    ("Tampere ja Kajaani.", "Tampere", "Tampere Ja Kajaani."),
    ("Konepajankatu 1 00510 Helsinki", "Helsinki", "Konepajankatu 1 00510 Helsinki"),
    ("Helsingfors", "Helsinki", "Helsingfors"),
    ("HELSINGFORS", "Unknown", "Helsingfors"),
    ("ÅBO", "Åbo", "Åbo"),
    ("Sofia", "Unknown", "Sofia"),
    ("Sofia, Helsinki", "Unknown", "Sofia"),
    ("Remote, Espoo", "Espoo", "Remote"),
    ("etelä-savo", "Etelä-Savo", "Etelä-Savo"),
    ("Porvoo", "Unknown", "Porvoo"),
    ("Finland", "Unknown", "Finland"),
    ("Pending", "Unknown", None),
    ("Unknown", "Unknown", None),
    ("", "Unknown", None),
    (None, "Unknown", None),
    (" Turku ", "Turku", "Turku"),
    ("Mikkeli ", "Mikkeli", "Mikkeli"),
]


def _frame(spark, values):
    schema = T.StructType([T.StructField("location", T.StringType())])
    return spark.createDataFrame([(v,) for v in values], schema)


def test_worked_examples(spark):
    df = with_city(_frame(spark, [e[0] for e in EXAMPLES]), "location", "city").select(
        "location", "city", normalize_location_simple("location").alias("simple"))
    got = {r.location: (r.city, r.simple) for r in df.collect()}
    for raw, city, simple in EXAMPLES:
        assert got[raw] == (city, simple), raw


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (jobs.normalize_locations, jobs.NORMALIZE_LOCATIONS_SQL),
    (jobs.rewrite_locations, jobs.REWRITE_LOCATIONS_SQL),
    (jobs.location_mapping_audit, jobs.LOCATION_MAPPING_AUDIT_SQL),
], ids=["normalize", "rewrite", "audit"])
def test_cascade_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir, ["postings"])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_simple_matches_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_matches_sql(jobs.normalize_locations_simple(spark, tables_dir),
                       jobs.NORMALIZE_LOCATIONS_SIMPLE_SQL, tables_dir, ["postings"])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rewrite_simple_matches_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_matches_sql(jobs.rewrite_locations_simple(spark, tables_dir),
                       jobs.REWRITE_LOCATIONS_SIMPLE_SQL, tables_dir, ["postings"])


def test_variants_match_sql(spark, sf001):
    assert_matches_sql(jobs.location_variants(spark, sf001), jobs.LOCATION_VARIANTS_SQL,
                       sf001, ["postings"])


def test_rewrite_keeps_other_columns_and_maps_each_value_once(spark, sf001, scratch_dir):
    out = jobs.rewrite_locations(spark, sf001, out_dir=f"{scratch_dir}/rw")
    stored = spark.read.parquet(f"{scratch_dir}/rw/postings.parquet")
    orig = spark.read.parquet(f"{sf001}/postings.parquet")
    assert stored.count() == orig.count() == out.count()
    assert stored.drop("location").exceptAll(orig.drop("location")).count() == 0
    pairs = orig.join(stored.select("id", F.col("location").alias("new")), "id") \
        .where(F.col("location").isNotNull()).select("location", "new").distinct()
    assert pairs.groupBy("location").count().where("count > 1").count() == 0
    assert out.where(F.col("location").isNull()).count() == \
        orig.where(F.col("location").isNull()).count()


def test_audit_rows_follow_mapping(spark, sf001):
    audit = jobs.location_mapping_audit(spark, sf001)
    mapping = {r.location: r.normalized for r in jobs.normalize_locations(spark, sf001).collect()}
    for r in audit.collect():
        assert r.normalized == mapping[r.original]
        assert r.changed == (r.normalized != r.original)
    total = spark.read.parquet(f"{sf001}/postings.parquet").where("location IS NOT NULL").count()
    assert rows_of(audit.agg(F.sum("n")))[0][0] == total


def test_audit_summary_follows_from_rows(spark, sf001):
    audit = jobs.location_mapping_audit(spark, sf001)
    rows = audit.collect()
    got = location_audit_summary(audit).first()
    assert got.raw_variants == len(rows)
    assert got.changes == sum(1 for r in rows if r.changed)
    assert got.final_cities == len({r.normalized for r in rows if r.normalized != "Unknown"})


def edits(a: str, b: str) -> int:
    """Edit distance, row by row."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_typos_match_all_pairs(spark):
    """Cities with up to three random edits, compared with every city."""
    rng = random.Random(2)
    values = ["Sofia", "Unknown", "", None, "Remote", "x" * 300, "Helsnki, Finland", "Helsinki"]
    for _ in range(400):
        name = list(rng.choice(FINNISH_CITIES))
        for _ in range(rng.randrange(1, 4)):
            at = rng.randrange(len(name))
            name[at:at + rng.randrange(2)] = rng.choice(["", "a", "k", "ä", "ks"])
            name = name or ["a"]
        values.append("".join(name))
    postings = spark.createDataFrame([(v,) for v in values], "location string")
    known = {r.location: r.city for r in with_city(postings, "location", "city").collect()}
    expected = {}
    for value in set(values) - {None, "", "Unknown"}:
        if known[value] in FINNISH_CITIES:
            continue
        typed = value.split(",")[0].strip().lower()
        near = [(edits(typed, c.lower()), c) for c in FINNISH_CITIES]
        near = [(d, c) for d, c in near if d <= (2 if len(c) >= 7 else 1)]
        if near and len(typed) >= 3:
            expected[value] = (min(near)[1], min(near)[0], values.count(value))
    got = {r.location: (r.city, r.distance, r.n) for r in location_typos(postings).collect()}
    assert len(got) > 100 and got == expected
    assert got["Helsnki, Finland"] == ("Helsinki", 1, 1)
