"""Bilingual copies planted among similar jobs are found, and others are not."""

from __future__ import annotations

import datetime as dt
import random

from conftest import rows_of
from jobmarket.operators import bilingual
from jobmarket.plans import dedup

SKILLS = ["Python", "Java", "SQL", "Go", "Rust", "Scala", "C++", "PHP", "Ruby", "Kotlin"]
TOOLS = ["Docker", "AWS", "Azure", "Spark", "Kafka", "React", "Vue", "Django", "Terraform"]
FIELDS = ("id string, standardized_role string, seniority string, skills array<string>, "
          "frameworks_tools array<string>, is_english boolean, years_experience_required string, "
          "remote_work_available string, scraped_at timestamp")


def made_up_jobs(n, seed):
    """Jobs of few employers; about a third have a copy in the other language whose
    fields were now and then extracted differently."""
    rng = random.Random(seed)
    insights, postings, copies = [], [], set()

    def add(job, place, day, english):
        i = f"{len(insights):05}"
        at = dt.datetime(2026, 3, 1) + dt.timedelta(days=day)
        insights.append((i, "Software Developer", *job[:3], english, *job[3:], at))
        postings.append((i, *place, at))
        return i

    for _ in range(n):
        place = (f" Employer{rng.randrange(8)}  Oy", rng.choice(["Espoo", "OULU, Finland"]))
        job = [rng.choice(["Junior", "Mid", "Senior"]), rng.sample(SKILLS, 4), rng.sample(TOOLS, 3),
               rng.choice(["0-2", "2-5", "5-10"]), rng.choice(["Remote", "On-site", "Hybrid"])]
        day, english = rng.randrange(90), rng.random() < 0.5
        first = add(job, place, day, english)
        if rng.random() < 0.35:
            copy = list(job)
            if rng.random() < 0.3:
                copy[0] = "Unknown"
            if rng.random() < 0.3:
                copy[1] = job[1][:3]
            if rng.random() < 0.1:
                copy[4] = "Not specified"
            second = add(copy, (place[0].upper(), place[1]), day + rng.randrange(3), not english)
            copies.add((first, second) if english else (second, first))
    return insights, postings, copies


def test_planted_copies_are_paired(spark, scratch_dir):
    insights, postings, copies = made_up_jobs(1500, 1)
    found = bilingual.bilingual_pairs(
        spark.createDataFrame(postings, "id string, company string, location string, "
                                        "scraped_at timestamp"),
        spark.createDataFrame(insights, FIELDS), f"{scratch_dir}/run").collect()
    pairs = {(r.english_id, r.finnish_id) for r in found}
    assert len(pairs & copies) >= 0.9 * len(copies)
    assert len(pairs & copies) >= 0.95 * len(pairs)
    assert all(0.9 <= r.probability <= 1 for r in found)
    for side in zip(*pairs):
        assert len(set(side)) == len(pairs)


def test_jobs_without_copies_are_hardly_paired(spark, scratch_dir):
    insights, postings, copies = made_up_jobs(1500, 2)
    alone = {i for pair in copies for i in pair}
    frames = [spark.createDataFrame([r for r in rows if r[0] not in alone], schema) for rows, schema in [
        (postings, "id string, company string, location string, scraped_at timestamp"),
        (insights, FIELDS)]]
    assert bilingual.bilingual_pairs(*frames, f"{scratch_dir}/run").count() <= 10
    assert bilingual.bilingual_pairs(frames[0].where("false"), frames[1],
                                     f"{scratch_dir}/none").count() == 0


def test_stored_pairs_join_two_languages(spark, sf001):
    pairs = dedup.bilingual_pairs(spark, sf001)
    insights = spark.read.parquet(f"{sf001}/insights.parquet").select("id", "is_english")
    both = pairs.join(insights, pairs.english_id == insights.id).drop("id").withColumnRenamed(
        "is_english", "first").join(insights, pairs.finnish_id == insights.id)
    assert all(r[0] and not r[1] for r in rows_of(both.select("first", "is_english")))
