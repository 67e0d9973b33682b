"""The Finnish and the English posting of one job, paired by record linkage.

Both copies name the same employer and city and appear at about the same time, but
share no text.  Their extracted fields are compared, and every comparison that
agrees or differs is weighed by how much likelier it is between copies of one job
than between two jobs (Fellegi and Sunter, "A Theory for Record Linkage").  The
likelihoods are learned from the pairs themselves: those between different jobs
are the shares among all pairs, of which few are copies, and those between copies
come from expectation maximisation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.companies import employer_key
from jobmarket.functions.locations import with_city
from jobmarket.sources.tables import table_path, write_table

# Copies are looked for among postings found at most so many days apart.
MAX_DAYS = 14
MIN_PROBABILITY = 0.9
EM_ROUNDS = 200

# Answers that say nothing about the job.
_NO_ANSWER = ["Unknown", "Not specified"]


def _same(field: str) -> Column:
    a, b = [F.when(~F.col(f"{x}.{field}").isin(_NO_ANSWER), F.col(f"{x}.{field}")) for x in "ab"]
    return (a == b).cast("int")


def _alike(field: str) -> Column:
    """2 for lists of the same items, 1 if they share at least half, else 0."""
    a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
    share = F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))
    return F.when((F.size(a) > 0) & (F.size(b) > 0), F.floor(2 * share).cast("int"))


def _comparisons() -> dict[str, Column]:
    """Levels of agreement, higher for more alike; NULL where there is no answer."""
    days = F.abs(F.datediff("a.scraped_at", "b.scraped_at"))
    return {
        "seniority": _same("seniority"), "experience": _same("years_experience_required"),
        "remote": _same("remote_work_available"), "skills": _alike("skills"),
        "tools": _alike("frameworks_tools"),
        "time": F.when(days <= 1, 2).when(days <= 7, 1).otherwise(0),
    }


def learn_weights(patterns: list[tuple[tuple, int]], most_copies: int) -> dict[tuple, float]:
    """Probability of being copies for each comparison pattern.

    ``patterns`` counts the pairs per pattern of levels.  As one posting has at most
    one copy, no more than ``most_copies`` pairs can be.
    """
    if not patterns:
        return {}
    total = sum(n for _, n in patterns)
    fields = range(len(patterns[0][0]))
    levels = [sorted({p[f] for p, _ in patterns if p[f] is not None}) for f in fields]

    def shares(weight: dict[tuple, float]) -> list[dict]:
        found = []
        for f in fields:
            sums = {level: 0.5 for level in levels[f]}
            for pattern, n in patterns:
                if pattern[f] is not None:
                    sums[pattern[f]] += weight[pattern] * n
            found.append({level: s / sum(sums.values()) for level, s in sums.items()})
        return found

    def likelihood(model: list[dict], pattern: tuple) -> float:
        return math.prod(model[f][v] for f, v in enumerate(pattern) if v is not None)

    others = shares({p: 1.0 for p, _ in patterns})
    # To begin with, copies agree as far as possible nine times in ten.
    copies = [{v: 0.9 if v == max(of) else 0.1 / max(len(of) - 1, 1) for v in of} for of in levels]
    prior = most = min(0.5, most_copies / total)
    found: dict[tuple, float] = {}
    for _ in range(EM_ROUNDS):
        for pattern, _ in patterns:
            yes = prior * likelihood(copies, pattern)
            found[pattern] = yes / (yes + (1 - prior) * likelihood(others, pattern))
        copies = shares(found)
        prior = min(most, sum(found[p] * n for p, n in patterns) / total)
    return found


def bilingual_pairs(postings: DataFrame, insights: DataFrame, run_dir: str,
                    min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """(english_id, finnish_id, probability): postings of one job in two languages.

    ``insights`` holds one row per text.  Compared are postings of a known employer
    in the same city with the same role, found up to MAX_DAYS apart.  Each posting
    is paired with its likeliest counterpart if that holds the other way round too;
    of equal ones the smallest id counts.  Intermediate tables go to ``run_dir``.
    """
    jobs = with_city(postings.select("id", "company", "location", "scraped_at"), "location", "city")
    items = [F.array_distinct(F.transform(F.array_compact(c), F.lower)).alias(c)
             for c in ["skills", "frameworks_tools"]]
    jobs = write_table(
        insights.drop("scraped_at").join(jobs, "id").select(
            "id", employer_key("company").alias("employer"), "city", "standardized_role",
            "scraped_at", F.floor(F.unix_date(F.to_date("scraped_at")) / MAX_DAYS).alias("span"),
            "is_english", "seniority", "years_experience_required", "remote_work_available", *items,
        ).where("employer is not null and city <> 'Unknown' and is_english is not null"),
        table_path(run_dir, "jobs"))
    # A posting lies in one span, and its copy in that or a neighbouring one.
    english = jobs.where("is_english").withColumn(
        "span", F.explode(F.array(*[F.col("span") + i for i in (-1, 0, 1)])))
    block = ["employer", "city", "standardized_role", "span"]
    compared = _comparisons()
    pairs = write_table(
        english.alias("a").join(
            jobs.where("not is_english").alias("b"),
            [F.col(f"a.{c}") == F.col(f"b.{c}") for c in block]
        ).where(F.abs(F.datediff("a.scraped_at", "b.scraped_at")) <= MAX_DAYS).select(
            F.col("a.id").alias("english_id"), F.col("b.id").alias("finnish_id"),
            F.struct(*[level.alias(name) for name, level in compared.items()]).alias("pattern")),
        table_path(run_dir, "pairs"))

    # A few hundred patterns at most, whatever the number of pairs.
    counts = [(tuple(r.pattern), r.n) for r in
              pairs.groupBy("pattern").agg(F.count(F.lit(1)).alias("n")).collect()]
    ends = pairs.agg(*[F.count_distinct(c) for c in ["english_id", "finnish_id"]]).first()
    learned = learn_weights(sorted(counts, key=repr), min(ends))
    weights = pairs.sparkSession.createDataFrame(
        [(pattern, p) for pattern, p in learned.items() if p >= min_probability],
        f"pattern {pairs.schema['pattern'].dataType.simpleString()}, probability double")
    likely = pairs.join(F.broadcast(weights), "pattern").select(
        "english_id", "finnish_id", "probability")

    def best(of: str, other: str) -> DataFrame:
        # The smallest id wins among equals.
        first = F.min(F.struct(-F.col("probability"), other))[other].alias(other)
        return likely.groupBy(of).agg(first)

    return likely.join(best("english_id", "finnish_id"), ["english_id", "finnish_id"]).join(
        best("finnish_id", "english_id"), ["english_id", "finnish_id"])
