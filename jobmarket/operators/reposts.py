"""Reposted ads whose text changed slightly: an exact set-similarity join.

Every text is the set of its runs of five words.  Two texts match when they share
at least four fifths of all runs that either has.  The join is exact, and finds its
pairs without comparing all texts:

* The runs of a text are put in one order for all texts, rarest first.  Matching
  texts must share one of their first runs (the *prefix*), so only texts that meet
  there are compared, and boilerplate that many ads share brings none together.
* Texts that meet at a run are first compared with one of them, its leader.  That
  takes a comparison for each text, and settles most families of copies.  After it
  only texts of different groups are compared, so a family of a million copies is
  never expanded into pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.text import WS_CLASS, collapse_ws
from jobmarket.operators.components import connected_components
from jobmarket.sources.tables import table_path, write_table

RUN_WORDS = 5


def _word_runs(text: Column) -> Column:
    """Hashes of the distinct runs of words; a shorter text is one run."""
    # Passing the words through an array keeps them from being split for every run.
    runs = F.transform(F.array(F.split(text, " ")), lambda words: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - (RUN_WORDS - 1), F.lit(1))),
        lambda i: F.xxhash64(F.slice(words, i, RUN_WORDS))))
    return F.array_distinct(runs[0])


def _prefixes(texts: DataFrame) -> DataFrame:
    """(text, run, place, size): the first runs of each text, rarest first.

    A text of n runs can lack a fifth of them in a match, so one of its first
    n - ceil(0.8 n) + 1 runs is shared.
    """
    runs = texts.select("text", F.size("runs").alias("size"), F.explode("runs").alias("run"))
    shared = runs.groupBy("run").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    # Runs that no other text has come first and bring nothing together, so only their
    # number is needed.
    ordered = runs.join(shared, "run").groupBy("text", "size").agg(F.sort_array(F.collect_list(
        F.struct("texts", "run"))).alias("runs")).withColumns({
            "own": F.col("size") - F.size("runs"),
            "length": F.expr("cast(size - (4 * size + 4) div 5 + 1 as int)")})
    return ordered.select("text", "size", "own", F.posexplode(F.slice(
        "runs", F.lit(1), F.greatest(F.col("length") - F.col("own"), F.lit(0)))).alias("place", "first")
    ).select("text", "size", (F.col("place") + F.col("own")).alias("place"), "first.run")


def _could_match() -> Column:
    """Whether texts a and b, if this is the first run they share, have enough left."""
    left = F.least(F.expr("size_a - place_a"), F.expr("size_b - place_b"))
    return 9 * left >= 4 * (F.col("size_a") + F.col("size_b"))


def _matches(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of different texts that match."""
    of = {x: texts.select(F.col("text").alias(x), F.col("runs").alias(f"runs_{x}")) for x in "ab"}
    both = pairs.distinct().join(of["a"], "a").join(of["b"], "b")
    shared = F.size(F.array_intersect("runs_a", "runs_b"))
    return both.where(9 * shared >= 4 * (F.size("runs_a") + F.size("runs_b"))).select("a", "b")


def _grouped(groups: DataFrame, links: DataFrame, run_dir: str) -> DataFrame:
    """``groups(text, component)`` after joining the components that ``links`` link."""
    names = {x: groups.select(F.col("text").alias(x), F.col("component").alias(f"in_{x}"))
             for x in "ab"}
    between = links.join(names["a"], "a").join(names["b"], "b").select(
        F.col("in_a").alias("a"), F.col("in_b").alias("b"))
    joined = connected_components(between, run_dir).select(
        F.col("node").alias("component"), F.col("component").alias("joined"))
    return groups.join(joined, "component", "left").select(
        "text", F.coalesce("joined", "component").alias("component"))


def repost_groups(postings: DataFrame, run_dir: str) -> DataFrame:
    """The group of every posting with text: (id, group_id, group_size, first_id).

    A group is linked by matches, directly or through others.  It is named by its
    smallest id; ``first_id`` is the member found first.  Texts that differ in case
    or white space alone are equal and settled by their hash.  Postings without a
    word have no row.  Intermediate tables go to ``run_dir``.
    """
    said = postings.where(F.col("body").rlike(rf"[^{WS_CLASS[1:]}")).select(
        "id", "scraped_at", F.lower(collapse_ws("body")).alias("said"))
    rows = write_table(said.select("id", "scraped_at", F.unhex(F.md5("said")).alias("text")),
                       table_path(run_dir, "rows"))
    kept = rows.groupBy("text").agg(F.min("id").alias("id"))
    texts = write_table(
        said.join(kept, "id").select("text", _word_runs(F.col("said")).alias("runs")),
        table_path(run_dir, "texts"))
    prefixes = write_table(_prefixes(texts), table_path(run_dir, "prefixes"))

    leaders = prefixes.groupBy("run").agg(F.min("text").alias("b"))
    near = write_table(
        _matches(prefixes.join(leaders, "run").where("text <> b").select(
            F.col("text").alias("a"), "b"), texts), table_path(run_dir, "near"))
    alone = texts.select("text", F.col("text").alias("component"))
    groups = write_table(_grouped(alone, near, f"{run_dir}/near"), table_path(run_dir, "groups"))

    # Runs at which different groups meet, then their texts on either side.
    members = prefixes.join(groups, "text")
    sides = {x: members.select("run", *[F.col(c).alias(f"{c}_{x}") for c in [
        "component", "text", "size", "place"]]) for x in "ab"}
    meeting = [sides[x].select("run", f"component_{x}").distinct() for x in "ab"]
    across = (
        meeting[0].join(meeting[1], "run").where("component_a < component_b")
        .join(sides["a"], ["run", "component_a"]).join(sides["b"], ["run", "component_b"])
        .where(_could_match()).select(F.col("text_a").alias("a"), F.col("text_b").alias("b")))
    links = write_table(_matches(across, texts), table_path(run_dir, "links"))
    if not links.isEmpty():
        groups = _grouped(groups, links, f"{run_dir}/across")

    placed = rows.join(groups, "text")
    totals = placed.groupBy("component").agg(
        F.min("id").alias("group_id"), F.count(F.lit(1)).alias("group_size"),
        F.min(F.struct(F.col("scraped_at").isNull(), "scraped_at", "id"))["id"].alias("first_id"))
    return placed.join(totals, "component").select("id", "group_id", "group_size", "first_id")
