"""Technology stacks: closed frequent sets of skills and tools.

A set is closed if no other item is listed by all the ads that list it; all other
frequent sets are parts of closed ones, of which there are far fewer.  They are found
level by level (after Uno et al., "LCM: an Efficient Algorithm for Enumerating
Frequent Closed Item Sets").  One pass over the ads counts, for every set of a level,
how often each item occurs beside it.  That tells the set's closure and which larger
sets are frequent, and a rule on the order of items lets each closed set arise once.

Ads are reduced to their distinct lists of frequent items before the first pass, and
each pass multiplies matrices of ads and sets in the tasks, so the work grows with
the ads and memory only with the number of sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.operators.tags import SPOKEN_LANGUAGES
from jobmarket.sources.tables import table_path, write_table

MIN_ADS = 5
MIN_PERCENT = 2
MIN_SIZE = 3

# Sets counted in one pass.
_SETS_AT_ONCE = 4096
_SLICE_ROWS = 1024


def _counts_beside(lists: DataFrame, items: list[str], sets: list[frozenset[int]],
                   least: int) -> dict[int, dict[int, int]]:
    """For each set, the items that ``least`` ads or more list with it, and their number."""
    wanted = np.zeros((len(sets), len(items)), np.float32)
    for i, members in enumerate(sets):
        wanted[i, list(members)] = 1
    sizes = wanted.sum(axis=1)
    place = {item: i for i, item in enumerate(items)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(wanted.shape, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, _SLICE_ROWS):
                rows = batch.slice(start, _SLICE_ROWS).to_pydict()
                listed = np.zeros((len(rows["n"]), len(items)), np.float32)
                for i, names in enumerate(rows["items"]):
                    listed[i, [place[name] for name in names]] = 1
                whole = listed @ wanted.T == sizes
                weighted = whole * np.array(rows["n"], np.float64)[:, None]
                found += np.rint(weighted.T @ listed).astype(np.int64)
        of, item = np.nonzero(found)
        yield pa.RecordBatch.from_pydict({"of": of, "item": item, "n": found[of, item]})

    counts = lists.mapInArrow(count, "of long, item long, n long").groupBy("of", "item").agg(
        F.sum("n").alias("n")).where(F.col("n") >= least)
    result: dict[int, dict[int, int]] = {i: {} for i in range(len(sets))}
    for row in counts.collect():
        result[row.of][row.item] = row.n
    return result


def closed_sets(lists: DataFrame, items: list[str], least: int) -> list[tuple[frozenset[int], int]]:
    """Closed sets of items that at least ``least`` ads of ``lists(items, n)`` list."""
    all_ads = lists.agg(F.sum("n")).first()[0] or 0
    found = []
    # Sets to be closed, each with the item that was added last.
    open_ = [(frozenset(), -1)]
    while open_:
        now, open_ = open_[:_SETS_AT_ONCE], open_[_SETS_AT_ONCE:]
        counts = _counts_beside(lists, items, [members for members, _ in now], least)
        for i, (members, last) in enumerate(now):
            beside = counts[i]
            n = beside[last] if members else all_ads
            closure = members | {item for item, k in beside.items() if k == n}
            # A smaller item in the closure means that the set arises from another one.
            if any(item < last and item not in members for item in closure):
                continue
            if closure:
                found.append((closure, n))
            open_ += [(closure | {item}, item) for item in beside
                      if item > last and item not in closure]
    return found


def skill_itemsets(survivors: DataFrame, run_dir: str, min_ads: int = MIN_ADS,
                   min_percent: float = MIN_PERCENT, min_size: int = MIN_SIZE) -> DataFrame:
    """(items, size, n, pct): stacks that enough ads list in full.

    ``survivors`` holds one insight per text with ``skills`` and ``frameworks_tools``.
    Spoken languages are left out; a stack counts from ``min_ads`` ads and
    ``min_percent`` of all on.  Intermediate tables go to ``run_dir``.
    """
    none = F.array().cast("array<string>")
    listed = F.array_union(F.coalesce("skills", none), F.coalesce("frameworks_tools", none))
    ads = write_table(survivors.select(F.filter(
        listed, lambda i: i.isNotNull() & ~i.isin(SPOKEN_LANGUAGES)).alias("items")),
        table_path(run_dir, "ads"))
    total = ads.count()
    least = max(min_ads, -int(-total * min_percent // 100))
    # A list of m items on average has at most 100 m / min_percent frequent ones.
    frequent = sorted(r.item for r in ads.select(F.explode("items").alias("item")).groupBy(
        "item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).collect())
    lists = write_table(
        ads.select(F.array_sort(F.array_intersect("items", F.lit(frequent or [""]))).alias("items"))
        .where(F.size("items") >= min_size).groupBy("items").agg(F.count(F.lit(1)).alias("n")),
        table_path(run_dir, "lists"))
    rows = [([frequent[i] for i in sorted(members)], len(members), n, 100.0 * n / total)
            for members, n in closed_sets(lists, frequent, least) if len(members) >= min_size]
    return ads.sparkSession.createDataFrame(
        rows, "items array<string>, size int, n long, pct double")
