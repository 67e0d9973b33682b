"""Connected components of a large graph by alternating stars.

Each round links every node to the smallest node it can see, first for larger
neighbours, then for smaller ones (Kiveris et al., "Connected Components in
MapReduce and Beyond").  Links stay in DataFrames; one checksum row per round
reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.sources.tables import write_table


def _toward_smallest(links: DataFrame, keep_larger: bool) -> DataFrame:
    """Relink the neighbours of each node ``a`` to the smallest of them all."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low")).select(
        "a", F.least("a", "low").alias("low"))
    joined = links.join(smallest, "a")
    if keep_larger:
        relinked = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        relinked = joined.select(
            F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return relinked.where("a <> b").distinct()


def connected_components(links: DataFrame, run_dir: str) -> DataFrame:
    """Component of every node of ``links(a, b)``, as rows (node, component).

    A component is named by its smallest node.  Only nodes that have a link to
    another node appear, the smallest one of each component excepted.  NULL
    ends are ignored.
    """
    current = links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    step = 0
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _toward_smallest(both, keep_larger=True)
        current = write_table(
            _toward_smallest(larger, keep_larger=False), f"{run_dir}/stars-{step}.parquet")
        state = current.agg(
            F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, step = state, step + 1
