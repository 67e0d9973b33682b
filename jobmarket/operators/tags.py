"""List-valued insight fields: unnesting, top items and item pairs.

All counting is a grouped aggregate, so Spark combines partial counts on the
map side before the shuffle; a skill held by a third of all postings costs one
partial row per task, not a hot reducer.  Top-k is ``orderBy().limit()``,
which Spark plans as a per-partition top-k merged at the end, and totals are
scalar subqueries rather than joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Spoken languages that the console skill report leaves out.
SPOKEN_LANGUAGES = [
    "Finnish", "English", "Swedish", "Norwegian", "Danish", "German", "French",
    "Spanish", "Russian",
]


def explode_tags(insights: DataFrame) -> DataFrame:
    """One row per skill or tool mention with its 0-based list position.

    NULL and empty lists give no rows; items are kept unchanged.
    """
    lists = F.array(
        F.struct(F.lit("skill").alias("field"), F.col("skills").alias("items")),
        F.struct(F.lit("tool").alias("field"), F.col("frameworks_tools").alias("items")),
    )
    return (
        insights.select("id", F.inline(lists))
        .select("id", "field", F.posexplode("items").alias("pos", "tag"))
        .select("id", "field", F.col("pos").cast("int").alias("pos"), "tag")
    )


def mentions(df: DataFrame, list_col: str, label: str, *keep: str) -> DataFrame:
    """One row per list item (repeats kept), named ``label``."""
    return df.select(*keep, F.explode(list_col).alias(label))


def not_in(c: Column, values: list[str]) -> Column:
    """True unless ``c`` equals one of ``values``; a NULL item is kept."""
    return ~F.coalesce(c.isin(values), F.lit(False)) if values else F.lit(True)


def ranked_top(counts: DataFrame, label: str, k: int | None, n: str = "n") -> DataFrame:
    """The ``k`` rows with the largest ``n``, ties by ``label`` ascending, ranked 1..k.

    With ``k`` Spark keeps a top-k per task and merges k rows per task, so
    only k rows are ranked together.  ``k`` of None ranks every row in one
    task; it is meant for small vocabularies (seniority levels, work modes).
    """
    order = [F.col(n).desc(), F.col(label).asc_nulls_first()]
    top = counts.orderBy(*order).limit(k) if k is not None else counts
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def item_counts(df: DataFrame, list_col: str, label: str,
                exclude: list[str] | None = None) -> DataFrame:
    """Mentions per item of ``list_col`` as (label, n); repeats count again."""
    items = mentions(df, list_col, label)
    if exclude:
        items = items.where(not_in(F.col(label), exclude))
    return items.groupBy(label).agg(F.count(F.lit(1)).alias("n"))


def top_items(
    df: DataFrame,
    list_col: str,
    label: str,
    k: int | None,
    exclude: list[str] | None = None,
) -> DataFrame:
    """Mentions per item of ``list_col``: (label, n, rank) for the top ``k`` items."""
    return ranked_top(item_counts(df, list_col, label, exclude), label, k)


def item_pairs(df: DataFrame, list_col: str) -> DataFrame:
    """Every ordered pair of list positions whose items satisfy a < b.

    Two generators build the pairs within each row, so no join is involved and
    a long list is never held as the square of its length; repeated items
    multiply.
    """
    first = df.select(F.col(list_col).alias("items"), F.explode(list_col).alias("skill_a"))
    later = F.filter("items", lambda b: F.col("skill_a") < b)
    return first.select("skill_a", F.explode(later).alias("skill_b"))
