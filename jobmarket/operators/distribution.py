"""Group-and-share tables: counts per value with a percentage of a total.

The denominator is its own aggregate used as a scalar subquery, never a
window over all groups (that would pull every group into one task).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.text import pct, pct_rounded


def row_count(df: DataFrame, where: Column | None = None) -> Column:
    """Scalar subquery: number of rows of ``df`` (optionally filtered)."""
    base = df.where(where) if where is not None else df
    return base.agg(F.count(F.lit(1))).scalar()


def share(n: Column, total: Column, places: int | None) -> Column:
    """Percentage of ``total``: rounded half up to ``places``, or unrounded."""
    return pct(n, total) if places is None else pct_rounded(n, total, places)


def distribution(
    df: DataFrame,
    column: str,
    places: int | None,
    drop_nulls: bool,
    out: str | None = None,
    total: Column | None = None,
) -> DataFrame:
    """Count per exact value of ``column`` and its share of the counted rows.

    With ``drop_nulls`` NULL rows are left out of groups and denominator;
    otherwise NULL is a group and counts in the denominator.  ``total``
    overrides the denominator (for reports that share one totals query).
    """
    base = df.where(F.col(column).isNotNull()) if drop_nulls else df
    total = row_count(base) if total is None else total
    name = out or column
    return (
        base.groupBy(F.col(column).alias(name))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(name, "n", share(F.col("n"), total, places).alias("pct"))
    )
