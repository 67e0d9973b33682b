"""Helpers for operators that judge texts apart from the rest of their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stands for a missing id, so that rows without one can be joined and come last.
NO_ID = 2**63 - 1

# List entries that are broadcast at most, about 24 bytes each.
BROADCAST_ENTRIES = 1_000_000


def row_id(column: Column) -> Column:
    return F.coalesce(column.cast("long"), F.lit(NO_ID))


def text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns (id, text_key, text), none of them NULL.

    ``text_key`` is the xxhash64 of the text; with the id it tells rows apart,
    repeats of one row excepted.
    """
    return docs.select(
        row_id(F.col(id_col)).alias("id"), text_key(F.col(text_col)).alias("text_key"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def original_id(column: str = "id") -> Column:
    return F.nullif(F.col(column), F.lit(NO_ID))


def small_side(
    stored: DataFrame, lists: str | None = None, broadcast_entries: int = BROADCAST_ENTRIES,
) -> DataFrame:
    """A stored table, marked for broadcast if it is small.

    Counts its rows and the entries of its ``lists`` column first.  Up to
    ``broadcast_entries`` of them are broadcast, which leaves the texts on the
    other side of a join where they are; more are joined by a shuffle.
    """
    size = F.count(F.lit(1)) + (F.sum(F.size(lists)) if lists else F.lit(0))
    n = stored.agg(size).first()[0] or 0
    return F.broadcast(stored) if n <= broadcast_entries else stored


def packed(docs: DataFrame, **extra: Column) -> DataFrame:
    """All columns of ``docs`` in one struct named ``row``, beside new columns
    whose names therefore never clash."""
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                       *[column.alias(name) for name, column in extra.items()])
