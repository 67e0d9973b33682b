"""Employer names as keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobmarket.functions.text import col_, collapse_ws

# What stands where no employer is known, lowercased.
UNKNOWN_EMPLOYERS = ["", "pending", "unknown"]


def employer_key(company: str | Column) -> Column:
    """The name in lower case with single spaces; NULL if the employer isn't known."""
    name = collapse_ws(F.lower(col_(company)))
    return F.when(~name.isin(UNKNOWN_EMPLOYERS), name)
