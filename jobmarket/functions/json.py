"""Strict JSON parsing for text that should hold exactly one value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def single_json_value(text: Column) -> Column:
    """The JSON value that makes up the whole of ``text``, as a variant; else NULL.

    The parser ignores what follows a complete value.  So the text is parsed as
    the first element of an array that ends in the text's own hash: anything
    left over after the value breaks that form.
    """
    mark = F.md5(text)
    array = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    items = F.try_variant_get(array, "$", "array<variant>")
    whole = (F.size(items) == 2) & (F.try_variant_get(F.get(items, 1), "$", "string") == mark)
    return F.when(whole, F.get(items, 0))
