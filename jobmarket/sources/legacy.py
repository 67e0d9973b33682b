"""The older insights export: typed decode and merge under the current table.

The export stores lists as JSON text, the language flag as 0/1 and the time
as text, and lacks the three fields added later.  Lists are decoded through
VARIANT so that a non-string item (a number, a null) makes the list NULL
instead of being silently turned into text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.json import single_json_value
from jobmarket.sources.schemas import INSIGHTS

LATER_FIELDS = ["finnish_language_required", "years_experience_required",
                "remote_work_available"]


def json_string_list(text: str | Column) -> Column:
    """A JSON text array of strings as array<string>; NULL for anything else."""
    v = single_json_value(F.col(text) if isinstance(text, str) else text)
    items = F.try_variant_get(v, "$", "array<variant>")
    all_strings = F.forall(items, lambda x: F.schema_of_variant(x) == "STRING")
    return F.when(F.schema_of_variant(v).startswith("ARRAY") & all_strings,
                  F.try_variant_get(v, "$", "array<string>"))


def utc_time(text: str | Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS[.ffffff]' read as UTC whatever the session zone; NULL if malformed."""
    t = F.col(text) if isinstance(text, str) else text
    well_formed = t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
    parsed = F.try_to_timestamp(F.concat(t, F.lit(" +00:00")),
                                F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS] XXX"))
    return F.when(well_formed, parsed)


def load_insights_v1(insights_v1: DataFrame) -> DataFrame:
    """Older insights in the current types (without the three later fields)."""
    flag = F.col("is_english")
    return insights_v1.select(
        "id", "standardized_role", "seniority",
        json_string_list("skills").alias("skills"),
        json_string_list("frameworks_tools").alias("frameworks_tools"),
        F.when(flag == 1, F.lit(True)).when(flag == 0, F.lit(False)).alias("is_english"),
        utc_time("extracted_at").alias("extracted_at"),
    )


def conform_schema(insights: DataFrame, insights_v1: DataFrame) -> DataFrame:
    """Current insights plus older rows for ids the current table lacks."""
    older = load_insights_v1(insights_v1).join(insights.select("id"), "id", "left_anti")
    for f in LATER_FIELDS:
        older = older.withColumn(f, F.lit(None).cast(INSIGHTS[f].dataType))
    return insights.select(*INSIGHTS.names).unionByName(older.select(*INSIGHTS.names))
