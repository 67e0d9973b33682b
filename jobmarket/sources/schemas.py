"""Explicit schemas of every table the jobs read or write.  Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
B = T.BooleanType()
L = T.LongType()
I = T.IntegerType()
ARR = T.ArrayType(T.StringType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


POSTINGS = _schema(
    ("id", S), ("url", S), ("title", S), ("company", S), ("location", S),
    ("posted_date", S), ("body", S), ("content_hash", S), ("scraped_at", TS),
    ("extraction_status", S),
)

INSIGHTS = _schema(
    ("id", S), ("standardized_role", S), ("seniority", S), ("skills", ARR),
    ("frameworks_tools", ARR), ("is_english", B), ("finnish_language_required", B),
    ("years_experience_required", S), ("remote_work_available", S), ("extracted_at", TS),
)

# The older export: lists as JSON text, the flag as 0/1, the time as text, and
# without the three fields added later.
INSIGHTS_V1 = _schema(
    ("id", S), ("standardized_role", S), ("seniority", S), ("skills", S),
    ("frameworks_tools", S), ("is_english", L), ("extracted_at", S),
)

FAILURES = _schema(("id", S), ("raw_output", S), ("error_message", S), ("failed_at", TS))

MODEL_OUTPUTS = _schema(("reply_id", L), ("id", S), ("requested_at", TS), ("raw_output", S))

STATUS_CHANGES = _schema(
    ("change_id", L), ("id", S), ("old_status", S), ("new_status", S), ("changed_at", TS),
)

FETCH_LOG = _schema(
    ("fetch_id", L), ("url", S), ("attempt", I), ("status_code", I), ("fetched_at", TS),
)

DETAIL_PAGES = _schema(
    ("page_id", L), ("fetch_id", L), ("url", S), ("fetched_at", TS), ("html", S),
)

INDEX_PAGES = _schema(
    ("page_id", L), ("url", S), ("page_no", I), ("fetched_at", TS), ("html", S),
)

TABLES: dict[str, T.StructType] = {
    "postings": POSTINGS,
    "insights": INSIGHTS,
    "insights_v1": INSIGHTS_V1,
    "failures": FAILURES,
    "model_outputs": MODEL_OUTPUTS,
    "status_changes": STATUS_CHANGES,
    "fetch_log": FETCH_LOG,
    "detail_pages": DETAIL_PAGES,
    "index_pages": INDEX_PAGES,
}

INSIGHT_FIELDS = [
    "standardized_role", "seniority", "skills", "frameworks_tools", "is_english",
    "finnish_language_required", "years_experience_required", "remote_work_available",
]

EXTRACTION_STATUSES = ["pending", "done", "failed"]
