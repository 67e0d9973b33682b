"""Model requests and replies: prompts per posting and the batch model call.

The model is any caller-supplied function from prompt text to reply text.
``batch_infer`` runs it inside ``mapInArrow`` tasks, so calls are spread over
the cluster; a call that raises or returns nothing becomes an empty reply,
never a job failure.  Replies are slow to get and not reproducible, so the
jobs write them once and derive everything else from the stored table.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.roles import (
    EXPERIENCE_VALUES,
    REMOTE_VALUES,
    ROLE_ALIASES,
    ROLE_TAXONOMY,
    SENIORITY_VALUES,
)
from jobmarket.functions.text import has_text
from jobmarket.operators.pages import clean_body

ModelFn = Callable[[str], "str | None"]

# Characters of cleaned posting text sent to the model.
PROMPT_TEXT_CHARS = 2000


def _also_called(role: str) -> str:
    names = [name for name, target in ROLE_ALIASES.items()
             if target == role and name != role.lower()]
    return f" (also called {', '.join(names)})" if names else ""


def instructions() -> str:
    """The fixed part of every prompt: fields, allowed values and role guidance."""
    roles = "\n".join(f'- "{role}"{_also_called(role)}' for role in ROLE_TAXONOMY)

    def values(vs: list[str]) -> str:
        return ", ".join(f'"{v}"' for v in vs)

    return (
        "You read one IT job posting and answer with a single JSON object and nothing else.\n"
        "The object has exactly these eight keys:\n"
        f"- standardized_role: one of the roles below, written exactly as listed.\n"
        f"- seniority: one of {values(SENIORITY_VALUES)}; use \"Unknown\" unless the "
        "posting states a level.\n"
        "- skills: list of strings naming programming languages, query languages, "
        "protocols and platforms required; not spoken languages.\n"
        "- frameworks_tools: list of strings naming frameworks, libraries and tools.\n"
        "- is_english: true or false, whether the posting is written in English.\n"
        "- finnish_language_required: true or false, true only if Finnish is explicitly "
        "required.\n"
        f"- years_experience_required: one of {values(EXPERIENCE_VALUES)}.\n"
        f"- remote_work_available: one of {values(REMOTE_VALUES)}.\n"
        "Roles:\n"
        f"{roles}\n"
    )


def prompt_of(input_text: Column) -> Column:
    return F.concat(F.lit(instructions()), F.lit("Posting:\n"), input_text)


def prompts_for(todo: DataFrame) -> DataFrame:
    """(id, input_text, prompt) for rows (id, body).

    ``input_text`` is the first 2,000 characters of the body's clean text.
    """
    cleaned = clean_body(todo.select("id", "body"), "body", ["id"])
    text = F.substring(F.col("clean_text"), 1, PROMPT_TEXT_CHARS)
    return cleaned.select("id", text.alias("input_text"), prompt_of(text).alias("prompt"))


def build_prompts(postings: DataFrame, insights: DataFrame) -> DataFrame:
    """One request per pending hydrated posting without an insight."""
    todo = (
        postings.where((F.col("extraction_status") == "pending") & has_text("body"))
        .select("id", "body")
        .join(insights.select("id"), "id", "left_anti")
    )
    return prompts_for(todo)


def _call(model: ModelFn, prompt: str | None) -> str:
    try:
        reply = model(prompt) if prompt is not None else None
    except Exception:
        return ""
    return reply if isinstance(reply, str) else ""


def _ship_by_value(model: ModelFn) -> None:
    """Send the model's own module to Python workers with the function.

    Workers then need neither the caller's module installed nor its folder on
    their path; other modules the model imports still load normally.
    """
    module = sys.modules.get(getattr(model, "__module__", None) or "")
    if module is not None and module.__name__ not in ("__main__", "builtins") \
            and getattr(module, "__file__", None):
        cloudpickle.register_pickle_by_value(module)


def batch_infer(prompts: DataFrame, model: ModelFn, partitions: int | None = None,
                concurrency: int = 1) -> DataFrame:
    """(id, requested_at, raw_output): one reply per prompt row.

    The calls are spread over ``partitions`` tasks, by default as many as the
    session runs at once; ``concurrency`` calls a remote model from that many
    threads per task.
    """
    _ship_by_value(model)
    tasks = partitions or prompts.sparkSession.sparkContext.defaultParallelism
    df = prompts.select("id", "prompt").repartition(tasks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool = ThreadPoolExecutor(concurrency) if concurrency > 1 else None
        for batch in batches:
            ids = batch.column(0).to_pylist()
            texts = batch.column(1).to_pylist()
            stamps = [dt.datetime.now(dt.timezone.utc) for _ in texts]
            if pool is not None:
                replies = list(pool.map(lambda p: _call(model, p), texts))
            else:
                replies = [_call(model, p) for p in texts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.string()), pa.array(stamps, pa.timestamp("us", tz="UTC")),
                 pa.array(replies, pa.string())],
                names=["id", "requested_at", "raw_output"])
        if pool is not None:
            pool.shutdown()

    return df.mapInArrow(run, "id string, requested_at timestamp, raw_output string")
