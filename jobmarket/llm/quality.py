"""Quality selection by importance resampling.

Two bags of hashed word unigrams and bigrams are counted: one over trusted
texts (the target), one over the whole corpus (the raw text).  A document's
weight is the log ratio of its probability under the two models.  Adding Gumbel
noise to the weights and taking the largest keys samples documents without
replacement in proportion to their importance (Xie et al., "Data Selection for
Language Models via Importance Resampling").
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.llm.words import SPACED_FOLDED, slice_bounds, slices, split_words
from jobmarket.session import new_run_dir
from jobmarket.sources.tables import write_table

PLACES = 1 << 14
# Trusted texts that the target model is counted on, at most.
TARGET_TEXTS = 20_000
SMOOTHING = 1.0
# Rows that may be put in order to find the last one selected.
_SORTED_ROWS = 50_000
_BINS = 1000


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and place of every word and word pair, and words per text."""
    words = split_words(texts, SPACED_FOLDED)
    pairs, offsets = words.windows(2)
    hashes = np.concatenate([words.hashes, words.spans(pairs, pairs + 2, salt=51)])
    counts = words.counts
    text = np.concatenate([np.repeat(np.arange(len(counts)), counts),
                           np.repeat(np.arange(len(counts)), np.diff(offsets))])
    return text, (hashes % np.uint64(PLACES)).astype(np.int64), counts


def _count_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros(PLACES, np.int64), np.zeros(PLACES, np.int64)
    for batch in batches:
        for part in slices(batch, "text"):
            text, place, _ = _grams(part.column("text"))
            trusted = part.column("trusted").to_numpy(zero_copy_only=False)
            raw += np.bincount(place, minlength=PLACES)
            target += np.bincount(place[trusted[text]], minlength=PLACES)
    yield pa.RecordBatch.from_pydict(
        {"place": np.arange(PLACES), "raw": raw, "target": target})


def fit_importance(
    docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    target_texts: int = TARGET_TEXTS,
) -> np.ndarray:
    """Log ratio of target to raw probability for each hashed place.

    All of ``docs`` is counted for the raw model; of ``trusted_ids`` at most
    ``target_texts`` ids are used, chosen by hash.  Without trusted texts or
    without any text the ratios are all 0.
    """
    chosen = (
        trusted_ids.select(F.col(id_col).alias("id")).where("id is not null").distinct()
        .orderBy(F.xxhash64("id"), "id").limit(target_texts).withColumn("trusted", F.lit(True))
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    flagged = texts.join(F.broadcast(chosen), "id", "left").select(
        "text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
    places = flagged.mapInArrow(_count_places, "place long, raw long, target long")
    raw, target = np.zeros(PLACES), np.zeros(PLACES)
    for row in places.groupBy("place").agg(
            F.sum("raw").alias("raw"), F.sum("target").alias("target")).collect():
        raw[row.place], target[row.place] = row.raw, row.target
    if not target.sum():
        return np.zeros(PLACES)
    return (np.log((target + SMOOTHING) / (target + SMOOTHING).sum())
            - np.log((raw + SMOOTHING) / (raw + SMOOTHING).sum()))


def log_weight(ratios: np.ndarray, text: Column) -> Column:
    """Log importance weight of a text; 0 for a text without words."""

    @F.arrow_udf("double")
    def weigh(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            weights = [np.zeros(0)]
            for lo, hi in slice_bounds(column):
                text, place, _ = _grams(column.slice(lo, hi - lo))
                weights.append(np.bincount(text, weights=ratios[place], minlength=hi - lo))
            yield pa.array(np.concatenate(weights), pa.float64())

    return weigh(text)


def _cutoff(keys: DataFrame, k: int) -> tuple[float, int, int]:
    """(key, id, row) of the k-th largest of ``keys(key, id, row)``.

    Counts keys in equal bins and looks closer at the bin that holds the k-th,
    until few enough rows are left to be put in order.
    """
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    inside, wanted = keys, k
    while True:
        n = inside.count()
        if n <= _SORTED_ROWS or low == high:
            break
        place = F.least(F.floor((F.col("key") - low) / ((high - low) / _BINS)), F.lit(_BINS - 1))
        bins = inside.groupBy(place.alias("bin")).agg(
            F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
        for row in bins.orderBy(F.desc("bin")).collect():
            if wanted <= row.n:
                low, high = row.low, row.high
                break
            wanted -= row.n
        inside = keys.where(F.col("key").between(low, high))
    last = inside.orderBy(F.desc("key"), F.desc("id"), F.desc("row")).limit(wanted)
    return tuple(last.orderBy("key", "id", "row").first())


def resample_by_quality(
    docs: DataFrame, trusted_ids: DataFrame, share: float, seed: int = 0,
    id_col: str = "doc_id", text_col: str = "text", target_texts: int = TARGET_TEXTS,
) -> DataFrame:
    """One row per row of ``docs``: its importance and whether it is selected.

    Selects ``share`` of all rows, rounded to the nearest number.  Equal keys
    are told apart by id, then by position.  NULL, empty and blank texts have
    weight 0 and take part like others.  A NULL id ranks last among equals.  Ids are
    whole numbers.

    Returns the id column, log_weight, sampling_key and selected.
    """
    run_dir = new_run_dir(docs.sparkSession, "quality")
    ratios = fit_importance(docs, trusted_ids, id_col, text_col, target_texts)
    # Rows without an id draw their noise by their text.
    drawn = F.xxhash64(F.lit(seed), F.col(id_col), F.when(F.col(id_col).isNull(), F.col(text_col)))
    uniform = (F.shiftrightunsigned(F.col("drawn"), 11) + 0.5) * F.lit(2.0**-53)
    keys = write_table(
        docs.select(F.col(id_col).alias("id"), drawn.alias("drawn"),
                    log_weight(ratios, F.col(text_col)).alias("weight"))
        .withColumn("key", F.col("weight") - F.log(-F.log(uniform))).drop("drawn")
        .withColumn("row", F.monotonically_increasing_id()),
        f"{run_dir}/keys.parquet")
    k = round(share * keys.count())
    if k:
        key, last_id, row = _cutoff(keys.select("key", F.coalesce(
            F.col("id"), F.lit(-2**63)).alias("id"), "row"), k)
        order = F.struct("key", F.coalesce(F.col("id"), F.lit(-2**63)).alias("id"), "row")
        selected = order >= F.struct(
            F.lit(key).alias("key"), F.lit(last_id).cast("long").alias("id"),
            F.lit(row).cast("long").alias("row"))
    else:
        selected = F.lit(False)
    return keys.select(F.col("id").alias(id_col), F.col("weight").alias("log_weight"),
                       F.col("key").alias("sampling_key"), selected.alias("selected"))
