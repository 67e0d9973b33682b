"""Language identification by nearest centroid.

A text is the vector of its letter trigrams, hashed to DIMENSIONS places,
weighted by TF-IDF and scaled to length 1.  Each language is described by a few
centroids, found by clustering a bounded sample of its labelled texts.  A text
gets the language of the centroid with the largest cosine.  If that cosine is
below a threshold for texts of its length, the text is rejected: it is in none of
the languages learned.  The thresholds lie between the cosines that texts kept
from the fit reach with and without the centroids of their own language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.llm.words import slice_bounds, text_buffer
from jobmarket.session import new_run_dir
from jobmarket.sources.tables import write_table

DIMENSIONS = 4096
CENTROIDS = 3
# Labelled texts that the centroids of one language are fitted on, at most.
TRAINING_TEXTS = 400
# One in so many of them is kept from the fit, to set the thresholds.
KEPT_FROM_FIT = 4
UNKNOWN = "und"

_LENGTH_CLASSES = 32
_ROWS = 512
# Thresholds are set on whole texts and on their beginnings of these lengths, from
# at least so many texts of about the same length.
_BEGINNINGS = [2**k for k in range(2, 14)]
_THRESHOLD_TEXTS = 100


def _counts(texts: pa.Array) -> np.ndarray:
    """Trigram counts of each text, one row of DIMENSIONS places per text.

    Characters that are not letters count as one space between words; trigrams
    are taken over UTF-8 bytes.
    """
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(pc.fill_null(texts, "")), " ", "")
    data, offsets = text_buffer(padded)
    letters = np.where((data >= 0x80) | ((data >= 0x61) & (data <= 0x7A)), data, 0x20)
    # Runs of spaces shrink to one, so noise between words leaves no trace.
    keep = np.ones(len(letters), dtype=bool)
    keep[1:] = (letters[1:] != 0x20) | (letters[:-1] != 0x20)
    keep[offsets[:-1]] = True
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))[keep]
    code = letters[keep].astype(np.uint64)
    gram = (code[:-2] << np.uint64(16)) | (code[1:-1] << np.uint64(8)) | code[2:]
    place = (gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)
    inside = owner[:-2] == owner[2:]
    cells = owner[:-2][inside] * DIMENSIONS + place[inside].astype(np.int64)
    return np.bincount(cells, minlength=len(texts) * DIMENSIONS).reshape(len(texts), DIMENSIONS)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weights = np.log1p(counts).astype(np.float32) * idf
    norms = np.linalg.norm(weights, axis=1, keepdims=True)
    return weights / np.maximum(norms, 1e-9)


def _length_class(counts: np.ndarray) -> np.ndarray:
    return np.log2(counts.sum(axis=1) + 1).astype(int)


def _cluster(vectors: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means, started from texts that are far apart."""
    centroids = vectors.mean(axis=0, keepdims=True)
    while len(centroids) < min(k, len(vectors)):
        farthest = (vectors @ centroids.T).max(axis=1).argmin()
        centroids = np.vstack([centroids, vectors[farthest]])
    for _ in range(10):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.array([vectors[nearest == c].sum(axis=0) for c in range(len(centroids))])
        sums = sums[np.linalg.norm(sums, axis=1) > 0]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


@dataclass(frozen=True)
class LanguageModel:
    """Centroids with their languages, term weights, and the cosine below which a
    text is rejected per length class."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    thresholds: np.ndarray


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, n = np.zeros(DIMENSIONS, np.int64), 0
    for batch in batches:
        for lo, hi in slice_bounds(batch.column("text"), _ROWS):
            total += (_counts(batch.column("text").slice(lo, hi - lo)) > 0).sum(axis=0)
            n += hi - lo
    yield pa.RecordBatch.from_pydict({"n": [n], "places": [total]})


def _fit_language(idf: np.ndarray, k: int) -> Callable[[pa.Table], pa.Table]:
    def fit(table: pa.Table) -> pa.Table:
        texts = table.column("text").combine_chunks()
        counts = np.vstack([_counts(texts.slice(lo, hi - lo))
                            for lo, hi in slice_bounds(texts, _ROWS)])
        vectors = _vectors(counts, idf)
        centroids = _cluster(vectors, k)
        lang = table.column("lang")[0].as_py()
        return pa.table({
            "lang": [lang] * len(centroids),
            "centroid": [c.tolist() for c in centroids],
        })

    return fit


def _cosines(languages: list[str], centroids: np.ndarray, idf: np.ndarray):
    """Largest cosine of each text and its beginnings, with all centroids and
    without those of its own language."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(languages, dtype=object)
        for batch in batches:
            text, lang = batch.column("text"), batch.column("lang")
            for length in [*_BEGINNINGS, None]:
                longer = pc.greater(pc.utf8_length(text), length or 0)
                part = pc.utf8_slice_codeunits(text.filter(longer), 0, length)
                own = lang.filter(longer).to_numpy(zero_copy_only=False)
                for lo, hi in slice_bounds(part, _ROWS):
                    counts = _counts(part.slice(lo, hi - lo))
                    cosine = _vectors(counts, idf) @ centroids.T
                    other = np.where(names == own[lo:hi, None], 0, cosine)
                    yield pa.RecordBatch.from_pydict({
                        "length_class": _length_class(counts),
                        "known": cosine.max(axis=1).astype(float),
                        "foreign": other.max(axis=1).astype(float)})

    return score


def _thresholds(length_class: np.ndarray, known: np.ndarray, foreign: np.ndarray) -> np.ndarray:
    """Per length class, halfway between what nearly all texts in unknown languages
    stay below and nearly all in known ones reach; where these overlap, the latter."""
    out = np.zeros(_LENGTH_CLASSES)
    for c in range(_LENGTH_CLASSES if len(known) else 0):
        distance = np.abs(length_class - c)
        near = distance <= np.sort(distance)[min(len(distance), _THRESHOLD_TEXTS) - 1]
        low, high = np.quantile(known[near], 0.01), np.quantile(foreign[near], 0.95)
        out[c] = (low + min(low, high)) / 2
    return out


def fit_languages(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    training_texts: int = TRAINING_TEXTS, centroids: int = CENTROIDS,
) -> LanguageModel:
    """Learn a model from the rows of ``labelled`` that have a language and a text
    with a letter.

    At most ``training_texts`` texts per language are used, chosen by a hash of
    their ids.  A quarter of them only sets the thresholds for rejection.  Without
    any such row the model knows no language.
    """
    run_dir = new_run_dir(labelled.sparkSession, "language_id")
    rows = labelled.select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
    ).where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (
        rows.select("id", "lang").withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= training_texts).groupBy("id", "lang").agg(
            (F.min("place") % KEPT_FROM_FIT == 2).alias("kept_from_fit"))
    )
    sample = write_table(
        rows.join(F.broadcast(chosen), ["id", "lang"]), f"{run_dir}/sample.parquet")
    fitting = sample.where("not kept_from_fit").select("lang", "text")

    seen, n = np.zeros(DIMENSIONS), 0
    for part in fitting.select("text").mapInArrow(
            _document_frequencies, "n long, places array<long>").toLocalIterator():
        seen, n = seen + np.array(part.places), n + part.n
    idf = (np.log((1 + n) / (1 + seen)) + 1).astype(np.float32)

    fitted = fitting.groupBy("lang").applyInArrow(
        _fit_language(idf, centroids), "lang string, centroid array<double>",
    ).orderBy("lang").collect()
    languages = [r.lang for r in fitted]
    found = np.array([r.centroid for r in fitted], dtype=np.float32).reshape(-1, DIMENSIONS)
    if not languages:
        return LanguageModel(languages, found, idf, np.zeros(_LENGTH_CLASSES))
    cosines = sample.where("kept_from_fit").select("lang", "text").mapInArrow(
        _cosines(languages, found, idf), "length_class long, known double, foreign double").toArrow()
    return LanguageModel(languages, found, idf, _thresholds(
        *(cosines.column(c).to_numpy() for c in ("length_class", "known", "foreign"))))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(model: LanguageModel, text: Column) -> Column:
    """Struct (lang, score, rejected) for a text column.

    ``lang`` is a learned language, or ``und`` for a text that is NULL or has no
    letter; ``score`` is the cosine, 0 to 1; ``rejected`` is true for ``und``
    and for texts far from every centroid.
    """

    @F.arrow_udf("lang string, score double, rejected boolean")
    def nearest(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for column in texts:
            lang, score, rejected = [], [], []
            for lo, hi in slice_bounds(column, _ROWS):
                part = column.slice(lo, hi - lo)
                known = pc.fill_null(pc.match_substring_regex(part, r"\p{L}"), False)
                known = known.to_numpy(zero_copy_only=False) & (len(model.languages) > 0)
                counts = _counts(part)
                cosine = np.zeros((hi - lo, len(names)), np.float32)
                cosine[:, :-1] = _vectors(counts, model.idf) @ model.centroids.T
                best = np.where(known, cosine.argmax(axis=1) if len(names) > 1 else 0, len(names) - 1)
                top = np.where(known, np.clip(cosine.max(axis=1), 0, 1), 0.0)
                lang += names[best].tolist()
                score += top.tolist()
                far = top < model.thresholds[_length_class(counts)]
                rejected += (far | ~known).tolist()
            yield pa.StructArray.from_arrays(
                [pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                 pa.array(rejected, pa.bool_())],
                names=["lang", "score", "rejected"])

    return nearest.asNondeterministic()(text)
