"""Removal of long passages that an earlier document already has.

A window is WINDOW_WORDS words in a row.  Its minimiser is the smallest hash
among its runs of GRAM_WORDS words, so equal windows have equal minimisers, and
neighbouring windows mostly share theirs.  Such neighbours travel together as
one packed string (a super-k-mer) to their minimiser's bucket, where sorting
the windows shows which ones an earlier document has.

Minimisers found in a single document cannot mark a repeat, so only strings of
shared minimisers travel.  A minimiser in very many documents is spread over
several buckets, and the first window of each is compared once more by its own
hash.  Copies of a whole document are settled by their digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.llm.rows import keyed_texts, original_id, small_side
from jobmarket.llm.words import SPACED, Words, slice_bounds, slices, split_words
from jobmarket.session import new_run_dir
from jobmarket.sources.tables import write_table

WINDOW_WORDS = 50
GRAM_WORDS = 10
# Documents whose strings for one minimiser share a bucket, at most.
BUCKET_DOCS = 2000
# Packed strings that a task sorts at a time, on average.
BUCKET_STRINGS = 20_000


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of values[i:i + width] for every i where all of them exist."""
    low, span = values, 1
    while span * 2 <= width:
        low, span = np.minimum(low[:-span], low[span:]), span * 2
    rest = width - span
    return np.minimum(low[:len(low) - rest], low[rest:]) if rest else low


def super_kmers(words: Words, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one minimiser.

    Returns for each run its text, minimiser, first window and last window, as
    word positions in ``words``.
    """
    starts, offsets = words.windows(window)
    if not len(starts):
        none = np.zeros(0, int)
        return none, none, none, none
    places = np.arange(len(words.hashes) - gram + 1)
    low = _sliding_minimum(words.spans(places, places + gram, salt=11), window - gram + 1)
    minimiser = low[starts].view(np.int64)
    text = np.repeat(np.arange(len(words.counts)), np.diff(offsets))
    breaks = np.flatnonzero((np.diff(minimiser) != 0) | (np.diff(text) != 0)) + 1
    first = np.concatenate([[0], breaks])
    last = np.concatenate([breaks, [len(starts)]]) - 1
    return text[first], minimiser[first], starts[first], starts[last]


def _profiles(window: int, gram: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), SPACED)
                text, minimiser, _, _ = super_kmers(words, window, gram)
                pairs = np.unique(np.rec.fromarrays([text, minimiser]))
                bounds = np.searchsorted(pairs.f0, np.arange(part.num_rows + 1))
                whole = [words.spans(words.first[:-1], words.first[1:], salt).view(np.int64)
                         for salt in (21, 22)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("text_key"), pa.array(words.counts),
                     pa.array(whole[0]), pa.array(whole[1]),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(pairs.f1))],
                    names=["id", "text_key", "n_words", "words_a", "words_b", "minimisers"])

    return profile


def _pack(window: int, gram: int):
    """Packed strings of each document's shared minimisers."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), SPACED)
                text, minimiser, first, last = super_kmers(words, window, gram)
                shared = part.column("shared")
                sizes = np.diff(shared.offsets.to_numpy())
                keys = np.rec.fromarrays([
                    np.repeat(np.arange(part.num_rows), sizes),
                    shared.flatten().field("minimiser").to_numpy()])
                order = np.argsort(keys)
                keys, parts = keys[order], shared.flatten().field("parts").to_numpy()[order]
                mine = np.rec.fromarrays([text, minimiser])
                place = np.minimum(np.searchsorted(keys, mine), len(keys) - 1)
                sent = np.flatnonzero(keys[place] == mine)
                data, text = words.data.tobytes(), text[sent]
                begin, end = words.starts[first[sent]], words.ends[last[sent] + window - 1]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(text)),
                     part.column("text_key").take(pa.array(text)),
                     pa.array(first[sent] - words.first[text]),
                     pa.array(minimiser[sent]), pa.array(parts[place[sent]]),
                     pa.array([data[a:b].decode() for a, b in zip(begin, end)], pa.string())],
                    names=["id", "text_key", "first", "minimiser", "parts", "packed"])

    return pack


_FOUND = "id long, text_key long, first long, last long, window_a long, window_b long"


def _runs(doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of neighbouring places in one document."""
    breaks = np.flatnonzero((np.diff(doc) != 0) | (np.diff(place) > 1)) + 1
    return np.concatenate([[0], breaks]), np.concatenate([breaks, [len(doc)]]) - 1


def _sort_windows(window: int):
    """Windows of one bucket that an earlier document has, as spans of words;
    for spread minimisers also the first of each window, with its hash."""
    def sort(table: pa.Table) -> pa.Table:
        out = []
        packed = table.column("packed").combine_chunks()
        ids, keys, firsts, parts = (
            table.column(c).to_numpy() for c in ("id", "text_key", "first", "parts"))
        hashes, rows, places = [], [], []
        for lo, hi in slice_bounds(packed):
            words = split_words(packed.slice(lo, hi - lo), SPACED)
            starts, offsets = words.windows(window)
            row = np.repeat(np.arange(lo, hi), np.diff(offsets))
            hashes.append([words.spans(starts, starts + window, salt) for salt in (31, 32)])
            rows.append(row)
            places.append(firsts[row] + starts - words.first[row - lo])
        a, b = (np.concatenate([h[i] for h in hashes]) for i in (0, 1))
        row, place = np.concatenate(rows), np.concatenate(places)
        order = np.lexsort((ids[row], b, a))
        a, b, row, place = a[order], b[order], row[order], place[order]
        new = np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
        earliest = ids[row][np.flatnonzero(new)][np.cumsum(new) - 1]

        later = np.flatnonzero(ids[row] > earliest)
        later = later[np.lexsort((place[later], keys[row[later]], ids[row[later]]))]
        if len(later):
            r, p = row[later], place[later]
            doc = np.cumsum(np.concatenate([
                [0], (ids[r][1:] != ids[r][:-1]) | (keys[r][1:] != keys[r][:-1])]))
            lo, hi = _runs(doc, p)
            none = pa.nulls(len(lo), pa.int64())
            out.append([pa.array(ids[r][lo]), pa.array(keys[r][lo]), pa.array(p[lo]),
                        pa.array(p[hi] + window), none, none])
        open_ = np.flatnonzero((ids[row] == earliest) & (parts[row] > 1))
        r, p = row[open_], place[open_]
        out.append([pa.array(ids[r]), pa.array(keys[r]), pa.array(p), pa.array(p + window),
                    pa.array(a[open_].view(np.int64)), pa.array(b[open_].view(np.int64))])
        names = [field.split()[0] for field in _FOUND.split(", ")]
        return pa.concat_tables([pa.table(columns, names=names) for columns in out])

    return sort


def find_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    window: int = WINDOW_WORDS, gram: int = GRAM_WORDS,
    bucket_docs: int = BUCKET_DOCS, bucket_strings: int = BUCKET_STRINGS,
) -> DataFrame:
    """Passages of ``window`` words or more that a document with a smaller id has.

    Returns rows (id, text_key, spans): ``text_key`` is the xxhash64 of the
    text, and ``spans`` lists [first, last) word positions, which may overlap.
    Documents without such a passage have no row.  Rows with one id never
    count as earlier than each other; rows without an id are later than all.
    """
    run_dir = new_run_dir(docs.sparkSession, "substring_dedup")
    texts = keyed_texts(docs, id_col, text_col)
    profiles = write_table(
        texts.mapInArrow(
            _profiles(window, gram), "id long, text_key long, n_words long, words_a long, "
                                     "words_b long, minimisers array<long>")
        .where(F.col("n_words") >= window),
        f"{run_dir}/profiles.parquet",
    )

    # Of equal word sequences only the earliest needs a closer look.
    sequence = ["n_words", "words_a", "words_b"]
    earliest = profiles.groupBy(*sequence).agg(F.min("id").alias("earliest"), F.count("*").alias("n"))
    copies = write_table(
        profiles.select("id", "text_key", *sequence).join(earliest.where("n > 1"), sequence)
        .where("id > earliest").select("id", "text_key", "n_words").distinct(),
        f"{run_dir}/copies.parquet",
    )
    originals = profiles.join(small_side(copies), ["id", "text_key"], "left_anti").select(
        "id", "text_key", F.explode("minimisers").alias("minimiser"))

    spread = originals.groupBy("minimiser").agg(F.count("*").alias("n")).where("n > 1").select(
        "minimiser", F.ceil(F.col("n") / bucket_docs).alias("parts"))
    shared = write_table(
        originals.join(spread, "minimiser").groupBy("id", "text_key").agg(
            F.collect_set(F.struct("minimiser", "parts")).alias("shared")),
        f"{run_dir}/shared.parquet",
    )

    n_strings = shared.agg(F.sum(F.size("shared"))).first()[0] or 0
    n_buckets = n_strings // bucket_strings + 1
    packed = texts.join(small_side(shared, "shared"), ["id", "text_key"]).mapInArrow(
        _pack(window, gram), "id long, text_key long, first long, minimiser long, parts long, "
                             "packed string")
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    found = write_table(
        packed.groupBy(F.pmod(F.xxhash64("minimiser", part), F.lit(n_buckets)).alias("bucket"))
        .applyInArrow(_sort_windows(window), _FOUND),
        f"{run_dir}/found.parquet",
    )

    same_window = Window.partitionBy("window_a", "window_b")
    across = (
        found.where("window_a is not null")
        .withColumn("earliest", F.min("id").over(same_window)).where("id > earliest")
    )
    columns = ["id", "text_key", "first", "last"]
    spans = (
        found.where("window_a is null").select(*columns)
        .unionByName(across.select(*columns))
        .unionByName(copies.select(
            "id", "text_key", F.lit(0).cast("long").alias("first"), F.col("n_words").alias("last")))
    )
    return spans.groupBy("id", "text_key").agg(
        F.collect_set(F.struct("first", "last")).alias("spans"))


def cut_words(text: Column, spans: Column) -> Column:
    """Struct (text, n_words, n_removed): the words outside all spans, joined by
    one space."""

    @F.arrow_udf("text string, n_words long, n_removed long")
    def cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for column, cuts in columns:
            kept, n_words, n_removed = [], [], []
            for value, ranges in zip(column.to_pylist(), cuts.to_pylist()):
                words = value.encode().split()
                removed = np.zeros(len(words) + 1, int)
                for span in ranges or ():
                    removed[span["first"]] += 1
                    removed[span["last"]] -= 1
                stays = np.cumsum(removed)[:-1] == 0
                n_words.append(len(words))
                n_removed.append(len(words) - int(stays.sum()))
                kept.append(b" ".join(w for w, s in zip(words, stays) if s).decode())
            yield pa.StructArray.from_arrays(
                [pa.array(kept, pa.string()), pa.array(n_words, pa.int64()),
                 pa.array(n_removed, pa.int64())], names=["text", "n_words", "n_removed"])

    return cut.asNondeterministic()(text, spans)


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS,
) -> DataFrame:
    """One row per row of ``docs`` with the words that no earlier document has.

    Words are runs between white space, unchanged.  A word goes if it lies in
    ``window`` words in a row that also occur in a document with a smaller id;
    what other documents lose plays no part.  NULL and blank texts have no
    words, and texts with fewer than ``window`` words stay whole.

    Returns the id column, text (kept words joined by one space), n_words and
    n_removed.
    """
    run_dir = new_run_dir(docs.sparkSession, "substring_dedup")
    spans = write_table(
        find_repeated_passages(docs, id_col, text_col, window), f"{run_dir}/spans.parquet")
    joined = keyed_texts(docs, id_col, text_col).join(
        small_side(spans, "spans"), ["id", "text_key"], "left")
    return joined.select(
        original_id().alias(id_col), cut_words(F.col("text"), F.col("spans")).alias("cut"),
    ).select(id_col, "cut.*")
