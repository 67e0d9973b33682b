"""Property tests of the column helpers (numbers, text, screens, lists, tags)
against Python statements of their rules.

Each test evaluates one generated batch of inputs in a single Spark job.
"""

from __future__ import annotations

from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import rows_of
from jobmarket.functions.screens import (
    INVALID_TITLE_PHRASES,
    canonical_url,
    page_is_blocked,
    title_is_valid,
)
from jobmarket.functions.text import WHITESPACE_CHARS, collapse_ws, pct_rounded, title_case, utrim
from jobmarket.operators.tags import explode_tags
from jobmarket.sources.schemas import INSIGHTS

SETTINGS = settings(max_examples=5, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
TEXT = st.text(alphabet=st.sampled_from(list("aäöåAÄÖÅzZ09-,.'/ ") + list(WHITESPACE_CHARS)),
               max_size=30)


def _half_up(n: int, d: int, places: int) -> float:
    q = Fraction(100 * n, d) * 10**places
    return float((q + Fraction(1, 2)).__floor__()) / 10**places


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(1, 10**9)), min_size=1,
                max_size=200))
def test_rounding_is_exact_half_up(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", pct_rounded("n", "d", 2).alias("p2"),
                    pct_rounded("n", "d", 1).alias("p1")).collect()
    for r in got:
        assert r.p2 == _half_up(r.n, r.d, 2) and r.p1 == _half_up(r.n, r.d, 1)


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=200))
def test_trim_and_collapse_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", utrim("t").alias("s"), collapse_ws("t").alias("c")).collect():
        assert r.s == r.t.strip()
        assert r.c == " ".join(r.t.split())


def _title(s: str) -> str:
    out, prev_letter = [], False
    for ch in s:
        out.append((ch.lower() if prev_letter else ch.upper()) if ch.isalpha() else ch)
        prev_letter = ch.isalpha()
    return "".join(out)


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=200))
def test_title_case_matches_the_letter_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", title_case(F.col("t")).alias("u")).collect():
        assert r.u == _title(r.t)


PAGE_BITS = st.sampled_from(["<h1>", "<BODY>", "<form>", "login", "Password", "sign in",
                             "Login Button", "x" * 60, " ", "\n", "<p>", "error"])


def _blocked(h: str) -> bool:
    low = h.lower()
    if len(h.strip()) < 100 or ("<h1" not in low and "<body" not in low):
        return True
    return ("<form" in low and ("login" in low or "password" in low)
            and ("sign in" in low or "login button" in low))


def _valid_title(t: str) -> bool:
    return len(t.strip()) >= 3 and not any(p in t.lower() for p in INVALID_TITLE_PHRASES)


@SETTINGS
@given(st.lists(st.lists(PAGE_BITS, max_size=8).map("".join), min_size=1, max_size=100),
       st.lists(TEXT, min_size=1, max_size=100))
def test_screens_match_their_rules(spark, pages, titles):
    df = spark.createDataFrame([(p,) for p in pages], "h string")
    for r in df.select("h", page_is_blocked("h").alias("b")).collect():
        assert r.b == _blocked(r.h)
    tf = spark.createDataFrame([(t + s,) for t in titles for s in ["", "Error", "n/a"]],
                               "t string")
    for r in tf.select("t", title_is_valid("t").alias("v")).collect():
        assert r.v == _valid_title(r.t)


@SETTINGS
@given(st.lists(st.lists(st.sampled_from(["a", "b", "/", "_", "/lisaa_suosikkeihin"]),
                         max_size=6).map("".join), min_size=1, max_size=100))
def test_canonical_url_strips_one_trailing_suffix(spark, urls):
    suffix = "/lisaa_suosikkeihin"
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    for r in df.select("u", canonical_url("u").alias("c")).collect():
        assert r.c == (r.u[:-len(suffix)] if r.u.endswith(suffix) else r.u)


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.lists(TEXT, max_size=5)),
                          st.one_of(st.none(), st.lists(TEXT, max_size=5))),
                min_size=1, max_size=100))
def test_explode_tags_gives_one_row_per_item(spark, rows):
    # Made-up insights for the test: only the two list fields vary.
    full = [(str(i), None, None, s, t, None, None, None, None, None)
            for i, (s, t) in enumerate(rows)]
    got = rows_of(explode_tags(spark.createDataFrame(full, INSIGHTS)))
    expected = sorted(
        [(str(i), "skill", p, x) for i, (s, _) in enumerate(rows) for p, x in enumerate(s or [])]
        + [(str(i), "tool", p, x) for i, (_, t) in enumerate(rows) for p, x in enumerate(t or [])],
        key=lambda r: tuple((v is None, repr(v)) for v in r))
    assert got == expected
