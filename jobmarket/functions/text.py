"""Text and number expressions shared by the jobs.

Spark's ``trim`` removes only spaces and ``\\s`` in a Java regex misses the
no-break space, so white space is one explicit set: the characters for which
Python's ``str.isspace`` is true.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode white-space character (Python's str.isspace), as literal text.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regex character class.
WS_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"

# The same set as an RE2 character class, for SQL run by DuckDB.
WS_CLASS_RE2 = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(col_(c), F.lit(WHITESPACE_CHARS))


def collapse_ws(c: str | Column) -> Column:
    """Turn every run of white space into one space and trim the ends."""
    return utrim(F.regexp_replace(col_(c), WS_CLASS + "+", " "))


def is_blank(c: str | Column) -> Column:
    """NULL or empty text."""
    x = col_(c)
    return x.isNull() | (x == F.lit(""))


def has_text(c: str | Column) -> Column:
    """Neither NULL nor empty: for a posting body this means *hydrated*."""
    x = col_(c)
    return x.isNotNull() & (x != F.lit(""))


def title_case(c: str | Column) -> Column:
    """Upper-case each letter that starts a run of letters, lower-case the rest.

    'etelä-savo' gives 'Etelä-Savo'.  Spark's ``initcap`` only capitalises
    after spaces, so the text is split into letter and non-letter runs.
    """
    runs = F.regexp_extract_all(col_(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(col_(c).isNull(), F.lit(None)).otherwise(F.array_join(fixed, ""))


def contains_any(c: str | Column, needles: list[str]) -> Column:
    """True when the text contains any of ``needles`` (NULL text gives false)."""
    x = col_(c)
    cond = F.lit(False)
    for n in needles:
        cond = cond | x.contains(n)
    return F.coalesce(cond, F.lit(False))


def pct(n: str | Column, d: str | Column) -> Column:
    """100 * n / d as a double, not rounded; 0.0 when d is 0 or NULL."""
    num, den = col_(n), col_(d)
    return F.coalesce(F.try_divide(F.lit(100.0) * num, den.cast("double")), F.lit(0.0))


def pct_rounded(n: str | Column, d: str | Column, places: int) -> Column:
    """100 * n / d rounded half up to ``places`` decimals on the exact quotient.

    Computed in integers, (2 * 100 * 10^p * n + d) div (2 * d), so that no
    binary floating-point step can move a value across a rounding boundary.
    0.0 when d is 0.
    """
    num, den = col_(n).cast("long"), col_(d).cast("long")
    scale = 10**places
    q = F.lit(200 * scale) * num + den
    whole = F.call_function("div", q, F.lit(2) * den)
    return F.when(den > 0, whole.cast("double") / F.lit(float(scale))).otherwise(F.lit(0.0))


# The white-space set as a SQL string expression (chr() codes), for SQL
# statements that trim with an explicit character set.
SQL_WHITESPACE = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE_CHARS) + ")"
