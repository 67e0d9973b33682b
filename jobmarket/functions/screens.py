"""Screens and keys for pages, titles and URLs, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobmarket.functions.text import col_, has_text, utrim

# Placeholder and error-page phrases that make a title invalid, as lowercase
# substrings.
INVALID_TITLE_PHRASES = [
    "pending", "sign in", "login", "404", "error", "not found", "unknown", "none",
    "n/a", "unavailable", "page not found",
]

# The add-to-favourites suffix that the job board appends to posting URLs.
FAVOURITES_SUFFIX = "/lisaa_suosikkeihin"


def title_is_valid(title: str | Column, phrases: list[str] | None = None) -> Column:
    """False for NULL, under 3 characters trimmed, or containing a bad phrase."""
    t = col_(title)
    low = F.lower(t)
    bad = F.lit(False)
    for p in phrases or INVALID_TITLE_PHRASES:
        bad = bad | low.contains(p)
    return F.coalesce(t.isNotNull() & (F.length(utrim(t)) >= 3) & ~bad, F.lit(False))


def page_is_blocked(html: str | Column) -> Column:
    """An empty page, a page that is not a posting, or a login wall.

    Matching is on the raw text, case-insensitively, so text inside scripts
    and comments counts.
    """
    h = col_(html)
    low = F.lower(h)
    short = F.length(utrim(h)) < 100
    no_page = ~low.contains("<h1") & ~low.contains("<body")
    login_wall = (
        low.contains("<form")
        & (low.contains("login") | low.contains("password"))
        & (low.contains("sign in") | low.contains("login button"))
    )
    return F.coalesce(h.isNull() | short | no_page | login_wall, F.lit(True))


def canonical_url(url: str | Column, suffix: str = FAVOURITES_SUFFIX) -> Column:
    """The URL with one trailing favourites suffix removed."""
    u = col_(url)
    stripped = F.substring(u, F.lit(1), F.length(u) - F.lit(len(suffix)))
    return F.when(u.endswith(suffix), stripped).otherwise(u)


def url_hash(url: str | Column) -> Column:
    """Posting id: lowercase MD5 hex of the UTF-8 URL."""
    return F.md5(col_(url))


def body_hash(body: str | Column) -> Column:
    """Content hash of a body; NULL for a shell."""
    b = col_(body)
    return F.when(has_text(b), F.md5(b))


def title_hash(title: str | Column) -> Column:
    """MD5 of the lowercased title without outer white space; NULL for NULL."""
    return F.md5(utrim(F.lower(col_(title))))
