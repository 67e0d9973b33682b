"""Pages to posting columns: title, body, company, location, registry id, links.

``page_facts`` runs the parse pass once per page (Python, Arrow batches);
every rule below is a native expression over the facts it emits.  Callers
filter and project before calling ``page_facts`` so that only the pages that
matter cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.locations import with_city
from jobmarket.functions.screens import page_is_blocked
from jobmarket.functions.text import collapse_ws, utrim
from jobmarket.operators import htmlparse

# Cities looked for in page text, in the order they are tried.
PAGE_CITIES = [
    "Espoo", "Helsinki", "Tampere", "Turku", "Oulu", "Jyväskylä", "Kuopio",
    "Lappeenranta", "Joensuu", "Pori", "Lahti", "Vaasa", "Seinäjoki", "Rovaniemi",
    "Kouvola", "Hämeenlinna", "Porvoo", "Raisio", "Vantaa", "Kauniainen",
    "Mikkeli", "Naantali", "Salo", "Lieto",
]

# Legal forms that end an employer's name.
LEGAL_FORMS = ["Oyj", "Oy", "Ab", "Ry", "Plc", "Ltd", "GmbH", "AG"]
# Capitalised words that may open a sentence right before a name.
SENTENCE_OPENERS = ["Join", "At", "About", "Our", "We", "The", "With", "For", "Apply", "Meet",
                    "Me", "Hae", "Tule", "Liity", "Tervetuloa"]

COMPANY_LABEL = "toiminimi"
LOCATION_LABEL = "sijainti"
REGISTRY_PATTERN = r"(?U)^\d+-\d+"


# The facts that each rule below reads.
TITLE_FACTS = ["h1"]
TEXT_FACTS = ["main_text"]
COMPANY_FACTS = ["h1", "headers", "tight_text", "blocks", "page_text"]
LOCATION_FACTS = ["headers", "tight_text", "blocks"]


def page_facts(df: DataFrame, names: list[str], html_col: str = "html",
               keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus a ``facts`` struct of the named facts of ``html_col``."""
    keep = keep or []
    names = list(dict.fromkeys(names))
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    schema = ", ".join([f"{k} {fields[k]}" for k in keep]
                       + [f"facts {htmlparse.facts_type(names)}"])
    cols = keep + ([html_col] if html_col not in keep else [])
    return df.select(*cols).mapInArrow(
        lambda batches: htmlparse.parse_batches(batches, html_col, keep, names), schema)


def _block_text(facts: Column, block: Column) -> Column:
    return F.substring(facts.getField("tight_text"), block.getField("start"),
                       block.getField("size"))


def title_of(facts: Column) -> Column:
    """Tight text of the first h1; 'Unknown' without one."""
    return F.coalesce(facts.getField("h1"), F.lit("Unknown"))


def main_text_of(facts: Column) -> Column:
    """First main, else article, else content div, else the whole document; '' for none."""
    return F.coalesce(facts.getField("main_text"), F.lit(""))


def clean_text_of(facts: Column) -> Column:
    """Text without markup, scripts and styles, white space collapsed."""
    return collapse_ws(facts.getField("clean_text"))


def _label_value(facts: Column, tags: list[str], label: str, max_len: int | None) -> Column:
    def value(h: Column) -> Column:
        v = h.getField("next_text")
        return F.substring(v, 1, max_len) if max_len else v

    hits = F.filter(
        facts.getField("headers"),
        lambda h: h.getField("tag").isin(tags) & h.getField("label").contains(label)
        & (F.length(value(h)) > 0) & (value(h) != "Unknown"),
    )
    return value(F.get(hits, 0))


def with_company(df: DataFrame, facts: str, dst: str) -> DataFrame:
    """``df`` plus ``dst``: the employer's name, else 'Unknown'.

    Tried in this order.  Of several blocks that fit, the shortest counts, so an
    element never stands for the one inside it.

    1. the block after a heading or label 'Toiminimi', if it says anything;
    2. a block that reads 'Name - City' with a name of up to six words, unless the
       page's title stands there or a sentence begins;
    3. a block that is nothing but a name of up to six words and its legal form;
    4. up to five capitalised words before a legal form in running text, without
       a word that only opens the sentence.

    All patterns are bounded, so the time grows with the page's length.
    """
    fx = F.col(facts)
    forms = "|".join(LEGAL_FORMS)
    form = rf"(?:{forms})(?:\s+(?:{forms}))?"

    title = F.regexp_replace(fx.getField("h1"), r"\s+", "")

    def is_title(text: Column) -> Column:
        return F.coalesce(F.regexp_replace(text, r"\s+", "") == title, F.lit(False))

    def innermost(pattern: str, fits=lambda text: F.lit(True)) -> Column:
        hits = F.filter(fx.getField("blocks"), lambda b: _block_text(fx, b).rlike(pattern)
                        & fits(_block_text(fx, b)))
        return F.array_min(F.transform(hits, lambda b: F.struct(
            b.getField("size").alias("size"), _block_text(fx, b).alias("text"))))["text"]

    # Names do begin with 'The'.
    sentence = "|".join(w for w in SENTENCE_OPENERS if w != "The")
    beside_city = (rf"^\s*(?!(?:{sentence})\s)(\S+(?:\s+\S+){{0,5}}?)\s+[-–]\s+"
                   rf"(?:{'|'.join(PAGE_CITIES)})")
    whole = rf"^\s*(\S+(?:\s+\S+){{0,5}}\s+{form})[\s.]*$"
    running = (rf"(?:\b(?:{'|'.join(SENTENCE_OPENERS)})\s+)?"
               rf"((?:(?<![\p{{L}}\d])[\p{{Lu}}\d][\p{{L}}\d&.-]*\s+){{1,5}}{form})(?![\p{{L}}\d])")
    found = [
        _label_value(fx, ["h2", "h3", "h4", "label"], COMPANY_LABEL, None),
        F.regexp_extract(
            innermost(beside_city, lambda text: ~is_title(text)
                      & ~is_title(F.regexp_extract(text, beside_city, 1))), beside_city, 1),
        F.regexp_extract(innermost(whole), whole, 1),
        F.regexp_extract(fx.getField("page_text"), running, 1),
    ]
    names = [F.nullif(utrim(F.regexp_replace(name, r"\s+", " ")), F.lit("")) for name in found]
    return df.withColumn(dst, F.coalesce(*names, F.lit("Unknown")))


def with_raw_location(df: DataFrame, facts: str, dst: str) -> DataFrame:
    """``df`` plus ``dst``: the labelled location block, else the first listed
    city named in the first block that names one, else 'Unknown'."""
    fx = F.col(facts)
    cities = F.array(*[F.lit(c) for c in PAGE_CITIES])
    # Per block, the first listed city it names; then the first block naming one.
    # A block's text passes through a one-element array, so that it is cut out
    # once and not once per city.
    named = F.transform(fx.getField("blocks"), lambda b: F.transform(
        F.array(_block_text(fx, b)),
        lambda text: F.get(F.filter(cities, lambda c: text.contains(c)), 0)))
    per_block = F.flatten(named)
    city = F.get(F.filter(per_block, lambda c: c.isNotNull()), 0)
    labelled = _label_value(fx, ["h2", "h3", "h4"], LOCATION_LABEL, 200)
    raw = F.coalesce(labelled, city, F.lit("Unknown"))
    return df.withColumn(dst, F.when(fx.isNotNull(), raw).otherwise(F.lit("Unknown")))


def with_location(df: DataFrame, facts: str, dst: str) -> DataFrame:
    """``df`` plus ``dst``: the page's location resolved to a city."""
    raw = f"_{dst}_raw"
    return with_city(with_raw_location(df, facts, raw), raw, dst).drop(raw)


def registry_id_of(facts: Column) -> Column:
    """The first labelled registry id starting digits-dash-digits, else ''."""
    hit = F.get(F.filter(facts.getField("registry"), lambda s: s.rlike(REGISTRY_PATTERN)), 0)
    return F.coalesce(hit, F.lit(""))


def flag_blocked_pages(detail_pages: DataFrame) -> DataFrame:
    return detail_pages.select("page_id", "url", page_is_blocked("html").alias("blocked"))


def page_title(detail_pages: DataFrame) -> DataFrame:
    f = page_facts(detail_pages, TITLE_FACTS, keep=["page_id"])
    return f.select("page_id", title_of(F.col("facts")).alias("title"))


def page_main_text(detail_pages: DataFrame) -> DataFrame:
    f = page_facts(detail_pages, TEXT_FACTS, keep=["page_id"])
    return f.select("page_id", main_text_of(F.col("facts")).alias("body"))


def clean_text(detail_pages: DataFrame) -> DataFrame:
    f = page_facts(detail_pages, ["clean_text"], keep=["page_id"])
    return f.select("page_id", clean_text_of(F.col("facts")).alias("text"))


def page_company(detail_pages: DataFrame) -> DataFrame:
    f = page_facts(detail_pages, COMPANY_FACTS, keep=["page_id"])
    return with_company(f, "facts", "company").select("page_id", "company")


def page_location(detail_pages: DataFrame) -> DataFrame:
    f = page_facts(detail_pages, LOCATION_FACTS, keep=["page_id"])
    return with_location(f, "facts", "location").select("page_id", "location")


def page_registry_id(detail_pages: DataFrame) -> DataFrame:
    f = page_facts(detail_pages, ["registry"], keep=["page_id"])
    return f.select("page_id", registry_id_of(F.col("facts")).alias("registry_id"))


def clean_body(df: DataFrame, body_col: str = "body", keep: list[str] | None = None) -> DataFrame:
    """``keep`` plus ``clean_text`` of a text column.

    Plain text only has its white space collapsed; text with markup
    characters goes through the parse pass.  ``df`` is read once for both.
    """
    keep = keep or []
    markup = F.col(body_col).rlike("[<&]")
    split = df.select(*keep, F.when(~markup, collapse_ws(body_col)).alias("plain_text"),
                      F.when(markup, F.col(body_col)).alias("marked_text"))
    parsed = page_facts(split, ["clean_text"], "marked_text", [*keep, "plain_text"])
    return parsed.select(
        *keep, F.coalesce("plain_text", clean_text_of(F.col("facts"))).alias("clean_text"))
