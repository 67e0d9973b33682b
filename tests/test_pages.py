"""Page rules: worked snippets, plain-Python checks over every stored page."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from jobmarket.operators import crawl, pages
from jobmarket.operators.htmlparse import FACTS, page_facts_of
from jobmarket.plans import crawl as crawl_jobs
from jobmarket.plans import pages as page_jobs
from jobmarket.sources.schemas import DETAIL_PAGES
from jobmarket.sources.tables import read_table

# Made-up page snippets for the test: (snippet, field, expected value).
SNIPPETS = [
    ("<p>Acme Oy - Tampere</p>", "company", "Acme Oy"),
    ("<p>Acme Oy - Tampere</p>", "location", "Tampere"),
    ("<h4>Toiminimi</h4><div>Acme</div>", "company", "Acme"),
    ("<p>Join Acme Oy today</p>", "company", "Acme Oy"),
    ("<h3>Työpaikan sijainti</h3><span>OULU, Finland</span>", "location", "Oulu"),
    ("<p>Helsinki tai Espoo</p>", "location", "Espoo"),
    ("<h4>Y-tunnus</h4><div>1234567-8</div>", "registry_id", "1234567-8"),
    ("<h4>y-TUNNUS</h4><div>12-3 (Oy)</div>", "registry_id", "12-3 (Oy)"),
    ("<h4>Y-tunnus</h4><div>puuttuu</div>", "registry_id", ""),
    ("<h1>Senior <b>Dev</b></h1>", "title", "SeniorDev"),
    ("<h1>Senior <b>Dev</h1><h1>Second</h1>", "title", "SeniorDev"),
    ("<h1>  </h1>", "title", ""),
    ("<p>no heading</p>", "title", "Unknown"),
    ("<main>A<script>x()</script><p>B</p></main>", "body", "A B"),
    ("<div class='Job-Content'>C <style>p{}</style>D</div>", "body", "C D"),
    ("<title>T</title><script>s()</script><p>P &amp; Q</p>", "body", "T s() P & Q"),
    ("<article>one</article><main>two</main>", "body", "two"),
    ("<p>x < y</p>", "body", "x < y"),
    (None, "title", "Unknown"),
    (None, "body", ""),
    (None, "company", "Unknown"),
    (None, "location", "Unknown"),
    (None, "registry_id", ""),
]


@pytest.fixture(scope="module")
def snippet_results(spark):
    htmls = sorted({s for s, _, _ in SNIPPETS}, key=lambda x: (x is None, x or ""))
    rows = [(i, None, f"https://x/{i}", None, h) for i, h in enumerate(htmls)]
    df = spark.createDataFrame(rows, DETAIL_PAGES)
    out = {}
    for name, job, col in [
        ("title", pages.page_title, "title"), ("body", pages.page_main_text, "body"),
        ("company", pages.page_company, "company"), ("location", pages.page_location, "location"),
        ("registry_id", pages.page_registry_id, "registry_id"),
    ]:
        for r in job(df).collect():
            out[(htmls[r.page_id], name)] = r[col]
    return out


@pytest.mark.parametrize("snippet,field,expected", SNIPPETS)
def test_snippets(snippet_results, snippet, field, expected):
    assert snippet_results[(snippet, field)] == expected


def test_login_wall_is_blocked_inside_a_full_page(spark):
    # Made-up page for the test: a login form wrapped in an otherwise normal page.
    page = ("<html><body><h1>Kirjaudu</h1>" + "x" * 120 +
            "<form>Sign in with your password</form></body></html>")
    rows = [(1, None, "u1", None, page), (2, None, "u2", None, "<h1>short</h1>"),
            (3, None, "u3", None, "<html><body><h1>Ok</h1>" + "y" * 120 + "</body></html>"),
            (4, None, "u4", None, None)]
    got = rows_of(pages.flag_blocked_pages(spark.createDataFrame(rows, DETAIL_PAGES)))
    assert got == [(1, "u1", True), (2, "u2", True), (3, "u3", False), (4, "u4", True)]


@pytest.mark.parametrize("html,name", [
    ("<div><p>Hello</p><p>Acme & Co - Turku, Finland</p></div>", "Acme & Co"),
    ("<p>Part-time - remote</p><h4>Toiminimi</h4><div>Acme</div><p>Other Oy</p>", "Acme"),
    ("<h4>Toiminimi</h4><div> </div><p>Acme Oy</p>", "Acme Oy"),
    ("<h1>Data Engineer</h1><p>Data Engineer - Helsinki</p><h4>Toiminimi</h4><div>Acme Oy</div>",
     "Acme Oy"),
    ("<h1>Data Engineer - Helsinki</h1><p>Acme - Helsinki</p>", "Acme"),
    ("<p>We hire in Espoo - Helsinki region</p><p>Acme Oy</p>", "Acme Oy"),
    ("<p>The Data House - Espoo</p>", "The Data House"),
    ("<p>Nordic Data Ab</p>", "Nordic Data Ab"),
    ("<p>Some text.</p><span>Sovellus 59 Oy Ab</span>", "Sovellus 59 Oy Ab"),
    ("<p>Welcome to our team. Nordic Data Ab is hiring.</p>", "Nordic Data Ab"),
    ("<p>we at Acme Oy, and others</p>", "Acme Oy"),
    ("<p>Oy, no name here. Able people Agree.</p>", "Unknown"),
])
def test_company_steps(spark, html, name):
    facts = pages.page_facts(spark.createDataFrame([(html,)], "html string"), pages.COMPANY_FACTS)
    assert pages.with_company(facts, "facts", "company").first().company == name


class _Links(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            for k, v in attrs:
                if k == "href" and v is not None:
                    self.hrefs.append(v)
                    break


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_discover_links_equals_plain_parse(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = rows_of(crawl_jobs.discover_links(spark, tables_dir).select("page_id", "link_no", "url"))
    expected = []
    for r in read_table(spark, tables_dir, "index_pages").collect():
        p = _Links()
        p.feed(r.html)
        p.close()
        keep = [h for h in p.hrefs if h.startswith(tuple(crawl.POSTING_PREFIXES))]
        expected += [(r.page_id, i + 1, crawl.ORIGIN + h) for i, h in enumerate(keep)]
    assert got == sorted(expected, key=lambda x: tuple((v is None, repr(v)) for v in x))


def test_crawl_index_is_idempotent(spark, sf001, scratch_dir):
    first = crawl_jobs.crawl_index(spark, sf001, out_dir=f"{scratch_dir}/a")
    base = read_table(spark, sf001, "postings")
    added = first.count() - base.count()
    assert added == crawl_jobs.register_new_urls(spark, sf001).count() > 0
    assert first.select("id").distinct().count() == first.count()
    # Run again over its own output: listing pages unchanged, so nothing is added.
    for t in ["index_pages"]:
        read_table(spark, sf001, t).write.parquet(f"{scratch_dir}/a/{t}.parquet")
    second = crawl_jobs.crawl_index(spark, f"{scratch_dir}/a", out_dir=f"{scratch_dir}/b")
    assert second.count() == first.count()


def test_hydration_fills_only_shells_and_rerun_changes_nothing(spark, sf001, scratch_dir):
    before = read_table(spark, sf001, "postings")
    after = crawl_jobs.hydrate_details(spark, sf001, out_dir=f"{scratch_dir}/h")
    assert after.count() == before.count()
    joined = before.alias("b").join(after.alias("a"), "id")
    changed_hydrated = joined.where(
        (F.col("b.body") != "") & (F.col("a.body") != F.col("b.body")))
    assert changed_hydrated.count() == 0
    filled = joined.where(((F.col("b.body") == "") | F.col("b.body").isNull())
                          & (F.col("a.body") != ""))
    assert filled.count() > 0
    assert filled.where(F.md5("a.body") != F.col("a.content_hash")).count() == 0
    for t in ["fetch_log", "detail_pages"]:
        read_table(spark, sf001, t).write.parquet(f"{scratch_dir}/h/{t}.parquet")
    again = crawl_jobs.hydrate_details(spark, f"{scratch_dir}/h", out_dir=f"{scratch_dir}/h2")
    assert rows_of(again) == rows_of(after)


def test_hydrate_postings_rows_are_unique_and_titled(spark, sf001):
    rows = crawl_jobs.hydrate_postings(spark, sf001)
    assert rows.select("id").distinct().count() == rows.count()
    titles = rows.select("title").collect()
    assert all(t.title and len(t.title.strip()) >= 3 for t in titles)


def test_page_jobs_run_one_row_per_page(spark, sf001):
    n = read_table(spark, sf001, "detail_pages").count()
    for job in [page_jobs.page_title, page_jobs.page_main_text, page_jobs.clean_text,
                page_jobs.page_company, page_jobs.page_location, page_jobs.page_registry_id,
                page_jobs.flag_blocked_pages]:
        df = job(spark, sf001)
        assert df.count() == n
        assert df.select("page_id").distinct().count() == n


def test_clean_text_has_single_spaces(spark, sf001):
    df = page_jobs.clean_text(spark, sf001).where(F.col("text").isNotNull())
    bad = df.where(F.col("text").contains("  ") | F.col("text").startswith(" ")
                   | F.col("text").endswith(" ") | F.col("text").contains("<script"))
    assert bad.count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_link_counts_equal_a_page_by_page_crawl(spark, request, folder):
    """Registering URLs page by page in fetch order gives the same counts."""
    tables_dir = request.getfixturevalue(folder)
    got = {r.page_id: (r.found, r.new, r.known)
           for r in crawl_jobs.link_counts(spark, tables_dir).collect()}
    seen = {r.url for r in read_table(spark, tables_dir, "postings").select("url").collect()}
    pages_ = sorted(read_table(spark, tables_dir, "index_pages").collect(),
                    key=lambda r: (r.fetched_at, r.page_id))
    expected = {}
    suffix = "/lisaa_suosikkeihin"
    for r in pages_:
        p = _Links()
        p.feed(r.html)
        p.close()
        keep = [crawl.ORIGIN + h for h in p.hrefs if h.startswith(tuple(crawl.POSTING_PREFIXES))]
        if not keep:
            continue
        new = 0
        for u in keep:
            canon = u[:-len(suffix)] if u.endswith(suffix) else u
            if canon not in seen:
                new += 1
                seen.add(canon)
        expected[r.page_id] = (len(keep), new, len(keep) - new)
    assert got == expected


@pytest.mark.parametrize("html", [
    # Made-up malformed pages for the test.
    "<h1>A</h1><![if x]><p>B",
    "<p>x<!DOCTYPE",
    "<div><script>never closed",
    "<h1>T<",
    "<![CDATA[x]]><p>y</p>",
    '<a href="/tyopaikat/tyo/1">x</a><!--',
    "<p>" * 3000 + "deep",
])
def test_malformed_pages_parse_without_failing(html):
    facts = page_facts_of(html, list(FACTS))
    assert facts is not None and isinstance(facts["main_text"], str)


def test_facts_grow_with_the_page_and_not_with_its_depth():
    text = "Acme Oy in Turku. " * 1000
    flat = page_facts_of(f"<div>{text}</div>", pages.COMPANY_FACTS)
    deep = page_facts_of("<div>a" * 500 + text + "</div>" * 500, pages.COMPANY_FACTS)
    assert len(repr(deep)) < len(repr(flat)) + 500 * 50


def test_a_page_record_holds_only_the_facts_asked_for(spark):
    html = spark.createDataFrame([("<h1>T</h1><a href='/x'>y</a>",)], "html string")
    assert rows_of(pages.page_facts(html, ["links"]).select("facts.*")) == [(("/x",),)]


def _shuffled_columns(df) -> list[str]:
    """Output of every exchange in the plan, broadcasts left out."""
    text = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return [part for part in text.split("\n\n") if re.match(r"\(\d+\) Exchange", part.strip())]


@pytest.mark.parametrize("broadcast_pages", [0, 10**6])
def test_hydration_shuffles_no_html(spark, sf001, broadcast_pages):
    pages = read_table(spark, sf001, "detail_pages")
    keys = crawl.shells_by_canon(read_table(spark, sf001, "postings")).select("canon").distinct()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As if every table were too large to be broadcast without being asked for.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fields = crawl.latest_fields(pages, keys, broadcast_pages)
        exchanges = _shuffled_columns(fields)
        assert exchanges and not any("html" in e for e in exchanges)
        got = rows_of(fields)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert got == rows_of(crawl.latest_fields(pages, keys))
