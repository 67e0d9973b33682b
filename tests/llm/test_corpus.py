"""Language, quality, benchmark, licence, mixing and page operators."""

from __future__ import annotations

import hashlib
import random
import re
import time
from html import unescape

import pytest
from conftest import data_root
from pyspark.sql import functions as F

from jobmarket.llm import decontamination, html_text, language_id, licenses, mixing, quality, queries

DOCS = "doc_id long, text string, lang string, source string, epochs string, row int"


def test_held_out_languages_are_recognised(spark, sf001):
    docs = queries.read(spark, sf001, "documents")
    found = queries.document_languages(spark, sf001).join(docs, "doc_id").where(
        "held_out and lang is not null and length(text) > 50")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_of_odd_texts(spark):
    # Made-up training texts in two invented languages.
    rng = random.Random(4)
    texts = [(i, " ".join(rng.choice(w) for _ in range(80)), lang, "s", None, 0)
             for i in range(40)
             for lang, w in [(("xx", ["lorem", "ipsum", "dolor"]), ("yy", ["kattok", "wuzzy", "jakko"]))[i % 2]]]
    model = language_id.fit_languages(spark.createDataFrame(texts, DOCS))
    odd = spark.createDataFrame(
        [(0, None), (1, ""), (2, "12 !! 34"), (3, "ipsum"), (4, "wuzzy " * 50_000), (5, "龍鳥魚" * 50)],
        "doc_id long, text string")
    rows = {r.doc_id: r.found for r in odd.select(
        "doc_id", language_id.identify(model, F.col("text")).alias("found")).collect()}
    assert [rows[i].lang for i in range(5)] == ["und", "und", "und", "xx", "yy"]
    assert [rows[i].rejected for i in range(6)] == [True, True, True, False, False, True]
    assert all(0 <= r.score <= 1 for r in rows.values())
    nothing = language_id.fit_languages(spark.createDataFrame([], DOCS))
    assert odd.select(language_id.identify(nothing, F.col("text")).alias("f")).where(
        "f.lang = 'und' and f.rejected").count() == 6


@pytest.mark.parametrize("unknown", ["es", "de"])
def test_texts_in_unknown_languages_are_rejected_and_others_stay(spark, sf001, unknown):
    docs = queries.read(spark, sf001, "documents").where("length(text) > 100")
    held = queries.held_out(F.col("doc_id"))
    model = language_id.fit_languages(docs.where(~held & (F.col("lang") != unknown)))
    rejected = {r.foreign: r.share for r in docs.where(held | (F.col("lang") == unknown)).select(
        (F.col("lang") == unknown).alias("foreign"),
        language_id.identify(model, F.col("text")).alias("found"),
    ).groupBy("foreign").agg(F.avg(F.col("found.rejected").cast("int")).alias("share")).collect()}
    assert rejected[True] > 0.9 and rejected[False] < 0.01, rejected


def brute_overlap(docs, items):
    def tokens(text):
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)

    out = {}
    for doc_id, text in docs:
        found, hit, names = tokens(text), set(), set()
        for name, item in items:
            w = tokens(item)
            size = min(len(w), 13)
            windows = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if w else set()
            for p in range(len(found) - size + 1):
                if w and tuple(found[p:p + size]) in windows:
                    hit.update(range(p, p + size))
                    names.add(str(name))
        out[doc_id] = (len(found), len(hit), sorted(names))
    return out


def test_overlap_of_stored_documents(spark):
    tables = f"{data_root()}/sf0.001"
    docs, items = queries.read(spark, tables, "documents"), queries.read(spark, tables, "benchmark")
    expected = brute_overlap(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    for row in queries.benchmark_overlap(spark, tables).collect():
        n_words, n_hit, names = expected[row.doc_id]
        assert (row.n_words, row.n_hit, row.n_items) == (n_words, n_hit, len(names))
        assert row.items_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest()
        assert row.contaminated == (n_hit > 0 and 20 * n_hit >= n_words)
    assert decontamination.mark_contaminated(docs.where("false"), items).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 20, 100])
def test_benchmark_overlap_matches_brute_force(spark, block_bytes):
    rng = random.Random(8)
    pool = [f"w{i}" for i in range(40)]
    passage = [rng.choice(pool) for _ in range(40)]
    items = [(1, " ".join(passage)), (2, "Short item"), (3, None), (4, "..."), (10, "w1 w2"),
             (11, " ".join(passage[5:25]))]
    docs = [(0, None), (1, ""), (2, "a short  ITEM, really"), (3, " ".join(passage[3:20])),
            (4, " ".join([rng.choice(pool) for _ in range(400)] + passage[:13])),
            (5, " ".join(passage[:12])), (6, " ".join(passage * 30)), (7, "W1-w2 w1 w1 w2")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    blocks = decontamination.benchmark_blocks(benchmark, block_bytes=block_bytes)
    assert (len(blocks) > 1) == (block_bytes == 100)
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    columns = decontamination.summarise_matches(F.col("m"))
    rows = frame.select("doc_id", decontamination.match_benchmark(F.col("text"), blocks).alias("m")).select(
        "doc_id", *[c.alias(n) for n, c in columns.items()]).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == brute_overlap(docs, items)
    longest = {r.doc_id: r.longest_match for r in rows}
    assert longest[3] == 17 and longest[0] == 0 and longest[2] == 2
    starts = {r.doc_id: r.longest_match_at for r in rows}
    assert starts[3] == 0 and starts[0] is None and starts[2] == 1
    clean = decontamination.drop_contaminated(frame, benchmark)
    assert clean.columns == ["doc_id", "text"]
    assert {r.doc_id for r in clean.collect()} == {
        r.doc_id for r in rows if not r.n_hit or 20 * r.n_hit < r.n_words}
    no_items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.mark_contaminated(frame, no_items).where("n_hit > 0").count() == 0


def test_quality_weights_rank_held_out_labels(spark, sf001):
    docs, labels = (queries.read(spark, sf001, t) for t in ("documents", "labels"))
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    sample = quality.resample_by_quality(docs, labels.where(half & (F.col("quality") == 1)), 0.8)
    scored = sample.join(labels.where(~half), "doc_id").toPandas()
    good = scored[scored.quality == 1].log_weight.to_numpy()
    bad = scored[scored.quality == 0].log_weight.to_numpy()
    assert (good[:, None] > bad[None, :]).mean() > 0.85


def test_quality_sample_has_exactly_its_share(spark, monkeypatch):
    rows = [(i % 90, f"word{i % 7} and more") for i in range(200)] + [(None, None), (None, ""), (500, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    trusted = spark.createDataFrame([(3,), (None,)], "doc_id long")
    monkeypatch.setattr(quality, "_SORTED_ROWS", 5)
    for share in (0.0, 0.31, 1.0):
        marked = quality.resample_by_quality(docs, trusted, share).collect()
        chosen = [r.sampling_key for r in marked if r.selected]
        rest = [r.sampling_key for r in marked if not r.selected]
        assert len(marked) == 203 and len(chosen) == round(share * 203)
        assert not chosen or not rest or min(chosen) >= max(rest)
    assert quality.resample_by_quality(docs.limit(0), trusted, 0.5).count() == 0


def test_budgets_pass_shortages_to_siblings_first(spark):
    leaves = spark.createDataFrame(
        [("a", "en", "s1", 100), ("a", "en", "s2", 1000), ("a", "de", "s1", 1000), ("b", "en", "s1", 5000)],
        "domain string, lang string, source string, tokens long")
    found = {tuple(r[:3]): r.budget for r in mixing.leaf_budgets(
        leaves, {"a": 1.0, "b": 1.0}, 1600 / 7100, 1.0).collect()}
    # a and b get 800 each, a's languages 400 each; s1 has only 100 for its 200.
    assert found == pytest.approx({("a", "en", "s1"): 100, ("a", "en", "s2"): 300,
                                   ("a", "de", "s1"): 400, ("b", "en", "s1"): 800})
    full = {tuple(r[:3]): r.budget for r in mixing.leaf_budgets(leaves, {}, 6000 / 7100, 1.0).collect()}
    assert full[("b", "en", "s1")] == pytest.approx(3900) and full[("a", "en", "s2")] == pytest.approx(1000)


def test_mix_meets_its_budget(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLOT_DOCS", 50)
    rows = [(i, "tok " * (i % 9 + 1), ["en", "de", None][i % 3], f"s{i % 2}", "old", 1) for i in range(900)]
    rows += [(None, "a b", "en", "s0", "old", 1), (1000, None, "en", "s0", "old", 1), (1001, " ", "en", None, "old", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mixing.mix_sources(docs, F.lit("web"), {"web/en": 2.0}, budget_share=0.6)
    assert sorted(mixed.columns) == sorted(docs.columns)
    tokens = mixing.count_tokens(F.col("text"))
    total = docs.agg(F.sum(tokens)).first()[0]
    got = {r.lang: r.n for r in mixed.groupBy("lang").agg(F.sum(tokens * F.col("epochs")).alias("n")).collect()}
    assert sum(got.values()) == pytest.approx(0.6 * total, abs=30)
    assert got["en"] == pytest.approx(2 * got["de"], abs=30)
    assert mixing.mix_sources(docs.limit(0), F.lit("web"), {}).count() == 0


def shared_out(budget, nodes):
    """Budget of each of ``nodes(name: (weight, capacity))``, poured in until it is used."""
    given = {name: 0.0 for name in nodes}
    while budget > 1e-9:
        hungry = {n: w for n, (w, capacity) in nodes.items() if w and given[n] < capacity - 1e-9}
        if not hungry:
            break
        step = min([budget / sum(hungry.values()), *[(nodes[n][1] - given[n]) / w for n, w in hungry.items()]])
        for n, w in hungry.items():
            given[n] += step * w
            budget -= step * w
    return given


def test_mix_matches_budgets_poured_by_hand(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLOT_DOCS", 20)
    rng = random.Random(4)
    # Half of the documents have no id.
    rows = [(i if i % 2 else None, " ".join(f"w{rng.random()}" for _ in range(rng.randrange(1, 12))),
             rng.choice(["en", "en", "de"]), rng.choice(["s0", "s0", "s0", "s1"]), "", 1) for i in range(3000)]
    docs = spark.createDataFrame(rows, DOCS)
    weights = {"s0": 1.0, "s1": 4.0, "s1/en": 3.0}
    mixed = mixing.mix_sources(docs, F.col("source"), weights, budget_share=0.7, max_epochs=1.5)
    size = {}
    for _, text, lang, source, _, _ in rows:
        size[source, lang] = size.get((source, lang), 0) + len(text.split())
    domains = {s: (weights[s], 1.5 * sum(n for (of, _), n in size.items() if of == s)) for s in ("s0", "s1")}
    budgets = {}
    for s, budget in shared_out(0.7 * sum(size.values()), domains).items():
        leaves = {l: (weights.get(f"{s}/{l}", 1.0), 1.5 * size[s, l]) for l in ("en", "de")}
        budgets |= {(s, l): b for l, b in shared_out(budget, leaves).items()}
    got = mixed.groupBy("source", "lang").agg(
        F.sum(mixing.count_tokens(F.col("text")) * F.col("epochs")).alias("n")).collect()
    assert {(r.source, r.lang): r.n for r in got} == {k: pytest.approx(b, abs=12) for k, b in budgets.items()}


def test_rows_without_ids_are_sampled_one_by_one(spark):
    # Made-up texts that are equally good: with one noise for all, all or none would go.
    docs = spark.createDataFrame([(None, f"same words {i}") for i in range(400)], "doc_id long, text string")
    chosen = quality.resample_by_quality(docs, docs.select("doc_id"), 0.5)
    assert chosen.where("selected").count() == 200
    assert chosen.select("sampling_key").distinct().count() > 390


def test_inherited_licenses_match_a_walk_up_the_tree(spark):
    rng = random.Random(6)
    notices = {"MIT": "Released under the MIT License.", "Apache-2.0": "Licensed under the Apache License, Version 2.0."}
    folders = {"/".join(rng.choice("abc") for _ in range(rng.randrange(6))) for _ in range(60)}
    granted = {f: rng.choice(sorted(notices)) for f in folders if rng.random() < 0.3}
    files = [(f"{f}/LICENSE".lstrip("/"), notices[name]) for f, name in granted.items()]
    files += [(f"{f}/{i}.txt".lstrip("/"), "text") for f in sorted(folders) for i in range(2)]
    docs = spark.createDataFrame(files, "path string, text string").withColumn("doc_id", F.lit(1))

    def walk(folder):
        while folder not in granted and folder:
            folder = folder.rpartition("/")[0]
        return (granted[folder], folder) if folder in granted else (None, None)

    found = {r.path: (r.license, r.folder) for r in licenses.scan_licenses(docs, "doc_id").collect()}
    assert len(found) == len(files) and all(
        found[path] == walk(path.rpartition("/")[0]) for path, text in files if text == "text")


def test_licenses_come_from_the_file_or_the_nearest_folder(spark):
    files = [
        (1, "a/LICENSE", "Released under the MIT License.\nCopyright"), (2, "a/b/c/x.txt", "plain text"),
        (3, "a/b/LICENSE.md", "Licensed under the Apache License, Version 2.0."), (4, "a/x.txt", None),
        (5, "a/b/y.py", "# Licensed under CC BY-NC 4.0.\ncode"), (6, "z/x.txt", "our licence talk is long"),
        (7, None, "text"), (8, "top.txt", ""), (8, "top.txt", ""), (9, "ab/x.txt", "text"),
    ]
    docs = spark.createDataFrame(files, "doc_id long, path string, text string")
    found = {r.doc_id: (r.license, r.origin, r.folder) for r in licenses.scan_licenses(docs, "doc_id").collect()}
    assert found == {
        1: ("MIT", "own", None), 2: ("Apache-2.0", "folder", "a/b"), 3: ("Apache-2.0", "own", None),
        4: ("MIT", "folder", "a"), 5: ("CC-BY-NC-4.0", "own", None), 6: (None, None, None),
        7: (None, None, None), 8: (None, None, None), 9: (None, None, None),
    }
    root = docs.unionByName(spark.createDataFrame([(20, "COPYING", "Released under the MIT License.")], docs.schema))
    assert licenses.scan_licenses(root, "doc_id").where("license is null").count() == 1
    assert licenses.scan_licenses(docs.limit(0), "doc_id").count() == 0


GPL_HEADER = """ * Frob, a tool (made up for this test).
 * Copyright (C) 2020 A. Person
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version {} of the License, or
 * (at your option) any later version.
 */
int main(void) {{ return 0; }}
"""
MPL_HEADER = """# This Source Code Form is subject to the terms of the Mozilla Public
# License, v. 2.0. If a copy of the MPL was not distributed with this
# file, You can obtain one at https://mozilla.org/MPL/2.0/.
import os
"""


def test_wrapped_headers_and_untitled_licence_texts_are_found(spark):
    texts = {name: versions[0] for name, versions in licenses.license_texts().items()}
    untitled = texts["BSD-3-Clause"].replace("The Regents of the University of California", "2020 A. Person")
    assert "licen" not in untitled.lower()
    files = [
        ("GPL-2.0", "a/x.c", "/*\n" + GPL_HEADER.format(2)), ("GPL-3.0", "a/y.c", "/*\n" + GPL_HEADER.format(3)),
        ("MPL-2.0", "a/z.py", MPL_HEADER), ("BSD-3-Clause", "b/LICENSE", untitled),
        ("BSD-3-Clause", "b/c/d.py", "import os"),
        (None, "e/f.txt", "Permission to enter was given.\nThe redistribution of land went on for years."),
        *((name, f"full/{name}/COPYING", text) for name, text in texts.items()),
    ]
    docs = spark.createDataFrame([(i, *f[1:]) for i, f in enumerate(files)], "doc_id long, path string, text string")
    found = {r.path: r.license for r in licenses.scan_licenses(docs, "doc_id").collect()}
    assert found == {path: name for name, path, _ in files}


ARTICLE = """<html><head><title>Site</title><style>p{}</style></head><body class="has-sidebar">
<header><h1>Site name</h1></header><nav><a href=/>Home</a></nav><div id="cookie-notice">We use cookies, always.</div>
<div class="page"><h2>Headline</h2><div class="text"><p>Short.<p>One &amp; two,&nbsp;with <a href="x>y">a link</a><br>and
 more   text; the paragraph goes on for a while.</p><div class="ad">Buy now, it is cheap!</div><form>Name <input></form>
<script>var t = "</p><p>no";</script><!-- <p>hidden</p> --><ul><li>first<li>second</ul></div></div>
<div class="comments"><p>Great article, I liked it very much, thanks.</p></div><aside><p>Side.</p></aside>
<footer>&copy; Site</footer></body>"""


def test_main_text_of_a_page(spark):
    assert html_text.main_text(ARTICLE) == "\n".join([
        "Headline", "Short.", "One & two, with a link and more text; the paragraph goes on for a while.",
        "first", "second"])
    pages = spark.createDataFrame(
        [(1, ARTICLE), (2, None), (3, ""), (4, "no markup &lt;b&gt;"), (5, "<p>open <b>end"), (6, "<!-- open")],
        "page_id long, html string")
    rows = {r.page_id: r.text for r in pages.select(
        "page_id", html_text.extract_main_text(F.col("html")).alias("text")).collect()}
    assert [rows[i] for i in range(2, 7)] == ["", "", "no markup <b>", "open end", ""]


@pytest.mark.parametrize("name", ["content no-sidebar", "with-sidebar", "elementor-widget"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_names_do_not_discard_the_article(name, tag):
    text = "The first sentence is long, and the second one, which follows, is longer. " * 3
    page = (f'<body><div class="menu">Home</div><div class="{name}"><{tag}><p>{text}</p><p>{text}</p></{tag}>'
            f'<div class="sidebar">Other news</div></div><div class="comments"><p>{text * 3}</p></div></body>')
    short = page.replace(text * 3, "Nice.")
    assert html_text.main_text(short) == "\n".join([text.strip()] * 2)
    if tag == "article":
        assert html_text.main_text(page) == "\n".join([text.strip()] * 2)


PROSE = "The first sentence is long, and the second one, which follows, is longer still. " * 3
MENU = "".join(f'<div class="x1"><a href="/{i}">Topic {i}</a></div>' for i in range(8))


def test_ratios_find_the_article_without_telling_names(monkeypatch):
    # Made-up page whose tags and classes say nothing about their content.
    page = (f'<body><div class="a1">{MENU}<div class="k2">Free trial now</div></div><div class="b7">'
            f'<div class="h1x"><h2>Headline</h2></div><div class="t">{PROSE}</div><div class="t">{PROSE}</div>'
            f'<ul><li>Short item</ul><div class="t">{PROSE}</div></div><div class="z">{MENU}</div></body>')
    text = PROSE.strip()
    assert html_text.main_text(page) == "\n".join(["Headline", text, text, "Short item", text])
    monkeypatch.setattr(html_text, "content_paths", lambda p: {e.path for e in p.elements})
    assert "Topic 1" in html_text.main_text(page) and "Free trial" in html_text.main_text(page)


def test_what_belongs_to_an_article():
    text = PROSE.strip()
    # Made-up pages: a name that only resembles a list of links, a stray quote in a
    # tag, and comments as long as the article under a name of their own.
    assert html_text.main_text(
        f'<article><p>{PROSE}</p><section class="related-work"><h2>Others</h2><p>Few.</p></section></article>'
    ) == "\n".join([text, "Others", "Few."])
    assert html_text.main_text(f'<body><p title="5" tall">{PROSE}</p><p>1 < 2</p></body>') == f"{text}\n1 < 2"
    assert html_text.main_text(
        f'<article><p>{PROSE}</p></article><section class="zone4"><p>{PROSE}</p></section>') == text
    assert html_text.main_text(
        f'<div><p>{PROSE}</p></div><section class="user-feedback"><p>{PROSE * 2}</p></section>') == text


@pytest.mark.parametrize("broken", [
    "<div>x", "<div><p>x", "<a ", "<ul><li>x", "<x-y><li>a", "<section>t</b></p></i>", '<a b=">"', "<!-- ",
    "<span class=ad>t</b>", '<b c="'])
def test_deep_and_broken_pages_take_linear_time(broken):
    def seconds(n):
        start = time.process_time()
        html_text.main_text(broken * n)
        return time.process_time() - start

    # Quadratic time would grow sixteenfold.
    assert seconds(20_000) < 8 * max(seconds(5_000), 0.05)


def test_articles_of_stored_pages_are_whole(spark, sf001):
    stored = {r.page_id: r.html for r in queries.read(spark, sf001, "pages").collect()}
    for row in queries.page_articles(spark, sf001).collect():
        inside = re.search("<article>(.*)</article>", stored[row.page_id], re.DOTALL)[1]
        plain = "".join(unescape(re.sub("<[^>]*>", " ", inside)).split())
        assert "".join(row.text.split()) == plain and row.n_chars == len(row.text)
