"""Main text of made-up pages, and the minimum cut against all labellings."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from chronomart.llm.html import main_text, minimum_cut, page_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>if (a<b) x="</p>"</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/a">Home</a></li></ul></nav>
<aside><p>A long sentence in the side bar that says nothing about the topic.</p></aside>
<article><h1>Head &amp; tail</h1><p>First   paragraph<br>of the article, <b>unclosed.<p>Short.</p>
<div class="ad-banner"><p>Buy a fine product today, it is very good and cheap.</p></div>
<section id="comments"><p>I liked this article very much, thank you for writing it.</p></section></article>
<div class="cookie-notice">We use cookies to make this site better for all of our visitors.</div>
<form><label>Mail</label><input></form><footer>&copy; Someone, all rights reserved.</footer></body></html>"""


def test_only_the_article_is_kept(spark):
    want = "Head & tail\n\nFirst paragraph of the article, unclosed.\n\nShort."
    assert main_text(PAGE) == want
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<"), (5, "<div><p"), (6, PAGE)], "page_id long, html string")
    got = {r.page_id: r.text for r in pages.select("page_id", page_text(F.col("html")).alias("text")).collect()}
    assert got[1] == got[6] == want and got[2] == got[3] == "" and len(got) == 6


def test_names_of_wrappers_and_anchors_do_not_cost_the_article():
    long = "A plain paragraph of the article with many words that tell the reader something. " * 4
    text = long.strip()
    related = '<div class="related"><article><p>Another story on this site that may be worth your time.</p></article></div>'
    assert main_text(f'<body class="has-sidebar"><article><p>{long}</p></article>{related}</body>') == text
    assert main_text(f'<body><div id="page" class="with-sidebar"><main><div class="nav-fixed"><div class="entry-content"><p>{long}</p></div></div></main>{related}</div></body>') == text
    page = f'<article><p>{long}</p><section id="legal-form"><h2 id="search">Search</h2><p>{long}</p></section><section id="comments"><p>I liked it very much.</p></section></article>'
    assert main_text(page) == f"{text}\n\nSearch\n\n{text}"


def test_cut_costs_no_more_than_any_labelling():
    rng = np.random.default_rng(9)
    for _ in range(150):
        n = int(rng.integers(1, 8))
        costs = rng.integers(-6, 7, n).tolist()
        edges = [(int(a), int(b), float(rng.integers(1, 6))) for a, b in rng.integers(0, n, (2 * n, 2)) if a != b]
        price = lambda side: sum(
            max(c, 0) if not s else max(-c, 0) for s, c in zip(side, costs)
        ) + sum(w for a, b, w in edges if side[a] != side[b])
        assert price(minimum_cut(costs, edges)) == min(map(price, product([True, False], repeat=n)))


SENTENCE = "This paragraph belongs to the article and says something of substance."


def test_formulas_unclosed_drawings_and_sections_named_after_subjects_stay():
    assert main_text(f"<article><p>{SENTENCE} <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>") == f"{SENTENCE} x=2 holds."
    assert main_text(f"<article><p>{SENTENCE}</p><svg><path d='x'><p>{SENTENCE}</p></article>") == f"{SENTENCE}\n\n{SENTENCE}"
    sections = "".join(f"<section class='{name}'><p>{SENTENCE}</p></section>" for name in ("legal-history", "search-results", "social-sciences"))
    unwanted = "<div class='ad-box'>Buy now</div><div class='search-box'>Find it</div><div class='share-links'>Tell a friend</div>"
    assert main_text(f"<article><p>{SENTENCE}</p>{sections}{unwanted}</article>") == "\n\n".join([SENTENCE] * 4)


def test_pages_without_an_article_element():
    assert main_text("<body><header>My site</header><p>One short text.</p><p>And another here.</p></body>") == "One short text.\n\nAnd another here."
    menu = "<ul><li><a href='/'>Home</a></li><li><a href='/x'>News</a></li></ul>"
    assert main_text(f"<body>{menu}<div><p>{SENTENCE}</p></div><footer>All rights reserved.</footer></body>") == SENTENCE
    assert main_text("Only text.") == "Only text."


def test_deeply_nested_pages_take_linear_time(spark):
    deep = "<article>" + f"<div><p>{SENTENCE}</p>" * 50_000
    pages = spark.createDataFrame([(deep, "x"), (None, "y")], "html string, text string")
    assert sorted(r[0] for r in pages.select(F.length(page_text(F.col("html")))).collect()) == [0, 50_000 * (len(SENTENCE) + 2) - 2]
    assert pages.limit(0).select(page_text(F.col("html"))).count() == 0
