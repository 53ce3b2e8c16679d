"""Main text of made-up pages in several layouts, and the minimum cut against trying all labellings."""

import itertools
import random

import pytest

from spokestat.llm.html_extraction import extract_text, main_text, minimum_cut

LONG = "The quick survey of the harbour took nine days. Nobody had expected the tide to matter, yet it did."
MORE = "Later reports agree with it in every detail. They were written by people who never met."
REMARK = "I was there in May and saw none of this. Great read anyway, thanks for writing it up so clearly!"

PAGES = {
    "semantic": f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>
        <header><h1>The Site</h1><p>News that you can read every single day.</p></header>
        <nav><ul><li><a href=/>Home</a><li><a href=/b>Sport</a></ul></nav>
        <article><h1>Head &amp; line</h1><p>{LONG}<p>So.<div class="ad">{MORE}</div><p>{MORE}</p>
        <section id="comments"><h2>2 comments</h2><div class="text"><p>{REMARK}</p></div></section></article>
        <aside><p>{REMARK}</p></aside><footer>&copy; 2020 The Site</footer></body></html>""",
    "named": f"""<body class="has-sidebar"><div id="page" class="with-menu"><div class="cookie-notice"><p>{REMARK}</p></div>
        <div class="siteHeader">The Site. All the news.</div><div class="main-content"><h2>Head &#38; line</h2>
        <p>{LONG}</p><p>So.</p><form action=/s><label>Your address</label><p>{REMARK}</p><button>Send</button></form>
        <p>{MORE}</p></div><div class=sidebar><div class=text>{REMARK}</div></div>
        <ul class="comment-list"><li class="comment"><article><p>{REMARK}</p></article></ul></div>""",
    "unnamed": f"""<table><tr><td><a href=/>Home</a><td><a href=/b>Sport</a></table><script>var t = "</p>";</script>
        <div><h2>Head &amp line</h2><p>{LONG}</p><p>So.</p><p>{MORE}</p></div><div>Copyright © The Site</div>
        <div><a href=/x>More of this</a></div>""",
}


@pytest.mark.parametrize("layout", PAGES)
def test_only_the_article_is_kept(layout):
    assert main_text(PAGES[layout]) == f"Head & line\n\n{LONG}\n\nSo.\n\n{MORE}"


def test_white_space_references_and_broken_markup():
    page = "<article><p>a\n  b<br>c &lt;b&gt; &euro;&#x41;&nbsp;d <b>bo<i>ld</b> 1 < 2 &amp</p><!-- x --><p>cut <a href='unfinished"
    assert main_text(page) == "a b c <b> €A d bold 1 < 2 &\n\ncut"


def test_minimum_cut_is_the_cheapest_labelling():
    chance = random.Random(3)
    for _ in range(200):
        count = chance.randint(1, 8)
        evidence = [chance.randint(-9, 9) for _ in range(count)]
        edges = [(a, b, chance.randint(0, 6)) for a, b in itertools.combinations(range(count), 2) if chance.random() < 0.4]

        def cost(content):
            wrong = sum(abs(e) for e, kept in zip(evidence, content) if kept != (e > 0))
            return wrong + sum(w for a, b, w in edges if content[a] != content[b])

        assert cost(minimum_cut(evidence, edges)) == min(map(cost, itertools.product([False, True], repeat=count)))


def test_odd_rows_give_empty_texts_and_other_columns_stay(spark):
    rows = [(1, None, "old", 5), (2, "", "old", 5), (3, "<nav>x</nav>", None, None), (4, PAGES["named"], "old", 5),
            (4, PAGES["named"], "old", 5), (5, "<article>" + "<p>word word.</p>" * 20_000, "old", 5)]
    pages = spark.createDataFrame(rows, "page_id int, html string, text string, n_chars int")
    found = {r["page_id"]: r for r in extract_text(pages).collect()}
    assert [found[i]["text"] for i in (1, 2, 3)] == ["", "", ""]
    assert found[4]["text"].startswith("Head") and found[4]["n_chars"] == 5
    assert found[5]["text"].count("word word.") == 20_000
    assert extract_text(pages.limit(0)).collect() == []
