"""Article text of made-up pages."""

from __future__ import annotations

import random

from souk.llm import queries
from souk.llm.page_text import article_lines, page_texts, read_pages, wrappers

SCHEMA = "page_id long, url string, html string, lines string"


def texts(spark, rows: list[tuple]) -> dict:
    read = read_pages(spark.createDataFrame(rows, SCHEMA))
    return {r.page_id: r.text for r in page_texts(read, wrappers(read)).collect()}


def _article(k: int, words: int = 60) -> str:
    pick = random.Random(k)
    return " ".join(pick.choices(["stone", "river", "cloud", "lamp", "hill", "boat", "rain", f"n{k}"], k=words))


def test_article_text_without_clutter(spark):
    marked = (
        "<html><head><title>T</title><style>p{{}}</style></head><body><nav><a>Home</a></nav><div class='ad'>Buy</div>"
        "<article><h1>Title {0}</h1><p>One &amp; <b>tw</b>o<br>three<p>four<!-- no --></article>"
        "<div id=comments>Nice {0}</div><footer>F</footer>"
    )
    plain = "<body><div class=menu>M</div><div class='post-{0}'><p>Long text number {0}</p></div><script>x('<p>')</script></body>"
    rows = [(k, f"http://a.example/{k}", marked.format(k), "x") for k in range(4)]
    rows += [(10 + k, f"https://B.example/{k}", plain.format(k), "x") for k in range(3)]
    rows += [(20, None, plain.format(9), None), (21, "http://a.example/n", None, None), (None, "http://a.example/e", "", None), (22, "odd", "a < b", None)]
    found = texts(spark, rows)
    assert [found[k] for k in range(4)] == [f"Title {k} One & two three four" for k in range(4)]
    assert [found[10 + k] for k in range(3)] == [f"Long text number {k}" for k in range(3)]
    assert (found[20], found[21], found[None], found[22]) == ("Long text number 9", "", "", "a < b")
    assert texts(spark, []) == {}


def test_names_that_tell_what_an_element_has_around_it():
    for page in (
        "<body><article class='post has-sidebar'><p>Long text</p></article></body>",
        "<body><main class='content no-comments'><p>Long text</p></main></body>",
        "<body class='sidebar-right'><div class='widget'><article>Long text</article></div></body>",
        "<body><header>Site name</header><div><p>Long text, and more of it</p></div></body>",
    ):
        assert " ".join(text for _, _, text in article_lines(page)[1]).startswith("Long text"), page


def test_clutter_within_an_article_and_below_many_elements():
    page = (
        "<article><p>One<p class='share'>Share this<p>two <span class=ad>Buy <span>now</span> here</span>three</p><p class=newsletter>Join</p>"
        "<ul><li>four<li>five</ul>" + "<div>" * 3000 + "<div class=ad>deep</div>six" + "</div>" * 3000 + "</b></i></article>"
    )
    assert [text for _, _, text in article_lines(page)[1]] == ["One", "two three", "four", "five", "six"]


def test_what_stands_on_every_page_of_a_template_is_no_article(spark):
    """Names are drawn at random, so only the alignment of pages tells notices from text."""
    first = "<body><div class=xq><p>Our shop</p></div><div class=zzk><h1>{0}</h1><p>We moved house</p><p>{1}</p></div></body>"
    # On the second template's pages the first one's article block is a teaser.
    second = "<body><div class=zzk><p>Teaser {0}</p></div><div class=kkv><p>{1}</p><p>{2}</p><p class=qy>Call us today</p></div></body>"
    rows = [(k, f"http://a.example/{k}", first.format(f"Head {k}", _article(k)), None) for k in range(9)]
    rows += [(20 + k, f"http://a.example/{k}", second.format(k, _article(k, 40), _article(-k - 1, 40)), None) for k in range(9)]
    found = texts(spark, rows + rows[:3])
    assert {k: found[k] for k in range(9)} == {k: f"Head {k} {_article(k)}" for k in range(9)}
    assert {k: found[20 + k] for k in range(9)} == {k: f"{_article(k, 40)} {_article(-k - 1, 40)}" for k in range(9)}
    known = wrappers(read_pages(spark.createDataFrame(rows, SCHEMA))).collect()
    assert {r.expression for r in known} == {"<h1>(#text) <p>(#text)+" if "h1" in r.expression else "<p>(#text)+ <p qy>" for r in known}


def test_copies_of_one_article_stay(spark):
    rows = [(k, f"http://a.example/{k}", f"<article><p>{_article(1)}</p><p>Copy {k}</p></article>", None) for k in range(12)]
    assert texts(spark, rows) == {k: f"{_article(1)} Copy {k}" for k in range(12)}


def test_the_query_counts_characters(spark, tmp_path):
    rows = [(1, "http://a.example/1", "<article>caf&eacute; \U0001f600</article>"), (2, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert {tuple(r) for r in queries.page_articles(spark, str(tmp_path)).collect()} == {(1, "http://a.example/1", "café \U0001f600", 6), (2, None, "", 0)}
