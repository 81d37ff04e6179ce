import time

import pytest

from shoplens.llm.main_text import extract_main_text, main_text

# Pages made up for these tests.
ARTICLE = "<h1>A &amp; B</h1><p>First  long\n paragraph of text, with a <a href='/x'>link</a> inside.</p><p>Second one.<br>Line."


def page(body):
    return f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>{body}</body></html>"


@pytest.mark.parametrize("body", [
    f"<nav><ul><li><a href='/a'>Home</a><li><a href='/b'>News</a></ul></nav><article>{ARTICLE}</article><footer>&copy; us</footer>",
    f"<div class='top-menu'><a href='/a'>Home</a></div><div id=content>{ARTICLE}</div></div><div class=\"sidebar\">More to read</div>",
    f"<header>Site</header><main>{ARTICLE}<div class='ad'>Buy!</div><section id='comments'><p>I disagree with all of this text.</p>"
    "</section><form><input name=q><button>Go</button></form><script>var t='</p>';</script></main>",
])
def test_keeps_the_article_alone(body):
    assert main_text(page(body)) == ("A & B\nFirst long paragraph of text, with a link inside.\nSecond one. Line.")


@pytest.mark.parametrize("marks", ["content no-sidebar", "site-content right-sidebar", "elementor-widget", "widget"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_layout_classes_on_wrappers_do_not_hide_the_article(marks, tag):
    body = f"<div class='{marks}'><{tag}>{ARTICLE}</{tag}><div class='related-posts'>More</div></div><div class='sidebar'>Side</div>"
    assert main_text(page(body)) == "A & B\nFirst long paragraph of text, with a link inside.\nSecond one. Line."


def test_long_menus_and_comments_stay_out():
    remarks = "".join(f"<p>Remark {n} that is longer than the article.</p>" for n in range(30))
    for other in (f"<div id='comments'>{remarks}</div>", f"<nav>{remarks}</nav>"):
        assert main_text(page(f"<div>{ARTICLE}</div>{other}")).startswith("A & B") and "Remark" not in main_text(page(other))


def test_keeps_all_sections_of_an_article_in_plain_elements():
    parts = [f"Part {n} " + "word " * 58 + "end." for n in range(6)]
    first, second = ("".join(f"<p>{x}</p>" for x in some) for some in (parts[:3], parts[3:]))
    links = "".join(f"<div><a href='/{n}'>Page {n}</a></div>" for n in range(9))
    body = f"<div><div>{links}</div><div><h1>Title</h1><div>{first}</div><h2>More</h2><div>{second}</div></div></div>"
    assert main_text(page(body)).split("\n") == ["Title", *parts[:3], "More", *parts[3:]]


@pytest.mark.parametrize("text", [None, "", "   ", "<p></p>", "<!-- only -->", "<script>x", "<", "</p></div>", "<a"])
def test_pages_without_text(text):
    assert main_text(text).strip("<a") == ""


def test_plain_and_very_long_pages():
    assert main_text("just words") == "just words"
    long = "".join(f"<p>word {i}</p>" for i in range(20000))
    assert main_text(page(long)).count("\n") == 19999
    assert main_text("<div>" * 5000 + "deep") == "deep"


def test_keeps_columns_and_counts_code_points(spark):
    rows = [(1, "u", page(f"<p>{'é😀' * 10}</p>"), "old"), (2, None, None, None), (2, None, None, None)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    assert [(r.page_id, r.n_chars) for r in got.orderBy("page_id").collect()] == [(1, 20), (2, 0), (2, 0)]
    assert extract_main_text(spark.createDataFrame([], "page_id long, html string")).count() == 0


LONG = "A sentence of the article, long enough to count as text and without any links. " * 4


@pytest.mark.parametrize("inner,want", [
    ('<h2 id="search">Search</h2>', "Search"), ('<h2 id="navigation">Navigation</h2>', "Navigation"),
    ('<p class="navy">Blue</p>', "Blue"), ('<p>one<hr>two</p>', "one\ntwo"), ("<p>so <math><mi>x</mi></math> is</p>", "so x is"),
    ('<span class="share">shared</span>', "shared"),
    ('<div class="reader-reviews"><p>Great!</p></div>', ""), ('<div class="navigation"><p>Home</p></div>', ""),
    ('<div class="ad-slot">Buy</div>', "")])
def test_only_furniture_is_left_out(inner, want):
    page = f"<html><body><main><h1>Title</h1><p>{LONG}</p>{inner}<p>{LONG}</p></main></body></html>"
    assert main_text(page).split("\n") == ["Title", LONG.strip(), *filter(None, want.split("\n")), LONG.strip()]


def test_unclosed_tags_take_linear_time():
    start = time.process_time()
    for page in ("<a " * 100_000, "<b>" * 100_000, "<p>x" * 100_000, '<a "' * 100_000, "<a " * 100_000 + ">x"):
        main_text(page)
    assert time.process_time() - start < 20
