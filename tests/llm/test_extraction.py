"""Main text extraction on pages made up for the test."""

import re
import time

import pytest

from tidewright.llm.extraction import extract_main_text, main_text

LONG = "A paragraph of the story that goes on for quite a while, as such paragraphs do, and then it ends."
MENU = "<ul>" + "".join(f'<li><a href="/{i}">Item {i}</a></li>' for i in range(8)) + "</ul>"


def test_marked_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p>";</script></head><body class="has-sidebar">
    <header><a href="/">Site</a></header><nav>{MENU}</nav><div id="cookie-notice">We use cookies.</div><div class="ad">Buy now</div>
    <main><article><header><h1>The &amp; title</h1></header><p>{LONG}<p>Sh<b>or</b>t.<br>Next&nbsp;line</p><div class="ads-box">Buy more</div>
    <ul><li>First point</li><li>Second point</li></ul>{MENU}<footer>By someone</footer></article>
    <section class="comments"><article><p>{LONG} says a reader</p></article></section></main>
    <aside>{LONG}</aside><form><p>Your mail</p><button>Go</button></form><footer>&copy; Site</footer></body></html>"""
    assert main_text(page) == f"The & title {LONG} Short. Next line First point Second point"


@pytest.mark.parametrize("wrap", ['<div class="c1">{}</div>', "<table><tr><td>{}</td></tr></table>", "<section>{}</section>"])
def test_unmarked_page_by_ratios(wrap):
    story = f"<h2>Title of the story</h2><p>{LONG}</p><p>Short one.</p><p>{LONG}</p><p>{LONG}</p>"
    page = f'<body><div class="x1">{MENU}</div>{wrap.format(story)}<div class="x2">{MENU}</div><div><a href="/">Home</a> | <a href="/b">Up</a></div></body>'
    assert main_text(page) == f"Title of the story {LONG} Short one. {LONG} {LONG}"


@pytest.mark.parametrize("page", [None, "", " \n", "<p></p>", "<nav>a</nav>", "<article></article><footer>x</footer>", f"<body>{MENU}</body>"])
def test_pages_without_content_are_empty(page):
    assert main_text(page) == ""


def test_plain_text_and_character_references():
    assert main_text("a &lt; b &#x41;&eacute; &unknown; < c") == "a < b Aé &unknown; < c"
    assert main_text("<p>one<p>two<!-- never closed <p>three") == "one two"


@pytest.mark.parametrize("part", ["<", "<!--", "<a ", "</", "<![if ", "&#", '<a b="', "<p x='>", "<b>", "<div>x", "</p>", "<script>", "<![x y>"])
def test_broken_markup_takes_linear_time(part):
    start = time.monotonic()
    main_text(part * 50_000)
    main_text(part * 50_000 + ">")
    assert time.monotonic() - start < 20


def test_one_row_per_page(spark):
    rows = [(1, "u", "<p>one two</p>", 5), (1, "u", "<p>one two</p>", 5), (2, None, None, 6), (None, "v", "x" * 300_000, 7)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = sorted(((r.page_id or 0, r.url or "", r.text, r.n_chars) for r in extract_main_text(pages, ["page_id", "url"]).collect()))
    assert got == [(0, "v", "x" * 300_000, 300_000), (1, "u", "one two", 7), (1, "u", "one two", 7), (2, "", "", 0)]
    assert extract_main_text(pages.limit(0), ["page_id"]).collect() == []


def test_articles_of_the_page_table(spark, sf001):
    import html

    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    got = {r.page_id: r.text for r in extract_main_text(pages, ["page_id"]).collect()}
    for page in pages.collect():
        article = re.search("<article>(.*?)</article>", page.html, re.S).group(1)
        text = re.sub("<[^>]*>", " ", re.sub("</?b>", "", article))
        assert got[page.page_id] == " ".join(html.unescape(text).split())
