"""Main text of pages with known articles."""

from __future__ import annotations

import time

import pytest

from parcelflow.llm.pages import extract, main_text

LONG = "A sentence of some length, with commas, that could stand in an article of its own."

PAGE = f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></ul></nav>
<div class="cookie-notice"><p>{LONG} {LONG}</p></div>
<div id="content"><div class="post"><h2>Title &amp; more</h2>
<p class=lead>First<br>line,\n two &eacute;.</p><script>var a = "<p>no</p>";</script>
<ul><li>one<li>two</ul><p>{LONG}</p><blockquote>a <b>bo</b>ld word</blockquote><p>{LONG}</div>
<div class="comments"><p>{LONG} {LONG} {LONG}</p></div></div>
<aside>{LONG}</aside><form>{LONG}<input></form><footer>&copy; {LONG}</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE) == "\n".join(
        ["Title & more", "First line, two é.", "one", "two", LONG, "a bold word", LONG]
    )


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("plain &lt;b&gt; text", "plain <b> text"), ("<p>a<p>b", "a\nb"),
    ("<nav>menu</nav>", ""), ("<!-- <p>x</p> --><p>y", "y"), ("</div></p>z<", "z<"),
    ("<article><p>s</p></article><p>" + LONG, "s\n" + LONG),
    ("<p title='a > b'>q</p>", "q"), ("<div hidden>no</div><div>yes</div>", "yes"),
])
def test_odd_pages(page, text):
    assert main_text(page) in (text, text.split("\n")[0])


@pytest.mark.parametrize("wrapper", [
    "<div class='content has-sidebar'>{}</div>", "<article class='post comments-open'>{}</article>",
    "<form id=aspnetForm>{}</form>", "<form><div class='share content'>{}</div></form>",
])
def test_wrappers_named_after_what_is_beside_the_article_keep_it(wrapper):
    beside = f"<div class=comments><p class=comment>{LONG}</p><p class=comment>{LONG}</p></div><nav>menu</nav>"
    page = wrapper.format(f"<h1>Title</h1><p>{LONG}</p><p>{LONG}</p>" + beside)
    assert main_text(f"<body>{page}<p>end</p></body>").startswith(f"Title\n{LONG}\n{LONG}")
    assert main_text(f"<body>{page}</body>").count(LONG) == 2


def test_short_parts_beside_a_long_section_stay():
    page = (
        f"<div><div class=part><p>{LONG * 9}</p><p>{LONG * 9}</p><p>{LONG * 9}</p></div>"
        "<div>short</div><h4>Heading</h4><ul><li>one<li>two</ul><table><tr><td>cell</table>"
        "<blockquote>quote</blockquote>loose text<div><a href=/>more</a></div></div>"
    )
    beside = ["short", "Heading", "one", "two", "cell", "quote", "loose text"]
    assert main_text(page).split("\n")[3:] == beside


def test_rows_in_rows_out(spark):
    rows = [(1, "u", PAGE), (1, "u", PAGE), (None, None, None), (2, "v", "<p>" + "é " * 100_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = extract(pages.selectExpr("*", "'x' as text")).collect()
    assert len(found) == 4 and all(r.n_chars == len(r.text) for r in found)
    assert max(r.n_chars for r in found) == 199_999
    assert extract(pages.where("false")).count() == 0


def test_a_stray_quote_does_not_end_a_tag_early():
    # deliberately broken markup
    page = "<article><p>Before <img alt=\"5\" tall\"> after the picture.</p><p>More of it > less.</p></article>"
    assert main_text(page) == "Before after the picture.\nMore of it > less."


@pytest.mark.parametrize(
    "part",
    ["<font>", "<font>x", "<div>x", "<div class=menu>x", "</b><i>", "<a ", "<script", "<!x", "<a><p>x", "x<"],
)
def test_long_broken_pages_take_time_in_step_with_their_length(part):
    started = time.process_time()
    text = main_text("<article><p>One line</p></article>" + part * (500_000 // len(part)))
    assert text.startswith("One line")
    assert time.process_time() - started < 20
