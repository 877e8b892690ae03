"""Main text of pages written for the test."""

from __future__ import annotations

import pytest

from cardlake.llm.main_text import extract_main_text, main_text

LONG = "This sentence stands for the running text of an article, which is longer than anything around it. "
MENU = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/s">Sport</a></ul>'

PAGES = {
    "marked article": (
        f'<head><title>x</title><style>p{{}}</style></head><body><nav>{MENU}</nav><div class="ad">Buy it now.</div><article><h1>A &amp; B</h1>'
        f"<p><b>One\n two<br><p>Be.</p><script>var t='</p>';</script><p>{LONG}</p></article><footer>&copy; us</footer>",
        ["A & B", "One two", "Be.", LONG.strip()],
    ),
    "unmarked columns": (
        f'<body class="has-sidebar"><div id="top">{MENU}</div><div><h1>Title</h1><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div>'
        f'<div id="leftSidebar"><p>{LONG * 3}</p></div></body>',
        ["Title", LONG.strip(), "Short.", LONG.strip()],
    ),
    "longer comments than text": (
        f'<main><h1>Title</h1><div><p>{LONG}</p></div><section id="comments"><p>{LONG * 9}</p></section></main>',
        ["Title", LONG.strip()],
    ),
    "notices, forms and hidden parts": (
        f'<article><div role="alert">Sale!</div><p>{LONG}<form>Your name</form><div style="display: none">no</div><p>End</article>',
        [LONG.strip(), "End"],
    ),
    "lists and tables": ("<article><ul><li>first<li>the <a>second</a></ul><table><tr><td>a<td>b</table></article>", ["first", "the second", "a", "b"]),
    "broken off": (f"<article><p>{LONG}<p>{LONG}and the e", [LONG.strip(), LONG + "and the e"]),
    "text only": ("no &lt;markup&gt;", ["no <markup>"]),
    "only menus": (f"<body><nav>{MENU}</nav></body>", []),
}


@pytest.mark.parametrize("name", PAGES)
def test_pages(name):
    html, lines = PAGES[name]
    assert main_text(html) == "\n".join(lines)


def test_deeply_nested_page():
    assert main_text("<div>" * 20_000 + "x" + "</div>" * 20_000) == "x"


def test_odd_rows(spark):
    long = f"<article>{'<p>' + LONG + '</p>'}" * 1 + f"<p>{LONG * 20_000}</p></article>"
    rows = [(1, None, "a"), (2, "", "b"), (3, "<p>x", "c"), (3, "<p>x", "c"), (None, long, "d")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = sorted((str(r["page_id"]), r["text"]) for r in extract_main_text(pages).collect())
    assert got == [("1", ""), ("2", ""), ("3", "x"), ("3", "x"), ("None", LONG.strip() + "\n" + (LONG * 20_000).strip())]
    assert extract_main_text(pages.limit(0)).count() == 0
