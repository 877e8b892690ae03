"""Main text of web pages, by composite text density.

Every element of a page has a density: its characters per tag, less the more of
them are links. Running text is dense, menus and lists of links are not. The
element whose children's densities add up to most holds the article. The lowest
density on the way from it up to the page's body is the threshold that text
beside it has to reach. Elements that say what they are, such as navigation,
forms or comments, are left out before.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.common import bounded_batches, released

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that start a line of their own.
BLOCKS = HEADINGS | set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form header "
    "hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without content, which have no end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are never part of an article.
CLUTTER = set(
    "aside audio button canvas datalist dialog footer form head iframe map menu nav noscript object script search select style svg template "
    "textarea title video".split()
)
#: Roles with the same meaning.
CLUTTER_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Words in the class or id of such elements.
CLUTTER_NAMES = set(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright discussion disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices outbrain pager "
    "pagination popup promo promos promotion recommended related replies reply respond share sharing sidebar signup social sponsor "
    "sponsored subscribe subscription taboola toolbar widget widgets".split()
)
#: Words that turn a class name around, as in "no-sidebar".
WITHOUT = {"has", "no", "not", "with", "without"}
#: An open element of the first kind ends where one of the second kind starts, unless one of the third stands between.
ENDS = (
    ({"p"}, BLOCKS - {"tbody", "td", "tfoot", "th", "thead", "tr", "caption", "body", "html"}, {"table", "td", "th", "button", "object"}),
    ({"li"}, {"li"}, {"ul", "ol", "menu"}),
    ({"dd", "dt"}, {"dd", "dt"}, {"dl"}),
    ({"td", "th"}, {"td", "th", "tr", "tbody", "tfoot", "thead"}, {"table"}),
    ({"tr"}, {"tr", "tbody", "tfoot", "thead"}, {"table"}),
    ({"option"}, {"option", "optgroup"}, {"select"}),
)


def is_clutter(tag: str, attributes: dict[str, str | None], in_article: bool) -> bool:
    """Whether an element says itself that it is not part of an article."""
    if tag in ("html", "body", "main"):
        return False
    style = (attributes.get("style") or "").replace(" ", "").lower()
    hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true" or "display:none" in style or "visibility:hidden" in style
    if hidden or tag in CLUTTER or (attributes.get("role") or "").lower() in CLUTTER_ROLES or (tag == "header" and not in_article):
        return True
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        words = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1-\2", name).lower()))
        if not words & WITHOUT and (words & CLUTTER_NAMES or ("header" in words and not in_article)):
            return True
    return False


class Page(HTMLParser):
    """Elements of a page in the order in which they start, and its text in order.

    Elements are numbers; 0 is the page itself. ``pieces`` holds pairs of element
    and text, with None for the end of a line.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.clutter, self.pieces = ["html"], [0], [False], []
        self.open, self.counts = [0], Counter()  # the open elements, and how many of each tag
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html" or (tag == "body" and self.counts["body"]):
            return
        for ended, by, between in ENDS:
            if tag in by:
                self._end(ended, between)
        up = self.open[-1]
        in_article = self.counts["article"] + self.counts["main"] > 0
        self._line(tag)
        self.tags.append(tag)
        self.parents.append(up)
        self.clutter.append(self.clutter[up] or is_clutter(tag, dict(attrs), in_article))
        if tag == "br":
            self.pieces.append((up, " "))
        if tag not in VOID:
            self.open.append(len(self.tags) - 1)
            self.counts[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        self._line(tag)
        if tag not in ("html", "body"):  # text may follow them, and still belongs to the page
            self._end({tag}, set() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        self.pieces.append((self.open[-1], data))

    def _line(self, tag: str) -> None:
        if tag in BLOCKS:
            self.pieces.append((0, None))

    def _end(self, tags: set[str], between: set[str]) -> None:
        if not any(self.counts[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in tags:
                self.counts.subtract(self.tags[i] for i in self.open[depth:])
                del self.open[depth:]
                return
            if tag in between:
                return


def densities(page: Page) -> tuple[list[float], list[float], list[int], list[int]]:
    """Of each element the density, the sum of its children's, its characters and its linked characters."""
    count = len(page.tags)
    chars, linked, tags, links = [0] * count, [0] * count, [0] * count, [0] * count
    in_link = [False] * count
    for i in range(1, count):
        in_link[i] = in_link[page.parents[i]] or page.tags[i] == "a"
    for i, text in page.pieces:
        if text and not page.clutter[i]:
            size = len("".join(text.split()))
            chars[i] += size
            linked[i] += size * in_link[i]
    for i in range(count - 1, 0, -1):
        if not page.clutter[i]:
            up = page.parents[i]
            chars[up] += chars[i]
            linked[up] += linked[i]
            tags[up] += tags[i] + 1
            links[up] += links[i] + (page.tags[i] == "a")
    density, total = [0.0] * count, [0.0] * count
    everywhere = linked[0] / max(chars[0], 1)
    for i in range(count - 1, -1, -1):
        if chars[i]:
            c, t, lc, lt = chars[i], max(tags[i], 1), max(linked[i], 1), max(links[i], 1)
            base = math.log(c / max(c - linked[i], 1) * lc + everywhere * c + math.e)
            density[i] = c / t * max(math.log(c / lc * t / lt), 0.0) / math.log(base)
        if i:
            total[page.parents[i]] += density[i]
    return density, total, chars, linked


def main_text(html: str | None) -> str:
    """The article of a page: one line for each block, without markup and without what surrounds it."""
    page = Page(html or "")
    density, total, chars, linked = densities(page)
    count, parents = len(page.tags), page.parents
    articles = [i for i in range(count) if page.tags[i] == "article" and not page.clutter[i] and chars[i]]
    mains = [i for i in range(count) if page.tags[i] == "main" and chars[i]]
    bodies = [i for i in range(count) if page.tags[i] == "body"]
    marked = articles if len(articles) == 1 else mains if len(mains) == 1 else []
    start = (marked or bodies or [0])[0]
    inside = [False] * count
    inside[start] = True
    for i in range(start + 1, count):
        inside[i] = inside[parents[i]] and not page.clutter[i]
    best = max((i for i in range(start, count) if inside[i]), key=lambda i: (total[i], density[i], -i))
    path, at = {best}, best
    while at != start:
        at = parents[at]
        path.add(at)
    threshold = min(density[i] for i in path)

    kept = [False] * count
    for i in range(start, count):
        up = parents[i]
        if i in path:
            kept[i] = True
        elif inside[i] and kept[up]:
            menu = page.tags[i] in BLOCKS - {"p", "li"} | HEADINGS and 2 * linked[i] > chars[i] and density[i] < threshold
            beside = up in path and up != best and not marked  # text beside the article has to be as dense
            kept[i] = not menu and (not beside or density[i] >= threshold or page.tags[i] in HEADINGS)

    lines, line = [], []
    for i, text in [*page.pieces, (0, None)]:
        if text is None:
            if words := "".join(line).split():
                lines.append(" ".join(words))
            line = []
        elif kept[i]:
            line.append(text)
    return "\n".join(lines)


def extract_main_text(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """``pages`` with ``out_col``, the main text of each page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    readers' comments are left out. Character references are decoded, white space
    within a block becomes one space, and blocks are joined by line breaks in page
    order. The whole page is read, however long, and also where it breaks off or
    leaves elements open.

    A null or empty page, or one without an article, gives empty text. Equal pages
    give equal texts, and an empty table an empty one. A column named ``out_col`` is
    replaced; all others stay.
    """
    bounded_batches(pages.sparkSession)

    @F.arrow_udf("string")
    def texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in released(columns):
            yield pa.array([main_text(html.as_py()) for html in column], pa.string())

    return pages.withColumn(out_col, texts(F.col(f"`{html_col}`")))
