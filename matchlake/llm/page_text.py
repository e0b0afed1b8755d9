"""Main text of web pages by the ratio of text to tags.

The standard library's HTML parser streams through a page. Its events become
lines, one per block of text, each with its number of characters outside links
for every tag. The ratios are smoothed with a Gaussian kernel, and lines above
a threshold cluster into the regions where the page has running text. The
element that holds these regions is the article, and its lines are the result,
short ones included. Menus, adverts and other page furniture known by their
elements or names never count as text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.storage import read_table

# Lines around a line that share in its ratio, as the kernel's standard deviation.
SMOOTHING = 1.0

ARTICLES = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that begin and end a block of text.
BLOCKS = ARTICLES | HEADINGS | set(
    "address aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "header hgroup hr html legend li menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is never text to read.
UNREAD = set("audio button canvas datalist head iframe math noscript object script select style svg template textarea title video".split())
NESTING = (BLOCKS | UNREAD) - {"hr"}
# Page furniture; an article within the looser kind is still an article.
FURNITURE, LOOSE_FURNITURE = {"aside", "dialog", "footer", "menu", "nav", "search"}, {"form", "header"}
FURNITURE_ROLES = {"alert", "banner", "complementary", "contentinfo", "dialog", "menu", "menubar", "navigation", "search"}
# Words in the class or id of furniture.
COMMENT_NAMES = {"comment", "comments", "disqus", "replies", "respond"}
FURNITURE_NAMES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs consent cookie cookies footer masthead menu nav navbar navigation "
    "newsletter notice popup promo promoted related share sharing sidebar skyscraper social sponsor sponsored subscribe toolbar".split()
)
# An open element of these ends when the next one of its kind starts, unless a new list or table lies between.
SELF_ENDING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HOLDERS = {"ul", "ol", "menu", "dl", "table"}
# Elements nested deeper than this are read as part of their parent.
DEEPEST = 500
# What the parser keeps back at the end of a page that stops within a tag or comment.
CUT_OFF = re.compile(r"<[A-Za-z/!?]")
NAME = re.compile(r"[A-Z]?[a-z]+")


@dataclass(eq=False, slots=True)
class Element:
    """An open element, within its parent."""

    tag: str
    parent: Element | None
    furniture: int  # 0: none, 1: may hold an article, 2: nothing in it counts
    depth: int = 0
    outermost: dict[str, Element] = field(default_factory=dict)  # of the article and main elements around it

    def __post_init__(self) -> None:
        if self.parent:
            self.depth, self.outermost = self.parent.depth + 1, self.parent.outermost
        if self.tag in ARTICLES and self.tag not in self.outermost:
            self.outermost = self.outermost | {self.tag: self}


class Line(NamedTuple):
    text: str
    ratio: float
    within: Element
    heading: bool


def _furniture(tag: str, attrs: dict[str, str | None]) -> int:
    names = {w.lower() for key in ("class", "id") for w in NAME.findall(attrs.get(key) or "")}
    if tag in UNREAD or tag in FURNITURE or names & COMMENT_NAMES and tag not in ("body", "html"):
        return 2
    if (attrs.get("role") or "").lower() in FURNITURE_ROLES or tag in LOOSE_FURNITURE or "hidden" in attrs:
        return 1
    return 1 if names & FURNITURE_NAMES and tag not in ARTICLES | {"body", "html"} else 0


class PageLines(HTMLParser):
    """Collects the readable lines of a page from the parser's events."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.within = Element("", None, 0)
        self.tags = self.plain = self.links = 0
        self.words: list[str] = []

    def end_line(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            self.lines.append(Line(text, self.plain / max(self.tags, 1), self.within, self.within.tag in HEADINGS))
        self.words, self.tags, self.plain = [], 0, 0

    def leave(self, tags: set[str], stop: set[str] = frozenset()) -> None:
        """End the innermost open element of ``tags`` and all within it."""
        element = self.within
        while element.parent and element.tag not in stop:
            if element.tag in tags:
                self.within = element.parent
                return
            element = element.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "br":
            self.words.append(" ")
        elif tag == "a":
            self.links += 1
        if tag in BLOCKS:
            self.end_line()
            if self.within.tag in ("p", "head"):
                self.within = self.within.parent
            if tag in SELF_ENDING:
                self.leave(SELF_ENDING[tag], HOLDERS)
        if tag not in NESTING or self.within.depth >= DEEPEST:
            return
        around = self.within.furniture
        own = _furniture(tag, dict(attrs))
        if tag == "header" and self.within.outermost:
            own = 0  # an article's own headline
        self.within = Element(tag, self.within, own if around == 1 and tag in ARTICLES else max(around, own))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if self.within.tag == tag and tag in UNREAD:
            self.within = self.within.parent

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag == "a":
            self.links = max(self.links - 1, 0)
        if tag in BLOCKS:
            self.end_line()
        if tag in BLOCKS or tag in UNREAD:
            self.leave({tag})

    def handle_data(self, data: str) -> None:
        if not self.within.furniture:
            self.words.append(data)
            if not self.links:
                self.plain += len(data.strip())

    def read(self, html: str) -> list[Line]:
        self.feed(html)
        if CUT_OFF.match(self.rawdata):
            self.rawdata = ""
        self.close()
        self.end_line()
        return self.lines


def smoothed(ratios: np.ndarray, width: float = SMOOTHING) -> np.ndarray:
    """Gaussian average over neighbouring lines."""
    reach = int(np.ceil(3 * width))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / width) ** 2)
    return np.convolve(ratios, kernel / kernel.sum())[reach : reach + len(ratios)]


def _shared(a: Element, b: Element) -> Element:
    """The innermost element around both."""
    while a is not b:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
    return a


def content_lines(lines: list[Line]) -> list[Line]:
    """The lines of the article."""
    if not lines:
        return lines
    ratios = np.array([line.ratio for line in lines])
    height = smoothed(ratios)
    # Lines of links only never open or close a region.
    dense = np.flatnonzero((height >= min(height.mean(), height.std())) & (ratios > 0))
    if not len(dense):
        return lines
    for tag in ("article", "main"):
        sizes: dict[Element, int] = {}
        for i in dense:
            holder = lines[i].within.outermost.get(tag)
            if holder:
                sizes[holder] = sizes.get(holder, 0) + len(lines[i].text)
        if sizes:
            largest = max(sizes, key=sizes.__getitem__)
            return [line for line in lines if line.within.outermost.get(tag) is largest]
    holder = reduce(_shared, [lines[i].within for i in dense])
    if holder.tag not in ("", "html", "body"):
        return [line for line in lines if _shared(line.within, holder) is holder]
    first, last = dense[0], dense[-1]
    while first and lines[first - 1].heading:
        first -= 1
    return lines[first : last + 1]


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty for null and for pages without text."""
    return "\n".join(line.text for line in content_lines(PageLines().read(html))) if html else ""


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page.

    References are decoded and white space within a block becomes one space.
    Null and empty pages, and pages without an article, give an empty text.
    Unclosed elements and cut-off pages are read as far as they go. Repeated
    rows come back repeated; other columns are ignored.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"page_id": batch.page_id, "url": batch.url, "text": [main_text(h) for h in batch.html]})

    ids = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(read, f"page_id {ids}, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(read_table(spark, tables_dir, "pages"))
