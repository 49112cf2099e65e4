"""Extract the main text of web pages from the ratio of text to tags.

The standard library's parser turns a page into events, and the events into lines: one per block
element, with the characters and tags it holds. Articles are lines of much text and few tags; menus,
link lists and captions are the reverse. The ratios are smoothed with a Gaussian along the page, so
that a short paragraph shares the level of its neighbours, and every region of the page whose level
reaches the spread of all levels is content. Elements that say what they are (menus, forms, adverts,
comments and so on) are left out before, and a page that marks its article is taken at its word.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidewright.llm.text import Texts, annotate

# Elements that start a new line of the page.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose lines are judged together.
REGIONS = frozenset("article aside body div fieldset main section table td th".split())
ARTICLES = ("article", "main")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold a page's main text.
SKIPPED = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe map menu nav noscript object script select style svg "
    "template textarea title video".split()
)
# Words in class names, ids and roles of page furniture.
FURNITURE = frozenset(
    "ad ads advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disclaimer discussion disqus footer gdpr login masthead menu modal nav navbar navigation "
    "newsletter notice notices pager pagination popup promo promoted promotion recommended related replies respond search share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# First words of names that describe a neighbour or the layout: "has-sidebar", "no-comments".
ABOUT_OTHERS = frozenset("has hide is no not show with without".split())

SMOOTHING = 1.0  # standard deviation of the Gaussian, in lines
LINK_LIST = 3  # this many lines of links in a row are a list of links

TAG_PARTS = re.compile(r"""=\s*(?:"[^"]*"|'[^']*')|>""")
ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
TAG_NAME = re.compile(r"<([a-zA-Z][^\s/>]*)")
UNFINISHED = re.compile(r"<[a-zA-Z/!?]")


class Line:
    """One block's text, with the number of tags in it and how much of it is links."""

    __slots__ = ("parts", "tags", "linked", "region", "marked", "heading")

    def __init__(self):
        self.parts, self.tags, self.linked = [], 0, 0
        self.region, self.marked, self.heading = 0, False, False


def is_furniture(attributes: dict[str, str]) -> bool:
    """Whether an element's class, id or role names it as page furniture, or it is hidden."""
    if not attributes:
        return False
    if "hidden" in attributes or re.search(r"display\s*:\s*none", attributes.get("style", "")):
        return True
    for name in " ".join(attributes.get(k, "") for k in ("class", "id", "role")).split():
        words = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())
        if words and words[0] not in ABOUT_OTHERS and not FURNITURE.isdisjoint((words[0], words[-1])):
            return True
    return False


class PageReader(HTMLParser):
    """Collects the lines of a page, in time linear in its length.

    Start tags and comments are scanned here, because the library rescans the rest of the page for
    each one that is never closed.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines, self.line = [], Line()
        self.stack: list[tuple[str, int, bool]] = []  # open elements: tag, region, skipped
        self.open: Counter = Counter()
        self.skipped = self.regions = 0
        self.unclosed = False  # a comment that never ends

    def read(self, html: str) -> list[Line]:
        # Nothing after the last ">" is a whole tag; a tag begun there is dropped with what follows.
        end = html.rfind(">") + 1
        tail = html[end:]
        unfinished = UNFINISHED.search(tail)
        self.feed(html[:end])
        self.close()
        if self.cdata_elem is None and not self.unclosed:
            self.feed(tail[: unfinished.start()] if unfinished else tail)
            self.close()
        self.end_line()
        return self.lines

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers are not used

    def parse_comment(self, i: int, report: bool = True) -> int:
        end = self.rawdata.find("-->", i + 2)
        self.unclosed = end < 0
        return len(self.rawdata) if end < 0 else end + 3

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def parse_starttag(self, i: int) -> int:
        end = next((m.end() for m in TAG_PARTS.finditer(self.rawdata, i) if m.group() == ">"), len(self.rawdata))
        name = TAG_NAME.match(self.rawdata, i)
        tag = name.group(1).lower()
        found = ATTRIBUTE.findall(self.rawdata, name.end(), end)
        self.handle_starttag(tag, {k.lower(): a or b or c for k, a, b, c in reversed(found)})
        if tag in self.CDATA_CONTENT_ELEMENTS:
            self.set_cdata_mode(tag)
        return end

    def end_line(self) -> None:
        if self.line.parts:
            self.lines.append(self.line)
        self.line = Line()

    def pop(self, tag: str) -> None:
        """Close the innermost ``tag`` and what is open inside it."""
        closed = ""
        while closed != tag:
            closed, _, skipped = self.stack.pop()
            self.open[closed] -= 1
            self.skipped -= skipped

    def handle_starttag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in BLOCKS:
            self.end_line()
            if self.open["p"]:  # a paragraph ends where the next block starts
                self.pop("p")
        self.line.tags += 1
        if tag in VOID:
            if tag == "br" and self.line.parts:
                self.line.parts.append(" ")
            return
        inside = self.open["article"] > 0
        article = tag in ARTICLES and not inside
        # An article within an article is a reader's comment; a header within one holds its title.
        skip = tag in SKIPPED or (tag == "header" and not inside) or (tag == "article" and inside)
        skip = skip or (not article and tag not in ("html", "body") and is_furniture(attributes))
        region = self.stack[-1][1] if self.stack else 0
        if tag in REGIONS and not inside:
            self.regions += 1
            region = self.regions
        self.stack.append((tag, region, skip))
        self.open[tag] += 1
        self.skipped += skip

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.line.tags += 1
        if self.open[tag]:
            self.pop(tag)

    def handle_data(self, data: str) -> None:
        if self.skipped or not (self.line.parts or data.strip()):
            return
        line = self.line
        if not line.parts:
            line.region = self.stack[-1][1] if self.stack else 0
            line.marked = any(self.open[tag] for tag in ARTICLES)
            line.heading = any(self.open[f"h{n}"] for n in range(1, 7))
        line.parts.append(data)
        if self.open["a"]:
            line.linked += len(data)


def smooth(values: np.ndarray, sigma: float = SMOOTHING) -> np.ndarray:
    """Gaussian average along the page; lines beyond its ends do not count."""
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    total = np.convolve(values, kernel)[reach : reach + len(values)]
    return total / np.convolve(np.ones(len(values)), kernel)[reach : reach + len(values)]


def content_lines(lines: list[Line]) -> list[str]:
    """The texts of the lines that belong to the page's content, in page order."""
    if any(line.marked for line in lines):
        lines = [line for line in lines if line.marked]
    if not lines:
        return []
    texts = [" ".join("".join(line.parts).split()) for line in lines]
    size = np.array([len(t) for t in texts], float)
    linked = np.array([2 * line.linked > len(t) and not line.heading for line, t in zip(lines, texts)])
    level = smooth(np.where(linked, 0, size) / np.array([max(line.tags, 1) for line in lines]))

    region, row = np.array([line.region for line in lines]), 0
    for is_linked, run in groupby(linked):
        n = len(list(run))
        if is_linked and n >= LINK_LIST:
            region[row : row + n] = -1 - row
            level[row : row + n] = 0
        row += n
    _, group = np.unique(region, return_inverse=True)
    mean = np.bincount(group, size * level) / np.maximum(np.bincount(group, size), 1)
    threshold = min(np.std(level), mean.max())
    return [t for t, g in zip(texts, group) if t and mean[g] >= threshold and mean[g] > 0]


def main_text(html: str | None) -> str:
    """The main text of one page; empty if it has none."""
    return " ".join(content_lines(PageReader().read(html))) if html else ""


def extract_main_text(pages: DataFrame, keep: list[str], html: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of each page as ``text`` and its number of characters as ``n_chars``.

    One output row per input row with the columns ``keep`` and the two new ones, which replace input
    columns of the same name; other columns are left out. White space within a block becomes one
    space, and blocks are joined by one. A null or empty page, or one without content, gives an empty
    text; repeated rows are each extracted; an empty table gives no rows. Broken markup is read as
    far as it goes: a tag or comment that never ends hides the rest of its page.
    """

    def make():
        def compute(part: pa.RecordBatch, _: Texts) -> dict:
            found = [main_text(page) for page in part.column(part.schema.get_field_index(html)).to_pylist()]
            return {text: found, "n_chars": [len(t) for t in found]}

        return compute

    return annotate(pages, html, keep, {text: T.StringType(), "n_chars": T.LongType()}, make)
