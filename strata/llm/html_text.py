"""The main text of web pages, by a tree-structured graphical model.

The block elements of a page form a tree. Each is content or not, which shows in
its tag, its class names, the share of its text in links and the length of its own
text, and which depends on whether the element around it is. Sum-product messages
up and down the tree give every element's probability of being content with all
of the page taken into account: a short line inside an article stays, a long
paragraph among reader comments goes.

The model is fitted to a few labelled pages by counting.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache
from html.parser import HTMLParser
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strata.llm.labelled_pages import PAGES
from strata.llm.staging import read_table

KINDS = {
    "article": "article", "main": "main",
    "nav": "menu", "menu": "menu", "header": "header", "footer": "footer", "aside": "aside",
    "form": "form", "fieldset": "form", "dialog": "form",
    "h1": "heading", "h2": "heading", "h3": "heading", "h4": "heading", "h5": "heading", "h6": "heading",
    "p": "text", "blockquote": "text", "pre": "text", "figcaption": "text", "address": "text",
    "ul": "list", "ol": "list", "dl": "list", "li": "list", "dt": "list", "dd": "list",
    "table": "table", "thead": "table", "tbody": "table", "tfoot": "table", "tr": "table", "td": "table", "th": "table", "caption": "table",
    "div": "part", "section": "part", "center": "part", "figure": "part", "details": "part", "summary": "part", "hr": "part",
    "body": "page", "html": "page",
}
# Elements whose text is never prose.
UNREAD = {"script", "style", "head", "title", "noscript", "template", "iframe", "svg", "object", "button", "select", "textarea", "option", "label"}
EMPTY = {"br", "hr", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr"}
# A starting element ends an open one of these, unless one of the others lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|header|footer|comments?|replies|responses|disqus"
    r"|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|share|social|related|widget|login|search|toolbar)(?:$|[\s_-])"
)
CONTENT = re.compile(r"(?:^|[\s_-])(?:article|content|post|entry|story|text|main|body)(?:$|[\s_-])")


class Element:
    __slots__ = ("parent", "kind", "hint", "own", "links", "all", "all_links", "label")

    def __init__(self, parent: int, kind: str, hint: str, label: bool) -> None:
        self.parent, self.kind, self.hint, self.label = parent, kind, hint, label
        self.own = self.links = self.all = self.all_links = 0

    def signs(self) -> tuple[tuple, ...]:
        """What the model sees of an element."""
        share = self.all_links / self.all if self.all else -1
        links = "none" if share < 0 else "few" if share < 0.25 else "some" if share < 0.6 else "most"
        return (
            ("kind", self.kind, links),
            ("hint", self.hint),
            ("length", 0 if not self.own else 1 if self.own < 40 else 2 if self.own < 120 else 3),
        )


class Page(HTMLParser):
    """Block elements in page order, and the text blocks with the element that each belongs to."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element(-1, "page", "", False)]
        self.blocks: list[tuple[int, str]] = []
        self.open: list[tuple[str, int]] = []  # tag and its block element, or -1
        self.at, self.unread, self.in_link = 0, 0, 0
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()
        for i in range(len(self.elements) - 1, -1, -1):
            e = self.elements[i]
            e.all, e.all_links = e.all + e.own, e.all_links + e.links
            if i:
                around = self.elements[e.parent]
                around.all, around.all_links = around.all + e.all, around.all_links + e.all_links

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            self.blocks.append((self.at, text))

    def _close(self, depth: int) -> None:
        """End all elements opened after the first ``depth``."""
        for tag, element in reversed(self.open[depth:]):
            if tag in UNREAD:
                self.unread -= 1
            elif tag == "a":
                self.in_link -= 1
            if element >= 0:
                self._end_block()
                self.at = self.elements[element].parent
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in KINDS:
            self._end_block()
            self._end_implied(tag)
        if tag in EMPTY:
            self.text.append(" " if tag == "br" else "")
            return
        element = -1
        if tag in KINDS:
            given = dict(attrs)
            names = f"{given.get('class') or ''} {given.get('id') or ''} {given.get('role') or ''}".lower()
            hint = "furniture" if FURNITURE.search(names) else "content" if CONTENT.search(names) else ""
            label = "drop" not in given and ("keep" in given or self.elements[self.at].label)
            # The header of an article is not that of the site.
            kind = "part" if tag == "header" and any(t == "article" for t, _ in self.open) else KINDS[tag]
            self.elements.append(Element(self.at, kind, hint, label))
            self.at = element = len(self.elements) - 1
        elif tag in UNREAD:
            self.unread += 1
        elif tag == "a":
            self.in_link += 1
        self.open.append((tag, element))

    def _end_implied(self, tag: str) -> None:
        if tag == "body":  # the head is over, closed or not
            self._close(next((i for i, (t, _) in enumerate(self.open) if t == "head"), len(self.open)))
        ended, border = ENDS.get(tag, (set(), set()))
        ended = ended | {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
        for i in range(len(self.open) - 1, -1, -1):
            open_tag, element = self.open[i]
            if open_tag in ended:
                self._close(i)
                if open_tag not in ("p", "td", "th"):
                    return
            elif element >= 0 and (open_tag in border or not border):
                return

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self._close(i)
                return
            if self.open[i][1] >= 0 and tag not in KINDS and tag not in UNREAD:
                return  # an inline end tag closes nothing beyond its block

    def handle_data(self, data: str) -> None:
        if self.unread:
            return
        self.text.append(data)
        n = len(data.strip())
        self.elements[self.at].own += n
        if self.in_link:
            self.elements[self.at].links += n


class ContentModel:
    """Log potentials of an element's signs, and of its role next to its parent's.

    An element frames content, is content, or is furniture (menus, notices, comments).
    """

    FRAME, CONTENT, FURNITURE = ROLES = range(3)

    def __init__(self, pages: Iterable[str]) -> None:
        signs, totals, pairs = Counter(), Counter(), Counter()
        for page in pages:
            elements = Page(page).elements
            roles = [self.CONTENT if e.label else self.FURNITURE for e in elements]
            for i in range(len(elements) - 1, 0, -1):
                around = elements[i].parent
                if roles[i] != self.FURNITURE and not elements[around].label:
                    roles[around] = self.FRAME
            for e, role in zip(elements[1:], roles[1:], strict=True):
                pairs[roles[e.parent], role] += 1
                totals[role] += 1
                signs.update((role, sign) for sign in e.signs())
        seen = {sign for _, sign in signs}
        self.signs = {s: [log((signs[r, s] + 0.02) / (totals[r] + 0.2)) for r in self.ROLES] for s in seen}
        self.step = [
            [(pairs[a, b] + 0.1) / (sum(pairs[a, r] for r in self.ROLES) + 0.3) for b in self.ROLES] for a in self.ROLES
        ]

    def content(self, elements: list[Element]) -> list[float]:
        """Every element's probability of being content. The page itself is a frame."""
        step, none = self.step, [0.0, 0.0, 0.0]
        below = []
        for e in elements:
            a, b, c = map(sum, zip(*[self.signs.get(s, none) for s in e.signs()], strict=True))
            top = max(a, b, c)
            below.append([exp(a - top), exp(b - top), exp(c - top)])
        below[0] = [1.0, 0.0, 0.0]
        up = [[1.0, 1.0, 1.0]] * len(elements)
        for i in range(len(elements) - 1, 0, -1):  # children come after their parents
            x, y, z = below[i]
            a, b, c = (s[0] * x + s[1] * y + s[2] * z for s in step)
            top = max(a, b, c)
            up[i] = a, b, c = a / top, b / top, c / top
            x, y, z = below[elements[i].parent]
            x, y, z = x * a, y * b, z * c
            total = x + y + z
            below[elements[i].parent] = [x / total, y / total, z / total]
        belief = below
        for i in range(1, len(elements)):
            around, said = belief[elements[i].parent], up[i]
            x, y, z = around[0] / said[0], around[1] / said[1], around[2] / said[2]  # without what this child said itself
            own = [belief[i][r] * (x * step[0][r] + y * step[1][r] + z * step[2][r]) for r in self.ROLES]
            total = sum(own)
            belief[i] = [p / total for p in own]
        return [b[self.CONTENT] for b in belief]


@cache
def content_model() -> ContentModel:
    return ContentModel(PAGES)


def main_text(html: str) -> str:
    """The blocks of ``html`` that are more likely content than not, one a line; white space inside a block is one space."""
    page = Page(html)
    content = content_model().content(page.elements)
    return "\n".join(text for element, text in page.blocks if content[element] > 0.5)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` without ``html`` but with ``text`` and ``n_chars``, which replace columns of those names. Null pages have no text."""
    kept = pages.drop("text", "n_chars") if html != "text" else pages.drop("n_chars")
    names = [c for c in kept.columns if c != html]

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py() or "") for x in batch.column(html)]
            yield batch.select(names).append_column("text", pa.array(texts, pa.string())).append_column(
                "n_chars", pa.array([len(t) for t in texts], pa.int64())
            )

    schema = kept.select(*[f"`{c}`" for c in names]).schema.add("text", "string").add("n_chars", "long")
    return kept.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
