"""The main text of web pages, by composite text density.

Every block element gets a density: characters per tag, lowered where much of
its text is links.  The element whose children's densities add up highest lies
in the article; on its path to the body, density tells how far the article
reaches.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements without a closing tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that end a block of text where they begin and end.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
ARTICLES = ("article", "main")
# Elements that never hold article text.
NEVER = frozenset("button canvas head iframe input noscript object script select style svg template textarea title".split())
# Elements that stand apart from an article, unless they hold most of the page's text.
APART = frozenset("aside dialog footer form header menu nav".split())
# Words in class, id or role that mark the same.
MARKED = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|header|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|replies|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget"
)
# Words that may stand beside them in one name, as in site-header; no-sidebar marks nothing.
BESIDE = frozenset("area bar block bottom box buttons consent container form global icons left links list main page posts primary right secondary section site top wrapper".split())
# What readers say may be longer than the article.
REPLIES = re.compile(r"comments?|disqus|replies")
_ENDS_PARAGRAPH = BLOCKS - {"body", "html"}


@lru_cache(10_000)
def _marks(names: str) -> re.Pattern | None:
    """The pattern that one of the names in an attribute fits as a whole, if any."""
    for name in names.lower().split():
        words = [word for word in re.split(r"[-_]+", name) if word and not word.isdigit()]
        marked = [word for word in words if MARKED.fullmatch(word)]
        if marked and all(word in BESIDE or word in marked for word in words):
            return REPLIES if any(map(REPLIES.fullmatch, marked)) else MARKED
    return None


class Element:
    __slots__ = ("tag", "parent", "characters", "tags", "link_characters", "link_tags", "children", "first", "last", "density")

    def __init__(self, tag: str, parent: Element | None, first: int):
        self.tag, self.parent, self.first, self.last = tag, parent, first, first
        self.characters = self.tags = self.link_characters = self.link_tags = 0
        self.children: list[Element] = []
        self.density = 0.0


class _Page(HTMLParser):
    """Elements with their counts, and the text in blocks; what stands apart from articles is skipped.

    ``apart`` counts the characters outside links of each element that stands
    apart, by the number of its tag; those numbered in ``opened`` are read.
    """

    def __init__(self, opened: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("html", None, 0)
        self.links = 0  # open links
        self.blocks: list[str] = []
        self.text: list[str] = []
        self.skipped: list[str] = []  # open elements from the outermost skipped one on
        self.begun: list[tuple[int, int]] = []  # their numbers, and the plain characters before them
        self.mute = 0  # those of them whose text isn't plain
        self.opened, self.number, self.plain = opened, 0, 0
        self.apart: dict[int, int] = {}
        self.replies: set[int] = set()
        self.outside: set[int] = set()  # those in no article or main element
        self.nested: Counter[str] = Counter()  # open elements by tag
        self.unread: Counter[str] = Counter()  # skipped ones by tag
        self.has_article = False

    def skip(self, tag: str) -> None:
        if tag not in VOID:
            self.skipped.append(tag)
            self.unread[tag] += 1
            self.begun.append((self.number, self.plain))
            self.mute += tag == "a" or tag in NEVER

    def unskip(self) -> str:
        tag, (number, before) = self.skipped.pop(), self.begun.pop()
        self.unread[tag] -= 1
        self.mute -= tag == "a" or tag in NEVER
        if number in self.apart:
            self.apart[number] = self.plain - before
        return tag

    def stands_apart(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in NEVER or tag in ("html", "body"):
            return tag in NEVER
        marks = [found for k, v in attrs if k in ("class", "id", "role") and v and (found := _marks(v))]
        if not marks and (tag not in APART or tag == "header" and self.nested["article"]):  # an article's own header holds its title
            return False
        self.apart[self.number] = 0
        if not any(self.nested[tag] or self.unread[tag] for tag in ARTICLES):
            self.outside.add(self.number)
        if REPLIES in marks:
            self.replies.add(self.number)
        return self.number not in self.opened

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.number += 1
        apart = self.stands_apart(tag, attrs)
        if self.skipped:
            self.skip(tag)
            return
        if tag in BLOCKS:
            self.end_block()
        if tag in _ENDS_PARAGRAPH:
            self.leave("p", BLOCKS - {"p"})
        if tag == "li":
            self.leave("li", frozenset(("ul", "ol", "menu")))
        if tag == "br":
            self.text.append(" ")
        if apart:
            self.skip(tag)
        elif tag not in BLOCKS:
            self.open.tags += 1
            if tag == "a":
                self.links += 1
                self.open.link_tags += 1
        elif tag not in ("html", "body"):
            self.nested[tag] += 1
            child = Element(tag, self.open, len(self.blocks))
            self.open.children.append(child)
            self.open = child

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            if self.unread[tag]:
                while self.unskip() != tag:
                    pass
            elif tag in ("article", "body", "html", "main"):
                while self.skipped:  # never closed
                    self.unskip()
            return
        if tag in BLOCKS:
            self.end_block()
            self.leave(tag, frozenset())
        elif tag == "a":
            self.links = max(0, self.links - 1)

    def leave(self, tag: str, within: frozenset[str]) -> None:
        """Close the innermost open ``tag``, and all in it, unless one of ``within`` is nearer."""
        if not self.nested[tag]:
            return
        element = self.open
        while element.parent and element.tag != tag:
            if element.tag in within:
                return
            element = element.parent
        if element.parent:
            self.end_block()
            while self.open is not element:
                self.shut()
            self.shut()

    def shut(self) -> None:
        done = self.open
        done.last = len(self.blocks)
        self.nested[done.tag] -= 1
        if done.tag in ARTICLES:
            self.has_article |= done.characters > 0
        self.open = up = done.parent
        up.characters += done.characters
        up.tags += done.tags + 1
        up.link_characters += done.link_characters
        up.link_tags += done.link_tags

    def handle_data(self, data: str) -> None:
        size = len(data.strip())
        self.plain += size * (not self.mute and not self.links)
        if not self.skipped:
            self.text.append(data)
            self.open.characters += size
            self.open.link_characters += size * (self.links > 0)

    def end_block(self) -> None:
        if self.text:
            block = " ".join("".join(self.text).split())
            self.text.clear()
            if block:
                self.blocks.append(block)

    def end(self) -> None:
        self.close()
        while self.skipped:
            self.unskip()
        self.end_block()
        while self.open.parent:
            self.shut()
        self.root.last = len(self.blocks)


def _density(element: Element, body: Element) -> float:
    """Characters per tag, times a logarithm that falls as the share of links rises; its base grows with them too."""
    characters, tags = element.characters, max(1, element.tags)
    if not characters or not body.link_characters:
        return characters / tags  # no links to weigh
    linked, plain = element.link_characters, max(1, characters - element.link_characters)
    base = log(characters / plain * linked + body.link_characters / body.characters * characters + e)
    return characters / tags * log(characters / max(1, linked) * tags / max(1, element.link_tags)) / log(base)


def _read(html: str) -> _Page:
    """The page without what stands apart, but with such elements as hold most of its text."""
    page = _Page()
    page.feed(html)
    page.end()
    # beside a marked article nothing else is read, and replies only where there is nothing else
    able = page.apart.keys() - page.outside if page.has_article else page.apart.keys()
    opened = frozenset(n for n in able if (plain := page.apart[n]) and (plain == page.plain if n in page.replies else 2 * plain > page.plain))
    if opened:
        page = _Page(opened)
        page.feed(html)
        page.end()
    return page


def main_text(html: str) -> str:
    """The article of a page: white space in a block as one space, blocks joined by an empty line."""
    page = _read(html)
    order = [page.root]
    for element in order:
        element.density = _density(element, page.root)
        order.extend(element.children)
    chosen = max(order, key=lambda element: sum(child.density for child in element.children))  # the outermost of equals
    path = [chosen]
    while path[-1].parent:
        path.append(path[-1].parent)
    for tag in ARTICLES:
        if marked := [element for element in path if element.tag == tag]:
            chosen = marked[-1]
            break
    else:
        while chosen.parent and chosen.parent.density >= path[0].density / 2:
            chosen = chosen.parent
    return "\n\n".join(page.blocks[chosen.first:chosen.last])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the article in the column ``html``: empty if there is none or ``html`` is null.

    All rows and columns are kept; an earlier column ``text`` is replaced.
    """
    pages = pages.drop("text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema) + ", text string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html or "") for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return pages.mapInArrow(run, schema)
