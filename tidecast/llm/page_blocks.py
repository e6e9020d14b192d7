"""HTML pages as trees of blocks, and what the place of each block tells about it."""

from __future__ import annotations

import re
from array import array
from html.parser import HTMLParser

import numpy as np

#: Elements that begin and end a block of text; all others are part of the text around them.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li "
    "main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul caption legend".split()
)
#: Elements whose text is no part of the page's reading text.
SILENT = frozenset("script style title template noscript textarea select button svg math iframe object audio video canvas datalist".split())
#: Blocks that end an open block of the first kind when they begin, up to a block of the second kind.
ENDED = {
    "li": (("li",), ("ul", "ol", "menu", "dir")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")),
}
#: Words in tag names, classes, ids and roles that speak for the main text, and those that speak against it.
FOR = frozenset("article articlebody blog body content entry main post story text".split())
AGAINST = frozenset(
    "ad ads adverts advert advertisement alert aside author banner bar bottom breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disclaimer discussion disqus feedback follow foot footer form gdpr head header legal links login logo menu meta modal nav navbar navigation newsletter notice "
    "pager pagination popup privacy promo promoted promotion recommended register related replies reply respond responses search share sharing shop side sidebar signup "
    "social sponsor sponsored subscribe tags teaser toc toolbar top tracking trending warning widget".split()
)
NAMED = frozenset(("class", "id", "role", "itemprop"))
#: Marks the blocks of made-up training pages: "1" for the main text.
LABEL = "data-label"

FEATURES = [
    "depth", "chars", "link_share", "density", "page_share", "punctuation", "siblings", "place_among_siblings", "parent_share", "sibling_ratio",
    "same_siblings", "for", "against", "for_above", "against_above", "heading", "paragraph", "item", "is_text", "place_in_page", "words_a_leaf", "parent_link_share",
    "against_below", "chars_before", "chars_after",
]
_COLUMNS = ("parent", "end", "kind", "depth", "order", "for_", "against", "for_above", "against_above", "chars", "links", "marks", "words", "label")
_KINDS = {"h1": 1, "h2": 1, "h3": 1, "h4": 1, "h5": 1, "h6": 1, "p": 2, "li": 3, "dd": 3, "dt": 3, "td": 3, "th": 3}
_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class PageParser(HTMLParser):
    """Adds a page's blocks to the columns shared by a batch of pages: elements, and runs of text as their leaves."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.columns = {name: array("q") for name in _COLUMNS}
        self.texts: list[str | None] = []
        self.known: dict[str, tuple[int, int]] = {}

    def read(self, html: str) -> None:
        self.reset()
        self.open, self.count = [(-1, "", 0, 0, 0)], {}
        self.children = [0]
        self.parts, self.linked, self.link, self.silent = [], 0, False, None
        self._begin("html", ())
        self.feed(html)
        self.close()
        while len(self.open) > 1:
            self._end()

    def _add(self, kind: int, for_: int, against: int, label: int, text: str | None = None) -> int:
        parent, _, for_above, against_above, _ = self.open[-1]
        number = len(self.texts)
        values = (parent, number + 1, kind, len(self.open), self.children[-1], for_, against, for_above, against_above, 0, 0, 0, 0, label)
        if text is not None:
            marks = text.count(".") + text.count(",") + text.count("!") + text.count("?")
            values = (*values[:9], len(text), min(self.linked, len(text)), marks, text.count(" ") + 1, label)
        for column, value in zip(self.columns.values(), values, strict=True):
            column.append(value)
        self.texts.append(text)
        self.children[-1] += 1
        return number

    def _flush(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self._add(4, 0, 0, self.open[-1][4], text)
            self.parts, self.linked = [], 0

    def _named(self, words: str) -> tuple[int, int]:
        if words not in self.known:
            found = {word.lower() for word in _WORDS.findall(words)}
            self.known[words] = (len(found & FOR), len(found & AGAINST))
            if len(self.known) > 100_000:
                self.known.clear()
                return self._named(words)
        return self.known[words]

    def _begin(self, tag: str, attributes) -> None:
        self._flush()
        words, label = tag, self.open[-1][4]
        for name, value in attributes:
            if name in NAMED and value:
                words += " " + value
            elif name == LABEL:
                label = int(value)
        for_, against = self._named(words)
        number = self._add(_KINDS.get(tag, 0), for_, against, label)
        _, _, for_above, against_above, _ = self.open[-1]
        self.open.append((number, tag, for_above + for_, against_above + against, label))
        self.children.append(0)
        self.count[tag] = self.count.get(tag, 0) + 1

    def _end(self) -> str:
        self._flush()
        number, tag, *_ = self.open.pop()
        self.children.pop()
        self.columns["end"][number] = len(self.texts)
        self.count[tag] -= 1
        self.link = False
        return tag

    def _end_until(self, tags: tuple[str, ...], within: tuple[str, ...]) -> None:
        if any(self.count.get(tag) for tag in tags):
            for _, tag, *_ in reversed(self.open):
                if tag in within:
                    return
                if tag in tags:
                    break
            while self._end() not in tags:
                pass

    def handle_starttag(self, tag: str, attributes) -> None:
        if self.silent:
            return
        if tag in BLOCKS:
            if self.count.get("p"):
                self._end_until(("p",), ("td", "th", "button", "object"))
            if tag in ENDED:
                self._end_until(*ENDED[tag])
            if tag in ("html", "body", "hr"):
                self._flush()
            else:
                self._begin(tag, attributes)
        elif tag in SILENT:
            self.silent = tag
        elif tag == "a":
            self.link = True
        elif tag == "br":
            self.parts.append(" ")

    def handle_startendtag(self, tag: str, attributes) -> None:
        if tag not in SILENT:
            self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            self.silent = None if tag == self.silent else self.silent
        elif tag in BLOCKS:
            if self.count.get(tag) and tag != "html":
                while self._end() != tag:
                    pass
            else:
                self._flush()
        elif tag == "a":
            self.link = False

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            if self.link:
                self.linked += len(data)


def block_table(parser: PageParser) -> dict[str, np.ndarray]:
    """The parser's columns as arrays; the blocks below block ``i`` are those from ``i`` to ``end[i]``."""
    return {name: np.frombuffer(column, np.int64) if len(column) else np.empty(0, np.int64) for name, column in parser.columns.items()}


def below(values: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The sum of ``values`` over each block and all blocks below it."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[end] - total[:-1]


def features(blocks: dict[str, np.ndarray]) -> np.ndarray:
    """One row of ``FEATURES`` for each block."""
    end, parent, kind = blocks["end"], blocks["parent"], blocks["kind"]
    n = len(end)
    above = np.where(parent < 0, np.arange(n), parent)
    chars, links, marks, words = (below(blocks[name], end).astype(float) for name in ("chars", "links", "marks", "words"))
    leaves = np.maximum(below(kind == 4, end), 1)
    top = np.maximum.accumulate(np.where(parent < 0, np.arange(n), 0))
    before = np.concatenate([[0], np.cumsum(blocks["chars"])])[:-1]
    siblings = np.bincount(above[parent >= 0], minlength=n)[above]
    same = np.bincount(above * 5 + kind, minlength=5 * n)[above * 5 + kind]
    some = np.maximum(chars, 1)
    following = np.minimum(end, n - 1)
    following = np.where((end < n) & (parent[following] == parent) & (parent >= 0), following, -1)
    preceding = np.full(n, -1)
    preceding[following[following >= 0]] = np.flatnonzero(following >= 0)
    table = [
        blocks["depth"], np.log1p(chars), links / some, np.log1p(chars / (end - np.arange(n))), chars / some[top], marks / some, np.log1p(siblings),
        blocks["order"] / np.maximum(siblings - 1, 1), chars / some[above], np.log1p(chars * siblings / some[above]), same / np.maximum(siblings, 1),
        blocks["for_"], blocks["against"], blocks["for_above"], blocks["against_above"], kind == 1, kind == 2, kind == 3, kind == 4,
        (before - before[top]) / some[top], np.log1p(words / leaves), links[above] / some[above],
        below(blocks["against"], end) - blocks["against"], *(np.where(near >= 0, np.log1p(chars[near]), -1) for near in (preceding, following)),
    ]
    return np.column_stack(table).astype(float)
