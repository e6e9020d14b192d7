"""The main text of web pages, by boosted trees over the blocks of each page.

The trees say for each block how likely all text in it is main text.  Decoding then
chooses the likeliest labels for the whole page in which nothing below a block of
main text is anything else, so a block never contradicts the blocks around it.

No labels are needed: the trees learn from pages laid out anew.  The text of
``article`` and ``main`` elements and the text around them is put into many other
layouts, of which it is known what belongs to the article.
"""

from __future__ import annotations

import html as markup
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tidecast.llm.page_blocks import LABEL, PageParser, below, block_table, features
from tidecast.llm.text_bytes import text_blocks, text_buffer
from tidecast.session import ship_package

#: Pages whose texts are used to fit the trees, at most, and new layouts made of them, about.
TRAINING_PAGES = 1_500
TREES, DEPTH = 24, 5


@dataclass(frozen=True)
class BlockTrees:
    """Boosted trees as tables of nodes: the children of node ``i`` are ``2 * i + 1`` and ``2 * i + 2``."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def chance(self, table: np.ndarray) -> np.ndarray:
        """How likely all text of each block is main text."""
        rows, total = np.arange(len(table)), np.zeros(len(table))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            at = np.zeros(len(table), np.int64)
            for _ in range(DEPTH):
                at = 2 * at + 1 + (table[rows, feature[at]] > threshold[at])
            total += value[at]
        return 1 / (1 + np.exp(-2 * total))


def _as_tables(model) -> BlockTrees:
    size = 2 ** (DEPTH + 1) - 1
    feature, threshold, value = np.zeros((len(model.trees), size), np.int64), np.full((len(model.trees), size), np.inf), np.zeros((len(model.trees), size))

    def fill(tree: int, at: int, node, weight: float) -> None:
        value[tree, at] = weight * node.prediction()
        if 2 * at + 2 < size:
            inner = node.subtreeDepth() > 0
            if inner:
                feature[tree, at], threshold[tree, at] = node.split().featureIndex(), node.split().threshold()
            fill(tree, 2 * at + 1, node.leftChild() if inner else node, weight)
            if inner:
                fill(tree, 2 * at + 2, node.rightChild(), weight)

    for number, (tree, weight) in enumerate(zip(model.trees, model.treeWeights, strict=True)):
        fill(number, 0, tree._call_java("rootNode"), weight)
    return BlockTrees(feature, threshold, value)


def decode(chance: np.ndarray, blocks: dict[str, np.ndarray]) -> np.ndarray:
    """The likeliest labels of all blocks in which every block below a chosen one is chosen too."""
    chance = np.clip(chance, 1e-6, 1 - 1e-6)
    whole = below(np.log(chance), blocks["end"])
    best, all_ = np.log(1 - chance).tolist(), whole.tolist()  # best: of a block's own label "not all", then with the blocks below
    parent, chosen = blocks["parent"].tolist(), np.zeros(len(chance), bool)
    taken = [False] * len(best)
    for i in range(len(best) - 1, -1, -1):
        if all_[i] > best[i]:
            taken[i], best[i] = True, all_[i]
        if parent[i] >= 0:
            best[parent[i]] += best[i]
    for i, above in enumerate(parent):
        taken[i] = taken[i] or above >= 0 and taken[above]
    chosen[:] = taken
    return chosen


def _parts(html: str) -> tuple[list[str], list[str]]:
    """The texts inside and outside the page's ``article`` or ``main`` elements; long texts count as inside if it has none."""
    parser = PageParser()
    parser.read(html)
    blocks = block_table(parser)
    inside = blocks["for_above"] > 0
    texts = [(text, bool(own)) for text, own in zip(parser.texts, inside, strict=True) if text]
    if not any(own for _, own in texts):
        texts = [(text, len(text) > 200) for text, _ in texts]
    return [text for text, own in texts if own], [text for text, own in texts if not own]


NAMES = {
    "main": ["article", "content", "post", "entry-content", "story", "main", "post-body", "articleBody", "text"],
    "menu": ["nav", "menu", "main-menu", "navbar", "breadcrumbs", "toc", "pagination"],
    "header": ["header", "site-header", "top", "masthead", "logo", "banner"],
    "footer": ["footer", "site-footer", "bottom", "copyright", "legal"],
    "side": ["sidebar", "side", "widget", "related", "recommended", "trending", "aside"],
    "notice": ["cookie-notice", "consent", "notice", "alert", "popup", "gdpr", "newsletter", "subscribe"],
    "advert": ["ad", "ads", "advert", "sponsored", "promo", "banner-ad", "advertisement"],
    "form": ["search", "login", "signup", "contact-form", "subscribe-form"],
    "comments": ["comments", "discussion", "responses", "replies", "disqus"],
    "share": ["share", "social", "tags", "meta", "author"],
}
TAGS = {"main": ["article", "main", "section"], "menu": ["nav"], "header": ["header"], "footer": ["footer"], "side": ["aside"], "notice": ["dialog"], "form": ["form"], "comments": ["section"]}


def new_layout(main: list[str], other: list[str], random: np.random.Generator) -> str:
    """A page with the texts ``main`` as its article, and ``other`` texts in menus, notices, comments and so on around and inside it."""
    pick = lambda options: options[int(random.integers(len(options)))]
    quote = lambda text: markup.escape(text, quote=False)
    some = lambda least, most: " ".join(pick(other).split()[: int(random.integers(least, most + 1))]) or "more"

    def block(kind: str, inner: str, label: int | None = None, named: float = 0.8) -> str:
        """``inner`` in an element that tells its kind by tag, by class or id, or not at all."""
        tag = pick(TAGS[kind]) if kind in TAGS and random.random() < 0.5 else "div"
        name = pick(NAMES[kind]) if tag == "div" and random.random() < named or random.random() < 0.3 else pick(["", "", "c1", "row", "x-box", "wrap"])
        mark = "" if label is None else f' {LABEL}="{label}"'
        return f"<{tag}{f' {pick(['class', 'id'])}="{name}"' if name else ''}{mark}>{inner}</{tag}>"

    def links(most: int) -> str:
        found = [f'<a href="#">{quote(some(1, 4))}</a>' for _ in range(int(random.integers(1, most + 1)))]
        return pick([f"<ul>{''.join(f'<li>{link}</li>' for link in found)}</ul>", " ".join(found), f"<p>{' | '.join(found)}</p>"])

    def around(kind: str) -> str:
        text = f"<p>{quote(some(2, 40))}</p>" if random.random() < 0.5 else quote(some(1, 30))
        if kind in ("menu", "share"):
            text = links(8)
        elif kind == "header":
            text = pick([text, f"<h1>{quote(some(1, 4))}</h1>", f"<h2>{quote(some(1, 4))}</h2>{links(5)}"])
        elif kind == "side":
            text = f"<h3>{quote(some(1, 4))}</h3>" + pick([links(6), text])
        elif kind == "form":
            text = f"<label>{quote(some(1, 4))}</label><input><button>{quote(some(1, 2))}</button>"
        elif kind == "comments":
            wrap = pick(["div", "article", "li", "p"])
            text = f"<h3>{quote(some(1, 3))}</h3>" + "".join(
                f'<{wrap} class="{pick(["comment", "reply", "", "c"])}">{pick(["", f"<b>{quote(some(1, 2))}</b> "])}{quote(some(3, 60))}</{wrap}>' for _ in range(int(random.integers(1, 5)))
            )
        return block(kind, text, 0, named=0.95 if kind in ("comments", "advert", "notice") else 0.7)

    inner = []
    for number, text in enumerate(main):
        tag = pick(["h1", "h1", "h2"]) if number == 0 and len(main) > 1 else pick(["p"] * 12 + ["div", "blockquote", "h2", "h3", "li", "li", "pre", "td"])
        words = text.split(" ")
        if random.random() < (0.6 if tag[0] == "h" else 0.2):  # short headings, items and paragraphs
            words = words[: int(random.integers(1, 9))]
            text = " ".join(words)
        if random.random() < 0.15 and len(words) > 3:  # a link inside the text
            at = int(random.integers(len(words) - 1))
            text = f'{quote(" ".join(words[:at]))} <a href="#">{quote(words[at])}</a> {quote(" ".join(words[at + 1 :]))}'
        else:
            text = quote(text)
        one = f"<{tag}>{text}</{tag}>"
        inner.append({"li": f"<ul>{one}</ul>", "td": f"<table><tr>{one}</tr></table>"}.get(tag, one))
    for kind in ("advert", "share", "side", "notice"):
        if random.random() < 0.15:
            inner.insert(int(random.integers(len(inner) + 1)), around(kind))
    if random.random() < 0.15:
        inner.append(around("comments"))
    body = block("main", "".join(inner), 1)
    if random.random() < 0.3:
        body = f'<div class="{pick(["page", "container", "wrapper", "main", "content"])}">{body}{around(pick(["side", "comments", "share", "advert"]))}</div>'
    head = [around(kind) for kind in ("notice", "header", "menu", "advert", "form") if random.random() < 0.5]
    tail = [around(kind) for kind in ("comments", "side", "share", "advert", "notice", "form", "menu") if random.random() < 0.3]
    if random.random() < 0.85:
        tail.append(around("footer"))
    return f'<html><head><title>{quote(some(1, 5))}</title></head><body {LABEL}="0">{"".join(head)}{body}{"".join(tail)}</body></html>'


def train(pages: DataFrame, rows: int = TRAINING_PAGES) -> BlockTrees | None:
    """Trees fitted on about ``rows`` new layouts of the texts of at most as many pages (``html``), spread evenly; none if no page has text."""
    ship_package()

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            parts = [_parts(html) for html in batch.column(0).to_pylist()]
            other = [text for main, rest in parts for text in (*main[1:4], *rest)] or [text for main, _ in parts for text in main]
            for number, (main, _) in enumerate(parts * -(-rows // len(parts))):
                if not main:
                    continue
                random, parser = np.random.default_rng([number, len(main), len(main[0])]), PageParser()
                main = main[: int(random.integers(1, len(main) + 1))] if random.random() < 0.3 else main
                parser.read(new_layout(main, other, random))
                blocks = block_table(parser)
                leaf = blocks["kind"] == 4
                only_main = below(leaf & (blocks["label"] == 0), blocks["end"]) == 0
                used = below(leaf, blocks["end"]) > 0
                yield pa.RecordBatch.from_arrays([pa.array(only_main[used].astype(float)), pa.array(list(features(blocks)[used]), pa.list_(pa.float64()))], ["label", "table"])

    # Only hashes are sorted to choose the pages, so no html moves but that of the sample.
    pages = pages.select("html").where("html > ''").withColumn("_hash", F.xxhash64("html"))
    last = pages.select("_hash").distinct().orderBy("_hash").limit(rows).agg(F.max("_hash")).first()[0]
    sample = pages.where(F.col("_hash") <= F.lit(last)).select("html").distinct().orderBy(F.xxhash64("html")).limit(rows)
    sample = sample.mapInArrow(batches, "label double, table array<double>").select("label", array_to_vector("table").alias("features")).checkpoint()
    if sample.select("label").distinct().count() < 2:
        return None
    return _as_tables(GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1, checkpointInterval=-1).fit(sample))


def main_texts(pages: list[str | None], trees: BlockTrees | None) -> list[str]:
    """The main text of each page."""
    parser, starts = PageParser(), [0]
    for html in pages:
        if html:
            parser.read(html)
        starts.append(len(parser.texts))
    if not parser.texts or trees is None:
        return [""] * len(pages)
    blocks = block_table(parser)
    chosen = decode(trees.chance(features(blocks)), blocks).tolist()
    return [" ".join(text for text, own in zip(parser.texts[a:b], chosen[a:b], strict=True) if own and text) for a, b in zip(starts, starts[1:], strict=False)]


def extract(pages: DataFrame, trees: BlockTrees | None) -> DataFrame:
    """``pages`` with ``text``, the main text of each row's whole ``html``.

    Character references are decoded, white space within a block becomes one space,
    and blocks are joined by one space.  A page that is null, empty or without main
    text gives an empty text.  Repeated rows stay repeated; an existing ``text`` is replaced.
    """
    ship_package()
    pages = pages.drop("text")

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            html = batch.column(batch.schema.get_field_index("html"))
            for first, last, _, _ in text_blocks(*text_buffer(html)):
                part = batch.slice(first, last - first)
                texts = pa.array(main_texts(html.slice(first, last - first).to_pylist(), trees), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "text"])

    return pages.mapInArrow(batches, StructType([*pages.schema.fields]).add("text", StringType()))
