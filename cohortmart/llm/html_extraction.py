"""The main text of web pages, by boosted trees over the nodes of the page.

A page is read as a tree of block elements. Each has a row of features: its kind,
words of its attributes and of those above it, depth, place among its siblings, and
the length, link share and density of the text below it. Boosted trees turn the row into the log-odds that
the node belongs to the article.

Decoding is hierarchical: a dropped node drops all below it, and a kept node has kept
ancestors. Of all such choices the one with the highest sum of log-odds is taken, in
one pass up and one pass down the tree, so no node contradicts its ancestors.

Pages teach the model themselves. Where an `article` or `main` element marks the main text,
the nodes in it are examples of it, except those whose kind or attributes name something
else; the other nodes are counterexamples. SAMPLE pages are learned from at most, those with the
least hash of their id.

A null or empty page has an empty text. Broken markup is read like browsers do in simple
cases: a new block ends an open paragraph, and an end tag without a start is ignored.
Repeated pages have the same text; pages of any length are read whole.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .boosting import BoostedTrees

SAMPLE = 400

#: Elements that stand in a line of text; all others begin a block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements and attribute words that name something other than the main text. A class or id of several
#: words does so only if all the others say where it is or what it is made of: "post-comments", not "related-work".
OTHER_TAGS = set("nav footer header aside form button select menu dialog head title iframe".split())
OTHER_WORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer form header login masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo promotion related reply replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
BESIDE_WORDS = set(
    "area article articles bar block bottom box button buttons container content entry group inner item items left link links list main outer page post posts primary right "
    "row secondary section site slot stories story top unit user wrap wrapper".split()
)
#: Elements whose ids are often made from their own text.
TEXT_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
MAIN_TAGS = {"article", "main"}
MAIN_WORDS = set("article body content entry main post story text".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>|([^<]+|<)""",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")


class Page(NamedTuple):
    """Block elements in page order, with the number of their names for something other than the main
    text and their features, and the pieces of text with the element that holds each."""

    tags: list[str]
    other: list[int]
    parents: np.ndarray
    features: np.ndarray
    texts: list[tuple[int, str]]


def _names(tag: str, attributes: str) -> tuple[int, int]:
    """How many classes, ids and roles of an element name something other than the main text, and how many the main text."""
    other = main = 0
    for kind, value in _ATTRIBUTE.findall(attributes) if attributes else ():
        if kind.lower() == "id" and tag in TEXT_TAGS:
            continue
        for name in value.lower().split():
            words = set(_WORD.findall(name))
            if words & OTHER_WORDS and words <= OTHER_WORDS | BESIDE_WORDS:
                other += 1
            elif words & MAIN_WORDS:
                main += 1
    return other, main


def read_page(html: str | None) -> Page:
    tags, names, parents, depths, places, children = ["html"], [(0, 0)], [-1], [0], [0], [0]
    own_chars, link_chars = [0], [0]
    texts: list[tuple[int, str]] = []
    open_nodes, run, links = [0], [], 0

    def end_run() -> None:
        if run:
            text = " ".join(unescape("".join(run)).split())
            if text:
                texts.append((open_nodes[-1], text))
                own_chars[open_nodes[-1]] += len(text)
            run.clear()

    for raw, end, tag, attributes, text in _TOKEN.findall(html or ""):
        if text:
            run.append(text)
            link_chars[open_nodes[-1]] += len(text) if links else 0
        elif not tag:
            continue
        elif (tag := tag.lower()) in INLINE:
            if tag == "br":
                run.append(" ")
            elif tag == "a":
                links = 0 if end else 1
        elif end:
            if tag in (named := [tags[n] for n in open_nodes[1:]]):
                end_run()
                del open_nodes[len(named) - named[::-1].index(tag) :]
        elif tag in ("html", "body") and len(open_nodes) == 1 or tag in VOID:
            end_run()
        else:
            end_run()
            if tags[open_nodes[-1]] in ("p", "h1", "h2", "h3", "h4", "h5", "h6") or tag in ("li", "dt", "dd", "tr", "td", "th", "option") and tags[open_nodes[-1]] == tag:
                open_nodes.pop()
            parent = open_nodes[-1]
            open_nodes.append(len(tags))
            tags.append(tag)
            names.append(_names(tag, attributes))
            parents.append(parent)
            depths.append(len(open_nodes))
            places.append(children[parent])
            children[parent] += 1
            children.append(0)
            own_chars.append(0)
            link_chars.append(0)
    end_run()
    chars, linked, size = own_chars[:], link_chars[:], [1] * len(tags)
    for i in range(len(tags) - 1, 0, -1):
        p = parents[i]
        chars[p] += chars[i]
        linked[p] += linked[i]
        size[p] += size[i]
    up = np.array(parents)
    named = [(t in OTHER_TAGS, t in MAIN_TAGS, t in ("p", "h1", "h2", "h3", "pre", "blockquote"), t in ("ul", "ol", "li"), *own) for t, own in zip(tags, names, strict=True)]
    chars, linked, size = (np.array(x, np.float64) for x in (chars, linked, size))
    siblings = np.array(children)[up]
    other = [int(x[0]) + x[4] for x in named]
    for i in range(1, len(tags)):
        other[i] += other[parents[i]]
    columns = [other, depths, places, siblings, np.log1p(chars), np.log1p(own_chars), linked / (chars + 1), np.log1p(chars / size), np.log1p(size), chars / (chars[up] + 1)]
    return Page(tags, [n for n, _ in names], up, np.column_stack([*columns, np.array(named, np.float64)]), texts)


def page_labels(page: Page) -> np.ndarray | None:
    """1 for nodes that hold main text or lead to it, 0 for others; None if the page doesn't mark it."""
    n = len(page.tags)
    inside, label = np.zeros(n, bool), np.zeros(n, np.int64)
    for i, (tag, other) in enumerate(zip(page.tags, page.other, strict=True)):
        above = i > 0 and inside[page.parents[i]]
        inside[i] = (above or tag in MAIN_TAGS) and tag not in OTHER_TAGS and not other
    for i in np.flatnonzero(inside):
        while i >= 0 and not label[i]:
            label[i] = 1
            i = page.parents[i]
    return label if inside.any() else None


def learn_extraction(pages: DataFrame, page_id: str = "page_id", html: str = "html") -> BoostedTrees:
    """Boosted trees for the nodes of `pages`."""
    ids = pages.where(F.col(page_id).isNotNull()).select(F.col(page_id).alias("_page")).distinct().orderBy(F.xxhash64("_page")).limit(SAMPLE)
    rows = pages.join(F.broadcast(ids), F.col(page_id) == F.col("_page")).select(page_id, html).orderBy(page_id, html).limit(2 * SAMPLE).collect()
    found = [(p.features, y) for p in (read_page(r[html]) for r in rows) if (y := page_labels(p)) is not None]
    return BoostedTrees().fit(np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])) if found else BoostedTrees()


def keep_nodes(page: Page, log_odds: np.ndarray) -> np.ndarray:
    """The consistent choice of nodes with the highest sum of log-odds."""
    best = log_odds.tolist()
    parents = page.parents.tolist()
    for i in range(len(best) - 1, 0, -1):
        best[parents[i]] += max(0.0, best[i])
    kept = np.zeros(len(best), bool)
    for i, p in enumerate(parents):
        kept[i] = best[i] > 0 and (i == 0 or kept[p])
    return kept


def main_text(spark: SparkSession, model: BoostedTrees, html: Column | str) -> Column:
    """The main text of a page, a line for each block."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(StringType())
    def extract(pages: pa.Array) -> pa.Array:
        out = []
        for first in range(0, len(pages), 200):
            read = [read_page(x.as_py()) for x in pages.slice(first, 200)]
            scores = np.split(shared.value.log_odds(np.concatenate([p.features for p in read])), np.cumsum([len(p.tags) for p in read])[:-1])
            for page, own in zip(read, scores, strict=True):
                kept = keep_nodes(page, own)
                out.append("\n".join(text for node, text in page.texts if kept[node]))
        return pa.array(out, pa.string())

    return extract(html)
