"""Main text of web pages, by a probabilistic model over the page's tree.

Every block element of a page is a node in one of three states: frame (around
the article), article, or extra (menus, adverts, comments and the like).  A
node's own traits speak for a state, and potentials between parent and child
carry that evidence through the tree.  One pass of messages up and one down
give the exact probability of each state at each node.  All potentials are
counts from labelled pages, gathered over the whole table.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.tables import read_table, slices

FRAME, ARTICLE, EXTRA = range(3)

INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "map", "mark", "output", "picture", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
    "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements whose text no reader of the article wants; the text around them goes on as if they weren't there.
UNSEEN = {
    "audio", "button", "canvas", "datalist", "head", "iframe", "label", "meter", "noscript", "object", "progress", "script", "select", "style", "svg",
    "template", "textarea", "title", "video",
}
# Elements that end an open paragraph.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "li", "main", "menu", "nav", "ol", "p", "pre",
    "search", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
# What can stand in a head; anything else ends it, even without an end tag.
HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
# Elements that hold something other than the article, and words in class, id or role that say so.
EXTRA_TAGS = {"nav", "footer", "aside", "form", "dialog", "menu", "fieldset", "input", *UNSEEN}
EXTRA_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "contentinfo",
    "cookie", "cookies", "consent", "disqus", "footer", "form", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "pagination", "popup", "promo", "related", "reply", "replies", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
    "subscribe", "toolbar", "widget",
}
ARTICLE_WORDS = {"article", "main", "post", "entry", "story", "content", "body", "articlebody"}
# Traits are counted in a fixed number of buckets.
BUCKETS = 4096
SLICE_BYTES = 4 << 20


class Tree(HTMLParser):
    """Block elements of a page in document order, with their traits and blocks of text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tags, self.words = [-1], ["#page"], [()]
        self.linked, self.length = [0], [0]
        self.blocks: list[tuple[int, str]] = []
        self.stack: list[tuple[str, int]] = [("#page", 0)]
        self.unseen = self.links = 0
        # The element that holds the text gathered so far.
        self.owner = 0
        # Place of an open head on the stack.
        self.head = 0
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self.flush()

    def flush(self) -> None:
        if self.text:
            joined = " ".join("".join(self.text).split())
            if joined:
                self.blocks.append((self.owner, joined))
                self.length[self.owner] += len(joined)
            self.text = []

    def close_from(self, depth: int) -> None:
        """Closes the element at this place on the stack and all in it."""
        self.unseen -= sum(t in UNSEEN for t, _ in self.stack[depth:])
        del self.stack[depth:]
        if depth <= self.head:
            self.head = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # A template may hold any element, also in a head.
        if self.head and tag not in HEAD and all(t != "template" for t, _ in self.stack[self.head:]):
            self.flush()
            self.close_from(self.head)
        aside = tag in UNSEEN or tag in VOID and tag != "hr"
        if tag in INLINE or self.stack[-1][0] == "p" and not aside and tag not in BLOCKS:
            self.links += tag == "a"
            if tag == "br" and self.text:
                self.text.append(" ")
            return
        if not aside and not self.unseen:
            self.flush()
            self.links = 0
        # A new block ends an open paragraph; list items, rows and cells end the one before.
        while self.stack[-1][0] == "p" and not aside or self.stack[-1][0] == tag and tag in ("li", "tr", "td", "th", "dt", "dd", "option"):
            self.stack.pop()
        named = [v for k, v in attrs if v and k in ("class", "id", "role", "itemprop")]
        self.parent.append(self.stack[-1][1])
        self.tags.append(tag)
        self.words.append(tuple(w for v in named for w in re.split(r"[^a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", "-", v).lower()) if w))
        self.linked.append(0)
        self.length.append(0)
        if tag not in VOID:
            self.stack.append((tag, len(self.tags) - 1))
            self.unseen += tag in UNSEEN
            if tag == "head" and not self.head:
                self.head = len(self.stack) - 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # HTML ignores the slash: only void elements have no end tag.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links -= tag == "a" and self.links > 0
            return
        depth = next((i for i in range(len(self.stack) - 1, 0, -1) if self.stack[i][0] == tag), 0)
        if depth:
            self.close_from(depth)
        if not self.unseen and (depth and tag not in UNSEEN or tag == "p"):
            self.flush()
            self.links = 0

    def handle_data(self, data: str) -> None:
        if self.head == len(self.stack) - 1 and self.head and data.strip():
            self.close_from(self.head)
        if not self.unseen:
            self.owner = self.stack[-1][1]
            self.text.append(data)
            if self.links:
                self.linked[self.stack[-1][1]] += len(data)

    def traits(self) -> list[list[str]]:
        out = []
        for tag, words, linked, length in zip(self.tags, self.words, self.linked, self.length, strict=True):
            size = min(length, 2000).bit_length() // 2
            own = [f"tag {tag}", f"text {size} {4 * min(linked, length) // length if length else 0}"]
            hint = "extra" if EXTRA_WORDS.intersection(words) else "article" if ARTICLE_WORDS.intersection(words) else None
            out.append(own + ([f"word {hint}"] if hint else []) + [f"word {w}" for w in words])
        return out

    def states(self) -> list[int] | None:
        """Labels from the page's own semantic elements; none without an article or main element."""
        start = {i for i, (t, w) in enumerate(zip(self.tags, self.words, strict=True)) if t in ("article", "main") or "articlebody" in w}
        if not start:
            return None
        holds = [False] * len(self.tags)
        for i in range(len(self.tags) - 1, 0, -1):
            holds[self.parent[i]] |= holds[i] or i in start
        out = [FRAME]
        for i in range(1, len(self.tags)):
            above = out[self.parent[i]]
            extra = self.tags[i] in EXTRA_TAGS or EXTRA_WORDS.intersection(self.words[i])
            out.append(EXTRA if above == EXTRA or extra and not holds[i] else ARTICLE if above == ARTICLE or i in start else FRAME if holds[i] else EXTRA)
        return out


def bucket(trait: str) -> int:
    value = 0
    for byte in trait.encode():
        value = (value * 257 + byte + 1) % 2_147_483_647
    return value % BUCKETS


class Potentials:
    """Log potentials: state by trait bucket, and child state by parent state."""

    def __init__(self, counts: dict[tuple[int, int], float]):
        """counts: by (state, bucket), and by (parent's state, -1 - child's state)."""
        trait, pair = np.zeros((3, BUCKETS)), np.zeros((3, 3))
        for (state, place), n in counts.items():
            if place >= 0:
                trait[state, place] += n
            else:
                pair[state, -1 - place] += n
        # Pages of one make must not drown what holds for pages in general, so counts weigh as much as a few thousand nodes at most.
        trait *= np.minimum(1, 3000 / np.maximum(trait.sum(axis=1, keepdims=True), 1))
        pair *= np.minimum(1, 300 / np.maximum(pair.sum(axis=1, keepdims=True), 1))
        prior = np.zeros((3, BUCKETS))
        pair += [[10, 5, 10], [0.001, 30, 1], [0.001, 0.001, 30]]
        hints = [
            (EXTRA, 20, [f"tag {t}" for t in EXTRA_TAGS] + [f"word {w}" for w in EXTRA_WORDS] + ["tag p", "tag li", "tag header"]),
            (EXTRA, 200, ["word extra"]),
            (EXTRA, 10, [f"text {size} {links}" for size in range(5) for links in range(5)] + ["tag h1", "tag h2", "tag h3", "tag div"]),
            (ARTICLE, 20, ["tag article", "tag main", "tag p", "tag h1", "tag h2", "tag h3", "tag li", "tag td", "tag div", "tag section"]),
            (ARTICLE, 20, [f"word {w}" for w in ARTICLE_WORDS] + ["word article"] + [f"text {size} 0" for size in range(1, 6)]),
            (ARTICLE, 10, [f"text {size} {links}" for size in range(2, 6) for links in (1, 2)]),
            (FRAME, 20, ["tag #page", "tag html", "tag body", "tag div", "text 0 0"]),
        ]
        for state, n, traits in hints:
            for name in traits:
                prior[state, bucket(name)] += n
        trait += 0.05 + prior * (1000 / prior.sum(axis=1, keepdims=True))
        self.trait = np.log(trait / trait.sum(axis=1, keepdims=True))
        self.pair = np.log(pair / pair.sum(axis=1, keepdims=True))

    def marginals(self, parent: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Probabilities of the states of all nodes of a forest; parents stand before their children, roots have -1."""
        depth = np.zeros(len(parent), np.int64)
        for i, p in enumerate(parent.tolist()):
            if p >= 0:
                depth[i] = depth[p] + 1
        order = np.argsort(depth, kind="stable")
        levels = np.split(order, np.searchsorted(depth[order], np.arange(1, depth.max(initial=0) + 1)))
        total = lambda x, axis: np.logaddexp.reduce(x, axis=axis)
        below, up = own.copy(), np.zeros_like(own)
        for level in levels[:0:-1]:
            up[level] = total(self.pair[None] + below[level][:, None, :], 2)
            np.add.at(below, parent[level], up[level])
        belief = below.copy()
        for level in levels[1:]:
            # What the parent believes without this child's own message.
            down = belief[parent[level]] - up[level]
            belief[level] += total(self.pair[None] + (down - down.max(axis=1, keepdims=True))[:, :, None], 1)
        return np.exp(belief - total(belief, 1)[:, None])

    def texts(self, pages: list[str | None], known: dict[str, int]) -> list[str]:
        """The main text of each page; `known` remembers the buckets of traits."""
        trees = [Tree(page or "") for page in pages]
        parent, place, node, base, bases = [], [], [], 0, []
        for tree in trees:
            bases.append(base)
            parent += [p + base if p >= 0 else -1 for p in tree.parent]
            for i, traits in enumerate(tree.traits()):
                for trait in traits:
                    if trait not in known:
                        known[trait] = bucket(trait)
                    place.append(known[trait])
                    node.append(base + i)
            base += len(tree.parent)
        own = np.stack([np.bincount(node, self.trait[s][place], base) for s in range(3)], axis=1)
        likely = self.marginals(np.array(parent), own)[:, ARTICLE] > 0.5
        return ["\n".join(text for i, text in tree.blocks if likely[b + i]) for tree, b in zip(trees, bases, strict=True)]


def train(pages: DataFrame, html: str = "html") -> Potentials:
    """Counts traits and parent-child states over all pages that mark their article themselves.

    Other pages teach nothing; without any labelled page the built-in hints decide.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[int, int]] = Counter()
        known: dict[str, int] = {}
        for batch in batches:
            for page in batch.column("html"):
                tree = Tree(page.as_py() or "")
                states = tree.states()
                if states:
                    for i, (state, traits) in enumerate(zip(states, tree.traits(), strict=True)):
                        for trait in traits:
                            if trait not in known:
                                known[trait] = bucket(trait)
                            counts[state, known[trait]] += 1
                        if i:
                            counts[states[tree.parent[i]], -1 - state] += 1
        rows = [(*k, n) for k, n in counts.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], names=["state", "place", "n"])

    rows = pages.select(F.col(html).cast("string").alias("html")).mapInArrow(count, "state long, place long, n long")
    # At most three states times the number of buckets.
    found = rows.groupBy("state", "place").agg(F.sum("n").alias("n")).collect()
    return Potentials({(r["state"], r["place"]): r["n"] for r in found})


def extract(pages: DataFrame, model: Potentials, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The main text of every page, one line per block.

    A null or empty page, or one without an article, gives an empty text.
    Keys and URLs pass through as they are, repeated or null.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in slices(batches, "html", SLICE_BYTES):
            if len(known) > 200_000:
                known.clear()
            texts = model.texts(batch.column("html").to_pylist(), known)
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    rows = pages.select(F.col(key).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"), F.col(html).cast("string").alias("html"))
    return rows.mapInArrow(read, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracts the main text of all pages with a model trained on those that mark their article."""
    pages = read_table(spark, data_dir, "pages")
    return extract(pages, train(pages)).withColumn("n_chars", F.length("text").cast("long"))
