"""Extract the main text of web pages.

A page is a tree of block elements, each of which belongs to the article or to the page around it.
The model joins two kinds of evidence: what an element looks like (its tag, its names, its
share of link text), and how labels of parent and child go together. Sum-product messages,
first up and then down the tree, give each element the probability of being main text, with the
whole page taken into account. Both parts are trained on labelled pages.

Text blocks are kept when their element is more likely main text than not. Character references
are decoded, white space inside a block becomes one space, and blocks are joined by a line break.
Null or empty pages give an empty text. Rows are treated one by one, whatever their ids.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stripeforge.llm.labelled_pages import labelled_pages
from stripeforge.llm.words import slices
from stripeforge.session import ship_package
from stripeforge.sources.tables import read_table

SILENT = frozenset("script style noscript template head title textarea select option button svg math iframe object "
                   "canvas audio video datalist".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr br img label input picture source".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption caption".split())
BLOCKS = LEAVES | frozenset("article aside body center div dl footer header main nav ol section table ul".split())
#: Elements that end an open one of the same group when they start.
CLOSES = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
#: Elements of a page's head. Anything else ends a head that is still open.
HEAD = frozenset("head title base link meta style script noscript template".split())
#: Drawings and formulas, which end where a block of text starts, closed or not.
FOREIGN = ("svg", "math")
LEAST_NAMED = 3


class Page(HTMLParser):
    """Block elements of a page (parent, tag and names) and its text blocks."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.looks = [-1], [("html", "")]
        self.open, self.silent, self.links = [("html", 0)], 0, 0
        self.blocks: list[tuple[int, list[str]]] = []
        self.chars, self.linked, self.fresh = [0], [0], True
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if self.silent and tag not in HEAD:
            self._end_unclosed(tag)
        if tag in EMPTY:
            if tag == "br" and self.blocks and not self.fresh:
                self.blocks[-1][1].append(" ")
            elif tag == "hr":
                self.fresh = True
            return
        if tag in SILENT:
            self.silent += 1
        elif tag == "a":
            self.links += 1
        if tag in INLINE or tag in SILENT:
            self.open.append((tag, self.open[-1][1]))
            return
        self.fresh = True
        if tag in ("html", "body"):
            return
        if any(t == "p" for t, _ in self.open[-8:]):
            self._end("p", {"td", "th", "table", "div", "article", "section", "li"})
        for other in CLOSES.get(tag, "").split():
            self._end(other, {"ul", "ol", "dl", "table"})
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        self.parents.append(self.open[-1][1])
        self.looks.append((tag, names))
        self.chars.append(0)
        self.linked.append(0)
        self.open.append((tag, len(self.parents) - 1))

    def _end_unclosed(self, tag: str) -> None:
        """End a head, drawing or formula that ``tag`` cannot be part of."""
        if self.open[-1][0] == "head":
            self._end("head", ())
        if tag not in INLINE and tag in BLOCKS:
            for foreign in FOREIGN:
                self._end(foreign, {"foreignobject"})

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in INLINE and tag not in SILENT:
            self.fresh = True
        self._end(tag, {"td", "th"} if tag in INLINE else ())

    def _end(self, tag: str, walls) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                for gone, _ in self.open[at:]:
                    self.silent -= gone in SILENT
                    self.links -= gone == "a"
                del self.open[at:]
                return
            if self.open[at][0] in walls:
                return

    def handle_data(self, data):
        if self.silent and self.open[-1][0] == "head" and not data.isspace():
            self._end("head", ())
        if self.silent:
            return
        node = self.open[-1][1]
        if self.fresh or not self.blocks:
            if data.isspace():
                return
            self.blocks.append((node, []))
            self.fresh = False
        self.blocks[-1][1].append(data)
        self.chars[node] += len(data)
        if self.links:
            self.linked[node] += len(data)


def _names(names: str) -> set[str]:
    return set(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", names).lower()))


class Forest:
    """The elements of several pages, level by level, with sizes of text and link text below each."""

    def __init__(self, pages: list[Page]):
        sizes = [len(p.parents) for p in pages]
        self.first = np.r_[0, np.cumsum(sizes)].astype(np.int64)
        self.parent = np.concatenate([np.array(p.parents) + a for p, a in zip(pages, self.first)])
        self.parent[self.first[:-1]] = -1
        self.looks = [look for p in pages for look in p.looks]
        self.leaf = np.array([tag in LEAVES for tag, _ in self.looks], np.int64)
        depth = [0] * len(self.looks)
        for i, up in enumerate(self.parent.tolist()):
            depth[i] = depth[up] + 1 if up >= 0 else 0
        depth = np.array(depth)
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.cumsum(np.bincount(depth))[:-1])
        text = np.concatenate([p.chars for p in pages]).astype(float)
        links = np.concatenate([p.linked for p in pages]).astype(float)
        for level in self.levels[:0:-1]:
            np.add.at(text, self.parent[level], text[level])
            np.add.at(links, self.parent[level], links[level])
        self.link_share = np.digitize(links / np.maximum(text, 1), [0.01, 0.3, 0.7]) + 4 * (text > 0)


class PageModel:
    """Probabilities of main text over the tree of a page."""

    def __init__(self, labelled: Iterable[tuple[str, set[int]]]):
        pages, labels = [], []
        for html, kept in labelled:
            page = Page(html)
            own = np.zeros(len(page.parents), bool)
            own[[page.blocks[k][0] for k in kept]] = True
            for i in range(len(own) - 1, 0, -1):
                own[page.parents[i]] |= own[i]
            pages.append(page)
            labels.append(own)
        forest, label = Forest(pages), np.concatenate(labels).astype(np.int64)
        seen = Counter(n for tag, names in forest.looks for n in _names(names))
        self.known = {n: k for k, n in enumerate(sorted(n for n, c in seen.items() if c >= LEAST_NAMED))}
        self.tags = {t: k for k, t in enumerate(sorted({tag for tag, _ in forest.looks}))}
        self.weights = _logistic(np.hstack([self._look_rows(forest.looks), np.eye(8)[forest.link_share]]), label)
        child = np.flatnonzero(forest.parent >= 0)
        pairs = np.ones((2, 2, 2))
        np.add.at(pairs, (forest.leaf[child], label[forest.parent[child]], label[child]), 1)
        pairs /= pairs.sum(axis=(1, 2), keepdims=True)
        self.ties = np.log(pairs / (pairs.sum(axis=2, keepdims=True) * pairs.sum(axis=1, keepdims=True)))
        self.scores: dict[tuple[str, str], float] = {}

    def _look_rows(self, looks: list[tuple[str, str]]) -> np.ndarray:
        rows = np.zeros((len(looks), len(self.tags) + len(self.known)))
        for row, (tag, names) in zip(rows, looks):
            if tag in self.tags:
                row[self.tags[tag]] = 1
            row[[len(self.tags) + self.known[n] for n in _names(names) if n in self.known]] = 1
        return rows

    def _own_evidence(self, forest: Forest) -> np.ndarray:
        """Log odds of main text from each element alone."""
        new = list({look for look in forest.looks if look not in self.scores})
        if new:
            if len(self.scores) > 100_000:
                self.scores.clear()
                new = list(set(forest.looks))
            self.scores.update(zip(new, (self._look_rows(new) @ self.weights[:-8]).tolist()))
        return np.array([self.scores[look] for look in forest.looks]) + self.weights[-8:][forest.link_share]

    def probabilities(self, forest: Forest) -> np.ndarray:
        """Marginal probability of main text for each element, by messages up and then down the tree."""
        belief = np.zeros((len(forest.looks), 2))
        belief[:, 1] = self._own_evidence(forest)
        ties, sent = self.ties[forest.leaf], np.zeros_like(belief)
        for level in forest.levels[:0:-1]:
            sent[level] = np.logaddexp.reduce(ties[level] + belief[level][:, None, :], axis=2)
            np.add.at(belief, forest.parent[level], sent[level])
        for level in forest.levels[1:]:
            above = belief[forest.parent[level]] - sent[level]
            belief[level] += np.logaddexp.reduce(ties[level] + above[:, :, None], axis=1)
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500)))

    def extract(self, htmls: list[str]) -> list[str]:
        """Main text of each page."""
        pages = [Page(html) for html in htmls]
        if not pages:
            return []
        forest = Forest(pages)
        main = self.probabilities(forest) > 0.5
        return ["\n".join(text for node, parts in page.blocks
                          if main[first + node] and (text := " ".join("".join(parts).split())))
                for page, first in zip(pages, forest.first)]


def _logistic(rows: np.ndarray, label: np.ndarray, penalty: float = 0.3) -> np.ndarray:
    """Weights of a logistic regression, by Newton steps."""
    weights = np.zeros(rows.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-rows @ weights))
        slope = rows.T @ (p - label) + penalty * weights
        weights -= np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + penalty * np.eye(len(weights)), slope)
    return weights


@cache
def trained_model() -> PageModel:
    """The model, trained once in each worker; the labelled pages are always the same."""
    return PageModel(labelled_pages())


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    model = trained_model()
    for part in (p for b in batches for p in slices(b, "html")):
        texts = model.extract([html or "" for html in part.column("html").to_pylist()])
        yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for each row of ``pages`` (``page_id``, ``url``, ``html``)."""
    ship_package(pages.sparkSession)
    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        _extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))
