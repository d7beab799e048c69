"""Extracts the main text of web pages with a graphical model over the tree of the page.

Every block element is a node: structure that holds the content, content, or furniture, such as a
menu. Potentials tie a child to its parent, and each node to what is seen of it: tag, words of its
class and id, length of its text, share of links. Both are counts from labelled pages. Messages passed
up and down the tree (sum-product) give the probability that a node is content; its text stays if
that is at least one half.

Pages that mark their article label themselves: what is in it is content, but for parts whose markup
names something else. Such names are evidence like the rest. Long paragraphs are as common in comments as
in articles, so within a named part only names count.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from operator import mul

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_STRUCTURE, _CONTENT, _FURNITURE = _KINDS = range(3)
_ARTICLE = {"article", "main"}
#: Elements without an end.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that belong to the text around them.
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
#: Elements whose text is never shown as text of the page.
_HIDDEN = {"head", "script", "style", "noscript", "template", "title", "textarea", "select", "button", "iframe", "object", "svg", "math", "canvas", "audio", "video"}
#: Elements and words of class or id that mostly name what isn't the main text.
_FURNITURE_TAGS = {"nav", "footer", "aside", "form", "dialog", "menu"}
_FURNITURE_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
    "disqus", "footer", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup",
    "promo", "related", "replies", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "widget",
}
_NAMES = {f"tag:{x}" for x in _FURNITURE_TAGS} | {f"word:{x}" for x in _FURNITURE_WORDS}
#: Open elements that the start of another one ends.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SPACE = re.compile(r"\s+")
#: A word goes with one before it that says it is only a topic or part of the layout, as in category-social or no-sidebar.
_WORD = re.compile(r"(?:(?<![a-z])(?:no|not|without|has|with|category|tag|topic)[-_]+)?[a-z]+")


class _Page(HTMLParser):
    """The tree of block elements of a page, and its blocks of text in order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.seen, self.tags = [-1], [["tag:"]], [""]
        self.own, self.links = [0], [0]
        self.open: list[tuple[str, int]] = []  # tag, node before it
        self.places: dict[str, list[int]] = {}  # where each tag is open
        self.node, self.hidden, self.in_link = 0, 0, 0
        self.blocks: list[tuple[int, list[str]]] = []
        self.fresh = True
        self.feed(html)
        self.close()

    def _end(self, at: int) -> None:
        """Ends the open element at this place, and all within."""
        for tag, _ in self.open[at:]:
            self.places[tag].pop()
            self.hidden -= tag in _HIDDEN
            self.in_link -= tag == "a"
            self.fresh |= tag not in _INLINE
        self.node = self.open[at][1]
        del self.open[at:]

    def _last(self, tags: set[str]) -> int:
        """The place of the innermost open element with one of these tags, or -1."""
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=-1)

    def _end_last(self, tags: set[str], within: set[str]) -> None:
        """Ends the innermost open element with one of these tags, unless one of `within` began after it."""
        at = self._last(tags)
        if at > self._last(within):
            self._end(at)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID:
            if tag == "br":
                self.handle_data(" ")
            self.fresh |= tag == "hr"
            return
        if tag == "body":
            self._end_last({"head"}, set())
        if tag not in _INLINE:
            self._end_last({"p"}, {"table", "button", "object"})
            if tag in _ENDS:
                self._end_last(_ENDS[tag], {"ul", "ol", "dl", "table", "select"})
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append((tag, self.node))
        self.hidden += tag in _HIDDEN
        self.in_link += tag == "a"
        if tag not in _INLINE:
            words = {w for name, value in attrs if tag not in ("html", "body") and name in ("class", "id", "role") and value for w in _WORD.findall(value.lower())}
            self.parents.append(self.node)
            self.tags.append(tag)
            self.seen.append([f"tag:{tag}", *(f"word:{w}" for w in sorted(words))])
            self.own.append(0)
            self.links.append(0)
            self.node, self.fresh = len(self.parents) - 1, True

    def handle_endtag(self, tag: str) -> None:
        at = self._last({tag})
        if at >= 0:
            self._end(at)

    def handle_data(self, data: str) -> None:
        if self.hidden > 0:
            return
        if self.fresh or not self.blocks:
            self.blocks.append((self.node, []))
            self.fresh = False
        self.blocks[-1][1].append(data)
        size = len(data.strip())
        self.own[self.node] += size
        self.links[self.node] += size if self.in_link > 0 else 0

    def features(self) -> list[list[str]]:
        """What is seen of each node."""
        size, links, named = self.own[:], self.links[:], self.named()
        for k in range(len(size) - 1, 0, -1):
            size[self.parents[k]] += size[k]
            links[self.parents[k]] += links[k]
        return [
            [x for x in seen if x in _NAMES] if named[k] else [*seen, f"own:{min(own, 1023).bit_length() // 2}", f"links:{4 * links[k] // size[k] if size[k] else -1}"]
            for k, (seen, own) in enumerate(zip(self.seen, self.own, strict=True))
        ]

    def _with_parents(self, nodes: Iterable[int]) -> set[int]:
        out = {0}
        for k in nodes:
            while k not in out:
                out.add(k)
                k = self.parents[k]
        return out

    def named(self) -> list[int]:
        """For each node the outermost element around it, or itself, that markup names as furniture; 0 if there is none.

        Names don't count on the first article and main element and what is around them, on articles outside
        others, and on an element with over a hundred characters and ten times the text of all that has no such
        name: it holds the page.
        """
        spared = self._with_parents(self.tags.index(x) for x in _ARTICLE if x in self.tags)
        inner = [False]
        for k in range(1, len(self.tags)):
            inner.append(inner[self.parents[k]] or self.tags[self.parents[k]] == "article")
            if self.tags[k] in _ARTICLE and not inner[k]:
                spared.add(k)
        names = {k for k, seen in enumerate(self.seen) if not _NAMES.isdisjoint(seen)} - spared
        while True:
            out, text = [0], Counter({0: self.own[0] - self.links[0]})
            for k in range(1, len(self.tags)):
                out.append(out[self.parents[k]] or (k if k in names else 0))
                text[out[k]] += self.own[k] - self.links[k]
            most = max(text, key=text.__getitem__)
            if text[most] <= 10 * max(10, text[0]):
                return out
            names.remove(most)

    def labels(self) -> list[int] | None:
        """The kind of each node, if the page marks its article."""
        if _ARTICLE.isdisjoint(self.tags):
            return None
        named = self.named()
        around = self._with_parents(k for k, tag in enumerate(self.tags) if tag in _ARTICLE and not named[k])
        out = [_STRUCTURE]
        for k in range(1, len(self.tags)):
            above = out[self.parents[k]]
            if above == _FURNITURE or named[k]:
                out.append(_FURNITURE)
            elif self.tags[k] in _ARTICLE or above == _CONTENT:
                out.append(_CONTENT)
            else:
                out.append(_STRUCTURE if k in around else _FURNITURE)
        return out


Model = dict[str, tuple[float, ...]]


def _scaled(values: list[float]) -> list[float]:
    total = sum(values) or 1.0
    return [max(x / total, 1e-200) for x in values]


def _content(page: _Page, model: Model) -> list[float]:
    """The probability of each node to be content, by messages up the tree and down again."""
    below = [model[f"below:{kind}"] for kind in _KINDS]
    up = []
    for seen in page.features():
        logs = [sum(x) for x in zip(*(model[x] for x in seen if x in model), strict=True)] or [0.0] * len(_KINDS)
        top = max(logs)
        up.append(_scaled([math.exp(max(x - top, -300)) for x in logs]))
    sent = [[1.0] * len(_KINDS)] * len(up)
    for k in range(len(up) - 1, 0, -1):
        own = up[k]
        sent[k] = _scaled([sum(map(mul, to, own)) for to in below])
        up[page.parents[k]] = _scaled(list(map(mul, up[page.parents[k]], sent[k])))
    out = [_scaled(list(map(mul, up[0], model["root"])))]
    for k in range(1, len(up)):
        rest = [x / y for x, y in zip(out[page.parents[k]], sent[k], strict=True)]
        down = [sum(x * to[kind] for x, to in zip(rest, below, strict=True)) for kind in _KINDS]
        out.append(_scaled(list(map(mul, up[k], down))))
    return [x[_CONTENT] for x in out]


def fit_main_text(pages: DataFrame, html: str = "html", max_pages: int = 4_000) -> Model:
    """Counts what labelled pages show, in a sample of about `max_pages` pages spread by a hash.

    Names of furniture begin with a hundred sightings as such, which pages can outweigh.
    """
    pages = pages.select(F.col(html).alias("html")).filter(F.col("html").isNotNull())
    share = max_pages / max(max_pages, pages.count())
    sample = pages.filter(F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < share * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[tuple[str, int]] = Counter()
        for batch in batches:
            for text in batch.column("html"):
                page = _Page(text.as_py())
                labels = page.labels()
                if labels:
                    for k, seen in enumerate(page.features()):
                        total.update((x, labels[k]) for x in seen)
                        total[f"below:{labels[page.parents[k]]}" if k else "root", labels[k]] += 1
        names = [x for x, _ in total]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([y for _, y in total], pa.int32()), pa.array(total.values(), pa.int64())], ["seen", "label", "n"])

    counts: Counter[tuple[str, int]] = Counter()
    for x, label, n in sample.mapInArrow(count, "seen string, label int, n bigint").groupBy("seen", "label").agg(F.sum("n")).collect():
        counts[x, label] += n
    nodes = [max(100, sum(n for (x, y), n in counts.items() if y == kind and x.startswith("tag:"))) for kind in _KINDS]
    seen = {x for x, _ in counts if ":" in x and not x.startswith("below:")} | {f"tag:{x}" for x in ("h1", "h2", "h3", "p")} | _NAMES
    model = {}
    for x in seen:
        odds = [math.log((counts[x, y] + (100 if x in _NAMES and y == _FURNITURE else 1)) / (nodes[y] + 2)) for y in _KINDS]
        # Furniture of all pages is richer than what stands around marked articles.
        odds[_FURNITURE] = max(odds[_FURNITURE], odds[_CONTENT] - 3)
        model[x] = tuple(odds)
    for x in _ARTICLE:
        model[f"tag:{x}"] = (-20.0, 0.0, -20.0)
    for x, first in (("root", (98, 1, 1)), (f"below:{_STRUCTURE}", (5, 5, 5)), (f"below:{_CONTENT}", (0.01, 95, 5)), (f"below:{_FURNITURE}", (0.01, 0.01, 100))):
        both = [counts[x, y] + first[y] for y in _KINDS]
        model[x] = tuple(n / sum(both) for n in both)
    return model


def main_text(model: Model, html: Column) -> Column:
    """The text of a page's content: blocks in order, one on each line, with single spaces; empty for a null or a page without content."""

    def extract(pages: pa.Array) -> pa.Array:
        out = []
        for html in pages:
            page = _Page(html.as_py() or "")
            content = _content(page, model)
            blocks = (_SPACE.sub(" ", "".join(parts)).strip() for node, parts in page.blocks if content[node] >= 0.5)
            out.append("\n".join(x for x in blocks if x))
        return pa.array(out, pa.string())

    return F.arrow_udf(extract, "string")(html)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return pages.select("page_id", "url", main_text(fit_main_text(pages), F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))
