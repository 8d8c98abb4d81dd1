"""Main text of web pages through consensus paths per host.

A single page is easily misread, but the pages of a host share a template. Each
page scores its containers and votes for the path of the best one, written as
tags and classes without page-specific numbers. Spark adds the votes per host,
and every page that has most of its text at the path that won is then read there.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import attach, unused_name

# Comments, declarations, self-closed drawings, elements whose content is not text, and tags; quotes in tags may hold ">".
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?:svg|math)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    r"|<(?P<raw>script|style|textarea|title|noscript|template|iframe|svg|math|object)\b[^>]*>.*?(?:</(?P=raw)\b[^>]*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)(?:>|((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|([^>]*)(?:>|\Z))",
    re.DOTALL | re.IGNORECASE)
_NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

_ADDRESS = re.compile(r"\bhref\b", re.IGNORECASE)

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
CONTAINERS = {"article", "main", "section", "div", "td", "body"}
BLOCKS = CONTAINERS | {
    "address", "aside", "blockquote", "dd", "details", "dialog", "dl", "dt", "fieldset", "figcaption", "figure", "footer",
    "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "html", "li", "menu", "nav", "ol", "p", "pre", "summary",
    "table", "tbody", "tfoot", "th", "thead", "tr", "ul"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that end without an end tag when one of these opens; every block also ends a paragraph.
IMPLIED_END = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
               "tr": {"td", "th", "tr"}, "tbody": {"td", "th", "tr", "thead", "tbody"}, "body": {"head"}}

SKIPPED_TAGS = {"aside", "button", "dialog", "footer", "form", "head", "menu", "nav", "select"}
# Words of classes, ids and roles that mark parts outside an article.
SKIPPED_WORDS = {
    "banner", "breadcrumb", "breadcrumbs", "complementary", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "newsletters", "notice", "notices", "pager", "pagination", "popup", "popups", "promo", "promos", "related", "search",
    "share", "sharing", "sidebar", "sidebars", "social", "sponsor", "sponsored", "sponsors", "subscribe", "subscription",
    "subscriptions", "toolbar"}
# The same for parts that can be longer than the article itself.
LONG_PARTS = {
    "ad", "ads", "advert", "advertisement", "advertisements", "advertising", "adverts", "comment", "commentlist", "comments",
    "consent", "contentinfo", "cookie", "cookiebanner", "cookiebar", "cookieconsent", "cookies", "disqus", "footer", "replies"}
PAGE_HEADS = {"header", "masthead"}
# Browsers read elements that are nested deeper as siblings, too.
DEEPEST = 512
PROSE_ENDS = frozenset(".!?…:;\"'”»)")


class Skip(IntEnum):
    """Whether an element is left out, and what shows that it wraps the article after all."""

    NO = 0
    UNLESS_PROSE = 1  # nearly all prose of the page, or most of it and the main heading
    UNLESS_TITLED = 2  # most of the prose and the main heading
    ALWAYS = 3


class Element(NamedTuple):
    """An open element. ``path`` is that of its container; ``part`` is the number of the skipped part it lies in, or 0."""

    tag: str
    path: str
    part: int
    in_article: bool


@dataclass
class Part:
    """An element that may be left out, with the prose and main headings in it; part 0 is the page."""

    parent: int
    skip: Skip
    prose: int = 0
    titled: bool = False


class Block(NamedTuple):
    """A text with the path of its container. ``running`` marks headings, prose and bylines, but no links or labels."""

    path: str
    text: str
    running: bool


def _inside(path: str, container: str) -> bool:
    return path == container or path.startswith(container + "/")


@dataclass
class Page:
    """Text blocks in page order, and the scores of their containers."""

    blocks: list[Block] = field(default_factory=list)
    scores: Counter = field(default_factory=Counter)

    def best_path(self) -> str:
        """The deepest container that holds at least nine tenths of the page's score, widened.

        Inside an ``article`` or ``main`` that element is taken as a whole.
        """
        total, below = sum(self.scores.values()), Counter()
        for path, score in self.scores.items():
            steps = path.split("/")
            for n in range(1, len(steps) + 1):
                below["/".join(steps[:n])] += score
        best = max((p for p, score in below.items() if score >= 0.9 * total), key=lambda p: (p.count("/"), p), default="")
        steps = best.split("/")
        last = max((i for i, s in enumerate(steps) if s.split(".")[0] in ("article", "main")), default=len(steps) - 1)
        return self.widened("/".join(steps[:last + 1]))

    def widened(self, path: str) -> str:
        """The highest container around ``path`` that adds only running text, such as a title or a lead beside the body."""
        outside, found = [b for b in self.blocks if not _inside(b.path, path)], path
        while outside and "/" in path:
            path = path.rpartition("/")[0]
            added = [b for b in outside if _inside(b.path, path)]
            if not all(b.running for b in added):
                break
            if added:
                found, outside = path, [b for b in outside if not _inside(b.path, path)]
        return found

    def text_at(self, path: str) -> str:
        """All blocks at or below ``path``, joined by an empty line."""
        return "\n\n".join(b.text for b in self.blocks if _inside(b.path, path))

    def article(self, host_path: str | None) -> str:
        """Text at the host's path if that holds most of the page's score, else at the page's own best path.

        A host can have several templates; the path of one may hold just a teaser in another.
        """
        there = sum(score for path, score in self.scores.items() if host_path and _inside(path, host_path))
        return self.text_at(self.widened(host_path) if 2 * there > sum(self.scores.values()) else self.best_path())


@lru_cache(maxsize=4096)
def step(tag: str, attributes: str, in_article: bool) -> tuple[str, Skip]:
    """Generalised path step of an element, and whether its tag or name puts it outside the article.

    A step is the tag with its sorted classes. Classes with digits are left
    out, as they tend to number single posts.
    """
    names = [(m[1].lower(), m[2] or m[3] or m[4] or "") for m in _NAMED.finditer(attributes)] if attributes else []
    classes = sorted({c for kind, value in names if kind == "class" for c in value.lower().split() if not re.search(r"[\d/]", c)})
    if tag in SKIPPED_TAGS or tag == "header" and not in_article:
        # Some sites wrap every page in a form.
        skip = Skip.UNLESS_PROSE if tag == "form" else Skip.ALWAYS
    else:
        skip = Skip.NO
    for _, value in names:
        for name in value.split():
            # "commentList" counts as "comment", too.
            words = {w.lower() for w in re.findall(r"[A-Za-z]+", name)} | {w.lower() for w in re.findall(r"(?<![A-Za-z])[A-Z]?[a-z]+", name)}
            # "has-sidebar" and "with-ads" describe the page around the text.
            if not {"has", "with", "no", "without"} & words:
                if words & LONG_PARTS:
                    skip = max(skip, Skip.UNLESS_TITLED)
                elif words & SKIPPED_WORDS or words & PAGE_HEADS and not in_article:
                    skip = max(skip, Skip.UNLESS_PROSE)
    return ".".join([tag, *classes]), skip


def left_out(parts: list[Part]) -> list[bool]:
    """Whether each part is left out, alone or with one around it. An element that wraps the article is not."""
    for part in reversed(parts[1:]):
        # What is left out in any case does not count as prose of the page.
        if part.skip < Skip.UNLESS_TITLED or part.skip == Skip.UNLESS_TITLED and part.titled:
            parts[part.parent].prose += part.prose
            parts[part.parent].titled |= part.titled
    out, total = [False], parts[0].prose
    for part in parts[1:]:
        most = part.prose > 0 and (part.titled and 2 * part.prose > total
                                   or part.skip == Skip.UNLESS_PROSE and 10 * part.prose >= 9 * total)
        out.append(out[part.parent] or part.skip == Skip.ALWAYS or not most)
    return out


def read_page(html: str | None) -> Page:
    """Split a page into text blocks below containers.

    A block ends wherever a block element starts or ends. Character references
    are decoded and white space becomes one space. Scripts, styles, forms,
    menus and other parts that are never article text are left out, unless they
    wrap the article; an ``article`` or ``main`` counts wherever it lies.
    Containers nested more than 512 deep count as one, as in browsers.
    """
    page, html = Page(), html or ""
    stack, top = [], Element("", "", 0, False)
    parts = [Part(0, Skip.NO)]
    found: list[tuple[int, Block, float]] = []
    open_tags: dict[str, int] = {}
    pieces: dict[int, list[str]] = {}
    linked: Counter = Counter()
    link = heading = main_heading = after_heading = False

    def end_block() -> None:
        nonlocal after_heading
        for part, own in pieces.items():
            text = " ".join(unescape("".join(own)).split())
            if text:
                ends, links = text[-1] in PROSE_ENDS, linked[part]
                # A line right after a heading needs no end mark: it names the author or the day.
                running = 2 * links <= len(text) and (heading or after_heading or ends)
                # Prose ends in a mark and is not made of links.
                score = max(1, len(text) - 2 * links) * (1.0 if ends else 0.3)
                found.append((part, Block(top.path, text, running), score))
                after_heading = heading and running
                if ends and running:
                    parts[part].prose += len(text)
                parts[part].titled |= main_heading
        pieces.clear()
        linked.clear()

    def close(n: int) -> None:
        nonlocal top
        for e in stack[n:]:
            open_tags[e.tag] -= 1
        del stack[n:]
        top = stack[-1] if stack else Element("", "", 0, False)

    at = 0
    for token in _TOKEN.finditer(html):
        start = token.start()
        if start > at:
            pieces.setdefault(top.part, []).append(html[at:start])
            if link:
                linked[top.part] += start - at
        at = token.end()
        tag = token[3]
        if tag is None:
            continue
        tag = tag.lower()
        block = tag in BLOCKS
        if block and pieces:
            end_block()
        if block:
            heading = tag in HEADINGS and not token[2]
            main_heading = heading and tag == "h1"
        if token[2]:
            if tag == "a":
                link = False
            if open_tags.get(tag):
                n = next(i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag)
                if block or not any(e.tag in BLOCKS for e in stack[n + 1:]):
                    close(n)
            continue
        if tag in VOID:
            if tag == "hr" and pieces:
                end_block()
            elif tag == "br":
                pieces.setdefault(top.part, []).append(" ")
            continue
        if tag == "a":
            # An anchor without an address is a place in the page, and often never closed.
            link = _ADDRESS.search(token[4] or token[5] or "") is not None
        if block and stack:
            implied = IMPLIED_END.get(tag, ())
            n = len(stack)
            while n and ((own := stack[n - 1].tag) == "p" or own in implied or own not in BLOCKS):
                n -= 1
            if n < len(stack):
                close(n)
        attributes = token[4] or token[5] or ""
        if not attributes and not open_tags.get(tag) and tag not in CONTAINERS and tag not in SKIPPED_TAGS and tag != "header":
            continue  # it only separates blocks, or not even these
        if tag in ("html", "body"):
            if open_tags.get(tag):
                continue
            name, skip = tag, Skip.NO
        else:
            name, skip = step(tag, attributes, top.in_article)
        article = tag in ("article", "main")
        part = 0 if article and not top.in_article else top.part
        if skip:
            parts.append(Part(top.part, skip))
            part = len(parts) - 1
        inner = tag in CONTAINERS and top.path.count("/") < DEEPEST
        top = Element(tag, f"{top.path}/{name}" if inner else top.path, part, top.in_article or article)
        stack.append(top)
        open_tags[tag] = open_tags.get(tag, 0) + 1
    pieces.setdefault(top.part, []).append(html[at:])
    end_block()
    out = left_out(parts)
    for part, block, score in found:
        if not out[part]:
            page.blocks.append(block)
            page.scores[block.path] += score
    return page


def extract_articles(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """Add ``article``, the main text of every page.

    The host is what stands between ``://`` and the next ``/``, ``?`` or ``#``
    of the address; pages without one vote together. A page that has less than
    half of its text at its host's path is read at its own best path. NULL, empty and text-free
    pages give ''. An existing column ``article`` is replaced.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), "://([^/?#]*)", 1))
    # Names that no column of the pages has.
    own_host, own_path, own_html = [unused_name(pages, name) for name in ("_host", "_path", "_html")]
    rows = pages.drop("article").withColumn(own_host, host)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [read_page(v.as_py()).best_path() for v in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.string())], names=["_host", "_path"])

    votes = rows.select(F.col(own_host).alias("_host"), F.col(html)).mapInArrow(vote, "_host string, _path string").filter("_path <> ''")
    winners = (votes.groupBy("_host", "_path").agg(F.count("*").alias("votes"))
               .groupBy("_host").agg(F.max(F.struct("votes", "_path"))["_path"].alias(own_path)).withColumnRenamed("_host", own_host))
    joined = attach(rows, winners, [own_host])
    columns = [c for c in pages.columns if c.lower() != "article"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for path, value in zip(batch.column(own_path).to_pylist(), batch.column(own_html)):
                texts.append(read_page(value.as_py()).article(path))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(texts, pa.string())],
                                             names=[*columns, "article"])

    schema = joined.select(*columns, F.lit("").cast("string").alias("article")).schema
    return joined.select(*columns, own_path, F.col(html).alias(own_html)).mapInArrow(extract, schema)
