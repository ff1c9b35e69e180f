"""Main text of web pages: blocks labelled as content or boilerplate by a minimum cut."""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficgeo.sources.tables import read_table

# Elements whose content is never text of the page.
_HIDDEN = "script|style|noscript|template|title|iframe|object|svg|canvas|select|textarea|button"
# What follows a tag's name: only a quote after an equals sign opens a value, which may hold a ">". Each part is
# matched once and for all, and a tag that never ends runs to the page's end, so broken markup costs no more time.
_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+(?:>|\Z)"""
_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({_HIDDEN})(?![^\s/>]){_REST}.*?(?:</\1\s*+>|\Z)|<(/?)([a-z][^\s/>]*+)({_REST})|<[!?][^>]*+(?:>|\Z)""", re.I | re.S)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label link mark meta nobr q s samp small span strike strong sub sup time tt u var wbr math mfrac mi mn mo mover mrow msqrt msub msubsup msup mtext munder".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Opening one of the keys ends the open elements named beside it.
_ENDS = {"li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "tr": ("tr", "td", "th", "p"), "td": ("td", "th", "p"), "th": ("td", "th", "p"), "option": ("option",)}
_MAIN = frozenset(("article", "main"))
_ASIDE = frozenset(("nav", "footer", "aside", "menu", "dialog"))
# Words in class, id or role attributes that tell what surrounds an article.
_HINTS = frozenset(
    "ad ads advert advertisement adverts alert announcement banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright discussion disqus footer gdpr header login masthead "
    "menu modal nav navbar navigation newsletter notice notices notification pager pagination popup promo promoted promotion related replies reply respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe subscription toolbar topbar widget widgets".split())
# Hint words that keep their meaning in any company, and words that leave the meaning of a hint beside them as it is.
_COMMENTS = frozenset("comment comments discussion disqus reply replies respond".split())
_NEUTRAL = frozenset("area bar block bottom box button buttons center inner item items left links list main page posts primary right row secondary section site small text top wrap wrapper".split())
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HINT_WORD = re.compile(r"[a-z]+")

# Costs in hundredths of a logit: how strongly each sign speaks for content.
_BIAS, _IN_MAIN, _PER_WORD, _MOST_WORDS, _SENTENCE, _ALL_LINKS, _HEADING, _PREFORMATTED = -50, 900, 12, 30, 60, -400, 150, 150
# Boilerplate elements and plain hints outweigh everything else; long blocks with few links outweigh a vague hint.
# A main element cancels the hints around it, an article only vague ones, since sidebars and comments hold articles too.
_VAGUE, _NAMED, _SURE = 1, 2, 3
_IN_ASIDE = {0: 0, _VAGUE: -150, _NAMED: -1800, _SURE: -1800}
_NEXT_TO, _SAME_PARENT, _BORDER = 40, 40, 10


@dataclass
class Block:
    """A run of text between block borders, with the element that holds it."""

    parent: int
    heading: bool
    main: bool
    aside: int
    preformatted: bool = False
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def _aside_level(tag: str, attributes: str, in_main: bool) -> int:
    """How surely an element holds boilerplate: names such as ``has-banner`` or ``search-result`` are vague hints."""
    if tag in _ASIDE or tag == "header" and not in_main:
        return _SURE
    level = _VAGUE if tag == "form" else 0
    if not attributes or tag in ("html", "body"):
        return level
    hints = {"comment", "comments", "reply"} if tag in _MAIN else _HINTS - ({"header"} if in_main else set())
    for m in _ATTRIBUTE.finditer(attributes):
        for name in (m[1] or m[2] or m[3] or "").lower().split():
            words = set(_HINT_WORD.findall(name))
            if words & hints:
                plain = words <= hints | _NEUTRAL or (words & _COMMENTS and not words & {"has", "with", "no"})
                level = max(level, _NAMED if plain else _VAGUE)
    return level


def blocks(html: str) -> list[Block]:
    """The page's text in blocks, in page order; unclosed and stray tags are borne with."""
    found: list[Block] = []
    open_tags: list[tuple[str, int, bool, int]] = [("", 0, False, 0)]
    depth: Counter[str] = Counter()
    elements, links, at, current = 0, 0, 0, None

    def add(text: str) -> None:
        nonlocal current
        if current is None:
            if not text or text.isspace():
                return
            tag, parent, main, aside = open_tags[-1]
            if tag in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6") and len(open_tags) > 1:
                parent = open_tags[-2][1]
            current = Block(parent, tag[:1] == "h" and tag[1:].isdigit(), main, aside, tag == "pre")
            found.append(current)
        current.parts.append(text)
        if links:
            current.linked += len(text)

    for m in _MARKUP.finditer(html):
        add(html[at : m.start()])
        at, tag = m.end(), (m[3] or "").lower()
        if tag == "a":
            links = 0 if m[2] else 1
        if tag == "br":
            add(" ") if current else None
        if not tag or tag in _INLINE or tag == "br":
            continue
        current = None
        if m[2]:
            for _ in range(len(open_tags) if depth[tag] else 0):
                ended = open_tags.pop()[0]
                depth[ended] -= 1
                if ended == tag:
                    break
        elif tag not in _VOID:
            links = 0
            ended = _ENDS.get(tag, ("p",))
            while open_tags[-1][0] in ended:
                depth[open_tags.pop()[0]] -= 1
            _, _, main, aside = open_tags[-1]
            elements += 1
            depth[tag] += 1
            if tag in _MAIN and aside <= (_NAMED if tag == "main" else _VAGUE):
                aside = 0
            open_tags.append((tag, elements, main or tag in _MAIN, max(aside, _aside_level(tag, m[4], main))))
    add(html[at:])
    for block in found:
        block.text = " ".join(unescape("".join(block.parts)).split())
    return [b for b in found if b.text]


def content_cost(block: Block) -> int:
    """How much labelling the block as boilerplate costs more than labelling it as content."""
    words = min(_MOST_WORDS, block.text.count(" ") + 1)
    cost = _BIAS + _PER_WORD * words + _IN_MAIN * block.main + _IN_ASIDE[block.aside] + _HEADING * block.heading + _PREFORMATTED * block.preformatted
    cost += _SENTENCE * (block.text[-1] in ".!?\"'”»") + _ALL_LINKS * min(block.linked, len(block.text)) // len(block.text)
    return cost


def minimum_cut(costs: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """The labelling with the least cost: positive ``costs`` are paid by false, negative ones by true, and each
    edge's capacity if its ends differ. Flow goes from the positive nodes to the negative ones along the edges."""
    left = list(costs)
    room: list[dict[int, int]] = [{} for _ in costs]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0) + capacity
        room[b][a] = room[b].get(a, 0) + capacity
    content = [False] * len(costs)
    for start in range(len(costs)):
        while left[start] > 0 and not content[start]:
            before, queue, end = {start: start}, deque([start]), -1
            while queue and end < 0:
                node = queue.popleft()
                for other, capacity in room[node].items():
                    if capacity > 0 and other not in before and not content[other]:
                        before[other] = node
                        if left[other] < 0:
                            end = other
                            break
                        queue.append(other)
            if end < 0:  # no way to a negative node is left from any of these, nor will there be one
                for node in before:
                    content[node] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(before[path[-1]])
            flow = min(left[start], -left[end], *(room[b][a] for a, b in zip(path, path[1:], strict=False)))
            for a, b in zip(path, path[1:], strict=False):
                room[b][a] -= flow
                room[a][b] += flow
            left[start] -= flow
            left[end] += flow
    return content


def main_text(html: str | None) -> str:
    """The article's blocks, joined by an empty line; empty for pages without any and for null."""
    found = blocks(html or "")
    edges, last = [], {}
    for k, block in enumerate(found):
        if k:
            edges.append((k - 1, k, _NEXT_TO if (block.aside > _VAGUE) == (found[k - 1].aside > _VAGUE) else _BORDER))
        if block.parent in last:
            edges.append((last[block.parent], k, _SAME_PARENT))
        last[block.parent] = k
    content = minimum_cut([content_cost(b) for b in found], edges)
    return "\n\n".join(b.text for b, keep in zip(found, content, strict=True) if keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``page_id, url, html``.

    Null and empty pages have an empty text, repeated rows are read each, and an empty table gives no rows.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch["html"]]
            yield pa.record_batch({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())})

    html = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return html.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages."""
    return extract_text(read_table(spark, folder, "pages"))
