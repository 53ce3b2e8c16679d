"""The main text of web pages, separated from menus, adverts, comments and other boilerplate.

A page is cut into blocks of text at its block-level tags.  A linear classifier judges each
block by the elements around it and by its text, but many blocks say little by themselves:
a one-word paragraph, a date, a caption.  So blocks are labelled together, as a minimum cut.
Each block is tied to "content" and to "boilerplate" by what the classifier holds for and
against it, and to the block before it, and the one before it in the same element, the more
strongly the closer they are in the page's tree.  Maximum flow finds the labelling that cuts
the least of these ties.
"""

from __future__ import annotations

import html
import re
from collections import deque
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from spokestat.llm.arrow_text import append_columns

BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre search section select "
    "summary table tbody td tfoot th thead tr ul".split())
# Elements whose contents are not text of the page.  Those of the first kind reach to the end if never closed.
RAW_TAGS = "script|style|title|textarea"
UNSHOWN_TAGS = "noscript|template|iframe|object|svg|canvas|audio|video"
# A start tag ends open elements of these kinds, up to the nearest element that holds such parts.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
            "th": ("td", "th"), "option": ("option",)}
HOLDERS = frozenset("ul ol menu dl table select body article section div main aside nav".split())

# What an element says about the text inside it, in hundredths of log odds of being content.
TAG_EVIDENCE = {"article": 600, "main": 400, "nav": -900, "menu": -900, "aside": -800, "footer": -800, "header": -500,
                "form": -900, "button": -900, "select": -900, "fieldset": -900, "dialog": -900, "search": -900}
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disclaimer discussion disqus footer form gdpr header legal links login masthead menu modal nav "
    "navbar navigation newsletter notice notices pager pagination popup popular promo promoted promotion recommended "
    "related replies reply respond responses search share sharing sidebar signup social sponsor sponsored subscribe tags "
    "toolbar widget".split())
# Beside one of these, a word names the layout of everything inside ("has-sidebar").
LAYOUT_WORDS = frozenset("has with without no layout".split())
CONTENT_WORDS = frozenset("article articlebody body content entry main post story text".split())
BOILERPLATE_EVIDENCE, CONTENT_EVIDENCE, HIDDEN_EVIDENCE = -800, 350, -900
# How much the next element outwards counts against the ones inside it.
OUTER_SHARE = 0.4

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>{RAW_TAGS})(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*>|\Z)"
    rf"|<(?P<unshown>{UNSHOWN_TAGS})(?=[\s/>]).*?</(?P=unshown)(?=[\s/>])[^>]*>"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
_WORD_BREAK = re.compile(r"(?<=[a-z])(?=[A-Z])|[^A-Za-z]+")
_SENTENCE_END = re.compile(r"[.!?…。！？](?=\s|$)")
_LEGAL = re.compile(r"©|\(c\) ?\d{4}|all rights reserved|(?:use|accept) (?:\w+ )?cookies|privacy policy", re.IGNORECASE)


@dataclass(slots=True)
class Element:
    tag: str
    depth: int
    parent: Element | None
    evidence: float = 0.0
    in_article: bool = False
    # Whether this is boilerplate whatever the elements inside are called.
    closed: bool = False


@dataclass(slots=True)
class Block:
    """A run of text without a block-level tag inside."""

    element: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def _open(tag: str, attributes: str, parent: Element | None) -> Element:
    element = Element(tag, parent.depth + 1 if parent else 0, parent)
    if parent is None:
        return element
    element.in_article = parent.in_article or tag in ("article", "main")
    # A header inside an article holds its headline; others are the head of the site.
    own = 0 if tag == "header" and parent.in_article else TAG_EVIDENCE.get(tag, 0)
    # A form can span the whole page, so it leaves the elements inside to speak for themselves.
    closed = own < 0 and tag != "form"
    if attributes and tag != "body":
        words = {w.lower() for found in _NAMES.findall(attributes) for w in _WORD_BREAK.split("".join(found))}
        if words & BOILERPLATE_WORDS:
            if not words & LAYOUT_WORDS:
                own, closed = min(own, 0) + BOILERPLATE_EVIDENCE, True
        elif words & CONTENT_WORDS:
            own += CONTENT_EVIDENCE
        if _HIDDEN.search(attributes):
            own, closed = own + HIDDEN_EVIDENCE, True
    if parent.closed:
        own = min(own, 0)
    element.closed = closed or parent.closed
    element.evidence = own + OUTER_SHARE * parent.evidence if own else parent.evidence
    return element


def _place_of(tag: str, at: Element) -> Element:
    """The element that a new ``tag`` goes into, after closing those that it ends."""
    ended = ("p", *ENDED_BY.get(tag, ()))
    found = at
    while found.parent is not None and found.tag not in HOLDERS:
        if found.tag in ended:
            at = found.parent
        found = found.parent
    return at


def blocks_of(page: str) -> list[Block]:
    """The non-empty text blocks of a page, in order, with white space collapsed and references decoded."""
    at = _open("html", "", None)
    blocks = [Block(at)]
    link, position = None, 0

    def add(raw: str) -> None:
        if raw:
            text = html.unescape(raw) if "&" in raw else raw
            blocks[-1].parts.append(text)
            if link is not None:
                blocks[-1].linked += len(text.strip())

    for match in _TAG.finditer(page):
        add(page[position:match.start()])
        position = match.end()
        name = (match["name"] or "").lower()
        if name == "br":
            blocks[-1].parts.append("\n")
        elif name == "a":
            link = None if match["end"] else at
        elif name in BLOCK_TAGS:
            if match["end"]:
                found = at
                while found is not None and found.tag != name:
                    found = found.parent
                at = found.parent if found is not None and found.parent is not None else at
            else:
                at = _place_of(name, at)
                at = at if name == "hr" else _open(name, match["attributes"], at)
            # A link that was never closed ends with the element around it.
            if link is not None and at.depth < link.depth:
                link = None
            blocks.append(Block(at))
    add(page[position:])
    for block in blocks:
        block.text = " ".join("".join(block.parts).split())
    return [block for block in blocks if block.text]


def content_evidence(block: Block) -> int:
    """What speaks for a block being content, less what speaks against it, in hundredths of log odds."""
    text = block.text
    words = text.count(" ") + 1
    prose = min(words, 60) * 4 + 60 * min(3, len(_SENTENCE_END.findall(text))) - 80
    if block.element.tag in ("h1", "h2", "h3"):
        prose = max(prose, 30)
    if words < 40 and _LEGAL.search(text):
        prose -= 300
    linked = min(1.0, block.linked / len(text))
    return round(block.element.evidence + prose - 500 * linked * linked)


def _tree_distance(a: Element, b: Element) -> int:
    steps = 0
    while a is not b:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
    return steps


def smoothness_edges(blocks: list[Block]) -> list[tuple[int, int, int]]:
    """(block, earlier block, weight) of neighbours in the page and within an element."""
    edges, last_in = [], {}
    for i, block in enumerate(blocks):
        around = id(block.element.parent)
        if i:
            edges.append((i, i - 1, 240 // (1 + _tree_distance(block.element, blocks[i - 1].element))))
        before = last_in.get(around)
        if before is not None and before != i - 1:
            edges.append((i, before, 80))
        last_in[around] = i
    return edges


def minimum_cut(evidence: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes stay with the source when the cheapest cut parts it from the sink.

    A node is tied to the source by its positive ``evidence`` or to the sink by its negative,
    and each of ``edges`` joins two nodes both ways.  Maximum flow by shortest augmenting
    paths, found level by level.
    """
    supply = [max(e, 0) for e in evidence]
    demand = [max(-e, 0) for e in evidence]
    ends, room = [], []
    arcs: list[list[int]] = [[] for _ in evidence]
    for a, b, weight in edges:
        arcs[a].append(len(ends))
        arcs[b].append(len(ends) + 1)
        ends += [b, a]
        room += [weight, weight]
    while True:
        level = [0 if s else -1 for s in supply]
        queue = deque(i for i, s in enumerate(supply) if s)
        reaches_demand = False
        while queue:
            node = queue.popleft()
            reaches_demand |= demand[node] > 0
            for arc in arcs[node]:
                if room[arc] and level[ends[arc]] < 0:
                    level[ends[arc]] = level[node] + 1
                    queue.append(ends[arc])
        if not reaches_demand:
            return [depth >= 0 for depth in level]
        tried = [0] * len(arcs)
        for start in range(len(supply)):
            path: list[int] = []
            node = start
            while supply[start] and level[start] == 0:
                if demand[node]:
                    flow = min([supply[start], demand[node], *[room[arc] for arc in path]])
                    supply[start] -= flow
                    demand[node] -= flow
                    for arc in path:
                        room[arc] -= flow
                        room[arc ^ 1] += flow
                    path, node = [], start
                elif tried[node] < len(arcs[node]):
                    arc = arcs[node][tried[node]]
                    if room[arc] and level[ends[arc]] == level[node] + 1:
                        path.append(arc)
                        node = ends[arc]
                    else:
                        tried[node] += 1
                elif path:
                    node = ends[path.pop() ^ 1]
                    tried[node] += 1
                else:
                    break


def main_text(page: str) -> str:
    """The content blocks of an HTML page, separated by blank lines; "" if there are none."""
    blocks = blocks_of(page)
    content = minimum_cut([content_evidence(b) for b in blocks], smoothness_edges(blocks))
    return "\n\n".join(block.text for block, kept in zip(blocks, content, strict=True) if kept)


def extract_text(pages: DataFrame, source: str = "html") -> DataFrame:
    """``pages`` with the main text of each page's HTML in a column ``text``.

    A null or empty page, and one without main text, gives an empty text.  A column ``text``
    that ``pages`` already has is replaced, unless the HTML itself is in it.
    """
    return append_columns(pages, "text string", lambda raw: {"text": [main_text(page.decode()) for page in raw]}, source)
