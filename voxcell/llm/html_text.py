"""The main text of web pages by scoring the tree of a page.

A page is parsed into a tree, and what is never main text by its tag, role or class is set aside, however much text it
holds. Each paragraph then passes points for its length and its commas on to its ancestors, half as many with each level. An
ancestor loses the share of its text that lies in links. The best ancestor is the container of the article; siblings that
read like text are kept with it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column

from voxcell.llm.text_udf import text_udf

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin and end a block of text; within a block, tags do not break the text.
BLOCK = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table
    tbody td tfoot th thead title tr ul""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Start tags that end an open element of the given kinds, unless one of the last kinds lies between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}),
        "th": ({"td", "th"}, {"table", "tr"}), "option": ({"option"}, {"select"}), "body": ({"head"}, set())}
INSIDE_P = frozenset("td th li dd button object caption".split())
#: Elements that are never main text.
NOISE_TAGS = frozenset("""aside button canvas datalist dialog footer form head header iframe input link menu meta nav noscript
    object script select style svg template textarea title""".split())
NOISE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Words in a class or id that mark an element as no main text.
NOISE_WORDS = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices pager
    pagination popup promo promotion recommended related replies reply respond share sharing sidebar signup social sponsor
    sponsored subscribe subscription toolbar widget widgets""".split())
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Of these, words that in an article's own parts name its headline.
TOP_WORDS = frozenset("banner header masthead".split())
#: Names such as ``has-sidebar`` tell how a page is laid out, not what an element is.
LAYOUT_NAMES = re.compile(r"\b(?:has|with|no|without)[-_]\w+", re.IGNORECASE)
#: Elements that stand once on a page, so what holds one of them wraps the page, whatever it is called.
LANDMARKS = frozenset("main nav h1".split())
#: Deeper elements become siblings, as in browsers. Only pages with unclosed tags get there.
DEEPEST = 512


class Node:
    __slots__ = ("tag", "attrs", "parent", "depth", "items", "closed", "noise", "size", "linked", "score")

    def __init__(self, tag: str, attrs: dict[str, str | None], parent: Node | None):
        self.tag, self.attrs, self.parent = tag, attrs, parent
        self.depth = parent.depth + 1 if parent else 0
        self.items: list[Node | str] = []
        self.closed = self.noise = False
        self.size = self.linked = self.score = 0.0

    def children(self) -> Iterator[Node]:
        return (x for x in self.items if isinstance(x, Node) and not x.noise)

    def above(self) -> Iterator[Node]:
        node = self.parent
        while node:
            yield node
            node = node.parent


class TreeParser(HTMLParser):
    """Builds the tree; closes paragraphs, list items and cells whose end tag is left out."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Node("", {}, None)
        self.nodes: list[Node] = []  # in page order
        self.n_open: Counter[str] = Counter()  # open elements by tag
        self.flattened: Counter[str] = Counter()  # of those too deep to be opened

    def _leave(self, node: Node) -> None:
        """End ``node`` and all open elements inside it."""
        while self.open is not node.parent:
            self.n_open[self.open.tag] -= 1
            self.open = self.open.parent

    def _close(self, kinds: set[str], within: set[str] | frozenset[str]) -> None:
        if not any(self.n_open[kind] for kind in kinds):
            return
        node = self.open
        while node.parent and node.tag not in kinds:
            if node.tag in within:
                return
            node = node.parent
        if node.parent:
            self._leave(node)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ENDS:
            self._close(*ENDS[tag])
        if tag in BLOCK:
            self._close({"p"}, INSIDE_P)
        node = Node(tag, dict(attrs), self.open)
        self.open.items.append(node)
        self.nodes.append(node)
        if tag in VOID:
            return
        if node.depth > DEEPEST:
            self.flattened[tag] += 1
        else:
            self.n_open[tag] += 1
            self.open = node

    def handle_endtag(self, tag: str) -> None:
        if self.flattened[tag]:
            self.flattened[tag] -= 1
        elif self.n_open[tag]:
            node = self.open
            while node.tag != tag:
                node = node.parent
            node.closed = True
            self._leave(node)

    def handle_data(self, data: str) -> None:
        self.open.items.append(data)


def _named_noise(node: Node, allowed: frozenset[str] = frozenset()) -> bool:
    named = LAYOUT_NAMES.sub("", f"{node.attrs.get('class') or ''} {node.attrs.get('id') or ''}")
    return not (NOISE_WORDS - allowed).isdisjoint(word.lower() for word in WORDS.findall(named))


def _mark_noise(parser: TreeParser) -> None:
    """Mark what is set aside.

    Kept are, whatever they are called, the page's main element and the body with all that holds them, and what wraps a
    landmark. A form around these is only a wrapper; its controls are set aside. An element that should be set aside by its tag
    but was never closed is kept if it swallowed the main element.
    """
    nodes, wraps, aside = parser.nodes, set(), set()
    for node in nodes:  # parents before children
        if node.parent in aside or _named_noise(node) and node.tag not in ("html", "body"):
            aside.add(node)
    for node in reversed(nodes):
        if node.tag in LANDMARKS or node in wraps:
            wraps.add(node.parent)
    main = next((n for n in nodes if n.tag == "main"), None) or next((n for n in nodes if n.tag == "article" and n not in aside), None)
    holds_main = {main, *main.above()} if main else set()
    for node in nodes:
        inside = node.parent.tag == "article" or node.parent in holds_main and node.parent.tag == "main"
        if node.parent.noise:
            node.noise = True
        elif node in holds_main and not (node.tag in NOISE_TAGS and node.closed and node.tag != "form"):
            continue
        elif node.tag in NOISE_TAGS:
            node.noise = not (node.tag == "header" and inside or node.tag == "form" and node in wraps)
        elif node.tag not in ("html", "body"):
            node.noise = ("hidden" in node.attrs or (node.attrs.get("role") or "").lower() in NOISE_ROLES
                          or node not in wraps and _named_noise(node, TOP_WORDS if inside else frozenset()))


def _blocks(node: Node) -> list[str]:
    """The blocks of text below a node in page order, each with single blanks."""
    found, run = [], []

    def end() -> None:
        if text := " ".join("".join(run).split()):
            found.append(text)
        run.clear()

    stack: list[Node | str | None] = [node]
    while stack:
        item = stack.pop()
        if item is None:
            end()
        elif isinstance(item, str):
            run.append(item)
        elif item.tag == "br":
            run.append(" ")
        elif not item.noise:
            if item.tag in BLOCK:
                end()
                stack.append(None)
            stack += reversed(item.items)
    end()
    return found


def _measure(nodes: list[Node]) -> None:
    """Give each element the length of its text and of the text in links, then score it by its paragraphs."""
    for node in reversed(nodes):  # children before parents
        if node.noise:
            continue
        own = "".join(x for x in node.items if isinstance(x, str)).strip()
        node.size += len(own)
        node.linked = node.size if node.tag == "a" else node.linked + 0.0
        node.score += min(len(own) / 100, 3) + own.count(",") + 1 if own else 0
        node.parent.size += node.size
        node.parent.linked += node.linked
        if node.tag == "p" or node.tag not in BLOCK:  # these hand everything to what holds them
            node.parent.score += node.score
            node.score = 0.0
        else:
            node.parent.score += node.score / 2


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by line ends; empty if the page has no text.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments. Lists of links
    are left out beside an article, as menus without a name, but kept inside it, like its sources. Time grows in proportion to
    the page, also if no tag is ever closed.
    """
    parser = TreeParser()
    parser.feed(html or "")
    parser.close()
    _mark_noise(parser)
    _measure(parser.nodes)
    best = max((n for n in parser.nodes if not n.noise and n.tag in BLOCK and n.size),
               key=lambda n: n.score * (1 - n.linked / n.size), default=parser.root)
    while not best.closed and best.parent and best.parent.tag in BLOCK - {"body", "html"}:
        best = best.parent  # without an end tag, an element begins in the middle of the text that it seems to hold
    container = next((n for n in [best, *best.above()] if n.tag in ("article", "main")), None)
    if container:
        return "\n".join(_blocks(container))
    if best.tag in ("body", "html", "") or not best.parent:
        for node in best.children():  # menus without a name
            node.noise = node.tag in ("ul", "ol", "div", "section", "table") and node.linked > 0.5 * node.size and node.size < best.size
        return "\n".join(_blocks(best))
    reads = [n for n in best.parent.children() if n is best or n.size and n.linked < 0.25 * n.size and (
        n.score >= 0.2 * best.score or n.tag in HEADINGS or n.tag in ("p", "pre", "blockquote", "ul", "ol", "table"))]
    return "\n".join(block for node in reads for block in _blocks(node))


def main_text_column(html: Column) -> Column:
    """:func:`main_text` of a column; a null page has an empty text."""
    @text_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return extract(html)
