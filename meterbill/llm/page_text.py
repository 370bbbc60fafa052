"""Extract the main text of web pages by composite text density.

Each node of a page gets a density: its characters per tag, less where much of
its text is links.  The node whose children's densities have the largest sum
is the core of the page.  The least density on the path from the body to that
node is the threshold: of every branch that reaches it, the subtree with the
largest sum belongs to the text too.  Parts that name themselves as something else (menus, footers, forms,
adverts, comments) are taken out of the tree first, except those that turn out
to be wrapped around the densest text of the page.
"""

from __future__ import annotations

import math
import re
from html import unescape
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from meterbill.llm.arrow_columns import with_column

# A tag ends at its ">"; one with a stray quote, or never closed, at the first ">" or before the next "<".
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/<>]*)"
    r"(?:((?>(?:[^<>\"']+|\"[^\"]*\"|'[^']*')*))>|([^<>]*)(?:>|(?=<)))", re.S)
_ATTRIBUTE = re.compile(r"([\w-]+)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)")

# Elements whose content is raw text up to their own end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
# What may stand loose between two blocks of the text, however short it is; "" is bare text.
BETWEEN = {"", "p", "h1", "h2", "h3", "h4", "h5", "h6"}
# Never text, wherever they stand.
CONTROLS = {"button", "select", "datalist", "svg"}
# Not the article, unless they are wrapped around it.
ASIDE = {"head", "nav", "header", "footer", "aside", "form", "dialog", "menu"}
# Class, id and role names that mark what is not the article.
NOT_ARTICLE = {"ad", "ads", "advert", "adverts", "advertisement", "aside", "banner", "breadcrumb", "breadcrumbs", "comment",
               "comments", "complementary", "contentinfo", "cookie", "cookies", "consent", "disqus", "footer", "header", "masthead",
               "menu", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup", "promo", "promotion",
               "related", "replies", "respond", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
               "toolbar", "widget"}
# A start tag in the first set ends an open element in the second.
CLOSES = {
    **dict.fromkeys(("address", "article", "aside", "blockquote", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2",
                     "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"), {"p"}),
    "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
    "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"},
}
_SCOPE = {"article", "body", "div", "dl", "main", "ol", "section", "table", "ul", "html", "blockquote"}


class Node:
    __slots__ = ("name", "parent", "children", "out", "marked", "chars", "tags", "link_chars", "link_tags", "density", "total", "best",
                 "inline")

    def __init__(self, name: str, parent: Node | None, out: bool = False, marked: bool = False):
        self.name, self.parent, self.out, self.marked = name, parent, out, marked
        self.children: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0
        self.best, self.inline = self, name in INLINE


def _marked(attributes: str) -> bool:
    """Whether one of an element's class, id or role names, or a hyphenated part of one, marks it."""
    return "=" in attributes and any(
        name.lower() in ("class", "id", "role") and not NOT_ARTICLE.isdisjoint(re.split(r"[\s\"'_-]+", value.lower()))
        for name, value in _ATTRIBUTE.findall(attributes))


def parse(html: str) -> tuple[Node, list[Node]]:
    """The page's tree, without scripts and controls, and its nodes in page order."""
    root = node = Node("html", None)
    nodes, at = [root], 0
    while (m := _TAG.search(html, at)) is not None:
        if m.start() > at and not node.out:
            node.children.append(html[at: m.start()])
        at = m.end()
        name, attributes = (m[2] or "").lower(), m[3] or m[4] or ""
        if not name or name in ("html", "body"):
            continue
        if m[1]:
            open_node = node
            while open_node.parent is not None and open_node.name != name and not (name in INLINE and open_node.name in _SCOPE):
                open_node = open_node.parent
            if open_node.parent is not None and open_node.name == name:
                node = open_node.parent
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name in CLOSES:
            open_node = node
            while open_node.parent is not None and open_node.name not in CLOSES[name] and open_node.name not in _SCOPE:
                open_node = open_node.parent
            if open_node.name in CLOSES[name]:
                node = open_node.parent
        child = Node(name, node, node.out or name in CONTROLS, name in ASIDE or _marked(attributes))
        if not child.out:
            node.children.append(child)
            nodes.append(child)
        if name not in EMPTY and not attributes.endswith("/"):
            node = child
    if not node.out:
        node.children.append(html[at:])
    return root, nodes


def _box(nodes: list[Node]) -> list[Node]:
    """The nodes, with bare text beside blocks put into nodes without a name."""
    for node in reversed(nodes):
        blocks = [isinstance(c, Node) and not c.inline for c in node.children]
        if True not in blocks:
            continue
        node.inline = False
        children, node.children = node.children, []
        for is_block, run in groupby(zip(blocks, children), key=lambda c: c[0]):
            run = [c for _, c in run]
            if not is_block and any(isinstance(c, Node) or c.strip() for c in run):
                box = Node("", node)
                box.children = run
                for c in run:
                    if isinstance(c, Node):
                        c.parent = box
                run = [box]
            node.children += run
    out, stack = [], [nodes[0]]
    while stack:
        node = stack.pop()
        out.append(node)
        stack.extend(c for c in reversed(node.children) if isinstance(c, Node))
    return out


def _measure(nodes: list[Node]) -> None:
    """Composite density of every node, and the sum of its blocks'; one without blocks counts itself."""
    for node in reversed(nodes):
        node.chars = node.tags = node.link_chars = node.link_tags = 0
        node.density = 0.0
        for child in node.children:
            if isinstance(child, str):
                node.chars += len(child.strip())
            else:
                node.chars += child.chars
                node.tags += child.tags + (child.name != "")
                node.link_chars += child.chars if child.name == "a" else child.link_chars
                node.link_tags += child.link_tags + (child.name == "a")
    body = nodes[0]
    share = body.link_chars / max(1, body.chars)
    for node in reversed(nodes):
        if node.chars:
            plain = max(1, node.chars - node.link_chars)
            base = math.log(node.chars / plain * node.link_chars + share * node.chars + math.e)
            links = node.chars / max(1, node.link_chars) * max(1, node.tags) / max(1, node.link_tags)
            node.density = node.chars / max(1, node.tags) * math.log(max(links, 1.0000001)) / base
        blocks = [c for c in node.children if isinstance(c, Node) and not c.inline]
        node.total = sum(c.density for c in blocks) or node.density
        node.best = max((node, *(c.best for c in blocks)), key=lambda n: n.total)


def _is_links(node: Node) -> bool:
    return 2 * node.link_chars >= node.chars


def _prune(nodes: list[Node]) -> list[Node]:
    """The nodes that remain without the marked parts; those around the densest text stay.

    A marked part that stands beside an article and holds none itself is no
    wrapper, however long it is: readers' comments often outweigh what they are
    about.  Forms are judged by density alone.
    """
    if not any(n.marked for n in nodes):
        return nodes
    densest = nodes[0].best
    # A lone paragraph counts as much as what it stands in, so go on to a child with nearly all of the text.
    while (part := next((c for c in densest.children if isinstance(c, Node) and not c.inline
                         and 4 * c.density > 3 * densest.total), None)) is not None:
        densest = part
    around, wrappers, holds_article = set(), set(), False
    node = None if _is_links(densest) else densest
    while node is not None:
        around.add(node)
        holds_article |= node.name in ("article", "main") and not node.marked
        if holds_article or node.name == "form":
            wrappers.add(node)
        node = node.parent
    inside, beside = set(), False
    for node in nodes:
        if node.marked and node.name != "form" or node.parent in inside:
            inside.add(node)
        elif node.name in ("article", "main") and node.chars and node not in around:
            beside = True
    if not beside:
        wrappers = around
    left, kept = [], {None}
    for node in nodes:
        if node.parent in kept and (not node.marked or node in wrappers):
            kept.add(node)
            left.append(node)
    for node in left:
        node.children = [c for c in node.children if isinstance(c, str) or c in kept]
    return left


def _dense(body: Node) -> list[Node]:
    """The densest subtree of every branch that reaches the threshold, in page order, with loose text between them."""
    tops, above = {body.best}, set()
    threshold, node = body.best.density, body.best
    while node.parent is not None:
        node = node.parent
        above.add(node)
        threshold = min(threshold, node.density)
    found, loose, stack = [], [], [body]
    while stack:
        node = stack.pop()
        reaches = node.density >= threshold
        if reaches and node not in above and not _is_links(node.best):
            tops.add(node.best)
            up = node.best
            while up is not node:
                up = up.parent
                above.add(up)
        if node in tops:
            found += [*loose, node]
            loose = []
        elif node in above or reaches:
            stack.extend(c for c in reversed(node.children) if isinstance(c, Node) and not c.inline)
        elif node.name in BETWEEN and node.parent in above and not _is_links(node) and (found or node.name[:1] == "h"):
            loose.append(node)
    return found


def _core(nodes: list[Node]) -> list[Node]:
    """The parts of the page that hold its text, in page order.

    An article with dense text is taken whole, as its short paragraphs may be below the threshold.
    """
    out: dict[Node, None] = {}
    for top in _dense(nodes[0]):
        node = top
        while node is not None:
            if node.name in ("article", "main"):
                top = node
            node = node.parent
        out[top] = None
    return list(out)


def _blocks_of(tops: list[Node]) -> list[str]:
    out, part = [], []
    stack: list = list(reversed(tops))
    while stack:
        item = stack.pop()
        if item is None:
            out.append("".join(part))
            part = []
        elif isinstance(item, str):
            part.append(item)
        elif item.name == "br":
            part.append(" ")
        elif item.name in INLINE:
            stack.extend(reversed(item.children))
        else:
            stack += [None, *reversed(item.children), None]
    return [" ".join(unescape(b).split()) for b in [*out, "".join(part)]]


def main_text(html: str) -> str:
    """The article of one page: its blocks in order, one to a line."""
    nodes = _box(parse(html)[1])
    _measure(nodes)
    left = _prune(nodes)
    if left is not nodes:
        _measure(left)
    return "\n".join(b for b in _blocks_of(_core(nodes)) if b)


def extract_text(pages: DataFrame, source: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of each page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by a line feed.  Null or empty pages, and pages
    of nothing but links in menus, give an empty text.  Unclosed tags
    end where their container does.  Every other column stays; one called
    ``name`` is replaced.
    """
    return with_column(pages, source, name, "string",
                       lambda texts: pa.array([main_text(t) if t else "" for t in texts.to_pylist()], pa.string()))
