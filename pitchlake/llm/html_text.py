"""The main text of web pages by composite text density.

Articles have much text on few tags, menus little text on many tags and links.
Every element of a page gets a density: its characters per tag, lowered as more of
them are links.  The element whose children have the largest densities in sum
holds the article (Sun, Song and Liao, "DOM based content extraction via text
density", 2011).  The least density on the way from the body to it is the
threshold at which text beside it still belongs to the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from math import e, log

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A "<" with another one before its ">" is text, so no page is searched twice for an end that does not come.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S | re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
HEADINGS = frozenset(f"h{i}" for i in range(1, 7))
#: Elements that an opening tag ends without their own closing tag.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
#: Elements that never belong to an article, by tag, role or one of their class names or id.
ASIDE_TAGS = frozenset("nav header footer aside form button dialog menu head".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
_WORD = (r"(?:ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|nav[a-z]*|menu[a-z]*|breadcrumbs?|header|footer|sidebar|side|aside|related|"
         r"share|sharing|social|comments?|replies|respond|disqus|notices?|cookies?|consent|popup|modal|newsletter|subscri[a-z]+|signup|"
         r"login|widget|toolbar|pagination|pager|masthead|copyright|disclaimer)")
#: A whole name: "has-sidebar" or "sidebar-right" tell how a wrapper is laid out, and the article is inside it.
ASIDE_NAME = re.compile(
    rf"(?:(?:site|main|primary|secondary|top|bottom|post)[_-])?{_WORD}(?:[_-]?\d+|[_-](?:{_WORD}|list|area|section|box|bar))*", re.I)
#: Names and tags that are left out even where hardly any other text is on the page.
NEVER_MAIN = re.compile(r"nav|menu|comment|repl|respond|disqus|cookie|consent|breadcrumb|footer|pag", re.I)
WRAPPERS = frozenset(("form", "aside", "header"))
ATTRIBUTE = re.compile(r"([^\s\"'<>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")


#: Share of a page's text with which an element is no longer taken to stand beside the article.
MOSTLY = 0.9


class Node:
    __slots__ = ("tag", "parent", "parts", "aside", "chars", "tags", "link_chars", "link_tags", "density", "loose", "headed")

    def __init__(self, tag: str, parent: Node | None, aside: bool = False) -> None:
        self.tag, self.parent, self.aside, self.loose = tag, parent, aside, False
        self.headed = False  # inside an article, whose header holds its headline
        self.parts: list[Node | str] = []


def _is_aside(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element stands beside the article, and whether it may hold the article all the same."""
    if tag in ASIDE_TAGS:
        return True, tag in WRAPPERS
    if tag in ("html", "body", "main", "article") or not attributes:
        return False, False
    loose = False
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).strip()
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true" or name == "role" and value.lower() in ASIDE_ROLES:
            return True, False
        if name in ("class", "id"):
            for found in filter(ASIDE_NAME.fullmatch, value.split()):
                if NEVER_MAIN.search(found):
                    return True, False
                loose = True
    return loose, loose


def _open_wrappers(nodes: list[Node]) -> None:
    """Take elements for part of the page that hold nearly all its text, such as a form around everything."""
    held = {id(n): sum(len(p.strip()) for p in n.parts if isinstance(p, str)) for n in nodes}
    for n in reversed(nodes[1:]):
        if not n.aside or n.loose:
            held[id(n.parent)] += held[id(n)]
    beside = {id(nodes[0]): False}
    for n in nodes[1:]:
        beside[id(n)] = beside[id(n.parent)] or n.aside and not n.loose
        if n.loose and not beside[id(n)] and held[id(n)] > MOSTLY * held[id(nodes[0])]:
            n.aside = False


def parse(html: str) -> tuple[Node, list[Node]]:
    """The element tree of a page and its nodes, parents first.  Missing end tags are supplied."""
    root = at = Node("html", None)
    nodes, end = [root], 0
    for m in TOKEN.finditer(html):
        if m.start() > end:
            at.parts.append(html[end:m.start()])
        end = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if m[2]:
            node = at
            while node is not None and node.tag != tag:
                node = node.parent
            if node is not None and node.parent is not None:
                at = node.parent
            continue
        if tag not in INLINE:
            node = at
            while node.tag in INLINE:
                node = node.parent
            if node.tag == "p" or node.tag in ENDS.get(tag, ()):
                at = node.parent
                while tag == "tr" and at.tag in ENDS["tr"]:
                    at = at.parent
        node = Node(tag, at)
        node.aside, node.loose = _is_aside(tag, m[4])
        if tag == "header" and at.headed:
            node.aside = False
        node.headed = at.headed or tag in ("article", "main")
        at.parts.append(node)
        nodes.append(node)
        if tag not in VOID and not m[4].endswith("/"):
            at = node
    at.parts.append(html[end:])
    return root, nodes


def _measure(nodes: list[Node]) -> Node:
    """Set the density of every node; returns the body."""
    for n in nodes:
        n.chars = n.tags = n.link_chars = n.link_tags = 0
    for n in reversed(nodes):
        if n.aside:
            continue
        n.chars += sum(len(p.strip()) for p in n.parts if isinstance(p, str))
        if n.tag == "a":
            n.link_chars, n.link_tags = n.chars, n.tags + 1
        if n.parent is not None:
            p = n.parent
            p.chars, p.tags = p.chars + n.chars, p.tags + n.tags + 1
            p.link_chars, p.link_tags = p.link_chars + n.link_chars, p.link_tags + n.link_tags
    body = next((n for n in nodes if n.tag == "body"), nodes[0])
    share = body.link_chars / max(1, body.chars)
    for n in nodes:
        c, t, lc, lt = n.chars, max(1, n.tags), max(1, n.link_chars), max(1, n.link_tags)
        # The base grows with the share of links, which lowers the density of what is mostly links.
        base = log(c * n.link_chars / max(1, c - n.link_chars) + share * c + e)
        n.density = c / t * log(max(1.0, c / lc * t / lt) + e - 1) / log(base + e - 1) if c else 0.0
    return body


def main_text(html: str | None) -> str:
    """The article of a page: one line per block, in page order; empty if there is none."""
    if not html:
        return ""
    root, nodes = parse(html)
    _open_wrappers(nodes)
    body = _measure(nodes)
    sums = {id(n): sum(p.density for p in n.parts if isinstance(p, Node) and not p.aside) for n in nodes}
    inside = [n for n in nodes if n.chars and not n.aside]
    if not inside:
        return ""
    best = max(inside, key=lambda n: (sums[id(n)], n.chars))
    path = [best]
    while path[-1].parent is not None and path[-1] is not body:
        path.append(path[-1].parent)
    threshold = min(n.density for n in path)
    # A page that marks its article says itself how far it goes.
    marked = [n for n in path if n.tag in ("article", "main")]
    top = marked[-1] if marked else path[-1]
    whole = {id(marked[0] if marked else best)}
    blocks: list[list[str]] = [[]]

    def walk(node: Node, keep: bool) -> None:
        stack = [(node, keep, iter(node.parts))]
        while stack:
            node, keep, parts = stack[-1]
            for part in parts:
                if isinstance(part, str):
                    if keep:
                        blocks[-1].append(part)
                elif part.tag == "br":
                    blocks[-1].append(" ")
                elif not part.aside:
                    if part.tag not in INLINE:
                        blocks.append([])
                    belongs = part not in path and (part.density >= threshold or part.tag in HEADINGS)
                    stack.append((part, keep or id(part) in whole or belongs, iter(part.parts)))
                    break
            else:
                stack.pop()
                if node.tag not in INLINE:
                    blocks.append([])

    walk(top, id(top) in whole)
    lines = (" ".join(unescape("".join(b)).split()) for b in blocks)
    return "\n".join(line for line in lines if line)


def extract(html: Column) -> Column:
    """``main_text`` of every page; empty for null."""
    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text)

    return of(html)
