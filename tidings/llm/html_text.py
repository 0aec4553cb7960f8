"""Extract the main text of web pages by scoring their element tree.

Paragraphs give points for their length and commas to the elements around them,
less the more of their text stands in links. The container with the most points
holds the article. Beside an article or main element, siblings are kept if they
score well too; elsewhere, unless they are mostly links.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold the article's text.
SKIPPED = frozenset(
    "script style noscript template head title nav footer aside button select textarea input iframe object svg canvas audio video dialog menu".split()
)
# Elements that do not begin a text block of their own.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split()
)
# An open paragraph ends where one of these begins.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)
# Elements that end an open one of the same group: list items, definitions, table parts.
SAME_GROUP = {name: group for group in (("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for name in group}
ROLES = frozenset("navigation banner contentinfo complementary search alert alertdialog dialog menu menubar toolbar".split())
# Words in a class or id that mark menus, adverts, notices and comments.
MARKS = frozenset(
    "ad ads advert advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notification popup modal overlay "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar sidebars footer masthead topbar toolbar share sharing social related recommended newsletter subscribe "
    "subscription signup login comment comments disqus replies widget pagination pager skip hidden".split()
)
# Those whose elements may well hold more text than the article.
LONG_MARKS = frozenset("cookie cookies consent gdpr comment comments disqus replies".split())
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")


class Node:
    __slots__ = ("name", "parent", "items", "skipped", "marks", "own", "weight", "points", "length", "linked")

    def __init__(self, name: str, parent: Node | None, skipped: bool, marks: frozenset = frozenset()):
        self.name, self.parent, self.skipped, self.marks = name, parent, skipped, marks
        self.items: list = []
        self.own = (0, 0, 0.0)
        self.weight, self.points, self.length, self.linked = 0.0, 0.0, 0, 0


def _is_aside(name: str, attributes: dict, node: Node) -> bool:
    if name in SKIPPED or "hidden" in attributes or (attributes.get("role") or "").lower() in ROLES:
        return True
    if name in ("html", "body", "main", "article"):
        return False
    if name == "header":
        while node and node.name not in ("article", "main"):
            node = node.parent
        return node is None
    return bool(re.search(r"display\s*:\s*none", attributes.get("style") or "", re.I))


def _marks(name: str, attributes: dict) -> frozenset:
    """What speaks against an element, unless it turns out to hold the article."""
    if name in ("html", "body", "main"):
        return frozenset()
    found = MARKS.intersection(word.lower() for key in ("class", "id") for word in WORDS.findall(attributes.get(key) or ""))
    return found | {"form"} if name == "form" or (attributes.get("role") or "").lower() == "form" else found


class TreeBuilder(HTMLParser):
    """A tree of blocks; each block lists its child blocks and (text, in a link) pieces in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.node = Node("", None, False)
        self.links = 0

    def close_to(self, node: Node) -> None:
        self.node, self.links = node, 0

    def handle_starttag(self, name: str, attrs: list) -> None:
        if name == "a":
            self.links = 1
        if name == "br":
            self.node.items.append((" ", False))
        if name in VOID:
            return
        attributes = dict(attrs)
        skipped = _is_aside(name, attributes, self.node)
        marks = _marks(name, attributes)
        if name in INLINE and not skipped and not marks:
            return
        if name in ENDS_PARAGRAPH and self.node.name == "p":
            self.close_to(self.node.parent)
        group, node = SAME_GROUP.get(name, ()), self.node
        while group and node and node.name not in ("ul", "ol", "dl", "table", "select"):
            if node.name in group:
                self.close_to(node.parent)
                break
            node = node.parent
        child = Node(name, self.node, skipped or self.node.skipped, marks)
        self.node.items.append(child)
        self.node = child

    def handle_endtag(self, name: str) -> None:
        if name == "a":
            self.links = 0
        node = self.node
        while node.parent and node.name != name:
            node = node.parent
        if node.parent:
            self.close_to(node.parent)

    def handle_data(self, data: str) -> None:
        if not self.node.skipped:
            self.node.items.append((data, bool(self.links)))


def _kept(root: Node) -> list[Node]:
    """All blocks in page order that are not skipped, parents first."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        if node.skipped:
            continue
        order.append(node)
        stack += [x for x in reversed(node.items) if isinstance(x, Node)]
    return order


def _skip_marked(root: Node) -> None:
    """Skip marked elements, but none around the longest article or main element.

    On pages without article elements, one that holds most of the points stays too.
    """
    order = _kept(root)
    for node in reversed(order):
        own = "".join(x[0] for x in node.items if isinstance(x, tuple)).strip()
        linked = sum(len(x[0].strip()) for x in node.items if isinstance(x, tuple) and x[1])
        if own:
            node.own = len(own), linked, (1 + min(3, len(own) / 100) + own.count(",")) * (1 - min(1, linked / len(own)))
        node.weight += node.own[2]
        if node.parent and not node.marks & LONG_MARKS:
            node.parent.weight += node.weight
    around, found = set(), {}
    for name in ("main", "article"):
        found[name] = node = max((x for x in order if x.name == name and x.weight and not x.marks & LONG_MARKS), key=lambda x: x.weight, default=None)
        while node:
            around.add(node)
            node = node.parent
    for node in order:
        if node.marks and node.name != "article" and node not in around:
            node.skipped = bool(found["article"] or node.marks & LONG_MARKS) or 2 * node.weight <= root.weight


def _score(root: Node) -> list[Node]:
    """Give every paragraph's points to its ancestors; returns all kept blocks in page order."""
    order = _kept(root)
    for node in reversed(order):
        own, linked, points = node.own
        if own:
            # Half for each further step up: the parent is the container, not the body.
            above, part = (node if node.name not in ("p", "li", "pre", "td", "h1", "h2", "h3", "h4", "h5", "h6") else node.parent), 1.0
            while above and part > 0.1:
                above.points += points * part
                above, part = above.parent, part / 2
        node.length, node.linked = node.length + own, node.linked + linked
        if node.parent:
            node.parent.length += node.length
            node.parent.linked += node.linked
    return order


def _blocks(node: Node) -> list[str]:
    """The texts of a container's blocks in page order, without lists that hold only links."""
    out, stack, text = [], [node], []

    def end() -> None:
        block = " ".join("".join(text).split())
        text.clear()
        if block:
            out.append(block)

    while stack:
        item = stack.pop()
        if item is None:
            end()
        elif isinstance(item, tuple):
            text.append(item[0])
        elif not item.skipped and not (item.name in ("ul", "ol") and item.length and item.linked >= 0.9 * item.length):
            end()
            stack.append(None)
            stack += reversed(item.items)
    end()
    return out


def main_text(html: str | None) -> str:
    """The article of one page: blocks joined by one space, "" if there is none."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    _skip_marked(builder.root)
    nodes = _score(builder.root)
    best = max((x for x in nodes if x.length), key=lambda x: x.points, default=None)
    if best is None:
        return ""
    around = best
    while around and around.name not in ("article", "main"):
        around = around.parent
    density = lambda x: 1 - x.linked / max(1, x.length)
    if not around and best.parent:
        for x in best.parent.items:
            if isinstance(x, Node) and x is not best and x.length and density(x) <= 0.5:
                x.skipped = True
        return " ".join(_blocks(best.parent))
    best = around or best
    kept = [best]
    if best.parent:
        others = [x for x in best.parent.items if isinstance(x, Node)]
        kept = [x for x in others if x is best or not x.skipped and x.length and density(x) > 0.5 and (x.points * density(x) >= 0.2 * best.points or x.name in ("p", "h1", "h2"))]
    return " ".join(block for node in kept for block in _blocks(node))


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add each page's main text; "" for null, empty and text-free pages.

    Whole pages are parsed, one at a time; a page's row does not depend on others.
    An existing column named ``text`` is replaced.
    """

    @F.pandas_udf("string")
    def extracted(values: pd.Series) -> pd.Series:
        return values.map(main_text, na_action=None).astype(object)

    return pages.withColumn(text, extracted(F.col(html)))
