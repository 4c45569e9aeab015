"""The main text of web pages, found by composite text density.

Each page is read into a tree. Parts that are no text of the article whatever
their length are taken out by their tag or their class: menus, headers and
footers, sidebars, notices, adverts, forms, scripts, styles and reader
comments. A class such as ``has-sidebar`` may also describe the layout around
the article, so parts are judged by class only once the page is read, and
those that hold the article stay. Every other node gets a composite density: its characters per tag,
adjusted for the share of text inside links. The subtree whose children have
the largest sum of densities holds the article. If an article or main element
marks it, the least density on the path from there up to the body is the
threshold by which its surroundings belong to it. Otherwise all around it is
text of the page too, however short, except for lists of links.

All text of that subtree is returned: character references decoded, white
space inside a block made one space, blocks in page order joined by a line
feed. NULL, empty and textless pages give empty text, repeated rows come back
as often as they came in, and an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin and end a block of text.
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre search section summary table tbody td tfoot th "
    "thead tr ul".split()
)
#: Elements that never hold text of an article.
DROPPED = frozenset(
    "head title script style noscript template nav footer aside button select input textarea label dialog iframe object embed "
    "svg canvas audio video map menu search".split()
)
#: Words of a class, id or role that mark such parts.
DROPPED_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertisements advertising adsense banner banners sponsor sponsored sponsors promo promos "
    "promotion comment comments disqus reply replies respond cookie cookies consent gdpr notice notices popup modal overlay newsletter "
    "subscribe subscription signup login sidebar sidebars menu menus nav navbar navigation breadcrumb breadcrumbs pagination pager "
    "footer masthead topbar toolbar share sharing social related recommended recommendations widget widgets alert complementary "
    "contentinfo".split()
)
#: Those of them whose parts may be longer than the article.
WORDY_NAMES = frozenset("comment comments disqus reply replies respond cookie cookies consent gdpr".split())
#: Words that tell a reader's comment from the page's own article.
COMMENT_NAMES = frozenset(("comment", "reply"))
#: Words that add nothing to such a name. A name with any other word, such as ``related-work``, may be one of the text's own.
FILLER = frozenset(
    "site page main top bottom left right box bar block section wrap wrapper container content area list item items inner outer unit slot "
    "region panel links link posts post articles user reader readers thread form text js has is".split()
)
#: Elements that aren't judged by name: headings often get theirs from their text.
UNNAMED = frozenset("h1 h2 h3 h4 h5 h6 p".split())
#: Characters of a form, besides its labels and controls, above which it wraps a part of the page.
FORM_TEXT = 250
#: Elements kept whatever they are called: names such as ``has-sidebar`` on them describe the page.
KEPT = frozenset("html body main article".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Start tags that end an open element of the same group.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"}, "thead": {"tr", "td", "th"}, "tbody": {"thead", "tbody", "tr", "td", "th"}, "tfoot": {"tbody", "tr", "td", "th"},
}
#: Elements that an implied end tag doesn't reach out of.
SCOPE = frozenset("html body table ul ol dl td th article section div main aside nav header footer form".split())
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Node:
    """An element of a page: its children (nodes and texts) and the counts of what is below it."""

    __slots__ = ("tag", "parent", "children", "chars", "link_chars", "tags", "link_tags", "density", "names", "plainly_named")

    def __init__(self, tag: str, parent: Node | None, names: frozenset[str] = frozenset(), plainly_named: bool = False):
        self.tag, self.parent, self.children = tag, parent, []
        #: Words of its class, id or role that mark parts outside the article, and whether one of them says nothing else.
        self.names, self.plainly_named = names, plainly_named
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = 0.0


class PageReader(HTMLParser):
    """Builds the tree without the parts that are dropped by their tag, and notes the names of the others."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None)
        #: How many elements of each tag are open, so that a missing one isn't searched for.
        self.open = Counter(["html"])
        #: Open elements inside a dropped part, outermost first.
        self.dropping: list[str] = []
        self.named = False

    def parse_html_declaration(self, i: int) -> int:
        """Read ``<![...>`` as browsers do, as a comment up to its ``>``; the base class raises on unknown ones."""
        return self.parse_bogus_comment(i) if self.rawdata.startswith("<![", i) else super().parse_html_declaration(i)

    def parse_comment(self, i: int, report: bool = True) -> int:
        """An unclosed comment takes the rest of the page, as in browsers."""
        end = super().parse_comment(i, report)
        return end if end >= 0 else len(self.rawdata)

    def _is_dropped(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in DROPPED:
            return True
        names = {p for name, value in attrs if name in ("class", "id") for p in (value or "").lower().split()}
        if tag == "header" or "header" in names:
            return not self._inside({"article", "main"})
        if tag in KEPT:
            return tag == "article" and not names.isdisjoint(COMMENT_NAMES)
        return any(name in ("hidden", "aria-hidden") and value != "false" for name, value in attrs)

    def _inside(self, tags: set[str] | frozenset[str]) -> bool:
        return any(self.open[tag] for tag in tags)

    def _end(self, node: Node) -> None:
        """Leave an open element and all inside it."""
        while self.at is not node.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def _close(self, tags: set[str] | frozenset[str]) -> None:
        """End the nearest open element of ``tags``, unless another block stands between."""
        if not self._inside(tags):
            return
        node = self.at
        while node.parent and node.tag not in tags and node.tag not in SCOPE:
            node = node.parent
        if node.parent and node.tag in tags:
            self._end(node)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.dropping:
            if tag in ("body", "main"):
                self.dropping.clear()  # an unclosed head or menu ends where the page's body begins
            elif tag not in VOID:
                if tag == self.dropping[0] or tag in BLOCK:
                    self.dropping.append(tag)
                return
            else:
                return
        if tag in ("html", "body") and (tag == "html" or self._inside({"body"})):
            return
        if tag in CLOSES:
            while (before := self.at) and (self._close(CLOSES[tag]), self.at is not before)[1]:
                pass
        elif tag in BLOCK:
            self._close({"p"})
        if self._is_dropped(tag, attrs):
            if tag not in VOID:
                self.dropping.append(tag)
            return
        marks = COMMENT_NAMES if tag == "article" else frozenset() if tag in KEPT or tag in UNNAMED else DROPPED_NAMES
        given = [{p.lower() for p in NAME_PART.findall(word)} for name, value in attrs if name in ("class", "id", "role") and value for word in value.split()]
        marking = [words for words in given if not marks.isdisjoint(words)]
        node = Node(tag, self.at, marks.intersection(set().union(*marking)), any(words <= marks | FILLER for words in marking))
        self.named = self.named or bool(node.names) or tag == "form"
        self.at.children.append(node)
        if tag not in VOID:
            self.at = node
            self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.dropping:
            if tag in self.dropping:
                while self.dropping.pop() != tag:
                    pass
            return
        if not self.open[tag]:
            return
        node = self.at
        while node.parent and node.tag != tag:
            node = node.parent
        if node.parent:
            self._end(node)

    def handle_data(self, data: str) -> None:
        if not self.dropping:
            self.at.children.append(data)


def _in_order(root: Node) -> list[Node]:
    """All nodes, each before those below it."""
    nodes, todo = [], [root]
    while todo:
        nodes.append(node := todo.pop())
        todo.extend(c for c in reversed(node.children) if isinstance(c, Node))
    return nodes


def _count(nodes: list[Node]) -> None:
    """Count the characters and tags below every node, inside links apart."""
    for node in reversed(nodes):
        node.chars = node.link_chars = node.tags = node.link_tags = 0
        for child in node.children:
            if isinstance(child, Node):
                node.chars += child.chars
                node.tags += child.tags + 1
                node.link_chars += child.link_chars
                node.link_tags += child.link_tags
            else:
                node.chars += len("".join(child.split()))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1


def _above(node: Node) -> Iterator[Node]:
    """The elements around a node, innermost first."""
    while node := node.parent:
        yield node


def _plain(node: Node) -> int:
    """Characters outside links."""
    return node.chars - node.link_chars


def _drop_named(root: Node) -> None:
    """Take out the parts whose names say that they are outside the article.

    What holds the page's main element (its first article if there is none) or
    an ``h1`` that is no link is layout around the article and stays. So does
    what holds most of the article's text, or of the page's where no element
    marks the article. Comments and cookie notices may be that long too, so
    they are dropped first, whatever their length. Inside the article a name
    that says more than that, such as ``related-work``, isn't enough; such a
    part goes only if it is mostly links. A form goes if it holds little text
    besides its labels and controls.
    """
    for wordy in (True, False):
        nodes = _in_order(root)
        _count(nodes)
        marked = [n for n in nodes if n.tag == "main"] or [n for n in nodes if n.tag == "article" and not n.names]
        around, scope = set(), root
        for node in marked[:1] + [n for n in nodes if n.tag == "h1" and _plain(n) and n.parent.tag != "a"]:
            while node and node not in around:
                around.add(node)
                node = node.parent
        # An article inside a small named part may be a teaser beside the text.
        if marked and all(2 * _plain(n) > _plain(root) for n in _above(marked[0]) if n.names):
            scope = marked[0]
        inside = set(_in_order(scope))

        def stays(node: Node | str) -> bool:
            if isinstance(node, str) or node in around:
                return True
            if node.tag == "form" and _plain(node) <= FORM_TEXT:
                return False
            if not node.names or node.tag in KEPT:
                return True
            if node in inside and not node.plainly_named and 2 * node.link_chars <= node.chars:
                return True
            return WORDY_NAMES.isdisjoint(node.names) if wordy else node in inside and 2 * _plain(node) > _plain(scope)

        for node in nodes:
            node.children = [c for c in node.children if stays(c)]


def _score(nodes: list[Node]) -> None:
    """Derive the composite density of every node."""
    _count(nodes)
    whole = nodes[0]
    link_share = whole.link_chars / max(1, whole.chars)
    for node in nodes:
        if node.chars:
            links, tags, link_tags = max(1, node.link_chars), max(1, node.tags), max(1, node.link_tags)
            plain = max(1, node.chars - node.link_chars)
            base = math.log(node.chars / plain * node.link_chars + link_share * node.chars + math.e)
            node.density = node.chars / tags * math.log(max(1.0, node.chars / links * tags / link_tags)) / max(1.0, math.log(base + math.e - 1))


def _density_sum(node: Node) -> float:
    return sum(c.density for c in node.children if isinstance(c, Node))


def _is_link_list(node: Node) -> bool:
    """Several links that make up most of the text, without a heading of their own."""
    if _plain(node) > node.link_chars:
        return False
    below = _in_order(node)
    return sum(n.tag == "a" for n in below) > 1 and not any(n.tag in HEADINGS and _plain(n) for n in below)


def _with_surroundings(path: list[Node]) -> Node:
    """The outermost element on the way up that adds text to the first one; lists of links beside the way are taken out."""
    chosen = path[0]
    for above, below in zip(path[1:], path):
        above.children = [c for c in above.children if c is below or isinstance(c, str) or not _is_link_list(c)]
        if any(c is not below and (c.strip() if isinstance(c, str) else c.chars) for c in above.children):
            chosen = above
    return chosen


def main_node(root: Node) -> Node:
    """The subtree that holds the article."""
    nodes = _in_order(root)
    _score(nodes)
    best = max(nodes, key=_density_sum)
    if not _density_sum(best):
        return root
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    if not any(n.tag in ("article", "main") for n in path):
        return _with_surroundings(path)
    threshold = min((n.density for n in path if n.tag != "html"), default=0)
    chosen = best
    for above, below in zip(path[1:], path):
        # Surroundings as dense as the path are parts of the same text, and so is all that an article element holds.
        if above.tag in ("article", "main") or any(
            isinstance(c, Node) and c is not below and c.density >= threshold > 0 for c in above.children
        ):
            chosen = above
    return chosen


def _blocks(root: Node) -> Iterator[str]:
    """The texts between block boundaries, white space made one space."""
    held: list[str] = []
    todo: list[Node | str | None] = [root]
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            held.append(item)
            continue
        if item is None or item.tag in BLOCK:
            if text := " ".join("".join(held).split()):
                yield text
            held = []
        if item is not None:
            if item.tag == "br":
                held.append(" ")
            if item.tag in BLOCK:
                todo.append(None)
            todo.extend(reversed(item.children))
    if text := " ".join("".join(held).split()):
        yield text


def main_text(html: str | None) -> str:
    """The main text of one page."""
    if not html:
        return ""
    reader = PageReader()
    reader.feed(html)
    reader.close()
    if reader.named:
        _drop_named(reader.root)
    return "\n".join(_blocks(main_node(reader.root)))


def extract(html: Column) -> Column:
    """``main_text`` over a column."""
    def extracted(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pages:
            yield pa.array([main_text(page.as_py()) for page in batch], pa.string())

    return F.arrow_udf(extracted, "string")(html)


def page_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: ``page_id, url, text, n_chars``, the last in code points."""
    texts = pages.select(F.col(f"`{id_col}`").alias("page_id"), F.col(f"`{url_col}`").alias("url"), extract(F.col(f"`{html_col}`")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
