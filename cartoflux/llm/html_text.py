"""Main text of web pages by composite text density.

Every node of the page's block structure gets a density: characters per tag,
lowered where much of the text is links.  The node whose children's densities sum
highest holds the article.  The lowest density on its path to the body is the
threshold that text elsewhere on that path must reach to belong to the article; beside
the node itself plain text without links belongs to it in any case.  Where that node lies
in the page's only article (or main) element, the whole element is the article.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartoflux.llm.common import record_batches
from cartoflux.session import ship_package

# Elements that are never part of an article, with all they hold.
SKIPPED = set("script style noscript template head nav aside footer menu iframe object svg canvas select button dialog title".split())
# A class, id or role made of these words only marks the same for any element but body, article
# and main.  Names that merely hold such a word (has-sidebar) often belong to the article's frame.
MARKS = set(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice popup modal newsletter "
    "subscribe nav navbar navigation menu breadcrumb breadcrumbs sidebar aside widget related share social comment comments "
    "reply replies respond disqus footer header masthead login signup search pagination contentinfo complementary".split()
)
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HEAD = set("base link meta noscript script style template title".split())  # anything else ends an open head
# Elements that may stand within a paragraph and whose content closes nothing around them.
ISLANDS = set("button canvas iframe noscript object script select style svg template title".split())
# An element that starts closes open ones of these kinds, up to the given boundary.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
}


class Node:
    """An element with its runs of text and child blocks in page order."""

    __slots__ = ("name", "parent", "items", "tags", "chars", "link_tags", "link_chars", "density", "total", "skipped", "every", "links", "marked")

    def __init__(self, name: str, parent: Node | None, skipped: bool = False, links: int = 0):
        self.name, self.parent = name, parent
        self.items: list[Node | list[str]] = []
        self.tags, self.chars, self.link_tags, self.link_chars = 1, 0, 0, 0
        self.density = self.total = 0.0
        self.skipped = skipped or parent is not None and parent.skipped
        # Below skipped and inline nodes inline elements are nodes too, so that end tags find their own.
        self.every = self.skipped or name in INLINE or parent is not None and parent.every
        self.links = links  # open links around the node, to go on with after it
        self.marked = False


def _marked(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether an element's names say that it is no part of an article."""
    if tag in ("article", "main"):
        return False
    names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower().replace("_", "-").split()
    return tag == "form" or any(MARKS.issuperset(name.split("-")) for name in names)


class _Builder(HTMLParser):
    """Builds the tree of blocks; what is never part of an article is followed, but not kept."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("body", None)
        self.links = 0
        self.open: Counter[str] = Counter()  # open nodes by name, so that none is looked for in vain

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections like ``<![if x]>`` mean nothing in HTML and are comments up to the next ``>`` or the page's end."""
        end = self.parse_bogus_comment(i, report)
        return end if end >= 0 else len(self.rawdata)

    def _close_to(self, node: Node) -> None:
        while self.at is not node:
            self.open[self.at.name] -= 1
            self.at = self.at.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.at.name == "head" and tag not in HEAD:
            self._close_to(self.at.parent)
        if tag in ("html", "body"):
            return
        skipped, marked = self.at.skipped or self._boilerplate(tag, attrs), _marked(tag, attrs)
        if tag in INLINE and not skipped and not marked and not self.at.every:
            self.at.tags += 1
            if tag == "a":
                self.at.link_tags += 1
                self.links += 1
            elif tag == "br":
                self.handle_data(" ")
            return
        if tag not in INLINE and tag not in ISLANDS:
            closes, until = CLOSES.get(tag, ({"p"}, {"td", "th", "li"}))
            node = self.at
            while node.parent and node.name not in until and node.name not in ISLANDS and any(self.open[c] for c in ("p", *closes)):
                up = node.parent
                if node.name in closes or node.name == "p":
                    self._close_to(up)
                node = up
            skipped = self.at.skipped or self._boilerplate(tag, attrs)
        child = Node(tag, self.at, skipped, self.links if skipped or marked else 0)
        child.marked = marked
        if not skipped:
            self.links = child.link_tags = int(tag == "a")
            self.at.items.append(child)
        elif not self.at.skipped and tag not in VOID:
            self.at.items.append([])  # text before and after stays apart
        if tag not in VOID:
            self.at = child
            self.open[tag] += 1

    def _boilerplate(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in SKIPPED:
            return True
        if tag == "header" and not self.open["article"] and not self.open["main"]:
            return True
        return tag not in ("article", "main") and any(name == "hidden" for name, _ in attrs)

    def handle_endtag(self, tag: str) -> None:
        inline = tag in INLINE
        if inline and not self.at.every:
            if tag == "a":
                self.links = max(0, self.links - 1)
            return
        if tag in ("html", "body") or not self.open[tag]:
            return
        node = self.at
        while node.parent and node.name != tag and (node.every or not inline):
            node = node.parent
        if node.parent and node.name == tag:
            self._close_to(node.parent)
            self.links = node.links

    def handle_data(self, data: str) -> None:
        if self.at.name == "head" and data.strip():
            self._close_to(self.at.parent)
        if self.at.skipped or not data:
            return
        items = self.at.items
        if not items or isinstance(items[-1], Node):
            items.append([])
        items[-1].append(data)
        size = len(data.strip())
        self.at.chars += size
        if self.links:
            self.at.link_chars += size


def _drop_marked(root: Node) -> None:
    """Take out marked elements, except those that hold most of the page's text.

    A page with a single article (or main) element says itself where its article is;
    what is marked beside that element goes, however long it is.
    """
    nodes = [root]
    for node in nodes:
        nodes.extend(item for item in node.items if isinstance(item, Node))
    if not any(node.marked for node in nodes):
        return
    sizes = {node: node.chars for node in nodes}
    for node in reversed(nodes[1:]):
        sizes[node.parent] += sizes[node]
    related, outermost = set(), []  # nodes inside article elements
    for node in nodes:
        if node.parent in related:
            related.add(node)
        elif node.name in ("article", "main") and sizes[node]:
            related.add(node)
            outermost.append(node)
    if len(outermost) == 1:
        node = outermost[0]
        while node := node.parent:
            related.add(node)
    else:
        related.update(nodes)
    drop = {node for node in nodes if node.marked and (2 * sizes[node] <= sizes[root] or node not in related)}
    for node in nodes:
        node.items = [[] if isinstance(item, Node) and item in drop else item for item in node.items]


def _measure(root: Node) -> list[Node]:
    """Sum the counts upwards and compute every node's density; children come after parents."""
    nodes = [root]
    for node in nodes:
        nodes.extend(item for item in node.items if isinstance(item, Node))
    for node in reversed(nodes):
        if node.parent:
            up = node.parent
            up.tags, up.chars = up.tags + node.tags, up.chars + node.chars
            up.link_tags, up.link_chars = up.link_tags + node.link_tags, up.link_chars + node.link_chars
    share = root.link_chars / max(1, root.chars)
    for node in nodes:
        if node.chars:
            plain, links = max(1, node.chars - node.link_chars), max(1, node.link_chars)
            base = math.log(node.chars / plain * node.link_chars + share * node.chars + math.e)
            ratio = node.chars / links * node.tags / max(1, node.link_tags)
            node.density = node.chars / node.tags * math.log(max(ratio, 1) + 1e-9) / base
            node.density = max(node.density, 0.0)
    for node in nodes:
        children = sum(item.density for item in node.items if isinstance(item, Node))
        # Text that stands directly in a node counts like a child of its own.
        own = sum(len("".join(item).strip()) for item in node.items if not isinstance(item, Node))
        node.total = children + own
    return nodes


def _blocks(node: Node) -> Iterator[str]:
    """The texts of a subtree's blocks in page order, blanks joined."""
    stack: list[Node | list[str]] = [node]
    while stack:
        item = stack.pop()
        if isinstance(item, Node):
            stack.extend(reversed(item.items))
        elif text := " ".join("".join(item).split()):
            yield text


def _whole_article(nodes: list[Node], best: Node) -> Node:
    """The page's only article element, or else its only main element, if ``best`` lies in it; otherwise ``best``."""
    for name in ("article", "main"):
        inside, found = set(), []
        for node in nodes:  # parents first
            if node.parent in inside:
                inside.add(node)
            elif node.name == name and node.chars:
                inside.add(node)
                found.append(node)
        if len(found) == 1 and best in inside:
            return found[0]
        if found:
            return best
    return best


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by an empty line."""
    builder = _Builder()
    builder.feed(html or "")
    builder.close()
    _drop_marked(builder.root)
    nodes = _measure(builder.root)
    best = _whole_article(nodes, max(nodes, key=lambda node: node.total))
    path, node = [best], best
    while node.parent:
        node = node.parent
        path.append(node)
    threshold = min(node.density for node in path)
    # On the way to the body, whatever is as dense as the path belongs to the article.
    texts = list(_blocks(best))
    for inner, outer in zip(path, path[1:]):
        at = next(i for i, item in enumerate(outer.items) if item is inner)
        plain = inner is best and best.name not in ("article", "main")
        dense = [isinstance(item, Node) and item.chars > 0 and (item.density >= threshold or plain and not item.link_chars) for item in outer.items]
        before = [t for item, keep in zip(outer.items[:at], dense) if keep for t in _blocks(item)]
        after = [t for item, keep in zip(outer.items[at + 1 :], dense[at + 1 :]) if keep for t in _blocks(item)]
        texts = before + texts + after
    return "\n\n".join(texts)


SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string(), "text": pa.string(), "n_chars": pa.int64()})


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``page_id``, ``url`` and ``html``.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars`` (its code points).  Null and empty
    pages, and pages of boilerplate only, give an empty text.  Repeated rows are
    extracted as often as they occur; other columns are ignored.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for page_id, url, html in zip(*(c.to_pylist() for c in batch.columns)):
                text = main_text(html)
                yield page_id, url, text, len(text)

    ship_package(pages.sparkSession)
    return pages.select(F.col("page_id").cast("bigint"), "url", "html").mapInArrow(
        lambda batches: record_batches(rows(batches), SCHEMA, lambda row: row[3] + 1000, 8 << 20),
        "page_id bigint, url string, text string, n_chars bigint",
    )
