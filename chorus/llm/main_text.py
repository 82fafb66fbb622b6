"""Extract the main text of web pages by composite text density.

Every node of the page's tree gets a density: characters per tag, lowered where much of the
text stands in links.  The node whose children's densities add up to most is the main text; the
least density on its path to the body is the threshold for the blocks beside that path.  Far
below it, link lists, teasers, one-line boxes and notices go, while headings and short paragraphs stay.
Menus, adverts, comments and other furniture that a tag, role or class names are left out from the start.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.words import map_batches

VOID = set("area base br col embed hr img input link meta source track wbr".split())
DROPPED = set("script style noscript template head nav footer aside form button select textarea iframe object svg canvas dialog menu".split())
BLOCKS = set(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html "
    "legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that end when one of the same group starts.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
FURNITURE = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "header menu modal nav navbar navigation newsletter notice notification pagination popup promo related reply replies share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Where these begin the name of a page's part, its header is the text's own, not the site's.
TEXT_NAMES = set("article content entry page post story".split())
# Far below the threshold, the blocks in these are judged one by one.
CONTAINERS = set("center div main section td".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# What notices and adverts say of themselves.
NOTICE = re.compile(
    r"\s*(©|\(c\)|copyright\b|advertisement\b|sponsored\b|anzeige\b|werbung\b|publicité\b|publicidad\b)|\b(uses?|accept|reject|store) (\w+ )?cookies\b|\bcookie (policy|settings)\b",
    re.IGNORECASE,
)
ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())


class Node:
    """An element with its text and children in page order."""

    def __init__(self, tag: str, parent: Node | None, dropped: bool):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.in_article: bool = tag in ("article", "main") or parent is not None and parent.in_article
        self.content: list[str | Node] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.density_sum = 0.0
        self.is_block = tag in BLOCKS


def _is_furniture(tag: str, attributes: dict[str, str | None], inside_article: bool) -> bool:
    if tag in DROPPED or tag == "header" and not inside_article or "hidden" in attributes:
        return True
    if attributes.get("aria-hidden") == "true" or (attributes.get("role") or "").lower() in ROLES:
        return True
    if tag in ("html", "body", "main") or inside_article and tag in HEADINGS:
        return False
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower().split():
        parts = re.split(r"[^a-z]+", name)
        if tag == "article" and parts[0] not in ("comment", "comments", "reply"):
            continue
        if parts[-1] == "header" and (inside_article or parts[0] in TEXT_NAMES):
            continue
        if parts[0] in FURNITURE or parts[-1] in FURNITURE and parts[0] not in ("has", "no", "with", "without"):
            return True
    return False


class _Tree(HTMLParser):
    """Builds the tree; a missing end tag is supplied where the next start tag implies it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None, False)
        self.open: Counter[str] = Counter()

    def _close(self, tags: set[str], within: set[str]) -> None:
        """End the innermost open element of ``tags`` unless one of ``within`` stands between."""
        if not any(self.open[t] for t in tags):
            return
        node = self.at
        while node.parent is not None and node.tag not in tags:
            if node.tag in within:
                return
            node = node.parent
        if node.parent is not None:
            while self.at is not node.parent:
                self.open[self.at.tag] -= 1
                self.at = self.at.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag in BLOCKS:
            self._close({"head"}, set())
            self._close({"p"}, BLOCKS - {"p"})
        if tag in CLOSES:
            self._close(CLOSES[tag], {"ul", "ol", "dl", "table", "select"})
        node = Node(tag, self.at, False)
        node.dropped = _is_furniture(tag, dict(attrs), node.in_article)
        self.at.content.append(node)
        if tag not in VOID:
            self.at = node
            self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self._close({tag}, {"article", "main", "table"} - {tag})

    def handle_data(self, data: str) -> None:
        self.at.content.append(data)


def _walk(root: Node) -> list[Node]:
    """All kept nodes, parents first, without recursion."""
    nodes = [root]
    for node in nodes:
        node.content = [c for c in node.content if isinstance(c, str) or not c.dropped]
        nodes += [c for c in node.content if isinstance(c, Node)]
    return nodes


def _measure(nodes: list[Node]) -> None:
    """Densities from the leaves up."""
    for node in reversed(nodes):
        for c in node.content:
            if isinstance(c, str):
                node.chars += len("".join(c.split()))
            else:
                node.chars += c.chars
                node.tags += c.tags + 1
                node.link_chars += c.chars if c.tag == "a" else c.link_chars
                node.link_tags += c.link_tags + (c.tag == "a")
                node.is_block |= c.is_block
    page = nodes[0]
    share = page.link_chars / max(1, page.chars)
    for node in nodes:
        if not node.chars:
            continue
        tags, links, link_tags = max(1, node.tags), max(1, node.link_chars), max(1, node.link_tags)
        plain = max(1, node.chars - node.link_chars)
        # Link-adjusted: the logarithm shrinks as links take a larger part of text and tags.
        base = math.log(node.chars / plain * node.link_chars + share * node.chars + math.e)
        node.density = node.chars / tags * math.log(node.chars / links * tags / link_tags + 1) / math.log(base + math.e)
    for node in nodes[1:]:
        node.parent.density_sum += node.density


def _text(node: Node) -> str:
    words, todo = [], [node]
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            words.append(item)
        else:
            todo += reversed(item.content)
    return " ".join("".join(words).split())


def _belongs(node: Node, beside: bool) -> bool:
    """Whether a block of low density is part of the main text nevertheless."""
    if node.tag == "article" or 2 * node.link_chars > node.chars or NOTICE.search(_text(node)):
        return False
    return not (beside and node.tag in ("div", "section"))


def _main_parts(nodes: list[Node]) -> list[Node]:
    """The densest node and all blocks that belong to the main text with it, in page order.

    If the densest node is in an article, that article is kept whole, and outside the page's
    ``main`` element only articles can belong to it.
    """
    best = max(nodes, key=lambda n: n.density_sum or n.density / 2)
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    threshold, on_path = min(n.density for n in path), set(path)
    articles, mains = ([n for n in path if n.tag == tag] for tag in ("article", "main"))
    core = articles[-1] if articles else best
    parts, todo = [], [mains[-1] if mains else nodes[0]]
    while todo:
        node = todo.pop()
        if node is core and node.tag not in ("html", "body", "main"):
            parts.append(node)
            continue
        has_blocks = any(isinstance(c, Node) and c.is_block for c in node.content)
        if node not in on_path:
            eligible = node.tag == "article" or mains or not articles
            # Larger nodes have somewhat higher densities at equal texts, so half the threshold is enough.
            if eligible and node.density >= threshold / 2:
                parts.append(node)
                continue
            if node.tag == "article" or not has_blocks or eligible and node.tag not in CONTAINERS:
                if eligible and _belongs(node, node.parent is not core):
                    parts.append(node)
                continue
        inner: list[Node] = []
        for c in node.content:
            if isinstance(c, Node) and c.is_block:
                inner.append(c)
            elif node.is_block:
                # Text and inline elements between two blocks are judged together.
                if not inner or inner[-1].tag:
                    inner.append(Node("", node, False))
                run = inner[-1]
                run.content.append(c)
                run.chars += len("".join(c.split())) if isinstance(c, str) else c.chars
                run.link_chars += 0 if isinstance(c, str) else c.chars if c.tag == "a" else c.link_chars
        todo += reversed(inner)
    return parts


def extract_main_text(html: str | None) -> str:
    """The page's main text: blocks in page order with an empty line between them."""
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    nodes = _walk(tree.root)
    _measure(nodes)
    blocks, words = [], []

    def end_block() -> None:
        if text := " ".join("".join(words).split()):
            blocks.append(text)
        words.clear()

    todo: list[str | Node | None] = [x for part in reversed(_main_parts(nodes)) for x in (None, part)]
    while todo:
        item = todo.pop()
        if item is None:
            end_block()
        elif isinstance(item, str):
            words.append(item)
        elif item.tag == "br":
            words.append(" ")
        else:
            if item.tag in BLOCKS:
                end_block()
                todo.append(None)
            todo += reversed(item.content)
    end_block()
    return "\n\n".join(blocks)


def main_texts(pages: DataFrame, html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """One row per page: the columns in ``keep`` and ``text``, empty if there is none.

    Null and empty pages give an empty text.  Broken markup is read as browsers read it where
    end tags are missing; very deep nesting is no problem.  Each row is judged by itself, so
    repeated pages give repeated rows; columns that aren't in ``keep`` are left out.
    """

    def extract(*columns: list) -> dict[str, object]:
        return dict(zip(keep, columns)) | {"text": [extract_main_text(h) for h in columns[-1]]}

    kinds = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in keep)
    return map_batches(pages.select(*keep, F.col(html).cast("string")), extract, f"{kinds}, text string")
