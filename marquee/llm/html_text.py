"""Main text of web pages by scoring the page tree."""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import map_batches, texts

#: Elements that never hold article text, and those whose content is not markup.
DROPPED = frozenset("head title script style noscript template nav footer aside button select textarea "
                    "iframe object svg canvas menu dialog".split())
RAW = "script|style|textarea|title|noscript|template|iframe"
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words in a class or id that mark page furniture, those of reader comments apart.
FURNITURE = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent "
                      "cookie cookies disclaimer footer masthead menu modal nav navbar navigation newsletter "
                      "notice notification pagination popup promo promoted promotion related share "
                      "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
COMMENTS = frozenset("comment comments disqus replies respond".split())
#: Words before a furniture word that tell about a page's layout, as in "has-sidebar".
LAYOUT = frozenset("has no with without show hide open closed enable disable".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu".split())
#: An element that only looks like furniture stays if it holds this share of the page's text, or of a plain word's.
DOUBTFUL, PLAIN = 0.3, 0.6
#: and, unless it is a form, this many characters.
LONG = 250
#: The share of its container's points with which an element takes its place.
MOST = 0.75
SENTENCE_ENDS = tuple(".!?:;…。！？\"'”»)")

TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)",
    re.DOTALL | re.IGNORECASE)
ATTRIBUTE = re.compile(r"""(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)


class Node:
    __slots__ = ("tag", "parent", "children", "dropped", "needed", "in_article", "points", "length", "linked")

    def __init__(self, tag: str, parent: Node | None, dropped: bool = False):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.needed = 0.0  # the share of the page's text with which an element that looks like furniture stays
        self.in_article = parent is not None and (parent.in_article or parent.tag in ("article", "main"))
        self.children: list[Node | str] = []
        self.points, self.length, self.linked = 0.0, 0, 0


def furniture(tag: str, attributes: str, in_article: bool) -> float:
    """The share of the page's text that an element must hold to stay; above 1 for those that always go."""
    if tag in DROPPED or tag == "header" and not in_article:
        return 2
    needed = DOUBTFUL if tag == "form" else 0
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if (name == "hidden" or name == "aria-hidden" and value == "true"
                or name == "role" and value in ROLES
                or name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value)):
            return 2
        if name not in ("class", "id") or tag in ("body", "html", "article", "main"):
            continue
        for label in value.split():
            words = re.findall("[a-z]+", label)
            if not words or words[0] in LAYOUT or words[-1] in LAYOUT:
                continue
            if not COMMENTS.isdisjoint(words):
                return 2
            if "widget" in words[1:]:  # page builders call every piece of text so
                words = [word for word in words if word != "widget"]
            if not FURNITURE.isdisjoint(words):
                needed = max(needed, PLAIN if len(words) == 1 else DOUBTFUL)
    return needed


def parse(page: str) -> list[Node]:
    """The elements of a page, each after its parent; missing end tags are closed as browsers close them."""
    root = at = Node("html", None)
    nodes, open_tags, end = [root], Counter({"html": 1}), 0

    def leave(node: Node) -> Node:
        """Close all elements below a node and return it."""
        nonlocal at
        while at is not node:
            open_tags[at.tag] -= 1
            at = at.parent
        return node

    for found in TOKEN.finditer(page):
        if found.start() > end:
            at.children.append(page[end:found.start()])
        end = found.end()
        tag = (found[3] or found[6] or "").lower()
        if not tag:
            continue
        if found[2] or found[5]:
            opened = at if open_tags[tag] else None
            while opened and opened.tag != tag:
                # an end tag of an inline element closes nothing beyond its block
                opened = None if tag in INLINE and opened.tag not in INLINE else opened.parent
            if opened and opened is not root:
                leave(opened.parent)
            continue
        if tag in VOID:
            at.children.append(" " if tag in ("br", "hr") else "")
            if tag == "hr":
                at.children.append(Node("hr", at))
            continue
        if tag not in INLINE:  # a new block ends an open paragraph; a new item or cell ends the one before
            ends = {"p"} | HEADINGS if tag not in ("li", "td", "th", "tr", "dt", "dd") else {"p", tag}
            opened = at
            while opened is not root and opened.tag not in ends and opened.tag in INLINE:
                opened = opened.parent
            leave(opened.parent if opened.tag in ends else opened)
        attributes = found[4] or found[7] or ""
        node = Node(tag, at, at.dropped)
        if not node.dropped:
            node.needed = furniture(tag, attributes, node.in_article)
            node.dropped = node.needed > 1
        at.children.append(node)
        nodes.append(node)
        if not attributes.rstrip().endswith("/") or tag in INLINE or tag in ("p", "div"):
            at = node
            open_tags[tag] += 1
    if end < len(page):
        at.children.append(page[end:])
    return nodes


def drop_furniture(nodes: list[Node]) -> None:
    """Drop the elements that look like furniture, unless they hold much of the page's text and few links."""
    for node in reversed(nodes):  # children before their parents
        if not node.dropped:
            node.length += sum(len(child.strip()) for child in node.children if isinstance(child, str))
            if node.tag == "a":
                node.linked = node.length
            if node.parent:
                node.parent.length += node.length
                node.parent.linked += node.linked
    for node in nodes:
        if node.needed and (node.length < node.needed * nodes[0].length or node.linked > 0.5 * node.length
                            or node.length < LONG and node.tag != "form"):
            node.dropped = True


def blocks(node: Node) -> list[tuple[Node, str, int]]:
    """(element, text, characters in links) of each block below a node, in page order."""
    out: list[tuple[Node, str, int]] = []
    parts: list[str] = []
    linked = 0

    def close(owner: Node) -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append((owner, text, min(linked, len(text))))
        parts.clear()
        linked = 0

    # an explicit stack: pages can nest deeper than Python calls may
    stack: list[tuple[Node, int, Node, bool]] = [(node, 0, node, False)]
    while stack:
        at, k, owner, in_link = stack.pop()
        children = at.children
        while k < len(children):
            child = children[k]
            k += 1
            if isinstance(child, str):
                parts.append(child)
                linked += len(child) * in_link
            elif not child.dropped:
                stack.append((at, k, owner, in_link))
                if child.tag in INLINE:
                    stack.append((child, 0, owner, in_link or child.tag == "a"))
                else:
                    close(owner)
                    stack.append((child, 0, child, in_link))
                break
            elif child.tag not in INLINE:
                close(owner)
        else:
            if at is owner:
                close(owner)
    return out


def best_container(nodes: list[Node]) -> Node:
    """The smallest container that holds most of the points; an article that holds half of them is one."""
    best = nodes[0]
    article = max((node for node in nodes if node.tag == "article"), key=lambda node: node.points, default=best)
    if article.points >= 0.5 * best.points:
        return article
    while True:
        inner = max((child for child in best.children if isinstance(child, Node)), key=lambda node: node.points, default=None)
        if inner is None or inner.points < MOST * best.points or not any(isinstance(child, Node) and child.points for child in inner.children):
            break
        best = inner
    while best.parent and best.parent.points == best.points:  # wrappers that add nothing, so that siblings are found
        best = best.parent
    return best


def belongs(node: Node, best: Node) -> bool:
    """Whether a sibling of the best container is text of the article too."""
    if node is best or node.dropped or not node.length:
        return node is best
    return node.linked <= 0.3 * node.length and (
        node.tag in HEADINGS | {"p", "blockquote", "pre", "section"} or node.points >= 0.2 * best.points)


def main_text(page: str) -> str:
    """The article's blocks, one per line; empty if the page has no text outside its furniture.

    Each block passes points for its length and commas to its ancestors, less the share of it that stands in links.
    The smallest container that holds most of them is kept whole, with those siblings that are text too: headings,
    paragraphs, sections, and containers with a fifth of its points.
    """
    nodes = parse(page)
    drop_furniture(nodes)
    found = blocks(nodes[0])
    if not found:
        return ""
    for node in nodes:
        node.length = node.linked = 0
    for owner, text, linked in found:
        owner.points += (1 + text.count(",") + len(text) / 100) * (1 - linked / len(text))
        owner.length += len(text)
        owner.linked += linked
    for node in reversed(nodes):
        if node.parent:
            node.parent.points += node.points
            node.parent.length += node.length
            node.parent.linked += node.linked
    best = best_container(nodes)
    siblings = [node for node in (best.parent or best).children if isinstance(node, Node) and belongs(node, best)] if best.parent else [best]
    inside = set(map(id, siblings))
    for node in nodes:  # parents come first
        if node.parent and id(node.parent) in inside:
            inside.add(id(node))
    plain = best.parent if best.parent and best.tag != "article" else None  # text beside the best container
    return "\n".join(text for owner, text, linked in found if id(owner) in inside and (linked <= 0.8 * len(text) or owner.tag in HEADINGS | {"p"})
                     or owner is plain and linked == 0 and text.endswith(SENTENCE_ENDS))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Page id, url, main text and its length in characters, one row per page.

    pages: ``page_id``, ``url``, ``html``; other columns are ignored.  A missing or empty page gives an empty
    text; rows that repeat stay; nothing is shuffled.
    """
    def run(batch: pa.RecordBatch) -> dict:
        found = [main_text(page) for page in texts(batch, "html")]
        return {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": found,
                "n_chars": [len(text) for text in found]}

    return map_batches(pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), "html"), run,
                       "page_id bigint, url string, text string, n_chars bigint")
