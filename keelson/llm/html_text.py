"""Main text of web pages by tree scoring.

Paragraphs earn points for their length and commas and pass them on to their ancestors, less with every level.  Text
in links discounts what a container has earned.  The container with the most points is the article; siblings that
are not mostly links are kept with it, or beside an article element those that look alike.  Parts that never belong to an article are left out of the tree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
DROPPED = set("""aside audio button canvas datalist dialog footer head iframe input label map menu nav noscript
    object option script select style svg template textarea title video""".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCKS = HEADINGS | set("""address article blockquote body center dd details div dl dt fieldset figcaption figure form header hgroup hr html li
    main ol p pre section summary table tbody td tfoot th thead tr ul""".split())
# A start tag of the key closes open elements of these names, back to the nearest element in SCOPES.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = set("article body dl div main ol section table td th ul".split())
# Words in a class, id or role that mark menus, notices, adverts, comments and the like.
SIDE_WORDS = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|
    footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|replies|search|share|sharing|
    sidebar|signup|site-header|social|sponsor\w*|subscribe|widgets?)(?:$|[\s_-])""", re.I | re.X)

# Those that mark even a single paragraph; the others are too common in names like "share-price".
NOTICE_WORDS = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|consent|cookies?|newsletter|notice|promo\w*|signup|sponsor\w*|subscribe)(?:$|[\s_-])""", re.I)

NAMED = "named"  # a side part by its class, id or role only, or a form: it stays if it holds the article
LINKED = "linked"  # a paragraph that sounds like a side part: it is one if most of it is links

# Elements nest this deep at most, as in browsers; what is nested deeper counts as being beside.
MAX_DEPTH = 500

MARKUP = re.compile(r"<(?:(/?)([a-zA-Z][^\s/>]*)|[!?/])")
# The rest of a start tag; a ">" in a quoted value does not end it.
TAG_REST = re.compile(r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|))*+>""")
ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")
RAW_TEXT = {t: re.compile(f"</{t}(?=[\\s/>])", re.I) for t in ("script", "style", "textarea", "title")}


class Node:
    __slots__ = ("tag", "parent", "parts", "points", "length", "linked", "side", "depth")

    def __init__(self, tag: str, parent: Node | None, side: bool | str = False):
        self.tag, self.parent, self.side = tag, parent, side
        self.depth = parent.depth + 1 if parent else 0
        self.parts: list = []  # strings and nodes in page order
        self.points = 0.0
        self.length = self.linked = 0


class TreeBuilder:
    """Builds the tree as browsers do for the common slips: unclosed paragraphs, items and cells.

    With ``by_name``, elements whose class, id or role sounds like a side part count as one.
    """

    def __init__(self, by_name: bool = True):
        self.root = self.at = Node("html", None)
        self.by_name = by_name
        self.named = False  # whether there are such elements

    def read(self, html: str) -> None:
        """Add a page.  Markup that never ends is skipped alone, so that the text behind it counts."""
        at = 0
        unended = set()
        while found := MARKUP.search(html, at):
            self.add_text(html[at:found.start()])
            closing, tag = found.groups()
            if tag and not closing:
                rest = TAG_REST.match(html, found.end())
                at = rest.end() if rest else html.find(">", found.end()) + 1
                if not at:  # no tag ends from here on
                    at = found.start()
                    break
                tag = tag.lower()
                inside = html[found.end():at - 1]
                self.start(tag, {k.lower(): unescape(v.strip("\"'")) for k, v in ATTRIBUTE.findall(inside)}, inside.endswith("/"))
                if tag in RAW_TEXT:
                    end = RAW_TEXT[tag].search(html, at)
                    at = end.start() if end else len(html)
                continue
            ends_with = next((e for s, e in (("<!--", "-->"), ("<![CDATA[", "]]>")) if html.startswith(s, found.start())), ">")
            end = -1 if ends_with in unended else html.find(ends_with, found.start() + 2)
            if end < 0:
                unended.add(ends_with)
                at = found.start() + (4 if ends_with == "-->" else 2)
            else:
                at = end + len(ends_with)
                if tag:
                    self.end(tag.lower())
        self.add_text(html[at:])

    def add_text(self, text: str) -> None:
        if text:
            self.at.parts.append(unescape(text))

    def close_until(self, names: set[str], scopes: set[str]) -> None:
        node = self.at
        while node.parent and node.tag not in scopes:
            if node.tag in names:
                self.at = node.parent
                return
            node = node.parent

    def start(self, tag: str, attributes: dict[str, str], closed: bool) -> None:
        if tag in BLOCKS:
            self.close_until({"p"}, SCOPES)
        if tag in CLOSES:
            self.close_until(CLOSES[tag], SCOPES - CLOSES[tag] - {"td", "th"})
        marks = " ".join(attributes[k] for k in ("class", "id", "role") if attributes.get(k))
        hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
        side = tag in DROPPED or hidden
        if not side and self.by_name and marks and tag not in ("html", "body", "main") and SIDE_WORDS.search(marks):
            side = LINKED if tag == "p" and not NOTICE_WORDS.search(marks) else NAMED
        if not side and tag in ("form", "fieldset"):
            side = NAMED
        self.named |= side == NAMED
        node = Node(tag, self.at, side)
        self.at.parts.append(node)
        if tag not in VOID and not (closed and tag not in BLOCKS) and (side not in (False, LINKED) or node.depth < MAX_DEPTH):
            self.at = node

    def end(self, tag: str) -> None:
        node = self.at
        while node.parent and node.tag != tag:
            if node.tag in SCOPES and tag not in SCOPES and tag not in BLOCKS:
                return  # a stray end tag of an inline element
            node = node.parent
        if node.parent:
            self.at = node.parent


def keep_wrappers(root: Node) -> None:
    """Take back the mark of elements that sound like a side part but hold the article, as ``<div class="has-sidebar">``,
    and of forms around it.

    The article is the article or main element with the most text of its own: comments and teasers can be articles too.
    On a page without one, an element with two thirds of the text in paragraphs holds it.
    """
    nodes, stack = [], [root]
    while stack:
        node = stack.pop()
        nodes.append(node)
        stack.extend(p for p in node.parts if isinstance(p, Node) and p.side in (False, NAMED, LINKED))
    # Length of all text in an element, of that outside articles within, and of that in paragraphs.
    sizes = {id(n): [0, 0, 0] for n in nodes}
    article, most = None, 0
    for node in reversed(nodes):  # inner elements come first
        size = sizes[id(node)]
        own = sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        size[0] += own
        size[1] += own
        if node.tag == "p":
            size[2] = size[0]
        is_article = node.tag in ("article", "main")
        if is_article and size[1] > most:
            article, most = node, size[1]
        if node.parent:
            outer = sizes[id(node.parent)]
            outer[0] += size[0]
            outer[1] += 0 if is_article else size[1]
            outer[2] += size[2]
    whole = article or root
    for node in nodes:
        # Long comments may outweigh an article that they lie in; a form does so only if it holds the text.
        if (node.side == NAMED and node.depth < MAX_DEPTH and (not article or node.tag == "form")
                and 3 * sizes[id(node)][2] > 2 * sizes[id(whole)][2]):
            node.side = False
    while article:
        article.side = False
        article = article.parent


def in_article(node: Node) -> bool:
    while node:
        if node.tag in ("article", "main"):
            return True
        node = node.parent
    return False


def walk(root: Node) -> Iterator[tuple[Node, str | None]]:
    """Nodes and texts in page order, without side parts; a node comes again, with an empty text, at its end."""
    stack: list = [(root, iter(root.parts))]
    yield root, None
    while stack:
        node, parts = stack[-1]
        for part in parts:
            if isinstance(part, str):
                yield node, part
            elif part.side in (False, LINKED) and (part.tag != "header" or in_article(part)):
                yield part, None
                stack.append((part, iter(part.parts)))
                break
        else:
            stack.pop()
            yield node, ""


def blocks(root: Node) -> list[tuple[Node, str, int]]:
    """Texts between block borders: the block element, its text in single spaces, and the length in links."""
    found, run, holder, linked, links = [], [], root, 0, 0

    def close():
        text = " ".join("".join(run).split())
        if text and not (holder.side == LINKED and 2 * linked > len(text)):
            found.append((holder, text, min(linked, len(text))))

    for node, text in walk(root):
        if text:
            run.append(text)
            linked += len(text) * (links > 0)
        elif node.tag in BLOCKS:
            close()
            run, linked = [], 0
            holder = node if text is None else node.parent or root
        elif node.tag == "br":
            run.append(" ")
        elif node.tag == "a":
            links += 1 if text is None else -1
    close()
    return found


def main_text(html: str | None, by_name: bool = True) -> str:
    """The article of a page: its blocks in page order, one per line.

    Where nothing is left without the parts that sound like side parts (``by_name``), they are read too.
    """
    builder = TreeBuilder(by_name)
    builder.read(html or "")
    if builder.named:
        keep_wrappers(builder.root)
    return article_text(builder.root) or (main_text(html, by_name=False) if builder.named and by_name else "")


def article_text(root: Node) -> str:
    found = blocks(root)
    containers: dict[int, Node] = {}
    for block, text, linked in found:
        points = 0 if block.tag in HEADINGS else 1 + text.count(",") + min(len(text) / 100, 10)
        node, share = block.parent or block, 1.0
        while node:
            containers[id(node)] = node
            node.points += points * share
            node.length += len(text)
            node.linked += linked
            node, share = node.parent, share / 2

    def score(node: Node) -> float:
        return node.points * (1 - node.linked / max(node.length, 1))

    if not containers:
        return ""
    best = max(containers.values(), key=score)
    node = best
    while node:  # an article element around the best container holds the whole article
        if node.tag in ("article", "main"):
            best = node
            break
        node = node.parent
    whole = best.tag in ("article", "main")
    while not whole and best.parent and best.parent.length == best.length:
        best = best.parent  # nothing stands beside it
    # Every block belongs to the best container, to an element beside it, or to loose text between these.
    tops, links = [], {}
    for block, text, linked in found:
        top = block
        while top and top is not best.parent and top.parent is not best.parent:
            top = top.parent
        tops.append(top)
        length, in_links = links.get(id(top), (0, 0))
        links[id(top)] = length + len(text), in_links + linked

    def belongs(top: Node | None, text: str, linked: int) -> bool:
        if top is None or top is best:
            return top is best
        if whole:  # what stands beside an article element must be strong
            return top is not best.parent and (score(top) >= max(2, score(best) / 5) or linked < len(text) / 4 and (
                top.tag in HEADINGS or top.tag == "p" and len(text) > 80))
        length, in_links = (len(text), linked) if top is best.parent else links[id(top)]
        return in_links < length / 4

    return "\n".join(text for top, (_, text, linked) in zip(tops, found) if belongs(top, text, linked))


def extract_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` of every page, its main ``text`` and ``n_chars`` (code points).

    A page without an article, or null, has an empty text.  Repeated rows are read alike, and an empty table gives an
    empty result.
    """
    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    texts = pages.select(*keep, extract(F.col(html_col)).alias("_text"))
    return texts.select(*keep, F.col("_text").alias("text"), F.length("_text").cast("long").alias("n_chars"))
