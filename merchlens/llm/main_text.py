"""Main text of web pages by composite text density."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements that have no content, and so no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start a new block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre
    search section summary table tbody tfoot thead tr ul""".split())
#: Elements that never hold article text.
NEVER = frozenset("""aside audio button canvas datalist dialog footer form head iframe input map menu
    meter nav noscript object option progress script search select style svg template textarea title
    video""".split())
#: Words in class, id and role that mark what surrounds an article.
AROUND = frozenset("""ad ads adbox adsense advert advertisement advertising advertorial alert banner
    breadcrumb breadcrumbs comment comments commentlist complementary consent contentinfo cookie
    cookies disclaimer discussion disqus footer gdpr header login masthead menu modal nav navbar
    navigation navigationbar newsletter notice notification overlay pager pagination paywall popup promo
    promotion reaction reactions recommended related replies reply respond responses search share sharing
    sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget widgets
    """.split())
#: Those of them that mark what readers wrote, which may be longer than a short article.
BY_READERS = frozenset("""comment comments commentlist discussion disqus replies reply respond responses
    """.split())
#: An open element of the first kind ends where one of the second kind starts.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}, "tbody": {"tbody", "thead", "tr", "td", "th"}}
#: An end tag or an implied end doesn't reach beyond these.
SCOPES = frozenset("table td th caption template html object button".split())
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_UNFINISHED = re.compile(r"<[A-Za-z/!?]")


class Node:
    __slots__ = ("tag", "parent", "around", "parts", "title", "chars", "links", "tags", "link_tags",
                 "density", "total")

    def __init__(self, tag: str, parent: Node | None, around: float) -> None:
        self.tag, self.parent, self.around = tag, parent, around
        self.parts: list[Node | str] = []
        self.title = False


def _around(tag: str, attributes: list[tuple[str, str | None]]) -> float:
    """0 if nothing marks the element as around an article, and 1 if it surely is.

    In between, it is around the article unless it holds more than this share of
    the page's text: a wrapper of the whole article may be named for its sidebar.
    """
    if tag in NEVER or tag == "header":
        return 1
    found = 0.0
    for name, value in attributes:
        if name in ("class", "id", "role") and value and tag not in ("html", "body", "main", "article"):
            words = AROUND.intersection(x.lower() for x in _WORDS.findall(value))
            if words:
                found = max(found, 0.5 if words.isdisjoint(BY_READERS) else 0.9)
        elif name == "hidden" or name == "aria-hidden" and value == "true":
            return 1
    return found


class TreeBuilder(HTMLParser):
    """Builds the tree of a page as a browser would, as far as text is concerned."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html", None, 0)
        self.open = [self.root]
        self.places: dict[str, list[int]] = {"html": [0]}  # of the open elements of each tag, outer first

    def _innermost(self, tags: set[str] | frozenset[str]) -> int:
        return max((at[-1] for x in tags if (at := self.places.get(x))), default=0)

    def _end(self, tags: set[str] | frozenset[str], through: frozenset[str] | set[str]) -> None:
        """Closes the innermost open element of ``tags``, unless one of ``through`` is in the way."""
        at = self._innermost(tags)
        if at and at >= self._innermost(through):
            for node in self.open[at:]:
                self.places[node.tag].pop()
            del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body") and self.open[0] is not self.open[-1]:
            if tag == "html" or self.places.get("body"):
                return
        if tag in BLOCKS:
            self._end({"p"}, SCOPES)
            if tag == "body":
                self._end({"head"}, frozenset())
        if tag in ENDS:
            self._end(ENDS[tag], {"ul", "ol", "dl", "table", "select"} | (SCOPES - ENDS[tag]))
        node = Node(tag, self.open[-1], _around(tag, attrs))
        self.open[-1].parts.append(node)
        if tag == "h1":
            for x in reversed(self.open):
                if x.title:  # and so are those around it
                    break
                x.title = True
        if tag not in VOID:
            self.places.setdefault(tag, []).append(len(self.open))
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body") and tag not in VOID:
            self._end({tag}, SCOPES - {tag} if tag in BLOCKS or tag in SCOPES else SCOPES | BLOCKS)

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)


def parse(html: str) -> Node:
    builder = TreeBuilder()
    builder.feed(html)
    if not _UNFINISHED.match(builder.rawdata):  # a tag that the page breaks off in is no text
        builder.close()
    return builder.root


def _count_text(root: Node) -> None:
    """Sets ``chars`` of every node to its text outside links and what surely is around an article."""
    nodes = [root]
    for node in nodes:
        node.chars = sum(len(x) - x.count(" ") for x in node.parts if isinstance(x, str))
        nodes.extend(x for x in node.parts if not isinstance(x, str))
    for node in reversed(nodes):
        if node.parent and node.tag != "a" and node.around < 1:
            node.parent.chars += node.chars


def _kept(root: Node) -> list[Node]:
    """Nodes in page order, parents first, without what surrounds an article.

    The header of an article stays if it holds the title; so does any marked
    part that holds the title, unless it is the header of the page, or most of
    the page's text.
    """
    _count_text(root)
    kept, waiting, page = [], [(root, False)], root.chars
    while waiting:
        node, inside = waiting.pop()
        kept.append(node)
        inside = inside or node.tag in ("article", "main")
        node.parts = [x for x in node.parts if isinstance(x, str) or not x.around
                      or x.around < 1 and x.chars > x.around * page
                      or x.title and x.tag not in NEVER and (inside or x.tag != "header")]
        waiting.extend((x, inside) for x in reversed(node.parts) if not isinstance(x, str))
    return kept


def densest(root: Node) -> Node:
    """The subtree that holds the article.

    The composite density of a node is its characters per tag, reduced by the
    share of its text and tags that are links, relative to that of the page.
    The node whose children have the largest sum of densities is the core of
    the article. An enclosing article or main element is then taken whole.
    Otherwise the densities along the path from the core to the body decide:
    the subtree grows to the last parent that adds the title, or a part at least
    as dense as the thinnest node on the path. Of what lies between such parts,
    only blocks that are mostly links are left out.
    """
    nodes = _kept(root)
    for node in nodes:
        node.chars = sum(len(x) - x.count(" ") for x in node.parts if isinstance(x, str))
        node.tags, node.links, node.link_tags, node.total = 0, 0, 0, 0.0
    for node in reversed(nodes):
        if node.tag == "a":
            node.links, node.link_tags = node.chars, node.tags + 1
        if node.parent:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.links += node.links
            up.link_tags += node.link_tags
    share = root.links / max(root.chars, 1)
    for node in reversed(nodes):
        chars, tags = node.chars, max(node.tags, 1)
        base = log(chars / max(chars - node.links, 1) * node.links + share * chars + e)
        ratio = chars / max(node.links, 1) * tags / max(node.link_tags, 1)
        node.density = chars / tags * log(max(ratio, 1.0)) / log(max(base, e)) if chars else 0.0
        if node.parent:
            node.parent.total += node.density
    core = max(nodes, key=lambda x: x.total)
    path = [core]
    while path[-1].parent and path[-1].tag != "body":
        path.append(path[-1].parent)
    for node in reversed(path):
        if node.tag in ("article", "main"):
            return node
    least = min(x.density for x in path)
    top = 0
    for i, (node, parent) in enumerate(zip(path, path[1:], strict=False)):
        others = [x for x in parent.parts if not isinstance(x, str) and x is not node and x.chars]
        if any(x.density >= least or x.title or x.tag == "h1" for x in others) or top == i and not others and parent.tag != "html":
            top = i + 1
    for node, parent in zip(path[:top], path[1:], strict=False):
        parent.parts = [x for x in parent.parts if isinstance(x, str) or x is node or x.tag not in BLOCKS
                        or 2 * x.links <= x.chars]
    return path[top]


def blocks(node: Node) -> Iterator[str]:
    """Texts of the blocks of a subtree in page order, white space made single spaces."""
    text: list[str] = []
    waiting: list[Node | str | None] = [node]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            text.append(part)
            continue
        if part is None or part.tag in BLOCKS:
            if found := " ".join("".join(text).split()):
                yield found
            text = []
        elif part.tag in ("br", "td", "th"):
            text.append(" ")
        if part is not None:
            if part.tag in BLOCKS:
                waiting.append(None)
            waiting.extend(reversed(part.parts))
    if found := " ".join("".join(text).split()):
        yield found


def main_text(html: str | None) -> str:
    """The article of a page as one line per block; empty if there is none."""
    return "\n".join(blocks(densest(parse(html)))) if html else ""


def extract_main_texts(pages: DataFrame) -> DataFrame:
    """Article text of every page, from its whole html.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    reader comments are left out; see ``densest`` for how the article is found.
    Character references are decoded, and white space inside a block becomes
    one space. Returns page_id, url, text and n_chars, one row per input row; a
    missing or empty page, or one without text, has an empty text.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x) for x in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars long")
