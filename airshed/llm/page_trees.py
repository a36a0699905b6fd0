"""Web pages as small trees: nested blocks, each with the texts it holds."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Elements that run within a line of text and don't end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements without text for readers; what they hold disappears without ending a block.
SILENT = set(
    "applet audio button canvas datalist iframe math noembed noframes noscript object option script select style "
    "svg template textarea title video".split()
)
# An opening tag closes an element of these names that is still open, unless it lies outside of the nearest container.
CLOSES = {
    "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
    "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "tbody": {"thead", "tbody", "tr", "td", "th", "p"},
    "tfoot": {"thead", "tbody", "tr", "td", "th", "p"},
}
CONTAINERS = {
    "li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, **{name: {"table"} for name in ("tr", "td", "th", "tbody", "tfoot")}
}
# Blocks nested deeper than this are put beside each other; their text stays.
MAX_DEPTH = 60

# Words in a class, an id or a role that name something beside the article.
ASIDE_NAMES = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
    "cookies disqus footer login menu modal nav navbar navigation newsletter notice notices notification pager pagination "
    "popup promo promoted promotion recommended related replies respond search share sharing sidebar signup skip social "
    "sponsor sponsored subscribe subscription toolbar widget widgets".split()
)
ASIDE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
ARTICLE_TAGS = {"article", "main"}
HEADER_NAMES = {"header", "masthead"}


@dataclass
class Block:
    """An element with its texts and inner blocks in page order.

    ``names`` are the words of its class, id and role; ``holds`` the article elements somewhere within it.
    """

    tag: str
    names: frozenset[str] = frozenset()
    silent: bool = False
    parts: list[str | Block] = field(default_factory=list)
    holds: set[str] = field(default_factory=set)

    @property
    def label(self) -> str:
        return ".".join([self.tag, *sorted(self.names)])

    @property
    def beside_article(self) -> bool:
        return self.tag in ASIDE_TAGS or not self.names.isdisjoint(ASIDE_NAMES)

    @property
    def page_header(self) -> bool:
        return self.tag == "header" or not self.names.isdisjoint(HEADER_NAMES)


def _names(attributes: list[tuple[str, str | None]]) -> frozenset[str]:
    """Lower-case words of the naming attributes; numbers, which differ from page to page, are left out."""
    text = " ".join(value for key, value in attributes if key in ("class", "id", "role") and value)
    return frozenset(word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", text))


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Block("page")
        self.open = [self.root]
        self.line: list[str] = []

    def _end_line(self) -> None:
        text = " ".join("".join(self.line).split())
        self.line.clear()
        if text:
            self.open[-1].parts.append(text)

    def _close(self, depth: int) -> None:
        """Close all elements from this place on."""
        while len(self.open) > depth:
            if not self.open[-1].silent:
                self._end_line()
            self.open.pop()

    def _close_implied(self, tag: str) -> None:
        closed, containers = CLOSES.get(tag, {"p"}), CONTAINERS.get(tag, {"table"})
        first = None
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in containers:
                break
            if self.open[depth].tag in closed:
                first = depth
        if first is not None:
            self._close(first)

    def handle_starttag(self, tag: str, attributes: list) -> None:
        silent = self.open[-1].silent
        names = _names(attributes) if attributes else frozenset()
        if tag in VOID:
            if tag == "hr" and not silent:
                self._end_line()
            elif tag == "br":
                self.handle_data(" ")
        elif silent or tag in SILENT or any(key == "hidden" for key, _ in attributes):
            self.open.append(Block(tag, names, silent=True))
        elif tag in INLINE:
            if not names.isdisjoint(ASIDE_NAMES):
                self.open.append(Block(tag, names, silent=True))
        else:
            self._close_implied(tag)
            self._end_line()
            if len(self.open) <= MAX_DEPTH:
                block = Block(tag, names)
                self.open[-1].parts.append(block)
                if tag in ARTICLE_TAGS and not block.beside_article:
                    for outer in self.open:
                        outer.holds.add(tag)
                self.open.append(block)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self._close(depth)
                return
        if tag not in INLINE and tag not in VOID and not self.open[-1].silent:
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self.open[-1].silent:
            self.line.append(data)


def parse_page(html: str) -> Block:
    """The page's blocks; broken markup is read as far as it makes sense, and no text outside of silent elements is lost."""
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    parser._close(1)
    parser._end_line()
    return parser.root
