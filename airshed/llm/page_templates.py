"""What the pages of one site have in common, found by aligning their trees.

A template is a tree of blocks. Simple tree matching aligns it with another
page or template: of two blocks with the same label, as many inner blocks as
possible are matched in order, rather those with the same text. A matched block whose text is the same on both
sides stays constant, any other is a slot that varies. Merging can be done in
any grouping, so a site's pages are merged where they lie and only templates
travel.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

from airshed.llm.page_trees import Block

# Elements of running text. A row of them is one slot, however many there are.
RUNNING = set("address blockquote center dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre table tbody td tfoot th thead tr ul".split())
TEXT = "text"
# A row of at least this many blocks of one kind, such as teasers, counts as one block.
LONG_ROW = 4
# A text proves to be part of a site's template only where this many pages share it.
MIN_PAGES = 5


class Node(NamedTuple):
    label: str
    pages: int
    digest: int | None  # of the text; None: it varies
    children: tuple[Node, ...]


class Outline(NamedTuple):
    """A block of one page with its place in a template: a node, and for each child of the node what it stands for."""

    block: Block
    node: Node
    rows: list[list[list[str] | Outline]]


def _is_running(part: Block | str) -> bool:
    return isinstance(part, str) or part.tag in RUNNING and not part.beside_article and not part.holds


def _texts(parts: Iterable[Block | str]) -> Iterator[str]:
    """All texts in page order, except those of blocks beside the article."""
    for part in parts:
        if isinstance(part, str):
            yield part
        elif not part.beside_article:
            yield from _texts(part.parts)


def outline(block: Block) -> Outline:
    """The block as a template seen once. Every row of running text is one node, and so is a long row of like blocks."""
    found: list[tuple[Node, list[str] | Outline]] = []
    for running, row in groupby(block.parts, _is_running):
        if running:
            texts = list(_texts(row))
            found.append((Node(TEXT, 1, zlib.crc32("\n".join(texts).encode("utf-8", "surrogatepass")), ()), texts))
        else:
            found += [(inner.node, inner) for inner in map(outline, row)]
    nodes, rows = [], []
    for _, group in groupby(found, lambda pair: pair[0].label):
        row = list(group)
        for part in [row] if len(row) >= LONG_ROW else [[pair] for pair in row]:
            nodes.append(_as_one([node for node, _ in part]))
            rows.append([content for _, content in part])
    return Outline(block, Node(block.label, 1, None, tuple(nodes)), rows)


def _as_one(row: list[Node]) -> Node:
    merged = row[0]
    for child in row[1:]:
        merged = merge(merged, child)
    return merged._replace(pages=1)


def _matching(a: tuple[Node, ...], b: tuple[Node, ...]) -> tuple[int, list[tuple[int, int]]]:
    """Size of the best matching of two rows of nodes in order, and the pairs on top."""
    weights = [[_size(x, y) for y in b] for x in a]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, row in enumerate(weights):
        for j, weight in enumerate(row):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + weight)
    pairs, i, j = [], len(a), len(b)
    while i and j:
        if weights[i - 1][j - 1] and best[i][j] == best[i - 1][j - 1] + weights[i - 1][j - 1]:
            i, j = i - 1, j - 1
            pairs.append((i, j))
        elif best[i][j] == best[i - 1][j]:
            i -= 1
        else:
            j -= 1
    return best[-1][-1], pairs[::-1]


def _size(a: Node, b: Node) -> int:
    """How many nodes simple tree matching pairs in two trees; a pair with the same text counts twice."""
    if a.label != b.label:
        return 0
    same_text = a.digest is not None and a.digest == b.digest
    return 1 + same_text + (_matching(a.children, b.children)[0] if a.children and b.children else 0)


def align(a: Node, b: Node) -> list[tuple[int, int]]:
    """Which children of two nodes with the same label belong together."""
    if [child.label for child in a.children] == [child.label for child in b.children]:
        return [(i, i) for i in range(len(a.children))]
    return _matching(a.children, b.children)[1]


def merge(a: Node, b: Node) -> Node:
    """Two templates of one site as one; children that only one of them has stay in their place."""
    children, i, j = [], 0, 0
    for x, y in [*align(a, b), (len(a.children), len(b.children))]:
        children += [*a.children[i:x], *b.children[j:y]]
        if x < len(a.children):
            children.append(merge(a.children[x], b.children[y]))
        i, j = x + 1, y + 1
    return Node(a.label, a.pages + b.pages, a.digest if a.digest == b.digest else None, tuple(children))


def to_json(node: Node) -> str:
    return json.dumps(node, separators=(",", ":"))


def from_json(text: str) -> Node:
    def build(label, pages, digest, children):
        return Node(label, pages, digest, tuple(build(*child) for child in children))

    return build(*json.loads(text))


def main_texts(page: Block, template: Node | None = None) -> list[str]:
    """Texts of the page's article: slots that vary from page to page, but not those that menus, adverts and the like fill.

    If there are article elements, or else main elements, only they are
    searched. A text that all of a site's pages share is part of its template;
    where nothing varies, the pages are copies of each other and keep it.
    """
    articles = next(({tag} for tag in ("article", "main") if tag in page.holds), set())
    slots: list[tuple[bool, list[str]]] = []  # is it constant, its texts

    def search(part: Outline, node: Node | None, in_article: bool) -> None:
        partners = dict(align(part.node, node)) if node is not None else {}
        for place, row in enumerate(part.rows):
            partner = node.children[partners[place]] if place in partners else None
            for content in row:
                if isinstance(content, Outline):
                    inner = content.block
                    if in_article or not articles:
                        wanted = not inner.beside_article and (in_article or not inner.page_header)
                    else:
                        wanted = inner.tag in articles and not inner.beside_article or not inner.holds.isdisjoint(articles)
                    if wanted:
                        search(content, partner, in_article or inner.tag in articles and not inner.beside_article)
                elif in_article or not articles:
                    shared = partner is not None and partner.digest is not None and partner.pages >= MIN_PAGES
                    slots.append((shared, content))

    search(outline(page), template, False)
    if all(shared for shared, _ in slots):
        return [text for _, texts in slots for text in texts]
    return [text for shared, texts in slots if not shared for text in texts]
