"""Main text of made-up pages in several layouts, with and without names that give menus and adverts away."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from airshed.llm import html_text
from airshed.llm.page_templates import Node, align, from_json, main_texts, merge, outline, to_json
from airshed.llm.page_trees import parse_page


def text_of(html, template=None):
    return main_texts(parse_page(html), template)


ARTICLE_PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
<main><article><header><h1>Big &amp; small&nbsp;things</h1></header><p><b>One
   two<i> three</i><br>four<p>Five <span class="ad">Buy!</span> six<script>x()</script> seven.</p>
<ul><li>Item<li>Next</ul><table><tr><td>a<td>b</table><aside>Aside</aside><form>Name <input></form><div hidden>Hidden</div>
<pre>  x
 y</pre>&lt;end&gt;<footer>Tags</footer></article><section id="comments"><article class="comment"><p>First!</p></article></section></main>
<div class="sidebar"><p>Side</p></div><footer>&copy; me</footer></body></html>"""


def test_article_element():
    expected = ["Big & small things", "One two three four", "Five six seven.", "Item", "Next", "a", "b", "x y", "<end>"]
    assert text_of(ARTICLE_PAGE) == expected


@pytest.mark.parametrize("html, texts", [
    ("", []), (" \n", []), ("<", ["<"]), ("just text", ["just text"]), ("a < b & c", ["a < b & c"]), ("<p>a</div>b</p>", ["a", "b"]),
    ("<script>never closed", []), ("<nav>menu</nav><p>text", ["text"]), ("<head><p>no body", ["no body"]),
    ("<div>" * 5000 + "deep" + "</div>" * 5000 + "after", ["deep", "after"]),
    ("<form id=aspnet><div><article>in a form</article></div>not this</form>", ["in a form"]),
    ("<ul><li><article>one</article><li><article>two</article></ul>", ["one", "two"]),
    ("<p>" + "long " * 100_000 + "</p>", [("long " * 100_000).strip()]),
])
def test_odd_pages(html, texts):
    assert text_of(html) == texts


def test_matching_keeps_order_and_merging_counts():
    def node(label, *children, digest=None):
        return Node(label, 1, digest, children)

    text = node("text", digest=5)
    a, b = node("page", node("x", text), node("y"), node("z")), node("page", node("z"), node("x", text), node("q"), node("y"))
    assert align(a, b) == [(0, 1), (1, 3)]
    merged = merge(a, b)
    assert [(c.label, c.pages) for c in merged.children] == [("z", 1), ("x", 2), ("q", 1), ("y", 2), ("z", 1)]
    assert merged.children[1].children == (Node("text", 2, 5, ()),)
    assert from_json(to_json(merged)) == merged


def nameless_page(rng):
    """A site without telling names: only what changes from page to page is content."""
    words = " ".join(rng.choices(["sun", "rain", "wind", "hail"], k=12))
    teaser = "<div><b>Teaser</b></div>" if rng.random() < 0.5 else ""
    return f"<div>Our shop</div>{teaser}<div><div>All rights reserved</div><p>{words}</p><p>{words[::-1]}</p></div>", [words, words[::-1]]


def test_constant_texts_become_template():
    rng = random.Random(1)
    pages = [nameless_page(rng) for _ in range(20)]
    template = None
    for html, _ in pages:
        node = outline(parse_page(html)).node
        template = node if template is None else merge(template, node)
    for html, texts in pages:
        assert text_of(html, template) == texts
    copies = outline(parse_page(pages[0][0])).node
    for _ in range(9):
        copies = merge(copies, outline(parse_page(pages[0][0])).node)
    assert set(pages[0][1]) <= set(text_of(pages[0][0], copies))


def test_extraction_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(html_text, "MERGED_AT_ONCE", 2)
    rng = random.Random(2)
    made = [nameless_page(rng) for _ in range(60)]
    rows = [(i, f"http://{'HOT' if i % 3 else 'other'}.example/{i}", html, "\n".join(texts)) for i, (html, texts) in enumerate(made)]
    rows += [(100, None, None, ""), (101, "no address", "<p>a</p>", "a"), (102, "http://lone.example", ARTICLE_PAGE, None), (None, None, "", "")]
    rows.append(rows[0])
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, expected string")
    pages = frame.withColumn("host", F.lit(1)).withColumn("template", F.lit("x")).repartition(9)
    found = html_text.extract_text(pages).collect()
    assert len(found) == len(rows)
    expected = {row[0]: row[3] for row in rows}
    assert all(row["text"] == expected[row["page_id"]] for row in found if row["page_id"] != 102)
    assert html_text.extract_text(pages.where("false")).collect() == []
