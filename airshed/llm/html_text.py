"""The main text of web pages, found with a template for each site.

A template is induced from all pages of a host (see ``page_templates``):
every task merges the pages it reads, then a site's partial templates are
merged in groups of a bounded size until one is left. Pages themselves are
never gathered by host, so a site may hold any share of them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.corpus import stored
from airshed.llm.page_templates import from_json, main_texts, merge, outline, to_json
from airshed.llm.page_trees import parse_page
from airshed.llm.url_rules import url_parts

# Templates merged by one task at a time, and hosts that a task remembers before it passes on what it has.
MERGED_AT_ONCE, HOSTS_IN_MEMORY = 32, 2000
TEMPLATE = "host string, template string, deal string"  # by ``deal``, chosen at random once, a site's templates are grouped


def _partial_templates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    merged: dict = {}
    for batch in batches:
        for host, html in zip(batch["host"], batch["html"]):
            node = outline(parse_page(html)).node
            merged[host] = merge(merged[host], node) if host in merged else node
        if len(merged) >= HOSTS_IN_MEMORY:
            yield _as_rows(merged)
            merged = {}
    yield _as_rows(merged)


def _as_rows(merged: dict) -> pd.DataFrame:
    rows = [(host, to_json(node), uuid.uuid4().hex) for host, node in merged.items()]
    return pd.DataFrame(rows, columns=["host", "template", "deal"])


def _merge_group(rows: pd.DataFrame) -> pd.DataFrame:
    merged = None
    for text in sorted(rows["template"]):
        merged = from_json(text) if merged is None else merge(merged, from_json(text))
    return pd.DataFrame([(rows["host"].iloc[0], to_json(merged), rows["deal"].min())], columns=["host", "template", "deal"])


def site_templates(pages: DataFrame) -> DataFrame:
    """``host, template``: one template for each host of the pages (``host``, ``html``)."""
    templates = stored(pages.select("host", "html").mapInPandas(_partial_templates, TEMPLATE), "templates")
    while True:
        counts = templates.groupBy("host").agg(F.count("*").alias("_parts"))
        if (counts.agg(F.max("_parts")).first()[0] or 0) <= 1:
            return templates
        group = F.pmod(F.xxhash64("deal"), F.ceil(F.col("_parts") / MERGED_AT_ONCE))
        grouped = templates.join(counts, "host").select("host", "template", "deal", group.alias("_group"))
        templates = stored(grouped.groupBy("host", "_group").applyInPandas(_merge_group, TEMPLATE), "templates")


def extract_text(pages: DataFrame, id_column: str = "page_id") -> DataFrame:
    """``page_id, url, text`` for every row of ``url`` and ``html``: the article's blocks, joined by newlines.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments are left out. White space within a block
    becomes one space. A null or empty page has an empty text; pages without
    a host share one template. Repeated rows are each returned.
    """
    named = pages.select(
        F.col(id_column).alias("page_id"), "url", url_parts(F.col("url"))[0].alias("host"), F.coalesce("html", F.lit("")).alias("html")
    )

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        template = lru_cache(maxsize=HOSTS_IN_MEMORY)(from_json)
        for batch in batches:
            batch["text"] = [
                "\n".join(main_texts(parse_page(html), template(text))) for html, text in zip(batch["html"], batch["template"])
            ]
            yield batch[["page_id", "url", "text"]]

    kind = named.schema["page_id"].dataType.simpleString()
    with_template = named.join(site_templates(named), "host").select("page_id", "url", "html", "template")
    return with_template.mapInPandas(extract, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page with its length, ready to enter the corpus."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
