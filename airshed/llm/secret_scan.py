"""Find passwords, keys and tokens in texts with the help of a trigram index.

Most texts hold no secret, and regular expressions are slow at saying so. Each
rule therefore names the letter triples that any match must contain, derived
from its expression. An inverted index of those triples gives each rule its
candidate documents, and only these are searched. Rules without such triples
search every text.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.corpus import documents, small_table, stored, texts

#: Matches of a text whose spans are listed one by one.
LISTED_TOGETHER = 256


class Rule(NamedTuple):
    """``kind`` of a secret, its ``pattern``, and the least length of the pattern's ``group``.

    Matches are taken from left to right without overlap; one that is too
    short is dropped, and the search goes on behind it.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = [
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # Runs under 24 characters are not secrets; asking for 24 finds the same runs and makes no list of the others.
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("github", r"gh(p|o|u|s|r)_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
]
BASE_KINDS = ["assign", "access", "hex"]
MOST_VARIANTS = 64


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Letter triples that a match must contain: all triples of at least one of the sets returned.

    Triples are in lower case. An empty set means that some match needs no
    triple at all, so that every text is a candidate.
    """
    parse, ops = re._parser.parse, re._constants

    def extend(variants: set[tuple[str, ...]], nodes) -> set[tuple[str, ...]]:
        """Variants are tuples of literal runs; the last run is still open."""
        for op, value in nodes:
            if op is ops.LITERAL:
                variants = {(*v[:-1], v[-1] + chr(value).lower()) for v in variants}
            elif op is ops.SUBPATTERN:
                variants = extend(variants, value[3])
            elif op is ops.BRANCH:
                variants = set().union(*(extend(variants, branch) for branch in value[1]))
            elif op is ops.MAX_REPEAT and value[:2] == (0, 1):
                variants = variants | extend(variants, value[2])
            else:
                if op is ops.MAX_REPEAT and value[0] > 0:
                    variants = extend(variants, value[2])
                variants = {(*v, "") for v in variants}
            variants = {tuple(run for run in v[:-1] if len(run) > 2) + v[-1:] for v in variants}
            if len(variants) > MOST_VARIANTS:
                return {("",)}
        return variants

    found = {frozenset(run[i:i + 3] for run in v for i in range(len(run) - 2)) for v in extend({("",)}, parse(pattern))}
    return [frozenset()] if frozenset() in found else [f for f in found if not any(g < f for g in found)]


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """``trigram``, ``id`` for each of the trigrams that a text contains, in either case."""
    folded = docs.select("id", F.lower("text").alias("folded"))
    present = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(F.col("folded"), t))
    return folded.select("id", F.explode(present).alias("trigram"))


def candidate_rules(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``id`` and the ``kinds`` of rules whose trigrams the document holds; documents without any are left out."""
    clauses = [
        (f"{rule.kind}:{i}", rule.kind, trigram, len(clause))
        for rule in rules for i, clause in enumerate(trigram_query(rule.pattern)) for trigram in sorted(clause)
    ]
    asked = small_table(docs.sparkSession, clauses, "clause string, kind string, trigram string, needed int")
    postings = stored(trigram_postings(docs, sorted({c[2] for c in clauses})), "trigram-postings")
    held = postings.join(F.broadcast(asked), "trigram").groupBy("id", "clause", "kind", "needed")
    # Counted distinctly, as rows may repeat an id.
    met = held.agg(F.count_distinct("trigram").alias("n")).where("n = needed")
    return met.groupBy("id").agg(F.collect_set("kind").alias("kinds"))


def spans_of(rule: Rule, order: int) -> Column:
    """All matches of one rule in column ``text`` as structs of start, order, end and kind, in code points.

    Spark returns the matches and the text between them, not positions: these
    are the running sums of both lengths. Adding to a list copies it, so spans
    are listed for a few hundred matches at a time, and the lists joined last.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all("text", pattern, F.lit(0))
    between = F.split(F.col("text"), rule.pattern, -1)
    state = "struct<at: int, spans: array<struct<start: int, rank: int, stop: int, kind: string>>>"

    def add(total: Column, pair: Column) -> Column:
        begin = total["at"] + F.length(pair["before"])
        end = begin + F.length(pair["found"])
        long_enough = F.length(F.regexp_extract(pair["found"], rule.pattern, rule.group)) >= rule.least
        span = F.struct(begin.alias("start"), F.lit(order).alias("rank"), end.alias("stop"), F.lit(rule.kind).alias("kind"))
        spans = F.when(long_enough, F.concat(total["spans"], F.array(span))).otherwise(total["spans"])
        return F.struct(end.alias("at"), spans.alias("spans")).cast(state)

    pairs = F.zip_with(F.slice(between, 1, F.size(matches)), matches, lambda b, m: F.struct(b.alias("before"), m.alias("found")))
    numbers = F.sequence(F.lit(0), F.floor(F.size(matches) / LISTED_TOGETHER).cast("int"))
    # Within an array of one, the pairs are made once and not again for each part.
    parts = F.flatten(F.transform(F.array(pairs), lambda made: F.transform(
        numbers, lambda i: F.slice(made, i * LISTED_TOGETHER + 1, F.lit(LISTED_TOGETHER)))))
    lists = "struct<at: int, lists: array<array<struct<start: int, rank: int, stop: int, kind: string>>>>"

    def add_part(total: Column, part: Column) -> Column:
        begin = F.struct(total["at"].alias("at"), F.array().alias("spans")).cast(state)
        done = F.aggregate(part, begin, add)
        return F.transform(F.array(done), lambda d: F.struct(
            d["at"].alias("at"), F.concat(total["lists"], F.array(d["spans"])).alias("lists")).cast(lists))[0]

    none = F.struct(F.lit(0).alias("at"), F.array().alias("lists")).cast(lists)
    found = F.aggregate(parts, none, add_part, lambda total: F.flatten(total["lists"]))
    return F.when(F.col("text").rlike(rule.pattern), found)


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """The documents (``id``, ``text`` and others) with ``spans``, the secrets in order of start and then rule.

    Spans are structs ``start``, ``rank`` (place of the rule), ``stop``
    (exclusive) and ``kind``, counted in code points. Spans of different rules
    may overlap. A text without secrets has an empty list.
    """
    indexed = [rule for rule in rules if frozenset() not in trigram_query(rule.pattern)]
    candidates = candidate_rules(docs, indexed).withColumnRenamed("id", "candidate")
    joined = docs.join(candidates, docs["id"].eqNullSafe(F.col("candidate")), "left")
    spans = [
        F.when(F.array_contains("kinds", rule.kind), spans_of(rule, i)) if rule in indexed else spans_of(rule, i)
        for i, rule in enumerate(rules)
    ]
    return joined.select(*docs.columns, F.array_sort(F.flatten(F.array_compact(F.array(*spans)))).alias("spans"))


def redacted(mask: str = "[SECRET]") -> Column:
    """Column ``text`` with each of its ``spans``, or run of overlapping ones, replaced by ``mask``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def add(done: Column, span: Column) -> Column:
        before = F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"])
        text = F.when(span["start"] >= done["at"], F.concat(done["text"], before, F.lit(mask))).otherwise(done["text"])
        return F.struct(F.greatest(done["at"], span["stop"]).alias("at"), text.alias("text"))

    rest = lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text")))
    return F.when(F.size("spans") == 0, F.col("text")).otherwise(F.aggregate("spans", start, add, rest))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every secret in ``text`` masked and ``n_chars`` counted anew; null texts stay null."""
    rest = F.struct(*[c for c in docs.columns if c not in ("text", "n_chars")]).alias("rest")
    found = find_secrets(docs.select(F.col("doc_id").alias("id"), "text", rest)).withColumn("text", redacted())
    columns = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*[columns.get(c, F.col("rest").getField(c)).alias(c) for c in docs.columns])


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets, with counts and a digest of the long-established kinds."""
    found = find_secrets(texts(documents(spark, data_dir)))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(BASE_KINDS))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        F.col("id").alias("doc_id"), *map(of_kind, BASE_KINDS),
        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
    )
