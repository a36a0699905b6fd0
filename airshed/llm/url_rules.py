"""Judge URLs by glob rules, all of them at once, with a bit-parallel automaton.

Every rule is one run of bits in a row of 64-bit words, a bit for each
character of its pattern. Reading one character of a URL moves all rules
ahead by a shift and a mask (Shift-And); wildcards are bits that stay set.
The URLs of a batch move in step, so the work is a few array operations for
each character position, however many rules there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """``pattern`` is matched against the whole of ``.host/path``: ``*`` stands for any run of characters
    without ``/``, ``**`` for any run, ``?`` for one character."""

    name: str
    pattern: str
    verdict: str


def site_rule(site: str, verdict: str) -> Rule:
    """A rule for a host with its subdomains and a path prefix, written ``host/path``."""
    return Rule(site, f"*.{site}**", verdict)


SITE_RULES = [
    site_rule("org/", "allow"),
    site_rule("example.org/es/", "block"),
    site_rule("example.org/en/1", "block"),
    site_rule("com/fr/", "allow"),
    site_rule("com/de/", "block"),
]
#: Rules for addresses that no site rule fits: gambling, adult and pharmacy shops, torrents, programs and archives.
CONTENT_RULES = [
    Rule("", pattern, "block")
    for pattern in (
        "*casino*/**", "*casino*", "*poker*/**", "*poker*", "*betting*/**", "*betting*", "*porn*/**", "*porn*",
        "*xxx*/**", "*xxx*", "*viagra*/**", "*viagra*", "*torrent*/**", "*torrent*", "**.exe", "**.zip", "**.apk",
    )
]


class GlobAutomaton:
    """All patterns of a rule set as bit masks over ``words`` 64-bit words.

    Each pattern has a start bit, then one bit for each character that it
    consumes. A bit means: the pattern matches up to here. Wildcards add no
    bit of their own; they let the bit before them stay set.
    """

    def __init__(self, patterns: list[str]):
        steps: list[tuple[int, str]] = []  # bit, character that leads to it ("" for a start)
        stay: dict[int, str] = {}
        self.ends = []
        for pattern in patterns:
            steps.append((len(steps), ""))
            for token in _tokens(pattern):
                if token in ("*", "**"):
                    stay[len(steps) - 1] = max(stay.get(len(steps) - 1, ""), token)
                else:
                    steps.append((len(steps), token))
            self.ends.append(len(steps) - 1)
        self.words = len(steps) // 64 + 1
        letters = sorted({c for _, c in steps if len(c) == 1 and c != "?"} | {"/"})
        self.codes = {c: i + 1 for i, c in enumerate(letters)}  # 0: any other character
        self.enter = np.zeros((len(letters) + 1, self.words), dtype=np.uint64)
        self.keep = np.zeros_like(self.enter)
        self.start = np.zeros(self.words, dtype=np.uint64)
        for bit, char in steps:
            word, mask = bit // 64, np.uint64(1 << bit % 64)
            if char == "":
                self.start[word] |= mask
            else:
                self.enter[slice(None) if char == "?" else self.codes[char], word] |= mask
        for bit, wildcard in stay.items():
            word, mask = bit // 64, np.uint64(1 << bit % 64)
            self.keep[:, word] |= mask
            if wildcard == "*":
                self.keep[self.codes["/"], word] &= ~mask

    def matches(self, texts: list[str]) -> np.ndarray:
        """A row for each text, a column for each pattern: does the whole text match?"""
        found = np.zeros((len(texts), len(self.ends)), dtype=bool)
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        order = np.argsort(-lengths, kind="stable")  # longest first: those still being read stay in front
        state = np.tile(self.start, (len(texts), 1))
        reading = len(texts)
        for at in range(int(lengths.max(initial=0)) + 1):
            still = int(np.count_nonzero(lengths[order[:reading]] > at))
            self._judge(found, order[still:reading], state[still:reading])
            reading = still
            if not reading:
                break
            codes = np.array([self.codes.get(texts[i][at], 0) for i in order[:reading]])
            now = state[:reading]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:reading] = (moved & self.enter[codes]) | (now & self.keep[codes])
        return found

    def _judge(self, found: np.ndarray, rows: np.ndarray, state: np.ndarray) -> None:
        for column, bit in enumerate(self.ends):
            found[rows, column] = (state[:, bit // 64] >> np.uint64(bit % 64)) & np.uint64(1) == 1


def _tokens(pattern: str) -> Iterator[str]:
    at = 0
    while at < len(pattern):
        token = "**" if pattern.startswith("**", at) else pattern[at]
        yield token
        at += len(token)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path of a URL, both empty where it is null or has no ``://``.

    Only A-Z are lowered: other capitals are not equal to small letters in a host name.
    """
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(pages: DataFrame, site_rules: list[Rule] = SITE_RULES, content_rules: list[Rule] = CONTENT_RULES) -> DataFrame:
    """Verdict for each row with ``page_id`` and ``url``; repeated rows are each judged.

    The longest matching site rule decides. Where none matches, the URL is
    blocked if a content rule matches and allowed if not; ``rule`` is then null.
    """

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rules = sorted(site_rules, key=lambda r: -len(r.name)) + content_rules
        automaton = GlobAutomaton([r.pattern for r in rules])
        names = np.array([r.name or None for r in rules] + [None], dtype=object)
        verdicts = np.array([r.verdict for r in rules] + ["allow"], dtype=object)
        for batch in batches:
            found = automaton.matches(("." + batch["host"] + batch["path"]).tolist())
            first = np.where(found.any(axis=1), found.argmax(axis=1), len(rules))
            yield batch.assign(rule=names[first], verdict=verdicts[first])

    host, path = url_parts(F.col("url"))
    parts = pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"), path.alias("path"))
    return parts.mapInPandas(judge, "page_id long, host string, path string, rule string, verdict string")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages may enter the corpus, judged by address alone."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
