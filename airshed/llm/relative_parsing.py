"""Remove word sequences that an earlier document has, by relative Lempel-Ziv parsing.

A text is parsed against reference blocks, texts of documents with smaller ids,
into factors: the longest stretch that a block holds from the current word on.
Factors of at least 13 words are repeats. A repeat can also begin inside one
factor and end in the next, in another block, so after each factor the parse
goes on from the first window that reaches beyond it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.corpus import documents, texts
from airshed.llm.repeated_windows import Context, Units, covered_units, repeated_spans

WINDOW_WORDS = 13
GRAM_WORDS = 6
WORD = re.compile(r"[^ \t-\r]+")
REMEMBERED = 500_000


class ReferenceIndex:
    """Reference blocks, and where in them each window of words first begins."""

    def __init__(self):
        self.blocks: list[list[bytes]] = []
        self.windows: dict[bytes, tuple[int, int]] = {}

    def add(self, words: list[bytes]) -> None:
        self.blocks.append(words)
        for at in range(len(words) - WINDOW_WORDS + 1):
            self.windows.setdefault(b" ".join(words[at:at + WINDOW_WORDS]), (len(self.blocks) - 1, at))

    def factors(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Ranges of ``words`` that a block holds, each as long as the block allows."""
        at = 0
        while at + WINDOW_WORDS <= len(words):
            found = self.windows.get(b" ".join(words[at:at + WINDOW_WORDS]))
            if found is None:
                at += 1
                continue
            block, begin = self.blocks[found[0]], found[1]
            length = WINDOW_WORDS
            while at + length < len(words) and begin + length < len(block) and words[at + length] == block[begin + length]:
                length += 1
            yield at, at + length
            at += length - WINDOW_WORDS + 1


def covered_windows(groups: list[list[Context]]) -> list[list[np.ndarray]]:
    """For each context, which of its windows lie in a factor against the contexts with a smaller ``first``."""
    result = []
    for group in groups:
        index, waiting, covered = ReferenceIndex(), [], []
        for i, context in enumerate(group):
            if i and context.first != group[i - 1].first:
                for words in waiting:
                    index.add(words)
                waiting = []
            words = context.content.split(b" ")
            waiting.append(words)
            windows = np.zeros(context.windows, dtype=bool)
            for begin, end in index.factors(words):
                windows[begin:end - WINDOW_WORDS + 1] = True
            covered.append(windows)
        result.append(covered)
    return result


class WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = WordHashes()


def text_words(text: str) -> tuple[list[str], np.ndarray]:
    words = WORD.findall(text)
    return words, np.fromiter(map(_HASHES.__getitem__, words), dtype=np.uint64, count=len(words))


WORDS = Units(WINDOW_WORDS, GRAM_WORDS, text_words, lambda words, a, b: " ".join(words[a:b]).encode(),
              lambda content: content.split(b" "), b" ".join)


def without_repeated_words(docs: DataFrame) -> DataFrame:
    """Each text's words without those in 13-word sequences that a document with a smaller id has too.

    Returns ``id``, ``n_words``, ``n_removed`` and ``kept``, the words left,
    joined by spaces. Words are separated by ASCII white space and compared
    as they are. Documents with a null id stay whole and count for no other;
    rows that share an id never repeat each other.
    """
    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, starts, stops in zip(batch["id"], batch["text"], batch["starts"], batch["stops"]):
                words = WORD.findall(text)
                removed = covered_units(len(words), starts, stops)
                rows.append((doc_id, len(words), int(removed.sum()), " ".join([words[i] for i in np.flatnonzero(~removed)])))
            yield pd.DataFrame(rows, columns=["id", "n_words", "n_removed", "kept"])

    spans = repeated_spans(docs, WORDS, covered_windows)
    found = spans.select("id", "text", F.col("spans.start").alias("starts"), F.col("spans.stop").alias("stops"))
    return found.mapInPandas(remove, "id long, n_words long, n_removed long, kept string")


def repeated_word_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones word by word, and a digest of what is left."""
    left = without_repeated_words(texts(documents(spark, data_dir)))
    return left.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
