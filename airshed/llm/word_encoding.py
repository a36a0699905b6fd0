"""Encode texts to token ids word by word, each distinct word once, and decode them again.

Tokenizers that drop white space treat every word on its own, so the ids of a
text are the ids of its words in order. Merging byte pairs is the slow part and
most words repeat. Each Python worker therefore keeps a table of the distinct
words that it has met in all its partitions: a word is encoded when it is new,
and texts pick their ids from the table by word position. Decoding looks every
id up in the table of pieces.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from airshed.llm.corpus import documents, texts

#: Words are separated by Unicode white space, which the tokenizer drops.
WORD = re.compile("[^\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")
#: Python's ``split`` takes these for white space too, the tokenizer does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Western European letters, then punctuation that begins no contraction.
PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@[-`{-~]*)")
#: Words in each of a worker's two tables, about 40 MB.
TABLE_WORDS = 200_000


def tokenizer_json(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer's definition, read on the driver so that tasks need no local file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class WordEncoder(dict):
    """A table of distinct words with their ids, as little-endian unsigned 32-bit numbers in bytes.

    A full table becomes the earlier one, from which words still in use move
    over to a new table.
    """

    def __init__(self, definition: str, room: int = TABLE_WORDS):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merges = self.tokenizer.model
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}
        self.room = room
        self.earlier: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        words = WORD.findall(text) if any(c in text for c in SEPARATORS) else text.split()
        return b"".join([self[w] for w in words])

    def __missing__(self, word: str) -> bytes:
        ids = self.earlier.get(word)
        if ids is None:
            ids = self.learned(word)
        if len(self) >= self.room:
            self.earlier = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def learned(self, word: str) -> bytes:
        """The ids of a new word.

        The vocabulary is lower case, and letters and the punctuation behind
        them are merged apart: "End.," is "end" and ".,". A run of plain
        letters needs no more than the merges.
        """
        plain = PLAIN_WORD.fullmatch(word)
        if plain is None:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        elif plain[2] or not word.islower():
            return self[plain[1].lower()] + (self[plain[2]] if plain[2] else b"")
        else:
            ids = [token.id for token in self.merges.tokenize(word.translate(self.letters))]
        return struct.pack(f"<{len(ids)}I", *ids)


_ENCODERS: dict[str, WordEncoder] = {}


def worker_encoder(key: str, shared) -> WordEncoder:
    """This Python worker's encoder for a broadcast definition, kept between its tasks."""
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(shared.value)
    return _ENCODERS[key]


def share_encoder(spark: SparkSession, definition: str) -> tuple:
    """Arguments of :func:`worker_encoder` for tasks of this session."""
    return uuid.uuid4().hex, spark.sparkContext.broadcast(definition)


def encode_texts(docs: DataFrame, definition: str) -> DataFrame:
    """Encode each text and decode the ids again.

    ``docs`` has ``id`` and ``text``; the result has one row per text:
    ``id``, ``ids`` (little-endian unsigned 32-bit numbers) and ``decoded``
    (the tokens' pieces joined by spaces, as this kind of vocabulary has no
    other decoder). Empty texts have no ids and decode to an empty text.
    """
    shared = share_encoder(docs.sparkSession, definition)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(*shared)
        tokenizer = encoder.tokenizer
        pieces = np.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], dtype=object)
        for batch in batches:
            ids = [encoder.encode(text) for text in batch["text"]]
            decoded = [" ".join(pieces[np.frombuffer(i, dtype="<u4")]) for i in ids]
            yield pd.DataFrame({"id": batch["id"], "ids": ids, "decoded": decoded})

    return docs.select("id", "text").mapInPandas(encode, "id long, ids binary, decoded string")


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document, to compare tokenizer versions."""
    encoded = encode_texts(texts(documents(spark, data_dir)), tokenizer_json())
    return encoded.select(
        F.col("id").alias("doc_id"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
