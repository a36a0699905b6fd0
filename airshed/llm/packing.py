"""Pack tokenized documents into sequences of a fixed length by cutting-stock column generation.

Documents are cut into full sequences and one shorter rest. How to combine the
rests is a cutting-stock problem over the histogram of their lengths: a linear
program chooses how often to use each pattern (a set of lengths that fits one
sequence), and a knapsack over the program's prices proposes better patterns
until none is left. Only the histogram reaches the driver. The rests of each
length are then ranked in Spark, and the rank decides pattern and sequence.
Very short documents are bundled first, and a bundle is packed like one rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.llm.corpus import documents, small_table, stored, texts
from airshed.llm.word_encoding import share_encoder, tokenizer_json, worker_encoder

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1
#: Lengths are packed in steps of so many tokens; the average loss is half a step for each piece.
STEP = 16
#: Pieces shorter than this would lose too much by that. They are lined up to bundles that nearly fill a sequence.
SHORT = 64
#: Pieces that are ranked together, in one task.
RANKED_TOGETHER = 20_000
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def token_pieces(docs: DataFrame, definition: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode each text, end it with token 1 and cut it into pieces of ``size`` tokens and a rest."""
    shared = share_encoder(docs.sparkSession, definition)
    end = np.array([END_OF_TEXT], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(*shared)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["id"], batch["text"]):
                ids = encoder.encode(text) + end
                for at in range(0, len(ids), 4 * size):
                    piece = ids[at:at + 4 * size]
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("id", "text").mapInPandas(cut, PIECES)


def best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The multiset of ``sizes`` within ``capacity`` of the highest total price, by dynamic programming."""
    best = np.zeros(capacity + 1)
    last = np.full(capacity + 1, -1)
    for room in range(int(sizes[0]), capacity + 1):
        fitting = int(np.searchsorted(sizes, room, side="right"))
        totals = prices[:fitting] + best[room - sizes[:fitting]]
        choice = int(np.argmax(totals))
        if totals[choice] > best[room - 1]:
            best[room], last[room] = totals[choice], choice
        else:
            best[room] = best[room - 1]
    pattern = np.zeros(len(sizes), dtype=np.int64)
    room = capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= int(sizes[last[room]])
    return float(best[capacity]), pattern


def pattern_usage(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns over ascending ``sizes`` and how often to use each, together holding exactly ``counts`` pieces.

    Column generation solves the linear program to within 0.5 %. Its
    solution is rounded down, and the few pieces left over, fewer than the
    patterns hold, are placed largest first where they fit.
    """
    inverse = np.diag(1.0 / (capacity // sizes))
    patterns = [row for row in np.diag(capacity // sizes)]
    uses = counts * np.diag(inverse)
    while True:
        prices = np.maximum(inverse.sum(axis=0), 0)
        value, pattern = best_pattern(sizes, prices, capacity)
        if value <= 1.005:
            break
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        out = int(np.argmin(ratio))
        uses = np.maximum(uses - ratio[out] * change, 0)
        uses[out] = ratio[out]
        pivot = inverse[out] / change[out]
        inverse -= np.outer(change, pivot)
        inverse[out] = pivot
        patterns[out] = pattern
    left = counts.copy()
    chosen = []
    for pattern, n in sorted(zip(patterns, uses), key=lambda x: -x[1]):
        held = pattern > 0
        n = min(int(n + 1e-6), int((left[held] // pattern[held]).min()))
        if n > 0:
            chosen.append((pattern, n))
            left -= n * pattern
    while left.any():
        pattern, room = np.zeros_like(left), capacity
        for i in np.flatnonzero(left)[::-1]:
            pattern[i] = min(left[i], room // sizes[i])
            room -= int(pattern[i] * sizes[i])
        n = int((left[pattern > 0] // pattern[pattern > 0]).min())
        chosen.append((pattern, n))
        left -= n * pattern
    return chosen


def bundled(pieces: DataFrame, size: int) -> DataFrame:
    """The short pieces with ``part`` and ``bundle``, which hold up to ``size`` tokens together, and their place ``within`` it."""
    short = pieces.where(F.col("length") < SHORT)
    parts = short.count() // RANKED_TOGETHER + 1
    dealt = short.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)))
    line = Window.partitionBy("part").orderBy("doc_id", "start", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    lined = dealt.withColumn("begin", F.coalesce(F.sum("length").over(line), F.lit(0)))
    # The last piece of a bundle begins before this many tokens, so it ends within the sequence.
    whole = lined.withColumn("bundle", F.floor(F.col("begin") / (size - SHORT)))
    first = F.min("begin").over(Window.partitionBy("part", "bundle"))
    return stored(whole.withColumn("within", F.col("begin") - first).drop("begin"), "short-pieces")


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS, step: int = STEP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces with ``doc_id``, ``start``, ``length`` and ``ids_crc32``.

    Offsets run without gaps from 0 within each sequence. No pieces give no rows.
    """
    columns = [*pieces.columns, "sequence_id", "offset"]
    short = bundled(pieces, size)
    bundles = short.groupBy(F.col("part").alias("doc_id"), F.col("bundle").alias("start")).agg(F.sum("length").alias("length"))
    single = pieces.where(F.col("length") >= SHORT).withColumn("is_bundle", F.lit(False))
    units = single.unionByName(bundles.withColumn("is_bundle", F.lit(True)), allowMissingColumns=True)
    placed = stored(_pack_units(units, size, step), "placed")
    places = placed.where("is_bundle").select(F.col("doc_id").alias("part"), F.col("start").alias("bundle"), "sequence_id", F.col("offset").alias("_offset"))
    inside = short.join(places, ["part", "bundle"]).withColumn("offset", F.col("_offset") + F.col("within"))
    return placed.where("not is_bundle").select(columns).unionByName(inside.select(columns))


def _pack_units(pieces: DataFrame, size: int, step: int) -> DataFrame:
    spark = pieces.sparkSession
    sized = pieces.withColumn("size", F.ceil(F.col("length") / step))
    histogram = sized.groupBy("size").agg(F.count("*").alias("n")).orderBy("size").toPandas()
    groups = int(histogram["n"].sum()) // RANKED_TOGETHER + 1

    ranges, sequences = [], 0
    if len(histogram):
        sizes, counts = histogram["size"].to_numpy(), histogram["n"].to_numpy()
        ranked = np.zeros(len(sizes), dtype=np.int64)
        for pattern, n in pattern_usage(sizes, counts, size // step):
            for i in np.flatnonzero(pattern):
                each = int(pattern[i])
                ranges.append((int(sizes[i]), int(ranked[i]), int(ranked[i]) + each * n, each, sequences))
                ranked[i] += each * n
            sequences += n
    uses = small_table(spark, ranges, "size long, first_rank long, end_rank long, each long, first_sequence long")

    # A size may hold most pieces, so its ranks are counted in groups and then shifted by the groups before.
    grouped = sized.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    before = F.sum("n").over(Window.partitionBy("size").orderBy("part")) - F.col("n")
    shifts = grouped.groupBy("size", "part").agg(F.count("*").alias("n")).select("size", "part", before.alias("shift"))
    in_part = Window.partitionBy("size", "part").orderBy("doc_id", "start", "ids_crc32", "is_bundle")
    ranks = (
        grouped.withColumn("rank_in_part", F.row_number().over(in_part) - 1).join(shifts, ["size", "part"])
        .withColumn("rank", F.col("rank_in_part") + F.col("shift"))
    )
    placed = ranks.join(F.broadcast(uses), "size").where("rank >= first_rank and rank < end_rank").withColumn(
        "sequence_id", F.col("first_sequence") + F.floor((F.col("rank") - F.col("first_rank")) / F.col("each"))
    )
    in_sequence = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "rank", "is_bundle")
    offset = F.sum("length").over(in_sequence.rowsBetween(Window.unboundedPreceding, -1))
    return placed.select(*pieces.columns, "sequence_id", F.coalesce(offset, F.lit(0)).cast("long").alias("offset"))


def pack_documents(docs: DataFrame, definition: str) -> DataFrame:
    """Pack every document of ``id`` and ``text``; an empty text is its end token alone.

    Returns one row per piece: the document, where the piece starts in it, its
    length and CRC-32 of its ids, the document's tokens, the sequence and the
    offset there. Equal documents with equal ids are packed each on their own.
    """
    return pack_pieces(stored(token_pieces(docs, definition), "pieces"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of 2,048 tokens with little padding, as a map from document pieces to places."""
    return pack_documents(texts(documents(spark, data_dir)), tokenizer_json())
