"""Find the parts of documents that repeat windows of documents with smaller ids.

Anchors (see ``window_anchors``) that occur in two documents, with the same text
on one side, mark where texts may repeat. Around these, the text that an anchor's
windows cover is a context.
Most contexts are the only one of their anchor: all texts around it are equal,
and every document but the first repeats them. The different contexts of other
anchors are compared by the caller's method, each once. What it finds goes
back to every document that holds the context.

A common phrase is an anchor with other text around it in every document. Its
contexts are compared in parts of bounded size. The windows that no part has
found repeated are then dealt by their content, so that equal ones of different
parts meet, and compared again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.corpus import stored
from airshed.llm.window_anchors import Anchors, anchored_windows, range_hashes

#: Bits of the filter that remembers shared anchors. A fuller filter lets more
#: of them through, which costs time and changes no result.
FILTER_BITS = 28
#: Shared anchors are found by the leading bits of a hash: some choose a range of hashes, which are judged together,
#: and 32 more tell them apart there, so that few meet by chance even in a large corpus.
RANGE_BITS = 10
TEXT_BITS = 32 - RANGE_BITS
#: Units of small texts that are searched for anchors together.
SIDE_BY_SIDE = 32_000
#: Contexts whose content a task remembers to have given.
REMEMBERED = 200_000
#: Contexts that are compared side by side, at least. An anchor that occurs more often is compared in parts of about so many.
TOGETHER = 20_000
#: Contexts meet their contents and their places in so many shares, one after the other, so that less lies on disk at a time.
SHARES = 2
SPANS = "array<struct<start: int, stop: int>>"
WINDOWS = "array<struct<start: int, content: binary>>"


class Units(NamedTuple):
    """How texts are cut: ``split`` gives a text's parts and a hash for each, ``cut`` the bytes of a range of parts.

    ``parts`` gives the parts of bytes that ``cut`` has made, in a form that ``join`` makes bytes of again.
    """

    window: int
    gram: int
    split: Callable[[str], tuple]
    cut: Callable[[object, int, int], bytes]
    parts: Callable[[bytes], bytes | list[bytes]]
    join: Callable[[bytes | list[bytes]], bytes]


class Context(NamedTuple):
    """Text around an anchor: its bytes, the smallest document that holds it, and how many windows start in it."""

    content: bytes
    first: int
    windows: int


def anchored_texts(texts: Iterable[str], units: Units) -> Iterator[tuple[int, list, np.ndarray, Anchors]]:
    """Groups of texts with their anchors: number of the first text, the parts of each, where each ends, and the anchors."""
    number, parts, hashes, size = 0, [], [], 0
    for text in texts:
        if size >= SIDE_BY_SIDE:
            ends = np.cumsum([len(h) for h in hashes])
            yield number, parts, ends, anchored_windows(np.concatenate(hashes), units.window, units.gram, ends.tolist())
            number, parts, hashes, size = number + len(parts), [], [], 0
        cut, own = units.split(text)
        parts.append(cut)
        hashes.append(own)
        size += len(own)
    if parts:
        ends = np.cumsum([len(h) for h in hashes])
        yield number, parts, ends, anchored_windows(np.concatenate(hashes), units.window, units.gram, ends.tolist())


def shared_sides(docs: DataFrame, units: Units) -> np.ndarray:
    """A bit set over the leading hash bits of all anchors that occur with the same text beside them in two documents.

    Hashes travel as packed numbers, a few bytes each. Whoever judges a range
    of them keeps each different one at most twice.
    """

    def sides(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for number, _, ends, anchors in anchored_texts(batch["text"], units):
                hashes, at = anchors.sides()
                # The text's number in the low bits lets a text count once for each side.
                owner = (number + np.searchsorted(ends, at, side="right")).astype(np.uint64)
                found.append(hashes >> np.uint64(TEXT_BITS) << np.uint64(TEXT_BITS) | owner)
            if found:
                held = np.sort(np.concatenate(found))
                held = held[np.append(True, held[1:] != held[:-1])[:len(held)]]
                ends = np.searchsorted(held, np.arange(1, 1 << RANGE_BITS, dtype=np.uint64) << np.uint64(64 - RANGE_BITS))
                packed = (held >> np.uint64(TEXT_BITS)).astype(np.uint32)
                parts = [(i, part.tobytes()) for i, part in enumerate(np.split(packed, ends)) if len(part)]
                yield pd.DataFrame(parts, columns=["range", "sides"])

    def shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, held, waiting, size = None, np.zeros(0, dtype=np.uint32), [], 0

        def merged() -> np.ndarray:
            every = np.sort(np.concatenate([held, *waiting]))
            return every[np.append([True, True], every[2:] != every[:-2])[:len(every)]]

        def judged() -> pd.DataFrame:
            every, bits = merged(), np.zeros(1 << (FILTER_BITS - RANGE_BITS), dtype=bool)
            bits[every[1:][every[1:] == every[:-1]] >> np.uint32(32 - FILTER_BITS + RANGE_BITS)] = True
            return pd.DataFrame({"range": [current], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

        for batch in batches:
            for number, packed in zip(batch["range"], batch["sides"]):
                if number != current:
                    if current is not None:
                        yield judged()
                    current, held, waiting, size = number, held[:0], [], 0
                waiting.append(np.frombuffer(packed, dtype=np.uint32))
                size += len(waiting[-1])
                if size > max(len(held), 1 << 20):
                    held, waiting, size = merged(), [], 0
        if current is not None:
            yield judged()

    by_range = docs.mapInPandas(sides, "range int, sides binary").repartition(F.col("range")).sortWithinPartitions("range")
    found = stored(by_range.mapInPandas(shared, "range int, bits binary"), "shared-sides").toArrow()
    bits = np.zeros((1 << RANGE_BITS, (1 << (FILTER_BITS - RANGE_BITS)) // 8), dtype=np.uint8)
    for number, part in zip(found["range"].to_pylist(), found["bits"]):
        bits[number] = np.frombuffer(part.as_buffer(), dtype=np.uint8)
    return bits.reshape(-1)


def find_contexts(docs: DataFrame, units: Units) -> DataFrame:
    """Each place where an anchor shared with another document occurs.

    ``anchor`` and ``content`` are given once for equal contexts of a partition, or a few times, and are null for the others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(shared_sides(docs, units))

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits, seen = shared.value, set()

        def held(hashes: np.ndarray) -> np.ndarray:
            bit = hashes >> np.uint64(64 - FILTER_BITS)
            return (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & np.uint8(1) > 0

        for batch in batches:
            texts, places = [], []
            for number, parts, ends, found in anchored_texts(batch["text"], units):
                anchors, first, last = found.shared(held)
                owner = np.searchsorted(ends, first, side="right")
                digests = range_hashes(found.grams, first, last, units.window, units.gram)
                texts += parts
                places.append((digests, anchors, number + owner, first - np.append(0, ends)[owner], last - first + 1))
            if places:
                digests, anchors, owner, start, windows = map(np.concatenate, zip(*places))
                digests = digests.view(np.int64)
                different, at = np.unique(digests, return_index=True)
                new = at[[digest not in seen for digest in different.tolist()]]
                seen.update(different.tolist())
                contents, untold = np.full(len(digests), None), np.ones(len(digests), dtype=bool)
                untold[new] = False
                stop = start + windows - 1 + units.window
                contents[new] = [units.cut(texts[i], a, b) for i, a, b in zip(owner[new].tolist(), start[new].tolist(), stop[new].tolist())]
                yield pd.DataFrame({
                    "digest": digests, "id": batch["id"].to_numpy()[owner], "version": batch["version"].to_numpy()[owner],
                    "start": start, "windows": windows, "anchor": pd.arrays.IntegerArray(anchors.view(np.int64), untold), "content": contents})
            if len(seen) > REMEMBERED:
                seen = set()

    return docs.mapInPandas(contexts, "digest long, id long, version int, start int, windows int, anchor long, content binary")


def whole_groups(batches: Iterator[pd.DataFrame], key: str, least: int | None = None) -> Iterator[pd.DataFrame]:
    """The same rows, sorted by ``key`` already, in frames of ``least`` rows or more that never part the rows of one key."""
    least, rest = TOGETHER if least is None else least, []
    for batch in batches:
        if len(batch):
            last = int(np.searchsorted(batch[key].to_numpy(), batch[key].iloc[-1]))
            whole = last > 0 or (rest and rest[-1][key].iloc[-1] != batch[key].iloc[0])
            if whole and sum(map(len, rest)) + last >= least:
                yield pd.concat([*rest, batch.iloc[:last]], ignore_index=True)
                rest, batch = [], batch.iloc[last:]
            rest.append(batch)
    if rest:
        yield pd.concat(rest, ignore_index=True)


def compared(frame: pd.DataFrame, covered: Callable) -> list[np.ndarray | None]:
    """What ``covered`` finds for each context of whole groups by ``part``; None for one that is alone in its group."""
    contexts = [Context(*c) for c in zip(frame["content"], frame["first"], frame["windows"])]
    parts = frame["part"].to_numpy()
    begins = np.flatnonzero(np.append(True, parts[1:] != parts[:-1])).tolist()
    groups = [(a, b) for a, b in zip(begins, [*begins[1:], len(frame)]) if b - a > 1]
    found = [None] * len(contexts)
    for (a, b), group in zip(groups, covered([contexts[a:b] for a, b in groups])):
        found[a:b] = group
    return found


def repeated_spans(docs: DataFrame, units: Units, covered: Callable[[list[list[Context]]], list[list[np.ndarray]]]) -> DataFrame:
    """``id`` and ``text`` of every row with ``spans``, the ranges of units that repeat a document with a smaller id.

    Spans are null where nothing repeats. Rows with a null id have none and
    count for no other. Rows that share an id are told apart by their text.
    ``covered`` gets the contexts of many anchors, each list in order of
    ``first``, and returns for each context which of its windows also occur in
    a context whose ``first`` is smaller.
    """
    docs = docs.select("id", "text", F.hash("text").alias("version"))
    places = stored(find_contexts(docs.where("id is not null"), units), "contexts")
    # Equal contexts have the same anchor, so the digest alone tells contexts apart.
    distinct = stored(places.groupBy("digest").agg(
        F.min("anchor").alias("anchor"), F.min("id").alias("first"), F.max("id").alias("last")), "distinct-contexts")
    several = stored(distinct.join(distinct.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "anchor"), "compared-contexts")
    contents = places.where("content is not null").select("digest", "windows", "content")

    # A part takes contexts by their digest; parts of different anchors may share a number, as their windows differ.
    parted = F.col("n") > TOGETHER
    part = F.xxhash64("anchor", F.pmod("digest", F.ceil(F.col("n") / TOGETHER)))
    parts = ["digest", "first", "windows", "content", parted.alias("parted"), F.when(parted, part).otherwise(F.col("anchor")).alias("part")]
    shares = [F.pmod("digest", F.lit(SHARES)) == share for share in range(SHARES)]
    dealt = reduce(DataFrame.unionByName, [
        stored(several.where(own).join(contents.where(own), "digest").dropDuplicates(["digest"]).select(*parts), "dealt-contexts")
        for own in shares])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, "part"):
            spans, left = [[] for _ in range(len(frame))], [None] * len(frame)
            for i, windows in enumerate(compared(frame, covered)):
                if windows is not None:
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], windows.astype(np.int8), [0]])))
                    spans[i] = [{"start": s, "stop": e - 1 + units.window} for s, e in edges.reshape(-1, 2).tolist()]
                if frame["parted"].iloc[i]:
                    parts = units.parts(frame["content"].iloc[i])
                    starts = range(frame["windows"].iloc[i]) if windows is None else np.flatnonzero(~windows).tolist()
                    left[i] = [{"start": s, "content": units.join(parts[s:s + units.window])} for s in starts]
            keep = [bool(s) or bool(w) for s, w in zip(spans, left)]
            yield frame[["digest", "first"]].assign(inner=spans, left=left)[keep]

    def compare_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, "part"):
            keep = [windows is not None and bool(windows[0]) for windows in compared(frame, covered)]
            yield frame[["digest", "start"]][keep]

    by_part = dealt.repartition(F.col("part")).sortWithinPartitions("part", "first", "digest")
    judged = stored(by_part.mapInPandas(compare, f"digest long, first long, inner {SPANS}, left {WINDOWS}"), "judged-contexts")
    single = judged.select("digest", "first", F.inline("left")).select("*", F.lit(1).alias("windows"), F.xxhash64("content").alias("part"))
    single = single.repartition(F.col("part")).sortWithinPartitions("part", "first", "digest")
    across = single.mapInPandas(compare_windows, "digest long, start int")
    span = F.struct("start", (F.col("start") + units.window).alias("stop"))
    across = across.groupBy("digest").agg(F.collect_list(span).alias("inner"))
    inner = stored(judged.select("digest", "inner").where(F.size("inner") > 0).unionByName(across), "repeated-windows")

    repeated = distinct.drop("anchor").join(inner, "digest", "left").where("first < last or inner is not null")
    whole = F.array(F.struct(F.lit(0).alias("start"), (F.col("windows") - 1 + units.window).alias("stop")))

    def placed(own: Column) -> DataFrame:
        """The repeats of one share of the contexts, in all places that hold them."""
        inner = F.when(F.col("id") > F.col("first"), whole).otherwise(F.col("inner")).alias("inner")
        held = places.where(own).select("digest", "id", "version", "start", "windows").join(repeated.where(own), "digest")
        return stored(held.select("id", "version", F.col("start").alias("at"), inner).select("id", "version", "at", F.inline("inner")), "repeats")

    found = reduce(DataFrame.unionByName, map(placed, shares))
    moved = F.struct((F.col("start") + F.col("at")).alias("start"), (F.col("stop") + F.col("at")).alias("stop"))
    spans = stored(found.groupBy("id", "version").agg(F.collect_list(moved).alias("spans")), "repeated-spans")
    return docs.join(spans, ["id", "version"], "left").select("id", "text", F.col("spans").cast(SPANS))


def removed_units(n: int, spans) -> np.ndarray:
    """Which of ``n`` units the spans cover."""
    spans = [] if spans is None else spans
    return covered_units(n, [s["start"] for s in spans], [s["stop"] for s in spans])


def covered_units(n: int, starts, stops) -> np.ndarray:
    """Which of ``n`` units lie in one of the ranges from ``starts`` to ``stops``; null where there are none."""
    if starts is None or not len(starts):
        return np.zeros(n, dtype=bool)
    return np.cumsum(np.bincount(starts, minlength=n + 1) - np.bincount(stops, minlength=n + 1))[:-1] > 0
