"""Remove byte strings that an earlier document has, found by sorting suffixes.

The suffixes of texts are sorted by grouping them, in linear time. Each suffix
belongs to the group of its longest Lyndon prefix. Groups are processed from
the highest to the lowest: every member extends the prefix of the nearest
suffix before it that is in a lower group, and moves that suffix to a new group
behind its old one. Going up again, each group is put in order by what follows
its common prefix, which is in order already. No step renames symbols or
recurses. Many small texts are sorted side by side: each step handles one
group of every text in the same array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.corpus import documents, texts
from airshed.llm.repeated_windows import Context, Units, covered_units, repeated_spans
from airshed.llm.window_anchors import anchored_windows

WINDOW_BYTES = 50
GRAM_BYTES = 24
#: The contexts of an anchor that has more of them are cut at anchors of ``LONG_GRAM_BYTES`` before they are sorted.
LARGE_GROUP = 100
LONG_GRAM_BYTES = 32


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


def sorted_suffixes(symbols: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Positions of all suffixes, text by text and each text in order.

    ``text`` numbers the texts in ascending order. A text may consist of
    several strings, each ended by a 0; equal suffixes come in any order.
    """
    n = len(symbols)
    order = np.lexsort((symbols, text))
    place = np.empty(n, dtype=np.int64)
    place[order] = np.arange(n)
    new = np.append(True, (np.diff(symbols[order]) != 0) | (np.diff(text[order]) != 0))
    firsts = np.flatnonzero(new)
    size = np.zeros(n + 1, dtype=np.int64)
    size[firsts] = np.diff(np.append(firsts, n))
    ending = np.zeros(n + 1, dtype=np.int64)  # where the group begins that ends here
    ending[firsts + size[firsts]] = firsts
    group = np.empty(n, dtype=np.int64)
    group[order] = np.repeat(firsts, size[firsts])
    length = np.ones(n, dtype=np.int64)
    before = np.arange(n) - 1
    before[1:][symbols[:-1] == 0] = -1

    begins = np.flatnonzero(np.append(True, np.diff(text) != 0))
    bottom = begins + np.add.reduceat((symbols == 0).astype(np.int64), begins)  # the ends of strings sort first
    top = np.append(begins[1:], n)
    while len(top):
        bottom, top = bottom[top > bottom], top[top > bottom]
        first = ending[top]
        members = order[ranges(first, size[first])]
        top = first
        lower = before[members]
        searching = np.arange(len(members))
        while len(searching := searching[(lower[searching] >= 0) & (group[lower[searching]] >= group[members[searching]])]):
            lower[searching] = before[lower[searching]]
        before[members] = lower
        members = members[lower >= 0]
        if not len(members):
            continue
        extended, some, times = np.unique(before[members], return_index=True, return_counts=True)
        length[extended] += times * length[members[some]]
        old = group[extended]
        by_group = np.lexsort((times, old))
        extended, old, times = extended[by_group], old[by_group], times[by_group]
        old_new = np.append(True, old[1:] != old[:-1])
        olds = old[old_new]
        moved = np.diff(np.append(np.flatnonzero(old_new), len(old)))
        tails = olds + size[olds] - moved
        slots = ranges(tails, moved)
        # Suffixes that stay give way to those that move behind them.
        left = place[extended]
        sitting = order[slots]
        place[extended] = -1
        staying = sitting[place[sitting] >= 0]
        free = left[left < np.repeat(tails, moved)]
        order[free], place[staying] = staying, free
        order[slots], place[extended] = extended, slots
        ends = olds + size[olds]
        size[olds] -= moved
        remaining = size[olds] > 0
        ending[tails[remaining]] = olds[remaining]
        class_new = old_new | np.append(True, times[1:] != times[:-1])
        heads = slots[class_new]
        counts = np.diff(np.append(np.flatnonzero(class_new), len(old)))
        size[heads] = counts
        ending[heads + counts] = heads
        group[extended] = np.repeat(heads, counts)

    begins = np.flatnonzero(np.append(True, np.diff(text) != 0))
    ends = np.append(begins[1:], n)
    at = begins + np.add.reduceat((symbols == 0).astype(np.int64), begins)
    while len(at):
        at, ends = at[at < ends], ends[at < ends]
        many = at[size[at] > 1]
        if len(many):
            slots = ranges(many, size[many])
            members = order[slots]
            # A prefix may repeat: fewer repeats sort first, and equally many by what follows the last.
            behind, repeats = members + length[members], np.zeros(len(members), dtype=np.int64)
            again = np.arange(len(members))
            while len(again := again[group[behind[again]] == group[members[again]]]):
                behind[again] += length[members[again]]
                repeats[again] += 1
            members = members[np.lexsort((place[behind], repeats, group[members]))]
            order[slots], place[members] = members, slots
        at = at + size[at]
    return order


def pieces(groups: list[list[Context]], data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
    """What to sort together: context, begin in ``data``, number of windows and number of the text of each piece.

    Sorting takes a step for each group of suffixes, so one large text takes
    far longer than many small ones. The contexts of a common phrase are
    therefore cut at longer anchors; equal windows still meet in one text.
    Pieces that would be alone there are left out.
    """
    sizes = np.array([len(g) for g in groups])
    windows = np.array([c.windows for group in groups for c in group])
    key = np.repeat(np.arange(len(groups), dtype=np.uint64), sizes)
    large = np.repeat(sizes > LARGE_GROUP, sizes)
    context, begin = np.flatnonzero(~large), begins[~large]
    key, count = key[~large], windows[~large]
    if large.any():
        cut = np.flatnonzero(large)
        lengths = windows[cut] + WINDOW_BYTES - 1
        ends = np.cumsum(lengths)
        anchors = anchored_windows(data[ranges(begins[cut], lengths)], WINDOW_BYTES, LONG_GRAM_BYTES, ends.tolist())
        owner = np.searchsorted(ends, anchors.first, side="right")
        context = np.append(context, cut[owner])
        begin = np.append(begin, begins[cut[owner]] + anchors.first - (ends - lengths)[owner])
        count = np.append(count, anchors.last - anchors.first + 1)
        key = np.append(key, anchors.hashes)
    _, text, members = np.unique(key, return_inverse=True, return_counts=True)
    order = np.argsort(text, kind="stable")
    order = order[members[text[order]] > 1]
    return context[order], begin[order], count[order], text[order]


def covered_windows(groups: list[list[Context]]) -> list[list[np.ndarray]]:
    """For each context, which of its 50-byte windows start in a context of the same group with a smaller ``first``."""
    contexts = [c for group in groups for c in group]
    if not contexts:
        return []
    data = np.frombuffer(b"".join(c.content for c in contexts), dtype=np.uint8)
    sizes = np.array([len(c.content) for c in contexts])
    begins = np.cumsum(sizes) - sizes
    covered = np.zeros(len(data), dtype=bool)
    context, begin, windows, text = pieces(groups, data, begins)
    if len(context):
        lengths = windows + WINDOW_BYTES  # with a 0 at the end
        at = np.cumsum(lengths) - lengths
        source = ranges(begin, lengths)
        symbols = data[np.minimum(source, len(data) - 1)].astype(np.int16) + 1
        symbols[at + lengths - 1] = 0
        starts_window = np.zeros(len(symbols), dtype=bool)
        starts_window[ranges(at, windows)] = True
        text = np.repeat(text, lengths)
        order = sorted_suffixes(symbols, text)
        order = order[starts_window[order]]
        same = np.append(False, text[order[1:]] == text[order[:-1]])
        for i in range(WINDOW_BYTES):
            check = np.flatnonzero(same)
            same[check] = symbols[order[check] + i] == symbols[order[check - 1] + i]
        runs = np.flatnonzero(~same)
        first = np.repeat(np.array([c.first for c in contexts])[context], lengths)[order]
        least = np.repeat(np.minimum.reduceat(first, runs), np.diff(np.append(runs, len(order))))
        covered[source[order]] = least < first
    flat = iter([covered[b:b + c.windows] for b, c in zip(begins.tolist(), contexts)])
    return [[next(flat) for _ in group] for group in groups]


def text_bytes(text: str) -> tuple[bytes, np.ndarray]:
    data = text.encode()
    return data, np.frombuffer(data, dtype=np.uint8)


BYTES = Units(WINDOW_BYTES, GRAM_BYTES, text_bytes, lambda data, a, b: data[a:b], bytes, bytes)


def without_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Each text's bytes without those in 50-byte strings that a document with a smaller id has too.

    Returns ``id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes) and ``kept``, which may begin or end within a character. Documents
    with a null id stay whole and count for no other; rows that share an id
    never repeat each other.
    """
    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, starts, stops in zip(batch["id"], batch["text"], batch["starts"], batch["stops"]):
                data, units = text_bytes(text)
                removed = covered_units(len(units), starts, stops)
                runs = int(np.count_nonzero(removed[1:] & ~removed[:-1])) + int(removed[:1].sum())
                rows.append((doc_id, len(data), int(removed.sum()), runs, units[~removed].tobytes()))
            yield pd.DataFrame(rows, columns=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    spans = repeated_spans(docs, BYTES, covered_windows)
    found = spans.select("id", "text", F.col("spans.start").alias("starts"), F.col("spans.stop").alias("stops"))
    return found.mapInPandas(remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_byte_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones byte by byte, and a digest of what is left."""
    left = without_repeated_bytes(texts(documents(spark, data_dir)))
    return left.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
