"""Repair the structure of chat conversations with the cheapest edits.

A sound conversation may open with one system message; after it, user and
assistant take turns, the user first and the assistant last. Conversations
are read as one stream: dealt by conversation, sorted by turn, and followed
through Arrow batches by a small table of cheapest costs, one for each state
of the pattern. Memory does not grow with a conversation: what it takes to
find the edits afterwards is one byte for each state and row, kept in a
file beyond a few megabytes.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
SENTENCE_ENDS = (".", "!", "?")
LEGAL_NEIGHBOURS = {"su", "ua", "au"}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
REPORT = (
    "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)

# States: what the repaired conversation ends with so far.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NO_COST = (0, None, None, None)
NO_RANK = (0, 0, 0, 0)
STEPS = ("D", "K", "R", "IK", "IR")
INSERTED = {EMPTY: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
ENDINGS = {EMPTY: (), SYSTEM: ("user", "assistant"), USER: ("assistant",), ASSISTANT: ()}
BACKPOINTERS_IN_MEMORY = 4 << 20


def _ways(initial: str, must_go: bool, truncated: bool) -> Iterator[tuple[int, int, int, str]]:
    """``(state before, state after, cost, step)`` of everything that may be done with a row.

    A missing turn is inserted right before the row that needs it: placed
    earlier it would cost the same and give a later audit.
    """
    for before in range(4):
        yield before, before, DELETE, "D"
    if must_go:
        return
    extra = TRUNCATED if truncated else 0
    if initial == "s":
        yield EMPTY, SYSTEM, extra, "K"
    for after, letter in ((USER, "u"), (ASSISTANT, "a")):
        for before in range(4):
            fits = (before == USER) == (after == ASSISTANT)
            price, prefix = (extra, "") if fits else (extra + INSERT, "I")
            if initial == letter:
                yield before, after, price, prefix + "K"
            yield before, after, price + REROLE, prefix + "R"


@lru_cache(maxsize=1 << 16)
def _advance(costs: tuple, ranks: tuple, initial: str, must_go: bool, truncated: bool) -> tuple:
    """One row further: costs above their least, that least, ranks of the audits, and ``(before, step)`` for each state.

    Audits of equal cost are told apart by rank alone. At the end of a row
    no audit is the beginning of a different one, as both hold equally many
    letters other than I and end in one; so what follows can't change their order.
    """
    best: list = [None] * 4
    for before, after, price, step in _ways(initial, must_go, truncated):
        if costs[before] is not None:
            way = (costs[before] + price, ranks[before], step, before)
            best[after] = way if best[after] is None else min(best[after], way)
    least = min(way[0] for way in best if way)
    order = sorted({way[1:3] for way in best if way})
    return (
        tuple(way and way[0] - least for way in best),
        least,
        tuple(order.index(way[1:3]) if way else 0 for way in best),
        tuple(way and (way[3], way[2]) for way in best),
        bytes(way[3] | STEPS.index(way[2]) << 2 if way else 0 for way in best),
    )


class _Conversation:
    """Counts, cheapest edits and digests of one conversation while its rows arrive."""

    def __init__(self, conv_id: str | None):
        self.conv_id = conv_id
        self.turns, self.first, self.last = 0, 0, 0
        self.faults = [0, 0, 0, 0]
        self.illegal, self.initial = 0, None
        self.rows, self.cost, self.costs, self.ranks = 0, 0, NO_COST, NO_RANK
        self.hashes = [hashlib.sha256(), None, None, None]
        self.back = tempfile.SpooledTemporaryFile(max_size=BACKPOINTERS_IN_MEMORY)

    def add(self, turn: int, has_turn: bool, role: str, text: str, fault: int) -> None:
        if has_turn and (not self.turns or turn != self.last):
            self.first = turn if not self.turns else self.first
            self.turns, self.last = self.turns + 1, turn
        initial = role[:1]
        self.illegal += self.initial is not None and self.initial + initial not in LEGAL_NEIGHBOURS
        self.initial = initial
        self.faults[fault] += 1
        known = initial if initial in ("s", "u", "a") else "other"
        self.costs, least, self.ranks, ways, pointers = _advance(self.costs, self.ranks, known, fault in (1, 2), fault == 3)
        self.cost += least
        self.rows += 1
        self.back.write(pointers)
        hashes = self.hashes
        self.hashes = [way and self._hashed(hashes[way[0]], *way, after, role, text) for after, way in enumerate(ways)]

    def _hashed(self, so_far, before: int, step: str, after: int, role: str, text: str):
        if step == "D":
            return so_far
        lines = [] if before == EMPTY else [""]
        if step[0] == "I":
            lines.append(INSERTED[before] + ":")
        if step[-1] == "R":
            role = "user" if after == USER else "assistant"
        lines.append(f"{role}:{text}")
        longer = so_far.copy()
        longer.update("\n".join(lines).encode("utf-8", "surrogatepass"))
        return longer

    def report(self) -> tuple:
        ends = [
            (cost + INSERT * len(ENDINGS[state]), self.ranks[state], len(ENDINGS[state]), state)
            for state, cost in enumerate(self.costs) if cost is not None
        ]
        cost, _, _, state = min(ends)
        digest = self.hashes[state].copy()
        digest.update("".join(f"\n{role}:" for role in ENDINGS[state]).encode())
        audit = self._audit(state)
        self.back.close()
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults[1:], self.illegal, self.cost + cost, audit, digest.hexdigest())

    def _audit(self, state: int) -> str:
        """The edits' letters, read from the last row's pointer to the first's."""
        backwards = ["I" * len(ENDINGS[state])]
        end = self.rows * 4
        while end:
            start = max(0, end - BACKPOINTERS_IN_MEMORY)
            self.back.seek(start)
            block = self.back.read(end - start)
            for at in range(len(block) - 4, -1, -4):
                pointer = block[at + state]
                backwards.append(STEPS[pointer >> 2][::-1])
                state = pointer & 3
            end = start
        return "".join(backwards)[::-1]


def _follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [name.split()[0] for name in REPORT.split(", ")]
    current, done = None, []
    for batch in batches:
        rows = zip(*(batch[name].tolist() for name in ("conv_id", "turn", "has_turn", "role", "text", "fault")))
        for conv_id, *row in rows:
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    done.append(current.report())
                current = _Conversation(conv_id)
            current.add(*row)
        yield pd.DataFrame(done, columns=columns)
        done = []
    if current is not None:
        yield pd.DataFrame([current.report()], columns=columns)


def _ordered(turns: DataFrame) -> list:
    """Order within a conversation: by turn, missing ones first; equal turns by role and text."""
    return [F.col("turn").asc_nulls_first(), "role", "text"]


def _plain(turns: DataFrame) -> DataFrame:
    filled = [F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in ("role", "text")]
    return turns.select(F.col("conv_id"), F.col("turn").cast("long").alias("turn"), *filled)


def with_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` and each row's first ``fault``.

    1: blank; 2: duplicate, role and text were seen earlier in the
    conversation; 3: truncated, no sentence end closes it; 0: none.
    Conversations stay together, so judging them takes a single shuffle.
    """
    ending = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    same = Window.partitionBy("conv_id", "_digest").orderBy(F.col("turn").asc_nulls_first())
    digest = F.unhex(F.sha2(F.concat_ws(":", F.length("role").cast("string"), "role", "text"), 256))
    seen = turns.repartition("conv_id").withColumn("_digest", digest).withColumn("_seen", F.row_number().over(same) > 1)
    fault = (
        F.when(ending == "", 1).when(F.col("_seen"), 2).when(~F.right(ending, F.lit(1)).isin(*SENTENCE_ENDS), 3).otherwise(0)
    )
    return seen.select("conv_id", "turn", "role", "text", fault.alias("fault"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``conv_id, turn, role, text``: its faults and the cheapest repair.

    ``gaps`` counts turn numbers missing between the least and the greatest,
    ``illegal`` neighbouring roles that may not follow each other. ``audit``
    has a letter for each edit in order: Keep, Rerole to user or assistant,
    Delete, Insert an empty turn; of equally cheap repairs the first in ASCII
    order. ``repaired_sha256`` is the digest of the repaired ``role:text``
    lines, joined by newlines.

    A null role or text counts as one space, a null turn comes first, rows
    with equal turns are ordered by role and text, rows with a null
    ``conv_id`` form one conversation. Further columns are ignored; an empty
    table gives an empty result.
    """
    judged = with_faults(_plain(turns))
    stream = judged.sortWithinPartitions("conv_id", *_ordered(judged)).select(
        F.col("conv_id").cast("string").alias("conv_id"), F.coalesce("turn", F.lit(0)).alias("turn"),
        F.col("turn").isNotNull().alias("has_turn"), "role", "text", "fault",
    )
    found = stream.mapInPandas(_follow, REPORT)
    return found.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations as rows: ``conv_id, position, role, text``, positions from 0.

    ``repairs`` is the result of :func:`repair_conversations` for the same rows.
    """
    in_order = Window.partitionBy("conv_id").orderBy(*_ordered(turns))
    numbered = _plain(turns).withColumn("row", F.row_number().over(in_order) - 1)
    # One piece for each row, ending in the row's own letter, and one for turns inserted after the last row.
    pieces = F.split("audit", "(?<=[DKR])(?=.)")
    edits = repairs.select(F.col("conv_id").alias("_conv"), F.posexplode(pieces).alias("_row", "_piece"))
    matched = edits.join(numbered, F.col("_conv").eqNullSafe(F.col("conv_id")) & (F.col("_row") == F.col("row")), "left")
    letters = F.posexplode(F.split("_piece", "(?<=.)(?=.)")).alias("_at", "letter")
    steps = matched.select("_conv", "_row", "role", "text", letters).where("letter IN ('I', 'K', 'R')")
    so_far = Window.partitionBy("_conv").orderBy("_row", "_at")
    placed = steps.withColumn("position", F.row_number().over(so_far) - 1).withColumn(
        "_opening", F.first(F.when((F.col("letter") == "K") & F.col("role").startswith("s"), 1).otherwise(0)).over(so_far)
    )
    turn_taker = F.when((F.col("position") - F.col("_opening")) % 2 == 0, "user").otherwise("assistant")
    return placed.select(
        F.col("_conv").alias("conv_id"), "position",
        F.when(F.col("letter") == "K", F.col("role")).otherwise(turn_taker).alias("role"),
        F.when(F.col("letter") == "I", "").otherwise(F.col("text")).alias("text"),
    )
