"""Conversation repair against every possible sequence of edits, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from airshed.llm.conversation_repair import repair_conversations, repaired_turns

SOUND = re.compile(r"(s?(ua)+)?")
WHITE = " \t\n\x0b\f\r"


def faults_of(rows):
    """The first fault of each row, as words."""
    seen, found = set(), []
    for _, role, text in rows:
        bare = text.strip(WHITE)
        found.append("blank" if not bare else "duplicate" if (role, text) in seen else
                     "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def all_repairs(rows, faults):
    """Every useful sequence of edits with its cost, audit and resulting lines; up to two turns inserted in a place."""
    if not rows:
        inserts = [(3 * n, "I" * n, made) for n, made in ((0, []), (1, ["user:"]), (1, ["assistant:"]), (2, ["user:", "assistant:"]))]
        yield from inserts
        return
    (_, role, text), fault = rows[0], faults[0]
    own = [(4, "D", [])]
    if fault in ("", "truncated"):
        extra = 3 if fault else 0
        own.append((extra, "K", [f"{role}:{text}"]))
        own += [(extra + 3, "R", [f"{new}:{text}"]) for new in ("user", "assistant")]
    before = [(0, "", []), (3, "I", ["user:"]), (3, "I", ["assistant:"])]
    for cost, audit, lines in all_repairs(rows[1:], faults[1:]):
        for c1, a1, l1 in before:
            for c2, a2, l2 in own:
                yield c1 + c2 + cost, a1 + a2 + audit, l1 + l2 + lines


def expected(rows):
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults = faults_of(rows)
    sound = (r for r in all_repairs(rows, faults) if SOUND.fullmatch("".join(line[:1] for line in r[2])))
    cost, audit, lines = min(sound, key=lambda r: r[:2])
    turns = {t for t, _, _ in rows if t is not None}
    initials = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *(faults.count(kind) for kind in ("blank", "duplicate", "truncated")), illegal, cost, audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(3)
    made = {}
    for conv in range(150):
        roles = rng.choices(["user", "assistant", "system", None, "tool", ""], [6, 6, 2, 1, 1, 1], k=rng.randint(1, 4))
        made[conv] = [
            (rng.choice([None, 0, 1, 2, 3, 5, 2**60]), role, rng.choice(["Yes.", "No!", "and then", "", " \t", None, "é? ", "x"]))
            for role in roles
        ]
    made[None] = [(1, "user", "Hello."), (2, "assistant", "Hi.")]
    return made


@pytest.fixture(scope="module")
def turns(spark, conversations):
    rows = [(conv, *row) for conv, turns in conversations.items() for row in turns]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    return frame.withColumn("fault", F.lit("x")).withColumn("position", F.lit(1)).withColumn("_conv", F.lit(None).cast("int"))


def test_cheapest_repair(turns, conversations):
    found = {row["conv_id"]: tuple(row)[1:] for row in repair_conversations(turns).collect()}
    assert found == {conv: expected(rows) for conv, rows in conversations.items()}


def test_repaired_turns_have_the_reported_digest(turns):
    repairs = repair_conversations(turns)
    lines = {conv: [] for conv in (r["conv_id"] for r in repairs.collect())}
    for row in repaired_turns(turns, repairs).orderBy("position").collect():
        lines[row["conv_id"]].append(f"{row['role']}:{row['text']}")
    for row in repairs.collect():
        assert hashlib.sha256("\n".join(lines[row["conv_id"]]).encode()).hexdigest() == row["repaired_sha256"]


def test_empty_table_and_long_conversation(spark, turns):
    assert repair_conversations(turns.where("false")).collect() == []
    long = spark.range(300_000).select(
        F.lit(7).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.col("id").cast("string"), F.lit(".")).alias("text"),
    ).where("turn <> 200000")
    row = repair_conversations(long.union(long.where("turn = 200001"))).first()
    # Without its user turn, two answers follow each other; the repeated one goes.
    assert (row["gaps"], row["duplicate"], row["illegal"], row["cost"]) == (1, 1, 2, 7)
    assert row["audit"] == "K" * 200_000 + "IKD" + "K" * 99_998
