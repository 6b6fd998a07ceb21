"""Conversation repair against a search over all edits; the conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from emporia.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
WHITE = " \t\n\v\f\r"
NAMES = {"u": "user", "a": "assistant"}
WANTED = {"": "u", "s": "u", "u": "a", "a": "u"}


def best_repair(turns):
    """(cost, audit, lines) of the best repair, from the best way to every state after every turn."""
    def with_inserted(best):
        for _ in range(3):
            for last, (cost, audit, lines) in list(best.items()):
                role = WANTED[last]
                better(best, role, (cost + 3, audit + "I", [*lines, f"{NAMES[role]}:"]))
        return best

    def better(best, last, way):
        if last not in best or way[:2] < best[last][:2]:
            best[last] = way

    best, seen = with_inserted({"": (0, "", [])}), set()
    for role, text in turns:
        shown = text.strip(WHITE)
        gone = not shown or (role, text) in seen
        seen.add((role, text))
        extra = 0 if shown[-1:] in (".", "!", "?") else 3
        after = {}
        for last, (cost, audit, lines) in best.items():
            better(after, last, (cost + 4, audit + "D", lines))
            if not gone:
                if role[:1] == WANTED[last] or (last, role[:1]) == ("", "s"):
                    better(after, role[:1], (cost + extra, audit + "K", [*lines, f"{role}:{text}"]))
                new = WANTED[last]
                better(after, new, (cost + 3 + extra, audit + "R", [*lines, f"{NAMES[new]}:{text}"]))
        best = with_inserted(after)
    return min(way for last, way in best.items() if last in ("", "a"))


def repaired(spark, rows):
    df = spark.createDataFrame([(*row, "extra") for row in rows], SCHEMA)
    edits = conversations.repair_conversations(df)
    return {r.conv_id: r for r in conversations.summarise_repairs(edits, df).collect()}


@pytest.mark.parametrize("block_bits", [1, 8])
def test_repairs_are_the_cheapest_and_first_ones(spark, monkeypatch, block_bits):
    monkeypatch.setattr(conversations, "LEAST_BLOCK_BITS", block_bits)
    rng = random.Random(block_bits)
    rows = []
    for conv_id in range(150):
        for turn in range(rng.choice((1, 2, 3, 6, 9, 60))):
            text = rng.choice(("", " \n", "cut off", "same.", f"turn {turn}.", f"what {turn}?", f"well {turn}", f"so {turn}! "))
            rows.append((conv_id, turn, rng.choice(("system", "user", "user", "assistant", "assistant", "tool")), text))
    found = repaired(spark, rows)
    for conv_id in range(150):
        cost, audit, lines = best_repair([(r, t) for c, _, r, t in rows if c == conv_id])
        got = found[conv_id]
        assert (got.cost, got.audit) == (cost, audit)
        assert got.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_gaps_and_neighbours_are_counted(spark):
    found = repaired(spark, [(1, 3, "user", "Hi."), (1, None, "system", "Be kind."), (1, 7, "user", "Hi."), (1, 8, "user", None),
                             (1, 9, "assistant", "Hello"), (1, 9, "assistant", "Hello"), (2, None, None, None),
                             (3, 0, "user", "Long? " * 100_000), (3, 1, "assistant", "Yes."), (None, 1, "user", "x")])
    one, two, three = found[1], found[2], found[3]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (3, 1, 2, 1, 3)
    assert (one.cost, one.audit) == (15, "KKDDKD")
    empty = hashlib.sha256(b"").hexdigest()
    assert (two.gaps, two.blank, two.cost, two.audit, two.repaired_sha256) == (0, 1, 4, "D", empty)
    assert (three.cost, three.audit) == (0, "KK")
    assert set(found) == {1, 2, 3}


def test_conversations_without_turns(spark):
    known = spark.createDataFrame([(5,)], "conv_id long")
    edits = conversations.repair_conversations(spark.createDataFrame([], SCHEMA))
    row = conversations.summarise_repairs(edits, known).first()
    assert tuple(row) == (5, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
