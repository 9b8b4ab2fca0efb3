"""Conversation repair against a search through all edits; every turn here is made up for the test."""

from __future__ import annotations

import random
from functools import lru_cache

import pytest

from tarmac.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string"
STATES = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
NAMES = {"u": "user", "a": "assistant"}


def plain(turns):
    """The expected row of one conversation, by trying every edit everywhere."""
    turns = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in turns))
    seen, faults = set(), []
    for _, _, role, text in turns:
        kept = text.strip(" \t\n\x0b\f\r")
        faults.append("b" if not kept else "d" if (role, text) in seen else "." if kept[-1] in ".!?" else "t")
        seen.add((role, text))

    @lru_cache(None)
    def best(i, last, inserts):
        found = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        options = [(5, "I", NAMES[c], "", i, inserts - 1) for c in NAMES] if inserts else []
        if i < len(turns):
            role, text = turns[i][2:]
            if rest := best(i + 1, last, inserts):
                found.append((rest[0] + 2, "D" + rest[1], rest[2]))
            if faults[i] not in "bd":
                extra = 5 * (faults[i] == "t")
                options += [(extra, "K", role, text, i + 1, inserts), *((1 + extra, "R", r, text, i + 1, inserts) for r in NAMES.values())]
        for cost, edit, role, text, at, left in options:
            if role[:1] in STATES[last] and (rest := best(at, STATES[last][role[:1]], left)):
                found.append((cost + rest[0], edit + rest[1], ((role, text), *rest[2])))
        return min(found, default=None)

    numbers = {t for known, t, _, _ in turns if known}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, *best(0, "", 3))


def check(spark, made):
    rows = [(c, *turn) for c, turns in made.items() for turn in turns]
    got = conversations.repair(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len({r[0] for r in rows})
    for r in got:
        assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, tuple(map(tuple, r.repaired))) == plain(made[r.conv_id]), r.conv_id


def test_equals_a_search_through_all_edits(spark):
    rng = random.Random(3)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", "", None], ["Yes.", "No!", "So?", "cut off", "", " \t\n", None, "Größe \U0001F600."]
    made = {c: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 9))] for c in range(120)}
    check(spark, made)


def test_long_conversation_is_repaired_across_stretches(spark, monkeypatch):
    monkeypatch.setattr(conversations, "STRETCH", 4)
    rng = random.Random(4)
    made = {1: [(n, rng.choice(["user", "assistant", "system"]), f"Point {rng.randint(0, 25)}.") for n in range(-6, 30) if n % 7]}
    made[None] = [(0, "system", "Be kind."), (400, "user", "Hello."), (900, "assistant", "Hello.")]
    check(spark, made)


def test_very_long_text_and_repeated_rows(spark):
    text = "word " * 400_000 + "end."
    check(spark, {7: [(1, "user", text)] * 3 + [(2, "assistant", text), (3, "user", text)]})


def test_conversations_without_turns_and_other_columns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi.", 5, "x")], f"{SCHEMA}, cost long, `a.b` string")
    asked = spark.createDataFrame([(1,), (2,), (2,)], "conv_id long")
    got = {r.conv_id: r for r in conversations.repair(turns, asked).collect()}
    assert (got[1].cost, got[1].audit) == (2, "D")
    assert got[2][1:] == (0, 0, 0, 0, 0, 0, "", [])
    assert len(got) == 2


@pytest.mark.parametrize("asked", [False, True])
def test_empty_table(spark, asked):
    turns = spark.createDataFrame([], SCHEMA)
    assert conversations.repair(turns, turns if asked else None).count() == 0
