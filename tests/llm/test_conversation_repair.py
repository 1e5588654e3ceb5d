"""Conversation repairs against trying every sequence of edits."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

from merchlens.llm.conversation_repair import (
    MUST_GO,
    BlockTables,
    audit_conversations,
    repair_conversations,
    symbol,
)

TURNS = "conv_id string, turn int, role string, text string, position int, audit string"


def cheapest(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """Least cost and text of edits over (initial, fault) turns, trying all of them."""
    @cache
    def rest(i: int, last: str, inserted: int) -> tuple[int, str]:
        following = "a" if last == "u" else "u"
        options = [(0, "")] if i == len(turns) and last in ("", "a") else []
        if inserted < 2:
            cost, edits = rest(i, following, inserted + 1)
            options.append((cost + 2, "I" + edits))
        if i < len(turns):
            initial, fault = turns[i]
            cost, edits = rest(i + 1, last, 0)
            options.append((cost + 3, "D" + edits))
            if fault != "gone":
                extra = int(fault == "cut")
                cost, edits = rest(i + 1, following, 0)
                options.append((cost + extra + 2, "R" + edits))
                if initial == following or (initial == "s" and not last):
                    cost, edits = rest(i + 1, initial, 0)
                    options.append((cost + extra, "K" + edits))
        return min(options, default=(1000, ""))

    return rest(0, "", 0)


def test_tables_give_the_cheapest_edits():
    rng, tables = random.Random(1), [BlockTables(1), BlockTables(3), BlockTables()]
    for _ in range(3_000):
        turns = tuple((rng.choice("suuaa?"), rng.choice(["", "", "cut", "gone"]))
                      for _ in range(rng.randrange(12)))
        signs = bytes(MUST_GO if fault == "gone" else symbol(role, fault == "cut") for role, fault in turns)
        assert [t.repair(signs) for t in tables] == [cheapest(turns)] * 3


# Made-up turns: a sound conversation, faults of every kind, missing values, and a lone turn.
ROWS = [
    ("sound", 0, "system", "Be brief."), ("sound", 1, "user", "Hello?"), ("sound", 2, "assistant", "Hi."),
    ("faults", 3, "user", "Again."), ("faults", 3, "user", "Again."), ("faults", 7, "user", " \n"),
    ("faults", 9, "assistant", "cut off, \t"), ("faults", 10, "assistant", "Done!"),
    ("missing", None, None, "Who?"), ("missing", 4, "user", None), ("missing", 5, "", "x."),
    (None, 1, "user", "No name."), ("lone", None, "assistant", "Ah."),
]


def test_faults_and_repairs(spark):
    turns = spark.createDataFrame([(*r, 1, "x") for r in ROWS], TURNS)
    names = spark.createDataFrame([("sound",), ("faults",), ("faults",), ("gone",)], "conv_id string")
    found = {r.conv_id: tuple(r)[1:] for r in audit_conversations(turns, names).collect()}
    text = "system:Be brief.\nuser:Hello?\nassistant:Hi."
    assert found["sound"] == (0, 0, 0, 0, 0, 0, "KKK", hashlib.sha256(text.encode()).hexdigest())
    assert found["faults"][:7] == (4, 1, 1, 1, 3, 9, "KDDDK")
    assert found["gone"] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert set(found) == {"sound", "faults", "gone"}
    assert {r.conv_id for r in audit_conversations(turns).collect()} == {r[0] for r in ROWS}


def test_repaired_turns_are_legal(spark):
    rng = random.Random(3)
    rows = [(f"c{i % 40}", rng.choice([None, *range(6)]), rng.choice(["system", "user", "assistant", "tool", None]),
             rng.choice(["Yes.", "No!", "so", "", None, f"Turn {i}."]), 0, "") for i in range(400)]
    turns = spark.createDataFrame(rows, TURNS)
    kept: dict[str, list] = {}
    for r in repair_conversations(turns).orderBy("conv_id", "position").collect():
        kept.setdefault(r.conv_id, []).append(r)
    digests = {r.conv_id: r.repaired_sha256 for r in audit_conversations(turns).collect()}
    for name, digest in digests.items():
        own = kept.get(name, [])
        assert re.fullmatch("(s?(ua)+)?", "".join(r.role[0] for r in own))
        assert [r.position for r in own] == list(range(len(own)))
        assert hashlib.sha256("\n".join(f"{r.role}:{r.text}" for r in own).encode()).hexdigest() == digest


def test_empty_table(spark):
    empty = spark.createDataFrame([], TURNS)
    assert audit_conversations(empty).isEmpty() and repair_conversations(empty).isEmpty()
