"""Repairs against all possible edits of short conversations, and block by block against one pass."""

from __future__ import annotations

import random
import re
from itertools import product

from ridemart.llm.conversation_repair import Route, cheapest_routes, join_routes, repair_conversations

COSTS = {"K": 0, "D": 4, "R": 3, "I": 3}
DELETED = (1, 2)


def all_repairs(initials, faults):
    """Cost and letters of every way to edit a conversation, with at most one insert in a place."""
    slots = [["", "I"]] + [[e + i for e in ("D" if f in DELETED else "DKR") for i in ("", "I")] for f in faults]
    for parts in product(*slots):
        audit = "".join(parts)
        for new in product("ua", repeat=audit.count("I") + audit.count("R")):
            turns, made, roles = iter(zip(initials, faults, strict=True)), iter(new), ""
            cost = 0
            for edit in audit:
                initial, fault = next(turns) if edit != "I" else ("", 0)
                cost += COSTS[edit] + (3 if fault == 3 and edit != "D" else 0)
                roles += "" if edit == "D" else initial if edit == "K" else next(made)
            if re.fullmatch("(s?(ua)+)?", roles):
                yield cost, audit


def by_blocks(initials, faults, size):
    blocks = []
    for i in range(0, len(initials), size):
        blocks.append([r for entry in range(4) for r in cheapest_routes(initials[i : i + size], faults[i : i + size], entry)])
    cost, chosen = join_routes(blocks)
    return cost, "".join(audit for _, audit in chosen)


def test_equals_the_best_of_all_edits():
    draw = random.Random(5)
    for _ in range(300):
        size = draw.randrange(1, 5)
        initials = draw.choices(["s", "u", "a", "x", " "], [2, 5, 5, 1, 1], k=size)
        faults = draw.choices(range(4), [6, 1, 1, 2], k=size)
        best = min(all_repairs(initials, faults))
        assert by_blocks(initials, faults, 64) == best
        assert by_blocks(initials, faults, 1) == by_blocks(initials, faults, 2) == best


def test_long_conversations_are_the_same_in_any_blocks():
    draw = random.Random(6)
    for size in (63, 64, 65, 400):
        initials = [draw.choice("ua") if draw.random() < 0.3 else "ua"[i % 2] for i in range(size)]
        faults = draw.choices(range(4), [8, 1, 1, 1], k=size)
        assert by_blocks(initials, faults, 64) == by_blocks(initials, faults, 7) == by_blocks(initials, faults, 1)


def test_nothing_to_join():
    assert join_routes([]) == (0, [])
    assert join_routes([[Route(0, 2, 0, "K")]]) == (3, [(0, "KI")])


def test_conversations(spark):
    """The turns are made up for this test."""
    rows = [
        (1, 1, "system", "Be brief."), (1, 2, "user", "Hello."), (1, 3, "assistant", "Hello!"),
        (2, 1, "user", "One?"), (2, 1, "user", "One?"), (2, 4, "assistant", "two"), (2, None, None, None),
        (3, 5, "user", " \n"),
        (None, 1, "user", "Who?"),
        *((4, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(200)),
    ]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string").selectExpr("*", "1 as place", "2 as block")
    repair = repair_conversations(turns.repartition(3))
    found = {r.conv_id: tuple(r)[1:] for r in repair.conversations.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 1, 2, 4 + 4 + 3, "DKDK"),
        3: (0, 1, 0, 0, 0, 4, "D"),
        None: (0, 0, 0, 0, 0, 3, "KI"),
        4: (0, 0, 0, 0, 0, 0, "K" * 200),
    }
    texts: dict = {}
    for r in repair.turns.orderBy("conv_id", "place").collect():
        texts.setdefault(r.conv_id, []).append((r.edit, r.role, r.text))
    assert texts[2] == [("K", "user", "One?"), ("K", "assistant", "two")]
    assert texts[None] == [("K", "user", "Who?"), ("I", "assistant", "")]
    assert [t for _, _, t in texts[4]] == [f"Turn {i}." for i in range(200)] and 3 not in texts


def test_no_conversations(spark):
    repair = repair_conversations(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string"))
    assert repair.conversations.count() == repair.turns.count() == 0
