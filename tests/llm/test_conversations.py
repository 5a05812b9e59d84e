"""Repair of conversations against an exhaustive search. All turns are made up for these tests."""

from __future__ import annotations

import itertools
import random
import re

from geopulse.llm import conversations

LEGAL = re.compile("(s?(ua)+)?")


def _cheapest(turns):
    """Every edit of every turn, with up to two inserts anywhere, that gives a legal order of roles."""
    options = []
    for _, role, text, fault in turns:
        extra = 5 if fault == "truncated" else 0
        own = [(2, "D", ())]
        if fault not in ("blank", "duplicate"):
            own += [(extra, "K", ((role, text),)), (1 + extra, "R", (("user", text),)), (1 + extra, "R", (("assistant", text),))]
        options.append(own)
    inserts = [(5 * n, "I" * n, roles) for n in range(3) for roles in itertools.product([("user", ""), ("assistant", "")], repeat=n)]
    steps = [part for own in options for part in (inserts, own)] + [inserts]
    best = None
    for chosen in itertools.product(*steps):
        cost, audit = sum(c for c, _, _ in chosen), "".join(a for _, a, _ in chosen)
        if best and (cost, audit) >= best[:2]:
            continue
        kept = [turn for _, _, turns in chosen for turn in turns]
        if LEGAL.fullmatch("".join(role[:1] or "?" for role, _ in kept)):
            best = cost, audit, kept
    return best


def _cost(edits):
    return sum({"K": 0, "R": 1, "D": 2, "I": 5}[e[2]] + 5 * (e[1] == "truncated" and e[2] != "D") for e in edits)


def test_repair_is_the_cheapest_and_first_in_order():
    pick = random.Random(4)
    for _ in range(150):
        turns = [(i, pick.choice(["user", "assistant", "system", "tool", ""]), f"{i}.", pick.choice([None, None, "truncated", "blank"])) for i in range(pick.randint(0, 3))]
        found = list(conversations.repair(iter(turns)))
        kept = [(e[4], e[5]) for e in found if e[2] != "D"]
        assert (_cost(found), "".join(e[2] for e in found), kept) == _cheapest(turns), turns


def test_edits_come_out_before_a_long_conversation_ends():
    read = 0

    def turns():
        nonlocal read
        for read in range(100_000):
            yield read, ("user", "assistant")[read % 2], "Yes.", None

    next(conversations.repair(turns()))
    assert read < 20


def test_report_of_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hello?"), (1, 1, "assistant", "Hello."), (1, 1, "assistant", "Hello."), (1, 4, "user", "Hello?"),
        (2, None, None, None), (2, 5, "assistant", "So it"),
        (None, 3, "user", "Why?"), (None, 4, "assistant", "Because."),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, fault string")
    found = {r["conv_id"]: tuple(r)[1:-1] for r in conversations.repair_report(table).collect()}
    assert found == {1: (2, 0, 2, 0, 1, 4, "KKDD"), 2: (0, 1, 0, 1, 1, 4, "DD"), None: (0, 0, 0, 0, 0, 0, "KK")}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repair_report(empty).collect() == [] and conversations.repaired_turns(empty).collect() == []
