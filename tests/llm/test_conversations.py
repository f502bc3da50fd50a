"""Repaired conversations against a full search over all edits, on chat turns made up for the test."""

import random
import re
from functools import cache

import pytest

from seamline.llm import conversation_repair
from seamline.llm.conversation_repair import Turn, repair_summaries, repaired, repaired_conversations, turn_gaps


def brute(turns):
    """The least (cost, edits), by trying every edit at every place."""
    @cache
    def best(at, roles):
        found = [(0, "")] if at == len(turns) and roles in ("", "a") else []
        becomes = "a" if roles == "u" else "u"
        if at < len(turns):
            turn = turns[at]
            found.append(add(3, "D", best(at + 1, roles)))
            if turn.fault not in ("blank", "duplicate"):
                left = int(turn.fault is not None)
                if re.fullmatch("s|u|su|ua|au", roles + turn.role[:1]) and not (roles and turn.role[:1] == roles):
                    found.append(add(left, "K", best(at + 1, turn.role[:1])))
                found.append(add(2 + left, "R", best(at + 1, becomes)))
        # Two insertions lead back to the same role, so one at a time is enough but for the end.
        found += [add(2, "I", path) for path in after_insertion(at, becomes)]
        return min(found)

    def after_insertion(at, role):
        if at == len(turns):
            return [(0, "") if role == "a" else (2, "I")]
        turn, out = turns[at], []
        becomes = "a" if role == "u" else "u"
        out.append(add(3, "D", best(at + 1, role)))
        if turn.fault not in ("blank", "duplicate"):
            left = int(turn.fault is not None)
            if role + turn.role[:1] in ("ua", "au"):
                out.append(add(left, "K", best(at + 1, turn.role[:1])))
            out.append(add(2 + left, "R", best(at + 1, becomes)))
        return out

    def add(cost, edit, path):
        return path[0] + cost, edit + path[1]

    return best(0, "")


@pytest.mark.parametrize("block", [1, 2, 5, 64])
def test_repairs_are_the_cheapest_and_first(monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    pick = random.Random(block)
    for _ in range(400):
        turns = [Turn(pick.choice(("system", "user", "user", "assistant", "assistant", "tool")), "t",
                      pick.choice((None, None, None, "blank", "duplicate", "truncated")), False) for _ in range(pick.randrange(1, 13))]
        edits = list(repaired(iter(turns)))
        assert (sum(e[1] for e in edits), "".join(e[0] for e in edits)) == brute(turns), turns
        assert re.fullmatch("(s?(ua)+)?", "".join(e[4][0] for e in edits if e[0] != "D"))


def test_a_long_conversation_is_repaired_as_it_is_read():
    turns = (Turn("user" if i % 3 else "assistant", str(i), "blank" if i % 50 == 9 else None, False) for i in range(30_000))
    assert sum(e[0] in "DKR" for e in repaired(turns)) == 30_000


def test_faults_and_summaries(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "assistant", "Good day"), (1, 1, "assistant", "Good day"), (1, 4, "user", " \n"),
            (2, None, None, None), (None, 1, "assistant", "Yes!\n"), (None, 0, "user", "So?"), (3, 7, "user", "A\x85")]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, id string, step int")
    found = {r["id"]: tuple(r)[1:8] for r in repair_summaries(repaired_conversations(turns)).collect()}
    # blank, duplicate, truncated, illegal, cost, audit
    assert {k: v[:6] for k, v in found.items()} == {
        1: (1, 1, 1, 1, 7, "KKDD"), 2: (1, 0, 0, 0, 3, "D"), None: (0, 0, 0, 0, 0, "KK"), 3: (0, 0, 1, 0, 3, "D")}
    edits = repaired_conversations(turns).where("id = 1 and edit <> 'D'").orderBy("step").collect()
    assert [(r["role"], r["text"]) for r in edits] == [("user", "Hello."), ("assistant", "Good day")]
    assert {r["id"]: r["gaps"] for r in turn_gaps(turns).collect()} == {1: 2, 2: 0, None: 0, 3: 0}
    assert repair_summaries(repaired_conversations(turns.limit(0))).count() == 0
