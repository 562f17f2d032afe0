"""Repairs of conversations, against a search of all edits.  All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from keyloom.llm import conversations

SOUND = re.compile(r"(s?(ua)+)?")


def brute_edits(turns):
    """The cheapest edits of ``(initial, fault)`` turns, the first by letters among equals."""
    best = (4 * len(turns), "D" * len(turns))

    def search(i, roles, edits, cost, inserted):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(turns) and SOUND.fullmatch(roles):
            best = min(best, (cost, edits))
        if inserted < 2:
            for role in "ua":
                search(i, roles + role, edits + "I", cost + 3, inserted + 1)
        if i < len(turns):
            initial, fault = turns[i]
            search(i + 1, roles, edits + "D", cost + 4, 0)
            if fault not in (1, 2):
                cost += 3 * (fault == 3)
                search(i + 1, roles + initial, edits + "K", cost, 0)
                for role in "ua":
                    search(i + 1, roles + role, edits + "R", cost + 3, 0)

    search(0, "", "", 0, 0)
    return best


@pytest.mark.parametrize("at_once", [1, 2, 64])
def test_edits_are_the_cheapest_and_first(monkeypatch, at_once):
    monkeypatch.setattr(conversations, "TURNS_AT_ONCE", at_once)
    rng = random.Random(at_once)
    for _ in range(150):
        turns = [(rng.choice("suax"), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randint(0, 6))]
        assert conversations.cheapest_edits(4 * "suax".index(role) + fault for role, fault in turns) == brute_edits(turns)


def test_very_long_conversations():
    rng = random.Random(2)
    codes = [rng.randrange(16) for _ in range(30_000)]
    cost, edits = conversations.cheapest_edits(codes)
    assert len(edits) - edits.count("I") == len(codes)
    spent = sum({"D": 4, "I": 3, "R": 3, "K": 0}[e] for e in edits) + 3 * sum(c % 4 == 3 and e != "D" for c, e in zip(codes, edits.replace("I", "")))
    assert spent == cost


TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
    (2, 0, "user", "One."), (2, 3, "user", "Two."), (2, 3, "user", "Two."), (2, 4, "assistant", "cut off"), (2, 5, "user", " \t"),
    (3, None, None, None), (3, 7, "tool", "Out."),
    (None, 1, "user", "A. "), (None, None, "assistant", "B."),
]


def test_repair_and_audit(spark):
    turns = spark.createDataFrame([(*t, 5) for t in TURNS], "conv_id long, turn long, role string, text string, position int")
    fixed = {}
    for r in sorted(conversations.repair(turns).collect(), key=lambda r: r.position):
        fixed.setdefault(r.conv_id, []).append((r.turn, r.role, r.text, r.edit))
    assert fixed[1] == [(0, "system", "Be kind.", "K"), (1, "user", "Hello?", "K"), (2, "assistant", "Hi!", "K")]
    assert fixed[2] == [(0, "user", "One.", "K"), (None, "assistant", "", "I"), (3, "user", "Two.", "K"), (4, "assistant", "cut off", "K")]
    assert fixed[None] == [(None, "user", "", "I"), (None, "assistant", "B.", "K"), (1, "user", "A. ", "K"), (None, "assistant", "", "I")]
    ids = spark.createDataFrame([(i,) for i in (1, 2, 2, 3, 4, None)], "conv_id long")
    found = {r.conv_id: r for r in conversations.audit(turns, ids).collect()}
    assert len(found) == 5
    assert found[1][1:8] == (0, 0, 0, 0, 0, 0, "KKK")
    assert found[2][1:8] == (2, 1, 1, 1, 2, 14, "KIKDKD")
    assert found[3][1:8] == (0, 1, 0, 0, 1, 8, "DD")
    assert found[4][1:8] == (0, 0, 0, 0, 0, 0, "")
    for conv_id, r in found.items():
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{t[1]}:{t[2]}" for t in fixed.get(conv_id, [])).encode()).hexdigest()


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert conversations.repair(none).count() == conversations.audit(none, none).count() == 0
