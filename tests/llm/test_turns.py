"""Repair of conversations against all possible edits. All turns here are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from edgeloom.llm import turns


def all_edits(rows):
    """The cheapest edits and what they leave, by trying every edit of every turn and up to two inserted ones between them."""
    seen, choices = set(), []
    inserts = [[("I", 3, r) for r in roles] for n in range(3) for roles in itertools.product(["user", "assistant"], repeat=n)]
    for role, text in rows:
        words = text.strip()
        must = not words or (role, text) in seen
        seen.add((role, text))
        extra = 0 if must or words[-1] in ".!?" else 3
        options = [("D", 4, None)] + ([] if must else [("K", extra, role), ("R", 3 + extra, "user"), ("R", 3 + extra, "assistant")])
        choices += [inserts, [[(sign, cost, r and (r, text))] for sign, cost, r in options]]
    best = None
    for picked in itertools.product(*choices, inserts):
        edits = [e for part in picked for e in part]
        left = [e[2] if isinstance(e[2], tuple) else (e[2], "") for e in edits if e[2]]
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in left)):
            found = (sum(e[1] for e in edits), "".join(e[0] for e in edits), "\n".join(f"{r}:{t}" for r, t in left))
            best = min(best or found, found)
    return best


def repaired(rows):
    talk, seen = turns.Conversation(), set()
    for k, (role, text) in enumerate(rows):
        talk.add(k, role, text, (role, text) in seen)
        seen.add((role, text))
    return talk.result()


@pytest.mark.parametrize("modulus", [turns.MODULUS, 3])
def test_cheapest_edits_equal_all_edits(monkeypatch, modulus):
    monkeypatch.setattr(turns, "MODULUS", modulus)
    pick = random.Random(5)
    for _ in range(60):
        rows = [(pick.choice(["system", "user", "assistant", "tool", " "]), pick.choice(["Yes.", "No!", "cut off", " \n", "Why?"])) for _ in range(pick.randrange(4))]
        cost, audit, left = all_edits(rows)
        assert repaired(rows)[5:] == (cost, audit, hashlib.sha256(left.encode()).hexdigest()), rows


def plain_edits(rows):
    """The same search for longer conversations, with whole edit lists as text."""
    def insert(ends):
        for _ in range(4):
            for end, (cost, edits) in list(ends.items()):
                new = (cost + 3, edits + "I")
                ends[turns.FOLLOWS[end]] = min(ends.get(turns.FOLLOWS[end], new), new)
        return ends

    ends = insert({turns.START: (0, "")})
    for role, _ in rows:
        best = {}
        for end, (cost, edits) in ends.items():
            after = turns.FOLLOWS[end]
            options = [(end, cost + 4, "D"), (after, cost + 3, "R")]
            if role == turns.NAMES[after]:
                options.append((after, cost, "K"))
            if end == turns.START and role == "system":
                options.append((turns.SYSTEM, cost, "K"))
            for to, c, sign in options:
                best[to] = min(best.get(to, (c, edits + sign)), (c, edits + sign))
        ends = insert(best)
    return min(ends[end] for end in (turns.START, turns.ASSISTANT))


@pytest.mark.parametrize("modulus", [turns.MODULUS, 5])
def test_long_ties_are_told_apart(monkeypatch, modulus):
    monkeypatch.setattr(turns, "MODULUS", modulus)
    pick = random.Random(7)
    for size in (200, 300):
        for roles in (["user"], ["user", "assistant"], ["user", "user", "user", "assistant", "system"]):
            rows = [(pick.choice(roles), f"Turn {k}.") for k in range(size)]
            assert repaired(rows)[5:7] == plain_edits(rows)


def test_conversations_with_odd_rows(spark):
    rows = [(1, 0, "user", "Hi."), (1, 3, "assistant", "Hello."), (1, 3, "assistant", "Hello."), (1, None, "system", "Be kind."),
            (2, 5, None, None), (None, 1, "assistant", "lost"), (3, None, "user", " "), (3, None, "user", " ")]
    found = {r["conv_id"]: tuple(r)[1:8] for r in turns.repair_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "1 as audit", "2 as again")).collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found == {1: (2, 0, 1, 0, 1, 4, "KKKD"), 2: (0, 1, 0, 0, 0, 4, "D"), None: (0, 0, 0, 1, 0, 4, "D"), 3: (0, 2, 0, 0, 1, 8, "DD")}
    assert turns.repair_turns(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
