"""Repairs of conversations against a search of all edits.  All turns are made up for these tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import product

from matchlake.llm.conversation_repair import (apply_edits, cheapest_edits, faults_of, repair_conversations,
                                               repair_digests)

COST = {"K": 0, "R": 3, "D": 4, "I": 3}


def plain_repair(turns):
    """The least (cost, audit) of all edits of (initial, fault) turns that give a sound order of roles."""
    best = None
    pads = [()] + [p for n in (1, 2) for p in product("ua", repeat=n)]
    choices = []
    for initial, fault in turns:
        ways = [("D", "", 4)]
        if fault not in ("blank", "duplicate"):
            stays = 3 * (fault == "truncated")
            ways += [("K", initial or "?", stays), ("R", "u", 3 + stays), ("R", "a", 3 + stays)]
        choices.append([("I" * len(p) + edit, "".join(p) + role, 3 * len(p) + cost) for p in pads
                        for edit, role, cost in ways])
    choices.append([("I" * len(p), "".join(p), 3 * len(p)) for p in pads])
    for way in product(*choices):
        if re.fullmatch("(s?(ua)+)?", "".join(w[1] for w in way)):
            found = sum(w[2] for w in way), "".join(w[0] for w in way)
            best = min(best, found) if best else found
    return best


def test_audits_equal_a_search_of_all_edits():
    rng = random.Random(4)
    cases = [[]] + [[one] for one in product("suax", ("", "blank", "truncated"))]
    for size in [2] * 120 + [3] * 12:
        cases.append([(rng.choice("suaxua"), rng.choice(("", "", "", "blank", "duplicate", "truncated")))
                      for _ in range(size)])
    for turns in cases:
        assert cheapest_edits(turns) == plain_repair(turns), turns


def test_long_conversations_equal_one_pass_over_whole_audits():
    """Without the division: the least (cost, audit) of each state is carried along as text."""
    rng = random.Random(8)
    for size in (7, 40, 333):
        turns = [(rng.choice("uaua s"), rng.choice(("", "", "blank", "truncated"))) for _ in range(size)]
        after = {0: 2, 1: 2, 2: 3, 3: 2}
        ways = {0: (0, "")}
        for initial, fault in [*turns, ("end", "")]:
            for _ in range(2):
                for s in list(ways):
                    more = ways[s][0] + 3, ways[s][1] + "I"
                    ways[after[s]] = min(ways.get(after[s], more), more)
            if initial == "end":
                break
            new = {}
            for s, (cost, audit) in ways.items():
                steps = [(s, 4, "D")]
                if fault != "blank":
                    stays = 3 * (fault == "truncated")
                    steps.append((after[s], 3 + stays, "R"))
                    if initial == "s" and s == 0:
                        steps.append((1, stays, "K"))
                    if (initial, after[s]) in (("u", 2), ("a", 3)):
                        steps.append((after[s], stays, "K"))
                for t, more, edit in steps:
                    way = cost + more, audit + edit
                    new[t] = min(new.get(t, way), way)
            ways = new
        assert cheapest_edits(turns) == min(ways[s] for s in (0, 3) if s in ways)


def test_faults_and_repaired_turns():
    turns = [("system", "Be brief."), ("user", "Hi!"), ("user", "Hi!"), ("user", " \t"), ("assistant", "Well"),
             ("tool", "Done. \n")]
    assert faults_of(turns) == ["", "", "duplicate", "blank", "truncated", ""]
    assert apply_edits(turns, "KKDDKRI") == [turns[0], turns[1], turns[4], ("user", "Done. \n"), ("assistant", "")]


def test_conversations(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "assistant", "Hello!"), (1, 5, "user", "Why?"),
            (2, None, None, None), (3, None, "user", "A."), (3, 2, "assistant", "B."), (3, 2, "assistant", "B."),
            (None, 1, "assistant", "Yes."), (4, 3, "user", "no end")]
    made = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    got = {r.conv_id: tuple(r)[1:] for r in repair_digests(made).collect()}
    digest = lambda *lines: sha256("\n".join(lines).encode()).hexdigest()
    assert got == {
        1: (3, 0, 0, 0, 0, 3, "KKKI", digest("user:Hello.", "assistant:Hello!", "user:Why?", "assistant:")),
        2: (0, 1, 0, 0, 0, 4, "D", digest("")),
        3: (0, 0, 1, 0, 1, 4, "KKD", digest("user:A.", "assistant:B.")),
        None: (0, 0, 0, 0, 0, 3, "IK", digest("user:", "assistant:Yes.")),
        4: (0, 0, 0, 1, 0, 4, "D", digest("")),
    }
    assert repair_conversations(made.where("false")).count() == 0
