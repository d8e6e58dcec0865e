"""Repair of conversations whose turns are missing, empty, repeated or out of order.

A sound conversation is an optional system turn followed by user and assistant
turns in alternation, or nothing at all.  Four states describe how far one has
come: nothing yet, after the system turn, after a user turn, after an assistant
turn.  Edits lead from state to state at a cost:

    K  keep a turn                                         0
    R  give it the role of the user or the assistant       3
    D  delete it (required for blank and repeated turns)   4
    I  insert an empty user or assistant turn              3

and a truncated turn that stays costs 3 more.  The audit lists the initials of the
cheapest edits in order; of several cheapest audits the least in ASCII order counts.

The audit is found by divide and conquer in linear space: costs from the start
forwards and from the end backwards, four numbers each, meet at the middle turn.
The state there with the least sum splits the conversation into two smaller ones.
Ties go to the state with the lesser audit so far, for which the forward pass keeps
the order of its four audits: all end with the edit of the same turn, so none
begins another, and their order holds whatever follows.

The turns of one conversation meet in one task, as those of a text do in one row,
because the repaired conversation is one value.

Defined results for odd input: a NULL role or text counts as one space; turns are
ordered by number, NULL first, then by role and text; a NULL conversation id is an
id of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a user or assistant turn that follows a state: the only one allowed there.
_NEXT = (USER, USER, ASSISTANT, USER)
_ROLE = {USER: "user", ASSISTANT: "assistant"}
#: Cost and edits that complete a conversation from each state.
_CLOSING = ((0, ""), (6, "II"), (3, "I"), (0, ""))
_SPACE = " \t\n\x0b\x0c\r"
_NEVER = (1 << 60, "")

_RESULT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long,"
           " audit string, repaired array<struct<role:string,text:string>>")


def _kept(state: int, initial: str) -> int | None:
    """The state after a turn with this role's initial, if it may follow."""
    if initial == "s" and state == START:
        return SYSTEM
    if (initial, _NEXT[state]) in (("u", USER), ("a", ASSISTANT)):
        return _NEXT[state]
    return None


@lru_cache(maxsize=None)
def _moves(initial: str, fault: str) -> tuple[tuple[tuple[int, str], ...], ...]:
    """Least (cost, edits) from state to state over one turn, turns inserted before it included."""
    best = [[_NEVER] * 4 for _ in range(4)]
    for before in range(4):
        state = before
        for inserted in range(3):
            edits = [(state, 4, "D")]
            if fault not in ("blank", "duplicate"):
                stays = 3 if fault == "truncated" else 0
                edits.append((_NEXT[state], 3 + stays, "R"))
                if (after := _kept(state, initial)) is not None:
                    edits.append((after, stays, "K"))
            for after, cost, edit in edits:
                best[before][after] = min(best[before][after], (3 * inserted + cost, "I" * inserted + edit))
            state = _NEXT[state]
    return tuple(map(tuple, best))


def _forward(turns: list, first: int, last: int, start: int) -> list[tuple[int, int]]:
    """(cost, rank of the audit among the four) of each state after turns first to last."""
    now = [(0, 0) if s == start else (_NEVER[0], 0) for s in range(4)]
    for moves in turns[first:last]:
        ways = [min((now[s][0] + moves[s][after][0], now[s][1], moves[s][after][1]) for s in range(4))
                for after in range(4)]
        order = sorted(range(4), key=lambda s: ways[s][1:])
        now = [(ways[s][0], order.index(s)) for s in range(4)]
    return now


def _backward(turns: list, first: int, last: int, end: int) -> list[int]:
    """The cost from each state before turns first to last to `end`."""
    now = [0 if s == end else _NEVER[0] for s in range(4)]
    for moves in reversed(turns[first:last]):
        now = [min(moves[s][after][0] + now[after] for after in range(4)) for s in range(4)]
    return now


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of turns, given as (role initial, fault)."""
    steps = [_moves(initial if initial in ("s", "u", "a") else "", fault) for initial, fault in turns]
    ends = _forward(steps, 0, len(steps), START)
    end = min(range(4), key=lambda s: (ends[s][0] + _CLOSING[s][0], ends[s][1]))
    audit, parts = [], [(0, len(steps), START, end)] if steps else []
    while parts:
        first, last, start, goal = parts.pop()
        if last - first == 1:
            audit.append(steps[first][start][goal][1])
            continue
        middle = (first + last) // 2
        come, go = _forward(steps, first, middle, start), _backward(steps, middle, last, goal)
        state = min(range(4), key=lambda s: (come[s][0] + go[s], come[s][1]))
        parts += [(middle, last, state, goal), (first, middle, start, state)]
    return ends[end][0] + _CLOSING[end][0], "".join(audit) + _CLOSING[end][1]


def faults_of(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): blank, duplicate, truncated or none ('')."""
    seen, faults = set(), []
    for turn in turns:
        said = turn[1].strip(_SPACE)
        faults.append("blank" if not said else "duplicate" if turn in seen
                      else "truncated" if said[-1] not in ".!?" else "")
        seen.add(turn)
    return faults


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The conversation after the edits of an audit."""
    rest, state, repaired = iter(turns), START, []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit == "K":
            state = _kept(state, role[:1])
        else:
            state = _NEXT[state]
            role = _ROLE[state]
        repaired.append((role, text))
    return repaired


def _repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    faults = faults_of(turns)
    initials = [role[:1] for role, _ in turns]
    cost, audit = cheapest_edits(list(zip(initials, faults)))
    known = {n for n in numbers if n is not None}
    return {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in apply_edits(turns, audit)],
    }


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Faults, cheapest repair and repaired turns of every conversation in conv_id, turn, role and text.

    `gaps` counts the turn numbers missing between the least and the greatest, `illegal`
    the neighbouring turns whose roles may not follow one another.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    conversations = (rows.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
                     .agg(F.sort_array(F.collect_list(turn)).alias("turns")))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        for batch in batches:
            lists = batch.column("turns")
            ends = lists.offsets.to_pylist()
            fields = [lists.values.field(name).to_pylist() for name in ("turn", "role", "text")]
            found = []
            for a, b in zip(ends, ends[1:]):
                numbers, roles, texts = (f[a:b] for f in fields)
                found.append(_repair(numbers, list(zip(roles, texts))))
            schema = schema or pa.schema([
                *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                ("audit", pa.string()),
                ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
            table = pa.RecordBatch.from_pylist(found, schema=schema)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *table.columns], ["conv_id", *schema.names])

    return conversations.mapInArrow(repair, _RESULT)


def repair_digests(rows: DataFrame) -> DataFrame:
    """`repair_conversations` with a digest in place of the repaired turns, one `role:text` per line."""
    lines = F.expr("array_join(transform(repaired, t -> concat(t.role, ':', t.text)), '\n')")
    return repair_conversations(rows).withColumn("repaired_sha256", F.sha2(lines, 256)).drop("repaired")
