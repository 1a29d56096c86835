"""Repaired conversations against a cheapest-path search over single edits."""

from __future__ import annotations

import heapq
import random

import pytest

from estatelens.llm import conversations

_NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
_NAMES = {"u": "user", "a": "assistant"}


def _faults(rows):
    seen, found = set(), []
    for role, text in rows:
        ink = "".join((text or "").split())
        found.append("blank" if not ink else "duplicate" if (role, text) in seen else
                     "truncated" if ink[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def _cheapest(rows):
    """(cost, edits, turns left), trying every edit in order of cost and then of letters."""
    faults, heap, done = _faults(rows), [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, last, left = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(rows) and last in ("", "a"):
            return cost, edits, list(left)
        steps = [(2, "I", at, initial, (_NAMES[initial], "")) for initial in "ua"]
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, last, left))
            if faults[at] in (None, "truncated"):
                extra = int(faults[at] == "truncated")
                steps.append((extra, "K", at + 1, role[:1], (role, text)))
                steps += [(2 + extra, "R", at + 1, initial, (_NAMES[initial], text)) for initial in "ua"]
        for price, edit, then, initial, turn in steps:
            if (last, initial) in _NEXT:
                heapq.heappush(heap, (cost + price, edits + edit, then, _NEXT[last, initial], left + (turn,)))


def _made_up(seed):
    """Made-up turns with faults of every kind."""
    pick = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", "a"]
    return [(pick.choice(roles), pick.choice(["Yes.", "Why?", "well", "", " \n", f"Text {i}!", f"no end {i}", "é. \t"]))
            for i in range(pick.randint(1, 14))]


@pytest.mark.parametrize("span", [conversations.SPAN, 3])
def test_repairs_are_the_cheapest(spark, span):
    given = {i: _made_up(i) for i in range(150)}
    given[200] = [("user", "Hi."), ("assistant", "Yes.")] * 30 + [("user", "Bye")]
    rows = [(i, turn, role, text, "own") for i, turns in given.items() for turn, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, pos string")
    report, turns = conversations.repair_conversations(table, span)
    left = {}
    for r in turns.collect():
        left.setdefault(r["conv_id"], []).append((r["turn"], r["role"], r["text"]))
    reports = {r["conv_id"]: r for r in report.collect()}
    assert set(reports) == set(given)
    for i, rows_of in given.items():
        cost, edits, kept = _cheapest(rows_of)
        found, faults = reports[i], _faults(rows_of)
        assert (found["cost"], found["audit"]) == (cost, edits)
        assert [(role, text) for _, role, text in sorted(left.get(i, []))] == kept
        assert [found[k] for k in ("blank", "duplicate", "truncated")] == [
            faults.count(k) for k in ("blank", "duplicate", "truncated")]
        assert found["gaps"] == 0 and found["illegal"] == sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows_of, rows_of[1:]))


def test_nulls_gaps_and_empty_tables(spark):
    # Made-up turns: two without a number, a hole in the numbering, and a conversation without an id.
    rows = [(1, None, "user", "A."), (1, None, None, None), (1, 4, "assistant", "B."), (1, 7, "user", "C."),
            (None, 1, "user", "D."), (None, 2, "assistant", "E."), (2, None, None, "x" * 200_000)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    report, turns = conversations.repair_conversations(table)
    found = {r["conv_id"]: tuple(r)[1:] for r in report.collect()}
    assert found == {1: (2, 1, 0, 0, 1, 5, "DKKKI"), None: (0, 0, 0, 0, 0, 0, "KK"),
                     2: (0, 0, 0, 1, 0, 3, "D")}
    assert [r["text"] for r in turns.filter("conv_id is null").orderBy("turn").collect()] == ["D.", "E."]
    empty, none = conversations.repair_conversations(table.limit(0))
    assert empty.count() == 0 and none.count() == 0
