"""Conversation repair against a shortest-path search over single edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

from motionlens.llm import conversations
from motionlens.llm.conversations import MOVES, ROLES, Repair

SCHEMA = "conv_id long, turn long, role string, text string"


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        said = text.strip(" \t\n\x0b\x0c\r")
        out.append("1" if not said else "2" if (role, text) in seen else "3" if said[-1] not in ".!?" else "0")
        seen.add((role, text))
    return "".join(out)


def shortest(turns):
    """The least (cost, audit), edit by edit, and what it leaves."""
    marks, done, heap = faults(turns), set(), [(0, "", 0, 0, ())]
    while heap:
        cost, audit, i, at, left = heapq.heappop(heap)
        if (i, at) in done:
            continue
        done.add((i, at))
        if i == len(turns) and at in (0, 3):
            return cost, audit, list(left)
        for (p, initial), q in MOVES.items():
            if p == at and initial in ROLES:
                heapq.heappush(heap, (cost + 5, audit + "I", i, q, (*left, (ROLES[initial], ""))))
            if p == at and i < len(turns) and marks[i] in "03":
                (role, text), extra = turns[i], 5 * (marks[i] == "3")
                if role[:1] == initial:
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, q, (*left, (role, text))))
                if initial in ROLES:
                    heapq.heappush(heap, (cost + extra + 1, audit + "R", i + 1, q, (*left, (ROLES[initial], text))))
        if i < len(turns):
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, at, left))


def some_turns(rng, n):
    return [(rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]), rng.choice(["Yes.", "No!", "  ", "cut", "Hm? ", f"{rng.random()}."])) for _ in range(n)]


def test_cells_find_the_cheapest_audit():
    rng = random.Random(5)
    for _ in range(300):
        turns = some_turns(rng, rng.randrange(9))
        cell = conversations.span_cell(map(conversations.turn_cell, [r[:1] or "-" for r, _ in turns], faults(turns)))
        assert conversations.cheapest(cell) == shortest(turns)[:2]


def test_repair_of_whole_tables(spark, monkeypatch):
    monkeypatch.setattr(conversations, "PIECE_BITS", 2)  # conversations span several stretches
    rng = random.Random(6)
    made = {i: some_turns(rng, rng.randrange(1, 12)) for i in range(40)} | {None: some_turns(rng, 5), 50: some_turns(rng, 400)}
    rows = [(i, None if t == 0 else 2 * t, *turn) for i, turns in made.items() for t, turn in enumerate(turns)]
    rng.shuffle(rows)
    repair = Repair(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS place", "'x' AS audit", "'x' AS first").repartition(4))
    reports = {r.conv_id: r for r in repair.reports.collect()}
    digests = dict(map(tuple, repair.digests().collect()))
    kept = {}
    for r in sorted(repair.turns().collect(), key=lambda r: r.position):
        kept.setdefault(r.conv_id, []).append((r.role, r.text))
    assert reports.keys() == made.keys() == digests.keys()
    for i, turns in made.items():
        cost, audit, left = shortest(turns)
        marks, roles = faults(turns), [r[:1] or "-" for r, _ in turns]
        assert (reports[i].cost, reports[i].audit, kept.get(i, [])) == (cost, audit, left)
        assert [reports[i].blank, reports[i].duplicate, reports[i].truncated] == [marks.count(f) for f in "123"]
        assert reports[i].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        assert reports[i].gaps == max(0, len(turns) - 2)
        assert digests[i] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()


def test_nulls_repeated_rows_and_empty_tables(spark):
    rows = [(1, None, None, None), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello. " * 100_000)]
    repair = Repair(spark.createDataFrame(rows, SCHEMA))
    [report] = repair.reports.collect()
    assert (report.audit, report.cost, report.blank, report.duplicate, report.gaps) == ("DKDK", 4, 1, 1, 0)
    assert [len(r.text) for r in repair.turns().orderBy("position").collect()] == [3, 700_000]
    empty = Repair(spark.createDataFrame([], SCHEMA))
    assert empty.reports.collect() == empty.turns().collect() == empty.digests().collect() == []
