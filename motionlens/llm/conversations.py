"""Repair of damaged conversations: the cheapest edits that give turns in a legal order.

A legal conversation is empty, or has an optional system turn and then user and assistant turns in pairs. Edits are
found by weighted interval parsing. A nonterminal stands for a stretch of turns that leads from one point of the legal
order to another; its rules are binary (`pq -> pr rq`), with single turns at the leaves and insertions closed over
every leaf. A cell holds, for each nonterminal, the least (cost, audit) of its span, and cells are combined bottom-up
by span length. These nonterminals can derive a span across any cut, so one cut per span is enough.

No task holds a whole conversation's texts: turns are numbered in order over all partitions, stretches of them are
parsed apart and then combined, and the edits are applied to a sorted stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionlens.llm.stages import Scratch

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
SOUND, BLANK, DUPLICATE, TRUNCATED = "0123"  # a turn's fault
PIECE_BITS = 12  # 4,096 numbered turns are parsed together
ROLES = {"u": "user", "a": "assistant"}

# Points of the legal order: before the first turn (0), after a system (1), user (2) or assistant turn (3).
MOVES = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
LEGAL_ENDS = (0, 3)
LEGAL_PAIRS = {"su", "ua", "au"}

Cell = dict[tuple[int, int], tuple[int, str]]


def combined(left: Cell, right: Cell) -> Cell:
    """The cell of two adjacent spans. Equally cheap audits of one span differ before either ends, so the least of
    the whole is made of the least of its parts."""
    out: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for (r2, q), (more, rest) in right.items():
            if r == r2:
                best = out.get((p, q))
                if best is None or cost + more < best[0] or (cost + more == best[0] and audit + rest < best[1]):
                    out[p, q] = cost + more, audit + rest
    return out


@lru_cache(maxsize=None)
def insertions() -> Cell:
    """The empty span: nothing, or the fewest inserted turns that lead from one point to another."""
    cell: Cell = {(p, p): (0, "") for p in range(4)}
    step = cell | {(p, q): (INSERT_COST, INSERT) for (p, role), q in MOVES.items() if role in ROLES}
    for _ in range(3):
        cell = combined(cell, step)
    return cell


@lru_cache(maxsize=None)
def turn_cell(role: str, fault: str) -> Cell:
    """One turn with this initial and fault, and what may be inserted around it."""
    cell: Cell = {(p, p): (DELETE_COST, DELETE) for p in range(4)}
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for (p, initial), q in MOVES.items():
            if initial in ROLES:
                cell[p, q] = REROLE_COST + extra, REROLE
        for (p, initial), q in MOVES.items():
            if initial == role:
                cell[p, q] = extra, KEEP
    return combined(combined(insertions(), cell), insertions())


def span_cell(cells: Iterable[Cell]) -> Cell:
    """The cell of adjacent spans in order, combined bottom-up."""
    cells = list(cells)
    while len(cells) > 1:
        cells = [combined(*cells[i : i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0] if cells else insertions()


def cheapest(cell: Cell) -> tuple[int, str]:
    """The least (cost, audit) among legal conversations."""
    return min(cell[0, q] for q in LEGAL_ENDS if (0, q) in cell)


def illegal_pairs(roles: str) -> int:
    return sum(a + b not in LEGAL_PAIRS for a, b in zip(roles, roles[1:]))


def edited(audit: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of every turn that an audit leaves or inserts, given the turns (role, text) in order."""
    edits, following = iter(audit), "user"
    other = {"user": "assistant", "assistant": "user"}
    for role, text in turns:
        for edit in edits:
            if edit != INSERT:
                break
            yield edit, following, ""
            following = other[following]
        if edit != DELETE:
            role = role if edit == KEEP else following
            yield edit, role, text
            following = "assistant" if role.startswith("u") else "user"
    for edit in edits:
        yield edit, following, ""
        following = other[following]


def _marked(turns: DataFrame, scratch: Scratch) -> DataFrame:
    """Every turn with its `place` among all turns, its role's initial and its fault, stored."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    ordered = rows.repartitionByRange("conv_id", "turn", "role").sortWithinPartitions("conv_id", "turn", "role", "text")
    ordered = scratch.store(ordered.withColumn("place", F.monotonically_increasing_id()))
    said = ordered.groupBy("conv_id", "role", F.sha2("text", 256).alias("digest")).agg(F.min("place").alias("place"))
    first = said.select("place", F.lit(True).alias("first"))
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("-")
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(F.col("first").isNull(), DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)
        .otherwise(SOUND)
    )
    return ordered.join(first, "place", "left").select("conv_id", "turn", "place", "role", "text", initial.alias("initial"), fault.alias("fault"))


_SPAN = "array<struct<p:long,q:long,cost:long,audit:string>>"
_CELLS = pa.list_(pa.struct([("p", pa.int64()), ("q", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())]))


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cell of each stretch of turns, with its illegal pairs and its first and last role."""
    for b in filter(len, batches):
        spans, illegal, ends = [], [], []
        for roles, faults in zip(b["initial"].to_pylist(), b["fault"].to_pylist()):
            cell = span_cell(map(turn_cell, roles, faults))
            spans.append([{"p": p, "q": q, "cost": cost, "audit": audit} for (p, q), (cost, audit) in cell.items()])
            illegal.append(illegal_pairs(roles))
            ends.append(roles[0] + roles[-1])
        columns = [b["conv_id"], b["piece"], pa.array(spans, _CELLS), pa.array(illegal), pa.array(ends)]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "piece", "span", "illegal", "ends"])


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole conversations from their stretches."""
    for b in filter(len, batches):
        illegal, found = [], []
        for parts in b["pieces"].to_pylist():
            found.append(cheapest(span_cell({(s["p"], s["q"]): (s["cost"], s["audit"]) for s in part["span"]} for part in parts)))
            between = sum(x["ends"][1] + y["ends"][0] not in LEGAL_PAIRS for x, y in zip(parts, parts[1:]))
            illegal.append(between + sum(part["illegal"] for part in parts))
        costs, audits = zip(*found)
        yield pa.RecordBatch.from_arrays([b["conv_id"], *map(pa.array, (illegal, costs, audits))], ["conv_id", "illegal", "cost", "audit"])


def _audits(marked: DataFrame) -> DataFrame:
    """(conv_id, illegal, cost, audit) of every conversation. Stretches of numbered turns are parsed first and then
    combined; a stretch is a row of letters and a few costs, whatever its texts."""
    stretch = F.shiftright("place", PIECE_BITS).alias("piece")
    turns = marked.groupBy("conv_id", stretch).agg(F.array_sort(F.collect_list(F.struct("place", "initial", "fault"))).alias("t"))
    letters = lambda c: F.array_join(F.transform("t", lambda t: t[c]), "").alias(c)
    spans = turns.select("conv_id", "piece", letters("initial"), letters("fault"))
    spans = spans.mapInArrow(_parsed, f"conv_id long, piece long, span {_SPAN}, illegal long, ends string")
    pieces = F.array_sort(F.collect_list(F.struct("piece", "span", "illegal", "ends"))).alias("pieces")
    return spans.groupBy("conv_id").agg(pieces).mapInArrow(_joined, "conv_id long, illegal long, cost long, audit string")


class Repair:
    """Conversations and their repair: `reports` has one row per conversation, `turns()` the repaired turns.

    `turns` has the columns conv_id, turn, role and text; others are ignored. Turns stand in the order of turn (null
    first), role and text. A null role or text counts as empty; turns with a null conv_id form one conversation. A
    repeated row is a duplicate turn. An empty table has no conversations.
    """

    def __init__(self, turns: DataFrame):
        scratch = Scratch(turns, "conversations")
        self.marked = scratch.store(_marked(turns, scratch))
        count = lambda fault: F.count_if(F.col("fault") == fault)
        counted = self.marked.groupBy("conv_id").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
            count(BLANK).alias("blank"), count(DUPLICATE).alias("duplicate"), count(TRUNCATED).alias("truncated"),
        )
        found = _audits(self.marked).withColumnRenamed("conv_id", "id")
        self.reports = scratch.store(counted.join(found, F.col("conv_id").eqNullSafe(F.col("id"))).drop("id"))

    def _streamed(self, fn: Callable[[int | None, Iterator[tuple[str, str, str]]], Iterator[tuple]], schema: str) -> DataFrame:
        """Rows that `fn` makes of each conversation, given its id and its repaired turns (edit, role, text) one by one."""
        names = [c.split()[0] for c in schema.split(", ")]
        audits = self.reports.select("conv_id", F.lit(-1).cast("long").alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
        rows = audits.unionByName(self.marked.select("conv_id", "place", "role", "text"))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            read = (row for b in batches for row in zip(b["conv_id"].to_pylist(), b["role"].to_pylist(), b["text"].to_pylist()))
            made, size = [], 0
            for conv_id, group in groupby(read, key=lambda row: row[0]):
                audit = next(group)[2]  # the audit stands before the turns
                for row in fn(conv_id, edited(audit, (row[1:] for row in group))):
                    made.append(row)
                    size += sum(len(v) for v in row if isinstance(v, str))
                    if len(made) == 4096 or size > 1 << 22:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*made)], names)
                        made, size = [], 0
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*made)], names)

        return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("place").mapInArrow(run, schema)

    def turns(self) -> DataFrame:
        """(conv_id, position from 0, edit, role, text) of every turn of the repaired conversations."""

        def number(conv_id: int | None, turns: Iterator[tuple[str, str, str]]) -> Iterator[tuple]:
            return ((conv_id, i, *turn) for i, turn in enumerate(turns))

        return self._streamed(number, "conv_id long, position long, edit string, role string, text string")

    def digests(self) -> DataFrame:
        """(conv_id, sha256): the digest of each repaired conversation, written as lines of `role:text`. A digest is
        taken in order, so one task reads a conversation, but never holds it."""

        def digest(conv_id: int | None, turns: Iterator[tuple[str, str, str]]) -> Iterator[tuple]:
            whole, between = hashlib.sha256(), ""
            for _, role, text in turns:
                whole.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield conv_id, whole.hexdigest()

        return self._streamed(digest, "conv_id long, sha256 string")
