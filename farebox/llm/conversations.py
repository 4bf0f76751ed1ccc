"""Repairing the turns of conversations at the least cost, by bidirectional Dijkstra search.

A conversation is in order if its roles read: maybe a system turn, then user
and assistant in turn, at least once; or if it is empty. The edit lattice has
one node for each number of turns read and each state of that pattern. Edges
keep a turn, give it the other role, delete it or insert an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RENAME, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}
FAULTS = ("blank", "duplicate", "truncated")
WHITE = "\x20\x09\x0a\x0b\x0c\x0d"

# The pattern (s?(ua)+)? as states: nothing yet, after the system turn, after a user turn, after an assistant turn.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_DONE = (0, 3)
# Most repairs that one task remembers; conversations alike in roles and faults share theirs.
REMEMBERED = 50_000


def faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each turn ``(role, text)``: blank, duplicate of an earlier one, truncated, or None."""
    seen, out = set(), []
    for turn in turns:
        text = turn[1].rstrip(WHITE)
        if not text:
            out.append("blank")
        elif turn in seen:
            out.append("duplicate")
        else:
            out.append(None if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return out


class Lattice:
    """The edits of one conversation, given each turn's role initial and fault."""

    def __init__(self, initials: str, found: list[str | None]):
        self.turns = list(zip(initials, found))

    def _edits(self, at: int) -> list[tuple[str, str | None, int]]:
        """Edits that read turn ``at``: their initial, the role initial they leave (None for none) and their cost."""
        initial, fault = self.turns[at]
        if fault in ("blank", "duplicate"):
            return [("D", None, DELETE)]
        extra = UNFINISHED if fault else 0
        return [("D", None, DELETE), ("K", initial, extra), *(("R", role, RENAME + extra) for role in ROLES)]

    def after(self, node: tuple[int, int]) -> Iterator[tuple[str, tuple[int, int], int]]:
        """Edges out of a node: edit, next node, cost. No two lead to different nodes by the same edit."""
        at, state = node
        for role in ROLES:
            if (state, role) in _NEXT:
                yield "I", (at, _NEXT[state, role]), INSERT
        if at < len(self.turns):
            for edit, role, cost in self._edits(at):
                if role is None:
                    yield edit, (at + 1, state), cost
                elif (state, role) in _NEXT:
                    yield edit, (at + 1, _NEXT[state, role]), cost

    def before(self, node: tuple[int, int]) -> Iterator[tuple[str, tuple[int, int], int]]:
        """Edges into a node: edit, previous node, cost."""
        at, state = node
        back = [(s, role) for (s, role), to in _NEXT.items() if to == state]
        for s, role in back:
            if role in ROLES:
                yield "I", (at, s), INSERT
        if at > 0:
            for edit, left, cost in self._edits(at - 1):
                if left is None:
                    yield edit, (at - 1, state), cost
                for s, role in back:
                    if left == role:
                        yield edit, (at - 1, s), cost


def cheapest_edits(initials: str, found: list[str | None]) -> tuple[int, str]:
    """The least cost that puts a conversation in order, and the initials of the edits that reach it.

    One heap grows from the first node and one from the last ones, always the
    one with the nearer top. They have met once a node is settled from both
    sides; both then go on until no further path of that cost can be found.
    Of all edit lists that cross at this cost the least in ASCII order wins.
    It is read off edge by edge, as each edit leads to one node only, so
    memory grows with the conversation and not with its square.
    """
    lattice = Lattice(initials, found)
    goals = [(len(initials), state) for state in _DONE]
    sides = [(lattice.after, {}, [(0, (0, 0))]), (lattice.before, {}, [(0, goal) for goal in goals])]
    seen: list[dict[tuple[int, int], int]] = [{(0, 0): 0}, dict.fromkeys(goals, 0)]
    best = seen[1].get((0, 0), float("inf"))
    while all(heap for _, _, heap in sides) and sides[0][2][0][0] + sides[1][2][0][0] <= best:
        k = int(sides[1][2][0][0] < sides[0][2][0][0])
        edges, settled, heap = sides[k]
        cost, node = heappop(heap)
        if node in settled:
            continue
        settled[node] = cost
        for _, other, step in edges(node):
            if cost + step < seen[k].get(other, float("inf")):
                seen[k][other] = cost + step
                heappush(heap, (cost + step, other))
                best = min(best, cost + step + seen[1 - k].get(other, float("inf")))
    start, left = sides[0][1], dict(seen[1])
    # From each node reached from the start, nearest to the crossing first: the cost still to come on a path of least cost.
    for node in sorted(start, key=lambda n: (-start[n], -n[0])):
        rest = min((step + left[other] for _, other, step in lattice.after(node) if other in left), default=best + 1)
        if start[node] + rest == best:
            left[node] = rest
    node, edits = (0, 0), []
    while node not in goals or left[node]:
        edit, node = min((edit, other) for edit, other, step in lattice.after(node) if other in left and left[node] == step + left[other])
        edits.append(edit)
    return int(best), "".join(edits)


def edited(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The turns after ``edits``. New roles follow from the pattern."""
    out: list[tuple[str, str]] = []
    rest = iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit in "IR":
            role = ROLES["a" if out and out[-1][0][:1] == "u" else "u"]
        if edit != "D":
            out.append((role, text))
    return out


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[tuple, tuple[int, str]] = {}
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    for batch in batches:
        rows = []
        for turns in batch.column("_turns").to_pylist():
            turns = [(t["role"], t["text"]) for t in turns]
            found, initials = faults(turns), "".join(role[:1] or " " for role, _ in turns)
            signature = (initials, *found)
            if signature not in known:
                if len(known) >= REMEMBERED:
                    known.clear()
                known[signature] = cheapest_edits(initials, found)
            cost, audit = known[signature]
            counts = {fault: found.count(fault) for fault in FAULTS}
            illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
            repaired = [{"role": r, "text": t} for r, t in edited(turns, audit)]
            rows.append(counts | {"illegal": illegal, "cost": cost, "audit": audit, "repaired": repaired})
        kinds = [*((name, pa.int64()) for name in (*FAULTS, "illegal", "cost")), ("audit", pa.string()), ("repaired", pa.list_(turn))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("_id"), batch.column("gaps"), *(pa.array([r[name] for r in rows], kind) for name, kind in kinds)],
            names=["_id", "gaps", *(name for name, _ in kinds)],
        )


def repair_conversations(
    rows: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    present: Column | None = None,
) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits that put it in order, and the result.

    Columns: the id; ``gaps``, turn numbers missing between the first and the
    last; ``blank``, ``duplicate`` and ``truncated``, turns by their first
    fault; ``illegal``, neighbours whose roles may not follow each other;
    ``cost`` and ``audit`` of the edits (Keep, Rerole, Delete, Insert); and
    ``repaired``, the turns left as ``role`` and ``text``.

    Turns are read by number, null numbers first, equal numbers by role and
    text. Null roles and texts count as one space; rows with a null id form
    one conversation. Repeated rows are duplicates. Rows for which
    ``present`` does not hold count for nothing but their conversation's
    existence; one without further rows is empty and in order. A conversation
    is one row of the result, so its turns meet in one task; those of
    different conversations never do.
    """
    there = F.lit(True) if present is None else F.coalesce(present, F.lit(False))
    space = F.lit(" ")
    turn = F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), space).alias("role"), F.coalesce(F.col(text_col), space).alias("text")
    )
    number = F.when(there, F.col(turn_col))
    id_type = rows.select(F.col(id_col)).schema[0].dataType.simpleString()
    numbers = F.col("_last").cast("bigint") - F.col("_first").cast("bigint") + 1
    grouped = (
        rows.select(F.col(id_col).alias("_id"), number.alias("_turn"), F.when(there, turn).alias("_row"))
        .groupBy("_id")
        .agg(
            F.min("_turn").alias("_first"),
            F.max("_turn").alias("_last"),
            # Structs compare field by field with nulls first.
            F.array_sort(F.collect_list("_row")).alias("_turns"),
        )
        .withColumn("_numbers", F.size(F.array_distinct(F.filter(F.transform("_turns", lambda t: t["turn"]), lambda t: t.isNotNull()))))
        .select(
            "_id",
            F.coalesce(numbers - F.col("_numbers"), F.lit(0)).cast("bigint").alias("gaps"),
            F.transform("_turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("_turns"),
        )
    )
    counts = ", ".join(f"{name} bigint" for name in ("gaps", *FAULTS, "illegal", "cost"))
    return grouped.mapInArrow(_repair, f"_id {id_type}, {counts}, audit string, repaired array<struct<role: string, text: string>>").withColumnRenamed(
        "_id", id_col
    )
