"""Repair of the order of roles in conversations."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

# Parser states for the grammar  chat -> empty | turns | s turns;  turns -> u a | turns u a.
# After an answer both rules for ``turns`` reduce, whatever lies below, to the state TURNS.
START, SYSTEM, ASKED, TURNS = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): ASKED, (SYSTEM, "u"): ASKED, (TURNS, "u"): ASKED, (ASKED, "a"): TURNS}
COMPLETE = (START, TURNS)

REPAIRED = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "turns array<struct<role:string,text:string>>")
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_SCHEMA = pa.schema([("conv_id", pa.int64()), *[(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                     ("audit", pa.string()), ("turns", _TURNS)])


def faults(rows: list[tuple[str, str]]) -> list[str | None]:
    """First fault of each ``(role, text)``: blank, duplicate of an earlier row, truncated, or None."""
    seen, found = set(), []
    for row in rows:
        last = row[1].rstrip(" \t\n\v\f\r")[-1:]
        found.append("blank" if not last else "duplicate" if row in seen else None if last in ".!?" else "truncated")
        seen.add(row)
    return found


def repair(rows: list[tuple[str, str]], wrong: list[str | None]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cheapest edits that make the roles of ``rows`` follow ``(s?(ua)+)?``.

    A generalised LR parser reads the rows once.  Every row may be kept, given the role of user
    or assistant, or deleted, and turns may be inserted before it; each choice is a further
    stack.  The stacks form a graph: those with equal tops accept the same continuations, so
    they merge and the one with the least ``(cost, audit)`` stays.  Returns cost, audit (initials
    of the edits) and the repaired rows.
    """
    tops = {START: (0, "", None)}  # state -> cost, audit, repaired rows as nested pairs
    done = ""  # the start of the audit, once all stacks agree on it

    def offer(into: dict, state: int, cost: int, audit: str, out) -> bool:
        held = into.get(state)
        if held is None or (cost, audit) < held[:2]:
            into[state] = (cost, audit, out)
            return True
        return False

    def inserted(into: dict) -> dict:
        todo = list(into)
        while todo:
            state = todo.pop()
            cost, audit, out = into[state]
            for initial, role in ROLES.items():
                after = NEXT.get((state, initial))
                if after is not None and offer(into, after, cost + INSERT, audit + "I", (out, (role, ""))):
                    todo.append(after)
        return into

    for n, (row, fault) in enumerate(zip(rows, wrong), 1):
        after = {}
        extra = TRUNCATED if fault == "truncated" else 0
        for state, (cost, audit, out) in inserted(tops).items():
            offer(after, state, cost + DELETE, audit + "D", out)
            if fault in ("blank", "duplicate"):
                continue
            kept = NEXT.get((state, row[0][:1]))
            if kept is not None:
                offer(after, kept, cost + KEEP + extra, audit + "K", (out, row))
            for initial, role in ROLES.items():
                changed = NEXT.get((state, initial))
                if changed is not None:
                    offer(after, changed, cost + REROLE + extra, audit + "R", (out, (role, row[1])))
        tops = after
        if n % 256 == 0:
            same = os.path.commonprefix([audit for _, audit, _ in tops.values()])
            done += same
            tops = {s: (cost, audit[len(same):], out) for s, (cost, audit, out) in tops.items()}
    cost, audit, out = min((v for s, v in inserted(tops).items() if s in COMPLETE), key=lambda v: v[:2])
    repaired = []
    while out is not None:
        out, row = out
        repaired.append(row)
    return cost, done + audit, repaired[::-1]


def _repaired(conv_id, turns: list[dict]) -> tuple:
    rows = [(t["role"], t["text"]) for t in turns]
    numbers = {t["turn"] for t in turns} - {None}
    wrong = faults(rows)
    initials = [role[:1] for role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit, repaired = repair(rows, wrong)
    return (conv_id, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(wrong.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            [{"role": role, "text": text} for role, text in repaired])


def _run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for at in range(0, b.num_rows, 512):
            part = b.slice(at, 512)
            rows = [_repaired(*row) for row in zip(part.column("conv_id").to_pylist(), part.column("turns").to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SCHEMA)], schema=_SCHEMA)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Repair the order of roles of every conversation in ``turns`` (``conv_id, turn, role, text``).

    Turns are taken by ``turn``, nulls first, ties by role and text; a null role or text counts
    as one space.  Blank turns and repeated ones are deleted; :func:`repair` chooses the other edits.
    Returns per conversation the missing turn numbers (``gaps``), the turns by fault (``blank``,
    ``duplicate``, ``truncated``), neighbours whose roles may not follow each other (``illegal``),
    ``cost``, ``audit`` and the repaired ``turns``.  Ids in ``conversations`` without any turn get a
    row with zeros and no turns; an empty table gives none.  A conversation is repaired as a
    whole, so its turns must fit into the memory of a task.
    """
    blank = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    row = F.struct(F.col("turn").cast("long").alias("turn"), blank("role").alias("role"), blank("text").alias("text"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), row.alias("row"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct(), allowMissingColumns=True)
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("turns"))
    return grouped.mapInArrow(_run, REPAIRED)
