"""Repair damaged conversations at the least cost, so that users and assistants take turns again.

A whole conversation opens with a system turn or none, then every user turn has its answer. Each turn is kept,
given another role or deleted, and empty turns may be put between; each edit has its price. The cheapest edits are
found by depth-first branch and bound:

1. The conversations' turns are range-partitioned and sorted, and cut into sections of bounded length. A long
   conversation thus spreads over many tasks.
2. Each section is searched on its own, for every state in which its surroundings may leave it. The search keeps an
   explicit stack and the best edits found so far, gives up a branch whose cost and least further cost can't beat
   them, and drops a way to a point that was reached more cheaply before.
3. The sections' results are chained in order, conversation by conversation, to the cheapest whole repair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.session import run_dir

#: How far a conversation has come: nothing yet, a system turn, a question without its answer, all answered.
START, OPENED, ASKED, ANSWERED = STATES = range(4)
#: The roles' initials that may come next, and where they lead.
NEXT = {START: {"s": OPENED, "u": ASKED}, OPENED: {"u": ASKED}, ASKED: {"a": ANSWERED}, ANSWERED: {"u": ASKED}}
WHOLE = (START, ANSWERED)
#: The role that an edit gives a turn, by state.
GIVEN = {START: "u", OPENED: "u", ASKED: "a", ANSWERED: "u"}
ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = ("su", "ua", "au")

RETYPE, DELETE, INSERT, LEAVE_TRUNCATED = 2, 3, 2, 1
SENTENCE_ENDS = ".!?"
SPACES = " \t\n\v\f\r"
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "-"

SECTION_TURNS = 64
SECTION_CHARS = 4_000_000

SECTION = pa.schema(
    [
        *((name, pa.int64()) for name in ("conv_id", "section", "first_turn", "last_turn", "n_turns", "illegal")),
        *((name, pa.list_(pa.string())) for name in ("roles", "texts", "audits")),
        ("faults", pa.string()),
        *((name, pa.list_(pa.int64())) for name in ("entries", "exits", "costs")),
    ]
)
SECTION_DDL = (
    "conv_id long, section long, first_turn long, last_turn long, n_turns long, illegal long, roles array<string>, "
    "texts array<string>, audits array<string>, faults string, entries array<long>, exits array<long>, costs array<long>"
)
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


class Turn(NamedTuple):
    initial: str
    fault: str


def least_costs(turns: list[Turn]) -> list[int]:
    """For each place, a cost that the turns from there on can't be repaired below.

    Blank and repeated turns must go, truncated ones cost at least their mark. Among the others, an edit settles at
    most the two pairs of neighbours that it touches.
    """
    bounds, certain, pairs, after = [0], 0, 0, ""
    for turn in reversed(turns):
        if turn.fault in (BLANK, DUPLICATE):
            certain += DELETE
        else:
            certain += LEAVE_TRUNCATED * (turn.fault == TRUNCATED)
            pairs += bool(after) and turn.initial + after not in LEGAL_PAIRS
            after = turn.initial
        bounds.append(certain + (pairs + 1) // 2 * min(RETYPE, INSERT, DELETE))
    return bounds[::-1]


def simple_repair_cost(turns: list[Turn], state: int, goal: int) -> float:
    """What one plain way of repair costs, infinite if it misses ``goal``: the first result to beat."""
    cost = 0
    for turn in turns:
        if turn.fault in (BLANK, DUPLICATE):
            cost += DELETE
            continue
        cost += LEAVE_TRUNCATED * (turn.fault == TRUNCATED)
        if turn.initial not in NEXT[state] and turn.initial in NEXT[NEXT[state][GIVEN[state]]]:
            cost, state = cost + INSERT, NEXT[state][GIVEN[state]]
        if turn.initial in NEXT[state]:
            state = NEXT[state][turn.initial]
        else:
            cost, state = cost + RETYPE, NEXT[state][GIVEN[state]]
    for _ in STATES:
        if state == goal:
            return cost
        cost, state = cost + INSERT, NEXT[state][GIVEN[state]]
    return float("inf")


def cheapest_edits(turns: list[Turn], entry: int, goal: int) -> tuple[int, str] | None:
    """The least cost that leads from ``entry`` to ``goal`` through ``turns``, and its edits; None if none does.

    Edits are written D(elete), I(nsert), K(eep) and R(etype). Of equally cheap ones, the first in ASCII order counts.
    """
    bounds = least_costs(turns)
    best: tuple[float, str] = (simple_repair_cost(turns, entry, goal), "~")  # after every written edit
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, entry, 0, "")]
    while stack:
        place, state, cost, edits = stack.pop()
        if (cost + bounds[place], edits) >= best:
            continue
        if (place, state) in reached and reached[place, state] <= (cost, edits):
            continue
        reached[place, state] = (cost, edits)
        if place == len(turns) and state == goal:
            best = (cost, edits)
            continue
        given = NEXT[state][GIVEN[state]]
        if place < len(turns):
            turn = turns[place]
            if turn.fault not in (BLANK, DUPLICATE):
                left = cost + LEAVE_TRUNCATED * (turn.fault == TRUNCATED)
                stack.append((place + 1, given, left + RETYPE, edits + "R"))
                if turn.initial in NEXT[state]:
                    stack.append((place + 1, NEXT[state][turn.initial], left, edits + "K"))
        stack.append((place, given, cost + INSERT, edits + "I"))
        if place < len(turns):
            stack.append((place + 1, state, cost + DELETE, edits + "D"))
    return None if best[1] == "~" else best


def apply_edits(roles: list[str], texts: list[str], edits: str, state: int) -> list[tuple[str, str]]:
    """The repaired turns of a section that is entered in ``state``."""
    turns, repaired = iter(zip(roles, texts)), []
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES[GIVEN[state]]
        repaired.append((role, text))
        state = NEXT[state][role[:1]]
    return repaired


def _fault(row: dict, before: dict | None) -> str:
    text = row["text"].rstrip(SPACES)
    if not text:
        return BLANK
    if row["repeated"] or before and all(row[name] == before[name] for name in ("turn", "role", "text")):
        return DUPLICATE
    return SOUND if text[-1] in SENTENCE_ENDS else TRUNCATED


def _section(rows: list[dict], before: dict | None, number: int, entries: Iterable[int], goals: Iterable[int]) -> dict:
    turns, numbers = [], []
    for last, row in zip([before, *rows], rows):
        turns.append(Turn(row["role"][:1], _fault(row, last)))
        if row["turn"] is not None and (not numbers or numbers[-1] != row["turn"]):
            numbers.append(row["turn"])
    illegal = sum(a.initial + b.initial not in LEGAL_PAIRS for a, b in zip(turns, turns[1:]))
    found = [(entry, goal, edits) for entry in entries for goal in goals if (edits := cheapest_edits(turns, entry, goal))]
    return {
        "conv_id": rows[0]["conv_id"], "section": number, "illegal": illegal,
        "first_turn": numbers[0] if numbers else None, "last_turn": numbers[-1] if numbers else None, "n_turns": len(numbers),
        "roles": [row["role"] for row in rows], "texts": [row["text"] for row in rows],
        "faults": "".join(turn.fault for turn in turns),
        "entries": [entry for entry, _, _ in found], "exits": [goal for _, goal, _ in found],
        "costs": [cost for _, _, (cost, _) in found], "audits": [edits for _, _, (_, edits) in found],
    }


def cut_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each section of the sorted turns of a partition, with its cheapest edits by entry and exit state.

    Only the first and the last conversation of a partition may go on in another one. All others are known to
    start and end here, and need one entry state and two exits.
    """
    base = TaskContext.get().partitionId() << 33
    number, size, before, rows = 0, 0, None, []
    opens = False  # whether a conversation is known to begin with ``rows``

    def section(ended: bool, entries: Iterable[int]) -> pa.RecordBatch:
        made = _section(rows, before, base + number, entries, WHOLE if ended else STATES)
        return pa.RecordBatch.from_pylist([made], SECTION)

    for batch in batches:
        for row in batch.to_pylist():
            ended = bool(rows) and row["conv_id"] != rows[0]["conv_id"]
            if ended or len(rows) == SECTION_TURNS or size > SECTION_CHARS:
                yield section(ended, (START,) if opens else STATES)
                before, opens, number = (None if ended else rows[-1]), ended, number + 1
                rows, size = [], 0
            rows.append(row)
            size += len(row["text"])
    if rows:
        yield section(False, (START,) if opens else STATES)


REPAIR = pa.schema(
    [
        *((name, pa.int64()) for name in ("conv_id", *COUNTS)),
        ("audit", pa.string()),
        ("sections", pa.list_(pa.int64())),
        ("entries", pa.list_(pa.int64())),
        ("edits", pa.list_(pa.string())),
    ]
)
REPAIR_DDL = (
    f"conv_id long, {', '.join(f'{name} long' for name in COUNTS)}, audit string, sections array<long>, "
    "entries array<long>, edits array<string>"
)


def chain_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation from its sections in order: the counts, the cheapest edits, and each section's.

    For every state only the cheapest way there is remembered.
    """
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, sections in groupby(rows, lambda row: row["conv_id"]):
        ways: dict[int, tuple[int, str, tuple | None]] = {START: (0, "", None)}
        counts = dict.fromkeys(COUNTS, 0)
        faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        first = last = role = None
        distinct = 0
        for row in sections:
            reached: dict[int, tuple[int, str, tuple | None]] = {}
            for entry, goal, cost, edits in zip(row["entries"], row["exits"], row["costs"], row["audits"]):
                if entry in ways:
                    total, audit, way = ways[entry]
                    new = (total + cost, audit + edits)
                    if goal not in reached or new < reached[goal][:2]:
                        reached[goal] = (*new, (row["section"], entry, edits, way))
            ways = reached
            counts["illegal"] += row["illegal"]
            counts["illegal"] += role is not None and role[:1] + row["first_role"][:1] not in LEGAL_PAIRS
            role = row["last_role"]
            for fault in faults:
                faults[fault] += row["faults"].count(fault)
            if row["n_turns"]:
                first = row["first_turn"] if first is None else first
                distinct += row["n_turns"] - (last == row["first_turn"])
                last = row["last_turn"]
        cost, audit, way = min((ways[state] for state in WHOLE if state in ways), key=lambda found: found[:2])
        steps = []
        while way:
            steps.append(way[:3])
            way = way[3]
        steps.reverse()
        gaps = 0 if first is None else last - first + 1 - distinct
        counts |= {"gaps": gaps, "blank": faults[BLANK], "duplicate": faults[DUPLICATE], "truncated": faults[TRUNCATED], "cost": cost}
        names = dict(zip(("sections", "entries", "edits"), map(list, zip(*steps))))
        yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, **counts, "audit": audit, **names}], REPAIR)


def repair(spark: SparkSession, turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair the conversations in ``turns``: columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row for each conversation and the repaired turns. A conversation's row has ``conv_id``; ``gaps``, the
    turn numbers missing between its first and last; how many turns are ``blank``, ``duplicate`` (role and text as in
    an earlier turn) or ``truncated`` (no end of sentence), each turn under the first that fits; ``illegal``, the
    neighbours that may not follow each other; the ``cost`` of the repair and its edits, ``audit``. Repaired turns have
    ``conv_id``, ``role`` and ``text``, in the order of ``section`` and ``place``.

    Turns come in the order of ``turn``, those without a number first, equal ones by role and text. A null role or
    text counts as empty. Turns without a ``conv_id`` belong to no conversation and are left out. Other columns don't
    matter; an empty table gives empty results.
    """
    folder = run_dir(spark, "conversations")
    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    number = F.struct("turn")  # in a struct, a null comes before all numbers
    rows = rows.withColumns({"digest": F.sha2("text", 256), "number": number})
    again = rows.groupBy("conv_id", "role", "digest").agg(F.min("number").alias("earliest"), F.max("number").alias("latest"))
    # Rebalanced, so that adaptive execution can split the join where one conversation has most turns.
    again = again.filter("earliest < latest").drop("latest").hint("rebalance")
    order = ["conv_id", "turn", "role", "text"]
    marked = rows.join(again, ["conv_id", "role", "digest"], "left").select(
        *order, F.coalesce(F.col("number") > F.col("earliest"), F.lit(False)).alias("repeated")
    )
    sorted_rows = marked.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_rows.mapInArrow(cut_sections, SECTION_DDL).write.parquet(f"{folder}/sections")
    sections = spark.read.schema(SECTION_DDL).parquet(f"{folder}/sections")

    ends = {"first_role": F.col("roles")[0], "last_role": F.element_at("roles", -1)}
    results = sections.withColumns(ends).drop("roles", "texts").repartition("conv_id")
    chained = results.sortWithinPartitions("conv_id", "section").mapInArrow(chain_sections, REPAIR_DDL)
    chained.write.parquet(f"{folder}/repairs")
    repairs = spark.read.schema(REPAIR_DDL).parquet(f"{folder}/repairs")

    steps = repairs.select(F.inline(F.arrays_zip(F.col("sections").alias("section"), F.col("entries").alias("entry"), "edits")))
    edited = F.udf(apply_edits, "array<struct<role string, text string>>", useArrow=True)
    repaired = sections.join(steps, "section").select(
        "conv_id", "section", F.posexplode(edited("roles", "texts", "edits", "entry")).alias("place", "turn")
    )
    return repairs.select("conv_id", *COUNTS, "audit"), repaired.select("conv_id", "section", "place", "turn.*")
