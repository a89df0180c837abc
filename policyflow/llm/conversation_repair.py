"""Repair the structure of conversations at the least cost.

A sound conversation has an optional system turn and then user and assistant turns
in alternation, ending with the assistant.  Turns are kept, given another role,
deleted or inserted.  The cheapest series of edits is found by depth-first
branch and bound; a conversation is read as one letter a turn, so texts never
gather, however long it is.  Texts meet their edits by position afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyflow.operators.dedupe import mark_winners
from policyflow.session import materialize
from policyflow.shipping import ship_package

SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = [".", "!", "?"]
ORDER_CHARS = 64

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
INITIALS = "sua "
LEGAL = {"su", "ua", "au"}

# What a repaired conversation holds so far, and the role that may be added next.
START, SYSTEM, USER, ANSWERED = range(4)
WANTED = "uuau"
ADDED = (USER, USER, ANSWERED, USER)


class Costs(NamedTuple):
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def _kept(initial: str, state: int) -> int | None:
    """The state after a turn that keeps its role, if it may stand here."""
    if initial == "s":
        return SYSTEM if state == START else None
    return ADDED[state] if initial == WANTED[state] else None


def lower_bounds(turns: list[tuple[str, int]], costs: Costs) -> list[list[int]]:
    """For each turn and state, what the turns from here on cost at least.

    The bounds let a conversation end in any state, which the search does not.
    """
    bounds = [[0] * 4]
    for initial, fault in reversed(turns):
        after, extra = bounds[-1], costs.truncated * (fault == TRUNCATED)
        here = [costs.delete + x for x in after]
        if fault not in (BLANK, DUPLICATE):
            for state in range(4):
                stay = _kept(initial, state)
                best = costs.rerole + after[ADDED[state]] if stay is None else min(after[stay], costs.rerole + after[ADDED[state]])
                here[state] = min(here[state], extra + best)
        bounds.append([min(x, costs.insert + here[ADDED[state]]) for state, x in enumerate(here)])
    return bounds[::-1]


def cheapest_repair(turns: list[tuple[str, int]], costs: Costs = Costs()) -> tuple[int, list[str]]:
    """Cost and edits of the cheapest repair of ``turns``, given as (role initial, fault).

    Edits are ``D``, ``K``, ``Iu``, ``Ia``, ``Ru`` or ``Ra``; of equally cheap repairs the one whose
    first letters come first in ASCII order wins.  Branches are explored in that
    order, so a prefix that reaches a known place without being cheaper than the
    one before it can't win.  Two inserted turns complete any end that the bounds allow,
    which limits the search before the first repair is known and keeps its length in
    proportion to the conversation.
    """
    bounds, n = lower_bounds(turns, costs), len(turns)
    best: list[str] = []
    limit = bounds[0][START] + 2 * costs.insert + 1
    reached = [[limit] * 4 for _ in range(n + 1)]
    path: list[str] = []
    stack = [(0, START, 0, 0, "")]
    while stack:
        at, state, cost, depth, edit = stack.pop()
        if cost >= reached[at][state] or cost + bounds[at][state] >= limit:
            continue
        reached[at][state] = cost
        path[depth:] = [edit]
        if at == n and state in (START, ANSWERED):
            best, limit = path[1:], cost
            continue
        wanted, added = WANTED[state], ADDED[state]
        branches = [(at, added, cost + costs.insert, depth + 1, "I" + wanted)]
        if at < n:
            initial, fault = turns[at]
            branches.insert(0, (at + 1, state, cost + costs.delete, depth + 1, "D"))
            if fault not in (BLANK, DUPLICATE):
                paid = cost + costs.truncated * (fault == TRUNCATED)
                stay = _kept(initial, state)
                if stay is not None:
                    branches.append((at + 1, stay, paid, depth + 1, "K"))
                branches.append((at + 1, added, paid + costs.rerole, depth + 1, "R" + wanted))
        stack += [b for b in reversed(branches) if b[2] + bounds[b[0]][b[1]] < limit]
    return limit, best


@lru_cache(maxsize=1 << 12)
def _plan(codes: str) -> dict:
    """Counts, cost, audit and the edits that change a turn, as (turn, edits), of one conversation."""
    turns = [(INITIALS[int(c, 16) >> 2], int(c, 16) & 3) for c in codes]
    cost, edits = cheapest_repair(turns)
    changed: list[tuple[int, str]] = []
    at, piece = 0, ""
    for edit in edits:
        piece += edit
        if edit[0] != "I":
            if piece != "K":
                changed.append((at, piece))
            at, piece = at + 1, ""
    if piece:
        last = changed.pop()[1] if changed and changed[-1][0] == at - 1 else "K"
        changed.append((at - 1, last + piece))
    faults = [fault for _, fault in turns]
    pairs = (a + b for (a, _), (b, _) in zip(turns, turns[1:]))
    return {"blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE), "truncated": faults.count(TRUNCATED),
            "illegal": sum(pair not in LEGAL for pair in pairs), "cost": cost, "audit": "".join(e[0] for e in edits), "edits": changed}


_PLANS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "edits array<struct<position: long, edit: string>>")


def _gaps(parts: list[dict]) -> int:
    """Missing turn numbers; a number that two neighbouring parts share counts once."""
    parts = [p for p in parts if p["low"] is not None]
    if not parts:
        return 0
    shared = sum(a["high"] == b["low"] for a, b in zip(parts, parts[1:]))
    return parts[-1]["high"] - parts[0]["low"] + 1 - sum(p["turns"] for p in parts) + shared


def _plan_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                        ("audit", pa.string()), ("edits", pa.list_(pa.struct([("position", pa.int64()), ("edit", pa.string())])))])
    for batch in batches:
        rows = []
        for conv_id, parts in zip(batch["conv_id"].to_pylist(), batch["parts"].to_pylist()):
            plan = _plan("".join(p["codes"] for p in parts))
            places, part, begin = [], 0, 0
            for at, edit in plan["edits"]:
                while at - begin >= len(parts[part]["codes"]):
                    begin, part = begin + len(parts[part]["codes"]), part + 1
                places.append({"position": parts[part]["first"] + at - begin, "edit": edit})
            rows.append(plan | {"conv_id": conv_id, "gaps": _gaps(parts), "edits": places})
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _code(initial: Column, fault: Column) -> Column:
    """A turn as one hexadecimal digit: its role's initial and its fault."""
    role = F.when(initial == "s", 0).when(initial == "u", 4).when(initial == "a", 8).otherwise(12)
    return F.lower(F.hex(role + fault))


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the report and the repaired turns of ``conversations`` (conv_id, turn, role, text).

    The report has one row per conversation: ``gaps`` in its turn numbers, its ``blank``,
    ``duplicate`` and ``truncated`` turns (the first of these that holds), ``illegal`` neighbours
    among its roles, and the ``cost`` and ``audit`` of the repair.  A turn is truncated if its
    text does not end with ``.``, ``!`` or ``?``.  Blank turns and repetitions of an earlier role and
    text must go.  The repaired turns are (conv_id, position, step, role, text); ``position``
    and ``step`` give their order.  A conversation that keeps nothing has none.

    Turns are ordered by number, nulls first; those that share one by role, then
    by the beginning of their text, then by a digest of it.  Null roles and texts count
    as empty.  Rows without a conversation form one together.  Other columns are ignored,
    and an empty table gives no rows.
    """
    ship_package(conversations.sparkSession)
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    end = F.substring(F.rtrim(text, F.lit(SPACE)), -1, 1)
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
        F.when(end == "", BLANK).when(end.isin(SENTENCE_ENDS), SOUND).otherwise(TRUNCATED).alias("fault"),
        F.unhex(F.sha2(F.to_json(F.struct(role.alias("r"), text.alias("t"))), 256)).alias("digest"),
    )
    # The order also deals a single long conversation to several ranges. Positions rise through all of them.
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", F.substring("text", 1, ORDER_CHARS), "digest"]
    turns = turns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("position", F.monotonically_increasing_id())
    turns = materialize(turns, "ordered-turns")

    firsts = turns.groupBy("conv_id", "digest").agg(F.min("position").alias("position"))
    judged = mark_winners(turns.select("conv_id", "turn", "role", "fault", "position"), firsts, "is_first", "position")
    fault = F.when((F.col("fault") == BLANK) | F.col("is_first"), F.col("fault")).otherwise(DUPLICATE)
    judged = judged.withColumn("code", _code(F.substring("role", 1, 1), fault))
    codes = F.array_sort(F.collect_list(F.struct("position", "code"))).getField("code")
    parts = judged.groupBy("conv_id", F.shiftright("position", 33).alias("part")).agg(
        F.min("position").alias("first"), F.array_join(codes, "").alias("codes"), F.min("turn").alias("low"), F.max("turn").alias("high"),
        F.size(F.collect_set("turn")).alias("turns"))
    parts = parts.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("part", "first", "codes", "low", "high", "turns"))).alias("parts"))
    plans = materialize(parts.mapInArrow(_plan_all, _PLANS), "repair-plans")

    edits = plans.select(F.inline("edits"))
    steps = F.regexp_extract_all(F.coalesce("edit", F.lit("K")), F.lit("[DK]|[IR][ua]"), F.lit(0))
    steps = turns.select("conv_id", "position", "role", "text").join(edits, "position", "left").select(
        "conv_id", "position", "role", "text", F.posexplode(steps).alias("step", "edit")).where("edit <> 'D'")
    new_role = F.when(F.col("edit").endswith("u"), "user").when(F.col("edit").endswith("a"), "assistant").otherwise(F.col("role"))
    repaired = steps.select("conv_id", "position", "step", new_role.alias("role"),
                            F.when(F.col("edit").startswith("I"), "").otherwise(F.col("text")).alias("text"))
    return plans.drop("edits"), repaired


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, which arrive in order; no more than a batch is held."""
    current, hasher = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"conv_id": pa.array([current], pa.int64()), "sha256": [hasher.hexdigest()]})

    for batch in batches:
        for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
            if hasher is None or conv_id != current:
                if hasher is not None:
                    yield done()
                current, hasher = conv_id, hashlib.sha256()
            else:
                hasher.update(b"\n")
            hasher.update(line.encode())
    if hasher is not None:
        yield done()


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of the ``role:text`` lines of repaired conversations that keep a turn."""
    ship_package(turns.sparkSession)
    lines = turns.select("conv_id", "position", "step", F.concat_ws(":", "role", "text").alias("line"))
    lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "position", "step")
    return lines.select("conv_id", "line").mapInArrow(_digest_runs, "conv_id long, sha256 string")
