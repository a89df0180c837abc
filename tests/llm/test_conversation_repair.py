"""Conversation repair against an exhaustive search over edit sequences."""

import hashlib
import random
import re
from functools import lru_cache

import pytest

from policyflow.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
SPACE = " \t\n\x0b\x0c\r"


def best_by_brute_force(turns, costs):
    """Least (cost, audit, edits) of all edit sequences with at most eight insertions, by plain recursion."""

    @lru_cache(maxsize=None)
    def rest(at, done, inserts):
        options = []
        if not re.fullmatch("(s?(ua)*u?)?", done):
            return None
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", done):
            options.append((0, "", ()))
        if inserts:
            for role in "ua":
                cost, audit, edits = rest(at, done + role, inserts - 1) or (None,) * 3
                if cost is not None:
                    options.append((cost + costs.insert, "I" + audit, ("I" + role, *edits)))
        if at < len(turns):
            initial, fault = turns[at]
            steps = [("D", costs.delete, "")]
            if fault not in (repair.BLANK, repair.DUPLICATE):
                extra = costs.truncated if fault == repair.TRUNCATED else 0
                steps += [("K", extra, initial), ("Ru", extra + costs.rerole, "u"), ("Ra", extra + costs.rerole, "a")]
            for edit, price, role in steps:
                found = rest(at + 1, done + role, inserts)
                if found:
                    options.append((found[0] + price, edit[0] + found[1], (edit, *found[2])))
        return min(options, default=None)

    return rest(0, "", 8)


@pytest.mark.parametrize("costs", [repair.Costs(), repair.Costs(3, 4, 1, 0), repair.Costs(1, 9, 2, 3), repair.Costs(2, 2, 2, 2)])
def test_cheapest_repair_equals_brute_force(costs):
    draw = random.Random(5)
    for _ in range(250):
        turns = [(draw.choice("ssuuuaaa "), draw.choice([0, 0, 0, 1, 2, 3])) for _ in range(draw.randrange(6))]
        cost, audit, edits = best_by_brute_force(tuple(turns), costs)
        assert repair.cheapest_repair(turns, costs) == (cost, list(edits)), turns
        assert audit == "".join(e[0] for e in edits)


def test_search_grows_with_the_length_only():
    draw = random.Random(6)
    turns = [(draw.choice("sua "), draw.choice([0, 0, 1, 2, 3])) for _ in range(100_000)]
    cost, edits = repair.cheapest_repair(turns)
    assert len(edits) == 100_000
    assert repair.lower_bounds(turns, repair.Costs())[0][repair.START] <= cost


def expected(rows):
    """Report and digest per conversation, turn by turn in plain Python."""
    result = {}
    for conv_id in {r[0] for r in rows}:
        mine = [(turn, role or "", text or "") for c, turn, role, text, _ in rows if c == conv_id]
        mine.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        seen, turns = set(), []
        for _, role, text in mine:
            end = text.rstrip(SPACE)[-1:]
            fault = 1 if not end else 2 if (role, text) in seen else 0 if end in ".!?" else 3
            seen.add((role, text))
            turns.append((role[0] if role[:1] in set("sua") else " ", fault))
        cost, audit, edits = best_by_brute_force(tuple(turns), repair.Costs())
        rest, lines = iter(mine), []
        for edit in edits:
            _, role, text = ("", "", "") if edit[0] == "I" else next(rest)
            if edit != "D":
                lines.append({"u": "user", "a": "assistant"}.get(edit[1:], role) + ":" + text)
        numbers = {turn for turn, _, _ in mine if turn is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        faults = [f for _, f in turns]
        illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None
        result[conv_id] = (gaps, faults.count(1), faults.count(2), faults.count(3), illegal, cost, audit, digest)
    return result


def repaired(conversations):
    report, turns = repair.repair_conversations(conversations)
    digests = {r["conv_id"]: r["sha256"] for r in repair.conversation_digests(turns).collect()}
    return {r[0]: (*r[1:], digests.get(r[0])) for r in report.collect()}


@pytest.mark.parametrize("partitions", [2, 60])
def test_reports_and_texts_equal_brute_force(spark, partitions):
    # Invented chat turns with every fault, odd roles, shared and missing turn numbers.
    draw = random.Random(7)
    texts = ["Yes.", "No!", "Why?", "well", "", " \n", "So it is. ", None, "ends: é"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    rows = [(draw.choice([*range(30), None]), draw.choice([*range(12), None]), draw.choice(roles), draw.choice(texts), "x") for _ in range(200)]
    rows += [(99, None, "user", "Hello.", "x")] * 2 + [(98, 5, "assistant", "", "x")]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert repaired(spark.createDataFrame(rows, SCHEMA).repartition(3)) == expected(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_one_long_conversation_spreads_over_ranges(spark):
    # An invented dialogue of 30,000 turns, sound but for one missing answer.
    roles = ["user", "assistant"]
    rows = [(1, i, roles[i % 2], f"Turn {i}.", "x") for i in range(30_000) if i != 9_999]
    found = repaired(spark.createDataFrame(rows, SCHEMA))
    lines = [f"{roles[i % 2]}:Turn {i}." for i in range(30_000) if i not in (9_998, 9_999)]
    audit = "K" * 9_998 + "D" + "K" * 20_000
    assert found == {1: (1, 0, 0, 0, 1, 2, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())}


def test_empty_table_gives_no_rows(spark):
    report, turns = repair.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.collect() == [] and turns.collect() == [] and repair.conversation_digests(turns).collect() == []
