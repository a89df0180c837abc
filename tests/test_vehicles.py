"""Vehicles found across both feeds, against a union-find over all rows in plain Python."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from policyflow import queries
from policyflow.operators.components import connected_components
from policyflow.plans import vehicles

NAMES = {"base": ["chassis_no", "engine_no", "veh_reg_no"], "pr": ["chassis_number", "engine_number", "reg_no"]}


def clean(text):
    return None if text is None else re.sub("[^a-z0-9]", "", re.sub("[^A-Za-z0-9]", "", str(text)).lower())


def brute_force(feeds):
    """{(feed, row_id): (feed and row_id of the vehicle's first row, rows)}."""
    root, owner = {}, {}

    def find(node):
        while root[node] != node:
            root[node] = node = root[root[node]]
        return node

    for feed, rows in feeds.items():
        for row in rows:
            node = (feed, row["row_id"])
            root[node] = node
            for kind, name in enumerate(NAMES[feed]):
                value = clean(row[name])
                if value and not (kind == 2 and value == "new"):
                    a, b = find(node), find(owner.setdefault((kind, value), node))
                    root[max(a, b)] = min(a, b)
    sizes = Counter(find(node) for node in root)
    return {node: (*find(node), sizes[find(node)]) for node in root}


def found(result):
    return {(r["feed"], r["row_id"]): (r["vehicle_feed"], r["vehicle_row_id"], r["vehicle_rows"]) for r in result.collect()}


def feed_rows(spark, folder):
    return {feed: queries.read_table(spark, folder, f"{feed}_feed").collect() for feed in NAMES}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vehicles_of_whole_feeds(spark, data_dir, folder):
    folder = f"{data_dir}/{folder}"
    assert found(queries.resolve_vehicles(spark, folder)) == brute_force(feed_rows(spark, folder))


def made_up_feeds(spark, base, pr):
    schema = ", ".join(f"{c} string" for c in ("insured_name", "policy_start_date", "policy_end_date"))
    return [spark.createDataFrame(rows, f"row_id long, {', '.join(f'{c} string' for c in NAMES[feed])}, {model} string, {number} string, {schema}")
            for feed, rows, model, number in (("base", base, "model", "policy_no"), ("pr", pr, "model_name", "policy_number"))]


BASE = [
    (7, "C-1", "E1", None, "Aro", "'11", "Ann", "2020-01-01", "2021-01-01"),
    (3, None, "e 1", "KA 1", "Aro VX", "12", "Bob", "2022-01-01", "bad"),
    (4, "", "--", "NEW", "Bex", "13", "Cy", None, None),
    (5, "zz", None, "new", None, None, "", "2020-01-01", "2020-06-01"),
]
PR = [(3, None, None, "ka1", "aro zx", "11", "Dee", "2022-01-01", "2023-01-01"), (9, "c1x", None, "New", None, "x", None, None, None)]


def test_damaged_numbers_link_through_other_rows(spark):
    result = found(vehicles.resolve_vehicles(*made_up_feeds(spark, BASE, PR)))
    assert result == {
        ("base", 7): ("base", 3, 3), ("base", 3): ("base", 3, 3), ("pr", 3): ("base", 3, 3),
        ("base", 4): ("base", 4, 1), ("base", 5): ("base", 5, 1), ("pr", 9): ("pr", 9, 1),
    }


def test_long_chains_and_a_number_in_most_rows(spark):
    chain = [(i, f"c{i // 2}", f"e{(i + 1) // 2}", None, None, None, None, None, None) for i in range(300)]
    common = [(1000 + i, None, "same", f"r{i}", None, None, None, None, None) for i in range(500)]
    feeds = made_up_feeds(spark, chain + common, [(1, None, None, "r77", None, None, None, None, None)])
    result = found(vehicles.resolve_vehicles(*feeds))
    assert {result["base", i] for i in range(300)} == {("base", 0, 300)}
    assert {v for k, v in result.items() if k not in {("base", i) for i in range(300)}} == {("base", 1000, 501)}


def test_graph_without_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
    assert connected_components(spark.createDataFrame([(1, 1)], "a long, b long")).collect() == []


def parsed(text):
    """A date in one of the three accepted layouts, else None."""
    text = str(text or "").strip()
    for layout, length in (("%Y-%m-%d", 10), ("%Y-%m-%d %H:%M:%S", 19), ("%m/%d/%Y", 10)):
        try:
            if len(text) == length:
                return dt.datetime.strptime(text, layout)
        except ValueError:
            pass
    return None


def brute_force_register(feeds):
    """The register, vehicle by vehicle in plain Python."""
    owner, groups, result = brute_force(feeds), defaultdict(list), {}
    for feed in ("base", "pr"):
        for row in sorted(feeds[feed], key=lambda r: r["row_id"]):
            groups[owner[feed, row["row_id"]][:2]].append((feed, row))
    for vehicle, rows in groups.items():
        columns = [[clean(row[NAMES[feed][kind]]) for feed, row in rows] for kind in range(3)]
        columns[2] = [None if reg == "new" else reg for reg in columns[2]]
        columns.append([clean(row["model" if feed == "base" else "model_name"]) for feed, row in rows])
        fullest = [max((v for v in column if v), key=len, default=None) for column in columns]
        if not any(fullest[:3]):
            continue
        numbers = [re.sub("^'+", "", re.sub(r"\s", "", row["policy_no" if feed == "base" else "policy_number"] or "")) for feed, row in rows]
        numbers = [n if re.fullmatch("[0-9]+", n) else None for n in numbers]
        starts = [parsed(row["policy_start_date"]) for _, row in rows]
        ends = [parsed(row["policy_end_date"]) for _, row in rows]
        latest = max((s for s in starts if s), default=None)
        last = starts.index(latest) if latest else None
        result[vehicle] = (*fullest, len(set(numbers) - {None}), min((s for s in starts if s), default=None), max((e for e in ends if e), default=None),
                           clean(rows[last][1]["insured_name"]) if latest else None, numbers[last] if latest else None)
    return result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_register_of_whole_feeds(spark, data_dir, folder):
    folder = f"{data_dir}/{folder}"
    register = {tuple(r)[:2]: tuple(r)[2:] for r in queries.vehicle_register(spark, folder).collect()}
    assert register == brute_force_register(feed_rows(spark, folder))


def test_register_is_replaced(spark, scratch):
    feeds = made_up_feeds(spark, BASE, PR)
    vehicles.write_vehicle_register(*feeds, f"{scratch}/register")
    vehicles.write_vehicle_register(feeds[0], feeds[1].limit(0), f"{scratch}/register")
    stored = {r["vehicle_row_id"]: (r["chassis_no"], r["veh_reg_no"], r["last_owner"]) for r in spark.read.parquet(f"{scratch}/register").collect()}
    assert stored == {3: ("c1", "ka1", "bob"), 5: ("zz", None, "")}
