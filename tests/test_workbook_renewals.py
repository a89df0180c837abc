"""The whole chain from raw workbooks to renewal facts; the small workbooks are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from policyflow import queries
from policyflow.plans.workbook_renewals import PLACE, workbooks_to_renewals
from xlsx_builder import workbook

D = dt.datetime
WHEN = "2024-01-01 00:00:00"
HEADER = ["Policy No.", "Policy Start Date", "Policy End Date", "Insured Name", "Chassis No", "Engine No", "Veh Reg No", "Model", "Office Name", "Net Premium"]


def year(policy, first, premium, name="Asha Traders", chassis="CH-0001", engine="E1", reg="KA-05", model="swift"):
    return [policy, D(first, 1, 1), D(first + 1, 1, 1), name, chassis, engine, reg, model, "pune", premium]


def made_up_files():
    first = [year("'101", 2020, 10.0), year("102", 2021, 20.0, name="Asha Trader"), year("102", 2021, 25.0, chassis="CH-00"),
             year("10x", 2021, 20.0), year("103", 2021, 0.0), year("104", 2021, 5.0, chassis="--"), ["105", None, D(2021, 1, 1), *[None] * 6, 5.0]]
    second = [year("102", 2021, 25.0), year("106", 2020, 9.0), year("107", 2020, 9.0, "Ravi", "ZZ9", "Q", "new")]
    return [("/in/b.xlsx", workbook([("S", [HEADER, *second])])), ("/in/a.xlsx", workbook([("S", [HEADER, *first])])), ("/in/broken.xlsx", b"PK\x03\x04")]


def test_each_row_is_kept_or_logged_with_its_reason(spark, scratch):
    stored = [f"{scratch}/{name}" for name in ("terms", "dropped", "errors")]
    results = []
    for files in (made_up_files(), made_up_files()[::-1]):
        workbooks_to_renewals(spark.createDataFrame(files, "path string, content binary"), *stored, WHEN)
        results.append([sorted(map(tuple, spark.read.parquet(path).collect()), key=str) for path in stored])
    assert results[0] == results[1]
    terms, dropped, errors = map(spark.read.parquet, stored)
    facts = {r["policy_no"]: r for r in terms.collect()}
    # The first of two equal premiums stays; its truncated chassis is repaired, so it renews policy 101.
    assert {n: (r["source_path"], r["row_index"], r["corrected_chassis_no"], r["renewed_flag"], r["old_policy_no"], r["initial_policy_no"]) for n, r in facts.items()} == {
        "101": ("/in/a.xlsx", 1, "ch0001_e1", 1, None, "101"),
        "102": ("/in/a.xlsx", 3, "ch0001_e1", 0, "101", "101"),
        "107": ("/in/b.xlsx", 3, "zz9_q", 0, None, "107"),
    }
    assert facts["101"]["customer_id"] == facts["102"]["customer_id"] != facts["107"]["customer_id"]
    assert [facts[n]["new_customers"] for n in ("101", "102")] == ["Yes", "No"]
    assert {(r["source_path"], r["row_index"], r["raw_policy_no"], r["removal_reason"], r["pipeline_run_time"]) for r in dropped.collect()} == {
        ("/in/a.xlsx", 2, "102", "Duplicate policy, keeping highest premium", WHEN),
        ("/in/b.xlsx", 1, "102", "Duplicate policy, keeping highest premium", WHEN),
        ("/in/a.xlsx", 4, "10x", "Invalid policy_no", WHEN),
        ("/in/a.xlsx", 5, "103", "Invalid net_premium", WHEN),
        ("/in/a.xlsx", 6, "104", "chassis no is blank", WHEN),
        ("/in/a.xlsx", 7, "105", "Invalid policy_start_date/policy_end_date", WHEN),
        ("/in/b.xlsx", 2, "106", "Duplicate vehicle term", WHEN),
    }
    assert [r["source_path"] for r in errors.collect()] == ["/in/broken.xlsx"]
    # Without workbooks all tables are replaced by empty ones.
    workbooks_to_renewals(spark.createDataFrame([], "path string, content binary"), *stored, WHEN)
    assert [spark.read.parquet(path).count() for path in stored] == [0, 0, 0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_tables(spark, data_dir, scratch, folder):
    folder = f"{data_dir}/{folder}"
    terms = queries.workbooks_to_renewals(spark, folder, f"{scratch}/terms", f"{scratch}/dropped", f"{scratch}/errors")
    rows, dropped = terms.collect(), spark.read.parquet(f"{scratch}/dropped").collect()
    place = lambda r: tuple(r[c] for c in PLACE)
    staged = {place(r): r for r in queries.load_workbook_policies(spark, folder).collect()}
    assert Counter(map(place, [*rows, *dropped])) == Counter(staged.keys())
    assert len({r["policy_no"] for r in rows}) == len(rows) > 0
    # Of the rows of one policy, the one kept or merged away has the highest premium, and is the first with it.
    best: dict = {}
    for r in dropped:
        if r["removal_reason"] == "Duplicate policy, keeping highest premium":
            best.setdefault(r["policy_no"], []).append((-staged[place(r)]["net_premium"], place(r)))
    stay = {r["policy_no"]: (-staged[place(r)]["net_premium"], place(r)) for r in [*rows, *[r for r in dropped if "term" in r["removal_reason"]]]}
    assert all(stay[policy] < min(others) for policy, others in best.items())
    # Renewal flags and links, walked history by history.
    histories: dict = {}
    for r in sorted(rows, key=lambda r: (r["policy_start_date"], r["policy_end_date"], place(r))):
        histories.setdefault((r["corrected_chassis_no"], r["corrected_name"] or ""), []).append(r)
    for terms_of_one in histories.values():
        root = None
        for before, r, after in zip([None, *terms_of_one], terms_of_one, [*terms_of_one[1:], None]):
            linked = before is not None and 0 <= (r["policy_start_date"] - before["policy_end_date"]).days <= 5
            renewed = after is not None and 0 <= (after["policy_start_date"] - r["policy_end_date"]).days <= 5
            root = root if linked else r["policy_no"]
            flag = 1 if renewed else 2 if r["policy_end_date"] > D(2024, 6, 30) else 0
            assert (r["old_policy_no"], r["initial_policy_no"], r["renewed_flag"]) == (before["policy_no"] if linked else None, root, flag)
        assert len({r["customer_id"] for r in terms_of_one}) == 1
