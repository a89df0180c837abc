"""One feed from workbooks whose sheets differ; the files are made up."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from policyflow import queries
from policyflow.plans.workbook_policies import RESULT, load_workbook_policies
from xlsx_builder import workbook

D = dt.datetime
ALIASES = {
    "policy_no": ["policy_no", "policy_no.", "policy_number"], "insured_name": ["insured_name"], "chassis_no": ["chassis_no", "chassis_number"],
    "engine_no": ["engine_no", "engine_number", "enginenumber"], "veh_reg_no": ["veh_reg_no", "reg_no"], "model": ["model", "model_name"],
    "new_branch_name_2": ["new_branch_name_2", "location", "office_name"], "policy_start_date": ["policy_start_date"],
    "policy_end_date": ["policy_end_date"], "net_premium": ["net_premium"],
}


def made_up_files():
    first = workbook([
        ("24", [
            ["Policy  No.", "POLICY NO", "Policy Start Date", "Net  Premium", "Location", "Office Name", "Other"],
            ["a1", None, D(2021, 2, 3), 12.5, None, "pune", None],
            [("raw", "np.int64(200000000000)"), "own", "03/02/2021", " -7.25 ", "north", "pune", None],
            [None] * 7,
            [None, None, "TBD", "1,200", None, None, None],
            [None, None, None, None, None, None, "only this"],
        ]),
        ("No numbers", [["Insured Name"], ["ann"]]),
    ])
    second = workbook([("S", [["Engine Number", "policy number", "enginenumber"], [7.5, 11, "e2"], [None, 11, "e2"], [None, 11, "e2"]])])
    return [("/in/b.xlsx", first), ("/in/a.xlsx", second), ("/in/broken.xlsx", b"PK\x03\x04")]


EXPECTED = {
    ("/in/b.xlsx", "24", 1): {"policy_no": "a1", "policy_start_date": D(2021, 2, 3), "net_premium": 12.5, "new_branch_name_2": "pune"},
    ("/in/b.xlsx", "24", 2): {"policy_no": "own", "policy_start_date": D(2021, 3, 2), "net_premium": -7.25, "new_branch_name_2": "north"},
    ("/in/b.xlsx", "24", 4): {}, ("/in/b.xlsx", "24", 5): {},
    ("/in/a.xlsx", "S", 1): {"policy_no": "11", "engine_no": "7.5"},
    ("/in/a.xlsx", "S", 2): {"policy_no": "11", "engine_no": "e2"}, ("/in/a.xlsx", "S", 3): {"policy_no": "11", "engine_no": "e2"},
}


def as_facts(rows):
    return {(r["source_path"], r["sheet_name"], r["row_index"]): {c: r[c] for c in RESULT if r[c] is not None} for r in rows}


def test_columns_of_different_sheets_meet_in_one_feed(spark, scratch):
    # "03/02/2021" is a US date. Order of files doesn't matter, and a rerun replaces the feed.
    for files in (made_up_files(), made_up_files()[::-1]):
        frame = spark.createDataFrame(files, "path string, content binary")
        load_workbook_policies(frame, f"{scratch}/feed", f"{scratch}/errors")
        rows = spark.read.parquet(f"{scratch}/feed").collect()
        assert as_facts(rows) == EXPECTED and len(rows) == len(EXPECTED)
        assert [r["source_path"] for r in spark.read.parquet(f"{scratch}/errors").collect()] == ["/in/broken.xlsx"]


def parse_date(text):
    for layout, pattern in (("%Y-%m-%d", r"\d{4}-\d\d-\d\d"), ("%Y-%m-%d %H:%M:%S", r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"), ("%m/%d/%Y", r"\d\d/\d\d/\d{4}")):
        if re.fullmatch(pattern, text.strip()):
            try:
                return D.strptime(text.strip(), layout)
            except ValueError:
                return None
    return None
