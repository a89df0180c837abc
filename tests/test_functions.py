"""Worked cases of the column functions and the similarity score."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import functions as F

from policyflow.functions.dates import elapsed_days, parse_month_label, parse_policy_timestamp, tenure_years, whole_months
from policyflow.functions.text import amount_is_valid, clean_policy_number, clean_text, parse_amount


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text(spark):
    assert one_column(spark, ["MH-12 ab/é 34", "--", None], clean_text) == ["mh12ab34", "", None]


def test_clean_text_drops_all_but_ascii_letters_and_digits_by_one_class(spark):
    characters = [chr(i) for i in [*range(1, 0x600), 0x2160, 0xFF11, 0xFF21, 0x1D400]]
    assert one_column(spark, characters, clean_text) == [c.lower() if c.isascii() and c.isalnum() else "" for c in characters]
    assert "[^" not in str(clean_text("name"))


def test_clean_policy_number(spark):
    got = one_column(spark, ["''007", "12A", "123.0", "' 12", "", "\t100 200 ", None], clean_policy_number)
    assert got == ["007", None, None, "12", None, "100200", None]


def test_premium_rules(spark):
    values = ["12.5", "0", "-1", "1,200", "12d", "NaN", None, " 7 ", "n/a"]
    assert one_column(spark, values, amount_is_valid) == [True, False, False, False, False, False, False, True, False]
    assert one_column(spark, ["1234.56", "1,234.56", "-3"], parse_amount) == [1234.56, None, -3.0]


def test_policy_dates(spark):
    values = ["2021-04-05", "2021-04-05 23:59:00", "04/05/2021", "31/31/2021", "0000-00-00", "TBD", "N.A.", "", None,
              " 2021-02-29", "2024-02-29"]
    got = one_column(spark, values, parse_policy_timestamp)
    assert got == [
        dt.datetime(2021, 4, 5), dt.datetime(2021, 4, 5, 23, 59), dt.datetime(2021, 4, 5),
        None, None, None, None, None, None, None, dt.datetime(2024, 2, 29),
    ]


def test_duration_in_whole_months(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2021, 1, 1), dt.datetime(2021, 1, 1) + dt.timedelta(days=d)) for d in (329, 330)]
        + [(dt.datetime(2021, 1, 2), dt.datetime(2021, 1, 1, 23))],
        "s timestamp_ntz, e timestamp_ntz",
    )
    rows = df.select(elapsed_days("s", "e").alias("d")).select("d", whole_months("d").alias("m")).collect()
    assert [(r.d, r.m) for r in rows] == [(329, 10), (330, 11), (-1, 0)]


def test_month_labels(spark):
    values = ["Apr'21", "Apr 22", "2021-04-15", "Apr 70", "April 22", "unknown", " apr'21 ", "2021-13-01"]
    assert one_column(spark, values, parse_month_label) == [
        "2021-04-01", "2022-04-01", "2021-04-15", "1970-04-01", None, None, "2021-04-01", None,
    ]


def test_tenure_years_round_half_even(spark):
    assert one_column(spark, [6, 11, 18, 30], tenure_years, "int") == [0.0, 1.0, 2.0, 2.0]


def test_null_token_cleaning(spark):
    from policyflow.operators.cleaning import add_identity_columns

    df = spark.createDataFrame([(None, "E1")], "chassis_no string, engine_no string")
    as_written = add_identity_columns(df, null_token="none").collect()[0]
    assert as_written.cleaned_chassis_no == "none" and as_written.chassis_engine_no == "none_e1"
    assert add_identity_columns(df).collect()[0].chassis_engine_no == "_e1"


def _lcs_table(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ch in a:
        cur = [0]
        for j, other in enumerate(b, start=1):
            cur.append(prev[j - 1] + 1 if ch == other else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]
