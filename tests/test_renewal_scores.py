"""Renewal probabilities: better than a constant, and blind to what happens later."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from policyflow import queries
from policyflow.plans.renewal_scores import score_upcoming_renewals


def log_loss(pairs):
    limited = [(y, min(max(p, 0.001), 0.999)) for y, p in pairs]
    return -sum(math.log(p if y else 1 - p) for y, p in limited) / len(limited)


def test_probabilities_beat_the_trained_share(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    scores = {r["row_id"]: r for r in queries.score_upcoming_renewals(spark, folder).collect()}
    terms = queries.read_table(spark, folder, "policy_terms").select("row_id", "policy_end_date")
    flags = queries.renewal_status(spark, folder).join(terms, "row_id").where("policy_end_date is not null").collect()
    trained = [r["renewed_flag"] == 1 for r in flags if r["policy_end_date"] < dt.datetime(2023, 7, 1)]
    holdout = {r["row_id"]: int(r["renewed_flag"] == 1) for r in flags
               if dt.datetime(2023, 7, 1) <= r["policy_end_date"] <= dt.datetime(2024, 6, 30)}
    assert {i: r["renewed"] for i, r in scores.items() if r["role"] == "holdout"} == holdout
    upcoming = {r["row_id"] for r in queries.upcoming_renewals(spark, folder).collect()}
    assert {i for i, r in scores.items() if r["role"] == "upcoming" and r["renewed"] is None} == upcoming
    assert len(scores) == len(holdout) + len(upcoming)
    assert all(0 <= r["renewal_probability"] <= 1 for r in scores.values())
    share = sum(trained) / len(trained)
    judged = [(y, scores[i]["renewal_probability"]) for i, y in holdout.items()]
    assert log_loss(judged) < log_loss((y, share) for y, _ in judged) - 0.01
    assert abs(sum(p - y for y, p in judged)) / len(judged) < 0.05


def test_later_terms_change_no_score(spark, data_dir):
    terms = queries.read_table(spark, f"{data_dir}/sf0.01", "policy_terms")
    known = dt.datetime(2024, 1, 1)
    ended = [r["row_id"] for r in terms.where(F.col("policy_end_date") <= F.lit(known).cast("timestamp_ntz")).collect()]
    then = terms.where(F.col("policy_start_date").isNull() | (F.col("policy_start_date") <= F.lit(known).cast("timestamp_ntz")))
    with_later, without = ({r["row_id"]: r["renewal_probability"] for r in score_upcoming_renewals(t).collect()} for t in (terms, then))
    compared = [i for i in ended if i in with_later]
    assert len(compared) > 100
    assert {i: with_later[i] for i in compared} == pytest.approx({i: without[i] for i in compared}, abs=1e-6)


@pytest.mark.parametrize("known", [0, 3])
def test_tables_with_little_to_learn_from(spark, known):
    schema = ("row_id long, corrected_chassis_no string, corrected_name string, policy_no string, policy_start_date timestamp_ntz, "
              "policy_end_date timestamp_ntz, cleaned_new_branch_name string, cleaned_veh_reg_no string")
    rows = [(i, f"c{i}_e", None, None, None, dt.datetime(2022, 1, 1 + i), None, None) for i in range(known)]
    rows.append((9, "c_e", "ann", "1", dt.datetime(2023, 6, 1), dt.datetime(2024, 6, 1), "north", "ka1"))
    result = score_upcoming_renewals(spark.createDataFrame(rows, schema)).collect()
    assert [(r["row_id"], r["role"], r["renewed"]) for r in result] == [(9, "holdout", 0)]
    assert 0 <= result[0]["renewal_probability"] <= 0.5
