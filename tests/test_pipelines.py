"""End-to-end jobs: cleaning writes, merge and resolution, renewals and tenure."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import diff
from policyflow import queries
from policyflow.plans import base_feed, consolidate, pr_feed, renewal_tenure
from policyflow.plans.terms import renewal_counts_by_year
from policyflow.session import checkpoint_dir
from policyflow.sources import tables


def test_base_cleaning_job_replaces_both_outputs(spark, data_dir, scratch):
    feed = spark.read.parquet(f"{data_dir}/sf0.001/base_feed.parquet")
    counts = base_feed.run_base_cleaning(feed, f"{scratch}/kept", f"{scratch}/rejects", "2024-01-01 00:00:00")
    kept = spark.read.parquet(f"{scratch}/kept")
    rejects = spark.read.parquet(f"{scratch}/rejects")
    assert kept.count() + rejects.count() == feed.count() == sum(counts.values())
    assert rejects.select("pipeline_run_time").distinct().collect()[0][0] == "2024-01-01 00:00:00"
    base_feed.run_base_cleaning(feed.limit(0), f"{scratch}/kept", f"{scratch}/rejects", "2024-01-02 00:00:00")
    assert spark.read.parquet(f"{scratch}/rejects").count() == 0


def test_pr_cleaning_job(spark, data_dir, scratch):
    feed = spark.read.parquet(f"{data_dir}/sf0.001/pr_feed.parquet")
    pr_feed.run_pr_cleaning(feed, f"{scratch}/kept", f"{scratch}/rejects", "2024-01-01 00:00:00")
    kept = spark.read.parquet(f"{scratch}/kept")
    assert kept.count() + spark.read.parquet(f"{scratch}/rejects").count() == feed.count()
    assert dict(kept.dtypes)["policy_no"] == "string"


def test_merge_and_renewals_chain(spark, data_dir, scratch):
    base = base_feed.tag_base_feed(spark.read.parquet(f"{data_dir}/sf0.01/base_feed.parquet"))
    pr = pr_feed.tag_pr_feed(spark.read.parquet(f"{data_dir}/sf0.01/pr_feed.parquet"))
    base_kept = base.filter(F.col("removal_reason").isNull()).drop("removal_reason")
    pr_kept = pr.filter(F.col("removal_reason").isNull()).drop("removal_reason")
    kept, rejected = consolidate.consolidate_policies(base_kept, pr_kept)
    tables.write_table(kept, f"{scratch}/terms")
    terms = spark.read.parquet(f"{scratch}/terms")
    assert terms.count() + rejected.count() == base_kept.count() + pr_kept.count()
    assert terms.groupBy("chassis_key").count().filter("count > 1").isEmpty()
    assert terms.groupBy("policy_key").count().filter("count > 1").isEmpty()
    reasons = {r[0] for r in rejected.select("removal_reason").distinct().collect()}
    assert reasons <= {"chassis no is blank", "Duplicate vehicle term", "Duplicate policy term"}
    facts = renewal_tenure.renewals_and_tenure(terms)
    assert facts.count() == terms.count()
    for column in ["customer_id", "renewed_flag", "initial_policy_no", "customer_tenure", "New Customers"]:
        assert column in facts.columns
    assert renewal_tenure.write_renewals_and_tenure(terms.limit(0), f"{scratch}/facts") is False


def test_tables_by_name_path_and_type(spark, scratch):
    name = f"stage_{abs(hash(scratch))}.terms"
    rows = spark.createDataFrame([(1, "07"), (2, None)], "id long, policy_no string")
    for target in (name, f"{scratch}/terms"):
        tables.write_table(rows, target)
        tables.write_table(rows.where("id = 1"), target, column_types={"policy_no": "int", "absent": "int"})
        stored = tables.read_table(spark, target)
        assert (stored.dtypes, stored.collect()) == ([("id", "bigint"), ("policy_no", "int")], [(1, 7)])
    spark.sql(f"DROP SCHEMA {name.split('.')[0]} CASCADE")


# Made-up terms: (row id, registration, model, chassis, engine, owner, policy number, start).
MERGE_COLUMNS = (
    "row_id long, cleaned_veh_reg_no string, cleaned_model string, cleaned_chassis_no string, "
    "cleaned_engine_no string, cleaned_insured_name string, policy_no string, month string, "
    "policy_start_date timestamp_ntz, policy_end_date timestamp_ntz"
)


def merge_row(row_id, reg, model, chassis, engine, owner, policy_no, year):
    end = dt.datetime(9999, 12, 31) if year == 2023 else dt.datetime(year + 1, 1, 1)
    return row_id, reg, model, chassis, engine, owner, policy_no, "Apr 21", dt.datetime(year, 1, 1), end


def merge_inputs(spark):
    far = 1 << 40
    base = [
        merge_row(far + 7, "ka05", "swift", "chassis0001", "eng1", "asha traders", "1", 2020),
        merge_row(8, "ka05", "swiftvx", "chassis00", "engine01", "asha trader", "2", 2021),
        merge_row(9, "new", "swift", "other", "e9", "ravi", "3", 2020),
        merge_row(10, None, None, "", "e9", "ravi", "4", 2020),
    ]
    pr = [
        merge_row(7, "ka05", "swift", "chassis0001", "engine01", "asha traders", "1", 2020),
        merge_row(far + 8, "new", "swiftvx", "another", None, "mina", "5", 2023),
    ]
    return spark.createDataFrame(base, MERGE_COLUMNS), spark.createDataFrame(pr, MERGE_COLUMNS)


def test_merge_repairs_identifiers_and_logs_dropped_rows(spark, scratch):
    base, pr = merge_inputs(spark)
    before = set(os.listdir(checkpoint_dir(spark).removeprefix("file:")))
    consolidate.write_consolidated_terms(base, pr, f"{scratch}/terms", f"{scratch}/dropped", "2024-01-01 00:00:00")
    assert set(os.listdir(checkpoint_dir(spark).removeprefix("file:"))) == before
    kept = {r.policy_no: r for r in spark.read.parquet(f"{scratch}/terms").collect()}
    assert {n: (r.cleaned_model, r.cleaned_chassis_engine_no, r.corrected_name) for n, r in kept.items()} == {
        "1": ("swiftvx", "chassis0001_engine01", "asha traders"),
        "2": ("swiftvx", "chassis0001_engine01", "asha traders"),
        "3": ("swift", "other_e9", "ravi"),
        "5": ("swiftvx", "another_", "mina"),
    }
    # Of two equal terms the base feed's stays, however large its row id is.
    assert kept["1"].feed_row_id == (1 << 40) + 7
    dropped = spark.read.parquet(f"{scratch}/dropped").collect()
    assert {(r.policy_no, r.feed_row_id, r.removal_reason, r.pipeline_run_time) for r in dropped} == {
        ("4", 10, "chassis no is blank", "2024-01-01 00:00:00"),
        ("1", 7, "Duplicate vehicle term", "2024-01-01 00:00:00"),
    }


def test_stored_terms_and_log_hold_every_row_once(spark, data_dir, scratch):
    folder, stored = f"{data_dir}/sf0.01", (f"{scratch}/terms", f"{scratch}/dropped")
    counts = {r["outcome"]: r["rows"] for r in queries.load_merged_terms(spark, folder, *stored).collect()}
    assert list(counts) == ["Merged", "chassis no is blank", "Duplicate vehicle term", "Duplicate policy term"]
    kept, dropped = map(spark.read.parquet, stored)
    assert counts.pop("Merged") == kept.count()
    logged = {r["removal_reason"]: r["count"] for r in dropped.groupBy("removal_reason").count().collect()}
    assert {reason: n for reason, n in counts.items() if n} == logged
    rows = kept.select("file_source", "feed_row_id").unionAll(dropped.select("file_source", "feed_row_id"))
    cleaned = {"finalwith_2024_base": queries.clean_base_feed(spark, folder), "processed_pr_24": queries.clean_pr_feed(spark, folder)}
    inputs = [(source, r["row_id"]) for source, feed in cleaned.items() for r in feed.where("removal_reason is null").collect()]
    assert sorted(map(tuple, rows.collect())) == sorted(inputs)
    for key in ("corrected_chassis_no", "policy_no"):
        assert kept.groupBy(key, "policy_start_date", "policy_end_date").count().where("count > 1").isEmpty()
    # A rerun replaces both tables, also where nothing is dropped.
    base, _ = merge_inputs(spark)
    again = consolidate.load_merged_terms(base.limit(1), base.limit(0), *stored, "2024-01-01 00:00:00")
    assert [r["rows"] for r in again.collect()] == [1, 0, 0, 0]
    assert [spark.read.parquet(path).count() for path in stored] == [1, 0]


def test_merge_options(spark):
    base, pr = merge_inputs(spark)
    kept, _ = consolidate.consolidate_policies(base, pr, repair=False, prefer="latest_month")
    keys = {r.policy_no: r.cleaned_chassis_engine_no for r in kept.collect()}
    assert keys["2"] == "chassis00_engine01" and keys["3"] == "other_e9"


def test_renewal_counts_write_only_their_columns(spark, data_dir):
    terms = spark.read.parquet(f"{data_dir}/sf0.001/policy_terms.parquet")
    folder = checkpoint_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    renewal_counts_by_year(terms)
    (written,) = set(os.listdir(folder)) - before
    assert set(spark.read.parquet(f"{folder}/{written}").columns) == {
        "row_id", "corrected_chassis_no", "corrected_name", "policy_start_date", "policy_end_date", "_owner", "_part",
    }


def test_wide_terms_are_not_shuffled_for_each_output(spark, data_dir):
    """Duplicates are found on keys, so that neither output deals the whole rows out again."""
    base = base_feed.tag_base_feed(spark.read.parquet(f"{data_dir}/sf0.001/base_feed.parquet")).drop("removal_reason")
    pr = pr_feed.tag_pr_feed(spark.read.parquet(f"{data_dir}/sf0.001/pr_feed.parquet")).drop("removal_reason")
    kept, _ = consolidate.consolidate_policies(base, pr)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


def test_merge_writes_terms_only_where_a_later_step_needs_them(spark):
    """Each correction is written once, and a corrected value only where it differs from the value it corrects."""
    folder = checkpoint_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    kept, _ = consolidate.consolidate_policies(*merge_inputs(spark))
    written = sorted(set(os.listdir(folder)) - before)
    assert [name.rpartition("-")[0] for name in written] == ["folded", "folded", "merged-terms", "resolved-terms"]
    stored = spark.read.parquet(f"{folder}/{written[-1]}")
    assert {"corrected_name", "corrected_chassis_no", "chassis_key", "policy_key"} <= set(kept.columns) - set(stored.columns)


def test_winners_are_joined_to_staged_rows(spark, data_dir):
    """Cleaned text is worked out after the joins, so that it isn't shuffled."""
    for feed, tag in (("base_feed", base_feed.tag_base_feed), ("pr_feed", pr_feed.tag_pr_feed)):
        tagged = tag(spark.read.parquet(f"{data_dir}/sf0.001/{feed}.parquet")).select("cleaned_insured_name", "removal_reason")
        above, join, below = tagged._jdf.queryExecution().optimizedPlan().toString().partition("Join")
        assert join and "cleaned_insured_name" in above and "cleaned_insured_name" not in below
