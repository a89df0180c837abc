"""Streams that are stopped and resumed halfway give what the batch jobs give over the same rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import canonical_rows, spark_rows
from policyflow.plans import base_feed, pr_feed
from policyflow.streaming import feed_quality


def run_in_halves(spark, table, key, scratch, start):
    """Let the rows up to the median of ``key`` arrive first; resume from the checkpoint for the rest."""
    keys = [row[0] for row in table.select(key).orderBy(key).collect()]
    middle = keys[len(keys) // 2]
    for half in (F.col(key) <= middle, F.col(key) > middle):
        table.where(half).write.mode("append").parquet(f"{scratch}/landing")
        query = start(spark.readStream.schema(table.schema).parquet(f"{scratch}/landing"), f"{scratch}/checkpoint")
        query.processAllAvailable()
        query.stop()


def test_base_outcome_counts(spark, data_dir, scratch):
    table = spark.read.parquet(f"{data_dir}/sf0.001/base_feed.parquet")
    run_in_halves(spark, table, "row_id", scratch,
                  lambda rows, c: feed_quality.start_base_quality_stream(rows, f"{scratch}/state", c))
    streamed = feed_quality.base_quality_summary(spark, f"{scratch}/state")
    assert canonical_rows(spark_rows(streamed)) == canonical_rows(
        spark_rows(base_feed.base_feed_quality_summary(spark, table)))


def test_pr_outcomes_and_processed_table(spark, data_dir, scratch):
    table = spark.read.parquet(f"{data_dir}/sf0.001/pr_feed.parquet")
    # Every policy comes once more at the end, with a far later made-up issue date, and displaces the first copy.
    again = table.withColumns({"row_id": F.col("row_id") + 10_000_000,
                               "policy_issue_date": F.lit("2199-01-01").cast(dict(table.dtypes)["policy_issue_date"])})
    table = table.unionByName(again)
    run_in_halves(spark, table, "row_id", scratch,
                  lambda rows, c: feed_quality.start_pr_cleaning_stream(rows, f"{scratch}/state", c))
    batch = pr_feed.clean_pr_feed(table).select("row_id", "removal_reason")
    outcomes = feed_quality.pr_cleaning_outcomes(spark, f"{scratch}/state")
    assert canonical_rows(spark_rows(outcomes)) == canonical_rows(spark_rows(batch))

    pr_feed.run_pr_cleaning(table, f"{scratch}/processed", f"{scratch}/rejects", "2024-01-01 00:00:00")
    written = spark.read.parquet(f"{scratch}/processed")
    processed = feed_quality.processed_pr_rows(spark, f"{scratch}/state")
    assert sorted(processed.columns) == sorted(written.columns)
    rows = canonical_rows(spark_rows(processed.select(*written.columns)))
    assert rows and rows == canonical_rows(spark_rows(written))
    assert processed.where("row_id < 10000000").isEmpty()
