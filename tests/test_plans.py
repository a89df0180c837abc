"""Physical-plan checks over every batch report at the smallest scale."""

from __future__ import annotations

import pytest

from policyflow import queries

BATCH_REPORTS = [
    name
    for name in dir(queries)
    if not name.startswith("_")
    and callable(getattr(queries, name))
    and name not in {"read_table", "run_timestamp", "DataFrame", "SparkSession"}
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_no_cartesian_or_row_python(spark, data_dir, name):
    plan = plan_text(getattr(queries, name)(spark, f"{data_dir}/sf0.001"))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    df = queries.multi_vehicle_pr_rows(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<row_id:bigint,nop:bigint>" in plan
    df = queries.cross_feed_duplicate_policies(spark, f"{data_dir}/sf0.001")
    plan = plan_text(df)
    assert "ReadSchema: struct<policy_no:string,policy_start_date:string,policy_end_date:string>" in plan
    assert "ReadSchema: struct<policy_number:string,policy_start_date:string,policy_end_date:string>" in plan


def test_deduplication_uses_partial_aggregation(spark, data_dir):
    plan = plan_text(queries.highest_premium_per_policy(spark, f"{data_dir}/sf0.001"))
    assert plan.count("HashAggregate") + plan.count("SortAggregate") + plan.count("ObjectHashAggregate") >= 2
