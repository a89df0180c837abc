"""The approximate reports stay within their stated error against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from policyflow import queries


def test_distinct_vehicles_within_error(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    terms = spark.read.parquet(f"{folder}/policy_terms.parquet")
    exact = {
        r[0]: r[1]
        for r in terms.groupBy("cleaned_new_branch_name").agg(F.countDistinct("corrected_chassis_no")).collect()
    }
    approx = {r[0]: r[1] for r in queries.approx_distinct_vehicles_by_branch(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for branch, true in exact.items():
        if true < 100:
            assert approx[branch] == true
        elif true >= 1000:
            assert abs(approx[branch] - true) <= 0.05 * true


def test_premium_quantiles_within_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    terms = spark.read.parquet(f"{folder}/policy_terms.parquet").filter("total_premium_payable IS NOT NULL")
    values = {}
    for r in terms.select("cleaned_new_branch_name", "total_premium_payable").collect():
        values.setdefault(r[0], []).append(r[1])
    for row in queries.approx_premium_quantiles_by_branch(spark, folder).collect():
        data = sorted(values[row[0]])
        n = len(data)
        for q, got in ((0.5, row.p50), (0.9, row.p90)):
            below = sum(1 for v in data if v < got)
            at_or_below = sum(1 for v in data if v <= got)
            target = q * n
            assert below - 0.01 * n - 1 <= target <= at_or_below + 0.01 * n + 1
