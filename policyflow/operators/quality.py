"""Validation rules that split a feed into kept and rejected rows.

Rules run in a fixed order and a row carries the reason of the first rule it
fails.  In Spark that is one ``when`` chain over boolean columns, evaluated in
a single projection, followed by filters on the resulting reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REASON = "removal_reason"
KEPT = "Kept"


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """Reason of the first rule whose ``failed`` column is true; null when all pass.

    A null ``failed`` value counts as a pass, so callers must make their
    predicates null-safe.
    """
    expr = None
    for reason, failed in rules:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr if expr is not None else F.lit(None).cast("string")


def kept_rows(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.col(REASON).isNull())


def rejected_rows(tagged: DataFrame, run_time: str | None = None) -> DataFrame:
    """Rejected rows, optionally stamped with ``pipeline_run_time``."""
    rejected = tagged.filter(F.col(REASON).isNotNull())
    if run_time is not None:
        rejected = rejected.withColumn("pipeline_run_time", F.lit(run_time))
    return rejected


def outcome_counts(spark: SparkSession, tagged: DataFrame, reasons: Sequence[str]) -> DataFrame:
    """One row per outcome (each reason, then ``Kept``) with its row count, 0 if none.

    A single global aggregation of conditional counts (partial per task,
    one small merge), unpivoted with ``inline``; no join and no sort.
    """
    reason = F.col(REASON)
    counts = [F.count(F.when(reason == r, F.lit(1))).alias(f"_c{i}") for i, r in enumerate(reasons)]
    counts.append(F.count(F.when(reason.isNull(), F.lit(1))).alias(f"_c{len(reasons)}"))
    labels = [*reasons, KEPT]
    stacked = F.array(
        *[F.struct(F.lit(label).alias("outcome"), F.col(f"_c{i}").cast("long").alias("rows")) for i, label in enumerate(labels)]
    )
    return tagged.agg(*counts).select(F.inline(stacked))
