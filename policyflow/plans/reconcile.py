"""Compare the policies of both cleaned feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyflow.functions.text import clean_policy_number
from policyflow.operators.quality import kept_rows
from policyflow.plans.base_feed import tag_base_feed
from policyflow.plans.pr_feed import tag_pr_feed

BASE_ONLY, PR_ONLY, DIFFER, AGREE = "base_only", "pr_only", "differ", "agree"
PREMIUM_TOLERANCE = 0.01


def _chosen(tagged: DataFrame, feed: str) -> DataFrame:
    """Per policy number of a feed's kept rows, the row with the latest start, then the highest premium, then the smallest id."""
    rows = kept_rows(tagged).select(
        clean_policy_number(F.col("policy_no").cast("string")).alias("policy_no"),
        F.struct("policy_start_date", "total_premium_payable", (-F.col("row_id")).alias("order"), "row_id", "policy_end_date", "cleaned_chassis_no").alias(feed))
    return rows.where(F.col("policy_no").isNotNull()).groupBy("policy_no").agg(F.max(feed).alias(feed))


def reconcile_feeds(base_feed: DataFrame, pr_feed: DataFrame) -> DataFrame:
    """One row per valid policy number that either cleaned feed keeps, with what differs between them.

    Each side is reduced to one row per policy before the join.  The differences are
    null where a side lacks the policy; a missing chassis number differs from nothing.
    """
    both = _chosen(tag_base_feed(base_feed), "base").join(_chosen(tag_pr_feed(pr_feed), "pr"), "policy_no", "full")
    paired = F.col("base").isNotNull() & F.col("pr").isNotNull()
    other_day = lambda c: F.to_date(f"base.{c}") != F.to_date(f"pr.{c}")
    chassis = [F.coalesce(f"{feed}.cleaned_chassis_no", F.lit("")) for feed in ("base", "pr")]
    compared = both.select(
        "policy_no", F.col("base.row_id").alias("base_row_id"), F.col("pr.row_id").alias("pr_row_id"),
        (F.col("pr.total_premium_payable") - F.col("base.total_premium_payable")).alias("premium_difference"),
        F.when(paired, other_day("policy_start_date") | other_day("policy_end_date")).alias("period_differs"),
        F.when(paired, (chassis[0] != "") & (chassis[1] != "") & (chassis[0] != chassis[1])).alias("vehicle_differs"))
    differs = (F.abs("premium_difference") > PREMIUM_TOLERANCE) | F.col("period_differs") | F.col("vehicle_differs")
    status = F.when(F.col("pr_row_id").isNull(), BASE_ONLY).when(F.col("base_row_id").isNull(), PR_ONLY).when(differs, DIFFER).otherwise(AGREE)
    return compared.select("policy_no", status.alias("status"), "base_row_id", "pr_row_id", "premium_difference", "period_differs", "vehicle_differs")
