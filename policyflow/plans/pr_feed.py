"""Cleaning of the staged PR policy feed.

``tag_pr_feed`` standardises the feed and tags every row with the first rule
it fails.  The rules, in order:

1. ``Invalid policy number`` - not a clean digit string once white space and
   leading apostrophes are removed.
2. ```nop` != 1`` - the row does not cover exactly one vehicle (null fails).
3. ``Invalid total_premium`` - net premium missing, unreadable or not positive.
4. ``Invalid policy_start_date/policy_end_date`` - a date is unreadable.
5. ``Policy duration <= 10 months`` - fewer than 330 whole days.
6. ``Duplicate policy, keeping latest issue date`` - another surviving row with
   the same ``start_end_policy`` key was issued later (null issue dates last,
   ties to the smaller ``row_id``).

Kept rows get ``gst`` = net x 0.18 and ``total_premium_payable`` = net + gst.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow.functions.dates import as_timestamp, elapsed_days, format_timestamp, whole_months
from policyflow.functions.text import clean_policy_number, parse_amount
from policyflow.operators.cleaning import add_identity_columns
from policyflow.operators.dedupe import descending_nulls_last, mark_winners
from policyflow.operators.quality import REASON, first_failure, outcome_counts
from policyflow.operators.schema import PR_ALIASES, map_columns

INVALID_POLICY_NUMBER = "Invalid policy number"
NOT_SINGLE_VEHICLE = "`nop` != 1"
INVALID_PREMIUM = "Invalid total_premium"
INVALID_DATES = "Invalid policy_start_date/policy_end_date"
SHORT_POLICY = "Policy duration <= 10 months"
DUPLICATE_KEY = "Duplicate policy, keeping latest issue date"
PR_REASONS = [INVALID_POLICY_NUMBER, NOT_SINGLE_VEHICLE, INVALID_PREMIUM, INVALID_DATES, SHORT_POLICY, DUPLICATE_KEY]

GST_RATE = 0.18
MIN_MONTHS = 10

PR_RESULT_COLUMNS = [
    "row_id",
    REASON,
    "policy_no",
    "policy_start_date",
    "policy_end_date",
    "policy_duration_months",
    "net_premium",
    "gst",
    "total_premium_payable",
]


def policy_key(policy_no: Column, start: Column, end: Column) -> Column:
    """``start_end_policy`` with dates as ``yyyy-MM-dd HH:mm:ss``, nulls as empty."""
    return F.concat_ws(
        "_",
        F.coalesce(format_timestamp(start), F.lit("")),
        F.coalesce(format_timestamp(end), F.lit("")),
        F.coalesce(policy_no, F.lit("")),
    )


def prepare_pr_rows(staged: DataFrame) -> DataFrame:
    """Canonical names, cleaned identity fields, parsed numbers, dates and row-local rule outcome.

    Adds ``raw_policy_number``, ``policy_no`` (cleaned), parsed dates,
    ``duration_days``, ``policy_duration_months``, ``net_premium`` (double),
    ``policy_key`` and ``_local_reason`` (rules 1-5).
    """
    raw_policy = "policy_number" if "policy_number" in staged.columns else "policy_no"
    df = staged.withColumn("raw_policy_number", F.col(raw_policy).cast("string"))
    df = add_identity_columns(map_columns(df, PR_ALIASES))
    types = dict(df.dtypes)
    df = df.withColumns(
        {
            "policy_no": clean_policy_number(F.col("policy_no").cast("string")),
            "net_premium": parse_amount("net_premium"),
            "policy_start_date": as_timestamp("policy_start_date", types["policy_start_date"]),
            "policy_end_date": as_timestamp("policy_end_date", types["policy_end_date"]),
        }
    )
    if "policy_issue_date" in df.columns:
        df = df.withColumn("policy_issue_date", as_timestamp("policy_issue_date", types["policy_issue_date"]))
    else:
        df = df.withColumn("policy_issue_date", F.lit(None).cast("timestamp_ntz"))
    df = df.withColumn("duration_days", elapsed_days("policy_start_date", "policy_end_date"))
    df = df.withColumn("policy_duration_months", whole_months("duration_days"))
    rules = [(INVALID_POLICY_NUMBER, F.col("policy_no").isNull())]
    if "nop" in df.columns:
        rules.append((NOT_SINGLE_VEHICLE, ~F.col("nop").eqNullSafe(F.lit(1))))
    rules += [
        (INVALID_PREMIUM, F.coalesce(F.col("net_premium") <= 0, F.lit(True))),
        (INVALID_DATES, F.col("policy_start_date").isNull() | F.col("policy_end_date").isNull()),
        (SHORT_POLICY, F.col("policy_duration_months") <= MIN_MONTHS),
    ]
    return df.withColumns(
        {
            "_local_reason": first_failure(rules),
            "policy_key": policy_key(F.col("policy_no"), F.col("policy_start_date"), F.col("policy_end_date")),
        }
    )


def issue_order(prefix: str = "") -> Column:
    """Latest issue first, null issues last, then the smaller ``row_id`` (use with ``max``)."""
    return F.struct(
        descending_nulls_last(F.col(f"{prefix}policy_issue_date")),
        -F.col(f"{prefix}row_id"),
    )


def latest_issue_winners(prepared: DataFrame) -> DataFrame:
    """Per policy key among rows passing rules 1-5: the winning ``row_id``, its issue and the copies."""
    return (
        prepared.filter(F.col("_local_reason").isNull())
        .groupBy("policy_key")
        .agg(
            F.max_by("row_id", issue_order()).alias("row_id"),
            F.max_by("policy_issue_date", issue_order()).alias("policy_issue_date"),
            F.count(F.lit(1)).alias("copies"),
        )
    )


def add_tax(df: DataFrame, kept: Column) -> DataFrame:
    """Tax and total payable of the rows that ``kept`` names; null for all others."""
    df = df.withColumn("gst", F.when(kept, F.col("net_premium") * F.lit(GST_RATE)))
    return df.withColumn("total_premium_payable", F.when(kept, F.col("net_premium") + F.col("gst")))


def tag_pr_feed(staged: DataFrame) -> DataFrame:
    """All canonical columns with parsed values, tax columns and ``removal_reason``."""
    winners = latest_issue_winners(prepare_pr_rows(staged)).select("row_id")
    # Winners are marked on the staged rows, which are narrower to shuffle than the cleaned ones.
    df = prepare_pr_rows(mark_winners(staged, winners, "_key_winner"))
    df = df.withColumn(
        REASON,
        F.coalesce(F.col("_local_reason"), F.when(~F.col("_key_winner"), F.lit(DUPLICATE_KEY))),
    )
    df = add_tax(df, F.col(REASON).isNull())
    return df.drop("_local_reason", "_key_winner")


def clean_pr_feed(pr_feed: DataFrame) -> DataFrame:
    """One row per staged PR row with its outcome, parsed fields and tax columns."""
    return tag_pr_feed(pr_feed).select(*PR_RESULT_COLUMNS)


def pr_feed_rejects(pr_feed: DataFrame, run_time: str) -> DataFrame:
    """The PR reject log: raw policy number, reason and run time of every removed row."""
    return (
        tag_pr_feed(pr_feed)
        .filter(F.col(REASON).isNotNull())
        .select("row_id", REASON, "raw_policy_number", F.lit(run_time).alias("pipeline_run_time"))
    )


def pr_feed_quality_summary(spark: SparkSession, pr_feed: DataFrame) -> DataFrame:
    """Rows per outcome (each rule in order, then Kept)."""
    return outcome_counts(spark, tag_pr_feed(pr_feed).select(REASON), PR_REASONS)


def invalid_pr_policy_numbers(pr_feed: DataFrame) -> DataFrame:
    return pr_feed.select("row_id", F.col("policy_number").alias("raw_policy_number")).filter(
        clean_policy_number("raw_policy_number").isNull()
    )


def multi_vehicle_pr_rows(pr_feed: DataFrame) -> DataFrame:
    return pr_feed.select("row_id", F.col("nop").cast("long").alias("nop")).filter(
        ~F.col("nop").eqNullSafe(F.lit(1))
    )


def invalid_pr_premiums(pr_feed: DataFrame) -> DataFrame:
    return (
        pr_feed.select(
            "row_id",
            F.col("net_premium").cast("string").alias("raw_value"),
            parse_amount("net_premium").alias("parsed_value"),
        )
        .filter(F.col("parsed_value").isNull() | (F.col("parsed_value") <= 0))
    )


def short_pr_policies(pr_feed: DataFrame) -> DataFrame:
    """Rows with both dates readable that span fewer than 330 whole days."""
    types = dict(pr_feed.dtypes)
    start = as_timestamp("policy_start_date", types["policy_start_date"])
    end = as_timestamp("policy_end_date", types["policy_end_date"])
    days = elapsed_days(start, end)
    return (
        pr_feed.select("row_id", days.cast("long").alias("duration_days"))
        .filter(F.col("duration_days").isNotNull())
        .withColumn("policy_duration_months", whole_months("duration_days"))
        .filter(F.col("policy_duration_months") <= MIN_MONTHS)
    )


def latest_issue_per_policy_key(pr_feed: DataFrame) -> DataFrame:
    """Per policy key (valid number and dates), the most recently issued row and the copy count."""
    df = prepare_pr_rows(pr_feed).filter(
        F.col("policy_no").isNotNull()
        & F.col("policy_start_date").isNotNull()
        & F.col("policy_end_date").isNotNull()
    )
    return df.groupBy("policy_key").agg(
        F.max_by("row_id", issue_order()).alias("row_id"),
        F.max_by("policy_issue_date", issue_order()).alias("policy_issue_date"),
        F.count(F.lit(1)).alias("copies"),
    )


def pr_gst_totals(pr_feed: DataFrame) -> DataFrame:
    """Tax at 18% and total payable for every readable positive net premium."""
    net = parse_amount("net_premium")
    return (
        pr_feed.select("row_id", net.alias("net_premium"))
        .filter(F.col("net_premium") > 0)
        .withColumn("gst", F.col("net_premium") * F.lit(GST_RATE))
        .withColumn("total_premium_payable", F.col("net_premium") + F.col("gst"))
    )


def run_pr_cleaning(
    pr_feed: DataFrame,
    processed_path: str,
    rejects_path: str,
    run_time: str,
    fmt: str = "parquet",
) -> dict[str, int]:
    """Clean the PR feed and replace the processed table and the reject log.

    Kept rows carry ``policy_no`` as text; rejects carry the raw policy
    number, ``removal_reason`` and ``pipeline_run_time``.
    """
    tagged = tag_pr_feed(pr_feed).persist()
    try:
        kept = tagged.filter(F.col(REASON).isNull()).drop(REASON)
        rejected = tagged.filter(F.col(REASON).isNotNull()).withColumn("pipeline_run_time", F.lit(run_time))
        kept.write.mode("overwrite").format(fmt).save(processed_path)
        rejected.write.mode("overwrite").format(fmt).save(rejects_path)
        counts = {r["outcome"]: r["rows"] for r in outcome_counts(pr_feed.sparkSession, tagged, PR_REASONS).collect()}
    finally:
        tagged.unpersist()
    return counts
