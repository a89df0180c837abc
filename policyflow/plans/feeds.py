"""Work that spans both staged feeds: column mapping, identity cleaning, appending, cross-feed checks."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow.functions.dates import as_timestamp
from policyflow.functions.text import clean_policy_number, clean_text
from policyflow.operators.cleaning import add_identity_columns
from policyflow.operators.quality import REASON, kept_rows, rejected_rows
from policyflow.operators.schema import (
    BASE_ALIASES,
    FEED_ALIASES,
    FILE_SOURCE,
    IDENTITY_COLUMNS,
    PR_ALIASES,
    column_mapping,
    map_columns,
    union_by_name,
)
from policyflow.session import materialize

# Canonical text columns both feeds carry into the merged table, in output order.
SHARED_TEXT_COLUMNS = [
    "policy_no",
    "policy_start_date",
    "policy_end_date",
    "insured_name",
    "chassis_no",
    "engine_no",
    "veh_reg_no",
    "model",
    "manufacturer",
    "new_branch_name_2",
    "month",
]


def feed_column_mapping(spark: SparkSession, base_feed: DataFrame, pr_feed: DataFrame) -> DataFrame:
    """(feed, column_name, canonical_name) for every column of each feed's schema."""
    rows = [("base", c, canon) for c, canon in column_mapping(base_feed.columns, BASE_ALIASES)]
    rows += [("pr", c, canon) for c, canon in column_mapping(pr_feed.columns, PR_ALIASES)]
    return spark.createDataFrame(rows, "feed string, column_name string, canonical_name string")


def _canonical(feed: str, df: DataFrame) -> DataFrame:
    return map_columns(df, FEED_ALIASES[feed]).withColumn("feed", F.lit(feed))


def identity_field_cleaning(base_feed: DataFrame, pr_feed: DataFrame) -> DataFrame:
    """Cleaned identity fields of every row of both feeds."""
    out_cols = ["feed", "row_id", *[dst for _, dst in IDENTITY_COLUMNS], "chassis_engine_no"]
    frames = []
    for feed, df in (("base", base_feed), ("pr", pr_feed)):
        cleaned = add_identity_columns(_canonical(feed, df))
        frames.append(
            cleaned.select(*[F.col(c) if c in cleaned.columns else F.lit(None).cast("string").alias(c) for c in out_cols])
        )
    return frames[0].unionByName(frames[1])


def append_feeds(base_feed: DataFrame, pr_feed: DataFrame) -> DataFrame:
    """Both feeds stacked on their shared canonical text columns, tagged with their source."""
    frames = []
    for feed, df in (("base", base_feed), ("pr", pr_feed)):
        canon = _canonical(feed, df)
        booked = F.col("booked").cast("string") if "booked" in canon.columns else F.lit(None).cast("string")
        frames.append(
            canon.select(
                "feed",
                "row_id",
                F.lit(FILE_SOURCE[feed]).alias("file_source"),
                booked.alias("booked"),
                *[
                    (F.col(c).cast("string") if c in canon.columns else F.lit(None).cast("string")).alias(c)
                    for c in SHARED_TEXT_COLUMNS
                ],
            )
        )
    return union_by_name(frames)


def blank_chassis_rows(base_feed: DataFrame, pr_feed: DataFrame) -> DataFrame:
    """Rows of either feed whose chassis is missing or has no letter or digit."""
    frames = []
    for feed, df in (("base", base_feed), ("pr", pr_feed)):
        raw = F.col("chassis_no" if feed == "base" else "chassis_number").cast("string")
        frames.append(
            df.select(F.lit(feed).alias("feed"), "row_id", raw.alias("raw_chassis")).filter(
                F.coalesce(clean_text("raw_chassis") == "", F.lit(True))
            )
        )
    return frames[0].unionByName(frames[1])


def _policy_periods(df: DataFrame, number_col: str) -> DataFrame:
    types = dict(df.dtypes)
    return df.select(
        clean_policy_number(F.col(number_col).cast("string")).alias("policy_no"),
        as_timestamp("policy_start_date", types["policy_start_date"]).alias("policy_start_date"),
        as_timestamp("policy_end_date", types["policy_end_date"]).alias("policy_end_date"),
    ).filter(
        F.col("policy_no").isNotNull() & F.col("policy_start_date").isNotNull() & F.col("policy_end_date").isNotNull()
    )


def cross_feed_duplicate_policies(base_feed: DataFrame, pr_feed: DataFrame) -> DataFrame:
    """Policy periods present in both feeds, with the row count in each.

    Each side is aggregated first (partial aggregation), so the join only
    sees one row per period and feed.
    """
    keys = ["policy_no", "policy_start_date", "policy_end_date"]
    base_counts = _policy_periods(base_feed, "policy_no").groupBy(*keys).agg(F.count(F.lit(1)).alias("base_rows"))
    pr_counts = _policy_periods(pr_feed, "policy_number").groupBy(*keys).agg(F.count(F.lit(1)).alias("pr_rows"))
    return base_counts.join(pr_counts, keys)


def lost_policies(base_tagged: DataFrame, pr_tagged: DataFrame) -> DataFrame:
    """Rejected rows whose policy no kept row of either feed holds, by its number or by vehicle and start date.

    Takes both feeds with their ``removal_reason``.  Missing or unreadable values match nothing.
    Kept rows are reduced to their distinct keys before the joins.
    """
    frames = [tagged.select(
        F.lit(feed).alias("feed"), F.col("row_id").cast("long").alias("row_id"), REASON,
        clean_policy_number(F.col("policy_no").cast("string")).alias("policy_no"),
        F.nullif("cleaned_chassis_no", F.lit("")).alias("chassis"), F.to_date("policy_start_date").alias("start"),
    ) for feed, tagged in (("base", base_tagged), ("pr", pr_tagged))]
    rows = materialize(frames[0].unionByName(frames[1]), "judged-rows")
    kept, lost = kept_rows(rows), rejected_rows(rows)
    for keys in (["policy_no"], ["chassis", "start"]):
        # Rows without a key match nothing; kept out of the join, they don't meet in one task.
        keyed = functools.reduce(operator.and_, (F.col(k).isNotNull() for k in keys))
        lost = lost.where(keyed).join(kept.select(*keys).dropna().distinct(), keys, "left_anti").unionByName(lost.where(~keyed))
    return lost.select("feed", "row_id", REASON, "policy_no")
