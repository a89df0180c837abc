"""Cleaning of the staged base policy feed.

``tag_base_feed`` standardises the feed and tags every row with the first
rule it fails (or null when kept); ``run_base_cleaning`` writes the kept rows
and the reject log.  The rules, in order:

1. ``Duplicate row`` - the row repeats a row with a smaller ``row_id`` in every
   other column (nulls equal).
2. ``Invalid total_premium_payable`` - the premium is missing, unreadable or not
   positive.
3. ``Invalid policy_start_date/policy_end_date`` - either date is unreadable.
4. ``Duplicate policy, keeping highest premium`` - another surviving row with the
   same policy number (null is one group) has a higher premium, or the same
   premium and a smaller ``row_id``.

Both deduplications are skew-safe: winners come from partial aggregations and
are matched back by ``row_id``.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow.functions.dates import as_timestamp
from policyflow.functions.text import amount_is_valid, clean_policy_number, parse_amount
from policyflow.operators.cleaning import add_identity_columns
from policyflow.operators.dedupe import fingerprint, first_in_group, mark_winners
from policyflow.operators.quality import REASON, first_failure, outcome_counts
from policyflow.operators.schema import BASE_ALIASES, map_columns
from policyflow.operators.segmented import running_count, with_neighbours
from policyflow.session import materialize

DUPLICATE_ROW = "Duplicate row"
INVALID_PREMIUM = "Invalid total_premium_payable"
INVALID_DATES = "Invalid policy_start_date/policy_end_date"
DUPLICATE_POLICY = "Duplicate policy, keeping highest premium"
BASE_REASONS = [DUPLICATE_ROW, INVALID_PREMIUM, INVALID_DATES, DUPLICATE_POLICY]

BASE_RESULT_COLUMNS = [
    "row_id",
    REASON,
    "policy_no",
    "policy_start_date",
    "policy_end_date",
    "total_premium_payable",
    "cleaned_chassis_no",
    "cleaned_engine_no",
    "cleaned_insured_name",
    "cleaned_veh_reg_no",
    "cleaned_new_branch_name",
    "cleaned_model",
    "chassis_engine_no",
]


def duplicate_rows(staged: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Rows that repeat an earlier row in every column but ``id_col``, with ``first_row_id``.

    The first row of each group of equal rows comes from a partial
    aggregation on the row fingerprint; the join back on the fingerprint has
    exactly one match per key, so a hot group is split by adaptive skew
    handling rather than landing in one task.
    """
    cols = [c for c in staged.columns if c != id_col]
    keyed = staged.select(F.col(id_col), fingerprint(cols).alias("_fp"))
    firsts = keyed.groupBy("_fp").agg(F.min(id_col).alias("first_row_id"))
    return (
        keyed.join(firsts, "_fp")
        .filter(F.col(id_col) != F.col("first_row_id"))
        .select(id_col, "first_row_id")
    )


def tag_base_feed(staged: DataFrame) -> DataFrame:
    """All canonical columns plus cleaned identity fields, parsed values and ``removal_reason``."""
    raw_cols = [c for c in staged.columns if c != "row_id"]
    keyed = staged.select("row_id", fingerprint(raw_cols).alias("_fp"))
    firsts = keyed.groupBy("_fp").agg(F.min("row_id").alias("row_id")).select("row_id")
    # Winners are marked on the staged rows, which are narrower to shuffle than the cleaned ones.
    staged = mark_winners(staged, firsts, "_first_copy")
    df = _judged_rows(staged)
    reason = F.col("_early_reason")
    if "total_premium_payable" in df.columns and "policy_no" in df.columns:
        winners = first_in_group(
            df.filter(reason.isNull()),
            ["policy_no"],
            F.struct(-F.col("total_premium_payable"), F.col("row_id")),
        )
        df = _judged_rows(mark_winners(staged, winners, "_policy_winner"))
        reason = F.coalesce(reason, F.when(~F.col("_policy_winner"), F.lit(DUPLICATE_POLICY)))
    df = df.withColumn(REASON, reason)
    return df.drop("_first_copy", "_premium_ok", "_early_reason", "_policy_winner")


def _judged_rows(staged: DataFrame) -> DataFrame:
    """Cleaned and parsed rows with the outcome of rules 1 to 3, ``_early_reason``; ``_first_copy`` must be given."""
    df = add_identity_columns(map_columns(staged, {**BASE_ALIASES}))
    types = dict(df.dtypes)
    rules = [(DUPLICATE_ROW, ~F.col("_first_copy"))]
    if "total_premium_payable" in df.columns:
        df = df.withColumns(
            {
                "_premium_ok": amount_is_valid("total_premium_payable"),
                "total_premium_payable": parse_amount("total_premium_payable"),
            }
        )
        rules.append((INVALID_PREMIUM, ~F.col("_premium_ok")))
    if "policy_start_date" in df.columns and "policy_end_date" in df.columns:
        df = df.withColumns(
            {
                "policy_start_date": as_timestamp("policy_start_date", types["policy_start_date"]),
                "policy_end_date": as_timestamp("policy_end_date", types["policy_end_date"]),
            }
        )
        rules.append((INVALID_DATES, F.col("policy_start_date").isNull() | F.col("policy_end_date").isNull()))
    return df.withColumn("_early_reason", first_failure(rules))


def clean_base_feed(base_feed: DataFrame) -> DataFrame:
    """One row per staged row: outcome, parsed key fields and cleaned identity fields."""
    return tag_base_feed(base_feed).select(*BASE_RESULT_COLUMNS)


def base_feed_rejects(base_feed: DataFrame, run_time: str) -> DataFrame:
    """The reject log: removed rows with their reason and the run time."""
    tagged = tag_base_feed(base_feed)
    return tagged.filter(F.col(REASON).isNotNull()).select(
        "row_id",
        REASON,
        "policy_no",
        F.lit(run_time).alias("pipeline_run_time"),
    )


def base_feed_quality_summary(spark: SparkSession, base_feed: DataFrame) -> DataFrame:
    """Rows per outcome (each rule, then Kept); the counts sum to the input rows."""
    return outcome_counts(spark, tag_base_feed(base_feed).select(REASON), BASE_REASONS)


def invalid_base_premiums(base_feed: DataFrame) -> DataFrame:
    """Rows whose total premium payable is missing, unreadable or not positive."""
    parsed = parse_amount("total_premium_payable")
    return base_feed.select(
        "row_id",
        F.col("total_premium_payable").cast("string").alias("raw_value"),
        parsed.alias("parsed_value"),
    ).filter(F.col("parsed_value").isNull() | (F.col("parsed_value") <= 0))


def invalid_base_dates(base_feed: DataFrame) -> DataFrame:
    """Rows whose start or end date is missing or in no accepted layout."""
    types = dict(base_feed.dtypes)
    start_ok = as_timestamp("policy_start_date", types["policy_start_date"]).isNotNull()
    end_ok = as_timestamp("policy_end_date", types["policy_end_date"]).isNotNull()
    return base_feed.select(
        "row_id",
        F.col("policy_start_date").cast("string").alias("start_text"),
        F.col("policy_end_date").cast("string").alias("end_text"),
        start_ok.alias("start_ok"),
        end_ok.alias("end_ok"),
    ).filter(~F.col("start_ok") | ~F.col("end_ok"))


def highest_premium_per_policy(base_feed: DataFrame) -> DataFrame:
    """Per policy number (as given), the row with the highest readable positive premium."""
    priced = base_feed.select("policy_no", "row_id", parse_amount("total_premium_payable").alias("premium")).filter(
        F.col("premium") > 0
    )
    return priced.groupBy("policy_no").agg(
        F.min_by("row_id", F.struct(-F.col("premium"), F.col("row_id"))).alias("row_id"),
        F.max("premium").alias("premium"),
        F.count(F.lit(1)).alias("rows_in_group"),
    )


def policy_version_history(base_feed: DataFrame) -> DataFrame:
    """The versions of each policy: reissues that changed its period or premium, with the dates between which they applied.

    Readable rows are ordered by issue date and ``row_id``; times of day don't count.  A
    row that differs from the one before it opens a version, also if it returns to
    earlier values.  Rows are range-partitioned, so the reissues of one policy may
    spread over several tasks, and the version number is carried across their edges.
    """
    canonical = map_columns(base_feed, BASE_ALIASES)
    types = dict(canonical.dtypes)
    content = ["policy_start_date", "policy_end_date", "total_premium_payable"]
    rows = canonical.select(
        clean_policy_number(F.col("policy_no").cast("string")).alias("policy_no"), "row_id",
        as_timestamp("policy_issue_date", types["policy_issue_date"]).cast("date").alias("valid_from"),
        *[as_timestamp(c, types[c]).cast("date").alias(c) for c in content[:2]], parse_amount(content[2]).alias(content[2]),
    ).where("total_premium_payable > 0").dropna()
    key, order = ["policy_no"], ["valid_from", "row_id"]
    rows = with_neighbours(rows, key, order, content)
    changed = functools.reduce(operator.or_, (F.col(f"prev_{c}") != F.col(c) for c in content))
    rows = rows.withColumn("opens", ~F.col("_has_prev") | F.coalesce(changed, F.lit(False)))
    versions = running_count(rows, key, order, F.col("opens"), "version").where("opens").select(
        "policy_no", F.col("version").cast("int").alias("version"), "row_id", "valid_from", *content)
    versions = materialize(versions, "policy-versions")
    following = versions.select("policy_no", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, ["policy_no", "version"], "left").select(
        "policy_no", "version", "row_id", "valid_from", "valid_to", *content)


def premium_by_branch_year(base_feed: DataFrame) -> DataFrame:
    """Total payable premium of kept base rows per cleaned branch and start year."""
    kept = tag_base_feed(base_feed).filter(F.col(REASON).isNull())
    return kept.groupBy(
        "cleaned_new_branch_name", F.year("policy_start_date").alias("start_year")
    ).agg(
        F.count(F.lit(1)).alias("policies"),
        F.sum("total_premium_payable").alias("total_premium"),
    )


def run_base_cleaning(
    base_feed: DataFrame,
    processed_path: str,
    rejects_path: str,
    run_time: str,
    fmt: str = "parquet",
) -> dict[str, int]:
    """Clean the base feed and replace both outputs.

    Kept rows (all columns) go to ``processed_path``; rejected rows with
    ``removal_reason`` and ``pipeline_run_time`` go to ``rejects_path``.  Both
    are overwritten on every run, even when there are no rejects.  The tagged
    rows are persisted so the two writes share one evaluation; counts are
    gathered with ``observe`` during the writes.
    """
    tagged = tag_base_feed(base_feed).persist()
    try:
        kept = tagged.filter(F.col(REASON).isNull()).drop(REASON)
        rejected = tagged.filter(F.col(REASON).isNotNull()).withColumn("pipeline_run_time", F.lit(run_time))
        kept.write.mode("overwrite").format(fmt).save(processed_path)
        rejected.write.mode("overwrite").format(fmt).save(rejects_path)
        counts = {r["outcome"]: r["rows"] for r in outcome_counts(base_feed.sparkSession, tagged, BASE_REASONS).collect()}
    finally:
        tagged.unpersist()
    return counts
