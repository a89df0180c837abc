"""Ready-to-run queries over a folder of Parquet tables.

Each function takes a ``SparkSession`` and the folder holding
``base_feed.parquet``, ``pr_feed.parquet``, ``policy_terms.parquet`` and
``workbook_files.parquet`` and returns a lazy DataFrame.  The work lives in
``policyflow.plans``, ``policyflow.operators`` and ``policyflow.sources``;
these wrappers only read the inputs and pick the output columns.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow import session
from policyflow.operators import quality
from policyflow.plans import base_feed as base
from policyflow.plans import consolidate, feeds, reconcile, renewal_scores, terms, vehicles
from policyflow.plans import workbook_policies, workbook_renewals
from policyflow.plans import pr_feed as pr


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def run_timestamp() -> str:
    """The current UTC time as ``yyyy-MM-dd HH:mm:ss``, stamped on reject logs."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


# ------------------------------------------------------------ base feed


def clean_base_feed(spark: SparkSession, folder: str) -> DataFrame:
    return base.clean_base_feed(read_table(spark, folder, "base_feed"))


def base_feed_rejects(spark: SparkSession, folder: str, run_time: str | None = None) -> DataFrame:
    return base.base_feed_rejects(read_table(spark, folder, "base_feed"), run_time or run_timestamp())


def duplicate_base_rows(spark: SparkSession, folder: str) -> DataFrame:
    return base.duplicate_rows(read_table(spark, folder, "base_feed"))


def invalid_base_premiums(spark: SparkSession, folder: str) -> DataFrame:
    return base.invalid_base_premiums(read_table(spark, folder, "base_feed"))


def invalid_base_dates(spark: SparkSession, folder: str) -> DataFrame:
    return base.invalid_base_dates(read_table(spark, folder, "base_feed"))


def highest_premium_per_policy(spark: SparkSession, folder: str) -> DataFrame:
    return base.highest_premium_per_policy(read_table(spark, folder, "base_feed"))


def base_feed_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    return base.base_feed_quality_summary(spark, read_table(spark, folder, "base_feed"))


def policy_version_history(spark: SparkSession, folder: str) -> DataFrame:
    return base.policy_version_history(read_table(spark, folder, "base_feed"))


def premium_by_branch_year(spark: SparkSession, folder: str) -> DataFrame:
    return base.premium_by_branch_year(read_table(spark, folder, "base_feed"))


# ------------------------------------------------------------ PR feed


def clean_pr_feed(spark: SparkSession, folder: str) -> DataFrame:
    return pr.clean_pr_feed(read_table(spark, folder, "pr_feed"))


def pr_feed_rejects(spark: SparkSession, folder: str, run_time: str | None = None) -> DataFrame:
    return pr.pr_feed_rejects(read_table(spark, folder, "pr_feed"), run_time or run_timestamp())


def invalid_pr_policy_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return pr.invalid_pr_policy_numbers(read_table(spark, folder, "pr_feed"))


def multi_vehicle_pr_rows(spark: SparkSession, folder: str) -> DataFrame:
    return pr.multi_vehicle_pr_rows(read_table(spark, folder, "pr_feed"))


def invalid_pr_premiums(spark: SparkSession, folder: str) -> DataFrame:
    return pr.invalid_pr_premiums(read_table(spark, folder, "pr_feed"))


def short_pr_policies(spark: SparkSession, folder: str) -> DataFrame:
    return pr.short_pr_policies(read_table(spark, folder, "pr_feed"))


def latest_issue_per_policy_key(spark: SparkSession, folder: str) -> DataFrame:
    return pr.latest_issue_per_policy_key(read_table(spark, folder, "pr_feed"))


def pr_gst_totals(spark: SparkSession, folder: str) -> DataFrame:
    return pr.pr_gst_totals(read_table(spark, folder, "pr_feed"))


def pr_feed_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    return pr.pr_feed_quality_summary(spark, read_table(spark, folder, "pr_feed"))


# ------------------------------------------------------------ both feeds


def feed_column_mapping(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.feed_column_mapping(
        spark, read_table(spark, folder, "base_feed"), read_table(spark, folder, "pr_feed")
    )


def identity_field_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.identity_field_cleaning(read_table(spark, folder, "base_feed"), read_table(spark, folder, "pr_feed"))


def append_feeds(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.append_feeds(read_table(spark, folder, "base_feed"), read_table(spark, folder, "pr_feed"))


def blank_chassis_rows(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.blank_chassis_rows(read_table(spark, folder, "base_feed"), read_table(spark, folder, "pr_feed"))


def cross_feed_duplicate_policies(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.cross_feed_duplicate_policies(
        read_table(spark, folder, "base_feed"), read_table(spark, folder, "pr_feed")
    )


def reconcile_feeds(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.reconcile_feeds(read_table(spark, folder, "base_feed"), read_table(spark, folder, "pr_feed"))


def resolve_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    return vehicles.resolve_vehicles(read_table(spark, folder, "base_feed"), read_table(spark, folder, "pr_feed"))


# ------------------------------------------------------------ policy terms


def _terms(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "policy_terms")


def renewal_status(spark: SparkSession, folder: str) -> DataFrame:
    return terms.renewal_status(_terms(spark, folder))


def renewal_links(spark: SparkSession, folder: str) -> DataFrame:
    return terms.renewal_links(_terms(spark, folder))


def renewal_chain_roots(spark: SparkSession, folder: str) -> DataFrame:
    return terms.renewal_chain_roots(_terms(spark, folder))


def renewal_chain_roots_as_written(spark: SparkSession, folder: str) -> DataFrame:
    return terms.renewal_chain_roots_as_written(_terms(spark, folder))


def renewal_chain_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return terms.renewal_chain_lengths(_terms(spark, folder))


def renewal_counts_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return terms.renewal_counts_by_year(_terms(spark, folder))


def renewal_rate_by_branch_year(spark: SparkSession, folder: str) -> DataFrame:
    return terms.renewal_rate_by_branch_year(_terms(spark, folder))


def lapsed_policies(spark: SparkSession, folder: str) -> DataFrame:
    return terms.lapsed_policies(_terms(spark, folder))


def upcoming_renewals(spark: SparkSession, folder: str) -> DataFrame:
    return terms.upcoming_renewals(_terms(spark, folder))


def renewal_gap_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return terms.renewal_gap_distribution(_terms(spark, folder))


def overlapping_policy_terms(spark: SparkSession, folder: str) -> DataFrame:
    return terms.overlapping_policy_terms(_terms(spark, folder))


def vehicle_owner_changes(spark: SparkSession, folder: str) -> DataFrame:
    return terms.vehicle_owner_changes(_terms(spark, folder))


def policy_preview(spark: SparkSession, folder: str) -> DataFrame:
    return terms.policy_preview(_terms(spark, folder))


def policy_tenure(spark: SparkSession, folder: str) -> DataFrame:
    return terms.policy_tenure(_terms(spark, folder))


def yearly_customer_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return terms.yearly_customer_coverage(_terms(spark, folder))


def new_customer_flags(spark: SparkSession, folder: str) -> DataFrame:
    return terms.new_customer_flags(_terms(spark, folder))


def customer_tenure_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return terms.customer_tenure_distribution(_terms(spark, folder))


def new_customers_by_year_branch(spark: SparkSession, folder: str) -> DataFrame:
    return terms.new_customers_by_year_branch(_terms(spark, folder))


def customer_retention_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return terms.customer_retention_by_cohort(_terms(spark, folder))


def multi_vehicle_customers(spark: SparkSession, folder: str) -> DataFrame:
    return terms.multi_vehicle_customers(_terms(spark, folder))


def assign_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    return terms.assign_customer_ids(_terms(spark, folder))


def inherit_identity(spark: SparkSession, folder: str) -> DataFrame:
    return terms.inherit_identity(_terms(spark, folder))


def unify_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    return terms.unify_customer_ids(_terms(spark, folder))


def canonical_model_by_registration(spark: SparkSession, folder: str) -> DataFrame:
    return terms.canonical_model_by_registration(_terms(spark, folder))


def canonical_chassis_engine(spark: SparkSession, folder: str) -> DataFrame:
    return terms.canonical_chassis_engine(_terms(spark, folder))


def correct_insured_names(spark: SparkSession, folder: str) -> DataFrame:
    return terms.correct_insured_names(_terms(spark, folder))


def correct_vehicle_keys(spark: SparkSession, folder: str) -> DataFrame:
    return terms.correct_vehicle_keys(_terms(spark, folder))


def insured_name_similarity(spark: SparkSession, folder: str) -> DataFrame:
    return terms.insured_name_similarity(_terms(spark, folder))


def similar_customers(spark: SparkSession, folder: str) -> DataFrame:
    return terms.similar_customers(_terms(spark, folder))


def month_label_parsing(spark: SparkSession, folder: str) -> DataFrame:
    return terms.month_label_parsing(_terms(spark, folder))


def dedupe_vehicle_terms(spark: SparkSession, folder: str) -> DataFrame:
    return terms.dedupe_vehicle_terms(_terms(spark, folder))


def dedupe_policy_terms(spark: SparkSession, folder: str) -> DataFrame:
    return terms.dedupe_policy_terms(_terms(spark, folder))


def dedupe_vehicle_terms_latest_month(spark: SparkSession, folder: str) -> DataFrame:
    return terms.dedupe_vehicle_terms_latest_month(_terms(spark, folder))


def earned_premium_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return terms.earned_premium_by_month(_terms(spark, folder))


def approx_distinct_vehicles_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    return terms.approx_distinct_vehicles_by_branch(_terms(spark, folder))


def approx_premium_quantiles_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    return terms.approx_premium_quantiles_by_branch(_terms(spark, folder))


# ------------------------------------------------------------ workbooks


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "workbook_files")


# ------------------------------------------------------------ end-to-end jobs


def _tagged_feeds(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """All rows of both feeds with their removal reason."""
    return base.tag_base_feed(read_table(spark, folder, "base_feed")), pr.tag_pr_feed(read_table(spark, folder, "pr_feed"))


def _cleaned_feeds(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The kept rows of both feeds, without the empty reason."""
    return tuple(quality.kept_rows(rows).drop(quality.REASON) for rows in _tagged_feeds(spark, folder))


def _new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own beside the checkpoints, for jobs that are given no target."""
    return f"{session.checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def consolidate_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Kept consolidated terms built from both staged feeds: clean, merge, resolve, deduplicate."""
    return consolidate.consolidate_policies(*_cleaned_feeds(spark, folder))[0]


def load_merged_terms(spark: SparkSession, folder: str, target: str | None = None, rejects_target: str | None = None) -> DataFrame:
    """Store the merged terms and the log of dropped rows, and count the rows of each outcome."""
    stored = _new_folder(spark, "merged")
    return consolidate.load_merged_terms(
        *_cleaned_feeds(spark, folder), target or f"{stored}/terms", rejects_target or f"{stored}/dropped", run_timestamp())


def load_workbook_policies(spark: SparkSession, folder: str, target: str | None = None, errors_target: str | None = None) -> DataFrame:
    """Store the policy rows of all workbooks as one feed, log unreadable files, and return the feed."""
    stored = _new_folder(spark, "workbook-policies")
    target = target or f"{stored}/feed"
    workbook_policies.load_workbook_policies(_files(spark, folder), target, errors_target or f"{stored}/errors")
    return spark.read.parquet(target)


def workbooks_to_renewals(
    spark: SparkSession, folder: str, target: str | None = None, rejects_target: str | None = None, errors_target: str | None = None
) -> DataFrame:
    """Run the whole chain from raw workbooks: store terms with renewal facts and log what was dropped, and return the terms."""
    stored = _new_folder(spark, "workbook-renewals")
    target = target or f"{stored}/terms"
    workbook_renewals.workbooks_to_renewals(
        _files(spark, folder), target, rejects_target or f"{stored}/dropped", errors_target or f"{stored}/errors", run_timestamp())
    return spark.read.parquet(target)


def vehicle_register(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store one master record per vehicle, and return the records."""
    target = target or _new_folder(spark, "vehicle-register")
    vehicles.write_vehicle_register(read_table(spark, folder, "base_feed"), read_table(spark, folder, "pr_feed"), target)
    return spark.read.parquet(target)


def lost_policies(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.lost_policies(*_tagged_feeds(spark, folder))


def score_upcoming_renewals(spark: SparkSession, folder: str) -> DataFrame:
    return renewal_scores.score_upcoming_renewals(_terms(spark, folder))


def renewals_and_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids, renewal facts, chain roots, tenure and new-business flags for every term."""
    from policyflow.plans import renewal_tenure

    return renewal_tenure.renewals_and_tenure(_terms(spark, folder))


def term_dedupe_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Terms dropped as duplicate vehicle terms or duplicate policy terms, with the reason."""
    return terms.term_dedupe_rejects(_terms(spark, folder)).select(
        "row_id", "removal_reason", "policy_no", "corrected_chassis_no", "policy_start_date", "policy_end_date"
    )


__all__ = [name for name in dir() if not name.startswith("_") and name not in {"F", "dt"}]
