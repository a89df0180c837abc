"""Queries over consolidated policy terms: renewals, identity, tenure and reports.

Each function takes the ``policy_terms`` DataFrame and returns the result;
``as_of`` defaults to 2024-06-30 where a query needs a reporting date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policyflow.functions.dates import elapsed_days, format_timestamp, parse_month_label
from policyflow.functions.similarity import similarity
from policyflow.functions.text import composite_key
from policyflow.operators import identity, renewals, resolution, tenure
from policyflow.operators.dedupe import ascending_nulls_last, descending_nulls_last, mark_winners
from policyflow.operators.renewals import DEFAULT_AS_OF
from policyflow.operators.segmented import with_neighbours
from policyflow.operators.similar_names import similar_pairs
from policyflow.session import materialize

UPCOMING_DAYS = 60


# ------------------------------------------------------------- renewals


def histories(terms: DataFrame, *more: str) -> DataFrame:
    """The columns that order renewal histories, plus ``more``: all that these reports write and shuffle."""
    return terms.select("row_id", "corrected_chassis_no", "corrected_name", "policy_start_date", "policy_end_date", *more)


def renewal_status(terms: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return renewals.add_renewal_status(histories(terms), as_of).select(
        "row_id", "renewed_flag", "renewed_policy_date", "policy_renew_days_difference"
    )


def renewal_links(terms: DataFrame) -> DataFrame:
    return renewals.add_old_policy(histories(terms, "policy_no")).select("row_id", "old_policy_no")


def renewal_chain_roots(terms: DataFrame) -> DataFrame:
    return renewals.add_chain_roots(histories(terms, "policy_no")).select("row_id", "initial_policy_no")


def renewal_chain_roots_as_written(terms: DataFrame) -> DataFrame:
    return renewals.add_chain_roots_as_written(histories(terms, "policy_no")).select("row_id", "initial_policy_no")


def renewal_chain_lengths(terms: DataFrame) -> DataFrame:
    return renewals.renewal_chain_lengths(histories(terms, "policy_no"))


def renewal_counts_by_year(terms: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    flagged = renewals.add_renewal_status(histories(terms), as_of).filter(F.col("policy_start_date").isNotNull())
    return flagged.groupBy(F.year("policy_start_date").cast("int").alias("start_year"), "renewed_flag").agg(
        F.count(F.lit(1)).alias("terms")
    )


def renewal_rate_by_branch_year(terms: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    flagged = renewals.add_renewal_status(histories(terms, "cleaned_new_branch_name"), as_of)
    ended = flagged.filter(F.col("renewed_flag").isin(0, 1))
    return (
        ended.groupBy("cleaned_new_branch_name", F.year("policy_start_date").cast("int").alias("start_year"))
        .agg(
            F.count(F.lit(1)).alias("ended_terms"),
            F.count(F.when(F.col("renewed_flag") == 1, F.lit(1))).alias("renewed_terms"),
        )
        .withColumn("renewal_rate", F.col("renewed_terms") / F.col("ended_terms"))
    )


def lapsed_policies(terms: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    flagged = renewals.add_renewal_status(histories(terms, "policy_no"), as_of)
    return flagged.filter((F.col("renewed_flag") == 0) & F.col("policy_end_date").isNotNull()).select(
        "row_id", "policy_no", "corrected_chassis_no", "corrected_name", "policy_end_date", "next_start"
    )


def upcoming_renewals(
    terms: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, horizon_days: int = UPCOMING_DAYS
) -> DataFrame:
    flagged = renewals.add_renewal_status(histories(terms, "policy_no", "cleaned_new_branch_name"), as_of)
    start = F.lit(as_of).cast("timestamp_ntz")
    stop = F.lit(as_of + dt.timedelta(days=horizon_days)).cast("timestamp_ntz")
    return flagged.filter(
        (F.col("renewed_flag") == 2) & (F.col("policy_end_date") > start) & (F.col("policy_end_date") <= stop)
    ).select(
        "row_id",
        "policy_no",
        "corrected_name",
        "cleaned_new_branch_name",
        "policy_end_date",
        elapsed_days(start, F.col("policy_end_date")).alias("days_left"),
    )


def renewal_gap_distribution(terms: DataFrame) -> DataFrame:
    linked = renewals.add_history_links(histories(terms))
    return (
        linked.filter(F.col("gap_to_next").isNotNull())
        .groupBy(F.col("gap_to_next").cast("int").alias("gap_days"))
        .agg(F.count(F.lit(1)).alias("pairs"))
    )


def overlapping_policy_terms(terms: DataFrame) -> DataFrame:
    """Terms that start a day or more before the previous term of the same vehicle ends."""
    dated = terms.filter(F.col("policy_start_date").isNotNull() & F.col("policy_end_date").isNotNull())
    df = with_neighbours(
        dated.select("row_id", "corrected_chassis_no", "policy_start_date", "policy_end_date"),
        ["corrected_chassis_no"],
        ["policy_start_date", "policy_end_date", "row_id"],
        ["policy_end_date", "row_id"],
    ).withColumn("_gap", elapsed_days("prev_policy_end_date", "policy_start_date"))
    return df.filter(F.col("_gap") <= -1).select(
        "row_id", F.col("prev_row_id").alias("previous_row_id"), (-F.col("_gap")).cast("int").alias("overlap_days")
    )


def vehicle_owner_changes(terms: DataFrame) -> DataFrame:
    dated = terms.filter(F.col("policy_start_date").isNotNull()).select(
        "row_id",
        "corrected_chassis_no",
        "policy_start_date",
        "policy_end_date",
        F.coalesce(F.col("corrected_name"), F.lit("")).alias("_owner"),
    )
    df = with_neighbours(
        dated, ["corrected_chassis_no"], ["policy_start_date", "policy_end_date", "row_id"], ["_owner"]
    )
    return df.filter(F.col("_has_prev") & (F.col("prev__owner") != F.col("_owner"))).select(
        "corrected_chassis_no",
        "row_id",
        F.col("prev__owner").alias("previous_owner"),
        F.col("_owner").alias("new_owner"),
        F.col("policy_start_date").alias("change_date"),
    )


def policy_preview(terms: DataFrame, n: int = 1000) -> DataFrame:
    """First ``n`` terms by vehicle, owner, start and ``row_id`` (a top-n, planned as one ordered take)."""
    order = [
        F.col("corrected_chassis_no").asc_nulls_last(),
        F.col("corrected_name").asc_nulls_last(),
        F.col("policy_start_date").asc_nulls_last(),
        F.col("row_id").asc_nulls_last(),
    ]
    top = terms.select("row_id", "corrected_chassis_no", "corrected_name", "policy_start_date").orderBy(*order).limit(n)
    # The window runs over at most ``n`` rows left after the ordered take.
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "position", "row_id", "corrected_chassis_no", "corrected_name", "policy_start_date"
    )


# ------------------------------------------------------------- tenure


def policy_tenure(terms: DataFrame) -> DataFrame:
    return tenure.add_policy_tenure(terms).select(
        "row_id", "policy_tenure_month", "policy_tenure", "start_year", "end_year"
    )


def customers(terms: DataFrame) -> DataFrame:
    """Terms with the unified ``customer_id`` (and inherited ``corrected_name``)."""
    return identity.unify_customer_ids(histories(terms, "cleaned_new_branch_name"))


def yearly_customer_coverage(terms: DataFrame) -> DataFrame:
    return tenure.yearly_coverage(customers(terms)).select(
        "customer_id",
        "start_year",
        "first_start",
        "last_end",
        "yearly_tenure_months",
        "cumulative_tenure_months",
        "tenure_decimal",
        "customer_tenure",
    )


def new_customer_flags(terms: DataFrame) -> DataFrame:
    return tenure.add_new_customer_flags(customers(terms)).select(
        "row_id", "firstyearpolicy", "new_customer", "new_customers"
    )


def customer_tenure_distribution(terms: DataFrame) -> DataFrame:
    yearly = tenure.yearly_coverage(customers(terms))
    latest = yearly.groupBy("customer_id").agg(F.max_by("customer_tenure", "start_year").alias("customer_tenure"))
    return latest.groupBy("customer_tenure").agg(F.count(F.lit(1)).alias("customers"))


def new_customers_by_year_branch(terms: DataFrame) -> DataFrame:
    flagged = tenure.add_new_customer_flags(customers(terms)).filter(F.col("new_customer") != "")
    return flagged.groupBy("firstyearpolicy", "cleaned_new_branch_name").agg(
        F.countDistinct("new_customer").alias("new_customers")
    )


def customer_retention_by_cohort(terms: DataFrame) -> DataFrame:
    """Active customers per first-year cohort and later start year, with the cohort size."""
    flagged = tenure.add_new_customer_flags(customers(terms))
    active = (
        flagged.filter(F.col("policy_start_date").isNotNull() & F.col("firstyearpolicy").isNotNull())
        .select("customer_id", "firstyearpolicy", F.year("policy_start_date").cast("int").alias("start_year"))
        .distinct()
    )
    sizes = active.groupBy("firstyearpolicy").agg(F.countDistinct("customer_id").alias("cohort_size"))
    per_year = active.groupBy("firstyearpolicy", "start_year").agg(F.count(F.lit(1)).alias("active_customers"))
    return per_year.join(sizes, "firstyearpolicy").select(
        "firstyearpolicy", "start_year", "active_customers", "cohort_size"
    )


def multi_vehicle_customers(terms: DataFrame) -> DataFrame:
    return (
        customers(terms)
        .groupBy("customer_id")
        .agg(F.countDistinct("corrected_chassis_no").alias("vehicles"), F.count(F.lit(1)).alias("terms"))
        .filter(F.col("vehicles") >= 2)
    )


# ------------------------------------------------------------- identity


def assign_customer_ids(terms: DataFrame) -> DataFrame:
    return identity.assign_customer_ids(terms).select("row_id", "customer_id_base", "customer_id")


def inherit_identity(terms: DataFrame) -> DataFrame:
    return identity.inherit_identity(histories(terms, "cleaned_new_branch_name")).select("row_id", "customer_id", "corrected_name")


def unify_customer_ids(terms: DataFrame) -> DataFrame:
    return identity.unify_customer_ids(histories(terms, "cleaned_new_branch_name")).select("row_id", "customer_id", "corrected_name")


# ------------------------------------------------------------- resolution


def canonical_model_by_registration(terms: DataFrame) -> DataFrame:
    return resolution.canonical_models(terms)


def canonical_chassis_engine(terms: DataFrame) -> DataFrame:
    return resolution.canonical_chassis_engine(terms)


def correct_insured_names(terms: DataFrame) -> DataFrame:
    return resolution.correct_insured_names(terms)


def correct_vehicle_keys(terms: DataFrame) -> DataFrame:
    return resolution.correct_vehicle_keys(terms)


def insured_name_similarity(terms: DataFrame) -> DataFrame:
    return terms.select("row_id", similarity("cleaned_insured_name", "corrected_name").alias("score"))


def similar_customers(terms: DataFrame, min_score: int = 95) -> DataFrame:
    """Customers of one branch whose names are nearly the same, with the terms of each."""
    customers = terms.where("corrected_name <> ''").groupBy("cleaned_new_branch_name", "corrected_name").agg(F.count(F.lit(1)).alias("terms"))
    customers = materialize(customers.withColumn("id", F.monotonically_increasing_id()), "customers")
    pairs = similar_pairs(customers.select("id", F.col("cleaned_new_branch_name").alias("scope"), F.col("corrected_name").alias("name")), min_score)
    a, b = (customers.select(F.col("id").alias(f"id_{side}"), F.col("corrected_name").alias(f"name_{side}"), F.col("terms").alias(f"terms_{side}"),
                             *branch) for side, branch in (("a", ["cleaned_new_branch_name"]), ("b", [])))
    return pairs.join(a, "id_a").join(b, "id_b").select("cleaned_new_branch_name", "name_a", "name_b", "score", "terms_a", "terms_b")


def month_label_parsing(terms: DataFrame) -> DataFrame:
    return (
        terms.filter(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("formatted_month", parse_month_label("month"))
        .select("month", "formatted_month", "rows")
    )


# ------------------------------------------------------------- deduplication


def chassis_key() -> F.Column:
    return composite_key(
        "corrected_chassis_no", format_timestamp("policy_start_date"), format_timestamp("policy_end_date")
    )


def merged_policy_key() -> F.Column:
    return composite_key("policy_no", format_timestamp("policy_start_date"), format_timestamp("policy_end_date"))


def _vehicle_term_winners(terms: DataFrame) -> DataFrame:
    keyed = terms.withColumn("chassis_key", chassis_key())
    order = ascending_nulls_last("cleaned_chassis_engine_no", "corrected_name", "row_id")
    return keyed.groupBy("chassis_key").agg(
        F.min_by("row_id", order).alias("row_id"),
        (F.count(F.lit(1)) - 1).alias("dropped"),
    )


def dedupe_vehicle_terms(terms: DataFrame) -> DataFrame:
    return _vehicle_term_winners(terms).select("chassis_key", "row_id", "dropped")


def _policy_term_winners(terms: DataFrame) -> DataFrame:
    survivors = terms.join(_vehicle_term_winners(terms).select("row_id"), "row_id", "left_semi")
    keyed = survivors.withColumns({"chassis_key": chassis_key(), "policy_key": merged_policy_key()})
    return keyed.groupBy("policy_key").agg(
        F.min_by("row_id", F.struct("chassis_key", "row_id")).alias("row_id"),
        F.min(F.struct("chassis_key", "row_id")).getField("chassis_key").alias("chassis_key"),
        (F.count(F.lit(1)) - 1).alias("dropped"),
    )


def dedupe_policy_terms(terms: DataFrame) -> DataFrame:
    return _policy_term_winners(terms).select("policy_key", "row_id", "chassis_key", "dropped")


DUPLICATE_VEHICLE_TERM = "Duplicate vehicle term"
DUPLICATE_POLICY_TERM = "Duplicate policy term"


def term_dedupe_rejects(terms: DataFrame) -> DataFrame:
    """Every row dropped by the two term deduplications, with its reason."""
    vehicle = mark_winners(terms, _vehicle_term_winners(terms).select("row_id"), "_vehicle_kept")
    policy = mark_winners(vehicle, _policy_term_winners(terms).select("row_id"), "_policy_kept")
    reason = F.when(~F.col("_vehicle_kept"), F.lit(DUPLICATE_VEHICLE_TERM)).when(
        ~F.col("_policy_kept"), F.lit(DUPLICATE_POLICY_TERM)
    )
    return policy.withColumn("removal_reason", reason).filter(F.col("removal_reason").isNotNull()).drop(
        "_vehicle_kept", "_policy_kept"
    )


def dedupe_vehicle_terms_latest_month(terms: DataFrame) -> DataFrame:
    keyed = terms.withColumns({"chassis_key": chassis_key(), "formatted_month": parse_month_label("month")})
    order = F.struct(descending_nulls_last("formatted_month"), -F.col("row_id"))
    return keyed.groupBy("chassis_key").agg(
        F.max_by("row_id", order).alias("row_id"),
        F.max_by("formatted_month", order).alias("formatted_month"),
    )


# ------------------------------------------------------------- earned premium


def earned_premium_by_month(terms: DataFrame) -> DataFrame:
    """Net premium spread evenly over the days each term covers, per branch and calendar month.

    A term covers its start date up to the day before its end date; times of day
    don't count.  Terms of one branch and period are added up before they are spread,
    so the months multiply the distinct periods, not the terms.
    """
    kept = terms.join(_policy_term_winners(terms).select("row_id"), "row_id", "left_semi")
    premium = F.col("net_premium")
    periods = kept.where(premium.isNotNull() & ~F.isnan(premium) & (F.abs(premium) < float("inf"))).groupBy(
        "cleaned_new_branch_name", F.to_date("policy_start_date").alias("start"), F.to_date("policy_end_date").alias("end")
    ).agg(F.count(F.lit(1)).alias("policies"), F.sum(premium).alias("premium")).where(F.col("end") > F.col("start"))
    month = F.col("month_start")
    months = periods.withColumn("month_start", F.explode(F.sequence(
        F.trunc("start", "month"), F.trunc(F.date_sub("end", 1), "month"), F.expr("interval 1 month"))))
    days = F.date_diff(F.least("end", F.add_months(month, 1)), F.greatest("start", month))
    return months.withColumn("days", days).groupBy("cleaned_new_branch_name", "month_start").agg(
        F.sum("policies").alias("policies"), F.sum(F.col("policies") * F.col("days")).alias("covered_days"),
        F.sum(F.col("premium") * F.col("days") / F.date_diff("end", "start")).alias("earned_premium"))


# ------------------------------------------------------------- approximate reports

# A theta sketch of 2^14 entries is exact up to that many values and within about 1% beyond.
SKETCH_SIZE_LOG2 = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct_vehicles_by_branch(terms: DataFrame) -> DataFrame:
    """Distinct vehicles per branch from one theta sketch each, merged from partial sketches."""
    sketch = F.theta_sketch_agg("corrected_chassis_no", SKETCH_SIZE_LOG2)
    return terms.groupBy("cleaned_new_branch_name").agg(F.theta_sketch_estimate(sketch).alias("vehicles"))


def approx_premium_quantiles_by_branch(terms: DataFrame) -> DataFrame:
    """Median and 90th percentile of payable premium per branch (Greenwald-Khanna sketch)."""
    priced = terms.filter(F.col("total_premium_payable").isNotNull())
    q = F.percentile_approx("total_premium_payable", [0.5, 0.9], QUANTILE_ACCURACY)
    return priced.groupBy("cleaned_new_branch_name").agg(q.alias("_q")).select(
        "cleaned_new_branch_name", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )
