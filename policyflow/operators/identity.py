"""Customer identity: numbering, reissue inheritance and per-history unification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyflow.functions.text import composite_key
from policyflow.operators.ordering import dense_rank_values
from policyflow.operators.renewals import history_sort_key, owner_key
from policyflow.operators.segmented import with_neighbours
from policyflow.session import materialize

FIRST_CUSTOMER_ID = 1_000_001


def assign_customer_ids(terms: DataFrame) -> DataFrame:
    """Add ``customer_id_base`` (owner ``_`` branch) and ``customer_id``.

    Distinct bases are numbered in binary order of the whole text from
    1000001, so ``ab1_x`` precedes ``ab_x``.  The numbering is computed on the
    distinct bases in parallel and joined back; adaptive execution chooses a
    broadcast when the distinct set is small and splits a hot base otherwise.
    """
    df = terms.withColumn("customer_id_base", composite_key("corrected_name", "cleaned_new_branch_name"))
    ranks = dense_rank_values(df, "customer_id_base")
    ids = ranks.select(
        "customer_id_base",
        (F.col("rank") + F.lit(FIRST_CUSTOMER_ID - 1)).cast("string").alias("customer_id"),
    )
    return df.join(ids, "customer_id_base", "left")


def inherit_identity(terms: DataFrame) -> DataFrame:
    """A reissued term takes the previous term's customer and name.

    Per vehicle, ordered by start, end, name and ``row_id`` (nulls last): when
    the previous term has the same non-null start and a different end (a
    null end counts as different), the row takes that term's original
    ``customer_id`` and ``corrected_name``.  One hop only.
    """
    df = terms if "customer_id" in terms.columns else assign_customer_ids(terms)
    df = with_neighbours(
        df,
        ["corrected_chassis_no"],
        ["policy_start_date", "policy_end_date", "corrected_name", "row_id"],
        ["policy_start_date", "policy_end_date", "customer_id", "corrected_name"],
    )
    same_start = F.coalesce(F.col("prev_policy_start_date") == F.col("policy_start_date"), F.lit(False))
    other_end = ~F.coalesce(F.col("prev_policy_end_date") == F.col("policy_end_date"), F.lit(False))
    reissue = F.col("_has_prev") & same_start & other_end
    helpers = [c for c in df.columns if c.startswith(("prev_", "next_"))] + ["_has_prev", "_has_next", "_part"]
    return df.withColumn("_reissue", reissue).withColumns(
        {
            "customer_id": F.when(F.col("_reissue"), F.col("prev_customer_id")).otherwise(F.col("customer_id")),
            "corrected_name": F.when(F.col("_reissue"), F.col("prev_corrected_name")).otherwise(
                F.col("corrected_name")
            ),
        }
    ).drop("_reissue", *helpers)


# What customer numbering, inheritance and histories read.
IDENTITY = ["row_id", "corrected_chassis_no", "corrected_name", "policy_start_date", "policy_end_date", "cleaned_new_branch_name"]


def unify_customer_ids(terms: DataFrame) -> DataFrame:
    """Every term of a (vehicle, owner) history takes the customer id of its earliest term.

    The inherited ids are written once, with the columns they depend on; the earliest
    term's id comes from a partial aggregation per history, joined back on the
    history key.  Other columns of ``terms`` are joined to the result by ``row_id``.
    """
    given = [c for c in ("customer_id_base", "customer_id") if c in terms.columns]
    inherited = inherit_identity(terms.select(*IDENTITY, *given)).withColumn("_owner", owner_key())
    inherited = materialize(inherited, "inherited-ids")
    first_ids = inherited.groupBy("corrected_chassis_no", "_owner").agg(
        F.min_by("customer_id", history_sort_key()).alias("_first_customer")
    )
    unified = (
        inherited.join(first_ids, ["corrected_chassis_no", "_owner"], "left")
        .withColumn("customer_id", F.col("_first_customer"))
        .drop("_first_customer", "_owner")
    )
    others = [c for c in terms.columns if c not in unified.columns]
    return unified.join(terms.select("row_id", *others), "row_id") if others else unified
