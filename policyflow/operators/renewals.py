"""Renewal histories: flags, links, chain roots and chain summaries.

A *history* is the ordered list of terms of one vehicle and one owner:
``corrected_chassis_no`` and ``corrected_name`` (null as empty), ordered by
start, end and ``row_id`` ascending with nulls last.  A term is *linked* to
its predecessor when the whole days from the predecessor's end to its start
lie in 0..5.  Neighbours and running values come from ``policyflow.operators.segmented``:
windows per (range partition, history) with the partition edges stitched
from one summary row per partition, so a very long history is spread over
many tasks instead of one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyflow.functions.dates import elapsed_days
from policyflow.operators.dedupe import ascending_nulls_last
from policyflow.operators.segmented import running_last_marked, with_neighbours

DEFAULT_AS_OF = dt.datetime(2024, 6, 30)
MIN_GAP_DAYS = 0
MAX_GAP_DAYS = 5

RENEWED, LAPSED, OPEN = 1, 0, 2


HISTORY_KEYS = ["corrected_chassis_no", "_owner"]
TERM_ORDER = ["policy_start_date", "policy_end_date", "row_id"]


def owner_key() -> Column:
    return F.coalesce(F.col("corrected_name"), F.lit(""))


def term_order() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in TERM_ORDER]


def history_sort_key() -> Column:
    """Struct ordering rows of all histories by (vehicle, owner, start, end, row_id), nulls last."""
    return ascending_nulls_last(*HISTORY_KEYS, *TERM_ORDER)


def add_history_links(terms: DataFrame) -> DataFrame:
    """Add neighbour facts of each term in its history.

    ``next_start``, ``gap_to_next`` (days from this end to the next start),
    ``prev_policy_no``, ``gap_from_prev`` and ``linked`` (never null), plus
    ``_owner`` and the ``_part`` of the balanced range partitioning.  All
    columns of ``terms`` are written once on the way, so pass only those
    needed; without ``policy_no`` there is no ``prev_policy_no``.
    """
    number = ["policy_no"] if "policy_no" in terms.columns else []
    df = with_neighbours(
        terms.withColumn("_owner", owner_key()),
        HISTORY_KEYS,
        TERM_ORDER,
        [*number, "policy_start_date", "policy_end_date"],
    )
    df = df.withColumnsRenamed(
        {"next_policy_start_date": "next_start", "prev_policy_end_date": "prev_row_end"}
    ).drop("next_policy_no", "next_policy_end_date", "prev_policy_start_date")
    df = df.withColumns(
        {
            "gap_to_next": F.when(F.col("_has_next"), elapsed_days("policy_end_date", "next_start")),
            "gap_from_prev": F.when(F.col("_has_prev"), elapsed_days("prev_row_end", "policy_start_date")),
        }
    )
    return df.withColumn(
        "linked",
        F.coalesce(F.col("gap_from_prev").between(MIN_GAP_DAYS, MAX_GAP_DAYS), F.lit(False)),
    ).drop("_has_next", "_has_prev")


def add_renewal_status(terms: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Add ``renewed_flag``, ``renewed_policy_date`` and ``policy_renew_days_difference``.

    Flag 1: the next term of the history starts 0-5 days after this one ends.
    Flag 2: otherwise, the term ends after ``as_of`` (still open).  Flag 0:
    lapsed.  On flag 1 rows the next start and the gap are reported.
    """
    df = terms if "linked" in terms.columns else add_history_links(terms)
    renewed = F.coalesce(F.col("gap_to_next").between(MIN_GAP_DAYS, MAX_GAP_DAYS), F.lit(False))
    as_of_lit = F.lit(as_of).cast("timestamp_ntz")
    flag = (
        F.when(renewed, F.lit(RENEWED))
        .when(F.coalesce(F.col("policy_end_date") > as_of_lit, F.lit(False)), F.lit(OPEN))
        .otherwise(F.lit(LAPSED))
    )
    return df.withColumns(
        {
            "renewed_flag": flag.cast("int"),
            "renewed_policy_date": F.when(renewed, F.col("next_start")),
            "policy_renew_days_difference": F.when(renewed, F.col("gap_to_next")).cast("int"),
        }
    )


def add_old_policy(terms: DataFrame) -> DataFrame:
    """``old_policy_no``: the predecessor's number on linked rows, else null."""
    df = terms if "linked" in terms.columns else add_history_links(terms)
    return df.withColumn("old_policy_no", F.when(F.col("linked"), F.col("prev_policy_no")))


def add_chain_roots(terms: DataFrame) -> DataFrame:
    """``initial_policy_no``: first policy of the unbroken chain, restarting after each lapse.

    Also adds ``chain_first_row_id``.  The chain start is the latest unlinked
    row at or before the current row of the history, carried across range
    partitions so one long history never sits in a single task.
    """
    df = terms if "linked" in terms.columns else add_history_links(terms)
    df = running_last_marked(
        df,
        HISTORY_KEYS,
        TERM_ORDER,
        ~F.col("linked"),
        F.struct(F.col("policy_no").alias("p"), F.col("row_id").alias("r")),
        "_chain",
    )
    return df.withColumns({"initial_policy_no": F.col("_chain.p"), "chain_first_row_id": F.col("_chain.r")}).drop(
        "_chain"
    )


def add_chain_roots_as_written(terms: DataFrame) -> DataFrame:
    """``initial_policy_no`` with the root fixed at the history's first renewal.

    Linked rows take the predecessor's number seen at the first linked row of
    the history and keep it even after later lapses; unlinked rows take their
    own number.  The first renewal of each history comes from a partial
    aggregation joined back on the history key.
    """
    df = terms if "linked" in terms.columns else add_history_links(terms)
    roots = df.groupBy(*HISTORY_KEYS).agg(
        F.min_by(F.struct(F.col("prev_policy_no").alias("p")), F.when(F.col("linked"), history_sort_key())).alias(
            "_root"
        )
    )
    joined = df.join(roots, HISTORY_KEYS, "left")
    return joined.withColumn(
        "initial_policy_no",
        F.when(F.col("linked"), F.col("_root.p")).otherwise(F.col("policy_no")),
    ).drop("_root")


def renewal_chain_lengths(terms: DataFrame) -> DataFrame:
    """One row per renewal chain: its vehicle, owner, root policy, term count and span."""
    df = add_chain_roots(terms)
    first = F.col("row_id") == F.col("chain_first_row_id")
    return df.groupBy(F.col("chain_first_row_id").alias("first_row_id")).agg(
        F.max_by("corrected_chassis_no", first).alias("corrected_chassis_no"),
        F.max_by("corrected_name", first).alias("corrected_name"),
        F.max_by("policy_no", first).alias("initial_policy_no"),
        F.count(F.lit(1)).alias("terms"),
        F.max_by("policy_start_date", first).alias("chain_start"),
        F.max_by("policy_end_date", history_sort_key()).alias("chain_end"),
    )
