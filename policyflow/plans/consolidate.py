"""Merge the cleaned base and PR feeds into one table of policy terms.

Steps, in order:

1. Append both feeds on their shared canonical columns, tagged with
   ``file_source`` (base first; ``booked`` added where missing).
2. Reject rows without a usable chassis (``chassis no is blank``).
3. Repair identifiers of registered vehicles: the longest model per
   registration, then the longest chassis and engine per (registration,
   model).  ``repair=False`` keeps chassis and engine as they came.
4. ``formatted_month``, ``cleaned_chassis_engine_no`` and ``policy_key``.
5. Correct owner names per vehicle key (similarity >= 70), then vehicle keys
   per owner run (similarity >= 80).
6. Keep one row per vehicle term (``Duplicate vehicle term``) and then one
   row per policy term (``Duplicate policy term``).

Every dropped row is returned with its reason; kept plus rejected equals the
input.  ``prefer="latest_month"`` keeps the copy with the latest booking
month in step 6 instead of the first by key and name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from policyflow.functions.dates import parse_month_label
from policyflow.functions.text import composite_key
from policyflow.operators import resolution
from policyflow.operators.dedupe import ascending_nulls_last, descending_nulls_last, mark_winners
from policyflow.operators.quality import REASON
from policyflow.operators.schema import FILE_SOURCE, ensure_columns
from policyflow.plans.terms import chassis_key, merged_policy_key
from policyflow.session import materialize, temporary_tables
from policyflow.sources.tables import write_rejects, write_table

BLANK_CHASSIS = "chassis no is blank"
DUPLICATE_VEHICLE_TERM = "Duplicate vehicle term"
DUPLICATE_POLICY_TERM = "Duplicate policy term"

# Added to the row ids of the base feed: its merged ids are negative, so they
# never meet those of the PR feed and come first in every order.
BASE_ID_SHIFT = 1 - (1 << 63)


def append_cleaned_feeds(base_kept: DataFrame, pr_kept: DataFrame) -> DataFrame:
    """``UNION ALL`` of the columns both feeds share, plus ``file_source`` and ``booked``.

    Column order and types follow the base feed.  ``feed_row_id`` keeps the
    feed's own id; ``row_id`` is unique across feeds, negative for base rows.
    """
    frames = {}
    for feed, df in (("base", base_kept), ("pr", pr_kept)):
        df = df if "file_source" in df.columns else df.withColumn("file_source", F.lit(FILE_SOURCE[feed]))
        df = ensure_columns(df, {"booked": "string"})
        own = F.col("row_id").cast("long")
        frames[feed] = df.withColumns(
            {"feed_row_id": own, "row_id": own + F.lit(BASE_ID_SHIFT) if feed == "base" else own}
        )
    shared = [c for c in frames["base"].columns if c in set(frames["pr"].columns)]
    types = dict(frames["base"].dtypes)
    base_part = frames["base"].select(*shared)
    pr_part = frames["pr"].select(*[F.col(c).cast(types[c]).alias(c) for c in shared])
    return base_part.unionByName(pr_part)


def repair_identifiers(df: DataFrame, repair: bool = True) -> DataFrame:
    """Longest model per registration and, with ``repair``, its longest chassis and engine."""
    return resolution.repair_vehicle_ids(df, numbers=repair)


def consolidate_policies(
    base_kept: DataFrame, pr_kept: DataFrame, repair: bool = True, prefer: str = "key_and_name"
) -> tuple[DataFrame, DataFrame]:
    """``(kept, rejected)`` consolidated terms from the kept rows of both cleaned feeds."""
    return resolve_terms(append_cleaned_feeds(base_kept, pr_kept), repair, prefer)


def resolve_terms(merged: DataFrame, repair: bool = True, prefer: str = "key_and_name") -> tuple[DataFrame, DataFrame]:
    """``(kept, rejected)`` terms of one table of cleaned rows: steps 2 to 6.

    ``row_id`` is unique and gives the order of the rows; columns that no step needs are kept.
    """
    blank = F.coalesce(F.col("cleaned_chassis_no") == "", F.lit(True))
    rejected_blank = merged.filter(blank).withColumn(REASON, F.lit(BLANK_CHASSIS))
    usable = materialize(merged.filter(~blank), "merged-terms", compression="zstd")
    own_key = composite_key("cleaned_chassis_no", "cleaned_engine_no")
    # All steps work on keys, names and dates; the wide rows are joined to the outcome once.
    keys = usable.select("row_id", own_key.alias("cleaned_chassis_engine_no"), "cleaned_veh_reg_no", "cleaned_model", "cleaned_insured_name",
                         "policy_start_date", "policy_end_date", "policy_no", *(["month"] if prefer == "latest_month" else []))
    keys = repair_identifiers(keys, repair).drop("cleaned_veh_reg_no")
    keys = resolution.correct_insured_names(keys, keep=[c for c in keys.columns if c != "row_id"])
    keys = resolution.correct_vehicle_keys(keys, keep=[c for c in keys.columns if c != "row_id"])

    # The winner of a vehicle term brings its policy key along, so that the policy terms need no join.
    if prefer == "latest_month":
        vehicle_order = F.struct(descending_nulls_last(parse_month_label("month")), -F.col("row_id"))
        winner = F.max_by(F.struct("row_id", merged_policy_key().alias("policy_key")), vehicle_order)
    else:
        vehicle_order = ascending_nulls_last("cleaned_chassis_engine_no", "corrected_name", "row_id")
        winner = F.min_by(F.struct("row_id", merged_policy_key().alias("policy_key")), vehicle_order)
    vehicle_winners = keys.groupBy(chassis_key().alias("chassis_key")).agg(winner.alias("w")).select("chassis_key", "w.*")
    policy_winners = vehicle_winners.groupBy("policy_key").agg(F.min(F.struct("chassis_key", "row_id")).alias("w")).select("w.row_id")
    # Corrected values are stored only where they differ from the value they correct.
    outcome = keys.select(
        "row_id", "cleaned_model", F.col("cleaned_chassis_engine_no").alias("_key"),
        F.nullif("corrected_name", "cleaned_insured_name").alias("_name"), "name_similarity",
        F.nullif("corrected_chassis_no", "cleaned_chassis_engine_no").alias("_chassis"), "chassis_similarity",
    )
    tagged = mark_winners(mark_winners(outcome, vehicle_winners, "_vehicle_kept"), policy_winners, "_policy_kept")
    tagged = tagged.withColumn(
        REASON,
        F.when(~F.col("_vehicle_kept"), F.lit(DUPLICATE_VEHICLE_TERM)).when(
            ~F.col("_policy_kept"), F.lit(DUPLICATE_POLICY_TERM)
        ),
    ).drop("_vehicle_kept", "_policy_kept")
    tagged = usable.drop("cleaned_chassis_engine_no", "cleaned_model").join(tagged, "row_id")
    tagged = materialize(tagged.withColumn("_key", F.nullif(F.col("_key"), own_key)), "resolved-terms", compression="zstd")
    tagged = (
        tagged.withColumn("cleaned_chassis_engine_no", F.coalesce("_key", own_key))
        .withColumns(
            {
                "formatted_month": parse_month_label("month"),
                "policy_key": merged_policy_key(),
                "corrected_name": F.coalesce("_name", "cleaned_insured_name"),
                "corrected_chassis_no": F.coalesce("_chassis", "cleaned_chassis_engine_no"),
            }
        )
        .withColumn("chassis_key", chassis_key())
        .drop("_key", "_name", "_chassis")
    )
    kept = tagged.filter(F.col(REASON).isNull()).drop(REASON)
    rejected = tagged.filter(F.col(REASON).isNotNull()).unionByName(rejected_blank, allowMissingColumns=True)
    return kept, rejected


def write_consolidated_terms(
    base_kept: DataFrame, pr_kept: DataFrame, target: str, rejects_target: str, run_time: str, **options
) -> None:
    """``load_merged_terms`` for callers that don't need the counts."""
    load_merged_terms(base_kept, pr_kept, target, rejects_target, run_time, **options)


OUTCOMES = ["Merged", BLANK_CHASSIS, DUPLICATE_VEHICLE_TERM, DUPLICATE_POLICY_TERM]


def load_merged_terms(
    base_kept: DataFrame, pr_kept: DataFrame, target: str, rejects_target: str, run_time: str, **options
) -> DataFrame:
    """Write the merged terms and the log of dropped rows, and return the rows of each outcome.

    Both tables are replaced.  Dropped rows carry their reason and ``pipeline_run_time``.
    The counts are taken while the tables are written, so they are what is stored.
    ``options`` go to ``consolidate_policies``.
    """
    spark = base_kept.sparkSession
    merged, dropped = Observation("merged terms"), Observation("dropped terms")
    with temporary_tables(spark):
        kept, rejected = consolidate_policies(base_kept, pr_kept, **options)
        write_table(kept.observe(merged, F.count(F.lit(1)).alias(OUTCOMES[0])), target)
        counts = [F.count(F.when(F.col(REASON) == reason, F.lit(1))).alias(reason) for reason in OUTCOMES[1:]]
        write_rejects(rejected.observe(dropped, *counts), rejects_target, run_time)
    rows = merged.get | dropped.get
    return spark.createDataFrame([(outcome, rows[outcome]) for outcome in OUTCOMES], "outcome string, rows long")
