"""Streaming versions of feed cleaning: outcome counts and per-row outcomes kept current.

Both jobs consume a streaming DataFrame of staged rows (for example
``spark.readStream.schema(s).parquet(landing)``) through ``foreachBatch``.
Every micro-batch writes only narrow, per-batch ledgers (see
``policyflow.streaming.ledger``); the current result is a small aggregation
over those ledgers.  Source offsets and ledgers together make a restart
resume exactly where the last committed batch ended.

Base feed: the outcome counts do not depend on which copy of a repeated row
arrives first.  A streaming aggregation keeps the number of copies of each
distinct row content in Spark's state store; each batch records only the
contents it changed, and the counts are derived from the latest copy
numbers.

PR feed: row-local rules are final when a row arrives; the duplicate-key rule
is decided by the best row per policy key over everything seen so far, so a
later copy issued later displaces the earlier kept row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampNTZType

from policyflow.functions.dates import as_timestamp
from policyflow.functions.text import amount_is_valid
from policyflow.operators.dedupe import fingerprint
from policyflow.operators.quality import KEPT, REASON
from policyflow.plans import base_feed as base
from policyflow.plans import pr_feed as pr
from policyflow.streaming.ledger import ledger_path, read_ledger, write_batch

FP_SCHEMA = StructType(
    [
        StructField("_fp", StringType()),
        StructField("copies", LongType()),
        StructField("policy_no", StringType()),
        StructField("_premium_ok", BooleanType()),
        StructField("_dates_ok", BooleanType()),
    ]
)


def base_row_flags(rows: DataFrame) -> DataFrame:
    """Row fingerprint, policy number and the two row-local rule results of staged base rows."""
    raw_cols = [c for c in rows.columns if c != "row_id"]
    types = dict(rows.dtypes)
    start = as_timestamp("policy_start_date", types["policy_start_date"])
    end = as_timestamp("policy_end_date", types["policy_end_date"])
    return rows.select(
        F.hex(fingerprint(raw_cols)).alias("_fp"),
        F.col("policy_no").cast("string").alias("policy_no"),
        amount_is_valid("total_premium_payable").alias("_premium_ok"),
        (start.isNotNull() & end.isNotNull()).alias("_dates_ok"),
    )


def base_copy_counts(rows: DataFrame) -> DataFrame:
    """Streaming aggregation: copies seen so far of each distinct row content.

    Copies of one content agree on every column, so the policy number and
    rule results are the same for all of them.
    """
    return (
        base_row_flags(rows)
        .groupBy("_fp")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.first("policy_no").alias("policy_no"),
            F.first("_premium_ok").alias("_premium_ok"),
            F.first("_dates_ok").alias("_dates_ok"),
        )
    )


def base_quality_batch(state_dir: str):
    """``foreachBatch`` function recording the contents whose copy count changed in a batch."""

    def process(updates: DataFrame, batch_id: int) -> None:
        write_batch(updates.select(*FP_SCHEMA.fieldNames()), state_dir, "copy_counts", batch_id)

    return process


def base_quality_summary(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current outcome counts of the base feed, one row per outcome.

    Built from the latest copy count of every distinct content: repeated
    copies are duplicates, the first copy is checked by the row rules, and
    each policy number (null as one group) among the passing contents keeps
    exactly one row.
    """
    latest = read_ledger(spark, state_dir, "copy_counts", FP_SCHEMA).groupBy("_fp").agg(
        F.max("copies").alias("copies"),
        F.first("policy_no").alias("policy_no"),
        F.first("_premium_ok").alias("_premium_ok"),
        F.first("_dates_ok").alias("_dates_ok"),
    )
    candidate = F.col("_premium_ok") & F.col("_dates_ok")
    null_group = F.max(F.when(candidate & F.col("policy_no").isNull(), F.lit(1)).otherwise(F.lit(0)))
    totals = latest.agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("dup_rows"),
        F.count(F.when(~F.col("_premium_ok"), F.lit(1))).alias("bad_premium"),
        F.count(F.when(F.col("_premium_ok") & ~F.col("_dates_ok"), F.lit(1))).alias("bad_dates"),
        F.count(F.when(candidate, F.lit(1))).alias("candidates"),
        (F.countDistinct(F.when(candidate, F.col("policy_no"))) + F.coalesce(null_group, F.lit(0))).alias("kept"),
    )
    outcomes = [
        (base.DUPLICATE_ROW, F.col("dup_rows")),
        (base.INVALID_PREMIUM, F.col("bad_premium")),
        (base.INVALID_DATES, F.col("bad_dates")),
        (base.DUPLICATE_POLICY, F.col("candidates") - F.col("kept")),
        (KEPT, F.col("kept")),
    ]
    stacked = F.array(*[F.struct(F.lit(name).alias("outcome"), value.cast("long").alias("rows")) for name, value in outcomes])
    return totals.select(F.inline(stacked))


def start_base_quality_stream(
    rows: DataFrame, state_dir: str, checkpoint_location: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start the base outcome-count job on a streaming DataFrame of staged base rows.

    The copy count per content lives in Spark's state store (checkpointed
    with the query); each micro-batch only records the contents it changed.
    """
    writer = (
        base_copy_counts(rows)
        .writeStream.outputMode("update")
        .foreachBatch(base_quality_batch(state_dir))
        .option("checkpointLocation", checkpoint_location)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


# ------------------------------------------------------------------ PR feed

ROW_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        StructField("_local_reason", StringType()),
        StructField("policy_key", StringType()),
        StructField("policy_issue_date", TimestampNTZType()),
    ]
)
BEST_SCHEMA = StructType(
    [
        StructField("policy_key", StringType()),
        StructField("row_id", LongType()),
        StructField("policy_issue_date", TimestampNTZType()),
        StructField("_has_issue", BooleanType()),
    ]
)


def pr_cleaning_batch(state_dir: str):
    """``foreachBatch`` function keeping outcomes, cleaned rows and the best row per key of each batch."""

    def process(batch: DataFrame, batch_id: int) -> None:
        prepared = pr.prepare_pr_rows(batch).persist()
        try:
            write_batch(prepared.select(*ROW_SCHEMA.fieldNames()), state_dir, "rows", batch_id)
            passed = prepared.filter(F.col("_local_reason").isNull()).drop("_local_reason")
            write_batch(passed, state_dir, "passed", batch_id)
            best = pr.latest_issue_winners(prepared).select(
                "policy_key", "row_id", "policy_issue_date", F.col("policy_issue_date").isNotNull().alias("_has_issue")
            )
            write_batch(best, state_dir, "best", batch_id)
        finally:
            prepared.unpersist()

    return process


def _current_winners(spark: SparkSession, state_dir: str) -> DataFrame:
    """The row that each policy key keeps, judged over everything received so far."""
    best = read_ledger(spark, state_dir, "best", BEST_SCHEMA)
    return best.groupBy("policy_key").agg(F.max_by("row_id", pr.issue_order()).alias("row_id")).select("row_id")


def pr_cleaning_outcomes(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current outcome of every PR row received so far (``removal_reason`` null when kept)."""
    rows = read_ledger(spark, state_dir, "rows", ROW_SCHEMA).drop("batch_id")
    winners = _current_winners(spark, state_dir).withColumn("_winner", F.lit(True))
    tagged = rows.join(winners, "row_id", "left")
    reason = F.coalesce(
        F.col("_local_reason"),
        F.when(~F.coalesce(F.col("_winner"), F.lit(False)), F.lit(pr.DUPLICATE_KEY)),
    )
    return tagged.select("row_id", reason.alias(REASON))


def processed_pr_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """The processed PR table: the cleaned rows that are kept as of the last batch.

    Holds the same rows and columns as the table that the batch job writes.
    A row displaced by a later issue leaves it without any file being
    rewritten.  The stream must have finished at least one batch.
    """
    passed = spark.read.parquet(ledger_path(state_dir, "passed")).drop("batch_id")
    return pr.add_tax(passed.join(_current_winners(spark, state_dir), "row_id", "left_semi"), F.lit(True))


def start_pr_cleaning_stream(
    rows: DataFrame, state_dir: str, checkpoint_location: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start the PR cleaning job on a streaming DataFrame of staged PR rows."""
    writer = rows.writeStream.foreachBatch(pr_cleaning_batch(state_dir)).option(
        "checkpointLocation", checkpoint_location
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
