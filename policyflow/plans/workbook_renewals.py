"""From raw policy workbooks to merged terms with customer, renewal status and tenure, in one job.

The rows of all workbooks are gathered into one feed, validated, reduced to one row per
policy number, resolved as in ``policyflow.plans.consolidate`` and given the facts of
``policyflow.plans.renewal_tenure``.  Rows are numbered by path, sheet and row, so the
order in which files are listed changes nothing.  Every row ends up either in the result
or, with its reason, in the log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyflow.functions.text import clean_policy_number
from policyflow.operators.cleaning import add_identity_columns
from policyflow.operators.dedupe import mark_winners
from policyflow.operators.identity import IDENTITY
from policyflow.operators.ordering import dense_rank_values
from policyflow.operators.quality import REASON, first_failure, kept_rows, rejected_rows
from policyflow.operators.renewals import DEFAULT_AS_OF
from policyflow.plans.consolidate import BLANK_CHASSIS, resolve_terms
from policyflow.plans.renewal_tenure import renewals_and_tenure
from policyflow.plans.workbook_policies import workbook_policies
from policyflow.session import materialize, temporary_tables
from policyflow.sources.tables import write_rejects, write_table
from policyflow.sources.workbooks import decode_files_once, workbook_errors

INVALID_POLICY = "Invalid policy_no"
INVALID_PREMIUM = "Invalid net_premium"
INVALID_DATES = "Invalid policy_start_date/policy_end_date"
DUPLICATE_POLICY = "Duplicate policy, keeping highest premium"

PLACE = ["source_path", "sheet_name", "row_index"]
RESULT = [
    *PLACE, "policy_no", "policy_start_date", "policy_end_date", "corrected_chassis_no", "corrected_name", "customer_id",
    "renewed_flag", "old_policy_no", "initial_policy_no", "customer_tenure", "new_customers",
]
# A sheet's rows are numbered from its rank times two to this power.
SHEET_BITS = 32


def number_rows(rows: DataFrame) -> DataFrame:
    """Add ``row_id``, unique and ascending by path, sheet name (both in binary order) and row.

    Only the sheets are ranked; their rows keep the distances they have in the sheet.
    """
    sheet = F.struct("source_path", "sheet_name")
    ranks = dense_rank_values(rows.select(sheet.alias("sheet")).distinct(), "sheet").select("sheet.*", "rank")
    numbered = rows.join(ranks, ["source_path", "sheet_name"])
    return numbered.withColumn("row_id", F.shiftleft("rank", SHEET_BITS) + F.col("row_index")).drop("rank")


def tag_workbook_policies(rows: DataFrame) -> DataFrame:
    """Cleaned rows with ``removal_reason``: null for the one row that stays of each valid policy.

    ``raw_policy_no`` is the number as stored.  Of several valid rows of one policy the one with the
    highest premium stays, the first of them on a tie.
    """
    rows = rows.withColumns({"raw_policy_no": F.col("policy_no"), "policy_no": clean_policy_number("policy_no")})
    premium = F.col("net_premium")
    rules = [
        (INVALID_POLICY, F.col("policy_no").isNull()),
        (INVALID_PREMIUM, ~F.coalesce((premium > 0) & ~F.isnan(premium), F.lit(False))),
        (INVALID_DATES, F.col("policy_start_date").isNull() | F.col("policy_end_date").isNull()),
        (BLANK_CHASSIS, F.coalesce(F.col("cleaned_chassis_no") == "", F.lit(True))),
    ]
    rows = materialize(add_identity_columns(number_rows(rows)).withColumn(REASON, first_failure(rules)), "workbook-rows")
    best = F.max_by("row_id", F.struct("net_premium", -F.col("row_id")))
    winners = kept_rows(rows).groupBy("policy_no").agg(best.alias("row_id"))
    duplicate = F.col(REASON).isNull() & ~F.col("_stays")
    return mark_winners(rows, winners, "_stays").withColumn(REASON, F.when(duplicate, DUPLICATE_POLICY).otherwise(F.col(REASON))).drop("_stays")


def policies_to_renewals(rows: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """``(facts, dropped)`` for rows as ``workbook_policies`` gives them; each row stands in one of both."""
    tagged = tag_workbook_policies(rows)
    # Workbook rows have no booking month.
    terms, merged_away = resolve_terms(kept_rows(tagged).drop(REASON).withColumn("month", F.lit(None).cast("string")))
    terms = materialize(terms.select(*IDENTITY, "policy_no", *PLACE), "workbook-terms")
    facts = renewals_and_tenure(terms, as_of).withColumnRenamed("New Customers", "new_customers").select(*RESULT)
    log = [*PLACE, "raw_policy_no", "policy_no", REASON]
    return facts, rejected_rows(tagged).select(*log).unionByName(merged_away.select(*log))


def workbooks_to_renewals(
    files: DataFrame, target: str, rejects_target: str, errors_target: str, run_time: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> None:
    """Replace the table of terms and facts, the log of dropped rows and the log of unreadable files."""
    with temporary_tables(files.sparkSession):
        decoded = decode_files_once(files)
        write_table(workbook_errors(decoded).withColumn("logged_at", F.lit(run_time)), errors_target)
        facts, dropped = policies_to_renewals(workbook_policies(decoded), as_of)
        write_table(facts, target)
        write_rejects(dropped, rejects_target, run_time)
