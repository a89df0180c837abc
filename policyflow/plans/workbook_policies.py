"""One staged policy feed from all workbooks, whose sheets name and order their columns differently."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyflow.functions.dates import as_timestamp
from policyflow.functions.text import parse_amount
from policyflow.operators.schema import BASE_ALIASES
from policyflow.session import temporary_tables
from policyflow.sources.tables import write_table
from policyflow.sources.workbooks import cell_text, decode_files_once, sheet_headers, workbook_errors

TEXTS = ["policy_no", "insured_name", "chassis_no", "engine_no", "veh_reg_no", "model", "new_branch_name_2"]
DATES = ["policy_start_date", "policy_end_date"]
PREMIUM = "net_premium"
RESULT = ["policy_no", *DATES, *TEXTS[1:], PREMIUM]


def _canonical_columns(decoded: DataFrame) -> DataFrame:
    """The columns of every sheet that has policy numbers: canonical name, and rank among columns of one name.

    A column that has the canonical name itself comes before its aliases, which follow
    from left to right.
    """
    named = F.regexp_replace("column_name", "_+", "_")
    aliases = F.create_map(*[F.lit(text) for pair in BASE_ALIASES.items() for text in pair])
    headers = sheet_headers(decoded).withColumn("named", named).withColumn("canonical", F.coalesce(aliases[F.col("named")], "named"))
    headers = headers.select("source_path", "sheet_name", F.col("position").alias("col_index"), "canonical",
                             F.struct((F.col("named") != F.col("canonical")).alias("alias"), "position").alias("rank"))
    policies = headers.where(F.col("canonical") == "policy_no").select("source_path", "sheet_name").distinct()
    return headers.join(policies, ["source_path", "sheet_name"], "left_semi")


def workbook_policies(decoded: DataFrame) -> DataFrame:
    """One row per data row with any value, of all sheets that have policy numbers.

    Column names are data here: cells meet the columns of their sheet in one join, so
    all sheets are read by one job.  Where several columns of a sheet mean the
    same, the first that has a value in the row counts.  Dates are date cells or readable text,
    premiums numbers or readable text; a cell that can't be read gives null.
    """
    cells = decoded.where((F.col("record") == "cell") & (F.col("row_index") > 0)).select(
        "source_path", "sheet_name", "row_index", "col_index",
        F.struct("kind", "text_value", "number_value", "boolean_value", "date_value").alias("cell"))
    named = cells.join(_canonical_columns(decoded), ["source_path", "sheet_name", "col_index"])
    first = lambda name: F.min_by("cell", F.when(F.col("canonical") == name, F.col("rank"))).alias(name)
    rows = named.groupBy("source_path", "sheet_name", "row_index").agg(*[first(name) for name in RESULT])

    def date(name: str) -> Column:
        return F.coalesce(f"{name}.date_value", as_timestamp(F.col(f"{name}.text_value"), "string")).alias(name)

    values = {name: cell_text(F.col(name)).alias(name) for name in TEXTS} | {name: date(name) for name in DATES}
    values[PREMIUM] = F.coalesce(f"{PREMIUM}.number_value", parse_amount(f"{PREMIUM}.text_value")).alias(PREMIUM)
    return rows.select("source_path", "sheet_name", "row_index", *[values[name] for name in RESULT])


def load_workbook_policies(files: DataFrame, target: str, errors_path: str) -> None:
    """Replace ``target`` with the policy rows of all workbooks, and the log at ``errors_path`` with the unreadable files."""
    logged_at = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    with temporary_tables(files.sparkSession):
        decoded = decode_files_once(files)
        write_table(workbook_errors(decoded).withColumn("logged_at", F.lit(logged_at)), errors_path)
        write_table(workbook_policies(decoded), target)
