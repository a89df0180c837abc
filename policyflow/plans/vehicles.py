"""Vehicles across both feeds: which rows describe one vehicle, and one record for each.

A vehicle's chassis, engine and registration numbers are damaged or missing in
some rows.  Rows that share any usable number are linked, and everything linked,
however indirectly, is one vehicle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyflow.functions.dates import as_timestamp
from policyflow.functions.text import clean_policy_number
from policyflow.operators.cleaning import add_identity_columns
from policyflow.operators.components import connected_components
from policyflow.operators.resolution import UNREGISTERED
from policyflow.operators.schema import FEED_ALIASES, map_columns
from policyflow.session import materialize, temporary_tables
from policyflow.sources.tables import write_table

NUMBERS = {"chassis_no": "cleaned_chassis_no", "engine_no": "cleaned_engine_no", "veh_reg_no": "cleaned_veh_reg_no"}
DATES = ["policy_start_date", "policy_end_date"]


def usable_number(kind: str) -> Column:
    """A cleaned number that identifies a vehicle: null if it is empty, or the placeholder of unregistered vehicles."""
    value = F.col(NUMBERS[kind])
    usable = value != ""
    return F.when(usable & (value != UNREGISTERED) if kind == "veh_reg_no" else usable, value)


def vehicle_rows(base_feed: DataFrame, pr_feed: DataFrame) -> DataFrame:
    """Rows of both feeds with their usable numbers, cleaned names and parsed dates.

    ``first`` orders them, base rows before PR rows, then by ``row_id``.
    """
    frames = []
    for feed, staged in (("base", base_feed), ("pr", pr_feed)):
        df = add_identity_columns(map_columns(staged, FEED_ALIASES[feed]))
        types = dict(df.dtypes)
        frames.append(df.select(
            F.struct(F.lit(feed).alias("feed"), F.col("row_id").cast("long").alias("row_id")).alias("first"),
            *[usable_number(kind).alias(kind) for kind in NUMBERS],
            F.nullif("cleaned_model", F.lit("")).alias("model"), F.col("cleaned_insured_name").alias("owner"),
            clean_policy_number(F.col("policy_no").cast("string")).alias("policy_no"),
            *[as_timestamp(c, types[c]).alias(c) for c in DATES]))
    return frames[0].unionByName(frames[1])


def _linked(rows: DataFrame) -> DataFrame:
    """``rows`` with ``vehicle``, the first row of the vehicle each belongs to.

    A row is linked to the first row of each of its numbers, never to every other one,
    so that a number in a third of all rows adds only one link a row.
    """
    numbers = rows.select("first", F.explode(F.array(*[
        F.struct(F.lit(i).alias("kind"), F.col(kind).alias("number")) for i, kind in enumerate(NUMBERS)])).alias("n"))
    numbers = numbers.select("first", "n.*").where("number is not null")
    firsts = numbers.groupBy("kind", "number").agg(F.min("first").alias("b"), F.count("*").alias("n")).where("n > 1")
    links = numbers.join(firsts, ["kind", "number"]).select(F.col("first").alias("a"), "b")
    found = connected_components(links)
    return rows.join(found.withColumnRenamed("node", "first"), "first", "left").withColumn(
        "vehicle", F.coalesce("component", "first")).drop("component")


def resolve_vehicles(base_feed: DataFrame, pr_feed: DataFrame) -> DataFrame:
    """The vehicle of every row of either feed: its first row and how many rows it has."""
    rows = materialize(vehicle_rows(base_feed, pr_feed).select("first", *NUMBERS), "vehicle-numbers")
    linked = materialize(_linked(rows).select("first", "vehicle"), "vehicles")
    sizes = linked.groupBy("vehicle").agg(F.count("*").alias("vehicle_rows"))
    return linked.join(sizes, "vehicle").select(
        "first.*", F.col("vehicle.feed").alias("vehicle_feed"), F.col("vehicle.row_id").alias("vehicle_row_id"), "vehicle_rows")


def _fullest(value: str) -> Column:
    """The longest non-empty value of a vehicle, ties to its first row."""
    order = F.struct(-F.length(value), F.col("first"))
    return F.min_by(value, F.when(F.col(value).isNotNull(), order)).alias(value)


def vehicle_register(base_feed: DataFrame, pr_feed: DataFrame) -> DataFrame:
    """One master record per vehicle with any usable number.

    It has the fullest numbers and model, the count of distinct policies, the span of
    its cover, and the owner and policy of the row that starts last.
    """
    rows = _linked(materialize(vehicle_rows(base_feed, pr_feed), "vehicle-rows"))
    latest = F.when(F.col("policy_start_date").isNotNull(), F.struct(
        -F.unix_micros(F.col("policy_start_date").cast("timestamp")), F.col("first")))
    known = F.coalesce(*NUMBERS).isNotNull()
    return rows.where(known).groupBy("vehicle").agg(
        *[_fullest(c) for c in [*NUMBERS, "model"]],
        F.count_distinct("policy_no").alias("policies"),
        F.min("policy_start_date").alias("first_start"), F.max("policy_end_date").alias("last_end"),
        F.min_by("owner", latest).alias("last_owner"), F.min_by("policy_no", latest).alias("last_policy_no"),
    ).select(F.col("vehicle.feed").alias("vehicle_feed"), F.col("vehicle.row_id").alias("vehicle_row_id"), *NUMBERS, "model",
             "policies", "first_start", "last_end", "last_owner", "last_policy_no")


def write_vehicle_register(base_feed: DataFrame, pr_feed: DataFrame, target: str) -> None:
    """Replace ``target`` with the register."""
    with temporary_tables(base_feed.sparkSession):
        write_table(vehicle_register(base_feed, pr_feed), target)
