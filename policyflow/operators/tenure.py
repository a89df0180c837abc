"""Term length, yearly customer coverage, cumulative tenure and new-business flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policyflow.functions.dates import calendar_months, tenure_years


def add_policy_tenure(terms: DataFrame) -> DataFrame:
    """``policy_tenure_month``, ``policy_tenure`` (years, half to even), ``start_year``, ``end_year``."""
    months = calendar_months("policy_start_date", "policy_end_date")
    return terms.withColumns(
        {
            "policy_tenure_month": months,
            "policy_tenure": tenure_years(months),
            "start_year": F.year("policy_start_date").cast("int"),
            "end_year": F.year("policy_end_date").cast("int"),
        }
    )


def yearly_coverage(terms: DataFrame) -> DataFrame:
    """Per (customer, start year): covered span in calendar months and running tenure.

    The span runs from the year's earliest start to its latest end, so gaps
    inside it count.  The running sum is a window over one customer's years,
    a handful of rows per partition key after the aggregation.
    """
    dated = terms.filter(F.col("policy_start_date").isNotNull() & F.col("policy_end_date").isNotNull())
    yearly = dated.groupBy("customer_id", F.year("policy_start_date").cast("int").alias("start_year")).agg(
        F.min("policy_start_date").alias("first_start"),
        F.max("policy_end_date").alias("last_end"),
    )
    yearly = yearly.withColumn("yearly_tenure_months", calendar_months("first_start", "last_end"))
    running = Window.partitionBy("customer_id").orderBy("start_year").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    yearly = yearly.withColumn("cumulative_tenure_months", F.sum("yearly_tenure_months").over(running).cast("long"))
    return yearly.withColumns(
        {
            "tenure_decimal": F.col("cumulative_tenure_months") / F.lit(12.0),
            "customer_tenure": tenure_years("cumulative_tenure_months"),
        }
    )


def first_policy_years(terms: DataFrame) -> DataFrame:
    """Each customer's smallest start year (null when the customer has no dated term)."""
    return terms.groupBy("customer_id").agg(F.min(F.year("policy_start_date")).cast("int").alias("firstyearpolicy"))


def add_new_customer_flags(terms: DataFrame) -> DataFrame:
    """``firstyearpolicy``, ``new_customer`` (``<year>_<id>`` or empty) and ``new_customers`` (Yes/No).

    The first year comes from a partial aggregation joined back on the
    customer id, so a very large customer is combined map-side.
    """
    df = terms.join(first_policy_years(terms), "customer_id", "left")
    first_year = F.coalesce(F.year("policy_start_date") == F.col("firstyearpolicy"), F.lit(False))
    new_customer = F.when(
        first_year, F.concat_ws("_", F.col("firstyearpolicy").cast("string"), F.col("customer_id"))
    ).otherwise(F.lit(""))
    return df.withColumn("new_customer", new_customer).withColumn(
        "new_customers", F.when(F.col("new_customer") != "", F.lit("Yes")).otherwise(F.lit("No"))
    )
