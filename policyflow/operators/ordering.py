"""Global ordering without a single-partition window.

``dense_rank_values`` numbers the distinct values of a column in sort order.
An un-partitioned window would pull every row into one task; instead the
distinct values are range-partitioned (and written once, so the sampled
range bounds stay fixed), numbered inside each range partition with a
window over that partition only, and shifted by the number of values in
the partitions before it - one count per partition, combined on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from policyflow.operators.segmented import PART, range_partition


def dense_rank_values(df: DataFrame, value: str, partitions: int | None = None) -> DataFrame:
    """Distinct values of ``value`` with ``rank`` 1..k in binary sort order (nulls last)."""
    spark = df.sparkSession
    ranged = range_partition(df.select(value).distinct(), [], [value], partitions)
    counts = sorted(ranged.groupBy(PART).count().collect(), key=lambda r: r[PART])
    offsets, running = [], 0
    for row in counts:
        offsets.append((row[PART], running))
        running += row["count"]
    schema = StructType().add(PART, IntegerType()).add("_offset", LongType())
    edges = F.broadcast(spark.createDataFrame(offsets, schema))
    local = F.row_number().over(Window.partitionBy(PART).orderBy(F.col(value).asc_nulls_last()))
    return (
        ranged.join(edges, PART)
        .withColumn("rank", (local + F.col("_offset")).cast("long"))
        .select(value, "rank")
    )
