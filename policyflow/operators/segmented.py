"""Ordered neighbours and running values per key, balanced even when one key is huge.

A window partitioned by a key puts every row of that key into one task; one
vehicle (or the ``_`` key of rows without chassis and engine) holding a large
share of the rows would then stall the job.  Here the rows are instead
range-partitioned on (key, order), so a large key is split over several
contiguous partitions.  Windows then run per (range partition, key) inside
the JVM, and only the rows at partition edges need outside information: the
last row before and the first row after each partition, and the running
state carried into it.  Those summaries have one row per partition, are
collected to the driver, combined in partition order and broadcast back.

The range-partitioned rows are written once to the shared checkpoint
folder, because range bounds come from sampling and must not change if a
lost partition is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from policyflow.operators.dedupe import ascending_nulls_last
from policyflow.session import materialize

PART = "_part"


def range_partition(df: DataFrame, keys: Sequence[str], order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned on (keys, order) ascending with nulls last, tagged with their partition."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(c).asc_nulls_last() for c in [*keys, *order]]
    ranged = df.repartitionByRange(n, *sort).withColumn(PART, F.spark_partition_id())
    return materialize(ranged, "ranged")


def local_window(keys: Sequence[str], order: Sequence[str]) -> Window:
    return Window.partitionBy(PART, *keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])


def _same_keys(keys: Sequence[str], struct_col: str) -> Column:
    cond = F.col(struct_col).isNotNull()
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"{struct_col}.{k}"))
    return cond


def _edges(spark, rows: list, schema: StructType) -> DataFrame:
    return F.broadcast(spark.createDataFrame(rows, schema))


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Add ``prev_<c>``/``next_<c>`` for each column in ``carry`` and ``_has_prev``/``_has_next``.

    Neighbours are taken within each key in (order) ascending with nulls
    last; ``order`` must end in a unique column.  The result keeps the
    ``_part`` column of the range partitioning for later steps.
    """
    ranged = range_partition(df, keys, order, partitions)
    spark = df.sparkSession
    sort_key = ascending_nulls_last(*keys, *order)
    payload = F.struct(*[F.col(c) for c in dict.fromkeys([*keys, *carry])])
    bounds = (
        ranged.groupBy(PART)
        .agg(F.min_by(payload, sort_key).alias("first"), F.max_by(payload, sort_key).alias("last"))
        .collect()
    )
    bounds = sorted(bounds, key=lambda r: r[PART])
    payload_type = ranged.select(payload.alias("p")).schema["p"].dataType
    edge_rows = []
    for i, row in enumerate(bounds):
        before = bounds[i - 1]["last"] if i > 0 else None
        after = bounds[i + 1]["first"] if i + 1 < len(bounds) else None
        edge_rows.append((row[PART], before, after))
    edge_schema = StructType().add(PART, IntegerType()).add("_before", payload_type).add("_after", payload_type)
    edges = _edges(spark, edge_rows, edge_schema)

    w = local_window(keys, order)
    out = ranged.join(edges, PART, "left")
    local_prev = F.lag(F.lit(True)).over(w)
    local_next = F.lead(F.lit(True)).over(w)
    out = out.withColumns({"_lp": F.coalesce(local_prev, F.lit(False)), "_ln": F.coalesce(local_next, F.lit(False))})
    out = out.withColumns(
        {
            "_xp": ~F.col("_lp") & _same_keys(keys, "_before"),
            "_xn": ~F.col("_ln") & _same_keys(keys, "_after"),
        }
    )
    cols = {}
    for c in carry:
        cols[f"prev_{c}"] = F.when(F.col("_lp"), F.lag(c).over(w)).when(F.col("_xp"), F.col(f"_before.{c}"))
        cols[f"next_{c}"] = F.when(F.col("_ln"), F.lead(c).over(w)).when(F.col("_xn"), F.col(f"_after.{c}"))
    cols["_has_prev"] = F.col("_lp") | F.col("_xp")
    cols["_has_next"] = F.col("_ln") | F.col("_xn")
    return out.withColumns(cols).drop("_before", "_after", "_lp", "_ln", "_xp", "_xn")


def running_last_marked(
    ranged: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    mark: Column,
    value: Column,
    name: str,
) -> DataFrame:
    """``name`` = ``value`` of the latest row at or before each row, within its key, where ``mark`` holds.

    ``ranged`` must come from ``range_partition``/``with_neighbours`` (it
    carries ``_part``).  Inside a partition this is a running window; the
    state entering each partition is the last marked value of the previous
    partitions' trailing rows of the same key, combined on the driver from
    one summary row per partition.
    """
    spark = ranged.sparkSession
    w = local_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = F.when(mark, F.struct(value.alias("v")))
    df = ranged.withColumn("_running_state", F.last(marked, ignorenulls=True).over(w))
    sort_key = ascending_nulls_last(*keys, *order)
    key_struct = F.struct(*[F.col(k) for k in keys]) if keys else F.struct(F.lit(0).alias("_all"))
    summary = (
        df.groupBy(PART)
        .agg(
            F.min_by(key_struct, sort_key).alias("first_key"),
            F.max_by(key_struct, sort_key).alias("last_key"),
            F.max_by(
                F.struct(key_struct.alias("k"), F.struct(value.alias("v")).alias("s")), F.when(mark, sort_key)
            ).alias("last_mark"),
        )
        .collect()
    )
    summary = sorted(summary, key=lambda r: r[PART])
    carries = []
    carry_out = None
    prev_last_key = None
    for row in summary:
        carry_in = carry_out if prev_last_key is not None and prev_last_key == row["first_key"] else None
        carries.append((row[PART], carry_in))
        mark_row = row["last_mark"]
        if mark_row is not None and mark_row["k"] == row["last_key"]:
            carry_out = mark_row["s"]
        elif row["first_key"] == row["last_key"]:
            carry_out = carry_in
        else:
            carry_out = None
        prev_last_key = row["last_key"]
    value_type = df.select(F.struct(value.alias("v")).alias("s")).schema["s"].dataType
    key_type = df.select(key_struct.alias("k")).schema["k"].dataType
    edge_schema = StructType().add(PART, IntegerType()).add("_carry", value_type).add("_first_key", key_type)
    first_keys = {row[PART]: row["first_key"] for row in summary}
    edges = _edges(spark, [(part, carry, first_keys[part]) for part, carry in carries], edge_schema)
    joined = df.join(edges, PART, "left")
    in_first_group = F.col("_carry").isNotNull() & (key_struct == F.col("_first_key"))
    result = F.coalesce(F.col("_running_state"), F.when(in_first_group, F.col("_carry"))).getField("v")
    return joined.withColumn(name, result).drop("_running_state", "_carry", "_first_key")


def running_count(ranged: DataFrame, keys: Sequence[str], order: Sequence[str], mark: Column, name: str) -> DataFrame:
    """``name`` = how many rows at or before each row, within its key, ``mark`` holds for.

    ``ranged`` must come from ``range_partition``/``with_neighbours``.  A count that is still open at the
    end of a partition is carried into the next one, from one summary row per
    partition.
    """
    window = local_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = ranged.withColumn(name, F.count(F.when(mark, F.lit(1))).over(window))
    key, sort_key = F.struct(*keys), ascending_nulls_last(*keys, *order)
    summary = df.groupBy(PART).agg(
        F.min_by(key, sort_key).alias("first_key"), F.max_by(key, sort_key).alias("last_key"), F.max_by(name, sort_key).alias("counted"))
    carries, last_key, counted = [], None, 0
    for row in sorted(summary.collect(), key=lambda r: r[PART]):
        carried = counted if row["first_key"] == last_key else 0
        carries.append((row[PART], row["first_key"], carried))
        last_key, counted = row["last_key"], row["counted"] + (carried if row["first_key"] == row["last_key"] else 0)
    schema = StructType().add(PART, IntegerType()).add("_first_key", df.select(key.alias("k")).schema["k"].dataType).add("_carried", LongType())
    carried = F.when(key.eqNullSafe(F.col("_first_key")), F.col("_carried")).otherwise(F.lit(0))
    return df.join(_edges(df.sparkSession, carries, schema), PART, "left").withColumn(name, F.col(name) + carried).drop("_first_key", "_carried")
