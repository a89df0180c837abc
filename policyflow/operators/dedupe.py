"""Deduplication primitives that stay correct and balanced under skewed keys.

A group's winner is found with a partial (map-side) aggregation, so a key
holding a large share of the rows is combined before it is shuffled.  The
winners are then matched back by the unique ``row_id``, which spreads evenly
across partitions, instead of ranking every row inside one window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyflow.functions.text import col_


def fingerprint(cols: Sequence[str]) -> Column:
    """SHA-256 of the row's values; equal rows (nulls equal) share a fingerprint.

    Null fields are left out of the JSON text while empty strings are written,
    so null and ``''`` stay distinct.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in cols])), 256))


def ascending_nulls_last(*cols: Column | str) -> Column:
    """Sort key whose natural struct order is ascending with nulls last per field."""
    fields: list[Column] = []
    for c in cols:
        x = col_(c)
        fields += [x.isNull(), x]
    return F.struct(*fields)


def descending_nulls_last(*cols: Column | str) -> Column:
    """Sort key whose natural struct order, used with ``max``, is descending with nulls last."""
    fields: list[Column] = []
    for c in cols:
        x = col_(c)
        fields += [x.isNotNull(), x]
    return F.struct(*fields)


def first_in_group(df: DataFrame, keys: Sequence[Column | str], order: Column, id_col: str = "row_id") -> DataFrame:
    """One row per group: the key, the winning ``id_col`` (smallest ``order``) and the group size.

    ``order`` must end in a unique tie-breaker so the winner is deterministic.
    Null keys form one group, as in SQL ``GROUP BY``.
    """
    return df.groupBy(*keys).agg(
        F.min_by(F.col(id_col), order).alias(id_col),
        F.count(F.lit(1)).alias("group_rows"),
    )


def mark_winners(df: DataFrame, winners: DataFrame, flag: str, id_col: str = "row_id") -> DataFrame:
    """Add boolean ``flag``: true for rows whose id is among ``winners``' ids."""
    ids = winners.select(F.col(id_col), F.lit(True).alias(flag))
    return df.join(ids, id_col, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
