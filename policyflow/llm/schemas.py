"""Schemas of Arrow functions that return a table's columns and more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def extended(rows: DataFrame, more: str) -> StructType:
    """The schema of ``rows`` followed by the columns that ``more`` declares."""
    return StructType([*rows.schema.fields, *StructType.fromDDL(more).fields])
