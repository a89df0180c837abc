"""Standardised identity fields used to match vehicles and owners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyflow.functions.text import clean_text, composite_key
from policyflow.operators.schema import IDENTITY_COLUMNS


def to_text(df: DataFrame, name: str) -> Column:
    """Column as text; whole floating-point numbers print without ``.0``."""
    c = F.col(f"`{name}`")
    dtype = dict(df.dtypes)[name]
    if dtype in ("double", "float"):
        return F.when(c == F.floor(c), c.cast("long").cast("string")).otherwise(c.cast("string"))
    return c.cast("string")


def add_identity_columns(df: DataFrame, null_token: str | None = None) -> DataFrame:
    """Add ``cleaned_*`` twins of the identity columns present, and ``chassis_engine_no``.

    The originals are kept.  ``chassis_engine_no`` joins the cleaned chassis
    and engine with ``_``, null parts as empty.  With ``null_token`` (for
    example ``"none"``) a missing value is cleaned as that text instead of
    staying null, which reproduces pipelines that turned values into text
    before cleaning them.
    """

    def text(src: str) -> Column:
        value = to_text(df, src)
        return F.coalesce(value, F.lit(null_token)) if null_token is not None else value

    cleaned = {dst: clean_text(text(src)) for src, dst in IDENTITY_COLUMNS if src in df.columns}
    out = df.withColumns(cleaned) if cleaned else df
    if "cleaned_chassis_no" in out.columns or "cleaned_engine_no" in out.columns:
        parts = [F.col(c) if c in out.columns else F.lit(None) for c in ("cleaned_chassis_no", "cleaned_engine_no")]
        out = out.withColumn("chassis_engine_no", composite_key(*parts))
    return out
