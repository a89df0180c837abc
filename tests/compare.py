"""Helpers to compare a Spark result with rows computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["base_feed", "pr_feed", "policy_terms", "workbook_files"]


def duckdb_rows(sql: str, folder: str, tables: list[str] = TABLES) -> pd.DataFrame:
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, pd.Timestamp):
        return None if pd.isna(value) else value.to_pydatetime().replace(tzinfo=None)
    if type(value) is dt.date:
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, np.ndarray):
        return tuple(_norm(v) for v in value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(value, "item"):
        return value.item()
    return value


def canonical_rows(rows: list[tuple]) -> list[tuple]:
    normed = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(normed, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def frame_rows(frame: pd.DataFrame) -> list[tuple]:
    return [tuple(row) for row in frame.itertuples(index=False, name=None)]


def diff(spark_df, sql: str, folder: str) -> str | None:
    """None when the Spark result equals the DuckDB rows (as multisets), else a short report."""
    expected_frame = duckdb_rows(sql, folder)
    if list(expected_frame.columns) != spark_df.columns:
        return f"columns differ: spark {spark_df.columns} vs sql {list(expected_frame.columns)}"
    got = canonical_rows(spark_rows(spark_df))
    want = canonical_rows(frame_rows(expected_frame))
    if got == want:
        return None
    extra = [r for r in got if r not in set(want)][:5]
    missing = [r for r in want if r not in set(got)][:5]
    return f"{len(got)} rows vs {len(want)} expected; unexpected {extra}; missing {missing}"
