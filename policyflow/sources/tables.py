"""Reading and writing stored tables: catalog tables, Parquet folders or JDBC.

A target is either a catalog name (``schema.table``), a path (anything with a
``/``), or a JDBC table when ``jdbc_url`` is given.  Writes always replace the
target; catalog writes create the namespace first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _is_path(target: str) -> bool:
    return "/" in target or target.startswith("file:")


def read_table(
    spark: SparkSession,
    target: str,
    fmt: str = "parquet",
    jdbc_url: str | None = None,
    jdbc_options: dict | None = None,
) -> DataFrame:
    """Whole table as a DataFrame.

    For JDBC, pass ``partitionColumn``/``lowerBound``/``upperBound``/
    ``numPartitions`` in ``jdbc_options`` so the read is split across tasks.
    """
    if jdbc_url:
        return spark.read.format("jdbc").options(url=jdbc_url, dbtable=target, **(jdbc_options or {})).load()
    if _is_path(target):
        return spark.read.format(fmt).load(target)
    return spark.read.table(target)


def write_table(
    df: DataFrame,
    target: str,
    fmt: str = "parquet",
    column_types: dict[str, str] | None = None,
    jdbc_url: str | None = None,
    jdbc_options: dict | None = None,
) -> None:
    """Replace ``target`` with ``df``, casting the columns named in ``column_types`` first."""
    if column_types:
        df = df.withColumns({name: F.col(name).cast(t) for name, t in column_types.items() if name in df.columns})
    if jdbc_url:
        options = {"batchsize": "10000", **(jdbc_options or {})}
        df.write.format("jdbc").mode("overwrite").options(url=jdbc_url, dbtable=target, **options).save()
    elif _is_path(target):
        df.write.mode("overwrite").format(fmt).save(target)
    else:
        if "." in target:
            df.sparkSession.sql(f"CREATE SCHEMA IF NOT EXISTS {target.rsplit('.', 1)[0]}")
        df.write.mode("overwrite").format(fmt).saveAsTable(target)


def write_rejects(tagged: DataFrame, target: str, run_time: str | None = None, **kwargs) -> None:
    """Replace the reject table with the rows that carry a ``removal_reason``.

    The table is replaced on every run, also when there are no rejects, so a
    clean run never leaves an older reject list behind.
    """
    rejected = tagged.filter(F.col("removal_reason").isNotNull())
    if run_time is not None:
        rejected = rejected.withColumn("pipeline_run_time", F.lit(run_time))
    write_table(rejected, target, **kwargs)
