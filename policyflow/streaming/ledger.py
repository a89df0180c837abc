"""Per-micro-batch ledgers that make ``foreachBatch`` sinks exactly-once.

Each micro-batch writes its results under ``<root>/<name>/batch_id=<n>``,
replacing that folder.  A batch that is replayed after a failure (Structured
Streaming re-runs the last uncommitted batch with the same id and the same
input) therefore overwrites its own partial output instead of adding to it,
and reads of "everything before this batch" use ``batch_id < n`` only.
The folders must live on storage shared by all executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def ledger_path(root: str, name: str, batch_id: int | None = None) -> str:
    base = f"{root.rstrip('/')}/{name}"
    return base if batch_id is None else f"{base}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(ledger_path(root, name, batch_id))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_ledger(spark: SparkSession, root: str, name: str, schema: StructType, before: int | None = None) -> DataFrame:
    """All batches of a ledger (``batch_id < before`` when given); empty when none was written."""
    path = ledger_path(root, name)
    full = StructType([*schema.fields, StructField("batch_id", LongType())])
    if not _exists(spark, path):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).option("basePath", path).parquet(path)
    return df.filter(F.col("batch_id") < before) if before is not None else df
