"""Spark session helpers shared by jobs, tests and the command line."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall-clock semantics for zone-less
# timestamps, adaptive execution for skewed keys and small shuffles.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "policyflow") -> SparkSession:
    """Build (or reuse) a local session with the library's settings."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.ui.showConsoleProgress", "false")
    builder = builder.config("spark.driver.memory", os.environ.get("POLICYFLOW_DRIVER_MEMORY", "16g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    The folder must be visible to every executor; jobs that cut lineage write
    there.  The SparkContext is pointed at it on first use.  Only a local
    session without the setting falls back to a fresh folder under /tmp; on
    a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="policyflow-ckpt-", dir="/tmp")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def ensure_local_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder, creating a local one when a local session has none."""
    return checkpoint_dir(spark)


_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete what ``materialize`` and users of ``temporary_folder`` write inside the block when the block ends.

    For jobs that store their result themselves: nothing that reads the
    written tables may be used afterwards.
    """
    written: list[str] = []
    token = _temporary.set(written)
    try:
        yield
    finally:
        _temporary.reset(token)
        for target in written:
            path = spark._jvm.org.apache.hadoop.fs.Path(target)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def temporary_folder(parent: str, label: str) -> str:
    """A fresh path under ``parent``, deleted at the end of the ``temporary_tables`` block around the call, if any."""
    target = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    written = _temporary.get()
    if written is not None:
        written.append(target)
    return target


def move_folder(spark: SparkSession, source: str, target: str) -> bool:
    """Move a folder within one store; False, and nothing moved, if ``target`` exists or the store refuses."""
    source, target = (spark._jvm.org.apache.hadoop.fs.Path(path) for path in (source, target))
    store = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return not store.exists(target) and store.rename(source, target)


def materialize(df: DataFrame, label: str, partition_by: str | None = None, compression: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Used where a plan fans out into several branches: the input is computed
    once, later stages read columnar files with pruning, and a lost executor
    re-reads the files instead of recomputing the lineage.  With
    ``partition_by``, a filter on that column reads only the matching files.
    ``compression`` is Spark's setting if none is given.
    """
    spark = df.sparkSession
    target = temporary_folder(checkpoint_dir(spark), label)
    df.write.parquet(target, partitionBy=partition_by, compression=compression)
    return (spark.read.schema(df.schema) if partition_by else spark.read).parquet(target)
