"""Incremental workbook ingest: files are loaded as they land, each exactly once.

The input is a streaming directory listing with contents, normally
``spark.readStream.format("binaryFile").option("pathGlobFilter", ...)``.
The file source records every file it has handed out in its checkpoint, so
after a stop the stream resumes with the files not yet processed; files are
offered oldest first.  Each micro-batch decodes its files in parallel,
replaces the staged table of every data sheet, and records the manifest and
error rows of that batch in per-batch ledgers.

Files of one name claim the same tables.  The greatest path has them in the end,
whichever file arrives first, as in a batch job over all files; a sheet that loses its
table, or arrives too late for it, is logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from policyflow.sources import workbooks as wb
from policyflow.streaming.ledger import ledger_path, read_ledger, write_batch

MANIFEST_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("source_path", StringType()),
        StructField("sheet_name", StringType()),
        StructField("row_count", LongType()),
        StructField("column_names", ArrayType(StringType())),
        StructField("column_types", ArrayType(StringType())),
    ]
)
ERROR_SCHEMA = StructType([StructField("source_path", StringType()), StructField("error_kind", StringType())])


def workbook_ingest_batch(staging_dir: str, state_dir: str):
    """``foreachBatch`` function loading one batch of landed files."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files = batch.select("path", "content")
        decoded = wb.decode_files(files).persist()
        try:
            write_batch(wb.ingest_manifest(decoded), state_dir, "manifest", batch_id)
            manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(ledger_path(state_dir, "manifest", batch_id))
            held = _table_owners(read_ledger(spark, state_dir, "manifest", MANIFEST_SCHEMA, before=batch_id)).select(
                "table_name", F.col("source_path").alias("held_by"))
            claims = manifest.join(held, "table_name", "left")
            late = F.coalesce(F.col("held_by") > F.col("source_path"), F.lit(False))
            lost = claims.where("held_by is not null").select(F.least("held_by", "source_path").alias("source_path"), wb.replaced_reason().alias("error_kind"))
            errors = wb.workbook_errors(decoded).unionByName(wb.replaced_sheets(decoded)).unionByName(lost)
            write_batch(errors, state_dir, "errors", batch_id)
            wb.write_staged_tables(decoded, staging_dir, claims.where(~late).collect())
        finally:
            decoded.unpersist()

    return process


def _table_owners(manifest: DataFrame) -> DataFrame:
    """Of all sheets that claimed a table, the one with the greatest path."""
    columns = MANIFEST_SCHEMA.fieldNames()
    last = manifest.groupBy("table_name").agg(F.max_by(F.struct(*columns), F.struct("source_path", "batch_id")).alias("sheet"))
    return last.select("sheet.*")


def ingested_tables(spark: SparkSession, state_dir: str) -> DataFrame:
    """Manifest of every staged table loaded so far."""
    return _table_owners(read_ledger(spark, state_dir, "manifest", MANIFEST_SCHEMA))


def ingest_errors(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_ledger(spark, state_dir, "errors", ERROR_SCHEMA).drop("batch_id")


def start_workbook_ingest_stream(
    files: DataFrame, staging_dir: str, state_dir: str, checkpoint_location: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start incremental ingest on a streaming listing with ``path`` and ``content``."""
    writer = files.writeStream.foreachBatch(workbook_ingest_batch(staging_dir, state_dir)).option(
        "checkpointLocation", checkpoint_location
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
