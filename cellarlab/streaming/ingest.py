"""Continuous ingestion of lab export lines.

Export lines arrive as Parquet files of ``(file_name, line_no, line)`` rows,
each export file complete within one arriving file. Every micro-batch is
parsed with the batch CSV rules (header by name, fixed schema, quarantine)
and written to ``<out>/batch_id=<n>``. A batch that is replayed after a stop
overwrites its own folder, and the stream's checkpoint records which input
files were processed, so stopping and restarting at any point neither loses
nor duplicates rows.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarlab.schema import PARSED_EXPORT_SCHEMA
from cellarlab.sources import lab_export
from cellarlab.sources.sinks import read_path

RAW_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(posixpath.join(path, f"batch_id={batch_id}"))


def start_ingest(
    spark: SparkSession,
    source_dir: str,
    root: str,
    file_glob: str = "*.parquet",
    bytes_per_batch: int = 1 << 30,
    available_now: bool = True,
):
    """Start the ingestion stream; returns the ``StreamingQuery``.

    Parsed rows go to ``<root>/parsed``, rejected lines to
    ``<root>/quarantine``, progress to ``<root>/checkpoint``. Each batch looks for
    headers in all files, so batches go by size: there are few, however many files land.
    """
    parsed_path = posixpath.join(root, "parsed")
    quarantine_path = posixpath.join(root, "quarantine")
    stream = (
        spark.readStream.schema(RAW_LINES_SCHEMA)
        .option("pathGlobFilter", file_glob)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(source_dir)
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        # an export's lines may lie in several files, its header in another one than the batch's
        landed = spark.read.schema(RAW_LINES_SCHEMA).option("pathGlobFilter", file_glob).parquet(source_dir)
        headers = landed.where("line_no = 1").join(batch.select("file_name").distinct(), "file_name", "left_semi").persist()
        _write_batch(lab_export.csv_scan(batch, headers), parsed_path, batch_id)
        _write_batch(lab_export.bad_csv_lines(batch, headers), quarantine_path, batch_id)
        headers.unpersist()
        batch.unpersist()

    writer = stream.writeStream.foreachBatch(handle).option(
        "checkpointLocation", posixpath.join(root, "checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingested_rows(spark: SparkSession, root: str) -> DataFrame:
    """Everything ingested so far, in the batch scan's columns."""
    return read_path(spark, posixpath.join(root, "parsed"), PARSED_EXPORT_SCHEMA).select(*PARSED_EXPORT_SCHEMA.fieldNames())


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_path(spark, posixpath.join(root, "quarantine"), QUARANTINE_SCHEMA).select(*QUARANTINE_SCHEMA.fieldNames())


def ingest_until_done(spark: SparkSession, source_dir: str, root: str, file_glob: str = "*.parquet") -> DataFrame:
    """Process all available input, stop, and return the ingested rows."""
    q = start_ingest(spark, source_dir, root, file_glob)
    q.awaitTermination()
    return ingested_rows(spark, root).where(F.col("file_name").isNotNull())
