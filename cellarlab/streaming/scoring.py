"""Continuous scoring of samples as they land, keeping one current prediction per sample.

Each micro-batch is scored with the Champion model and written to
``<root>/updates/batch_id=<n>`` (a replayed batch overwrites its own
folder). The current table is the update log reduced to the newest row per
``sample_id`` - an aggregate, so it scales with the log and needs no table
rewrite per batch.
"""

from __future__ import annotations

import posixpath

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlab.functions import is_red_flag
from cellarlab.operators.boosting import BoostedModel
from cellarlab.operators.forest import Forest
from cellarlab.operators.scoring import score_table
from cellarlab.schema import MEASUREMENTS


def start_scoring(
    spark: SparkSession,
    samples_dir: str,
    model: Forest | PipelineModel | BoostedModel,
    inputs: list[str],
    root: str,
    file_glob: str = "*.parquet",
    schema=None,
    available_now: bool = True,
):
    """Start the scoring stream over sample files in ``samples_dir``."""
    updates = posixpath.join(root, "updates")
    reader = spark.readStream.option("pathGlobFilter", file_glob).option("maxBytesPerTrigger", 1 << 30)
    if schema is None:
        schema = spark.read.option("pathGlobFilter", file_glob).parquet(samples_dir).schema
    stream = reader.schema(schema).parquet(samples_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "sample_id", "loaded_at", *MEASUREMENTS, is_red_flag("wine_type").alias("is_red")
        ).dropDuplicates(["sample_id"])
        scored = score_table(model, rows, inputs).select(
            "sample_id", "loaded_at", "prediction", F.lit(batch_id).cast("long").alias("batch")
        )
        scored.write.mode("overwrite").parquet(posixpath.join(updates, f"batch_id={batch_id}"))

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", posixpath.join(root, "checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_predictions(spark: SparkSession, root: str) -> DataFrame:
    """One row per sample: the newest prediction in the update log."""
    log = spark.read.parquet(posixpath.join(root, "updates"))
    best = log.groupBy("sample_id").agg(F.max(F.struct("loaded_at", "batch", "prediction")).alias("b"))
    return best.select("sample_id", F.col("b.loaded_at").alias("loaded_at"), F.col("b.prediction").alias("prediction"))
