"""Upsert of run scores into one current score per (model, sample).

The newest run wins (latest start time, ties to the larger run id). The
merge is a union followed by an aggregate ``max(struct(start_time, run_id,
score))`` per key, which is associative and idempotent: merging runs in
any order, or merging a run twice, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlab.functions import valid_number
from cellarlab.operators.history import distinct_runs
from cellarlab.sources.sinks import path_exists, replace_table
from cellarlab.sources.tables import join_small

MERGED_SCHEMA = "model_name string, sample_id bigint, run_id string, start_time timestamp_ntz, score double"


def candidate_scores(run_scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Valid, distinct scores of known runs with their model and start time."""
    meta = distinct_runs(runs).select("run_id", "model_name", "start_time")
    valid = run_scores.where(valid_number("score")).dropDuplicates(["run_id", "sample_id"])
    return join_small(valid, meta, "run_id", "inner").select("model_name", "sample_id", "run_id", "start_time", "score")


def newest_per_key(rows: DataFrame) -> DataFrame:
    """Reduce to the newest row per (model_name, sample_id)."""
    best = rows.groupBy("model_name", "sample_id").agg(F.max(F.struct("start_time", "run_id", "score")).alias("b"))
    return best.select(
        "model_name", "sample_id", F.col("b.run_id").alias("run_id"), F.col("b.start_time").alias("start_time"), F.col("b.score").alias("score")
    )


def merge_into(path: str, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the table at ``path`` and return the table as read back."""
    spark = updates.sparkSession
    rows = updates.select("model_name", "sample_id", "run_id", "start_time", "score")
    if path_exists(spark, path):
        rows = spark.read.parquet(path).select(*rows.columns).unionByName(rows)
    replace_table(newest_per_key(rows), path)
    return spark.read.parquet(path)
