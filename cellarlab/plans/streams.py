"""Streaming jobs over a folder of tables, run until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellarlab.plans.jobs import _store, champion_model, first_model
from cellarlab.schema import MEASUREMENTS
from cellarlab.session import workspace
from cellarlab.sources.tables import read_table, stream_source
from cellarlab.streaming.ingest import ingest_until_done
from cellarlab.streaming.scoring import current_predictions, start_scoring


def stream_csv_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Ingest the lab export lines as a stream and return every parsed row."""
    root = root or workspace(spark, "stream_csv_ingest", fresh=True)
    folder, files = stream_source(spark, tables_dir, "raw_lines")
    rows = ingest_until_done(spark, folder, root, file_glob=files)
    return rows.select("file_name", "line_no", "wine_type", *MEASUREMENTS, "quality")


def stream_score_samples(
    spark: SparkSession, tables_dir: str, root: str | None = None, model_name: str | None = None
) -> DataFrame:
    """Score landing samples with the Champion as a stream; one current prediction per sample."""
    root = root or workspace(spark, "stream_score_samples", fresh=True)
    store = _store(spark, tables_dir, root)
    model_name = model_name or first_model(store, "Champion")
    if model_name is None:
        raise LookupError("no model holds the Champion alias")
    model, inputs = champion_model(spark, tables_dir, store, model_name)
    schema = read_table(spark, tables_dir, "wine_samples").schema
    folder, files = stream_source(spark, tables_dir, "wine_samples")
    q = start_scoring(spark, folder, model, inputs, root + "/stream", file_glob=files, schema=schema)
    q.awaitTermination()
    return current_predictions(spark, root + "/stream")
