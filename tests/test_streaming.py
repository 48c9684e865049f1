"""Streaming ingestion survives stops and restarts without loss or duplicates."""

import os

import pytest

from cellarlab.plans.streams import stream_csv_ingest
from cellarlab.sources import sinks
from cellarlab.streaming.ingest import ingest_until_done


def test_small_files_share_a_batch(spark, scratch):
    """Each batch looks for headers in all files, so many small files must not make many batches."""
    lines = [("a_red.csv", 1, '"alcohol";"quality"'), ("a_red.csv", 2, "9.5;7"), ("a_red.csv", 3, "10;6"), ("a_red.csv", 4, "11;x")]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").repartition(4, "line_no").write.option("maxRecordsPerFile", 1).parquet(f"{scratch}/landed")
    got = ingest_until_done(spark, f"{scratch}/landed", f"{scratch}/state")
    assert sorted((r.line_no, r.alcohol, r.quality) for r in got.collect()) == [(2, 9.5, 7), (3, 10.0, 6)]
    assert [f for f in os.listdir(f"{scratch}/state/parsed") if f.startswith("batch_id=")] == ["batch_id=0"]


def test_stopped_replacement_is_finished(spark, scratch, monkeypatch):
    path = f"{scratch}/table"
    sinks.replace_table(spark.range(5), path)
    rename, calls = sinks._rename, []

    def stopped(*args):
        calls.append(args)
        if len(calls) == 2:
            raise KeyboardInterrupt
        rename(*args)

    monkeypatch.setattr(sinks, "_rename", stopped)
    with pytest.raises(KeyboardInterrupt):
        sinks.replace_table(spark.range(7), path)
    monkeypatch.setattr(sinks, "_rename", rename)
    assert sinks.path_exists(spark, path)
    assert spark.read.parquet(path).count() == 7
