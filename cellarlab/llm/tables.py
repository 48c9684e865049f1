"""Small helpers that the text operators share: inputs, free column names, spans by document."""

from __future__ import annotations

import posixpath

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlab.session import checkpoint_root


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder; its format is fixed, so no schema is guessed from files."""
    return spark.read.parquet(posixpath.join(tables_dir, f"{name}.parquet"))


def settled(frame: DataFrame) -> DataFrame:
    """Compute a frame once and keep it in the shared folder, where it outlives lost executors."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint(eager=True)


def partitions(spark: SparkSession) -> int:
    """The session's shuffle partitions, for exchanges whose tasks run Python over whole partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def free(frame: DataFrame, name: str) -> str:
    """A column name close to ``name`` that the frame doesn't have yet."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def replaced(frame: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """The frame without columns named like the new ones, then the new ones."""
    names = {n.lower() for n in columns}
    return frame.select(*[F.col(f"`{c}`") for c in frame.columns if c.lower() not in names], *[c.alias(n) for n, c in columns.items()])


def attach_spans(docs: DataFrame, spans: DataFrame, key: str, name: str) -> DataFrame:
    """Add each document's spans (columns ``id, first, last``, ends open) as one array column, null if none.

    Spans of a document are as many as its own text allows, so no row outgrows its text.
    """
    lists = spans.groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias(name))
    return docs.join(lists, docs[key] == lists["id"], "left").drop(lists["id"])


def covered(column: pa.Array, base: np.ndarray, total: int) -> np.ndarray:
    """Which of ``total`` places lie in a span; spans of row i count from ``base[i]`` and end before ``base[i + 1]``."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = np.repeat(np.arange(len(column)), np.nan_to_num(np.asarray(column.value_lengths().to_numpy(zero_copy_only=False), float)).astype(int))
    inner = column.flatten()
    edge = np.zeros(total + 1, np.int64)
    if len(inner):
        first, last = (np.asarray(inner.field(i)).astype(np.int64) + base[:-1][rows] for i in (0, 1))
        np.add.at(edge, np.minimum(first, base[1:][rows]), 1)
        np.add.at(edge, np.minimum(last, base[1:][rows]), -1)
    return np.cumsum(edge)[:total] > 0


def merged(ids: np.ndarray, places: np.ndarray, width: int) -> pa.RecordBatch:
    """Spans from the places where windows of ``width`` start; neighbours that touch become one span."""
    order = np.lexsort((places, ids))
    ids, places = ids[order], places[order].astype(np.int64)
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (places[1:] > places[:-1] + width)
    at = np.flatnonzero(new)
    last = places[np.append(at[1:], len(ids)) - 1] + width if len(ids) else places
    return pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(places[at]), pa.array(last)], ["id", "first", "last"])
