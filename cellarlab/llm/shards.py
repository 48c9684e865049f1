"""Deal records into shards of equal bytes by key range.

Records are ordered by the hash of their group, then by the hash of their id, so equal
texts stay together unless a shard ends among them. A size-weighted sample of these
keys gives splitters at its quantiles; a group that would overfill a range is
subdivided by id, as its keys fill several quantiles. Each range is ordered by its own
task. Range totals then say where each record lies in the whole order, and its shard
follows from the bytes before it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarlab.llm.tables import read, settled

#: Keys that the sample holds for each range, on average.
PER_RANGE = 24


def assign_shards(records: DataFrame, shards: int, size: Column, group: Column, key: Column, ranges: int = 1024) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within a shard).

    ``size`` is a record's bytes; null counts as 0. Shards differ in bytes by about the
    largest record at most. ``group`` names records that should lie together, ``key`` one
    record; nulls form one group. Rows equal in both keep together in any order. Columns
    named ``shard`` or ``slot`` are replaced; an empty table gives an empty result.
    ``ranges`` should grow with the table: a range is what one task orders at once.
    """
    own = [c for c in records.columns if c.lower() not in ("shard", "slot")]
    data = F.struct(*[F.col(f"`{c}`") for c in own])
    keyed = settled(records.select(F.xxhash64(group).alias("g"), F.xxhash64(key, F.lit(1)).alias("k"), F.coalesce(size, F.lit(0)).cast("long").alias("size"), data.alias("data")))
    total = keyed.agg(F.sum("size")).first()[0] or 0
    if not total:
        total = 1

    # a record is drawn as often as the steps of total / wanted bytes that its size covers, by chance for the rest
    wanted = ranges * PER_RANGE
    chance = (F.xxhash64("k", "g", F.lit(2)).bitwiseAND(F.lit((1 << 40) - 1)) / float(1 << 40))
    drawn = F.floor(F.col("size") * (wanted / total) + chance).cast("int")
    sample = keyed.select("g", "k", drawn.alias("n")).where("n > 0").toPandas()
    sample = sample.loc[sample.index.repeat(sample["n"])].sort_values(["g", "k"])
    cuts = sample.iloc[PER_RANGE::PER_RANGE].drop_duplicates(["g", "k"])
    groups, keys = cuts["g"].to_numpy(np.int64), cuts["k"].to_numpy(np.int64)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            g, k = np.asarray(batch.column("g")), np.asarray(batch.column("k"))
            at, end = np.searchsorted(groups, g), np.searchsorted(groups, g, "right")
            for low in np.unique(at[at < end]).tolist():  # splitters inside a group subdivide it by key
                rows = np.flatnonzero((at == low) & (end > low))
                at[rows] = low + np.searchsorted(keys[low : end[rows[0]]], k[rows], "right")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at, pa.int32())], [*batch.schema.names, "range"])

    ranged = keyed.mapInArrow(place, T.StructType(keyed.schema.fields + [T.StructField("range", T.IntegerType())]))
    inside = Window.partitionBy("range").orderBy("g", "k")
    ordered = settled(
        ranged.withColumn("row", F.row_number().over(inside) - 1).withColumn("before", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    )
    sums = ordered.groupBy("range").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes")).toPandas().sort_values("range")
    # a row per range, so its size is that of ``ranges``
    base = records.sparkSession.createDataFrame(
        [(int(r), int(n), int(b)) for r, n, b in zip(sums["range"], sums["rows"].cumsum() - sums["rows"], sums["bytes"].cumsum() - sums["bytes"], strict=True)], "range int, rows_before long, bytes_before long"
    )
    middle = F.col("bytes_before") + F.col("before") + F.col("size") / 2
    dealt = ordered.join(F.broadcast(base), "range").select("data", (F.col("rows_before") + F.col("row")).alias("row"), F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int").alias("shard"))
    dealt = settled(dealt)
    start = dealt.groupBy("shard").agg(F.min("row").alias("start"))
    return dealt.join(F.broadcast(start), "shard").select("data.*", "shard", (F.col("row") - F.col("start")).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of documents with near equal bytes; copies of a text lie next to each other."""
    docs = read(spark, tables_dir, "documents")
    raw = F.coalesce("text", F.lit("")).cast("binary")
    sized = docs.select("doc_id", (F.octet_length(raw) + 1).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"), F.xxhash64("text").alias("copy"))
    dealt = assign_shards(sized, 8, F.col("size"), F.col("copy"), F.col("doc_id"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
