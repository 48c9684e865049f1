"""Reading the input tables and the small-side join helper."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count we broadcast without a shuffle; bigger sides use a shuffle join.
BROADCAST_MAX_ROWS = 2_000_000


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def stream_source(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern with which a stream reads table ``name``, stored as one file or as a folder of part files."""
    table = os.path.join(base_dir, f"{name}.parquet")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (table, "*.parquet") if files.getFileStatus(path).isDirectory() else (base_dir, f"{name}.parquet")


def distinct_by_key(df: DataFrame, key: str | Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key of a table whose rows sharing a key are identical copies.

    Projects to ``cols`` first so only the needed columns reach the shuffle;
    the deduplication is a hash aggregate with a map-side partial step.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if cols is not None:
        wanted = list(dict.fromkeys(keys + list(cols)))
        df = df.select(*wanted)
    return df.dropDuplicates(keys)


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``small`` to ``big``, broadcasting it only when its size is proven small.

    The row count of ``small`` is checked with one cheap aggregate. Beyond the
    bound the join is left to a shuffle join, where adaptive execution can
    still split skewed partitions.
    """
    n = small.count()
    if n <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
