"""Table sinks on any Hadoop-compatible file system.

Tables are Parquet directories addressed by path, so they survive a restart
of the session and need no metastore. Replacing a table writes a complete
staging copy first and then swaps directories, so a reader never sees a
half-written table and a table can be replaced by a version of itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a table; first finishes a replacement that was stopped between its two renames."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        return True
    for old in fs.globStatus(_fs(spark, f"{path}.retired-*")[1]) or []:
        staged = f"{path}.staging-{old.getPath().getName().rpartition('-')[2]}"
        if fs.exists(_fs(spark, staged)[1]):
            _rename(spark, staged, path)
            return True
    return False


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, hsrc = _fs(spark, src)
    _, hdst = _fs(spark, dst)
    if not fs.rename(hsrc, hdst):
        raise OSError(f"could not rename {src} to {dst}")


def _delete_own(spark: SparkSession, path: str) -> None:
    """Delete a directory this module created earlier in the same call."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    fmt: str = "parquet",
) -> None:
    """Replace the table at ``path`` with ``df``, rows and schema.

    ``df`` may read the table it replaces: the new version is fully written
    to a staging directory before the old one is moved aside. The swap is
    two renames; after a stop between them, the next look at the table
    (:func:`path_exists`) finishes the swap.
    """
    spark = df.sparkSession
    token = uuid.uuid4().hex
    staging = f"{path}.staging-{token}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(staging)
    if path_exists(spark, path):
        retired = f"{path}.retired-{token}"
        _rename(spark, path, retired)
        _rename(spark, staging, path)
        _delete_own(spark, retired)
    else:
        _rename(spark, staging, path)


def append_rows(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append ``df`` to the table at ``path``, creating it when absent."""
    df.write.mode("append").format(fmt).save(path)


def read_path(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Read the table at ``path``; an absent table reads as empty when a schema is given."""
    if not path_exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
