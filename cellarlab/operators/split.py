"""Exactly sized, repeatable random splits without a global sort.

Each row gets ``h = md5(seed:key)``. Rows are ordered by ``(h, key)``; the
first ``floor(f * n)`` go to the first part and so on. The global rank is
computed without moving all rows into one task: rows are grouped by the
first 16 bits of ``h`` (uniform whatever the key distribution), the counts
per prefix (at most 65,536 rows) give running offsets, and ``row_number``
runs inside each prefix only. The result depends on the keys and the seed
alone, never on partitioning or row order, and a different seed gives a
different assignment.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarlab.functions import seeded_hash
from cellarlab.schema import SEED

# Hex digits of the hash prefix that groups rows; 4 digits = 65,536 groups.
PREFIX_DIGITS = 4


def seeded_rank(df: DataFrame, key_cols: Sequence[str], seed: int = SEED) -> DataFrame:
    """Add ``split_rank`` (0-based position in seeded order) and ``split_n`` (row count)."""
    keys = list(key_cols)
    h = seeded_hash(seed, keys)
    ranked = df.withColumn("_h", h).withColumn(
        "_bucket", F.conv(F.substring("_h", 1, PREFIX_DIGITS), 16, 10).cast("int")
    )
    counts = ranked.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    whole = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy(F.lit(0))
    offsets = counts.select(
        "_bucket",
        (F.sum("_cnt").over(whole) - F.col("_cnt")).alias("_offset"),
        F.sum("_cnt").over(everything).alias("split_n"),
    )
    # At most 16**PREFIX_DIGITS rows: a fixed bound, safe to broadcast.
    joined = ranked.join(F.broadcast(offsets), "_bucket")
    within = Window.partitionBy("_bucket").orderBy("_h", *keys)
    return joined.withColumn(
        "split_rank", F.col("_offset") + F.row_number().over(within) - 1
    ).drop("_h", "_bucket", "_offset")


def train_size(n: Column, train_fraction: float) -> Column:
    """floor(train_fraction * n), exactly."""
    q = Fraction(str(train_fraction))
    num = n.cast("long") * F.lit(q.numerator)
    return ((num - F.pmod(num, F.lit(q.denominator))) / F.lit(q.denominator)).cast("long")


def three_way_sizes(n: int, train_fraction: float = 0.6) -> tuple[int, int, int]:
    """(train, validation, test) sizes: floor(f n), the rest halved with test taking the odd row."""
    q = Fraction(str(train_fraction))
    train = (n * q.numerator) // q.denominator
    test = (n - train + 1) // 2
    return train, n - train - test, test


def train_val_test_split(
    df: DataFrame,
    key_cols: Sequence[str],
    seed: int = SEED,
    train_fraction: float = 0.6,
) -> DataFrame:
    """Add ``split``: train = floor(f n), test = ceil((n - train) / 2), validation the rest."""
    ranked = seeded_rank(df, key_cols, seed)
    n = F.col("split_n")
    n_train = train_size(n, train_fraction)
    n_test = F.floor((n - n_train + 1) / 2).cast("long")
    n_val = n - n_train - n_test
    split = (
        F.when(F.col("split_rank") < n_train, F.lit("train"))
        .when(F.col("split_rank") < n_train + n_val, F.lit("validation"))
        .otherwise(F.lit("test"))
    )
    return ranked.withColumn("split", split).drop("split_rank", "split_n")


def holdout_split(
    df: DataFrame,
    key_cols: Sequence[str],
    seed: int = SEED,
    train_fraction: float = 0.6,
    names: tuple[str, str] = ("train", "holdout"),
) -> DataFrame:
    """Add ``split``: exactly floor(f n) rows get ``names[0]``, the rest ``names[1]``."""
    ranked = seeded_rank(df, key_cols, seed)
    n_train = train_size(F.col("split_n"), train_fraction)
    split = F.when(F.col("split_rank") < n_train, F.lit(names[0])).otherwise(F.lit(names[1]))
    return ranked.withColumn("split", split).drop("split_rank", "split_n")


def seeded_order_sql(seed: int, key_sql: Sequence[str]) -> str:
    """SQL text of the seeded ordering key, for engines with ``md5`` and ``concat_ws``."""
    parts = ", ".join([f"'{seed}'"] + [f"CAST({k} AS VARCHAR)" for k in key_sql])
    return f"md5(concat_ws(':', {parts}))"


def steady_split(keys: Sequence[str], seed: int = SEED, shares: tuple[float, float] = (0.6, 0.2)) -> Column:
    """A row's split from its keys and the seed alone: about 60% train, 20% validation, else test.

    Rows equal in all keys share a split, however many there are and whenever they come
    (-0.0 equals 0.0). The shares hold for distinct keys, not exactly.
    """
    place = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1_000_000)) / 1_000_000
    return F.when(place < shares[0], "train").when(place < sum(shares), "validation").otherwise("test")
