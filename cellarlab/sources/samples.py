"""The lab's sample table: re-delivered copies collapsed to one row per sample."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlab.sources.tables import distinct_by_key

SAMPLE_KEY = "sample_id"


def distinct_samples(samples: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per ``sample_id``; copies of a row count once.

    ``cols`` restricts the output (plus the key) so that the scan reads only
    what the caller needs.
    """
    return distinct_by_key(samples, SAMPLE_KEY, cols)


def deduplicate_deliveries(samples: DataFrame) -> DataFrame:
    """One row per sample with every stored column unchanged plus ``n_copies``."""
    others = [c for c in samples.columns if c != SAMPLE_KEY]
    aggs = [F.first(c, ignorenulls=False).alias(c) for c in others]
    return samples.groupBy(SAMPLE_KEY).agg(*aggs, F.count(F.lit(1)).alias("n_copies")).select(
        SAMPLE_KEY, *others, "n_copies"
    )
