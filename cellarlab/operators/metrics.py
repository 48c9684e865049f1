"""Exact and approximate ROC AUC, and the exact ROC curve, for any number of groups.

AUC is the probability that a random positive outscores a random negative,
ties counting one half. Scores are first reduced to one row per
``(group, score)`` with positive and negative counts (a hash aggregate with a
map-side step), so ties and repeated scores cost nothing. What remains is a
running sum of counts *below* each score within its group.

A plain window partitioned by group would put a hot group - one run can hold
a third of all rows - into one task. Instead the distinct scores are cut
into ranges at approximate quantiles of the score; counts per
``(group, range)`` (a small table) give each range's offset, and the running
sum is a window partitioned by ``(group, range)``. The quantiles only decide
how work is spread; the result is exact whatever they are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Distinct (group, score) rows per range of the running-sum window.
PAIRS_PER_RANGE = 1_000_000
MAX_RANGES = 4096


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` where NULL matches NULL (a NULL group is a group)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    return left.join(r, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def with_counts_below(
    pairs: DataFrame,
    group_cols: Sequence[str],
    score: str,
    value_cols: Sequence[str],
    pairs_per_range: int = PAIRS_PER_RANGE,
    max_ranges: int = MAX_RANGES,
) -> DataFrame:
    """Add ``<c>_below``: the sum of ``c`` over rows of the same group with a smaller score.

    ``pairs`` must have one row per (group, score).
    """
    groups = list(group_cols)
    # One pass over the upstream work: the (group, score) table is checkpointed,
    # and its size and quantiles are then read from the checkpoint.
    pairs = pairs.checkpoint(eager=True)
    n_pairs = pairs.count()
    n_ranges = min(max_ranges, max(1, math.ceil(n_pairs / pairs_per_range)))
    if n_ranges <= 1:
        w = Window.partitionBy(*groups).orderBy(score).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        out = pairs
        for c in value_cols:
            out = out.withColumn(f"{c}_below", F.sum(c).over(w) - F.col(c))
        return out

    probs = [i / n_ranges for i in range(1, n_ranges)]
    cuts = sorted(set(pairs.approxQuantile(score, probs, 1.0 / (4 * n_ranges))))
    splits = [-math.inf] + [c for c in cuts if math.isfinite(c)] + [math.inf]
    ranged = Bucketizer(splits=splits, inputCol=score, outputCol="_range", handleInvalid="keep").transform(pairs)
    totals = ranged.groupBy(*groups, "_range").agg(*[F.sum(c).alias(f"_tot_{c}") for c in value_cols])
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = totals.select(
        *groups, "_range", *[(F.sum(f"_tot_{c}").over(before) - F.col(f"_tot_{c}")).alias(f"_off_{c}") for c in value_cols]
    )
    joined = _null_safe_join(ranged, offsets, groups + ["_range"])
    w = Window.partitionBy(*groups, "_range").orderBy(score).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined
    for c in value_cols:
        out = out.withColumn(f"{c}_below", F.col(f"_off_{c}") + F.sum(c).over(w) - F.col(c))
    return out.drop("_range", *[f"_off_{c}" for c in value_cols])


def score_pairs(scored: DataFrame, group_cols: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """One row per (group, score): ``_p`` positives and ``_n`` negatives at that score."""
    lab = F.col(label).cast("long")
    return scored.groupBy(*group_cols, score).agg(
        F.sum(lab).alias("_p"), F.sum(F.lit(1) - lab).alias("_n")
    )


def exact_auc(
    scored: DataFrame,
    group_cols: Sequence[str] = (),
    score: str = "score",
    label: str = "label",
    pairs_per_range: int = PAIRS_PER_RANGE,
) -> DataFrame:
    """Exact ROC AUC per group: group columns, ``n_positive``, ``n_negative``, ``auc``.

    ``scored`` holds valid (non-NULL, non-NaN) scores and 0/1 labels. ``auc``
    is NULL when a group lacks a class.
    """
    groups = list(group_cols)
    return auc_from_pairs(score_pairs(scored, groups, score, label), groups, score, pairs_per_range)


def auc_from_pairs(
    pairs: DataFrame, group_cols: Sequence[str], score: str = "score", pairs_per_range: int = PAIRS_PER_RANGE
) -> DataFrame:
    """Exact AUC from one row per (group, score) with ``_p`` positives and ``_n`` negatives.

    The sum of ``p * (2 * negatives_below + n)`` is kept as an exact
    decimal, so the result does not depend on the order of summation.
    """
    groups = list(group_cols)
    pairs = with_counts_below(pairs, groups, score, ["_n"], pairs_per_range)
    twice_u = (F.col("_p") * (F.col("_n_below") * 2 + F.col("_n"))).cast("decimal(38,0)")
    agg = pairs.groupBy(*groups).agg(
        F.sum("_p").alias("n_positive"), F.sum("_n").alias("n_negative"), F.sum(twice_u).alias("_twice_u")
    )
    denom = (F.col("n_positive") * F.col("n_negative") * 2).cast("decimal(38,0)")
    auc = F.when(
        (F.col("n_positive") > 0) & (F.col("n_negative") > 0),
        (F.col("_twice_u").cast("double") / denom.cast("double")),
    )
    return agg.select(*groups, "n_positive", "n_negative", auc.alias("auc"))


def roc_curve(
    scored: DataFrame,
    group_cols: Sequence[str] = (),
    score: str = "score",
    label: str = "label",
    pairs_per_range: int = PAIRS_PER_RANGE,
) -> DataFrame:
    """Exact ROC points per group and distinct score ``t``: rates of rows with score >= t."""
    groups = list(group_cols)
    if not groups:
        raise ValueError("roc_curve needs at least one group column")
    pairs = with_counts_below(score_pairs(scored, groups, score, label), groups, score, ["_p", "_n"], pairs_per_range)
    with_tot = _attach_totals(pairs, groups)
    tpr = F.when(F.col("_pos_total") > 0, (F.col("_pos_total") - F.col("_p_below")) / F.col("_pos_total"))
    fpr = F.when(F.col("_neg_total") > 0, (F.col("_neg_total") - F.col("_n_below")) / F.col("_neg_total"))
    return with_tot.select(
        *groups,
        F.col(score).alias("threshold"),
        (F.col("_p") + F.col("_n")).alias("n_at_threshold"),
        tpr.alias("tpr"),
        fpr.alias("fpr"),
    )


def _attach_totals(pairs: DataFrame, groups: Sequence[str]) -> DataFrame:
    totals = pairs.groupBy(*groups).agg(F.sum("_p").alias("_pos_total"), F.sum("_n").alias("_neg_total"))
    return _null_safe_join(pairs, totals, list(groups))


def binned_auc(
    scored: DataFrame,
    group_cols: Sequence[str] = (),
    score: str = "score",
    label: str = "label",
    n_bins: int = 10_000,
    tolerance: float = 0.004,
) -> DataFrame:
    """Approximate AUC per group from one aggregation into fixed score bins.

    Scores are cut into ``n_bins`` equal bins of [0, 1] (values outside fall
    into two edge bins). Pairs of a positive and a negative in the same bin
    count as ties, so the error is at most ``sum(p_b * n_b) / (2 P N)``,
    which is computed alongside. Groups whose bound exceeds ``tolerance``
    are recomputed exactly, so every result lies within ``tolerance``.
    Columns: groups, ``n_positive``, ``n_negative``, ``auc_approx``.
    """
    groups = list(group_cols)
    s = F.col(score)
    binned = scored.withColumn(
        "_bin",
        F.when(s < 0, F.lit(-1)).when(s >= 1, F.lit(n_bins)).otherwise(F.floor(s * n_bins)).cast("int"),
    )
    pairs = score_pairs(binned, groups, "_bin", label)
    w = Window.partitionBy(*groups).orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pairs = pairs.withColumn("_n_below", F.sum("_n").over(w) - F.col("_n"))
    agg = pairs.groupBy(*groups).agg(
        F.sum("_p").alias("n_positive"),
        F.sum("_n").alias("n_negative"),
        F.sum(F.col("_p") * (F.col("_n_below") * 2 + F.col("_n"))).cast("double").alias("_twice_u"),
        F.sum((F.col("_p") * F.col("_n")).cast("double")).alias("_tied"),
    )
    both = (F.col("n_positive") > 0) & (F.col("n_negative") > 0)
    pn = F.col("n_positive").cast("double") * F.col("n_negative").cast("double")
    approx = agg.select(
        *groups,
        "n_positive",
        "n_negative",
        F.when(both, F.col("_twice_u") / (pn * 2)).alias("auc_approx"),
        F.when(both, F.col("_tied") / (pn * 2)).otherwise(F.lit(0.0)).alias("_bound"),
    )
    if not groups:
        raise ValueError("binned_auc needs at least one group column")
    loose = approx.where(F.col("_bound") > tolerance).select(*groups)
    if loose.limit(1).count() == 0:
        return approx.drop("_bound")
    exact = exact_auc(_null_safe_semi(scored, loose, groups), groups, score, label).select(
        *[F.col(g).alias(f"_e_{g}") for g in groups], F.col("auc").alias("_exact")
    )
    cond = reduce(lambda a, b: a & b, [approx[g].eqNullSafe(exact[f"_e_{g}"]) for g in groups])
    return approx.join(exact, cond, "left").select(
        *groups,
        "n_positive",
        "n_negative",
        F.when(F.col("_bound") > tolerance, F.col("_exact")).otherwise(F.col("auc_approx")).alias("auc_approx"),
    )


def _null_safe_semi(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    k = keys_df.select(*[F.col(c).alias(f"_k_{c}") for c in keys]).distinct()
    cond = reduce(lambda a, b: a & b, [df[c].eqNullSafe(k[f"_k_{c}"]) for c in keys])
    return df.join(k, cond, "left_semi")
