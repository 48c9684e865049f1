"""Early stopping read off logged validation curves, for every trial at once.

A round improves when its validation loss is strictly below every earlier
valid loss (NULL and NaN never improve). Training stops at the first round
whose distance to the latest improvement reaches the patience; the best
round is the latest improvement at or before the stop. The windows are
partitioned by run and hold at most the boosting budget of rounds each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarlab.functions import valid_number


def early_stopping(losses: DataFrame, patience: int = 50) -> DataFrame:
    """Per run: rounds, best round and loss, stop round, last round and its loss."""
    d = losses.dropDuplicates(["run_id", "round"])
    valid = valid_number("val_loss")
    w_before = Window.partitionBy("run_id").orderBy("round").rowsBetween(Window.unboundedPreceding, -1)
    w_upto = Window.partitionBy("run_id").orderBy("round").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_min = F.min(F.when(valid, F.col("val_loss"))).over(w_before)
    marked = d.withColumn(
        "improves", valid & (prev_min.isNull() | (F.col("val_loss") < prev_min))
    )
    marked = marked.withColumn("last_improve", F.max(F.when(F.col("improves"), F.col("round"))).over(w_upto))
    stop_here = F.col("last_improve").isNotNull() & (F.col("round") - F.col("last_improve") >= patience)
    per_run = marked.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rounds"),
        F.min(F.when(stop_here, F.col("round"))).alias("_first_stop"),
        F.max(F.struct("round", "val_loss")).alias("_last"),
    )
    per_run = per_run.withColumn("stop_round", F.coalesce("_first_stop", F.col("_last.round")))
    best = (
        marked.where(F.col("improves"))
        .join(per_run.select("run_id", "stop_round"), "run_id")
        .where(F.col("round") <= F.col("stop_round"))
        .groupBy("run_id")
        .agg(F.max(F.struct("round", "val_loss")).alias("_best"))
    )
    out = per_run.join(best, "run_id", "left")
    return out.select(
        "run_id",
        F.col("n_rounds").cast("long"),
        F.col("_best.round").cast("int").alias("best_round"),
        F.col("_best.val_loss").alias("best_val_loss"),
        F.col("stop_round").cast("int"),
        F.col("_last.round").cast("int").alias("last_round"),
        F.col("_last.val_loss").alias("last_val_loss"),
    )
