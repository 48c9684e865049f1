"""How measurements are distributed: drift from month to month, and rank correlation.

Both start from one row per measurement and distinct value, with counts, and running
sums of these counts over the values (see :func:`cellarlab.operators.metrics.with_counts_below`).
No two samples are ever paired.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlab.functions import is_missing
from cellarlab.operators.metrics import PAIRS_PER_RANGE, with_counts_below
from cellarlab.operators.prepare import feature_rows
from cellarlab.schema import FEATURES, MEASUREMENTS
from cellarlab.sources.samples import SAMPLE_KEY, distinct_samples
from cellarlab.sources.tables import join_small


def _long(rows: DataFrame, names: list[str], *keep: str) -> DataFrame:
    """A row for each measurement of each row; missing values are left out."""
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("value")) for n in names]))
    return rows.select(*keep, pairs.alias("m")).select(*keep, "m.feature", "m.value").where(~is_missing("value"))


def monthly_drift(samples: DataFrame, pairs_per_range: int = PAIRS_PER_RANGE) -> DataFrame:
    """Per month and measurement: the largest gap between the month's distribution and that of all earlier months.

    The gap (two-sample Kolmogorov-Smirnov distance) is largest at a value of the month
    or just below one, so it follows from the counts at and below the month's own values.
    Each distinct value has two counts per month, of the month and of all before it; the
    months of the table are few, whatever its size. ``drift`` is null if either set is empty.
    """
    dated = distinct_samples(samples, ["measured_at", *MEASUREMENTS]).withColumn("month", F.trunc("measured_at", "month"))
    # a row per month of the whole time span
    months = [r.month for r in dated.select("month").distinct().orderBy("month").collect()]
    numbered = _long(dated, MEASUREMENTS, "month")
    own, earlier = [f"own_{i}" for i in range(len(months))], [f"earlier_{i}" for i in range(len(months))]
    if not months:
        return samples.select(F.lit(None).cast("date").alias("month"), F.lit("").alias("feature"), *[F.lit(0).cast("long").alias(c) for c in ("n_month", "n_earlier")], F.lit(0.0).alias("drift")).limit(0)
    counts = numbered.groupBy("feature", "value").agg(
        *[F.count_if(F.col("month") == m).alias(c) for m, c in zip(months, own, strict=True)],
        *[F.count_if(F.col("month") < m).alias(c) for m, c in zip(months, earlier, strict=True)],
    )
    counts = with_counts_below(counts, ["feature"], "value", own + earlier, pairs_per_range)
    at = [
        F.struct(F.lit(m).alias("month"), *[F.col(c).alias(n) for c, n in ((o, "own"), (f"{o}_below", "own_below"), (e, "earlier"), (f"{e}_below", "earlier_below"))])
        for m, o, e in zip(months, own, earlier, strict=True)
    ]
    values = counts.select("feature", F.explode(F.filter(F.array(*at), lambda x: x["own"] > 0)).alias("x")).select("feature", "x.*")
    totals = numbered.groupBy("feature").agg(*[F.count_if(F.col("month") == m).alias(c) for m, c in zip(months, own, strict=True)])
    totals = totals.select("feature", F.posexplode(F.array(*own)).alias("at", "n_month"), F.array(*own).alias("all"))
    totals = totals.select("feature", F.element_at(F.array(*map(F.lit, months)), F.col("at") + 1).alias("month"), "n_month", F.aggregate(F.slice("all", 1, F.col("at")), F.lit(0).cast("long"), lambda a, b: a + b).alias("n_earlier"))
    share = lambda part, whole: F.col(part) / F.col(whole)
    gap = F.greatest(
        F.abs(share("own_below", "n_month") - share("earlier_below", "n_earlier")),
        F.abs((F.col("own_below") + F.col("own")) / F.col("n_month") - (F.col("earlier_below") + F.col("earlier")) / F.col("n_earlier")),
    )
    # totals have a row per measurement and month
    drift = values.join(F.broadcast(totals), ["feature", "month"]).where("n_earlier > 0").groupBy("feature", "month").agg(F.max(gap).alias("drift"))
    every = dated.select("month").distinct().select("month", F.explode(F.array(*map(F.lit, MEASUREMENTS))).alias("feature"))
    none = F.lit(0).cast("long")
    return every.join(totals, ["month", "feature"], "left").join(drift, ["month", "feature"], "left").select(
        "month", "feature", F.coalesce("n_month", none).alias("n_month"), F.coalesce("n_earlier", none).alias("n_earlier"), "drift"
    )


def feature_correlations(samples: DataFrame, pairs_per_range: int = PAIRS_PER_RANGE) -> DataFrame:
    """Spearman correlation of every two of the features and the label, over distinct complete samples.

    Equal values share their mean rank, which follows from the counts at and below a
    value. The ranks then come back to the samples, and one pass gives all correlations.
    ``correlation`` is null if either variable has one value only.
    """
    names = [*FEATURES, "label"]
    rows = feature_rows(samples).select(SAMPLE_KEY, *names).persist()
    counts = _long(rows, names).groupBy("feature", "value").agg(F.count("*").alias("n"))
    below = with_counts_below(counts, ["feature"], "value", ["n"], pairs_per_range)
    ranks = below.select("feature", "value", (F.col("n_below") + (F.col("n") + 1) / 2).alias("rank")).persist()
    ranked = rows.select(*[(F.col(n).cast("double") + F.lit(0.0)).alias(n) for n in names])  # -0.0 becomes 0.0, as in the ranks
    for name in names:
        own = ranks.where(F.col("feature") == name).select((F.col("value") + F.lit(0.0)).alias(name), F.col("rank").alias(f"{name}_rank"))
        ranked = join_small(ranked, own, name).drop(name)
    pairs = list(combinations(sorted(names), 2))
    mean = (rows.count() + 1) / 2  # of any variable's ranks
    apart = {n: F.col(f"{n}_rank") - mean for n in names}
    sums = ranked.agg(*[F.sum(apart[n] * apart[n]).alias(n) for n in names], *[F.sum(apart[a] * apart[b]).alias(f"s{i}") for i, (a, b) in enumerate(pairs)])
    found = sums.select(*[F.try_divide(f"s{i}", F.sqrt(a) * F.sqrt(b)).alias(f"c{i}") for i, (a, b) in enumerate(pairs)])
    cells = [F.struct(F.lit(a).alias("variable_a"), F.lit(b).alias("variable_b"), F.col(f"c{i}").alias("correlation")) for i, (a, b) in enumerate(pairs)]
    return found.select(F.explode(F.array(*cells)).alias("c")).select("c.*")
