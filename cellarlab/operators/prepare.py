"""Preparation: labels, completeness, features and the union of the lab exports.

All of these are narrow (no shuffle) except where a distinct-sample step or
the key check of :func:`attach_labels` needs one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlab.functions import all_present, high_quality_label, is_red_flag
from cellarlab.schema import FEATURES, MEASUREMENTS
from cellarlab.sources.samples import SAMPLE_KEY, distinct_samples


class DuplicateKeyError(ValueError):
    """A key maps to two different rows."""


def label_high_quality(samples: DataFrame) -> DataFrame:
    """One row per distinct sample: sample_id, quality as stored, label."""
    d = distinct_samples(samples, ["quality"])
    return d.select(SAMPLE_KEY, "quality", high_quality_label("quality").alias("label"))


def drop_incomplete(samples: DataFrame) -> DataFrame:
    """Distinct samples whose 11 measurements are all present (NaN counts as missing)."""
    cols = samples.columns
    return distinct_samples(samples).where(all_present(MEASUREMENTS)).select(*cols)


def feature_rows(samples: DataFrame) -> DataFrame:
    """Distinct complete samples as key, features and label.

    The filter on completeness runs before the distinct step, so incomplete
    rows never reach the shuffle. So do flag and label: with numbers alone,
    copies are collapsed by hashing instead of sorting.
    """
    complete = samples.where(all_present(MEASUREMENTS)).select(
        SAMPLE_KEY,
        *MEASUREMENTS,
        is_red_flag("wine_type").alias("is_red"),
        high_quality_label("quality").alias("label"),
    )
    return distinct_samples(complete)


def pack_features(features: DataFrame, label_as_double: bool = True) -> DataFrame:
    """Bundle the 12 features, in model order, into one ``array<double>`` next to the label."""
    label = F.col("label").cast("double") if label_as_double else F.col("label")
    return features.select(
        SAMPLE_KEY,
        F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"),
        label.alias("label"),
    )


def union_sources(red: DataFrame, white: DataFrame) -> DataFrame:
    """Stack red then white by column name, absent columns as NULL, with ``is_red``."""
    r = red.withColumn("is_red", F.lit(1))
    w = white.withColumn("is_red", F.lit(0))
    return r.unionByName(w, allowMissingColumns=True)


def union_parsed_exports(parsed: DataFrame) -> DataFrame:
    """Red and white exports stacked, aligned by name, with ``is_red``.

    The export parser already maps every file's fields to columns by header
    name, so red and white rows share one schema and stacking them is a
    single projection over one parse (no second scan, no union of two copies
    of the parsing plan). :func:`union_sources` stacks separately parsed tables.
    """
    return parsed.select(
        "file_name", "line_no", *MEASUREMENTS, "quality", is_red_flag("wine_type").alias("is_red")
    )


def preprocess(unioned: DataFrame, key_cols: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Label before dropping: a missing score becomes label 0 and its row survives.

    Then every row with a missing measurement is dropped. Repeated rows stay.
    """
    labelled = unioned.withColumn("label", high_quality_label("quality")).drop("quality")
    return labelled.where(all_present(MEASUREMENTS)).select(
        *key_cols, *MEASUREMENTS, "is_red", "label"
    )


def attach_labels(features: DataFrame, labels: DataFrame, key: str = SAMPLE_KEY) -> tuple[DataFrame, dict]:
    """Pair separately stored features and labels by key.

    Identical repeated rows count once; a key with two different rows on
    either side raises :class:`DuplicateKeyError`. Returns the inner join and
    the number of keys found on one side only. Each side is aggregated once,
    and one full join serves the checks and the result.
    """

    def by_key(side: DataFrame, name: str) -> DataFrame:
        row = F.struct(*[c for c in side.columns if c != key])
        return side.groupBy(key).agg(F.min(row).alias(name), (F.min(row) != F.max(row)).alias(f"{name}_differ"))

    both = by_key(features, "features").join(by_key(labels, "labels"), key, "full_outer").persist()
    found = both.agg(
        F.count_if(F.col("labels").isNull()).alias("features_only"),
        F.count_if(F.col("features").isNull()).alias("labels_only"),
        *[F.min(F.when(F.col(f"{side}_differ"), F.col(key))).alias(f"{side}_twice") for side in ("features", "labels")],
    ).first()
    for side in ("features", "labels"):
        if found[f"{side}_twice"] is not None:
            raise DuplicateKeyError(f"{side}: key {key} has two different rows, first {found[f'{side}_twice']}")
    report = {"features_only": found["features_only"], "labels_only": found["labels_only"]}
    return both.where("features is not null and labels is not null").select(key, "features.*", "labels.*"), report


def split_feature_label_tables(samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Feature and label tables built from stored rows, re-deliveries included."""
    feats = samples.where(all_present(MEASUREMENTS)).select(
        SAMPLE_KEY, *MEASUREMENTS, is_red_flag("wine_type").alias("is_red")
    )
    labs = samples.where(F.col("quality").isNotNull()).select(
        SAMPLE_KEY, high_quality_label("quality").alias("label")
    )
    return feats, labs
