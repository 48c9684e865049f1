"""Labels, completeness, unions, preprocessing and key pairing."""

import math

import pytest

from cellarlab.operators.prepare import DuplicateKeyError, attach_labels, feature_rows, preprocess, union_sources
from cellarlab.functions import high_quality_label
from cellarlab.schema import MEASUREMENTS


def test_label_rule(spark):
    df = spark.createDataFrame([(6.0,), (7.0,), (9.0,), (None,), (float("nan"),)], "quality double")
    got = [r.label for r in df.select(high_quality_label("quality").alias("label")).collect()]
    assert got == [0, 1, 1, 0, 0]


def test_union_by_name(spark):
    a = spark.createDataFrame([(1, 2)], "a int, b int")
    b = spark.createDataFrame([(3, 4)], "b int, c int")
    got = {tuple(r) for r in union_sources(a, b).select("a", "b", "c", "is_red").collect()}
    assert got == {(1, 2, None, 1), (None, 3, 4, 0)}


def test_label_before_drop(spark):
    full = {m: 1.0 for m in MEASUREMENTS}
    rows = [
        dict(full, file_name="f", line_no=1, quality=8, is_red=1, fixed_acidity=None),
        dict(full, file_name="f", line_no=2, quality=None, is_red=1),
        dict(full, file_name="f", line_no=3, quality=7, is_red=0, pH=math.nan),
    ]
    schema = "file_name string, line_no bigint, " + ", ".join(f"{m} double" for m in MEASUREMENTS) + ", quality int, is_red int"
    df = spark.createDataFrame([tuple(r[c.split()[0]] for c in schema.split(", ")) for r in rows], schema)
    out = preprocess(df).collect()
    assert [(r.line_no, r.label) for r in out] == [(2, 0)]


def test_attach_labels(spark):
    f = spark.createDataFrame([(1, 1.0), (1, 1.0), (2, 2.0), (3, 3.0)], "sample_id long, x double")
    lab = spark.createDataFrame([(1, 1), (2, 0), (4, 1)], "sample_id long, label int")
    joined, report = attach_labels(f, lab)
    assert sorted(r.sample_id for r in joined.collect()) == [1, 2]
    assert report == {"features_only": 1, "labels_only": 1}
    bad = spark.createDataFrame([(1, 1.0), (1, 2.0)], "sample_id long, x double")
    with pytest.raises(DuplicateKeyError):
        attach_labels(bad, lab)


def test_copies_are_collapsed_without_sorting(spark):
    rows = [(i, "red", 8, *[float(i)] * 11) for i in (1, 1, 2)] + [(3, None, None, *[1.0] * 11), (4, "red", 8, *[None] * 11)]
    schema = "sample_id long, wine_type string, quality int, " + ", ".join(f"{m} double" for m in MEASUREMENTS)
    found = feature_rows(spark.createDataFrame(rows, schema))
    assert sorted((r.sample_id, r.pH, r.is_red, r.label) for r in found.collect()) == [(1, 1.0, 1, 1), (2, 2.0, 1, 1), (3, 1.0, 0, 0)]
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
