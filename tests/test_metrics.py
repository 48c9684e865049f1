"""Exact and approximate AUC, and the ROC curve."""

import random

import pytest

from cellarlab.operators.metrics import binned_auc, exact_auc, roc_curve


def _auc_rows(df, **kw):
    return {r.g: r.auc for r in exact_auc(df, ["g"], **kw).collect()}


def _pairwise(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    if not pos or not neg:
        return None
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_golden_cases(spark):
    df = spark.createDataFrame(
        [("a", 0, 0.1), ("a", 0, 0.4), ("a", 1, 0.4), ("a", 1, 0.8), ("b", 1, 0.3), ("c", 0, 0.5), ("c", 1, 0.5)],
        "g string, label int, score double",
    )
    assert _auc_rows(df) == {"a": 0.875, "b": None, "c": 0.5}


@pytest.mark.parametrize("pairs_per_range", [1_000_000, 3])
def test_matches_pairwise_definition(spark, pairs_per_range):
    rnd = random.Random(7)
    rows = []
    for g in ["x", "y", None]:
        for _ in range(60):
            rows.append((g, rnd.randint(0, 1), round(rnd.random(), 1)))
    df = spark.createDataFrame(rows, "g string, label int, score double")
    got = _auc_rows(df, pairs_per_range=pairs_per_range)
    for g in ["x", "y", None]:
        sub = [(s, y) for gg, y, s in rows if gg == g]
        want = _pairwise([s for s, _ in sub], [y for _, y in sub])
        assert got[g] == pytest.approx(want, abs=1e-12)


def test_invariant_under_monotone_transform(spark):
    rnd = random.Random(3)
    rows = [("g", rnd.randint(0, 1), rnd.random()) for _ in range(200)]
    a = spark.createDataFrame(rows, "g string, label int, score double")
    b = spark.createDataFrame([(g, y, s**3 * 10 - 4) for g, y, s in rows], "g string, label int, score double")
    assert _auc_rows(a)["g"] == pytest.approx(_auc_rows(b)["g"], abs=1e-12)


def test_roc_trapezoid_equals_auc(spark):
    rnd = random.Random(11)
    rows = [("g", rnd.randint(0, 1), round(rnd.random(), 2)) for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, label int, score double")
    pts = sorted(((r.fpr, r.tpr) for r in roc_curve(df, ["g"], pairs_per_range=7).collect()))
    area, prev = 0.0, (0.0, 0.0)
    for fpr, tpr in pts:
        area += (fpr - prev[0]) * (tpr + prev[1]) / 2
        prev = (fpr, tpr)
    assert area == pytest.approx(_auc_rows(df)["g"], abs=1e-12)


def test_binned_within_tolerance(spark):
    rnd = random.Random(5)
    rows = [("g", rnd.randint(0, 1), 0.5 + rnd.random() * 1e-5) for _ in range(400)]
    rows += [("h", y, s) for _, y, s in [("h", rnd.randint(0, 1), rnd.random()) for _ in range(400)]]
    rows += [("solo", 1, 0.2)]
    df = spark.createDataFrame(rows, "g string, label int, score double")
    exact = _auc_rows(df)
    approx = {r.g: r.auc_approx for r in binned_auc(df, ["g"]).collect()}
    assert approx["solo"] is None
    for g in ["g", "h"]:
        assert abs(approx[g] - exact[g]) <= 0.005
