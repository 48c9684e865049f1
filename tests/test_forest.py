"""Forests: large nodes are split by counts from all tasks, small ones grow whole; both ways give the same trees."""

import math
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellarlab.operators.forest import Forest, Growth, grow_forest

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    columns = [F.col("id").alias("sample_id"), (F.pmod(F.xxhash64("id"), F.lit(997)) / 10).alias("a"), (F.col("id") % 89).cast("double").alias("b"), F.sin("id").alias("c")]
    return spark.range(4000).select(*columns).withColumn("label", F.expr("int((a > 50) != (c > 0.5))")).persist()


def _scores(forest, rows):
    return {r.sample_id: r.p for r in forest.score(rows, FEATURES, "p").collect()}


def test_trees_do_not_depend_on_where_subtrees_begin(spark, rows, scratch):
    whole, cut = (grow_forest(part, FEATURES, "label", "sample_id", 3, 7, 30, 64, cut_at) for part, cut_at in ((rows, 10**6), (rows.repartition(5), 200)))
    assert len(whole.top.place) == 3 and len(cut.top.place) > 60
    found = _scores(whole, rows)
    assert len(found) == 4000 and _scores(cut, rows) == found
    assert list(cut.featureImportances) == pytest.approx(list(whole.featureImportances))
    right = rows.where("label = 1").select("sample_id").collect()
    assert sum(found[r.sample_id] > 0.5 for r in right) > 0.9 * len(right)
    cut.save(f"{scratch}/model")
    assert _scores(Forest.load(spark, f"{scratch}/model"), rows) == found


def test_rows_with_missing_inputs_have_no_score(spark, rows):
    forest = grow_forest(rows, FEATURES, "label", "sample_id", 2, 7, 1, 64, 200)
    odd = spark.createDataFrame([(1, None, 2.0, 3.0), (2, float("nan"), 2.0, 3.0), (3, 1.0, 2.0, 3.0), (3, 1.0, 2.0, 3.0)], "sample_id long, a double, b double, c double")
    found = sorted((r.sample_id, r.p is None) for r in forest.score(odd, FEATURES, "p").collect())
    assert found == [(1, True), (2, True), (3, False), (3, False)]


def test_best_split_is_the_first_of_the_purest():
    growth = Growth(n_features=6, n_bins=8, n_candidates=3, max_depth=5)
    rng = np.random.default_rng(5)
    x, y, weight = rng.integers(0, 8, (300, 6)).astype(np.uint8), rng.integers(0, 2, 300), rng.integers(1, 4, 300)
    at = np.append(np.arange(60), rng.integers(0, 60, 240))  # 60 nodes, some with a single row
    features = growth.candidates(np.arange(60, dtype=np.uint64))
    which, cut, gain = growth.best(growth.counts(x, y, weight, at, features))
    pure = lambda rows: sum(weight[rows & (y == k)].sum() ** 2 for k in (0, 1)) / max(weight[rows].sum(), 1)
    for node in range(60):
        here = at == node
        gains = {}
        for j, feature in enumerate(features[node]):
            for c in range(8):
                low = here & (x[:, feature] <= c)
                gains[j, c] = pure(low) + pure(here & ~low) - pure(here) if low.any() and (here & ~low).any() else 0
        assert gain[node] == pytest.approx(max(gains.values()), abs=1e-9)
        if gain[node] > 0:
            assert (which[node], cut[node]) == next(k for k, g in gains.items() if math.isclose(g, gain[node], abs_tol=1e-9))


def test_comparing_splits_of_small_nodes_needs_little_memory():
    growth = Growth(n_features=12, n_bins=64, n_candidates=4, max_depth=30)
    nodes, at = np.arange(256, dtype=np.uint64), np.repeat(np.arange(256), 2)
    x, y = np.arange(512 * 12).reshape(512, 12).astype(np.uint8) % 64, np.tile([0, 1], 256)
    counts = growth.counts(x, y, np.ones(512), at, growth.candidates(nodes))
    tracemalloc.start()
    growth.best(counts)
    assert tracemalloc.get_traced_memory()[1] < 2 * counts.nbytes  # tables of all bins would take several times that
    tracemalloc.stop()
