"""The seeded forest: quality floor, repeatability, reload and importances."""

import pytest

from cellarlab.plans import jobs


@pytest.fixture(scope="module")
def forest_report(spark, data_root, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("forest"))
    return root, {r.split: r for r in jobs.random_forest(spark, f"{data_root}/sf0.01", root).collect()}


def test_forest_auc_floor_and_sizes(forest_report):
    _, rep = forest_report
    n = sum(r.n_rows for r in rep.values())
    assert rep["train"].n_rows == (3 * n) // 5
    assert rep["validation"].auc >= 0.7 and rep["test"].auc >= 0.7


def test_forest_repeats(spark, data_root, forest_report, tmp_path):
    _, rep = forest_report
    again = {r.split: r.auc for r in jobs.random_forest(spark, f"{data_root}/sf0.01", str(tmp_path)).collect()}
    assert again == {k: v.auc for k, v in rep.items()}


def test_reload_identical(spark, data_root, tmp_path):
    rows = jobs.reload_and_score(spark, f"{data_root}/sf0.01", str(tmp_path)).collect()
    assert {r.split for r in rows} == {"validation", "test"}
    assert all(r.identical and r.auc_before == r.auc_after for r in rows)


def test_importances(spark, data_root):
    rows = jobs.feature_importance(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) == 12
    assert sum(r.importance for r in rows) == pytest.approx(1.0)
    assert [r.rank for r in sorted(rows, key=lambda r: r.rank)] == list(range(1, 13))
    assert next(r.rank for r in rows if r.feature == "alcohol") <= 4


def test_baseline_skips_when_champion_exists(spark, data_root, tmp_path):
    out = jobs.train_baseline_job(spark, f"{data_root}/sf0.01", str(tmp_path), "wine_quality_classifier_000")
    assert out.count() == 0


def test_batch_inference_twice_keeps_one_prediction(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.01"
    root = str(tmp_path)
    first = {r.sample_id: r.prediction for r in jobs.batch_inference_job(spark, d, root).collect()}
    second = {r.sample_id: r.prediction for r in jobs.batch_inference_job(spark, d, root).collect()}
    assert first == second
    stored = spark.read.parquet(f"{root}/scored_samples")
    assert stored.columns.count("prediction") == 1
    assert all(p is None or 0.0 <= p <= 1.0 for p in first.values())


def test_stream_scoring_survives_restart(spark, data_root, tmp_path):
    from cellarlab.plans import streams

    d = f"{data_root}/sf0.01"
    root = str(tmp_path)
    a = {r.sample_id: r.prediction for r in streams.stream_score_samples(spark, d, root).collect()}
    b = {r.sample_id: r.prediction for r in streams.stream_score_samples(spark, d, root).collect()}
    n = spark.read.parquet(f"{d}/wine_samples.parquet").select("sample_id").distinct().count()
    assert a == b and len(a) == n


def test_sweep_challenger_registers_best_trial(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    from cellarlab.plans.jobs import _store

    d = f"{data_root}/sf0.01"
    root = str(tmp_path)
    # A tiny budget keeps the test short; the job's defaults are 96 trials, 1,000 rounds, patience 50.
    opts = {"n_trials": 2, "parallelism": 2, "max_rounds": 3, "patience": 1}
    name = "wine_quality_classifier_000"
    row = jobs.train_challenger_job(spark, d, root, name, "sweep", opts, request="one").first()
    again = jobs.train_challenger_job(spark, d, root, name, "sweep", opts, request="one").first()
    assert row.version == again.version == 7 and row.run_id == again.run_id
    runs = _store(spark, d, root).own_runs()
    assert runs.where(F.col("run_name") == "trial").count() == 2
    assert runs.where(F.col("run_name") == "boosted_sweep").count() == 1
    assert row.val_auc is not None and 0.5 < row.val_auc <= 1.0

    # The winner passes validation, and as Champion it scores with its own trees.
    status = {(r.model_name, r.version): r.status for r in jobs.validate_job(spark, d, root).collect()}
    assert status[(name, 7)] == "PASSED"
    store = _store(spark, d, root)
    store.append_events([(name, 7, "alias", "Champion", None)])
    scored = jobs.batch_inference_job(spark, d, root, name)
    held = store.run_scores().where(F.col("run_id") == row.run_id).join(scored, "sample_id")
    assert held.count() > 0
    assert held.where(F.abs(F.col("score") - F.col("prediction")) > 1e-12).count() == 0


def test_every_request_registers_a_version(spark, data_root, tmp_path):
    d, root, name = f"{data_root}/sf0.001", str(tmp_path), "requests"
    first, restarted, second = (jobs.train_challenger_job(spark, d, root, name, request=r).first() for r in ("a", "a", None))
    assert (first.version, restarted.version, second.version) == (1, 1, 2)
    assert first.run_id == restarted.run_id != second.run_id
    assert first.val_auc == restarted.val_auc
