"""Lifecycle jobs: prepare data, train, register, validate, compare, promote, score.

Every job reads the given tables from ``tables_dir`` and writes only under
its store folder ``root`` (tables, models, run and registry appends). Jobs
are safe to stop and start again with the same ``root``: registry appends
skip events that are already in effect. Every call of a training job is a new
request and gives a new version; to go on with a stopped one, name its
``request`` again.
"""

from __future__ import annotations

import logging
import posixpath
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cellarlab.functions import any_missing, is_red_flag
from cellarlab.operators import history, lifecycle, prepare, profile, split
from cellarlab.operators.boosting import BoostedModel
from cellarlab.operators.forest import Forest
from cellarlab.operators.metrics import exact_auc
from cellarlab.operators.scoring import score_table, signature_inputs, signature_report
from cellarlab.operators.training import (
    feature_importance as _importances,
    fit_forest,
    forest_params,
    positive_probability as _positive_probability,
    signature_json,
)
from cellarlab.plans.store import LifecycleStore, derived_run_id
from cellarlab.schema import FEATURES, MEASUREMENTS, SEED
from cellarlab.session import workspace
from cellarlab.sources import lab_export
from cellarlab.sources.sinks import path_exists, replace_table
from cellarlab.sources.tables import read_table


# ------------------------------------------------------------ shared data steps


def split_samples(samples: DataFrame, seed: int = SEED) -> DataFrame:
    """Distinct complete samples with features, label and the seeded 60/20/20 ``split``."""
    return split.train_val_test_split(prepare.feature_rows(samples), ["sample_id"], seed)


@dataclass
class FittedForest:
    model: Forest
    data: DataFrame  # split rows with ``prediction``
    val_auc: float | None
    run_id: str
    split_auc: list  # one row per split: split, n_rows, n_positive, auc


def auc_by_split(scored: DataFrame) -> DataFrame:
    """Rows, positives and exact AUC of ``prediction`` per split."""
    auc = exact_auc(scored.withColumnRenamed("prediction", "score"), ["split"])
    return auc.select(
        "split",
        (F.col("n_positive") + F.col("n_negative")).cast("long").alias("n_rows"),
        F.col("n_positive").cast("long"),
        "auc",
    )


def fit_and_score_forest(samples: DataFrame, run_key: str, seed: int = SEED) -> FittedForest:
    """Fit the seeded forest on the train split and score every split row."""
    data = split_samples(samples, seed).persist()
    model = fit_forest(data.where(F.col("split") == "train"), seed=seed)
    scored = _positive_probability(model, data).persist()  # the rows are scored once, however often they are read
    # One exact-AUC job for all three splits (three rows reach the driver).
    per_split = auc_by_split(scored).collect()
    data.unpersist()
    val = next((r["auc"] for r in per_split if r["split"] == "validation"), None)
    return FittedForest(model, scored, val, derived_run_id("forest", run_key, seed), per_split)


def _samples(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "wine_samples")


def _store(spark: SparkSession, tables_dir: str, root: str) -> LifecycleStore:
    store = LifecycleStore(
        spark, root, read_table(spark, tables_dir, "tracking_runs"), read_table(spark, tables_dir, "registry_log")
    )
    store.base_scores = read_table(spark, tables_dir, "run_scores")
    return store


def first_model(store: LifecycleStore, with_alias: str | None = None) -> str | None:
    """The first registered model name (by name), optionally among those holding an alias."""
    reg = store.registry()
    if with_alias is not None:
        reg = reg.where((F.col("kind") == "alias") & (F.col("key") == with_alias))
    r = reg.agg(F.min("model_name")).first()[0]
    return r


def _log_forest(store: LifecycleStore, fit: FittedForest, model_name: str, run_name: str) -> str:
    path = store.model_path(model_name, fit.run_id)
    if store.find_run(fit.run_id) is not None:
        return path
    store.save_model(fit.model, model_name, fit.run_id)
    # Held-out scores of the run, the input of validation and comparison.
    store.log_scores(fit.run_id, fit.data.where(F.col("split") == "test"))
    # The run row comes last: where it exists, the model and scores do too.
    store.log_run(
        fit.run_id,
        model_name,
        run_name,
        params=forest_params(),
        metrics={} if fit.val_auc is None else {"auc": fit.val_auc},
        eval_split="validation",
        model_path=path,
        signature=signature_json(),
    )
    return path


def _forest_run(store: LifecycleStore, samples: DataFrame, model_name: str, run_name: str, request: str | None) -> Row:
    """The logged run of a training request; fits a forest unless the request already has one."""
    key = f"{model_name}:{run_name}:{request or uuid.uuid4().hex}"
    run_id = derived_run_id("forest", key, SEED)
    if store.find_run(run_id) is None:
        _log_forest(store, fit_and_score_forest(samples, key), model_name, run_name)
    return store.find_run(run_id)


# ------------------------------------------------------------ model reports


def random_forest(spark: SparkSession, tables_dir: str, root: str | None = None, model_name: str = "wine_quality") -> DataFrame:
    """Fit the 10-tree forest, log the run with its model, and report AUC on every split."""
    root = root or workspace(spark, "random_forest", fresh=True)
    fit = fit_and_score_forest(_samples(spark, tables_dir), f"{model_name}:random_forest")
    _log_forest(_store(spark, tables_dir, root), fit, model_name, "random_forest")
    return spark.createDataFrame(
        [(r["split"], r["n_rows"], r["n_positive"], r["auc"]) for r in fit.split_auc],
        "split string, n_rows bigint, n_positive bigint, auc double",
    )


def positive_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of high quality for every complete sample, with its split."""
    fit = fit_and_score_forest(_samples(spark, tables_dir), "positive_probability")
    return fit.data.select("sample_id", "split", "prediction")


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of the fitted forest ranked by impurity importance."""
    fit = fit_and_score_forest(_samples(spark, tables_dir), "feature_importance")
    rows = _importances(fit.model)
    ranked = sorted(rows, key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame(
        [(f, imp, i + 1) for i, (f, imp) in enumerate(ranked)], "feature string, importance double, rank int"
    )


def reload_and_score(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store the fitted forest, load it back and compare predictions and AUC on held-out rows."""
    root = root or workspace(spark, "reload_and_score", fresh=True)
    fit = fit_and_score_forest(_samples(spark, tables_dir), "reload_and_score")
    store = LifecycleStore(spark, root)
    path = store.save_model(fit.model, "reload_check", fit.run_id)
    reloaded = store.load_model(path)
    held = fit.data.where(F.col("split") != "train")
    again = _positive_probability(reloaded, held.drop("prediction")).select(
        "sample_id", F.col("prediction").alias("prediction_after")
    )
    both = held.join(again, "sample_id")
    same = F.col("prediction").eqNullSafe(F.col("prediction_after"))
    before = exact_auc(both.select("split", "label", F.col("prediction").alias("score")), ["split"]).select(
        "split", F.col("auc").alias("auc_before")
    )
    after = exact_auc(both.select("split", "label", F.col("prediction_after").alias("score")), ["split"]).select(
        "split", F.col("auc").alias("auc_after")
    )
    ident = both.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"), F.bool_and(same).alias("identical"))
    return ident.join(before, "split").join(after, "split").select(
        "split", F.col("n_rows").cast("long"), "auc_before", "auc_after", "identical"
    )


def signature_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the scoring table supplies every input each stored model requires."""
    runs = history.distinct_runs(read_table(spark, tables_dir, "tracking_runs").where(F.col("signature").isNotNull()))
    available = _samples(spark, tables_dir).columns + ["is_red"]
    return signature_report(runs, available)


# ------------------------------------------------------------ registration jobs


def publish_model(
    spark: SparkSession, tables_dir: str, root: str | None = None, model_name: str | None = None, request: str | None = None
) -> DataFrame:
    """Fit the forest, store it with its signature, log the run and register the next version."""
    root = root or workspace(spark, "publish_model", fresh=True)
    store = _store(spark, tables_dir, root)
    model_name = model_name or first_model(store) or "wine_quality"
    run = _forest_run(store, _samples(spark, tables_dir), model_name, "published", request)
    version = store.register_version(model_name, run.run_id, {})
    return spark.createDataFrame(
        [(model_name, version, run.run_id, run.metrics.get("auc"), run.model_path)],
        "model_name string, version int, run_id string, val_auc double, model_path string",
    )


def train_baseline_job(
    spark: SparkSession, tables_dir: str, root: str | None = None, model_name: str | None = None, request: str | None = None
) -> DataFrame:
    """Train and register a baseline forest unless the model already has a Champion."""
    root = root or workspace(spark, "train_baseline_job", fresh=True)
    schema = "model_name string, version int, run_id string, val_auc double"
    store = _store(spark, tables_dir, root)
    model_name = model_name or "wine_quality"
    if store.alias_holder(model_name, "Champion") is not None:
        return spark.createDataFrame([], schema)
    run = _forest_run(store, _samples(spark, tables_dir), model_name, "baseline", request)
    version = store.register_version(model_name, run.run_id, {"baseline": "true"})
    return spark.createDataFrame([(model_name, version, run.run_id, run.metrics.get("auc"))], schema)


def train_challenger_job(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    model_name: str | None = None,
    trainer: str = "forest",
    sweep_options: dict | None = None,
    request: str | None = None,
) -> DataFrame:
    """Always train a candidate and register it as a new version awaiting validation.

    ``trainer`` is 'forest' (10 trees, seed 123) or 'sweep' (the best trial of
    a boosted sweep; ``sweep_options`` go to :func:`cellarlab.plans.tuning.run_sweep`).
    """
    root = root or workspace(spark, "train_challenger_job", fresh=True)
    schema = "model_name string, version int, run_id string, val_auc double"
    store = _store(spark, tables_dir, root)
    model_name = model_name or first_model(store) or "wine_quality"
    if trainer == "forest":
        run = _forest_run(store, _samples(spark, tables_dir), model_name, "challenger", request)
        run_id, val_auc = run.run_id, run.metrics.get("auc")
    elif trainer == "sweep":
        from cellarlab.plans.tuning import run_sweep

        key = f"{model_name}:challenger_sweep:{request or uuid.uuid4().hex}"
        result = run_sweep(spark, tables_dir, store, model_name, key, **(sweep_options or {}))
        if result.best_run_id is None:
            raise RuntimeError("no trial produced a validation AUC")
        run_id, val_auc = result.best_run_id, result.best_auc
    else:
        raise ValueError(f"unknown trainer {trainer!r}; use 'forest' or 'sweep'")
    version = store.register_version(model_name, run_id, {"model_validation_status": "PENDING"})
    return spark.createDataFrame([(model_name, version, run_id, val_auc)], schema)


# ------------------------------------------------------------ validation and promotion


def validate_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Validate PENDING versions; record the status and move Challenger to each model's newest PASSED version.

    A Challenger that has passed before keeps the alias against older versions.
    """
    root = root or workspace(spark, "validate_job", fresh=True)
    store = _store(spark, tables_dir, root)
    res = lifecycle.validate_candidates(store.registry(), store.runs(), store.run_scores(), _samples(spark, tables_dir))
    rows = res.collect()
    events = [(r.model_name, r.version, "tag", "model_validation_status", r.status) for r in rows]
    newest: dict[str, int] = {}
    for r in rows:
        if r.status == "PASSED":
            newest[r.model_name] = max(r.version, newest.get(r.model_name, 0))
    if newest:
        state = history.version_state(store.registry()).where(F.col("status") == "PASSED").select("model_name", F.col("version").alias("challenger_version"))
        passed = history.alias_holders(store.registry()).join(state, ["model_name", "challenger_version"]).where(F.col("model_name").isin(list(newest)))
        held = {r.model_name: r.challenger_version for r in passed.collect()}
        events += [(name, version, "alias", "Challenger", None) for name, version in newest.items() if version > held.get(name, 0)]
    store.append_events(events)
    return spark.createDataFrame(rows, res.schema)


def _compare(store: LifecycleStore, samples: DataFrame) -> DataFrame:
    """Compare each Challenger with its target and log one comparison run for each pair of versions; a row per model."""
    comp = lifecycle.champion_challenger(store.registry(), store.run_scores(), samples)
    rows = comp.collect()
    for r in rows:
        if r.target_version == r.challenger_version:
            continue  # promoted before: nothing to compare
        metrics = {}
        if r.challenger_auc is not None:
            metrics["challenger_auc"] = r.challenger_auc
        if r.target_role is not None and r.target_auc is not None:
            metrics[f"{r.target_role}_auc"] = r.target_auc
        run_id = derived_run_id("comparison", r.model_name, r.challenger_version, r.target_version)
        store.log_run(run_id, r.model_name, "comparison", metrics=metrics, eval_split="test")
    return store.spark.createDataFrame(rows, comp.schema)


def _promote(store: LifecycleStore, compared: DataFrame) -> DataFrame:
    """Give the Champion alias to every Challenger that passed and doesn't hold it yet; returns these models."""
    promoted = lifecycle.promotions(compared)
    store.append_events([(r.model_name, r.new_champion, "alias", "Champion", None) for r in promoted.collect()])
    return promoted


def _report(check: Callable[[DataFrame], None], rows: DataFrame, strict: bool) -> None:
    """Run a check that raises an error; without ``strict``, log the error and go on."""
    try:
        check(rows)
    except (profile.IncompleteDataError, history.MissingTargetError, lifecycle.ComparisonFailed) as error:
        if strict:
            raise
        logging.getLogger(__name__).error("%s", error)


def champion_challenger(spark: SparkSession, tables_dir: str, root: str | None = None, strict: bool = False) -> DataFrame:
    """Compare each model's Challenger with its Champion or newest baseline, and log the comparison.

    Failed models are named in an error: logged, or raised after all runs are logged if ``strict``.
    """
    store = _store(spark, tables_dir, root or workspace(spark, "champion_challenger", fresh=True))
    compared = _compare(store, _samples(spark, tables_dir))
    _report(lifecycle.raise_on_failed, compared, strict)
    return compared.drop("champion_version", "challenger_run")


def promote(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Compare all Challengers, then give the Champion alias to those that passed; returns the promoted models."""
    store = _store(spark, tables_dir, root or workspace(spark, "promote", fresh=True))
    return _promote(store, _compare(store, _samples(spark, tables_dir)))


def comparison_target(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """The version each model's Challenger must beat; models without one are logged as an error, or raised if ``strict``."""
    targets = history.comparison_target(read_table(spark, tables_dir, "registry_log"))
    _report(history.raise_on_missing_targets, targets, strict)
    return targets


def require_complete(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Completeness report over distinct samples; a failed gate is logged as an error, or raised if ``strict``."""
    report = profile.require_complete(_samples(spark, tables_dir))
    rows = spark.createDataFrame(report.collect(), report.schema)  # one row
    _report(profile.raise_if_incomplete, rows, strict)
    return rows


def attach_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Separately stored features and labels paired by sample key; logs how many keys only one side has."""
    joined, only = prepare.attach_labels(*prepare.split_feature_label_tables(_samples(spark, tables_dir)))
    logging.getLogger(__name__).warning("keys without a label: %(features_only)d; labels without features: %(labels_only)d", only)
    return joined.select("sample_id", *FEATURES, "label")


def compare_and_promote_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Compare each Challenger with its target, log the comparison, promote when not worse."""
    root = root or workspace(spark, "compare_and_promote_job", fresh=True)
    store = _store(spark, tables_dir, root)
    compared = _compare(store, _samples(spark, tables_dir))
    _promote(store, compared)
    rows = compared.collect()
    missing = [r.model_name for r in rows if r.target_version is None]
    out = spark.createDataFrame(
        [
            (r.model_name, r.challenger_version, r.target_role, r.target_version, r.challenger_auc, r.target_auc, bool(r.passed))
            for r in rows
        ],
        "model_name string, challenger_version int, target_role string, target_version int, "
        "challenger_auc double, target_auc double, promoted boolean",
    )
    if missing:
        logging.getLogger(__name__).error("no comparison target (no Champion, no baseline) for: %s", ", ".join(sorted(missing)))
    return out


# ------------------------------------------------------------ data preparation jobs


def save_splits(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Replace the split table (partitioned by split) and return it as read back."""
    root = root or workspace(spark, "save_splits", fresh=True)
    path = posixpath.join(root, "splits")
    data = split_samples(_samples(spark, tables_dir)).select("sample_id", *FEATURES, "label", "split")
    replace_table(data, path, partition_by=["split"])
    return spark.read.parquet(path).select("sample_id", *FEATURES, "label", "split")


def load_test_split(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Build the split table, then read only its test partition."""
    root = root or workspace(spark, "load_test_split", fresh=True)
    save_splits(spark, tables_dir, root)
    path = posixpath.join(root, "splits")
    return spark.read.parquet(path).where(F.col("split") == "test").select("sample_id", *FEATURES, "label")


def publish_scoring_batch(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Overwrite the scoring table, schema included, with the train split's features."""
    root = root or workspace(spark, "publish_scoring_batch", fresh=True)
    path = posixpath.join(root, "scoring")
    data = split_samples(_samples(spark, tables_dir))
    replace_table(data.where(F.col("split") == "train").select("sample_id", *FEATURES), path)
    return spark.read.parquet(path)


def prepare_dataset(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Parse the lab exports, label, clean, check, split and publish the split and scoring tables."""
    root = root or workspace(spark, "prepare_dataset", fresh=True)
    raw = read_table(spark, tables_dir, "raw_lines")
    parsed = lab_export.csv_scan(raw)
    replace_table(lab_export.bad_csv_lines(raw), posixpath.join(root, "quarantine"))
    rows = prepare.preprocess(prepare.union_parsed_exports(parsed))
    if rows.where(any_missing(MEASUREMENTS)).limit(1).count() > 0:
        raise profile.IncompleteDataError("prepared rows still have missing measurements")
    data = split.train_val_test_split(rows, ["file_name", "line_no"], SEED)
    split_path = posixpath.join(root, "splits")
    replace_table(data, split_path, partition_by=["split"])
    stored = spark.read.parquet(split_path)
    replace_table(
        stored.where(F.col("split") == "train").select("file_name", "line_no", *FEATURES), posixpath.join(root, "scoring")
    )
    return stored.select("file_name", "line_no", *MEASUREMENTS, "is_red", "label", "split")


# ------------------------------------------------------------ scoring


def champion_model(spark: SparkSession, tables_dir: str, store: LifecycleStore, model_name: str) -> tuple[Forest | PipelineModel | BoostedModel, list[str]]:
    """The Champion's stored model and inputs; a Champion without a loadable model is refitted."""
    version = store.alias_holder(model_name, "Champion")
    if version is None:
        raise LookupError(f"model {model_name} has no Champion")
    run_id = (
        history.version_runs(store.registry().where(F.col("model_name") == model_name))
        .where(F.col("version") == version)
        .first()
    )
    run = store.find_run(run_id["run_id"]) if run_id is not None and run_id["run_id"] else None
    if run is not None and run["model_path"] and store.has_model(run["model_path"]):
        return store.load_model(run["model_path"]), signature_inputs(run["signature"])
    key = f"{model_name}:champion:{version}"
    own = store.model_path(model_name, derived_run_id("forest", key, SEED))
    if store.has_model(own):
        return store.load_model(own), list(FEATURES)
    fit = fit_and_score_forest(_samples(spark, tables_dir), key)
    store.save_model(fit.model, model_name, fit.run_id)
    return fit.model, list(FEATURES)


def scoring_table(samples: DataFrame) -> DataFrame:
    """Distinct samples with key, measurements and the red flag."""
    d = samples.select("sample_id", "wine_type", *MEASUREMENTS).dropDuplicates(["sample_id"])
    return d.select("sample_id", *MEASUREMENTS, is_red_flag("wine_type").alias("is_red"))


def batch_inference_job(spark: SparkSession, tables_dir: str, root: str | None = None, model_name: str | None = None) -> DataFrame:
    """Score the scoring table with the Champion and write it back with one ``prediction`` column."""
    root = root or workspace(spark, "batch_inference_job", fresh=True)
    store = _store(spark, tables_dir, root)
    model_name = model_name or first_model(store, "Champion")
    if model_name is None:
        raise LookupError("no model holds the Champion alias")
    model, inputs = champion_model(spark, tables_dir, store, model_name)
    path = posixpath.join(root, "scored_samples")
    if not path_exists(spark, path):
        replace_table(scoring_table(_samples(spark, tables_dir)), path)
    table = spark.read.parquet(path)
    replace_table(score_table(model, table, inputs), path)
    return spark.read.parquet(path).select("sample_id", "prediction")


def lifecycle_end_to_end(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    model_name: str = "wine_quality_lifecycle",
    trainer: str = "forest",
    sweep_options: dict | None = None,
) -> DataFrame:
    """The whole flow in one sequence, on one store: one row per step with its outcome.

    Prepare the exports, profile the classes, train a baseline, train a
    challenger (``trainer`` 'forest', or 'sweep' for the boosted sweep),
    validate it, compare it with its target, promote it, and score the
    sample table with the resulting Champion.
    """
    root = root or workspace(spark, "lifecycle_end_to_end", fresh=True)
    steps: list[tuple[str, str, float | None]] = []
    prepared = prepare_dataset(spark, tables_dir, root)
    steps.append(("prepare", "split rows", float(prepared.count())))
    sep = profile.class_separation(_samples(spark, tables_dir)).where(F.col("separated")).count()
    steps.append(("profile", "separated features", float(sep)))
    base = train_baseline_job(spark, tables_dir, root, model_name).collect()
    steps.append(("train_baseline", "val_auc", base[0].val_auc if base else None))
    ch = train_challenger_job(spark, tables_dir, root, model_name, trainer, sweep_options).first()
    steps.append(("train_challenger", f"version {ch.version}", ch.val_auc))
    val = [r for r in validate_job(spark, tables_dir, root).collect() if r.model_name == model_name]
    steps.append(("validate", ",".join(f"v{r.version}:{r.status}" for r in val), None))
    comp = [r for r in compare_and_promote_job(spark, tables_dir, root).collect() if r.model_name == model_name]
    for r in comp:
        steps.append(("compare", f"{r.target_role} v{r.target_version}", r.challenger_auc))
        steps.append(("promote", "promoted" if r.promoted else "kept", r.target_auc))
    scored = batch_inference_job(spark, tables_dir, root, model_name)
    steps.append(("score", "scored samples", float(scored.count())))
    return spark.createDataFrame(
        [(i + 1, a, b, c) for i, (a, b, c) in enumerate(steps)], "step int, stage string, outcome string, value double"
    )


def merge_latest_scores(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Upsert every run's scores into one current score per model and sample; newest run wins.

    Runs are merged in two passes (two hash halves of the run ids) into the
    same table; the result is the same in any order and after re-merging.
    """
    from cellarlab.operators.merge import candidate_scores, merge_into

    root = root or workspace(spark, "merge_latest_scores", fresh=True)
    path = posixpath.join(root, "latest_scores")
    cand = candidate_scores(read_table(spark, tables_dir, "run_scores"), read_table(spark, tables_dir, "tracking_runs"))
    older = F.abs(F.xxhash64("run_id")) % 2 == 0
    merge_into(path, cand.where(older))
    return merge_into(path, cand.where(~older)).select("model_name", "sample_id", "run_id", "start_time", "score")
