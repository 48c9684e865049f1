"""Read-only reports over a folder of tables: preparation, profiles, evaluation, history.

Each function reads what it needs from ``tables_dir`` and returns a lazy
DataFrame; nothing is collected except small control values (a row count
for a broadcast decision, histogram ranges).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlab.operators import distributions, early_stopping as _early, evaluation, history, lifecycle, prepare, profile, split
from cellarlab.schema import FEATURES, SEED
from cellarlab.sources import lab_export
from cellarlab.sources.samples import deduplicate_deliveries as _dedup
from cellarlab.sources.tables import read_table


def _samples(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "wine_samples")


# ------------------------------------------------------------ lab exports


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every accepted lab export line."""
    return lab_export.csv_scan(read_table(spark, tables_dir, "raw_lines"))


def normalize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header name to column name for every export file; fails on a collision."""
    return lab_export.normalize_columns(read_table(spark, tables_dir, "raw_lines"))


def bad_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined export lines with the reason they were rejected."""
    return lab_export.bad_csv_lines(read_table(spark, tables_dir, "raw_lines"))


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Red and white exports stacked by column name with ``is_red``."""
    parsed = lab_export.csv_scan(read_table(spark, tables_dir, "raw_lines"))
    return prepare.union_parsed_exports(parsed)


def preprocess_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled, complete training rows from the raw exports."""
    return prepare.preprocess(union_sources(spark, tables_dir))


# ------------------------------------------------------------ samples


def label_high_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary high-quality label of every distinct sample."""
    return prepare.label_high_quality(_samples(spark, tables_dir))


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct samples with all 11 measurements present."""
    return prepare.drop_incomplete(_samples(spark, tables_dir))


def deduplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sample with the number of stored copies."""
    return _dedup(_samples(spark, tables_dir))


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model features and label of every distinct complete sample."""
    return prepare.feature_rows(_samples(spark, tables_dir))


def pack_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of every complete sample as one ordered array next to the label."""
    return prepare.pack_features(prepare.feature_rows(_samples(spark, tables_dir)))


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """60% train / 40% holdout of complete samples, exact and repeatable."""
    rows = prepare.feature_rows(_samples(spark, tables_dir)).select("sample_id")
    return split.holdout_split(rows, ["sample_id"], SEED, 0.6).select("sample_id", "split")


def train_val_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete samples assigned to train, validation and test (60/20/20)."""
    rows = prepare.feature_rows(_samples(spark, tables_dir))
    return split.train_val_test_split(rows, ["sample_id"], SEED).select("sample_id", *FEATURES, "label", "split")


def split_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and positives per split."""
    s = train_val_test_split(spark, tables_dir)
    agg = s.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("label").alias("n_positive"))
    return agg.select(
        "split",
        F.col("n_rows").cast("long"),
        F.col("n_positive").cast("long"),
        (F.col("n_positive") / F.col("n_rows")).alias("positive_rate"),
    )


# ------------------------------------------------------------ profiles


def missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column over all stored sample rows."""
    return profile.missing_profile(_samples(spark, tables_dir))


def missing_profile_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and NaN counts per wine type and column."""
    return profile.missing_profile_by_source(_samples(spark, tables_dir))


def quality_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct samples per taster score and wine type."""
    return profile.quality_histogram(_samples(spark, tables_dir))


def feature_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20-bin equal-width histogram of each measurement."""
    return profile.feature_histogram(_samples(spark, tables_dir))


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact box-plot numbers per measurement and class."""
    return profile.box_stats(_samples(spark, tables_dir))


def approx_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based box-plot numbers per measurement and class."""
    return profile.approx_box_stats(_samples(spark, tables_dir))


def class_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direction and separation of each measurement between classes."""
    return profile.class_separation(_samples(spark, tables_dir))


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five distinct samples in key order."""
    return profile.preview(_samples(spark, tables_dir))


def label_rate_by_lot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of high-quality samples per production lot."""
    return profile.label_rate_by_lot(_samples(spark, tables_dir))


def duplicate_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of distinct samples with identical features."""
    return profile.duplicate_measurements(_samples(spark, tables_dir))


def monthly_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each month's measurements depart from those of all earlier months."""
    return distributions.monthly_drift(_samples(spark, tables_dir))


def feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank correlation between every two features, and of each feature with the label."""
    return distributions.feature_correlations(_samples(spark, tables_dir))


# ------------------------------------------------------------ run evaluation


def _scores(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "run_scores")


def run_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC of every logged run."""
    return evaluation.run_auc(_scores(spark, tables_dir), _samples(spark, tables_dir))


def sliced_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC of every run within each wine type."""
    return evaluation.sliced_auc(_scores(spark, tables_dir), _samples(spark, tables_dir))


def auc_by_lot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC of every run within each production lot."""
    return evaluation.auc_by_lot(_scores(spark, tables_dir), _samples(spark, tables_dir))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC curve of every run."""
    return evaluation.run_roc_curve(_scores(spark, tables_dir), _samples(spark, tables_dir))


def binned_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate AUC of every run with a guaranteed error bound."""
    return evaluation.run_binned_auc(_scores(spark, tables_dir), _samples(spark, tables_dir))


def auc_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of every run with its standard error."""
    return evaluation.auc_confidence(_scores(spark, tables_dir), _samples(spark, tables_dir))


def score_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score against the share of high-quality wines, per run and score band."""
    return evaluation.score_calibration(_scores(spark, tables_dir), _samples(spark, tables_dir))


# ------------------------------------------------------------ history


def _runs(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "tracking_runs")


def _registry(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "registry_log")


def best_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best trial of every sweep."""
    return history.best_run(_runs(spark, tables_dir))


def latest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest run per model and run name."""
    return history.latest_run(_runs(spark, tables_dir))


def sweep_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five best trials of every sweep."""
    return history.sweep_leaderboard(_runs(spark, tables_dir))


def sweep_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, spread and best result of every sweep."""
    return history.sweep_summary(_runs(spark, tables_dir))


def run_params_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run parameters and metrics, one row per run and name."""
    return history.run_params_long(_runs(spark, tables_dir))


def current_alias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current holder of each alias of each model."""
    return history.current_alias(_registry(spark, tables_dir))


def version_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each version's run, status, baseline flag and aliases."""
    return history.version_status(_registry(spark, tables_dir))


def registry_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per registered model."""
    return history.registry_snapshot(_registry(spark, tables_dir))


def champion_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History of each model's Champion alias."""
    return history.champion_timeline(_registry(spark, tables_dir))


def version_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version traced to the run that produced it."""
    return history.version_lineage(_registry(spark, tables_dir), _runs(spark, tables_dir))


def promotion_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Champion assignment with the evidence there was at its time."""
    return history.promotion_audit(_registry(spark, tables_dir), _runs(spark, tables_dir))


def validate_candidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation outcome of every version awaiting validation."""
    return lifecycle.validate_candidates(
        _registry(spark, tables_dir), _runs(spark, tables_dir), _scores(spark, tables_dir), _samples(spark, tables_dir)
    )


def early_stopping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best round and patience-50 stop round of every trial's logged validation curve."""
    return _early.early_stopping(read_table(spark, tables_dir, "round_losses"), patience=50)
