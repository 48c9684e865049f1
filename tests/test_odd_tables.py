"""Reports on the small tables with nulls, repeated rows and repeated keys return what their reference SQL does."""

import duckdb
import pytest

from cellarlab.plans import  reports
from test_reference_sql import TABLES

NAMES = [
    "csv_scan", "bad_csv_lines", "union_sources", "preprocess_samples", "label_high_quality", "drop_incomplete",
    "deduplicate_deliveries", "feature_table", "train_val_test_split", "split_balance", "missing_profile",
    "require_complete", "feature_histogram", "box_stats", "class_separation", "preview", "label_rate_by_lot",
    "duplicate_measurements", "run_auc", "sliced_auc", "auc_by_lot", "best_run", "latest_run",
    "sweep_summary", "version_status", "comparison_target", "registry_snapshot", "validate_candidate",
    "champion_challenger", "early_stopping", "monthly_drift", "feature_correlations", "auc_confidence",
    "score_calibration", "promotion_audit",
]


@pytest.fixture(scope="module")
def odd(data_root):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/odd/{t}.parquet')")
    return con


def test_distinct_samples_on_odd_rows(spark, data_root):
    d = f"{data_root}/odd"
    dd = reports.deduplicate_deliveries(spark, d)
    n_ids = spark.read.parquet(f"{d}/wine_samples.parquet").select("sample_id").distinct().count()
    assert dd.count() == n_ids
    sizes = {r.split: r.n_rows for r in reports.split_balance(spark, d).collect()}
    n = sum(sizes.values())
    assert sizes["train"] == (3 * n) // 5 and sizes["test"] == (n - sizes["train"] + 1) // 2
