"""Every report with reference SQL returns exactly what DuckDB computes from that SQL."""

import math

import duckdb
import pytest

from cellarlab.plans import jobs, reference_sql, reference_sql_names, reports

TABLES = ["wine_samples", "raw_lines", "tracking_runs", "registry_log", "run_scores", "round_losses"]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/sf0.01/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", [n for n in reference_sql_names() if hasattr(reports, n)])
def test_matches_reference_sql(spark, duck, data_root, name):
    got = [tuple(_norm(x) for x in r) for r in getattr(reports, name)(spark, f"{data_root}/sf0.01").collect()]
    want = [tuple(_norm(x) for x in r) for r in duck.execute(reference_sql(name)).fetchall()]
    assert sorted(got, key=_key) == sorted(want, key=_key)


def test_merge_latest_scores_matches_sql_and_is_idempotent(spark, duck, data_root, scratch):
    d = f"{data_root}/sf0.01"
    got = [tuple(_norm(x) for x in r) for r in jobs.merge_latest_scores(spark, d, scratch).collect()]
    again = [tuple(_norm(x) for x in r) for r in jobs.merge_latest_scores(spark, d, scratch).collect()]
    want = [tuple(_norm(x) for x in r) for r in duck.execute(reference_sql("merge_latest_scores")).fetchall()]
    assert sorted(got, key=_key) == sorted(want, key=_key) == sorted(again, key=_key)


WRITING_JOBS = ["save_splits", "load_test_split", "publish_scoring_batch", "prepare_dataset"]
