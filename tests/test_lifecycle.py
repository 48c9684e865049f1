"""Comparison gates, promotion and restart-safe registry appends, on made-up histories."""

import datetime as dt

import pytest

from cellarlab.operators.history import MissingTargetError
from cellarlab.plans import jobs
from cellarlab.plans.store import LifecycleStore
from cellarlab.schema import RUNS_SCHEMA

T0 = dt.datetime(2024, 1, 1)
REG = "seq bigint, model_name string, version int, kind string, key string, value string, logged_at timestamp_ntz"
SAMPLES = "sample_id long, quality int"
# Two positives (ids 1, 2) and two negatives (ids 3, 4).
SAMPLE_ROWS = [(1, 8), (2, 7), (3, 5), (4, 4)]
# Scores giving AUC 1.0, 0.75 and 0.5 over those samples.
SCORES = {
    "auc100": [0.9, 0.8, 0.2, 0.1],
    "auc075": [0.9, 0.3, 0.5, 0.1],
    "auc050": [0.9, 0.1, 0.5, 0.2],
}


def _events(model, champion_run, challenger_run, base):
    return [
        (base + 1, model, 1, "version", "run_id", champion_run, T0),
        (base + 2, model, 2, "version", "run_id", challenger_run, T0),
        (base + 3, model, 1, "alias", "Champion", None, T0),
        (base + 4, model, 2, "alias", "Challenger", None, T0),
    ]


def test_store_appends_are_idempotent(spark, scratch):
    base = spark.createDataFrame([(5, "m", 3, "version", "run_id", "old", T0)], REG)
    store = LifecycleStore(spark, scratch, base_registry=base)
    v1 = store.register_version("m", "new_run", {"model_validation_status": "PENDING"})
    v2 = store.register_version("m", "new_run", {"model_validation_status": "PENDING"})
    assert v1 == v2 == 4
    assert store.append_events([("m", 4, "alias", "Champion", None)]) == 1
    assert store.append_events([("m", 4, "alias", "Champion", None)]) == 0
    assert store.alias_holder("m", "Champion") == 4
    # A later status change survives a restart of the registering job.
    store.append_events([("m", 4, "tag", "model_validation_status", "PASSED")])
    store.register_version("m", "new_run", {"model_validation_status": "PENDING"})
    status = store.own_registry().where("key = 'model_validation_status'").orderBy("seq").collect()
    assert [r.value for r in status] == ["PENDING", "PASSED"]
    assert store.log_run("new_run", "m", "challenger") is True
    assert store.log_run("new_run", "m", "challenger") is False


@pytest.fixture()
def tables(spark, scratch) -> str:
    """Made-up models: 'better' and 'worse' against a Champion, 'alone' without any target."""
    runs = [(run, None, "m", "trial", T0, {}, {}, "test", f"models/{run}", "{}") for run in SCORES]
    events = _events("better", "auc075", "auc100", 0) + _events("worse", "auc075", "auc050", 10)
    events += [(21, "alone", 1, "version", "run_id", "auc100", T0), (22, "alone", 1, "alias", "Challenger", None, T0)]
    scores = [(run, i, s) for run, values in SCORES.items() for i, s in zip([1, 2, 3, 4], values, strict=True)]
    for name, rows, schema in (
        ("registry_log", events, REG), ("tracking_runs", runs, RUNS_SCHEMA), ("run_scores", scores, "run_id string, sample_id long, score double"), ("wine_samples", SAMPLE_ROWS, SAMPLES),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_promotion_appends_one_event_and_is_not_repeated(spark, tables):
    root = f"{tables}/store"
    assert [tuple(r) for r in jobs.promote(spark, tables, root).collect()] == [("better", 1, 2)]
    assert jobs.promote(spark, tables, root).collect() == []
    store = LifecycleStore(spark, root)
    assert [(r.model_name, r.version, r.key) for r in store.own_registry().collect()] == [("better", 2, "Champion")]
    assert store.own_runs().where("model_name = 'better'").count() == 1  # the new Champion isn't compared with itself


def test_challenger_never_moves_to_an_older_version(spark, tables):
    root = f"{tables}/store"
    base = spark.read.parquet(f"{tables}/registry_log.parquet")
    store = LifecycleStore(spark, root, base_registry=base)
    status = lambda version, value: ("better", version, "tag", "model_validation_status", value)
    store.append_events([status(2, "PASSED"), status(1, "PENDING")])
    assert [(r.version, r.status) for r in jobs.validate_job(spark, tables, root).collect()] == [(1, "PASSED")]
    assert store.alias_holder("better", "Challenger") == 2
    store.append_events([status(2, "FAILED"), status(1, "PENDING")])  # a holder that failed gives way
    jobs.validate_job(spark, tables, root)
    assert store.alias_holder("better", "Challenger") == 1


def test_events_of_one_append_follow_each_other(spark, scratch):
    store = LifecycleStore(spark, scratch)
    events = [("m", 1, "alias", "Champion", None), ("m", 2, "alias", "Champion", None), ("m", 2, "alias", "Champion", None), ("m", 1, "alias", "Champion", None), ("m", 1, "tag", "owner", None), ("m", 1, "tag", "owner", None)]
    assert store.append_events(events) == 4 and store.append_events(events[3:]) == 0 and store.append_events([]) == 0
    assert store.alias_holder("m", "Champion") == 1
