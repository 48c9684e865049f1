"""Standard errors, calibration bands and the promotion audit, on rows made up for these tests."""

import datetime as dt
import random

import pytest

from cellarlab.operators import history
from cellarlab.schema import REGISTRY_SCHEMA, RUNS_SCHEMA


@pytest.fixture()
def samples(spark):
    return spark.createDataFrame([(i, 8 if i % 3 == 0 else None if i % 3 == 1 else 5) for i in range(90)], "sample_id bigint, quality int")


def test_promotion_audit(spark):
    """The Challenger alias moves between comparisons, and two of these start together."""
    at = lambda minute: dt.datetime(2024, 1, 1, 0, minute)
    events = [
        (1, 1, "tag", "model_validation_status", "PASSED", 1), (2, 1, "alias", "Challenger", None, 2), (3, 1, "alias", "Champion", None, 3),
        (4, 1, "alias", "Champion", None, 6), (5, 2, "alias", "Challenger", None, 7), (6, 2, "alias", "Champion", None, 9),
        (7, 2, "tag", "model_validation_status", "PASSED", 10), (8, 2, "alias", "Champion", None, 11), (9, 1, "alias", "Challenger", None, 12),
        (10, 2, "alias", "Champion", None, 14), (11, 1, "alias", "Champion", None, 15), (12, 1, "tag", "model_validation_status", "FAILED", 16), (13, 1, "alias", "Champion", None, 17),
    ]
    registry = spark.createDataFrame([(seq, "m", v, kind, key, value, at(t)) for seq, v, kind, key, value, t in events], REGISTRY_SCHEMA)
    compared = [("b", 6, 0.8, {"champion_auc": 0.8}), ("a", 6, 0.9, {"champion_auc": 0.7}), ("c", 7, 0.7, {"baseline_auc": 0.6}), ("d", 13, 0.5, {"champion_auc": 0.6}), ("e", 16, float("nan"), {"champion_auc": 0.6})]
    runs = [(i, None, "m", "comparison", at(t), {}, {"challenger_auc": auc} | target, "test", None, None) for i, t, auc, target in compared]
    runs.append(("z", None, "m", "trial", at(1), {}, {"challenger_auc": 1.0}, None, None, None))
    found = {r.seq: (r.status, r.comparison_run_id, r.target_auc, r.justified) for r in history.promotion_audit(registry, spark.createDataFrame(runs + runs[:2], RUNS_SCHEMA)).collect()}
    assert found.pop(13)[:2] == ("FAILED", "e")
    assert found == {
        3: ("PASSED", None, None, False), 4: ("PASSED", "a", 0.7, True), 6: (None, "c", 0.6, False),
        8: ("PASSED", "c", 0.6, True), 10: ("PASSED", "c", 0.6, True), 11: ("PASSED", "d", 0.6, False),
    }
