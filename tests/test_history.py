"""Registry and run-log queries on made-up histories."""

import datetime as dt

from cellarlab.operators import history
from cellarlab.operators.early_stopping import early_stopping

T0 = dt.datetime(2024, 1, 1)
RUNS = "run_id string, parent_run_id string, model_name string, run_name string, start_time timestamp_ntz, " \
    "params map<string,string>, metrics map<string,double>, eval_split string, model_path string, signature string"
REG = "seq bigint, model_name string, version int, kind string, key string, value string, logged_at timestamp_ntz"


def _run(rid, auc, parent="p", minute=0):
    metrics = {} if auc == "absent" else {"auc": auc}
    return (rid, parent, "m", "trial", T0 + dt.timedelta(minutes=minute), {}, metrics, "validation", None, None)


def test_best_run_skips_missing(spark):
    runs = spark.createDataFrame(
        [_run("a", 0.8), _run("b", float("nan")), _run("c", None), _run("d", 0.9), _run("d", 0.9), _run("e", "absent")], RUNS
    )
    got = history.best_run(runs).collect()
    assert [(r.parent_run_id, r.run_id, r.auc) for r in got] == [("p", "d", 0.9)]


def _ev(seq, version, kind, key, value=None, model="m"):
    return (seq, model, version, kind, key, value, T0 + dt.timedelta(minutes=seq))


def test_alias_reassignment_and_target(spark):
    reg = spark.createDataFrame(
        [
            _ev(1, 1, "tag", "baseline", "true"),
            _ev(2, 3, "tag", "baseline", "true"),
            _ev(3, 2, "alias", "Champion"),
            _ev(4, 1, "alias", "Champion"),
            _ev(5, 1, "tag", "baseline", "true", model="n"),
            _ev(6, 3, "tag", "baseline", "true", model="n"),
            _ev(7, 1, "version", "run_id", "r1", model="o"),
        ],
        REG,
    )
    cur = {(r.model_name, r.alias): (r.version, r.n_assignments) for r in history.current_alias(reg).collect()}
    assert cur == {("m", "Champion"): (1, 2)}
    tgt = {r.model_name: (r.target_version, r.target_role) for r in history.comparison_target(reg).collect()}
    assert tgt == {"m": (1, "champion"), "n": (3, "baseline"), "o": (None, None)}
    tl = [(r.version, r.previous_version) for r in history.champion_timeline(reg).orderBy("seq").collect()]
    assert tl == [(2, None), (1, 2)]


def test_early_stopping_golden(spark):
    rows = [("r", i + 1, 0.1, v) for i, v in enumerate([0.6, 0.5, 0.55, 0.5, 0.4])]
    df = spark.createDataFrame(rows, "run_id string, round int, train_loss double, val_loss double")
    r = early_stopping(df, patience=2).first()
    assert (r.stop_round, r.best_round, r.best_val_loss, r.last_round) == (4, 2, 0.5, 5)
