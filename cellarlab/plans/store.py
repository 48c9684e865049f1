"""The lifecycle store: stored models, the run log and the registry log as tables.

A store lives in one folder (normally under ``spark.checkpoint.dir``) and
extends a given history: reading the run log or the registry returns the
given tables plus everything this store appended. Appends are idempotent by
content, so a job that is stopped and started again never logs a run or a
registry event twice:

* a run is appended only if its ``run_id`` is not yet present;
* a version, tag or alias event is appended only if it would change the
  current value of its ``(model, version, key)`` (or the alias holder).

Run ids of training jobs are derived from a request id. A job restarted with
its request id finds its own earlier run instead of creating a new one.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import posixpath
import threading
import uuid
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cellarlab.operators.boosting import BoostedModel
from cellarlab.operators.forest import Forest
from cellarlab.operators.history import alias_holders, distinct_runs
from cellarlab.schema import REGISTRY_SCHEMA, RUNS_SCHEMA
from cellarlab.sources.sinks import _rename, append_rows, path_exists, read_path


def derived_run_id(*parts: object) -> str:
    """A 32-hex-character run id that is a function of the job's identity."""
    return hashlib.md5(":".join(str(p) for p in parts).encode("utf-8")).hexdigest()


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class LifecycleStore:
    """Run log, registry log and model files under ``root``, on top of given history."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base_runs: DataFrame | None = None,
        base_registry: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.base_runs = base_runs
        self.base_registry = base_registry
        self.runs_path = posixpath.join(root, "tracking_runs")
        self.registry_path = posixpath.join(root, "registry_log")
        self.models_path = posixpath.join(root, "models")
        self.scores_path = posixpath.join(root, "run_scores")
        self.base_scores: DataFrame | None = None
        # Appends from concurrent trials must not interleave on one table folder.
        self._lock = threading.RLock()

    # ----------------------------------------------------------- reads

    def own_runs(self) -> DataFrame:
        return read_path(self.spark, self.runs_path, RUNS_SCHEMA)

    def own_registry(self) -> DataFrame:
        return read_path(self.spark, self.registry_path, REGISTRY_SCHEMA)

    def runs(self) -> DataFrame:
        own = self.own_runs()
        if self.base_runs is None:
            return own
        return self.base_runs.select(*RUNS_SCHEMA.fieldNames()).unionByName(own)

    def registry(self) -> DataFrame:
        own = self.own_registry()
        if self.base_registry is None:
            return own
        return self.base_registry.select(*REGISTRY_SCHEMA.fieldNames()).unionByName(own)

    # ----------------------------------------------------------- models

    def model_path(self, model_name: str, run_id: str) -> str:
        return posixpath.join(self.models_path, model_name, run_id, "model")

    def save_model(self, model: Forest | PipelineModel, model_name: str, run_id: str) -> str:
        """Store a fitted model. It appears under its path only when complete, so a stop leaves none that can't be loaded."""
        path = self.model_path(model_name, run_id)
        token = uuid.uuid4().hex
        model.save(f"{path}.staging-{token}")
        if path_exists(self.spark, path):
            _rename(self.spark, path, f"{path}.retired-{token}")
        _rename(self.spark, f"{path}.staging-{token}", path)
        return path

    def save_boosted(self, model: BoostedModel, path: str) -> None:
        """Store a boosted model as JSON text."""
        self.spark.createDataFrame([(model.to_json(),)], "value string").coalesce(1).write.mode("overwrite").text(path)

    def load_model(self, path: str) -> Forest | PipelineModel | BoostedModel:
        """The model stored at ``path``, of whichever kind it is."""
        if path_exists(self.spark, posixpath.join(path, "subtrees")):
            return Forest.load(self.spark, path)
        if path_exists(self.spark, posixpath.join(path, "metadata")):
            return PipelineModel.load(path)
        return BoostedModel.from_json(self.spark.read.text(path, wholetext=True).first().value)

    def has_model(self, path: str) -> bool:
        """Whether a complete model lies at ``path``: a forest's metadata or a boosted model's end marker."""
        return any(path_exists(self.spark, posixpath.join(path, part)) for part in ("metadata", "_SUCCESS"))

    # ----------------------------------------------------------- runs

    def find_run(self, run_id: str) -> Row | None:
        rows = distinct_runs(self.runs().where(F.col("run_id") == run_id)).limit(1).collect()
        return rows[0] if rows else None

    def log_run(
        self,
        run_id: str,
        model_name: str,
        run_name: str,
        params: dict[str, str] | None = None,
        metrics: dict[str, float] | None = None,
        parent_run_id: str | None = None,
        eval_split: str | None = None,
        model_path: str | None = None,
        signature: str | None = None,
        start_time: dt.datetime | None = None,
    ) -> bool:
        """Append a run unless one with this id exists; True when appended."""
        with self._lock:
            return self._log_run(run_id, model_name, run_name, params, metrics, parent_run_id, eval_split, model_path, signature, start_time)

    def _log_run(self, run_id, model_name, run_name, params, metrics, parent_run_id, eval_split, model_path, signature, start_time) -> bool:
        if self.find_run(run_id) is not None:
            return False
        row = (
            run_id,
            parent_run_id,
            model_name,
            run_name,
            start_time or now(),
            {k: str(v) for k, v in (params or {}).items()},
            {k: float(v) for k, v in (metrics or {}).items()},
            eval_split,
            model_path,
            signature,
        )
        append_rows(self.spark.createDataFrame([row], RUNS_SCHEMA).coalesce(1), self.runs_path)
        return True

    def log_runs(self, rows: DataFrame) -> None:
        """Append many runs (a DataFrame in the run-log schema), skipping ids already present."""
        existing = self.runs().select("run_id")
        new = rows.select(*RUNS_SCHEMA.fieldNames()).join(existing, "run_id", "left_anti")
        append_rows(new, self.runs_path)

    # ----------------------------------------------------------- registry

    def max_version(self, model_name: str) -> int:
        r = self.registry().where(F.col("model_name") == model_name).agg(F.max("version")).first()[0]
        return int(r or 0)

    def version_of_run(self, model_name: str, run_id: str) -> int | None:
        """The version registered for ``run_id``, if any (finds a restarted job's own version)."""
        r = (
            self.registry()
            .where(
                (F.col("model_name") == model_name)
                & (F.col("kind") == "version")
                & (F.col("key") == "run_id")
                & (F.col("value") == run_id)
            )
            .agg(F.min("version"))
            .first()[0]
        )
        return None if r is None else int(r)

    def _current_value(self, model_name: str, version: int, kind: str, key: str):
        ev = self.registry().where(
            (F.col("model_name") == model_name) & (F.col("version") == version) & (F.col("kind") == kind) & (F.col("key") == key)
        )
        r = ev.agg(F.max(F.struct("seq", "value")).alias("m")).first()["m"]
        return (False, None) if r is None else (True, r["value"])

    def _next_seq(self) -> int:
        r = self.registry().agg(F.max("seq")).first()[0]
        return int(r or 0) + 1

    def append_events(self, events: Sequence[tuple[str, int, str, str, str | None]]) -> int:
        """Append ``(model, version, kind, key, value)`` events that change the current state.

        Returns the number of events written.
        """
        with self._lock:
            return self._append_events(events)

    def _append_events(self, events) -> int:
        if not events:
            return 0
        # what the events would change, read at once: an alias has one holder, other keys a value per version
        asked = self.spark.createDataFrame([(m, int(v), kind, key) for m, v, kind, key, _ in events], "m string, v int, k string, name string").distinct()
        same = (F.col("model_name") == F.col("m")) & (F.col("kind") == F.col("k")) & (F.col("key") == F.col("name"))
        touched = self.registry().join(F.broadcast(asked), same & ((F.col("kind") == "alias") | (F.col("version") == F.col("v"))), "left_semi")
        of = F.when(F.col("kind") != "alias", F.col("version"))
        last = touched.groupBy("model_name", "kind", "key", of.alias("of")).agg(F.max(F.struct("seq", "version", "value")).alias("last"))
        current = {(r.model_name, r.kind, r.key, r.of): r.last.version if r.kind == "alias" else r.last.value for r in last.collect()}
        todo = []
        for model_name, version, kind, key, value in events:
            place = (model_name, kind, key, None if kind == "alias" else int(version))
            new = int(version) if kind == "alias" else value
            if place in current and current[place] == new:
                continue
            current[place] = new
            todo.append((model_name, version, kind, key, value))
        if not todo:
            return 0
        seq = self._next_seq()
        t = now()
        rows = [(seq + i, m, int(v), k, key, val, t + dt.timedelta(microseconds=i)) for i, (m, v, k, key, val) in enumerate(todo)]
        append_rows(self.spark.createDataFrame(rows, REGISTRY_SCHEMA).coalesce(1), self.registry_path)
        return len(rows)

    def alias_holder(self, model_name: str, alias: str) -> int | None:
        col = {"Champion": "champion_version", "Challenger": "challenger_version"}[alias]
        r = alias_holders(self.registry().where(F.col("model_name") == model_name)).select(col).first()
        return None if r is None or r[0] is None else int(r[0])

    def register_version(self, model_name: str, run_id: str, tags: dict[str, str]) -> int:
        """Register ``run_id`` as the next version (or find its earlier registration) and tag it."""
        version = self.version_of_run(model_name, run_id)
        if version is None:
            version = self.max_version(model_name) + 1
            self.append_events([(model_name, version, "version", "run_id", run_id)])
            self.append_events([(model_name, version, "tag", k, v) for k, v in tags.items()])
            return version
        # A restart: set only tags that were never set, so later status changes survive.
        unset = [(model_name, version, "tag", k, v) for k, v in tags.items() if not self._current_value(model_name, version, "tag", k)[0]]
        self.append_events(unset)
        return version

    # ----------------------------------------------------------- scores

    def log_scores(self, run_id: str, scored: DataFrame, score: str = "prediction") -> None:
        """Append a run's held-out scores (sample_id, score) unless that run already has some."""
        with self._lock:
            own = read_path(self.spark, self.scores_path, "run_id string, sample_id bigint, score double")
            if own.where(F.col("run_id") == run_id).limit(1).count() > 0:
                return
            rows = scored.select(F.lit(run_id).alias("run_id"), "sample_id", F.col(score).cast("double").alias("score"))
            append_rows(rows, self.scores_path)

    def run_scores(self) -> DataFrame:
        """Given run scores plus those this store logged."""
        own = read_path(self.spark, self.scores_path, "run_id string, sample_id bigint, score double")
        if self.base_scores is None:
            return own
        return self.base_scores.select("run_id", "sample_id", "score").unionByName(own)

    def exists(self) -> bool:
        return path_exists(self.spark, self.root)
