"""Queries over the run log and the append-only model registry.

The registry is a log of events ``(seq, model_name, version, kind, key,
value, logged_at)``. The current value of a ``(model, version, key)`` is the
value of its highest-``seq`` event; an alias belongs to the version of its
highest-``seq`` event for the model. Every "current" question is therefore a
``max`` over ``struct(seq, ...)``: an aggregate with a map-side partial step
that answers for all models at once and tolerates one model owning most of
the log.

The run log may hold exact copies of a run; they count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarlab.functions import valid_number

ALIASES = ("Champion", "Challenger")
STATUS_KEY = "model_validation_status"


class MissingTargetError(RuntimeError):
    """A model has neither a Champion nor a baseline to compare against."""


# ---------------------------------------------------------------- runs


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One row per run_id; rows sharing a run_id are copies."""
    return runs.dropDuplicates(["run_id"])


def metric(name: str, metrics: str = "metrics") -> Column:
    """Value of one metric; NULL when the key is absent."""
    return F.try_element_at(F.col(metrics), F.lit(name))


def param(name: str, params: str = "params") -> Column:
    """Text of one parameter; NULL when absent."""
    return F.try_element_at(F.col(params), F.lit(name))


def valid_trials(runs: DataFrame) -> DataFrame:
    """Distinct sweep trials (non-NULL parent) with a present, non-NULL, non-NaN ``auc``."""
    # Copies are identical, so filtering before the dedup is safe and shrinks the shuffle.
    t = runs.where(F.col("parent_run_id").isNotNull() & valid_number(metric("auc")))
    return distinct_runs(t).withColumn("auc", metric("auc"))


def best_run(runs: DataFrame) -> DataFrame:
    """Per sweep, the trial with the highest AUC; ties to earliest start, then smallest run_id."""
    t = valid_trials(runs)
    best = t.groupBy("parent_run_id").agg(
        F.min(F.struct(F.negative("auc").alias("neg_auc"), "start_time", "run_id", "model_name", "auc")).alias("b")
    )
    return best.select(
        "parent_run_id",
        F.col("b.model_name").alias("model_name"),
        F.col("b.run_id").alias("run_id"),
        F.col("b.auc").alias("auc"),
        F.col("b.start_time").alias("start_time"),
    )


def latest_run(runs: DataFrame) -> DataFrame:
    """Per (model, run name), the newest run (ties to the larger run_id) and the run count."""
    r = distinct_runs(runs)
    agg = r.groupBy("model_name", "run_name").agg(
        F.max(F.struct("start_time", "run_id")).alias("b"), F.count(F.lit(1)).alias("n_runs")
    )
    return agg.select(
        "model_name",
        "run_name",
        F.col("b.run_id").alias("run_id"),
        F.col("b.start_time").alias("start_time"),
        F.col("n_runs").cast("long"),
    )


def sweep_leaderboard(runs: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` best valid trials of every sweep with their depth and learning rate.

    ``row_number() <= top`` lets Spark insert a per-partition group limit
    before the shuffle, so no sweep ships more than ``top`` rows per task.
    """
    t = valid_trials(runs)
    w = Window.partitionBy("parent_run_id").orderBy(F.desc("auc"), F.asc("start_time"), F.asc("run_id"))
    ranked = t.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select(
        "parent_run_id",
        F.col("rank").cast("int"),
        "run_id",
        "auc",
        param("max_depth").try_cast("int").alias("max_depth"),
        param("learning_rate").try_cast("double").alias("learning_rate"),
    )


def sweep_summary(runs: DataFrame) -> DataFrame:
    """Per sweep: trial count, valid-AUC count, best and median AUC, first and last start."""
    t = distinct_runs(runs.where(F.col("parent_run_id").isNotNull())).withColumn("auc", metric("auc"))
    ok = valid_number("auc")
    good = F.when(ok, F.col("auc"))
    return t.groupBy("parent_run_id").agg(
        F.first("model_name").alias("model_name"),
        F.count(F.lit(1)).cast("long").alias("n_trials"),
        F.count_if(ok).cast("long").alias("n_valid"),
        F.max(good).alias("best_auc"),
        F.median(good).alias("median_auc"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )


def run_params_long(runs: DataFrame) -> DataFrame:
    """One row per run and parameter or metric: kind, name, text and numeric value."""
    r = distinct_runs(runs)
    params = r.select(
        "run_id", "model_name", "run_name", F.explode("params").alias("name", "text_value")
    ).select(
        "run_id",
        "model_name",
        "run_name",
        F.lit("param").alias("kind"),
        "name",
        "text_value",
        F.col("text_value").try_cast("double").alias("num_value"),
    )
    metrics = r.select(
        "run_id", "model_name", "run_name", F.explode("metrics").alias("name", "num_value")
    ).select(
        "run_id",
        "model_name",
        "run_name",
        F.lit("metric").alias("kind"),
        "name",
        F.lit(None).cast("string").alias("text_value"),
        F.col("num_value").cast("double"),
    )
    return params.unionByName(metrics)


# ---------------------------------------------------------------- registry


def _current(kind: str, key: str) -> Column:
    """Highest-seq ``struct(seq, value)`` among events of one kind and key."""
    return F.max(F.when((F.col("kind") == kind) & (F.col("key") == key), F.struct("seq", "value")))


def current_alias(registry: DataFrame) -> DataFrame:
    """Per (model, alias): the holding version, the event's seq and time, and the assignment count."""
    a = registry.where(F.col("kind") == "alias")
    agg = a.groupBy("model_name", F.col("key").alias("alias")).agg(
        F.max(F.struct("seq", "version", "logged_at")).alias("b"), F.count(F.lit(1)).alias("n_assignments")
    )
    return agg.select(
        "model_name",
        "alias",
        F.col("b.version").alias("version"),
        F.col("b.seq").alias("seq"),
        F.col("b.logged_at").alias("logged_at"),
        F.col("n_assignments").cast("long"),
    )


def alias_holders(registry: DataFrame) -> DataFrame:
    """Per model: ``champion_version`` and ``challenger_version`` (NULL when never set)."""
    a = registry.where(F.col("kind") == "alias")
    agg = a.groupBy("model_name").agg(
        *[
            F.max(F.when(F.col("key") == name, F.struct("seq", "version"))).alias(name.lower())
            for name in ALIASES
        ]
    )
    return agg.select(
        "model_name",
        F.col("champion.version").alias("champion_version"),
        F.col("challenger.version").alias("challenger_version"),
    )


def version_state(registry: DataFrame) -> DataFrame:
    """Per (model, version) with any event: current run_id, status and baseline flag."""
    agg = registry.groupBy("model_name", "version").agg(
        _current("version", "run_id").alias("r"),
        _current("tag", STATUS_KEY).alias("s"),
        _current("tag", "baseline").alias("b"),
    )
    return agg.select(
        "model_name",
        "version",
        F.col("r.value").alias("run_id"),
        F.col("s.value").alias("status"),
        F.coalesce(F.col("b.value") == F.lit("true"), F.lit(False)).alias("baseline"),
    )


def version_status(registry: DataFrame) -> DataFrame:
    """Each version with its run, status, baseline flag and the aliases it holds now."""
    state = version_state(registry)
    held = (
        current_alias(registry)
        .groupBy("model_name", "version")
        .agg(F.sort_array(F.collect_list("alias")).alias("aliases"))
    )
    out = state.join(held, ["model_name", "version"], "left")
    return out.select(
        "model_name",
        "version",
        "run_id",
        "status",
        "baseline",
        F.coalesce(F.col("aliases"), F.array().cast("array<string>")).alias("aliases"),
    )


def newest_baselines(registry: DataFrame) -> DataFrame:
    """Per model with a current baseline tag 'true': the highest such version."""
    state = version_state(registry)
    return state.where(F.col("baseline")).groupBy("model_name").agg(
        F.max("version").alias("baseline_version")
    )


def comparison_target(registry: DataFrame) -> DataFrame:
    """Per model: Champion, newest baseline, and the target a Challenger must beat."""
    models = registry.select("model_name").distinct()
    holders = alias_holders(registry)
    base = newest_baselines(registry)
    out = models.join(holders, "model_name", "left").join(base, "model_name", "left")
    role = (
        F.when(F.col("champion_version").isNotNull(), F.lit("champion"))
        .when(F.col("baseline_version").isNotNull(), F.lit("baseline"))
    )
    return out.select(
        "model_name",
        F.col("champion_version").cast("int"),
        F.col("baseline_version").cast("int"),
        F.coalesce("champion_version", "baseline_version").cast("int").alias("target_version"),
        role.alias("target_role"),
    )


def raise_on_missing_targets(targets: DataFrame) -> None:
    """Raise :class:`MissingTargetError` naming the models that have no comparison target."""
    missing = [r.model_name for r in targets.where(F.col("target_version").isNull()).select("model_name").collect()]
    if missing:
        raise MissingTargetError(f"no Champion and no baseline for: {', '.join(sorted(missing))}")


def registry_snapshot(registry: DataFrame) -> DataFrame:
    """One line per model: version counts, current aliases, validation counts, last event."""
    state = version_state(registry)
    per_model = state.groupBy("model_name").agg(
        F.count(F.lit(1)).cast("long").alias("n_versions"),
        F.max("version").alias("latest_version"),
        F.count_if(F.col("status") == "PASSED").cast("long").alias("n_passed"),
        F.count_if(F.col("status") == "FAILED").cast("long").alias("n_failed"),
        F.count_if(F.col("status") == "PENDING").cast("long").alias("n_pending"),
        F.count_if(F.col("status").isNull()).cast("long").alias("n_unvalidated"),
    )
    last = registry.groupBy("model_name").agg(F.max("logged_at").alias("last_event_at"))
    out = per_model.join(alias_holders(registry), "model_name", "left").join(last, "model_name", "left")
    return out.select(
        "model_name",
        "n_versions",
        F.col("latest_version").cast("int"),
        F.col("champion_version").cast("int"),
        F.col("challenger_version").cast("int"),
        "n_passed",
        "n_failed",
        "n_pending",
        "n_unvalidated",
        "last_event_at",
    )


def champion_timeline(registry: DataFrame) -> DataFrame:
    """Every Champion assignment with the version it replaced and when it was replaced."""
    ev = registry.where((F.col("kind") == "alias") & (F.col("key") == "Champion"))
    w = Window.partitionBy("model_name").orderBy("seq")
    return ev.select(
        "model_name",
        "seq",
        "logged_at",
        "version",
        F.lag("version").over(w).alias("previous_version"),
        F.lead("logged_at").over(w).alias("replaced_at"),
    )


def version_runs(registry: DataFrame) -> DataFrame:
    """Per (model, version) with a run_id event: the current run_id."""
    ev = registry.where((F.col("kind") == "version") & (F.col("key") == "run_id"))
    agg = ev.groupBy("model_name", "version").agg(F.max(F.struct("seq", "value")).alias("r"))
    return agg.select("model_name", "version", F.col("r.value").alias("run_id"))


def version_lineage(registry: DataFrame, runs: DataFrame) -> DataFrame:
    """Every version traced to its run: name, parent, start, AUC, evaluated split, stored model."""
    v = version_runs(registry)
    r = distinct_runs(runs).select(
        "run_id", "run_name", "parent_run_id", "start_time", metric("auc").alias("auc"), "eval_split", "model_path"
    )
    return v.join(r, "run_id", "left").select(
        "model_name", "version", "run_id", "run_name", "parent_run_id", "start_time", "auc", "eval_split", "model_path"
    )


def promotion_audit(registry: DataFrame, runs: DataFrame) -> DataFrame:
    """Every Champion assignment with the evidence of its time: ``justified`` if validated and not worse in a comparison.

    Three as-of lookups, each a running maximum within a model or version: the version's
    validation status before the event, the Challenger that a comparison run judged when it
    started, and the latest run that had judged the version by then. A missing or NaN AUC
    justifies nothing.
    """
    version = Window.partitionBy("model_name", "version")
    tag = F.when((F.col("kind") == "tag") & (F.col("key") == STATUS_KEY), F.struct("seq", "value"))
    promoted = (F.col("kind") == "alias") & (F.col("key") == "Champion")
    events = registry.withColumn("status", F.max(tag).over(version.orderBy("seq"))["value"]).where(promoted)

    compared = distinct_runs(runs).where(F.col("run_name") == "comparison")
    compared = compared.select("model_name", F.col("start_time").alias("at"), F.struct("run_id", metric("challenger_auc").alias("challenger_auc"), F.coalesce(metric("champion_auc"), metric("baseline_auc")).alias("target_auc")).alias("run"))
    named = registry.where((F.col("kind") == "alias") & (F.col("key") == "Challenger")).select("model_name", F.col("logged_at").alias("at"), F.struct("seq", "version").alias("named"))
    # the default frame takes in all rows of the same time
    both = compared.unionByName(named, allowMissingColumns=True)
    judged = both.withColumn("version", F.max("named").over(Window.partitionBy("model_name").orderBy("at"))["version"]).where("run is not null and version is not null")
    # of runs that start together, the smallest id
    judged = judged.groupBy("model_name", "version", "at").agg(F.min("run").alias("run")).withColumn("judged", F.struct("at", "run"))
    asked = events.select("model_name", "version", F.col("logged_at").alias("at"), "seq", "status")
    latest = asked.unionByName(judged.drop("run"), allowMissingColumns=True).withColumn("run", F.max("judged").over(version.orderBy("at"))["run"]).where("seq is not null")
    sound = [F.col(f"run.{c}").isNotNull() & ~F.isnan(f"run.{c}") for c in ("challenger_auc", "target_auc")]
    fair = (F.col("status") == "PASSED") & sound[0] & sound[1] & (F.col("run.challenger_auc") >= F.col("run.target_auc"))
    return latest.select(
        "seq", "model_name", "version", "status", F.col("run.run_id").alias("comparison_run_id"), "run.challenger_auc", "run.target_auc", F.coalesce(fair, F.lit(False)).alias("justified")
    )
