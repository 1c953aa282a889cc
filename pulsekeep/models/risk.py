"""Service risk: the probability that an incident starts within ``HORIZON_HOURS`` after a given clock hour.

Each example (*case*) is a service and an hour with samples. Its features compare that hour and the preceding
few with the service's own history, so the model generalises to unseen services.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import partial, reduce
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    log,
    log1p,
    pmod,
    posexplode,
    struct,
)

from pulsekeep.functions.times import (
    MICROS_PER_HOUR,
    floor_to,
    from_micros,
    timestamp_literal,
    to_micros,
)
from pulsekeep.models.registry import ModelRegistry, Run
from pulsekeep.models.signals import SIGNALS, signal_values
from pulsekeep.operators.ordered import build_ordered_window
from pulsekeep.runtime import cached, run_concurrently, materialize
from pulsekeep.sources.store import Store

RISK_MODEL = "service_risk"
EXPERIMENTS = "service_risk_experiments"

HORIZON_HOURS = 3
RECENT_HOURS = 4

# Default risk when there was no training data.
UNINFORMED_RISK = 0.5
# Each fit caches its own copy of the training set, at about 200 bytes per example. Concurrency is limited
# so that these copies total at most this many examples per core.
CACHED_CASES_PER_CORE = 4_000_000

_RESULT_SCHEMA = """
    run_name string, algorithm string, settings string, training_cases bigint, validation_auc double,
    validation_brier double, test_auc double, test_brier double, is_best boolean, model_path string
"""


@dataclass(frozen=True)
class Candidate:
    """A Spark ML classifier and its hyperparameters."""

    name: str
    algorithm: type
    parameters: dict[str, Any] = field(default_factory=dict)

    def fit(self, examples: DataFrame) -> Model:
        return self.algorithm(**self.parameters).fit(examples)


LOGISTIC = Candidate("logistic", LogisticRegression, {"regParam": 0.005, "maxIter": 50})
CANDIDATES = (
    LOGISTIC,
    Candidate(
        "sparse_logistic",
        LogisticRegression,
        {"regParam": 0.01, "elasticNetParam": 1.0, "maxIter": 50},
    ),
    Candidate(
        "forest", RandomForestClassifier, {"numTrees": 20, "maxDepth": 7, "seed": 1}
    ),
    Candidate(
        "boosted_trees",
        GBTClassifier,
        {"maxIter": 8, "maxDepth": 4, "stepSize": 0.3, "seed": 1},
    ),
)


def build_risk_examples(metrics: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return ``service_name``, ``hour_start``, ``had_incident`` and a ``features`` struct for each example.

    Features use only data from before the end of the hour. Events are aggregated by hour before any window
    function runs, so a window partition has one row per hour regardless of the service's event volume.
    """
    hour = floor_to(to_micros(col("event_time")), MICROS_PER_HOUR).alias("hour")
    samples = metrics.select(
        "service_name",
        hour,
        *[value.alias(name) for name, value in signal_values().items()],
    )
    incident_events = incidents.select("service_name", hour, lit(1).alias("incident"))
    means = [avg(signal).alias(signal) for signal in SIGNALS]
    hourly_stats = (
        samples.unionByName(incident_events, allowMissingColumns=True)
        .groupBy("service_name", "hour")
        .agg(
            F.count("cpu").alias("samples"),
            F.count("incident").alias("incidents"),
            *means,
        )
    )

    service_window = Window.partitionBy("service_name").orderBy("hour")
    history_window = service_window.rowsBetween(Window.unboundedPreceding, 0)
    recent_window = service_window.rangeBetween(
        -(RECENT_HOURS - 1) * MICROS_PER_HOUR, 0
    )
    hour_of_day_window = Window.partitionBy(
        "service_name", pmod("hour", lit(24 * MICROS_PER_HOUR))
    ).orderBy("hour")

    def subtract_baseline(
        value: Column, signal: str, baseline_window: WindowSpec
    ) -> Column:
        return value - avg(signal).over(baseline_window)

    features = {
        "incident_rate": log(
            (F.sum("incidents").over(history_window) + 1)
            / (F.count("*").over(history_window) + 24)
        ),
        "recent_incidents": log1p(F.sum("incidents").over(recent_window)),
        "samples": log1p("samples"),
        "cpu_for_time_of_day": subtract_baseline(col("cpu"), "cpu", hour_of_day_window),
    }
    for signal in SIGNALS:
        features[f"{signal}_now"] = subtract_baseline(
            col(signal), signal, history_window
        )
        features[f"{signal}_raised"] = greatest(features[f"{signal}_now"], lit(0.0))
        features[f"{signal}_recently"] = subtract_baseline(
            avg(signal).over(recent_window), signal, history_window
        )
    future_incidents = F.sum("incidents").over(
        service_window.rangeBetween(MICROS_PER_HOUR, HORIZON_HOURS * MICROS_PER_HOUR)
    )
    examples = hourly_stats.select(
        "service_name",
        from_micros(col("hour")).alias("hour_start"),
        coalesce(future_incidents > 0, lit(False)).alias("had_incident"),
        struct(*[value.alias(name) for name, value in features.items()]).alias(
            "features"
        ),
        "samples",
    )
    return examples.filter(col("samples") > 0).drop("samples")


def filter_resolved_examples(
    cases: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Keep the examples from ``start`` onwards whose labels depend only on events before ``end``."""
    last_hour = end - timedelta(hours=1 + HORIZON_HOURS)
    return cases.filter(
        col("hour_start").between(
            timestamp_literal(start), timestamp_literal(last_hour)
        )
    )


def train_risk_model(
    store: Store,
    cases: DataFrame,
    cutoff: datetime,
    end: datetime,
    candidate: Candidate = LOGISTIC,
) -> Run:
    """Train on events before ``cutoff``, evaluate from ``cutoff`` to ``end``, and save the model and its metrics."""
    training = filter_resolved_examples(cases, datetime.min, cutoff)
    count = training.count()
    model = candidate.fit(_to_ml_input(training)) if count else None
    (eval_metrics,) = _evaluate_models(
        [model], {"test": filter_resolved_examples(cases, cutoff, end)}
    )
    return ModelRegistry(store, RISK_MODEL).save(
        model, _build_run_settings(candidate, training, count, cutoff), eval_metrics
    )


def predict_risk(store: Store, cases: DataFrame) -> DataFrame:
    """Predict each example's ``risk`` with the latest saved model."""
    scored = _with_risk(
        ModelRegistry(store, RISK_MODEL).latest().load_model(),
        _to_ml_input(cases),
        "risk",
    )
    return scored.select("service_name", "hour_start", "had_incident", "risk")


def run_risk_experiments(
    store: Store,
    cases: DataFrame,
    validation_start: datetime,
    test_start: datetime,
    end: datetime,
    candidates: tuple[Candidate, ...] = CANDIDATES,
) -> DataFrame:
    """Train and save every candidate, and promote the best one for use by :func:`predict_risk`.

    The data is split chronologically into training, validation and test sets. Model selection uses only
    validation AUC, so the test metrics are an unbiased estimate. Returns one row per run.
    """
    training = filter_resolved_examples(cases, datetime.min, validation_start)
    splits = {
        "validation": filter_resolved_examples(cases, validation_start, test_start),
        "test": filter_resolved_examples(cases, test_start, end),
    }

    count = training.count()
    models = (
        _fit_all(candidates, training, count) if count else [None] * len(candidates)
    )

    def save_run(
        candidate: Candidate, model: Model | None, eval_metrics: dict[str, Any]
    ) -> Run:
        registry = ModelRegistry(store, f"{EXPERIMENTS}/{candidate.name}")
        return registry.save(
            model,
            _build_run_settings(candidate, training, count, validation_start),
            eval_metrics,
        )

    experiments = zip(candidates, models, _evaluate_models(models, splits))
    runs = run_concurrently(
        store.spark, *[partial(save_run, *experiment) for experiment in experiments]
    )
    best_run = max(runs, key=lambda run: run.quality["validation"]["auc"] or 0)
    ModelRegistry(store, RISK_MODEL).save(
        best_run.load_model(), best_run.settings, best_run.quality
    )
    results = [
        {
            "run_name": run.settings["name"],
            "algorithm": run.settings["algorithm"],
            "settings": json.dumps(run.settings["parameters"]),
            "training_cases": run.settings["training_cases"],
            **{
                f"{split}_{metric}": run.quality[split][metric]
                for split in splits
                for metric in ("auc", "brier")
            },
            "is_best": run is best_run,
            "model_path": run.folder.path.removeprefix(f"{store.root.path}/"),
        }
        for run in runs
    ]
    return store.spark.createDataFrame(pa.Table.from_pylist(results), _RESULT_SCHEMA)


def _to_ml_input(cases: DataFrame) -> DataFrame:
    vector = array_to_vector(array("features.*"))
    return cases.withColumns(
        {"features": vector, "label": col("had_incident").cast("double")}
    )


def _fit_all(
    candidates: Sequence[Candidate], training: DataFrame, count: int
) -> list[Model]:
    """Fit the candidates on shared cached feature vectors, with as much concurrency as the cache budget allows."""
    spark = training.sparkSession
    max_concurrency = max(
        1, CACHED_CASES_PER_CORE * spark.sparkContext.defaultParallelism // count
    )
    with cached(_to_ml_input(training).select("features", "label")) as examples:
        fit_tasks = [partial(candidate.fit, examples) for candidate in candidates]
        return [
            model
            for batch in batched(fit_tasks, max_concurrency)
            for model in run_concurrently(spark, *batch)
        ]


def _with_risk(model: Model | None, examples: DataFrame, name: str) -> DataFrame:
    if model is None:
        return examples.withColumn(name, lit(UNINFORMED_RISK))
    return model.transform(examples).select(
        *examples.columns, vector_to_array("probability")[1].alias(name)
    )


def _evaluate_models(
    models: Sequence[Model | None], splits: dict[str, DataFrame]
) -> list[dict[str, Any]]:
    """Return evaluation metrics for each model on each split, scoring all models in a single pass."""
    held_out = [
        df.withColumn("period", lit(split_idx))
        for split_idx, df in enumerate(splits.values())
    ]
    scored = _to_ml_input(reduce(DataFrame.union, held_out))
    risk_cols = [f"risk_{run_idx}" for run_idx in range(len(models))]
    for model, name in zip(models, risk_cols):
        scored = _with_risk(model, scored, name)
    counts_by_risk = materialize(
        scored.select(
            "period", "had_incident", posexplode(array(*risk_cols)).alias("run", "risk")
        )
        .groupBy("run", "period", "risk")
        .agg(
            count_if("had_incident").alias("positives"),
            count_if(~col("had_incident")).alias("negatives"),
        )
    )

    risk = col("risk")
    positives = col("positives")
    negatives = col("negatives")
    cumulative_counts = (
        build_ordered_window(counts_by_risk, ["run", "period"], ["risk"])
        .running_sum(negatives_so_far=negatives)
        .rows
    )
    sums = cumulative_counts.groupBy("run", "period").agg(
        F.sum(positives),
        F.sum(negatives),
        F.sum(positives * (col("negatives_so_far") - negatives / 2)),
        F.sum(positives * (1 - risk) * (1 - risk) + negatives * risk * risk),
    )
    stats = {
        (run_idx, split_idx): totals for run_idx, split_idx, *totals in sums.collect()
    }
    return [
        {
            name: _compute_evaluation_metrics(
                *stats.get((run_idx, split_idx), (0, 0, 0, 0))
            )
            for split_idx, name in enumerate(splits)
        }
        for run_idx in range(len(models))
    ]


def _compute_evaluation_metrics(
    positives: int, negatives: int, concordant_pairs: float, squared_error: float
) -> dict[str, Any]:
    """Compute the ROC AUC (if both classes are present) and the Brier score.

    AUC is the fraction of positive-negative pairs in which the positive has the higher risk; ties count as half.
    """
    count = positives + negatives
    auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    return {
        "cases": count,
        "with_incident": positives,
        "auc": auc,
        "brier": squared_error / count if count else None,
    }


def _build_run_settings(
    candidate: Candidate, training: DataFrame, count: int, cutoff: datetime
) -> dict[str, Any]:
    return {
        "name": candidate.name,
        "algorithm": candidate.algorithm.__name__,
        "parameters": candidate.parameters,
        "features": training.schema["features"].dataType.names,
        "horizon_hours": HORIZON_HOURS,
        "trained_before": cutoff.isoformat(),
        "training_cases": count,
    }
