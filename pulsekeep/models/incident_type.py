"""Predict an incident's type from how its service's metrics deviated from baseline in the preceding hours.

The model is linear discriminant analysis. Types are free text with unbounded cardinality, so the model
is a table with one row of weights per type; only the feature covariance is collected to the driver.
"""

import math
from datetime import datetime, timedelta
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from pulsekeep.functions.times import duration_to_micros, timestamp_literal
from pulsekeep.models.registry import ModelRegistry, Run
from pulsekeep.models.signals import SIGNALS, signal_values
from pulsekeep.operators.busy_keys import lookup_join
from pulsekeep.operators.incidents import sum_over_spans, with_span
from pulsekeep.runtime import materialize
from pulsekeep.sources.store import Store

TYPE_MODEL = "incident_type"

# Fraction of a feature's mean square added to its within-class variance, which could otherwise be zero.
SHRINKAGE = 1e-6
# Approximate number of types that an example is scored against in a single row.
TYPES_PER_BLOCK = 16

# Consecutive lookback windows leading up to the incident. Each value is how long before it the window starts.
FEATURE_WINDOWS = {
    "normal": timedelta(days=14),
    "early": timedelta(hours=5),
    "late": timedelta(hours=2),
    "last": timedelta(minutes=30),
}


def build_incident_examples(incidents: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return ``incident_id``, ``event_time``, ``actual_type`` and ``features`` built from samples up to that time."""
    start = col("start")
    boundaries = {
        name: start - duration_to_micros(lookback)
        for name, lookback in FEATURE_WINDOWS.items()
    } | {"after_start": start + 1}
    spans = {lower: (lower, upper) for lower, upper in pairwise(boundaries)}
    span_sums = sum_over_spans(
        with_span(incidents),
        metrics,
        boundaries,
        spans,
        count=lit(1),
        **signal_values(),
    )

    def compute_deviation(span: str, signal: str) -> Column:
        """Return the span's mean minus the baseline mean, shrunk towards 0 when there are few samples."""
        baseline = try_divide(col(f"normal_{signal}"), col("normal_count"))
        count = col(f"{span}_count")
        return coalesce(
            (col(f"{span}_{signal}") - baseline * count) / (count + 0.5), lit(0.0)
        )

    features = [
        compute_deviation(span, signal).alias(f"{span}_{signal}")
        for span in list(FEATURE_WINDOWS)[1:]
        for signal in SIGNALS
    ]
    labels = incidents.select("id", "event_time", "incident_type").toDF(
        "incident_id", "event_time", "actual_type"
    )
    return labels.join(
        span_sums.select("incident_id", struct(*features).alias("features")),
        "incident_id",
    )


def train_type_model(store: Store, examples: DataFrame, cutoff: datetime) -> Run:
    """Train on incidents before ``cutoff``, evaluate accuracy on the rest, and save the model and its metrics."""
    is_training = col("event_time") < timestamp_literal(cutoff)
    feature_names = examples.schema["features"].dataType.names
    training = examples.filter(is_training).select(
        col("actual_type").alias("type"), array("features.*").alias("point")
    )
    centroid = array(*[avg(col("point")[i]) for i in range(len(feature_names))])
    class_stats = materialize(
        training.groupBy("type").agg(
            F.count("*").alias("count"), centroid.alias("point")
        )
    )

    precision = np.linalg.pinv(
        _within_class_covariance(training, class_stats, len(feature_names)),
        hermitian=True,
    )
    weights = transform(lit(precision.tolist()), lambda row: _dot(row, col("point")))
    bias = log("count") - _dot(col("weights"), col("point")) / 2
    model = class_stats.withColumn("weights", weights).select(
        "type", "weights", bias.alias("bias")
    )

    def compute_accuracy(prediction: Column) -> Column:
        return avg(prediction.eqNullSafe(col("actual_type")).cast("int"))

    majority_class = class_stats.agg(
        F.min(struct(-col("count"), "type"))["type"]
    ).first()[0]
    eval_metrics = _with_prediction(model, examples.filter(~is_training)).agg(
        F.count("*").alias("cases"),
        compute_accuracy(col("predicted_type")).alias("accuracy"),
        compute_accuracy(lit(majority_class)).alias("commonest_type_accuracy"),
    )
    settings = {
        "parameters": {"shrinkage": SHRINKAGE},
        "features": feature_names,
        "trained_before": cutoff.isoformat(),
    }
    return ModelRegistry(store, TYPE_MODEL).save(
        model, settings, {"test": eval_metrics.first().asDict()}
    )


def predict_types(store: Store, examples: DataFrame) -> DataFrame:
    """Return each example's ``predicted_type`` from the latest saved model, or null if the model has no classes."""
    return _with_prediction(
        ModelRegistry(store, TYPE_MODEL).latest().load_model(), examples
    )


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def _within_class_covariance(
    training: DataFrame, class_stats: DataFrame, num_features: int
) -> np.ndarray:
    """Compute the pooled covariance as the mean outer product of the examples minus that of their class centroids."""
    points = training.select("point", lit(1).alias("weight")).union(
        class_stats.select("point", -col("count"))
    )
    weight = col("weight")
    value = col("value")
    is_example = col("weight") > 0
    scatter_rows = (
        points.select("*", posexplode("point").alias("index", "value"))
        .groupBy("index")
        .agg(
            array(
                *[F.sum(weight * value * col("point")[j]) for j in range(num_features)]
            ),
            F.sum(when(is_example, value * value)),
            count_if(is_example),
        )
    )
    covariance = np.zeros((num_features, num_features))
    for i, cross_products, sum_squares, num_examples in scatter_rows.collect():
        covariance[i] = np.array(cross_products) / num_examples
        covariance[i, i] += SHRINKAGE * sum_squares / num_examples
    return covariance


def _with_prediction(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Predict the highest-scoring type by joining each example to every block of types (usually just one)."""
    num_blocks = math.ceil(model.count() / TYPES_PER_BLOCK) or 1
    block = pmod(F.hash("type"), lit(num_blocks)).alias("block")
    type_blocks = model.groupBy(block).agg(
        collect_list(struct("type", "weights", "bias")).alias("types")
    )
    replicated_examples = examples.select(
        "incident_id",
        "actual_type",
        array("features.*").alias("point"),
        explode(sequence(lit(0), lit(num_blocks - 1))).alias("block"),
    )

    def score_type(entry: Column) -> Column:
        score = _dot(entry["weights"], col("point")) + entry["bias"]
        return struct(score.alias("score"), entry["type"].alias("type"))

    best_type = F.max(array_max(transform("types", score_type)))["type"]
    joined = lookup_join(
        replicated_examples, type_blocks, ["block"], "left", spread_by="incident_id"
    )
    return joined.groupBy("incident_id", "actual_type").agg(
        best_type.alias("predicted_type")
    )
