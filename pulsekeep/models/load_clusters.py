"""Cluster services by average load, for capacity planning and shared alert thresholds."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    lit,
    sqrt,
    stddev_pop,
    struct,
)

from pulsekeep.operators.totals import MEASURES, sample_totals
from pulsekeep.runtime import run_concurrently, materialize

NUM_CLUSTERS = 5
# K-means converges to a local optimum, so try several seeds and keep the model with the lowest cost.
NUM_INITIALIZATIONS = 3
MAX_ITERATIONS = 60


def service_load_clusters(
    metrics: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Run k-means on each service's four standardised means; return ``cluster_id`` and ``distance`` to the centroid."""
    # Scale sums to whole hundredths before dividing, so that equal means produce identical doubles.
    means = [
        ((col(f"sum_{name}") * 100).cast("double") / col("metric_count")).alias(name)
        for name in MEASURES
    ]
    loads = materialize(
        sample_totals(metrics, ["service_name"]).select(
            "service_name", "metric_count", *means
        )
    )
    moments = loads.agg(
        *[struct(avg(name), stddev_pop(name)) for name in MEASURES]
    ).first()
    if not any(stddev for _, stddev in moments):
        return loads.select(
            "service_name",
            "metric_count",
            lit(0).alias("cluster_id"),
            lit(0.0).alias("distance"),
        )

    standardised = {
        name: (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(MEASURES, moments)
    }
    points = loads.withColumns(standardised).withColumn(
        "features", array_to_vector(array(*MEASURES))
    )
    # Use the row solver, because the block solver fails when there are fewer distinct points than clusters.
    params = {
        "k": num_clusters,
        "maxIter": MAX_ITERATIONS,
        "solver": "row",
        "predictionCol": "cluster_id",
    }
    estimators = [KMeans(seed=seed, **params) for seed in range(NUM_INITIALIZATIONS)]
    models = run_concurrently(
        metrics.sparkSession,
        *[partial(estimator.fit, points) for estimator in estimators],
    )
    clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
        points
    )

    centroids = clustered.groupBy("cluster_id").agg(
        *[avg(name).alias(f"centre_{name}") for name in MEASURES]
    )
    distance = sqrt(sum((col(name) - col(f"centre_{name}")) ** 2 for name in MEASURES))
    return clustered.join(broadcast(centroids), "cluster_id").select(
        "service_name", "metric_count", "cluster_id", distance.alias("distance")
    )
