"""Sums and counts of samples and incidents, from which all means are derived.

Unlike means, totals can be merged. Full runs, incremental runs, late data and streams therefore
share one definition and produce identical results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from pulsekeep.functions.decimals import exact_mean, widen_for_sum

MEASURES = ("cpu_usage", "memory_usage", "response_time_ms", "error_rate")


def sample_totals(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``metric_count``, ``total_requests``, ``max_response_time_ms`` and ``sum_<measure>`` per key."""
    return metrics.groupBy(*keys).agg(
        count("*").alias("metric_count"), *_sample_aggregates()
    )


def event_totals(
    metrics: DataFrame, incidents: DataFrame, keys: Sequence[str] = ("service_name",)
) -> DataFrame:
    """Compute :func:`sample_totals` and ``incident_count`` for every key in either input, batch or streaming.

    The inputs are unioned and aggregated once, so there is one shuffle of partial sums and no join.
    """
    events = metrics.select(
        *keys, *MEASURES, "request_count", lit(True).alias("is_sample")
    ).unionByName(
        incidents.select(*keys, lit(False).alias("is_sample")), allowMissingColumns=True
    )
    return events.groupBy(*keys).agg(
        count_if("is_sample").alias("metric_count"),
        *_sample_aggregates(),
        count_if(~col("is_sample")).alias("incident_count"),
    )


def reaggregate_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge rows of totals that have the same keys, preserving column names and types."""
    aggregates = [
        (F.max(name) if name.startswith("max_") else F.sum(name))
        .cast(data_type)
        .alias(name)
        for name, data_type in totals.dtypes
        if name not in keys
    ]
    return totals.groupBy(*keys).agg(*aggregates)


def add_totals(
    stored: DataFrame | None, new: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge ``stored`` and ``new`` totals using the columns of ``new``. Return ``new`` if ``stored`` is None."""
    return (
        new
        if stored is None
        else reaggregate_totals(stored.select(*new.columns).unionByName(new), keys)
    )


def mean_column(measure: str) -> Column:
    """Return ``avg_<measure>``, the exact per-sample mean from a row of totals, rounded once to two decimal places."""
    return exact_mean(col(f"sum_{measure}"), col("metric_count")).alias(
        f"avg_{measure}"
    )


def mean_columns() -> list[Column]:
    """Return :func:`mean_column` for each of the four measures."""
    return [mean_column(measure) for measure in MEASURES]


def _sample_aggregates() -> list[Column]:
    return [
        F.sum("request_count").alias("total_requests"),
        F.max("response_time_ms").alias("max_response_time_ms"),
        F.sum(widen_for_sum("cpu_usage")).alias("sum_cpu_usage"),
        F.sum(widen_for_sum("memory_usage")).alias("sum_memory_usage"),
        F.sum("response_time_ms").alias("sum_response_time_ms"),
        F.sum(widen_for_sum("error_rate")).alias("sum_error_rate"),
    ]
