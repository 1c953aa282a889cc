"""Counts and means of the stored samples and incidents.

Each summary is a single aggregation with partial sums before the shuffle, so key skew adds no cost.
"""

from collections.abc import Mapping
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    try_divide,
    when,
)

from pulsekeep.functions.decimals import exact_mean
from pulsekeep.functions.times import MICROS_PER_MINUTE, to_micros
from pulsekeep.operators.totals import (
    event_totals,
    mean_column,
    mean_columns,
    sample_totals,
)
from pulsekeep.schemas import INCIDENTS, METRICS, SUMMARY_TABLE

DEFAULT_OBJECTIVE = Decimal("99.5")


def metrics_summary(metrics: DataFrame) -> DataFrame:
    """Return each service's measure means, total requests and sample count, highest error rate first."""
    totals = sample_totals(metrics, ["service_name"])
    summary = totals.select(
        "service_name", *mean_columns(), "total_requests", "metric_count"
    )
    return summary.orderBy(desc("avg_error_rate"), "service_name")


def metric_counts_by_service(metrics: DataFrame) -> DataFrame:
    """Count samples per service, sorted by service name."""
    return (
        metrics.groupBy("service_name")
        .agg(count("*").alias("metric_count"))
        .orderBy("service_name")
    )


def avg_response_time_by_service(metrics: DataFrame) -> DataFrame:
    """Compute the mean response time per service."""
    return sample_totals(metrics, ["service_name"]).select(
        "service_name", mean_column("response_time_ms")
    )


def avg_error_rate_by_service(metrics: DataFrame) -> DataFrame:
    """Compute the mean error rate per service."""
    return sample_totals(metrics, ["service_name"]).select(
        "service_name", mean_column("error_rate")
    )


def incidents_summary(incidents: DataFrame) -> DataFrame:
    """Compute incident count and mean duration per service and severity, most frequent first."""
    summary = incidents.groupBy("service_name", "severity").agg(
        count("*").alias("incident_count"),
        exact_mean(F.sum("duration_minutes"), count("*")).alias("avg_duration_minutes"),
    )
    return summary.orderBy(desc("incident_count"), "service_name", "severity")


def incident_counts_by_service(incidents: DataFrame) -> DataFrame:
    """Count incidents per service."""
    return _incident_counts(incidents, "service_name")


def incident_counts_by_service_severity(incidents: DataFrame) -> DataFrame:
    """Count incidents per service and severity, sorted by those columns."""
    return _incident_counts(incidents, "service_name", "severity").orderBy(
        "service_name", "severity"
    )


def incidents_by_severity(incidents: DataFrame) -> DataFrame:
    """Count incidents per severity."""
    return _incident_counts(incidents, "severity")


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, with 0 for an empty table."""
    counts = [
        df.agg(count("*").alias("row_count")).select(
            lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def event_table_counts(metrics: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return :func:`table_counts` for both event tables and the derived health summary, scanning each input once."""
    counts = event_totals(metrics, incidents).agg(
        coalesce(F.sum("metric_count"), lit(0)).alias(METRICS.table),
        coalesce(F.sum("incident_count"), lit(0)).alias(INCIDENTS.table),
        count_if(col("metric_count") > 0).alias(SUMMARY_TABLE),
    )
    return counts.unpivot([], counts.columns, "table_name", "row_count")


def incident_recovery_stats(incidents: DataFrame) -> DataFrame:
    """Compute mean time to recovery, mean time between incidents and unresolved count per service and incident type."""
    incident_count = count("*")
    recovery_minutes = when(col("resolved"), col("duration_minutes"))
    minutes_spanned = (
        to_micros(F.max("event_time")) - to_micros(F.min("event_time"))
    ) / MICROS_PER_MINUTE
    return incidents.groupBy("service_name", "incident_type").agg(
        incident_count.alias("incident_count"),
        count_if(~col("resolved")).alias("unresolved_count"),
        exact_mean(F.sum(recovery_minutes), count(recovery_minutes)).alias(
            "mean_recovery_minutes"
        ),
        try_divide(minutes_spanned, incident_count - 1).alias("mean_minutes_between"),
    )


def error_budget_by_service(
    metrics: DataFrame, objective: Decimal = DEFAULT_OBJECTIVE
) -> DataFrame:
    """Compute error budget usage per service. ``objective`` is the SLO as a percentage of successful requests."""
    if not 0 <= objective < 100:
        raise ValueError(
            f"an objective is at least 0 and below 100 percent: {objective}"
        )
    allowed_failure_ratio = (100 - Decimal(str(objective))) / 100
    failed = col("failed_requests")
    total = col("total_requests")
    failure_ratio = try_divide(failed.cast("double"), total)
    weighted_error_sum = F.sum(col("request_count") * col("error_rate"))
    return (
        metrics.groupBy("service_name")
        .agg(
            F.sum("request_count").alias("total_requests"),
            (weighted_error_sum * Decimal("0.01"))
            .cast("decimal(24,4)")
            .alias("failed_requests"),
        )
        .withColumns(
            {
                "weighted_error_rate": failure_ratio * 100,
                "budget_used": failure_ratio / float(allowed_failure_ratio),
                "over_budget": failed > total * allowed_failure_ratio,
            }
        )
    )


def _incident_counts(incidents: DataFrame, *keys: str) -> DataFrame:
    return incidents.groupBy(*keys).agg(count("*").alias("incident_count"))
