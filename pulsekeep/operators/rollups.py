"""Hourly and sliding-window rollups of samples, stored as totals that can be updated incrementally."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, greatest

from pulsekeep.functions.times import (
    floor_to,
    from_micros,
    hour_start,
    duration_to_micros,
    timestamp_literal,
    to_micros,
)
from pulsekeep.operators.busy_keys import lookup_join
from pulsekeep.operators.totals import (
    MEASURES,
    event_totals,
    mean_column,
    reaggregate_totals,
    sample_totals,
)

HOUR_KEYS = ("service_name", "hour_start", "event_date")
WINDOW_KEYS = ("environment", "window_start", "event_date")

# The public columns of the stored rollups. The others are intermediate sums used for merging.
HOURLY_OUTPUT_COLUMNS = (
    "service_name",
    "hour_start",
    "metric_count",
    "total_requests",
    *(f"avg_{measure}" for measure in MEASURES),
    "max_response_time_ms",
)
WINDOW_OUTPUT_COLUMNS = (
    "environment",
    "window_start",
    "metric_count",
    "total_requests",
    "avg_error_rate",
    "max_response_time_ms",
)

WINDOW_LENGTH = timedelta(minutes=15)
WINDOW_SLIDE = timedelta(minutes=5)


def hourly_totals(metrics: DataFrame) -> DataFrame:
    """Compute sample totals per service and UTC clock hour."""
    return sample_totals(_with_hour(metrics), HOUR_KEYS)


def incident_hour_totals(metrics: DataFrame, incidents: DataFrame) -> DataFrame:
    """Compute incident and sample counts, error rate sum and maximum response time per service and hour.

    Covers every hour in which the service has a sample or an incident.
    """
    totals = event_totals(_with_hour(metrics), _with_hour(incidents), HOUR_KEYS)
    return totals.select(
        *HOUR_KEYS,
        "incident_count",
        "metric_count",
        "sum_error_rate",
        "max_response_time_ms",
    )


def incident_hour_stats(totals: DataFrame) -> DataFrame:
    """Return service statistics for the hours in :func:`incident_hour_totals` that had incidents."""
    return totals.filter(col("incident_count") > 0).select(
        "service_name",
        "hour_start",
        "incident_count",
        "metric_count",
        mean_column("error_rate"),
        "max_response_time_ms",
    )


def window_totals(metrics: DataFrame, services: DataFrame) -> DataFrame:
    """Compute sample totals for registered services per environment and sliding window.

    Samples are pre-aggregated per slide interval, so only totals are exploded into overlapping windows.
    """
    slide_micros = duration_to_micros(WINDOW_SLIDE)
    with_environment = lookup_join(
        metrics, services.select("service_name", "environment"), ["service_name"]
    )
    with_slide = with_environment.withColumn(
        "slide", floor_to(to_micros(col("event_time")), slide_micros)
    )
    window_starts = array(
        *[
            from_micros(col("slide") - offset)
            for offset in range(0, duration_to_micros(WINDOW_LENGTH), slide_micros)
        ]
    )
    # Clamp the date: an unset clock reports the start of year 1, whose windows begin before the minimum date.
    partition_date = greatest("window_start", timestamp_literal(datetime.min)).cast(
        "date"
    )
    windowed = (
        sample_totals(with_slide, ["environment", "slide"])
        .withColumn("window_start", explode(window_starts))
        .withColumn("event_date", partition_date)
        .select(
            *WINDOW_KEYS,
            "metric_count",
            "total_requests",
            "sum_error_rate",
            "max_response_time_ms",
        )
    )
    return reaggregate_totals(windowed, WINDOW_KEYS)


def _with_hour(events: DataFrame) -> DataFrame:
    event_time = col("event_time")
    return events.withColumns(
        {"hour_start": hour_start(event_time), "event_date": event_time.cast("date")}
    )
