"""Service health scores and the views derived from them."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    unix_micros,
    when,
)

from pulsekeep.functions.decimals import DECIMAL_12_2, exact_mean, checked_downcast
from pulsekeep.functions.times import from_micros
from pulsekeep.operators.totals import add_totals, event_totals, mean_columns
from pulsekeep.runtime import materialize
from pulsekeep.schemas import SNAPSHOT_RECORD_SCHEMA, SUMMARY_SCHEMA

# The maximum score and, for each cause, the input column and the points deducted per unit.
MAX_SCORE = 100
PENALTIES = {
    "error": ("avg_error_rate", Decimal("5")),
    "latency": ("avg_response_time_ms", Decimal("0.05")),
    "cpu": ("avg_cpu_usage", Decimal("0.1")),
    "incident": ("incident_count", Decimal("0.5")),
}

HEALTH_COLUMNS = SNAPSHOT_RECORD_SCHEMA.names
CATALOG_GROUPINGS = ("team", "environment", "criticality")


def with_health_score(totals: DataFrame) -> DataFrame:
    """Filter event totals to those with samples, and add the four means and ``health_score``.

    The score is computed from the rounded means, is rounded half away from zero, and may be negative.
    """
    score = MAX_SCORE - sum(_penalty_columns().values())
    with_means = totals.filter(col("metric_count") > 0).select("*", *mean_columns())
    return with_means.withColumn("health_score", F.round(score, 2).cast(DECIMAL_12_2))


def sort_by_health_score(health: DataFrame) -> DataFrame:
    """Sort by ascending health score, then by service name."""
    return health.orderBy("health_score", "service_name")


def health_by_service(
    metrics: DataFrame, incidents: DataFrame, expired_totals: DataFrame | None = None
) -> DataFrame:
    """Compute all-time health for every service with samples, registered or not. The result is unsorted.

    ``expired_totals`` holds the totals of samples that are no longer in ``metrics``.
    """
    return with_health_score(
        add_totals(expired_totals, event_totals(metrics, incidents), ["service_name"])
    ).select(*HEALTH_COLUMNS)


def service_health(
    metrics: DataFrame, incidents: DataFrame, expired_totals: DataFrame | None = None
) -> DataFrame:
    """Return :func:`health_by_service` sorted with the lowest score first."""
    return sort_by_health_score(health_by_service(metrics, incidents, expired_totals))


def cast_to_summary_schema(health: DataFrame) -> DataFrame:
    """Downcast health rows to the summary table's types. Overflow fails the job."""
    return health.select(
        *[
            checked_downcast(name, SUMMARY_SCHEMA[name].dataType)
            for name in HEALTH_COLUMNS
        ]
    )


def health_report(summary: DataFrame) -> DataFrame:
    """Build the short operations report from the stored summary, lowest score first."""
    return sort_by_health_score(
        summary.select(
            "service_name",
            "avg_error_rate",
            "incident_count",
            "health_score",
            "calculated_at",
        )
    )


def health_score_by_service(summary: DataFrame) -> DataFrame:
    """Return the published score of each service."""
    return summary.select("service_name", "health_score")


def health_score_breakdown(health: DataFrame) -> DataFrame:
    """Return each score's four unrounded penalties. ``main_cause`` names the largest, with ties going to the first."""
    penalty_names = [f"{cause}_penalty" for cause in PENALTIES]
    max_penalty = greatest(*penalty_names)
    main_cause = coalesce(
        *[
            when(col(name) == max_penalty, cause)
            for name, cause in zip(penalty_names, PENALTIES)
        ]
    )
    penalties = [
        penalty.cast("decimal(16,4)").alias(name)
        for name, penalty in zip(penalty_names, _penalty_columns().values())
    ]
    return health.select("service_name", *penalties, "health_score").withColumn(
        "main_cause", when(max_penalty > 0, main_cause)
    )


def health_by_catalog_group(health: DataFrame, services: DataFrame) -> DataFrame:
    """Aggregate health by team, environment and criticality, with extra groups for unregistered and all services."""

    def build_group_key(grouped_by: str, label: Column) -> Column:
        return struct(lit(grouped_by).alias("grouped_by"), label.alias("label"))

    overall_group = build_group_key("all", lit(""))
    groups = when(
        col("team").isNull(),
        array(build_group_key("unregistered", lit("")), overall_group),
    ).otherwise(
        array(
            *[build_group_key(name, col(name)) for name in CATALOG_GROUPINGS],
            overall_group,
        )
    )
    return (
        health.join(services, "service_name", "left")
        .select(inline(groups), "health_score", "total_requests", "incident_count")
        .groupBy("grouped_by", "label")
        .agg(
            count("*").alias("service_count"),
            exact_mean(F.sum("health_score"), count("*")).alias("avg_health_score"),
            F.min("health_score").alias("min_health_score"),
            F.sum("total_requests").alias("total_requests"),
            F.sum("incident_count").alias("incident_count"),
        )
    )


def worst_services_per_team(
    health: DataFrame, services: DataFrame, limit: int = 3
) -> DataFrame:
    """Return the ``limit`` lowest-scoring registered services of each team.

    Spark also applies the limit before the shuffle, so a large team shuffles only a few rows per task.
    """
    rank = row_number().over(
        Window.partitionBy("team").orderBy("health_score", "service_name")
    )
    ranked = health.join(services, "service_name").withColumn("place", rank)
    return ranked.filter(col("place") <= limit).select(
        "team", "place", "service_name", "criticality", "health_score"
    )


def daily_service_health(metrics: DataFrame, incidents: DataFrame) -> DataFrame:
    """Compute each service's health per UTC ``event_date``, using only that day's events."""
    dated_events = [
        df.withColumn("event_date", col("event_time").cast("date"))
        for df in (metrics, incidents)
    ]
    return with_health_score(
        event_totals(*dated_events, ["event_date", "service_name"])
    ).select("event_date", *HEALTH_COLUMNS)


def end_of_day_health(
    metrics: DataFrame,
    incidents: DataFrame,
    first_date: date,
    last_date: date,
    expired_totals: DataFrame | None = None,
) -> DataFrame:
    """Compute cumulative health and ``metric_count`` at the end of each ``as_of_date`` in a period.

    The tables are scanned once. Rows before the period and ``expired_totals`` count towards the first
    date. Daily totals are accumulated per service, and each running sum is forward-filled until the
    service's next date with events.
    """
    event_date = col("event_time").cast("date")
    dated_events = [
        df.filter(event_date <= last_date).withColumn(
            "since", greatest(event_date, lit(first_date))
        )
        for df in (metrics, incidents)
    ]
    keys = ["service_name", "since"]
    initial_totals = expired_totals and expired_totals.withColumn(
        "since", lit(first_date)
    )
    daily_totals = add_totals(
        initial_totals, event_totals(*dated_events, keys), keys
    ).drop("max_response_time_ms")
    service_window = Window.partitionBy("service_name").orderBy("since")
    valid_until = coalesce(
        date_sub(lead("since").over(service_window), 1), lit(last_date)
    )
    running_sums = {
        name: F.sum(name).over(service_window)
        for name in daily_totals.columns
        if name not in ("service_name", "since")
    }
    cumulative = with_health_score(
        daily_totals.withColumns({**running_sums, "until": valid_until})
    )
    as_of_date = explode(sequence("since", "until")).alias("as_of_date")
    return cumulative.select(as_of_date, *HEALTH_COLUMNS, "metric_count")


def snapshot_health(snapshot_records: DataFrame) -> DataFrame:
    """Convert ``Snapshots.read`` output to health rows with ``calculated_at``, restoring exact decimal types."""
    calculated_at = from_micros(unix_micros(col("calculated_at").cast("timestamp_ltz")))
    double_columns = {
        name for name, data_type in snapshot_records.dtypes if data_type == "double"
    }
    value_columns = [
        col(name).cast(DECIMAL_12_2) if name in double_columns else name
        for name in HEALTH_COLUMNS
    ]
    return snapshot_records.select(calculated_at.alias("calculated_at"), *value_columns)


def score_changes(snapshot_records: DataFrame) -> DataFrame:
    """Compute each score's change since the immediately preceding snapshot, from ``Snapshots.read`` output."""
    records = materialize(
        snapshot_health(snapshot_records).select(
            "calculated_at", "service_name", "health_score"
        )
    )
    # One row per snapshot, including empty snapshots, regardless of the number of services.
    snapshot_times = records.select("calculated_at").distinct()
    snapshot_times = snapshot_times.withColumn(
        "previous_at", lag("calculated_at").over(Window.orderBy("calculated_at"))
    )

    service_window = Window.partitionBy("service_name").orderBy("calculated_at")
    was_in_previous = lag("calculated_at").over(service_window) == col("previous_at")
    return (
        records.filter(col("service_name").isNotNull())
        .join(snapshot_times, "calculated_at")
        .withColumn(
            "previous_score",
            when(was_in_previous, lag("health_score").over(service_window)),
        )
        .withColumn(
            "score_change",
            (col("health_score") - col("previous_score")).cast(DECIMAL_12_2),
        )
        .drop("previous_at")
    )


def _penalty_columns() -> dict[str, Column]:
    return {
        cause: col(column) * weight for cause, (column, weight) in PENALTIES.items()
    }
