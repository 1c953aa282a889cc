"""Interval analysis of incidents: downtime, concurrency, bursts, and surrounding metric samples."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from pulsekeep.functions.decimals import exact_mean, widen_for_sum
from pulsekeep.functions.times import (
    EPOCH,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    as_utc,
    floor_to,
    from_micros,
    duration_to_micros,
    add_micros,
    to_micros,
)
from pulsekeep.operators.busy_keys import prefilter_by_key_hash
from pulsekeep.operators.ordered import (
    as_of_join,
    build_ordered_window,
    with_overlap_group,
)
from pulsekeep.operators.totals import MEASURES

BASELINE_LOOKBACK = timedelta(minutes=60)
MAX_BURST_GAP = timedelta(minutes=30)


def with_span(incidents: DataFrame) -> DataFrame:
    """Add ``start`` and ``end`` in microseconds since the Unix epoch."""
    start = to_micros(col("event_time"))
    return incidents.withColumns(
        {
            "start": start,
            "end": start + col("duration_minutes").cast("bigint") * MICROS_PER_MINUTE,
        }
    )


def service_availability(
    services: DataFrame,
    incidents: DataFrame,
    period_start: date | datetime,
    period_end: date | datetime,
) -> DataFrame:
    """Compute downtime and availability over ``[period_start, period_end)`` for each registered or affected service.

    Overlapping or adjacent incidents are merged into one outage and counted once.
    """
    start_micros, end_micros = (
        duration_to_micros(as_utc(bound) - EPOCH)
        for bound in (period_start, period_end)
    )
    if start_micros >= end_micros:
        raise ValueError("the period must end after it starts")
    clipped = with_span(incidents).select(
        "service_name",
        "id",
        greatest("start", lit(start_micros)).alias("start"),
        least("end", lit(end_micros)).alias("end"),
    )
    outages = (
        with_overlap_group(
            clipped.filter(col("start") < col("end")),
            ["service_name"],
            ["start", "id"],
            col("end"),
        )
        .groupBy("service_name", "chain.id")
        .agg((F.max("end") - F.min("start")).alias("length"))
    )
    service_names = services.select("service_name").union(
        incidents.select("service_name")
    )
    return (
        outages.unionByName(service_names, allowMissingColumns=True)
        .groupBy("service_name")
        .agg(
            count("length").alias("outage_count"),
            coalesce(F.sum("length"), lit(0)).alias("downtime_micros"),
            coalesce(F.max("length"), lit(0)).alias("longest_outage_micros"),
        )
        .withColumn(
            "availability",
            (end_micros - start_micros - col("downtime_micros"))
            / (end_micros - start_micros),
        )
    )


def peak_concurrent_incidents(incidents: DataFrame) -> DataFrame:
    """For each hour in which incidents start, return the peak concurrency measured at those start times.

    A running sum of start and end events is computed within each hour. Only one row per hour is then
    sorted globally, to find how many incidents were active at the start of each hour.
    """

    def build_delta(time_column: str, delta: int) -> Column:
        return struct(col(time_column).alias("at"), lit(delta).alias("change"))

    deltas = (
        with_span(incidents.filter(col("duration_minutes") > 0))
        .select("id", inline(array(build_delta("start", 1), build_delta("end", -1))))
        .withColumn("hour", floor_to(col("at"), MICROS_PER_HOUR))
    )
    # Ends sort before starts with the same timestamp, so the last start reflects the true concurrency at that time.
    running_counts = (
        build_ordered_window(deltas, ["hour"], ["at", "change", "id"])
        .running_sum(level=col("change"))
        .rows
    )
    is_start = col("change") == 1
    hourly_stats = running_counts.groupBy("hour").agg(
        count_if(is_start).alias("started_count"),
        F.sum("change").alias("net"),
        F.max(when(is_start, struct("level", (-col("at")).alias("earliness")))).alias(
            "peak"
        ),
    )
    active_at_hour_start = F.sum("net").over(Window.orderBy("hour")) - col("net")
    return hourly_stats.select(
        from_micros(col("hour")).alias("hour_start"),
        "started_count",
        (active_at_hour_start + col("peak.level")).alias("peak_count"),
        from_micros(-col("peak.earliness")).alias("peak_at"),
    ).filter(col("started_count") > 0)


def build_initial_bursts(incidents: DataFrame) -> DataFrame:
    """Pre-aggregate incidents into one burst per service and half hour, as input to :func:`merge_bursts`."""
    half_hour = floor_to(
        to_micros(col("event_time")), duration_to_micros(MAX_BURST_GAP)
    ).alias("half_hour")
    bursts = incidents.groupBy("service_name", half_hour).agg(
        F.min("event_time").alias("first_at"),
        F.max("event_time").alias("last_at"),
        count("*").alias("incident_count"),
        count_if(~col("resolved")).alias("unresolved_count"),
    )
    return bursts.drop("half_hour")


def merge_bursts(bursts: DataFrame) -> DataFrame:
    """Merge a service's bursts that overlap or are at most :data:`MAX_BURST_GAP` apart.

    The input has at most a few rows per service and half hour, so each service's window partition is small.
    """
    service_window = Window.partitionBy("service_name").orderBy("first_at", "last_at")
    previous_max_end = F.max("last_at").over(
        service_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = col("first_at") <= add_micros(
        previous_max_end, duration_to_micros(MAX_BURST_GAP)
    )
    return (
        bursts.withColumn(
            "opening", when(is_within_gap, None).otherwise(col("first_at"))
        )
        .withColumn("first_at", F.max("opening").over(service_window))
        .groupBy("service_name", "first_at")
        .agg(
            F.max("last_at").alias("last_at"),
            F.sum("incident_count").alias("incident_count"),
            F.sum("unresolved_count").alias("unresolved_count"),
        )
    )


def incident_metric_context(incidents: DataFrame, metrics: DataFrame) -> DataFrame:
    """Join each incident to its service's latest sample (by event time, then id) as of the incident's start."""
    sample = struct(
        col("event_time").alias("sampled_at"), col("id").alias("metric_id"), *MEASURES
    )
    incident_keys = incidents.select("id", "service_name", "event_time")
    history = prefilter_by_key_hash(metrics, incidents, "service_name").withColumn(
        "sample", sample
    )
    return as_of_join(
        incident_keys, history, "service_name", "event_time", "id", "sample"
    ).select(
        col("id").alias("incident_id"),
        "service_name",
        "event_time",
        *[f"sample.{name}" for name in ("metric_id", "sampled_at", *MEASURES)],
    )


def sum_over_spans(
    incidents: DataFrame,
    metrics: DataFrame,
    marks: dict[str, Column],
    spans: dict[str, tuple[str, str]],
    **values: Column,
) -> DataFrame:
    """Sum the affected service's sample ``values`` over time intervals around each incident.

    ``marks`` maps names to per-incident timestamps in microseconds. Each entry in ``spans`` is a half-open
    interval ``[start, end)`` between two marks. The result has ``incident_id``, ``service_name`` and a
    ``<span>_<value>`` column for each combination.

    A span's sum is the difference between the service's running sums at its two marks. This avoids
    a range join of samples to incidents, so long and overlapping incidents cost no more than short ones.
    """
    mark_structs = array(
        *[
            struct(lit(name).alias("mark"), timestamp.alias("at"))
            for name, timestamp in marks.items()
        ]
    )
    incident_marks = incidents.select(
        "service_name", "id", inline(mark_structs)
    ).withColumns(
        {"is_sample": lit(False), **{name: lit(0).cast("tinyint") for name in values}}
    )
    samples = prefilter_by_key_hash(metrics, incidents, "service_name").select(
        "service_name",
        "id",
        to_micros(col("event_time")).alias("at"),
        lit(True).alias("is_sample"),
        *[value.alias(name) for name, value in values.items()],
    )
    timeline = samples.unionByName(incident_marks, allowMissingColumns=True)
    running_sums = build_ordered_window(
        timeline, ["service_name"], ["at", "is_sample", "id"]
    ).running_sum(**{f"running_{name}": col(name) for name in values})

    def get_running_sum_at(mark: str, name: str) -> Column:
        return F.max(when(col("mark") == mark, col(f"running_{name}")))

    span_sums = [
        (
            get_running_sum_at(end_mark, name) - get_running_sum_at(start_mark, name)
        ).alias(f"{span}_{name}")
        for span, (start_mark, end_mark) in spans.items()
        for name in values
    ]
    return (
        running_sums.rows.filter(~col("is_sample"))
        .groupBy(col("id").alias("incident_id"), "service_name")
        .agg(*span_sums)
    )


def incident_impact(
    incidents: DataFrame, metrics: DataFrame, lookback: timedelta = BASELINE_LOOKBACK
) -> DataFrame:
    """Return traffic and error rate during each incident, with the baseline error rate over the preceding ``lookback``."""
    span_sums = sum_over_spans(
        with_span(incidents),
        metrics,
        marks={
            "lead_up": col("start") - duration_to_micros(lookback),
            "start": col("start"),
            "end": col("end"),
        },
        spans={"before": ("lead_up", "start"), "during": ("start", "end")},
        count=lit(1),
        requests=col("request_count"),
        errors=widen_for_sum("error_rate"),
    )
    return span_sums.select(
        "incident_id",
        "service_name",
        "during_count",
        "during_requests",
        exact_mean(col("during_errors"), col("during_count")).alias(
            "during_error_rate"
        ),
        "before_count",
        exact_mean(col("before_errors"), col("before_count")).alias(
            "before_error_rate"
        ),
    )
