"""Detect sustained high error rates, reporting gaps and inactive services."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lag,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    when,
)

from pulsekeep.functions.times import (
    from_micros,
    duration_to_micros,
    timestamp_literal,
    to_micros,
)
from pulsekeep.operators.incidents import with_span
from pulsekeep.operators.ordered import as_of_join, with_lookback, build_ordered_window
from pulsekeep.runtime import materialize

# An alert requires SUSTAINED_SAMPLES consecutive samples with an error rate above HIGH_ERROR_RATE percent.
HIGH_ERROR_RATE = 5
SUSTAINED_SAMPLES = 3

# A gap must exceed both this multiple of the median interval and two periods of the standard sender.
GAP_INTERVAL_MULTIPLIER = 3
MIN_GAP_DURATION = timedelta(minutes=4)

INACTIVITY_THRESHOLD = timedelta(hours=6)


def error_rate_episodes(metrics: DataFrame, incidents: DataFrame) -> DataFrame:
    """Find sustained runs of high error rate in event-time order and flag those that overlap an incident."""
    is_high = col("error_rate") > HIGH_ERROR_RATE
    samples = metrics.select("service_name", "event_time", "id", "error_rate")
    # Gaps and islands: the running count of low-error samples identifies each run of high-error samples.
    runs = (
        build_ordered_window(samples, ["service_name"], ["event_time", "id"])
        .running_sum(run=(~is_high).cast("int"))
        .rows
    )
    episodes = materialize(
        runs.filter(is_high)
        .groupBy("service_name", "run")
        .agg(
            F.min(struct("event_time", "id"))["id"].alias("id"),
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("event_time"),
            count("*").alias("metric_count"),
            F.max("error_rate").alias("peak_error_rate"),
        )
        .filter(col("metric_count") >= SUSTAINED_SAMPLES)
    )
    # The overlap check only needs the latest end time among incidents that started by the episode's end.
    with_incident_end = as_of_join(
        episodes, with_span(incidents), "service_name", "event_time", "id", "end"
    )
    return with_incident_end.select(
        "service_name",
        col("id").alias("first_id"),
        "started_at",
        col("event_time").alias("ended_at"),
        "metric_count",
        "peak_error_rate",
        coalesce(col("end") >= to_micros(col("started_at")), lit(False)).alias(
            "reported"
        ),
    )


def with_error_streaks(samples: DataFrame, previous_streaks: DataFrame) -> DataFrame:
    """Return new samples that start, continue or end a streak of high error rates, evaluated in ``id`` order.

    Adds ``streak``, the streak length including this sample, and ``streak_before``. Both are capped
    at :data:`SUSTAINED_SAMPLES`. Each streak in ``previous_streaks`` is expanded into that many
    high-error placeholder rows with a null id, so a service with no new samples keeps its streak.
    """
    placeholders = previous_streaks.select(
        "service_name", explode(sequence(lit(1), "streak")).alias("place")
    )
    combined = samples.select(
        "service_name", "id", "event_time", "error_rate"
    ).unionByName(placeholders, allowMissingColumns=True)
    is_high = coalesce(col("error_rate") > HIGH_ERROR_RATE, lit(True)).cast("int")

    def add_streaks(padded: DataFrame, window: WindowSpec) -> DataFrame:
        lagged_flags = [
            lag("is_high", offset, 0).over(window)
            for offset in range(SUSTAINED_SAMPLES, 0, -1)
        ]

        def count_streak(flags: list[Column]) -> Column:
            return reduce(lambda length, flag: (length + 1) * flag, flags)

        return padded.withColumns(
            {
                "streak": count_streak([*lagged_flags[1:], col("is_high")]),
                "streak_before": count_streak(lagged_flags),
            }
        )

    flagged = combined.withColumn("is_high", is_high)
    with_streaks = with_lookback(
        flagged, ["service_name"], ["id", "place"], SUSTAINED_SAMPLES, add_streaks
    )
    return with_streaks.filter(col("streak") + col("streak_before") > 0).drop(
        "is_high", "place"
    )


def alert_changes(streak_samples: DataFrame) -> DataFrame:
    """Return the rows from :func:`with_error_streaks` that raise or clear an alert."""
    is_open = col("streak") == SUSTAINED_SAMPLES
    was_open = col("streak_before") == SUSTAINED_SAMPLES
    return streak_samples.filter(col("id").isNotNull() & (is_open != was_open)).select(
        col("id").alias("metric_id"),
        "service_name",
        when(is_open, "raised").otherwise("cleared").alias("alert_state"),
        "event_time",
        "error_rate",
    )


def current_streaks(streak_samples: DataFrame) -> DataFrame:
    """Return the services with an active streak and its length, given the output of :func:`with_error_streaks`."""
    latest_streak = coalesce(max_by("streak", "id"), F.max("streak"))
    return (
        streak_samples.groupBy("service_name")
        .agg(latest_streak.alias("streak"))
        .filter(col("streak") > 0)
    )


def select_samples_to_replay(samples: DataFrame, first_id: int) -> DataFrame:
    """Select samples from ``first_id`` onward, plus the earlier ones needed to restore each service's streak."""
    recency_rank = row_number().over(
        Window.partitionBy("service_name").orderBy(desc("id"))
    )
    earlier_samples = samples.filter(col("id") < first_id).withColumn(
        "from_last", recency_rank
    )
    lookback_samples = earlier_samples.filter(
        col("from_last") <= SUSTAINED_SAMPLES
    ).drop("from_last")
    return materialize(lookback_samples).unionByName(
        samples.filter(col("id") >= first_id)
    )


def reporting_gaps(metrics: DataFrame) -> DataFrame:
    """Find intervals between a service's distinct sample times that far exceed its median interval.

    Short intervals are pre-aggregated into counts per length. A service's intervals sum to its total
    reporting time, so that duration, not the sample count, bounds the rows needed for its median.
    """
    sample_times = metrics.select(
        "service_name", to_micros(col("event_time")).alias("at"), "id"
    )
    interval = col("step")
    interval_counts = (
        build_ordered_window(sample_times, ["service_name"], ["at", "id"])
        .earlier_max(before=col("at"))
        .rows.withColumn("step", col("at") - col("before"))
        .filter(interval > 0)
        .groupBy(
            "service_name",
            "step",
            when(interval > duration_to_micros(MIN_GAP_DURATION), col("before")).alias(
                "start"
            ),
        )
        .count()
    )
    window = Window.partitionBy("service_name").orderBy("step")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_upper_half = F.sum("count").over(window) * 2 >= F.sum("count").over(full_window)
    return (
        interval_counts.withColumn("upper_step", when(is_upper_half, interval))
        .withColumn("usual_micros", F.min("upper_step").over(full_window))
        .filter(
            col("start").isNotNull()
            & (interval > GAP_INTERVAL_MULTIPLIER * col("usual_micros"))
        )
        .select(
            "service_name",
            from_micros(col("start")).alias("gap_start"),
            from_micros(col("start") + interval).alias("gap_end"),
            interval.alias("gap_micros"),
            "usual_micros",
        )
    )


def prune_sample_times(sample_times: DataFrame, now: datetime) -> DataFrame:
    """Keep each service's latest ``event_time`` at or before ``now``, plus all distinct future ones."""
    event_time = col("event_time")
    pruned = sample_times.groupBy(
        "service_name", when(event_time > timestamp_literal(now), event_time)
    ).agg(F.max(event_time).alias("event_time"))
    return pruned.select("service_name", "event_time")


def silent_services(
    services: DataFrame,
    last_seen: DataFrame,
    now: datetime,
    allowed_silence: timedelta = INACTIVITY_THRESHOLD,
) -> DataFrame:
    """Return registered services whose ``last_seen_at`` is missing or older than ``allowed_silence``."""
    last_seen_at = col("last_seen_at")
    return (
        services.join(last_seen, "service_name", "left")
        .filter(
            last_seen_at.isNull()
            | (last_seen_at < timestamp_literal(now - allowed_silence))
        )
        .select("service_name", "team", "criticality", "last_seen_at")
    )
