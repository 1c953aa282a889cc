"""Forecast each service's hourly CPU usage for a given day.

Each service's model is an intercept plus one daily harmonic, fitted by ridge regression, plus a
regularised residual for each hour of the day. It needs only 24 sums and counts per service, so
the samples are scanned once and all services are fitted in the same aggregation.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    cos,
    explode,
    greatest,
    least,
    lit,
    make_dt_interval,
    map_from_entries,
    sequence,
    sin,
    struct,
    try_divide,
    when,
)

from pulsekeep.functions.decimals import exact_mean, widen_for_sum

# Ridge penalties, expressed as pseudo-counts, for the harmonic weights and the hourly residuals.
HARMONIC_RIDGE = 1.0
HOUR_RIDGE = 100.0


def cpu_forecast(metrics: DataFrame, day: date) -> DataFrame:
    """Return 24 hourly rows of ``predicted_cpu`` and ``actual_cpu`` (if known) per service sampled before ``day``."""
    event_date = col("event_time").cast("date")
    cpu = widen_for_sum("cpu_usage")
    past_cpu = when(event_date < day, cpu)
    actual_cpu = when(event_date == day, cpu)
    hourly_stats = (
        metrics.filter(event_date <= day)
        .groupBy("service_name", F.hour("event_time").alias("hour"))
        .agg(
            F.count(past_cpu).alias("count"),
            coalesce(F.sum(past_cpu), lit(0)).cast("double").alias("total"),
            exact_mean(F.sum(actual_cpu), F.count(actual_cpu)).alias("actual_cpu"),
        )
    )
    observed = col("hours")[col("hour")]
    cosine, sine = _harmonic_terms(col("hour"))
    harmonic = col("level") + col("cosine_weight") * cosine + col("sine_weight") * sine
    residual = coalesce(
        (observed["total"] - harmonic * observed["count"])
        / (observed["count"] + HOUR_RIDGE),
        lit(0.0),
    )
    return (
        _fit_harmonics(hourly_stats)
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .select(
            "service_name",
            (lit(day).cast("timestamp_ntz") + make_dt_interval(hours="hour")).alias(
                "hour_start"
            ),
            observed["actual_cpu"].alias("actual_cpu"),
            least(greatest(harmonic + residual, lit(0.0)), lit(100.0)).alias(
                "predicted_cpu"
            ),
        )
    )


def _harmonic_terms(hour: Column) -> tuple[Column, Column]:
    angle = hour * (2 * math.pi / 24)
    return cos(angle), sin(angle)


def _fit_harmonics(hourly_stats: DataFrame) -> DataFrame:
    """Fit ``level``, ``cosine_weight`` and ``sine_weight`` per service, and collect up to 24 ``hours`` into a map."""
    count, total = col("count"), col("total")
    cosine, sine = _harmonic_terms(col("hour"))

    def mean(weighted: Column) -> Column:
        return try_divide(F.sum(weighted), F.sum(count))

    def centred_sum(term: Column, weighted: Column) -> Column:
        return F.sum(term * weighted) - F.sum(term * count) * mean(weighted)

    # Solve the normal equations for the two weights with Cramer's rule.
    cc = centred_sum(cosine, cosine * count) + HARMONIC_RIDGE
    ss = centred_sum(sine, sine * count) + HARMONIC_RIDGE
    cs = centred_sum(cosine, sine * count)
    cy = centred_sum(cosine, total)
    sy = centred_sum(sine, total)
    determinant = cc * ss - cs * cs
    cosine_weight = (cy * ss - sy * cs) / determinant
    sine_weight = (sy * cc - cy * cs) / determinant
    intercept = (
        mean(total)
        - cosine_weight * mean(cosine * count)
        - sine_weight * mean(sine * count)
    )
    coefficients = hourly_stats.groupBy("service_name").agg(
        intercept.alias("level"),
        cosine_weight.alias("cosine_weight"),
        sine_weight.alias("sine_weight"),
        map_from_entries(
            collect_list(struct("hour", struct("count", "total", "actual_cpu")))
        ).alias("hours"),
    )
    return coefficients.filter(col("level").isNotNull())
