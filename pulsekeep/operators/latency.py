"""Response time analysis: exact percentiles, outliers and regression on CPU usage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    regr_intercept,
    regr_r2,
    regr_slope,
    sqrt,
    when,
)

from pulsekeep.operators.ordered import with_trailing_sums

PERCENTILES = (50, 95, 99)


def latency_percentiles(metrics: DataFrame) -> DataFrame:
    """Compute nearest-rank percentiles and the maximum response time per service and day.

    Samples are pre-aggregated into a millisecond histogram, so each window partition holds only a
    day's distinct response times, regardless of how many samples the service sent.
    """
    group_keys = ["service_name", "event_date"]
    with_date = metrics.withColumn("event_date", col("event_time").cast("date"))
    histogram = with_date.groupBy(*group_keys, "response_time_ms").count()
    window = Window.partitionBy(*group_keys).orderBy("response_time_ms")
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum("count").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "total": F.sum("count").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    percentiles = [
        F.min(
            when(col("reached") * 100 >= col("total") * p, col("response_time_ms"))
        ).alias(f"p{p}_ms")
        for p in PERCENTILES
    ]
    return cumulative_counts.groupBy(*group_keys).agg(
        F.sum("count").alias("metric_count"),
        *percentiles,
        F.max("response_time_ms").alias("max_ms"),
    )


def latency_anomalies(
    metrics: DataFrame, baseline: int = 30, z_threshold: int = 3
) -> DataFrame:
    """Return samples whose latency is more than ``z_threshold`` standard deviations above the rolling mean.

    The mean and standard deviation cover the previous ``baseline`` samples. The comparison is squared
    and cross-multiplied so that it uses exact integer arithmetic.
    """
    if baseline < 2:
        raise ValueError(
            "a standard deviation needs a baseline of at least two samples"
        )
    latency = col("response_time_ms").cast("bigint")
    with_sums = with_trailing_sums(
        metrics.select("id", "service_name", "event_time", "response_time_ms"),
        ["service_name"],
        ["event_time", "id"],
        baseline,
        total=latency,
        squares=(latency * latency).cast("decimal(19,0)"),
    )
    total = col("total").cast("decimal(16,0)")
    scaled_deviation = latency * baseline - col("total")
    scaled_variance = col("squares") * baseline - total * total
    decimal_deviation = scaled_deviation.cast("decimal(16,0)")
    is_outlier = decimal_deviation * decimal_deviation * (
        baseline - 1
    ) > scaled_variance * (z_threshold**2 * baseline)
    return with_sums.filter((scaled_deviation > 0) & is_outlier).select(
        "id",
        "service_name",
        "event_time",
        "response_time_ms",
        (col("total") / baseline).alias("baseline_mean"),
        sqrt(scaled_variance.cast("double") / (baseline * (baseline - 1))).alias(
            "baseline_stddev"
        ),
    )


def latency_cpu_fit(metrics: DataFrame) -> DataFrame:
    """Fit a least-squares regression of response time on CPU usage per service; null if CPU usage is constant."""
    cpu = col("cpu_usage").cast("double")
    latency = col("response_time_ms").cast("double")
    cpu_varies = F.min(cpu) < F.max(cpu)
    latency_varies = F.min(latency) < F.max(latency)
    slope = when(latency_varies, regr_slope(latency, cpu)).otherwise(0.0)
    intercept = when(latency_varies, regr_intercept(latency, cpu)).otherwise(
        F.min(latency)
    )
    return metrics.groupBy("service_name").agg(
        count("*").alias("metric_count"),
        when(cpu_varies, slope).alias("slope"),
        when(cpu_varies, intercept).alias("intercept"),
        when(cpu_varies & latency_varies, regr_r2(latency, cpu)).alias("r_squared"),
    )
