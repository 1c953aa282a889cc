"""Query plans for detecting high latency, sustained errors and gaps in metric reporting."""

from pyspark.sql import DataFrame, SparkSession

from pulsekeep.jobs.curated import (
    estimate_latency_percentiles,
    publish_latency_sketches,
)
from pulsekeep.operators import latency, monitoring
from pulsekeep.plans.defaults import create_store
from pulsekeep.sources.dataset import Dataset

LATENCY_PERCENTILES_SQL = """
    SELECT service_name, event_date, len(ms) AS metric_count, ms[(50 * len(ms) + 99) // 100] AS p50_ms,
           ms[(95 * len(ms) + 99) // 100] AS p95_ms, ms[(99 * len(ms) + 99) // 100] AS p99_ms, ms[-1] AS max_ms
    FROM (
        SELECT service_name, event_time::DATE AS event_date, list(response_time_ms ORDER BY response_time_ms) AS ms
        FROM service_metrics GROUP BY ALL
    )
"""


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail latency percentiles per service and day."""
    return latency.latency_percentiles(Dataset(spark, data_dir).metrics)


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a latency sketch per service and day, then use them to estimate percentiles across all days."""
    store = create_store(spark)
    publish_latency_sketches(store, Dataset(spark, data_dir).metrics)
    return estimate_latency_percentiles(store)


LATENCY_ANOMALIES_SQL = """
    SELECT id, service_name, event_time, response_time_ms, total / 30 AS baseline_mean,
           sqrt((30 * squares - total * total) / 870) AS baseline_stddev
    FROM (
        SELECT *, count(*) OVER w AS n, sum(response_time_ms) OVER w AS total,
               30::HUGEINT * response_time_ms - total AS excess,
               sum(response_time_ms::HUGEINT * response_time_ms) OVER w AS squares
        FROM service_metrics
        WINDOW w AS (PARTITION BY service_name ORDER BY event_time, id ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
    ) WHERE n = 30 AND excess > 0 AND 29 * excess * excess > 270 * (30 * squares - total * total)
"""


def latency_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples whose response time is far above the service's rolling baseline."""
    return latency.latency_anomalies(Dataset(spark, data_dir).metrics)


LATENCY_CPU_FIT_SQL = """
    SELECT service_name, count(*) AS metric_count,
           CASE WHEN count(DISTINCT cpu_usage) > 1 THEN regr_slope(response_time_ms, cpu_usage) END AS slope,
           avg(response_time_ms) - slope * avg(cpu_usage::DOUBLE) AS intercept,
           CASE WHEN slope IS NOT NULL AND count(DISTINCT response_time_ms) > 1
                THEN regr_r2(response_time_ms, cpu_usage) END AS r_squared
    FROM service_metrics GROUP BY service_name
"""


def latency_cpu_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of response time on CPU usage for each service."""
    return latency.latency_cpu_fit(Dataset(spark, data_dir).metrics)


REPORTING_GAPS_SQL = """
    WITH steps AS (
        SELECT service_name, lag(event_time) OVER (PARTITION BY service_name ORDER BY event_time) AS gap_start,
               event_time AS gap_end, epoch_us(gap_end) - epoch_us(gap_start) AS gap_micros
        FROM (SELECT DISTINCT service_name, event_time FROM service_metrics) QUALIFY gap_start IS NOT NULL
    )
    FROM steps JOIN (
        SELECT service_name, list(gap_micros ORDER BY gap_micros)[(count(*) + 1) // 2] AS usual_micros
        FROM steps GROUP BY service_name
    ) USING (service_name)
    WHERE gap_micros > 3 * usual_micros AND gap_micros > 240000000
"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each service's metrics relative to its median reporting interval."""
    return monitoring.reporting_gaps(Dataset(spark, data_dir).metrics)


ERROR_RATE_EPISODES_SQL = """
    WITH placed AS (
        SELECT *, row_number() OVER (PARTITION BY service_name ORDER BY event_time, id) AS place FROM service_metrics
    ), high AS (
        SELECT *, place - row_number() OVER (PARTITION BY service_name ORDER BY place) AS run FROM placed
        WHERE error_rate > 5
    ), episodes AS (
        SELECT service_name, arg_min(id, place) AS first_id, min(event_time) AS started_at, max(event_time) AS ended_at,
               count(*) AS metric_count, max(error_rate) AS peak_error_rate
        FROM high GROUP BY service_name, run HAVING count(*) >= 3
    )
    SELECT *, EXISTS (
        FROM incidents i WHERE i.service_name = e.service_name AND i.event_time <= e.ended_at
            AND i.event_time + to_minutes(i.duration_minutes) >= e.started_at
    ) AS reported
    FROM episodes e
"""


def error_rate_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of sustained high error rate and flag those that overlap a reported incident."""
    dataset = Dataset(spark, data_dir)
    return monitoring.error_rate_episodes(dataset.metrics, dataset.incidents)
