"""Plans for incident analysis."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from pulsekeep.operators import incidents, spread, summaries
from pulsekeep.plans import sql_parts as sql
from pulsekeep.plans.defaults import FIRST_DATE, LAST_DATE
from pulsekeep.sources.dataset import Dataset

INCIDENT_RECOVERY_STATS_SQL = f"""
    SELECT service_name, incident_type, count(*) AS incident_count, count(*) FILTER (NOT resolved) AS unresolved_count,
           {sql.mean("if(resolved, duration_minutes, NULL)")} AS mean_recovery_minutes,
           (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 6e7 / nullif(count(*) - 1, 0)
               AS mean_minutes_between
    FROM incidents GROUP BY service_name, incident_type
"""


def incident_recovery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean time to recovery, mean time between incidents and unresolved count per service and type."""
    return summaries.incident_recovery_stats(Dataset(spark, data_dir).incidents)


SERVICE_AVAILABILITY_SQL = f"""
    WITH period AS (
        SELECT epoch_us(TIMESTAMP '{FIRST_DATE}') AS opens, epoch_us(TIMESTAMP '{LAST_DATE}' + INTERVAL 1 DAY) AS closes
    ), spans AS (
        SELECT DISTINCT service_name, greatest(epoch_us(event_time), opens) AS since,
               least(epoch_us(event_time) + 60000000::BIGINT * duration_minutes, closes) AS until
        FROM incidents, period WHERE since < until
    ), starts AS (
        SELECT DISTINCT service_name, since FROM spans s
        WHERE NOT EXISTS (
            FROM spans o WHERE o.service_name = s.service_name AND o.since < s.since AND o.until >= s.since
        )
    ), outages AS (
        SELECT service_name, max(until) - starts.since AS length
        FROM spans ASOF JOIN starts USING (service_name, since) GROUP BY service_name, starts.since
    )
    SELECT service_name, count(length) AS outage_count, coalesce(sum(length), 0)::BIGINT AS downtime_micros,
           coalesce(max(length), 0) AS longest_outage_micros,
           ((SELECT closes - opens FROM period) - downtime_micros)
               / (SELECT closes - opens FROM period) AS availability
    FROM (SELECT service_name FROM services UNION SELECT service_name FROM incidents)
    LEFT JOIN outages USING (service_name)
    GROUP BY service_name
"""


def service_availability(
    spark: SparkSession,
    data_dir: str,
    first_date: date = FIRST_DATE,
    last_date: date = LAST_DATE,
) -> DataFrame:
    """Compute each service's downtime and availability over an inclusive range of UTC dates."""
    data = Dataset(spark, data_dir)
    return incidents.service_availability(
        data.services, data.incidents, first_date, last_date + timedelta(days=1)
    )


INCIDENT_METRIC_CONTEXT_SQL = """
    SELECT i.id AS incident_id, i.service_name, i.event_time, m.id AS metric_id, m.event_time AS sampled_at,
           cpu_usage, memory_usage, response_time_ms, error_rate
    FROM incidents i ASOF LEFT JOIN (
        FROM service_metrics QUALIFY id = max(id) OVER (PARTITION BY service_name, event_time)
    ) m ON m.service_name = i.service_name AND m.event_time <= i.event_time
"""


def incident_metric_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incident to its service's latest metric sample as of the incident's start time."""
    data = Dataset(spark, data_dir)
    return incidents.incident_metric_context(data.incidents, data.metrics)


INCIDENT_IMPACT_SQL = f"""
    SELECT incident_id, service_name, count(*) FILTER (during) AS during_count,
           coalesce(sum(request_count) FILTER (during), 0)::BIGINT AS during_requests,
           {sql.mean("if(during, error_rate, NULL)")} AS during_error_rate,
           count(*) FILTER (NOT during) AS before_count,
           {sql.mean("if(during, NULL, error_rate)")} AS before_error_rate
    FROM (
        SELECT i.id AS incident_id, i.service_name, m.event_time >= i.event_time AS during, request_count, error_rate
        FROM incidents i LEFT JOIN service_metrics m ON m.service_name = i.service_name
            AND m.event_time >= i.event_time - INTERVAL 60 MINUTE
            AND m.event_time < i.event_time + to_minutes(duration_minutes)
    ) GROUP BY incident_id, service_name
"""


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request count and error rate during each incident, with the preceding hour's error rate."""
    data = Dataset(spark, data_dir)
    return incidents.incident_impact(data.incidents, data.metrics)


PEAK_CONCURRENT_INCIDENTS_SQL = """
    SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS started_count, max(running) AS peak_count,
           first(event_time ORDER BY running DESC, event_time) AS peak_at
    FROM (
        SELECT s.event_time, count(*) AS running
        FROM incidents s JOIN incidents o
            ON o.event_time <= s.event_time AND s.event_time < o.event_time + to_minutes(o.duration_minutes)
        WHERE s.duration_minutes > 0 GROUP BY s.id, s.event_time
    ) GROUP BY hour_start
"""


def peak_concurrent_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent incidents per hour across all services."""
    return incidents.peak_concurrent_incidents(Dataset(spark, data_dir).incidents)


def outage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group related incidents across each team's services into outages."""
    data = Dataset(spark, data_dir)
    return spread.outage_groups(data.incidents, data.services)


def failure_source_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank services by how often their incidents are followed by other incidents in the same team."""
    data = Dataset(spark, data_dir)
    return spread.failure_source_ranking(data.incidents, data.services)
