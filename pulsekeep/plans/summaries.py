"""Query plans for the summaries, the dashboard and the hourly rollup."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from pulsekeep.jobs import curated, dashboard
from pulsekeep.operators import sketches, summaries
from pulsekeep.operators.rollups import HOURLY_OUTPUT_COLUMNS
from pulsekeep.operators.validation import accepted_payloads
from pulsekeep.plans import sql_parts as sql
from pulsekeep.plans.defaults import BATCH, create_store
from pulsekeep.schemas import METRICS
from pulsekeep.sources.dataset import Dataset

METRICS_SUMMARY_SQL = f"""
    SELECT service_name, {sql.MEANS}, sum(request_count)::BIGINT AS total_requests, count(*) AS metric_count
    FROM service_metrics GROUP BY service_name ORDER BY avg_error_rate DESC, service_name
"""


def metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize CPU, memory, response time, errors and traffic per service, highest error rate first."""
    return summaries.metrics_summary(Dataset(spark, data_dir).metrics)


INCIDENTS_SUMMARY_SQL = f"""
    SELECT service_name, severity, count(*) AS incident_count, {sql.mean("duration_minutes")} AS avg_duration_minutes
    FROM incidents GROUP BY service_name, severity ORDER BY incident_count DESC, service_name, severity
"""


def incidents_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incident count and mean duration per service and severity, most frequent first."""
    return summaries.incidents_summary(Dataset(spark, data_dir).incidents)


METRIC_COUNTS_BY_SERVICE_SQL = """
    SELECT service_name, count(*) AS metric_count FROM service_metrics GROUP BY service_name ORDER BY service_name
"""


def metric_counts_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count metric samples per service."""
    return summaries.metric_counts_by_service(Dataset(spark, data_dir).metrics)


INCIDENT_COUNTS_BY_SERVICE_SQL = "SELECT service_name, count(*) AS incident_count FROM incidents GROUP BY service_name"


def incident_counts_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per service."""
    return summaries.incident_counts_by_service(Dataset(spark, data_dir).incidents)


INCIDENT_COUNTS_BY_SERVICE_SEVERITY_SQL = """
    SELECT service_name, severity, count(*) AS incident_count
    FROM incidents GROUP BY service_name, severity ORDER BY service_name, severity
"""


def incident_counts_by_service_severity(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Count incidents per service and severity."""
    return summaries.incident_counts_by_service_severity(
        Dataset(spark, data_dir).incidents
    )


INCIDENTS_BY_SEVERITY_SQL = (
    "SELECT severity, count(*) AS incident_count FROM incidents GROUP BY severity"
)


def incidents_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per severity."""
    return summaries.incidents_by_severity(Dataset(spark, data_dir).incidents)


AVG_RESPONSE_TIME_BY_SERVICE_SQL = f"""
    SELECT service_name, {sql.mean("response_time_ms")} AS avg_response_time_ms FROM service_metrics
    GROUP BY service_name
"""


def avg_response_time_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean response time per service."""
    return summaries.avg_response_time_by_service(Dataset(spark, data_dir).metrics)


AVG_ERROR_RATE_BY_SERVICE_SQL = f"""
    SELECT service_name, {sql.mean("error_rate")} AS avg_error_rate FROM service_metrics GROUP BY service_name
"""


def avg_error_rate_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean error rate per service."""
    return summaries.avg_error_rate_by_service(Dataset(spark, data_dir).metrics)


REFRESH_DASHBOARD_SQL = f"""
    SELECT chart, label, chart_value::DECIMAL(22, 2) AS chart_value FROM (
        SELECT 'metric_counts_by_service', * FROM ({METRIC_COUNTS_BY_SERVICE_SQL})
        UNION ALL SELECT 'avg_response_time_by_service', * FROM ({AVG_RESPONSE_TIME_BY_SERVICE_SQL})
        UNION ALL SELECT 'avg_error_rate_by_service', * FROM ({AVG_ERROR_RATE_BY_SERVICE_SQL})
        UNION ALL SELECT 'incidents_by_severity', * FROM ({INCIDENTS_BY_SEVERITY_SQL})
        UNION ALL SELECT 'health_score_by_service', service_name, health_score FROM {sql.health()}
        UNION ALL SELECT 'service_health', service_name, total_requests FROM {sql.health()}
    ) points(chart, label, chart_value)
"""


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six dashboard datasets together and read back their data points."""
    dataset = Dataset(spark, data_dir)
    store = create_store(spark)
    dashboard.refresh_dashboard(store, dataset.metrics, dataset.incidents)
    return dashboard.dashboard_points(store)


def _hourly_sql(samples: str) -> str:
    return f"""
        SELECT service_name, date_trunc('hour', event_time) AS hour_start, count(*) AS metric_count,
               sum(request_count)::BIGINT AS total_requests, {sql.MEANS}, max(response_time_ms) AS max_response_time_ms
        FROM {samples} GROUP BY service_name, hour_start
    """


HOURLY_METRIC_ROLLUP_SQL = _hourly_sql("service_metrics")


def hourly_metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the metrics aggregated by service and hour, and read them back."""
    store = create_store(spark)
    curated.publish_hourly_rollup(store, Dataset(spark, data_dir).metrics)
    return store.hourly_rollup.read().select(*HOURLY_OUTPUT_COLUMNS)


MERGE_LATE_METRICS_SQL = f"""
    SELECT merged.*, merged.metric_count - coalesce(stored.metric_count, 0) AS added_count,
           if(stored.metric_count IS NULL, 'inserted', 'updated') AS outcome
    FROM ({_hourly_sql(sql.ALL_METRICS)}) merged
    LEFT JOIN ({HOURLY_METRIC_ROLLUP_SQL}) stored USING (service_name, hour_start)
    WHERE added_count > 0
"""


def merge_late_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving metric payloads into the published hourly rollup and return the upserted rows."""
    dataset = Dataset(spark, data_dir)
    store = create_store(spark)
    curated.publish_hourly_rollup(store, dataset.metrics)
    return curated.merge_late_metrics(
        store, accepted_payloads(dataset.payloads(METRICS), METRICS), BATCH
    )


ERROR_BUDGET_BY_SERVICE_SQL = """
    SELECT service_name, sum(request_count)::BIGINT AS total_requests,
           (sum(request_count * error_rate) * 0.01)::DECIMAL(24, 4) AS failed_requests,
           failed_requests::DOUBLE / nullif(total_requests, 0) * 100 AS weighted_error_rate,
           failed_requests::DOUBLE / nullif(total_requests, 0) / 0.005 AS budget_used,
           200 * failed_requests > total_requests AS over_budget
    FROM service_metrics GROUP BY service_name
"""


def error_budget_by_service(
    spark: SparkSession, data_dir: str, objective: Decimal = summaries.DEFAULT_OBJECTIVE
) -> DataFrame:
    """Compute each service's traffic-weighted error rate and the fraction of its error budget consumed."""
    return summaries.error_budget_by_service(
        Dataset(spark, data_dir).metrics, objective
    )


def approx_active_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct services reporting per hour and per day."""
    return sketches.active_services(Dataset(spark, data_dir).metrics)


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters: services that send a disproportionate share of metric samples."""
    return sketches.heavy_senders(Dataset(spark, data_dir).metrics)
