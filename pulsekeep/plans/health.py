"""Plans that compute, publish and break down service health scores."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pulsekeep.jobs import health as jobs
from pulsekeep.jobs.curated import publish_daily_health
from pulsekeep.operators import health
from pulsekeep.operators.batches import arrival_batches
from pulsekeep.operators.validation import accepted_payloads
from pulsekeep.plans import sql_parts as sql
from pulsekeep.plans.defaults import (
    FIRST_DATE,
    LAST_DATE,
    NEXT_REFRESH,
    NOW,
    create_store,
)
from pulsekeep.schemas import INCIDENTS, METRICS
from pulsekeep.sources.dataset import Dataset

SERVICE_HEALTH_SQL = f"SELECT * EXCLUDE (metric_count) FROM {sql.health()} ORDER BY health_score, service_name"


def service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the health score of each service that has metrics, lowest score first."""
    data = Dataset(spark, data_dir)
    metrics, expired = data.sample_history
    return health.service_health(metrics, data.incidents, expired)


def run_health_job(
    spark: SparkSession, data_dir: str, clocks: Sequence[datetime] = (NOW, NEXT_REFRESH)
) -> DataFrame:
    """Run the health job for each timestamp in ``clocks`` and return the final summary table."""
    data = Dataset(spark, data_dir)
    store = create_store(spark)
    for now in clocks:
        jobs.run_health_job(store, data.metrics, data.incidents, now)
    return store.summary.read()


HEALTH_REPORT_SQL = f"""
    SELECT service_name, avg_error_rate, incident_count, health_score, TIMESTAMP '{NOW}' AS calculated_at
    FROM (SELECT {sql.SUMMARY_VALUES} FROM {sql.health()}) ORDER BY health_score, service_name
"""


def health_report(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Write the summary table and build the operations report from it, lowest score first."""
    store = create_store(spark)
    jobs.replace_health_summary(store, _compute_health_scores(spark, data_dir), now)
    return health.health_report(store.summary.read())


EXPORT_HEALTH_SNAPSHOT_SQL = f"""
    SELECT 'service_health_summary/{NEXT_REFRESH:%Y/%m/%d/%Y%m%dT%H%M%SZ}.json' AS object_key,
           'service_health_summary' AS dataset, '{NEXT_REFRESH.isoformat()}+00:00' AS calculated_at,
           (row_number() OVER (ORDER BY health_score, service_name))::INT AS record_no, service_name,
           COLUMNS('^avg_')::DOUBLE, total_requests, incident_count, health_score::DOUBLE AS health_score
    FROM {sql.health()}
"""


def export_health_snapshot(
    spark: SparkSession, data_dir: str, now: datetime = NEXT_REFRESH
) -> DataFrame:
    """Export the health scores as a JSON snapshot and read its records back."""
    store = create_store(spark)
    jobs.export_health_snapshot(store, _compute_health_scores(spark, data_dir), now)
    return store.snapshots.read().filter(col("record_no").isNotNull())


HEALTH_SCORE_BY_SERVICE_SQL = f"SELECT service_name, health_score::DECIMAL(10, 2) AS health_score FROM {sql.health()}"


def health_score_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's health score, cast to match the summary table schema."""
    return health.health_score_by_service(
        health.cast_to_summary_schema(_compute_health_scores(spark, data_dir))
    )


HEALTH_SCORE_BREAKDOWN_SQL = f"""
    SELECT service_name, (5 * avg_error_rate)::DECIMAL(16, 4) AS error_penalty,
           (0.05 * avg_response_time_ms)::DECIMAL(16, 4) AS latency_penalty,
           (0.1 * avg_cpu_usage)::DECIMAL(16, 4) AS cpu_penalty,
           (0.5 * incident_count)::DECIMAL(16, 4) AS incident_penalty,
           health_score,
           CASE greatest(error_penalty, latency_penalty, cpu_penalty, incident_penalty)
               WHEN 0 THEN NULL WHEN error_penalty THEN 'error' WHEN latency_penalty THEN 'latency'
               WHEN cpu_penalty THEN 'cpu' ELSE 'incident' END AS main_cause
    FROM {sql.health()}
"""


def health_score_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break each health score down into its four penalties and identify the largest."""
    return health.health_score_breakdown(_compute_health_scores(spark, data_dir))


HEALTH_BY_CATALOG_GROUP_SQL = f"""
    WITH scored AS (SELECT * FROM {sql.health()} LEFT JOIN services USING (service_name))
    SELECT grouped_by, label, count(*) AS service_count, {sql.mean("health_score")} AS avg_health_score,
           min(health_score) AS min_health_score, sum(total_requests)::BIGINT AS total_requests,
           sum(incident_count)::BIGINT AS incident_count
    FROM (
        SELECT 'all' AS grouped_by, '' AS label, * FROM scored
        UNION ALL SELECT 'unregistered', '', * FROM scored WHERE id IS NULL
        UNION ALL SELECT 'team', team, * FROM scored WHERE id IS NOT NULL
        UNION ALL SELECT 'environment', environment, * FROM scored WHERE id IS NOT NULL
        UNION ALL SELECT 'criticality', criticality, * FROM scored WHERE id IS NOT NULL
    ) GROUP BY grouped_by, label
"""


def health_by_catalog_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate health scores by team, by environment, by criticality and across all services."""
    return health.health_by_catalog_group(
        _compute_health_scores(spark, data_dir), Dataset(spark, data_dir).services
    )


WORST_SERVICES_PER_TEAM_SQL = f"""
    SELECT team, (row_number() OVER (PARTITION BY team ORDER BY health_score, service_name))::INT AS place,
           service_name, criticality, health_score
    FROM {sql.health()} JOIN services USING (service_name) QUALIFY place <= 3
"""


def worst_services_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three lowest-scoring services for each team."""
    return health.worst_services_per_team(
        _compute_health_scores(spark, data_dir), Dataset(spark, data_dir).services
    )


INCREMENTAL_SERVICE_HEALTH_SQL = f"""
    SELECT service_name, now.metric_count, now.incident_count, before.health_score AS previous_score, now.health_score
    FROM {sql.health(sql.ALL_METRICS, sql.ALL_INCIDENTS)} now LEFT JOIN {sql.health()} before USING (service_name)
"""


def incremental_service_health(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Score the existing tables, apply the payloads in batches, and return the initial and final scores."""
    data = Dataset(spark, data_dir)
    store = create_store(spark)
    scores = jobs.add_to_health_totals(store, data.metrics, data.incidents, "history")
    previous_scores = scores.select(
        "service_name", col("health_score").alias("previous_score")
    )
    batches = zip(
        arrival_batches(data.payloads(METRICS), runs),
        arrival_batches(data.payloads(INCIDENTS), runs),
    )
    for batch_index, (metrics, incidents) in enumerate(batches):
        events = accepted_payloads(metrics, METRICS), accepted_payloads(
            incidents, INCIDENTS
        )
        scores = jobs.add_to_health_totals(store, *events, f"arrivals-{batch_index}")
    return scores.join(previous_scores, "service_name", "left").select(
        "service_name",
        "metric_count",
        "incident_count",
        "previous_score",
        "health_score",
    )


def _as_of_dates_sql(table: str) -> str:
    return f"""(
        SELECT day::DATE AS as_of_date, {table}.*
        FROM generate_series(DATE '{FIRST_DATE}', DATE '{LAST_DATE}', INTERVAL 1 DAY) days(day)
        JOIN {table} ON event_time < day + INTERVAL 1 DAY
    )"""


BACKFILL_HEALTH_SNAPSHOTS_SQL = f"""
    SELECT as_of_date, service_name, metric_count, incident_count, health_score
    FROM {sql.health(*map(_as_of_dates_sql, ("service_metrics", "incidents")), "as_of_date, service_name")}
"""


def backfill_health_snapshots(
    spark: SparkSession,
    data_dir: str,
    first_date: date = FIRST_DATE,
    last_date: date = LAST_DATE,
) -> DataFrame:
    """Backfill end-of-day snapshots for a date range and return their counts and scores."""
    data = Dataset(spark, data_dir)
    snapshots = jobs.backfill_health_snapshots(
        create_store(spark), data.metrics, data.incidents, first_date, last_date
    )
    return snapshots.select(
        "as_of_date", "service_name", "metric_count", "incident_count", "health_score"
    )


def _with_event_date_sql(table: str) -> str:
    return f"(SELECT event_time::DATE AS event_date, * FROM {table})"


DAILY_SERVICE_HEALTH_SQL = f"""
    SELECT * EXCLUDE (metric_count)
    FROM {sql.health(_with_event_date_sql("service_metrics"), _with_event_date_sql("incidents"), "event_date, service_name")}
"""


def daily_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily (non-cumulative) health scores for each service and read them back."""
    data = Dataset(spark, data_dir)
    store = create_store(spark)
    publish_daily_health(store, data.metrics, data.incidents)
    return store.daily_health.read()


def _compute_health_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    metrics, expired = data.sample_history
    return health.health_by_service(metrics, data.incidents, expired)
