"""Query plans that replay tables through a streaming job, with restarts, and return the stored output."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pulsekeep.functions.times import as_utc, timestamp_literal
from pulsekeep.jobs.ingest import ingest_all
from pulsekeep.jobs.storage import load_tables
from pulsekeep.operators.health import HEALTH_COLUMNS, snapshot_health
from pulsekeep.operators.monitoring import INACTIVITY_THRESHOLD
from pulsekeep.operators.rollups import WINDOW_OUTPUT_COLUMNS
from pulsekeep.plans import sql_parts as sql
from pulsekeep.plans.defaults import NOW, REFRESH_CLOCKS, create_store
from pulsekeep.schemas import EVENT_KINDS, INCIDENTS, METRICS, SERVICES, PayloadKind
from pulsekeep.sources.dataset import Dataset
from pulsekeep.sources.tables import DATE_COLUMN
from pulsekeep.streaming import alerts, health, incidents, ingest
from pulsekeep.streaming.replay import replay
from pulsekeep.streaming.schedule import Schedule


def stream_ingest_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the registration stream and return the updated service catalog."""
    dataset = Dataset(spark, data_dir)
    store = create_store(spark)
    load_tables(store, services=dataset.services)
    replay(partial(ingest.stream_ingest, store, SERVICES), dataset.payloads(SERVICES))
    return store.services.read()


STREAM_INGEST_METRICS_SQL = (
    f"SELECT seq, {sql.METRIC_VALUES} FROM {sql.accepted('metrics')}"
)
STREAM_INGEST_INCIDENTS_SQL = (
    f"SELECT seq, {sql.INCIDENT_VALUES} FROM {sql.accepted('incidents')}"
)


def stream_ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the metric payload stream and return the resulting metrics table."""
    return _stream_events(spark, data_dir, METRICS)


def stream_ingest_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the incident payload stream and return the resulting incidents table."""
    return _stream_events(spark, data_dir, INCIDENTS)


def _stream_events(spark: SparkSession, data_dir: str, kind: PayloadKind) -> DataFrame:
    store = create_store(spark)
    replay(
        partial(ingest.stream_ingest, store, kind),
        Dataset(spark, data_dir).payloads(kind),
    )
    return store.events(kind).read_with_origin().select("seq", *kind.columns)


def stream_drop_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate client retries in the metric stream and return the remaining samples."""
    store = create_store(spark)
    replay(
        partial(ingest.stream_drop_retries, store),
        Dataset(spark, data_dir).payloads(METRICS),
    )
    return store.distinct_metrics.read().select(*METRICS.columns)


STREAM_SERVICE_HEALTH_SQL = f"SELECT {sql.SUMMARY_VALUES} FROM {sql.health()}"


def stream_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest health summary published from the metric and incident streams."""
    dataset = Dataset(spark, data_dir)
    store = create_store(spark)
    replay(
        partial(health.stream_service_health, store), dataset.metrics, dataset.incidents
    )
    return store.summary.read().select(*HEALTH_COLUMNS)


def _as_of_refreshes_sql(kind: str, table: str, columns: str) -> str:
    refresh_times = ", ".join(
        f"(TIMESTAMP '{refresh_time}')" for refresh_time in REFRESH_CLOCKS
    )
    first, second, third = (
        f"TIMESTAMP '{refresh_time}'" for refresh_time in REFRESH_CLOCKS[:3]
    )
    return f"""(
        FROM (VALUES {refresh_times}) clocks(calculated_at) JOIN (
            SELECT {columns}, {first} AS stored_by FROM {table}
            UNION ALL SELECT {columns}, if(ingested_at < {second}, {second}, {third}) FROM {sql.accepted(kind)}
        ) ON stored_by <= calculated_at
    )"""


_REFRESHED_HEALTH = sql.health(
    _as_of_refreshes_sql("metrics", "service_metrics", sql.METRIC_VALUES),
    _as_of_refreshes_sql("incidents", "incidents", sql.INCIDENT_VALUES),
    "calculated_at, service_name",
)
SCHEDULED_HEALTH_REFRESH_SQL = (
    f"SELECT * EXCLUDE (metric_count) FROM {_REFRESHED_HEALTH}"
)


def scheduled_health_refresh(
    spark: SparkSession, data_dir: str, clocks: Sequence[datetime] = REFRESH_CLOCKS
) -> DataFrame:
    """Refresh service health in a preloaded store at each time in ``clocks`` (at least two) and return all snapshots.

    Payloads received before ``clocks[1]`` are ingested after the first refresh, and the rest after the second.
    """
    dataset = Dataset(spark, data_dir)
    store = create_store(spark)
    load_tables(store, metrics=dataset.metrics, incidents=dataset.incidents)
    schedule = Schedule((store.root / "restart").path, interval=None)
    is_early = col("ingested_at") < timestamp_literal(clocks[1])
    pending_batches = [("early", is_early), ("late", ~is_early)]
    for now in clocks:
        health.scheduled_health_refresh(
            store, schedule, clock=partial(as_utc, now)
        ).awaitTermination()
        if pending_batches:
            batch, batch_filter = pending_batches.pop(0)
            ingest_all(
                store,
                {
                    kind: dataset.payloads(kind).filter(batch_filter)
                    for kind in EVENT_KINDS
                },
                batch,
            )
    return snapshot_health(store.snapshots.read()).filter(
        col("service_name").isNotNull()
    )


STREAM_METRIC_WINDOWS_SQL = f"""
    SELECT environment, time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(back) AS window_start,
           count(*) AS metric_count, sum(request_count)::BIGINT AS total_requests,
           {sql.mean("error_rate")} AS avg_error_rate, max(response_time_ms) AS max_response_time_ms
    FROM (SELECT *, unnest([0, 5, 10]) AS back FROM service_metrics) JOIN services USING (service_name)
    GROUP BY environment, window_start
"""


def stream_metric_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, errors and latency per environment over 15-minute windows that slide every 5 minutes."""
    dataset = Dataset(spark, data_dir)
    store = create_store(spark)
    load_tables(store, services=dataset.services)
    replay(partial(health.stream_metric_windows, store), dataset.metrics)
    return store.metric_windows.read().select(*WINDOW_OUTPUT_COLUMNS)


STREAM_ERROR_ALERTS_SQL = """
    SELECT id AS metric_id, service_name, if(is_open, 'raised', 'cleared') AS alert_state, event_time, error_rate
    FROM (
        SELECT *, count(*) FILTER (error_rate > 5) OVER w = 3 AS is_open
        FROM service_metrics WINDOW w AS (PARTITION BY service_name ORDER BY id ROWS 2 PRECEDING)
    ) QUALIFY is_open <> lag(is_open, 1, false) OVER (PARTITION BY service_name ORDER BY id)
"""


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of raised and cleared alerts for sustained high error rates."""
    store = create_store(spark)
    replay(partial(alerts.stream_error_alerts, store), Dataset(spark, data_dir).metrics)
    return store.error_alerts.read()


STREAM_SILENT_SERVICES_SQL = f"""
    SELECT service_name, team, criticality, max(event_time) FILTER (event_time <= TIMESTAMP '{NOW}') AS last_seen_at
    FROM services LEFT JOIN service_metrics USING (service_name) GROUP BY service_name, team, criticality
    HAVING last_seen_at IS NULL OR last_seen_at < TIMESTAMP '{NOW}' - INTERVAL 6 HOUR
"""


def stream_silent_services(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    allowed_silence: timedelta = INACTIVITY_THRESHOLD,
) -> DataFrame:
    """Return registered services that have not reported metrics within the inactivity threshold."""
    dataset = Dataset(spark, data_dir)
    store = create_store(spark)
    load_tables(store, services=dataset.services)
    replay(
        partial(
            alerts.stream_silent_services,
            store,
            now=now,
            allowed_silence=allowed_silence,
        ),
        dataset.metrics,
    )
    return store.silent_services.read()


STREAM_INCIDENT_BURSTS_SQL = """
    SELECT service_name, min(event_time) AS first_at, max(event_time) AS last_at, count(*) AS incident_count,
           count(*) FILTER (NOT resolved) AS unresolved_count
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY service_name ORDER BY event_time) AS burst
        FROM (
            SELECT *, event_time > lag(event_time) OVER w + INTERVAL 30 MINUTE AS opens
            FROM incidents WINDOW w AS (PARTITION BY service_name ORDER BY event_time)
        )
    ) GROUP BY service_name, burst
"""


def stream_incident_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the incident stream into bursts per service."""
    store = create_store(spark)
    replay(
        partial(incidents.stream_incident_bursts, store),
        Dataset(spark, data_dir).incidents,
    )
    return store.incident_bursts.read().drop(DATE_COLUMN)


STREAM_INCIDENT_METRICS_SQL = f"""
    SELECT service_name, date_trunc('hour', event_time) AS hour_start, count(severity) AS incident_count,
           count(error_rate) AS metric_count, {sql.mean("error_rate")} AS avg_error_rate,
           max(response_time_ms) AS max_response_time_ms
    FROM (FROM service_metrics UNION ALL BY NAME FROM incidents) GROUP BY service_name, hour_start
    HAVING incident_count > 0
"""


def stream_incident_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each service's metrics for every hour in which it had incidents."""
    dataset = Dataset(spark, data_dir)
    store = create_store(spark)
    replay(
        partial(incidents.stream_incident_metrics, store),
        dataset.metrics,
        dataset.incidents,
    )
    return store.incident_hours.read().drop(DATE_COLUMN)
