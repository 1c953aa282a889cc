"""Plans for the service catalog."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pulsekeep.jobs.curated import update_change_history
from pulsekeep.operators import catalog
from pulsekeep.operators.batches import arrival_batches
from pulsekeep.operators.validation import accepted_payloads
from pulsekeep.plans import sql_parts as sql
from pulsekeep.plans.defaults import create_store
from pulsekeep.runtime import run_concurrently, materialize
from pulsekeep.schemas import INCIDENTS, SERVICES
from pulsekeep.sources.dataset import Dataset

LIST_SERVICES_SQL = "SELECT * FROM services ORDER BY service_name"


def list_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service catalog ordered by service name."""
    return catalog.list_services(Dataset(spark, data_dir).services)


LATEST_SERVICE_STATUS_SQL = """
    SELECT service_name, team, newest.id AS metric_id, event_time, cpu_usage, response_time_ms, error_rate,
           coalesce(unresolved_count, 0) AS unresolved_count, oldest_unresolved_at
    FROM services
    LEFT JOIN (
        FROM service_metrics QUALIFY row_number() OVER (PARTITION BY service_name ORDER BY event_time DESC, id DESC) = 1
    ) newest USING (service_name)
    LEFT JOIN (
        SELECT service_name, count(*) AS unresolved_count, min(event_time) AS oldest_unresolved_at
        FROM incidents WHERE NOT resolved GROUP BY service_name
    ) USING (service_name)
"""


def latest_service_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered service with its latest metric sample and unresolved incident count."""
    data = Dataset(spark, data_dir)
    return catalog.latest_service_status(data.services, data.metrics, data.incidents)


CATALOG_COVERAGE_SQL = """
    SELECT service_name, count(team) > 0 AS registered, max(team) AS team, count(cpu_usage) AS metric_count,
           count(severity) AS incident_count,
           CASE WHEN metric_count > 0 THEN 'scored' WHEN incident_count > 0 THEN 'incidents_only'
               ELSE 'silent' END AS status
    FROM (FROM services UNION ALL BY NAME FROM service_metrics UNION ALL BY NAME FROM incidents) GROUP BY service_name
"""


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag services that send events without being registered or are missing from the health summary."""
    data = Dataset(spark, data_dir)
    return catalog.catalog_coverage(data.services, data.metrics, data.incidents)


SERVICE_CHANGE_HISTORY_SQL = f"""
    WITH entries AS (
        SELECT service_name, NULL AS seq, team, environment, criticality, created_at AS valid_from FROM services
        UNION ALL SELECT service_name, seq, team, environment, criticality, ingested_at FROM {sql.accepted("services")}
    ), changes AS (
        FROM entries QUALIFY [team, environment, criticality] IS DISTINCT FROM
            lag([team, environment, criticality]) OVER (PARTITION BY service_name ORDER BY seq NULLS FIRST)
    )
    SELECT service_name, (row_number() OVER w)::INT AS version_no, team, environment, criticality, valid_from,
           lead(valid_from) OVER w AS valid_to, lead(team) OVER w IS NULL AS is_current
    FROM changes WINDOW w AS (PARTITION BY service_name ORDER BY seq NULLS FIRST)
"""


def service_change_history(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Incrementally build the SCD Type 2 history of team, environment and criticality, and read it back."""
    data = Dataset(spark, data_dir)
    store = create_store(spark)
    for batch_index, payloads in enumerate(
        arrival_batches(data.payloads(SERVICES), runs)
    ):
        update_change_history(
            store,
            data.services,
            accepted_payloads(payloads, SERVICES),
            f"arrivals-{batch_index}",
        )
    return store.change_history.read()


INCIDENT_OWNER_AT_TIME_SQL = f"""
    SELECT i.seq, i.service_name, i.event_time, coalesce(arg_max(r.team, r.seq), max(s.team)) AS team,
           coalesce(arg_max(r.criticality, r.seq), max(s.criticality)) AS criticality, max(r.seq) AS registration_seq
    FROM {sql.accepted("incidents")} i
    LEFT JOIN {sql.accepted("services")} r ON r.service_name = i.service_name AND r.ingested_at <= i.event_time
    LEFT JOIN services s ON s.service_name = i.service_name
    GROUP BY i.seq, i.service_name, i.event_time
"""


def incident_owner_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incoming incident to the team that owned its service as of the incident's start time."""
    data = Dataset(spark, data_dir)
    tasks = [
        partial(materialize, accepted_payloads(data.payloads(kind), kind))
        for kind in (INCIDENTS, SERVICES)
    ]
    incidents, registrations = run_concurrently(spark, *tasks)
    return catalog.incident_owners(incidents, registrations, data.services)
