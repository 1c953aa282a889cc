"""Plans that validate and ingest logged request payloads."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from pulsekeep.jobs import health, ingest, recovery
from pulsekeep.jobs.storage import load_tables
from pulsekeep.operators.health import HEALTH_COLUMNS
from pulsekeep.operators.validation import format_errors
from pulsekeep.plans import sql_parts as sql
from pulsekeep.plans.defaults import BATCH, NOW, create_store
from pulsekeep.runtime import run_concurrently, new_work_folder
from pulsekeep.schemas import INCIDENTS, KINDS, METRICS, SERVICES, PayloadKind
from pulsekeep.sources.dataset import Dataset
from pulsekeep.sources.files import Folder


def _validation_results_sql(kind: str, extra_columns: str = "") -> str:
    return f"""
        SELECT seq, outcome IN ('accepted', 'unfit') AS is_valid,
               if(outcome = 'malformed', 'body:malformed', model_errors) AS errors, {extra_columns}
        FROM {sql.validated(kind)}
    """


VALIDATE_SERVICES_SQL = _validation_results_sql(
    "services",
    ", ".join(
        f"if(is_valid, {name}, NULL) AS {name}"
        for name in sql.PAYLOAD_FIELDS["services"]
    ),
)
VALIDATE_METRICS_SQL = _validation_results_sql("metrics")
VALIDATE_INCIDENTS_SQL = _validation_results_sql("incidents")


def validate_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registration with its validation errors, or with its parsed fields if it is valid."""
    return _validate(spark, data_dir, SERVICES).select(
        "seq", "is_valid", "errors", *SERVICES.columns
    )


def validate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and errors for each metric payload."""
    return _validate(spark, data_dir, METRICS).select("seq", "is_valid", "errors")


def validate_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and errors for each incident payload."""
    return _validate(spark, data_dir, INCIDENTS).select("seq", "is_valid", "errors")


def _validate(spark: SparkSession, data_dir: str, kind: PayloadKind) -> DataFrame:
    output = Folder(spark, new_work_folder(spark, "validation"))
    return _union_valid_and_rejected(
        ingest.validate(Dataset(spark, data_dir).payloads(kind), kind, output),
        "is_valid",
    )


def _union_valid_and_rejected(split: ingest.Split, flag_col: str) -> DataFrame:
    valid = split.passed.withColumn(flag_col, lit(True))
    rejected = split.refused.withColumn(flag_col, lit(False))
    return valid.unionByName(rejected).withColumn("errors", format_errors())


_CONVERTED = ("event_time", "cpu_usage", "memory_usage", "error_rate")

CONFORM_TO_TABLE_SQL = f"""
    SELECT kind, seq, outcome = 'accepted' AS fits, table_errors AS errors,
           {", ".join(f"if(fits, {name}, NULL) AS {name}" for name in _CONVERTED)}
    FROM {sql.ALL_VALIDATED} WHERE outcome IN ('accepted', 'unfit')
"""


def conform_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid payload with its table constraint violations, or its converted timestamp and percentages."""

    def conform_payloads(kind: PayloadKind) -> DataFrame:
        output = Folder(spark, new_work_folder(spark, "conformance"))
        split = ingest.conform_to_table(
            Dataset(spark, data_dir).payloads(kind), kind, output
        )
        return _union_valid_and_rejected(split, "fits").withColumn(
            "kind", lit(kind.name)
        )

    results = run_concurrently(
        spark, *[partial(conform_payloads, kind) for kind in KINDS]
    )
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), results)
    converted_columns = [
        when(col("fits"), col(name)).alias(name) for name in _CONVERTED
    ]
    return combined.select("kind", "seq", "fits", "errors", *converted_columns)


INGEST_SERVICES_SQL = f"SELECT * FROM {sql.UPDATED_CATALOG}"


def ingest_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all registrations and return the updated service catalog."""
    data = Dataset(spark, data_dir)
    store = create_store(spark)
    load_tables(store, services=data.services)
    ingest.ingest_services(store, data.payloads(SERVICES), BATCH)
    return store.services.read()


REGISTRATION_RECEIPTS_SQL = f"""
    SELECT seq, coalesce(status, 'rejected') AS status, id, service_name, team, environment, criticality, created_at
    FROM (SELECT seq FROM service_payloads) LEFT JOIN (
        SELECT seq, id, service_name, team, environment, criticality, created_at,
               if(seq = min(seq) OVER (PARTITION BY service_name) AND id NOT IN (SELECT id FROM services),
                  'created', 'updated') AS status
        FROM {sql.accepted("services")}
        JOIN (SELECT id, service_name, created_at FROM {sql.UPDATED_CATALOG}) USING (service_name)
    ) USING (seq)
"""


def registration_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all registrations and return a receipt for each, with the catalog row right after that upsert."""
    data = Dataset(spark, data_dir)
    store = create_store(spark)
    load_tables(store, services=data.services)
    ingest.ingest_services(store, data.payloads(SERVICES), BATCH)
    return ingest.read_receipts(store, SERVICES, BATCH)


def _recovery_sql(kind: str) -> str:
    unwrapped_sql = rf"""(
        SELECT seq, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*"') THEN try(body ->> '$')
                         ELSE regexp_extract(body, '(?s)^\s*\[(.*)\]\s*$', 1) END AS body
        FROM {sql.PAYLOAD_LOGS[kind]}
    )"""
    return f"""
        SELECT '{kind}' AS kind, seq, if(service_name IS NULL, 'rejected', 'recovered') AS status, service_name,
               {"NULL::TIMESTAMP" if kind == "services" else "event_time"} AS event_time
        FROM (SELECT seq FROM {sql.validated(kind)} WHERE outcome <> 'accepted')
        LEFT JOIN {sql.accepted(kind, unwrapped_sql)} USING (seq)
    """


REPROCESS_QUARANTINE_SQL = sql.union_all_kinds(_recovery_sql)


def reprocess_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all payloads, unwrap and retry the quarantined ones, and report which were recovered."""
    data = Dataset(spark, data_dir)
    store = create_store(spark)
    load_tables(store, services=data.services)
    ingest.ingest_all(store, data.all_payloads, BATCH)
    recovery.reprocess_quarantine(store)
    return recovery.recovery_report(store)


def _receipts_sql(kind: str, table: str, value_columns: str) -> str:
    log_table = sql.PAYLOAD_LOGS[kind]
    return f"""
        SELECT seq, if(id IS NULL, 'rejected', 'created') AS status, id, {value_columns}, object_key
        FROM (SELECT seq FROM {log_table}) LEFT JOIN (
            SELECT *, seq - (SELECT min(seq) FROM {log_table}) + (SELECT coalesce(max(id), 0) + 1 FROM {table}) AS id,
                   {sql.object_key(f"'{kind}'", BATCH)} AS object_key
            FROM {sql.accepted(kind)}
        ) USING (seq)
    """


INGEST_METRICS_SQL = _receipts_sql("metrics", "service_metrics", sql.METRIC_VALUES)
INGEST_INCIDENTS_SQL = _receipts_sql("incidents", "incidents", sql.INCIDENT_VALUES)


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest metric payloads into the metrics table and the raw zone, and return one receipt per payload."""
    data = Dataset(spark, data_dir)
    store = create_store(spark)
    load_tables(store, metrics=data.metrics)
    ingest.ingest_events(store, METRICS, data.payloads(METRICS), BATCH)
    return ingest.read_receipts(store, METRICS, BATCH)


def ingest_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incident payloads into the incidents table and the raw zone, and return one receipt per payload."""
    data = Dataset(spark, data_dir)
    store = create_store(spark)
    load_tables(store, incidents=data.incidents)
    ingest.ingest_events(store, INCIDENTS, data.payloads(INCIDENTS), BATCH)
    return ingest.read_receipts(store, INCIDENTS, BATCH)


PAYLOADS_TO_HEALTH_SQL = f"""
    SELECT {sql.SUMMARY_VALUES}, team
    FROM {sql.health(sql.ALL_METRICS, sql.ALL_INCIDENTS)} LEFT JOIN {sql.UPDATED_CATALOG} USING (service_name)
"""


def payloads_to_health(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Ingest all payloads into the existing tables, publish scores, and return the summary with each service's team."""
    data = Dataset(spark, data_dir)
    store = create_store(spark)
    load_tables(store, data.services, data.metrics, data.incidents)
    health.run_health_pipeline(store, data.all_payloads, BATCH, now)
    teams = store.services.read().select("service_name", "team")
    return (
        store.summary.read().select(*HEALTH_COLUMNS).join(teams, "service_name", "left")
    )
