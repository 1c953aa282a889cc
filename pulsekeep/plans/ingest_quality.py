"""Plans that report on the data quality of incoming payloads."""

from pyspark.sql import DataFrame, SparkSession

from pulsekeep.jobs import curated
from pulsekeep.operators import ingest_quality
from pulsekeep.operators.validation import accepted_payloads, validate_payloads
from pulsekeep.plans import sql_parts as sql
from pulsekeep.plans.defaults import create_store
from pulsekeep.runtime import materialize
from pulsekeep.schemas import METRICS
from pulsekeep.sources.dataset import Dataset

INGEST_OUTCOMES_BY_HOUR_SQL = f"""
    SELECT kind, date_trunc('hour', ingested_at) AS hour_start, count(*) AS received,
           count(*) FILTER (outcome = 'accepted') AS accepted, count(*) FILTER (outcome = 'malformed') AS malformed,
           count(*) FILTER (outcome = 'invalid') AS invalid, count(*) FILTER (outcome = 'unfit') AS unfit
    FROM {sql.ALL_VALIDATED} GROUP BY ALL
"""


def ingest_outcomes_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, accepted and rejected payloads per kind and hour, with rejections split by validation stage."""
    return ingest_quality.outcomes_by_hour(Dataset(spark, data_dir).all_payloads)


REJECTS_BY_RULE_SQL = f"""
    SELECT kind, split_part(error, ':', 1) AS field, split_part(error, ':', 2) AS rule, count(*) AS payload_count,
           min(ingested_at) AS first_at, max(ingested_at) AS last_at, max(seq) AS last_seq
    FROM (
        SELECT *, unnest(split(CASE outcome WHEN 'malformed' THEN 'body:malformed' WHEN 'invalid' THEN model_errors
                                            WHEN 'unfit' THEN table_errors END, ',')) AS error
        FROM {sql.ALL_VALIDATED}
    ) GROUP BY ALL ORDER BY payload_count DESC, kind, field, rule
"""


def rejects_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank validation rules by failure count so that producers know what to fix first."""
    payloads = Dataset(spark, data_dir).all_payloads
    return ingest_quality.rejects_by_rule(
        {kind: validate_payloads(df, kind) for kind, df in payloads.items()}
    )


def _field_profile_sql(kind: str) -> str:
    return f"""
        SELECT '{kind}' AS kind, field.key AS field_name,
               CASE field.value[1] WHEN '"' THEN 'string' WHEN '{{' THEN 'object' WHEN '[' THEN 'array'
                    WHEN 'n' THEN 'null' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END AS json_type,
               field.key IN {tuple(sql.PAYLOAD_FIELDS[kind])} AS is_known, count(*) AS payload_count,
               min(seq) AS first_seq
        FROM (SELECT seq, unnest(map_entries({sql.json_fields("body")})) AS field FROM {sql.PAYLOAD_LOGS[kind]})
        GROUP BY ALL
    """


PAYLOAD_FIELD_PROFILE_SQL = sql.union_all_kinds(_field_profile_sql)


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types found in payloads, including fields dropped during ingestion."""
    return ingest_quality.field_profile(Dataset(spark, data_dir).all_payloads)


INGEST_LAG_BY_SERVICE_SQL = f"""
    SELECT service_name, count(*) AS metric_count, count(*) FILTER (lag > 300000000) AS late_count,
           count(*) FILTER (lag < -300000000) AS early_count,
           count(*) FILTER (event_time < newest) AS out_of_order_count,
           max(lag) AS max_lag_micros
    FROM (
        SELECT *, epoch_us(ingested_at) - epoch_us(event_time) AS lag,
               max(event_time) OVER (PARTITION BY service_name ORDER BY seq) AS newest
        FROM {sql.accepted("metrics")}
    ) GROUP BY service_name
"""


def ingest_lag_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late, out-of-order and clock-skewed metric samples per service."""
    samples = accepted_payloads(Dataset(spark, data_dir).payloads(METRICS), METRICS)
    sample_times = materialize(
        samples.select("seq", "ingested_at", "service_name", "event_time")
    )
    return ingest_quality.lag_by_service(sample_times)


REMOVE_RETRIED_ROWS_SQL = f"""
    SELECT 'service_metrics' AS table_name, id, min(id) OVER (PARTITION BY {sql.METRIC_VALUES}) AS kept_id,
           service_name, event_time
    FROM service_metrics QUALIFY id <> kept_id
    UNION ALL
    SELECT 'incidents', id, min(id) OVER (PARTITION BY {sql.INCIDENT_VALUES}) AS kept_id, service_name, event_time
    FROM incidents QUALIFY id <> kept_id
"""


def remove_retried_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated copies of both event tables and return the retry duplicates that were removed."""
    data = Dataset(spark, data_dir)
    return curated.deduplicate_event_tables(
        create_store(spark), data.metrics, data.incidents
    )
