"""Plans that write, read and maintain the raw zone."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pulsekeep.jobs import archive, ingest
from pulsekeep.jobs.storage import load_tables
from pulsekeep.operators.archive import (
    summarize_folders,
    list_objects,
    reconcile,
    usage_by_prefix,
)
from pulsekeep.operators.envelopes import parse_envelopes, parse_raw_events
from pulsekeep.operators.health import HEALTH_COLUMNS, with_health_score
from pulsekeep.operators.totals import event_totals
from pulsekeep.operators.validation import validate_payloads
from pulsekeep.plans import sql_parts as sql
from pulsekeep.plans.defaults import BATCH, NOW, create_store
from pulsekeep.runtime import run_concurrently
from pulsekeep.schemas import EVENT_KINDS, PayloadKind
from pulsekeep.sources.dataset import Dataset

# (event type, table name, columns used to match table rows to raw objects)
_EVENT_TABLES = (
    ("metrics", "service_metrics", sql.METRIC_VALUES),
    ("incidents", "incidents", sql.INCIDENT_VALUES),
)

_AS_SENT = """
    cpu_usage_value::DOUBLE AS cpu_usage, memory_usage_value::DOUBLE AS memory_usage, response_time_ms, request_count,
    error_rate_value::DOUBLE AS error_rate, severity, incident_type, duration_minutes, resolved
"""


def _archived_sql(kind: str) -> str:
    return sql.accepted(kind, sql.envelopes(kind))


def _iso_sql(timestamp_expr: str) -> str:
    return f"replace(strftime({timestamp_expr}, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')"


ARCHIVE_RAW_SQL = f"""
    SELECT kind AS event_type, kind || strftime(ingested_at, '/%Y/%m/%d/%Y%m%dT%H%M%SZ') AS key_prefix,
           {sql.object_key("kind", BATCH)} AS object_key, {_iso_sql("ingested_at")} || '+00:00' AS ingested_at,
           service_name,
           {_iso_sql("sent_at")} || CASE WHEN shift IS NULL THEN '' WHEN shift = 0 THEN 'Z'
               ELSE printf('%s%02d:%02d', if(shift < 0, '-', '+'), abs(shift) // 60, abs(shift) % 60)
           END AS payload_timestamp,
           {_AS_SENT}
    FROM (
        SELECT *, {sql.local_time("fields['timestamp']")} AS sent_at,
               {sql.offset_minutes("fields['timestamp']")} AS shift
        FROM {sql.ALL_VALIDATED} WHERE outcome = 'accepted' AND kind <> 'services'
    )
"""


def archive_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive accepted metrics and incidents, then read back and parse the envelopes."""
    data = Dataset(spark, data_dir)
    store = create_store(spark)

    def write_envelopes(kind: PayloadKind) -> None:
        ingest.archive_raw(
            store, kind, validate_payloads(data.payloads(kind), kind), BATCH
        )

    run_concurrently(spark, *[partial(write_envelopes, kind) for kind in EVENT_KINDS])
    return parse_envelopes(store.raw.archived())


READ_RAW_ZONE_SQL = f"""
    WITH judged AS MATERIALIZED (
        FROM {sql.validated("metrics", sql.envelopes("metrics"))}
        UNION ALL BY NAME FROM {sql.validated("incidents", sql.envelopes("incidents"))}
    )
    SELECT object_key, CASE WHEN outcome IS NULL THEN 'not_envelope' WHEN outcome = 'accepted' THEN 'ok'
                            ELSE 'bad_payload' END AS status, event_type, ingested_at, usable.* EXCLUDE (object_key)
    FROM raw_objects LEFT JOIN judged USING (object_key) LEFT JOIN (
        SELECT object_key, service_name, event_time, {_AS_SENT} FROM judged WHERE outcome = 'accepted'
    ) usable USING (object_key)
"""


def read_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw objects into typed events, flagging invalid objects."""
    return parse_raw_events(Dataset(spark, data_dir).raw_objects_to_parse)


LIST_ZONE_OBJECTS_SQL = """
    SELECT regexp_extract(object_key, '^(metrics|incidents)/') AS key_prefix, object_key,
           coalesce(strlen(body), 0) AS size_bytes
    FROM raw_objects WHERE key_prefix <> '' ORDER BY object_key
"""


def list_zone_objects(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """List the raw objects under the metrics and incidents prefixes with their sizes, ordered by key."""
    prefixes = [f"{kind.name}/" for kind in EVENT_KINDS]
    return list_objects(Dataset(spark, data_dir).raw_sizes(prefixes), prefixes, limit)


ZONE_USAGE_BY_PREFIX_SQL = """
    SELECT left(object_key, size) AS key_prefix, count(*) AS object_count,
           count(*) FILTER (coalesce(body, '') = '') AS empty_count,
           coalesce(sum(strlen(body)), 0)::BIGINT AS total_bytes, max(object_key) AS last_key
    FROM (SELECT *, unnest(range(length(object_key) + 1)) AS size FROM raw_objects)
    WHERE size = 0 OR object_key[size] = '/' GROUP BY key_prefix
"""


def zone_usage_by_prefix(
    spark: SparkSession, data_dir: str, prefix: str = ""
) -> DataFrame:
    """Return the object count and total bytes under each raw zone folder, optionally filtered by prefix."""
    return usage_by_prefix(Dataset(spark, data_dir).raw_sizes([prefix]), prefix)


RESTORE_FROM_RAW_ZONE_SQL = (
    f"SELECT * FROM {sql.health(_archived_sql('metrics'), _archived_sql('incidents'))}"
)


def restore_from_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both event tables from raw objects alone and compute health scores from the restored tables."""
    store = create_store(spark)
    archive.restore_from_raw_zone(store, Dataset(spark, data_dir).raw_objects_to_parse)
    return with_health_score(
        event_totals(store.metrics.read(), store.incidents.read())
    ).select(*HEALTH_COLUMNS, "metric_count")


def _reconcile_sql(kind: str, table: str, value_columns: str) -> str:
    return f"""
        SELECT '{kind}' AS event_type, service_name, event_time::DATE AS event_date, count(id) AS stored_count,
               count(object_key) AS archived_count, count(*) FILTER (object_key IS NULL) AS missing_in_archive,
               count(*) FILTER (id IS NULL) AS missing_in_table
        FROM {_matches_sql(kind, table, value_columns)} GROUP BY ALL
    """


def _matches_sql(kind: str, table: str, value_columns: str) -> str:
    return f"""
        (SELECT id, {value_columns}, row_number() OVER (PARTITION BY {value_columns} ORDER BY id) AS copy FROM {table})
        FULL JOIN (
            SELECT object_key, {value_columns}, row_number() OVER (PARTITION BY {value_columns}) AS copy FROM {_archived_sql(kind)}
        ) USING ({value_columns}, copy)
    """


RECONCILE_RAW_ZONE_SQL = " UNION ALL ".join(
    _reconcile_sql(*event_table) for event_table in _EVENT_TABLES
)


def reconcile_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records missing from either the tables or the raw zone, per event type, service and day."""
    data = Dataset(spark, data_dir)
    return reconcile(data.metrics, data.incidents, data.raw_objects_to_parse)


def _repair_sql(kind: str, table: str, value_columns: str) -> str:
    return f"""
        SELECT event_type, id, service_name, event_time, {sql.object_key("event_type", "repair-after-0")} AS object_key
        FROM (
            SELECT '{kind}' AS event_type, id, service_name, event_time, id AS seq, TIMESTAMP '{NOW}' AS ingested_at
            FROM {_matches_sql(kind, table, value_columns)} WHERE object_key IS NULL
        )
    """


REPAIR_RAW_ZONE_SQL = " UNION ALL ".join(
    _repair_sql(*event_table) for event_table in _EVENT_TABLES
)


def repair_raw_zone(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Archive table rows that have no matching raw object and return one row per new envelope."""
    data = Dataset(spark, data_dir)
    store = create_store(spark)
    run_concurrently(
        spark,
        lambda: load_tables(store, metrics=data.metrics, incidents=data.incidents),
        lambda: store.raw.pack(data.raw_objects),
    )
    return archive.repair_raw_zone(store, now)


COMPACT_RAW_ZONE_SQL = """
    SELECT regexp_extract(object_key, '(?s)^(.*)/', 1) AS folder, count(*) AS object_count,
           coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes, min(object_key) AS first_key,
           max(object_key) AS last_key
    FROM raw_objects GROUP BY folder
"""


def compact_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact raw objects into large files and summarize the compacted output by folder."""
    store = create_store(spark)
    archive.compact_raw_zone(store, Dataset(spark, data_dir).raw_objects)
    return summarize_folders(store.raw.packed())
