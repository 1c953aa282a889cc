"""Test data builders. Each provides defaults for the values that a test does not specify."""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulsekeep import schemas
from pulsekeep.operators.busy_keys import (
    MAX_BROADCAST_ROWS_SETTING,
    MIN_SLICE_ROWS_SETTING,
)

# Lower the thresholds so that a key with a few dozen rows is treated as skewed and gets split or salted.
LARGE_DATA_CONF = {MIN_SLICE_ROWS_SETTING: "4", MAX_BROADCAST_ROWS_SETTING: "0"}

# DST starts on this date in the test session's time zone: clocks jump from 02:00 to 03:00.
START = datetime(2026, 3, 29)

METRIC = {
    "service_name": "alpha",
    "timestamp": "2026-03-29T02:30:00Z",
    "cpu_usage": 10.5,
    "memory_usage": 20.25,
    "response_time_ms": 100,
    "request_count": 1000,
    "error_rate": 1.0,
}
INCIDENT = {
    "service_name": "alpha",
    "timestamp": "2026-03-29T02:30:00Z",
    "severity": "major",
    "incident_type": "stall",
    "duration_minutes": 10,
    "resolved": True,
}
SERVICE = {
    "service_name": "alpha",
    "team": "red",
    "environment": "production",
    "criticality": "tier-1",
}


def time_at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def body(defaults: dict, **overrides) -> str:
    return json.dumps(defaults | overrides)


def make_envelope(
    event_type: str, payload: object, ingested_at: object = "2026-03-29T02:31:00+00:00"
) -> str:
    return json.dumps(
        {"event_type": event_type, "ingested_at": ingested_at, "payload": payload},
        indent=2,
    )


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def sample(
    name="alpha", minute=0, cpu="10", memory="20", ms=100, requests=10, errors="1"
) -> tuple:
    return (
        name,
        time_at(minute),
        Decimal(cpu),
        Decimal(memory),
        ms,
        requests,
        Decimal(errors),
    )


def make_incident(
    name="alpha", minute=0, severity="major", kind="stall", duration=10, resolved=True
) -> tuple:
    return name, time_at(minute), severity, kind, duration, resolved


def make_service(
    name="alpha",
    team="red",
    environment="production",
    criticality="tier-1",
    created_at=START,
) -> tuple:
    return name, team, environment, criticality, created_at


def with_ids(rows: Iterable[tuple], first_id: int = 1) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows, first_id)]


def make_metrics_df(spark: SparkSession, *rows: tuple, first_id: int = 1) -> DataFrame:
    return make_df(spark, with_ids(rows, first_id), schemas.METRICS_SCHEMA)


def incidents(spark: SparkSession, *rows: tuple, first_id: int = 1) -> DataFrame:
    return make_df(spark, with_ids(rows, first_id), schemas.INCIDENTS_SCHEMA)


def services(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, with_ids(rows), schemas.SERVICES_SCHEMA)


def payloads(spark: SparkSession, *bodies: str | None, first_seq: int = 1) -> DataFrame:
    """Build a DataFrame of requests one minute apart, each arriving ``seq`` minutes after ``START``."""
    return make_df(
        spark,
        [(seq, time_at(seq), text) for seq, text in enumerate(bodies, first_seq)],
        schemas.PAYLOAD_SCHEMA,
    )


def objects(spark: SparkSession, bodies: dict[str, str | None]) -> DataFrame:
    return make_df(spark, bodies.items(), schemas.OBJECT_SCHEMA)


def write_files(root: str, files: dict[str, str]) -> None:
    for relative_path, content in files.items():
        path = Path(root) / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content)


def read_files(root: str) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in Path(root).rglob("*") if path.is_file()}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
