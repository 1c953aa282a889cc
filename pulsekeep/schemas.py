"""Table schemas and the three payload kinds that populate the tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from pulsekeep.functions.fields import Count, Field, Flag, Percent, Text, Time


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SERVICES_SCHEMA = _struct(
    id=LongType(),
    service_name=StringType(),
    team=StringType(),
    environment=StringType(),
    criticality=StringType(),
    created_at=TimestampNTZType(),
)

# Provenance of a catalog row: the batch that created it, and its lowest and highest request seq so far.
SERVICE_ORIGIN_SCHEMA = _struct(
    first_batch=StringType(), first_seq=LongType(), last_seq=LongType()
)

METRICS_SCHEMA = _struct(
    id=LongType(),
    service_name=StringType(),
    event_time=TimestampNTZType(),
    cpu_usage=DecimalType(5, 2),
    memory_usage=DecimalType(5, 2),
    response_time_ms=IntegerType(),
    request_count=IntegerType(),
    error_rate=DecimalType(5, 2),
)

INCIDENTS_SCHEMA = _struct(
    id=LongType(),
    service_name=StringType(),
    event_time=TimestampNTZType(),
    severity=StringType(),
    incident_type=StringType(),
    duration_minutes=IntegerType(),
    resolved=BooleanType(),
)

SUMMARY_TABLE = "service_health_summary"

SUMMARY_SCHEMA = _struct(
    id=LongType(),
    service_name=StringType(),
    avg_cpu_usage=DecimalType(10, 2),
    avg_memory_usage=DecimalType(10, 2),
    avg_response_time_ms=DecimalType(10, 2),
    avg_error_rate=DecimalType(10, 2),
    total_requests=LongType(),
    incident_count=IntegerType(),
    health_score=DecimalType(10, 2),
    calculated_at=TimestampNTZType(),
)

# One row per request: arrival sequence number, ingestion timestamp and raw body.
PAYLOAD_SCHEMA = _struct(
    seq=LongType(), ingested_at=TimestampNTZType(), body=StringType()
)

# One row per object in the raw zone.
OBJECT_SCHEMA = _struct(object_key=StringType(), body=StringType())

# Number of consecutive samples with a high error rate, per service.
STREAK_SCHEMA = _struct(service_name=StringType(), streak=IntegerType())

# Event time of a sample reported by a service.
SAMPLE_TIME_SCHEMA = _struct(service_name=StringType(), event_time=TimestampNTZType())

SNAPSHOT_RECORD_SCHEMA = _struct(
    service_name=StringType(),
    avg_cpu_usage=DoubleType(),
    avg_memory_usage=DoubleType(),
    avg_response_time_ms=DoubleType(),
    avg_error_rate=DoubleType(),
    total_requests=LongType(),
    incident_count=LongType(),
    health_score=DoubleType(),
)

SNAPSHOT_SCHEMA = _struct(
    dataset=StringType(),
    calculated_at=StringType(),
    records=ArrayType(SNAPSHOT_RECORD_SCHEMA),
)


@dataclass(frozen=True)
class PayloadKind:
    """A payload kind, defined by its ordered required fields and its target table."""

    name: str
    table: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        """The table columns populated from the payload."""
        return [field.column for field in self.fields]


SERVICES = PayloadKind(
    "services",
    "services",
    (
        Text("service_name", 100),
        Text("team", 100),
        Text("environment", 50),
        Text("criticality", 50),
    ),
)

METRICS = PayloadKind(
    "metrics",
    "service_metrics",
    (
        Text("service_name", 100),
        Time("timestamp", stored_as="event_time"),
        Percent("cpu_usage"),
        Percent("memory_usage"),
        Count("response_time_ms"),
        Count("request_count"),
        Percent("error_rate"),
    ),
)

INCIDENTS = PayloadKind(
    "incidents",
    "incidents",
    (
        Text("service_name", 100),
        Time("timestamp", stored_as="event_time"),
        Text("severity", 50),
        Text("incident_type", 100),
        Count("duration_minutes"),
        Flag("resolved"),
    ),
)

KINDS = (SERVICES, METRICS, INCIDENTS)

# Unlike service registrations, events are appended and archived.
EVENT_KINDS = (METRICS, INCIDENTS)
