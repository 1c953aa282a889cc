"""Build, parse and validate raw zone envelopes: ``{event_type, ingested_at, payload}`` stored under a dated key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    lit,
    struct,
    substring_index,
    when,
)

from pulsekeep.functions.fields import Field, Percent, Text, Time
from pulsekeep.functions.keys import build_dated_key, name_based_uuid
from pulsekeep.functions.times import format_iso_timestamp
from pulsekeep.operators.readings import with_parsed_fields
from pulsekeep.operators.validation import (
    MALFORMED,
    is_accepted,
    with_validation_result,
)
from pulsekeep.schemas import EVENT_KINDS, PayloadKind

# Validation statuses of a raw object.
OK = "ok"
BAD_PAYLOAD = "bad_payload"
NOT_ENVELOPE = "not_envelope"

# The distinct fields across all event types.
EVENT_FIELDS = tuple(
    dict.fromkeys(field for kind in EVENT_KINDS for field in kind.fields)
)

ENVELOPE_SCHEMA = """
    event_type string, ingested_at string, payload struct<
        service_name: string, timestamp: string,
        cpu_usage: double, memory_usage: double, response_time_ms: int, request_count: int, error_rate: double,
        severity: string, incident_type: string, duration_minutes: int, resolved: boolean
    >
"""

_ENVELOPE_FIELDS = {
    "event_type": Text("event_type", 50),
    "ingested_at": Time("ingested_at", stored_as="ingested_at"),
    "payload": None,
    **{f"payload.{field.name}": field for field in EVENT_FIELDS},
}


def object_key(kind: PayloadKind, batch_id: str) -> Column:
    """Build the object key from a row's ``ingested_at`` and ``seq``. Keys are deterministic across task retries."""
    uuid_name = concat(lit(f"{kind.name}/{batch_id}/"), col("seq").cast("string"))
    return build_dated_key(
        kind.name, col("ingested_at"), name_based_uuid(uuid_name)
    ).alias("object_key")


def build_envelopes(accepted: DataFrame, kind: PayloadKind, batch_id: str) -> DataFrame:
    """Build the envelope, key and ``ingest_date`` from each row's ``seq``, ``ingested_at`` and ``payload``."""
    return accepted.select(
        object_key(kind, batch_id),
        lit(kind.name).alias("event_type"),
        concat(format_iso_timestamp(col("ingested_at")), lit("+00:00")).alias(
            "ingested_at"
        ),
        "payload",
        col("ingested_at").cast("date").alias("ingest_date"),
    )


def row_to_payload(kind: PayloadKind) -> Column:
    """Convert a table row to a ``payload`` that round-trips through ingestion to exactly the same values."""

    def to_payload_value(field: Field) -> Column:
        column = col(field.column)
        return (
            concat(format_iso_timestamp(column), lit("Z"))
            if isinstance(field, Time)
            else column
        )

    return struct(
        *[to_payload_value(field).alias(field.name) for field in kind.fields]
    ).alias("payload")


def parse_envelopes(objects: DataFrame) -> DataFrame:
    """Parse envelopes produced by :func:`build_envelopes`, keeping both timestamps as their original strings."""
    envelope = col("envelope")
    return objects.withColumn("envelope", from_json("body", ENVELOPE_SCHEMA)).select(
        envelope["event_type"].alias("event_type"),
        substring_index("object_key", "-", 1).alias("key_prefix"),
        "object_key",
        envelope["ingested_at"].alias("ingested_at"),
        *[
            envelope["payload"][f.name].alias(
                f"payload_{f.name}" if isinstance(f, Time) else f.name
            )
            for f in EVENT_FIELDS
        ],
    )


def validate_objects(objects: DataFrame) -> DataFrame:
    """Validate arbitrary raw objects using only their ``body``, in one pass for both event types.

    Adds ``status``, ``errors``, the envelope's ``event_type`` and ``ingested_at``, and, where the
    status is :data:`OK`, the stored values and a struct of the ``unrounded`` percentages.
    """
    envelope = col("readings")
    event_type = envelope["event_type"]["stored"]
    parsed_fields = {field: envelope[field.name] for field in EVENT_FIELDS}

    def applies_to_event_type(field: Field) -> Column:
        return event_type.isin(
            [kind.name for kind in EVENT_KINDS if field in kind.fields]
        )

    is_known_type = event_type.isin([kind.name for kind in EVENT_KINDS])
    validated = with_validation_result(
        with_parsed_fields(objects, _ENVELOPE_FIELDS),
        (
            is_known_type
            & envelope["ingested_at"]["rule"].isNull()
            & envelope["payload"]
        ).eqNullSafe(True),
        {
            field.name: when(applies_to_event_type(field), parsed["rule"])
            for field, parsed in parsed_fields.items()
        },
    )
    is_ok = is_accepted()
    is_envelope = col("outcome") != MALFORMED
    has_value = {field: is_ok & applies_to_event_type(field) for field in EVENT_FIELDS}
    percent_fields = [field for field in EVENT_FIELDS if isinstance(field, Percent)]
    return validated.select(
        *objects.columns,
        when(is_ok, OK)
        .when(is_envelope, BAD_PAYLOAD)
        .otherwise(NOT_ENVELOPE)
        .alias("status"),
        "errors",
        when(is_envelope, event_type).alias("event_type"),
        when(is_envelope, envelope["ingested_at"]["stored"]).alias("ingested_at"),
        *[
            when(has_value[f], parsed_fields[f]["stored"]).alias(f.column)
            for f in EVENT_FIELDS
        ],
        struct(
            *[
                when(has_value[f], f.archived(parsed_fields[f])).alias(f.name)
                for f in percent_fields
            ]
        ).alias("unrounded"),
    )


def parse_raw_events(objects: DataFrame) -> DataFrame:
    """Parse raw objects into typed events with a validation ``status``, leaving percentages unrounded."""
    value_columns = [
        f"unrounded.{f.name}" if isinstance(f, Percent) else f.column
        for f in EVENT_FIELDS
    ]
    return validate_objects(objects).select(
        "object_key", "status", "event_type", "ingested_at", *value_columns
    )
