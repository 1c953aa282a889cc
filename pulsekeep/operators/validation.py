"""Validate request bodies against the payload model and the target table's constraints.

Each body is parsed once, there is no shuffle, and a bad body cannot fail the job.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    lit,
    struct,
    transform,
    when,
)

from pulsekeep.functions.fields import MODEL_RULES, TABLE_RULES
from pulsekeep.functions.json_text import allow_duplicate_keys, is_object
from pulsekeep.functions.sharing import optimizer_barrier
from pulsekeep.operators.readings import with_parsed_fields
from pulsekeep.schemas import PayloadKind

# Request outcomes. All except ACCEPTED are rejections, named after the validation stage that failed.
ACCEPTED = "accepted"
MALFORMED = "malformed"
INVALID = "invalid"
CONSTRAINT_VIOLATION = "unfit"
OUTCOMES = (ACCEPTED, MALFORMED, INVALID, CONSTRAINT_VIOLATION)


def validate_payloads(payloads: DataFrame, kind: PayloadKind) -> DataFrame:
    """Validate each ``body`` and add the result and parsed values as columns.

    * ``outcome``: one of :data:`OUTCOMES`.
    * ``errors``: every ``(field, rule)`` violation at the stage that rejected the payload, in field order.
    * the kind's table columns: the values to store, null unless the payload is valid.
    * ``payload``: the fields in archive format, null unless the payload is accepted.
    """
    parsed_fields = {field: col("readings")[field.name] for field in kind.fields}
    validated = with_validation_result(
        with_parsed_fields(payloads, {field.name: field for field in kind.fields}),
        col("readings").isNotNull(),
        {field.name: parsed["rule"] for field, parsed in parsed_fields.items()},
    )
    valid = is_valid()
    archived = struct(
        *[
            field.archived(parsed).alias(field.name)
            for field, parsed in parsed_fields.items()
        ]
    )
    return validated.select(
        *payloads.columns,
        "outcome",
        "errors",
        *[
            when(valid, parsed["stored"]).alias(field.column)
            for field, parsed in parsed_fields.items()
        ],
        when(is_accepted(), archived).alias("payload"),
    )


def accepted_payloads(payloads: DataFrame, kind: PayloadKind) -> DataFrame:
    """Return ``seq``, ``ingested_at`` and the table columns for payloads that ingest would accept."""
    return (
        validate_payloads(payloads, kind)
        .filter(is_accepted())
        .select("seq", "ingested_at", *kind.columns)
    )


def with_is_object(payloads: DataFrame) -> DataFrame:
    """Add ``is_object``: whether ``body`` is exactly one standard JSON object, regardless of its fields."""
    allow_duplicate_keys(payloads.sparkSession)
    return payloads.withColumn("is_object", is_object(col("body")))


def is_accepted() -> Column:
    """Return whether a validated payload satisfies both the payload model and the table constraints."""
    return col("outcome") == ACCEPTED


def is_valid() -> Column:
    """Return whether a validated payload satisfies the payload model, regardless of table constraints."""
    return col("outcome").isin(ACCEPTED, CONSTRAINT_VIOLATION)


def format_errors() -> Column:
    """Format a validated payload's ``errors`` as ``field:rule,field:rule``."""
    return array_join(
        transform(
            "errors", lambda error: concat_ws(":", error["field"], error["rule"])
        ),
        ",",
    )


def with_validation_result(
    df: DataFrame, is_well_formed: Column, violations: Mapping[str, Column]
) -> DataFrame:
    """Add ``outcome`` and ``errors``. ``violations`` maps each field name to the rule it violates, or null."""
    outcome = (
        when(~is_well_formed, MALFORMED)
        .when(coalesce(*violations.values()).isNull(), ACCEPTED)
        .when(
            arrays_overlap(array(*violations.values()), lit(list(MODEL_RULES))), INVALID
        )
        .otherwise(CONSTRAINT_VIOLATION)
    )
    field_errors = array(
        *[_error_struct(name, rule) for name, rule in violations.items()]
    )
    errors = (
        when(is_accepted(), array())
        .when(col("outcome") == MALFORMED, array(_error_struct("body", lit(MALFORMED))))
        .otherwise(
            F.filter(
                field_errors,
                lambda error: error["rule"].isin(*TABLE_RULES) == is_valid(),
            )
        )
    )
    return df.withColumn("outcome", optimizer_barrier(outcome)).withColumn(
        "errors", errors
    )


def _error_struct(field: str, rule: Column) -> Column:
    return struct(lit(field).alias("field"), rule.alias("rule"))
