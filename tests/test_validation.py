"""Tests for the payload validation rules. All payloads, including the invalid ones, are synthetic."""

import json
import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from pulsekeep.functions.json_text import match_tokens
from pulsekeep.jobs.ingest import conform_to_table, validate
from pulsekeep.operators.envelopes import validate_objects
from pulsekeep.operators.ingest_quality import field_profile
from pulsekeep.operators.validation import (
    validate_payloads,
    format_errors,
    with_is_object,
)
from pulsekeep.schemas import EVENT_KINDS, INCIDENTS, KINDS, METRICS, SERVICES
from pulsekeep.sources.files import Folder
from tests.builders import INCIDENT, METRIC, SERVICE, body, payloads, settings
from tests.compare import rows_of
from tests.payload_rules import validate_payload

VALID_PAYLOADS = {SERVICES: SERVICE, METRICS: METRIC, INCIDENTS: INCIDENT}

# Each case is (field name, JSON literal, expected stored value or violated rule).
JSON_LITERAL_CASES = [
    ("service_name", "12", "type"),
    ("service_name", '["a"]', "type"),
    ("service_name", "null", "missing"),
    ("service_name", json.dumps("🚢" * 101, ensure_ascii=False), "too_long"),
    ("cpu_usage", "1.005", Decimal("1.01")),
    ("cpu_usage", "100.5e-2", Decimal("1.01")),
    ("cpu_usage", "1.00" + "4" + "9" * 45, Decimal("1.00")),
    ("cpu_usage", "99.995", Decimal("100.00")),
    ("cpu_usage", '" +1.25E1\\n"', Decimal("12.50")),
    ("cpu_usage", "true", Decimal("1.00")),
    ("cpu_usage", "-0.0", Decimal("0.00")),
    ("cpu_usage", "1e-999999999", Decimal("0.00")),
    ("cpu_usage", "100.004", "range"),
    ("cpu_usage", "100.00000000000000000001", "range"),
    ("cpu_usage", "-1e-400", "range"),
    ("cpu_usage", "1e999999999", "range"),
    ("cpu_usage", '"NaN"', "type"),
    ("cpu_usage", '"12d"', "type"),
    ("cpu_usage", '""', "type"),
    ("request_count", "12.0", 12),
    ("request_count", "1e2", 100),
    ("request_count", "1200e-2", 12),
    ("request_count", '" +12.00 "', 12),
    ("request_count", "2147483647", 2147483647),
    ("request_count", "2147483648", "overflow"),
    ("request_count", "1e400", "overflow"),
    ("request_count", "12.5", "type"),
    ("request_count", "1." + "0" * 45 + "1", "type"),
    ("request_count", '"1e2"', "type"),
    ("request_count", "-1", "range"),
    ("resolved", '"OFF"', False),
    ("resolved", "1.0", True),
    ("resolved", "2", "type"),
    ("resolved", '" yes"', "type"),
    ("timestamp", '"2026-01-01T02:00:00+02:00"', datetime(2026, 1, 1)),
    ("timestamp", '"2026-01-01t02:00-2330"', datetime(2026, 1, 2, 1, 30)),
    (
        "timestamp",
        '"2026-03-29 02:30:00.1234569"',
        datetime(2026, 3, 29, 2, 30, 0, 123456),
    ),
    ("timestamp", '"0001-01-01"', datetime(1, 1, 1)),
    ("timestamp", "1767225600000", datetime(2026, 1, 1)),
    ("timestamp", "20000000000", datetime(2603, 10, 11, 11, 33, 20)),
    ("timestamp", '"-1.5"', datetime(1969, 12, 31, 23, 59, 58, 500000)),
    ("timestamp", '"2026"', datetime(1970, 1, 1, 0, 33, 46)),
    ("timestamp", '"2026-02-30T00:00:00Z"', "type"),
    ("timestamp", '"2026-01-01T24:00:00"', "type"),
    ("timestamp", '"2026-01-01Z"', "type"),
    ("timestamp", '"9999-12-31T23:30:00-01:00"', "type"),
    ("timestamp", '"12:00:00"', "type"),
    ("timestamp", "1e30", "type"),
    ("timestamp", "true", "type"),
]

INVALID_JSON_OBJECTS = [
    None,
    "",
    " ",
    "null",
    "[{}]",
    '"{}"',
    "{",
    "{} {}",
    "{},{}",
    "{}]",
    "{}x",
    "{'a': 1}",
    '{"a": 1,}',
]
INVALID_JSON_OBJECTS += [
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": "\t"}',
    "\ufeff{}",
    '{"a": 1} // done',
]


def build_json_body(defaults: dict, **raw_overrides: str) -> str:
    fields = {
        name: json.dumps(value) for name, value in defaults.items()
    } | raw_overrides
    return (
        "{"
        + ", ".join(f'"{name}": {literal}' for name, literal in fields.items())
        + "}"
    )


def validate_bodies(spark, bodies, kind):
    validated_df = validate_payloads(payloads(spark, *bodies), kind).select(
        "outcome", format_errors(), *kind.columns
    )
    return [
        (outcome, errors, tuple(values) if outcome == "accepted" else None)
        for outcome, errors, *values in rows_of(validated_df)
    ]


def generate_mutated_bodies(kind, count=3000):
    """Yield fuzzed payloads: varied literals, field order and spacing, duplicate and unknown keys, character edits."""
    rng = random.Random(kind.name)
    literals = [
        literal for _, literal, _ in JSON_LITERAL_CASES if "999999999" not in literal
    ] + ['{"a": 1, "a": 2}', '"\\u00e9\\""', "0"]
    for _ in range(count):
        fields = [
            (name, json.dumps(value))
            for name, value in VALID_PAYLOADS[kind].items()
            if rng.random() < 0.98
        ]
        for _ in range(rng.choice([0, 0, 1, 2])):
            fields.append(
                (
                    rng.choice([*VALID_PAYLOADS[kind], "other", "\\u0074eam", "Team"]),
                    rng.choice(literals),
                )
            )
        if rng.random() < 0.3:
            rng.shuffle(fields)
        colon, comma = rng.choice(
            [(": ", ", "), (":", ","), (": ", ",\n  "), (" : ", " ,\r\n")]
        )
        text = (
            "{" + comma.join(f'"{name}"{colon}{value}' for name, value in fields) + "}"
        )
        if rng.random() < 0.5:
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice([*'0159.-+:,"{} Z\n', ""])
                + text[position + rng.randrange(2) :]
            )
        yield text


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", EVENT_KINDS, ids=lambda kind: kind.name)
def test_json_literals_are_coerced_or_rejected_as_documented(spark, kind, ansi):
    cases = [case for case in JSON_LITERAL_CASES if case[0] in VALID_PAYLOADS[kind]]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        results = validate_bodies(
            spark,
            [
                build_json_body(VALID_PAYLOADS[kind], **{name: literal})
                for name, literal, _ in cases
            ],
            kind,
        )
    actual = [
        (
            name,
            literal,
            (
                errors.removeprefix(f"{name}:")
                if errors
                else values[list(VALID_PAYLOADS[kind]).index(name)]
            ),
        )
        for (name, literal, _), (_, errors, values) in zip(cases, results)
    ]
    assert actual == cases


@pytest.mark.parametrize("kind", KINDS, ids=lambda kind: kind.name)
def test_fuzzed_payload_validation_matches_reference_implementation(spark, kind):
    bodies = list(generate_mutated_bodies(kind))
    expected = [validate_payload(text, kind) for text in bodies]
    assert {outcome for outcome, _, _ in expected} == {
        "accepted",
        "malformed",
        "invalid",
        "unfit",
    }
    assert [
        case
        for case in zip(bodies, validate_bodies(spark, bodies, kind), expected)
        if case[1] != case[2]
    ] == []

    fast_path_tokens = match_tokens(
        col("body"), {field.name: field.usual for field in kind.fields}
    )
    assert (
        0.1
        < payloads(spark, *bodies).filter(fast_path_tokens.isNotNull()).count()
        / len(bodies)
        < 0.9
    )


@pytest.mark.parametrize("kind", EVENT_KINDS, ids=lambda kind: kind.name)
def test_envelope_does_not_change_payload_validation_result(spark, kind):
    bodies = list(generate_mutated_bodies(kind))
    envelopes = [
        f'{{"event_type": "{kind.name}", "ingested_at": "2026-01-01T00:00:00Z", "payload": {b}}}'
        for b in bodies
    ]
    results = rows_of(
        validate_objects(payloads(spark, *envelopes).select("body")).select(
            "status", format_errors(), *kind.columns
        )
    )
    for text, (status, errors, *values) in zip(bodies, results):
        outcome, expected_errors, expected_values = validate_payload(text, kind)
        if outcome != "malformed":
            assert (errors, tuple(values) if status == "ok" else None) == (
                expected_errors,
                expected_values,
            ), text
            assert status == ("ok" if outcome == "accepted" else "bad_payload")


def test_is_object_requires_exactly_one_valid_json_object(spark):
    valid_objects = ["{}", ' \r\n{"a": [1, {"b": null}]}\t', '{"a": 1, "a": 2}']
    flags_df = with_is_object(
        payloads(spark, *INVALID_JSON_OBJECTS, *valid_objects)
    ).select("is_object")
    assert rows_of(flags_df) == [(False,)] * len(INVALID_JSON_OBJECTS) + [
        (True,)
    ] * len(valid_objects)
    assert set(validate_bodies(spark, INVALID_JSON_OBJECTS, SERVICES)) == {
        ("malformed", "body:malformed", None)
    }


def test_validation_errors_are_reported_in_field_order(spark):
    text = body(
        METRIC,
        error_rate=101,
        timestamp=None,
        service_name="x" * 101,
        request_count="many",
    )
    assert validate_bodies(spark, [text], METRICS) == [
        ("invalid", "timestamp:missing,request_count:type,error_rate:range", None),
    ]


def test_parses_fields_after_multi_megabyte_value(spark):
    bodies = [
        json.dumps({"trace": line * 200_000, "factor": 1e-9} | SERVICE)
        for line in ("at frame 1 ", 'at "frame" 1\n')
    ]
    assert (
        validate_bodies(spark, bodies, SERVICES)
        == [("accepted", "", tuple(SERVICE.values()))] * 2
    )


def test_adversarial_payloads_do_not_fail_jobs(spark):
    surrogate_fields = {"\ud800": 1, "\ud801": 2, "a": [1, {"b": 2}, "c"]}
    values = [json.dumps(surrogate_fields), "[" * 900 + "]" * 900, "[" * 100_000]
    bodies = [
        body(SERVICE | surrogate_fields),
        *[build_json_body(SERVICE, team=value) for value in values],
    ]
    errors = [errors for _, errors, _ in validate_bodies(spark, bodies, SERVICES)]
    assert errors == ["", "team:type", "team:type", "body:malformed"]
    profile_df = field_profile({SERVICES: payloads(spark, *bodies)}).filter(
        "field_name = 'team'"
    )
    assert sorted(rows_of(profile_df.select("json_type"))) == [
        ("array",),
        ("object",),
        ("string",),
    ]


def test_only_unpaired_surrogates_are_replaced(spark):
    team = "\ud800 🚢 \\ud800 \udc00"
    assert (
        validate_bodies(spark, [body(SERVICE, team=team)], SERVICES)[0][2][1]
        == "� 🚢 \\ud800 �"
    )


def test_dry_runs_write_accepted_and_rejected_outputs_and_keep_rejected_bodies(
    spark, tmp_path
):
    bodies = [
        body(METRIC),
        body(METRIC, cpu_usage=-1),
        body(METRIC, request_count=2**31),
    ]
    valid_df, invalid_df = validate(
        payloads(spark, *bodies), METRICS, Folder(spark, tmp_path / "model")
    )
    assert sorted(rows_of(valid_df.select("seq", format_errors()))) == [
        (1, ""),
        (3, ""),
    ]
    assert rows_of(invalid_df.select("body", format_errors())) == [
        (bodies[1], "cpu_usage:range")
    ]

    conformed_df, rejected_df = conform_to_table(
        payloads(spark, *bodies), METRICS, Folder(spark, tmp_path / "table")
    )
    assert rows_of(conformed_df.select("seq", "memory_usage")) == [
        (1, Decimal("20.25"))
    ]
    assert rows_of(rejected_df.select("body", format_errors())) == [
        (bodies[2], "request_count:overflow")
    ]


def test_leading_space_does_not_change_outcome_at_parser_limits(spark):
    extras = [f'"n": {"1" * digits}' for digits in (1000, 1001)] + [
        f'"{"x" * size}": 1' for size in (50_000, 60_000)
    ]
    bodies = [
        f"{space}{body(METRIC)[:-1]}, {extra}}}"
        for extra in extras
        for space in ("", " ")
    ]
    validated_df = with_is_object(
        validate_payloads(payloads(spark, *bodies), METRICS)
    ).orderBy("seq")
    results = rows_of(validated_df.select("outcome", "is_object"))
    assert (
        results[::2] == results[1::2] == [("accepted", True), ("malformed", False)] * 2
    )
