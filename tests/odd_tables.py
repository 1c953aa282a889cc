"""A small synthetic export that exercises edge cases.

The data is skewed: one service has half of the rows. Timestamps fall on a coarse grid around a
daylight-saving gap, so ties and adjacent intervals are common. It also includes duplicates from
retries, extreme values, outlier timestamps and malformed payloads.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from pulsekeep import schemas
from tests.builders import (
    INCIDENT,
    METRIC,
    SERVICE,
    make_arrow_table,
    time_at,
    make_envelope,
)

SCHEMAS = {
    "services": schemas.SERVICES_SCHEMA,
    "service_metrics": schemas.METRICS_SCHEMA,
    "incidents": schemas.INCIDENTS_SCHEMA,
    "service_payloads": schemas.PAYLOAD_SCHEMA,
    "metric_payloads": schemas.PAYLOAD_SCHEMA,
    "incident_payloads": schemas.PAYLOAD_SCHEMA,
    "raw_objects": schemas.OBJECT_SCHEMA,
}

EDGE_CASE_NAMES = [
    "",
    "api",
    "API",
    "api ",
    "café",
    "cafe\u0301",
    'say "hi", a/b\\',
    "line\nbreak",
    "🚢" * 100,
    "\uffee",
]
OUTLIER_TIMESTAMPS = [
    datetime(1970, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2026, 4, 2),
    datetime.min,
    datetime.max,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[{}]",
    "{}",
    '{"service_name": "api"',
    '{"a": 1} {"a": 2}',
    "{'a': 1}",
    '{"a": NaN}',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Return the generated rows, keyed by table name."""
    rng = random.Random(seed)

    def random_name() -> str:
        return "busy" if rng.random() < 0.5 else rng.choice(EDGE_CASE_NAMES)

    def random_timestamp() -> datetime:
        if rng.random() < 0.04:
            return rng.choice(OUTLIER_TIMESTAMPS)
        day_offset = timedelta(days=rng.choice([-6, 0, 0, 0, 1, 3]))
        return (
            time_at(5 * rng.randrange(-12, 60))
            + day_offset
            + timedelta(microseconds=rng.choice([0, 0, 0, 1]))
        )

    def random_percent(*common_values: str) -> Decimal:
        return Decimal(
            rng.choice(
                [*common_values, "0", "100", f"{rng.randrange(10000) / 100:.2f}"]
            )
        )

    def random_sample() -> tuple:
        response_time = (
            rng.choice([30_000, 0]) if rng.random() < 0.03 else rng.randrange(95, 105)
        )
        request_count = rng.choice([0, 7, 1000, 2**31 - 1])
        return (
            random_name(),
            random_timestamp(),
            random_percent("50"),
            random_percent(),
            response_time,
            request_count,
            random_percent("5", "5.01", "9"),
        )

    def random_incident() -> tuple:
        duration = rng.choice(
            [0, 0, 5, 5, 10, 15, 30, 4000 if rng.random() < 0.1 else 1]
        )
        service_name = "no-samples" if rng.random() < 0.05 else random_name()
        return (
            service_name,
            random_timestamp(),
            rng.choice(["", "major", "MAJOR"]),
            rng.choice(["", "stall"]),
            duration,
            rng.random() < 0.6,
        )

    def random_registration(service_name: str) -> tuple:
        return (
            service_name,
            rng.choice(["red", "red", "red", "Red"]),
            rng.choice(["", "prod", "prod"]),
            "tier-1",
        )

    def with_retries(rows: list[tuple]) -> list[tuple]:
        rows_with_duplicates = (
            rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 20
        )
        rng.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def with_ids(rows: list[tuple]) -> list[tuple]:
        rows_with_ids = [
            (2**32 + 10 * index + rng.randrange(10), *row)
            for index, row in enumerate(rows)
        ]
        rng.shuffle(rows_with_ids)
        return rows_with_ids

    def to_payload(fields: dict, row: tuple) -> dict:
        def serialize_value(value: object) -> object:
            if isinstance(value, datetime):
                if value.year > 1 and rng.random() < 0.25:
                    return (value - timedelta(minutes=210)).isoformat() + "-03:30"
                return rng.choice(
                    [value.isoformat(), value.isoformat() + "Z", value.isoformat(" ")]
                )
            return (
                rng.choice([float(value)] * 9 + [str(value)])
                if isinstance(value, Decimal)
                else value
            )

        return dict(zip(fields, map(serialize_value, row)))

    def make_payload_rows(fields: dict, rows: list[tuple]) -> list[tuple]:
        overrides = [{}] * 12 + [
            {"service_name": 1},
            {"service_name": "x" * 101},
            {"extra": [{}]},
            {"team": None},
        ]
        bodies = [
            json.dumps(to_payload(fields, row) | rng.choice(overrides)) for row in rows
        ] + MALFORMED_PAYLOADS
        rng.shuffle(bodies)
        return with_ids([(time_at(5 * rng.randrange(60)), body) for body in bodies])

    samples = with_retries([random_sample() for _ in range(600)])
    incidents = with_retries([random_incident() for _ in range(200)])
    samples.append(
        ("busy", time_at(100), Decimal(1), Decimal(1), 2**31 - 1, 1, Decimal(1))
    )
    incidents.append(("api ", time_at(100), "", "", 2**31 - 1, True))
    bodies = [
        make_envelope(event_type, to_payload(fields, row))
        for event_type, fields, rows in (
            ("metrics", METRIC, samples + [random_sample()]),
            ("incidents", INCIDENT, incidents),
        )
        for row in rows
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]
    bodies += [
        *MALFORMED_PAYLOADS,
        make_envelope("probes", METRIC),
        make_envelope("metrics", INCIDENT),
        make_envelope("metrics", METRIC, "soon"),
    ]
    key_prefixes = [
        "metrics/2026/03/29/",
        "metrics/",
        "incidents/2026/03/29/",
        "Metrics/x y/",
        "",
    ]
    return {
        "services": with_ids(
            [
                (*random_registration(name), rng.choice([None, time_at(150)]))
                for name in ["busy", "idle", *EDGE_CASE_NAMES[:-2]]
            ]
        ),
        "service_metrics": with_ids(samples),
        "incidents": with_ids(incidents),
        "service_payloads": make_payload_rows(
            SERVICE, [random_registration(random_name()) for _ in range(150)]
        ),
        "metric_payloads": make_payload_rows(
            METRIC, with_retries([random_sample() for _ in range(150)])
        ),
        "incident_payloads": make_payload_rows(
            INCIDENT, with_retries([random_incident() for _ in range(80)])
        ),
        "raw_objects": [
            (f"{rng.choice(key_prefixes)}{index}.json", body)
            for index, body in enumerate(bodies)
        ],
    }


def write_tables(tables: dict[str, list[tuple]], output_dir: Path) -> str:
    """Write one Parquet file per table. Tables missing from `tables` are written empty."""
    for table, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(table, []), schema),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)
