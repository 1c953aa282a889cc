"""Test report boundary conditions on small inputs with hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from pulsekeep.functions.times import MICROS_PER_MINUTE
from pulsekeep.operators.catalog import incident_owners
from pulsekeep.operators.incidents import (
    incident_impact,
    peak_concurrent_incidents,
    service_availability,
)
from pulsekeep.operators.ingest_quality import lag_by_service, rejects_by_rule
from pulsekeep.operators.latency import (
    latency_anomalies,
    latency_cpu_fit,
    latency_percentiles,
)
from pulsekeep.operators.monitoring import error_rate_episodes, reporting_gaps
from pulsekeep.operators.summaries import error_budget_by_service
from pulsekeep.operators.validation import validate_payloads
from pulsekeep.schemas import METRICS
from tests.builders import (
    METRIC,
    time_at,
    body,
    make_df,
    make_incident,
    incidents,
    payloads,
    sample,
    make_metrics_df,
    make_service,
    services,
)
from tests.compare import assert_same_rows, rows_of


def test_incident_impact_intervals_include_start_and_exclude_end(spark):
    error_rates = {-61: "90", -60: "1", -1: "1.01", 0: "2", 9: "4", 10: "90"}
    metrics_df = make_metrics_df(
        spark,
        *[sample(minute=minute, errors=rate) for minute, rate in error_rates.items()],
        sample("other")
    )
    incidents_df = incidents(
        spark, make_incident(), make_incident(duration=0), make_incident("quiet")
    )
    assert sorted(rows_of(incident_impact(incidents_df, metrics_df))) == [
        (1, "alpha", 2, 20, 3, 2, Decimal("1.01")),
        (2, "alpha", 0, 0, None, 2, Decimal("1.01")),
        (3, "quiet", 0, 0, None, 0, None),
    ]


def test_availability_merges_adjacent_incidents_and_clips_to_period(spark):
    intervals = [
        (-5, 10),
        (20, 10),
        (20, 10),
        (30, 5),
        (22, 1),
        (50, 0),
        (99, 60),
        (100, 5),
    ]
    incidents_df = incidents(
        spark,
        *[
            make_incident(minute=start, duration=duration)
            for start, duration in intervals
        ]
    )
    assert sorted(
        rows_of(
            service_availability(
                services(spark, make_service("idle")),
                incidents_df,
                time_at(0),
                time_at(100),
            )
        )
    ) == [
        ("alpha", 3, 21 * MICROS_PER_MINUTE, 15 * MICROS_PER_MINUTE, 0.79),
        ("idle", 0, 0, 0, 1),
    ]


def test_adjacent_incidents_are_not_concurrent(spark):
    intervals = [
        (0, 10),
        (10, 10),
        (30, 100),
        (40, 0),
        (120, 5),
        (120, 5),
        (125, 1),
        (125, 1),
        (130, 1),
    ]
    incidents_df = incidents(
        spark,
        *[
            make_incident(minute=start, duration=duration)
            for start, duration in intervals
        ]
    )
    assert sorted(rows_of(peak_concurrent_incidents(incidents_df))) == [
        (time_at(0), 3, 1, time_at(0)),
        (time_at(120), 5, 3, time_at(120)),
    ]


def test_episode_requires_three_samples_above_threshold_and_matches_adjacent_incident(
    spark,
):
    error_rates = ["6", "6", "5", "5.01", "9", "6", "0", "7", "7", "8"]
    metrics_df = make_metrics_df(
        spark,
        *[
            sample(minute=10 * index, errors=rate)
            for index, rate in enumerate(error_rates)
        ]
    )
    incidents_df = incidents(
        spark,
        make_incident(minute=20, duration=10),
        make_incident(minute=91),
        make_incident("other", 70),
    )
    assert sorted(rows_of(error_rate_episodes(metrics_df, incidents_df))) == [
        ("alpha", 4, time_at(30), time_at(50), 3, 9, True),
        ("alpha", 8, time_at(70), time_at(90), 3, 8, False),
    ]


def test_reporting_gap_must_exceed_three_typical_intervals_and_four_minutes(spark):
    minutes_by_service = {
        "slow": [0, 0, 10, 20, 50, 81],
        "fast": [0, 1, 2, 3, 7, 12],
        "once": [0],
    }
    metrics_df = make_metrics_df(
        spark,
        *[
            sample(name, minute)
            for name, minutes in minutes_by_service.items()
            for minute in minutes
        ]
    )
    assert sorted(rows_of(reporting_gaps(metrics_df))) == [
        ("fast", time_at(7), time_at(12), 5 * MICROS_PER_MINUTE, MICROS_PER_MINUTE),
        (
            "slow",
            time_at(50),
            time_at(81),
            31 * MICROS_PER_MINUTE,
            10 * MICROS_PER_MINUTE,
        ),
    ]


def test_anomaly_must_exceed_three_stddevs_even_with_zero_variance(spark):
    latencies = {
        "flat": [7, 7, 7, 7, 8],
        "on-the-line": [9, 10, 11, 13],
        "over": [9, 10, 11, 14],
        "early": [1, 1, 900],
    }
    metrics_df = make_metrics_df(
        spark,
        *[sample(name, ms=ms) for name, values in latencies.items() for ms in values]
    )
    assert sorted(rows_of(latency_anomalies(metrics_df, baseline=3))) == [
        (5, "flat", time_at(0), 8, 7, 0),
        (13, "over", time_at(0), 14, 10, 1),
    ]


def test_percentiles_use_nearest_rank_and_count_duplicates(spark):
    latencies = [1] * 9 + [2] + [3] * 8 + [50, 100]
    metrics_df = make_metrics_df(
        spark, *[sample(ms=ms) for ms in latencies], sample(minute=-0.001, ms=4)
    )
    assert sorted(rows_of(latency_percentiles(metrics_df))) == [
        ("alpha", date(2026, 3, 28), 1, 4, 4, 4, 4),
        ("alpha", date(2026, 3, 29), 20, 2, 50, 100, 100),
    ]


def test_regression_requires_cpu_variance_and_r_squared_requires_latency_variance(
    spark,
):
    points = {
        "bent": [(0, 0), (1, 3), (2, 3)],
        "level": [(1, 5), (2, 5)],
        "upright": [(1, 5), (1, 6)],
    }
    metrics_df = make_metrics_df(
        spark,
        *[
            sample(name, cpu=cpu, ms=ms)
            for name, pairs in points.items()
            for cpu, ms in pairs
        ]
    )
    expected = [
        ("bent", 3, 1.5, 0.5, 0.75),
        ("level", 2, 0.0, 5.0, None),
        ("upright", 2, None, None, None),
    ]
    assert_same_rows(sorted(rows_of(latency_cpu_fit(metrics_df))), expected)


def test_incident_owner_uses_highest_seq_registration_as_of_event_time(spark):
    teams = [(1, 20, "first"), (2, 10, "second"), (3, 30, "third")]
    registration_rows = [
        (seq, time_at(minute), "alpha", team, "tier-1") for seq, minute, team in teams
    ]
    schema = "seq long, ingested_at timestamp_ntz, service_name string, team string, criticality string"
    incident_rows = [
        (1, "alpha", time_at(9)),
        (2, "alpha", time_at(10)),
        (3, "alpha", time_at(29)),
        (4, "Alpha", time_at(29)),
    ]
    incidents_df = make_df(
        spark, incident_rows, "seq long, service_name string, event_time timestamp_ntz"
    )
    owners_df = incident_owners(
        incidents_df,
        make_df(spark, registration_rows, schema),
        services(spark, make_service(created_at=time_at(99))),
    )
    assert sorted(rows_of(owners_df.select("seq", "team", "registration_seq"))) == [
        (1, "red", None),
        (2, "second", 2),
        (3, "second", 2),
        (4, None, None),
    ]


def test_five_minute_lag_is_on_time_and_equal_timestamps_are_in_order(spark):
    ingest_and_event_minutes = [(5, 0), (6, 0), (7, 12), (7, 13), (8, 12), (14, 13)]
    rows = [
        (seq, "alpha", time_at(ingest_minute), time_at(event_minute))
        for seq, (ingest_minute, event_minute) in enumerate(ingest_and_event_minutes)
    ]
    schema = "seq long, service_name string, ingested_at timestamp_ntz, event_time timestamp_ntz"
    assert sorted(
        rows_of(
            lag_by_service(
                make_df(spark, [*rows, (9, "ahead", time_at(0), time_at(1))], schema)
            )
        )
    ) == [
        ("ahead", 1, 0, 0, 0, -MICROS_PER_MINUTE),
        ("alpha", 6, 1, 1, 1, 6 * MICROS_PER_MINUTE),
    ]


@pytest.mark.parametrize(
    "traffic, expected",
    [
        ([(100, "2"), (300, "0"), (0, "100")], (400, 2, 0.5, 1.0, False)),
        ([(1, "0.51")], (1, Decimal("0.0051"), 0.51, 1.02, True)),
        ([(0, "100")], (0, 0, None, None, False)),
    ],
)
def test_error_budget_is_not_exceeded_at_exact_limit(spark, traffic, expected):
    metrics_df = make_metrics_df(
        spark, *[sample(requests=requests, errors=rate) for requests, rate in traffic]
    )
    assert_same_rows(
        rows_of(error_budget_by_service(metrics_df)), [("alpha", *expected)]
    )


def test_rejects_count_once_per_violated_rule_in_failing_stage(spark):
    too_long = {"service_name": "x" * 101}
    bodies = [
        body(METRIC, cpu_usage=101, error_rate=None),
        body(METRIC),
        body(METRIC, cpu_usage=-1, **too_long),
    ]
    validated_df = validate_payloads(
        payloads(spark, *bodies, body(METRIC, **too_long), None), METRICS
    )
    assert [row[1:] for row in rows_of(rejects_by_rule({METRICS: validated_df}))] == [
        ("cpu_usage", "range", 2, time_at(1), time_at(3), 3),
        ("body", "malformed", 1, time_at(5), time_at(5), 5),
        ("error_rate", "missing", 1, time_at(1), time_at(1), 1),
        ("service_name", "too_long", 1, time_at(4), time_at(4), 4),
    ]
