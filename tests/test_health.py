"""Tests for health scoring, the health job and its snapshots."""

import json
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from pulsekeep.jobs.health import (
    add_to_health_totals,
    backfill_health_snapshots,
    run_health_job,
    run_incremental_health_job,
)
from pulsekeep.operators.health import HEALTH_COLUMNS, score_changes, service_health
from pulsekeep.plans import health as plans
from pulsekeep.plans.streams import STREAM_SERVICE_HEALTH_SQL
from pulsekeep.sources.snapshots import RECORDS_PER_TASK, Snapshots
from tests.builders import (
    START,
    time_at,
    make_incident,
    incidents,
    sample,
    make_metrics_df,
    settings,
    write_files,
)
from tests.compare import assert_matches_sql, rows_of, sorted_rows


@pytest.fixture
def no_incidents(spark):
    return incidents(spark)


def read_snapshot(snapshot):
    return json.loads(Path(snapshot.path).read_text())


def test_health_scores_match_hand_calculated_values(spark):
    metrics = make_metrics_df(
        spark,
        sample("alpha", cpu="10.00", memory="20", ms=100, requests=1000, errors="1.00"),
        sample("alpha", cpu="10.01", memory="30", ms=101, requests=10, errors="1.01"),
        sample("beta", cpu="0", memory="0", ms=0, requests=0, errors="0"),
        *[
            sample(
                "gamma",
                cpu="99.85",
                memory="100",
                ms=900,
                requests=2**31 - 1,
                errors="15",
            )
        ]
        * 2,
    )
    incidents_df = incidents(
        spark,
        *[
            make_incident(name)
            for name in ("alpha", "alpha", "alpha", "gamma", "no-samples")
        ],
    )
    assert [
        " ".join(map(str, row))
        for row in rows_of(service_health(metrics, incidents_df))
    ] == [
        "gamma 99.85 100.00 900.00 15.00 4294967294 1 -30.49",
        "alpha 10.01 25.00 100.50 1.01 1010 3 87.42",
        "beta 0.00 0.00 0.00 0.00 0 0 100.00",
    ]


def test_mean_is_not_rounded_twice(spark, no_incidents):
    metrics = make_metrics_df(
        spark, sample(errors="50"), *[sample(errors="0")] * 10_000
    )
    assert service_health(metrics, no_incidents).first().avg_error_rate == 0


def test_health_job_plan_returns_latest_summary(spark, odd_data):
    summary = plans.run_health_job(spark, odd_data)
    assert_matches_sql(
        summary.select(*HEALTH_COLUMNS), STREAM_SERVICE_HEALTH_SQL, odd_data
    )
    rows = summary.collect()
    assert {row.calculated_at for row in rows} == {datetime(2026, 4, 2, 0, 5)}
    assert len({row.id for row in rows}) == len(rows)


def test_each_run_overwrites_summary_and_adds_snapshot(spark, store, no_incidents):
    first = run_health_job(
        store, make_metrics_df(spark, sample("gone")), no_incidents, START
    )
    tokyo_time = datetime(2026, 3, 29, 11, 30, 0, 250000, timezone(timedelta(hours=9)))
    second = run_health_job(
        store,
        make_metrics_df(spark, sample("fine"), sample("ill", errors="9")),
        no_incidents,
        tokyo_time,
    )

    assert sorted_rows(store.summary.read().select("service_name")) == [
        ("fine",),
        ("ill",),
    ]
    assert store.snapshots.keys() == [
        first.object_key,
        "service_health_summary/2026/03/29/20260329T023000Z.json",
    ]
    assert (first.record_count, second.record_count) == (1, 2)
    assert read_snapshot(first) == {
        "dataset": "service_health_summary",
        "calculated_at": "2026-03-29T00:00:00+00:00",
        "records": [
            dict(zip(HEALTH_COLUMNS, ["gone", 10.0, 20.0, 100.0, 1.0, 10, 0, 89.0]))
        ],
    }
    assert read_snapshot(second)["calculated_at"] == "2026-03-29T02:30:00.250000+00:00"
    assert [record["service_name"] for record in read_snapshot(second)["records"]] == [
        "ill",
        "fine",
    ]


def test_run_without_metrics_clears_summary_and_writes_empty_snapshot(
    spark, store, no_incidents
):
    run_health_job(store, make_metrics_df(spark, sample()), no_incidents, time_at(0))
    snapshot = run_health_job(
        store, make_metrics_df(spark), incidents(spark, make_incident()), time_at(5)
    )
    assert (store.summary.read().count(), read_snapshot(snapshot)["records"]) == (0, [])


def test_overflow_fails_run_and_preserves_previous_summary(spark, store, no_incidents):
    run_health_job(store, make_metrics_df(spark, sample()), no_incidents, time_at(0))
    with pytest.raises(SparkRuntimeException, match="does not fit"):
        run_health_job(
            store,
            make_metrics_df(spark, sample(ms=2**31 - 1)),
            no_incidents,
            time_at(5),
        )
    assert (
        rows_of(store.summary.read().select("calculated_at")),
        len(store.snapshots.keys()),
    ) == ([(time_at(0),)], 1)
    run_health_job(store, make_metrics_df(spark, sample()), no_incidents, time_at(5))
    assert rows_of(store.summary.read().select("calculated_at")) == [(time_at(5),)]


def test_parallel_snapshot_write_produces_single_splittable_file(
    spark, store, no_incidents
):
    metrics = make_metrics_df(
        spark, *[sample(f'"s",\n    }}{i}]}}', ms=i % 7) for i in range(50)]
    )
    health = service_health(metrics, no_incidents)
    snapshots = Snapshots(store.zones["processed"], records_per_task=4)
    snapshot = snapshots.write(health, START)
    names = [row.service_name for row in health.collect()]
    assert [
        record["service_name"] for record in read_snapshot(snapshot)["records"]
    ] == names
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "401"}):
        records = sorted(
            rows_of(snapshots.read().select("record_no", "service_name", "dataset"))
        )
    assert records == [
        (record_no, name, "service_health_summary")
        for record_no, name in enumerate(names, 1)
    ]


def test_snapshot_exceeding_records_per_task_is_valid_json(spark, store):
    id_col = col("id")
    health = spark.range(RECORDS_PER_TASK + 1).select(
        *[(-id_col).alias(name) for name in HEALTH_COLUMNS]
    )
    records = read_snapshot(store.snapshots.write(health, START))["records"]
    assert [record["health_score"] for record in records] == list(
        range(-RECORDS_PER_TASK, 1)
    )


@pytest.mark.parametrize("indent", [2, None])
def test_score_changes_compare_only_consecutive_snapshots(
    spark, store, no_incidents, indent
):
    external_snapshot = {
        "calculated_at": "2026-03-29T02:00:00+00:00",
        "records": [{"service_name": "a", "health_score": 90.1}],
    }
    key = "service_health_summary/2026/03/29/20260329T020000Z.json"
    write_files(
        store.snapshots.folder.path, {key: json.dumps(external_snapshot, indent=indent)}
    )
    for minute, names in ((125, "ab"), (130, ""), (135, "a")):
        run_health_job(
            store,
            make_metrics_df(spark, *map(sample, names)),
            no_incidents,
            time_at(minute),
        )
    assert sorted(rows_of(score_changes(store.snapshots.read()))) == [
        (time_at(120), "a", Decimal("90.10"), None, None),
        (time_at(125), "a", 89, Decimal("90.10"), Decimal("-1.10")),
        (time_at(125), "b", 89, None, None),
        (time_at(135), "a", 89, None, None),
    ]


def test_backfill_overwrites_only_snapshots_in_date_range(spark, store, no_incidents):
    backfill_health_snapshots(
        store,
        make_metrics_df(spark, sample("old")),
        no_incidents,
        date(2026, 3, 28),
        date(2026, 3, 30),
    )
    backfill_health_snapshots(
        store,
        make_metrics_df(spark, sample("new")),
        no_incidents,
        date(2026, 3, 30),
        date(2026, 3, 30),
    )
    assert sorted_rows(
        store.snapshots.read().select("calculated_at", "service_name")
    ) == [
        ("2026-03-29T00:00:00+00:00", None),
        ("2026-03-30T00:00:00+00:00", "old"),
        ("2026-03-31T00:00:00+00:00", "new"),
    ]


def test_add_to_health_totals_is_idempotent_per_batch(spark, store, no_incidents):
    assert (
        add_to_health_totals(
            store, make_metrics_df(spark), incidents(spark, make_incident()), "first"
        ).count()
        == 0
    )
    for batch in ("second", "third", "second"):
        scores = add_to_health_totals(
            store, make_metrics_df(spark, sample()), no_incidents, batch
        )
    assert rows_of(scores.select("metric_count", "incident_count", "health_score")) == [
        (2, 1, Decimal("88.50"))
    ]
    with pytest.raises(ValueError, match="already ingested"):
        add_to_health_totals(
            store, make_metrics_df(spark, sample(minute=1)), no_incidents, "second"
        )


def test_incremental_job_matches_full_recompute(spark, store):
    batches = [
        (store.metrics, make_metrics_df(spark, sample(cpu="10.01"))),
        (store.incidents, incidents(spark, make_incident())),
        (store.metrics, make_metrics_df(spark, sample(), sample("beta"), first_id=2)),
    ]
    for minute, (table, batch_df) in enumerate(batches):
        table.append(batch_df)
        run_incremental_health_job(store, time_at(minute))
    run_incremental_health_job(store, time_at(10))
    expected_df = service_health(store.metrics.read(), store.incidents.read())
    assert sorted_rows(store.summary.read().select(*HEALTH_COLUMNS)) == sorted_rows(
        expected_df
    )
