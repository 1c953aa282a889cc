"""Tests for streaming jobs under restarts, micro-batch replays and late data."""

import threading
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from pulsekeep.functions.times import utc_now
from pulsekeep.jobs.storage import load_tables
from pulsekeep.operators.validation import accepted_payloads
from pulsekeep.plans import streams as plans
from pulsekeep.plans.ingest import INGEST_SERVICES_SQL
from pulsekeep.schemas import METRICS, PAYLOAD_SCHEMA, SERVICES
from pulsekeep.sources.commits import CommitLog
from pulsekeep.sources.landing import stream_payloads, write_payloads
from pulsekeep.streaming.alerts import stream_error_alerts, stream_silent_services
from pulsekeep.streaming.health import (
    scheduled_health_refresh,
    stream_metric_windows,
    stream_service_health,
)
from pulsekeep.streaming.incidents import (
    read_candidate_bursts,
    stream_incident_bursts,
    stream_incident_metrics,
)
from pulsekeep.streaming.ingest import stream_drop_retries, stream_ingest
from pulsekeep.streaming.schedule import Schedule
from tests.builders import (
    METRIC,
    SERVICE,
    START,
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
from tests.compare import assert_matches_sql, rows_of, run_sql, sorted_rows

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a function that appends one DataFrame to each input stream and runs a job to completion.

    With ``crash_after``, the job first fails right after committing to the named dataset,
    so that the restart replays the micro-batch.
    """
    original_add = CommitLog.add

    def run_job(job, *input_dfs, crash_after=None):
        streams = []
        for index, df in enumerate(input_dfs):
            df.write.mode("append").parquet(str(tmp_path / f"inbox-{index}"))
            streams.append(
                spark.readStream.schema(df.schema).parquet(
                    str(tmp_path / f"inbox-{index}")
                )
            )
        schedule = Schedule(str(tmp_path / "checkpoint"), interval=None)

        def add_and_crash(commit_log, *args):
            commit = original_add(commit_log, *args)
            if commit_log.folder.path.endswith(crash_after):
                raise OSError("a staged crash")
            return commit

        if crash_after:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="a staged crash"
            ):
                patch.setattr(CommitLog, "add", add_and_crash)
                job(*streams, schedule).awaitTermination()
        job(*streams, schedule).awaitTermination()

    return run_job


def test_ingest_recovers_from_crash_between_table_and_archive_commits(
    spark, store, deliver
):
    job = partial(stream_ingest, store, METRICS)
    deliver(job, payloads(spark, body(METRIC), "{"), crash_after="service_metrics")
    deliver(
        job,
        payloads(spark, body(METRIC), first_seq=3),
        crash_after="event_type=metrics",
    )
    assert sorted_rows(store.metrics.read_with_origin().select("seq")) == [(1,), (3,)]
    assert store.raw.objects().count() == 2
    assert rows_of(store.quarantine("metrics").read().select("seq")) == [(2,)]


def test_new_checkpoint_location_is_not_treated_as_replay(spark, store, tmp_path):
    payloads(spark, body(METRIC)).write.parquet(str(tmp_path / "inbox"))
    stream_df = spark.readStream.schema(PAYLOAD_SCHEMA).parquet(str(tmp_path / "inbox"))
    for checkpoint in ("one", "other"):
        query = stream_ingest(
            store,
            METRICS,
            stream_df,
            Schedule(str(tmp_path / checkpoint), "100 milliseconds"),
        )
        query.processAllAvailable()
        query.stop()
    assert store.metrics.read().count() == 2


def test_backlog_is_processed_in_size_limited_micro_batches(spark, store, tmp_path):
    for seq in (1, 2):
        write_payloads(
            payloads(spark, body(METRIC), first_seq=seq), str(tmp_path / "landing")
        )
    backlog_df = stream_payloads(spark, str(tmp_path / "landing"), batch_bytes=1)
    stream_ingest(
        store, METRICS, backlog_df, Schedule(str(tmp_path / "checkpoint"), None)
    ).awaitTermination()
    assert (store.metrics.read().count(), len(store.metrics.commits.finished())) == (
        2,
        2,
    )


@pytest.fixture(params=[1, None], ids=["file by file", "at once"])
def interleaved(request, spark, tmp_path):
    """Return a function that streams payloads from a backlog of three files, each holding every third request."""

    def make_stream(bodies):
        for remainder in (0, 2, 1):
            write_payloads(
                payloads(spark, *bodies).filter(f"seq % 3 = {remainder}").coalesce(1),
                str(tmp_path / "in"),
            )
        return stream_payloads(spark, str(tmp_path / "in"), batch_bytes=request.param)

    return make_stream


def test_service_catalog_is_independent_of_micro_batch_boundaries(
    store, interleaved, tmp_path
):
    backlog_df = interleaved(
        [
            body(SERVICE, service_name=name, team=f"team-{seq}")
            for seq, name in enumerate("aabab", 1)
        ]
    )
    stream_ingest(
        store, SERVICES, backlog_df, Schedule(str(tmp_path / "checkpoint"), None)
    ).awaitTermination()
    catalog_df = store.services.read().select("service_name", "team", "created_at")
    assert sorted_rows(catalog_df) == [
        ("a", "team-4", time_at(1)),
        ("b", "team-5", time_at(3)),
    ]


def test_alert_log_is_independent_of_micro_batch_boundaries(
    store, interleaved, tmp_path
):
    backlog_df = interleaved(
        [body(METRIC, error_rate=int(rate)) for rate in "9909990990999909"]
    )
    metrics_df = accepted_payloads(backlog_df, METRICS).withColumnRenamed("seq", "id")
    stream_error_alerts(
        store, metrics_df, Schedule(str(tmp_path / "checkpoint"), None)
    ).awaitTermination()
    alerts_df = store.error_alerts.read().select("metric_id", "alert_state")
    assert sorted(rows_of(alerts_df)) == [
        (6, "raised"),
        (7, "cleared"),
        (13, "raised"),
        (15, "cleared"),
    ]


def test_out_of_order_id_corrects_subsequent_alerts_after_crash(spark, store, deliver):
    job = partial(stream_error_alerts, store)
    high_error = sample(errors="9")
    deliver(job, make_metrics_df(spark, *[high_error] * 7).filter("id <> 5"))
    deliver(
        job,
        make_metrics_df(spark, sample(), first_id=5),
        crash_after="followed_samples",
    )
    deliver(job, make_metrics_df(spark, high_error, first_id=8))
    alerts_df = store.error_alerts.read().select("metric_id", "alert_state")
    assert sorted(rows_of(alerts_df)) == [(3, "raised"), (5, "cleared"), (8, "raised")]


def test_scheduled_refresh_publishes_stored_history_without_new_data(
    spark, store, tmp_path
):
    load_tables(store, metrics=make_metrics_df(spark, sample("old")))
    refreshes = threading.Semaphore(0)

    def clock():
        refreshes.release()
        return START

    query = scheduled_health_refresh(
        store, Schedule(str(tmp_path / "checkpoint"), "10 milliseconds"), clock
    )
    assert all(refreshes.acquire(timeout=120) for _ in range(3))
    query.stop()
    assert len(store.snapshots.keys()) >= 2

    store.metrics.append(
        make_metrics_df(spark, sample("old"), sample("new"), first_id=2)
    )
    scheduled_health_refresh(
        store, Schedule(str(tmp_path / "checkpoint"), None), clock
    ).awaitTermination()
    assert sorted_rows(
        store.summary.read().select("service_name", "total_requests")
    ) == [("new", 10), ("old", 20)]


def test_streaming_health_rejects_store_with_existing_events(spark, store, deliver):
    load_tables(store, metrics=make_metrics_df(spark, sample("old")))
    with pytest.raises(StreamingQueryException, match="holds events of its own"):
        deliver(
            partial(stream_service_health, store),
            make_metrics_df(spark, sample()),
            incidents(spark),
        )


def test_service_id_is_stable_across_replays_and_upserts(spark, store, deliver):
    job = partial(stream_ingest, store, SERVICES)
    deliver(job, payloads(spark, body(SERVICE)))
    original_row = store.services.read().first()
    deliver(
        job,
        payloads(spark, body(SERVICE, team="blue"), first_seq=2),
        crash_after="tables/services",
    )
    assert rows_of(store.services.read().select("id", "team", "created_at")) == [
        (original_row.id, "blue", time_at(1))
    ]


def test_streaming_catalog_matches_batch_except_for_new_ids(spark, odd_data):
    catalog_df = plans.stream_ingest_services(spark, odd_data)
    assert_matches_sql(
        catalog_df.drop("id"),
        f"SELECT * EXCLUDE (id) FROM ({INGEST_SERVICES_SQL})",
        odd_data,
    )
    service_ids = dict(rows_of(catalog_df.select("service_name", "id")))
    assert len(set(service_ids.values())) == len(service_ids)
    assert (
        dict(
            rows_of(run_sql("SELECT service_name, id FROM services", odd_data))
        ).items()
        <= service_ids.items()
    )


def test_health_counts_early_incidents_after_first_sample_and_replay_is_idempotent(
    spark, store, deliver
):
    job = partial(stream_service_health, store, clock=lambda: START)
    deliver(job, make_metrics_df(spark), incidents(spark, make_incident()))
    assert (store.summary.read().count(), len(store.snapshots.keys())) == (0, 1)
    deliver(
        job,
        make_metrics_df(spark, sample()),
        incidents(spark),
        crash_after="service_health_summary",
    )
    summary_df = store.summary.read().select(
        "total_requests", "incident_count", "health_score"
    )
    assert rows_of(summary_df) == [(10, 1, Decimal("88.5"))]
    assert len(store.snapshots.keys()) == 2


def test_late_sample_updates_windows_exactly_once(spark, store, deliver):
    load_tables(store, services=services(spark, make_service()))
    job = partial(stream_metric_windows, store)
    deliver(
        job,
        make_metrics_df(
            spark,
            sample(minute=0),
            sample(minute=30 * MINUTES_PER_DAY),
            sample("unlisted"),
        ),
    )
    deliver(
        job,
        make_metrics_df(spark, sample(minute=5, errors="2")),
        crash_after="metric_windows",
    )
    windows_df = store.metric_windows.read().select(
        "window_start", "metric_count", "avg_error_rate"
    )
    assert sorted(rows_of(windows_df))[:4] == [
        (time_at(-10), 1, 1),
        (time_at(-5), 2, Decimal("1.5")),
        (time_at(0), 2, Decimal("1.5")),
        (time_at(5), 1, 2),
    ]


def test_deduplicates_retries_across_batches_and_tolerates_receiver_clock_skew(
    spark, store, deliver
):
    job = partial(stream_drop_retries, store)
    equivalent_body = body(
        METRIC, cpu_usage="10.50", timestamp="2026-03-29T03:30+01:00"
    )
    deliver(
        job,
        make_df(
            spark,
            [
                (1, time_at(0), body(METRIC)),
                (2, time_at(MINUTES_PER_DAY), body(METRIC, cpu_usage=1)),
            ],
            PAYLOAD_SCHEMA,
        ),
    )
    second_batch = [
        (3, time_at(10), equivalent_body),
        (4, time_at(-MINUTES_PER_DAY), body(METRIC, cpu_usage=2)),
        (5, time_at(10), "{"),
    ]
    deliver(
        job,
        make_df(spark, second_batch, PAYLOAD_SCHEMA),
        crash_after="curated/distinct_metrics",
    )
    assert sorted(rows_of(store.distinct_metrics.read().select("cpu_usage"))) == [
        (1,),
        (2,),
        (Decimal("10.5"),),
    ]
    assert store.quarantine("distinct_metrics").read().count() == 1


def test_keeps_all_distinct_samples_and_deduplicates_within_retry_window(
    spark, odd_data
):
    deduped_rows = rows_of(plans.stream_drop_retries(spark, odd_data))
    sql = f"""
        SELECT count(*), max(ingested_at) - min(ingested_at) <= INTERVAL 10 MINUTE, s.* EXCLUDE (seq)
        FROM ({plans.STREAM_INGEST_METRICS_SQL}) s JOIN metric_payloads USING (seq) GROUP BY ALL
    """
    max_counts = {
        tuple(values): 1 if in_window else count
        for count, in_window, *values in rows_of(run_sql(sql, odd_data))
    }
    assert set(deduped_rows) == set(max_counts)
    assert all(
        deduped_rows.count(values) <= max_count
        for values, max_count in max_counts.items()
    )


def test_error_streaks_and_open_alerts_survive_crashes_and_idle_batches(
    spark, store, deliver
):
    job = partial(stream_error_alerts, store)
    high_error = sample(errors="5.01")
    low_error = sample(errors="5")
    deliver(job, make_metrics_df(spark, high_error, low_error, high_error, high_error))
    deliver(
        job,
        make_metrics_df(spark, high_error, high_error, first_id=5),
        crash_after="error_alerts",
    )
    deliver(job, make_metrics_df(spark, sample("other"), first_id=7))
    deliver(
        job,
        make_metrics_df(spark, low_error, low_error, first_id=8),
        crash_after="error_streaks",
    )
    alerts_df = store.error_alerts.read().select("metric_id", "alert_state")
    assert sorted(rows_of(alerts_df)) == [(5, "raised"), (8, "cleared")]


def test_late_incident_merges_two_bursts_across_midnight(spark, store, deliver):
    job = partial(stream_incident_bursts, store)
    long_burst = [
        make_incident(minute=minute)
        for minute in range(-2 * MINUTES_PER_DAY - 20, -19, 30)
    ]
    deliver(
        job, incidents(spark, *long_burst, make_incident(minute=40, resolved=False))
    )
    assert store.incident_bursts.read().count() == 2
    deliver(
        job, incidents(spark, make_incident(minute=10)), crash_after="incident_bursts"
    )
    assert rows_of(store.incident_bursts.read().drop("event_date")) == [
        (
            "alpha",
            time_at(-2 * MINUTES_PER_DAY - 20),
            time_at(40),
            len(long_burst) + 2,
            1,
        ),
    ]


def test_read_candidate_bursts_prunes_date_partitions(spark, store, deliver):
    deliver(
        partial(stream_incident_bursts, store),
        incidents(
            spark, *[make_incident(minute=day * MINUTES_PER_DAY) for day in range(9)]
        ),
    )
    input_files = read_candidate_bursts(
        store.incident_bursts, [time_at(5 * MINUTES_PER_DAY).date()]
    ).inputFiles()
    assert sorted(file.split("/")[-2] for file in input_files) == [
        f"event_date=2026-04-0{day}" for day in (2, 3, 4)
    ]


def test_incidents_at_minimum_timestamp_form_one_burst(spark, store, deliver):
    for _ in range(2):
        deliver(
            partial(stream_incident_bursts, store),
            incidents(spark, ("alpha", datetime.min, "", "", 0, True)),
        )
    assert rows_of(
        store.incident_bursts.read().select("first_at", "incident_count")
    ) == [(datetime.min, 2)]


def test_incident_metrics_include_samples_regardless_of_arrival_order(
    spark, store, deliver, tmp_path
):
    job = partial(stream_incident_metrics, store)
    deliver(job, make_metrics_df(spark, sample(ms=7)), incidents(spark))
    deliver(
        job,
        make_metrics_df(spark),
        incidents(spark, make_incident(minute=59)),
        crash_after="incident_hours",
    )
    deliver(
        job,
        make_metrics_df(spark, sample(errors="2", ms=5), sample(minute=60)),
        incidents(spark),
    )
    assert rows_of(store.incident_hours.read().drop("event_date")) == [
        ("alpha", time_at(0), 1, 2, Decimal("1.5"), 7)
    ]
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_wall_clock_silence_detection_ignores_future_and_late_samples(
    spark, store, deliver
):
    load_tables(
        store, services=services(spark, make_service("heard"), make_service("ahead"))
    )
    job = partial(stream_silent_services, store)
    current_minute = (utc_now() - START) // timedelta(minutes=1)
    deliver(
        job,
        make_metrics_df(
            spark,
            sample("heard", current_minute - 5),
            sample("ahead", current_minute + 30),
        ),
    )
    deliver(
        job, make_metrics_df(spark, sample("heard", current_minute - MINUTES_PER_DAY))
    )
    assert rows_of(
        store.silent_services.read().select("service_name", "last_seen_at")
    ) == [("ahead", None)]


def test_future_sample_counts_when_its_event_time_is_reached(
    spark, store, deliver, tmp_path
):
    load_tables(store, services=services(spark, make_service()))
    future_df = make_metrics_df(
        spark, sample(minute=120), sample(minute=9 * MINUTES_PER_DAY)
    )
    deliver(
        partial(stream_silent_services, store, now=time_at(0)),
        future_df,
        crash_after="sample_times",
    )
    assert rows_of(store.silent_services.read().select("last_seen_at")) == [(None,)]

    idle_stream = spark.readStream.schema(future_df.schema).parquet(
        str(tmp_path / "inbox-0")
    )
    for now, expected in (
        (time_at(120), []),
        (time_at(MINUTES_PER_DAY), [(time_at(120),)]),
    ):
        stream_silent_services(
            store, idle_stream, Schedule(str(tmp_path / "checkpoint"), None), now
        ).awaitTermination()
        assert rows_of(store.silent_services.read().select("last_seen_at")) == expected
