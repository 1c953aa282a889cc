"""Compaction and expiry preserve results, regardless of the operations that run before or after them."""

import shutil
from pathlib import Path

import pytest

from pulsekeep.jobs.health import run_incremental_health_job, score_store
from pulsekeep.jobs.ingest import ingest_events, read_receipts
from pulsekeep.jobs.retention import (
    compact_tables,
    expire_old_samples,
    retention_report,
)
from pulsekeep.operators.health import HEALTH_COLUMNS, service_health
from pulsekeep.schemas import METRICS
from pulsekeep.sources import commits
from pulsekeep.sources.files import Folder
from pulsekeep.sources.store import Store
from tests.builders import (
    METRIC,
    time_at,
    body,
    read_files,
    make_incident,
    incidents,
    payloads,
    sample,
    make_metrics_df,
)
from tests.compare import rows_of, sorted_rows

MINUTES_PER_DAY = 24 * 60


def delete_folders(folders):
    for folder in folders:
        shutil.rmtree(folder.path)


def test_compaction_preserves_data_and_batch_idempotency_after_cleanup(spark, store):
    batches = {
        name: payloads(spark, body(METRIC, cpu_usage=len(name)), "{").coalesce(1)
        for name in ("a", "bb")
    }
    for name, payloads_df in batches.items():
        ingest_events(store, METRICS, payloads_df, name)

    def read_contents(source):
        dfs = (
            source.metrics.read_with_origin(),
            source.raw.objects(),
            source.quarantine("metrics").read(),
        )
        return [sorted_rows(df) for df in (*dfs, read_receipts(source, METRICS, "bb"))]

    before = read_contents(store)
    pre_compaction_df = store.metrics.read()
    superseded = compact_tables(store)
    assert sorted(folder.path for folder in superseded) == sorted(
        folder.path for folder in store.superseded()
    )
    assert (
        len(superseded),
        pre_compaction_df.count(),
        len(store.metrics.read().inputFiles()),
    ) == (6, 2, 1)
    delete_folders(superseded)

    reopened = Store(spark, store.root.path)
    ingest_events(reopened, METRICS, batches["a"], "a")
    assert (
        read_contents(reopened),
        compact_tables(reopened),
        reopened.metrics.highest_id(),
    ) == (before, [], 4)
    with pytest.raises(ValueError, match="already ingested"):
        ingest_events(reopened, METRICS, batches["bb"], "a")


def test_compaction_loses_no_data_on_failure_or_concurrent_append(
    spark, store, monkeypatch
):
    table = store.metrics
    original_write_text = Folder.write_text
    for metric_id in (1, 2):
        table.append(make_metrics_df(spark, sample(), first_id=metric_id))

    def fail_write(*_):
        raise OSError("a staged crash")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "write_text", fail_write)
        table.compact()
    assert table.read().count() == 2

    def append_before_write(*args):
        monkeypatch.undo()
        table.append(make_metrics_df(spark, sample(), first_id=3))
        original_write_text(*args)

    monkeypatch.setattr(Folder, "write_text", append_before_write)
    assert len(table.compact()) == 2
    assert (sorted_rows(table.read().select("id")), table.highest_id()) == (
        [(1,), (2,), (3,)],
        3,
    )


def test_compaction_merges_small_commits_without_rewriting_large_commit(
    spark, store, monkeypatch
):
    monkeypatch.setattr(commits, "SETTLED_BYTES", 0)
    store.metrics.append(
        make_metrics_df(
            spark, *[sample(minute=day * MINUTES_PER_DAY) for day in range(5)]
        ),
        "large",
    )
    for metric_id in (6, 7, 8):
        store.metrics.append(
            make_metrics_df(spark, sample(), first_id=metric_id), f"small-{metric_id}"
        )
    assert [Path(folder.path).name[-7:] for folder in store.metrics.compact()] == [
        "small-6",
        "small-7",
        "small-8",
    ]


def test_compaction_and_expiry_preserve_health_scores(spark, store):
    service_minutes = [
        ("alpha", -MINUTES_PER_DAY),
        ("gone", -1),
        ("alpha", 30),
        ("alpha", -5),
        ("late", -9),
    ]
    samples = [
        sample(name, minute, cpu=f"10.0{index}")
        for index, (name, minute) in enumerate(service_minutes)
    ]
    store.incidents.append(incidents(spark, make_incident(minute=-MINUTES_PER_DAY)))

    def append_sample(index):
        store.metrics.append(make_metrics_df(spark, samples[index], first_id=index))

    def run_and_assert_summary(job, sample_count):
        job(store, time_at(sample_count))
        expected_df = service_health(
            make_metrics_df(spark, *samples[:sample_count]), store.incidents.read()
        )
        assert sorted_rows(store.summary.read().select(*HEALTH_COLUMNS)) == sorted_rows(
            expected_df
        )

    append_sample(0)
    run_and_assert_summary(run_incremental_health_job, 1)
    append_sample(1)
    compact_tables(store)
    run_and_assert_summary(run_incremental_health_job, 2)

    append_sample(2)
    append_sample(3)
    expire_old_samples(store, time_at(30))
    files_before = read_files(store.root.path)
    expire_old_samples(store, time_at(30))
    assert read_files(store.root.path) == files_before
    delete_folders(store.metrics.superseded())
    append_sample(4)
    run_and_assert_summary(run_incremental_health_job, 5)
    compact_tables(store)
    run_and_assert_summary(score_store, 5)
    assert [row[:4] for row in sorted(rows_of(retention_report(store)))] == [
        ("alpha", 2, 1, time_at(30)),
        ("gone", 1, 0, None),
        ("late", 0, 1, time_at(-9)),
    ]


def test_earlier_cutoff_does_not_restore_rows_and_expired_ids_are_not_reused(
    spark, store
):
    store.metrics.append(
        make_metrics_df(
            spark, sample(minute=MINUTES_PER_DAY), sample(minute=3 * MINUTES_PER_DAY)
        )
    )
    expire_old_samples(store, time_at(2 * MINUTES_PER_DAY))
    store.metrics.append(
        make_metrics_df(
            spark,
            sample(minute=MINUTES_PER_DAY),
            sample(minute=-MINUTES_PER_DAY),
            first_id=3,
        )
    )
    expire_old_samples(store, time_at(0))
    delete_folders(store.metrics.superseded())
    assert (
        sorted_rows(store.metrics.read().select("id")),
        store.metrics.highest_id(),
    ) == ([(2,), (3,)], 4)
