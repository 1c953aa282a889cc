"""Tests for commits, the append, overwrite and daily table types, and store initialization and verification."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when

from pulsekeep.jobs.health import run_health_pipeline
from pulsekeep.jobs.storage import init_tables, load_tables, verify_storage
from pulsekeep.schemas import METRICS
from pulsekeep.sources.files import Folder
from pulsekeep.sources.tables import AppendTable, DailyTable, OverwriteTable
from tests.builders import (
    METRIC,
    START,
    body,
    read_files,
    make_df,
    payloads,
    sample,
    make_metrics_df,
)
from tests.compare import rows_of, sorted_rows

MONDAY = date(2026, 3, 23)
TUESDAY = date(2026, 3, 24)
WEDNESDAY = date(2026, 3, 25)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "odd [name] 100%"))


def test_overwrite_exposes_latest_rows_without_breaking_existing_readers(spark, folder):
    table = OverwriteTable(folder)
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.select((col("id") + 10).alias("id")))
    assert sorted_rows(OverwriteTable(folder).read()) == [(10,), (11,)]
    assert sorted_rows(snapshot_df) == [(0,), (1,)]
    assert [Path(old.path).name for old in table.superseded()] == ["commit=0000000001"]


def test_failed_write_preserves_existing_rows_and_can_be_retried(spark, folder):
    table = OverwriteTable(folder)
    table.replace(spark.range(1))
    failing_df = spark.range(100).select(
        when(col("id") == 99, raise_error("lost")).otherwise(col("id")).alias("id")
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(failing_df, "second")
    assert rows_of(table.read()) == [(0,)]
    table.replace(spark.range(5, 6), "second")
    assert rows_of(table.read()) == [(5,)]


def test_read_ignores_files_without_commit_marker(spark, folder):
    table = AppendTable(folder)
    table.append(spark.range(1), "a")
    spark.range(7, 9).write.parquet((folder / "commit=0000000002-b").path)
    assert rows_of(table.read()) == [(0,)]
    table.append(spark.range(7, 9), "b")
    assert sorted_rows(table.read()) == [(0,), (7,), (8,)]


def test_append_is_idempotent_for_named_batches(spark, folder):
    table = AppendTable(folder)
    for batch in ["day-1", "1", "day-1", None, None]:
        table.append(spark.range(1), batch)
    assert [table.read(batch).count() for batch in (None, "1", "unknown")] == [4, 1, 0]


def test_append_rejects_schema_mismatch_and_unsafe_batch_names(spark, folder):
    table = AppendTable(folder)
    table.append(spark.range(1))
    with pytest.raises(ValueError, match="holds"):
        table.append(spark.range(1).select(lit("text").alias("id")))
    with pytest.raises(ValueError, match="batch name"):
        table.append(spark.range(1), "../elsewhere")


def test_daily_table_overwrites_only_given_date_partitions(spark, folder):
    table = DailyTable(folder)
    schema = "event_date date, version int"
    table.replace_dates(
        make_df(
            spark, [(MONDAY, 1), (TUESDAY, 1), (WEDNESDAY, 1), (date.min, 1)], schema
        )
    )
    table.replace_dates(make_df(spark, [(TUESDAY, 2)], schema), dates=[WEDNESDAY])
    assert sorted(rows_of(table.read())) == [(date.min, 1), (MONDAY, 1), (TUESDAY, 2)]
    assert rows_of(table.read([TUESDAY, WEDNESDAY])) == [(TUESDAY, 2)]
    assert [Path(old.path).name for old in table.superseded()] == [
        f"event_date={TUESDAY}",
        f"event_date={WEDNESDAY}",
    ]


def test_compaction_preserves_rows_batches_and_metadata_of_overwrite_and_daily_tables(
    spark, folder
):
    overwrite_table = OverwriteTable(folder / "whole")
    daily_table = DailyTable(folder / "daily")
    for version, days in enumerate([[MONDAY, TUESDAY, WEDNESDAY], [TUESDAY]]):
        df = make_df(
            spark, [(day, version) for day in days], "event_date date, version int"
        )
        overwrite_table.replace(df, f"v{version}", note={"version": version})
        daily_table.replace_dates(
            df, f"v{version}", [WEDNESDAY], note={"version": version}
        )
    assert overwrite_table.superseded() == []
    for table in (overwrite_table, daily_table):
        rows_before = sorted_rows(table.read())
        assert len(table.compact()) == 2
        assert (
            sorted_rows(table.read()),
            table.has_batch("v0"),
            table.note()["version"],
        ) == (rows_before, True, 1)


def test_init_creates_empty_tables_with_declared_schemas(store):
    init_tables(store)
    for table in store.tables.values():
        assert table.read().schema == table.stored_schema() == table.schema
        assert table.read().count() == 0


def test_init_and_load_are_idempotent(spark, store):
    load_tables(store, metrics=make_metrics_df(spark, sample(), sample()))
    files_before = read_files(store.root.path)
    init_tables(store)
    load_tables(store, metrics=make_metrics_df(spark, sample(), sample()))
    assert read_files(store.root.path) == files_before


def test_load_rejects_table_in_use(spark, store):
    store.metrics.append(make_metrics_df(spark, sample()), "live")
    with pytest.raises(ValueError, match="in use"):
        load_tables(store, metrics=make_metrics_df(spark, sample()))


def test_verify_storage_reports_contents_without_modifying_store(spark, store):
    run_health_pipeline(
        store, {METRICS: payloads(spark, *[body(METRIC)] * 12)}, "first", START
    )
    files_before = read_files(store.root.path)
    report = verify_storage(store)
    assert (report.tables, report.zones) == (
        list(store.tables),
        ["raw", "processed", "curated"],
    )
    assert dict(rows_of(report.amounts))["raw/metrics"] == 12
    keys_per_prefix = sorted_rows(report.first_keys.groupBy("key_prefix").count())
    assert keys_per_prefix == [("metrics/", 10), ("service_health_summary/", 1)]
    assert rows_of(report.health.select("service_name", "calculated_at")) == [
        ("alpha", START)
    ]
    assert read_files(store.root.path) == files_before


def test_verify_storage_reports_zero_counts_for_missing_store(store):
    assert [count for _, count in rows_of(verify_storage(store).amounts)] == [0] * 8
    assert not store.root.exists()
