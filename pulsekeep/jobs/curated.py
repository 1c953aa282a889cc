"""Batch jobs that refresh the curated zone datasets."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from pulsekeep.operators.batches import fingerprint
from pulsekeep.operators.catalog import extend_history, initialize_history
from pulsekeep.operators.health import daily_service_health
from pulsekeep.operators.ingest_quality import deduplicate_events, find_duplicate_events
from pulsekeep.operators.rollups import HOUR_KEYS, HOURLY_OUTPUT_COLUMNS, hourly_totals
from pulsekeep.operators.sketches import latency_sketches, sketched_percentiles
from pulsekeep.operators.totals import add_totals, mean_columns
from pulsekeep.runtime import cached, run_concurrently, materialize
from pulsekeep.schemas import INCIDENTS, METRICS, SERVICES, PayloadKind
from pulsekeep.sources.store import Store
from pulsekeep.sources.tables import (
    DATE_COLUMN,
    DailyTable,
    OverwriteTable,
    collect_event_dates,
)


def publish_daily_health(
    store: Store, metrics: DataFrame, incidents: DataFrame
) -> None:
    """Compute health scores per service and date, and overwrite the affected date partitions."""
    store.daily_health.replace_dates(daily_service_health(metrics, incidents))


def publish_hourly_rollup(store: Store, metrics: DataFrame) -> None:
    """Aggregate metrics by service and hour, and overwrite the affected date partitions.

    The table stores sums alongside means so that :func:`merge_late_metrics` stays exact.
    """
    store.hourly_rollup.replace_dates(
        hourly_totals(metrics).select("*", *mean_columns())
    )


def merge_late_metrics(store: Store, metrics: DataFrame, batch: str) -> DataFrame:
    """Merge late-arriving metrics of any age into the hourly rollup, once per batch.

    Returns the affected hourly rows after the merge, with ``added_count`` and an ``outcome`` of
    ``inserted`` or ``updated``. Reusing a batch name with different metrics raises an error.
    """
    batch_totals = materialize(hourly_totals(metrics))
    dates = merge_totals(
        store.hourly_rollup,
        batch_totals,
        HOUR_KEYS,
        mean_columns(),
        batch,
        fingerprint(metrics, METRICS.columns),
    )
    counts = batch_totals.select(
        "service_name", "hour_start", col("metric_count").alias("added_count")
    )
    outcome = when(col("metric_count") > col("added_count"), "updated").otherwise(
        "inserted"
    )
    merged = store.hourly_rollup.read(dates).select(*HOURLY_OUTPUT_COLUMNS)
    return merged.join(counts, ["service_name", "hour_start"]).withColumn(
        "outcome", outcome
    )


def merge_totals(
    table: DailyTable,
    batch_totals: DataFrame,
    keys: Sequence[str],
    derived_columns: Sequence[Column],
    batch: str,
    batch_fingerprint: str | None = None,
) -> set[date]:
    """Merge ``batch_totals`` into a table and recompute its ``derived_columns``, once per batch.

    Reads and writes only the affected date partitions, and returns their dates.
    """
    dates = collect_event_dates(batch_totals)
    merged = (
        add_totals(table.read(dates), batch_totals, keys)
        if table.exists()
        else batch_totals
    )
    table.replace_dates(
        merged.select("*", *derived_columns), batch, fingerprint=batch_fingerprint
    )
    return dates


def publish_latency_sketches(store: Store, metrics: DataFrame) -> None:
    """Build latency sketches per service and date, and overwrite the affected date partitions."""
    store.latency_sketches.replace_dates(latency_sketches(metrics))


def estimate_latency_percentiles(
    store: Store, start_date: date = date.min, end_date: date = date.max
) -> DataFrame:
    """Estimate percentiles per service over an inclusive date range, using only the stored sketches."""
    in_range = col(DATE_COLUMN).between(start_date.isoformat(), end_date.isoformat())
    return sketched_percentiles(store.latency_sketches.read().filter(in_range))


def update_change_history(
    store: Store, services: DataFrame, registrations: DataFrame, batch: str
) -> None:
    """Apply a batch of accepted registrations to the change history.

    Batches must be applied in ``seq`` order. ``services`` is the catalog state before the first batch.
    Reusing a batch name with different registrations raises an error.
    """
    table = store.change_history
    with cached(registrations):
        batch_fingerprint = fingerprint(
            registrations, ["seq", "ingested_at", *SERVICES.columns]
        )
        if not table.has_batch(batch, batch_fingerprint):
            history = (
                initialize_history(services)
                if table.commits.latest() is None
                else table.read()
            )
            table.replace(
                extend_history(history, registrations), batch, batch_fingerprint
            )


def deduplicate_event_tables(
    store: Store, metrics: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Write a deduplicated copy of each event table and return the dropped duplicates.

    Each copy has the source columns plus ``copy_count``, the number of source rows for each event.
    """

    def deduplicate_table(
        kind: PayloadKind, events: DataFrame, target_table: OverwriteTable
    ) -> DataFrame:
        target_table.replace(deduplicate_events(events))
        duplicates = find_duplicate_events(events, target_table.read())
        return duplicates.select(
            lit(kind.table).alias("table_name"),
            "id",
            "kept_id",
            "service_name",
            "event_time",
        )

    duplicate_metrics, duplicate_incidents = run_concurrently(
        store.spark,
        lambda: deduplicate_table(METRICS, metrics, store.metrics_without_retries),
        lambda: deduplicate_table(
            INCIDENTS, incidents, store.incidents_without_retries
        ),
    )
    return duplicate_metrics.unionByName(duplicate_incidents)
