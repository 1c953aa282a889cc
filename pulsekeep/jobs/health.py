"""Full, incremental and backfill jobs that publish health scores."""

from collections.abc import Mapping
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from pulsekeep.functions.times import as_utc, timestamp_literal
from pulsekeep.jobs.ingest import ingest_all
from pulsekeep.jobs.storage import init_tables
from pulsekeep.operators.batches import fingerprint
from pulsekeep.operators.health import (
    cast_to_summary_schema,
    end_of_day_health,
    health_by_service,
    with_health_score,
)
from pulsekeep.operators.totals import add_totals, event_totals
from pulsekeep.runtime import cached, run_concurrently, materialize
from pulsekeep.schemas import INCIDENTS, METRICS, PayloadKind
from pulsekeep.sources.snapshots import Snapshot
from pulsekeep.sources.store import Store


def replace_health_summary(store: Store, health: DataFrame, now: datetime) -> None:
    """Overwrite the summary table, giving each row a unique ID and ``now`` as its ``calculated_at``."""
    metadata_columns = {
        "id": monotonically_increasing_id() + 1,
        "calculated_at": timestamp_literal(now),
    }
    store.summary.replace(cast_to_summary_schema(health).withColumns(metadata_columns))


def export_health_snapshot(store: Store, health: DataFrame, now: datetime) -> Snapshot:
    """Write a snapshot without modifying the summary table."""
    with cached(health):
        return store.snapshots.write(health, now)


def publish_health(store: Store, health: DataFrame, now: datetime) -> Snapshot:
    """Overwrite the summary table, then write a snapshot of exactly the rows that were stored."""
    replace_health_summary(store, health, now)
    return store.snapshots.write(store.summary.read(), now)


def run_health_job(
    store: Store, metrics: DataFrame, incidents: DataFrame, now: datetime
) -> Snapshot:
    """Compute and publish all-time health scores for every service. Returns the snapshot's location and size."""
    return publish_health(store, health_by_service(metrics, incidents), now)


def score_store(store: Store, now: datetime) -> Snapshot:
    """Run the equivalent of :func:`run_health_job` on the store's full history, including expired metrics."""
    metric_history = store.metrics.history()
    return publish_health(
        store,
        health_by_service(
            metric_history.rows, store.incidents.read(), metric_history.expired
        ),
        now,
    )


def run_health_pipeline(
    store: Store, payloads: Mapping[PayloadKind, DataFrame], batch: str, now: datetime
) -> Snapshot:
    """Run the end-to-end pipeline: initialize the store if needed, ingest all requests and publish health scores."""
    init_tables(store)
    ingest_all(store, payloads, batch)
    return score_store(store, now)


def backfill_health_snapshots(
    store: Store,
    metrics: DataFrame,
    incidents: DataFrame,
    start_date: date,
    end_date: date,
    expired_totals: DataFrame | None = None,
) -> DataFrame:
    """Write an end-of-day snapshot for each date in an inclusive range, and return their combined rows.

    Each snapshot is timestamped at the midnight after its date. Snapshots with other timestamps are unchanged.
    ``expired_totals`` aggregates rows no longer in ``metrics``, none of which may be later than ``start_date``.
    """
    daily_health = materialize(
        end_of_day_health(metrics, incidents, start_date, end_date, expired_totals),
        "as_of_date",
    )

    def write_snapshot(day: date) -> Snapshot:
        return store.snapshots.write(
            daily_health.filter(col("as_of_date") == day),
            as_utc(day + timedelta(days=1)),
        )

    days = [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    run_concurrently(store.spark, *[partial(write_snapshot, day) for day in days])
    return daily_health


def add_to_health_totals(
    store: Store, metrics: DataFrame, incidents: DataFrame, batch: str
) -> DataFrame:
    """Merge new metrics and incidents into the stored per-service totals, once per batch.

    Returns the totals, means and all-time score for every service with metrics. Reusing a batch name
    with different events raises an error.
    """
    table = store.health_totals
    batch_fingerprint = f"{fingerprint(metrics, METRICS.columns)}/{fingerprint(incidents, INCIDENTS.columns)}"
    previous_totals = table.read() if table.exists() else None
    table.replace(
        add_totals(previous_totals, event_totals(metrics, incidents), ["service_name"]),
        batch,
        batch_fingerprint,
    )
    return with_health_score(table.read())


def run_incremental_health_job(store: Store, now: datetime) -> Snapshot:
    """Publish the same result as :func:`score_store`, reading only events stored since the last incremental run.

    The totals table checkpoints the last processed commit of each source table. If metrics expired
    before they were processed, the totals are recomputed starting from the aggregates saved at expiry.
    """
    table = store.health_totals
    metadata = store.health_totals.note()
    if metadata and "counted" not in metadata:
        raise ValueError(
            f"{table.folder.path} holds totals that did not come from the store's tables"
        )
    checkpoint = metadata.get("counted", [0, 0])
    metrics = store.metrics.history(checkpoint[0])
    incidents = store.incidents.history(checkpoint[1])
    previous_totals = table.read() if metadata else None
    if metrics.expired_until > checkpoint[0]:
        metrics = store.metrics.history()
        incidents = store.incidents.history()
        previous_totals = metrics.expired
    if (new_checkpoint := [metrics.position, incidents.position]) != metadata.get(
        "counted"
    ):
        totals = add_totals(
            previous_totals,
            event_totals(metrics.rows, incidents.rows),
            ["service_name"],
        )
        table.replace(totals, note={"counted": new_checkpoint})
    return publish_health(store, with_health_score(table.read()), now)
