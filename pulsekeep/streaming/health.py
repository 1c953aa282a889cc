"""Streaming health scores and traffic metrics."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pulsekeep.functions.times import utc_now
from pulsekeep.jobs.curated import merge_totals
from pulsekeep.jobs.health import publish_health, run_incremental_health_job
from pulsekeep.operators.health import with_health_score
from pulsekeep.operators.rollups import WINDOW_KEYS, window_totals
from pulsekeep.operators.totals import event_totals, mean_column
from pulsekeep.runtime import cached
from pulsekeep.sources.store import Store
from pulsekeep.streaming.schedule import Schedule, tick_stream


def scheduled_health_refresh(
    store: Store, schedule: Schedule, clock: Callable[[], datetime] = utc_now
) -> StreamingQuery:
    """Publish health scores for all stored data on every trigger, even when there is no new data.

    Other jobs may append to the tables concurrently. Each refresh reads only the rows added since the
    previous one, including across restarts, and counts each row exactly once.
    """

    def refresh(_tick_df: DataFrame, _batch_id: str) -> None:
        run_incremental_health_job(store, _next_unused_snapshot_time(store, clock()))

    return schedule.start(tick_stream(store.spark), refresh)


def stream_service_health(
    store: Store,
    metrics: DataFrame,
    incidents: DataFrame,
    schedule: Schedule,
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Publish all-time scores to the summary table and a snapshot whenever either stream has new data.

    The state is one row of totals per service. It includes services that so far have only
    incidents, which are counted once the service's first sample arrives.

    The streams must contain the full history. A store that already has events is rejected, since its
    summary would be overwritten with only the streamed data; see :func:`scheduled_health_refresh`.
    """

    def refresh(totals_df: DataFrame, _batch_id: str) -> None:
        if store.metrics.commits.latest() or store.incidents.commits.latest():
            raise ValueError(
                f"{store.root.path} holds events of its own; refresh its health from its tables"
            )
        with cached(totals_df):
            publish_health(
                store,
                with_health_score(totals_df),
                _next_unused_snapshot_time(store, clock()),
            )

    return schedule.start(event_totals(metrics, incidents), refresh, mode="complete")


def stream_metric_windows(
    store: Store, metrics: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Maintain sliding-window aggregates per environment, using the service catalogue at processing time.

    The output table is the only state, so a sample updates its windows no matter how late it arrives.
    """

    def update_windows(batch_df: DataFrame, batch_id: str) -> None:
        with cached(window_totals(batch_df, store.services.read())) as batch_totals:
            merge_totals(
                store.metric_windows,
                batch_totals,
                WINDOW_KEYS,
                [mean_column("error_rate")],
                batch_id,
            )

    return schedule.start(metrics, update_windows)


def _next_unused_snapshot_time(store: Store, now: datetime) -> datetime:
    """Advance ``now`` to the first unused per-second snapshot key, so refreshes do not overwrite each other."""
    while store.snapshots.exists(now):
        now += timedelta(seconds=1)
    return now
