"""Compact small batches and expire old metrics to limit storage use and read times in a long-running store."""

from datetime import datetime
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from pulsekeep.operators.health import with_health_score
from pulsekeep.operators.totals import add_totals, event_totals
from pulsekeep.runtime import run_concurrently, empty_dataframe
from pulsekeep.schemas import EVENT_KINDS, INCIDENTS_SCHEMA
from pulsekeep.sources.files import Folder
from pulsekeep.sources.store import Store


def compact_tables(store: Store) -> list[Folder]:
    """Compact every table and the raw archive into a few large files without changing any rows.

    Returns the superseded folders, which can be deleted once in-flight readers have finished.
    Each table is compacted atomically, so the job is safe to retry after a failure.
    """
    compaction_tasks = [table.compact for table in store.datasets() if table.exists()]
    compaction_tasks += [
        partial(store.raw.compact_archive, kind) for kind in EVENT_KINDS
    ]
    return list(chain.from_iterable(run_concurrently(store.spark, *compaction_tasks)))


def expire_old_samples(store: Store, cutoff: datetime) -> None:
    """Remove samples older than ``cutoff`` from the metrics table, retaining their per-service totals.

    All-time scores stay exact. Late-arriving samples are retained until the next expiry, regardless
    of age. The operation is idempotent and does not modify the raw zone.
    """

    def aggregate_expired(
        samples: DataFrame, previous_totals: DataFrame | None
    ) -> DataFrame:
        return add_totals(
            previous_totals,
            event_totals(samples, empty_dataframe(store.spark, INCIDENTS_SCHEMA)),
            ["service_name"],
        )

    store.metrics.expire(cutoff, aggregate_expired)


def retention_report(store: Store) -> DataFrame:
    """Return expired and retained sample counts and the all-time score for every service that ever had a sample."""
    metric_history = store.metrics.history()
    totals = add_totals(
        metric_history.expired,
        event_totals(metric_history.rows, store.incidents.read()),
        ["service_name"],
    )
    retained_stats = metric_history.rows.groupBy("service_name").agg(
        count("*").alias("kept"), F.min("event_time").alias("oldest")
    )
    retained_count = coalesce("kept", lit(0))
    return (
        with_health_score(totals)
        .join(retained_stats, "service_name", "left")
        .select(
            "service_name",
            (col("metric_count") - retained_count).alias("expired_count"),
            retained_count.alias("kept_count"),
            col("oldest").alias("oldest_kept_at"),
            "total_requests",
            "incident_count",
            "health_score",
        )
    )
