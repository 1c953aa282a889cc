"""Streaming ingestion and deduplication."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import StreamingQuery

from pulsekeep.functions.times import date_literals, timestamp_literal
from pulsekeep.jobs.ingest import ingest, check_and_prune_payloads, quarantine
from pulsekeep.operators.validation import is_accepted
from pulsekeep.runtime import cached, run_concurrently
from pulsekeep.schemas import METRICS, PayloadKind
from pulsekeep.sources.store import Store
from pulsekeep.sources.tables import DATE_COLUMN
from pulsekeep.streaming.schedule import Schedule

RETRY_WINDOW = timedelta(minutes=10)


def stream_ingest(
    store: Store, kind: PayloadKind, payloads: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Ingest requests as they arrive, with exactly-once writes to the table, archive or quarantine."""
    return schedule.start(
        payloads, lambda batch_df, batch_id: ingest(store, kind, batch_df, batch_id)
    )


def stream_drop_retries(
    store: Store,
    payloads: DataFrame,
    schedule: Schedule,
    retry_window: timedelta = RETRY_WINDOW,
) -> StreamingQuery:
    """Deduplicate metric requests that have identical stored values and arrive within ``retry_window``.

    Each micro-batch is anti-joined with stored samples ingested around the same time. Spark's watermark
    deduplication is similar, but would drop new samples from a receiver whose clock is behind.
    """
    table = store.distinct_metrics

    def deduplicate_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(
            check_and_prune_payloads(batch_df, METRICS).drop("payload")
        ) as checked_df:
            valid_df = checked_df.filter(is_accepted()).withColumn(
                DATE_COLUMN, col("event_time").cast("date")
            )
            ingest_ts = col("ingested_at")
            start, end, dates = valid_df.agg(
                F.min(ingest_ts), F.max(ingest_ts), collect_set(DATE_COLUMN)
            ).first()
            deduped_df = valid_df.groupBy(*METRICS.columns, DATE_COLUMN).agg(
                F.max(ingest_ts).alias("ingested_at")
            )
            if dates and table.exists():
                in_window = ingest_ts.between(
                    timestamp_literal(start - retry_window),
                    timestamp_literal(end + retry_window),
                )
                recent_df = table.read().filter(
                    in_window & col(DATE_COLUMN).isin(date_literals(dates))
                )
                deduped_df = deduped_df.join(recent_df, METRICS.columns, "anti")
            run_concurrently(
                store.spark,
                lambda: quarantine(store, "distinct_metrics", checked_df, batch_id),
                lambda: table.append(deduped_df, batch_id),
            )

    return schedule.start(payloads, deduplicate_batch)
