"""Commands that run streaming jobs over landing folders."""

from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pulsekeep.cli.options import (
    KIND_OPTION,
    KIND_BY_NAME,
    NOW_OPTION,
    SOURCE_OPTION,
    STORE_OPTION,
    CommandRegistry,
    Option,
)
from pulsekeep.jobs.storage import init_tables
from pulsekeep.operators.validation import accepted_payloads
from pulsekeep.schemas import INCIDENTS, METRICS, PayloadKind
from pulsekeep.sources.landing import BATCH_BYTES, stream_payloads
from pulsekeep.sources.store import Store
from pulsekeep.streaming import alerts, health, incidents, ingest
from pulsekeep.streaming.schedule import DEFAULT_INTERVAL, Schedule

command = CommandRegistry()

STREAM_OPTIONS = [
    STORE_OPTION,
    Option(
        "--checkpoint", required=True, help="the restart location; one for each job"
    ),
    Option(
        "--interval",
        default=DEFAULT_INTERVAL,
        help="the time between micro-batches (default: %(default)s)",
    ),
    Option("--once", action="store_true", help="take what has arrived and stop"),
]
BATCH_SIZE_KWARGS = {
    "type": int,
    "help": "the size of a micro-batch while there is a backlog",
}
FILE_STREAM_OPTIONS = [
    *STREAM_OPTIONS,
    Option("--batch-bytes", default=BATCH_BYTES, **BATCH_SIZE_KWARGS),
]
METRIC_LANDING_OPTION = Option(
    "--metrics", required=True, help="a landing folder of metrics"
)
INCIDENT_LANDING_OPTION = Option(
    "--incidents", required=True, help="a landing folder of incidents"
)


@command(KIND_OPTION, SOURCE_OPTION, *FILE_STREAM_OPTIONS)
def stream_ingest(spark: SparkSession, arguments: Namespace) -> None:
    """Ingest requests of one payload kind as they arrive."""
    _run_streaming_job(
        spark,
        arguments,
        ingest.stream_ingest,
        KIND_BY_NAME[arguments.kind],
        _read_payload_stream(spark, arguments, "source"),
    )


@command(*STREAM_OPTIONS)
def stream_health(spark: SparkSession, arguments: Namespace) -> None:
    """Publish health scores over all data in the store's tables and write a snapshot on each trigger."""
    _run_streaming_job(spark, arguments, health.scheduled_health_refresh)


@command(METRIC_LANDING_OPTION, INCIDENT_LANDING_OPTION, *FILE_STREAM_OPTIONS)
def stream_landed_health(spark: SparkSession, arguments: Namespace) -> None:
    """Publish health scores directly from landing folders to a store that does not persist events."""
    event_streams = [
        _read_event_stream(spark, arguments, kind) for kind in (METRICS, INCIDENTS)
    ]
    _run_streaming_job(spark, arguments, health.stream_service_health, *event_streams)


@command(METRIC_LANDING_OPTION, *FILE_STREAM_OPTIONS)
def stream_windows(spark: SparkSession, arguments: Namespace) -> None:
    """Maintain sliding-window traffic, error and latency aggregates per environment."""
    _run_streaming_job(
        spark,
        arguments,
        health.stream_metric_windows,
        _read_event_stream(spark, arguments, METRICS),
    )


@command(METRIC_LANDING_OPTION, *FILE_STREAM_OPTIONS)
def stream_drop_retries(spark: SparkSession, arguments: Namespace) -> None:
    """Maintain a table of metric samples with client retries deduplicated."""
    _run_streaming_job(
        spark,
        arguments,
        ingest.stream_drop_retries,
        _read_payload_stream(spark, arguments, METRICS.name),
    )


@command(
    METRIC_LANDING_OPTION, *STREAM_OPTIONS, Option("--batch-bytes", **BATCH_SIZE_KWARGS)
)
def stream_alerts(spark: SparkSession, arguments: Namespace) -> None:
    """Log when alerts for sustained high error rates fire and resolve.

    By default a backlog is processed in one micro-batch, because out-of-order batches force reprocessing.
    """
    _run_streaming_job(
        spark,
        arguments,
        alerts.stream_error_alerts,
        _read_event_stream(spark, arguments, METRICS),
    )


@command(METRIC_LANDING_OPTION, NOW_OPTION, *FILE_STREAM_OPTIONS)
def stream_silence(spark: SparkSession, arguments: Namespace) -> None:
    """Track registered services that have stopped reporting metrics."""
    _run_streaming_job(
        spark,
        arguments,
        alerts.stream_silent_services,
        _read_event_stream(spark, arguments, METRICS),
        now=arguments.now,
    )


@command(INCIDENT_LANDING_OPTION, *FILE_STREAM_OPTIONS)
def stream_bursts(spark: SparkSession, arguments: Namespace) -> None:
    """Group incidents into bursts per service."""
    _run_streaming_job(
        spark,
        arguments,
        incidents.stream_incident_bursts,
        _read_event_stream(spark, arguments, INCIDENTS),
    )


@command(METRIC_LANDING_OPTION, INCIDENT_LANDING_OPTION, *FILE_STREAM_OPTIONS)
def stream_incident_hours(spark: SparkSession, arguments: Namespace) -> None:
    """Maintain a table of each service's metrics for the hours in which it had incidents."""
    event_streams = [
        _read_event_stream(spark, arguments, kind) for kind in (METRICS, INCIDENTS)
    ]
    _run_streaming_job(
        spark, arguments, incidents.stream_incident_metrics, *event_streams
    )


def _read_payload_stream(
    spark: SparkSession, arguments: Namespace, option_name: str
) -> DataFrame:
    return stream_payloads(
        spark, getattr(arguments, option_name), arguments.batch_bytes
    )


def _read_event_stream(
    spark: SparkSession, arguments: Namespace, kind: PayloadKind
) -> DataFrame:
    """Stream accepted requests from a landing folder as event rows, using ``seq`` as the id."""
    return accepted_payloads(
        _read_payload_stream(spark, arguments, kind.name), kind
    ).withColumnRenamed("seq", "id")


def _run_streaming_job(
    spark: SparkSession,
    arguments: Namespace,
    job: Callable[..., StreamingQuery],
    *job_args: object,
    **job_kwargs: object
) -> None:
    store = Store(spark, arguments.store)
    init_tables(store)
    schedule = Schedule(
        arguments.checkpoint, None if arguments.once else arguments.interval
    )
    job(store, *job_args, schedule, **job_kwargs).awaitTermination()
