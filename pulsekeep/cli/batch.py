"""Commands that run batch jobs against a store."""

from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from pulsekeep.cli.options import (
    BATCH_OPTION,
    INGESTED_BATCH_OPTION,
    KIND_OPTION,
    KIND_BY_NAME,
    NOW_OPTION,
    OUTPUT_OPTION,
    SOURCE_OPTION,
    STORE_OPTION,
    CommandRegistry,
    Option,
    resolve_now,
    write_or_show,
    moment,
)
from pulsekeep.functions.json_text import unwrapped
from pulsekeep.functions.times import as_utc
from pulsekeep.jobs import (
    archive,
    curated,
    dashboard,
    health,
    recovery,
    retention,
    storage,
)
from pulsekeep.jobs import ingest as intake
from pulsekeep.operators.batches import to_requests
from pulsekeep.operators.validation import accepted_payloads
from pulsekeep.schemas import KINDS, SERVICES, SUMMARY_TABLE, PayloadKind
from pulsekeep.sources import landing
from pulsekeep.sources.dataset import Dataset
from pulsekeep.sources.event_table import TableSnapshot
from pulsekeep.sources.files import Folder
from pulsekeep.sources.jdbc import JdbcTable
from pulsekeep.sources.raw_zone import RawZone
from pulsekeep.sources.snapshots import Snapshot
from pulsekeep.sources.store import Store
from pulsekeep.sources.tables import DATE_COLUMN

command = CommandRegistry()

LANDING_OPTIONS = [
    Option(f"--{kind.name}", help=f"a landing folder of {kind.name}") for kind in KINDS
]
DATE_RANGE_OPTIONS = [
    Option("--first-date", type=date.fromisoformat, required=True),
    Option("--last-date", type=date.fromisoformat, required=True),
]
TIME_COLUMN_OPTION = Option(
    "--time-column",
    default="timestamp",
    help="event_time in the database (default: %(default)s)",
)


@command(STORE_OPTION)
def init(spark: SparkSession, arguments: Namespace) -> None:
    """Create any missing tables and zones."""
    storage.init_tables(Store(spark, arguments.store))


@command(
    STORE_OPTION, Option("--data", required=True, help="a folder of exported tables")
)
def load(spark: SparkSession, arguments: Namespace) -> None:
    """Load exported Parquet tables into a new store."""
    dataset = Dataset(spark, arguments.data)
    storage.load_tables(
        Store(spark, arguments.store),
        dataset.services,
        dataset.metrics,
        dataset.incidents,
    )


@command(STORE_OPTION, TIME_COLUMN_OPTION)
def load_database(spark: SparkSession, arguments: Namespace) -> None:
    """Fill a new store from the database that spark.pulsekeep.jdbc.url names."""
    source_dfs = [
        JdbcTable.from_settings(spark, kind.table).read(spark) for kind in KINDS
    ]
    renamed_dfs = [
        df.withColumnRenamed(arguments.time_column, "event_time") for df in source_dfs
    ]
    storage.load_tables(Store(spark, arguments.store), *renamed_dfs)


@command(
    STORE_OPTION,
    Option(
        "--table",
        required=True,
        choices=[*(kind.table for kind in KINDS), SUMMARY_TABLE],
    ),
    TIME_COLUMN_OPTION,
)
def export_database(spark: SparkSession, arguments: Namespace) -> None:
    """Replace the rows of a table in the database that spark.pulsekeep.jdbc.url names."""
    df = Store(spark, arguments.store).tables[arguments.table].read()
    JdbcTable.from_settings(spark, arguments.table).replace(
        df.withColumnRenamed("event_time", arguments.time_column)
    )


@command(
    Option(
        "--bodies",
        required=True,
        help="a folder of text files with one request body per line",
    ),
    Option("--landing", required=True, help="the landing folder to add them to"),
    Option("--first-seq", type=int, required=True),
    NOW_OPTION,
)
def land(spark: SparkSession, arguments: Namespace) -> None:
    """Write raw request bodies to a landing folder, assigning sequence numbers in file and line order."""
    lines = landing.read_lines(spark, arguments.bodies)
    landing.write_payloads(
        to_requests(lines, arguments.first_seq, resolve_now(arguments)),
        arguments.landing,
    )


@command(
    KIND_OPTION,
    SOURCE_OPTION,
    Option(
        "--output",
        required=True,
        help="a new folder for the valid and the invalid payloads",
    ),
)
def validate(spark: SparkSession, arguments: Namespace) -> None:
    """Validate requests against the payload model without ingesting them."""
    payloads = landing.read_payloads(spark, arguments.source)
    outputs = intake.validate(
        payloads, KIND_BY_NAME[arguments.kind], Folder(spark, arguments.output)
    )
    print(f"{outputs.passed.count()} valid, {outputs.refused.count()} invalid")


@command(STORE_OPTION, BATCH_OPTION, *LANDING_OPTIONS)
def ingest(spark: SparkSession, arguments: Namespace) -> None:
    """Validate, store and archive a batch of requests."""
    store = Store(spark, arguments.store)
    payloads_by_kind = _read_landing_payloads(spark, arguments)
    storage.init_tables(store)
    intake.ingest_all(store, payloads_by_kind, arguments.batch)
    for kind in payloads_by_kind:
        print(
            f"{kind.name}: {store.quarantine(kind.name).read(arguments.batch).count()} rejected"
        )


@command(
    STORE_OPTION,
    Option(
        "--repair",
        help="a SQL expression of `body` (default: unwrap a string or array)",
    ),
    OUTPUT_OPTION,
)
def reprocess(spark: SparkSession, arguments: Namespace) -> None:
    """Repair quarantined requests and ingest those that now pass validation."""
    store = Store(spark, arguments.store)
    recovery.reprocess_quarantine(
        store, (lambda _: expr(arguments.repair)) if arguments.repair else unwrapped
    )
    write_or_show(recovery.recovery_report(store), arguments)


@command(STORE_OPTION, BATCH_OPTION, *LANDING_OPTIONS, NOW_OPTION)
def ingest_and_score(spark: SparkSession, arguments: Namespace) -> None:
    """Run the end-to-end pipeline: ingest requests, score services and publish the health summary."""
    store = Store(spark, arguments.store)
    _print_snapshot_summary(
        health.run_health_pipeline(
            store,
            _read_landing_payloads(spark, arguments),
            arguments.batch,
            resolve_now(arguments),
        )
    )


@command(
    STORE_OPTION,
    NOW_OPTION,
    Option(
        "--incremental",
        action="store_true",
        help="read only what is new since the last such run",
    ),
)
def score(spark: SparkSession, arguments: Namespace) -> None:
    """Score every service, overwrite the summary table and write a new snapshot."""
    job = (
        health.run_incremental_health_job
        if arguments.incremental
        else health.score_store
    )
    _print_snapshot_summary(job(Store(spark, arguments.store), resolve_now(arguments)))


@command(STORE_OPTION, *DATE_RANGE_OPTIONS)
def backfill_snapshots(spark: SparkSession, arguments: Namespace) -> None:
    """Backfill end-of-day health snapshots for a date range."""
    store = Store(spark, arguments.store)
    history = _require_complete_history(store, arguments.first_date)
    date_range = (arguments.first_date, arguments.last_date)
    health.backfill_health_snapshots(
        store, history.rows, store.incidents.read(), *date_range, history.expired
    )


@command(STORE_OPTION)
def refresh_dashboard(spark: SparkSession, arguments: Namespace) -> None:
    """Publish the six dashboard datasets together."""
    store = Store(spark, arguments.store)
    history = store.metrics.history()
    dashboard.refresh_dashboard(
        store, history.rows, store.incidents.read(), history.expired
    )


@command(STORE_OPTION, *DATE_RANGE_OPTIONS)
def curate(spark: SparkSession, arguments: Namespace) -> None:
    """Publish daily health, the hourly rollup and the latency sketches for a date range."""
    store = Store(spark, arguments.store)
    in_date_range = col(DATE_COLUMN).between(arguments.first_date, arguments.last_date)
    metrics = _require_complete_history(store, arguments.first_date).rows.filter(
        in_date_range
    )
    incidents = store.incidents.read_with_origin().filter(in_date_range)
    curated.publish_daily_health(store, metrics, incidents)
    curated.publish_hourly_rollup(store, metrics)
    curated.publish_latency_sketches(store, metrics)


@command(STORE_OPTION, INGESTED_BATCH_OPTION, OUTPUT_OPTION)
def merge_late(spark: SparkSession, arguments: Namespace) -> None:
    """Merge a late-arriving metrics batch (ingested after the last `curate`) into the hourly rollup."""
    store = Store(spark, arguments.store)
    if not store.metrics.has_batch(arguments.batch):
        raise SystemExit(f"no samples were ingested as batch {arguments.batch}")
    write_or_show(
        curated.merge_late_metrics(
            store, store.metrics.read(arguments.batch), arguments.batch
        ),
        arguments,
    )


@command(STORE_OPTION, BATCH_OPTION, SOURCE_OPTION)
def record_changes(spark: SparkSession, arguments: Namespace) -> None:
    """Update the service catalog's change history from a batch of registrations; run before ingesting them."""
    store = Store(spark, arguments.store)
    registrations = accepted_payloads(
        landing.read_payloads(spark, arguments.source), SERVICES
    )
    curated.update_change_history(
        store, store.services.read(), registrations, arguments.batch
    )


@command(STORE_OPTION, OUTPUT_OPTION)
def remove_retries(spark: SparkSession, arguments: Namespace) -> None:
    """Publish deduplicated copies of the event tables, dropping duplicates caused by retries."""
    store = Store(spark, arguments.store)
    write_or_show(
        curated.deduplicate_event_tables(
            store, store.metrics.read(), store.incidents.read()
        ),
        arguments,
    )


@command(
    STORE_OPTION,
    Option("--raw-zone", help="the zone to restore from (default: the store's own)"),
)
def restore(spark: SparkSession, arguments: Namespace) -> None:
    """Restore events from a raw zone into empty event tables."""
    store = Store(spark, arguments.store)
    zone = (
        RawZone(Folder(spark, arguments.raw_zone)) if arguments.raw_zone else store.raw
    )
    if not zone.folder.exists():
        raise SystemExit(f"there is no raw zone at {zone.folder.path}")
    archive.restore_from_raw_zone(store, zone.objects_to_parse())


@command(STORE_OPTION, NOW_OPTION, OUTPUT_OPTION)
def repair(spark: SparkSession, arguments: Namespace) -> None:
    """Archive stored rows that are missing from the raw zone."""
    write_or_show(
        archive.repair_raw_zone(Store(spark, arguments.store), resolve_now(arguments)),
        arguments,
    )


@command(
    STORE_OPTION,
    Option(
        "--folder",
        default="",
        help="take only this folder of the zone, such as metrics/2026/04",
    ),
)
def compact(spark: SparkSession, arguments: Namespace) -> None:
    """Compact the raw zone's single-object files into larger files."""
    store = Store(spark, arguments.store)
    archive.compact_raw_zone(store, store.raw.loose(arguments.folder))


@command(STORE_OPTION)
def compact_tables(spark: SparkSession, arguments: Namespace) -> None:
    """Compact each table's small batches into a few large files and list the superseded folders."""
    for folder in retention.compact_tables(Store(spark, arguments.store)):
        print(folder.path)


@command(
    STORE_OPTION,
    Option(
        "--cutoff", type=moment, required=True, help="samples before this time expire"
    ),
    OUTPUT_OPTION,
)
def expire(spark: SparkSession, arguments: Namespace) -> None:
    """Expire metric samples older than the cutoff while keeping full-history scores exact."""
    store = Store(spark, arguments.store)
    retention.expire_old_samples(store, arguments.cutoff)
    write_or_show(retention.retention_report(store), arguments)


def _require_complete_history(store: Store, first_date: date) -> TableSnapshot:
    """Return the metrics history, or exit if ``first_date`` precedes the retention cutoff."""
    history = store.metrics.history()
    if as_utc(first_date) < history.cutoff:
        raise SystemExit(
            f"the samples before {history.cutoff} have expired; begin with a later date"
        )
    return history


def _read_landing_payloads(
    spark: SparkSession, arguments: Namespace
) -> dict[PayloadKind, DataFrame]:
    folders = {kind: getattr(arguments, kind.name) for kind in KINDS}
    return {
        kind: landing.read_payloads(spark, folder)
        for kind, folder in folders.items()
        if folder
    }


def _print_snapshot_summary(snapshot: Snapshot) -> None:
    print(f"scored {snapshot.record_count} services; snapshot in {snapshot.path}")
