"""Batch ingestion: validate requests, quarantine rejected ones, store accepted ones and archive events.

The caller-supplied ``batch`` name is an idempotency key. Each sink commits it only once, so a retry
completes unfinished writes without creating duplicates. Reusing a batch name with different requests
raises an error. ``seq`` must be unique within a batch.
"""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from pulsekeep.operators.batches import checksum, aggregate_fingerprint
from pulsekeep.operators.catalog import registration_receipts, upsert_services
from pulsekeep.operators.envelopes import object_key, build_envelopes
from pulsekeep.operators.validation import validate_payloads, is_accepted, is_valid
from pulsekeep.runtime import cached, run_concurrently
from pulsekeep.schemas import PAYLOAD_SCHEMA, SERVICES, PayloadKind
from pulsekeep.sources.files import Folder
from pulsekeep.sources.store import Store


def ingest(store: Store, kind: PayloadKind, payloads: DataFrame, batch: str) -> None:
    """Ingest requests of any kind."""
    if kind == SERVICES:
        ingest_services(store, payloads, batch)
    else:
        ingest_events(store, kind, payloads, batch)


def ingest_all(
    store: Store, payloads: Mapping[PayloadKind, DataFrame], batch: str
) -> None:
    """Ingest multiple payload kinds concurrently, which is safe because they write to separate tables."""
    run_concurrently(
        store.spark,
        *[partial(ingest, store, kind, df, batch) for kind, df in payloads.items()],
    )


def ingest_services(store: Store, payloads: DataFrame, batch: str) -> None:
    """Upsert registrations into the catalog, and write their receipts only after the upsert succeeds.

    For each service name, the registration with the highest ``seq`` takes precedence, even across batches.
    """
    with cached(_check_batch(payloads, SERVICES)) as checked:
        catalog = store.services.read_with_origin()
        registered_batch = _register_batch(
            store, SERVICES, checked, batch, catalog.agg(F.max("id")).first()[0] or 0
        )

        def upsert_and_write_receipts() -> None:
            store.services.replace(
                upsert_services(catalog, registered_batch.accepted, batch),
                batch,
                registered_batch.fingerprint,
            )
            receipts = registration_receipts(
                store.services.read_with_origin(), registered_batch.accepted, batch
            )
            store.registration_receipts.append(receipts, batch)

        quarantine_rejected = partial(
            quarantine,
            store,
            SERVICES.name,
            checked,
            batch,
            registered_batch.fingerprint,
        )
        run_concurrently(store.spark, quarantine_rejected, upsert_and_write_receipts)


def ingest_events(
    store: Store, kind: PayloadKind, payloads: DataFrame, batch: str
) -> None:
    """Append metrics or incidents to their table, and archive them only after the append succeeds."""
    table = store.events(kind)
    with cached(_check_batch(payloads, kind)) as checked:
        registered_batch = _register_batch(
            store, kind, checked, batch, table.highest_id()
        )

        def append_and_archive() -> None:
            # Range partitioning by time puts each past date's late events in few files and spreads the rest evenly.
            rows = registered_batch.accepted.repartitionByRange("event_time", "id")
            table.append(
                rows,
                batch,
                fingerprint=registered_batch.fingerprint,
                note={"highest_id": registered_batch.highest_id},
            )
            archive_raw(store, kind, checked, batch)

        quarantine_rejected = partial(
            quarantine, store, kind.name, checked, batch, registered_batch.fingerprint
        )
        run_concurrently(store.spark, quarantine_rejected, append_and_archive)


def archive_raw(
    store: Store, kind: PayloadKind, checked: DataFrame, batch: str
) -> None:
    """Write an envelope to the raw zone for each accepted payload in ``checked``."""
    store.raw.archive(
        kind, build_envelopes(checked.filter(is_accepted()), kind, batch), batch
    )


def quarantine(
    store: Store,
    name: str,
    checked: DataFrame,
    batch: str,
    fingerprint: str | None = None,
) -> None:
    """Append rejected payloads to the quarantine table with their bodies and validation errors."""
    rejected = checked.filter(~is_accepted()).select(
        "seq", "ingested_at", "body", "outcome", "errors"
    )
    store.quarantine(name).append(
        rejected, batch, rebalance=True, fingerprint=fingerprint
    )


def read_receipts(store: Store, kind: PayloadKind, batch: str) -> DataFrame:
    """Read the outcome of each request in an ingested batch from storage.

    A ``created`` event's receipt includes the table row and its raw object key. A registration's receipt
    includes the catalog row as ``created`` or ``updated`` by that request. A ``rejected`` receipt has neither.
    """
    if kind == SERVICES:
        accepted = store.registration_receipts.read(batch)
    else:
        events = store.events(kind).read_with_origin(batch)
        accepted = events.select(
            "seq",
            lit("created").alias("status"),
            "id",
            *kind.columns,
            object_key(kind, batch),
        )
    rejected = (
        store.quarantine(kind.name)
        .read_with_origin(batch)
        .select("seq", lit("rejected").alias("status"))
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)


def check_and_prune_payloads(payloads: DataFrame, kind: PayloadKind) -> DataFrame:
    """Validate payloads and set ``body`` to null on accepted rows to reduce their size."""
    return validate_payloads(payloads, kind).withColumn(
        "body", when(~is_accepted(), col("body"))
    )


class Split(NamedTuple):
    """The two outputs of a dry run. Rejected payloads retain their ``body`` and ``errors``."""

    passed: DataFrame
    refused: DataFrame


def validate(payloads: DataFrame, kind: PayloadKind, output_folder: Folder) -> Split:
    """Dry-run payload validation, writing valid and invalid payloads to separate partitions of a new folder."""
    checked = check_and_prune_payloads(payloads, kind).withColumn(
        "errors", when(is_valid(), array()).otherwise(col("errors"))
    )
    return _write_by_verdict(checked, is_valid(), output_folder)


def conform_to_table(
    payloads: DataFrame, kind: PayloadKind, output_folder: Folder
) -> Split:
    """Dry-run the table constraints on valid payloads, writing conforming and nonconforming rows separately."""
    return _write_by_verdict(
        check_and_prune_payloads(payloads, kind).filter(is_valid()),
        is_accepted(),
        output_folder,
    )


def _write_by_verdict(
    checked: DataFrame, pass_condition: Column, output_folder: Folder
) -> Split:
    """Write both outputs in a single pass, as the partitions ``verdict=passed`` and ``verdict=refused``."""
    rows = checked.drop("payload").withColumn(
        "verdict", when(pass_condition, "passed").otherwise("refused")
    )
    rows.write.partitionBy("verdict").parquet(output_folder.path)
    stored_rows = checked.sparkSession.read.schema(rows.schema).parquet(
        output_folder.pattern
    )
    return Split(
        *[
            stored_rows.filter(col("verdict") == verdict).drop("verdict")
            for verdict in Split._fields
        ]
    )


class _RegisteredBatch(NamedTuple):
    """A batch's accepted requests with assigned IDs, an upper bound on those IDs, and the full batch's fingerprint."""

    accepted: DataFrame
    highest_id: int
    fingerprint: str


def _check_batch(payloads: DataFrame, kind: PayloadKind) -> DataFrame:
    return check_and_prune_payloads(
        payloads.withColumn("checksum", checksum(PAYLOAD_SCHEMA.names)), kind
    )


def _register_batch(
    store: Store, kind: PayloadKind, checked: DataFrame, batch: str, highest_id: int
) -> _RegisteredBatch:
    """Assign IDs to a batch, failing before any write if its name was already used for different requests.

    IDs start after ``highest_id`` and preserve gaps in ``seq``, so they need no shuffle and are stable on retry.
    """
    batch_stats = checked.agg(
        F.min("seq"), F.max("seq"), aggregate_fingerprint(col("checksum"))
    )
    min_seq, max_seq, fingerprint = batch_stats.first()
    for table in (store.tables[kind.table], store.quarantine(kind.name)):
        table.commits.delivery(batch, fingerprint)
    last_id = highest_id if min_seq is None else highest_id + 1 + max_seq - min_seq
    if last_id >= 2**63:
        raise OverflowError(
            f"no room for ids after {highest_id} for seq {min_seq} to {max_seq}"
        )
    accepted = checked.filter(is_accepted()).withColumn(
        "id", col("seq") - (min_seq or 0) + (highest_id + 1)
    )
    return _RegisteredBatch(accepted, last_id, fingerprint)
