"""Raw zone maintenance: restore tables, backfill missing objects and compact small files."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pulsekeep.functions.times import timestamp_literal
from pulsekeep.operators.archive import find_unarchived_rows
from pulsekeep.operators.envelopes import (
    OK,
    validate_objects,
    object_key,
    row_to_payload,
    build_envelopes,
)
from pulsekeep.operators.ordered import build_ordered_window
from pulsekeep.runtime import cached, run_concurrently
from pulsekeep.schemas import EVENT_KINDS, PayloadKind
from pulsekeep.sources.store import Store

RESTORE_BATCH = "_restore"
RAW_OBJECT_QUARANTINE = "raw_objects"


def restore_from_raw_zone(store: Store, objects: DataFrame) -> None:
    """Populate empty metric and incident tables from raw objects, leaving the objects unchanged.

    IDs are assigned from 1 in order of ingestion time and object key, so the result is deterministic.
    Invalid objects are quarantined. A rerun only completes unfinished writes.
    """
    for kind in EVENT_KINDS:
        table = store.events(kind)
        if table.commits.latest() is not None and not table.has_batch(RESTORE_BATCH):
            raise ValueError(
                f"{table.folder.path} is in use; restore into an empty table"
            )

    with cached(validate_objects(objects).drop("body", "unrounded")) as checked:
        is_ok = col("status") == OK
        invalid_objects = checked.filter(~is_ok).select(
            "object_key", "status", "errors"
        )
        store.quarantine(RAW_OBJECT_QUARANTINE).append(
            invalid_objects, RESTORE_BATCH, rebalance=True
        )

        def restore_table(kind: PayloadKind) -> None:
            events = checked.filter(is_ok & (col("event_type") == kind.name))
            numbered = build_ordered_window(
                events, ["event_type"], ["ingested_at", "object_key"]
            ).running_sum(id=lit(1))
            store.events(kind).append(numbered.rows, RESTORE_BATCH)

        run_concurrently(
            store.spark, *[partial(restore_table, kind) for kind in EVENT_KINDS]
        )


def repair_raw_zone(store: Store, now: datetime) -> DataFrame:
    """Archive every stored row that has no raw object, using ``now`` as the ingestion time.

    Returns those rows with their new ``object_key``. Existing data is not modified, and a rerun
    only processes rows that are still unarchived.
    """
    unarchived = find_unarchived_rows(
        store.metrics.read(), store.incidents.read(), store.raw.objects_to_parse()
    )
    rows_to_archive = unarchived.withColumns(
        {"seq": col("id"), "ingested_at": timestamp_literal(now)}
    )

    def archive_missing_rows(kind: PayloadKind) -> DataFrame:
        batch = f"repair-after-{store.raw.commits(kind).latest_number()}"
        rows = rows_to_archive.filter(col("event_type") == kind.name)
        if not rows.isEmpty():
            store.raw.archive(
                kind,
                build_envelopes(
                    rows.select("seq", "ingested_at", row_to_payload(kind)), kind, batch
                ),
                batch,
            )
        return rows.select(
            "event_type", "id", "service_name", "event_time", object_key(kind, batch)
        )

    return DataFrame.unionByName(
        *run_concurrently(
            store.spark, *[partial(archive_missing_rows, kind) for kind in EVENT_KINDS]
        )
    )


def compact_raw_zone(store: Store, objects: DataFrame) -> None:
    """Compact objects into large raw zone files regardless of content, skipping those already compacted.

    The source objects are not deleted.
    """
    store.raw.pack(
        objects.join(store.raw.packed().select("object_key"), "object_key", "anti")
    )
