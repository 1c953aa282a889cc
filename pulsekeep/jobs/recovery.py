"""Reprocess quarantined requests without requiring clients to resend them."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pulsekeep.functions.json_text import unwrapped
from pulsekeep.functions.sharing import optimizer_barrier
from pulsekeep.jobs.ingest import ingest
from pulsekeep.operators.validation import validate_payloads, is_accepted
from pulsekeep.runtime import run_concurrently, materialize
from pulsekeep.schemas import KINDS, PAYLOAD_SCHEMA, PayloadKind
from pulsekeep.sources.store import Store

Repair = Callable[[Column], Column]


def reprocess_quarantine(store: Store, repair: Repair = unwrapped) -> None:
    """Apply ``repair`` to each quarantined body and ingest the newly accepted requests exactly once.

    Recovered requests keep their ``seq`` and ``ingested_at`` and no longer count as quarantined. All
    others are unchanged. Recoveries are recorded before ingestion, so a rerun completes unfinished
    writes and is otherwise a no-op.
    """
    run_concurrently(
        store.spark,
        *[
            partial(_reprocess, store, kind, repair)
            for kind in _quarantined_kinds(store)
        ],
    )


def recovery_report(store: Store) -> DataFrame:
    """Report every request ever quarantined as ``rejected``, or as ``recovered`` with its service name and event time."""
    reports = []
    for kind in _quarantined_kinds(store):
        quarantine = store.quarantine(kind.name)
        reports.append(_build_report_rows(quarantine.read(), kind, "rejected"))
        if quarantine.recovered.exists():
            reports.append(
                _build_report_rows(quarantine.recovered.read(), kind, "recovered")
            )
    if not reports:
        raise FileNotFoundError(f"nothing has been ingested into {store.root.path}")
    return reduce(DataFrame.unionByName, reports)


def _quarantined_kinds(store: Store) -> list[PayloadKind]:
    return [kind for kind in KINDS if store.quarantine(kind.name).exists()]


def _reprocess(store: Store, kind: PayloadKind, repair: Repair) -> None:
    quarantine = store.quarantine(kind.name)
    recovered_table = quarantine.recovered

    def ingest_recovered(batch_number: int) -> None:
        batch = f"_recovered-{batch_number}"
        ingest(
            store,
            kind,
            recovered_table.read(batch).select(*PAYLOAD_SCHEMA.names),
            batch,
        )

    if batch_number := recovered_table.note().get("recoveries", 0):
        ingest_recovered(batch_number)

    requests = quarantine.pending().filter(col("seq").isNotNull())
    repaired = requests.select(
        "refused_in",
        "seq",
        "ingested_at",
        optimizer_barrier(repair(col("body"))).alias("body"),
    )
    recoverable = materialize(
        validate_payloads(repaired, kind)
        .filter(is_accepted())
        .select(*repaired.columns, *kind.columns)
    )
    # seq must be unique within a batch, so requests from different batches that share a seq are ingested separately.
    while not recoverable.isEmpty():
        batch_number += 1
        batch_keys = recoverable.groupBy("seq").agg(
            F.min("refused_in").alias("refused_in")
        )
        batch_requests = recoverable.join(batch_keys, ["refused_in", "seq"], "semi")
        recovered_table.append(
            batch_requests,
            f"_recovered-{batch_number}",
            rebalance=True,
            note={"recoveries": batch_number},
        )
        ingest_recovered(batch_number)
        recoverable = materialize(
            recoverable.join(batch_keys, ["refused_in", "seq"], "anti")
        )


def _build_report_rows(
    requests: DataFrame, kind: PayloadKind, status: str
) -> DataFrame:
    def get_column_or_null(name: str, data_type: str) -> Column:
        return (
            col(name)
            if name in requests.columns
            else lit(None).cast(data_type).alias(name)
        )

    return requests.select(
        lit(kind.name).alias("kind"),
        "seq",
        lit(status).alias("status"),
        get_column_or_null("service_name", "string"),
        get_column_or_null("event_time", "timestamp_ntz"),
    )
