"""Initialize a store, backfill it from existing tables, and verify its contents."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, lit, spark_partition_id

from pulsekeep.operators.archive import list_objects
from pulsekeep.operators.health import health_report
from pulsekeep.operators.summaries import table_counts
from pulsekeep.runtime import run_concurrently, materialize
from pulsekeep.schemas import EVENT_KINDS, SERVICES, SUMMARY_TABLE
from pulsekeep.sources.event_table import EventTable
from pulsekeep.sources.object_tree import list_tree
from pulsekeep.sources.store import Store

LOAD_BATCH = "_load"
SAMPLE_KEYS = 10
# Rebalance loaded events by date if the output files would otherwise average fewer rows than this.
MIN_FILE_ROWS = 32_768


def init_tables(store: Store) -> None:
    """Create the four tables and three zones if they do not exist. Existing data is left unchanged."""
    for item in (*store.tables.values(), *store.zones.values()):
        item.create()


def load_tables(
    store: Store,
    services: DataFrame | None = None,
    metrics: DataFrame | None = None,
    incidents: DataFrame | None = None,
) -> None:
    """Backfill existing rows, preserving their ids, into tables that have no other commits.

    Each table is loaded once, so a rerun only loads the unfinished tables. Narrower integer types are upcast.
    """
    loads = []
    for table, write, rows in (
        (store.services, store.services.replace, services),
        (store.metrics, partial(_load_events, store.metrics), metrics),
        (store.incidents, partial(_load_events, store.incidents), incidents),
    ):
        if rows is None or table.has_batch(LOAD_BATCH):
            continue
        if table.commits.latest() is not None:
            raise ValueError(
                f"{table.folder.path} is in use, and its ids could clash with loaded ones"
            )
        if missing := set(table.schema.names) - {name.lower() for name in rows.columns}:
            raise ValueError(
                f"the rows for {table.folder.path} lack {', '.join(sorted(missing))}"
            )
        loads.append(partial(write, rows.to(table.schema), LOAD_BATCH))
    init_tables(store)
    run_concurrently(store.spark, *loads)


def inventory(store: Store) -> DataFrame:
    """Return one row per existing table and zone, with column and row counts for the tables."""
    table_dfs = [
        table.read().agg(
            lit("table").alias("kind"),
            lit(name).alias("item"),
            lit(len(table.stored_schema())).alias("column_count"),
            count("*").alias("row_count"),
        )
        for name, table in store.tables.items()
        if table.exists()
    ]
    zones_df = _strings_to_df(
        store, [name for name, zone in store.zones.items() if zone.exists()], "item"
    ).select(
        lit("zone").alias("kind"),
        "item",
        lit(None).cast("int").alias("column_count"),
        lit(None).cast("bigint").alias("row_count"),
    )
    return reduce(DataFrame.unionByName, [*table_dfs, zones_df])


@dataclass(frozen=True)
class StorageReport:
    """The result of :func:`verify_storage`."""

    tables: list[str]
    zones: list[str]
    amounts: DataFrame
    first_keys: DataFrame
    health: DataFrame


def verify_storage(store: Store) -> StorageReport:
    """Run a read-only operational check of the store.

    The report lists the existing tables and zones, the row or object count (``amount``) of each ``item``,
    the first keys under each prefix that jobs write to, and the stored health summary.
    """
    tables = [name for name, table in store.tables.items() if table.exists()]
    zones = [name for name, zone in store.zones.items() if zone.exists()]
    prefixes = [f"{kind.name}/" for kind in EVENT_KINDS]
    raw_keys = materialize(store.raw.sizes(prefixes).select("object_key"))
    snapshot_keys = _strings_to_df(store, store.snapshots.keys(), "object_key")
    dfs_to_count = {
        "tables": _strings_to_df(store, tables, "name"),
        "zones": _strings_to_df(store, zones, "name"),
        **{
            name: table.read()
            for name, table in store.tables.items()
            if name != SERVICES.table
        },
        f"processed/{SUMMARY_TABLE}": snapshot_keys,
    }
    first_keys = list_objects(raw_keys, prefixes, SAMPLE_KEYS).unionByName(
        list_objects(snapshot_keys, [f"{SUMMARY_TABLE}/"], SAMPLE_KEYS)
    )
    raw_df = raw_keys.agg(
        *[
            count_if(col("object_key").startswith(p)).alias(f"raw/{p[:-1]}")
            for p in prefixes
        ]
    )
    amounts = (
        raw_df.unpivot([], raw_df.columns, "item", "amount")
        .union(table_counts(dfs_to_count))
        .orderBy("item")
    )
    return StorageReport(
        tables, zones, amounts, first_keys, health_report(store.summary.read())
    )


def zone_sizes(store: Store, zone: str, prefixes: Sequence[str]) -> DataFrame:
    """Return ``object_key`` and ``size_bytes`` for each object (raw zone) or file (other zones) under ``prefixes``."""
    return (
        store.raw.sizes(prefixes)
        if zone == "raw"
        else list_tree(store.zones[zone], prefixes)
    )


def _strings_to_df(store: Store, values: list[str], column: str) -> DataFrame:
    return store.spark.tvf.explode(lit(values).cast("array<string>")).toDF(column)


def _load_events(table: EventTable, rows: DataFrame, batch: str) -> None:
    file_keys = rows.select(
        spark_partition_id().alias("task"), col("event_time").cast("date").alias("date")
    )
    avg_rows_per_file = (
        file_keys.groupBy("task", "date").count().agg(avg("count")).first()[0]
    )
    table.append(rows, batch, rebalance=(avg_rows_per_file or 0) < MIN_FILE_ROWS)
