"""Inventory the raw zone and reconcile it with the event tables.

A row and an object match if all their stored values are equal. Duplicates are matched one to one.
"""

from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    greatest,
    left,
    length,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    spark_partition_id,
    substring_index,
    transform,
    when,
)

from pulsekeep.functions.keys import body_size, key_folder
from pulsekeep.functions.times import MICROS_PER_HOUR, to_micros
from pulsekeep.operators.busy_keys import SIEVE_BUCKETS
from pulsekeep.operators.envelopes import EVENT_FIELDS, OK, validate_objects
from pulsekeep.operators.ordered import build_ordered_window
from pulsekeep.runtime import run_concurrently, materialize
from pulsekeep.schemas import INCIDENTS, METRICS, PayloadKind

_CONTENT_COLUMNS = ["event_type", *(field.column for field in EVENT_FIELDS)]


def object_sizes(objects: DataFrame) -> DataFrame:
    """Return the ``object_key`` and ``size_bytes`` of each object. Objects without a body have size 0."""
    return objects.select("object_key", body_size())


def list_objects(
    sizes: DataFrame, prefixes: Sequence[str], limit: int | None = None
) -> DataFrame:
    """List the objects under each ``key_prefix``, sorted by key. ``limit`` keeps the first keys per prefix."""
    key = col("object_key")
    matching_prefixes = array(
        *[when(key.startswith(prefix), prefix) for prefix in prefixes]
    )
    listing = (
        sizes.filter(reduce(or_, map(key.startswith, prefixes)))
        .select(explode(matching_prefixes).alias("key_prefix"), *sizes.columns)
        .dropna(subset="key_prefix")
    )
    if limit is not None:
        limited_listings = [
            listing.filter(col("key_prefix") == prefix).orderBy(key).limit(limit)
            for prefix in prefixes
        ]
        listing = reduce(DataFrame.unionByName, limited_listings)
    return listing.orderBy(key)


def usage_by_prefix(sizes: DataFrame, prefix: str = "") -> DataFrame:
    """Aggregate object counts and bytes for each ``key_prefix`` that starts with ``prefix``, at any depth.

    A key's prefixes are the empty string and every leading substring that ends in a slash. Objects
    are pre-aggregated by folder, so only folder rows are exploded to their ancestor prefixes.
    """
    key = col("object_key")
    folders = (
        sizes.filter(key.startswith(prefix))
        .groupBy(
            left(key, length(key) - length(substring_index(key, "/", -1))).alias(
                "folder"
            )
        )
        .agg(
            count("*").alias("object_count"),
            count_if(col("size_bytes") == 0).alias("empty_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max(key).alias("last_key"),
        )
    )
    segments = regexp_extract_all("folder", lit("[^/]*/"), 0)
    prefixes = transform(
        sequence(lit(0), size(segments)),
        lambda depth: concat_ws("", F.slice(segments, 1, depth)),
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("object_count", "empty_count", "total_bytes")
    ]
    return (
        folders.withColumn("key_prefix", explode(prefixes))
        .filter(col("key_prefix").startswith(prefix))
        .groupBy("key_prefix")
        .agg(*sums, F.max("last_key").alias("last_key"))
    )


def summarize_folders(objects: DataFrame) -> DataFrame:
    """Return the object count, total bytes and key range of each folder."""
    return (
        object_sizes(objects)
        .groupBy(key_folder(col("object_key")).alias("folder"))
        .agg(
            count("*").alias("object_count"),
            F.sum("size_bytes").alias("body_bytes"),
            F.min("object_key").alias("first_key"),
            F.max("object_key").alias("last_key"),
        )
    )


def reconcile(
    metrics: DataFrame, incidents: DataFrame, objects: DataFrame
) -> DataFrame:
    """Count table rows, valid objects and the unmatched records on each side, by event type, service and day."""
    count_diff = col("stored") - col("archived")
    return (
        _count_stored_and_archived(_stored_events(metrics, incidents), objects)
        .groupBy(
            "event_type",
            "service_name",
            col("event_time").cast("date").alias("event_date"),
        )
        .agg(
            F.sum("stored").alias("stored_count"),
            F.sum("archived").alias("archived_count"),
            F.sum(greatest(count_diff, lit(0))).alias("missing_in_archive"),
            F.sum(greatest(-count_diff, lit(0))).alias("missing_in_table"),
        )
    )


def find_unarchived_rows(
    metrics: DataFrame, incidents: DataFrame, objects: DataFrame
) -> DataFrame:
    """Return the ``id``, ``event_type`` and values of rows that have no matching object.

    Among duplicate rows, the lowest ids are matched first. Rows from an hour with no archived events
    cannot match, so only the remaining rows are shuffled, once, to compare them with the objects.
    """
    archived = materialize(_archived_events(objects), "event_type")
    tasks = [
        partial(_find_unarchived_for_kind, METRICS, metrics, archived),
        partial(_find_unarchived_for_kind, INCIDENTS, incidents, archived),
    ]
    return _stored_events(*run_concurrently(objects.sparkSession, *tasks)).select(
        "id", *_CONTENT_COLUMNS
    )


def _find_unarchived_for_kind(
    kind: PayloadKind, stored: DataFrame, archived: DataFrame
) -> DataFrame:
    value_columns = [field.column for field in kind.fields]
    stored, archived = stored.select("id", *value_columns), archived.filter(
        col("event_type") == kind.name
    ).select(*value_columns)
    hour_bucket = pmod(
        floor(to_micros(col("event_time")) / MICROS_PER_HOUR), lit(SIEVE_BUCKETS)
    )
    archived_hours = broadcast(
        materialize(archived.select(hour_bucket.alias("hour")).distinct())
    )
    candidates, unmatched = (
        stored.join(archived_hours, hour_bucket == col("hour"), how)
        for how in ("semi", "anti")
    )

    # Objects sort first and each offsets one row. Using the partition id as their id lets duplicates span slices.
    archive_entries = archived.withColumns(
        {"id": spark_partition_id(), "weight": lit(-1)}
    )
    entries = candidates.withColumn("weight", lit(1)).unionByName(archive_entries)
    running_totals = (
        build_ordered_window(entries, value_columns, ["weight", "id"])
        .running_sum(surplus=col("weight"))
        .rows
    )
    return unmatched.unionByName(
        materialize(
            running_totals.filter(col("surplus") > 0).select("id", *value_columns)
        )
    )


def _archived_events(objects: DataFrame) -> DataFrame:
    return (
        validate_objects(objects).filter(col("status") == OK).select(*_CONTENT_COLUMNS)
    )


def _stored_events(metrics: DataFrame, incidents: DataFrame) -> DataFrame:
    return metrics.withColumn("event_type", lit(METRICS.name)).unionByName(
        incidents.withColumn("event_type", lit(INCIDENTS.name)),
        allowMissingColumns=True,
    )


def _count_stored_and_archived(stored: DataFrame, objects: DataFrame) -> DataFrame:
    """Count the ``stored`` and ``archived`` occurrences of each distinct combination of event values."""
    return (
        stored.unionByName(_archived_events(objects), allowMissingColumns=True)
        .groupBy(*_CONTENT_COLUMNS)
        .agg(
            count("id").alias("stored"), count_if(col("id").isNull()).alias("archived")
        )
    )
