"""Batch utilities: assign sequence numbers to unordered requests, split a backlog, and fingerprint a batch."""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, xxhash64

from pulsekeep.functions.times import timestamp_literal
from pulsekeep.operators.ordered import build_ordered_window
from pulsekeep.runtime import materialize


def to_requests(bodies: DataFrame, first_seq: int, received_at: datetime) -> DataFrame:
    """Convert rows of ``place`` and ``body`` to requests, assigning consecutive ``seq`` values in ``place`` order."""
    received = materialize(
        bodies.withColumn("ingested_at", timestamp_literal(received_at))
    )
    numbered = (
        build_ordered_window(received, ["ingested_at"], ["place"])
        .running_sum(number=lit(1))
        .rows
    )
    return numbered.select(
        (col("number") + (first_seq - 1)).alias("seq"), "ingested_at", "body"
    )


def arrival_batches(rows: DataFrame, count: int) -> list[DataFrame]:
    """Split rows into ``count`` consecutive, equal-width ranges of their first column (``seq`` or ``id``)."""
    arrival_order = col(rows.columns[0])
    min_value, max_value = rows.agg(
        coalesce(F.min(arrival_order), lit(0)), coalesce(F.max(arrival_order), lit(0))
    ).first()
    bounds = [
        min_value + (max_value + 1 - min_value) * index // count
        for index in range(count + 1)
    ]
    return [
        rows.filter(arrival_order.between(lower, upper - 1))
        for lower, upper in pairwise(bounds)
    ]


def checksum(columns: Sequence[str]) -> Column:
    """Hash the given columns of a row, including a null flag for each so that null positions affect the result."""
    return xxhash64(
        *[part for name in columns for part in (col(name).isNull(), col(name))]
    )


def aggregate_fingerprint(checksums: Column) -> Column:
    """Aggregate row checksums into an order-independent fingerprint. Collisions are possible but very unlikely."""
    return concat_ws(":", F.count("*"), F.sum(checksums.cast("decimal(28,0)")))


def fingerprint(rows: DataFrame, columns: Sequence[str]) -> str:
    """Compute :func:`aggregate_fingerprint` over the given columns of all rows."""
    return rows.agg(aggregate_fingerprint(checksum(columns))).first()[0]
