"""Detect skewed keys and join on them without overloading a single task.

The input is measured in *slices*, a few per shuffle partition, and a key with two or more
slices' worth of rows is *skewed*. Skewed keys are detected by sampling a few rows per slice. Sampling
affects only how work is distributed: every row is processed, and results do not depend on the sample.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
)

from pulsekeep.runtime import materialize, shuffle_partitions

SLICES_PER_PARTITION = 4
PROBES_PER_SLICE = 32

# Caps the skew metadata that is collected and broadcast, regardless of input size.
MAX_SLICES = 50_000

# Minimum slice size, since each slice has a fixed overhead.
MIN_SLICE_ROWS_SETTING = "spark.pulsekeep.minSliceRows"
MIN_SLICE_ROWS = 20_000

# Broadcast threshold for lookup tables. Stored strings are short, so the row count bounds the size in bytes.
MAX_BROADCAST_ROWS_SETTING = "spark.pulsekeep.maxBroadcastRows"
MAX_BROADCAST_ROWS = 100_000

# Number of hash buckets used to prefilter keys, which caps the number of bucket ids that are broadcast.
SIEVE_BUCKETS = 1 << 20


class SkewedKeys(NamedTuple):
    """Skewed keys with their sorted slice boundaries (``_cuts``), and the maximum boundary count of any key."""

    cuts: DataFrame
    most_cuts: int


def min_slice_rows(spark: SparkSession) -> int:
    """Return the configured minimum number of rows per slice."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS)))


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], min_slice: int = 1
) -> SkewedKeys | None:
    """Return the skewed keys and their slice boundaries over ``order_by``, or None if no key is skewed.

    If the ordering is unique, every slice of a key except the last has at least ``min_slice`` rows.
    """
    spark = df.sparkSession
    row_count = df.count()
    slice_count = min(SLICES_PER_PARTITION * shuffle_partitions(spark), MAX_SLICES)
    rows_per_slice = max(
        math.ceil(row_count / slice_count), min_slice_rows(spark), min_slice
    )
    if row_count < 2 * rows_per_slice:
        return None

    samples_per_slice = max(min(PROBES_PER_SLICE, rows_per_slice), min_slice)
    boundaries = (
        df.select(*keys, struct(*order_by).alias("_place"))
        .sample(samples_per_slice / rows_per_slice, seed=0)
        .groupBy(*keys)
        .agg(sort_array(collect_list("_place")).alias("_probes"))
        .filter(size("_probes") >= 2 * samples_per_slice)
        .select(
            *keys,
            F.filter(
                "_probes",
                lambda _, index: (index > 0) & (index % samples_per_slice == 0),
            ).alias("_cuts"),
        )
    )
    # Collect once so that every stage and every retried task uses the same boundaries.
    collected = boundaries.toArrow()
    if collected.num_rows == 0:
        return None
    return SkewedKeys(
        broadcast(spark.createDataFrame(collected, boundaries.schema)),
        max(map(len, collected["_cuts"])),
    )


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Column | str = "id",
    strategy: str | None = None,
) -> DataFrame:
    """Join ``df`` to a stored lookup table with one row per key, using null-safe equality.

    A small table is broadcast. Otherwise, rows with a skewed key are salted by their ``spread_by``
    column, and the lookup row is replicated for each salt. Adaptive query execution is not enough: it
    detects skew by compressed size, and duplicate rows compress to almost nothing.

    ``strategy`` is a join hint for tables above the broadcast threshold, in case Spark misestimates either side's size.
    """
    lookup_columns = [name for name in table.columns if name not in keys]
    if table.count() <= int(
        df.sparkSession.conf.get(MAX_BROADCAST_ROWS_SETTING, str(MAX_BROADCAST_ROWS))
    ):
        return _null_safe_join(df, broadcast(table), keys, how).select(
            *df.columns, *lookup_columns
        )
    if (
        skewed_keys := find_skewed_keys(
            df.withColumn("_spread", F.hash(spread_by)), keys, ["_spread"]
        )
    ) is None:
        left, right, join_keys = df, table, keys
    else:
        salt_count = coalesce(array_size("_cuts"), lit(0)) + 1
        left = _null_safe_join(df, skewed_keys.cuts, keys, "left").withColumn(
            "_salt", pmod(F.hash(spread_by), salt_count)
        )
        right = _null_safe_join(table, skewed_keys.cuts, keys, "left").withColumn(
            "_salt", explode(sequence(lit(0), salt_count - 1))
        )
        join_keys = [*keys, "_salt"]
    return _null_safe_join(
        left, right.hint(strategy) if strategy else right, join_keys, how
    ).select(*df.columns, *lookup_columns)


def prefilter_by_key_hash(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep every row whose ``key`` occurs in ``keys_df``, plus a few false positives from hash bucket collisions.

    Unlike an exact semi-join, this never shuffles ``df``, regardless of the number of keys.
    """
    bucket = pmod(F.hash(key), lit(SIEVE_BUCKETS))
    key_buckets = materialize(keys_df.select(bucket.alias("_bucket")).distinct())
    return df.join(broadcast(key_buckets), bucket == col("_bucket"), "semi")


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
