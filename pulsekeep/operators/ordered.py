"""Skew-aware window calculations that avoid processing a hot key in a single task.

A window partitioned by service sorts all rows of the largest service in one task. Here a skewed key
is range-partitioned into slices by its sort order (see :mod:`pulsekeep.operators.busy_keys`). Each
slice is windowed independently, then combined with the aggregate of the preceding slices from a
broadcast table with one row per slice. Slice boundaries may fall between rows with the same timestamp,
so skew from a stuck clock or a retry storm is split too.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    get,
    greatest,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from pulsekeep.functions.sharing import optimizer_barrier
from pulsekeep.operators.busy_keys import find_skewed_keys


@dataclass(frozen=True)
class Ordered:
    """Builder for running aggregates over rows partitioned by ``keys`` and sorted by ``order``.

    Create it with :func:`build_ordered_window` and read the result from ``rows``.
    Each aggregate method adds one column per keyword argument.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_cuts: bool

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice", "_is_cut")

    def running_sum(self, **values: Column) -> "Ordered":
        """Add the running sum, including the current row. The values must not be null."""
        return self._accumulate(
            values,
            F.sum,
            lambda slice_sum, offset: slice_sum + coalesce(offset, lit(0)),
            0,
        )

    def running_max(self, **values: Column) -> "Ordered":
        """Add the running maximum, including the current row."""
        return self._accumulate(values, F.max, greatest, 0)

    def earlier_max(self, **values: Column) -> "Ordered":
        """Add the maximum over all preceding rows; null for the first row."""
        return self._accumulate(values, F.max, greatest, -1)

    def slice_window(self) -> WindowSpec:
        """Return an unordered window with one partition per slice of ``sliced``."""
        return Window.partitionBy(
            *self.keys, *(["_is_cut", "_slice"] if self.has_cuts else [])
        )

    def _accumulate(
        self,
        values: dict[str, Column],
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
        frame_end: int,
    ) -> "Ordered":
        window = (
            self.slice_window()
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        windowed = self.sliced.withColumns(
            {name: aggregate(value).over(window) for name, value in values.items()}
        )
        if not self.has_cuts:
            return replace(self, sliced=windowed)

        slice_keys = [*self.keys, "_slice"]
        prefix_window = (
            Window.partitionBy(*self.keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggregates = (
            self.sliced.filter("_is_cut")
            .groupBy(*slice_keys)
            .agg(*[aggregate(value).alias(name) for name, value in values.items()])
            .select(
                *slice_keys,
                *[
                    aggregate(name).over(prefix_window).alias(f"_carried_{name}")
                    for name in values
                ],
            )
        )
        combined = windowed.join(
            broadcast(prefix_aggregates), slice_keys, "left"
        ).withColumns(
            {name: combine(col(name), col(f"_carried_{name}")) for name in values}
        )
        return replace(self, sliced=combined.select(*windowed.columns))


def build_ordered_window(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], min_slice: int = 1
) -> Ordered:
    """Prepare ``df`` for running aggregates by slicing skewed keys. Ties in ``order`` are ordered arbitrarily.

    This counts the rows and may scan their keys, so materialize expensive input first.
    With a unique order, every slice of a key except the last has at least ``min_slice`` rows.
    """
    skewed_keys = find_skewed_keys(df, keys, order, min_slice)
    if skewed_keys is None:
        return Ordered(df, keys, order, has_cuts=False)

    sliced = df.join(skewed_keys.cuts, list(keys), "left")
    sliced = sliced.withColumns({"_is_cut": col("_cuts").isNotNull(), "_slice": lit(0)})
    # Binary search for the number of slice boundaries at or before the row, one projection per bit.
    for bit in reversed(range(skewed_keys.most_cuts.bit_length())):
        candidate_slice = col("_slice") + (1 << bit)
        reaches_boundary = get("_cuts", candidate_slice - 1) <= struct(*order)
        sliced = sliced.withColumn(
            "_slice", when(reaches_boundary, candidate_slice).otherwise(col("_slice"))
        )
    slice_index = optimizer_barrier(col("_slice")).alias("_slice")
    return Ordered(
        sliced.select(*df.columns, "_is_cut", slice_index), keys, order, has_cuts=True
    )


def with_lookback(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lookback: int,
    compute: Callable[[DataFrame, WindowSpec], DataFrame],
) -> DataFrame:
    """Apply ``compute(df, window)`` to add columns that depend on at most ``lookback`` preceding rows.

    The order must be unique within a key. Each slice is padded with the last rows of the previous slice.
    """
    ordered = build_ordered_window(df, keys, order, min_slice=lookback)
    window = ordered.slice_window()
    padded = ordered.sliced.withColumn("_is_borrowed", lit(False))
    if ordered.has_cuts:
        reverse_rank = row_number().over(
            window.orderBy(*[desc(name) for name in order])
        )
        slice_tails = (
            padded.filter("_is_cut")
            .withColumn("_from_end", reverse_rank)
            .filter(col("_from_end") <= lookback)
        )
        padding = slice_tails.withColumns(
            {"_slice": col("_slice") + 1, "_is_borrowed": lit(True)}
        )
        padded = padded.unionByName(padding.drop("_from_end"))
    computed = compute(padded, window.orderBy(*order))
    return computed.filter(~col("_is_borrowed")).drop(
        "_is_borrowed", "_is_cut", "_slice"
    )


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lookback: int,
    **values: Column,
) -> DataFrame:
    """Add the sum of each value over the previous ``lookback`` rows; null if there are fewer.

    Uses the difference of two running sums, because a sliding frame would be re-aggregated for every row.
    """

    def add_sums(padded: DataFrame, window: WindowSpec) -> DataFrame:
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        prefix_sums = padded.withColumns(
            {
                name: F.sum(value).over(running_window) - value
                for name, value in values.items()
            }
        )
        return prefix_sums.withColumns(
            {name: col(name) - lag(name, lookback).over(window) for name in values}
        )

    return with_lookback(df, keys, order, lookback, add_sums)


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    key_col: str,
    time_col: str,
    id_col: str,
    value_col: str,
) -> DataFrame:
    """Add the maximum ``value_col`` among ``history`` rows with the same key, at or before each row's time.

    Both inputs must have ``key_col``, ``time_col`` and ``id_col``. They are unioned and sorted rather
    than joined, so the cost grows with the sum of their sizes instead of the product.
    """
    combined = df.withColumn("_asks", lit(True)).unionByName(
        history.select(
            key_col,
            time_col,
            id_col,
            col(value_col).alias("_offer"),
            lit(False).alias("_asks"),
        ),
        allowMissingColumns=True,
    )
    with_max = (
        build_ordered_window(combined, [key_col], [time_col, "_asks", id_col])
        .running_max(**{value_col: col("_offer")})
        .rows
    )
    return with_max.filter("_asks").select(*df.columns, value_col)


def with_overlap_group(
    spans: DataFrame, keys: Sequence[str], order: Sequence[str], span_end: Column
) -> DataFrame:
    """Group spans that overlap or touch, directly or transitively, within each key.

    A span runs from its first ``order`` column to ``span_end``. The added struct ``chain`` holds
    the ``order`` columns of the first span in its group.
    """
    starts_group = col("_reached").isNull() | (col(order[0]) > col("_reached"))
    grouped = (
        build_ordered_window(spans, keys, order)
        .earlier_max(_reached=span_end)
        .running_max(chain=when(starts_group, struct(*order)))
    )
    return grouped.rows.drop("_reached")
