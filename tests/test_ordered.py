"""Tests that sliced window calculations match a single-pass reference and split skewed keys."""

import random
from itertools import groupby
from time import monotonic

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from pulsekeep.operators import busy_keys
from pulsekeep.operators.ordered import (
    as_of_join,
    build_ordered_window,
    with_trailing_sums,
    with_overlap_group,
)
from pulsekeep.runtime import materialize
from tests.builders import make_df
from tests.compare import rows_of

SCHEMA = "key string, time long, id long, value long"

pytestmark = pytest.mark.usefixtures("as_if_large")


def generate_skewed_rows(count, seed=0, times=40):
    """Generate sorted rows where about half share a hot key and about half of those share a timestamp."""
    rng = random.Random(seed)
    return sorted(
        (
            rng.choice(["busy", f"quiet-{rng.randrange(30)}"]),
            rng.choice([7, rng.randrange(times)]),
            row_id,
            rng.randrange(-50, 50),
        )
        for row_id in range(count)
    )


def with_preceding_values(rows):
    for _, group in groupby(rows, key=lambda row: row[0]):
        preceding = []
        for row in group:
            yield row, list(preceding)
            preceding.append(row[3])


@pytest.mark.parametrize("count", [0, 5, 300, 3000])
def test_running_aggregates_match_single_pass(spark, count):
    rows = generate_skewed_rows(count)
    value = col("value")
    window = build_ordered_window(make_df(spark, rows, SCHEMA), ["key"], ["time", "id"])
    result = (
        window.running_sum(total=value)
        .running_max(top=value)
        .earlier_max(earlier_top=value)
        .rows
    )
    assert window.has_cuts == (count >= 300)
    assert sorted(rows_of(result)) == [
        (
            *row,
            sum(preceding) + row[3],
            max([*preceding, row[3]]),
            max(preceding, default=None),
        )
        for row, preceding in with_preceding_values(rows)
    ]


def test_slices_stay_small_with_skewed_key_and_time(spark):
    sliced_df = build_ordered_window(
        make_df(spark, generate_skewed_rows(20_000), SCHEMA), ["key"], ["time", "id"]
    ).sliced
    assert (
        sliced_df.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        < 20_000 / 16
    )


def test_planning_scales_to_thousands_of_slice_boundaries(spark, monkeypatch):
    monkeypatch.setattr(busy_keys, "SLICES_PER_PARTITION", 5000)
    df = materialize(spark.range(40_000).withColumn("key", lit("busy")))
    window = build_ordered_window(df, ["key"], ["id"]).running_sum(place=lit(1))
    start_time = monotonic()
    slice_count, mismatch_count = window.sliced.agg(
        F.max("_slice") + 1, count_if(col("place") != col("id") + 1)
    ).first()
    assert (slice_count, mismatch_count) == (10_000, 0)
    assert monotonic() - start_time < 60


@pytest.mark.parametrize("length", [1, 30, 200])
def test_trailing_sums_span_slice_boundaries(spark, length):
    rows = generate_skewed_rows(2000)
    result = with_trailing_sums(
        make_df(spark, rows, SCHEMA),
        ["key"],
        ["time", "id"],
        length,
        total=col("value"),
    )
    assert sorted(rows_of(result)) == [
        (*row, sum(preceding[-length:]) if len(preceding) >= length else None)
        for row, preceding in with_preceding_values(rows)
    ]


def test_as_of_join_includes_equal_timestamps(spark):
    left_rows = [row[:3] for row in generate_skewed_rows(200, seed=1)]
    history = generate_skewed_rows(400, seed=2)
    result = as_of_join(
        make_df(spark, left_rows, "key string, time long, id long"),
        make_df(spark, history, SCHEMA),
        "key",
        "time",
        "id",
        "value",
    )
    assert sorted(rows_of(result)) == [
        (
            key,
            time,
            row_id,
            max((h[3] for h in history if h[0] == key and h[1] <= time), default=None),
        )
        for key, time, row_id in left_rows
    ]


def test_overlap_groups_span_slice_boundaries(spark):
    rows = generate_skewed_rows(1000, times=5000)
    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        max_end = group_start_id = -1
        for _, time, row_id, value in group:
            group_start_id = row_id if time > max_end else group_start_id
            max_end = max(max_end, time + abs(value))
            expected.append((row_id, group_start_id))
    result = with_overlap_group(
        make_df(spark, rows, SCHEMA),
        ["key"],
        ["time", "id"],
        col("time") + F.abs("value"),
    )
    assert sorted(
        rows_of(result.select("id", col("chain.id").alias("opener")))
    ) == sorted(expected)
