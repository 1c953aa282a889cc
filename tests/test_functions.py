"""Test the column functions for exact means, timestamp arithmetic and object keys."""

import math
import uuid
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DecimalType

from pulsekeep.functions.decimals import exact_mean, checked_downcast
from pulsekeep.functions.keys import build_dated_key, key_folder, name_based_uuid
from pulsekeep.functions.times import (
    EPOCH,
    from_micros,
    hour_start,
    timestamp_literal,
    format_iso_timestamp,
    to_micros,
)
from tests import builders
from tests.builders import make_df
from tests.compare import rows_of

HUNDREDTHS = st.integers(-(2**31) * 100, 2**31 * 100) | st.integers(-500, 500)
COUNTS = st.integers(1, 10**12) | st.integers(1, 8)


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.tuples(HUNDREDTHS, COUNTS), min_size=30, max_size=100))
@example(
    [
        (5000, 10_001),
        (2001, 2),
        (-6097, 2),
        (10**12 // 2 - 1, 10**12),
        (10**12 // 2, 10**12),
    ]
)
def test_exact_mean_rounds_half_away_from_zero(spark, cases):
    def expected_mean(hundredths, count):
        magnitude = math.floor(Fraction(abs(hundredths), count) + Fraction(1, 2))
        return Decimal(magnitude if hundredths >= 0 else -magnitude) / 100

    totals_df = make_df(
        spark,
        [(Decimal(hundredths) / 100, count) for hundredths, count in cases],
        "total decimal(18,2), n long",
    )
    assert rows_of(totals_df.select(exact_mean(col("total"), col("n")))) == [
        (expected_mean(*case),) for case in cases
    ]


def test_exact_mean_is_null_for_zero_count(spark):
    assert spark.range(1).select(exact_mean(lit(0), col("id"))).first()[0] is None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_checked_downcast_raises_on_overflow(spark, ansi):
    scores_df = make_df(spark, [(Decimal("100000000.00"),)], "score decimal(12,2)")
    ansi_mode = builders.settings(spark, {"spark.sql.ansi.enabled": ansi})
    with ansi_mode, pytest.raises(SparkRuntimeException, match="not fit"):
        scores_df.select(checked_downcast("score", DecimalType(10, 2))).collect()


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.datetimes(), min_size=20, max_size=50))
@example(
    [
        datetime(2026, 3, 29, 2, 30),
        datetime(2026, 10, 25, 2, 30, 0, 120000),
        datetime.min,
        datetime.max,
    ]
)
def test_timestamp_functions_match_python_across_full_datetime_range(spark, timestamps):
    ts_col = col("moment")
    result_df = make_df(spark, zip(timestamps), "moment timestamp_ntz").select(
        to_micros(ts_col),
        from_micros(to_micros(ts_col)),
        hour_start(ts_col),
        format_iso_timestamp(ts_col),
    )
    assert rows_of(result_df) == [
        (
            (ts - EPOCH) // timedelta(microseconds=1),
            ts,
            ts.replace(minute=0, second=0, microsecond=0),
            ts.isoformat(),
        )
        for ts in timestamps
    ]


def test_dated_key_has_second_precision_and_uuid_suffix(spark):
    key = build_dated_key(
        "metrics",
        timestamp_literal(datetime(2026, 3, 29, 2, 3, 4, 999999)),
        name_based_uuid(lit("a")),
    )
    prefix, _, suffix = spark.range(1).select(key).first()[0].partition("-")
    assert prefix == "metrics/2026/03/29/20260329T020304Z"
    assert uuid.UUID(suffix.removesuffix(".json")).version == 3


def test_key_folder_returns_prefix_before_last_slash(spark):
    keys_df = make_df(
        spark, zip(["a/b/c.json", "c.json", "", "a/", "/c", "🚢/\n/c"]), "key string"
    )
    assert rows_of(keys_df.select(key_folder(col("key")))) == list(
        zip(["a/b", "", "", "a", "", "🚢/\n"])
    )
