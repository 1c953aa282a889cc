"""Test the shared DataFrame helpers on skewed data, where one ID or duplicate row makes up half of all rows."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from pulsekeep.llm.frames import select_by_row_key, with_row_number, row_key, row_salt
from pulsekeep.llm.packing import pack_pieces
from pulsekeep.llm.sharding import shuffle_into_shards
from pulsekeep.operators.busy_keys import lookup_join
from tests.builders import LARGE_DATA_CONF, make_df, settings
from tests.compare import rows_of

# Disable broadcast joins and partition coalescing so a row's partition ID identifies the task that processed it.
FIXED_PARTITIONING_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}
ROW_COUNT = 8000


@pytest.fixture
def half_zeros(spark):
    with settings(spark, LARGE_DATA_CONF | FIXED_PARTITIONING_CONF):
        yield spark.range(ROW_COUNT, numPartitions=32).select(
            (col("id") % 2 * col("id")).alias("id")
        )


def collect_with_partition_ids(df):
    return df.withColumn("task", spark_partition_id()).toPandas()


def test_row_numbering_distributes_duplicate_rows_across_tasks(half_zeros):
    pdf = collect_with_partition_ids(
        with_row_number(half_zeros.withColumn("lane", col("id") % 2000), "id")
    ).sort_values("number")
    assert list(pdf.number) == list(range(ROW_COUNT))
    assert list(zip(pdf.lane, pdf.id)) == sorted(zip(pdf.lane, pdf.id))
    assert pdf.task.value_counts().max() < ROW_COUNT / 4


def test_salted_lookup_join_distributes_duplicate_rows_across_tasks(spark, half_zeros):
    pdf = collect_with_partition_ids(
        lookup_join(half_zeros, spark.range(ROW_COUNT), ["id"], spread_by=row_salt())
    )
    assert len(pdf) == ROW_COUNT and pdf.task.value_counts().max() < ROW_COUNT / 4


def test_select_by_row_key_deduplicates_identical_rows(half_zeros):
    docs_df = half_zeros.select(col("id").alias("doc_id"), lit("same").alias("text"))
    selected_df = select_by_row_key(
        docs_df, docs_df.where("doc_id < 4").select(row_key()).distinct()
    )
    assert sorted(rows_of(selected_df)) == [(0, "same"), (1, "same"), (3, "same")]


@pytest.mark.parametrize("place", [shuffle_into_shards, pack_pieces])
def test_splitting_skewed_bucket_preserves_row_placement(spark, place):
    rows = [(n if n % 2 else None, 0, 3 + n % 3, f"text {n % 40}") for n in range(600)]
    pieces_df = make_df(
        spark, rows, "doc_id long, piece int, length long, text string"
    ).repartition(3)
    expected = Counter(rows_of(place(pieces_df, 10)))
    with settings(spark, LARGE_DATA_CONF):
        assert Counter(rows_of(place(pieces_df, 10))) == expected
