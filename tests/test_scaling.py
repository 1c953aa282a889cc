"""Physical plan and checkpoint directory properties that only matter for large inputs and clusters."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when

from pulsekeep import runtime
from pulsekeep.operators import busy_keys
from pulsekeep.operators.busy_keys import lookup_join, prefilter_by_key_hash
from pulsekeep.operators.validation import accepted_payloads
from pulsekeep.plans.index import PLANS
from pulsekeep.runtime import CHECKPOINT_SETTING, materialize, shared_folder
from pulsekeep.schemas import METRICS
from pulsekeep.sources.dataset import Dataset
from tests.builders import settings


@pytest.fixture
def physical_plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_service_health_uses_partial_aggregation_with_one_shuffle_and_no_join(
    spark, small_data, physical_plan
):
    plan = physical_plan(PLANS["service_health"](spark, small_data))
    assert (
        plan.count("hashpartitioning") == 1
        and "partial_sum" in plan
        and "Join" not in plan
    )


@pytest.mark.parametrize(
    "name, scans",
    [
        ("avg_error_rate_by_service", ["service_name:string,error_rate:decimal(5,2)"]),
        ("approx_heavy_senders", ["service_name:string"]),
        ("incidents_by_severity", ["severity:string"]),
    ],
)
def test_scans_prune_unused_columns(spark, small_data, physical_plan, name, scans):
    assert (
        re.findall(
            "ReadSchema: struct<(.*)>", physical_plan(PLANS[name](spark, small_data))
        )
        == scans
    )


def test_filters_and_joins_do_not_reparse_payloads(spark, small_data, physical_plan):
    dataset = Dataset(spark, small_data)
    high_cpu_df = accepted_payloads(dataset.payloads(METRICS), METRICS).where(
        "cpu_usage > 50"
    )
    plan = physical_plan(high_cpu_df.join(dataset.services, "service_name"))
    assert plan.count("split(") == 1 and "Python" not in plan


def test_worst_services_applies_group_limit_before_shuffle(
    spark, small_data, physical_plan
):
    assert "row_number(), 3, Partial" in physical_plan(
        PLANS["worst_services_per_team"](spark, small_data)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how, rows", [("inner", 75_000), ("left", 100_000)])
def test_lookup_join_distributes_skewed_key_across_partitions(spark, how, rows):
    id_col = col("id")
    events_df = spark.range(100_000).select(
        "id", when(id_col % 2 == 1, id_col).alias("key")
    )
    lookup_df = spark.range(50_000).select(
        when(id_col > 0, id_col).alias("key"), (-id_col).alias("found")
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, shuffle_join_conf):
        joined_pdf = (
            lookup_join(events_df, lookup_df, ["key"], how)
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    assert joined_pdf.id.is_unique and len(joined_pdf) == rows
    assert (joined_pdf.found == -joined_pdf.key.fillna(0)).sum() == 75_000
    assert joined_pdf.task.value_counts().max() < rows / 10


def test_hash_prefilter_keeps_all_matching_keys_without_shuffle(
    spark, physical_plan, monkeypatch
):
    monkeypatch.setattr(busy_keys, "SIEVE_BUCKETS", 128)
    df = spark.range(1000).select(nullif("id", lit(0)).alias("key"))
    filtered_df = prefilter_by_key_hash(df, df.where("key IS NULL OR key < 10"), "key")
    assert "hashpartitioning" not in physical_plan(filtered_df)
    retained_keys = [row.key for row in filtered_df.collect()]
    assert {None, *range(1, 10)} <= set(retained_keys) and len(
        set(retained_keys)
    ) == len(retained_keys) < 150


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        Path(checkpoint_dir).name in Path(file).parts
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(runtime, "CHECKPOINT_SETTING", "spark.pulsekeep.neverSet")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors share"):
        shared_folder(spark)
