"""Test how reruns and incremental batches update the curated datasets."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from pulsekeep.jobs import curated
from pulsekeep.jobs.dashboard import CHARTS, read_dashboard, refresh_dashboard
from pulsekeep.operators.batches import arrival_batches
from pulsekeep.operators.health import HEALTH_COLUMNS
from pulsekeep.operators.rollups import HOURLY_OUTPUT_COLUMNS
from pulsekeep.operators.validation import accepted_payloads
from pulsekeep.plans.summaries import HOURLY_METRIC_ROLLUP_SQL
from pulsekeep.schemas import SERVICES
from pulsekeep.sources.dataset import Dataset
from tests.builders import (
    SERVICE,
    time_at,
    body,
    make_incident,
    incidents,
    payloads,
    sample,
    make_metrics_df,
    make_service,
    services,
)
from tests.compare import assert_matches_sql, rows_of, sorted_rows

MINUTES_PER_DAY = 24 * 60


def test_rerun_overwrites_only_recomputed_dates(spark, store):
    for rows in (
        [sample("old", 0), sample("old", MINUTES_PER_DAY)],
        [sample("new", MINUTES_PER_DAY)],
    ):
        curated.publish_daily_health(
            store, make_metrics_df(spark, *rows), incidents(spark)
        )
        curated.publish_hourly_rollup(store, make_metrics_df(spark, *rows))
    for table in (store.daily_health, store.hourly_rollup):
        assert sorted_rows(table.read().select("event_date", "service_name")) == [
            (date(2026, 3, 29), "old"),
            (date(2026, 3, 30), "new"),
        ]


def test_incremental_merge_is_idempotent_and_matches_full_rollup(
    spark, store, odd_data
):
    first_df, second_df, third_df = arrival_batches(Dataset(spark, odd_data).metrics, 3)
    curated.publish_hourly_rollup(store, first_df)
    for batch_df, batch_id in (
        (second_df, "second"),
        (third_df, "third"),
        (second_df, "second"),
    ):
        curated.merge_late_metrics(store, batch_df, batch_id)
    with pytest.raises(ValueError, match="already ingested"):
        curated.merge_late_metrics(store, first_df, "second")
    assert_matches_sql(
        store.hourly_rollup.read().select(*HOURLY_OUTPUT_COLUMNS),
        HOURLY_METRIC_ROLLUP_SQL,
        odd_data,
    )


def test_deduplication_accounts_for_all_rows_and_is_idempotent(spark, store, odd_data):
    dataset = Dataset(spark, odd_data)
    removed_df = curated.deduplicate_event_tables(
        store, dataset.metrics, dataset.incidents
    ).filter("table_name = 'service_metrics'")
    deduplicated_dfs = [
        table.read().drop("copy_count")
        for table in (store.metrics_without_retries, store.incidents_without_retries)
    ]
    assert sorted_rows(deduplicated_dfs[0]) == sorted_rows(
        dataset.metrics.join(removed_df, "id", "anti")
    )
    assert curated.deduplicate_event_tables(store, *deduplicated_dfs).count() == 0


def test_incremental_batches_close_and_append_scd2_versions(spark, store):
    catalog_df = services(spark, make_service(team="red", created_at=None))
    for first_seq, teams in (
        (1, ["red", "blue"]),
        (3, ["blue", "red"]),
        (1, ["red", "blue"]),
    ):
        payloads_df = payloads(
            spark, *[body(SERVICE, team=team) for team in teams], first_seq=first_seq
        )
        curated.update_change_history(
            store,
            catalog_df,
            accepted_payloads(payloads_df, SERVICES),
            f"from-{first_seq}",
        )
    with pytest.raises(ValueError, match="already ingested"):
        curated.update_change_history(
            store, catalog_df, accepted_payloads(payloads_df, SERVICES), "from-3"
        )
    history_df = store.change_history.read().select(
        "version_no", "team", "valid_from", "valid_to", "is_current"
    )
    assert sorted(rows_of(history_df)) == [
        (1, "red", None, time_at(2), False),
        (2, "blue", time_at(2), time_at(4), False),
        (3, "red", time_at(4), None, True),
    ]


def test_dashboard_refresh_is_atomic(spark, store):
    for name in ("old", "new"):
        refresh_dashboard(
            store,
            make_metrics_df(spark, sample(name)),
            incidents(spark, make_incident(severity=name)),
        )
    with pytest.raises(SparkRuntimeException, match="does not fit"):
        refresh_dashboard(
            store,
            make_metrics_df(spark, sample("broken", ms=2**31 - 1)),
            incidents(spark, make_incident()),
        )
    datasets = read_dashboard(store)
    labels = {chart: [row[0] for row in df.collect()] for chart, df in datasets.items()}
    assert labels == dict.fromkeys(CHARTS, ["new"])
    assert datasets["service_health"].columns == HEALTH_COLUMNS
