"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import pytest
from pulsekeep.jobs.curated import (
    estimate_latency_percentiles,
    publish_latency_sketches,
)
from pulsekeep.plans.monitoring import approx_latency_percentiles
from pulsekeep.plans.summaries import approx_active_services, approx_heavy_senders
from tests.builders import sample, make_metrics_df
from tests.compare import rows_of, run_sql


@pytest.fixture(params=["medium_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_heavy_hitters(reported, exact_counts):
    total = exact_counts.total()
    assert {name for name, count in exact_counts.items() if count >= 0.01 * total} <= {
        name for name, _, _ in reported
    }
    for name, estimate, reported_total in reported:
        assert reported_total == total and exact_counts[name] >= 0.005 * total
        assert abs(estimate - exact_counts[name]) <= 0.005 * total


def test_percentile_rank_error_is_within_two_percent(spark, data_dir):
    sql = "SELECT service_name, list_sort(list(response_time_ms)) FROM service_metrics GROUP BY ALL"
    latencies_by_service = dict(rows_of(run_sql(sql, data_dir)))
    estimates = rows_of(approx_latency_percentiles(spark, data_dir))
    assert len(estimates) == len(latencies_by_service)
    for name, count, *percentiles in estimates:
        values = latencies_by_service[name]
        assert (
            count == len(values)
            and values[0]
            <= percentiles[0]
            <= percentiles[1]
            <= percentiles[2]
            <= values[-1]
        )
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            assert bisect_left(values, estimate) / count <= quantile + 0.02
            assert bisect_right(values, estimate) / count >= quantile - 0.02


def test_estimates_percentiles_for_date_range_from_sketches(spark, store):
    publish_latency_sketches(
        store,
        make_metrics_df(
            spark, *[sample(minute=24 * 60 * day, ms=day) for day in range(5)]
        ),
    )
    estimates_df = estimate_latency_percentiles(
        store, date(2026, 3, 30), date(2026, 4, 1)
    )
    assert rows_of(estimates_df) == [("alpha", 3, 2.0, 3.0, 3.0)]


def test_active_service_estimates_are_within_five_percent(spark, data_dir):
    sql = """
        SELECT grain, date_trunc(grain, event_time), count(*), count(DISTINCT service_name)
        FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM service_metrics) GROUP BY ALL
    """
    expected = sorted(rows_of(run_sql(sql, data_dir)))
    actual = sorted(rows_of(approx_active_services(spark, data_dir)))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert all(
        est[3] >= 1 and abs(est[3] - exact[3]) <= max(2, 0.05 * exact[3])
        for est, exact in zip(actual, expected)
    )


def test_heavy_sender_estimates_are_within_error_bounds(spark, data_dir):
    exact_counts = Counter(
        dict(
            rows_of(
                run_sql(
                    "SELECT service_name, count(*) FROM service_metrics GROUP BY ALL",
                    data_dir,
                )
            )
        )
    )
    assert_heavy_hitters(rows_of(approx_heavy_senders(spark, data_dir)), exact_counts)
