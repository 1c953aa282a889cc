"""Publish the six dashboard datasets atomically and read them back."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pulsekeep.operators.health import (
    HEALTH_COLUMNS,
    cast_to_summary_schema,
    health_score_by_service,
    with_health_score,
)
from pulsekeep.operators.summaries import incidents_by_severity
from pulsekeep.operators.totals import add_totals, event_totals
from pulsekeep.runtime import cached, run_concurrently
from pulsekeep.sources.files import Folder
from pulsekeep.sources.store import Store

# Maps each chart to its (label column, value column).
CHARTS = {
    "metric_counts_by_service": ("service_name", "metric_count"),
    "avg_response_time_by_service": ("service_name", "avg_response_time_ms"),
    "avg_error_rate_by_service": ("service_name", "avg_error_rate"),
    "incidents_by_severity": ("severity", "incident_count"),
    "health_score_by_service": ("service_name", "health_score"),
    "service_health": ("service_name", "total_requests"),
}


def refresh_dashboard(
    store: Store,
    metrics: DataFrame,
    incidents: DataFrame,
    expired_totals: DataFrame | None = None,
) -> None:
    """Replace all datasets in one commit. Metrics are scanned once for the five per-service charts.

    ``expired_totals`` holds the aggregates of expired rows that are no longer in ``metrics``.
    """
    with cached(
        with_health_score(
            add_totals(
                expired_totals, event_totals(metrics, incidents), ["service_name"]
            )
        )
    ) as health:
        health.count()
        datasets = {
            chart: health.select(*axes)
            for chart, axes in CHARTS.items()
            if axes[0] == "service_name"
        } | {
            "incidents_by_severity": incidents_by_severity(incidents),
            "health_score_by_service": health_score_by_service(
                cast_to_summary_schema(health)
            ),
            "service_health": health.select(*HEALTH_COLUMNS),
        }

        def write_datasets(folder: Folder) -> None:
            writers = {
                (folder / chart).path: datasets[chart].hint("rebalance").write
                for chart in CHARTS
            }
            run_concurrently(
                store.spark,
                *[partial(writer.parquet, path) for path, writer in writers.items()],
            )

        store.dashboard.add(write_datasets)


def read_dashboard(store: Store) -> dict[str, DataFrame]:
    """Read the datasets from the latest refresh, keyed by chart name."""
    latest_commit = store.dashboard.latest()
    if latest_commit is None:
        raise FileNotFoundError(f"no dashboard has been published in {store.root.path}")
    read_tasks = [
        partial(store.spark.read.parquet, (latest_commit.folder / chart).pattern)
        for chart in CHARTS
    ]
    return dict(zip(CHARTS, run_concurrently(store.spark, *read_tasks)))


def dashboard_points(store: Store) -> DataFrame:
    """Return ``chart``, ``label`` and ``chart_value`` for every data point in the latest refresh."""

    def select_chart_points(chart: str, df: DataFrame) -> DataFrame:
        label_column, value_column = CHARTS[chart]
        points = df.select(
            lit(chart), label_column, col(value_column).cast("decimal(22,2)")
        )
        return points.toDF("chart", "label", "chart_value")

    return reduce(
        DataFrame.unionByName,
        [select_chart_points(chart, df) for chart, df in read_dashboard(store).items()],
    )
