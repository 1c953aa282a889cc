"""Incrementally maintained views of the incident stream."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, exists, lit
from pyspark.sql.streaming import StreamingQuery

from pulsekeep.functions.times import date_literals, duration_to_micros, add_micros
from pulsekeep.jobs.curated import merge_totals
from pulsekeep.operators.incidents import (
    MAX_BURST_GAP,
    merge_bursts,
    build_initial_bursts,
)
from pulsekeep.operators.rollups import (
    HOUR_KEYS,
    incident_hour_stats,
    incident_hour_totals,
)
from pulsekeep.runtime import cached
from pulsekeep.sources.store import Store
from pulsekeep.sources.tables import DATE_COLUMN, DailyTable, collect_event_dates
from pulsekeep.streaming.schedule import Schedule


def stream_incident_bursts(
    store: Store, incidents: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Sessionize incidents into a table of bursts per service. A late incident may merge two bursts.

    Bursts are partitioned by start date, and only partitions that may change are read and rewritten.
    """
    table = store.incident_bursts

    def update_bursts(batch_df: DataFrame, batch_id: str) -> None:
        with cached(
            _with_event_date(build_initial_bursts(batch_df), "first_at")
        ) as bursts:
            dates = collect_event_dates(bursts)
            if table.exists():
                dates |= collect_event_dates(read_candidate_bursts(table, dates))
                bursts = bursts.unionByName(table.read(dates))
            with cached(_with_event_date(merge_bursts(bursts), "first_at")) as merged:
                max_days = (
                    merged.agg(
                        F.max(datediff(col("last_at").cast("date"), DATE_COLUMN))
                    ).first()[0]
                    or 0
                )
                table.replace_dates(
                    merged,
                    batch_id,
                    dates,
                    note={"longest_days": max(max_days, _max_burst_days(table))},
                )

    return schedule.start(incidents, update_bursts)


def stream_incident_metrics(
    store: Store, metrics: DataFrame, incidents: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Maintain a table of each service's metrics for the hours in which it had incidents.

    Both streams are merged into one date-partitioned table of totals per service and hour, so arrival
    order and lateness do not affect the result. No state is held in memory between micro-batches, and
    each batch reads and writes only the affected partitions.
    """
    totals = store.hour_totals

    def update_hourly_stats(batch_df: DataFrame, batch_id: str) -> None:
        with cached(
            incident_hour_totals(
                batch_df.filter("is_sample"), batch_df.filter("NOT is_sample")
            )
        ) as batch_totals:
            dates = merge_totals(totals, batch_totals, HOUR_KEYS, [], batch_id)
        store.incident_hours.replace_dates(
            _with_event_date(incident_hour_stats(totals.read(dates)), "hour_start"),
            batch_id,
        )

    tagged_streams = metrics.withColumn("is_sample", lit(True)), incidents.withColumn(
        "is_sample", lit(False)
    )
    return schedule.start(
        DataFrame.unionByName(*tagged_streams, allowMissingColumns=True),
        update_hourly_stats,
    )


def read_candidate_bursts(table: DailyTable, dates: Collection[date]) -> DataFrame:
    """Read the stored bursts that an incident on any of the given dates could belong to.

    The commit metadata records the longest burst span in days, which is used to prune older partitions.
    """
    lookback_days = _max_burst_days(table) + 1
    partitions = {
        start
        for start in table.dates()
        if any(-1 <= (day - start).days <= lookback_days for day in dates)
    }
    gap = duration_to_micros(MAX_BURST_GAP)
    since = add_micros(col("first_at"), -gap).cast("date")
    until = add_micros(col("last_at"), gap).cast("date")
    incident_dates = array(*date_literals(dates)).cast("array<date>")
    return table.read(partitions).filter(
        exists(incident_dates, lambda day: day.between(since, until))
    )


def _with_event_date(df: DataFrame, timestamp_col: str) -> DataFrame:
    return df.withColumn(DATE_COLUMN, col(timestamp_col).cast("date"))


def _max_burst_days(table: DailyTable) -> int:
    return table.note().get("longest_days", 0)
