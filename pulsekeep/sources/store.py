"""Access to all datasets under a storage root."""

from pyspark.sql import SparkSession

from pulsekeep import schemas
from pulsekeep.schemas import (
    EVENT_KINDS,
    INCIDENTS,
    METRICS,
    SERVICES,
    SUMMARY_TABLE,
    PayloadKind,
)
from pulsekeep.sources.commits import CommitLog
from pulsekeep.sources.event_table import EventTable
from pulsekeep.sources.files import Folder
from pulsekeep.sources.raw_zone import RawZone
from pulsekeep.sources.snapshots import Snapshots
from pulsekeep.sources.tables import (
    AppendTable,
    DailyTable,
    Quarantine,
    OverwriteTable,
    Table,
)


class Store:
    """The tables, zones and datasets under a root path on any Hadoop-compatible file system.

    Opening a store performs no I/O. Curated datasets and job state are created on first write.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = Folder(spark, location)

        tables = self.root / "tables"
        self.services = OverwriteTable(
            tables / SERVICES.table,
            schemas.SERVICES_SCHEMA,
            schemas.SERVICE_ORIGIN_SCHEMA,
        )
        self.metrics = EventTable(tables / METRICS.table, schemas.METRICS_SCHEMA)
        self.incidents = EventTable(tables / INCIDENTS.table, schemas.INCIDENTS_SCHEMA)
        self.summary = OverwriteTable(tables / SUMMARY_TABLE, schemas.SUMMARY_SCHEMA)

        self.zones = {
            name: self.root / name for name in ("raw", "processed", "curated")
        }
        self.raw = RawZone(self.zones["raw"])
        self.snapshots = Snapshots(self.zones["processed"])

        curated = self.zones["curated"]
        self.dashboard = CommitLog(curated / "dashboard")
        self.daily_health = DailyTable(curated / "daily_service_health")
        self.hourly_rollup = DailyTable(curated / "hourly_metric_rollup")
        self.latency_sketches = DailyTable(curated / "latency_sketches")
        self.change_history = OverwriteTable(curated / "service_change_history")
        self.metrics_without_retries = OverwriteTable(
            curated / "metrics_without_retries"
        )
        self.incidents_without_retries = OverwriteTable(
            curated / "incidents_without_retries"
        )
        self.distinct_metrics = AppendTable(curated / "distinct_metrics")
        self.metric_windows = DailyTable(curated / "metric_windows")
        self.incident_bursts = DailyTable(curated / "incident_bursts")
        self.incident_hours = DailyTable(curated / "incident_hours")
        self.error_alerts = AppendTable(curated / "error_alerts")
        self.silent_services = OverwriteTable(curated / "silent_services")

        state = self.root / "state"
        self.health_totals = OverwriteTable(state / "health_totals")
        self.error_streaks = OverwriteTable(
            state / "error_streaks", schemas.STREAK_SCHEMA
        )
        self.followed_samples = AppendTable(state / "followed_samples")
        self.sample_times = OverwriteTable(
            state / "sample_times", schemas.SAMPLE_TIME_SCHEMA
        )
        self.hour_totals = DailyTable(state / "hour_totals")
        self.registration_receipts = AppendTable(state / "registration_receipts")

        self.models = self.root / "models"
        self._quarantines: dict[str, Quarantine] = {}

    @property
    def tables(self) -> dict[str, Table]:
        """The four core tables, keyed by name."""
        return {
            SERVICES.table: self.services,
            METRICS.table: self.metrics,
            INCIDENTS.table: self.incidents,
            SUMMARY_TABLE: self.summary,
        }

    def events(self, kind: PayloadKind) -> EventTable:
        """Return the metrics or incidents table for the given payload kind."""
        return {METRICS: self.metrics, INCIDENTS: self.incidents}[kind]

    def quarantine(self, name: str) -> Quarantine:
        """Return the named quarantine table, which holds rejected input and the rejection reasons."""
        return self._quarantines.setdefault(
            name, Quarantine(self.root / "quarantine" / name)
        )

    def datasets(self) -> list[Table]:
        """Return every table in the store, including those not yet written."""
        quarantines = map(self.quarantine, (self.root / "quarantine").find("*"))
        return [
            *(table for table in vars(self).values() if isinstance(table, Table)),
            *quarantines,
        ]

    def superseded(self) -> list[Folder]:
        """Return the obsolete folders that a retention policy can delete once active readers finish."""
        archive_folders = [
            folder
            for kind in EVENT_KINDS
            for folder in self.raw.commits(kind).replaced()
        ]
        table_folders = [
            folder for table in self.datasets() for folder in table.superseded()
        ]
        return table_folders + archive_folders + self.dashboard.folders()[:-1]
