"""Append-only, date-partitioned tables of metric samples and incidents, with retention support."""

from collections.abc import Callable
from datetime import datetime
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, StructField, StructType

from pulsekeep.functions.times import as_utc, timestamp_literal
from pulsekeep.schemas import PAYLOAD_SCHEMA
from pulsekeep.sources.commits import Commit, CommitMetadata
from pulsekeep.sources.files import Folder
from pulsekeep.sources.tables import (
    COMMIT_COLUMN,
    DATE_COLUMN,
    AppendTable,
    OverwriteTable,
)

_ORIGIN_FIELDS = [
    PAYLOAD_SCHEMA["seq"],
    PAYLOAD_SCHEMA["ingested_at"],
    StructField(DATE_COLUMN, DateType()),
]


class TableSnapshot(NamedTuple):
    """A consistent snapshot of a table as of commit number ``position``.

    ``expired`` holds the aggregates of expired rows, if any. All expired rows were older than
    ``cutoff`` and were written no later than commit number ``expired_until``.
    """

    position: int
    rows: DataFrame
    expired: DataFrame | None
    cutoff: datetime
    expired_until: int


class EventTable(AppendTable):
    """An append-only table of metric samples or incidents.

    In addition to the declared columns, the files store the source request's ``seq`` and
    ``ingested_at`` (null for bulk-loaded rows) and are partitioned by ``event_date``.
    """

    def __init__(self, folder: Folder, schema: StructType):
        super().__init__(folder, schema, _ORIGIN_FIELDS)
        self.expired = OverwriteTable(folder / "expired")

    def append(
        self,
        df: DataFrame,
        batch: str | None = None,
        rebalance: bool = False,
        fingerprint: str | None = None,
        note: CommitMetadata | None = None,
    ) -> None:
        """Append rows. Pass the table's new ``highest_id`` in ``note``, if known, to save the next writer a scan."""
        dated_df = df.withColumn(DATE_COLUMN, col("event_time").cast("date"))
        super().append(dated_df, batch, rebalance, fingerprint, note)

    def highest_id(self) -> int:
        """Return an upper bound on all ids ever used, or 0. Only commits after the last recorded bound are scanned."""
        folders_to_scan, recorded_max = [], None
        for commit in self.commits.newest_first():
            if (recorded_max := commit.note().get("highest_id")) is not None:
                break
            folders_to_scan.append(commit.folder)
        if not folders_to_scan:
            return recorded_max or 0
        scanned_max = self._scan(folders_to_scan).agg(F.max("id")).first()[0]
        return max(
            recorded_max or 0,
            scanned_max or 0,
            self.expired.note().get("highest_id", 0),
        )

    def history(self, after_commit: int = 0) -> TableSnapshot:
        """Return the current snapshot, with only the rows written after commit number ``after_commit``."""
        expiry_commit = self.expired.commits.latest()
        commits = self.commits.finished()
        metadata = expiry_commit.note() if expiry_commit else {}
        new_commits = [commit for commit in commits if commit.last > after_commit]
        df = self._unexpired(new_commits, metadata)
        if new_commits and new_commits[0].first <= after_commit:
            df = df.filter(col(COMMIT_COLUMN) > after_commit)
        rollup_df = self.expired.read_as_of(expiry_commit) if expiry_commit else None
        cutoff = max(
            (datetime.fromisoformat(text) for _, text in metadata.get("cutoffs", [])),
            default=datetime.min,
        )
        return TableSnapshot(
            commits[-1].last if commits else 0,
            df,
            rollup_df,
            cutoff,
            metadata.get("expired_until", 0),
        )

    def expire(
        self,
        cutoff: datetime,
        aggregate_fn: Callable[[DataFrame, DataFrame | None], DataFrame],
    ) -> None:
        """Expire the currently stored rows whose ``event_time`` is before the cutoff.

        ``aggregate_fn(expiring_df, previous_aggregates)`` returns the aggregates to retain. They are committed
        atomically with the cutoff, so a row is always either in the table or aggregated. No file is rewritten:
        reads skip the expired date partitions, which become superseded, and compaction drops the rest.
        """
        snapshot, cutoff = self.history(), as_utc(cutoff)
        expiring_df = snapshot.rows.filter(_is_before(cutoff))
        max_commit = expiring_df.agg(F.max(COMMIT_COLUMN)).first()[0]
        if max_commit is not None:
            later_cutoffs = [
                entry
                for entry in self.expired.note().get("cutoffs", [])
                if entry[1] > cutoff.isoformat()
            ]
            metadata = {
                "cutoffs": [*later_cutoffs, [snapshot.position, cutoff.isoformat()]],
                "expired_until": max(max_commit, snapshot.expired_until),
                "highest_id": self.highest_id(),
            }
            self.expired.replace(
                aggregate_fn(expiring_df, snapshot.expired), note=metadata
            )

    def superseded(self) -> list[Folder]:
        expired_partitions = [
            folder
            for cutoff, commits in _group_by_cutoff(
                self.commits.finished(), self.expired.note()
            )
            if cutoff is not None
            for day, folder in self._date_folders(commits)
            if day < cutoff.date()
        ]
        return super().superseded() + expired_partitions + self.expired.superseded()

    def _rows_in(self, commits: list[Commit]) -> DataFrame:
        return self._unexpired(commits, self.expired.note())

    def _unexpired(
        self, commits: list[Commit], expiry_metadata: CommitMetadata
    ) -> DataFrame:
        dfs = []
        for cutoff, group in _group_by_cutoff(commits, expiry_metadata):
            df = self._scan(commit.folder for commit in group)
            dfs.append(df if cutoff is None else df.filter(_is_at_or_after(cutoff)))
        return reduce(DataFrame.unionByName, dfs) if dfs else self._scan([])


def _group_by_cutoff(
    commits: list[Commit], expiry_metadata: CommitMetadata
) -> list[tuple[datetime | None, list[Commit]]]:
    """Group commits by the latest retention cutoff applied after they were written."""

    def get_cutoff(commit: Commit) -> datetime | None:
        cutoffs = [
            cutoff
            for position, cutoff in expiry_metadata.get("cutoffs", [])
            if commit.last <= position
        ]
        return max(map(datetime.fromisoformat, cutoffs), default=None)

    return [(cutoff, list(group)) for cutoff, group in groupby(commits, get_cutoff)]


def _is_before(cutoff: datetime) -> Column:
    return (col(DATE_COLUMN) <= timestamp_literal(cutoff).cast("date")) & (
        col("event_time") < timestamp_literal(cutoff)
    )


def _is_at_or_after(cutoff: datetime) -> Column:
    return (col(DATE_COLUMN) >= timestamp_literal(cutoff).cast("date")) & (
        col("event_time") >= timestamp_literal(cutoff)
    )
