"""Parquet tables with append, full overwrite or date partition overwrite semantics.

Every write is a single commit (see :mod:`pulsekeep.sources.commits`). Writes with a ``batch_id`` are
idempotent, so jobs can be rerun and micro-batches replayed. If an input ``fingerprint`` is also given,
reusing a batch ID with different input is rejected instead of ignored.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_extract
from pyspark.sql.types import LongType, StructField, StructType

from pulsekeep.runtime import empty_dataframe
from pulsekeep.sources.commits import Commit, CommitLog, CommitMetadata, WriteFn
from pulsekeep.sources.files import Folder

DATE_COLUMN = "event_date"
# Number of the commit that first wrote a row. Stored only in compacted commits; otherwise derived from the path.
COMMIT_COLUMN = "commit_number"
SCHEMA_FILE = "_schema.json"


def collect_event_dates(df: DataFrame) -> set[date]:
    """Collect the distinct ``event_date`` values. Their cardinality is bounded, so they fit on the driver."""
    return {row[0] for row in df.select(DATE_COLUMN).distinct().collect()}


class Table(ABC):
    """A table that persists its schema in its folder, so that it can be read even when empty.

    If no schema is given, it is inferred from the first write. Data files may also contain
    ``origin_fields``, which record each row's lineage and are null where it is unknown.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | None = None,
        origin_fields: Sequence[StructField] = (),
    ):
        self.folder = folder
        self.commits = CommitLog(folder)
        self._schema = schema
        self._origin = origin_fields

    @property
    def schema(self) -> StructType:
        if self._schema is None:
            self._schema = self.stored_schema()
        return self._schema

    def stored_schema(self) -> StructType:
        """Load the schema that the table was created with."""
        if not self.exists():
            raise FileNotFoundError(f"there is no table in {self.folder.path}")
        return StructType.fromJson(json.loads(self.folder.read_text(SCHEMA_FILE)))

    def exists(self) -> bool:
        return (self.folder / SCHEMA_FILE).exists()

    def create(self) -> None:
        """Create the table if it does not exist."""
        if not self.exists():
            self.folder.write_text(SCHEMA_FILE, self.schema.json())

    def has_batch(self, batch_id: str, fingerprint: str | None = None) -> bool:
        return self.commits.delivery(batch_id, fingerprint) is not None

    def note(self) -> CommitMetadata:
        """Return the metadata of the latest commit."""
        latest = self.commits.latest()
        return {} if latest is None else latest.note()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of this call. Later writes do not affect the returned DataFrame."""

    def compact(self) -> list[Folder]:
        """Compact small commits into one commit with a few large files, and return the superseded folders.

        The data is unchanged, and batches replayed after compaction are still deduplicated.
        """
        commits = self._worth_folding()
        if commits:
            self.commits.fold(commits, self._folded(commits))
        return [commit.folder for commit in commits]

    def superseded(self) -> list[Folder]:
        """Return the folders that are no longer read."""
        return self.commits.replaced()

    def _worth_folding(self) -> list[Commit]:
        return self.commits.worth_folding()

    @abstractmethod
    def _folded(self, commits: list[Commit]) -> WriteFn:
        """Return a write function that compacts ``commits``, the most recent entries in the log."""

    def _file_schema(self) -> StructType:
        return StructType([*self.schema.fields, *self._origin])

    def _writing(
        self,
        df: DataFrame,
        note: CommitMetadata | None = None,
        rebalance: bool = True,
        dates: Collection[date] = (),
        also: Sequence[str] = (),
    ) -> WriteFn:
        """Return a function that writes the table's columns plus the extra columns in ``also``.

        Output is partitioned by ``event_date`` if present. Each of ``dates`` gets a partition, even if empty.
        """
        if self._schema is None and not self.exists():
            self._schema = df.schema
        self.create()
        expected = self._file_schema()
        missing_origin_cols = {
            f.name: lit(None).cast(f.dataType)
            for f in self._origin
            if f.name not in df.columns
        }
        output_df = df.withColumns(missing_origin_cols).select(*expected.names, *also)
        if (
            actual := output_df.schema[: len(expected)].simpleString()
        ) != expected.simpleString():
            raise ValueError(
                f"{self.folder.path} holds {expected.simpleString()}, not {actual}"
            )
        partition_by = [DATE_COLUMN] if DATE_COLUMN in expected.names else []
        writer = (
            output_df.hint("rebalance", *partition_by) if rebalance else output_df
        ).write.partitionBy(partition_by)

        def write(folder: Folder) -> CommitMetadata | None:
            writer.parquet(folder.path)
            for day in dates:
                (folder / f"{DATE_COLUMN}={day.isoformat()}").create()
            return note

        return write

    def _scan(self, folders: Iterable[Folder]) -> DataFrame:
        """Read all stored columns from the given folders, plus each row's ``commit_number``."""
        schema = self._file_schema().add(COMMIT_COLUMN, LongType())
        paths = [folder.pattern for folder in folders]
        if not paths:
            return empty_dataframe(self.folder.spark, schema)
        df = (
            self.folder.spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )
        commit_from_path = regexp_extract(
            "_metadata.file_path", r".*/commit=(\d+)", 1
        ).cast("bigint")
        return df.select(
            *schema.names[:-1],
            coalesce(COMMIT_COLUMN, commit_from_path).alias(COMMIT_COLUMN),
        )

    def _date_folders(self, commits: Sequence[Commit]) -> list[tuple[date, Folder]]:
        """List the date and folder of each partition in the given commits, oldest commit first."""
        partitions = self.commits.find_in(commits, f"{DATE_COLUMN}=*")
        return [
            (date.fromisoformat(name.partition("=")[2]), commit.folder / name)
            for commit, name in partitions
        ]


class OverwriteTable(Table):
    """A table that each write overwrites atomically. Readers see either the old rows or the new rows."""

    def replace(
        self,
        df: DataFrame,
        batch_id: str | None = None,
        fingerprint: str | None = None,
        note: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the table with ``df``, which may be derived from the table's current contents."""
        self.commits.add(
            self._writing(df, note, rebalance=False), batch_id, fingerprint
        )

    def read(self) -> DataFrame:
        return self.read_as_of(self.commits.latest())

    def read_as_of(self, commit: Commit | None) -> DataFrame:
        """Read the table as of the given commit."""
        return self._scan([commit.folder] if commit else []).select(*self.schema.names)

    def read_with_origin(self) -> DataFrame:
        """Like :meth:`read`, but include the origin fields."""
        latest = self.commits.latest()
        return self._scan([latest.folder] if latest else []).drop(COMMIT_COLUMN)

    def superseded(self) -> list[Folder]:
        """Return obsolete folders. A commit holding the only record of a batch ID is excluded until compacted."""
        old_commits = self.commits.finished()[:-1]
        return super().superseded() + [
            commit.folder
            for commit in old_commits
            if not (commit.batch or commit.is_fold)
        ]

    def _worth_folding(self) -> list[Commit]:
        commits = self.commits.finished()
        return commits if len(commits) > 1 else []

    def _folded(self, commits: list[Commit]) -> WriteFn:
        return self._writing(self._scan([commits[-1].folder]), commits[-1].note())


class AppendTable(Table):
    """A table that holds the union of all its writes, partitioned by ``event_date`` if it has that column."""

    def append(
        self,
        df: DataFrame,
        batch_id: str | None = None,
        rebalance: bool = False,
        fingerprint: str | None = None,
        note: CommitMetadata | None = None,
    ) -> None:
        """Append rows. ``rebalance`` produces fewer, evenly sized files at the cost of a shuffle."""
        self.commits.add(self._writing(df, note, rebalance), batch_id, fingerprint)

    def rewrite(self, df: DataFrame) -> None:
        """Replace the contents of a previously written table with ``df``, preserving its committed batch IDs."""
        self.commits.fold(self.commits.finished(), self._writing(df))

    def read(self, batch_id: str | None = None) -> DataFrame:
        """Read the columns in the table schema, optionally for a single batch."""
        return self.read_with_origin(batch_id).select(*self.schema.names)

    def read_with_origin(self, batch_id: str | None = None) -> DataFrame:
        """Like :meth:`read`, but include the origin fields and ``commit_number``."""
        if batch_id is None:
            return self._rows_in(self.commits.finished())
        batch = self.commits.delivery(batch_id)
        df = self._rows_in([batch.commit] if batch else [])
        return (
            df.filter(col(COMMIT_COLUMN) == batch.number)
            if batch and batch.commit.is_fold
            else df
        )

    def _rows_in(self, commits: list[Commit]) -> DataFrame:
        return self._scan(commit.folder for commit in commits)

    def _folded(self, commits: list[Commit]) -> WriteFn:
        return self._writing(
            self._rows_in(commits), commits[-1].note(), also=[COMMIT_COLUMN]
        )


class DailyTable(Table):
    """A table partitioned by ``event_date``, where each write overwrites only the partitions it touches."""

    def replace_dates(
        self,
        df: DataFrame,
        batch_id: str | None = None,
        dates: Collection[date] = (),
        fingerprint: str | None = None,
        note: CommitMetadata | None = None,
    ) -> None:
        """Atomically overwrite the date partitions present in ``df`` and truncate any others listed in ``dates``."""
        self.commits.add(self._writing(df, note, dates=dates), batch_id, fingerprint)

    def dates(self) -> set[date]:
        """Return the partition dates that have been written."""
        return set(dict(self._date_folders(self.commits.finished())))

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read all partitions, or only those for the given dates."""
        latest_by_date = dict(self._date_folders(self.commits.finished()))
        selected_folders = [
            folder
            for day, folder in latest_by_date.items()
            if dates is None or day in dates
        ]
        return self._scan(selected_folders).select(*self.schema.names)

    def superseded(self) -> list[Folder]:
        partitions = self._date_folders(self.commits.finished())
        latest_by_date = dict(partitions)
        return super().superseded() + [
            folder for day, folder in partitions if folder is not latest_by_date[day]
        ]

    def _folded(self, commits: list[Commit]) -> WriteFn:
        latest_by_date = dict(self._date_folders(commits))
        return self._writing(
            self._scan(latest_by_date.values()),
            commits[-1].note(),
            dates=latest_by_date,
        )


class Quarantine(AppendTable):
    """A table of rejected requests. Those later repaired are tracked in ``recovered`` and excluded from reads."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.recovered = AppendTable(folder / "recovered")

    def read(self, batch_id: str | None = None) -> DataFrame:
        return self.pending(batch_id).select(*self.schema.names)

    def pending(self, batch_id: str | None = None) -> DataFrame:
        """Like :meth:`read`, but include ``refused_in`` to disambiguate requests with the same ``seq``."""
        rejected_df = self.read_with_origin(batch_id).withColumnRenamed(
            COMMIT_COLUMN, "refused_in"
        )
        if not self.recovered.exists():
            return rejected_df
        return rejected_df.join(self.recovered.read(), ["refused_in", "seq"], "anti")
