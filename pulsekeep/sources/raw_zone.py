"""The raw zone, which stores every accepted event unmodified under a unique object key.

One file per event does not scale, so objects are stored in three layouts:

* ``event_type=<type>/<commit>/ingest_date=<date>/``: events archived during ingestion, as gzipped
  JSON Lines. Each line is one envelope with ``object_key`` as its first field.
* ``packed/<commit>/folder=<folder of the key>/``: objects of any content, compacted into Parquet.
* anything else: loose (uncompacted) objects from other writers, one per file, keyed by path.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    instr,
    left,
    lit,
    regexp_replace,
    substr,
    substring,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pulsekeep.functions.keys import body_size, key_folder
from pulsekeep.runtime import empty_dataframe, repartition_for_parsing
from pulsekeep.schemas import EVENT_KINDS, OBJECT_SCHEMA, PayloadKind
from pulsekeep.sources.commits import CommitLog
from pulsekeep.sources.files import Folder
from pulsekeep.sources.object_tree import list_tree, read_tree

ALL_PREFIXES = ("",)

_COMPACTED_FOLDER = "packed"
_ARCHIVE_PREFIX = "event_type="
_MANAGED_FOLDERS = (
    f"{_COMPACTED_FOLDER}/",
    *(f"{_ARCHIVE_PREFIX}{kind.name}/" for kind in EVENT_KINDS),
)
_COMPACTED_SCHEMA = StructType(
    [
        *OBJECT_SCHEMA,
        StructField("size_bytes", LongType()),
        StructField("folder", StringType()),
    ]
)
_MAX_FOLDER_NAME_LENGTH = 200
# Small row groups let many tasks parse one large file in parallel.
_COMPACTION_OPTIONS = {"compression": "zstd", "parquet.block.size": 8 << 20}
# Gzip files are not splittable, so cap the number of records per file.
_ARCHIVE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 250_000}
_LINE_START = '{"object_key":"'


class RawZone:
    """Reader and writer for the raw zone rooted at a folder."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._packs = CommitLog(folder / _COMPACTED_FOLDER)
        self._archives = {
            kind: CommitLog(folder / f"{_ARCHIVE_PREFIX}{kind.name}")
            for kind in EVENT_KINDS
        }

    def commits(self, kind: PayloadKind) -> CommitLog:
        """Return the archive commit log for an event type."""
        return self._archives[kind]

    def archive(self, kind: PayloadKind, envelopes_df: DataFrame, batch: str) -> None:
        """Archive the output of :func:`pulsekeep.operators.envelopes.build_envelopes`. Idempotent per batch."""
        records_df = envelopes_df.select(
            "object_key", "event_type", "ingested_at", "payload", "ingest_date"
        )
        writer = records_df.write.partitionBy("ingest_date").options(**_ARCHIVE_OPTIONS)
        self.commits(kind).add(lambda folder: writer.json(folder.path), batch)

    def compact_archive(self, kind: PayloadKind) -> list[Folder]:
        """Compact an event type's eligible archive commits into one and return the superseded folders."""
        commit_log = self.commits(kind)
        commits = commit_log.worth_folding()
        if commits:
            reader = self.folder.spark.read.schema("value string, ingest_date string")
            df = reader.option("basePath", commit_log.folder.path).text(
                [commit.folder.pattern for commit in commits]
            )
            rebalanced_df = df.select("value", "ingest_date").hint(
                "rebalance", "ingest_date"
            )
            writer = rebalanced_df.write.partitionBy("ingest_date").options(
                **_ARCHIVE_OPTIONS
            )
            commit_log.fold(commits, lambda folder: writer.text(folder.path))
        return [commit.folder for commit in commits]

    def archived(self, prefixes: Sequence[str] = ALL_PREFIXES) -> DataFrame:
        """Read ``object_key`` and ``body`` of archived objects under the prefixes, pruning other date partitions."""
        paths = [
            (commit.folder / date_folder).pattern
            for kind, commit_log in self._archives.items()
            if _overlaps_prefixes(f"{kind.name}/", prefixes)
            for commit, date_folder in commit_log.find_in(
                commit_log.finished(), "ingest_date=*"
            )
            if _overlaps_prefixes(
                f"{kind.name}/{date_folder.partition('=')[2].replace('-', '/')}/",
                prefixes,
            )
        ]
        if not paths:
            return empty_dataframe(self.folder.spark, OBJECT_SCHEMA)
        lines_df = self.folder.spark.read.text(paths, recursiveFileLookup=True)
        key_end = instr("value", '",')
        return lines_df.select(
            substring(
                "value", len(_LINE_START) + 1, key_end - len(_LINE_START) - 1
            ).alias("object_key"),
            concat(lit("{"), substr("value", key_end + 2)).alias("body"),
        ).filter(_matches_prefixes(prefixes))

    def pack(self, objects_df: DataFrame) -> None:
        """Compact objects into a few large files per folder, sorted by key. Large partitions are split by size."""
        df = objects_df.select(
            *OBJECT_SCHEMA.names,
            body_size(),
            _compaction_folder(col("object_key")).alias("folder"),
        )
        sorted_df = df.hint("rebalance", "folder").sortWithinPartitions(
            "folder", "object_key"
        )
        writer = sorted_df.write.partitionBy("folder").options(**_COMPACTION_OPTIONS)
        self._packs.add(lambda folder: writer.parquet(folder.path))

    def packed(self) -> DataFrame:
        """Read ``object_key`` and ``body`` of the compacted objects."""
        return self._packed_under(ALL_PREFIXES).select(*OBJECT_SCHEMA.names)

    def loose(self, prefix: str = "") -> DataFrame:
        """Read ``object_key`` and ``body`` of the loose objects whose key starts with the prefix."""
        return read_tree(self.folder, [prefix], _MANAGED_FOLDERS)

    def objects(self) -> DataFrame:
        """Read ``object_key`` and ``body`` of all objects, deduplicating loose objects against compacted ones."""
        compacted_df = self.packed()
        objects_df = self.archived().unionByName(compacted_df)
        if not self._has_loose(ALL_PREFIXES):
            return objects_df
        return objects_df.unionByName(
            self.loose().join(compacted_df, "object_key", "anti")
        )

    def sizes(self, prefixes: Sequence[str] = ALL_PREFIXES) -> DataFrame:
        """Return ``object_key`` and ``size_bytes`` under the prefixes, without reading loose or compacted bodies."""
        compacted_df = self._packed_under(prefixes).select("object_key", "size_bytes")
        sizes_df = (
            self.archived(prefixes)
            .select("object_key", body_size())
            .unionByName(compacted_df)
        )
        if not self._has_loose(prefixes):
            return sizes_df
        return sizes_df.unionByName(
            list_tree(self.folder, prefixes, _MANAGED_FOLDERS).join(
                compacted_df, "object_key", "anti"
            )
        )

    def objects_to_parse(self) -> DataFrame:
        """Return the rows of :meth:`objects`, partitioned so that parsing uses all cores."""
        if self._has_loose(ALL_PREFIXES):
            return self.objects()
        return repartition_for_parsing(
            self.objects(), self.folder.size() if self.folder.exists() else 0
        )

    def _packed_under(self, prefixes: Sequence[str]) -> DataFrame:
        paths = [folder.pattern for folder in self._packs.folders()]
        if not paths:
            return empty_dataframe(self.folder.spark, _COMPACTED_SCHEMA)
        df = (
            self.folder.spark.read.schema(_COMPACTED_SCHEMA)
            .option("basePath", self._packs.folder.path)
            .parquet(*paths)
        )
        folder_name = coalesce("folder", lit(""))
        partition_filter = reduce(
            or_,
            [
                folder_name.startswith(_compaction_folder(lit(prefix)))
                for prefix in prefixes
            ],
        )
        return df.filter(partition_filter & _matches_prefixes(prefixes))

    def _has_loose(self, prefixes: Sequence[str]) -> bool:
        return any(
            f"{name}/" not in _MANAGED_FOLDERS
            and _overlaps_prefixes(f"{name}/", prefixes)
            for name in self.folder.find("*")
        )


def _overlaps_prefixes(folder: str, prefixes: Sequence[str]) -> bool:
    return any(
        folder.startswith(prefix) or prefix.startswith(folder) for prefix in prefixes
    )


def _matches_prefixes(prefixes: Sequence[str]) -> Column:
    return reduce(or_, map(col("object_key").startswith, prefixes))


def _compaction_folder(key: Column) -> Column:
    """Return a key's partition value, sanitized and truncated for portability. It affects only the file layout."""
    return left(
        regexp_replace(key_folder(key), r"[^\w.]", "-"), lit(_MAX_FOLDER_NAME_LENGTH)
    )
