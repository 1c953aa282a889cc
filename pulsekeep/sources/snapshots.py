"""Health snapshots in the processed zone: one JSON document per run, and the only source of score history.

A snapshot key identifies a folder whose latest commit stores the document as one pretty-printed file.
Records are sorted and serialized in parallel, and the part files are then concatenated. Reads split the
file on record boundaries, so no process ever loads a whole document into memory.
"""

import math
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    to_json,
    when,
)

from pulsekeep.functions.times import as_utc
from pulsekeep.runtime import job_folder, materialize
from pulsekeep.schemas import SNAPSHOT_RECORD_SCHEMA, SNAPSHOT_SCHEMA, SUMMARY_TABLE
from pulsekeep.sources.commits import MARKER, CommitLog
from pulsekeep.sources.files import Folder

DOCUMENT_FILE = "document.json"
RECORDS_PER_TASK = 200_000

# Record delimiter for JSON with two-space indentation. Safe to split on: JSON strings cannot contain raw newlines.
_RECORD_INDENT = "    "
_RECORD_END = f"\n{_RECORD_INDENT}}}"
_RECORD_SEPARATOR = ",\n"

_KEY_GLOB = f"{SUMMARY_TABLE}/*/*/*/*.json"
_KEY_REGEX = rf".*/({SUMMARY_TABLE}/[^/]+/[^/]+/[^/]+/[^/]+\.json)"


class Snapshot(NamedTuple):
    """The object key, file path and record count of a written snapshot."""

    object_key: str
    path: str
    record_count: int


def snapshot_key(calculated_at: datetime) -> str:
    """Return the object key of the snapshot for the given timestamp."""
    return f"{SUMMARY_TABLE}/{as_utc(calculated_at):%Y/%m/%d/%Y%m%dT%H%M%SZ}.json"


class Snapshots:
    """Reader and writer for the health snapshots in a processed zone folder."""

    def __init__(self, folder: Folder, records_per_task: int = RECORDS_PER_TASK):
        self.folder = folder
        self.records_per_task = records_per_task

    def write(self, health_df: DataFrame, calculated_at: datetime) -> Snapshot:
        """Write health rows in ascending score order, overwriting only a snapshot from the same second.

        ``health_df`` is evaluated more than once, so it should be materialized or cached.
        """
        record = struct(
            *[
                col(f.name).cast(f.dataType).alias(f.name)
                for f in SNAPSHOT_RECORD_SCHEMA
            ]
        )
        record_json = replace(
            to_json(record, {"pretty": "true"}), lit("\n"), lit(f"\n{_RECORD_INDENT}")
        )
        count = health_df.count()
        records_df = (
            health_df.repartitionByRange(
                math.ceil(count / self.records_per_task) or 1,
                "health_score",
                "service_name",
            )
            .sortWithinPartitions("health_score", "service_name")
            .select(concat(lit(_RECORD_INDENT), record_json))
        )
        timestamp = as_utc(calculated_at).replace(tzinfo=timezone.utc).isoformat()
        header = f'{{\n  "dataset": "{SUMMARY_TABLE}",\n  "calculated_at": "{timestamp}",\n  "records": [\n'

        def write_document(folder: Folder) -> None:
            with job_folder(folder.spark) as temp_dir:
                staging = Folder(folder.spark, temp_dir) / "records"
                records_df.write.text(
                    staging.path, compression="none", lineSep=_RECORD_SEPARATOR
                )
                part_names = sorted(
                    staging.find("part-*"), key=lambda name: int(name.split("-")[1])
                )
                parts = [
                    (staging / name, size)
                    for name in part_names
                    if (size := (staging / name).size())
                ]
                last_part = [
                    (file, size - len(_RECORD_SEPARATOR)) for file, size in parts[-1:]
                ]
                folder.write_joined(
                    DOCUMENT_FILE, [header, *parts[:-1], *last_part, "\n  ]\n}\n"]
                )

        key = snapshot_key(calculated_at)
        return Snapshot(
            key,
            (
                CommitLog(self.folder / key).add(write_document).folder / DOCUMENT_FILE
            ).path,
            count,
        )

    def exists(self, calculated_at: datetime) -> bool:
        """Return whether a snapshot has been committed for the given timestamp."""
        return CommitLog(self.folder / snapshot_key(calculated_at)).latest() is not None

    def keys(self) -> list[str]:
        """Return the keys of all completed snapshots, oldest first."""
        return sorted(self._documents())

    def read(self, since: datetime | None = None) -> DataFrame:
        """Return one row per snapshot record, optionally limited to snapshots at or after ``since``.

        The columns are ``object_key``, ``dataset``, ``calculated_at`` and ``record_no`` (the position in the
        array), followed by the record's fields. An empty snapshot yields one row with a null ``record_no``.
        """
        chunks = materialize(self._chunks("" if since is None else snapshot_key(since)))
        count = F.size("records")
        split_keys = ["object_key", "split"]
        header_cols = ["dataset", "calculated_at"]
        splits = chunks.groupBy(*split_keys).agg(
            F.sum(count).alias("count"), *[F.max(c).alias(c) for c in header_cols]
        )
        document_window = Window.partitionBy("object_key")
        split_offsets = splits.select(
            *split_keys,
            *[F.max(c).over(document_window).alias(c) for c in header_cols],
            (
                F.sum("count").over(document_window.orderBy("split")) - col("count")
            ).alias("before_split"),
        )
        chunk_offset = (
            F.sum(count).over(Window.partitionBy(*split_keys).orderBy("place")) - count
        )
        records_df = (
            chunks.filter(col("is_first") | (count > 0))
            .withColumn("before_chunk", chunk_offset)
            .select(
                *split_keys,
                "before_chunk",
                posexplode_outer("records").alias("index", "record"),
            )
        )
        record_no = (
            (col("before_split") + col("before_chunk") + col("index") + 1)
            .cast("int")
            .alias("record_no")
        )
        return records_df.join(split_offsets, split_keys).select(
            "object_key", *header_cols, record_no, "record.*"
        )

    def _chunks(self, start_key: str) -> DataFrame:
        """Split documents on record boundaries, complete each chunk to valid JSON, and parse it.

        An externally written document that does not use two-space indentation is read as a single chunk.
        """
        paths = [
            location.pattern
            for key, location in self._documents().items()
            if key >= start_key
        ]
        chunks = self.folder.spark.read.text(
            paths, lineSep=_RECORD_END, recursiveFileLookup=True
        )
        text = col("value")
        is_first = text.rlike(r"\A\s*\{")
        prefixed_text = when(is_first, text).otherwise(
            regexp_replace(text, r"\A,?", '{"records":[')
        )
        chunk_json = concat(
            prefixed_text, when(text.rlike(r"\}\s*\z"), "").otherwise("}]}")
        )
        return chunks.select(
            regexp_extract("_metadata.file_path", _KEY_REGEX, 1).alias("object_key"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("place"),
            is_first.alias("is_first"),
            inline(array(from_json(chunk_json, SNAPSHOT_SCHEMA, {"mode": "FAILFAST"}))),
        )

    def _documents(self) -> dict[str, Folder]:
        """Map each key to its latest commit folder or, for externally written snapshots, the file at that key."""
        documents = {}
        for marker in self.folder.find(f"{_KEY_GLOB}/commit=*/{MARKER}"):
            commit_path = marker.removesuffix(f"/{MARKER}")
            documents[commit_path.rpartition("/")[0]] = self.folder / commit_path
        external = {
            key: self.folder / key
            for key in self.folder.find(_KEY_GLOB)
            if key not in documents
        }
        return documents | {
            key: location for key, location in external.items() if location.is_file()
        }
