"""Folder trees that store one object per file. An object's key is its path relative to the root.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, and they keep the
whole listing on the driver. This module lists and reads files on the executors instead, using Arrow's
file systems: local paths, HDFS, S3, Google Cloud Storage and Azure.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pulsekeep.runtime import materialize, shuffle_partitions
from pulsekeep.sources.commits import MARKER
from pulsekeep.sources.files import Folder

# Folders at this depth (the day level of TYPE/YYYY/MM/DD) are distributed across tasks for listing.
DISTRIBUTED_LISTING_DEPTH = 4

_SIZE_SCHEMA = pa.schema({"object_key": pa.string(), "size_bytes": pa.int64()})
_BODY_SCHEMA = pa.schema({"object_key": pa.string(), "body": pa.binary()})
_BATCH_ROWS, _BATCH_BYTES = 4096, 32 << 20
# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def list_tree(
    root: Folder, prefixes: Sequence[str] = ("",), exclude: Sequence[str] = ()
) -> DataFrame:
    """List ``object_key`` and ``size_bytes`` of files whose key starts with any of ``prefixes`` and none of ``exclude``.

    No files are opened, and folders outside the prefixes are not listed.
    """
    spark, tree = root.spark, _Tree(root, exclude)
    root_prefixes = {
        p
        for p in prefixes
        if not any(p != other and p.startswith(other) for other in prefixes)
    }

    def expand_prefixes(entries_df: DataFrame, depth: float) -> DataFrame:
        """Replace each unlisted prefix (an entry with a null size) with its listing, down to ``depth``."""

        def list_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            entries = (
                entry for batch in batches for entry in zip(*batch.to_pydict().values())
            )
            expanded = (
                e
                for key, size in entries
                for e in (tree.walk(key, depth) if size is None else [(key, size)])
            )
            for rows in batched(expanded, _BATCH_ROWS):
                yield pa.record_batch(list(zip(*rows)), schema=_SIZE_SCHEMA)

        return entries_df.mapInArrow(list_entries, "object_key string, size_bytes long")

    prefixes_df = spark.tvf.explode(
        lit(sorted(root_prefixes)).cast("array<string>")
    ).select("col", lit(None).cast("bigint"))
    shallow_df = expand_prefixes(
        prefixes_df.toDF(*_SIZE_SCHEMA.names), DISTRIBUTED_LISTING_DEPTH
    )
    return materialize(
        expand_prefixes(
            shallow_df.repartition(shuffle_partitions(spark), "object_key"), math.inf
        )
    )


def read_tree(
    root: Folder, prefixes: Sequence[str] = ("",), exclude: Sequence[str] = ()
) -> DataFrame:
    """Read ``object_key`` and ``body`` of the files listed by :func:`list_tree`."""
    tree = _Tree(root, exclude)

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies, buffered_bytes = {}, 0
            for row_number, key in enumerate(batch["object_key"].to_pylist(), 1):
                bodies[key] = tree.read(key)
                if (
                    buffered_bytes := buffered_bytes + len(bodies[key])
                ) >= _BATCH_BYTES or row_number == len(batch):
                    yield pa.record_batch(
                        [list(bodies), list(bodies.values())], schema=_BODY_SCHEMA
                    )
                    bodies, buffered_bytes = {}, 0

    keys_df = list_tree(root, prefixes, exclude).repartition(
        shuffle_partitions(root.spark), "object_key"
    )
    files_df = keys_df.mapInArrow(read_files, "object_key string, body binary")
    return files_df.withColumn("body", col("body").cast("string"))


class _Tree:
    """Executor-side access to a folder tree. The file system connection is opened lazily."""

    def __init__(self, root: Folder, exclude: Sequence[str]):
        scheme, authority, self._path = root.address
        self._host = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        self._skipped = tuple(exclude)
        self._connection: tuple[FileSystem, str] | None = None

    def walk(self, prefix: str, depth: float) -> Iterator[tuple[str, int | None]]:
        """Yield ``(key, size)`` for each file under a prefix. At ``depth``, yield folders as ``(key, None)``."""
        folder = prefix[: prefix.rfind("/") + 1]
        fs, path = self._locate(folder)
        if {"", ".", ".."} & set(folder.split("/")[:-1]) or fs.get_file_info(
            path
        ).type != FileType.Directory:
            return
        entries = fs.get_file_info(FileSelector(path))
        # Ignore commit markers and the checksum that Hadoop writes next to each local file.
        metadata_files = (
            {f".{entry.base_name}.crc" for entry in entries}
            if fs.type_name == "local"
            else set()
        )
        metadata_files |= (
            {MARKER, "_SUCCESS"}
            if path.rpartition("/")[2].startswith("commit=")
            else set()
        )
        for entry in entries:
            key = folder + entry.base_name + ("" if entry.is_file else "/")
            if (
                not key.startswith(prefix)
                or key.startswith(self._skipped)
                or entry.base_name in metadata_files
            ):
                continue
            if entry.is_file or key.count("/") >= depth:
                yield key, entry.size if entry.is_file else None
            else:
                yield from self.walk(key, depth)

    def read(self, key: str) -> bytes:
        fs, path = self._locate(key)
        with fs.open_input_stream(path, compression=None) as file:
            return file.read()

    def _locate(self, key: str) -> tuple[FileSystem, str]:
        fs, base_path = self._connection = self._connection or FileSystem.from_uri(
            self._host
        )
        return fs, f"{base_path.rstrip('/')}{self._path}/{key}".rstrip("/")
