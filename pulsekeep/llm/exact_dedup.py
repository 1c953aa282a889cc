"""Exact deduplication using a sharded cuckoo filter index.

Texts are compared after ASCII lowercasing, and null is treated as empty. An *index* is a table with
one row per distinct text. It is sharded by digest, and a task processes each shard with a cuckoo
filter (:mod:`pulsekeep.llm.cuckoo`). Duplicates are first combined map-side, so even a text that
makes up a third of the corpus is shuffled only once per task.
"""

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    octet_length,
    pmod,
    xxhash64,
)

from pulsekeep.llm.cuckoo import CuckooFilter, Entry
from pulsekeep.llm.frames import (
    arrow_schema,
    select_by_row_key,
    map_texts,
    row_key,
    row_salt,
    rebatch_by_text_size,
    select_texts,
)
from pulsekeep.operators.busy_keys import lookup_join
from pulsekeep.runtime import materialize, shuffle_partitions

INDEX_COLUMNS = "digest binary, content binary, keep_id long, copies long"
GROUP_COLUMNS = "digest binary, keep_id long, copies long"

# Target average size of one filter. A larger corpus gets more shards rather than larger ones.
SHARD_BYTES = 8 << 20
# Minimum number of shards per shuffle partition, to keep the partitions balanced.
SHARDS_PER_PARTITION = 64
# Memory overhead per entry, excluding its content.
ENTRY_BYTES = 300


def find_exact_duplicates(docs: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs``.

    The row with the largest id in each duplicate group is kept. Rows recorded in an existing ``index`` also count.

    Null and empty texts form one group, and texts are compared in full regardless of length. Null ids sort
    lowest. Identical rows are counted separately but are indistinguishable, so they get the same ``kept`` flag.
    Empty input returns no rows. Other columns are ignored.
    """
    return _flag_duplicates(docs, index).drop("row_key")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep exactly one row, with all columns, per :func:`find_exact_duplicates` group, even if that row repeats."""
    retained_df = _flag_duplicates(docs).filter("kept")
    return select_by_row_key(
        docs, retained_df.groupBy("text_sha256").agg(F.max("row_key").alias("row_key"))
    )


def insert_texts(docs: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Return a new index that merges the texts of ``docs`` with any existing ``index``. Write it out to persist it."""
    return _apply_index_changes(
        _entries(docs),
        _estimate_memory_bytes(docs, octet_length("text")),
        index,
        INDEX_COLUMNS,
    )


def delete_texts(docs: DataFrame, index: DataFrame) -> DataFrame:
    """Return the index without the texts of ``docs``, so they are treated as new if they appear again."""
    deletes_df = _entries(docs).withColumn("copies", -col("copies"))
    return _apply_index_changes(
        deletes_df,
        _estimate_memory_bytes(docs, octet_length("text")),
        index,
        INDEX_COLUMNS,
    )


def _flag_duplicates(docs: DataFrame, index: DataFrame | None = None) -> DataFrame:
    schema_ddl = "id long, row_key string, digest binary, bytes long"
    digests_df = materialize(
        map_texts(select_texts(docs, row_key()), _hash_batch, schema_ddl)
    )
    groups_df = _apply_index_changes(
        _entries(docs),
        _estimate_memory_bytes(digests_df, col("bytes")),
        index,
        GROUP_COLUMNS,
    )
    joined_df = lookup_join(
        digests_df,
        materialize(groups_df.filter(col("copies") > 1)),
        ["digest"],
        "left",
        row_salt(),
    )
    keep_id = coalesce("keep_id", "id")
    return joined_df.select(
        col("id").alias("doc_id"),
        keep_id.alias("keep_id"),
        coalesce("copies", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "row_key",
    )


def _normalize_texts(batch: pa.RecordBatch) -> list[bytes]:
    return pc.ascii_lower(batch["text"]).cast(pa.large_binary()).to_pylist()


def _hash_batch(batch: pa.RecordBatch) -> list:
    digests = [hashlib.sha256(content).digest() for content in _normalize_texts(batch)]
    return [batch["doc_id"], batch["row_key"], digests, pc.binary_length(batch["text"])]


def _estimate_memory_bytes(df: DataFrame, content_bytes: Column) -> int:
    """Estimate the total memory the filters need, assuming no duplicate rows."""
    return (
        df.agg(
            F.sum(coalesce(content_bytes, lit(0)).cast("long") + ENTRY_BYTES)
        ).first()[0]
        or 0
    )


def _to_record_batch(entries: list[Entry], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [[getattr(entry, name) for entry in entries] for name in schema.names],
        schema=schema,
    )


def _entries(docs: DataFrame) -> DataFrame:
    """Build index rows, pre-aggregating duplicates within each partition."""
    schema = arrow_schema(INDEX_COLUMNS)

    def combine_duplicates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cache = CuckooFilter()
        for batch in rebatch_by_text_size(batches):
            for doc_id, content in zip(
                batch["doc_id"].to_pylist(), _normalize_texts(batch)
            ):
                cache.insert(
                    Entry(hashlib.sha256(content).digest(), content, doc_id, 1)
                )
            yield _to_record_batch(_evict(cache), schema)
        yield _to_record_batch(list(cache), schema)

    return select_texts(docs).mapInArrow(combine_duplicates, INDEX_COLUMNS)


def _evict(cache: CuckooFilter) -> list[Entry]:
    """Evict and return all entries except the most frequent duplicates, keeping up to about ``SHARD_BYTES``."""
    evicted, remaining_bytes = [], SHARD_BYTES
    for entry in sorted(cache, key=lambda entry: -entry.copies):
        if entry.copies > 1 and remaining_bytes > 0:
            remaining_bytes -= len(entry.content) + ENTRY_BYTES
        else:
            cache.delete(entry.digest, entry.content)
            evicted.append(entry)
    return evicted


def _apply_index_changes(
    changes_df: DataFrame, memory_bytes: int, index: DataFrame | None, schema_ddl: str
) -> DataFrame:
    """Apply upserts and deletes to an index, shard by shard. A row with negative ``copies`` deletes its text."""
    schema = arrow_schema(schema_ddl)
    if index is not None:
        changes_df = changes_df.unionByName(index.select(*changes_df.columns))
        memory_bytes += _estimate_memory_bytes(index, octet_length("content"))

    def apply_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = CuckooFilter()
        tombstones = CuckooFilter()
        for batch in batches:
            for entry in map(Entry, *batch.drop_columns("shard").to_pydict().values()):
                (entries if entry.copies > 0 else tombstones).insert(entry)
        for entry in tombstones:
            entries.delete(entry.digest, entry.content)
        yield _to_record_batch(list(entries), schema)

    num_shards = max(
        memory_bytes // SHARD_BYTES,
        SHARDS_PER_PARTITION * shuffle_partitions(changes_df.sparkSession),
    )
    shard_id = pmod(xxhash64("digest"), lit(num_shards))
    return (
        changes_df.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(apply_changes, schema_ddl)
    )
