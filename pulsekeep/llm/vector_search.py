"""Exact top-k search by integer inner product, over a bit-sliced index.

The index is a table of blocks (:mod:`pulsekeep.llm.bit_slices`), built without a shuffle. A search
partitions blocks and queries into groups of bounded size and processes each (block group, query group)
pair in one task. Nothing is broadcast, so both sides may be of any size.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from pulsekeep.llm.arrays import expand_counts, list_lengths
from pulsekeep.llm.bit_slices import BitSlicedBlock, search_block, build_block
from pulsekeep.llm.frames import arrow_schema
from pulsekeep.runtime import materialize

INDEX_COLUMNS = (
    "turn long, ids array<long>, lowest array<long>, depth int, slices binary"
)
HIT_COLUMNS = "query_id long, vec_id long, score long"

# Target sizes: vector components per index block, vector components per query group, and blocks per group.
BLOCK_VALUES = 1 << 20
QUERY_GROUP_VALUES = 1 << 19
GROUP_BLOCKS = 4
MAX_TASKS = 100_000


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` holding ``floor(scale * x)`` for each component of ``embedding``.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. Other
    columns are ignored.
    """
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < math.inf)
    vector = transform(components, lambda x: floor(x * scale))
    valid_rows = embeddings.filter(col("vec_id").isNotNull() & is_finite)
    return valid_rows.select(
        col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )


def build_index(vectors: DataFrame) -> DataFrame:
    """Build an index of quantised vectors, with one row per block. Write it to a table to persist it.

    ``turn`` is a sequence number that starts at the partition id and is used to assign blocks to groups round-robin.
    """
    schema = arrow_schema(INDEX_COLUMNS)

    def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_numbers = count(TaskContext.get().partitionId())
        for batch in batches:
            block_size = max(
                BLOCK_VALUES // list_lengths(batch["vector"]).max(initial=1), 1
            )
            for chunk in (
                batch.slice(offset, block_size)
                for offset in range(0, len(batch), block_size)
            ):
                ids, min_values, slices = build_block(
                    chunk["vec_id"].to_numpy(), _to_matrix(chunk["vector"])
                )
                block = (
                    next(sequence_numbers),
                    ids,
                    min_values,
                    slices.shape[1],
                    slices.tobytes(),
                )
                yield pa.record_batch([[value] for value in block], schema=schema)

    return materialize(
        vectors.select("vec_id", "vector").mapInArrow(build_blocks, INDEX_COLUMNS)
    )


def search(
    index: DataFrame, queries: DataFrame, k: int = 10, skip_own: bool = True
) -> DataFrame:
    """Return the top ``k`` inner products per quantised query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ties are broken by ascending id. With ``skip_own``, indexed vectors with the query's id are excluded.

    Short or empty vectors are zero-padded. Duplicate indexed vectors are separate candidates, while queries
    are deduplicated by id, keeping the greatest vector. If there are fewer than ``k`` candidates, all are
    returned. If either input is empty, so is the result. Scores that overflow 64 bits raise an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = materialize(
        queries.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )
    num_queries, max_dim = queries.agg(F.count("*"), F.max(size("vector"))).first()
    num_query_groups = num_queries * (max_dim or 1) // QUERY_GROUP_VALUES + 1
    num_blocks = index.count()
    num_block_groups = max(
        num_blocks // GROUP_BLOCKS,
        min(num_blocks, 2 * index.sparkSession.sparkContext.defaultParallelism),
        1,
    )

    def group_by_pair(
        df: DataFrame, block_group: Column, query_group: Column
    ) -> GroupedData:
        keyed = df.select(
            "*", block_group.alias("block_group"), query_group.alias("query_group")
        )
        keyed = keyed.withColumn(
            "meeting", col("block_group") * num_query_groups + col("query_group")
        )
        # Use one task per pair of groups (up to MAX_TASKS), because pairs are small in bytes but expensive to search.
        return keyed.repartitionById(
            min(num_block_groups * num_query_groups, MAX_TASKS), "meeting"
        ).groupBy("meeting")

    def search_group(group_blocks: pa.Table, group_queries: pa.Table) -> pa.Table:
        top_hits = np.zeros((0, 3), np.int64)
        if len(group_queries):
            query_ids = group_queries["vec_id"].to_numpy()
            query_matrix = _to_matrix(group_queries["vector"].combine_chunks())
            for block in _iter_blocks(group_blocks):
                top_hits = _top_k_hits(
                    np.concatenate(
                        [
                            top_hits,
                            search_block(block, query_ids, query_matrix, k, skip_own),
                        ]
                    ),
                    k,
                )
        return pa.table(list(top_hits.T), names=["query_id", "vec_id", "score"])

    index_side = group_by_pair(
        index,
        _assign_group(num_block_groups, col("turn")),
        _explode_groups(num_query_groups),
    )
    query_side = group_by_pair(
        queries,
        _explode_groups(num_block_groups),
        _assign_group(num_query_groups, xxhash64("vec_id")),
    )
    hits = index_side.cogroup(query_side).applyInArrow(search_group, HIT_COLUMNS)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _assign_group(num_groups: int, number: Column) -> Column:
    return pmod(number, lit(num_groups)).cast("int")


def _explode_groups(num_groups: int) -> Column:
    return explode(sequence(lit(0), lit(num_groups - 1)))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = list_lengths(vectors)
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[expand_counts(lengths)] = vectors.flatten().to_numpy()
    return matrix


def _iter_blocks(index: pa.Table) -> Iterator[BitSlicedBlock]:
    for ids, min_values, depth, slices in zip(
        index["ids"], index["lowest"], index["depth"], index["slices"]
    ):
        bitmaps = np.frombuffer(slices.as_py(), "<u8").reshape(
            len(min_values), depth.as_py(), -1
        )
        yield BitSlicedBlock(
            ids.values.to_numpy(), min_values.values.to_numpy(), bitmaps
        )


def _top_k_hits(hits: np.ndarray, k: int) -> np.ndarray:
    """Return the ``k`` highest-scoring ``(query id, vector id, score)`` rows for each query."""
    hits = hits[np.lexsort([hits[:, 1], -hits[:, 2], hits[:, 0]])]
    return hits[np.arange(len(hits)) - np.searchsorted(hits[:, 0], hits[:, 0]) < k]
