"""Link 64-bit fingerprints within a small Hamming distance, using an equi-join on deletion variants.

When split into ``d // 2 + 1`` segments, two fingerprints within distance ``d`` have a segment that differs
in at most one bit. They therefore share a *variant*: that segment with the bit replaced by a wildcard.

Fingerprints with the same value in a segment form a *bucket*, and variants are generated per bucket rather
than per fingerprint. Skewed buckets are hash-partitioned into blocks, and the join key identifies one block
from each side, so each key has at most one row per side and no group is truncated.

See Zhang, Qin, Wang, Sun and Lu, "HmSearch: an efficient Hamming distance query processing algorithm", 2013.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)

from pulsekeep.llm.arrays import sizes_to_offsets, list_lengths
from pulsekeep.operators.busy_keys import lookup_join
from pulsekeep.runtime import materialize

BITS = 64
# Average number of fingerprints per block of a skewed bucket.
BLOCK_SIZE = 768
COMPARISONS_PER_PASS = 1 << 20


def find_hamming_edges(
    df: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``fingerprint`` edges ``(a, b)`` with the same connected components as all pairs within ``max_distance``.

    Each task reduces its verified pairs to a spanning forest, so a large group of near-duplicates
    produces about as many edges as it has members.
    """
    if not 0 <= max_distance <= BITS:
        raise ValueError(f"the distance must lie between 0 and {BITS}")
    num_segments = max_distance // 2 + 1
    spans = list(
        pairwise(BITS * index // num_segments for index in range(num_segments + 1))
    )

    values = [
        shiftrightunsigned("id", low).bitwiseAND(_to_signed((1 << (high - low)) - 1))
        for low, high in spans
    ]
    fingerprints = df.select(col("fingerprint").alias("id")).distinct()
    members = fingerprints.select(
        "id", posexplode(array(*values)).alias("segment", "value")
    )
    buckets = members.groupBy("segment", "value").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    skewed_buckets = materialize(buckets.filter(col("blocks") > 1))

    block_id = pmod(xxhash64("id"), coalesce("blocks", lit(1)))
    blocks = materialize(
        lookup_join(members, skewed_buckets, ["segment", "value"], "left")
        .groupBy("segment", "value", block_id.alias("block"))
        .agg(
            collect_list("id").alias("members"),
            bit_and("id").alias("in_all"),
            bit_or("id").alias("in_any"),
        )
    )

    widths = [high - low for low, high in spans]
    zeros, ones = (
        _build_signatures(blocks, skewed_buckets, widths, bit).alias(name)
        for bit, name in enumerate(["zeros", "ones"])
    )
    # Bits set in all members of one block and none of the other prune most candidates within the join.
    differing_bits = _exclusive_bits("zeros", "ones").bitwiseOR(
        _exclusive_bits("ones", "zeros")
    )
    matches = zeros.join(ones, "signature").filter(
        bit_count(differing_bits) <= max_distance
    )

    def verify_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forests = [
                _spanning_forest(pairs)
                for pairs in _find_close_pairs(
                    batch["left"], batch["right"], max_distance
                )
            ]
            if forests:
                yield pa.record_batch(
                    list(_spanning_forest(np.hstack(forests))), names=["a", "b"]
                )

    candidates = matches.select(
        col("zeros.members").alias("left"), col("ones.members").alias("right")
    )
    # Materialize: a retried task may produce a different forest, and mixing parts of two can break connectivity.
    return materialize(candidates.mapInArrow(verify_candidates, "a long, b long"))


def _to_signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _exclusive_bits(side: str, other_side: str) -> Column:
    return col(f"{side}.in_all").bitwiseAND(bitwise_not(f"{other_side}.in_any"))


def _build_signatures(
    blocks: DataFrame, skewed_buckets: DataFrame, widths: list[int], masked_bit: int
) -> DataFrame:
    """Build one side of the join: a ``signature`` for each variant whose wildcard bit equals ``masked_bit``.

    Both sides also include the variant without a wildcard, which matches members of the same bucket.
    """
    bit_positions = sequence(lit(-1), get(lit(widths), col("segment")) - 1)
    bit_mask = call_function("shiftleft", lit(1).cast("long"), col("place"))
    wildcard = when(col("place") >= 0, bit_mask).otherwise(0)
    segment_value = col("own_value")
    variants = (
        blocks.withColumnsRenamed({"value": "own_value", "block": "own_block"})
        .withColumn("place", explode(bit_positions))
        .filter(segment_value.bitwiseAND(wildcard) == wildcard * masked_bit)
        .withColumn("value", segment_value.bitwiseXOR(wildcard))
    )
    # Only one other bucket can share a variant. Pair each block with every block of that bucket.
    block_pairs = lookup_join(
        variants, skewed_buckets, ["segment", "value"], "left", spread_by="members"
    )
    block_pairs = block_pairs.filter(
        (wildcard != 0) | (size("members") > 1) | col("blocks").isNotNull()
    )
    other_blocks = sequence(lit(0).cast("long"), coalesce("blocks", lit(1)) - 1)
    left_block, right_block = (
        ("other_block", "own_block") if masked_bit else ("own_block", "other_block")
    )
    block_pairs = block_pairs.withColumn("other_block", explode(other_blocks))
    block_pairs = block_pairs.filter(
        (wildcard != 0) | (col(left_block) <= col(right_block))
    )
    signature = xxhash64(
        "segment", "place", segment_value.bitwiseOR(wildcard), left_block, right_block
    )
    return block_pairs.select(
        signature.alias("signature"), "members", "in_all", "in_any"
    )


def _find_close_pairs(
    left: pa.Array, right: pa.Array, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the pairs within ``max_distance`` between each row's two lists, as arrays of shape ``(2, n)``.

    Lists are padded to powers of two so that rows of the same shape can be compared in batches.
    """
    sides = [
        (
            lists.flatten().to_numpy().view(np.uint64),
            sizes_to_offsets(list_lengths(lists)),
        )
        for lists in (left, right)
    ]
    widths = np.array(
        [1 << np.ceil(np.log2(np.diff(offsets))).astype(int) for _, offsets in sides]
    )
    shapes, shape_codes = np.unique(widths, axis=1, return_inverse=True)
    for index, shape in enumerate(shapes.T):
        shape_rows, batch_size = np.flatnonzero(shape_codes == index), max(
            COMPARISONS_PER_PASS // shape.prod(), 1
        )
        for rows in (
            shape_rows[start : start + batch_size, None]
            for start in range(0, len(shape_rows), batch_size)
        ):
            a, b = (
                members[
                    np.minimum(offsets[rows] + np.arange(width), offsets[rows + 1] - 1)
                ]
                for (members, offsets), width in zip(sides, shape)
            )
            is_close = np.bitwise_count(a[:, :, None] ^ b[:, None, :]) <= max_distance
            row_idx, a_idx, b_idx = np.unravel_index(
                np.flatnonzero(is_close), is_close.shape
            )
            yield np.stack([a[row_idx, a_idx], b[row_idx, b_idx]]).view(np.int64)


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Return edges from the smallest node of each connected component to every other node in it."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(edges.shape)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, ancestors := roots[roots]):
            roots = ancestors
        endpoints = roots[endpoints]
    return np.stack([nodes[roots], nodes])[:, nodes[roots] != nodes]
