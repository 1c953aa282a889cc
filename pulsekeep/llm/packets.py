"""Exact counts of integer keys, shuffled and stored as compressed packets instead of one row per key.

Each packet has a partition key, ``part``, that determines which task processes it.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pulsekeep.llm.arrays import find_equal_runs
from pulsekeep.runtime import shuffle_partitions

PACKET_COLUMNS = "part long, packed binary"
# Larger key sets are split across packets to keep rows small.
KEYS_PER_PACKET = 1 << 16
# A task runs a partial aggregation once this many keys are buffered.
MAX_BUFFERED_KEYS = 1 << 21


def pack(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialise sorted keys and their counts. Key deltas and counts are small, so they compress well as byte planes."""
    columns = np.diff(keys, prepend=0), counts
    widths = [int(column.max(initial=0)).bit_length() // 8 + 1 for column in columns]
    planes = np.empty((sum(widths), len(keys)), np.uint8)
    for column, column_planes in zip(
        columns, (planes[: widths[0]], planes[widths[0] :])
    ):
        column_planes[:] = (
            np.ascontiguousarray(column, "<i8")
            .view(np.uint8)
            .reshape(-1, 8)
            .T[: len(column_planes)]
        )
    return (
        bytes(widths)
        + planes.size.to_bytes(6)
        + pa.compress(planes.ravel(), "zstd", asbytes=True)
    )


def unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise the keys and counts written by :func:`pack`."""
    widths = packed[:2]
    size = int.from_bytes(packed[2:8])
    planes = iter(
        np.frombuffer(pa.decompress(packed[8:], size, "zstd"), np.uint8).reshape(
            sum(widths), -1
        )
    )
    columns = np.zeros((2, size // sum(widths)), "<i8")
    for column, width in zip(columns, widths):
        for byte_idx in range(width):
            column.view(np.uint8)[byte_idx::8] = next(planes)
    return np.cumsum(columns[0], out=columns[0]), columns[1]


def split_keys(keys: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.divmod`` several times faster, since numpy vectorises the quotient but not the remainder."""
    quotient = keys // base
    return quotient, keys - quotient * base


def partition_counts(
    parts: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Sum counts by ``part`` and key, and return them as a batch of packets."""
    # Downcast so that numpy can use radix sort, which is several times faster.
    shifted_parts = parts - parts.min(initial=0)
    order = np.argsort(
        shifted_parts.astype(np.min_scalar_type(shifted_parts.max(initial=0))),
        kind="stable",
    )
    runs = (order[run] for run in find_equal_runs(parts[order]))
    return _to_packet_batch(
        (parts[run[0]], *_sum_by_key(keys[run], counts[run])) for run in runs
    )


def iter_unpacked(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(part, keys, counts)`` for each packet."""
    for batch in batches:
        for part, packed in zip(batch["part"], batch["packed"]):
            yield part.as_py(), *unpack(packed.as_py())


def map_to_packets(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]
) -> DataFrame:
    """Apply ``func`` to each Arrow batch and return the resulting packets."""
    return df.mapInArrow(
        lambda batches: (result for batch in batches for result in func(batch)),
        PACKET_COLUMNS,
    )


def repartition_by_part(df: DataFrame) -> DataFrame:
    """Repartition by ``part`` with a fixed partition count, since the small byte size understates the compute cost."""
    return df.repartition(shuffle_partitions(df.sparkSession), "part")


def aggregate_packets(packets: DataFrame) -> DataFrame:
    """Merge packets so that each key appears once per ``part``, with its total count."""
    return map_totals(packets, lambda *part_totals: _to_packet_batch([part_totals]))


def map_totals(
    packets: DataFrame, func: Callable[[int, np.ndarray, np.ndarray], pa.RecordBatch]
) -> DataFrame:
    """Apply ``func`` to each ``part``, its keys and their total counts, and return the resulting packets.

    Mapping over :func:`aggregate_packets` instead would require a second Python worker per task.
    """

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for part, part_packets in groupby(iter_unpacked(batches), itemgetter(0)):
            yield func(part, *merge_packet_counts(part_packets))

    return (
        repartition_by_part(packets)
        .sortWithinPartitions("part")
        .mapInArrow(aggregate_partition, PACKET_COLUMNS)
    )


def merge_packet_counts(
    packets: Iterable[tuple[int, np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge packets from :func:`iter_unpacked` into sorted, distinct keys and their total counts."""
    buffer = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    num_pending = 0
    for _, keys, counts in packets:
        buffer.append((keys, counts))
        if (num_pending := num_pending + len(keys)) > max(
            MAX_BUFFERED_KEYS, len(buffer[0][0])
        ):
            buffer = [_sum_by_key(*map(np.concatenate, zip(*buffer)))]
            num_pending = 0
    return _sum_by_key(*map(np.concatenate, zip(*buffer))) if num_pending else buffer[0]


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    count_bits = int(counts.max()).bit_length()
    if int(keys.max()).bit_length() + count_bits < 64:
        # Bit-packing each key and count into one integer and sorting is much faster than argsort.
        keys = np.left_shift(keys, count_bits, dtype=np.int64)
        keys |= counts
        keys.sort()
        counts = keys & ((1 << count_bits) - 1)
        keys >>= count_bits
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    run_ends = np.append(np.flatnonzero(keys[1:] != keys[:-1]), len(keys) - 1)
    totals = np.cumsum(counts, out=counts)[run_ends]
    totals[1:] -= totals[:-1]
    return keys[run_ends], totals


def _to_packet_batch(
    part_totals: Iterable[tuple[int, np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    parts, packed = [], []
    for part, keys, counts in part_totals:
        for start in range(0, len(keys), KEYS_PER_PACKET):
            parts.append(part)
            packed.append(
                pack(
                    keys[start : start + KEYS_PER_PACKET],
                    counts[start : start + KEYS_PER_PACKET],
                )
            )
    return pa.record_batch(
        [pa.array(parts, pa.int64()), pa.array(packed, pa.binary())], ["part", "packed"]
    )
