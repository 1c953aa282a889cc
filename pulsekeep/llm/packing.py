"""Pack tokenized documents into fixed-capacity sequences using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so packing is planned on a length histogram with at most
``capacity`` entries, regardless of corpus size. The plan is global: any two pieces can share a
sequence. Spark then ranks the pieces of each length and assigns them to the planned slots.

See Gupta and Ho, "A new heuristic algorithm for the one-dimensional bin-packing problem", 1999.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from pulsekeep.llm.arrays import sizes_to_offsets, expand_counts
from pulsekeep.llm.frames import (
    MAX_LANES,
    map_texts,
    with_row_number,
    row_hash,
    select_texts,
    unwrap_rows,
    wrap_rows,
)
from pulsekeep.llm.tokens import ID_TYPE, Encoder
from pulsekeep.runtime import materialize

MIN_BUCKET_ROWS = 64


class PackingPattern(NamedTuple):
    """The piece counts by length for one sequence, and the number of sequences that use this pattern."""

    pieces: Counter[int]
    repeats: int


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str | Path, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split any that exceed ``capacity`` into full pieces and a remainder.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (token ids as little-endian uint32).

    A null or empty text yields only ``end_id``. Every row is treated as a document, including duplicates
    and rows with a null id. Empty input returns no rows. Other columns are ignored.
    """
    encoder = Encoder(tokenizer_path)

    def chunk_batch(batch: pa.RecordBatch) -> list:
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        sizes = np.diff(offsets) + 1
        doc_idx, piece_idx = expand_counts(-(-sizes // capacity))
        lengths = np.minimum(sizes[doc_idx] - piece_idx * capacity, capacity)
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(lengths) * ID_TYPE.itemsize),
            pa.py_buffer(ids),
        ]
        piece_ids = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
        return [
            batch["doc_id"].take(doc_idx),
            piece_idx,
            piece_idx * capacity,
            lengths,
            piece_ids,
        ]

    return map_texts(
        select_texts(docs),
        chunk_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` (consecutive from 0) and an ``offset`` within that sequence.

    Only ``doc_id``, ``piece`` and ``length`` are required; drop ``ids`` first to get just the layout.
    Ties are broken by id, so the result is independent of partitioning. Duplicate rows each get a slot.
    Existing columns with the output names are overwritten.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces)
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(f"the length of every piece must lie between 1 and {capacity}")

    rows = wrap_rows(pieces, length=col("length"), spread=xxhash64("doc_id", "piece"))
    rows = rows.join(
        _broadcast_table(
            spark, _allocate_buckets(length_counts), "length first_lane lanes"
        ),
        "length",
    )
    bucket = col("first_lane") + pmod("spread", "lanes")
    rows = with_row_number(
        rows.select("row", "length", "spread", bucket.alias("lane")),
        "spread",
        row_hash(rows),
    )

    ranges = _assign_piece_ranges(
        length_counts, plan_sequences(length_counts, capacity)
    )
    ranges = _broadcast_table(
        spark,
        ranges,
        "length first_number pieces first_sequence sequences first_offset",
    )
    idx_in_range = col("number") - col("first_number")
    return unwrap_rows(
        rows.join(ranges, "length").filter(
            (idx_in_range >= 0) & (idx_in_range < col("pieces"))
        ),
        sequence_id=col("first_sequence") + idx_in_range % col("sequences"),
        offset=col("first_offset")
        + call_function("div", idx_in_range, col("sequences")) * col("length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids``, total ``length`` and source ``spans``."""
    parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        aggregate("parts", lit(b""), lambda acc, part: concat(acc, part["ids"])).alias(
            "ids"
        ),
        "length",
        transform("parts", lambda part: part.dropFields("ids")).alias("spans"),
    )


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Build packing patterns by greedily choosing a minimum-slack combination of the remaining pieces.

    A pattern stays optimal until its pieces run out, so all its repeats are allocated at once. Zero-slack
    patterns come first, starting with the longest pieces, since short ones are easier to place later.
    """
    remaining = dict(sorted(length_counts.items(), reverse=True))
    patterns = []

    def add_pattern(pieces: Counter[int]) -> None:
        patterns.append(
            PackingPattern(
                pieces,
                min(remaining[length] // count for length, count in pieces.items()),
            )
        )
        for length, count in pieces.items():
            remaining[length] -= count * patterns[-1].repeats
            if not remaining[length]:
                del remaining[length]

    for longest in list(remaining):
        while longest in remaining:
            pieces, slack = _solve_subset_sum(
                remaining | {longest: remaining[longest] - 1}, capacity - longest
            )
            if slack:
                break
            add_pattern(Counter([longest]) + pieces)
    while remaining:
        add_pattern(_solve_subset_sum(remaining, capacity)[0])
    return patterns


def _solve_subset_sum(
    length_counts: Mapping[int, int], capacity: int
) -> tuple[Counter[int], int]:
    """Return the pieces that best fill ``capacity``, and the remaining slack. Earlier lengths are preferred.

    ``reachable`` is a bitset: bit ``s`` is set if a subset of the pieces seen so far sums to ``s``.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    history = []
    for length in filter(capacity.__ge__, length_counts):
        history.append((length, reachable))
        for _ in range(min(length_counts[length], capacity // length)):
            reachable |= (reachable << length) & mask
        if reachable >> capacity:
            break
    pieces = Counter()
    remaining_sum = reachable.bit_length() - 1
    slack = capacity - remaining_sum
    for length, prev_reachable in reversed(history):
        while not (prev_reachable >> remaining_sum) & 1:
            pieces[length] += 1
            remaining_sum -= length
    return pieces, slack


def _allocate_buckets(
    length_counts: Mapping[int, int],
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(length, first_bucket, num_buckets)``. Frequent lengths get more buckets to avoid skew."""
    rows_per_bucket = max(MIN_BUCKET_ROWS, sum(length_counts.values()) / MAX_LANES)
    first_bucket = 0
    for length in sorted(length_counts):
        num_buckets = math.ceil(length_counts[length] / rows_per_bucket)
        yield length, first_bucket, num_buckets
        first_bucket += num_buckets


def _assign_piece_ranges(
    length_counts: Mapping[int, int], patterns: list[PackingPattern]
) -> Iterator[tuple[int, ...]]:
    """Yield the row number range assigned to each length in each pattern. Pieces are numbered in length order."""
    lengths = sorted(length_counts)
    next_row_number = dict(
        zip(
            lengths,
            sizes_to_offsets([length_counts[length] for length in lengths]).tolist(),
        )
    )
    sequence_id = 0
    for pieces, repeats in patterns:
        offset = 0
        for length, count in pieces.items():
            yield length, next_row_number[
                length
            ], count * repeats, sequence_id, repeats, offset
            next_row_number[length] += count * repeats
            offset += count * length
        sequence_id += repeats


def _broadcast_table(
    spark: SparkSession, rows: Iterator[tuple[int, ...]], column_names: str
) -> DataFrame:
    """Build a broadcast lookup table for the packing plan. Its size scales with capacity, not corpus size."""
    columns = np.array(list(rows), np.int64).reshape(-1, len(column_names.split())).T
    return broadcast(
        spark.createDataFrame(pa.table(list(columns), names=column_names.split()))
    )
