"""Exchange clustering: assign each item to the class that most improves the class bigram likelihood.

Bigram counts, class assignments and per-class neighbour counts are all DataFrames. In each iteration,
Spark aggregates every item's neighbours by class, and tasks then reassign items shard by shard using a
small matrix of class totals. Those totals reflect earlier moves within the same shard. Moves in other
shards, and the new classes of an item's neighbours, only become visible in the next iteration.

See Kneser and Ney, "Improved clustering techniques for class-based statistical language modelling",
1993, and Uszkoreit and Brants, "Distributed word clustering for large scale class-based language
modeling in machine translation", ACL 2008.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit, posexplode, sequence, transform

from pulsekeep.llm.arrays import to_list_array, sizes_to_offsets, chunk_by_size
from pulsekeep.llm.frames import arrow_schema
from pulsekeep.llm.packets import (
    PACKET_COLUMNS,
    repartition_by_part,
    partition_counts,
    map_to_packets,
    map_totals,
    iter_unpacked,
    pack,
    split_keys,
    aggregate_packets,
    merge_packet_counts,
)
from pulsekeep.runtime import materialize

# Item 0 marks text boundaries. Class 0 is reserved for it.
BOUNDARY = 0

# Consecutive items per shard. A task holds the classes and profiles of one shard at a time.
SHARD_ITEMS = 1 << 16
# Corpus tokens per bucket when aggregating the neighbour counts of common items.
BUCKET_TOKENS = 1 << 21
# Class totals are updated after each mini-batch. A mini-batch ends when its items cover this fraction of all
# tokens or their profiles reach this many entries, whichever comes first.
STEP_SHARE, STEP_ENTRIES = 1 / 4096, 4096


class Layout(NamedTuple):
    """Corpus sizes and partitioning scheme. The classes of the first ``common`` items are sent to every task.

    A *link* counts how often a neighbour follows or precedes an item. These two *sides* are encoded as
    ``2 * item`` and ``2 * item + 1``. Links to common neighbours are partitioned by item. All others go
    to the neighbour's partition, ``-1 - shard``, where a join looks up the neighbour's class.
    """

    items: int
    common: int
    tokens: int
    classes: int
    shard_items: int = SHARD_ITEMS
    bucket_tokens: int = BUCKET_TOKENS

    @property
    def labels(self) -> int:
        """Number of labels for item-partitioned links: common neighbour ids, then classes offset by ``common``."""
        return self.common + self.classes + 1

    def links(
        self, first: np.ndarray, second: np.ndarray, counts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield packets containing the forward and backward link of each bigram."""
        sides = np.concatenate([2 * first, 2 * second + 1])
        neighbours = np.concatenate([second, first])
        counts = np.tile(counts, 2)
        is_common = neighbours < self.common
        yield self.with_items(
            sides[is_common], neighbours[is_common], counts[is_common]
        )
        shards, shard_offsets = split_keys(neighbours[~is_common], self.shard_items)
        yield partition_counts(
            -1 - shards,
            shard_offsets * 2 * self.items + sides[~is_common],
            counts[~is_common],
        )

    def with_items(
        self, sides: np.ndarray, labels: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Build link packets partitioned by item. Common items have many links, so they are bucketed round-robin."""
        items = sides // 2
        num_buckets = 1 + self.tokens // self.bucket_tokens
        parts = np.where(
            items < self.common,
            split_keys(items, num_buckets)[1],
            num_buckets + items // self.shard_items,
        )
        return partition_counts(parts, sides * self.labels + labels, counts)


class Clustering(NamedTuple):
    """The ``class`` of every ``item``, a local copy for the common items, and the class transition counts."""

    classes: DataFrame
    common_classes: np.ndarray
    transitions: np.ndarray

    @property
    def log_likelihood(self) -> float:
        """Log-likelihood of the observed bigrams, up to a constant independent of the clustering."""
        return (
            _n_log_n(self.transitions).sum()
            - 2 * _n_log_n(self.transitions.sum(axis=1)).sum()
        )


def cluster(links: DataFrame, layout: Layout, max_iterations: int) -> Clustering:
    """Cluster items into the non-boundary classes, given the :meth:`Layout.links` of all bigrams.

    Frequent items must have the lowest ids, and each item must be followed as often as it is preceded.
    The first few items start in singleton classes and the rest share one class. Returns the clustering
    with the highest log-likelihood across iterations.
    """
    links = materialize(aggregate_packets(links))
    history = []
    shard_start = col("part") * layout.shard_items
    item_ids = sequence(
        shard_start, least(shard_start + layout.shard_items, lit(layout.items)) - 1
    )
    shards = links.sparkSession.range(
        math.ceil(layout.items / layout.shard_items)
    ).toDF("part")
    shards = shards.withColumn(
        "classes", transform(item_ids, lambda item: least(item, lit(layout.classes)))
    )
    common_classes = np.minimum(np.arange(layout.common), layout.classes)
    while True:
        profiles = materialize(_build_profiles(links, shards, common_classes, layout))
        classes = shards.select("part", posexplode("classes").alias("place", "class"))
        classes = classes.select((shard_start + col("place")).alias("item"), "class")
        history.append(
            Clustering(
                classes,
                common_classes,
                _collect_transitions(profiles, layout.classes + 1),
            )
        )
        if len(history) > max_iterations:
            break
        shards = materialize(_reassign_classes(profiles, history[-1].transitions))
        if shards.filter("has_moved").isEmpty():
            break
        common_shards = (
            shards.filter(shard_start < layout.common).toArrow().sort_by("part")
        )
        common_classes = (
            common_shards["classes"]
            .combine_chunks()
            .flatten()
            .to_numpy()[: layout.common]
        )
    return max(history, key=lambda clustering: clustering.log_likelihood)


def exchange_classes(
    profiles: np.ndarray, assignments: np.ndarray, totals: np.ndarray | None = None
) -> np.ndarray:
    """Reassign each item to the class with the largest likelihood gain, keeping its current class on a tie.

    Row ``i`` of ``profiles`` counts the classes that follow item ``i``, then those that precede it.
    If this is only a subset of the items, pass the per-class sums of all profiles as ``totals``. Items are
    processed in order, in mini-batches covering ``STEP_SHARE`` of the tokens. Rare items share a
    mini-batch but are assigned independently.
    """
    keys = np.flatnonzero(profiles)
    counts = profiles.take(keys).astype(np.int64)
    totals = (
        _class_totals(keys, counts, assignments, profiles.shape[1] // 2)
        if totals is None
        else totals
    )
    return _exchange_sparse(keys, counts, assignments, totals)


def _exchange_sparse(
    keys: np.ndarray, values: np.ndarray, assignments: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Run :func:`exchange_classes` on sparse profiles, given as sorted flat indices and their nonzero values."""
    assignments = assignments.copy()
    class_sizes = totals.sum(axis=1) / 2
    context_totals = totals.T.copy()
    is_movable = assignments[keys // len(context_totals)] != BOUNDARY
    (rows, columns), values = (
        split_keys(keys[is_movable], len(context_totals)),
        values[is_movable],
    )
    movable_items, row_nnz = np.unique(rows, return_counts=True)
    offsets = sizes_to_offsets(row_nnz)
    item_sizes = np.bincount(rows, values)[movable_items] / 2
    scaled_sizes = np.ceil(
        item_sizes / class_sizes.sum() / STEP_SHARE * STEP_ENTRIES
    ).astype(np.int64)
    for batch in chunk_by_size(np.maximum(scaled_sizes, row_nnz), STEP_ENTRIES):
        items = movable_items[batch]
        sizes = item_sizes[batch]
        entries = slice(offsets[batch.start], offsets[batch.stop])
        current = assignments[items]
        contexts = columns[entries]
        counts = values[entries]
        item_idx = np.arange(len(items))
        entry_rows = np.repeat(item_idx, row_nnz[batch])
        # Rare items repeat the same few (count, context) pairs, so compute each distinct pair only once.
        distinct_pairs, pair_codes = np.unique(
            counts * len(context_totals) + contexts, return_inverse=True
        )
        pair_counts, pair_contexts = split_keys(distinct_pairs, len(context_totals))
        deltas = context_totals.take(pair_contexts, axis=0)
        deltas += pair_counts.astype(float)[:, None]
        deltas *= np.log(deltas)
        deltas -= _n_log_n(context_totals).take(pair_contexts, axis=0)
        distinct_sizes, size_codes = np.unique(sizes, return_inverse=True)
        gains = _sum_runs(deltas, pair_codes, row_nnz[batch])
        gains -= (2 * _n_log_n_delta(class_sizes, distinct_sizes[:, None])).take(
            size_codes, axis=0
        )
        current_gains = np.bincount(
            entry_rows,
            _n_log_n_delta(
                context_totals[contexts, current[entry_rows]] - counts, counts
            ),
        )
        gains[item_idx, current] = current_gains - 2 * _n_log_n_delta(
            class_sizes[current] - sizes, sizes
        )
        gains[:, BOUNDARY] = -np.inf
        best = gains.argmax(axis=1)
        assignments[items] = best = np.where(
            gains[item_idx, best] > gains[item_idx, current], best, current
        )
        for classes, sign in ((current, -1.0), (best, 1.0)):
            np.add.at(
                context_totals.ravel(),
                contexts * len(class_sizes) + classes[entry_rows],
                sign * counts,
            )
            np.add.at(class_sizes, classes, sign * sizes)
    return assignments


def _sum_runs(rows: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum ``rows[codes]`` over consecutive runs of the given lengths, vectorised across runs of equal length."""
    starts = sizes_to_offsets(lengths)
    sums = np.empty((len(lengths), rows.shape[1]))
    for length in np.flatnonzero(np.bincount(lengths)):
        runs = np.flatnonzero(lengths == length)
        sums[runs] = rows.take(
            codes[np.arange(length)[:, None] + starts[runs]], axis=0
        ).sum(axis=0)
    return sums


def _class_totals(
    keys: np.ndarray, counts: np.ndarray, assignments: np.ndarray, num_classes: int
) -> np.ndarray:
    items, contexts = split_keys(keys, 2 * num_classes)
    return np.bincount(
        assignments[items] * 2 * num_classes + contexts,
        counts,
        2 * num_classes * num_classes,
    ).reshape(num_classes, -1)


def _n_log_n_delta(counts: np.ndarray, increment: np.ndarray | float) -> np.ndarray:
    return _n_log_n(counts + increment) - _n_log_n(counts)


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _build_profiles(
    links: DataFrame, shards: DataFrame, common_classes: np.ndarray, layout: Layout
) -> DataFrame:
    """Return one row per shard with its ``classes``, partial ``transitions`` counts and ``packed`` item profiles."""
    num_classes = layout.classes + 1
    ddl = "part long, classes array<long>, transitions array<long>, packed binary"
    packet_schema = arrow_schema(PACKET_COLUMNS)
    schema = arrow_schema(ddl)
    label_to_class = np.concatenate([common_classes, np.arange(num_classes)]).astype(
        np.min_scalar_type(num_classes)
    )

    def lookup_neighbour_classes(packets: pa.Table, shard: pa.Table) -> pa.Table:
        assignments = shard["classes"][0].values.to_numpy()
        labelled_batches = []
        for _, keys, counts in iter_unpacked(packets.to_batches()):
            shard_offsets, sides = split_keys(keys, 2 * layout.items)
            labelled_batches.append(
                layout.with_items(
                    sides, layout.common + assignments[shard_offsets], counts
                )
            )
        return pa.Table.from_batches(labelled_batches, packet_schema)

    def sum_by_class(_: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        sides, labels = split_keys(keys, layout.labels)
        parts, side_offsets = split_keys(sides, 2 * layout.shard_items)
        return partition_counts(
            parts, side_offsets * num_classes + label_to_class[labels], counts
        )

    def merge_shard_profiles(packets: pa.Table, shard: pa.Table) -> pa.Table:
        keys, counts = merge_packet_counts(iter_unpacked(packets.to_batches()))
        transitions = _class_totals(
            keys, counts, shard["classes"][0].values.to_numpy(), num_classes
        )[:, :num_classes]
        shard = shard.append_column(
            "transitions", pa.array([transitions.astype(np.int64).ravel()])
        )
        return shard.append_column("packed", pa.array([pack(keys, counts)])).cast(
            schema
        )

    def cogroup_with_classes(packets: DataFrame):
        return (
            repartition_by_part(packets)
            .groupBy("part")
            .cogroup(
                repartition_by_part(shards.select("part", "classes")).groupBy("part")
            )
        )

    by_neighbour = links.filter(col("part") < 0).withColumn("part", -1 - col("part"))
    by_class = map_to_packets(
        links.filter(col("part") >= 0),
        lambda batch: starmap(sum_by_class, iter_unpacked([batch])),
    )
    if layout.items > layout.common:
        labelled = cogroup_with_classes(by_neighbour).applyInArrow(
            lookup_neighbour_classes, PACKET_COLUMNS
        )
        by_class = by_class.union(map_totals(labelled, sum_by_class))
    return cogroup_with_classes(by_class).applyInArrow(merge_shard_profiles, ddl)


def _collect_transitions(profiles: DataFrame, num_classes: int) -> np.ndarray:
    cells = (
        profiles.select(posexplode("transitions"))
        .groupBy("pos")
        .sum("col")
        .toArrow()
        .sort_by("pos")
    )
    return cells[1].to_numpy().reshape(num_classes, num_classes).astype(float)


def _reassign_classes(profiles: DataFrame, transitions: np.ndarray) -> DataFrame:
    """Run one exchange iteration and return each shard's updated ``classes`` and a ``has_moved`` flag."""
    totals = np.hstack([transitions, transitions.T])
    ddl = "part long, classes array<long>, has_moved boolean"
    schema = arrow_schema(ddl)

    def reassign_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (part, keys, counts), classes in zip(
                iter_unpacked([batch]), batch["classes"]
            ):
                assignments = classes.values.to_numpy()
                updated = _exchange_sparse(keys, counts, assignments, totals)
                has_moved = not np.array_equal(updated, assignments)
                yield pa.record_batch(
                    [[part], to_list_array(updated, [len(updated)]), [has_moved]],
                    schema=schema,
                )

    return profiles.drop("transitions").mapInArrow(reassign_shards, ddl)
