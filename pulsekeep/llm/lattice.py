"""Subword segmentation lattices over a fixed vocabulary, with forward-backward inference.

See Kudo, "Subword regularization", ACL 2018, for the underlying unigram model.
"""

import base64
from collections.abc import Sequence
from itertools import count
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from pulsekeep.llm.arrays import (
    sizes_to_offsets,
    find_equal_runs,
    expand_counts,
    get_string_buffers,
)

# Words longer than two strides are scored one stride at a time, conditioned on the previous stride. This
# bounds the number of steps, and piece boundaries more than a stride back have no measurable effect.
STRIDE_BYTES = 96


class Vocabulary:
    """A trie of subword pieces (byte strings). Every single byte is a piece, so any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        self.pieces = list(
            dict.fromkeys(
                [*filter(None, pieces), *(bytes([byte]) for byte in range(256))]
            )
        )
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(self.pieces)}
        prefixes = sorted(
            {piece[:size] for piece in self.pieces for size in range(1, len(piece) + 1)}
        )
        nodes = {b"": 0} | {prefix: node for node, prefix in enumerate(prefixes, 1)}
        self._branches = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self._piece_at = np.array(
            [-1, *(piece_ids.get(prefix, -1) for prefix in prefixes)], np.int32
        )

    @classmethod
    def from_ranks(cls, path: str | Path) -> "Vocabulary":
        """Load a vocabulary from a rank file, where each line starts with a base64-encoded piece."""
        return cls(
            [
                base64.b64decode(line.split()[0])
                for line in Path(path).read_bytes().splitlines()
                if line
            ]
        )

    def follow(
        self, nodes: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance one byte and return the child nodes (0 if none) and their piece ids (-1 if none). The root is 0."""
        nodes = self._branches.get_indexer(nodes * 256 + next_bytes) + 1
        return nodes, self._piece_at[nodes]


class Lattice:
    """A segmentation lattice for a batch of space-prefixed words, with one *arc* per piece occurrence.

    ``piece`` and ``word`` hold each arc's piece id and word index. All words are processed together, byte by byte.
    """

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, windows: np.ndarray):
        self._word_of_window, starts, lengths, self._signs = windows
        node_offsets = sizes_to_offsets(lengths + 1)
        self._first = node_offsets[:-1]
        self._last = node_offsets[1:] - 1
        window, offset = expand_counts(lengths)
        positions = starts[window] + offset
        remaining_bytes = lengths[window] - offset

        arcs = []
        active = np.arange(len(positions))
        trie_nodes = np.zeros(len(positions), np.int64)
        for size in count(1):
            trie_nodes, piece = vocabulary.follow(
                trie_nodes, data[positions[active] + size - 1]
            )
            matches = np.flatnonzero(piece >= 0)
            arcs.append((active[matches], np.full(len(matches), size), piece[matches]))
            extendable = np.flatnonzero(
                (trie_nodes > 0) & (remaining_bytes[active] > size)
            )
            if not len(extendable):
                break
            active = active[extendable]
            trie_nodes = trie_nodes[extendable]

        arc_start, size, piece = map(np.concatenate, zip(*arcs))
        # Arcs with the same offset and size share no node, and depend only on arcs with a lower offset.
        step_key = (offset[arc_start] * (2 * STRIDE_BYTES + 1) + size).astype(np.uint16)
        order = np.argsort(step_key, kind="stable")
        self._steps = find_equal_runs(step_key[order])
        self._window = window[arc_start[order]]
        self._source = arc_start[order] + self._window
        self._target = self._source + size[order]
        self.piece, self.word = piece[order], self._word_of_window[self._window]

    def add_log_sums(self, log_weights: np.ndarray, totals: np.ndarray) -> None:
        """Add the log of the total weight of each word's segmentations to its row of ``totals``, in place."""
        forward = self._sweep(
            log_weights, self._first, self._source, self._target, self._steps
        )
        np.add.at(
            totals, self._word_of_window, forward[self._last] * self._signs[:, None]
        )

    def usage(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each arc's posterior probability, negated in overlap windows to avoid double counting."""
        forward = self._sweep(
            log_weights, self._first, self._source, self._target, self._steps
        )
        backward = self._sweep(
            log_weights, self._last, self._target, self._source, self._steps[::-1]
        )
        arc_log_sums = forward[self._source] + log_weights + backward[self._target]
        return (
            np.exp(arc_log_sums - forward[self._last][self._window])
            * self._signs[self._window]
        )

    def _sweep(
        self,
        log_weights: np.ndarray,
        start: np.ndarray,
        source: np.ndarray,
        target: np.ndarray,
        steps: list[slice],
    ) -> np.ndarray:
        """Run the forward algorithm, returning the log of the total path weight from ``start`` to each node."""
        log_sums = np.full((self._last[-1] + 1, *log_weights.shape[1:]), -np.inf)
        log_sums[start] = 0
        for arcs in steps:
            incoming = log_sums.take(source[arcs], axis=0) + log_weights[arcs]
            log_sums[target[arcs]] = np.logaddexp(
                log_sums.take(target[arcs], axis=0), incoming
            )
        return log_sums


def split_into_windows(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the words' byte buffer and an array of scoring windows with four rows: word, start, length and sign.

    Most words fit in one window. Long words use overlapping windows, with the overlaps subtracted (sign -1).
    """
    data, offsets = get_string_buffers(
        pc.binary_join_element_wise("", words.cast(pa.string()), " ")
    )
    word, stride = expand_counts(np.maximum((np.diff(offsets) - 1) // STRIDE_BYTES, 1))
    starts = offsets[word] + stride * STRIDE_BYTES
    windows = np.stack(
        [
            word,
            starts,
            np.minimum(offsets[word + 1] - starts, 2 * STRIDE_BYTES),
            np.ones_like(word),
        ]
    )
    overlaps = windows[:, stride > 0]
    overlaps[2:] = [[STRIDE_BYTES], [-1]]
    return data, np.hstack([windows, overlaps])
