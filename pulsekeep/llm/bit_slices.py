"""Exact inner products and top-k selection on one block of a bit-sliced index.

A *slice* is a bitmap with one bit per row, holding one bit position of one component of every vector.
Bitwise operations on slices accumulate the scores of 64 rows per machine word.

See Rinfret, O'Neil and O'Neil, "Bit-sliced index arithmetic", SIGMOD 2001.
"""

from typing import NamedTuple

import numpy as np

# Limits the query batch size: the number of queries times the machine words in one bit plane of a block.
WORDS_PER_PASS = 1 << 17


class BitSlicedBlock(NamedTuple):
    """Vectors sorted by id. ``slices[d, b]`` holds bit ``b`` of component ``d`` after subtracting ``lowest[d]``."""

    ids: np.ndarray
    lowest: np.ndarray
    slices: np.ndarray


def build_block(ids: np.ndarray, vectors: np.ndarray) -> BitSlicedBlock:
    """Build an index block from an integer matrix with one row per id."""
    order = np.argsort(ids, kind="stable")
    min_values = vectors.min(axis=0)
    deltas = np.ascontiguousarray((vectors[order] - min_values).T).view(np.uint64)
    depth = max(int(deltas.max()).bit_length(), 1)
    slices = [
        _pack_bitmaps((deltas & np.uint64(1 << bit_pos)) != 0)
        for bit_pos in range(depth)
    ]
    return BitSlicedBlock(ids[order], min_values, np.stack(slices, axis=1))


def search_block(
    block: BitSlicedBlock,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    skip_own: bool,
) -> np.ndarray:
    """Return each query's top ``k`` in the block as ``(query id, vector id, score)``, breaking ties by smaller id."""
    dimensions, depth, num_words = block.slices.shape
    weights = np.pad(
        queries[:, :dimensions], [(0, 0), (0, max(dimensions - queries.shape[1], 0))]
    )
    if (
        depth > 62
        or (
            np.abs(weights, dtype=float)
            @ (np.abs(block.lowest, dtype=float) + 2.0**depth)
        ).max()
        >= 2.0**63
    ):
        raise OverflowError(
            "inner products may not fit 64 bits; quantise with a smaller scale"
        )

    # Negative weights use the inverted slices, which offsets all of a query's scores by the same constant.
    score_offsets = weights @ block.lowest + np.minimum(weights, 0).sum(axis=1) * (
        (1 << depth) - 1
    )
    flat_slices = block.slices.reshape(-1, num_words)
    operands = np.concatenate(
        [flat_slices, ~flat_slices, np.zeros((1, num_words), np.uint64)]
    )

    results = []
    batch_size = max(WORDS_PER_PASS // (dimensions * num_words), 1)
    for start in range(0, len(weights), batch_size):
        batch = slice(start, start + batch_size)
        score_slices = _weighted_sums(operands, depth, weights[batch])
        eligible = _pack_bitmaps((block.ids != query_ids[batch, None]) | (not skip_own))
        query_idx, row_idx = _top_k_rows(score_slices, eligible, k)
        scores = score_offsets[batch][query_idx]
        for bit_pos, bitmap in enumerate(score_slices):
            scores += (
                (bitmap[query_idx, row_idx // 64].view(np.int64) >> (row_idx % 64)) & 1
            ) << bit_pos
        results.append(
            np.column_stack([query_ids[batch][query_idx], block.ids[row_idx], scores])
        )
    return np.concatenate(results)


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack each row of boolean flags into 64-bit words."""
    padded = np.pad(flags, [(0, 0), (0, -flags.shape[1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        "<u8"
    )


def _find_set_bits(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitmap index and bit position of every set bit, in ascending order."""
    bitmap_idx, word_idx = np.nonzero(bitmaps)
    bits = np.unpackbits(
        bitmaps[bitmap_idx, word_idx].astype("<u8").view(np.uint8), bitorder="little"
    )
    nonzero_idx, bit_pos = np.divmod(np.flatnonzero(bits), 64)
    return bitmap_idx[nonzero_idx], word_idx[nonzero_idx] * 64 + bit_pos


def _weighted_sums(
    operands: np.ndarray, depth: int, weights: np.ndarray
) -> list[np.ndarray]:
    """Compute each query's score slices, least significant first, using shift-and-add multiplication.

    Each set bit of a weight adds its component's slices, shifted by that bit's position.
    """
    num_queries, dimensions = weights.shape
    abs_weights = np.abs(weights)
    zero_slice_idx = len(operands) - 1
    shifts = np.arange(int(abs_weights.max()).bit_length())
    is_set = ((abs_weights[:, :, None] >> shifts) & 1) == 1
    first_slice_idx = ((weights < 0) * dimensions + np.arange(dimensions))[
        :, :, None
    ] * depth

    score_slices, carries = [], []
    for bit_pos in range(
        (int(abs_weights.sum(axis=1).max()) * ((1 << depth) - 1)).bit_length()
    ):
        bit_planes = bit_pos - shifts
        is_term = is_set & (bit_planes >= 0) & (bit_planes < depth)
        term_idx = np.sort(
            np.where(is_term, first_slice_idx + bit_planes, zero_slice_idx).reshape(
                num_queries, -1
            )
        )
        addends = operands.take(
            term_idx[:, : max(is_term.sum(axis=(1, 2)).max(), 1)].T, axis=0
        )
        sum_bits, carries = _carry_save_add(np.concatenate([addends, *carries]))
        score_slices.append(sum_bits)
    return score_slices


def _carry_save_add(addends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add the bitmaps of one bit position with full adders, returning the sum bits and the carries to the next."""
    carries = []
    while third := len(addends) // 3:
        a = addends[:third]
        b = addends[third : 2 * third]
        c = addends[2 * third : 3 * third]
        carry = a & b
        a ^= b
        carry |= np.bitwise_and(a, c, out=b)
        c ^= a
        carries.append(carry)
        addends = addends[2 * third :]
    if len(addends) == 2:
        carries.append(addends[:1] & addends[1:])
    return np.bitwise_xor.reduce(addends), carries


def _top_k_rows(
    score_slices: list[np.ndarray], eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of the top ``k`` scores, scanning from the most significant slice down.

    ``selected`` rows are above the cutoff score, and ``tied`` rows match it in every bit scanned so far.
    Rows still tied at the end have exactly the cutoff score and fill the remaining slots in row order.
    """
    selected, tied = np.zeros_like(eligible), eligible
    for bitmap in reversed(score_slices):
        candidates = selected | (tied & bitmap)
        below_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) < k
        selected = np.where(below_k, candidates, selected)
        tied = tied & np.where(below_k, ~bitmap, bitmap)
    query_idx, row_idx = _find_set_bits(selected)
    tied_queries, tied_rows = _find_set_bits(tied)
    remaining = k - np.bincount(query_idx, minlength=len(eligible))
    fill_mask = (
        np.arange(len(tied_queries)) - np.searchsorted(tied_queries, tied_queries)
        < remaining[tied_queries]
    )
    return np.concatenate([query_idx, tied_queries[fill_mask]]), np.concatenate(
        [row_idx, tied_rows[fill_mask]]
    )
