"""Text quality scoring with a Bradley-Terry model: train on pairwise preferences, then threshold at a quantile.

A text's *strength* is a weighted sum of its features, and one text beats another with probability
``sigmoid(difference of strengths)``. The weights minimise the logistic loss on the feature differences
of preference pairs. Pairs do not identify an intercept, so the threshold is a quantile of all strengths.

See Bradley and Terry, "Rank analysis of incomplete block designs", Biometrika 1952.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, floor, greatest, least, lit

from pulsekeep.llm.arrays import to_list_array, get_string_buffers
from pulsekeep.llm.fitting import minimize_adam, sample_ids, get_sampled_texts, sigmoid
from pulsekeep.llm.frames import map_texts, select_texts
from pulsekeep.llm.words import HASH_MULTIPLIER, EncodedWords, split_words
from pulsekeep.runtime import materialize

# Word lengths are clipped to this many bytes.
LONG_WORD_BYTES = 20
# N-gram sizes for the repetition features.
PHRASE_WORDS = (1, 2, 5)
# Word count at which the text length feature reaches half saturation.
SHORT_TEXT_WORDS = 20

STEPS, RATE, RIDGE = 300, 0.2, 1e-4

# Bin width and range of the strength histogram. Out-of-range values are clamped to the outermost bins.
BIN_WIDTH, OUTERMOST_BIN = 0.005, 40_000


def preferences_from_labels(
    labels: DataFrame, max_examples: int = 2500, pairs_per_doc: int = 8
) -> DataFrame:
    """Build preference pairs of a ``winner_id`` with ``quality`` 1 and a ``loser_id`` with ``quality`` 0.

    Samples at most ``max_examples`` documents per class, each used in at least ``pairs_per_doc`` pairs.
    Null labels are skipped. Returns no pairs if only one class is present.
    """
    ids_by_class = [
        sample_ids(
            labels.filter(col("quality") == label).select("doc_id"), max_examples
        )[0]
        for label in (1, 0)
    ]
    num_pairs = (
        pairs_per_doc * max(map(len, ids_by_class)) * all(map(len, ids_by_class))
    )
    shuffle = np.random.default_rng(0).permutation
    columns = [shuffle(np.resize(ids, num_pairs)) for ids in ids_by_class]
    return labels.sparkSession.createDataFrame(
        pa.table(columns, names=["winner_id", "loser_id"])
    )


def train_ranker(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = 20_000
) -> np.ndarray:
    """Fit feature weights on a sample of at most ``max_pairs`` distinct preference pairs.

    Pairs with an id that is null or not in ``docs`` are skipped. With no pairs, all texts get the same strength.
    """
    pairs = sample_ids(preferences.select("winner_id", "loser_id"), max_pairs)

    def extract_features(batch: pa.RecordBatch) -> list:
        features = text_features(batch["text"])
        return [
            batch["doc_id"],
            to_list_array(features.ravel(), np.full(len(batch), features.shape[1])),
        ]

    feature_table = map_texts(
        get_sampled_texts(docs, pairs),
        extract_features,
        "doc_id long, features array<float>",
    )
    feature_table = feature_table.toArrow().sort_by("doc_id")
    ids = feature_table["doc_id"].to_numpy()
    num_features = text_features(pa.array([""])).shape[1]
    features = (
        feature_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    winners, losers = np.searchsorted(ids, pairs[:, np.isin(pairs, ids).all(axis=0)])

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        strengths = features @ weights.astype(np.float32)
        pair_errors = sigmoid(strengths[losers] - strengths[winners]) / max(
            len(winners), 1
        )
        strength_grad = np.bincount(losers, pair_errors, len(ids)) - np.bincount(
            winners, pair_errors, len(ids)
        )
        return strength_grad.astype(np.float32) @ features + RIDGE * weights

    return minimize_adam(compute_gradient, np.zeros(num_features), STEPS, RATE)


def rank_texts(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return ``doc_id`` and ``strength`` for each row of ``docs``.

    Null and empty texts have strength 0, and long texts are not truncated. Ids are passed through, so
    they may be duplicated or null. Empty input returns no rows. Other columns are ignored.
    """

    def compute_strengths(batch: pa.RecordBatch) -> list:
        return [batch["doc_id"], (text_features(batch["text"]) * weights).sum(axis=1)]

    return materialize(
        map_texts(select_texts(docs), compute_strengths, "doc_id long, strength double")
    )


def find_best_quantile(ranked: DataFrame, labels: DataFrame) -> float:
    """Find the strength quantile that maximises accuracy on the ``quality`` labels, or 0 if none is negative.

    Ties go to the threshold in the widest gap between strengths. For a duplicate id, every label is
    counted once per row.
    """
    net_negatives = F.sum(1 - 2 * col("quality")).alias("against")
    label_votes = (
        labels.filter(col("quality").isin(0, 1)).groupBy("doc_id").agg(net_negatives)
    )
    joined = (
        ranked.groupBy("doc_id", _strength_bin())
        .count()
        .join(label_votes, "doc_id", "left")
    )
    net_votes = col("count") * coalesce("against", lit(0))
    bins, cum_counts, cum_votes = _running_totals(
        joined.select("bin", "count", net_votes.alias("votes"))
    )
    if cum_votes.max() == 0:
        return 0.0
    gaps = np.diff(bins, prepend=bins[0], append=bins[-1])
    return float(cum_counts[np.lexsort([gaps, cum_votes])[-1]] / cum_counts[-1])


def classify_by_quantile(
    ranked: DataFrame, quantile: float, pass_mark: float = 0.7
) -> DataFrame:
    """Add a ``score`` in [0, 1] and a ``predicted`` label, which is 0 for the bottom ``quantile`` of rows.

    The score is the win probability against a baseline chosen so that a text at the threshold scores
    ``pass_mark``. Tied strengths get the same label, whichever brings the split closer to the quantile.
    """
    bins, cum_counts = _running_totals(
        ranked.select(_strength_bin(), lit(1).alias("count"))
    )
    split_idx = np.abs(cum_counts - quantile * cum_counts[-1]).argmin()
    centres = (np.concatenate([bins[:1] - 2, bins, bins[-1:] + 2]) + 0.5) * BIN_WIDTH
    threshold = float(centres[split_idx : split_idx + 2].sum() / 2)
    logit = col("strength") - threshold + math.log(pass_mark / (1 - pass_mark))
    scored = ranked.withColumn("score", 1 / (1 + exp(-logit)))
    return scored.withColumn("predicted", (col("score") >= pass_mark).cast("int"))


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute per-text features in [0, 1]: length, repetition, and byte, byte class and word length frequencies."""
    data, offsets = get_string_buffers(texts)
    byte_counts = np.array(
        [
            np.bincount(data[start:stop], minlength=256)
            for start, stop in pairwise(offsets)
        ]
    )
    byte_freqs = byte_counts / np.maximum(np.diff(offsets), 1)[:, None]
    predicates = [
        bytes.islower,
        bytes.isupper,
        bytes.isdigit,
        bytes.isspace,
        lambda byte: not byte.isascii(),
    ]
    class_masks = np.array(
        [[predicate(bytes([byte])) for predicate in predicates] for byte in range(256)]
    )
    class_masks = np.column_stack([class_masks, ~class_masks.any(axis=1)])
    class_freqs = np.column_stack(
        [byte_freqs[:, mask].sum(axis=1) for mask in class_masks.T]
    )

    words = split_words(texts)
    length_bins = (
        np.minimum(pc.binary_length(words.distinct).to_numpy(), LONG_WORD_BYTES) - 1
    )
    flat_idx = words.owners * LONG_WORD_BYTES + length_bins.take(words.codes)
    length_counts = np.bincount(flat_idx, minlength=len(texts) * LONG_WORD_BYTES)
    repeats = [_count_repeated_ngrams(words, n) for n in PHRASE_WORDS]
    word_ratios = (
        np.column_stack([length_counts.reshape(len(texts), -1), *repeats])
        / np.maximum(words.lengths, 1)[:, None]
    )
    scaled_length = words.lengths / (words.lengths + SHORT_TEXT_WORDS)
    features = np.column_stack([byte_freqs, class_freqs, scaled_length, word_ratios])
    return np.hstack([np.sqrt(features), word_ratios[:, -len(repeats) :] ** 2]).astype(
        np.float32
    )


def _count_repeated_ngrams(words: EncodedWords, n: int) -> np.ndarray:
    """Count the word n-grams in each text that duplicate an earlier n-gram in the same text."""
    text_idx = words.owners.astype(np.uint64)
    num_ngrams = max(len(words.codes) - n + 1, 0)
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(n):
        hashes = (
            hashes + words.codes[offset : offset + num_ngrams].astype(np.uint64)
        ) * HASH_MULTIPLIER
    # Put the text index in the high bits so that one sort groups equal n-grams within each text.
    text_bits = np.uint64(len(words.bounds).bit_length())
    keys = text_idx[:num_ngrams] << (np.uint64(64) - text_bits) | hashes >> text_bits
    keys = np.sort(
        keys[text_idx[:num_ngrams] == text_idx[len(text_idx) - num_ngrams :]]
    )
    repeat_text_idx = keys[1:][keys[1:] == keys[:-1]] >> (np.uint64(64) - text_bits)
    return np.bincount(
        repeat_text_idx.astype(np.int64), minlength=len(words.bounds) - 1
    )


def _strength_bin() -> Column:
    bin_idx = floor(col("strength") / BIN_WIDTH)
    return greatest(lit(-OUTERMOST_BIN), least(bin_idx, lit(OUTERMOST_BIN))).alias(
        "bin"
    )


def _running_totals(df: DataFrame) -> list[np.ndarray]:
    """Return the sorted non-empty bins and each other column's cumulative sums, from 0 through the grand total."""
    bins, *totals = df.groupBy("bin").sum(*df.columns[1:]).toArrow().sort_by("bin")
    return [bins.to_numpy(), *(np.cumsum([0, *total.to_numpy()]) for total in totals)]
