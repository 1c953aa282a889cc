"""Toxicity classification with positive-unlabelled (PU) learning, which needs no documents labelled as clean.

An unlabelled text is toxic with a known probability, the class *prior*. The risk on the negative class is
therefore the loss on unlabelled text minus ``prior`` times the loss on toxic text. A negative estimate
indicates overfitting, in which case training takes a gradient ascent step on that term.

The classifier is linear in *cues*: words and word stems. Weights are non-negative, so harmless text
cannot offset abusive text, and the model can be read as a weighted word list.

Training uses all unlabelled texts. They are partitioned into random shards, one classifier is fitted
to each shard plus the confirmed examples, and the weights are averaged.

See Kiryo, Niu, du Plessis and Sugiyama, "Positive-unlabeled learning with non-negative risk estimator",
2017, and Mordelet and Vert, "A bagging SVM to learn from positive and unlabeled examples", 2014.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    desc,
    lit,
    log,
    octet_length,
    pmod,
    xxhash64,
)

from pulsekeep.llm.arrays import to_list_array, lookup_indices, chunk_by_size
from pulsekeep.llm.fitting import minimize_adam, sample_ids, get_sampled_texts, sigmoid
from pulsekeep.llm.frames import SLICE_BYTES, map_texts, sanitized_text, select_texts
from pulsekeep.llm.words import EncodedWords, split_alphabetic_words
from pulsekeep.operators.busy_keys import prefilter_by_key_hash
from pulsekeep.runtime import materialize, shuffle_partitions

# Prefix lengths used for stems. Stems are marked with a trailing asterisk.
STEM_LETTERS = (3, 4, 5, 6, 7)
# A cue's minimum document frequency in the toxic examples, and its minimum lift over the whole corpus.
MIN_CUE_TEXTS, MIN_CUE_LIFT = 2, 2.0
# Words longer than this contribute only their stems as cues.
MAX_CUE_BYTES = 64
# Length normalisation halves a cue's count at PASSAGE_WORDS words. Feature values are capped at HIGHEST_VALUE.
PASSAGE_WORDS, HIGHEST_VALUE = 500, 2.0

# Upper bound on the average number of unlabelled texts per shard.
SHARD_TEXTS = 25_000
STEPS, RATE = 400, 0.2
# L1 penalty, relative to the risk of classifying everything as clean. Keeps the model sparse.
LASSO = 3e-4
# Upper bound on the bias (the log odds of a text with no cues), regardless of the prior.
HIGHEST_BIAS = -0.5


class ToxicityModel(NamedTuple):
    """Linear model whose log odds of toxicity are ``bias`` plus the weighted sum of the cue features."""

    cues: pa.Array
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        text_idx, cue_idx, values = cue_features(texts, self.cues)
        return sigmoid(
            np.bincount(text_idx, values * self.weights[cue_idx], len(texts))
            + self.bias
        )


def estimate_toxic_prior(labels: DataFrame) -> float:
    """Estimate the class prior as the mean of ``toxic``. Assumes the labelled documents are a random sample."""
    return labels.agg(avg(col("toxic").cast("double"))).first()[0] or 0.0


def train_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 5000,
    cues: int = 2048,
) -> ToxicityModel:
    """Train a model with up to ``cues`` features on all ``docs`` and up to ``max_confirmed`` sampled toxic ones.

    ``confirmed`` holds the ``doc_id`` of toxic documents. Ids are deduplicated, and those that are null or
    missing from ``docs`` are ignored. Without toxic examples, the model classifies every text as clean.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior must lie between 0 and 1")
    confirmed_ids, doc_ids = (
        df.select("doc_id").distinct() for df in (confirmed, docs)
    )
    toxic_ids = sample_ids(
        confirmed_ids.join(doc_ids, "doc_id", "semi"), max_confirmed
    )[0]
    if not len(toxic_ids) or not prior:
        return ToxicityModel(pa.array([], pa.string()), np.zeros(0), -np.inf)

    toxic = materialize(get_sampled_texts(docs, toxic_ids))
    unlabelled = select_texts(docs)
    num_docs = docs.count()
    vocab = _select_cues_by_lift(toxic, unlabelled, len(toxic_ids), num_docs, cues)
    positives = _featurize_texts(toxic, vocab).toArrow().sort_by("key")

    def fit_shard(shard: pa.Table) -> pa.Table:
        texts = pa.concat_tables(
            [
                positives,
                shard.drop_columns("shard").sort_by("key").cast(positives.schema),
            ]
        )
        features = pc.list_parent_indices(texts["cues"]), *map(
            pc.list_flatten, texts.select(["cues", "values"])
        )
        is_toxic = np.arange(len(texts)) < len(positives)
        weights, bias = fit_positive_unlabelled(
            *map(np.asarray, features), len(vocab), is_toxic, ~is_toxic, prior
        )
        return pa.table(
            {"place": np.arange(len(vocab) + 1), "weight": np.append(weights, bias)}
        )

    num_shards = math.ceil(num_docs / SHARD_TEXTS)
    sharded = _featurize_texts(unlabelled, vocab).withColumn(
        "shard", pmod("key", lit(num_shards)).cast("int")
    )
    # Set the partition count explicitly, because shards are small in bytes but expensive to fit.
    sharded = sharded.repartitionById(
        min(num_shards, shuffle_partitions(docs.sparkSession)), "shard"
    )
    shard_weights = sharded.groupBy("shard").applyInArrow(
        fit_shard, "place long, weight double"
    )
    mean_weights = (
        shard_weights.groupBy("place")
        .avg("weight")
        .toArrow()
        .sort_by("place")[1]
        .to_numpy()
    )
    nonzero_idx = np.flatnonzero(mean_weights[:-1])
    return ToxicityModel(
        vocab.take(nonzero_idx), mean_weights[nonzero_idx], mean_weights[-1]
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1] and ``predicted`` (1 if ``score >= threshold``) for each row.

    Null and empty texts have no cues, so they get the minimum score, which is below 0.5. Long texts are not
    truncated. Ids may be duplicated or null. Empty input gives empty output. Other columns are ignored.
    """
    scored = map_texts(
        select_texts(docs),
        lambda batch: [batch["doc_id"], model.probabilities(batch["text"])],
        "doc_id long, score double",
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that :func:`score_toxicity` scores below ``threshold``, with all columns and no shuffle."""

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for chunk in chunk_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES):
            scores[chunk] = model.probabilities(texts[chunk])
        return pa.array(scores)

    return docs.filter(score_texts(sanitized_text()) < threshold)


def cue_features(
    texts: pa.Array, cues: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-zero features in sparse COO format: text indices, cue indices and values.

    Values are length-normalised: roughly a cue's count in a short text and its density in a long one.
    This stops weak cues from adding up to a toxic score just because a text is long.
    """
    words = split_alphabetic_words(texts)
    matches = [
        _count_cues(words, lookup_indices(terms, cues), cues)
        for terms in _iter_words_and_stems(words.distinct)
    ]
    text_idx, cue_idx, counts = map(np.concatenate, zip(*matches))
    return (
        text_idx,
        cue_idx,
        np.minimum(
            counts / (1 + words.lengths[text_idx] / PASSAGE_WORDS), HIGHEST_VALUE
        ),
    )


def fit_positive_unlabelled(
    text_idx: np.ndarray,
    cue_idx: np.ndarray,
    values: np.ndarray,
    cues: int,
    is_toxic: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the non-negative PU risk under the sigmoid loss.

    With mean scores ``t`` (toxic) and ``u`` (unlabelled), the risk is ``prior * (1 - t) + max(0, u - prior * t)``.
    """
    pos_weight = prior * is_toxic / is_toxic.sum()
    neg_weight = is_unlabelled / is_unlabelled.sum() - pos_weight

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        scores = sigmoid(
            np.bincount(text_idx, values * weights[cue_idx], len(is_toxic))
            - weights[-1]
        )
        neg_risk = (neg_weight * scores).sum()
        logit_grad = (
            (neg_weight - pos_weight if neg_risk >= 0 else -neg_weight)
            * scores
            * (1 - scores)
        )
        return np.append(
            np.bincount(cue_idx, values * logit_grad[text_idx], cues) + LASSO * prior,
            -logit_grad.sum(),
        )

    # The last parameter is the negated bias, so its lower bound caps the bias.
    lower_bounds = np.append(np.zeros(cues), -HIGHEST_BIAS)
    params = minimize_adam(compute_gradient, lower_bounds, STEPS, RATE, lower_bounds)
    return params[:-1], -params[-1]


def _iter_words_and_stems(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then one array of stems per stem length, with nulls where a word is too short."""
    yield words
    word_lengths = pc.utf8_length(words)
    for stem_length in STEM_LETTERS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, stem_length), "", "*"
        )
        yield pc.if_else(pc.greater_equal(word_lengths, stem_length), stems, None)


def _count_cues(
    words: EncodedWords, word_to_cue: np.ndarray, cues: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, cue indices and counts. ``word_to_cue`` maps each distinct word to a cue index or -1."""
    positions = np.flatnonzero((word_to_cue >= 0).take(words.codes))
    encoded_cues = EncodedWords(
        cues,
        word_to_cue[words.codes[positions]],
        np.searchsorted(positions, words.bounds),
    )
    return encoded_cues.tally(np.arange(len(words.lengths)))


def _featurize_texts(texts: DataFrame, cues: pa.Array) -> DataFrame:
    """Encode each text as a hash ``key`` and a sparse feature vector of indices (``cues``) and ``values``."""

    def featurize_batch(batch: pa.RecordBatch) -> list:
        text_idx, cue_idx, values = cue_features(batch["text"], cues)
        order = np.argsort(text_idx, kind="stable")
        lengths = np.bincount(text_idx, minlength=len(batch))
        return [
            batch["key"],
            to_list_array(cue_idx[order], lengths),
            to_list_array(values[order], lengths),
        ]

    keyed = texts.select("text", xxhash64("doc_id", "text").alias("key"))
    return map_texts(
        keyed, featurize_batch, "key long, cues array<long>, values array<double>"
    )


def _select_cues_by_lift(
    toxic: DataFrame, unlabelled: DataFrame, num_toxic: int, total: int, limit: int
) -> pa.Array:
    """Select up to ``limit`` words and stems that are most overrepresented in toxic texts relative to the corpus.

    All qualifying terms are ranked by log lift times their document frequency in the toxic texts.
    """

    def count_texts_per_term(batch: pa.RecordBatch) -> list:
        words = split_alphabetic_words(batch["text"])
        term_counts = []
        for terms in map(pc.dictionary_encode, _iter_words_and_stems(words.distinct)):
            _, cue_idx, _ = _count_cues(
                words, terms.indices.fill_null(-1).to_numpy(), terms.dictionary
            )
            term_counts.append(
                [
                    terms.dictionary,
                    pa.array(np.bincount(cue_idx, minlength=len(terms.dictionary))),
                ]
            )
        return [pa.concat_arrays(column) for column in zip(*term_counts)]

    def get_doc_freqs(texts: DataFrame) -> DataFrame:
        return map_texts(texts, count_texts_per_term, "cue string, texts long").filter(
            octet_length("cue") <= MAX_CUE_BYTES
        )

    toxic_freqs = (
        get_doc_freqs(toxic).groupBy("cue").agg(F.sum("texts").alias("in_toxic"))
    )
    toxic_freqs = materialize(toxic_freqs.filter(col("in_toxic") >= MIN_CUE_TEXTS))
    corpus_freqs = (
        prefilter_by_key_hash(get_doc_freqs(unlabelled), toxic_freqs, "cue")
        .groupBy("cue")
        .agg(F.sum("texts").alias("in_all"))
    )
    lift = col("in_toxic") / num_toxic / ((col("in_all") + 1) / (total + 1))
    candidates = toxic_freqs.join(corpus_freqs, "cue").filter(lift >= MIN_CUE_LIFT)
    ranked = candidates.orderBy(
        desc(col("in_toxic") * log(lift)), desc("in_toxic"), "cue"
    )
    return ranked.limit(limit).toArrow()["cue"].combine_chunks()
