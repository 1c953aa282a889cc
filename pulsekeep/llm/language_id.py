"""Language identification using unigram models over a fixed vocabulary, marginalised over segmentations.

Each language assigns a probability to every subword piece in the vocabulary. A word's probability is the
sum over all its segmentations (:mod:`pulsekeep.llm.lattice`), and a text's probability is the product
over its alphabetic words. Piece probabilities are learned by expectation maximisation from the
word counts of all labelled texts.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pulsekeep.llm.arrays import lookup_indices, chunk_by_size
from pulsekeep.llm.frames import map_texts, select_texts
from pulsekeep.llm.lattice import Lattice, Vocabulary, split_into_windows
from pulsekeep.llm.words import split_alphabetic_words
from pulsekeep.runtime import materialize

UNDETERMINED = "und"

# Maximum model size (languages times pieces), since every task receives a copy. Training rejects larger models.
MAX_MODEL_VALUES = 1 << 24
# Target size of one lattice, measured as word bytes times languages.
LATTICE_VALUES = 1 << 19
# Smoothing weight of the background distribution, so that no piece has zero probability in any language.
BACKGROUND_SHARE = 0.01


class LanguageModels(NamedTuple):
    """Unigram models, where ``log_pieces[p, l]`` is the log probability of piece ``p`` in language ``l``."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_pieces: np.ndarray

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Return the log probability of each word in each language."""
        scores = np.zeros((len(words), len(self.languages)))
        for lattice in self.lattices(words):
            lattice.add_log_sums(self.log_pieces.take(lattice.piece, axis=0), scores)
        return scores

    def lattices(self, words: pa.Array) -> Iterator[Lattice]:
        data, windows = split_into_windows(words)
        for chunk in chunk_by_size(
            windows[2], LATTICE_VALUES // max(len(self.languages), 4)
        ):
            yield Lattice(self.vocabulary, data, windows[:, chunk])


def train_languages(
    docs: DataFrame, vocabulary: Vocabulary, iterations: int = 3
) -> LanguageModels:
    """Train language models on documents with a non-null ``lang`` and at least one letter in ``text``.

    Duplicate rows are counted separately. A language's prior is its fraction of all words.
    """
    labelled = select_texts(docs, col("lang").cast("string").alias("lang")).filter(
        col("lang").isNotNull()
    )
    word_counts = map_texts(
        labelled, _count_words, "lang string, word string, count long"
    )
    word_counts = materialize(
        word_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    )

    max_languages = MAX_MODEL_VALUES // len(vocabulary.pieces)
    lang_totals = dict(
        word_counts.groupBy("lang").sum("count").orderBy("lang").take(max_languages + 1)
    )
    if len(lang_totals) > max_languages:
        raise ValueError(
            f"a vocabulary of this size has room for {max_languages} languages"
        )
    log_priors = np.log(
        np.array(list(lang_totals.values()), float) / sum(lang_totals.values())
    )
    uniform = np.full(
        (len(vocabulary.pieces), len(lang_totals)),
        -np.log(len(vocabulary.pieces)),
        np.float32,
    )

    models = LanguageModels(vocabulary, list(lang_totals), log_priors, uniform)
    for _ in range(iterations if lang_totals else 0):
        piece_probs = _expected_counts(word_counts, models)
        piece_probs /= piece_probs.sum(axis=0)
        background = (
            piece_probs.mean(axis=1, keepdims=True) + 1 / len(piece_probs)
        ) / 2
        smoothed = (1 - BACKGROUND_SHARE) * piece_probs + BACKGROUND_SHARE * background
        models = models._replace(log_pieces=np.log(smoothed).astype(np.float32))
    return models


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return ``doc_id``, the most likely language ``lang_pred`` and its probability ``score`` for each input row.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no
    languages. Long texts are not truncated. Ties go to the first language in code point order. Ids are passed
    through, so they may be duplicated or null. Empty input gives empty output; other columns are ignored.
    """
    labels = pa.array([*models.languages, UNDETERMINED])

    def predict_batch(batch: pa.RecordBatch) -> list:
        prediction = np.full(len(batch), len(models.languages))
        score = np.zeros(len(batch))
        if models.languages:
            words = split_alphabetic_words(batch["text"])
            has_letters = words.lengths > 0
            scores_by_language = np.ascontiguousarray(
                models.word_scores(words.distinct).T
            )
            log_joint = np.column_stack(
                [
                    words.totals(scores.take(words.codes))
                    for scores in scores_by_language
                ]
            )
            log_joint = log_joint[has_letters] + models.log_priors
            prediction[has_letters] = log_joint.argmax(axis=1)
            score[has_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return [batch["doc_id"], labels.take(prediction), score]

    return map_texts(
        select_texts(docs), predict_batch, "doc_id long, lang_pred string, score double"
    )


def _count_words(batch: pa.RecordBatch) -> list:
    words = split_alphabetic_words(batch["text"])
    languages = batch["lang"].dictionary_encode()
    lang_idx, word_idx, counts = words.tally(languages.indices.to_numpy())
    return [languages.dictionary.take(lang_idx), words.distinct.take(word_idx), counts]


def _expected_counts(word_counts: DataFrame, models: LanguageModels) -> np.ndarray:
    """Compute expected piece counts per language (the E-step), weighting each segmentation by its probability."""
    shape = models.log_pieces.shape
    languages = pa.array(models.languages)

    def count_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(models.log_pieces.size)
        for batch in batches:
            lang_idx = lookup_indices(batch["lang"], languages)
            frequency = batch["count"].to_numpy()
            for lattice in models.lattices(batch["word"]):
                flat_idx = lattice.piece * len(languages) + lang_idx[lattice.word]
                np.add.at(
                    totals,
                    flat_idx,
                    lattice.usage(models.log_pieces.take(flat_idx))
                    * frequency[lattice.word],
                )
        positive_idx = np.flatnonzero(totals > 0)
        yield pa.record_batch(
            [positive_idx, totals[positive_idx]], names=["cell", "uses"]
        )

    sums = (
        word_counts.mapInArrow(count_pieces, "cell long, uses double")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )
    expected = np.zeros(shape)
    expected.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return expected
