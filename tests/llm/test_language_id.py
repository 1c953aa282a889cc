"""Test segmentation lattices against brute-force enumeration, and language identification on held-out texts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pulsekeep.llm.language_id import (
    LanguageModels,
    identify_languages,
    train_languages,
)
from pulsekeep.llm.lattice import STRIDE_BYTES, Vocabulary
from tests.compare import rows_of
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    SYLLABLES,
    make_documents_df,
    generate_text,
)

VOCABULARY = Vocabulary(
    [b" a", b"ab", b"ba", b"aba", b" ab", b"bbbb", "ä".encode(), b"ka", b"sch"]
)
PIECE_IDS = {piece: piece_id for piece_id, piece in enumerate(VOCABULARY.pieces)}


@pytest.fixture(scope="module")
def models():
    probabilities = (
        np.random.default_rng(1).dirichlet(np.ones(len(PIECE_IDS)), size=2).T
    )
    return LanguageModels(VOCABULARY, ["x", "y"], np.zeros(2), np.log(probabilities))


def enumerate_segmentations(data):
    if not data:
        return [[]]
    prefixes = [
        data[:size] for size in range(1, len(data) + 1) if data[:size] in PIECE_IDS
    ]
    return [
        [PIECE_IDS[prefix], *rest]
        for prefix in prefixes
        for rest in enumerate_segmentations(data[len(prefix) :])
    ]


def test_word_score_sums_over_all_segmentations(models):
    words = ["a", "ababa", "bbbbbb", "äbä", "xyz", "aba"]
    expected = [
        np.logaddexp.reduce(
            [
                models.log_pieces[seg].sum(axis=0)
                for seg in enumerate_segmentations(f" {word}".encode())
            ]
        )
        for word in words
    ]
    assert models.word_scores(pa.array(words)) == pytest.approx(np.array(expected))


def test_piece_counts_are_weighted_by_segmentation_probability(models):
    log_probs = models.log_pieces[:, 0]
    segmentations = enumerate_segmentations(b" ababab")
    weights = np.exp([log_probs[seg].sum() for seg in segmentations])
    expected = sum(
        np.bincount(seg, minlength=len(PIECE_IDS)) * weight
        for seg, weight in zip(segmentations, weights)
    )
    (lattice,) = models.lattices(pa.array(["ababab"]))
    actual = np.bincount(
        lattice.piece, lattice.usage(log_probs[lattice.piece]), len(PIECE_IDS)
    )
    assert actual == pytest.approx(expected / weights.sum())


@pytest.mark.parametrize(
    "size", [2 * STRIDE_BYTES - 1, 2 * STRIDE_BYTES, 3 * STRIDE_BYTES - 1, 2000]
)
def test_long_word_score_matches_single_forward_pass(models, size):
    word = "".join(np.random.default_rng(size).choice(["a", "b"], size))
    data = f" {word}".encode()
    log_alpha = [np.zeros(2)]
    for end in range(1, len(data) + 1):
        starts = [
            start
            for start in range(max(end - 4, 0), end)
            if data[start:end] in PIECE_IDS
        ]
        log_alpha.append(
            np.logaddexp.reduce(
                [
                    log_alpha[s] + models.log_pieces[PIECE_IDS[data[s:end]]]
                    for s in starts
                ]
            )
        )
    assert models.word_scores(pa.array([word]))[0] == pytest.approx(
        log_alpha[-1], rel=1e-12
    )


def test_identifies_languages_of_held_out_and_edge_case_texts(spark, awkward):
    rows = [
        (seed, generate_text(seed, 12, lang), lang)
        for seed in range(100, 160)
        for lang in SYLLABLES
    ]
    trained_models = train_languages(
        make_documents_df(spark, rows[:120] + EDGE_CASE_DOCS[:-2]).coalesce(2),
        VOCABULARY,
    )
    predictions_df = identify_languages(
        make_documents_df(spark, rows[120:]).coalesce(1), trained_models
    )
    assert [row.lang_pred for row in predictions_df.collect()] == [
        lang for _, _, lang in rows[120:]
    ]

    actual = rows_of(identify_languages(awkward, trained_models))
    assert Counter(row[0] for row in actual) == Counter(
        row[0] for row in EDGE_CASE_DOCS
    )
    assert sorted(row for row in actual if row[1] == "und") == [
        (doc_id, "und", 0) for doc_id in (6, 7, 8, 9)
    ]
    assert {
        lang for doc_id, lang, _ in actual if doc_id in (None, 1, 2, -12, 2**40)
    } == {"aa"}
    assert all(1 / 3 <= score <= 1 for _, lang, score in actual if lang != "und")


def test_ties_resolve_to_first_language_and_untrained_models_predict_undetermined(
    spark,
):
    docs_df = make_documents_df(
        spark, [(1, "ka", "y"), (2, "ka", "x"), (3, "́ 1", "z")]
    )
    assert rows_of(
        identify_languages(docs_df, train_languages(docs_df, VOCABULARY, iterations=1))
    ) == [
        (1, "x", 0.5),
        (2, "x", 0.5),
        (3, "und", 0),
    ]
    untrained_models = train_languages(docs_df.filter("doc_id = 3"), VOCABULARY)
    assert {
        row[1:] for row in rows_of(identify_languages(docs_df, untrained_models))
    } == {("und", 0)}
