"""Test quality ranking and toxicity classification on held-out texts with synthetic noise and insults."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pulsekeep.llm import quality, toxicity
from pulsekeep.llm.fitting import sample_ids, sigmoid
from tests.builders import make_df
from tests.compare import rows_of
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_documents_df,
    generate_toxic_text,
    generate_text,
    with_conflicting_columns,
)

TEXT_CORRUPTIONS = [
    lambda words: [f"{word.upper()}!!" for word in words],
    lambda words: [f"{word} |" for word in words],
    lambda words: words[:4] * 15,
]
EDGE_CASE_ID_COUNTS = Counter(row[0] for row in EDGE_CASE_DOCS)


def generate_mixed_quality_text(seed):
    return (
        generate_text(seed)
        if seed % 4
        else " ".join(TEXT_CORRUPTIONS[seed % 3](generate_text(seed).split()))
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        sample_ids(spark.range(0, 5000, numPartitions=num_partitions), 40)
        for num_partitions in (1, 7)
    )
    assert first.shape == (1, 40) and first.tolist() == second.tolist()
    assert sorted(
        sample_ids(make_df(spark, [(1,), (1,), (None,), (2,)], "id int"), 40)[0]
    ) == [1, 2]


def test_text_features_are_independent_of_batching():
    texts = ["a b a b a b a b", "", "a b", "a b c", " ", "🚢"]
    unbatched = np.vstack([quality.text_features(pa.array([text])) for text in texts])
    assert np.array_equal(quality.text_features(pa.array(texts)), unbatched)
    assert unbatched.min() == 0 and unbatched.max() <= 1 and not unbatched[1].any()


def test_ranker_trained_on_labels_generalizes_to_held_out_texts(spark, awkward):
    docs_df = make_documents_df(
        spark, [(seed, generate_mixed_quality_text(seed)) for seed in range(240)]
    ).coalesce(2)
    label_rows = [(seed, int(seed % 4 > 0)) for seed in range(120)] + [
        (None, 0),
        (130, None),
        (404, 0),
        (0, 0),
    ]
    labels_df = make_df(spark, label_rows, "doc_id long, quality int")
    weights = quality.train_ranker(
        docs_df, quality.preferences_from_labels(labels_df, max_examples=40)
    )
    ranked_df = quality.rank_texts(docs_df, weights)
    assert quality.find_best_quantile(ranked_df, labels_df) == 0.25
    predictions = quality.classify_by_quantile(ranked_df, 0.25).collect()
    assert all(
        row.predicted == (row.doc_id % 4 > 0) == (row.score >= 0.7)
        for row in predictions
    )

    strengths = rows_of(quality.rank_texts(awkward, weights))
    assert Counter(doc_id for doc_id, _ in strengths) == EDGE_CASE_ID_COUNTS
    assert {(6, 0), (7, 0)} <= set(strengths) and np.isfinite(
        [strength for _, strength in strengths]
    ).all()


def test_ranker_learns_multiple_quality_levels_from_pairwise_preferences(spark):
    docs_df = make_documents_df(
        spark,
        [(level, generate_text(level) + " ###" * 5 * level) for level in range(8)],
    ).coalesce(1)
    pairs_df = make_df(
        spark,
        [(0, 2), (2, 4), (4, 6), (2, 4), (None, 1), (1, 404)],
        "winner_id long, loser_id long",
    )
    strengths = dict(
        rows_of(quality.rank_texts(docs_df, quality.train_ranker(docs_df, pairs_df)))
    )
    assert (
        strengths[0] > strengths[2] > strengths[4] > strengths[6]
        and strengths[1] > strengths[7]
    )


@pytest.mark.parametrize(
    "quantile, failing", [(0, 0), (0.2, 2), (0.3, 2), (0.5, 6), (0.9, 9), (1, 10)]
)
def test_quantile_threshold_does_not_split_ties(spark, quantile, failing):
    strengths = [-9.0, -1.0, 0.0, 0.0, 0.0, 0.0, 0.01, 2.0, 3.0, 40.0]
    ranked_df = make_df(spark, enumerate(strengths), "doc_id long, strength double")
    predictions = sorted(quality.classify_by_quantile(ranked_df, quantile).collect())
    assert [row.predicted for row in predictions] == [0] * failing + [1] * (
        10 - failing
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_best_quantile_counts_every_label_row_pair_for_duplicate_ids(spark):
    ranked_df = make_df(
        spark, [(1, -2.0), *[(2, -1.0)] * 3, (3, 1.0)], "doc_id long, strength double"
    )
    for num_positives, quantile in [(5, 0.8), (7, 0.0)]:
        labels_df = make_df(
            spark,
            [(1, 1)] * num_positives + [(2, 0), (2, 0), (3, 1)],
            "doc_id long, quality int",
        )
        assert quality.find_best_quantile(ranked_df, labels_df) == quantile


@pytest.mark.parametrize("shard_texts", [toxicity.SHARD_TEXTS, 250])
def test_toxicity_model_learns_when_most_positives_are_unlabelled(
    spark, monkeypatch, shard_texts
):
    monkeypatch.setattr(toxicity, "SHARD_TEXTS", shard_texts)
    rows = [
        (
            seed,
            generate_text(seed) if seed % 5 else generate_toxic_text(seed),
            None,
            None,
        )
        for seed in range(100, 900)
    ]
    positives_df = make_df(
        spark,
        [(seed,) for seed in [*range(100, 700, 15), 100, None, 404_404]],
        "doc_id long",
    )
    model = toxicity.train_toxicity(
        make_documents_df(spark, rows[:600] + EDGE_CASE_DOCS).coalesce(2),
        positives_df,
        prior=0.2,
    )

    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows + EDGE_CASE_DOCS)
    ).coalesce(2)
    predictions = toxicity.score_toxicity(docs_df, model).collect()
    assert sorted(row.doc_id for row in predictions if row.predicted) == list(
        range(100, 900, 5)
    )
    min_score = min(row.score for row in predictions)
    assert (
        min_score >= 0
        and [row.score for row in predictions if row.doc_id in (6, 7)]
        == [min_score] * 2
    )

    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert Counter(
        row.doc_id for row in filtered_df.collect()
    ) == EDGE_CASE_ID_COUNTS + Counter(r[0] for r in rows if r[0] % 5)


def test_feature_selection_prefers_rare_insult_over_frequent_neutral_words(spark):
    neutral_text = generate_text(0, 400)
    docs_df = make_documents_df(
        spark,
        [(doc_id, neutral_text + " grobnik" * (doc_id < 4)) for doc_id in range(40)],
    ).coalesce(2)
    positives_df = make_df(spark, [(doc_id,) for doc_id in range(5)], "doc_id long")
    model = toxicity.train_toxicity(docs_df, positives_df, prior=0.125, cues=1)
    assert model.cues.to_pylist() == ["gro*"]
    assert sorted(
        row.doc_id
        for row in toxicity.score_toxicity(docs_df, model).collect()
        if row.predicted
    ) == [0, 1, 2, 3]


def test_estimated_risk_stays_non_negative_when_overfitting():
    indices = np.arange(20)
    is_toxic = np.arange(220) < 20
    weights, bias = toxicity.fit_positive_unlabelled(
        indices, indices, np.ones(20), 20, is_toxic, ~is_toxic, 0.3
    )
    assert sigmoid(bias) - 0.3 * sigmoid(weights + bias).mean() > -0.01


def test_model_without_positive_labels_predicts_non_toxic(spark, awkward):
    model = toxicity.train_toxicity(
        awkward, make_df(spark, [], "doc_id long"), prior=0.1
    )
    assert {row[1:] for row in rows_of(toxicity.score_toxicity(awkward, model))} == {
        (0, 0)
    }
