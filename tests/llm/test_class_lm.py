"""Test the class-based language model against reference counts, and exchange clustering on a toy grammar."""

import math
import random
import re
from collections import Counter
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from pulsekeep.llm import class_lm
from pulsekeep.llm.class_lm import score_texts, train_class_model
from pulsekeep.llm.exchange import Layout, exchange_classes
from pulsekeep.llm.packets import partition_counts, iter_unpacked, merge_packet_counts
from pulsekeep.llm.words import suffix_buckets
from tests.compare import assert_same_rows, sorted_rows
from tests.llm.corpora import EDGE_CASE_DOCS, make_documents_df, generate_text

END = ""
PARTS_OF_SPEECH = [
    ["the", "a", "one"],
    ["cat", "dog", "owl", "fox"],
    ["sleeps", "sings", "hides"],
]


def tokens(text):
    return [word.decode() for word in (text or "").encode().lower().split()] + [END]


def get_word_classes(model, words):
    vocab_classes = {row.word: row["class"] for row in model.vocabulary.collect()}
    suffix_classes = model.ending_classes[
        suffix_buckets(pa.array(words), len(model.ending_classes))
    ]
    return {
        word: vocab_classes.get(word, fallback)
        for word, fallback in zip(words, suffix_classes.tolist())
    }


def test_exchange_assigns_each_item_to_max_likelihood_class():
    rng = np.random.default_rng(3)
    profiles = rng.integers(0, 9, (30, 8)).astype(float)
    initial_classes = np.append(0, rng.integers(1, 4, 29))

    def log_likelihood(classes):
        totals = np.array(
            [profiles[classes == class_id].sum(axis=0) for class_id in range(4)]
        )
        sizes = totals.sum(axis=1) / 2
        return (totals * np.log(totals.clip(1))).sum() - 2 * (
            sizes * np.log(sizes.clip(1))
        ).sum()

    expected = initial_classes
    for item in range(1, 30):
        expected = max(
            (
                np.where(np.arange(30) == item, class_id, expected)
                for class_id in (1, 2, 3)
            ),
            key=log_likelihood,
        )
    assert exchange_classes(profiles, initial_classes).tolist() == expected.tolist()


def test_model_learns_parts_of_speech_and_word_order(spark):
    rng = random.Random(4)
    texts = [
        " ".join(rng.choice(words) for words in PARTS_OF_SPEECH * 4) for _ in range(100)
    ]
    model = train_class_model(
        make_documents_df(spark, enumerate(texts)).coalesce(2),
        classes=3,
        endings=2,
        rounds=10,
    )
    pos_classes = [
        set(get_word_classes(model, words).values()) for words in PARTS_OF_SPEECH
    ]
    assert sorted(map(sorted, pos_classes)) == [[1], [2], [3]]

    scored_df = score_texts(
        make_documents_df(spark, [(1, "One owl sings"), (2, "sings owl one")]), model
    )
    grammatical, ungrammatical = sorted(scored_df.collect())
    assert grammatical.base_score == pytest.approx(ungrammatical.base_score)
    assert grammatical.score > grammatical.base_score > ungrammatical.score


@pytest.mark.parametrize("common_words", [class_lm.MAX_COMMON_WORDS, 2])
def test_rare_words_with_same_suffix_are_clustered_by_context(
    spark, monkeypatch, common_words
):
    monkeypatch.setattr(class_lm, "MAX_COMMON_WORDS", common_words)
    nouns, verbs = ([f"{i}{pos_tag}ing" for i in range(3000)] for pos_tag in "nv")
    texts = [f"the {noun}" for noun in nouns] + [f"{verb} it" for verb in verbs]
    model = train_class_model(
        make_documents_df(spark, enumerate(texts)).coalesce(2), classes=4
    )
    noun_classes, verb_classes = (
        set(get_word_classes(model, words).values()) for words in (nouns, verbs)
    )
    assert not noun_classes & verb_classes

    grammatical, ungrammatical = sorted(
        score_texts(
            make_documents_df(spark, [(1, "999ving it"), (2, "999ning it")]), model
        ).collect()
    )
    assert grammatical.score > ungrammatical.score


@pytest.mark.usefixtures("as_if_large")
def test_counts_and_scores_match_reference_when_most_words_require_join(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(class_lm, "MAX_COMMON_WORDS", 20)
    monkeypatch.setattr(
        class_lm, "Layout", partial(Layout, shard_items=16, bucket_tokens=9000)
    )
    train_rows = [row for row in EDGE_CASE_DOCS if row[0] != 3] + [
        (20, generate_text(20, 30, "bb"))
    ]
    model = train_class_model(
        make_documents_df(spark, train_rows).coalesce(3), classes=4, endings=8, rounds=2
    )
    assert 5 <= len(model.lexicon.words) <= 20

    counts = Counter(token for row in train_rows for token in tokens(row[1]))
    total, class_by_token = counts.total(), {END: 0}
    class_by_token |= get_word_classes(
        model,
        list(
            {token for row in EDGE_CASE_DOCS + train_rows for token in tokens(row[1])}
            - {END}
        ),
    )
    transitions = Counter(
        pair
        for row in train_rows
        for pair in pairwise(map(class_by_token.get, [END, *tokens(row[1])]))
    )
    tokens_per_class = Counter(map(class_by_token.get, counts.elements()))
    words_per_class = Counter(class_by_token[word] for word in counts if word != END)

    def bigram_probability(prev_token, token):
        prev_class = class_by_token[prev_token]
        token_class = class_by_token[token]
        emission = (counts[token] + 1) / (
            tokens_per_class[token_class] + words_per_class[token_class] + 1
        )
        return (
            (transitions[prev_class, token_class] + 1)
            / (tokens_per_class[prev_class] + 5)
            * emission
        )

    def build_expected_row(doc_id, text):
        doc_tokens = tokens(text)
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        score = sum(
            math.log10(bigram_probability(*pair))
            for pair in pairwise([END, *doc_tokens])
        )
        return (
            doc_id,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
            base_score,
            score,
            10 ** (-score / len(doc_tokens)),
        )

    assert_same_rows(
        sorted_rows(score_texts(awkward, model)),
        sorted_rows([build_expected_row(*row[:2]) for row in EDGE_CASE_DOCS]),
    )
    assert 0.9 < sum(bigram_probability("ka", token) for token in counts) < 1


@pytest.mark.usefixtures("as_if_large")
def test_class_and_word_lookups_do_not_use_broadcast_joins(spark, monkeypatch, capsys):
    materialize = class_lm.materialize
    monkeypatch.setattr(class_lm, "MAX_COMMON_WORDS", 2)
    monkeypatch.setattr(
        class_lm, "materialize", lambda df: df.explain() or materialize(df)
    )
    docs_df = make_documents_df(
        spark, [(i, f"the w{i} w{i + 1}") for i in range(50)]
    ).coalesce(1)
    score_texts(docs_df, train_class_model(docs_df, classes=3, rounds=1)).explain()
    joins = re.findall(
        r"(\w+Join) \[(?:coalesce\()?(item|word)#.*Inner", capsys.readouterr().out
    )
    assert set(joins) == {("SortMergeJoin", "item"), ("SortMergeJoin", "word")}


@pytest.mark.parametrize("key", [9, (1 << 60) - 1, 1 << 60, (1 << 63) - 1])
def test_merged_counts_are_exact_for_any_key_width(key):
    packets = partition_counts(
        np.array([-300, 2, -300, 2]),
        np.array([key, 0, key, key]),
        np.array([7, 1, 5, 2]),
    )
    assert packets["part"].to_pylist() == [-300, 2]
    assert [
        values.tolist() for values in merge_packet_counts(iter_unpacked([packets]))
    ] == [[0, key], [1, 14]]


def test_empty_training_set_gives_uniform_class_probabilities(spark):
    model = train_class_model(make_documents_df(spark, []), classes=9, endings=2)
    row = score_texts(make_documents_df(spark, [(1, "two words")]), model).first()
    assert tuple(row) == pytest.approx((1, 3, 0, 0, 0, -3, 10))
