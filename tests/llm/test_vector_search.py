"""Test bit-sliced vector search against brute-force dot-product search."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulsekeep.llm import vector_search
from pulsekeep.llm.bit_slices import search_block, build_block
from pulsekeep.llm.vector_search import build_index, quantise, search
from tests.builders import make_df
from tests.compare import rows_of
from tests.llm.corpora import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
MAGNITUDES = [0, 1, 2, 700, 2**27]


def brute_force_knn(vectors, queries, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


@settings(deadline=None, max_examples=60)
@given(
    st.integers(1, 200),
    st.integers(1, 9),
    st.sampled_from(MAGNITUDES),
    st.integers(1, 12),
    st.integers(0),
)
def test_search_block_returns_exact_top_k(num_rows, dimensions, magnitude, k, seed):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(num_rows) - 5
    matrix = rng.integers(-magnitude, magnitude + 1, (num_rows, dimensions))
    vectors = list(zip(ids.tolist(), matrix.tolist()))
    actual = search_block(
        build_block(ids, matrix), ids[:4], matrix[:4], k, skip_own=True
    )
    expected = [
        [query_id, vec_id, score]
        for query_id, _, vec_id, score in brute_force_knn(vectors, vectors[:4], k)
    ]
    assert sorted(actual.tolist()) == sorted(expected)


def test_score_overflow_raises():
    matrix = np.array([[2**40], [-(2**40)]])
    with pytest.raises(OverflowError):
        search_block(
            build_block(np.arange(2), matrix), np.arange(2), matrix, 1, skip_own=True
        )


def test_search_handles_duplicate_vectors_across_blocks_and_query_groups(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_search, "BLOCK_VALUES", 200)
    monkeypatch.setattr(vector_search, "QUERY_GROUP_VALUES", 80)
    matrix = np.random.default_rng(2).integers(-9, 10, (300, 4))
    matrix[::3] = 9
    vectors = list(enumerate(matrix.tolist()))
    vectors_df = make_df(spark, vectors, "vec_id long, vector array<long>").coalesce(2)
    result_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id % 10 = 0"), k=5
    )
    assert sorted(rows_of(result_df)) == brute_force_knn(vectors, vectors[::10], 5)


def test_search_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [0.75, -0.1]),
        (1, [0.75, -0.1]),
        (2, [0.5]),
        (3, []),
        (4, [-1.0, 2.0, 3.0]),
        (5, [1.0] * 5000),
    ]
    invalid_rows = [
        (None, [1.0]),
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [math.inf]),
    ]
    vectors_df = quantise(
        with_conflicting_columns(
            make_df(spark, valid_rows + invalid_rows, VECTOR_SCHEMA)
        ).coalesce(3),
        scale=4,
    )
    quantised = [
        (vec_id, [math.floor(4 * x) for x in embedding])
        for vec_id, embedding in valid_rows
    ]
    index = build_index(vectors_df)
    assert sorted(rows_of(search(index, vectors_df))) == brute_force_knn(
        quantised, quantised[1:], 10
    )
    assert rows_of(
        search(index, vectors_df.filter("vec_id = 4"), k=1, skip_own=False)
    ) == [(4, 1, 4, 224)]
    assert search(index, vectors_df.limit(0)).count() == 0
