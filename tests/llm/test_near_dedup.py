"""Test SimHash fingerprints and their connected components against a brute-force Python reference."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from pulsekeep.llm.hamming import find_hamming_edges
from pulsekeep.llm.near_dedup import drop_near_duplicates, find_near_duplicates, simhash
from tests.builders import make_df
from tests.compare import rows_of
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text, shingle_size=4):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


@settings(deadline=None)
@given(
    st.lists(st.text("aBÄä🚢\x00\x1c  \t\n\x0b", max_size=30), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_simhash_matches_reference(texts, shingle_size):
    assert simhash(pa.array(texts), shingle_size).tolist() == [
        reference_simhash(text, shingle_size) for text in texts
    ]


@pytest.mark.parametrize("distance, block_size", [(1, 768), (4, 8), (5, 768)])
def test_hamming_edges_produce_same_components_as_brute_force(
    spark, distance, block_size
):
    rng, fingerprints = random.Random(distance), []

    def flip_bits(bits, positions):
        return to_signed_int64(bits ^ sum(1 << position for position in positions))

    for bits in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]:
        fingerprints += [
            to_signed_int64(bits),
            flip_bits(
                bits, rng.sample(range(64), distance + rng.choice([-1, 0, 0, 1]))
            ),
        ]
    # Add skew: a third of all rows share two neighbouring values of one fingerprint segment.
    fingerprints += [
        flip_bits(0x5A5A << 30, [63][: n % 2] + rng.sample(range(10, 32), 4))
        for n in range(300)
    ]
    fingerprints_df = make_df(spark, [(fp,) for fp in fingerprints], "fingerprint long")
    edges = rows_of(find_hamming_edges(fingerprints_df, distance, block_size))
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_large_near_duplicate_cluster_produces_few_edges(spark):
    cluster = [
        (to_signed_int64(1 << a | 1 << b),) for a, b in combinations(range(64), 2)
    ]
    edges = rows_of(
        find_hamming_edges(
            make_df(spark, cluster, "fingerprint long"), 4, block_size=200
        )
    )
    assert (
        len(set(find_connected_components([fp for (fp,) in cluster], edges).values()))
        == 1
    )
    assert len(edges) < 10 * len(cluster)


@pytest.mark.usefixtures("as_if_large")
def test_finds_and_drops_near_duplicates_in_edited_and_edge_case_texts(spark):
    edited_docs = [
        (100 + n, f"{generate_text(99, 1500)} {generate_text(n, 4 * n)}", None, None)
        for n in range(12)
    ]
    rows = [(row[0], reference_simhash(row[1])) for row in EDGE_CASE_DOCS + edited_docs]
    component_by_fp = find_connected_components(
        [fp for _, fp in rows], find_pairs_within_distance([fp for _, fp in rows], 4)
    )
    min_id_by_component = {
        component: min(
            (doc_id for doc_id, fp in rows if fp in component and doc_id is not None),
            default=None,
        )
        for component in component_by_fp.values()
    }
    assert max(map(len, min_id_by_component)) > 3

    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_DOCS + edited_docs)
    ).coalesce(3)
    expected = [
        (doc_id, fp, min_id_by_component[component_by_fp[fp]]) for doc_id, fp in rows
    ]
    assert Counter(rows_of(find_near_duplicates(docs_df))) == Counter(expected)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        min_id_by_component.values()
    )
