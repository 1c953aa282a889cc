"""Test the cuckoo filter and exact deduplication against pure-Python reference implementations."""

from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pulsekeep.llm import exact_dedup, frames
from pulsekeep.llm.cuckoo import CuckooFilter, Entry
from pulsekeep.llm.exact_dedup import (
    delete_texts,
    drop_exact_duplicates,
    find_exact_duplicates,
    insert_texts,
)
from pulsekeep.runtime import materialize
from tests.compare import rows_of
from tests.llm.corpora import EDGE_CASE_DOCS, make_documents_df


def make_entry(doc_id, digest=None):
    content = str(doc_id).encode()
    return Entry(digest or sha256(content).digest(), content, doc_id, 1)


@given(st.lists(st.tuples(st.booleans(), st.integers(0, 40)), max_size=200))
def test_filter_matches_reference_after_inserts_and_deletes(operations):
    index = CuckooFilter(buckets=1)
    expected = Counter()
    for is_insert, doc_id in operations:
        entry = make_entry(doc_id)
        if is_insert:
            index.insert(entry)
            expected[entry.content] += 1
        else:
            assert index.delete(entry.digest, entry.content) == bool(
                expected.pop(entry.content, 0)
            )
    assert {stored.content: stored.copies for stored in index} == expected


def test_overflow_doubles_bucket_count_and_preserves_entries():
    index = CuckooFilter(buckets=1)
    entries = [make_entry(doc_id) for doc_id in range(6000)]
    for entry in entries[:3000]:
        index.insert(entry)
    assert index.buckets == 1024
    assert [index.find(entry.digest, entry.content) for entry in entries] == entries[
        :3000
    ] + [None] * 3000


def test_tag_match_is_verified_against_digest_and_content():
    # These digests are crafted to collide on both tag and buckets.
    index = CuckooFilter()
    first = make_entry(1, bytes(32))
    second = make_entry(2, bytes(31) + b"\x01")
    index.insert(first)
    assert index.find(second.digest, second.content) is None and not index.delete(
        second.digest, second.content
    )
    assert list(index) == [first]
    with pytest.raises(ValueError, match="different contents"):
        index.insert(make_entry(3, first.digest))


@pytest.mark.usefixtures("as_if_large")
def test_finds_and_drops_exact_duplicates_in_edge_case_texts(awkward):
    rows = [(row[0], (row[1] or "").encode().lower()) for row in EDGE_CASE_DOCS]
    group_sizes = Counter(content for _, content in rows)
    keep_ids = {
        text: max(
            (i for i, content in rows if content == text and i is not None),
            default=None,
        )
        for text in group_sizes
    }
    expected = [
        (
            i,
            keep_ids[text],
            group_sizes[text],
            i == keep_ids[text],
            sha256(text).hexdigest(),
        )
        for i, text in rows
    ]
    assert Counter(rows_of(find_exact_duplicates(awkward))) == Counter(expected)

    deduped_df = drop_exact_duplicates(awkward.union(awkward))
    assert deduped_df.columns == awkward.columns
    deduped_rows = [
        ((row.text or "").encode().lower(), row.doc_id) for row in deduped_df.collect()
    ]
    assert Counter(deduped_rows) == Counter(keep_ids.items())


def test_duplicates_are_pre_aggregated_within_each_partition(spark, monkeypatch):
    monkeypatch.setattr(frames, "SLICE_BYTES", 200)
    docs_df = make_documents_df(
        spark, [(n, f"text {n}" if n % 3 else "Copied") for n in range(900)]
    ).coalesce(2)
    entries = exact_dedup._entries(docs_df).collect()
    assert len(entries) == 602 and [
        row.copies for row in entries if row.content == b"copied"
    ] == [150, 150]


def test_index_retains_texts_until_deleted(spark):
    index_df = materialize(
        insert_texts(
            make_documents_df(spark, [(7, "Old"), (8, "withdrawn"), (9, "withdrawn")])
        )
    )
    index_df = materialize(
        insert_texts(make_documents_df(spark, [(3, "OLD")]), index_df)
    )
    index_df = materialize(
        delete_texts(
            make_documents_df(spark, [(0, "Withdrawn"), (0, "never seen")]), index_df
        )
    )
    result_df = find_exact_duplicates(
        make_documents_df(spark, [(1, "old"), (2, "withdrawn")]), index_df
    )
    assert sorted(rows_of(result_df.drop("text_sha256"))) == [
        (1, 7, 3, False),
        (2, 2, 1, True),
    ]
