"""Test token IDs against the reference tokenizer, packing plans against brute force, and the packing round trip."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pulsekeep.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_pieces,
    plan_sequences,
)
from pulsekeep.llm.plans import PACKING_TOKENIZER
from pulsekeep.llm.tokens import LATIN1_LETTERS, Encoder, tokenizer_file
from pulsekeep.runtime import materialize
from tests.builders import make_df
from tests.compare import rows_of
from tests.llm.corpora import EDGE_CASE_DOCS

TEXT_FRAGMENTS = [
    *"aZéÄßİΣ7.,'<|!🚢 \n\x0b\x00\x1c\x85 ́क़ ",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, "byte_bpe_50k.json"])
def assert_same_ids(request):
    path = tokenizer_file(request.param)
    encoder = Encoder(path)
    tokenizer = Tokenizer.from_file(str(path))

    def compare(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected

    return compare


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_token_ids_match_reference_tokenizer(assert_same_ids, texts):
    assert_same_ids(texts)


def test_latin1_letters_split_from_punctuation(assert_same_ids):
    assert_same_ids(
        [
            f"{letter}{suffix} x{letter}{suffix}"
            for letter in LATIN1_LETTERS
            for suffix in ("", "'", "_", ".<|")
        ]
    )


@given(st.lists(st.integers(1, 20), max_size=25))
def test_each_sequence_minimizes_slack_over_remaining_pieces(lengths):
    remaining = Counter(lengths)
    for pieces, repeats in plan_sequences(remaining, 20):
        for _ in range(repeats):
            subset_sums = {0}
            for length in remaining.elements():
                subset_sums |= {
                    total + length for total in subset_sums if total + length <= 20
                }
            assert pieces <= remaining and sum(pieces.elements()) == max(subset_sums)
            remaining = remaining - pieces
    assert not remaining


def test_minimum_slack_uses_fewer_sequences_than_first_fit_decreasing():
    assert (
        sum(repeats for _, repeats in plan_sequences(Counter([4, 4, 3, 3, 3, 3]), 10))
        == 2
    )


def test_edge_case_documents_round_trip_through_packing(awkward):
    path = tokenizer_file(PACKING_TOKENIZER)
    capacity = 256
    tokenizer = Tokenizer.from_file(str(path))
    expected = Counter()
    for doc_id, text, *_ in EDGE_CASE_DOCS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, start, *ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        )

    packed_df = materialize(
        pack_pieces(tokenize_and_chunk(awkward, path, capacity), capacity)
    )
    assert packed_df.filter(f"start <> piece * {capacity}").isEmpty()
    sequences = sorted(assemble_sequences(packed_df).collect())
    actual = Counter()
    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    for sequence in sequences:
        ids, ends = np.frombuffer(sequence.ids, "<u4"), np.cumsum(
            [span.length for span in sequence.spans]
        )
        assert [span.offset for span in sequence.spans] == [0, *ends[:-1]] and len(
            ids
        ) == ends[-1] <= capacity
        actual.update(
            (s.doc_id, s.start, *ids[s.offset : s.offset + s.length].tolist())
            for s in sequence.spans
        )
    assert actual == expected


def test_repeated_lengths_pack_without_slack_regardless_of_partitioning(spark):
    rows = [
        (doc_id, 0, [4, 3, 3][doc_id % 3], "extra", "replaced") for doc_id in range(900)
    ]
    pieces_df = make_df(
        spark, rows, "doc_id long, piece int, length long, number string, offset string"
    )
    first, second = (
        sorted(rows_of(pack_pieces(pieces_df.repartition(num_partitions), 10)))
        for num_partitions in (1, 5)
    )
    assert first == second and [row[:4] for row in first] == [row[:4] for row in rows]
    assert sorted(row[4:] for row in first) == [
        (sequence_id, offset) for sequence_id in range(300) for offset in (0, 4, 7)
    ]
    with pytest.raises(ValueError, match="between 1 and 3"):
        pack_pieces(pieces_df, 3)
