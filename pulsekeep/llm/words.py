"""Batch tokenisation. Words are dictionary-encoded, so string operations run once per distinct word in a batch."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pulsekeep.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    list_lengths,
    get_string_buffers,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches everything except letters and the combining marks that follow a letter.
NON_LETTER_PATTERN = r"^[^\pL]+|[^\pL\pM][^\pL]*"

SUFFIX_BYTES = 3
# Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class EncodedWords(NamedTuple):
    """Dictionary-encoded texts. Text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``, as indices into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each entry in ``codes`` belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per text, given one value for each entry in ``codes``."""
        sums = np.zeros(len(self.bounds) - 1)
        has_words = self.lengths > 0
        sums[has_words] = np.add.reduceat(
            values, self.bounds[:-1][has_words], dtype=np.float64
        )
        return sums

    def tally(self, group_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count word occurrences per group, given each text's group id. Return group ids, word codes and counts."""
        vocab_size = max(len(self.distinct), 1)
        pair_keys = (
            np.repeat(group_ids.astype(np.int64) * vocab_size, self.lengths)
            + self.codes
        )
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        return *np.divmod(pair_keys, vocab_size), counts


def word_lists(texts: pa.Array) -> pa.Array:
    """Split each text into a list of words, or null if it has none."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def split_words(texts: pa.Array) -> EncodedWords:
    """Tokenise texts on ASCII whitespace, preserving case and punctuation."""
    token_lists = word_lists(texts)
    encoded = token_lists.flatten().dictionary_encode()
    offsets = sizes_to_offsets(list_lengths(token_lists))
    # Splitting allocates several times the input size. Release it, because NumPy cannot reuse Arrow's pooled memory.
    del token_lists
    pa.default_memory_pool().release_unused()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_alphabetic_words(texts: pa.Array) -> EncodedWords:
    """Tokenise texts into lowercase alphabetic words, treating digits and punctuation as separators."""
    raw_tokens = split_words(texts)
    subtokens = split_words(
        pc.replace_substring_regex(
            pc.utf8_lower(raw_tokens.distinct), NON_LETTER_PATTERN, " "
        )
    )
    encoded = to_list_array(subtokens.codes, subtokens.lengths).take(raw_tokens.codes)
    return EncodedWords(
        subtokens.distinct,
        encoded.flatten().to_numpy(),
        sizes_to_offsets(list_lengths(encoded))[raw_tokens.bounds],
    )


def suffix_buckets(words: pa.Array, num_buckets: int) -> np.ndarray:
    """Hash the last ``SUFFIX_BYTES`` bytes of each word to a bucket in ``[0, num_buckets)``."""
    data, offsets = get_string_buffers(words)
    suffixes = np.zeros(len(words), np.uint64)
    for i in range(1, SUFFIX_BYTES + 1):
        has_byte = np.diff(offsets) >= i
        suffixes[has_byte] = (
            suffixes[has_byte] << np.uint64(8) | data[offsets[1:][has_byte] - i]
        )
    return (suffixes * HASH_MULTIPLIER >> np.uint64(32)).astype(np.int64) % num_buckets
