"""Near-duplicate detection: cluster texts into connected components by the Hamming distance of their SimHashes.

See Charikar, "Similarity estimation techniques from rounding algorithms", STOC 2002.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from pulsekeep.llm.arrays import (
    sizes_to_offsets,
    expand_counts,
    list_lengths,
    get_string_buffers,
)
from pulsekeep.llm.frames import (
    select_by_row_key,
    map_texts,
    row_key,
    row_salt,
    select_texts,
)
from pulsekeep.llm.hamming import find_hamming_edges
from pulsekeep.llm.words import word_lists
from pulsekeep.operators.busy_keys import lookup_join
from pulsekeep.operators.components import connected_components
from pulsekeep.runtime import materialize

HASH_SEED = 42


def find_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Every pair of fingerprints within Hamming distance ``max_distance`` is connected, with no false
    negatives. The component id is the smallest ``doc_id`` in the connected component.

    Null and empty texts have fingerprint 0 and are matched normally. Long texts are not truncated.
    Duplicate rows are preserved. Rows with a null id are matched normally, but a component id is null
    only if all its ids are null. Empty input returns no rows. Other columns are ignored.
    """
    members = _assign_components(docs, shingle_size, max_distance)
    components = members.groupBy("component").agg(
        F.min("id").alias("first_id"), count("*").alias("size")
    )
    joined = lookup_join(
        members,
        materialize(components.filter(col("size") > 1)),
        ["component"],
        "left",
        row_salt(),
    )
    return joined.select(
        col("id").alias("doc_id"),
        "fingerprint",
        coalesce("first_id", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one full row per :func:`find_near_duplicates` component, choosing the smallest id (nulls last)."""
    canonical_key = F.min(struct(col("id").isNull(), "id", "row_key"))["row_key"]
    return select_by_row_key(
        docs,
        _assign_components(docs, shingle_size, max_distance)
        .groupBy("component")
        .agg(canonical_key.alias("row_key")),
    )


def simhash(texts: pa.Array, shingle_size: int) -> np.ndarray:
    """Compute each text's signed 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    A shingle is a space-joined word n-gram of the ASCII-lowercased text. Every occurrence is counted,
    and a text with fewer than ``shingle_size`` words forms a single shingle.
    """
    words = word_lists(pc.ascii_lower(texts))
    lengths = list_lengths(words)
    shingle_counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    text_idx, shingle_idx = expand_counts(shingle_counts)

    # Append a space to every word so that each shingle is a contiguous slice of one buffer.
    data, offsets = get_string_buffers(
        pc.binary_join_element_wise(words.flatten(), "", " ")
    )
    first_word = sizes_to_offsets(lengths)[text_idx] + shingle_idx
    starts = offsets[first_word]
    stops = offsets[first_word + np.minimum(lengths, shingle_size)[text_idx]] - 1
    buffer = data.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = (
        digest(buffer[start:stop], HASH_SEED)
        for start, stop in zip(starts.data, stops.data)
    )
    hash_bytes = np.fromiter(hashes, "<u8", len(starts)).view(np.uint8).reshape(-1, 8)

    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bin_offsets = text_idx * 256
    byte_counts = (
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        for byte in hash_bytes.T
    )
    bit_counts = np.hstack([counts @ byte_to_bits for counts in byte_counts])
    return np.packbits(
        2 * bit_counts > shingle_counts[:, None], bitorder="little"
    ).view("<i8")


def _assign_components(
    docs: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    """Return each row's ``id``, ``row_key``, ``fingerprint`` and ``component`` (a representative fingerprint)."""
    if shingle_size < 1:
        raise ValueError("a shingle must have at least one word")

    def compute_fingerprints(batch: pa.RecordBatch) -> list:
        return [batch["doc_id"], batch["row_key"], simhash(batch["text"], shingle_size)]

    fingerprints = materialize(
        map_texts(
            select_texts(docs, row_key()),
            compute_fingerprints,
            "id long, row_key string, fingerprint long",
        )
    )
    labels = connected_components(
        find_hamming_edges(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = lookup_join(fingerprints, labels, ["fingerprint"], "left", row_salt())
    return materialize(
        members.withColumn("component", coalesce("component", "fingerprint"))
    )
