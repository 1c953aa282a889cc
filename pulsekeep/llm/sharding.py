"""A reproducible shuffle into shards: a Feistel permutation of global row numbers, in built-in functions only.

See Black and Rogaway, "Ciphers with arbitrary finite domains", CT-RSA 2002.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from pulsekeep.llm.frames import (
    MAX_LANES,
    with_row_number,
    row_hash,
    unwrap_rows,
    wrap_rows,
)

FEISTEL_ROUNDS = 6


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add each row's global ``row_number``, its shuffled ``position``, and the ``shard`` and ``slot`` of that.

    Positions are dealt to the shards in turn, so their row counts are at most one apart and their
    slots are gapless from 0. The rows and the seed decide the result; partitioning does not. Another
    epoch needs no new numbering: apply :func:`permuted` to ``row_number`` with another seed.

    Every row gets a place of its own, also with a null or repeated ``doc_id``, and an id with very many
    rows is shared between tasks. Texts, of any length or null, only order the rows of one id. An empty
    table stays empty. Columns with the added names are replaced.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    doc_id = col("doc_id").cast("long")
    rows = wrap_rows(docs, doc_id=doc_id, lane=pmod(xxhash64(doc_id), lit(MAX_LANES)))
    rows = with_row_number(rows, "doc_id", row_hash(rows))
    position = col("position")
    return unwrap_rows(
        rows.withColumn("position", permute_index(col("number"), docs.count(), seed)),
        row_number=col("number"),
        position=position,
        shard=(position % shards).cast("int"),
        slot=_integer_divide(position, shards),
    )


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 0) -> None:
    """Write the shuffled rows as Parquet folders ``shard=N`` under a path that does not exist yet.

    Many tasks may share a shard. Its files, taken in name order, hold its rows in slot order.
    """
    placed = shuffle_into_shards(docs, shards, seed)
    in_order = placed.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    in_order.write.partitionBy("shard").parquet(path)


def permute_index(number: Column, total: int, seed: int) -> Column:
    """Where the permutation of ``range(total)`` that the seed selects takes a number.

    The cipher permutes the smallest square that holds the range. A result outside the range is
    enciphered again until it falls inside. That walk meets no value twice, so it never needs more
    steps than there are values outside, and only that many numbers walk at all.
    """
    side = math.isqrt(max(total - 1, 0)) + 1
    outside = side * side - total

    def step(value: Column, _: Column) -> Column:
        return when(value < total, value).otherwise(_feistel_encrypt(value, side, seed))

    def walk(value: Column) -> Column:
        return when(value < total, value).otherwise(
            aggregate(array_repeat(value, outside), value, step)
        )

    return transform(array(_feistel_encrypt(number.cast("long"), side, seed)), walk)[0]


def _feistel_encrypt(value: Column, side: int, seed: int) -> Column:
    """A Feistel network on the two digits of a value in base ``side``."""

    def one_round(state: Column, round_number: Column) -> Column:
        left = _integer_divide(state, side)
        right = state % side
        noise = pmod(xxhash64(lit(seed).cast("long"), round_number, right), lit(side))
        return right * side + (left + noise) % side

    return aggregate(sequence(lit(1), lit(FEISTEL_ROUNDS)), value, one_round)


def _integer_divide(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))
