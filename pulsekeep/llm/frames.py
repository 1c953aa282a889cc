"""DataFrame helpers shared by several operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulsekeep.llm.arrays import chunk_by_size
from pulsekeep.operators.busy_keys import min_slice_rows
from pulsekeep.runtime import materialize, shuffle_partitions

# Target bytes of text per batch, to bound task memory. A single text is never split.
SLICE_BYTES = 8 << 20

# Maximum number of buckets (``lane`` values) for row numbering, which bounds the bucket offset table.
MAX_LANES = 16_384
# A bucket with more than this fraction of all rows is considered skewed and is split.
CROWDED_SHARE = 8 / MAX_LANES


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, the :func:`sanitized_text` and ``extra_cols``."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        sanitized_text().alias("text"),
        *extra_cols,
    )


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string such as ``"word string, count long"`` to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``SLICE_BYTES`` of ``text``."""
    for batch in batches:
        for row_slice in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            yield batch[row_slice]


def map_texts(
    texts: DataFrame, batch_fn: Callable[[pa.RecordBatch], Sequence], ddl: str
) -> DataFrame:
    """Apply ``batch_fn`` to batches of :func:`select_texts` output. It must return one array per column in ``ddl``."""
    schema = arrow_schema(ddl)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            yield pa.record_batch(list(batch_fn(batch)), schema=schema)

    return texts.mapInArrow(process_batches, ddl)


def wrap_rows(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct and add ``temp_cols`` alongside it, avoiding name collisions."""
    return df.select(
        struct("*").alias("row"),
        *[value.alias(name) for name, value in temp_cols.items()],
    )


def unwrap_rows(df: DataFrame, **new_cols: Column) -> DataFrame:
    """Flatten the struct from :func:`wrap_rows` and add ``new_cols``, replacing columns of the same name."""
    retained_names = [
        name for name in df.schema["row"].dataType.names if name.lower() not in new_cols
    ]
    return df.select(
        *[col("row").getField(name).alias(name) for name in retained_names],
        *[value.alias(name) for name, value in new_cols.items()],
    )


def row_key() -> Column:
    """Build a key from the id and a hash of the text, to distinguish documents with duplicate or null ids."""
    text = coalesce(col("text").cast("string"), lit(""))
    return concat_ws(":", col("doc_id").cast("long"), xxhash64(text)).alias("row_key")


def select_by_row_key(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each :func:`row_key` in ``selected_keys``."""
    # Duplicates are dropped map-side before the shuffle, and the join then reuses that shuffle.
    deduplicated = wrap_rows(docs, row_key=row_key()).dropDuplicates(["row_key"])
    return unwrap_rows(
        deduplicated.join(selected_keys.select("row_key"), "row_key", "left_semi")
    )


def row_salt() -> Column:
    """Return a salt for skewed keys that hashes the ``id`` and, in case ids are duplicated, the partition id."""
    return xxhash64("id", spark_partition_id())


def deterministic_uniform(*inputs: Column | str) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on the inputs."""
    return shiftrightunsigned(xxhash64(*inputs), 11) / float(1 << 53)


def with_row_number(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a consecutive, zero-based ``number``, ordered by the bucket column ``lane`` and then by ``order_by``.

    Buckets are sorted in parallel, and skewed ones are split without affecting the numbering. The caller
    must limit the bucket count to a small multiple of ``MAX_LANES``. The input is read more than once and
    must be deterministic; rows that tie must be interchangeable.
    """
    partitioned, sizes = _split_skewed_buckets(df, order_by)
    running_window = Window.orderBy("lane", "_part").rowsBetween(
        Window.unboundedPreceding, 0
    )
    offsets = sizes.select(
        "lane",
        "_part",
        (F.sum("count").over(running_window) - col("count")).alias("_start"),
    )
    ranked = partitioned.withColumn(
        "_rank",
        F.row_number().over(Window.partitionBy("lane", "_part").orderBy(*order_by)),
    )
    row_number = col("_start") + col("_rank") - 1
    return ranked.join(broadcast(offsets), ["lane", "_part"]).select(
        *df.columns, row_number.alias("number")
    )


def row_hash(df: DataFrame) -> Column:
    """Hash the hashable fields of the :func:`wrap_rows` struct, as a deterministic tiebreaker for duplicate ids."""
    unhashable = ("map<", "variant")
    fields = [
        f
        for f in df.schema["row"].dataType
        if not any(t in f.dataType.simpleString() for t in unhashable)
    ]
    return xxhash64(*[col("row").getField(field.name) for field in fields])


def _split_skewed_buckets(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Range-partition skewed buckets. Return the rows with a ``_part`` column, and the ``count`` of each part.

    Parts follow the sort order. There is at most one per bucket plus one per shuffle partition.
    """
    unsplit = df.withColumn("_part", lit(0))
    sizes = materialize(unsplit.groupBy("lane", "_part").count())
    total_rows, max_bucket_rows = (
        value or 0 for value in sizes.agg(F.sum("count"), F.max("count")).first()
    )
    skew_threshold = max(total_rows * CROWDED_SHARE, min_slice_rows(df.sparkSession))
    if max_bucket_rows <= skew_threshold:
        return unsplit, sizes

    skewed_buckets = broadcast(
        sizes.where(col("count") > skew_threshold).select("lane")
    )
    # Including the source partition id lets range boundaries fall between tied rows.
    skewed_rows = df.join(skewed_buckets, "lane", "semi").withColumn(
        "_origin", spark_partition_id()
    )
    repartitioned = skewed_rows.repartitionByRange(
        shuffle_partitions(df.sparkSession), "lane", *order_by, "_origin"
    )
    # Each job would sample different range boundaries, so materialize one partitioning.
    split_rows = materialize(
        repartitioned.select(*df.columns, spark_partition_id().alias("_part"))
    )
    return (
        unsplit.join(skewed_buckets, "lane", "anti").unionByName(split_rows),
        sizes.where(col("count") <= skew_threshold).unionByName(
            split_rows.groupBy("lane", "_part").count()
        ),
    )
