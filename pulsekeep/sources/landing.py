"""Landing folders that store requests as JSON Lines with ``seq``, ``ingested_at`` and ``body`` fields.

The body is encoded as a JSON string, so a malformed body cannot corrupt the file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    lit,
    monotonically_increasing_id,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from pulsekeep.schemas import PAYLOAD_SCHEMA

CORRUPT_LINE_PREFIX = "damaged landing line: "
BATCH_BYTES = 64 << 30

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_LINE_SCHEMA = StructType(
    PAYLOAD_SCHEMA.fields + [StructField("_damage", StringType())]
)


def write_payloads(payloads_df: DataFrame, path: str) -> None:
    """Append requests to a landing folder."""
    payloads_df.select(*PAYLOAD_SCHEMA.names).write.mode("append").option(
        "timestampNTZFormat", _TIME_FORMAT
    ).json(path)


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Read requests recursively from a landing folder.

    A corrupt line is preserved as a request with null ``seq`` and ``ingested_at``, whose body is
    :data:`CORRUPT_LINE_PREFIX` followed by the line. Ingestion then quarantines it.
    """
    return _parse_records(spark.read.text(path, recursiveFileLookup=True))


def stream_payloads(
    spark: SparkSession, path: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Streaming version of :func:`read_payloads`. ``batch_bytes`` limits the micro-batch size; None means no limit.

    Files are processed oldest first, which may not match ``seq`` order.
    """
    options = {} if batch_bytes is None else {"maxBytesPerTrigger": batch_bytes}
    return _parse_records(
        spark.readStream.options(**options).text(path, recursiveFileLookup=True)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-blank line as ``body``, with a ``place`` sort key that orders by file path and then by line."""
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("line"),
    )
    lines_df = spark.read.text(path, recursiveFileLookup=True).filter(
        trim("value") != ""
    )
    return lines_df.select(sort_key.alias("place"), col("value").alias("body"))


def _parse_records(lines_df: DataFrame) -> DataFrame:
    record = col("record")
    is_valid = (
        record["_damage"].isNull()
        & record["seq"].isNotNull()
        & record["ingested_at"].isNotNull()
    )
    return (
        lines_df.filter(trim("value") != "")
        .withColumn(
            "record",
            from_json("value", _LINE_SCHEMA, {"columnNameOfCorruptRecord": "_damage"}),
        )
        .select(
            when(is_valid, record["seq"]).alias("seq"),
            when(is_valid, record["ingested_at"]).alias("ingested_at"),
            when(is_valid, record["body"])
            .otherwise(concat(lit(CORRUPT_LINE_PREFIX), "value"))
            .alias("body"),
        )
    )
