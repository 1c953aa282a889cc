"""Column expressions for object keys and sizes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    left,
    length,
    lit,
    md5,
    octet_length,
    replace,
    substring,
    substring_index,
)


def build_dated_key(prefix: str, timestamp: Column, uuid: Column) -> Column:
    """Build an object key of the form ``PREFIX/YYYY/MM/DD/YYYYMMDDTHHMMSSZ-UUID.json``."""
    timestamp_str = timestamp.cast("string")
    date_part = substring(timestamp_str, 1, 10)
    time_part = substring(timestamp_str, 12, 8)
    date_path = replace(date_part, lit("-"), lit("/"))
    compact_timestamp = concat(
        replace(date_part, lit("-")), lit("T"), replace(time_part, lit(":"))
    )
    return concat(
        lit(f"{prefix}/"),
        date_path,
        lit("/"),
        compact_timestamp,
        lit("Z-"),
        uuid,
        lit(".json"),
    )


def name_based_uuid(name: Column) -> Column:
    """Generate a deterministic version 3 UUID from ``name``."""
    hex_digits = md5(name).substr
    version = concat(lit("3"), hex_digits(14, 3))
    variant = concat(lit("8"), hex_digits(18, 3))
    return concat_ws(
        "-", hex_digits(1, 8), hex_digits(9, 4), version, variant, hex_digits(21, 12)
    )


def key_folder(key: Column) -> Column:
    """Return the key prefix before the last slash, or an empty string if there is no slash."""
    return left(key, length(key) - length(substring_index(key, "/", -1)) - 1)


def body_size() -> Column:
    """Return the byte length of ``body`` as ``size_bytes``, or 0 if the body is null."""
    return coalesce(octet_length("body"), lit(0)).cast("bigint").alias("size_bytes")
