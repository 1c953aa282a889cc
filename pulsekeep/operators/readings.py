"""Parse fields from JSON bodies, using a fast path for the common format and a full parse as fallback."""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from pulsekeep.functions.fields import Field
from pulsekeep.functions.json_text import (
    allow_duplicate_keys,
    match_tokens,
    parse_tokens,
)
from pulsekeep.functions.sharing import optimizer_barrier


def with_parsed_fields(df: DataFrame, fields: Mapping[str, Field | None]) -> DataFrame:
    """Add ``readings``, a struct with the parse result for each field path in ``body``.

    The struct is null unless the body is exactly one JSON object. Members are named after the last segment
    of their path. A path mapped to ``None`` is expected to hold an object; its member flags whether it does.
    """
    allow_duplicate_keys(df.sparkSession)
    matched_tokens, parsed_tokens, parsed_fields = _steps(tuple(fields.items()))
    parsed = (
        df.withColumn("_matched", matched_tokens)
        .withColumn("_parsed", parsed_tokens)
        .withColumn("_readings", parsed_fields)
    )
    return parsed.select(
        *df.columns, optimizer_barrier(col("_readings")).alias("readings")
    )


@cache
def _steps(
    fields: tuple[tuple[str, Field | None], ...],
) -> tuple[Column, Column, Column]:
    """Build the ``_matched``, ``_parsed`` and ``_readings`` expressions, each depending on the earlier columns.

    The expressions are large, so they are cached rather than rebuilt for every micro-batch.
    """
    body = col("body")
    matched_tokens = col("_matched")
    parsed_tokens = col("_parsed")

    def parse_fields(
        tokens: Column, parse: Callable[[Field, Column], Column]
    ) -> Column:
        members = [
            (
                parse(field, tokens[index]) if field else tokens[index].startswith("{")
            ).alias(path.rpartition(".")[2])
            for index, (path, field) in enumerate(fields)
        ]
        return struct(*members)

    fast_path = parse_fields(
        matched_tokens, lambda field, token: field.read_usual(token)
    )
    fallback = parse_fields(parsed_tokens, lambda field, token: field.read(token))
    return (
        match_tokens(body, {path: field and field.usual for path, field in fields}),
        when(matched_tokens.isNull(), parse_tokens(body, [path for path, _ in fields])),
        when(matched_tokens.isNotNull(), fast_path).when(
            parsed_tokens.isNotNull(), fallback
        ),
    )
