"""The five payload field types, with their accepted formats, valid ranges and table constraints.

Fields are parsed from the tokens produced by :mod:`pulsekeep.functions.json_text`. Numbers remain strings
until validation, so range checks and rounding use the original decimal value without precision loss.

Each type also has a fast path for the common format (``usual``) that nearly all clients send. That format
is strict enough to guarantee the range and table constraints, so parsing it requires only a cast.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    floor,
    format_string,
    length,
    lit,
    octet_length,
    overlay,
    regexp_extract,
    replace,
    struct,
    substring,
    substring_index,
    when,
)

from pulsekeep.functions.json_text import UNESCAPED_CHARACTER
from pulsekeep.functions.sharing import eval_once
from pulsekeep.functions.times import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    from_micros,
    timestamp_literal,
    format_iso_timestamp,
    add_micros,
)

# A payload that fails a model rule is invalid. One that fails only a table rule is valid but cannot be stored.
MODEL_RULES = ("missing", "type", "range")
TABLE_RULES = ("too_long", "overflow")

# Accepted string representations of booleans (case-insensitive).
TRUE_STRINGS = ("1", "t", "true", "y", "yes", "on")
FALSE_STRINGS = ("0", "f", "false", "n", "no", "off")

# Epoch values of greater magnitude are interpreted as milliseconds rather than seconds.
MAX_EPOCH_SECONDS = 20_000_000_000

# Formats accepted inside a JSON string. Group 1 captures the value.
_WHITESPACE = r"\p{IsWhite_Space}*+"
_QUOTED_DECIMAL = (
    rf'\A"{_WHITESPACE}([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?){_WHITESPACE}"\z'
)
_QUOTED_INTEGER = rf'\A"{_WHITESPACE}([+-]?\d++)(?:\.0++)?{_WHITESPACE}"\z'
_QUOTED_EPOCH = r'\A"([+-]?\d++(?:\.\d++)?)"\z'
_ISO_TIMESTAMP = (
    r'\A"(\d{4}-\d\d-\d\d(?:[Tt ]\d\d:\d\d(?::\d\d(?:\.\d++)?)?|(?=")))'
    r'(?:[Zz]|[+-](?:[01]\d|2[0-3]):?[0-5]\d)?"\z'
)

_NEGATIVE_NUMBER = r"\A-[0.]*+[1-9]"


@dataclass(frozen=True)
class Field(ABC):
    """Base class for a required payload field."""

    name: str

    @property
    def column(self) -> str:
        """Name of the table column that stores this field."""
        return self.name

    @abstractmethod
    def read(self, token: Column) -> Column:
        """Parse and validate a token, returning a struct of the failed ``rule`` (if any) and the ``stored`` value."""

    @property
    @abstractmethod
    def usual(self) -> str:
        """Regex matching the fast-path format."""

    @abstractmethod
    def read_usual(self, token: Column) -> Column:
        """Parse a token that is empty or in the fast-path format, with the same result as :meth:`read`."""

    def archived(self, parse_result: Column) -> Column:
        """Return the value to archive in the raw zone."""
        return parse_result["stored"]


@dataclass(frozen=True)
class Text(Field):
    """Any JSON string, stored unchanged. The table column is limited to ``max_length`` code points."""

    max_length: int

    def read(self, token: Column) -> Column:
        def validate(text: Column) -> Column:
            return _build_parse_result(
                token,
                text,
                when(length(text) > self.max_length, "too_long"),
                stored=text,
            )

        return eval_once(when(token.startswith('"'), _strip_quotes(token)), validate)

    @property
    def usual(self) -> str:
        return f'"{UNESCAPED_CHARACTER}{{0,{self.max_length}}}+"'

    def read_usual(self, token: Column) -> Column:
        return _build_fast_path_result(token, stored=_strip_quotes(token))


@dataclass(frozen=True)
class Percent(Field):
    """A number from 0 to 100, stored with two decimal places and archived unrounded."""

    def read(self, token: Column) -> Column:
        def validate(numeric_text: Column, value: Column) -> Column:
            # Values just outside the range can round to 0 or 100 as doubles, so check the text at the boundaries.
            out_of_range = (
                when(value == 0, numeric_text.rlike(_NEGATIVE_NUMBER))
                .when(value == 100, numeric_text.rlike(r"\A\+?[0.]*+1[0.]*+[1-9]"))
                .otherwise(~value.between(0, 100))
            )
            # Avoid casting extreme exponents to decimal, which would expand all their zeros.
            rounded = (
                when(value < 0.001, "0")
                .when(value <= 100, numeric_text)
                .try_cast("decimal(5,2)")
            )
            return _build_parse_result(
                token,
                value,
                when(out_of_range, "range"),
                stored=rounded,
                unrounded=value,
            )

        return eval_once(
            when(_is_number(token), token).otherwise(
                _coerce_numeric_text(token, _QUOTED_DECIMAL)
            ),
            lambda numeric_text: eval_once(
                numeric_text.try_cast("double"),
                lambda value: validate(numeric_text, value),
            ),
        )

    @property
    def usual(self) -> str:
        return r"(?:[1-9]\d?+|0)(?:\.\d{1,20}+)?+|100(?:\.0)?+"

    def read_usual(self, token: Column) -> Column:
        return _build_fast_path_result(
            token, stored=token.cast("decimal(5,2)"), unrounded=token.cast("double")
        )

    def archived(self, parse_result: Column) -> Column:
        return parse_result["unrounded"]


@dataclass(frozen=True)
class Count(Field):
    """A non-negative integer, stored as a 32-bit int."""

    def read(self, token: Column) -> Column:
        def validate(value: Column) -> Column:
            int_value = value.try_cast("int")
            return _build_parse_result(
                token,
                value,
                when(value < 0, "range").when(int_value.isNull(), "overflow"),
                stored=int_value,
            )

        numeric_text = when(_is_whole_number(token), token).otherwise(
            _coerce_numeric_text(token, _QUOTED_INTEGER)
        )
        return eval_once(numeric_text.try_cast("double"), validate)

    @property
    def usual(self) -> str:
        return r"[1-9]\d{0,8}+|0"

    def read_usual(self, token: Column) -> Column:
        return _build_fast_path_result(token, stored=token.cast("int"))


@dataclass(frozen=True)
class Flag(Field):
    """A boolean, sent as a JSON boolean, the number 1 or 0, or a recognized string."""

    def read(self, token: Column) -> Column:
        def matches(number: int, strings: tuple[str, ...]) -> Column:
            matches_string = token.rlike(rf'(?i)\A"(?:{"|".join(strings)})"\z')
            return when(
                _is_whole_number(token), token.try_cast("double") == number
            ).otherwise(matches_string)

        bool_value = (
            when(token.isin("true", "false"), token == "true")
            .when(matches(1, TRUE_STRINGS), True)
            .when(matches(0, FALSE_STRINGS), False)
        )
        return eval_once(
            bool_value,
            lambda value: _build_parse_result(token, value, lit(None), stored=value),
        )

    @property
    def usual(self) -> str:
        return "true|false"

    def read_usual(self, token: Column) -> Column:
        return _build_fast_path_result(token, stored=token == "true")


@dataclass(frozen=True)
class Time(Field):
    """An ISO 8601 or epoch timestamp, stored in UTC and archived with its original offset."""

    stored_as: str

    @property
    def column(self) -> str:
        return self.stored_as

    def read(self, token: Column) -> Column:
        def validate(parsed: Column) -> Column:
            local_ts = parsed["local"]
            offset = parsed["offset"]
            utc_ts = _to_utc(local_ts, offset)
            min_ts = timestamp_literal(datetime.min)
            max_ts = timestamp_literal(datetime.max)
            valid_ts = when(
                local_ts.between(min_ts, max_ts) & utc_ts.between(min_ts, max_ts),
                local_ts,
            )
            return _build_parse_result(
                token, valid_ts, lit(None), stored=utc_ts, local=local_ts, offset=offset
            )

        def parse_timestamp(iso_text: Column) -> Column:
            return when(
                iso_text != "", _parse_iso_timestamp(token, iso_text)
            ).otherwise(_parse_epoch_timestamp(token))

        return eval_once(
            eval_once(regexp_extract(token, _ISO_TIMESTAMP, 1), parse_timestamp),
            validate,
        )

    @property
    def usual(self) -> str:
        return r'"[12]\d{3}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?+(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?+"'

    def read_usual(self, token: Column) -> Column:
        has_offset = substring(token, -7, 1).isin("+", "-")
        is_utc = token.endswith('Z"')
        offset = when(is_utc, 0).when(
            has_offset, replace(substring(token, -7, 6), lit(":")).cast("int")
        )
        local_length = octet_length(token) - when(is_utc, 3).when(
            has_offset, 8
        ).otherwise(2)
        local_ts = substring(token, 2, local_length).try_cast("timestamp_ntz")
        return _build_parse_result(
            token,
            local_ts,
            lit(None),
            stored=_to_utc(local_ts, offset),
            local=local_ts,
            offset=offset,
        )

    def archived(self, parse_result: Column) -> Column:
        offset = parse_result["offset"]
        offset_text = overlay(format_string("%+05d", offset), lit(":"), 4, 0)
        return concat(
            format_iso_timestamp(parse_result["local"]),
            when(offset == 0, "Z").when(offset != 0, offset_text).otherwise(""),
        )


def _build_parse_result(
    token: Column, parsed_value: Column, failed_rule: Column, **values: Column
) -> Column:
    """Build the parse result struct. ``parsed_value`` is null when the token cannot be parsed as the field's type."""
    rule = (
        when(parsed_value.isNotNull(), failed_rule)
        .when(token == "", "missing")
        .otherwise("type")
    )
    return struct(
        rule.alias("rule"), *[value.alias(name) for name, value in values.items()]
    )


def _build_fast_path_result(token: Column, **values: Column) -> Column:
    is_present = token != ""
    values_if_present = {
        name: when(is_present, value) for name, value in values.items()
    }
    return _build_parse_result(
        token, when(is_present, True), lit(None), **values_if_present
    )


def _strip_quotes(token: Column) -> Column:
    return substring(token, 2, length(token) - 2)


def _is_number(token: Column) -> Column:
    """Check whether a token is numeric. Only numeric tokens start with a character in the ASCII range ``-`` to ``9``."""
    return (token >= "-") & (token < ":")


def _is_whole_number(token: Column) -> Column:
    """Check whether a token is a number with no fractional part after applying its exponent."""
    is_integer = ~(token.contains(".") | token.contains("e") | token.contains("E"))
    is_zero = ~token.rlike(r"\A-?[0.]*+[1-9]")
    decimal_places = length(regexp_extract(token, r"\.(\d*[1-9])", 1))
    trailing_zeros = length(regexp_extract(token, r"\A-?\d*[1-9](0*)", 1))
    exponent = coalesce(_extract_group(token, r"[eE](.+)").try_cast("double"), lit(0))
    return _is_number(token) & (
        is_integer
        | is_zero
        | (
            exponent
            >= when(decimal_places > 0, decimal_places).otherwise(-trailing_zeros)
        )
    )


def _extract_group(token: Column, pattern: str) -> Column:
    return when(token.rlike(pattern), regexp_extract(token, pattern, 1))


def _coerce_numeric_text(token: Column, quoted_pattern: str) -> Column:
    """Convert a boolean or quoted number token to numeric text."""
    return (
        when(token == "true", "1")
        .when(token == "false", "0")
        .otherwise(_extract_group(token, quoted_pattern))
    )


def _to_utc(local_ts: Column, offset: Column) -> Column:
    offset_minutes = call_function("div", offset, lit(100)) * 60 + offset % 100
    return when(
        offset != 0, add_micros(local_ts, offset_minutes * -MICROS_PER_MINUTE)
    ).otherwise(local_ts)


def _parse_iso_timestamp(token: Column, local_text: Column) -> Column:
    """Parse an ISO 8601 token into a struct of ``local`` time and ``offset`` (a signed HHMM integer, or null if absent)."""
    offset_text = substring_index(substring(token, length(local_text) + 2, 7), '"', 1)
    offset = when(offset_text.isin("Z", "z"), 0).when(
        offset_text != "", replace(offset_text, lit(":")).try_cast("int")
    )
    local_ts = replace(local_text, lit("t"), lit("T")).try_cast("timestamp_ntz")
    return struct(local_ts.alias("local"), offset.alias("offset"))


def _parse_epoch_timestamp(token: Column) -> Column:
    """Parse an epoch value into the same struct as :func:`_parse_iso_timestamp`, floored to microseconds."""

    def to_decimal(numeric_text: Column) -> Column:
        magnitude = F.abs(numeric_text.try_cast("double"))
        underflow_value = when(
            numeric_text.rlike(_NEGATIVE_NUMBER), "-1e-14"
        ).otherwise("0")
        return (
            when(magnitude < 1e-14, underflow_value)
            .when(magnitude < 1e15, numeric_text)
            .try_cast("decimal(30,14)")
        )

    def to_timestamp(epoch: Column) -> Column:
        micros = when(F.abs(epoch) > MAX_EPOCH_SECONDS, epoch * 1000).otherwise(
            epoch * MICROS_PER_SECOND
        )
        return from_micros(floor(micros).cast("bigint"))

    numeric_text = when(_is_number(token), token).otherwise(
        _extract_group(token, _QUOTED_EPOCH)
    )
    return struct(
        eval_once(eval_once(numeric_text, to_decimal), to_timestamp).alias("local"),
        lit(0).alias("offset"),
    )
