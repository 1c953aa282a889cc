"""Strict parsing of untrusted JSON text.

Typed ``from_json`` cannot distinguish ``12`` from ``"12"``, converts numbers through doubles and ignores
trailing content. Fields are therefore extracted as *tokens*, which preserve type and precision:

* a string is its decoded text enclosed in quotes;
* a number is its exact digits, and a boolean is ``true`` or ``false``;
* an object or array is a string that starts with ``{`` or ``[``;
* a missing or null field is an empty string.

Fields are addressed by dotted paths. A nested path requires its parent object's path to be listed too.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    split,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zip_with,
)

from pulsekeep.functions.sharing import eval_once

# Regex fragments for the JSON grammar (RFC 8259).
UNESCAPED_CHARACTER = r'[^"\\\x00-\x1f]'
_WHITESPACE = r"[ \t\r\n]*+"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

# Matches up to and including the next number outside a string.
_NEXT_NUMBER = rf'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)({_NUMBER})'
# Patterns to match up to and including the next unpaired surrogate escape.
_SURROGATE = r"u[dD][89a-fA-F]\p{XDigit}{2}"
_SURROGATE_PAIR = r"u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
_NEXT_LONE_SURROGATE = (
    rf"\G((?:[^\\]++|\\{_SURROGATE_PAIR}|\\(?!{_SURROGATE}).)*+)\\{_SURROGATE}"
)
# Variants store numbers with an exponent or more than 38 digits as doubles.
_MAYBE_DOUBLE = rf":{_WHITESPACE}-?(?:[\d.]++[eE]|[\d.]{{38}})"

# Longer inputs skip the fast path so that Spark's parser limits, which start at numbers with this
# many digits, apply consistently regardless of whitespace.
_FAST_PATH_MAX_BYTES = 1000


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only exposes this as a session config."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_object(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON object. Null input returns false."""
    matches_fast_path = _fits_fast_path(text) & text.rlike(
        rf"\A\{{{_members_pattern({}, '', [])}\}}\z"
    )
    return when(matches_fast_path, True).otherwise(
        _parse_single_object(text).isNotNull()
    )


def parse_object_members(text: Column) -> Column:
    """Parse top-level fields into a map of variants, or null if ``text`` is not exactly one JSON object."""
    return _parse_single_object(text).try_cast("map<string,variant>")


def unwrapped(text: Column) -> Column:
    """Unwrap a payload that was double-encoded as a JSON string or sent as a single-element array.

    Any other input is returned unchanged.
    """
    array_content = regexp_extract(
        text,
        rf"(?s)\A{_WHITESPACE}\[{_WHITESPACE}(.*[^ \t\r\n]){_WHITESPACE}\]{_WHITESPACE}\z",
        1,
    )
    single_element = eval_once(
        array_content,
        lambda element: when(_parse_single_value(element, ".").isNotNull(), element),
    )
    return coalesce(_parse_single_value(text, '"').cast("string"), single_element, text)


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, object or array."""
    # Check containers first: inferring their schema is expensive and fails on some field names.
    scalar_type = schema_of_variant(value)
    return (
        when(value.try_cast("map<string,variant>").isNotNull(), "object")
        .when(value.try_cast("array<variant>").isNotNull(), "array")
        .when(scalar_type == "STRING", "string")
        .when(scalar_type == "BOOLEAN", "boolean")
        .when(scalar_type != "VOID", "number")
        .otherwise("null")
    )


def parse_tokens(text: Column, paths: Sequence[str]) -> Column:
    """Return an array of the tokens at ``paths``, or null if ``text`` is not exactly one JSON object."""

    def extract_values(document: Column, data_type: str) -> Column:
        return array(
            *[try_variant_get(document, f"$.{path}", data_type) for path in paths]
        )

    def build_token(value: Column, string_value: Column) -> Column:
        quote = when(json_type(value) == "string", '"')
        return concat_ws("", quote, string_value, quote)

    def extract_tokens(document: Column) -> Column:
        quoted_document = _parse(regexp_replace(text, _NEXT_NUMBER, '$1"$2"'))
        lossless_document = when(text.rlike(_MAYBE_DOUBLE), quoted_document).otherwise(
            document
        )
        string_values = eval_once(
            lossless_document, lambda source: extract_values(source, "string")
        )
        return when(
            document.isNotNull(),
            zip_with(extract_values(document, "variant"), string_values, build_token),
        )

    return eval_once(_parse_single_object(text), extract_tokens)


def match_tokens(text: Column, field_patterns: Mapping[str, str | None]) -> Column:
    """Extract tokens with a regex as a fast path for :func:`parse_tokens`. Returns null if there is no match.

    ``field_patterns`` maps each path to a pattern for well-formed JSON, or to None for an object. The
    input matches if the fields present match their patterns, in any order, and all other fields
    are scalars without escapes. A single regex handles both validation and extraction.
    """
    group_paths: list[str] = []
    pattern = rf"(?s)\A(?:\{{{_members_pattern(field_patterns, '', group_paths)}(\}}){_WHITESPACE}\z|.*)"
    # Emit the tokens, which never contain tabs, then the closing brace, which is only captured on a match.
    group_indices = [group_paths.index(path) + 1 for path in field_patterns] + [
        len(group_paths) + 1
    ]
    joined = when(
        _fits_fast_path(text),
        regexp_replace(
            text, pattern, "\t".join(f"${index}" for index in group_indices)
        ),
    )
    return eval_once(
        joined, lambda captures: when(captures.endswith("}"), split(captures, "\t"))
    )


def _members_pattern(
    field_patterns: Mapping[str, str | None], parent: str, group_paths: list[str]
) -> str:
    """Build a regex for the members of the object at ``parent``, appending each capture group's path to ``group_paths``."""
    members = {}
    for path, field_pattern in field_patterns.items():
        field_parent, _, name = path.rpartition(".")
        if field_parent == parent:
            group_paths.append(path)
            if field_pattern is not None:
                members[name] = f"({field_pattern})"
            else:
                # Match an object only as the last member, so a duplicate key cannot leave stale captures.
                members[name] = (
                    rf"(\{{){_members_pattern(field_patterns, path, group_paths)}\}}(?={_WHITESPACE}\}})"
                )
    members[f'(?!(?:{"|".join(members)})"){UNESCAPED_CHARACTER}*+'] = (
        f'(?:"{UNESCAPED_CHARACTER}*+"|{_NUMBER}|true|false|null)'
    )
    member = "|".join(f'{name}": ?+{value}' for name, value in members.items())
    return (
        rf'{_WHITESPACE}(?:"(?:{member})(?:,{_WHITESPACE}(?=")|{_WHITESPACE}(?=\}})))*+'
    )


def _fits_fast_path(text: Column) -> Column:
    return octet_length(text) <= _FAST_PATH_MAX_BYTES


def _parse_single_object(text: Column) -> Column:
    return _parse_single_value(text, r"\{")


def _parse_single_value(text: Column, start_pattern: str) -> Column:
    """Parse ``text`` as a variant, or null if it is not exactly one JSON value starting with ``start_pattern``.

    Spark's parser stops after the first value. To detect trailing content, the input is wrapped in an
    array with its hash as a sentinel, and the second parsed element must equal that sentinel.
    """
    sentinel = xxhash64(text)
    parsed_array = _parse(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )

    def extract_verified_value(pair: Column) -> Column:
        return when(
            try_variant_get(pair, "$[1]", "bigint") == sentinel,
            try_variant_get(pair, "$[0]", "variant"),
        )

    return eval_once(
        when(text.rlike(rf"\A{_WHITESPACE}{start_pattern}"), parsed_array),
        extract_verified_value,
    )


def _parse(text: Column) -> Column:
    """Parse to a variant, or null. Unpaired surrogates become U+FFFD; in field names they would corrupt the variant."""

    def replace_lone_surrogates(source: Column) -> Column:
        replaced = regexp_replace(source, _NEXT_LONE_SURROGATE, r"$1\\ufffd")
        return when(
            source.contains(r"\ud") | source.contains(r"\uD"), replaced
        ).otherwise(source)

    return try_parse_json(eval_once(text, replace_lone_surrogates))
