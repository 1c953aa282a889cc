"""Pure-Python reference implementation of payload validation, used to verify the Spark expressions."""

import json
import math
import re
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pulsekeep.functions.fields import Count, Field, Flag, Percent, Text
from pulsekeep.schemas import PayloadKind

ISO_TIMESTAMP_PATTERN = re.compile(
    r"(\d{4})-(\d\d)-(\d\d)(?:[T ](\d\d):(\d\d)(?::(\d\d)(?:\.(\d+))?)?(?:Z|([+-])([01]\d|2[0-3]):?([0-5]\d))?)?",
    re.ASCII | re.IGNORECASE,
)


class RuleViolation(Exception):
    """Raised when a value fails validation. The message is the name of the violated rule."""


def validate_payload(body: str | None, kind: PayloadKind) -> tuple:
    """Return (outcome, error text, coerced values). The values are None unless the payload is accepted."""
    try:
        payload = json.loads(
            body, parse_float=Decimal, parse_int=Decimal, parse_constant=int
        )
    except (TypeError, ValueError):
        payload = None
    if not isinstance(payload, dict):
        return "malformed", "body:malformed", None
    values, errors = [], []
    for field in kind.fields:
        try:
            values.append(coerce_field_value(field, payload.get(field.name)))
        except RuleViolation as violation:
            errors.append(f"{field.name}:{violation}")
    model_errors = [
        error for error in errors if not error.endswith(("too_long", "overflow"))
    ]
    if errors:
        return (
            "invalid" if model_errors else "unfit",
            ",".join(model_errors or errors),
            None,
        )
    return "accepted", "", tuple(values)


def coerce_field_value(field: Field, value: object) -> object:
    require(value is not None, "missing")
    if isinstance(field, Text):
        require(isinstance(value, str), "type")
        require(len(value) <= field.max_length, "too_long")
        return value
    if isinstance(field, Percent):
        percent = number(value, r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
        require(0 <= percent <= 100, "range")
        return percent.quantize(Decimal("0.01"), ROUND_HALF_UP)
    if isinstance(field, Count):
        count = number(value, r"[+-]?\d+(\.0+)?")
        require(count == count.to_integral_value(), "type")
        require(count >= 0, "range")
        require(count < 2**31, "overflow")
        return int(count)
    if isinstance(field, Flag):
        normalized = value.lower() if isinstance(value, str) else value
        is_true = normalized in (1, "1", "t", "true", "y", "yes", "on")
        require(
            is_true or normalized in (0, "0", "f", "false", "n", "no", "off"), "type"
        )
        return is_true
    try:
        return parse_utc_timestamp(value)
    except (ValueError, OverflowError):
        raise RuleViolation("type") from None


def number(value: object, string_pattern: str) -> Decimal:
    if isinstance(value, str):
        require(re.fullmatch(string_pattern, value.strip(), re.ASCII), "type")
    else:
        require(isinstance(value, (bool, Decimal)), "type")
    return Decimal(value)


def parse_utc_timestamp(value: object) -> datetime:
    if isinstance(value, str) and (iso_match := ISO_TIMESTAMP_PATTERN.fullmatch(value)):
        *datetime_parts, fraction, sign, offset_hours, offset_minutes = (
            iso_match.groups("0")
        )
        local_time = datetime(
            *map(int, datetime_parts), int(fraction.ljust(6, "0")[:6])
        )
        return local_time - timedelta(
            hours=int(offset_hours), minutes=int(offset_minutes)
        ) * (-1 if sign == "-" else 1)
    is_numeric_string = isinstance(value, str) and re.fullmatch(
        r"[+-]?\d+(\.\d+)?", value, re.ASCII
    )
    require(is_numeric_string or isinstance(value, Decimal), "type")
    epoch = Fraction(value)
    return datetime(1970, 1, 1) + timedelta(
        microseconds=math.floor(epoch * (1000 if abs(epoch) > 2e10 else 10**6))
    )


def require(condition: object, rule: str) -> None:
    if not condition:
        raise RuleViolation(rule)
