"""Arithmetic and formatting for ``timestamp_ntz`` columns in UTC.

``date_trunc``, ``date_format`` and ``unix_micros`` convert these values through the session time
zone, which shifts any that fall in a daylight-saving gap. The expressions here avoid that conversion.
"""

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, pmod, replace, rpad, when

EPOCH = datetime(1970, 1, 1)

# Durations in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def as_utc(moment: date | datetime) -> datetime:
    """Convert to a naive UTC datetime. Dates map to midnight, and naive datetimes are assumed to be UTC."""
    if not isinstance(moment, datetime):
        return datetime.combine(moment, time())
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return as_utc(datetime.now(timezone.utc))


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(moment: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{as_utc(moment).isoformat()}'")


def date_literals(dates: Iterable[date]) -> list[Column]:
    """Build sorted date literals. ``lit`` cannot handle dates before the year 1000, which unset clocks produce."""
    return [expr(f"DATE '{day.isoformat()}'") for day in sorted(dates)]


def _microsecond() -> Column:
    return expr("INTERVAL '0.000001' SECOND")


def add_micros(moment: Column, micros: Column | int) -> Column:
    """Add ``micros`` microseconds to a timestamp."""
    return moment + _microsecond() * micros


def to_micros(moment: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return call_function("div", moment - timestamp_literal(EPOCH), _microsecond())


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return add_micros(timestamp_literal(EPOCH), micros)


def floor_to(micros: Column, step: int) -> Column:
    """Round ``micros`` down to a multiple of ``step``, including negative (pre-epoch) values."""
    return micros - pmod(micros, lit(step))


def day_start(moment: Column) -> Column:
    """Truncate a timestamp to the start of its UTC day."""
    return moment.cast("date").cast("timestamp_ntz")


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return from_micros(floor_to(to_micros(moment), MICROS_PER_HOUR))


def format_iso_timestamp(moment: Column) -> Column:
    """Format as ``YYYY-MM-DDTHH:MM:SS``, adding six-digit fractional seconds if they are nonzero."""
    text = replace(moment.cast("string"), lit(" "), lit("T"))
    return rpad(text, when(text.contains("."), 26).otherwise(19), lit("0"))
