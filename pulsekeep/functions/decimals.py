"""Exact arithmetic to two decimal places.

``round(avg(x), 2)`` is not exact in Spark: decimal averages are already rounded to six places,
and integer averages are doubles. Means are therefore computed from sums and counts.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, concat, lit, raise_error, when
from pyspark.sql.types import DataType

DECIMAL_12_2 = "decimal(12,2)"


def widen_for_sum(col_name: str) -> Column:
    """Widen a percentage column so a sum of 10^14 values fits in a decimal still backed by a 64-bit long."""
    return col(col_name).cast("decimal(8,2)")


def exact_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded once to two decimal places, half away from zero, or null if ``count`` is 0.

    ``total`` must have at most two decimal places. Uses integer division on hundredths, which is several
    times faster than decimal division; the magnitude rounds up exactly when twice the remainder reaches ``count``.
    """
    hundredths = (total * 100).cast("bigint")
    divisor = when(count > 0, count)
    mean_hundredths = call_function("div", hundredths, divisor) + call_function(
        "div", hundredths % divisor * 2, divisor
    )
    return (mean_hundredths.cast("decimal(14,0)") * Decimal("0.01")).cast(DECIMAL_12_2)


def checked_downcast(col_name: str, data_type: DataType) -> Column:
    """Cast a column to a narrower type, failing the job on overflow regardless of ANSI mode."""
    value = col(col_name)
    cast_value = value.try_cast(data_type)
    message = concat(
        lit(f"{col_name} does not fit {data_type.simpleString()}: "),
        value.cast("string"),
    )
    return (
        when(cast_value.isNull() & value.isNotNull(), raise_error(message))
        .otherwise(cast_value)
        .alias(col_name)
    )
