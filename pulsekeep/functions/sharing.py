"""Helpers that prevent Spark from evaluating an expensive expression more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it.

    This also keeps ``func`` out of the whole-stage codegen method. The payload validation rules would
    make that method too large for the JVM to JIT-compile, and therefore several times slower.
    """
    return transform(array(value), lambda x: func(x))[0]


def optimizer_barrier(value: Column) -> Column:
    """Return ``value`` as a top-level column that the optimizer cannot inline.

    To push down a predicate or trace a join key to a scan, Spark inlines a column's definition at
    every reference. That would parse a body repeatedly, and the expression grows exponentially along
    a chain of derived columns. Inlining stops at the output of a generator.
    """
    return explode(array(value))
