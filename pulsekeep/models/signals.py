"""Model input signals derived from metric samples."""

from pyspark.sql import Column
from pyspark.sql.functions import col, log1p, rint

SIGNALS = ("cpu", "memory", "latency", "errors", "traffic")


def signal_values() -> dict[str, Column]:
    """Return each signal scaled by 1000 and rounded to an integer, so that sums do not depend on row order.

    Response time, error rate and traffic are log-transformed, because they vary multiplicatively
    between services and contain outliers.
    """
    log_values = [
        log1p(name) for name in ("response_time_ms", "error_rate", "request_count")
    ]
    values = [
        col("cpu_usage").cast("double"),
        col("memory_usage").cast("double"),
        *log_values,
    ]
    return {
        name: rint(value * 1000).cast("int") for name, value in zip(SIGNALS, values)
    }
