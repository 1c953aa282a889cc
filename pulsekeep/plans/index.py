"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pulsekeep.plans import (
    archive,
    catalog,
    health,
    incidents,
    ingest,
    ingest_quality,
    models,
    monitoring,
    storage,
    streams,
    summaries,
)

_MODULES = (
    storage,
    ingest,
    ingest_quality,
    archive,
    catalog,
    health,
    summaries,
    monitoring,
    incidents,
    streams,
    models,
)

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: plan
    for module in _MODULES
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
