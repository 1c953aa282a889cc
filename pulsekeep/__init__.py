"""Service telemetry on Spark: ingestion, archiving, health scoring and reliability analytics."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only the third-party dependencies installed, not pulsekeep itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
