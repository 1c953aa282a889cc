"""Models trained on telemetry. Features are Spark aggregations, and training is distributed."""
