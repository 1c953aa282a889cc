"""Ingest data quality metrics: rejected requests, schema drift, late samples and duplicate events."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, explode, inline, lit

from pulsekeep.functions.json_text import (
    allow_duplicate_keys,
    json_type,
    parse_object_members,
)
from pulsekeep.functions.times import hour_start, duration_to_micros, to_micros
from pulsekeep.operators.busy_keys import lookup_join
from pulsekeep.operators.ordered import build_ordered_window
from pulsekeep.operators.validation import OUTCOMES, validate_payloads
from pulsekeep.schemas import PayloadKind

# A sample with more ingest lag than this misses its health refresh.
LAG_TOLERANCE = timedelta(minutes=5)


def outcomes_by_hour(payloads: Mapping[PayloadKind, DataFrame]) -> DataFrame:
    """Count requests per payload kind and ingest hour, in total (``received``) and by outcome."""
    outcome_dfs = [
        validate_payloads(df, kind).select(
            lit(kind.name).alias("kind"),
            hour_start(col("ingested_at")).alias("hour_start"),
            "outcome",
        )
        for kind, df in payloads.items()
    ]
    outcome_counts = [
        count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES
    ]
    requests = reduce(DataFrame.unionByName, outcome_dfs)
    return requests.groupBy("kind", "hour_start").agg(
        count("*").alias("received"), *outcome_counts
    )


def rejects_by_rule(rejected: Mapping[PayloadKind, DataFrame]) -> DataFrame:
    """Count errors in validated or quarantined payloads per kind, field and rule, most frequent first.

    Each row includes the first and last ingest time of that error.
    """
    error_dfs = [
        df.select(lit(kind.name).alias("kind"), inline("errors"), "seq", "ingested_at")
        for kind, df in rejected.items()
    ]
    return (
        reduce(DataFrame.unionByName, error_dfs)
        .groupBy("kind", "field", "rule")
        .agg(
            count("*").alias("payload_count"),
            F.min("ingested_at").alias("first_at"),
            F.max("ingested_at").alias("last_at"),
            F.max("seq").alias("last_seq"),
        )
        .orderBy(desc("payload_count"), "kind", "field", "rule")
    )


def field_profile(payloads: Mapping[PayloadKind, DataFrame]) -> DataFrame:
    """Profile the top-level fields and JSON types of each payload kind, including unknown fields."""

    def extract_fields(kind: PayloadKind, df: DataFrame) -> DataFrame:
        allow_duplicate_keys(df.sparkSession)
        return df.select(
            "seq",
            explode(parse_object_members(col("body"))).alias("field_name", "value"),
        ).select(
            lit(kind.name).alias("kind"),
            "field_name",
            json_type(col("value")).alias("json_type"),
            col("field_name")
            .isin([field.name for field in kind.fields])
            .alias("is_known"),
            "seq",
        )

    return (
        reduce(
            DataFrame.unionByName,
            [extract_fields(kind, df) for kind, df in payloads.items()],
        )
        .groupBy("kind", "field_name", "json_type", "is_known")
        .agg(count("*").alias("payload_count"), F.min("seq").alias("first_seq"))
    )


def lag_by_service(
    samples: DataFrame, tolerance: timedelta = LAG_TOLERANCE
) -> DataFrame:
    """Count each service's accepted samples that arrived late, early or out of order."""
    lag = to_micros(col("ingested_at")) - to_micros(col("event_time"))
    arrivals = samples.select("service_name", "seq", "event_time", lag.alias("lag"))
    return (
        build_ordered_window(arrivals, ["service_name"], ["seq"])
        .running_max(newest=col("event_time"))
        .rows.groupBy("service_name")
        .agg(
            count("*").alias("metric_count"),
            count_if(col("lag") > duration_to_micros(tolerance)).alias("late_count"),
            count_if(col("lag") < -duration_to_micros(tolerance)).alias("early_count"),
            count_if(col("event_time") < col("newest")).alias("out_of_order_count"),
            F.max("lag").alias("max_lag_micros"),
        )
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``id``, keeping the lowest id and adding ``copy_count``."""
    dedup_keys = [name for name in events.columns if name != "id"]
    deduplicated = events.groupBy(*dedup_keys).agg(
        F.min("id").alias("id"), count("*").alias("copy_count")
    )
    return deduplicated.select(*events.columns, "copy_count")


def find_duplicate_events(events: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return the rows dropped by :func:`deduplicate_events`, each with its ``kept_id``.

    ``deduplicated`` is that function's stored result. Only its rows with duplicates need to be joined.
    """
    dedup_keys = [name for name in events.columns if name != "id"]
    duplicate_groups = deduplicated.filter(col("copy_count") > 1).select(
        *dedup_keys, col("id").alias("kept_id")
    )
    return lookup_join(events, duplicate_groups, dedup_keys).filter(
        col("id") != col("kept_id")
    )
