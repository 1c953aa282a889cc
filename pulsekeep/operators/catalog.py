"""Service catalogue upserts, change history, and joins to reported metrics and incidents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from pulsekeep.operators.busy_keys import lookup_join
from pulsekeep.operators.ordered import as_of_join, build_ordered_window
from pulsekeep.operators.totals import event_totals
from pulsekeep.runtime import materialize

# Service attributes set by a registration.
ATTRIBUTES = ("team", "environment", "criticality")


def list_services(services: DataFrame) -> DataFrame:
    """Return the catalogue sorted by service name, in code point order."""
    return services.orderBy("service_name")


def upsert_services(
    services: DataFrame, registrations: DataFrame, batch_id: str
) -> DataFrame:
    """Upsert accepted registrations, each with an unused ``id``, into the catalogue and its lineage columns.

    A service's attributes come from its registration with the highest ``seq``, and ``created_at``
    from the one with the lowest, regardless of batch order. A loaded service keeps its
    ``created_at``, and an existing ``id`` never changes.
    """
    updates = registrations.groupBy("service_name").agg(
        F.min(struct("seq", "id", "ingested_at")).alias("first"),
        F.max(struct("seq", *ATTRIBUTES)).alias("last"),
    )
    is_new = col("id").isNull()
    is_earliest = is_new | (col("first.seq") < col("first_seq"))
    is_latest = col("last.seq") >= coalesce("last_seq", "last.seq")

    def update_when(name: str, condition: Column, value: Column) -> Column:
        return when(condition, value).otherwise(col(name)).alias(name)

    return services.join(updates, "service_name", "full").select(
        update_when("id", is_new, col("first.id")),
        "service_name",
        *[update_when(name, is_latest, col("last")[name]) for name in ATTRIBUTES],
        update_when("created_at", is_earliest, col("first.ingested_at")),
        update_when("first_batch", is_new, lit(batch_id)),
        update_when("first_seq", is_earliest, col("first.seq")),
        update_when("last_seq", is_latest, col("last.seq")),
    )


def registration_receipts(
    services: DataFrame, registrations: DataFrame, batch_id: str
) -> DataFrame:
    """Return the catalogue row produced by each accepted registration in a batch, marked ``created`` or ``updated``.

    ``services`` is the stored catalogue, including its lineage columns, after the batch has been upserted.
    """
    requests = registrations.select("seq", "service_name", *ATTRIBUTES)
    service_lookup = services.select(
        "service_name", "id", "created_at", "first_batch", "first_seq"
    )
    joined = lookup_join(requests, service_lookup, ["service_name"], spread_by="seq")
    is_insert = (col("first_batch") == batch_id) & (col("first_seq") == col("seq"))
    status = when(is_insert, "created").otherwise("updated")
    return joined.select(
        "seq", status.alias("status"), "id", "service_name", *ATTRIBUTES, "created_at"
    )


def initialize_history(services: DataFrame) -> DataFrame:
    """Create an SCD Type 2 history with every service in the catalogue at version 1."""
    versions = services.withColumns(
        {"version_no": lit(1), "valid_from": col("created_at")}
    )
    return _to_history_rows(
        versions, valid_to=lit(None).cast("timestamp_ntz"), is_current=lit(True)
    )


def extend_history(history: DataFrame, registrations: DataFrame) -> DataFrame:
    """Apply later registrations to the SCD Type 2 history.

    In ``seq`` order, each registration that differs from the preceding entry opens a new version and
    closes the previous one. Timestamps are used as is, so ``valid_to`` may precede ``valid_from``.
    """
    attributes = struct(*ATTRIBUTES)
    current_versions = history.filter("is_current").select(
        "service_name",
        *ATTRIBUTES,
        "valid_from",
        "version_no",
        lit(False).alias("is_request"),
        lit(0).alias("seq"),
    )
    requests = registrations.select(
        "service_name",
        *ATTRIBUTES,
        col("ingested_at").alias("valid_from"),
        lit(True).alias("is_request"),
        "seq",
    )
    entries = current_versions.unionByName(requests, allowMissingColumns=True)

    starts_version = ~col("before.attributes").eqNullSafe(attributes)
    # A stored version seeds the running sum with its version number.
    version_increment = when(starts_version, coalesce("version_no", lit(1))).otherwise(
        0
    )
    numbered = (
        build_ordered_window(entries, ["service_name"], ["is_request", "seq"])
        .earlier_max(before=struct("is_request", "seq", attributes.alias("attributes")))
        .running_sum(number=version_increment)
        .rows.filter(starts_version)
    )
    versions = materialize(
        numbered.select(
            "service_name",
            col("number").cast("int").alias("version_no"),
            *ATTRIBUTES,
            "valid_from",
        )
    )
    next_versions = versions.select(
        "service_name",
        (col("version_no") - 1).alias("version_no"),
        struct("valid_from").alias("next"),
    )
    joined = versions.join(next_versions, ["service_name", "version_no"], "left")
    closed_versions = history.filter(~col("is_current"))
    return closed_versions.unionByName(
        _to_history_rows(joined, col("next.valid_from"), col("next").isNull())
    )


def _to_history_rows(
    versions: DataFrame, valid_to: Column, is_current: Column
) -> DataFrame:
    with_validity = versions.withColumns(
        {"valid_to": valid_to, "is_current": is_current}
    )
    return with_validity.select(
        "service_name",
        "version_no",
        *ATTRIBUTES,
        "valid_from",
        "valid_to",
        "is_current",
    )


def incident_owners(
    incidents: DataFrame, registrations: DataFrame, services: DataFrame
) -> DataFrame:
    """Look up the team and criticality of each accepted incident's service as of the incident's start.

    Uses the registration with the highest ``seq`` received by then, falling back to the catalogue.
    """
    registration_owners = registrations.select(
        "service_name",
        "seq",
        col("ingested_at").alias("event_time"),
        struct("seq", "team", "criticality").alias("owner"),
    )
    # Nulls sort first, so a catalogue row acts as the earliest registration.
    catalog_owners = services.select(
        "service_name",
        struct(lit(None).alias("seq"), "team", "criticality").alias("owner"),
    )
    history = registration_owners.unionByName(catalog_owners, allowMissingColumns=True)
    incident_keys = incidents.select("seq", "service_name", "event_time")
    return as_of_join(
        incident_keys, history, "service_name", "event_time", "seq", "owner"
    ).select(
        *incident_keys.columns,
        "owner.team",
        "owner.criticality",
        col("owner.seq").alias("registration_seq"),
    )


def catalog_coverage(
    services: DataFrame, metrics: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Report whether each service found in any table is registered and whether the health summary covers it."""
    counts = event_totals(metrics, incidents).select(
        "service_name", "metric_count", "incident_count"
    )
    all_services = counts.join(services, "service_name", "full").fillna(
        0, ["metric_count", "incident_count"]
    )
    status = (
        when(col("metric_count") > 0, "scored")
        .when(col("incident_count") > 0, "incidents_only")
        .otherwise("silent")
    )
    return all_services.select(
        "service_name",
        col("id").isNotNull().alias("registered"),
        "team",
        "metric_count",
        "incident_count",
        status.alias("status"),
    )


def latest_service_status(
    services: DataFrame, metrics: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Return each registered service's latest sample (by event time, then id) and unresolved incident summary."""
    metric_columns = ("cpu_usage", "response_time_ms", "error_rate")
    latest_samples = metrics.groupBy("service_name").agg(
        F.max(struct("event_time", "id", *metric_columns)).alias("sample")
    )
    unresolved = (
        incidents.filter(~col("resolved"))
        .groupBy("service_name")
        .agg(
            count("*").alias("unresolved_count"),
            F.min("event_time").alias("oldest_unresolved_at"),
        )
    )
    return (
        services.join(latest_samples, "service_name", "left")
        .join(unresolved, "service_name", "left")
        .select(
            "service_name",
            "team",
            col("sample.id").alias("metric_id"),
            *[f"sample.{name}" for name in ("event_time", *metric_columns)],
            coalesce("unresolved_count", lit(0)).alias("unresolved_count"),
            "oldest_unresolved_at",
        )
    )
