"""Failure propagation across a team's services: shared outages and their likely sources."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
)

from pulsekeep.functions.times import floor_to, duration_to_micros
from pulsekeep.operators.busy_keys import lookup_join
from pulsekeep.operators.components import connected_components
from pulsekeep.operators.incidents import with_span
from pulsekeep.operators.ordered import with_overlap_group
from pulsekeep.runtime import materialize, shuffle_partitions

# Incidents in the same team that start within this window are considered related.
PROPAGATION_WINDOW = timedelta(minutes=5)

# PageRank parameters: each service's base score, the damping factor and the iteration count.
BASE_SCORE = 0.15
DAMPING = 0.85
ITERATIONS = 10

# A team's incidents in one time slot are salted into groups of roughly this size.
FOLLOWERS_PER_SALT = 16


def outage_groups(
    incidents: DataFrame,
    services: DataFrame,
    propagation_window: timedelta = PROPAGATION_WINDOW,
) -> DataFrame:
    """Assign each incident to an outage, a connected component of related incidents.

    Incidents are related if they share a service and their spans overlap or touch, or share a team and
    start within ``propagation_window``. Pairs are never enumerated. Each relation forms overlap groups
    in time: the team groups are the nodes of a small graph, and the service groups supply its edges.
    """
    spans = with_span(incidents).select("id", "service_name", "start", "end")
    with_team = lookup_join(
        spans, services.select("service_name", "team"), ["service_name"], "left"
    )
    grouped = with_overlap_group(
        with_team, ["service_name"], ["start", "id"], col("end")
    )
    by_service = materialize(
        grouped.withColumn("service_chain", col("chain.id")).drop("chain", "end")
    )

    has_team = col("team").isNotNull()
    by_team = with_overlap_group(
        by_service.filter(has_team),
        ["team"],
        ["start", "id"],
        col("start") + duration_to_micros(propagation_window),
    )
    columns = ["id", "service_name", "service_chain"]
    incident_nodes = materialize(
        by_team.select(*columns, col("chain.id").alias("node")).unionByName(
            by_service.filter(~has_team).select(
                *columns, col("service_chain").alias("node")
            )
        )
    )

    hub_nodes = incident_nodes.groupBy("service_chain").agg(
        F.min("node").alias("a"), F.max("node").alias("highest")
    )
    hub_nodes = materialize(hub_nodes.filter(col("a") < col("highest")))
    edges = lookup_join(incident_nodes, hub_nodes, ["service_chain"]).select(
        "a", col("node").alias("b")
    )
    labelled = lookup_join(
        incident_nodes, connected_components(edges), ["node"], "left"
    ).select("id", "service_name", coalesce("component", "node").alias("component"))
    outages = labelled.groupBy("component").agg(
        F.min("id").alias("outage_id"),
        count("*").alias("incident_count"),
        count_distinct("service_name").alias("service_count"),
    )
    return lookup_join(labelled, materialize(outages), ["component"]).select(
        col("id").alias("incident_id"), "outage_id", "incident_count", "service_count"
    )


def failure_source_ranking(
    incidents: DataFrame,
    services: DataFrame,
    propagation_window: timedelta = PROPAGATION_WINDOW,
) -> DataFrame:
    """Rank registered services with incidents by weighted PageRank on the follower-to-source graph."""
    teams = services.select("service_name", "team")
    with_team = lookup_join(with_span(incidents), teams, ["service_name"])
    pairs = count_follower_pairs(with_team, duration_to_micros(propagation_window))
    edges = materialize(
        pairs.groupBy("follower", "source").agg(F.sum("count").alias("weight"))
    )
    out_weights = edges.groupBy("follower").agg(F.sum("weight").alias("total"))
    normalized_edges = materialize(
        edges.join(out_weights, "follower").select(
            "follower", "source", (col("weight") / col("total")).alias("share")
        )
    )

    score = BASE_SCORE + DAMPING * coalesce("received", lit(0.0))
    contributions = normalized_edges.withColumn("amount", col("share"))
    for _ in range(ITERATIONS - 1):
        incoming = contributions.groupBy(col("source").alias("follower")).agg(
            F.sum("amount").alias("received")
        )
        contributions = normalized_edges.join(incoming, "follower", "left").withColumn(
            "amount", col("share") * score
        )
    ranking = contributions.groupBy(col("source").alias("service_name")).agg(
        count("*").alias("follower_count"), F.sum("amount").alias("received")
    )
    return (
        teams.join(incidents.select("service_name").distinct(), "service_name")
        .join(ranking, "service_name", "left")
        .fillna(0, ["follower_count"])
        .select("service_name", "team", "follower_count", score.alias("source_score"))
    )


def count_follower_pairs(incidents: DataFrame, reach: int) -> DataFrame:
    """Count ``follower`` incidents that start within ``reach`` microseconds after a ``source`` incident.

    The follower and source are different services in the same team. Time is bucketed into slots of
    length ``reach``. An incident follows a source if and only if a source incident started earlier in
    the same slot, or late enough in the previous slot. Each source therefore reduces to two timestamps
    per slot, and an incident joins to it once, regardless of how many incidents the source reported.
    Skewed slots are salted by follower, and their sources are replicated for each salt.
    """
    slot = floor_to(col("start"), reach).alias("slot")
    start_counts = materialize(
        incidents.groupBy("team", slot, "service_name", "start").count()
    )
    null_time = lit(None).cast("bigint")
    current_slot = struct("slot", col("start").alias("here"), null_time.alias("before"))
    next_slot = struct(
        (col("slot") + reach).alias("slot"),
        null_time.alias("here"),
        col("start").alias("before"),
    )

    def has_follower(earliest_col: str, latest_col: str) -> Column:
        return (col("first_here") < col(latest_col)) | (
            col("last_before") >= col(earliest_col) - reach
        )

    slot_keys = ["team", "slot"]
    salt_count = ceil(count("*") / FOLLOWERS_PER_SALT).cast("int").alias("salts")
    start_bounds = F.min("start").alias("earliest"), F.max("start").alias("latest")
    slot_stats = materialize(
        start_counts.groupBy(*slot_keys).agg(*start_bounds, salt_count)
    )
    sources = (
        start_counts.select(
            "team",
            col("service_name").alias("source"),
            inline(array(current_slot, next_slot)),
        )
        .groupBy(*slot_keys, "source")
        .agg(F.min("here").alias("first_here"), F.max("before").alias("last_before"))
    )
    # Before replicating, drop sources with no follower in the slot, e.g. when all share a stuck clock.
    sources = (
        lookup_join(sources, slot_stats, slot_keys, spread_by="source")
        .filter(has_follower("earliest", "latest"))
        .select(
            *sources.columns, explode(sequence(lit(0), col("salts") - 1)).alias("salt")
        )
    )
    follower_key = struct("service_name", "start")
    followers = lookup_join(
        start_counts, slot_stats, slot_keys, spread_by=follower_key
    ).select(*start_counts.columns, pmod(F.hash(follower_key), "salts").alias("salt"))
    # Fix the partition count: AQE would coalesce the small input without anticipating the large join output.
    num_partitions = shuffle_partitions(incidents.sparkSession)
    followers, sources = (
        df.repartition(num_partitions, *slot_keys, "salt")
        for df in (followers, sources)
    )
    return (
        followers.join(sources, [*slot_keys, "salt"])
        .filter(has_follower("start", "start") & (col("service_name") != col("source")))
        .select(col("service_name").alias("follower"), "source", "count")
    )
