"""Connected components by iterative graph contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from pulsekeep.operators.busy_keys import lookup_join
from pulsekeep.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, return a ``component`` label for each ``node`` that is connected to another.

    Each iteration maps every node to the lowest-ranked of itself and its neighbours. Ranking alternates
    between node id, which contracts a star centred on its lowest node in one iteration, and a hash, which
    shrinks any graph by a constant fraction on average. Even a long chain therefore needs only O(log n) iterations.
    Each component is labelled with one of its nodes. Joins on a high-degree node or a giant component are salted.
    """
    contractions = []
    remaining_edges = materialize(_deduplicate_edges(edges))
    while not remaining_edges.isEmpty():
        assignments = materialize(
            _assign_components(remaining_edges, len(contractions))
        )
        contractions.append(assignments)
        for endpoint, other_endpoint in ("ab", "ba"):
            remaining_edges = lookup_join(
                remaining_edges,
                assignments.toDF(endpoint, "component"),
                [endpoint],
                spread_by=other_endpoint,
            )
            remaining_edges = remaining_edges.withColumn(
                endpoint, col("component")
            ).select("a", "b")
        remaining_edges = materialize(_deduplicate_edges(remaining_edges))

    labels = (
        contractions.pop()
        if contractions
        else remaining_edges.toDF("node", "component")
    )
    for assignments in reversed(contractions):
        labels = lookup_join(
            assignments,
            labels.toDF("component", "final"),
            ["component"],
            "left",
            spread_by="node",
        )
        labels = materialize(
            labels.select("node", coalesce("final", "component").alias("component"))
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _assign_components(edges: DataFrame, iteration: int) -> DataFrame:
    """Assign each ``node`` a ``component``: the lowest-ranked of itself and its neighbours."""

    def rank(column: str) -> Column:
        return xxhash64(column, lit(iteration)) if iteration % 2 else col(column)

    min_endpoint = when(rank("a") <= rank("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", rank("offer")).alias("component")
    )
