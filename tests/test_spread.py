"""Compare outage grouping and failure source ranking with brute-force implementations over all incident pairs."""

from collections import Counter
from datetime import timedelta
from itertools import combinations, permutations

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from pulsekeep.operators.components import connected_components
from pulsekeep.operators.spread import count_follower_pairs, outage_groups
from pulsekeep.plans import incidents as plans
from tests.builders import make_df, make_incident, incidents, make_service, services
from tests.compare import assert_same_rows, rows_of, run_sql, sorted_rows

FIVE_MINUTES = timedelta(minutes=5)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(params=["medium_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_reports(data_dir):
    sql = """
        SELECT i.id, service_name AS name, team, event_time AS start, event_time + to_minutes(duration_minutes) AS end
        FROM incidents i LEFT JOIN services USING (service_name)
    """
    return run_sql(sql, data_dir).to_pylist()


def test_outage_groups_match_brute_force_connected_components(spark, data_dir):
    rows = query_reports(data_dir)
    outage_by_incident = {row["id"]: [row] for row in rows}
    for a, b in combinations(rows, 2):
        overlaps = (
            a["name"] == b["name"] and a["start"] <= b["end"] and b["start"] <= a["end"]
        )
        team_linked = (
            a["team"] is not None
            and a["team"] == b["team"]
            and abs(a["start"] - b["start"]) <= FIVE_MINUTES
        )
        if (overlaps or team_linked) and outage_by_incident[
            a["id"]
        ] is not outage_by_incident[b["id"]]:
            merged_outage = outage_by_incident[a["id"]] + outage_by_incident[b["id"]]
            outage_by_incident.update(
                {row["id"]: merged_outage for row in merged_outage}
            )
    expected = [
        (
            incident_id,
            min(row["id"] for row in outage),
            len(outage),
            len({row["name"] for row in outage}),
        )
        for incident_id, outage in outage_by_incident.items()
    ]
    assert sorted(rows_of(plans.outage_groups(spark, data_dir))) == sorted(expected)


def test_long_incident_links_team_groups_but_excludes_intervening_incidents(spark):
    services_df = services(
        spark, make_service("a"), make_service("b"), make_service("c")
    )
    incidents_df = incidents(
        spark,
        make_incident("a", 0, duration=120),
        make_incident("b", 60, duration=0),
        make_incident("a", 120, duration=0),
        make_incident("c", 125, duration=0),
        make_incident("unlisted", 125, duration=0),
    )
    assert sorted(rows_of(outage_groups(incidents_df, services_df))) == [
        (1, 1, 3, 2),
        (2, 2, 1, 1),
        (3, 1, 3, 2),
        (4, 1, 3, 2),
        (5, 5, 1, 1),
    ]


def test_connected_components_of_long_path_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(500)]
        + [(2000, n) for n in range(1000, 1300)]
        + [(5000, 5000)]
    )
    nodes_by_component = {}
    for node, component in rows_of(
        connected_components(make_df(spark, edges, "a long, b long"))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(501)),
        [*range(1000, 1300), 2000],
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_failure_source_ranking_matches_ten_pagerank_iterations(spark, data_dir):
    rows = [row for row in query_reports(data_dir) if row["team"] is not None]
    edges = {
        (b["id"], b["name"], a["name"])
        for a, b in permutations(rows, 2)
        if a["team"] == b["team"]
        and a["name"] != b["name"]
        and a["start"] < b["start"] <= a["start"] + FIVE_MINUTES
    }
    weights = Counter((b, a) for _, b, a in edges)
    totals = Counter(b for _, b, _ in edges)
    teams = {row["name"]: row["team"] for row in rows}
    scores = dict.fromkeys(teams, 1.0)
    for _ in range(10):
        scores = {
            name: 0.15
            + 0.85
            * sum(
                scores[b] * weight / totals[b]
                for (b, a), weight in weights.items()
                if a == name
            )
            for name in teams
        }
    expected = [
        (name, team, sum(a == name for _, a in weights), scores[name])
        for name, team in teams.items()
    ]
    assert weights
    assert_same_rows(
        sorted_rows(plans.failure_source_ranking(spark, data_dir)),
        sorted_rows(expected),
    )


def test_follower_pairs_in_skewed_time_bucket_are_distributed_across_partitions(spark):
    id_col = col("id")
    df = spark.range(2000).select(
        lit("red").alias("team"), id_col.alias("service_name"), id_col.alias("start")
    )
    partition_counts_df = (
        count_follower_pairs(df, reach=10_000).groupBy(spark_partition_id()).count()
    )
    pair_counts = [count for _, count in rows_of(partition_counts_df)]
    assert (
        sum(pair_counts) == 2000 * 1999 // 2
        and len(pair_counts) == 8
        and max(pair_counts) < sum(pair_counts) / 4
    )
