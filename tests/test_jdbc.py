"""JDBC round-trip tests against an embedded database."""

import uuid

import pytest
from py4j.protocol import Py4JJavaError

from pulsekeep.sources.jdbc import JdbcTable, embedded_database
from tests.builders import make_incident, incidents, sample, make_metrics_df, settings
from tests.compare import sorted_rows


@pytest.fixture
def table(spark):
    return JdbcTable(
        embedded_database(spark), f"copy_{uuid.uuid4().hex}", connections=3
    )


def test_append_adds_rows_and_replace_overwrites_them(spark, table):
    df = make_metrics_df(
        spark,
        sample("a ", minute=150.0000001, cpu="99.99"),
        sample("", requests=2**31 - 1),
    )
    table.append(df)
    table.append(df)
    assert table.read(spark).count() == 4
    table.replace(df)
    assert (table.read(spark).dtypes, sorted_rows(table.read(spark))) == (
        df.dtypes,
        sorted_rows(df),
    )


def test_append_deduplicates_rows_from_task_retries(spark, table):
    df = incidents(spark, make_incident(), make_incident())
    table.append(df.union(df))
    assert sorted_rows(table.read(spark)) == sorted_rows(df)


def test_failed_replace_preserves_existing_rows(spark, table):
    existing_df = incidents(spark, make_incident("old"))
    table.append(existing_df)
    with pytest.raises(Py4JJavaError, match="truncation"):
        table.replace(incidents(spark, make_incident("new"), make_incident("x" * 1000)))
    assert sorted_rows(table.read(spark)) == sorted_rows(existing_df)


def test_partitioned_read_returns_each_row_once_with_sparse_ids(spark, table):
    for first_id in (-(2**62), 0, 2**62):
        table.append(
            incidents(spark, make_incident(), make_incident(), first_id=first_id)
        )
    df = table.read(spark)
    assert df.rdd.getNumPartitions() == 3
    assert sorted(row.id for row in df.collect()) == [
        -(2**62),
        1 - 2**62,
        0,
        1,
        2**62,
        2**62 + 1,
    ]


def test_connection_is_configured_from_spark_conf(spark):
    with pytest.raises(ValueError, match="spark.pulsekeep.jdbc.url"):
        JdbcTable.from_settings(spark, "incidents")
    options = {"url": "jdbc:example", "connections": "2", "fetchsize": "5"}
    with settings(
        spark,
        {f"spark.pulsekeep.jdbc.{name}": value for name, value in options.items()},
    ):
        assert JdbcTable.from_settings(spark, "incidents") == JdbcTable(
            "jdbc:example", "incidents", {"fetchsize": "5"}, 2
        )
