"""End-to-end tests of the CLI commands, in the order an operator would run them."""

import pytest

from pulsekeep.cli import main
from pulsekeep.models.registry import ModelRegistry
from pulsekeep.operators.health import HEALTH_COLUMNS, service_health
from pulsekeep.runtime import new_work_folder
from pulsekeep.sources.files import Folder
from pulsekeep.sources.jdbc import JdbcTable, embedded_database
from pulsekeep.sources.store import Store
from tests.builders import (
    INCIDENT,
    METRIC,
    SERVICE,
    body,
    make_envelope,
    make_incident,
    incidents,
    sample,
    make_metrics_df,
    make_service,
    services,
    settings,
    write_files,
)
from tests.compare import rows_of, sorted_rows

NOW_OPTION = "--now 2026-03-29T03:00"


@pytest.fixture
def cli(spark, capsys):
    def run(command_line):
        main(command_line.split())
        return capsys.readouterr().out

    return run


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Land sample payloads and return the landing folder for each payload kind."""
    root = tmp_path_factory.mktemp("landing")
    bodies = {
        "services": [body(SERVICE), body(SERVICE, service_name="idle")],
        "metrics": [body(METRIC, error_rate=9)] * 3 + ["{"],
        "incidents": [body(INCIDENT)],
    }
    for kind, lines in bodies.items():
        write_files(root / "bodies", {f"{kind}/a.jsonl": "\n".join(lines)})
        main(
            f"land --bodies {root}/bodies/{kind} --landing {root}/{kind} --first-seq 1 {NOW_OPTION}".split()
        )
    return {kind: f"{root}/{kind}" for kind in bodies}


def options(landing_paths, *kinds):
    return " ".join(f"--{kind} {landing_paths[kind]}" for kind in kinds)


def test_batch_pipeline_end_to_end(spark, cli, store, landed, tmp_path):
    store_option = f"--store {store.root.path}"
    source_options = options(landed, *landed)
    dry_run_output = cli(
        f"validate --kind metrics --source {landed['metrics']} --output {tmp_path}/dry"
    )
    assert dry_run_output == "3 valid, 1 invalid\n"
    cli(f"init {store_option}")
    cli(f"record-changes {store_option} --batch first --source {landed['services']}")
    assert store.change_history.read().count() == 2
    assert "scored 1 services" in cli(
        f"ingest-and-score {store_option} --batch first {source_options} {NOW_OPTION}"
    )
    cli(f"curate {store_option} --first-date 2026-03-29 --last-date 2026-03-29")

    assert (
        cli(f"ingest {store_option} --batch second {options(landed, 'metrics')}")
        == "metrics: 1 rejected\n"
    )
    assert (
        cli(f"receipts {store_option} --kind metrics --batch second").count("|created")
        == 3
    )
    assert "|metrics|body |malformed|2 " in cli(f"rejects {store_option}")
    assert "updated" in cli(f"merge-late {store_option} --batch second")
    cli(f"score {store_option} --incremental")
    cli(f"refresh-dashboard {store_option}")
    cli(
        f"backfill-snapshots {store_option} --first-date 2026-03-29 --last-date 2026-03-29"
    )
    cli(f"run metrics_summary --data {store.root.path} --output {tmp_path}/summary")
    assert rows_of(
        spark.read.parquet(f"{tmp_path}/summary").select("service_name", "metric_count")
    ) == [("alpha", 6)]
    assert "|false" in cli(
        f"run error_budget_by_service --data {store.root.path} --set objective=91"
    )
    assert cli(f"remove-retries {store_option}").count("|service_metrics") == 5
    assert cli(f"score-history {store_option}").count("|alpha") == 3
    assert cli(f"score-history {store_option} --since 2026-03-30").count("|alpha") == 2
    assert (
        cli(
            f"list-objects {store_option} --prefix metrics/ incidents/ --limit 2"
        ).count(".json")
        == 3
    )
    assert (
        cli(f"list-objects {store_option} --zone processed").count("document.json") == 3
    )
    assert "|metrics/2026/03/29/|6 " in cli(f"usage {store_option} --prefix metrics/")
    assert "zones: raw, processed, curated" in cli(f"verify {store_option}")
    assert "service_health_summary/commit=0000000001" in cli(
        f"superseded {store_option}"
    )
    assert "service_health: " in cli("plans")

    assert (
        cli(f"receipts {store_option} --kind services --batch first").count("|created|")
        == 2
    )
    assert cli(f"reprocess {store_option} --repair trim(body)").count("|rejected") == 2
    assert "service_metrics/commit=0000000002-second" in cli(
        f"compact-tables {store_option}"
    )
    assert "|alpha       |6            |0 " in cli(
        f"expire {store_option} --cutoff 2026-03-30"
    )
    assert "scored 1 services" in cli(f"score {store_option}")
    assert "|alpha" in cli(f"run service_health --data {store.root.path}")
    cli(
        f"backfill-snapshots {store_option} --first-date 2026-03-30 --last-date 2026-03-30"
    )
    assert (
        store.snapshots.read()
        .filter("calculated_at LIKE '2026-03-31%'")
        .first()
        .total_requests
        == 6000
    )
    with pytest.raises(SystemExit, match="have expired"):
        cli(f"curate {store_option} --first-date 2026-03-29 --last-date 2026-03-29")


def test_run_requires_explicit_dates_and_keeps_intermediate_tables_only_on_request(
    spark, cli, empty_data, monkeypatch
):
    with pytest.raises(SystemExit, match="needs --set first_date=... last_date=..."):
        cli(f"run service_availability --data {empty_data}")
    # Use an isolated subfolder, since other sessions may write to the shared folder concurrently.
    work_folder = Folder(spark, new_work_folder(spark, "commands"))
    monkeypatch.setattr("pulsekeep.runtime.shared_folder", lambda _: work_folder.path)
    cli(f"run health_report --data {empty_data}")
    assert work_folder.find("*") == []
    retained_path = (
        cli(f"run health_report --data {empty_data} --keep-work")
        .splitlines()[0]
        .split()[-1]
    )
    assert Folder(spark, retained_path).find("store-*") and work_folder.find("*") == [
        retained_path.rpartition("/")[2]
    ]


def test_raw_zone_maintenance_commands(cli, store):
    store_option = f"--store {store.root.path}"
    write_files(
        store.raw.folder.path,
        {"metrics/2026/03/29/a.json": make_envelope("metrics", METRIC)},
    )
    cli(f"compact {store_option}")
    cli(f"restore {store_option}")
    assert (store.raw.packed().count(), store.metrics.read().count()) == (1, 1)
    assert "alpha" not in cli(f"repair {store_option}")


@pytest.mark.parametrize(
    "command, kinds, dataset, rows",
    [
        ("stream-landed-health", ["metrics", "incidents"], "summary", 1),
        ("stream-windows", ["metrics"], "metric_windows", 3),
        ("stream-drop-retries", ["metrics"], "distinct_metrics", 1),
        ("stream-alerts", ["metrics"], "error_alerts", 1),
        (f"stream-silence {NOW_OPTION}", ["metrics"], "silent_services", 1),
        ("stream-bursts", ["incidents"], "incident_bursts", 1),
        ("stream-incident-hours", ["metrics", "incidents"], "incident_hours", 1),
    ],
)
def test_streaming_commands_read_landing_folders(
    cli, store, landed, tmp_path, command, kinds, dataset, rows
):
    stream_options = f"--store {store.root.path} --once --checkpoint {tmp_path}"
    cli(
        f"stream-ingest --kind services --source {landed['services']} {stream_options}/catalog"
    )
    cli(f"{command} {options(landed, *kinds)} {stream_options}/job")
    assert getattr(store, dataset).read().count() == rows


def test_health_stream_includes_loaded_and_ingested_rows(
    cli, store, landed, small_data, tmp_path
):
    stream_options = f"--store {store.root.path} --once --checkpoint {tmp_path}"
    cli(f"load --store {store.root.path} --data {small_data}")
    cli(f"stream-health {stream_options}/health")
    cli(
        f"stream-ingest --kind metrics --source {landed['metrics']} {stream_options}/ingest"
    )
    cli(f"stream-health {stream_options}/health")
    expected = sorted_rows(service_health(store.metrics.read(), store.incidents.read()))
    assert (
        sorted_rows(store.summary.read().select(*HEALTH_COLUMNS)) == expected
        and len(expected) > 1
    )


def test_training_and_prediction_on_loaded_store(cli, store, small_data):
    store_option = f"--store {store.root.path}"
    cli(f"load {store_option} --data {small_data}")
    assert "auc" in cli(
        f"train-risk {store_option} --cutoff 2026-03-30 --now 2026-04-02"
    )
    assert "accuracy" in cli(f"train-incident-types {store_option} --cutoff 2026-03-30")
    assert "2026-04-01 11:00:00" in cli(
        f"predict-risk {store_option} --now 2026-04-01T12:30"
    )
    assert "predicted_type" in cli(
        f"suggest-incident-types {store_option} --since 2026-04-01"
    )
    assert (
        ModelRegistry(store, "service_risk").latest().settings["trained_before"]
        == "2026-03-30T00:00:00"
    )


def test_store_round_trips_through_jdbc(spark, cli, store, odd_data, tmp_path):
    target_store = Store(spark, str(tmp_path / "copy"))
    cli(f"load --store {store.root.path} --data {odd_data}")
    tables = ["services", "service_metrics", "incidents"]
    with settings(spark, {"spark.pulsekeep.jdbc.url": embedded_database(spark)}):
        for table in tables:
            cli(f"export-database --store {store.root.path} --table {table}")
        cli(f"load-database --store {target_store.root.path}")
    assert all(
        sorted_rows(target_store.tables[table].read())
        == sorted_rows(store.tables[table].read())
        for table in tables
    )


def test_jdbc_load_and_export_support_32_bit_ids_and_renamed_time_column(
    spark, cli, store
):
    url = embedded_database(spark).replace("pulsekeep", "narrow")
    source_tables = {
        "services": services(spark, make_service()),
        "service_metrics": make_metrics_df(spark, sample(minute=150)),
        "incidents": incidents(spark, make_incident()),
    }
    for name, df in source_tables.items():
        jdbc_df = df.withColumn("id", df.id.cast("int")).withColumnRenamed(
            "event_time", "timestamp"
        )
        JdbcTable(url, name).append(jdbc_df.toDF(*map(str.upper, jdbc_df.columns)))
    with settings(spark, {"spark.pulsekeep.jdbc.url": url}):
        with pytest.raises(ValueError, match="lack event_time"):
            cli(f"load-database --store {store.root.path} --time-column measured_at")
        cli(f"load-database --store {store.root.path}")
        assert all(
            rows_of(store.tables[name].read()) == rows_of(df)
            for name, df in source_tables.items()
        )
        store.metrics.append(make_metrics_df(spark, sample(), first_id=2))
        cli(f"export-database --store {store.root.path} --table service_metrics")
    exported_df = JdbcTable(url, "service_metrics").read(spark)
    assert (exported_df.dtypes[0], exported_df.columns[2]) == (
        ("ID", "int"),
        "TIMESTAMP",
    )
    assert sorted_rows(exported_df) == sorted_rows(store.metrics.read())
