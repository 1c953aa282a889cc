"""Tests for reading, listing, restoring, repairing and compacting the raw zone. Corrupt objects are synthetic."""

import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from pulsekeep.jobs import storage
from pulsekeep.jobs.archive import (
    compact_raw_zone,
    repair_raw_zone,
    restore_from_raw_zone,
)
from pulsekeep.jobs.ingest import ingest_all
from pulsekeep.jobs.storage import load_tables
from pulsekeep.operators.archive import (
    list_objects,
    reconcile,
    find_unarchived_rows,
    usage_by_prefix,
)
from pulsekeep.operators.envelopes import parse_raw_events
from pulsekeep.operators.validation import format_errors
from pulsekeep.runtime import job_folder
from pulsekeep.schemas import INCIDENTS, METRICS
from pulsekeep.sources import object_tree
from pulsekeep.sources.dataset import Dataset
from pulsekeep.sources.files import Folder
from pulsekeep.sources.object_tree import list_tree
from pulsekeep.sources.store import Store
from tests.builders import (
    INCIDENT,
    METRIC,
    START,
    time_at,
    body,
    make_envelope,
    read_files,
    make_incident,
    incidents,
    objects,
    payloads,
    sample,
    make_metrics_df,
    write_files,
)
from tests.compare import rows_of, sorted_rows

RAW_FILES = {
    "metrics/2026/03/29/a.json": make_envelope(
        "metrics", METRIC | {"cpu_usage": 1.005}
    ),
    "metrics/2026/03/29/b + 100%.json": make_envelope(
        "incidents", INCIDENT | {"service_name": "café"}
    ),
    "metrics/2026/03/30/empty.json": "",
    "metrics/cut.tmp": make_envelope("metrics", METRIC)[:50],
    "probes/c.json": make_envelope("metrics", METRIC | {"error_rate": 101}),
}


@pytest.fixture
def zone(store):
    write_files(store.raw.folder.path, RAW_FILES)
    return store.raw


def test_reads_directory_tree_including_empty_files_and_special_names(zone):
    assert dict(rows_of(zone.objects())) == RAW_FILES
    events = parse_raw_events(zone.objects()).orderBy("object_key")
    assert rows_of(
        events.select("status", "event_type", "cpu_usage", "ingested_at")
    ) == [
        ("ok", "metrics", 1.005, time_at(151)),
        ("ok", "incidents", None, time_at(151)),
        ("not_envelope", None, None, None),
        ("not_envelope", None, None, None),
        ("bad_payload", "metrics", None, time_at(151)),
    ]


def test_parse_raw_events_validates_envelopes(spark):
    mixed_fields = make_envelope("incidents", METRIC | INCIDENT)
    duplicate_payload_key = (
        make_envelope("metrics", METRIC)[:-2] + ', "payload": {"cpu_usage": 1}}'
    )
    payload_first = json.dumps(
        {"payload": METRIC, "ingested_at": 0, "event_type": "metrics"}
    )
    expected = {
        mixed_fields: ("ok", None),
        payload_first: ("ok", 10.5),
        duplicate_payload_key: ("bad_payload", None),
        make_envelope("metrics", {}): ("bad_payload", None),
        make_envelope("Metrics", METRIC): ("not_envelope", None),
        make_envelope("metrics", json.dumps(METRIC)): ("not_envelope", None),
        make_envelope("metrics", None): ("not_envelope", None),
        make_envelope("metrics", METRIC, "2026-13-01T00:00:00Z"): (
            "not_envelope",
            None,
        ),
    }
    events = parse_raw_events(
        objects(spark, {text: text for text in expected})
    ).collect()
    assert {
        event.object_key: (event.status, event.cpu_usage) for event in events
    } == expected
    assert all(
        event.request_count is None for event in events if event.event_type != "metrics"
    )


def test_lists_objects_by_prefix_with_optional_limit(zone):
    sizes = list_tree(zone.folder)
    assert rows_of(list_objects(sizes, ["metrics/", "incidents/"])) == [
        ("metrics/", key, len(text.encode()))
        for key, text in RAW_FILES.items()
        if key.startswith("metrics/")
    ]
    first_keys = list_objects(sizes, ["metrics/", "probes/"], limit=1).select(
        "object_key"
    )
    assert rows_of(first_keys) == [("metrics/2026/03/29/a.json",), ("probes/c.json",)]
    assert list_tree(zone.folder / "absent").count() == 0


def test_hidden_files_are_read_and_listed(store):
    names = "a.json _b.json .c.json _late/d.json e.json._COPYING_ f:g.gz .h.crc 1/2/3/4/5/_SUCCESS".split()
    tree = {f"metrics/{name}": name for name in names} | {"_top": "", ".git/x": "x"}
    write_files(store.raw.folder.path, tree)
    (store.raw.folder / "metrics").write_text("with-checksum.json", "{}")
    tree["metrics/with-checksum.json"] = "{}"
    assert sorted(rows_of(store.raw.objects())) == sorted(tree.items())
    assert dict(rows_of(store.raw.sizes())) == {
        key: len(text) for key, text in tree.items()
    }


def test_prefix_listing_prunes_other_prefixes_and_does_not_open_loose_files(
    spark, store, zone, monkeypatch, capsys
):
    write_files(zone.folder.path, {"incidents/2026/loose.json": "{}"})
    ingest_all(
        store,
        {
            METRICS: payloads(spark, body(METRIC)),
            INCIDENTS: payloads(spark, body(INCIDENT)),
        },
        "first",
    )
    zone.pack(
        objects(
            spark,
            {"incidents/2026/packed.json": None, "metrics/2026/packed.json": "{}"},
        )
    )
    # Corrupt the metrics partition so that any attempt to read it fails.
    for file in read_files(zone.folder.path):
        if "folder=metrics" in str(file):
            file.write_text("damaged")
    original_walk = object_tree._Tree.walk

    def guarded_walk(tree, prefix, depth):
        assert prefix.startswith("incidents/")
        return original_walk(tree, prefix, depth)

    monkeypatch.setattr(object_tree._Tree, "walk", guarded_walk)
    monkeypatch.setattr(object_tree._Tree, "read", None)
    sizes = zone.sizes(["incidents/"])
    assert [
        row[:3] for row in sorted(rows_of(usage_by_prefix(sizes, "incidents/")))
    ] == [
        ("incidents/", 3, 1),
        ("incidents/2026/", 3, 1),
        ("incidents/2026/03/", 1, 0),
        ("incidents/2026/03/29/", 1, 0),
    ]
    sizes.explain("formatted")
    assert "body:string" not in capsys.readouterr().out
    assert not any("event_type=metrics" in file for file in sizes.inputFiles())


def test_usage_by_prefix_handles_partial_and_missing_prefixes(zone):
    def get_usage(prefix):
        return sorted(rows_of(usage_by_prefix(zone.sizes([prefix]), prefix)))

    assert get_usage("metrics/2026/03/3") == [
        ("metrics/2026/03/30/", 1, 1, 0, "metrics/2026/03/30/empty.json")
    ]
    assert (
        get_usage("absent/")
        == get_usage("metrics/../")
        == get_usage("metrics/cut.tmp/")
        == []
    )


def test_restore_is_idempotent_and_quarantines_invalid_objects(
    spark, store, zone, tmp_path
):
    files_before = read_files(zone.folder.path)
    other_store = Store(spark, str(tmp_path / "other"))
    for target in (store, store, other_store):
        restore_from_raw_zone(target, zone.objects())
    assert rows_of(store.metrics.read().select("id", "cpu_usage")) == [
        (1, Decimal("1.01"))
    ]
    assert (
        rows_of(store.incidents.read()) == rows_of(other_store.incidents.read()) != []
    )
    assert sorted_rows(
        store.quarantine("raw_objects")
        .read()
        .select("object_key", "status", format_errors())
    ) == [
        ("metrics/2026/03/30/empty.json", "not_envelope", "body:malformed"),
        ("metrics/cut.tmp", "not_envelope", "body:malformed"),
        ("probes/c.json", "bad_payload", "error_rate:range"),
    ]
    assert read_files(zone.folder.path) == files_before


def test_restore_raises_if_table_is_in_use(spark, store, zone):
    load_tables(store, metrics=make_metrics_df(spark, sample()))
    with pytest.raises(ValueError, match="in use"):
        restore_from_raw_zone(store, zone.objects())


@pytest.mark.usefixtures("as_if_large")
def test_repair_archives_all_missing_rows_and_is_idempotent(spark, store, odd_data):
    data = Dataset(spark, odd_data)
    load_tables(store, metrics=data.metrics, incidents=data.incidents)
    store.raw.pack(data.raw_objects)
    files_before = read_files(store.root.path)

    written_keys = sorted_rows(repair_raw_zone(store, START).select("object_key"))
    assert (
        written_keys
        == sorted_rows(store.raw.archived().select("object_key").distinct())
        != []
    )
    reconciliation = reconcile(
        store.metrics.read(), store.incidents.read(), store.raw.objects()
    )
    assert reconciliation.filter("missing_in_archive > 0").count() == 0
    files_after = read_files(store.root.path)
    assert files_before.items() <= files_after.items()
    assert repair_raw_zone(store, START).count() == 0
    assert read_files(store.root.path) == files_after


@pytest.mark.usefixtures("as_if_large")
def test_archived_objects_match_lowest_ids_among_duplicate_rows(spark):
    archived_row = sample(minute=150, cpu="10.5", memory="20.25", requests=1000)
    metrics = make_metrics_df(
        spark, *[archived_row] * 60, sample(minute=150), sample(minute=-5000)
    )
    objects_df = objects(
        spark, {f"{i}.json": make_envelope("metrics", METRIC) for i in range(45)}
    )
    unarchived_df = find_unarchived_rows(
        metrics, incidents(spark, make_incident(minute=150)), objects_df
    ).select("event_type", "id")
    assert sorted(rows_of(unarchived_df)) == [
        ("incidents", 1),
        *[("metrics", row_id) for row_id in range(46, 63)],
    ]


def test_repairing_large_gap_uses_little_storage_per_row(spark, store):
    row_count = 5000
    load_tables(
        store,
        metrics=make_metrics_df(
            spark, *[sample(minute=n / 7, ms=n) for n in range(row_count)]
        ),
    )
    with job_folder(spark) as work_dir:
        assert (
            repair_raw_zone(store, START).count()
            == store.raw.archived().count()
            == row_count
        )
        assert store.raw.folder.size() < 60 * row_count
        assert Folder(spark, work_dir).size() < 2 * row_count


@pytest.mark.parametrize("min_file_rows, files", [(10, 2), (1000, 1)])
def test_load_shuffles_only_to_avoid_small_files(
    spark, store, monkeypatch, min_file_rows, files
):
    monkeypatch.setattr(storage, "MIN_FILE_ROWS", min_file_rows)
    metrics = make_metrics_df(
        spark, *[sample(minute=minute) for minute in range(100)]
    ).repartition(2)
    load_tables(store, metrics=metrics.checkpoint())
    assert len(store.metrics.read().inputFiles()) == files
    assert sorted_rows(store.metrics.read()) == sorted_rows(metrics)


def test_compaction_does_not_drop_or_duplicate_objects(spark, store, odd_data):
    source_df = Dataset(spark, odd_data).raw_objects
    compact_raw_zone(store, source_df.filter("object_key < 'metrics/2026/03/29/5'"))
    compact_raw_zone(store, source_df)
    compact_raw_zone(store, source_df)
    assert sorted_rows(store.raw.packed()) == sorted_rows(source_df)
    arrow_tables = [
        pq.read_table(file, partitioning=None)
        for file in store.raw.packed().inputFiles()
    ]
    keys_by_file = [table["object_key"].to_pylist() for table in arrow_tables]
    assert len(keys_by_file) < 10 and all(keys == sorted(keys) for keys in keys_by_file)


def test_compaction_keeps_source_files_and_reads_are_deduplicated(store, zone):
    compact_raw_zone(store, zone.loose("metrics/2026"))
    assert zone.packed().count() == 3
    assert (
        sorted(rows_of(zone.objects()))
        == sorted(rows_of(zone.loose()))
        == sorted(RAW_FILES.items())
    )
