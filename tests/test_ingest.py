"""Tests for landing folders and batch ingestion. Malformed bodies and lines are synthetic."""

import json
from decimal import Decimal

import pytest

from pulsekeep.jobs.ingest import ingest, ingest_events, ingest_services, read_receipts
from pulsekeep.jobs.storage import load_tables
from pulsekeep.operators.archive import reconcile
from pulsekeep.operators.batches import arrival_batches, to_requests
from pulsekeep.operators.validation import format_errors
from pulsekeep.schemas import METRICS, PAYLOAD_SCHEMA, SERVICES
from pulsekeep.sources import landing
from pulsekeep.sources.raw_zone import RawZone
from tests.builders import (
    METRIC,
    SERVICE,
    START,
    time_at,
    body,
    read_files,
    make_df,
    payloads,
    sample,
    make_metrics_df,
    make_service,
    services,
    settings,
    write_files,
)
from tests.compare import rows_of, sorted_rows


def test_landing_folder_round_trip_preserves_bodies(spark, tmp_path):
    bodies = [None, "", "null", "a\r\nb\u2028\x00", '{"cut": "o', "🚢\\"]
    rows = [(seq, time_at(150.000001 + seq), text) for seq, text in enumerate(bodies)]
    landing.write_payloads(make_df(spark, rows, PAYLOAD_SCHEMA), str(tmp_path))
    assert sorted_rows(landing.read_payloads(spark, str(tmp_path))) == rows


def test_corrupt_landing_line_is_quarantined(spark, store, tmp_path):
    record = json.dumps(
        {"seq": 1, "ingested_at": "2026-03-29T02:30:00", "body": body(METRIC)}
    )
    write_files(
        tmp_path / "in", {"a.json": "\n".join([record, record[:30], "", body(METRIC)])}
    )
    ingest_events(
        store, METRICS, landing.read_payloads(spark, str(tmp_path / "in")), "first"
    )
    assert store.metrics.read().count() == 1
    assert sorted_rows(store.quarantine("metrics").read().select("body")) == [
        (landing.CORRUPT_LINE_PREFIX + line,) for line in (record[:30], body(METRIC))
    ]


@pytest.mark.usefixtures("as_if_large")
def test_raw_bodies_are_numbered_in_file_and_line_order(spark, tmp_path):
    lines = {
        name: [f"{name} line {i}" for i in range(size)]
        for name, size in (("a", 40), ("b/c", 300))
    }
    write_files(tmp_path, {name: "\n\n".join(texts) for name, texts in lines.items()})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        requests = rows_of(
            to_requests(landing.read_lines(spark, str(tmp_path)), 100, START).orderBy(
                "seq"
            )
        )
    assert requests == [
        (seq, START, text) for seq, text in enumerate(lines["a"] + lines["b/c"], 100)
    ]


def test_receipts_rows_and_envelopes_match_one_to_one(spark, store):
    load_tables(store, metrics=make_metrics_df(spark, sample("old"), first_id=2))
    ingest_events(
        store,
        METRICS,
        payloads(spark, body(METRIC), "{", body(METRIC), body(METRIC, cpu_usage=101)),
        "first",
    )

    receipts = sorted(read_receipts(store, METRICS, "first").collect())
    assert [receipt.status for receipt in receipts] == [
        "created",
        "rejected",
        "created",
        "rejected",
    ]
    assert set(receipts[1][2:]) == {None}
    created = [receipt for receipt in receipts if receipt.status == "created"]
    assert sorted(row.id for row in store.metrics.read().collect()) == sorted(
        {2, *(receipt.id for receipt in created)}
    )
    assert sorted(row.object_key for row in store.raw.objects().collect()) == sorted(
        {r.object_key for r in created}
    )
    assert sorted_rows(
        store.quarantine("metrics").read().select("seq", "body", format_errors())
    ) == [
        (2, "{", "body:malformed"),
        (4, body(METRIC, cpu_usage=101), "cpu_usage:range"),
    ]


def test_table_is_rounded_and_in_utc_while_archive_keeps_original_payload(spark, store):
    payload = METRIC | {
        "timestamp": "2026-03-29T01:00:00.500000-01:30",
        "cpu_usage": 1.005,
    }
    ingest_events(
        store,
        METRICS,
        payloads(spark, body(payload, request_count="1000", id=5)),
        "first",
    )
    assert rows_of(store.metrics.read().select("event_time", "cpu_usage")) == [
        (time_at(150 + 0.5 / 60), Decimal("1.01"))
    ]
    archived = json.loads(store.raw.objects().first().body)
    assert archived == {
        "event_type": "metrics",
        "ingested_at": "2026-03-29T00:01:00+00:00",
        "payload": payload,
    }
    assert store.raw.folder.find("*/*/ingest_date=*") == [
        "event_type=metrics/commit=0000000001-first/ingest_date=2026-03-29",
    ]


def test_ids_and_keys_stay_unique_when_batches_reuse_seq(spark, store):
    for batch, bodies in (
        ("a", [body(METRIC)] * 2),
        ("all-rejected", ["{"]),
        ("b", [body(METRIC)] * 2),
    ):
        ingest_events(store, METRICS, payloads(spark, *bodies), batch)
    assert store.metrics.read().select("id").distinct().count() == 4
    assert store.raw.objects().select("object_key").distinct().count() == 4


@pytest.mark.parametrize("kind, usual", [(METRICS, METRIC), (SERVICES, SERVICE)])
def test_reusing_batch_name_with_different_requests_raises(spark, store, kind, usual):
    requests = payloads(spark, body(usual), "{")
    ingest(store, kind, requests, "first")
    files_before = read_files(store.root.path)
    ingest(store, kind, requests.orderBy("seq", ascending=False), "first")
    for bodies in (
        [body(usual), "{", body(usual)],
        [body(usual, service_name="beta"), "{"],
        [body(usual), "["],
    ):
        with pytest.raises(ValueError, match="already ingested"):
            ingest(store, kind, payloads(spark, *bodies), "first")
    assert read_files(store.root.path) == files_before


def test_rerun_recovers_from_failure_between_table_and_archive_writes(
    spark, store, monkeypatch
):
    def failing_archive(*_):
        raise OSError("the archive is unreachable")

    requests = payloads(spark, body(METRIC), body(METRIC), "{")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(RawZone, "archive", failing_archive)
        ingest_events(store, METRICS, requests, "first")
    assert (store.metrics.read().count(), store.raw.objects().count()) == (2, 0)

    ingest_events(store, METRICS, requests, "first")
    assert rows_of(
        reconcile(store.metrics.read(), store.incidents.read(), store.raw.objects())
    )[0][3:] == (2, 2, 0, 0)
    assert store.quarantine("metrics").read().count() == 1


@pytest.mark.parametrize("batches", [1, 3])
def test_service_upsert_keeps_latest_registration_regardless_of_batching(
    spark, store, batches
):
    load_tables(
        store, services=services(spark, make_service("stored", created_at=None))
    )
    changes = [("new", "x"), ("stored", "y"), ("new", "z"), ("new", 5), ("New", "w")]
    requests = payloads(
        spark, *[body(SERVICE, service_name=name, team=team) for name, team in changes]
    )
    for i, batch_df in enumerate(arrival_batches(requests, batches)):
        ingest_services(store, batch_df, f"part-{i}")
    catalog = sorted(store.services.read().collect())
    assert [(row.service_name, row.team, row.created_at) for row in catalog] == [
        ("stored", "y", None),
        ("new", "z", time_at(1)),
        ("New", "w", time_at(5)),
    ]
    assert catalog[0].id == 1 and len({row.id for row in catalog}) == 3

    receipts = sorted(
        row
        for i in range(batches)
        for row in read_receipts(store, SERVICES, f"part-{i}").collect()
    )
    assert [(row.status, row.id, row.team, row.created_at) for row in receipts] == [
        ("created", catalog[1].id, "x", time_at(1)),
        ("updated", 1, "y", None),
        ("updated", catalog[1].id, "z", time_at(1)),
        ("rejected", None, None, None),
        ("created", catalog[2].id, "w", time_at(5)),
    ]

    ingest_services(store, requests, "all-again")
    assert sorted(store.services.read().collect()) == catalog
    assert store.raw.objects().count() == 0
