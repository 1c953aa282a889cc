"""Tests for reprocessing quarantined records. Wrapped and malformed bodies are synthetic."""

import json

import pytest
from pyspark.sql.functions import col, lit, replace

from pulsekeep.functions.json_text import unwrapped
from pulsekeep.jobs.ingest import ingest_events, ingest_services
from pulsekeep.jobs.recovery import recovery_report, reprocess_quarantine
from pulsekeep.schemas import METRICS
from pulsekeep.sources.raw_zone import RawZone
from tests.builders import METRIC, SERVICE, time_at, body, read_files, make_df, payloads
from tests.compare import rows_of, sorted_rows


def test_unwraps_only_one_level_of_json_string_or_single_element_array(spark):
    changed = {
        ' "{\\"a\\": \\"\\u00e9\\"}"\n': '{"a": "é"}',
        '\n[ {"a":  1.50} ] ': '{"a":  1.50}',
        "[[1, 2]]": "[1, 2]",
        '["[1]"]': '"[1]"',
        '""': "",
    }
    unchanged = [
        None,
        "",
        "[]",
        "[{}, {}]",
        "[1] [2]",
        "[{}],[{}]",
        "[{]",
        '"a" "b"',
        '"a", "b"',
        '"open',
        "{}",
        "7",
    ]
    expected = changed | dict(zip(unchanged, unchanged))
    df = make_df(spark, [(text,) for text in expected], "body string")
    assert dict(rows_of(df.select("body", unwrapped(col("body"))))) == expected


def test_recovered_metrics_are_stored_and_archived_exactly_once_after_failure(
    spark, store, monkeypatch
):
    ingest_events(
        store,
        METRICS,
        payloads(spark, json.dumps(body(METRIC)), "[{}]").coalesce(1),
        "first",
    )
    ingest_events(store, METRICS, payloads(spark, f"[{body(METRIC)}]"), "same-seq")

    def failing_archive(*_):
        raise OSError("the archive is unreachable")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(RawZone, "archive", failing_archive)
        reprocess_quarantine(store)
    reprocess_quarantine(store)

    first, second = rows_of(
        store.metrics.read_with_origin().select("id", "seq", "ingested_at")
    )
    assert first[0] != second[0] and first[1:] == second[1:] == (1, time_at(1))
    assert store.raw.objects().select("object_key").distinct().count() == 2
    assert rows_of(store.quarantine("metrics").read().select("body", "outcome")) == [
        ("[{}]", "malformed")
    ]
    assert sorted_rows(recovery_report(store).drop("kind")) == [
        *[(1, "recovered", "alpha", time_at(150))] * 2,
        (2, "rejected", None, None),
    ]
    files_before = read_files(store.root.path)
    reprocess_quarantine(store)
    assert read_files(store.root.path) == files_before


def test_recovered_registration_does_not_overwrite_newer_record(spark, store):
    changes = [
        ("a", "old", "junk"),
        ("a", "new", ""),
        ("b", "old", ""),
        ("b", "new", "junk"),
    ]
    bodies = [
        body(SERVICE, service_name=name, team=team) + suffix
        for name, team, suffix in changes
    ]
    ingest_services(store, payloads(spark, *bodies).coalesce(1), "first")
    reprocess_quarantine(store, repair=lambda text: replace(text, lit("junk")))
    assert sorted_rows(store.services.read().select("service_name", "team")) == [
        ("a", "new"),
        ("b", "new"),
    ]
