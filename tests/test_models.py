"""Tests for model quality on held-out data and for temporal data leakage."""

import time
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from pulsekeep.functions.times import timestamp_literal
from pulsekeep.models import forecast, incident_type, risk
from pulsekeep.models.load_clusters import service_load_clusters
from pulsekeep.models.registry import ModelRegistry
from pulsekeep.plans import models as plans
from pulsekeep.plans.defaults import NOW, TRAINING_END
from pulsekeep.runtime import materialize
from pulsekeep.sources.dataset import Dataset
from tests.builders import (
    time_at,
    make_df,
    make_incident,
    incidents,
    sample,
    make_metrics_df,
)
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    rows_of,
    run_sql,
    sorted_rows,
)

RISK_CASES_SQL = """
    SELECT service_name, hour_start, EXISTS (
        FROM incidents i WHERE i.service_name = c.service_name
            AND event_time >= hour_start + INTERVAL 1 HOUR AND event_time < hour_start + INTERVAL 4 HOUR
    ) AS had_incident
    FROM (SELECT DISTINCT service_name, date_trunc('hour', event_time) AS hour_start FROM service_metrics) c
    WHERE hour_start BETWEEN '2026-03-30' AND '2026-04-01 20:00:00'
"""


def compute_roc_auc(predictions):
    pdf = predictions.toPandas()
    positives = pdf.had_incident.sum()
    negatives = (~pdf.had_incident).sum()
    return (
        pdf.risk.rank()[pdf.had_incident].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)


def filter_before(df, cutoff):
    return df.where(col("event_time") < timestamp_literal(cutoff))


def test_risk_model_meets_auc_threshold_on_held_out_data(spark, medium_data):
    predictions = plans.service_risk_prediction(spark, medium_data)
    assert_matches_sql(predictions.drop("risk"), RISK_CASES_SQL, medium_data)
    assert compute_roc_auc(predictions) >= 0.70


def test_risk_model_has_no_temporal_leakage(spark, store, odd_data):
    data = Dataset(spark, odd_data)
    cutoff = datetime(2026, 3, 30, 2)

    def predict_before_cutoff(metrics, incidents_df):
        examples = materialize(risk.build_risk_examples(metrics, incidents_df))
        risk.train_risk_model(store, examples, TRAINING_END, NOW)
        test_df = examples.where(
            (col("hour_start") >= timestamp_literal(TRAINING_END))
            & (col("hour_start") < timestamp_literal(cutoff))
        )
        return sorted_rows(risk.predict_risk(store, test_df).drop("had_incident"))

    point_in_time_predictions = predict_before_cutoff(
        filter_before(data.metrics, cutoff), filter_before(data.incidents, cutoff)
    )
    assert point_in_time_predictions and all(
        0 <= row[2] <= 1 for row in point_in_time_predictions
    )
    assert_same_rows(
        predict_before_cutoff(data.metrics, data.incidents), point_in_time_predictions
    )


def test_experiments_are_logged_and_best_validation_run_is_promoted(
    spark, store, small_data
):
    data = Dataset(spark, small_data)
    examples = materialize(risk.build_risk_examples(data.metrics, data.incidents))
    runs = risk.run_risk_experiments(
        store, examples, datetime(2026, 3, 28), TRAINING_END, NOW
    ).collect()
    assert [run.run_name for run in runs] == [
        candidate.name for candidate in risk.CANDIDATES
    ]
    assert all(
        (store.root / run.model_path / name).exists()
        for run in runs
        for name in ("model", "run.json")
    )

    (best_run,) = [run for run in runs if run.is_best]
    assert best_run.validation_auc == max(run.validation_auc for run in runs)
    assert (
        ModelRegistry(store, risk.RISK_MODEL).latest().settings["name"]
        == best_run.run_name
    )
    predictions = risk.predict_risk(
        store, risk.filter_resolved_examples(examples, TRAINING_END, NOW)
    )
    assert compute_roc_auc(predictions) == pytest.approx(best_run.test_auc)


def test_large_fits_run_sequentially_on_cached_vectors_and_auc_handles_ties(
    spark, store, monkeypatch
):
    hours = range(-100, 100)
    rows = [
        ("alpha", time_at(60 * hour), hour % 5 < hour % 3, {"load": float(hour % 3)})
        for hour in hours
    ]
    schema = "service_name string, hour_start timestamp_ntz, had_incident boolean, features struct<load: double>"
    examples = make_df(spark, rows, schema).coalesce(1)
    original_fit = risk.Candidate.fit
    fit_calls = []

    def timed_fit(candidate, train_df):
        start = time.monotonic()
        model = original_fit(candidate, train_df)
        fit_calls.append((start, time.monotonic(), train_df.is_cached))
        return model

    monkeypatch.setattr(risk.Candidate, "fit", timed_fit)
    monkeypatch.setattr(risk, "CACHED_CASES_PER_CORE", 0)
    runs = risk.run_risk_experiments(
        store, examples, time_at(0), time_at(3000), time_at(6000), risk.CANDIDATES[:2]
    ).collect()
    first, second = sorted(fit_calls)
    assert first[1] <= second[0] and first[2] and second[2]

    (best_run,) = [run for run in runs if run.is_best]
    predictions = risk.predict_risk(
        store, risk.filter_resolved_examples(examples, time_at(3000), time_at(6000))
    )
    assert best_run.test_auc == pytest.approx(compute_roc_auc(predictions))
    assert best_run.test_brier == pytest.approx(
        np.mean([(row.risk - row.had_incident) ** 2 for row in predictions.collect()])
    )


def test_type_model_beats_majority_class_baseline(spark, medium_data):
    predictions = plans.incident_type_prediction(spark, medium_data)
    test_sql = "SELECT id AS incident_id, incident_type AS actual_type FROM incidents WHERE event_time >= '2026-03-30'"
    assert_matches_sql(predictions.drop("predicted_type"), test_sql, medium_data)
    baseline_sql = "SELECT mode(incident_type), list(DISTINCT incident_type) FROM incidents WHERE event_time < '2026-03-30'"
    (majority_class, train_classes), pdf = (
        rows_of(run_sql(baseline_sql, medium_data))[0],
        predictions.toPandas(),
    )
    assert set(pdf.predicted_type) <= set(train_classes)
    assert (pdf.predicted_type == pdf.actual_type).mean() >= (
        pdf.actual_type == majority_class
    ).mean() + 0.15


def test_type_model_supports_many_classes(spark, store):
    rows = [
        (
            3 * label + i,
            time_at(i - 2),
            f"type-{label}",
            {"x": label % 9 + i / 50, "y": label // 9 + 0.0},
        )
        for label in range(80)
        for i in range(3)
    ]
    schema = "incident_id long, event_time timestamp_ntz, actual_type string, features struct<x: double, y: double>"
    run = incident_type.train_type_model(
        store, make_df(spark, rows, schema), time_at(0)
    )
    assert run.quality["test"] == {
        "cases": 80,
        "accuracy": 1,
        "commonest_type_accuracy": 1 / 80,
    }


def test_type_features_include_metrics_at_incident_start_but_not_after(spark):
    def build_features(*rows):
        metrics = make_metrics_df(spark, sample(minute=-600), *rows)
        return (
            incident_type.build_incident_examples(
                incidents(spark, make_incident()), metrics
            )
            .first()
            .features
        )

    assert build_features(sample(minute=0.001, errors="90")) == build_features()
    assert build_features(sample(minute=0, errors="90")).last_errors > 0


@pytest.mark.parametrize(
    "earlier, suggested",
    [([], None), ([make_incident(minute=-5, kind="only")], "only")],
)
def test_type_model_predicts_constant_with_at_most_one_training_class(
    spark, store, earlier, suggested
):
    examples = incident_type.build_incident_examples(
        incidents(spark, make_incident(kind="new"), *earlier), make_metrics_df(spark)
    )
    run = incident_type.train_type_model(store, examples, time_at(0))
    assert run.quality["test"] == {
        "cases": 1,
        "accuracy": 0,
        "commonest_type_accuracy": 0,
    }
    assert (1, "new", suggested) in rows_of(
        incident_type.predict_types(store, examples)
    )


def test_cpu_forecast_beats_mean_baseline(spark, medium_data):
    pdf = plans.cpu_forecast(spark, medium_data).toPandas()
    baseline_sql = "SELECT service_name, avg(cpu_usage) FROM service_metrics WHERE event_time < '2026-04-01' GROUP BY ALL"
    mean_by_service = dict(rows_of(run_sql(baseline_sql, medium_data)))
    assert pdf.groupby("service_name").hour_start.nunique().to_dict() == dict.fromkeys(
        mean_by_service, 24
    )
    assert pdf.predicted_cpu.between(0, 100).all()
    observed = pdf.dropna().astype({"actual_cpu": float})
    mae = (observed.predicted_cpu - observed.actual_cpu).abs().mean()
    assert (
        mae
        <= 0.7
        * (observed.service_name.map(mean_by_service) - observed.actual_cpu)
        .abs()
        .mean()
    )


def test_single_training_sample_gives_flat_forecast_regardless_of_future_data(spark):
    metrics = make_metrics_df(
        spark,
        sample(minute=-1, cpu="40"),
        sample(minute=120, cpu="90.01"),
        sample(minute=179, cpu="90"),
        sample("new"),
    )
    rows = sorted(rows_of(forecast.cpu_forecast(metrics, date(2026, 3, 29))))
    assert [row[:2] for row in rows] == [
        ("alpha", time_at(60 * hour)) for hour in range(24)
    ]
    assert [
        (hour, str(row[2])) for hour, row in enumerate(rows) if row[2] is not None
    ] == [(2, "90.01")]
    assert [row[3] for row in rows] == pytest.approx([40] * 24)


def test_load_clusters_are_compact_with_correct_centroid_distances(spark, medium_data):
    query = """
        SELECT service_name, count(*), avg(cpu_usage), avg(memory_usage), avg(response_time_ms), avg(error_rate)
        FROM service_metrics GROUP BY ALL
    """
    loads = sorted(rows_of(run_sql(query, medium_data)))
    rows = sorted(rows_of(plans.service_load_clusters(spark, medium_data)))
    assert [row[:2] for row in rows] == [load[:2] for load in loads]
    points, labels = np.array([load[2:] for load in loads]), np.array(
        [row[2] for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    distances = np.array(
        [
            np.linalg.norm(points - points[labels == label].mean(axis=0), axis=1)
            for label in range(5)
        ]
    )
    assigned_distances = distances[labels, np.arange(len(rows))]
    assert [row[3] for row in rows] == pytest.approx(assigned_distances)
    assert (assigned_distances <= distances.min(axis=0) + 1e-9).mean() >= 0.98
    assert (assigned_distances**2).sum() <= (points**2).sum() / 2


@pytest.mark.parametrize("others", [[], [sample("c", cpu="50")]])
def test_services_with_equal_loads_share_a_cluster(spark, others):
    metrics = make_metrics_df(
        spark, sample("a", cpu="0.1"), *[sample("b", cpu="0.1")] * 3, *others
    )
    a, b, *rest = sorted(service_load_clusters(metrics).collect())
    assert (a.cluster_id, a.distance) == (b.cluster_id, 0)
    assert all(row.cluster_id != a.cluster_id for row in rest)
