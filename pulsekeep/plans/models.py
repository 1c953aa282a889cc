"""Plans that train and apply models using a time-based train/test split."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pulsekeep.functions.times import timestamp_literal
from pulsekeep.models import forecast, incident_type, load_clusters, risk
from pulsekeep.plans.defaults import LAST_DATE, NOW, TRAINING_END, create_store
from pulsekeep.runtime import materialize
from pulsekeep.sources.dataset import Dataset

VALIDATION_PERIOD = timedelta(days=2)


def service_risk_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_END,
    now: datetime = NOW,
) -> DataFrame:
    """Predict each service's hourly risk of an upcoming incident and return it with the actual outcome."""
    data = Dataset(spark, data_dir)
    store = create_store(spark)
    examples = materialize(risk.build_risk_examples(data.metrics, data.incidents))
    risk.train_risk_model(store, examples, cutoff, now)
    return risk.predict_risk(
        store, risk.filter_resolved_examples(examples, cutoff, now)
    )


def risk_model_experiments(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_END,
    now: datetime = NOW,
) -> DataFrame:
    """Train several risk models and return their hyperparameters, evaluation metrics and paths, flagging the best."""
    data = Dataset(spark, data_dir)
    examples = materialize(risk.build_risk_examples(data.metrics, data.incidents))
    return risk.run_risk_experiments(
        create_store(spark), examples, cutoff - VALIDATION_PERIOD, cutoff, now
    )


def incident_type_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Return the predicted and reported type of each incident at or after the cutoff."""
    data = Dataset(spark, data_dir)
    store = create_store(spark)
    examples = materialize(
        incident_type.build_incident_examples(data.incidents, data.metrics)
    )
    incident_type.train_type_model(store, examples, cutoff)
    return incident_type.predict_types(
        store, examples.filter(col("event_time") >= timestamp_literal(cutoff))
    )


def cpu_forecast(
    spark: SparkSession, data_dir: str, day: date = LAST_DATE
) -> DataFrame:
    """Return forecast and actual hourly CPU usage for each service on the given day."""
    return forecast.cpu_forecast(Dataset(spark, data_dir).metrics, day)


def service_load_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group services into five clusters by load profile."""
    return load_clusters.service_load_clusters(Dataset(spark, data_dir).metrics)
