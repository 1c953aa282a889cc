"""Commands for model training and batch inference on a store."""

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, desc

from pulsekeep.cli.options import (
    NOW_OPTION,
    OUTPUT_OPTION,
    STORE_OPTION,
    CommandRegistry,
    Option,
    resolve_now,
    write_or_show,
    moment,
)
from pulsekeep.functions.times import (
    MICROS_PER_HOUR,
    hour_start,
    timestamp_literal,
    add_micros,
)
from pulsekeep.models import incident_type, risk
from pulsekeep.runtime import materialize
from pulsekeep.sources.store import Store

command = CommandRegistry()

CUTOFF_OPTION = Option(
    "--cutoff",
    type=moment,
    required=True,
    help="learn from the time before this, and measure on the rest",
)


@command(STORE_OPTION, CUTOFF_OPTION, NOW_OPTION)
def train_risk(spark: SparkSession, arguments: Namespace) -> None:
    """Train and save the service risk model."""
    store = Store(spark, arguments.store)
    examples = materialize(
        risk.build_risk_examples(store.metrics.read(), store.incidents.read())
    )
    training_run = risk.train_risk_model(
        store, examples, arguments.cutoff, resolve_now(arguments)
    )
    print(f"saved {training_run.folder.path}: {training_run.quality}")


@command(STORE_OPTION, NOW_OPTION, OUTPUT_OPTION)
def predict_risk(spark: SparkSession, arguments: Namespace) -> None:
    """Rank services by predicted risk as of the last complete hour, using the saved model."""
    store = Store(spark, arguments.store)
    last_full_hour = add_micros(
        hour_start(timestamp_literal(resolve_now(arguments))), -MICROS_PER_HOUR
    )
    examples = risk.build_risk_examples(
        store.metrics.read(), store.incidents.read()
    ).filter(col("hour_start") == last_full_hour)
    write_or_show(
        risk.predict_risk(store, examples).drop("had_incident").orderBy(desc("risk")),
        arguments,
    )


@command(STORE_OPTION, CUTOFF_OPTION)
def train_incident_types(spark: SparkSession, arguments: Namespace) -> None:
    """Train and save the incident type classifier."""
    store = Store(spark, arguments.store)
    examples = materialize(
        incident_type.build_incident_examples(
            store.incidents.read(), store.metrics.read()
        )
    )
    training_run = incident_type.train_type_model(store, examples, arguments.cutoff)
    print(f"saved {training_run.folder.path}: {training_run.quality}")


@command(STORE_OPTION, Option("--since", type=moment, required=True), OUTPUT_OPTION)
def suggest_incident_types(spark: SparkSession, arguments: Namespace) -> None:
    """Predict the type of each recent incident using the saved model."""
    store = Store(spark, arguments.store)
    recent_incidents = store.incidents.read().filter(
        col("event_time") >= timestamp_literal(arguments.since)
    )
    write_or_show(
        incident_type.predict_types(
            store,
            incident_type.build_incident_examples(
                recent_incidents, store.metrics.read()
            ),
        ),
        arguments,
    )
