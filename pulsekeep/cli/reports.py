"""Reporting commands that do not modify the store."""

import inspect
from argparse import Namespace
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import SparkSession

from pulsekeep.cli.options import (
    INGESTED_BATCH_OPTION,
    KIND_OPTION,
    KIND_BY_NAME,
    OUTPUT_OPTION,
    MAX_DISPLAY_ROWS,
    STORE_OPTION,
    CommandRegistry,
    Option,
    write_or_show,
    moment,
)
from pulsekeep.functions.times import utc_now
from pulsekeep.jobs import ingest
from pulsekeep.jobs.storage import verify_storage, zone_sizes
from pulsekeep.operators import archive
from pulsekeep.operators.health import score_changes
from pulsekeep.operators.ingest_quality import rejects_by_rule
from pulsekeep.plans.index import PLANS
from pulsekeep.schemas import KINDS
from pulsekeep.sources.store import Store

command = CommandRegistry()

# Parsers for --set values, keyed by the plan parameter's type annotation.
_DATETIME_PARSERS = {
    datetime: moment,
    date: date.fromisoformat,
    Sequence[datetime]: lambda text: [moment(part) for part in text.split(",")],
}
_ARGUMENT_PARSERS = _DATETIME_PARSERS | {
    Decimal: Decimal,
    int: int,
    int | None: int,
    str: str,
}

ZONE_OPTION = Option("--zone", choices=["raw", "processed", "curated"], default="raw")


@command()
def plans(_spark: SparkSession, _arguments: Namespace) -> None:
    """List the plans available to `run`."""
    for name, plan in PLANS.items():
        print(f"{name}: {inspect.getdoc(plan).splitlines()[0]}")


@command(
    Option("plan", choices=PLANS, metavar="PLAN"),
    Option("--data", required=True, help="a store, or a folder of exported tables"),
    Option(
        "--set",
        nargs="+",
        default=[],
        metavar="NAME=VALUE",
        help="keyword arguments of the plan",
    ),
    OUTPUT_OPTION,
)
def run(spark: SparkSession, arguments: Namespace) -> None:
    """Run a plan, such as metrics_summary, and write or print its result.

    The `now` parameter defaults to the current time. All other date and time parameters require --set.
    """
    plan = PLANS[arguments.plan]
    param_types = {
        name: parameter.annotation
        for name, parameter in inspect.signature(plan).parameters.items()
    }
    raw_values = dict(setting.partition("=")[::2] for setting in arguments.set)
    if unknown := [
        name for name in raw_values if param_types.get(name) not in _ARGUMENT_PARSERS
    ]:
        raise SystemExit(f"{arguments.plan} has no setting {', '.join(unknown)}")
    plan_kwargs = {"now": utc_now()} if "now" in param_types else {}
    plan_kwargs |= {
        name: _ARGUMENT_PARSERS[param_types[name]](text)
        for name, text in raw_values.items()
    }
    if missing := [
        name
        for name in param_types
        if param_types[name] in _DATETIME_PARSERS and name not in plan_kwargs
    ]:
        raise SystemExit(
            f"{arguments.plan} needs --set {' '.join(f'{name}=...' for name in missing)}"
        )
    write_or_show(plan(spark, arguments.data, **plan_kwargs), arguments)


@command(STORE_OPTION)
def verify(spark: SparkSession, arguments: Namespace) -> None:
    """Report the existing tables and zones, their data volumes, and the least healthy services."""
    report = verify_storage(Store(spark, arguments.store))
    print("tables:", ", ".join(report.tables))
    print("zones:", ", ".join(report.zones))
    for df in (report.amounts, report.first_keys, report.health):
        df.show(MAX_DISPLAY_ROWS, truncate=False)


@command(
    STORE_OPTION,
    ZONE_OPTION,
    Option("--prefix", nargs="+", default=[""]),
    Option("--limit", type=int, help="only the first keys of each prefix"),
    OUTPUT_OPTION,
)
def list_objects(spark: SparkSession, arguments: Namespace) -> None:
    """List raw zone objects, or the files in another zone, with their sizes."""
    sizes = zone_sizes(Store(spark, arguments.store), arguments.zone, arguments.prefix)
    write_or_show(
        archive.list_objects(sizes, arguments.prefix, arguments.limit), arguments
    )


@command(STORE_OPTION, ZONE_OPTION, Option("--prefix", default=""), OUTPUT_OPTION)
def usage(spark: SparkSession, arguments: Namespace) -> None:
    """Report the object count and total bytes per folder in a zone, optionally under a prefix."""
    sizes = zone_sizes(
        Store(spark, arguments.store), arguments.zone, [arguments.prefix]
    )
    write_or_show(
        archive.usage_by_prefix(sizes, arguments.prefix).orderBy("key_prefix"),
        arguments,
    )


@command(STORE_OPTION, OUTPUT_OPTION)
def rejects(spark: SparkSession, arguments: Namespace) -> None:
    """Count quarantined requests by failed validation rule."""
    quarantine_tables = {
        kind: Store(spark, arguments.store).quarantine(kind.name) for kind in KINDS
    }
    rejected_by_kind = {
        kind: table.read()
        for kind, table in quarantine_tables.items()
        if table.exists()
    }
    if not rejected_by_kind:
        raise SystemExit(f"nothing has been ingested into {arguments.store}")
    write_or_show(rejects_by_rule(rejected_by_kind), arguments)


@command(STORE_OPTION, KIND_OPTION, INGESTED_BATCH_OPTION, OUTPUT_OPTION)
def receipts(spark: SparkSession, arguments: Namespace) -> None:
    """Show the ingestion outcome of each request in a batch."""
    write_or_show(
        ingest.read_receipts(
            Store(spark, arguments.store), KIND_BY_NAME[arguments.kind], arguments.batch
        ),
        arguments,
    )


@command(
    STORE_OPTION,
    Option("--since", type=moment, help="leave out older snapshots"),
    OUTPUT_OPTION,
)
def score_history(spark: SparkSession, arguments: Namespace) -> None:
    """Show health score changes between consecutive snapshots."""
    write_or_show(
        score_changes(Store(spark, arguments.store).snapshots.read(arguments.since)),
        arguments,
    )


@command(STORE_OPTION)
def superseded(spark: SparkSession, arguments: Namespace) -> None:
    """List superseded folders that are eligible for cleanup."""
    for folder in Store(spark, arguments.store).superseded():
        print(folder.path)
