"""Command registration and shared CLI options."""

from argparse import Namespace
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pulsekeep.functions.times import as_utc, utc_now
from pulsekeep.schemas import KINDS

KIND_BY_NAME = {kind.name: kind for kind in KINDS}
MAX_DISPLAY_ROWS = 50

CommandHandler = Callable[[SparkSession, Namespace], None]


class Option:
    """Arguments for a single ``add_argument`` call."""

    def __init__(self, flag: str, **settings: object):
        self.flag = flag
        self.settings = settings


class CommandRegistry:
    """Decorator that registers a function as a subcommand, using its name and docstring as the name and help text."""

    def __init__(self) -> None:
        self.all: list[tuple[CommandHandler, tuple[Option, ...]]] = []

    def __call__(self, *options: Option) -> Callable[[CommandHandler], CommandHandler]:
        def register(handler: CommandHandler) -> CommandHandler:
            self.all.append((handler, options))
            return handler

        return register


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp and convert it to UTC. Naive timestamps are assumed to be UTC."""
    return as_utc(datetime.fromisoformat(text))


STORE_OPTION = Option(
    "--store", required=True, help="the storage location, on any Hadoop file system"
)
BATCH_OPTION = Option(
    "--batch",
    required=True,
    help="a name for this input; a used name takes only the same input again",
)
INGESTED_BATCH_OPTION = Option(
    "--batch", required=True, help="the name that the batch was ingested under"
)
KIND_OPTION = Option("--kind", required=True, choices=KIND_BY_NAME)
SOURCE_OPTION = Option("--source", required=True, help="a landing folder")
NOW_OPTION = Option(
    "--now", type=moment, help="the clock, as ISO 8601 (default: the present)"
)
OUTPUT_OPTION = Option(
    "--output",
    help="a new folder for the whole result as Parquet (default: print its first rows)",
)


def resolve_now(arguments: Namespace) -> datetime:
    """Return the ``--now`` value, defaulting to the current UTC time."""
    return arguments.now or utc_now()


def write_or_show(df: DataFrame, arguments: Namespace) -> None:
    """Write ``df`` as Parquet if ``--output`` is set; otherwise print its first rows."""
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)
