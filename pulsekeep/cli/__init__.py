"""Command-line interface with one subcommand per job."""

import argparse
import inspect
from collections.abc import Sequence

from pulsekeep.cli import batch, learning, reports, streams
from pulsekeep.runtime import create_session, job_folder


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="pulsekeep", description="Service telemetry on Spark."
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for handler, options in (
        *batch.command.all,
        *streams.command.all,
        *learning.command.all,
        *reports.command.all,
    ):
        description = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--keep-work",
            action="store_true",
            help="keep the intermediate tables and say where",
        )
        for option in options:
            subparser.add_argument(option.flag, **option.settings)
    arguments = parser.parse_args(argv)
    spark = create_session()
    with job_folder(spark, keep=arguments.keep_work) as work_dir:
        if arguments.keep_work:
            print(f"intermediate tables are kept in {work_dir}")
        arguments.run(spark, arguments)
