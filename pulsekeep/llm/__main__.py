"""Run one corpus plan from the command line: ``python -m pulsekeep.llm PLAN --data FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from pulsekeep.llm import plans
from pulsekeep.runtime import create_session, job_folder


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected plan and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="pulsekeep.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(title="plans", metavar="PLAN", required=True)
    for name, plan in inspect.getmembers(plans, inspect.isfunction):
        if plan.__module__ == plans.__name__:
            subparser = subparsers.add_parser(
                name, help=plan.__doc__, description=plan.__doc__
            )
            subparser.add_argument(
                "--data",
                required=True,
                help="a folder with documents, labels and embeddings",
            )
            subparser.add_argument(
                "--output",
                required=True,
                help="a new folder for the result, as Parquet",
            )
            subparser.set_defaults(plan=plan)
    args = parser.parse_args(argv)
    spark = create_session()
    with job_folder(spark):
        args.plan(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
