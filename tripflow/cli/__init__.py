"""Download, curate, load and analyse monthly taxi trip files with Spark."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tripflow import catalog, folders
from tripflow.cli import analysis, stages, streams, upkeep
from tripflow.cli.command import Command, Outcome, UsageError
from tripflow.cli.options import COMMON_OPTIONS, OPTIONS, Context
from tripflow.scratch import materialize, scratch_scope
from tripflow.session import build_session

log = logging.getLogger(__name__)

# Exit code for a command that completed but whose report contains rows that need attention.
EXIT_NEEDS_ATTENTION = 3

COMMANDS = [
    command
    for module in (stages, upkeep, streams, analysis)
    for command in vars(module).values()
    if isinstance(command, Command)
]


def _add_arguments(parser: argparse.ArgumentParser, command: Command) -> None:
    parser.set_defaults(run=command.run)
    if command.choices:
        parser.add_argument(
            "name",
            choices=command.choices,
            metavar="NAME",
            help="one of those listed below",
        )
        parser.epilog = "\n".join(
            f"{name:28}{catalog.get_doc_summary(job)}"
            for name, job in command.choices.items()
        )
        parser.formatter_class = argparse.RawDescriptionHelpFormatter
    for option in (*command.required, *command.optional, *COMMON_OPTIONS):
        parser.add_argument(
            option, required=option in command.required, **OPTIONS[option]
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the top-level argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="tripflow",
        description=__doc__,
        epilog="An argument @FILE stands for the arguments in that file, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for command in COMMANDS:
        summary = catalog.get_doc_summary(command.run)
        _add_arguments(
            subparsers.add_parser(
                command.run.__name__, help=summary, description=summary
            ),
            command,
        )
    return parser


def _emit_report(
    spark: SparkSession, result: Outcome, options: argparse.Namespace
) -> int:
    """Print and optionally save a report, computing it only once, and return the exit code."""
    report = result.report
    if options.out:
        report.write.parquet(options.out)
        report = spark.read.schema(report.schema).parquet(options.out)
    elif result.trouble:
        report = materialize(report)
    report.orderBy(*report.columns[:3]).show(options.show, truncate=False)
    if result.trouble and (flagged_count := report.where(result.trouble).count()):
        log.warning("rows of the report where %s: %d", result.trouble, flagged_count)
        return EXIT_NEEDS_ATTENTION
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(name)s: %(message)s", filename=options.log
    )
    logging.getLogger("tripflow").setLevel(logging.INFO)
    spark = build_session(f"tripflow {options.run.__name__}", dict(options.conf))
    try:
        if options.out and folders.exists(spark, options.out):
            raise UsageError(f"--out {options.out} exists already")
        with scratch_scope(spark):
            return _emit_report(
                spark, options.run(Context(spark, options), options), options
            )
    except UsageError as error:
        parser.error(str(error))
