"""Commands that stream from a raw folder. Without ``--every``, they process all available files and stop."""

from argparse import Namespace

from pyspark.sql.streaming import DataStreamWriter

from tripflow import catalog
from tripflow.cli.command import Outcome, UsageError, command
from tripflow.cli.options import Context
from tripflow.sinks.ledger import entries_to_df
from tripflow.sources.trip_files import stream_raw_trips
from tripflow.streaming.monthly import curate_files
from tripflow.streaming.running import run_available_now, start_with_interval


def _run_stream(context: Context, options: Namespace, writer: DataStreamWriter) -> None:
    context.fit_to(options.raw)
    if options.every:
        start_with_interval(
            context.spark, writer, options.progress, options.every
        ).awaitTermination()
    else:
        run_available_now(context.spark, writer, options.progress)


@command("--raw --zones --store --progress", optional="--rules --every")
def watch(context: Context, options: Namespace) -> Outcome:
    """Curate files that have landed since the last run, once or continuously."""
    _run_stream(
        context,
        options,
        curate_files(options.raw, context.zones, context.store, options.rules),
    )
    return Outcome(
        entries_to_df(context.spark, context.store.ledger.latest().values()),
        "state = 'unreadable'",
    )


@command(
    "--raw --into --progress", optional="--zones --every", choices=catalog.LIVE_TABLES
)
def follow(context: Context, options: Namespace) -> Outcome:
    """Update a live table from newly landed files, once or continuously."""
    table = catalog.LIVE_TABLES[options.name](context.spark, options.into)
    required = catalog.required_arguments(table.follow)
    inputs = (
        {"raw": stream_raw_trips(context.spark, options.raw)}
        if "raw" in required
        else {"raw_root": options.raw}
    )
    if "zones" in required:
        if not options.zones:
            raise UsageError(f"{options.name} needs --zones")
        inputs["zones"] = context.zones
    _run_stream(context, options, table.follow(**inputs))
    return Outcome(table.read())
