"""ETL commands that move monthly trip data from the publisher to the warehouse."""

from argparse import Namespace

from tripflow.cli.command import Outcome, UsageError, command
from tripflow.cli.options import DATABASE_OPTIONS, STORE_OPTIONS, Context
from tripflow.plans import backfill as backfilling
from tripflow.plans import curate as curation
from tripflow.plans.end_to_end import run_stages
from tripflow.plans.extract import fetch_missing, repair_landed
from tripflow.plans.load import (
    LOADED_LAYOUT,
    append_months,
    insert_months,
    receipt_table,
    sync_months,
)
from tripflow.session import literal_table
from tripflow.sinks.ledger import entries_to_df
from tripflow.sinks.month_folders import month_folders
from tripflow.sources import raw_folder
from tripflow.sources.archive import schema_drift


@command("--months --source --raw", optional="--downloads")
def extract(context: Context, options: Namespace) -> Outcome:
    """Download the monthly files that are missing from the raw folder."""
    report = fetch_missing(
        context.spark, context.publisher, options.raw, options.months
    )
    return Outcome(report, "fetch_status = 'failed'")


@command("--months --source --raw", optional="--downloads")
def repair(context: Context, options: Namespace) -> Outcome:
    """Re-download landed files that differ from the publisher's copies."""
    report = repair_landed(
        context.spark, context.publisher, options.raw, options.months
    )
    return Outcome(report, "file_action = 'unverified'")


@command("--months --raw")
def audit(context: Context, options: Namespace) -> Outcome:
    """List present, missing, empty and unexpected files in the raw folder."""
    manifest = raw_folder.build_manifest(context.spark, options.months)
    landed_files = raw_folder.merge_month_parts(
        raw_folder.list_raw_files(context.spark, options.raw)
    )
    return Outcome(
        raw_folder.audit_manifest(manifest, landed_files), "file_state != 'present'"
    )


@command("--months --raw")
def inspect(context: Context, options: Namespace) -> Outcome:
    """Report which landed files are readable with the declared schema, along with control totals."""
    return Outcome(context.archive.control_totals(), "read_status != 'ok'")


@command("--raw")
def drift(context: Context, options: Namespace) -> Outcome:
    """Report schema drift between the landed files and the declared schema."""
    return Outcome(schema_drift(context.spark, options.raw))


@command("--months --raw --zones", optional=f"{STORE_OPTIONS} --rules --resume")
def curate(context: Context, options: Namespace) -> Outcome:
    """Process landed files into clean and quarantined trips."""
    job = curation.resume if options.resume else curation.curate
    store = context.outputs
    entries = job(
        context.delivery, context.zones, store, options.rules, expected=options.months
    )
    return Outcome(entries_to_df(context.spark, entries), "state != 'finished'")


@command("--months --raw --zones --store", optional="--rules")
def backfill(context: Context, options: Namespace) -> Outcome:
    """Curate historical files whose column types have drifted, skipping corrupt files."""
    return Outcome(
        backfilling.backfill(
            context.archive, context.zones, context.store, options.rules
        )
    )


@command(
    "--months --url --table",
    optional=f"--store --clean {DATABASE_OPTIONS} --sync --insert-only",
)
def load(context: Context, options: Namespace) -> Outcome:
    """Load clean trips into a database table, from a store or directly from YYYY/MM folders."""
    if bool(options.store) == bool(options.clean):
        raise UsageError("give either --store or --clean")
    if options.sync and options.insert_only:
        raise UsageError("--sync has to delete rows, so it excludes --insert-only")
    if options.store:
        clean_table = context.store.clean
        months = context.store.without_unfinished(options.months)
    else:
        clean_table = month_folders(context.spark, options.clean)
        months = options.months
    if options.insert_only:
        inserted = insert_months(clean_table, months, context.warehouse)
        return Outcome(literal_table(context.spark, inserted.items(), LOADED_LAYOUT))
    job = sync_months if options.sync else append_months
    return Outcome(
        receipt_table(context.spark, job(clean_table, months, context.warehouse))
    )


@command(
    "--months --source --raw --zones --url --table",
    optional=f"{STORE_OPTIONS} {DATABASE_OPTIONS} --rules --downloads --incremental",
)
def run(context: Context, options: Namespace) -> Outcome:
    """Run the extract, curate and load stages end to end."""
    report = run_stages(
        options.months,
        context.publisher,
        options.raw,
        context.zones,
        context.outputs,
        context.warehouse,
        options.rules,
        options.incremental,
    )
    return Outcome(report, "fetch_status = 'failed' OR raw_rows IS NULL")
