"""CLI commands for verifying, correcting and republishing curated trips."""

from argparse import Namespace

from tripflow.cli.command import Outcome, UsageError, command
from tripflow.cli.options import DATABASE_OPTIONS, Context
from tripflow.plans import compaction, month_folders, verification
from tripflow.plans import release as releasing
from tripflow.plans.daily_summary import BY_LOCATION, DailySummary
from tripflow.plans.gate import validate_and_publish
from tripflow.plans.load import reconcile_loaded
from tripflow.plans.merge import merge_delivery, merge_target
from tripflow.plans.retention import archive_before, retention_report
from tripflow.plans.star_schema import publish_star_schema
from tripflow.plans.versions import VersionedStore
from tripflow.plans.zone_versions import restate_names, zone_versions
from tripflow.schema import MONTH
from tripflow.scratch import materialize
from tripflow.session import literal_table
from tripflow.sinks.ledger import entries_to_df
from tripflow.sinks.partitioned import trip_table
from tripflow.sinks.store import CuratedStore
from tripflow.sources.zones import read_zone_files


@command("--store", optional="--rules")
def verify(context: Context, options: Namespace) -> Outcome:
    """Check the stored trips against the ledger and the rules."""
    return Outcome(
        verification.verify(context.whole_store, options.rules), "NOT is_sound"
    )


@command("--months --store --url --table", optional=DATABASE_OPTIONS)
def reconcile(context: Context, options: Namespace) -> Outcome:
    """Reconcile an entire database table against the clean trips for the given months, by day."""
    return Outcome(
        reconcile_loaded(context.whole_store.clean, options.months, context.warehouse),
        "NOT in_sync",
    )


@command("--store")
def release(context: Context, options: Namespace) -> Outcome:
    """Move quarantined trips that fail only the passenger count check to the clean table."""
    return Outcome(releasing.release(context.whole_store))


@command("--store --zones --editions", optional="--rules")
def restate(context: Context, options: Namespace) -> Outcome:
    """Update stored trips with the zone names in effect on their pickup date."""
    versions_df = materialize(
        zone_versions(context.zones, read_zone_files(context.spark, options.editions))
    )
    return Outcome(restate_names(context.whole_store.clean, versions_df, options.rules))


@command("--months --raw --zones --into", optional="--rules")
def merge(context: Context, options: Namespace) -> Outcome:
    """Merge landed files into a keyed trip table that records each trip's last change."""
    target = merge_target(context.spark, options.into)
    merge_delivery(target, context.delivery, context.zones, options.rules)
    return Outcome(
        target.read(context.delivery.months).groupBy(MONTH, "last_action").count()
    )


@command("--months --raw --zones --into", optional="--rules --max-loss")
def gate(context: Context, options: Namespace) -> Outcome:
    """Write each month's clean trips to the "published" table, or to "held" if too many rows are rejected."""
    published, held = (
        trip_table(context.spark, f"{options.into}/{name}")
        for name in ("published", "held")
    )
    results_df = validate_and_publish(
        context.delivery.trips,
        context.zones,
        published,
        held,
        options.max_loss,
        options.rules,
    )
    return Outcome(results_df, "NOT is_published")


@command("--store --into")
def compact(context: Context, options: Namespace) -> Outcome:
    """Write a copy of the clean table partitioned by pickup date."""
    return Outcome(
        compaction.describe_day_partitions(
            compaction.compact_by_day(context.whole_store.clean, options.into)
        )
    )


@command("--months --store --into")
def summarise(context: Context, options: Namespace) -> Outcome:
    """Refresh the daily summary by pickup location for the given months."""
    summary = DailySummary(context.spark, options.into, BY_LOCATION)
    summary.refresh(context.trips, context.store.without_unfinished(options.months))
    return Outcome(summary.read())


@command("--store --zones --into", optional="--months")
def star(context: Context, options: Namespace) -> Outcome:
    """Publish the clean trips as a star schema of fact and dimension tables."""
    row_counts = [
        (name, df.count())
        for name, df in publish_star_schema(
            context.trips, context.zones, options.into
        ).items()
    ]
    return Outcome(
        literal_table(
            context.spark, row_counts, {"table_name": "string", "row_count": "bigint"}
        )
    )


@command("--months --clean --quarantine --store")
def adopt(context: Context, options: Namespace) -> Outcome:
    """Import curated trips from YYYY/MM folders into a store."""
    context.fit_to(options.clean)
    entries = month_folders.import_months(
        options.clean, options.quarantine, options.months, context.store
    )
    return Outcome(entries_to_df(context.spark, entries))


@command("--months --clean --quarantine --store")
def export(context: Context, options: Namespace) -> Outcome:
    """Export trips from a store to YYYY/MM folders."""
    entries = month_folders.export(
        context.whole_store, options.months, options.clean, options.quarantine
    )
    return Outcome(entries_to_df(context.spark, entries))


@command("--store --into --keep-from")
def archive(context: Context, options: Namespace) -> Outcome:
    """Move trips picked up before the cutoff date from the store to an archive."""
    archive_store = CuratedStore.under(context.spark, options.into)
    archive_before(context.store, archive_store, options.keep_from)
    return Outcome(retention_report(context.store, archive_store))


@command("--months --raw --zones --into", optional="--rules")
def publish(context: Context, options: Namespace) -> Outcome:
    """Curate landed files and publish them as a new store version, retaining earlier versions."""
    store = VersionedStore(context.spark, options.into)
    return Outcome(
        store.describe(store.publish(context.delivery, context.zones, options.rules))
    )


@command("--months --into --version")
def rollback(context: Context, options: Namespace) -> Outcome:
    """Roll back the given months of a versioned store to an earlier version."""
    store = VersionedStore(context.spark, options.into)
    if options.version not in store.versions():
        raise UsageError(f"the versions of {options.into} are: {store.versions()}")
    return Outcome(store.describe(store.roll_back(options.months, options.version)))
