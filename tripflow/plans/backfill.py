"""Backfill historical files whose column types differ due to schema drift."""

from pyspark.sql import DataFrame

from tripflow.plans.curate import curate
from tripflow.plans.inventory import month_totals
from tripflow.rules import DEFAULT_RULES, Rules
from tripflow.schema import MONTH
from tripflow.session import literal_table
from tripflow.sinks.store import CuratedStore
from tripflow.sources.archive import Archive
from tripflow.sources.trip_files import RawTripBatch


def backfill(
    archive: Archive,
    zones: DataFrame,
    store: CuratedStore,
    rules: Rules = DEFAULT_RULES,
    months_at_once: int = 48,
) -> DataFrame:
    """Conform every readable file to the declared schema and curate it. Unreadable files are logged.

    Returns one row per curated month with its row counts, the number of values that could not be cast
    to their declared type, and the total amount charged for its clean trips.
    """
    cast_failures = archive.unfit_values()
    months = tuple(sorted(cast_failures))
    entries = curate(
        RawTripBatch(archive.conformed(months), months),
        zones,
        store,
        rules,
        months_at_once=months_at_once,
    )
    read_stats = [
        (entry.source_month, entry.raw_rows, cast_failures[entry.source_month])
        for entry in entries
    ]
    schema = {MONTH: "int", "raw_rows": "bigint", "unfit_values": "bigint"}
    return literal_table(store.spark, read_stats, schema).join(
        month_totals(store, months), MONTH
    )
