"""Curate raw monthly files into the clean and quarantine tables, tracking progress in the ledger."""

import logging
from collections.abc import Iterable
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame

from tripflow.operators.cleaning import (
    complete,
    quarantined_trips,
    deduplicate_valid_trips,
)
from tripflow.rules import DEFAULT_RULES, Rules
from tripflow.session import run_concurrently
from tripflow.sinks.ledger import FINISHED, MISSING, STARTED, UNREADABLE, LedgerEntry
from tripflow.sinks.partitioned import PartitionedTable
from tripflow.sinks.store import CuratedStore
from tripflow.sources.trip_files import RawTripBatch, read_month

log = logging.getLogger(__name__)


def write_clean(
    delivery: RawTripBatch,
    zones: DataFrame,
    table: PartitionedTable,
    rules: Rules = DEFAULT_RULES,
) -> dict[int, int]:
    """Overwrite the delivered months in a clean table and return the row count written per month.

    One shuffle deduplicates, and a second rebalances each day into a few files, splitting skewed days.
    Zone names and features are added at write time, so neither shuffle carries those columns.
    """
    deduplicated = deduplicate_valid_trips(delivery.trips, rules)
    return table.replace(
        deduplicated, delivery.months, widen=partial(complete, zones=zones, rules=rules)
    )


def write_quarantine(
    delivery: RawTripBatch,
    zones: DataFrame,
    table: PartitionedTable,
    rules: Rules = DEFAULT_RULES,
) -> dict[int, int]:
    """Overwrite the delivered months in a quarantine table and return the row count written per month."""
    return table.replace(
        quarantined_trips(delivery.trips, zones, rules), delivery.months
    )


def _record_skipped_months(
    store: CuratedStore, missing: set[int], unreadable: set[int]
) -> list[LedgerEntry]:
    if missing:
        log.warning("no raw file for months %s", sorted(missing))
    states = dict.fromkeys(missing, MISSING) | dict.fromkeys(unreadable, UNREADABLE)
    if not states:
        return []
    # A month curated before its file became missing or unreadable keeps its output, so keep its ledger entry too.
    curated = {
        month
        for month, entry in store.ledger.latest().items()
        if entry.state in (STARTED, FINISHED)
    }
    store.ledger.record(
        [
            LedgerEntry(month, state)
            for month, state in states.items()
            if month not in curated
        ]
    )
    return [
        LedgerEntry(month, states[month]) for month in (missing - curated) | unreadable
    ]


def _curate_batch(
    delivery: RawTripBatch, zones: DataFrame, store: CuratedStore, rules: Rules
) -> list[LedgerEntry]:
    # Counting opens every file, so a truncated file fails here, before anything is written.
    raw_counts = delivery.row_counts()
    store.ledger.record([LedgerEntry(month, STARTED) for month in delivery.months])
    write_tasks = [
        partial(write_clean, delivery, zones, store.clean, rules),
        partial(write_quarantine, delivery, zones, store.quarantine, rules),
    ]
    clean_counts, quarantine_counts = run_concurrently(store.spark, write_tasks)
    entries = [
        LedgerEntry(m, FINISHED, raw_counts[m], clean_counts[m], quarantine_counts[m])
        for m in delivery.months
    ]
    store.ledger.record(entries)
    for entry in entries:
        log.info("month %d %s: %d raw, %d clean and %d quarantined rows", *entry)
    return entries


def curate(
    delivery: RawTripBatch,
    zones: DataFrame,
    store: CuratedStore,
    rules: Rules = DEFAULT_RULES,
    expected: Iterable[int] = (),
    months_at_once: int = 12,
) -> list[LedgerEntry]:
    """Overwrite the clean and quarantine partitions of each delivered month and return the ledger entries.

    Months are processed in batches of up to ``months_at_once``, so an interruption loses at most one batch.
    Months are independent, and those outside the delivery are untouched. A month is marked finished
    only after both outputs are written. ``expected`` months without a file are recorded as missing.
    Unreadable months are reported as such and keep any existing output.
    """
    unreadable = set(delivery.unreadable)
    entries = _record_skipped_months(
        store, set(expected) - set(delivery.months) - unreadable, unreadable
    )
    for months in batched(delivery.months, months_at_once):
        entries += _curate_batch(delivery.only(months), zones, store, rules)
    return sorted(entries)


def curate_file(
    path: str,
    month: int,
    zones: DataFrame,
    store: CuratedStore,
    rules: Rules = DEFAULT_RULES,
) -> LedgerEntry:
    """Curate a single file from any path as the given month. Used for the monthly run."""
    delivery = read_month(store.spark, path, month)
    # Decode one row to fail fast on column type drift, before the ledger marks the month as started.
    delivery.trips.first()
    return _curate_batch(delivery, zones, store, rules)[0]


def resume(
    delivery: RawTripBatch,
    zones: DataFrame,
    store: CuratedStore,
    rules: Rules = DEFAULT_RULES,
    expected: Iterable[int] = (),
) -> list[LedgerEntry]:
    """Run ``curate`` only for months that are not marked finished in the ledger.

    Any partial output left for those months by an interrupted run is fully overwritten.
    """
    finished = store.ledger.months(FINISHED)
    return curate(
        delivery.only(set(delivery.months) - finished),
        zones,
        store,
        rules,
        set(expected) - finished,
    )
