"""Copy trips between a store and ``YYYY/MM/pickup_date=...`` folders.

Spark cannot read this layout as one table because the two outer levels are not ``column=value`` partitions.
Use ``import_months`` to load existing folders into a store, and ``export`` for consumers that expect the layout.
"""

import logging
from collections.abc import Collection
from functools import partial

from tripflow import folders
from tripflow.session import run_concurrently
from tripflow.sinks.ledger import FINISHED, STARTED, LedgerEntry
from tripflow.sinks.store import CuratedStore

log = logging.getLogger(__name__)


def _month_folder_store(
    store: CuratedStore, clean_root: str, quarantine_root: str
) -> CuratedStore:
    folders.require_disjoint_paths(
        store.spark,
        monthly_clean=clean_root,
        monthly_quarantine=quarantine_root,
        clean=store.clean.root,
        quarantine=store.quarantine.root,
        ledger=store.ledger.root,
    )
    return CuratedStore.in_month_folders(store.spark, clean_root, quarantine_root)


def _copy_months(
    source: CuratedStore, target: CuratedStore, months: Collection[int]
) -> list[dict[int, int]]:
    table_pairs = (source.clean, target.clean), (source.quarantine, target.quarantine)
    return run_concurrently(
        target.spark,
        [partial(dst.replace, src.read(months), months) for src, dst in table_pairs],
    )


def export(
    store: CuratedStore, months: Collection[int], clean_root: str, quarantine_root: str
) -> list[LedgerEntry]:
    """Export the requested months that are marked finished and return their ledger entries."""
    target = _month_folder_store(store, clean_root, quarantine_root)
    latest_entries = store.ledger.latest()
    finished = {
        month
        for month, entry in latest_entries.items()
        if month in months and entry.state == FINISHED
    }
    if unfinished := sorted(set(months) - finished):
        log.warning("not exporting months %s, which are not finished", unfinished)
    _copy_months(store, target, finished)
    return sorted(latest_entries[month] for month in finished)


def import_months(
    clean_root: str, quarantine_root: str, months: Collection[int], store: CuratedStore
) -> list[LedgerEntry]:
    """Import the requested months that have a clean folder and return their ledger entries.

    Rows are copied unchanged, including ingestion timestamps, and the source folders are not modified.
    A month without a quarantine folder is treated as having no quarantined rows.
    """
    source = _month_folder_store(store, clean_root, quarantine_root)
    available = sorted(set(months).intersection(source.clean.parts()))
    if missing := sorted(set(months) - set(available)):
        log.warning("not adopting months %s, which have no clean folder", missing)
    store.ledger.record([LedgerEntry(month, STARTED) for month in available])
    clean_counts, quarantine_counts = _copy_months(source, store, available)
    entries = [
        LedgerEntry(
            month, FINISHED, None, clean_counts[month], quarantine_counts[month]
        )
        for month in available
    ]
    store.ledger.record(entries)
    return entries
