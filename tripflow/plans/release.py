"""Reprocess quarantined trips under a relaxed rule that allows a zero passenger count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.features import null_as_false
from tripflow.functions.validity import is_valid
from tripflow.operators.cleaning import (
    DEDUP_KEY,
    DEDUP_ORDER,
    to_clean_schema,
    count_rows_by_month,
)
from tripflow.operators.joins import null_safe_join
from tripflow.operators.survivors import flag_first
from tripflow.schema import MEASURES, MONTH
from tripflow.scratch import materialize
from tripflow.session import run_concurrently
from tripflow.sinks.ledger import FINISHED, STARTED, LedgerEntry
from tripflow.sinks.store import CuratedStore


def mark_releases(
    quarantine_df: DataFrame,
    clean_df: DataFrame,
    relaxed_measure: str = "passenger_count",
) -> DataFrame:
    """Add an ``is_released`` flag to the quarantined rows.

    A row is a candidate if ``relaxed_measure`` is zero and the row is otherwise valid. One
    candidate per deduplication key is released, unless that key already exists in the clean table.
    """
    other_measures = [measure for measure in MEASURES if measure != relaxed_measure]
    is_candidate = null_as_false(
        (F.col(relaxed_measure) == 0) & is_valid(other_measures)
    )
    order_by = [*DEDUP_ORDER, "store_and_fwd_flag"]
    candidates = flag_first(
        quarantine_df.where(is_candidate), DEDUP_KEY, order_by, "_first"
    )
    existing_keys = clean_df.select(*DEDUP_KEY, F.lit(True).alias("_taken"))
    return (
        null_safe_join(candidates, existing_keys, DEDUP_KEY, "left")
        .withColumn("is_released", F.expr("_first AND _taken IS NULL"))
        .drop("_first", "_taken")
        .unionByName(
            quarantine_df.where(~is_candidate).withColumn("is_released", F.lit(False))
        )
    )


def release(
    store: CuratedStore,
    data_version: str = "v1.1",
    relaxed_measure: str = "passenger_count",
) -> DataFrame:
    """Move trips that pass the relaxed rule from quarantine to the clean table and return them.

    The two tables cannot be updated atomically, so the ledger marks the affected months as started during
    the writes. If the job is interrupted at that point, resuming curation rebuilds them from the raw files.
    """
    finished = {
        month: entry
        for month, entry in store.ledger.latest().items()
        if entry.state == FINISHED
    }
    flagged = mark_releases(
        store.quarantine.read(finished), store.clean.read(finished), relaxed_measure
    )
    flagged = materialize(flagged, MONTH)
    released = materialize(to_clean_schema(flagged.where("is_released"), data_version))
    released_counts = dict(count_rows_by_month(released).collect())
    if released_counts:
        store.ledger.record([LedgerEntry(month, STARTED) for month in released_counts])
        run_concurrently(
            store.spark,
            [
                lambda: store.clean.append(released),
                lambda: store.quarantine.replace(
                    flagged.where("NOT is_released"), released_counts
                ),
            ],
        )
        store.ledger.record(
            [
                _adjust_entry_counts(finished[month], count)
                for month, count in released_counts.items()
            ]
        )
    return released


def _adjust_entry_counts(entry: LedgerEntry, count: int) -> LedgerEntry:
    return entry._replace(
        clean_rows=entry.clean_rows + count,
        quarantined_rows=entry.quarantined_rows - count,
    )
