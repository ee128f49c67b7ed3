"""Apply a retention policy by moving expired pickup date partitions to an archive with the same layout."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow import folders
from tripflow.functions.numbers import finite_sum
from tripflow.schema import DAY, MONTH
from tripflow.session import literal_table
from tripflow.sinks.ledger import FINISHED
from tripflow.sinks.partitioned import PartitionedTable
from tripflow.sinks.store import CuratedStore


def _archive_old_partitions(
    table: PartitionedTable, archive: PartitionedTable, months: set[int], cutoff: date
) -> dict[int, int]:
    """Archive partitions dated before ``cutoff`` and return the retained row count per month."""
    spark, trips = table.spark, table.read(months)
    expired_day = F.when(F.col(DAY) < cutoff, F.col(DAY).cast("string"))
    can_rename = folders.is_same_filesystem(spark, table.root, archive.root)
    retained_counts = dict.fromkeys(months, 0)
    partitions_to_copy = {}
    for month, day, row_count in trips.groupBy(MONTH, expired_day).count().collect():
        source_path, target_path = (
            f"{tbl.folder(month)}/{DAY}={day}" for tbl in (table, archive)
        )
        if day is None:
            retained_counts[month] = row_count
        elif can_rename and not folders.exists(spark, target_path):
            folders.move(spark, source_path, target_path)
        else:
            partitions_to_copy[source_path] = month
    if partitions_to_copy:
        archive.overwrite_partitions(
            table.read(partitions_to_copy.values()).where(F.col(DAY) < cutoff)
        )
        table.empty_folders(partitions_to_copy)
    return retained_counts


def archive_before(store: CuratedStore, archive: CuratedStore, cutoff: date) -> None:
    """Archive pickups before ``cutoff`` for all finished months and update the ledger's row counts.

    Partition folders are renamed where possible to avoid rewriting data. Otherwise the partition is copied,
    and the source is emptied only after the copy completes. Archiving a partition again after its month was
    re-curated overwrites the earlier copy. Rows with a null pickup date are retained. Safe to rerun if interrupted.
    """
    archive_roots = {
        f"{name} archive": table.root for name, table in archive.outputs.items()
    }
    folders.require_disjoint_paths(
        store.spark,
        clean=store.clean.root,
        quarantine=store.quarantine.root,
        **archive_roots,
    )
    finished = {
        month: entry
        for month, entry in store.ledger.latest().items()
        if entry.state == FINISHED
    }
    clean_counts, quarantine_counts = (
        _archive_old_partitions(table, archive.outputs[name], set(finished), cutoff)
        for name, table in store.outputs.items()
    )
    updated = {
        finished[m]._replace(
            clean_rows=clean_counts[m], quarantined_rows=quarantine_counts[m]
        )
        for m in finished
    }
    store.ledger.record(sorted(updated.difference(finished.values())))


def retention_report(store: CuratedStore, archive: CuratedStore) -> DataFrame:
    """Return retained and archived row counts and sums of absolute amounts per finished month and output."""
    tagged_dfs = [
        table.read().select(
            MONTH,
            DAY,
            "total_amount",
            F.lit(name).alias("output_name"),
            F.lit(tier).alias("place"),
        )
        for tier, tier_store in (("kept", store), ("archived", archive))
        for name, table in tier_store.outputs.items()
    ]
    totals = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(MONTH, "output_name")
        .pivot("place", ["kept", "archived"])
        .agg(
            F.count("place").alias("rows"),
            finite_sum(F.abs("total_amount")).alias("amount"),
            F.min(DAY).alias("from"),
        )
    )
    report_keys = [
        (month, name)
        for month in sorted(store.ledger.months(FINISHED))
        for name in store.outputs
    ]
    count_columns = ["kept_rows", "archived_rows"]
    return (
        literal_table(store.spark, report_keys, {MONTH: "int", "output_name": "string"})
        .join(
            totals.withColumnRenamed("kept_from", "first_kept_date"),
            [MONTH, "output_name"],
            "left",
        )
        .fillna(0, count_columns)
        .select(
            MONTH,
            "output_name",
            *count_columns,
            "kept_amount",
            "archived_amount",
            "first_kept_date",
        )
    )
