"""Diff and reconcile two datasets. Comparisons are null-safe and treat NaN as equal to NaN."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.schema import CLEAN_SCHEMA, DAY, MONTH, RAW_SCHEMA
from tripflow.sources.trip_files import RawTripBatch


def count_copies(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count each distinct record's occurrences on both sides as ``left_copies`` and ``right_copies``."""
    combined = left.selectExpr(*columns, "true AS is_left").union(
        right.selectExpr(*columns, "false AS is_left")
    )
    return combined.groupBy(*columns).agg(
        F.expr("count_if(is_left) AS left_copies"),
        F.expr("count_if(NOT is_left) AS right_copies"),
    )


def reissue_diff(original: RawTripBatch, reissued: RawTripBatch) -> DataFrame:
    """Return the raw records whose counts differ between a month's original and reissued files."""
    counts = count_copies(
        original.only(reissued.months).trips,
        reissued.only(original.months).trips,
        list(RAW_SCHEMA),
    )
    changed = counts.where("left_copies != right_copies")
    return changed.withColumnsRenamed(
        {"left_copies": "old_copies", "right_copies": "new_copies"}
    )


def _hash_trips(trips: DataFrame) -> DataFrame:
    hash_cols = [
        name for name in CLEAN_SCHEMA if name not in (MONTH, "ingestion_timestamp")
    ]
    # xxhash64 skips nulls, so include a bitmask of the null columns in the hash.
    null_mask = F.expr(
        " | ".join(
            f"if({name} IS NULL, {1 << bit}L, 0L)" for bit, name in enumerate(hash_cols)
        )
    )
    return trips.select(
        DAY,
        *(
            F.xxhash64(F.lit(seed), null_mask, *hash_cols).alias(f"digest_{seed}")
            for seed in (1, 2)
        ),
    )


def reconcile(folder_trips: DataFrame, warehouse_trips: DataFrame) -> DataFrame:
    """Count the warehouse's missing and surplus clean trips per pickup day, relative to the folders.

    Each side is read once, and only a 128-bit digest of each trip is shuffled. The file month
    and the ingestion timestamp are not compared.
    """
    folder_hashes = _hash_trips(folder_trips)
    warehouse_hashes = _hash_trips(warehouse_trips)
    return (
        count_copies(folder_hashes, warehouse_hashes, folder_hashes.columns)
        .groupBy(DAY)
        .agg(
            F.expr("sum(left_copies) AS folder_rows"),
            F.expr("sum(right_copies) AS warehouse_rows"),
            F.expr("sum(greatest(left_copies - right_copies, 0)) AS missing_rows"),
            F.expr("sum(greatest(right_copies - left_copies, 0)) AS surplus_rows"),
        )
        .withColumn("in_sync", F.expr("missing_rows = 0 AND surplus_rows = 0"))
    )
