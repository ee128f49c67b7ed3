"""Compact the clean table by pickup date, so late-arriving trips share a partition with the rest of their day."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow import folders
from tripflow.functions.numbers import finite_sum
from tripflow.operators.parcels import rebalance_in_batches
from tripflow.schema import DAY, MONTH, PICKUP
from tripflow.session import overridden
from tripflow.sinks.partitioned import PartitionedTable

# Coalescing small days into target-sized tasks would not produce larger files, and the sorts would spill.
_NO_COALESCE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionNum": "100000"
}


def compact_by_day(
    clean_table: PartitionedTable, root: str, target_bytes: int = 512 * 1024 * 1024
) -> PartitionedTable:
    """Write all clean trips to a separate root, partitioned only by pickup date, and return the new table.

    Each day gets one file per ``target_bytes`` of shuffle data. Trips are shuffled as compressed columns,
    so this is also the approximate file size.
    """
    folders.require_disjoint_paths(
        clean_table.spark, clean=clean_table.root, compacted=root
    )
    compacted = PartitionedTable(
        clean_table.spark, root, clean_table.layout, (DAY,), (PICKUP,), target_bytes
    )
    trips = clean_table.read()
    with overridden(clean_table.spark, _NO_COALESCE_SETTINGS):
        replace(compacted, gather=False).overwrite(rebalance_in_batches(trips, DAY))
    source_count = trips.count()
    compacted_count = compacted.read().count()
    if source_count != compacted_count:
        raise RuntimeError(
            f"compaction read {source_count} trips but {root} holds {compacted_count}"
        )
    return compacted


def describe_day_partitions(compacted: PartitionedTable) -> DataFrame:
    """Return summary statistics and the file count for each daily partition."""
    file_stats = (
        compacted.read()
        .withColumn("file", F.input_file_name())
        .groupBy(DAY, MONTH, "file")
        .agg(
            F.count("*").alias("trips"),
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
            finite_sum("total_amount").alias("total_amount"),
        )
    )
    return file_stats.groupBy(DAY).agg(
        F.sum("trips").alias("trips"),
        F.count_distinct(MONTH).alias("source_months"),
        F.min("first_pickup").alias("first_pickup"),
        F.max("last_pickup").alias("last_pickup"),
        F.sum("total_amount").alias("total_amount"),
        F.count_distinct("file").alias("file_count"),
    )
