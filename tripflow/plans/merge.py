"""Merge corrected monthly files into a keyed trip table that records the last merge action for each trip."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.cleaning import (
    DEDUP_KEY,
    clean_trips,
    complete,
    deduplicate_valid_trips,
)
from tripflow.operators.joins import null_safe_join
from tripflow.rules import DEFAULT_RULES, Rules
from tripflow.schema import CLEAN_SCHEMA
from tripflow.sinks.partitioned import PartitionedTable, trip_table
from tripflow.sources.trip_files import RawTripBatch

log = logging.getLogger(__name__)

_INGESTION_TIMESTAMP = "ingestion_timestamp"
_COMPARED_COLUMNS = [
    name for name in CLEAN_SCHEMA if name not in (*DEDUP_KEY, _INGESTION_TIMESTAMP)
]


def merge_target(spark: SparkSession, root: str) -> PartitionedTable:
    """Return a table with the clean schema plus a ``last_action`` column."""
    return trip_table(spark, root, {**CLEAN_SCHEMA, "last_action": "string"})


def seed_target(
    target: PartitionedTable,
    delivery: RawTripBatch,
    zones: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Load the initial version of each delivered month into the target, marking all rows ``unchanged``."""

    def enrich(df: DataFrame) -> DataFrame:
        return complete(df, zones, rules).withColumn("last_action", F.lit("unchanged"))

    target.replace(
        deduplicate_valid_trips(delivery.trips, rules), delivery.months, enrich
    )


def merged_trips(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return the result of merging a new source snapshot into the target rows for the same months.

    Each source trip is marked ``inserted``, ``updated`` or ``unchanged``. Unchanged trips keep their
    existing ingestion timestamp. Target trips missing from the source are treated as deletes and omitted.
    """
    values = F.struct(*_COMPARED_COLUMNS)
    existing = target_df.select(
        *DEDUP_KEY, values.alias("_values"), F.col(_INGESTION_TIMESTAMP).alias("_stamp")
    )
    is_unchanged = values == F.col("_values")
    action = (
        F.when(F.isnull("_values"), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return (
        null_safe_join(source_df, existing, DEDUP_KEY, "left")
        .withColumn("last_action", action)
        .withColumn(
            _INGESTION_TIMESTAMP,
            F.expr(f"if(last_action = 'unchanged', _stamp, {_INGESTION_TIMESTAMP})"),
        )
        .drop("_values", "_stamp")
    )


def merge_delivery(
    target: PartitionedTable,
    delivery: RawTripBatch,
    zones: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Curate the delivered files and apply their inserts, updates and deletes to the target.

    Only the delivered months are read and rewritten. Existing rows remain until all new rows are
    written, so an interrupted job can be rerun and unchanged trips keep their ingestion timestamp.
    """
    merged = merged_trips(
        target.read(delivery.months), clean_trips(delivery.trips, zones, rules)
    )
    target.replace(merged, delivery.months)
    log.info("merged new issues of months %s", delivery.months)
