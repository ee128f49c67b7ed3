"""Distributed row numbering for groups of any size.

A window function processes each group in a single task. This module range-partitions the rows instead, so
a large group spans many tasks and only the partition sizes need a running total. The partitions are
materialized first because Spark samples the range boundaries, which could change on recomputation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.joins import null_safe_join
from tripflow.scratch import materialize


def _ascending(columns: Sequence[str]) -> list[Column]:
    return [F.asc_nulls_last(name) for name in columns]


def _range_partition(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    order = _ascending(columns)
    return (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_slice", F.spark_partition_id())
    )


def _with_partition_offsets(
    partitioned: DataFrame, partition_sizes: DataFrame, group: Sequence[str]
) -> DataFrame:
    # These windows process only one row per range partition, regardless of group size.
    group_window = Window.partitionBy(*group)
    offsets = partition_sizes.withColumns(
        {
            "_offset": F.sum("_size").over(group_window.orderBy("_slice"))
            - F.col("_size"),
            "group_size": F.sum("_size").over(group_window),
        }
    )
    return null_safe_join(
        partitioned, materialize(offsets.drop("_size")), ["_slice", *group]
    )


def add_row_numbers(
    df: DataFrame, order: Sequence[str], group: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    ``order`` is ascending with nulls last, and should be unique within a group.
    """
    partitioned = materialize(
        _range_partition(df, [*group, *order]).withColumn(
            "_serial", F.monotonically_increasing_id()
        )
    )
    partition_sizes = partitioned.groupBy("_slice", *group).agg(
        F.count("*").alias("_size"), F.min("_serial").alias("_start")
    )
    return (
        _with_partition_offsets(partitioned, partition_sizes, group)
        .withColumn("position", F.expr("_offset + (_serial - _start) + 1"))
        .drop("_slice", "_serial", "_start", "_offset")
    )


def add_position_ranges(
    histogram: DataFrame, value_column: str, group: Sequence[str] = ()
) -> DataFrame:
    """Add the range of positions that each histogram value occupies in its sorted group.

    ``histogram`` has one row per group and value, with a ``count`` column. The result adds
    the 1-based ``first_position`` and ``last_position``, and the ``group_size``.
    """
    partitioned = materialize(_range_partition(histogram, [*group, value_column]))
    partition_sizes = partitioned.groupBy("_slice", *group).agg(
        F.sum("count").alias("_size")
    )
    running_count = F.sum("count").over(
        Window.partitionBy("_slice", *group).orderBy(*_ascending([value_column]))
    )
    return (
        _with_partition_offsets(partitioned, partition_sizes, group)
        .withColumn("last_position", F.col("_offset") + running_count)
        .withColumn("first_position", F.expr("last_position - `count` + 1"))
        .drop("_slice", "_offset")
    )
