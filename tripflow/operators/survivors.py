"""Deduplicate by key without shuffling all duplicates of a hot key to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _row_number(key: Sequence[str], order: Sequence[str]) -> Column:
    partition_by = ", ".join(f"`{name}`" for name in key)
    order_by = ", ".join(f"`{name}` NULLS LAST" for name in order)
    return F.expr(
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
    )


def keep_first(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row per key, sorted ascending by ``order`` with NaN after numbers and nulls last.

    Spark applies the one-row-per-key limit both before and after the shuffle, so each input partition
    emits at most one row per key. If ``order`` is empty, an arbitrary row is kept.
    Inputs with at most one non-key column use hash aggregation instead of a sort.
    """
    if not order:
        return df.dropDuplicates(list(key))
    if len(order) == 1 and set(df.columns) == {*key, *order}:
        return df.groupBy(*key).agg(F.min(order[0]).alias(order[0]))
    return (
        df.withColumn("_place", _row_number(key, order))
        .where("_place = 1")
        .drop("_place")
    )


def flag_first(
    df: DataFrame, key: Sequence[str], order: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean column that marks the row ``keep_first`` would keep for each key.

    Rows are first ranked per key, salted by input partition ID. Only the top row of each partition has
    its salt set to null for the final ranking, so the remaining duplicates stay distributed.
    """
    row_number = _row_number([*key, "_salt"], order)
    return (
        df.withColumn("_salt", F.spark_partition_id())
        .withColumn("_salt", F.when(row_number > 1, F.col("_salt")))
        .withColumn(flag_column, F.isnull("_salt") & (row_number == 1))
        .drop("_salt")
    )
