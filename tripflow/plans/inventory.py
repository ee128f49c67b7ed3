"""Summarize the contents of a curated store from its data files rather than its ledger."""

from collections.abc import Collection, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.numbers import finite_sum
from tripflow.schema import DAY, MONTH
from tripflow.session import literal_table
from tripflow.sinks.partitioned import PartitionedTable
from tripflow.sinks.store import CuratedStore


def _union_outputs(outputs: Mapping[str, DataFrame]) -> DataFrame:
    tagged_dfs = [
        df.withColumn("output_name", F.lit(name)) for name, df in outputs.items()
    ]
    return reduce(
        DataFrame.union,
        [df.select(MONTH, "output_name", DAY, "total_amount") for df in tagged_dfs],
    )


def _read_outputs(
    store: CuratedStore, months: Collection[int] | None
) -> dict[str, DataFrame]:
    return {name: table.read(months) for name, table in store.outputs.items()}


def day_totals(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and sum of absolute ``total_amount`` per source month, output and pickup date."""
    return (
        _union_outputs(outputs)
        .groupBy(MONTH, "output_name", DAY)
        .agg(
            F.count("*").alias("row_count"),
            finite_sum(F.abs("total_amount")).alias("gross_amount"),
        )
    )


def partition_totals(
    store: CuratedStore, months: Collection[int] | None = None
) -> DataFrame:
    """Return ``day_totals`` for the clean and quarantine tables."""
    return day_totals(_read_outputs(store, months))


def month_totals(store: CuratedStore, months: Collection[int]) -> DataFrame:
    """Return the clean and quarantined row counts and the total amount of clean trips for each given month."""
    is_clean = F.col("output_name") == "clean"
    totals = (
        _union_outputs(_read_outputs(store, months))
        .groupBy(MONTH)
        .agg(
            F.count_if(is_clean).alias("clean_rows"),
            F.count_if(~is_clean).alias("quarantined_rows"),
            finite_sum(F.when(is_clean, F.col("total_amount"))).alias("clean_amount"),
        )
    )
    requested_months = literal_table(store.spark, zip(months), {MONTH: "int"})
    return requested_months.join(totals, MONTH, "left").fillna(
        0, ["clean_rows", "quarantined_rows"]
    )


def read_days(table: PartitionedTable, start_date: date, end_date: date) -> DataFrame:
    """Read trips picked up within an inclusive date range, across all source months.

    Partition pruning limits the scan to files for those dates.
    """
    return table.read().where(F.col(DAY).between(start_date, end_date))
