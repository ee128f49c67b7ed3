"""A summary table by day and location, refreshed incrementally per monthly file."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.numbers import finite_sum
from tripflow.functions.times import month_of
from tripflow.schema import DAY, MONTH, ORIGIN, Schema
from tripflow.scratch import cached
from tripflow.sinks.partitioned import PartitionedTable

# The ``place`` schema for a summary grouped by pickup location.
BY_LOCATION = {ORIGIN: "int"}

_METRICS_SCHEMA = {"trips": "bigint", "passengers": "bigint", "revenue": "double"}


class DailySummary:
    """Trip, passenger and revenue totals grouped by pickup date and the ``place`` columns.

    Late-arriving trips can spread one day across several source files. Partial aggregates per file
    (``shares``) are stored alongside the totals, so one file can be replaced without rereading the others.
    """

    # Clean table columns required by a refresh, in addition to the ``place`` columns.
    NEEDS = (MONTH, DAY, "passenger_count", "total_amount")

    def __init__(self, spark: SparkSession, root: str, place: Schema):
        key_schema = {"pickup_month": "int", DAY: "date", **place}
        self.group = tuple(key_schema)
        self.shares = PartitionedTable(
            spark,
            f"{root}/shares",
            {MONTH: "int", **key_schema, **_METRICS_SCHEMA},
            (MONTH,),
        )
        self.totals = PartitionedTable(
            spark,
            f"{root}/totals",
            {**key_schema, **_METRICS_SCHEMA, "source_months": "bigint"},
            ("pickup_month",),
            (DAY,),
        )

    def refresh(self, trips: DataFrame, months: Collection[int]) -> None:
        """Replace the aggregates for the given source months with those of these clean trips. Idempotent."""
        partial_aggs = (
            trips.withColumn("pickup_month", month_of(DAY))
            .groupBy(MONTH, *self.group)
            .agg(
                F.count("*").alias("trips"),
                F.sum("passenger_count").alias("passengers"),
                finite_sum("total_amount").alias("revenue"),
            )
        )
        with cached(partial_aggs):
            # Update totals first, so a retry can still find the affected days from the old partial aggregates.
            self._update_totals(partial_aggs, months)
            self.shares.replace(partial_aggs, months)

    def _update_totals(self, new_aggs: DataFrame, months: Collection[int]) -> None:
        affected = self.totals.parts_of(new_aggs.unionByName(self.shares.read(months)))
        other_aggs = self.shares.read(set(self.shares.parts()) - set(months)).where(
            F.col("pickup_month").isin(affected)
        )
        totals = (
            new_aggs.unionByName(other_aggs)
            .groupBy(*self.group)
            .agg(
                *(F.sum(name).alias(name) for name in _METRICS_SCHEMA),
                F.count("*").alias("source_months"),
            )
        )
        with cached(totals):
            self.totals.overwrite_partitions(totals)
            self.totals.clear(set(affected) - set(self.totals.parts_of(totals)))

    def read(self) -> DataFrame:
        """Return the totals, with the number of contributing monthly files in ``source_months``."""
        return self.totals.read().drop("pickup_month")
