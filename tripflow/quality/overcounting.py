"""Measure refunds and cross-month duplicates, which inflate the clean table's totals although every row is valid."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.numbers import finite_sum, is_finite, null_as_zero
from tripflow.operators.enrichment import decode_times
from tripflow.quality.charges import REVERSAL_KEY, postings
from tripflow.schema import MONTH, PICKUP, ROUTE, VENDOR


def refunded_revenue(raw: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute gross, refunded and net revenue of clean trips per file and vendor.

    Curation quarantines a reversal but keeps the original charge. Reversals from any file are joined to trips
    on vendor, route and both timestamps at second precision. A trip's refund is the sum of its distinct
    reversed amounts, capped at the amount charged, so partial refunds count and duplicates count once.
    A trip that is clean in two files is refunded in both. Trips without a finite total are excluded.
    """
    join_keys = [name for name in REVERSAL_KEY if name != "amount"]
    reversals = decode_times(postings(raw).where("is_reversal")).groupBy(*join_keys)
    refund = F.least(null_as_zero("reversed"), "total_amount")
    return (
        trips.where(is_finite("total_amount"))
        .join(
            reversals.agg(F.sum_distinct("amount").alias("reversed")), join_keys, "left"
        )
        .groupBy(MONTH, VENDOR)
        .agg(
            F.count("*").alias("trips"),
            F.count("reversed").alias("refunded_trips"),
            F.sum("total_amount").alias("gross_revenue"),
            F.sum(refund).alias("refunded_amount"),
            F.sum(F.col("total_amount") - refund).alias("net_revenue"),
        )
    )


def cross_month_repeats(trips: DataFrame) -> DataFrame:
    """Count each file's clean trips that duplicate a clean trip in an earlier file, and sum their revenue.

    Each file is deduplicated independently, so multi-month aggregates double-count these trips.
    Returns one row per file and ``first_month``, the earliest file that contains the trip.
    """
    # Clean trips are unique within a file, so each window partition has at most one row per month.
    first_month = F.min(MONTH).over(Window.partitionBy(PICKUP, *ROUTE))
    return (
        trips.withColumn("first_month", first_month)
        .where(F.col(MONTH) > F.col("first_month"))
        .groupBy(MONTH, "first_month")
        .agg(
            F.count("*").alias("repeated_trips"),
            finite_sum("total_amount").alias("repeated_amount"),
        )
    )
