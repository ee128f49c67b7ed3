"""Billing checks: reconcile totals against their components and match reversals to charges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.numbers import is_finite, null_as_zero
from tripflow.operators.reshaping import repeat_rows
from tripflow.schema import DROPOFF, MONTH, PICKUP, ROUTE, VENDOR
from tripflow.scratch import materialize

# The components of a trip's total amount.
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

# Join key between a reversal and its charge. Timestamps match to the microsecond; amount is the absolute total.
REVERSAL_KEY = (PICKUP, DROPOFF, *ROUTE, VENDOR, "amount")


def fare_reconciliation(raw: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Count totals above or below the sum of their charges, and sum the discrepancies, per month and vendor.

    Null charges count as zero. Rows with a null total or any non-finite value are reported as unchecked.
    """
    charges = [null_as_zero(name) for name in CHARGES]
    all_finite = F.isnotnull("total_amount") & is_finite(
        F.greatest(*map(F.abs, ("total_amount", *CHARGES)))
    )
    gaps = raw.withColumn(
        "gap", F.when(all_finite, F.col("total_amount") - sum(charges[1:], charges[0]))
    )
    gap = F.col("gap")
    return gaps.groupBy(MONTH, VENDOR).agg(
        F.count(gap).alias("checked_rows"),
        F.count_if(F.isnull(gap)).alias("unchecked_rows"),
        F.count_if(gap > tolerance).alias("over_rows"),
        F.count_if(gap < -tolerance).alias("under_rows"),
        F.sum(F.when(F.abs(gap) > tolerance, F.abs(gap)).otherwise(0.0)).alias(
            "gap_amount"
        ),
    )


def postings(raw: DataFrame) -> DataFrame:
    """Return the month, ``REVERSAL_KEY`` and ``is_reversal`` flag of each row with a finite, non-zero total."""
    total = F.col("total_amount")
    nonzero_rows = raw.where(is_finite(total) & (total != 0))
    return nonzero_rows.withColumns(
        {"amount": F.abs(total), "is_reversal": total < 0}
    ).select(MONTH, *REVERSAL_KEY, "is_reversal")


def match_reversals(raw: DataFrame) -> DataFrame:
    """Return every reversal with the month of its matching charge, if any.

    Within a key, the nth reversal matches the nth charge, both ordered by file month.
    Matching runs on per-file counts, so a key that is repeated a billion times costs no more
    in the window functions than one that occurs once in every file.
    """
    all_postings = postings(raw)
    reversals = materialize(
        all_postings.where("is_reversal").groupBy(*all_postings.columns).count()
    )
    charges = all_postings.where("NOT is_reversal").join(
        reversals.select(*REVERSAL_KEY), list(REVERSAL_KEY), "left_semi"
    )
    monthly_counts = reversals.unionByName(
        charges.groupBy(*all_postings.columns).count()
    )

    # Align reversals and charges by cumulative count ("upto"). Between two consecutive values, from
    # either side, all reversals come from a single file and so do their matching charges.
    key_window = Window.partitionBy(*REVERSAL_KEY)
    month_window = key_window.orderBy(MONTH)
    descending_window = key_window.orderBy(F.desc("upto"))
    cum_reversals = F.expr("sum(if(is_reversal, count, 0))").over(month_window)
    cum_charges = F.expr("sum(if(is_reversal, 0, count))").over(month_window)
    cum_counts = monthly_counts.withColumn(
        "upto", F.when(F.col("is_reversal"), cum_reversals).otherwise(cum_charges)
    )
    intervals = cum_counts.withColumns(
        {
            "reversal_month": F.expr(f"min(if(is_reversal, {MONTH}, NULL))").over(
                descending_window
            ),
            "charge_month": F.expr(f"min(if(is_reversal, NULL, {MONTH}))").over(
                descending_window
            ),
            "length": F.col("upto") - F.lead("upto", 1, 0).over(descending_window),
        }
    )
    reversal_intervals = intervals.where("reversal_month IS NOT NULL").selectExpr(
        f"reversal_month AS {MONTH}",
        VENDOR,
        PICKUP,
        DROPOFF,
        *ROUTE,
        "-amount AS total_amount",
        "charge_month IS NOT NULL AS is_matched",
        "charge_month",
        "length",
    )
    return repeat_rows(reversal_intervals, "length")
