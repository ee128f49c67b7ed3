"""Revenue reports by day, borough, payment type, segment, distance and price."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.codes import CREDIT_CARD, PAYMENT_LABELS
from tripflow.functions.numbers import (
    finite_or_null,
    finite_sum,
    is_finite,
    null_as_zero,
)
from tripflow.functions.validity import any_non_positive
from tripflow.operators.joins import look_up_zone
from tripflow.operators.positions import add_position_ranges
from tripflow.operators.reshaping import aggregate_and_unpivot
from tripflow.schema import DAY, MONTH, ORIGIN, VENDOR

SURCHARGES = (
    "extra",
    "mta_tax",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

# Maps each payment code to its column in the payment crosstab.
_PAYMENT_COLUMNS = {
    0: "flex_fare_trips",
    1: "card_trips",
    2: "cash_trips",
    3: "no_charge_trips",
    4: "dispute_trips",
    5: "unknown_trips",
    6: "voided_trips",
}

# Maps each segment of the tipping report to its source column in the clean table.
TIP_SEGMENTS = {
    "airport": "is_airport_trip",
    "night": "is_night_trip",
    "weekend": "is_weekend_trip",
    "trip_type": "trip_type",
}


def daily_trend(trips: DataFrame) -> DataFrame:
    """Return daily revenue with its 7-day moving average, 7-day lag and month-to-date total."""
    daily_totals = trips.groupBy(DAY).agg(
        F.count("*").alias("trips"),
        F.sum("passenger_count").alias("passengers"),
        null_as_zero(finite_sum("total_amount")).alias("revenue"),
    )
    # An unpartitioned window is safe here: there is only one row per day.
    date_window = Window.orderBy(F.unix_date(DAY))
    revenue_sum = F.sum("revenue")
    return daily_totals.withColumns(
        {
            "revenue_avg_7d": revenue_sum.over(date_window.rangeBetween(-6, 0)) / 7,
            "revenue_week_before": revenue_sum.over(date_window.rangeBetween(-7, -7)),
            "revenue_month_to_date": revenue_sum.over(
                Window.partitionBy(F.trunc(DAY, "month")).orderBy(DAY)
            ),
        }
    )


def borough_rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up revenue by source month, pickup borough and zone name; ``rollup_level`` identifies subtotals."""
    amount_columns = {
        "fares": "fare_amount",
        "tips": "tip_amount",
        "revenue": "total_amount",
    }
    location_totals = trips.groupBy(MONTH, ORIGIN).agg(
        F.count("*").alias("trips"),
        *(finite_sum(column).alias(name) for name, column in amount_columns.items()),
    )
    rollup_level = F.expr(
        "elt(bit_count(grouping_id()) + 1, 'zone', 'borough', 'month', 'total') AS rollup_level"
    )
    return (
        look_up_zone(location_totals, zones, ORIGIN, Borough="Borough", Zone="Zone")
        .rollup(MONTH, "Borough", "Zone")
        .agg(
            rollup_level,
            *(F.sum(name).alias(name) for name in ("trips", *amount_columns)),
        )
        .select("rollup_level", MONTH, "Borough", "Zone", "trips", *amount_columns)
    )


def payment_mix(trips: DataFrame) -> DataFrame:
    """Count trips per source month and vendor, with one column per payment type."""
    payment_type = F.col("payment_type")
    return (
        trips.groupBy(MONTH, VENDOR)
        .agg(
            F.count("*").alias("trips"),
            *(
                F.count_if(payment_type == PAYMENT_LABELS[code]).alias(name)
                for code, name in _PAYMENT_COLUMNS.items()
            ),
            F.count_if(F.isnull(payment_type)).alias("unlabelled_trips"),
        )
        .withColumn("card_share", F.expr("card_trips / trips"))
    )


def tipping_by_segment(trips: DataFrame) -> DataFrame:
    """Aggregate card tips over a cube of ``TIP_SEGMENTS``, with rolled-up dimensions shown as ``all``."""
    tip = F.col("tip_amount")
    card_trips = trips.where(
        (F.col("payment_type") == CREDIT_CARD)
        & is_finite("fare_amount")
        & is_finite(tip)
        & (tip >= 0)
    )
    # Pre-aggregate so the cube expands at most 16 rows into its 16 grouping sets, rather than every trip.
    segments = card_trips.groupBy(
        *(
            F.col(column).cast("string").alias(name)
            for name, column in TIP_SEGMENTS.items()
        )
    ).agg(
        F.count("*").alias("cell_trips"),
        F.count_if(tip > 0).alias("cell_tipped"),
        F.sum(tip).alias("tips"),
        F.sum("fare_amount").alias("fares"),
    )
    return (
        segments.cube(*TIP_SEGMENTS)
        .agg(
            F.expr("sum(cell_trips) AS trips"),
            F.expr("sum(cell_tipped) AS tipped_trips"),
            F.expr("sum(tips) / sum(cell_trips) AS mean_tip"),
            F.expr("sum(tips) / sum(fares) AS tip_rate"),
        )
        .fillna("all")
    )


def surcharge_totals(raw: DataFrame, trips: DataFrame) -> DataFrame:
    """Sum each surcharge collected on clean trips and refunded on quarantined rows, per source month and vendor."""
    columns = (MONTH, VENDOR, *SURCHARGES)
    clean_charges = trips.selectExpr(
        *columns, "true AS is_clean", "false AS is_quarantined"
    )
    # Include all raw rows so that a vendor whose rows were all dropped still appears in the output.
    raw_charges = raw.select(*columns, F.lit(False), any_non_positive())

    def build_aggregates(charge: Column) -> dict[str, Column]:
        collected = F.when(F.col("is_clean") & (charge > 0), charge)
        refunded = F.when(F.col("is_quarantined") & (charge < 0), -charge)
        return {
            "charged_trips": F.count(collected),
            "collected": null_as_zero(F.sum(collected)),
            "refunded_rows": F.count(refunded),
            "refunded": null_as_zero(F.sum(refunded)),
        }

    aggregates = {name: build_aggregates(finite_or_null(name)) for name in SURCHARGES}
    return aggregate_and_unpivot(
        clean_charges.union(raw_charges), [MONTH, VENDOR], "charge", aggregates
    )


def distance_bands(
    trips: DataFrame, band_starts: Sequence[int] = (0, 1, 2, 5, 10, 20)
) -> DataFrame:
    """Return trip share, fare per mile and mean duration by distance band (in miles) within each rate code."""
    band_cases = [
        F.when(F.col("trip_distance") >= start, start)
        for start in sorted(band_starts, reverse=True)
    ]
    bands = (
        trips.where(is_finite("trip_distance") & is_finite("fare_amount"))
        .groupBy("RatecodeID", F.coalesce(*band_cases).alias("band_start"))
        .agg(
            F.expr("count(*) AS trips"),
            F.expr("sum(fare_amount) / sum(trip_distance) AS fare_per_mile"),
            F.expr("avg(trip_duration) AS mean_duration"),
        )
    )
    share = "trips / sum(trips) OVER (PARTITION BY RatecodeID) AS share"
    return bands.selectExpr(
        "RatecodeID", "band_start", "trips", share, "fare_per_mile", "mean_duration"
    )


def revenue_concentration(trips: DataFrame, groups: int = 100) -> DataFrame:
    """Split trips into equal-frequency buckets by total amount and compute the cumulative revenue share.

    Trips are first counted per distinct amount, then each count is split across the buckets it spans.
    """
    histogram = add_position_ranges(
        trips.where(is_finite("total_amount")).groupBy("total_amount").count(),
        "total_amount",
    )

    def bucket_number_sql(position: str) -> str:
        return f"int(({groups} * {position} + group_size - 1) div group_size)"

    def bucket_end_sql(bucket: str) -> str:
        return f"({bucket}) * group_size div {groups}"

    spanned_buckets = f"explode(sequence({bucket_number_sql('first_position')}, {bucket_number_sql('last_position')}))"
    upper_inclusive = f"least(last_position, {bucket_end_sql('percentile_no')})"
    lower_exclusive = (
        f"greatest(first_position - 1, {bucket_end_sql('percentile_no - 1')})"
    )
    bucket_totals = (
        histogram.withColumn("percentile_no", F.expr(spanned_buckets))
        .withColumn("inside", F.expr(f"{upper_inclusive} - {lower_exclusive}"))
        .where("inside > 0")
        .groupBy("percentile_no")
        .agg(
            F.expr("sum(inside) AS trips"),
            F.expr("min(total_amount) AS min_amount"),
            F.expr("max(total_amount) AS max_amount"),
            F.expr("sum(inside * total_amount) AS revenue"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per bucket.
    cumulative_share = F.expr(
        "sum(revenue) OVER (ORDER BY percentile_no) / sum(revenue) OVER ()"
    )
    return bucket_totals.withColumn("cumulative_share", cumulative_share)
