"""Demand and congestion per zone and borough over time."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.numbers import is_finite, null_as_zero
from tripflow.functions.times import (
    SECONDS_PER_HOUR,
    day_of,
    hour_of,
    month_index,
    month_of,
    month_start,
    period_start,
    weekday_of,
)
from tripflow.operators.joins import look_up_zone, with_pickup_borough
from tripflow.operators.quantiles import histogram_quantiles, interpolated
from tripflow.operators.reshaping import explode_variants
from tripflow.schema import DAY, DESTINATION, DROPOFF, ORIGIN, PICKUP
from tripflow.scratch import materialize

# A z-score must exceed its limit by this much, so floating-point error cannot flag a value exactly at the limit.
_Z_SCORE_TOLERANCE = 1e-6


def hourly_zone_flow(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count pickups and dropoffs per location and hour, with the cumulative net inflow since midnight."""
    events = explode_variants(
        trips,
        [],
        [
            {"LocationID": ORIGIN, "time": PICKUP, "inflow": F.lit(-1)},
            {"LocationID": DESTINATION, "time": DROPOFF, "inflow": F.lit(1)},
        ],
    )
    hourly_counts = (
        events.where("LocationID IS NOT NULL")
        .groupBy(
            "LocationID", period_start("time", SECONDS_PER_HOUR).alias("hour_start")
        )
        .agg(
            F.expr("count_if(inflow < 0) AS pickups"),
            F.expr("count_if(inflow > 0) AS dropoffs"),
            F.expr("sum(inflow) AS net_inflow"),
        )
    )
    day_window = Window.partitionBy(day_of("hour_start"), "LocationID").orderBy(
        "hour_start"
    )
    running_totals = hourly_counts.withColumn(
        "day_balance", F.sum("net_inflow").over(day_window)
    )
    return look_up_zone(running_totals, zones, "LocationID", Zone="Zone").select(
        "LocationID",
        "hour_start",
        "Zone",
        "pickups",
        "dropoffs",
        "net_inflow",
        "day_balance",
    )


def zone_month_ranking(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Rank pickup locations by trips per calendar month, with the previous month's rank and month-over-month growth."""
    counts = (
        trips.where(F.isnotnull(ORIGIN))
        .groupBy(month_of(DAY).alias("pickup_month"), ORIGIN)
        .agg(F.count("*").alias("trips"))
        .withColumn(
            "zone_rank",
            F.rank().over(Window.partitionBy("pickup_month").orderBy(F.desc("trips"))),
        )
    )
    previous_month_window = (
        Window.partitionBy(ORIGIN)
        .orderBy(month_index("pickup_month"))
        .rangeBetween(-1, -1)
    )
    return look_up_zone(counts, zones, ORIGIN, Pickup_Zone="Zone").select(
        "pickup_month",
        ORIGIN,
        "Pickup_Zone",
        "trips",
        "zone_rank",
        F.max("zone_rank").over(previous_month_window).alias("previous_rank"),
        (F.col("trips") / F.max("trips").over(previous_month_window) - 1).alias(
            "growth"
        ),
    )


def demand_anomalies(
    trips: DataFrame, months: Iterable[int], z_limit: float = 3.0
) -> DataFrame:
    """Find days in the given months when a location's pickup count is a z-score outlier for that weekday.

    Days without a pickup count as zero, both in the mean and as possible anomalies.
    """
    counts = materialize(trips.where(F.isnotnull(ORIGIN)).groupBy(ORIGIN, DAY).count())
    first_day = month_start("month")
    date_spine = (
        counts.select(ORIGIN)
        .distinct()
        .withColumn("month", F.explode(F.lit(sorted(set(months))).cast("array<int>")))
        .select(
            ORIGIN, F.explode(F.sequence(first_day, F.last_day(first_day))).alias(DAY)
        )
    )
    weekday_window = Window.partitionBy(ORIGIN, F.dayofweek(DAY))
    return (
        date_spine.join(counts, [ORIGIN, DAY], "left")
        .select(ORIGIN, DAY, null_as_zero("count").alias("trips"))
        .withColumns(
            {
                "expected_trips": F.avg("trips").over(weekday_window),
                "stddev_trips": F.stddev("trips").over(weekday_window),
            }
        )
        .withColumn(
            "z_score", F.expr("try_divide(trips - expected_trips, stddev_trips)")
        )
        .where(F.abs("z_score") > z_limit + _Z_SCORE_TOLERANCE)
    )


def weekday_hour_speed(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the exact median speed per pickup borough, weekday and hour, and its ratio to the borough's median."""
    group_cols = ("Borough", "day_of_week", "pickup_hour")
    histogram = (
        with_pickup_borough(trips.where(is_finite("average_speed")), zones)
        .withColumns(
            {"day_of_week": weekday_of(PICKUP), "pickup_hour": hour_of(PICKUP)}
        )
        .groupBy(*group_cols, "average_speed")
        .count()
        .groupingSets(
            [(*group_cols, "average_speed"), ("Borough", "average_speed")],
            *group_cols,
            "average_speed"
        )
        .agg(F.sum("count").alias("count"))
    )
    medians = histogram_quantiles(
        histogram, "average_speed", group_cols, median_speed=interpolated(50)
    )
    borough_median = F.expr(
        "max(if(pickup_hour IS NULL, median_speed, NULL)) OVER (PARTITION BY Borough)"
    )
    return (
        medians.withColumn("speed_index", F.try_divide("median_speed", borough_median))
        .where("pickup_hour IS NOT NULL")
        .withColumnRenamed("group_size", "trips")
    )
