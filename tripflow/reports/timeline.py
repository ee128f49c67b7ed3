"""Temporal trip reports. Each uses a sweep-line pass over events to avoid a self-join on trips."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.numbers import finite_or_null, null_as_zero
from tripflow.functions.times import (
    SECONDS_PER_HOUR,
    day_of,
    day_start,
    seconds_between,
)
from tripflow.operators.lanes import ROWS_PER_SALT, union_with_salt
from tripflow.operators.reshaping import explode_variants
from tripflow.schema import DAY, DESTINATION, DROPOFF, ORIGIN, PICKUP, TRIP_KEY


def next_pickup_wait(trips: DataFrame, lane_rows: int = ROWS_PER_SALT) -> DataFrame:
    """Match each trip's dropoff to the next pickup in the same zone (a forward as-of join with no time limit).

    Each dropoff is compared with the distinct pickup times for its zone and day, plus one boundary row
    holding the zone's earliest pickup on any later day.
    """
    pickups = trips.where(F.isnotnull(ORIGIN)).select(
        F.col(ORIGIN).alias("zone"), F.col(PICKUP).alias("time")
    )
    dropoffs = trips.select(
        *TRIP_KEY, F.col(DESTINATION).alias("zone"), F.col(DROPOFF).alias("time")
    )
    day = day_of("time").alias("day")

    zone_days = (
        pickups.select("zone", day, "time")
        .union(dropoffs.select("zone", day, F.lit(None)))
        .groupBy("zone", "day")
        .agg(F.min("time").alias("first_pickup"))
    )
    later_days = (
        Window.partitionBy("zone")
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary_pickups = zone_days.select(
        "zone", F.min("first_pickup").over(later_days).alias("time"), "day"
    ).dropna()
    candidate_pickups = (
        pickups.distinct().select("*", day).unionByName(boundary_pickups)
    )

    # In descending time order, dropoffs sort first on ties, which excludes same-second pickups from the frame.
    desc_window = Window.partitionBy("day", "zone", "lane").orderBy(
        F.desc("time"), F.desc("is_probe")
    )
    next_pickup = F.expr("min(if(is_probe, NULL, time))").over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_with_salt(
            dropoffs.select("*", day), candidate_pickups, ["day", "zone"], lane_rows
        )
        .withColumn("next_pickup", next_pickup)
        .where("is_probe")
        .select(*TRIP_KEY, F.col("time").alias(DROPOFF), "next_pickup")
        .withColumn("wait_seconds", seconds_between(DROPOFF, "next_pickup"))
    )


def _activity_per_second(trips: DataFrame) -> DataFrame:
    """Count pickups and dropoffs per zone and second, with the sum and count of the arriving trips' speeds."""
    events = explode_variants(
        trips,
        [finite_or_null("average_speed").alias("speed")],
        [
            {
                "zone": ORIGIN,
                "second": F.unix_seconds(PICKUP),
                "is_dropoff": F.lit(False),
            },
            {
                "zone": DESTINATION,
                "second": F.unix_seconds(DROPOFF),
                "is_dropoff": F.lit(True),
            },
        ],
    )
    return (
        events.where("zone IS NOT NULL")
        .groupBy("second", "zone")
        .agg(
            F.expr("count_if(NOT is_dropoff) AS pickups"),
            F.expr("count_if(is_dropoff) AS dropoffs"),
            F.expr("sum(if(is_dropoff, speed, NULL)) AS speed_sum"),
            F.expr("count(if(is_dropoff, speed, NULL)) AS speed_count"),
        )
    )


def trailing_hour_conditions(
    trips: DataFrame, lane_rows: int = ROWS_PER_SALT
) -> DataFrame:
    """Return pickups, dropoffs and arriving trips' mean speed in each trip's pickup zone over the trailing hour.

    The trailing hour spans the end of one clock hour and the start of the next. Each part is a running sum
    within its clock hour. Nothing is subtracted, so an outlier speed cannot cause floating-point precision
    loss in other trips' means.
    """
    hour = F.floor(F.col("second") / SECONDS_PER_HOUR)
    offset = F.pmod("second", SECONDS_PER_HOUR).alias("offset")
    metrics = ("pickups", "dropoffs", "speed_sum", "speed_count")
    events = explode_variants(
        _activity_per_second(trips),
        ["zone", offset, *metrics],
        [
            {"hour": hour, "is_carried": F.lit(False)},
            {"hour": hour + 1, "is_carried": F.lit(True)},
        ],
    )
    probes = trips.withColumn("second", F.unix_seconds(PICKUP)).select(
        *TRIP_KEY, F.col(ORIGIN).alias("zone"), hour.alias("hour"), offset
    )

    # On equal offsets, a trip sorts before events in the ascending window and after them in the descending one.
    window = Window.partitionBy("hour", "zone", "lane").rowsBetween(
        Window.unboundedPreceding, 0
    )
    asc_window = window.orderBy("offset", F.desc("is_probe"))
    desc_window = window.orderBy(F.desc("offset"), "is_probe")

    def sum_trailing_hour(name: str) -> Column:
        current_hour_sum = F.expr(f"sum(if(is_carried, NULL, {name}))").over(asc_window)
        previous_hour_sum = F.expr(f"sum(if(is_carried, {name}, NULL))").over(
            desc_window
        )
        return null_as_zero(current_hour_sum) + null_as_zero(previous_hour_sum)

    return (
        union_with_salt(probes, events, ["hour", "zone"], lane_rows)
        .withColumns({f"recent_{name}": sum_trailing_hour(name) for name in metrics})
        .where("is_probe")
        .selectExpr(
            *TRIP_KEY,
            "recent_pickups",
            "recent_dropoffs",
            "try_divide(recent_speed_sum, recent_speed_count) AS recent_speed",
        )
    )


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Return the peak concurrent trip count and the first second it occurs, for each day with pickups.

    A running sum is computed per day over at most one row per second, starting from zero at
    midnight. Trips carried over from earlier days are added afterwards.
    """
    events = explode_variants(
        trips,
        [],
        [{"time": PICKUP, "step": F.lit(1)}, {"time": DROPOFF, "step": F.lit(-1)}],
    )
    running_counts = (
        events.groupBy("time")
        .agg(F.expr("sum(step) AS change"), F.expr("count_if(step > 0) AS starts"))
        .withColumn(DAY, day_of("time"))
        .withColumn(
            "level", F.sum("change").over(Window.partitionBy(DAY).orderBy("time"))
        )
    )
    daily_stats = running_counts.groupBy(DAY).agg(
        F.expr("sum(starts) AS trips"),
        F.expr("sum(change) AS change"),
        F.expr("max(level) AS high"),
        F.expr("min(struct(-level, time)).time AS high_time"),
        F.expr("min(time) AS first_time"),
    )
    # An unpartitioned window is safe here: there is only one row per day.
    carryover = F.sum("change").over(Window.orderBy(DAY)) - F.col("change")
    peaks_before_first_event = (F.col("high") <= 0) & (
        F.col("first_time") > day_start(DAY)
    )
    return daily_stats.select(
        DAY,
        "trips",
        (
            carryover + F.when(peaks_before_first_event, 0).otherwise(F.col("high"))
        ).alias("peak_trips"),
        F.when(peaks_before_first_event, day_start(DAY))
        .otherwise(F.col("high_time"))
        .alias("peak_time"),
    ).where("trips > 0")


def occupied_time_by_hour(trips: DataFrame, year: int) -> DataFrame:
    """Return the overlapping trip count, occupied seconds and prorated revenue for each clock hour of a year.

    Each trip is split into at most three hour ranges with constant occupancy per hour: its first hour, its last
    and the full hours in between. Identical ranges are aggregated before exploding into days, and again before
    exploding into hours, so a meter left running for months does not fan out into thousands of rows.
    """
    year_start, year_end = (
        int(datetime(y, 1, 1, tzinfo=UTC).timestamp()) for y in (year, year + 1)
    )
    clipped_trips = trips.select(
        F.greatest(F.unix_seconds(PICKUP) - year_start, F.lit(0)).alias("start"),
        (F.least(F.unix_seconds(DROPOFF), F.lit(year_end)) - year_start).alias("stop"),
        (finite_or_null("total_amount") / seconds_between(PICKUP, DROPOFF)).alias(
            "rate"
        ),
    ).where("start < stop")
    start, stop = F.col("start"), F.col("stop")
    first = F.floor(start / SECONDS_PER_HOUR)
    last = F.floor((stop - 1) / SECONDS_PER_HOUR)
    hour_ranges = explode_variants(
        clipped_trips,
        ["rate"],
        [
            {
                "low": first,
                "high": first,
                "seconds": F.least(stop, (first + 1) * SECONDS_PER_HOUR) - start,
            },
            {"low": first + 1, "high": last - 1, "seconds": F.lit(SECONDS_PER_HOUR)},
            {
                "low": F.greatest(last, first + 1),
                "high": last,
                "seconds": stop - last * SECONDS_PER_HOUR,
            },
        ],
    )
    hour_ranges = (
        hour_ranges.where("low <= high")
        .groupBy("low", "high")
        .agg(
            F.expr("count(*) AS trips"),
            F.expr("sum(seconds) AS occupied_seconds"),
            F.expr("sum(seconds * rate) AS revenue"),
        )
    )
    aggregates = [
        F.sum(name).alias(name) for name in ("trips", "occupied_seconds", "revenue")
    ]
    return (
        hour_ranges.selectExpr("*", "explode(sequence(low div 24, high div 24)) AS day")
        .groupBy(
            F.expr("greatest(low, day * 24) AS low"),
            F.expr("least(high, day * 24 + 23) AS high"),
        )
        .agg(*aggregates)
        .selectExpr("*", "explode(sequence(low, high)) AS hour")
        .groupBy(
            F.timestamp_seconds(F.col("hour") * SECONDS_PER_HOUR + year_start).alias(
                "hour_start"
            )
        )
        .agg(*aggregates)
    )
