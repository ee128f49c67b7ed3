"""Timestamp checks: late-arriving records, clock errors, vendor reporting gaps and daylight-saving transitions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    day_of,
    month_index,
    month_of,
    period_index,
    seconds_between,
)
from tripflow.functions.validity import MIN_TRIP_SECONDS
from tripflow.operators.enrichment import decode_times
from tripflow.schema import DAY, DROPOFF, MONTH, PICKUP, TRIP_KEY, VENDOR


def out_of_month_pickups(raw: DataFrame) -> DataFrame:
    """Count each file's rows by pickup month and report how many months late each group arrived."""
    daily_counts = decode_times(raw).groupBy(MONTH, day_of(PICKUP).alias(DAY)).count()
    monthly_counts = daily_counts.groupBy(
        MONTH, month_of(DAY).alias("pickup_month")
    ).agg(F.sum("count").alias("row_count"), F.count(DAY).alias("pickup_days"))
    return monthly_counts.select(
        MONTH,
        "pickup_month",
        (month_index(MONTH) - month_index("pickup_month")).alias("months_late"),
        "row_count",
        (F.col("row_count") / F.sum("row_count").over(Window.partitionBy(MONTH))).alias(
            "share"
        ),
        "pickup_days",
    )


def vendor_silences(
    raw: DataFrame, longest_normal_seconds: int = 6 * SECONDS_PER_HOUR
) -> DataFrame:
    """Find gaps between a vendor's consecutive pickups that exceed ``longest_normal_seconds``.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last pickup
    matter. This limits a vendor's window partition to a few rows per day, regardless of trip volume.
    """
    buckets = (
        decode_times(raw.where(f"{VENDOR} IS NOT NULL AND {PICKUP} IS NOT NULL"))
        .groupBy(VENDOR, period_index(PICKUP, longest_normal_seconds))
        .agg(F.min(PICKUP).alias("gap_end"), F.max(PICKUP).alias("last_pickup"))
    )
    previous_pickup = F.lag("last_pickup").over(
        Window.partitionBy(VENDOR).orderBy("gap_end")
    )
    return (
        buckets.select(VENDOR, previous_pickup.alias("gap_start"), "gap_end")
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .where(F.col("gap_seconds") > longest_normal_seconds)
    )


def _earlier_epoch_second(local_seconds: Column, time_zone: str) -> Column:
    """Convert local time to epoch seconds. During a DST transition, Spark applies the pre-transition offset."""
    return F.unix_seconds(
        F.to_utc_timestamp(F.timestamp_seconds(local_seconds), time_zone)
    )


def _later_epoch_second(local_seconds: Column, time_zone: str) -> Column:
    """Like ``_earlier_epoch_second``, but resolve an ambiguous local time to its second occurrence."""
    candidate = (
        _earlier_epoch_second(local_seconds + SECONDS_PER_DAY, time_zone)
        - SECONDS_PER_DAY
    )
    round_tripped = F.unix_seconds(
        F.from_utc_timestamp(F.timestamp_seconds(candidate), time_zone)
    )
    return F.when(round_tripped == local_seconds, candidate).otherwise(
        _earlier_epoch_second(local_seconds, time_zone)
    )


def clock_change_trips(raw: DataFrame, time_zone: str) -> DataFrame:
    """Find trips whose stored duration is wrong because the meters' time zone changed its UTC offset.

    An ambiguous local time resolves to the earlier instant, unless that would put a dropoff before
    its pickup. ``is_recovered`` flags trips that curation incorrectly drops as too short.
    """
    pickup = F.unix_seconds(PICKUP)
    dropoff = F.unix_seconds(DROPOFF)
    utc_trips = decode_times(raw).withColumns(
        {
            "start": _earlier_epoch_second(pickup, time_zone),
            "stop": _earlier_epoch_second(dropoff, time_zone),
        }
    )
    dropoff_epoch = F.when(
        F.expr("stop < start"), _later_epoch_second(dropoff, time_zone)
    ).otherwise(F.col("stop"))
    is_recovered = (
        f"stored_seconds < {MIN_TRIP_SECONDS} AND true_seconds >= {MIN_TRIP_SECONDS}"
    )
    return (
        utc_trips.select(
            *TRIP_KEY,
            DROPOFF,
            (dropoff - pickup).alias("stored_seconds"),
            (dropoff_epoch - F.col("start")).alias("true_seconds"),
        )
        .where("stored_seconds != true_seconds")
        .withColumn("is_recovered", F.expr(is_recovered))
    )
