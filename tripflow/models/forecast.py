"""Hourly pickup forecasts per zone: recent citywide volume multiplied by each zone's weekly seasonal profile."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.numbers import null_as_zero
from tripflow.functions.times import (
    SECONDS_PER_HOUR,
    day_of,
    hour_of,
    day_start,
    month_start,
    period_start,
    weekday_of,
)
from tripflow.months import first_day, next_month
from tripflow.schema import MONTH, ORIGIN, PICKUP
from tripflow.scratch import materialize

# Half-life of the exponential decay used to estimate citywide volume.
_HALF_LIFE_DAYS = 21

# Prior strengths: the trip counts above which a zone's hourly profile outweighs the citywide one,
# and its per-weekday profile outweighs its all-days one, respectively.
_HOURLY_PRIOR_TRIPS = 50
_WEEKDAY_PRIOR_TRIPS = 3_000

_SLOT_KEY = ["LocationID", "weekday", "hour"]


def _estimate_weekly_volume(history: DataFrame, month: int) -> float:
    """Estimate citywide pickups per week before ``month`` with an exponentially weighted average.

    Every day of a month whose file was delivered is included, even with few or no pickups. Other months
    are treated as missing data: their records either arrived late in another file or have bad timestamps.
    """
    start = month_start(MONTH)
    delivered_months = history.where(F.col(MONTH) < month).select(MONTH).distinct()
    calendar = delivered_months.select(
        F.explode(F.sequence(start, F.last_day(start))).alias("day")
    )
    daily_pickups = history.groupBy(day_of("hour_start").alias("day")).agg(
        F.sum("count").alias("pickups")
    )
    weight = F.pow(0.5, F.datediff(F.lit(first_day(month)), "day") / _HALF_LIFE_DAYS)
    weekly_volume = 7 * F.try_divide(
        F.sum(null_as_zero("pickups") * weight), F.sum(weight)
    )
    return (
        calendar.join(daily_pickups, "day", "left").agg(weekly_volume).first()[0] or 0.0
    )


def _estimate_weekly_shares(history: DataFrame, zones: DataFrame) -> DataFrame:
    """Estimate the ``share`` of weekly pickups for each zone, weekday and hour."""
    by_slot = history.groupBy(
        "LocationID",
        weekday_of("hour_start").alias("weekday"),
        hour_of("hour_start").alias("hour"),
    )
    slots = zones.selectExpr(
        "LocationID", "explode(sequence(1, 7)) AS weekday"
    ).selectExpr("*", "explode(sequence(0, 23)) AS hour")
    marginals = (
        slots.join(by_slot.agg(F.sum("count").alias("n")), _SLOT_KEY, "left")
        .fillna({"n": 0})
        .selectExpr(
            "*",
            "sum(n) OVER (PARTITION BY weekday) AS city_weekday",
            "sum(n) OVER (PARTITION BY hour) AS city_hour",
            "sum(n) OVER (PARTITION BY LocationID) AS zone_total",
            "sum(n) OVER (PARTITION BY LocationID, hour) AS zone_hour",
        )
        .selectExpr(
            "*",
            "nullif(sum(city_weekday) OVER (PARTITION BY LocationID, hour), 0) AS city_total",
        )
    )

    def smooth_share(observed: str, prior: str, prior_weight: int) -> str:
        return (
            f"(({observed} + {prior_weight} * {prior}) / (zone_total + {prior_weight}))"
        )

    hour_share = smooth_share(
        "zone_hour", "city_hour / city_total", _HOURLY_PRIOR_TRIPS
    )
    slot_share = smooth_share(
        "n", f"{hour_share} * city_weekday / city_total", _WEEKDAY_PRIOR_TRIPS
    )
    return marginals.selectExpr(
        *_SLOT_KEY, f"{slot_share} * zone_total / city_total AS share"
    )


def _build_zone_hour_grid(zones: DataFrame, start: date, end: date) -> DataFrame:
    offsets = F.explode(F.sequence(F.lit(0), F.lit((end - start).days * 24 - 1))).alias(
        "offset"
    )
    hour_start = F.timestamp_seconds(
        F.unix_seconds(day_start(F.lit(start))) + F.col("offset") * SECONDS_PER_HOUR
    )
    return (
        zones.select("LocationID", offsets)
        .withColumn("hour_start", hour_start)
        .withColumns(
            {"weekday": weekday_of("hour_start"), "hour": hour_of("hour_start")}
        )
    )


def forecast_month(trips: DataFrame, zones: DataFrame, month: int) -> DataFrame:
    """Forecast pickups for every zone and hour of ``month`` from earlier trips, alongside the actual counts."""
    start = first_day(month)
    end = first_day(next_month(month))
    zone_hour_key = F.col(ORIGIN).alias("LocationID"), period_start(
        PICKUP, SECONDS_PER_HOUR
    ).alias("hour_start")
    counts = materialize(
        trips.groupBy(*zone_hour_key, MONTH)
        .count()
        .join(zones, "LocationID", "left_semi")
    )
    history = counts.where(day_of("hour_start") < start)
    actual = counts.where(day_of("hour_start") >= start).groupBy(
        "LocationID", "hour_start"
    )
    weekly_volume = _estimate_weekly_volume(history, month)
    return (
        _build_zone_hour_grid(zones, start, end)
        .join(_estimate_weekly_shares(history, zones), _SLOT_KEY)
        .join(
            actual.agg(F.sum("count").alias("count")),
            ["LocationID", "hour_start"],
            "left",
        )
        .select(
            "LocationID",
            "hour_start",
            null_as_zero("count").alias("actual_pickups"),
            (null_as_zero("share") * weekly_volume).alias("forecast_pickups"),
        )
    )
