"""Route-level traffic reports. Trips are pre-aggregated by route to keep window and join inputs small."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.numbers import finite_mean, finite_sum, null_as_zero
from tripflow.functions.times import SECONDS_PER_DAY
from tripflow.operators.joins import look_up_zone, with_pickup_borough, with_zone_names
from tripflow.operators.quantiles import exact_quantiles, interpolated
from tripflow.operators.reshaping import explode_variants
from tripflow.rules import DEFAULT_RULES
from tripflow.schema import DAY, DESTINATION, MONTH, ORIGIN, PICKUP, ROUTE


def route_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each route's volume, revenue, mean duration, share of origin trips and reverse-direction trip count."""
    aggregates = {
        "trips": F.count("*"),
        "passengers": F.sum("passenger_count"),
        "miles": finite_sum("trip_distance"),
        "revenue": finite_sum("total_amount"),
        "mean_duration": F.avg("trip_duration"),
    }
    route_totals = trips.groupBy(*ROUTE).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    trip_count = F.col("trips")
    is_same_location = F.col(ORIGIN) == F.col(DESTINATION)
    two_way_count = F.sum(trip_count).over(
        Window.partitionBy(F.least(*ROUTE), F.greatest(*ROUTE))
    )
    return with_zone_names(route_totals, zones).select(
        *ROUTE,
        "Pickup_Zone",
        "Dropoff_Zone",
        *aggregates,
        (trip_count / F.sum(trip_count).over(Window.partitionBy(ORIGIN))).alias(
            "origin_share"
        ),
        F.when(is_same_location, trip_count)
        .when(~is_same_location, two_way_count - trip_count)
        .alias("reverse_trips"),
    )


def top_routes(trips: DataFrame, zones: DataFrame, places: int = 10) -> DataFrame:
    """Return the busiest routes per source month and pickup borough, breaking ties by ascending location IDs."""
    route_counts = with_pickup_borough(
        trips.dropna(subset=ROUTE).groupBy(MONTH, *ROUTE).count(), zones
    )
    rank = F.row_number().over(
        Window.partitionBy(MONTH, "Borough").orderBy(F.desc("count"), *ROUTE)
    )
    top_ranked = route_counts.withColumn("route_rank", rank).where(
        F.col("route_rank") <= places
    )
    return with_zone_names(top_ranked, zones).selectExpr(
        MONTH,
        "Borough",
        "route_rank",
        *ROUTE,
        "Pickup_Zone",
        "Dropoff_Zone",
        "count AS trips",
    )


def duration_percentiles(trips: DataFrame) -> DataFrame:
    """Return exact daytime and nighttime duration percentiles per route; ``planning_index`` is p95 / p50."""
    quantile_specs = {f"p{percent}": interpolated(percent) for percent in (50, 90, 95)}
    percentiles = exact_quantiles(
        trips.dropna(subset=ROUTE),
        "trip_duration",
        [*ROUTE, "is_night_trip"],
        **quantile_specs,
    )
    return percentiles.withColumnRenamed("group_size", "trips").withColumn(
        "planning_index", F.expr("p95 / p50")
    )


def airport_traffic(
    trips: DataFrame,
    zones: DataFrame,
    airport_ids: Sequence[int] = DEFAULT_RULES.airport_ids,
) -> DataFrame:
    """Aggregate daily trips ``from`` and ``to`` each airport. A trip between two airports counts for both."""
    # This filter only uses trip key columns, so Spark pushes it down to the scan, ahead of deduplication.
    airport_trips = trips.where(
        F.col(ORIGIN).isin(*airport_ids) | F.col(DESTINATION).isin(*airport_ids)
    )
    endpoints = explode_variants(
        airport_trips,
        ["*"],
        [
            {"LocationID": ORIGIN, "direction": F.lit("from")},
            {"LocationID": DESTINATION, "direction": F.lit("to")},
        ],
    )
    group_keys = ("LocationID", "direction", DAY)
    aggregates = {
        "trips": F.count("*"),
        "passengers": F.sum("passenger_count"),
        "mean_fare": finite_mean("fare_amount"),
        "mean_duration": F.avg("trip_duration"),
        "airport_fees": finite_sum("Airport_fee"),
    }
    daily_totals = (
        endpoints.where(F.col("LocationID").isin(*airport_ids))
        .groupBy(*group_keys)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    return look_up_zone(daily_totals, zones, "LocationID", Zone="Zone").select(
        *group_keys, "Zone", *aggregates
    )


def shareable_trips(
    trips: DataFrame, max_gap_seconds: int = 300, seats: int = 4
) -> DataFrame:
    """Count the trips and trip pairs per route that start close enough together to share a car.

    Matches are counted without materializing the pairs. Each route is partitioned by day, with an overlap
    of ``max_gap_seconds`` so that no match is missed at a boundary. Partition size is bounded because
    the clean table has at most one trip per route, second and source file.
    """
    second = F.col("second")
    party_size = F.col("passenger_count")
    overlapping_days = F.sequence(
        F.floor((second - max_gap_seconds) / SECONDS_PER_DAY),
        F.floor((second + max_gap_seconds) / SECONDS_PER_DAY),
    )
    pickups = (
        trips.dropna(subset=ROUTE)
        .select(*ROUTE, party_size, F.unix_seconds(PICKUP).alias("second"))
        .withColumn("day", F.explode(overlapping_days))
    )
    route_window = Window.partitionBy("day", *ROUTE).orderBy("second")

    def count_matches(max_party_size: int) -> Column:
        # Subtracting two running counts takes linear time, unlike a sliding window frame.
        eligible_count = F.count(F.when(party_size <= max_party_size, 1))
        upper_count = eligible_count.over(
            route_window.rangeBetween(Window.unboundedPreceding, max_gap_seconds)
        )
        lower_count = eligible_count.over(
            route_window.rangeBetween(Window.unboundedPreceding, -max_gap_seconds - 1)
        )
        return upper_count - lower_count

    # Subtract the self-match when a party takes at most half the seats.
    size_cases = [
        F.when(party_size == n, count_matches(seats - n) - int(2 * n <= seats))
        for n in range(seats + 1)
    ]
    return (
        pickups.withColumn("partners", null_as_zero(F.coalesce(*size_cases)))
        .where(F.col("day") == F.floor(second / SECONDS_PER_DAY))
        .groupBy(*ROUTE)
        .agg(
            F.expr("count(*) AS trips"),
            F.expr("count_if(partners > 0) AS shareable_trips"),
            F.expr("sum(partners) div 2 AS pair_count"),
        )
    )
