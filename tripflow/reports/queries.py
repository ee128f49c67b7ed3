"""Entry points that run each report on a dataset directory. Each derives only the clean columns it needs."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.reports import demand, revenue, routes, sketches, statistics, timeline
from tripflow.schema import DAY, DROPOFF, MONTH, ORIGIN, PICKUP, ROUTE, TRIP_KEY, VENDOR
from tripflow.sources.dataset import CURRENT_YEAR, Dataset
from tripflow.sources.trip_files import RawTripBatch


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trips and revenue, with 7-day moving average, prior-week and month-to-date revenue."""
    return revenue.daily_trend(
        Dataset(spark, data_dir).clean_trips(DAY, "passenger_count", "total_amount")
    )


def borough_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by month, borough and zone, with subtotals."""
    dataset = Dataset(spark, data_dir)
    trips = dataset.clean_trips(
        MONTH, ORIGIN, "fare_amount", "tip_amount", "total_amount"
    )
    return revenue.borough_rollup(trips, dataset.zones)


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by payment type for each month and vendor."""
    return revenue.payment_mix(
        Dataset(spark, data_dir).clean_trips(MONTH, VENDOR, "payment_type")
    )


def tipping_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card tip metrics by airport, night, weekend and trip type, with all subtotals."""
    columns = (
        *revenue.TIP_SEGMENTS.values(),
        "payment_type",
        "fare_amount",
        "tip_amount",
    )
    return revenue.tipping_by_segment(Dataset(spark, data_dir).clean_trips(*columns))


def surcharge_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return taxes, tolls and surcharges collected and refunded, per month and vendor."""
    dataset = Dataset(spark, data_dir)
    return revenue.surcharge_totals(
        dataset.raw_trips, dataset.clean_trips(MONTH, VENDOR, *revenue.SURCHARGES)
    )


def distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of trip distances for each rate code."""
    trips = Dataset(spark, data_dir).clean_trips(
        "RatecodeID", "trip_distance", "trip_duration", "fare_amount"
    )
    return revenue.distance_bands(trips)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per percentile bucket of trips, ranked by ascending total amount."""
    return revenue.revenue_concentration(
        Dataset(spark, data_dir).clean_trips("total_amount")
    )


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin-destination matrix."""
    dataset = Dataset(spark, data_dir)
    trips = dataset.clean_trips(
        *ROUTE, "passenger_count", "trip_distance", "trip_duration", "total_amount"
    )
    return routes.route_matrix(trips, dataset.zones)


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest routes per source month and pickup borough."""
    dataset = Dataset(spark, data_dir)
    return routes.top_routes(
        dataset.clean_trips(MONTH, *ROUTE), dataset.zones, places=10
    )


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daytime and nighttime trip duration percentiles for each route."""
    return routes.duration_percentiles(
        Dataset(spark, data_dir).clean_trips(*ROUTE, "is_night_trip", "trip_duration")
    )


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trips, passengers, fares and fees to and from each airport."""
    dataset = Dataset(spark, data_dir)
    trips = dataset.clean_trips(
        *ROUTE, DAY, "passenger_count", "trip_duration", "fare_amount", "Airport_fee"
    )
    return routes.airport_traffic(trips, dataset.zones)


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per route that could share a four-seat car with another trip starting within five minutes."""
    return routes.shareable_trips(
        Dataset(spark, data_dir).clean_trips(*ROUTE, PICKUP, "passenger_count")
    )


def hourly_zone_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly pickups, dropoffs and vehicle balance for each zone."""
    dataset = Dataset(spark, data_dir)
    return demand.hourly_zone_flow(
        dataset.clean_trips(*ROUTE, PICKUP, DROPOFF), dataset.zones
    )


def zone_month_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pickup zones by trip count in each calendar month."""
    dataset = Dataset(spark, data_dir)
    return demand.zone_month_ranking(dataset.clean_trips(ORIGIN, DAY), dataset.zones)


def demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a zone's pickups are over three standard deviations from its baseline for that weekday."""
    dataset = Dataset(spark, data_dir)
    return demand.demand_anomalies(
        dataset.clean_trips(ORIGIN, DAY), RawTripBatch.of(dataset.raw_trips).months
    )


def weekday_hour_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median speed per borough, weekday and hour."""
    dataset = Dataset(spark, data_dir)
    return demand.weekday_hour_speed(
        dataset.clean_trips(ORIGIN, PICKUP, "average_speed"), dataset.zones
    )


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time from each trip's dropoff to the next pickup in the same zone."""
    return timeline.next_pickup_wait(
        Dataset(spark, data_dir).stored_clean_trips(*TRIP_KEY, DROPOFF)
    )


def trailing_hour_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic metrics for each trip's pickup zone over the hour before pickup."""
    trips = Dataset(spark, data_dir).stored_clean_trips(
        *TRIP_KEY, DROPOFF, "average_speed"
    )
    return timeline.trailing_hour_conditions(trips)


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips for each day."""
    return timeline.peak_concurrent_trips(
        Dataset(spark, data_dir).clean_trips(PICKUP, DROPOFF)
    )


def occupied_time_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate trip time and revenue to the clock hours of the current year."""
    trips = Dataset(spark, data_dir).clean_trips(PICKUP, DROPOFF, "total_amount")
    return timeline.occupied_time_by_hour(trips, CURRENT_YEAR)


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Pearson and Spearman correlations between passengers, distance, duration, fare and tip."""
    return statistics.correlations(
        Dataset(spark, data_dir).stored_clean_trips(*statistics.CORRELATION_COLUMNS)
    )


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted audit sample of every 100th trip, stratified by month and borough."""
    dataset = Dataset(spark, data_dir)
    return statistics.stratified_sample(
        dataset.clean_trips(*TRIP_KEY, *statistics.SAMPLE_COLUMNS),
        dataset.zones,
        step=100,
    )


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of raw fares, totals and distances, for choosing validation thresholds."""
    return sketches.trip_quantiles(Dataset(spark, data_dir).raw_trips)


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trip counts per raw file and cumulatively."""
    return sketches.distinct_trips(Dataset(spark, data_dir).raw_trips)


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct route counts per vendor, daily and over the trailing 28 days."""
    return sketches.distinct_routes(
        Dataset(spark, data_dir).clean_trips(VENDOR, DAY, *ROUTE)
    )
