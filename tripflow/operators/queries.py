"""Run individual curation steps on a dataset directory, returning each step's inputs alongside its output.

Use these queries to trace how a trip got a value without running the whole job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.codes import PAYMENT_LABELS, RATE_LABELS, decode
from tripflow.functions.validity import (
    all_positive,
    any_non_positive,
    meets_min_duration,
)
from tripflow.operators import enrichment
from tripflow.operators.cleaning import count_rows_by_month
from tripflow.schema import (
    DAY,
    DESTINATION,
    DROPOFF,
    MEASURES,
    MONTH,
    ORIGIN,
    PICKUP,
    ROUTE,
    TRIP_KEY,
    VENDOR,
)
from tripflow.session import literal_table
from tripflow.sources.dataset import Dataset


def _read_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).raw_trips


def _read_trips_with_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.decode_times(_read_raw_trips(spark, data_dir))


def _read_trips_with_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.add_flags(_read_trips_with_times(spark, data_dir))


def _read_trips_with_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.add_speed(
        enrichment.add_duration(_read_trips_with_times(spark, data_dir))
    )


def _read_trips_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return enrichment.add_zones(dataset.raw_trips, dataset.zones)


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every raw row with decoded timestamps and codes, zone names and flags."""
    dataset = Dataset(spark, data_dir)
    return enrichment.enrich(dataset.raw_trips, dataset.zones)


def decode_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup and dropoff times as raw values and as second-precision timestamps."""
    raw_times = _read_raw_trips(spark, data_dir).selectExpr(
        MONTH,
        f"{PICKUP} AS pickup_micros",
        f"{DROPOFF} AS dropoff_micros",
        PICKUP,
        DROPOFF,
    )
    return enrichment.decode_times(raw_times)


def decode_store_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw store-and-forward flag and its boolean value."""
    return enrichment.decode_codes(_read_raw_trips(spark, data_dir)).select(
        MONTH, "store_and_fwd_flag", "store_and_fwd_flag_bool"
    )


def decode_rate_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's rate code and its label."""
    return _read_raw_trips(spark, data_dir).select(
        MONTH, "RatecodeID", decode("RatecodeID", RATE_LABELS).alias("description")
    )


def decode_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's payment code and its label."""
    label = decode("payment_type", PAYMENT_LABELS)
    return _read_raw_trips(spark, data_dir).select(
        MONTH, "payment_type", label.alias("description")
    )


def payment_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payment codes with the raw row count for each."""
    codes = literal_table(
        spark,
        PAYMENT_LABELS.items(),
        {"payment_type": "bigint", "description": "string"},
    )
    row_counts = (
        _read_raw_trips(spark, data_dir)
        .groupBy("payment_type")
        .agg(F.count("*").alias("row_count"))
    )
    return codes.join(row_counts, "payment_type", "left").fillna({"row_count": 0})


def pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's pickup location and its zone name."""
    return _read_trips_with_zones(spark, data_dir).select(MONTH, ORIGIN, "Pickup_Zone")


def dropoff_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's dropoff location and its zone name."""
    return _read_trips_with_zones(spark, data_dir).select(
        MONTH, DESTINATION, "Dropoff_Zone"
    )


def trip_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's trip key with its payment, rate and zone labels, using the final column names."""
    return enrich_trips(spark, data_dir).select(
        *TRIP_KEY, "payment_type", "RatecodeID", "Pickup_Zone", "Dropoff_Zone"
    )


def trip_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup and dropoff zone names and whether the trip stays within one zone."""
    return _read_trips_with_zones(spark, data_dir).select(
        MONTH, "Pickup_Zone", "Dropoff_Zone", "trip_type"
    )


def airport_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup and dropoff locations and whether either is an airport."""
    return _read_trips_with_flags(spark, data_dir).select(
        MONTH, *ROUTE, "is_airport_trip"
    )


def night_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup time and whether it is at night."""
    return _read_trips_with_flags(spark, data_dir).select(
        MONTH, PICKUP, "is_night_trip"
    )


def weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup time and whether it is on the weekend."""
    return _read_trips_with_flags(spark, data_dir).select(
        MONTH, PICKUP, "is_weekend_trip"
    )


def pickup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup time and the partition date derived from it."""
    return enrichment.add_pickup_date(_read_trips_with_times(spark, data_dir)).select(
        MONTH, PICKUP, DAY
    )


def zero_distance_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip distance and whether it is exactly zero."""
    flagged = enrichment.add_zero_distance_flag(_read_raw_trips(spark, data_dir))
    return flagged.select(MONTH, "trip_distance", "is_zero_distance_trip")


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup and dropoff times and the duration in whole minutes."""
    return _read_trips_with_speed(spark, data_dir).select(
        MONTH, PICKUP, DROPOFF, "trip_duration"
    )


def average_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip distance, duration and average speed."""
    return _read_trips_with_speed(spark, data_dir).select(
        MONTH, "trip_distance", "trip_duration", "average_speed"
    )


def positive_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows whose four measures are all positive."""
    return (
        _read_raw_trips(spark, data_dir)
        .where(all_positive())
        .select(*TRIP_KEY, *MEASURES)
    )


def drop_null_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with a non-null passenger count."""
    return (
        _read_raw_trips(spark, data_dir)
        .dropna(subset=["passenger_count"])
        .select(*TRIP_KEY, "passenger_count")
    )


def positive_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows whose computed duration is at least one minute."""
    return (
        _read_trips_with_speed(spark, data_dir)
        .where(meets_min_duration())
        .select(*TRIP_KEY, DROPOFF, "trip_duration")
    )


def dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated row for each trip key, with its leading tie-breaker columns."""
    return Dataset(spark, data_dir).clean_trips(
        *TRIP_KEY, DROPOFF, "total_amount", VENDOR
    )


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean trip with its data version and ingestion timestamp."""
    return Dataset(spark, data_dir).clean_trips(
        *TRIP_KEY, "data_version", "ingestion_timestamp"
    )


def clean_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean trips in the clean table's schema, without writing them."""
    return Dataset(spark, data_dir).clean_trips()


def count_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows in each monthly file."""
    return count_rows_by_month(_read_raw_trips(spark, data_dir))


def count_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean trips in each monthly file."""
    return count_rows_by_month(Dataset(spark, data_dir).clean_trips(MONTH))


def count_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the quarantined rows in each monthly file."""
    return count_rows_by_month(
        _read_raw_trips(spark, data_dir).where(any_non_positive())
    )
