"""Decoding and enrichment. Every step keeps all rows, and none shuffles the trips."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions import features
from tripflow.functions.codes import (
    PAYMENT_LABELS,
    RATE_LABELS,
    STORE_AND_FORWARD_FLAGS,
    decode,
)
from tripflow.functions.times import day_of, truncate_micros_to_timestamp
from tripflow.operators.joins import with_zone_names
from tripflow.rules import DEFAULT_RULES, Rules
from tripflow.schema import DAY, DROPOFF, ENRICHED_SCHEMA, PICKUP


def _decode_timestamp(column: str, source_type: str) -> Column:
    if source_type == "timestamp_ntz":
        return F.timestamp_seconds(
            F.expr(f"CAST(`{column}` - TIMESTAMP_NTZ '1970-01-01' AS BIGINT)")
        )
    return truncate_micros_to_timestamp(
        F.unix_micros(column) if source_type == "timestamp" else column
    )


def decode_times(trips: DataFrame) -> DataFrame:
    """Convert pickup and dropoff times from epoch microseconds or timestamps to second-precision timestamps."""
    dtypes = dict(trips.dtypes)
    return trips.withColumns(
        {name: _decode_timestamp(name, dtypes[name]) for name in (PICKUP, DROPOFF)}
    )


def decode_codes(trips: DataFrame) -> DataFrame:
    """Replace payment and rate codes with their labels, and add the store-and-forward flag as a boolean."""
    return trips.withColumns(
        {
            "payment_type": decode("payment_type", PAYMENT_LABELS),
            "RatecodeID": decode("RatecodeID", RATE_LABELS),
            "store_and_fwd_flag_bool": decode(
                "store_and_fwd_flag", STORE_AND_FORWARD_FLAGS
            ),
        }
    )


def add_zones(
    trips: DataFrame, zones: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the pickup and dropoff zone names and ``trip_type``."""
    return with_zone_names(trips, zones).withColumn(
        "trip_type", features.trip_type(*rules.same_zone_by)
    )


def rule_flags(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Return the flag expressions that depend on the rules version, keyed by column name."""
    return {
        "is_airport_trip": features.starts_or_ends_at(rules.airport_ids),
        "is_night_trip": features.starts_in_hours(rules.night_hours),
        "is_weekend_trip": features.starts_on_weekdays(rules.weekend_days),
    }


def add_flags(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the airport, night and weekend flags."""
    return trips.withColumns(rule_flags(rules))


def add_zero_distance_flag(trips: DataFrame) -> DataFrame:
    """Add ``is_zero_distance_trip``."""
    return trips.withColumn("is_zero_distance_trip", features.is_zero_distance())


def add_pickup_date(trips: DataFrame) -> DataFrame:
    """Add the ``pickup_date`` partition column."""
    return trips.withColumn(DAY, day_of(PICKUP))


def add_duration(trips: DataFrame) -> DataFrame:
    """Add the ``trip_duration`` in whole minutes."""
    return trips.withColumn("trip_duration", features.trip_minutes())


def add_speed(trips: DataFrame) -> DataFrame:
    """Add the ``average_speed`` in miles per hour, computed from ``trip_distance`` and ``trip_duration``."""
    return trips.withColumn(
        "average_speed", features.miles_per_hour("trip_distance", "trip_duration")
    )


def add_audit_columns(
    trips: DataFrame, data_version: str, ingested_at: datetime | None = None
) -> DataFrame:
    """Add the data version and ingestion timestamp, which defaults to the time of the query that writes the trips."""
    ingestion_timestamp = (
        F.current_timestamp() if ingested_at is None else F.lit(ingested_at)
    )
    return trips.withColumns(
        {
            "data_version": F.lit(data_version),
            "ingestion_timestamp": ingestion_timestamp,
        }
    )


def enrich(raw: DataFrame, zones: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Enrich every raw row with decoded timestamps and codes, zone names and flags."""
    decoded = add_zero_distance_flag(add_pickup_date(decode_codes(decode_times(raw))))
    return add_flags(add_zones(decoded, zones, rules), rules).selectExpr(
        *ENRICHED_SCHEMA
    )
