"""Column names, types and keys of the trip tables.

A schema is an ordered mapping from column name to Spark SQL type.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

MONTH = "source_month"
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
DAY = "pickup_date"
VENDOR = "VendorID"
ORIGIN = "PULocationID"
DESTINATION = "DOLocationID"

ROUTE = (ORIGIN, DESTINATION)

# Trips have no ID. Within a monthly file, rows with the same pickup second and route are treated as duplicates.
TRIP_KEY = (MONTH, PICKUP, *ROUTE)

# Columns that must be positive for a trip to be valid.
MEASURES = ("passenger_count", "fare_amount", "total_amount", "trip_distance")

# Schema of a published monthly file. Both timestamps are epoch microseconds from the meter's clock.
FILE_SCHEMA: Schema = {
    "VendorID": "int",
    "tpep_pickup_datetime": "bigint",
    "tpep_dropoff_datetime": "bigint",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "RatecodeID": "bigint",
    "store_and_fwd_flag": "string",
    "PULocationID": "int",
    "DOLocationID": "int",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
}

# Raw trips also include the source file's month (yyyyMM), which may differ from the pickup month.
RAW_SCHEMA: Schema = {MONTH: "int", **FILE_SCHEMA}

# Schema of decoded trips before any filtering, also used for the quarantine table.
ENRICHED_SCHEMA: Schema = {
    "source_month": "int",
    "VendorID": "int",
    "tpep_pickup_datetime": "timestamp",
    "tpep_dropoff_datetime": "timestamp",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "RatecodeID": "string",
    "store_and_fwd_flag": "string",
    "PULocationID": "int",
    "DOLocationID": "int",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "store_and_fwd_flag_bool": "boolean",
    "payment_type": "string",
    "Pickup_Zone": "string",
    "Dropoff_Zone": "string",
    "trip_type": "string",
    "is_airport_trip": "boolean",
    "is_night_trip": "boolean",
    "is_weekend_trip": "boolean",
    "pickup_date": "date",
    "is_zero_distance_trip": "boolean",
}

# Schema of the clean table. Downstream consumers depend on the exact column names and order.
CLEAN_SCHEMA: Schema = {
    "source_month": "int",
    "VendorID": "int",
    "tpep_pickup_datetime": "timestamp",
    "tpep_dropoff_datetime": "timestamp",
    "pickup_date": "date",
    "PULocationID": "int",
    "Pickup_Zone": "string",
    "DOLocationID": "int",
    "Dropoff_Zone": "string",
    "trip_type": "string",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "is_zero_distance_trip": "boolean",
    "trip_duration": "double",
    "average_speed": "double",
    "is_airport_trip": "boolean",
    "is_night_trip": "boolean",
    "is_weekend_trip": "boolean",
    "store_and_fwd_flag_bool": "boolean",
    "fare_amount": "double",
    "tip_amount": "double",
    "total_amount": "double",
    "payment_type": "string",
    "RatecodeID": "string",
    "extra": "double",
    "mta_tax": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "congestion_surcharge": "double",
    "Airport_fee": "double",
    "data_version": "string",
    "ingestion_timestamp": "timestamp",
}

ZONE_SCHEMA: Schema = {"LocationID": "bigint", "Borough": "string", "Zone": "string"}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
