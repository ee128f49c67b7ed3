"""Publish clean trips as a fact table with date, route, payment and rate dimensions."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.codes import PAYMENT_LABELS, RATE_LABELS, encode
from tripflow.functions.times import day_of, month_of
from tripflow.operators.joins import broadcast_if_small, null_safe_join, with_zone_names
from tripflow.operators.positions import add_row_numbers
from tripflow.schema import DAY, MONTH, PICKUP, ROUTE, TRIP_KEY
from tripflow.session import run_concurrently, literal_table

UNKNOWN_KEY = -1

_FACT_MEASURES = ("passenger_count", "trip_distance", "trip_duration", "total_amount")

# Clean table columns required to build the star schema.
NEEDS = (*TRIP_KEY, "payment_type", "RatecodeID", *_FACT_MEASURES)


def code_dimension(
    spark: SparkSession, labels: Mapping[int, str], key_column: str
) -> DataFrame:
    """Build a dimension table from code labels, with an unknown member for null or unmapped codes."""
    return literal_table(
        spark,
        [(UNKNOWN_KEY, None), *labels.items()],
        {key_column: "int", "description": "string"},
    )


def code_key(label_column: str, labels: Mapping[int, str]) -> Column:
    """Map a label column to its ``code_dimension`` foreign key."""
    return F.coalesce(encode(label_column, labels), F.lit(UNKNOWN_KEY))


def _date_key(day: Column) -> Column:
    return (month_of(day) * 100 + F.dayofmonth(day)).alias("date_key")


def _date_dimension(trips: DataFrame) -> DataFrame:
    return (
        trips.select(day_of(PICKUP).alias(DAY))
        .distinct()
        .select(
            _date_key(F.col(DAY)),
            DAY,
            F.year(DAY).alias("year"),
            F.quarter(DAY).alias("quarter"),
            F.month(DAY).alias("month"),
            F.dayofmonth(DAY).alias("day_of_month"),
            F.dayofweek(DAY).alias("day_of_week"),
        )
    )


def publish_table(root: str, name: str, rows: DataFrame) -> DataFrame:
    """Overwrite one star schema table under ``root`` and read it back."""
    rows.write.mode("overwrite").parquet(f"{root}/{name}")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{root}/{name}")


def publish_star_schema(
    trips: DataFrame, zones: DataFrame, root: str
) -> dict[str, DataFrame]:
    """Write and return ``fact_trip``, ``dim_date``, ``dim_route``, ``dim_payment`` and ``dim_rate``.

    Surrogate keys are deterministic for a given input: trips are numbered consecutively from 1
    in pickup order, and routes are numbered by origin and destination.
    """
    spark = trips.sparkSession
    keyed_trips = trips.select(
        *TRIP_KEY,
        code_key("payment_type", PAYMENT_LABELS).alias("payment_key"),
        code_key("RatecodeID", RATE_LABELS).alias("rate_key"),
        *_FACT_MEASURES,
    )
    trips_with_ids = add_row_numbers(
        keyed_trips, [PICKUP, *ROUTE, MONTH]
    ).withColumnRenamed("position", "trip_id")
    routes = add_row_numbers(
        trips_with_ids.select(*ROUTE).distinct(), ROUTE
    ).selectExpr("position AS route_id", *ROUTE)
    routes = publish_table(root, "dim_route", with_zone_names(routes, zones))
    facts = null_safe_join(
        trips_with_ids, broadcast_if_small(routes.select("route_id", *ROUTE)), ROUTE
    ).select(
        "trip_id",
        MONTH,
        PICKUP,
        _date_key(day_of(PICKUP)),
        "route_id",
        "payment_key",
        "rate_key",
        *_FACT_MEASURES,
    )
    tables = {
        "fact_trip": facts,
        "dim_date": _date_dimension(trips_with_ids),
        "dim_payment": code_dimension(spark, PAYMENT_LABELS, "payment_key").coalesce(1),
        "dim_rate": code_dimension(spark, RATE_LABELS, "rate_key").coalesce(1),
    }
    published_dfs = run_concurrently(
        spark, [partial(publish_table, root, name, df) for name, df in tables.items()]
    )
    return {**dict(zip(tables, published_dfs, strict=True)), "dim_route": routes}
