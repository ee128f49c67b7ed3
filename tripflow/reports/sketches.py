"""Approximate aggregates using mergeable sketches. Each task shuffles a bounded-size sketch instead of its rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.numbers import is_finite
from tripflow.functions.times import truncate_micros_to_timestamp
from tripflow.schema import DAY, MONTH, PICKUP, ROUTE, VENDOR

# Sketch sizes. KLL with k = 16384 has a rank error of about 0.02%; HyperLogLog with 2**18 and 2**14
# registers has a standard error of 0.2% and 0.8%, respectively.
_QUANTILE_K = 16_384
_TRIP_REGISTER_BITS = 18
_ROUTE_REGISTER_BITS = 14


def trip_quantiles(
    raw: DataFrame,
    measures: Sequence[str] = ("fare_amount", "total_amount", "trip_distance"),
    percents: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate quantiles of finite raw values per source month and overall (null month), within 0.1% rank error."""
    monthly_sketches = (
        raw.unpivot(MONTH, list(measures), "measure_name", "value")
        .where(is_finite("value"))
        .groupBy("measure_name", MONTH)
        .agg(F.kll_sketch_agg_double("value", _QUANTILE_K).alias("sketch"))
    )
    sketches = monthly_sketches.groupingSets(
        [("measure_name", MONTH), ("measure_name",)], "measure_name", MONTH
    ).agg(F.kll_merge_agg_double("sketch", _QUANTILE_K).alias("sketch"))
    stack_args = ", ".join(
        f"{percent}, kll_sketch_get_quantile_double(sketch, {percent / 100}d)"
        for percent in percents
    )
    return sketches.selectExpr(
        "*",
        "kll_sketch_get_n_double(sketch) AS value_count",
        f"stack({len(percents)}, {stack_args}) AS (percent_no, quantile_value)",
    ).select(MONTH, "measure_name", "percent_no", "value_count", "quantile_value")


def distinct_trips(raw: DataFrame) -> DataFrame:
    """Estimate distinct trip counts per raw file and cumulatively, within 1%."""
    # xxhash64 skips nulls, so include null flags to distinguish a missing origin from a missing destination.
    trip_hash = F.xxhash64(
        truncate_micros_to_timestamp(PICKUP), *ROUTE, *map(F.isnull, ROUTE)
    )
    monthly_sketches = (
        raw.where(F.isnotnull(PICKUP))
        .groupBy(MONTH)
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(trip_hash, _TRIP_REGISTER_BITS).alias("sketch"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per monthly file.
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy(MONTH))
    return monthly_sketches.select(
        MONTH,
        "row_count",
        F.hll_sketch_estimate("sketch").alias("month_trips"),
        F.hll_sketch_estimate(cumulative_sketch).alias("trips_to_date"),
    )


def distinct_routes(trips: DataFrame) -> DataFrame:
    """Estimate distinct route counts per vendor, daily and over the trailing 28 days, within 5%."""
    # Pre-aggregate to shrink the input: Spark falls back to sort-based sketch aggregation when a task has many groups.
    route_counts = (
        trips.dropna(subset=ROUTE)
        .groupBy(DAY, VENDOR, F.xxhash64(*ROUTE).alias("route"))
        .count()
    )
    daily_sketches = route_counts.groupBy(DAY, VENDOR).agg(
        F.sum("count").alias("trips"),
        F.hll_sketch_agg("route", _ROUTE_REGISTER_BITS).alias("sketch"),
    )
    window_28d = (
        Window.partitionBy(VENDOR).orderBy(F.unix_date(DAY)).rangeBetween(-27, 0)
    )
    return daily_sketches.select(
        VENDOR,
        DAY,
        "trips",
        F.hll_sketch_estimate("sketch").alias("day_routes"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window_28d)).alias(
            "routes_28d"
        ),
    )
