"""Statistics that require ranking trips: correlations and stratified sampling."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.numbers import finite_or_null
from tripflow.operators.joins import broadcast_if_small, with_pickup_borough
from tripflow.operators.positions import add_row_numbers, add_position_ranges
from tripflow.operators.reshaping import aggregate_and_unpivot, explode_variants
from tripflow.schema import MONTH, PICKUP, ROUTE, TRIP_KEY
from tripflow.scratch import materialize
from tripflow.session import literal_table

CORRELATION_COLUMNS = (
    "passenger_count",
    "trip_distance",
    "trip_duration",
    "fare_amount",
    "tip_amount",
)
SAMPLE_COLUMNS = ("trip_distance", "trip_duration", "total_amount")


def _correlation(a: str, b: str) -> Column:
    # Spark's corr raises on a constant column in ANSI mode.
    has_variance = f"min({a}) < max({a}) AND min({b}) < max({b})"
    return F.expr(
        f"if({has_variance}, try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b})), NULL)"
    )


def correlations(
    trips: DataFrame, measures: Sequence[str] = CORRELATION_COLUMNS
) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations over trips where all measures are finite.

    Ranks are computed from a histogram of each measure and joined back, which avoids sorting the trips.
    Each histogram's size is checked separately, so those of skewed, low-cardinality measures are always broadcast.
    """
    values = trips.select(
        *(finite_or_null(F.col(name).cast("double")).alias(name) for name in measures)
    ).dropna()
    histogram = (
        values.unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    mean_ranks = add_position_ranges(histogram, "value", ["measure"]).selectExpr(
        "measure", "value", "(first_position + last_position) / 2 AS rank"
    )
    mean_ranks = materialize(mean_ranks)
    for name in measures:
        rank_lookup = mean_ranks.where(F.col("measure") == name).selectExpr(
            f"value AS {name}", f"rank AS {name}_rank"
        )
        values = values.join(broadcast_if_small(rank_lookup), name)
    # Stack values and ranks as rows so they share one set of aggregates. Two sets would exceed codegen limits.
    suffixes = {"pearson": "", "spearman": "_rank"}
    stacked = explode_variants(
        values,
        [],
        [
            {"method": F.lit(method), **{name: name + suffix for name in measures}}
            for method, suffix in suffixes.items()
        ],
    )
    pairs = [(f"{a},{b}", a, b) for a, b in combinations(measures, 2)]
    aggregates = {
        pair: {"trips": F.count("*"), "r": _correlation(a, b)} for pair, a, b in pairs
    }
    coefficients = (
        aggregate_and_unpivot(stacked, ["method"], "pair", aggregates)
        .groupBy("pair", "trips")
        .pivot("method", list(suffixes))
        .max("r")
    )
    all_pairs = literal_table(
        trips.sparkSession,
        pairs,
        dict.fromkeys(("pair", "measure_a", "measure_b"), "string"),
    )
    return (
        all_pairs.join(coefficients, "pair", "left").fillna({"trips": 0}).drop("pair")
    )


def stratified_sample(trips: DataFrame, zones: DataFrame, step: int = 100) -> DataFrame:
    """Sample the first and then every ``step``-th trip per source month and pickup borough, in pickup order.

    Within each stratum, the ``weight`` column sums to the stratum size.
    """
    population = with_pickup_borough(trips.select(*TRIP_KEY, *SAMPLE_COLUMNS), zones)
    return (
        add_row_numbers(population, order=[PICKUP, *ROUTE], group=[MONTH, "Borough"])
        .where(f"(position - 1) % {step} = 0")
        .selectExpr(
            *TRIP_KEY,
            "Borough",
            *SAMPLE_COLUMNS,
            "group_size AS stratum_trips",
            f"group_size / ((group_size + {step - 1}) div {step}) AS weight",
        )
    )
