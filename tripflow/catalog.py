"""What can be run by name: analyses of your own tables, live tables, and ready-made queries on a dataset folder."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

import tripflow.models.queries
import tripflow.network.queries
import tripflow.operators.queries
import tripflow.plans.queries
import tripflow.quality.queries
import tripflow.reports.queries
import tripflow.sources.queries
from tripflow.models import anomalies, duration, forecast, rhythms, tariff, tipping
from tripflow.network import allocation, catchments, communities, pagerank, paths, tours
from tripflow.quality import (
    accounting,
    charges,
    clocks,
    overcounting,
    plausibility,
    profiling,
)
from tripflow.reports import demand, revenue, routes, sketches, statistics, timeline
from tripflow.streaming import live_tables, monthly, once, spells

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    tripflow.sources.queries,
    tripflow.operators.queries,
    tripflow.plans.queries,
    tripflow.quality.queries,
    tripflow.reports.queries,
    tripflow.network.queries,
    tripflow.models.queries,
)

# Each takes its tables under the names ``raw``, ``trips`` and ``zones``.
_ANALYSES = (
    accounting.row_counts,
    accounting.dispositions,
    accounting.rule_failures,
    accounting.duplicate_groups,
    charges.fare_reconciliation,
    charges.match_reversals,
    clocks.out_of_month_pickups,
    clocks.vendor_silences,
    clocks.clock_change_trips,
    overcounting.refunded_revenue,
    overcounting.cross_month_repeats,
    plausibility.route_outliers,
    plausibility.impute_distances,
    profiling.column_profile,
    profiling.unmapped_codes,
    profiling.monthly_drift,
    profiling.reject_patterns,
    demand.hourly_zone_flow,
    demand.zone_month_ranking,
    demand.demand_anomalies,
    demand.weekday_hour_speed,
    revenue.daily_trend,
    revenue.borough_rollup,
    revenue.payment_mix,
    revenue.tipping_by_segment,
    revenue.surcharge_totals,
    revenue.distance_bands,
    revenue.revenue_concentration,
    routes.route_matrix,
    routes.top_routes,
    routes.duration_percentiles,
    routes.airport_traffic,
    routes.shareable_trips,
    sketches.trip_quantiles,
    sketches.distinct_trips,
    sketches.distinct_routes,
    statistics.correlations,
    statistics.stratified_sample,
    timeline.next_pickup_wait,
    timeline.trailing_hour_conditions,
    timeline.peak_concurrent_trips,
    timeline.occupied_time_by_hour,
    allocation.allocate_unknown,
    catchments.catchments,
    communities.communities,
    pagerank.pagerank,
    paths.travel_times,
    tours.chain_tours,
    anomalies.score_anomalies,
    duration.backtest_durations,
    forecast.forecast_month,
    rhythms.cluster_locations,
    tariff.fit_tariffs,
    tipping.backtest_tips,
)

# Each is made from a session and a folder, is kept current by ``follow`` and is returned by ``read``.
LIVE_TABLES = {
    "daily_totals": monthly.DailyTotals,
    "unique_trips": once.UniqueTrips,
    "reversal_pairs": once.ReversalPairs,
    "zone_demand": live_tables.ZoneDemand,
    "reject_rates": live_tables.RejectRates,
    "busy_spells": spells.BusySpells,
}


def all_analyses() -> dict[str, Callable[..., DataFrame]]:
    """Every analysis, by name."""
    return {analysis.__name__: analysis for analysis in _ANALYSES}


def required_arguments(function: Callable) -> list[str]:
    """The parameters of a function that have no default, in order."""
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def get_doc_summary(function: Callable) -> str:
    """The first line of a function's documentation."""
    return inspect.getdoc(function).splitlines()[0]


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """The public functions that a module defines, by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: query
        for name, query in functions
        if query.__module__ == module.__name__ and name[0] != "_"
    }


def all_queries() -> dict[str, Query]:
    """Every ready-made query, by name."""
    return {
        name: query
        for module in _MODULES
        for name, query in discover_queries(module).items()
    }
