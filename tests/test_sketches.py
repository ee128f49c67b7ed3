"""Sketch estimates stay within their stated error bounds of the exact result."""

import os
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tests.comparing import collect_rows
from tripflow.operators.enrichment import decode_times
from tripflow.reports import queries
from tripflow.schema import DAY, MONTH, PICKUP, ROUTE, TRIP_KEY, VENDOR
from tripflow.sources.dataset import Dataset


@pytest.fixture(scope="module")
def large_dir() -> str:
    """Return the path of a dataset large enough for the sketches to switch from exact to estimation mode."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data(request, spark) -> Dataset:
    return Dataset(spark, request.getfixturevalue(request.param))


def test_quantiles_are_within_rank_error_bound(spark, data):
    raw_trips = (
        data.raw_trips.select(MONTH, "fare_amount", "total_amount", "trip_distance")
        .toArrow()
        .to_pandas()
    )
    actual = collect_rows(queries.approx_trip_quantiles(spark, data.folder))
    assert len(actual) == (raw_trips[MONTH].nunique() + 1) * 3 * 5
    for month, measure, percent, count, quantile in actual:
        values = (raw_trips if month is None else raw_trips[raw_trips[MONTH] == month])[
            measure
        ].to_numpy()
        values = values[np.isfinite(values)]
        min_rank = (values < quantile).sum() + 1
        max_rank = (values <= quantile).sum()
        tolerance = 0.001 * count + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percent / 100 <= max_rank + tolerance


def test_distinct_trips_are_within_one_percent(spark, data):
    keys_by_month = defaultdict(list)
    cumulative_keys = set()
    for month, *key in collect_rows(
        decode_times(data.raw_trips).dropna(subset=[PICKUP]).select(*TRIP_KEY)
    ):
        keys_by_month[month].append(tuple(key))
    actual = sorted(collect_rows(queries.approx_distinct_trips(spark, data.folder)))
    assert [row[:2] for row in actual] == sorted(
        (month, len(keys)) for month, keys in keys_by_month.items()
    )
    for month, _, month_trips, trips_to_date in actual:
        cumulative_keys.update(keys_by_month[month])
        assert (month_trips, trips_to_date) == pytest.approx(
            (len(set(keys_by_month[month])), len(cumulative_keys)), rel=0.01, abs=2
        )


def test_distinct_routes_are_within_five_percent(spark, data):
    daily_routes = defaultdict(list)
    for vendor, day, *route in collect_rows(
        data.clean_trips(VENDOR, DAY, *ROUTE).dropna(subset=ROUTE)
    ):
        daily_routes[vendor, day].append(tuple(route))
    actual = collect_rows(queries.approx_distinct_routes(spark, data.folder))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(routes) for key, routes in daily_routes.items()
    }
    for vendor, day, _, *estimates in actual:
        rolling_routes = set().union(
            *(
                daily_routes.get((vendor, day - timedelta(offset)), ())
                for offset in range(28)
            )
        )
        assert estimates == pytest.approx(
            [len(set(daily_routes[vendor, day])), len(rolling_routes)], rel=0.05, abs=2
        )
