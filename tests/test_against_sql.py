"""Check that every query matches its reference SQL, if any, and handles input with no valid trips."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql, has_sql, collect_rows
from tripflow.catalog import all_queries

QUERIES = all_queries()
CASES = [
    (name, dataset)
    for dataset in ("small_dir", "awkward_dir", "barren_dir")
    for name, query in QUERIES.items()
    if has_sql(query) or dataset == "barren_dir"
]


def check(spark, query, data_dir: str) -> None:
    result = query(spark, data_dir)
    if has_sql(query):
        assert_matches_sql(query, result, data_dir)
    elif "forecast_pickups" in result.columns:
        assert collect_rows(
            result.select("actual_pickups", "forecast_pickups").distinct()
        ) == [(0, 0.0)]
    else:
        assert collect_rows(result) == []


@pytest.fixture(scope="module")
def running_checks(request, spark):
    """Run the selected cases concurrently in separate Spark sessions, since a single case leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)

    def submit_check(name: str, dataset: str):
        return pool.submit(
            check, spark.newSession(), QUERIES[name], request.getfixturevalue(dataset)
        )

    yield {
        (case["name"], case["dataset"]): submit_check(**case) for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "dataset"), CASES)
def test_query_returns_expected_rows(running_checks, name, dataset):
    running_checks[name, dataset].result()
