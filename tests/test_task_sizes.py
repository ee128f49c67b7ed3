"""Queries that sort or hash trips scale their task count with input size."""

import pytest

from tests.tasks import assert_tasks_scale_with_input
from tripflow.models.queries import score_trip_anomalies
from tripflow.operators.queries import clean_projection
from tripflow.quality.queries import column_profile
from tripflow.reports.queries import peak_concurrent_trips

QUERIES = [
    column_profile,
    clean_projection,
    peak_concurrent_trips,
    score_trip_anomalies,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_task_count_scales_with_input_size(spark, awkward_dir, query):
    assert_tasks_scale_with_input(spark, query, awkward_dir)
