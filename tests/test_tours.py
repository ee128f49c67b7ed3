"""Test tour chaining against a pure-Python simulation of each zone's FIFO vehicle queue."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.samples import make_raw_df, make_trip
from tripflow.network.tours import chain_tours
from tripflow.operators.cleaning import clean_trips
from tripflow.schema import DESTINATION, DROPOFF, MONTH, ORIGIN, PICKUP, TRIP_KEY
from tripflow.scratch import materialize


def expected_tour_legs(trips: list[tuple], max_wait_seconds: int) -> list[tuple]:
    sorted_trips = sorted(
        trips, key=lambda row: [(value is None, value) for value in (*row[1:4], row[0])]
    )
    queue, legs, n_tours = [], [], 0
    for trip_index, (month, pickup, origin, destination, dropoff) in enumerate(
        sorted_trips
    ):
        earliest = pickup - timedelta(seconds=max_wait_seconds)
        candidates = [
            car
            for car in queue
            if origin is not None and car[2] == origin and earliest <= car[0] <= pickup
        ]
        if candidates:
            queue.remove(min(candidates))
            previous_dropoff, _, _, tour_id, leg_no = min(candidates)
            idle_seconds = int((pickup - previous_dropoff).total_seconds())
        else:
            n_tours += 1
            tour_id, leg_no, idle_seconds = n_tours, 0, None
        queue.append((dropoff, trip_index, destination, tour_id, leg_no + 1))
        legs.append(
            (month, pickup, origin, destination, tour_id, leg_no + 1, idle_seconds)
        )
    return legs


@pytest.mark.parametrize(("longest_wait", "block_rows"), [(60, 7), (1800, 100_000)])
def test_tours_match_sequential_simulation(spark, longest_wait, block_rows):
    rng = random.Random(3)
    location_ids = [4, 4, 4, 4, 4, 4, 7, 7, 999, None]
    rows = [
        make_trip(
            f"2024-01-31 {rng.choice([21, 22, 23])}:{rng.randrange(60):02d}:0{rng.randrange(2)}",
            seconds=rng.choice([60, 120, 600]),
            source_month=rng.choice([202401, 202402]),
            PULocationID=rng.choice(location_ids),
            DOLocationID=rng.choice(location_ids),
        )
        for _ in range(500)
    ]
    trips = materialize(
        clean_trips(make_raw_df(spark, rows), columns=(*TRIP_KEY, DROPOFF))
    )
    expected = expected_tour_legs(collect_rows(trips), longest_wait)
    assert max(leg_no for *_, leg_no, _ in expected) > 8
    assert_same_rows(
        collect_rows(chain_tours(trips, longest_wait, block_rows)), expected
    )


def test_long_tour_materializes_bounded_row_count(spark):
    time_exprs = (
        f"timestamp_seconds(id * 100) AS {PICKUP}",
        f"timestamp_seconds(id * 100 + 60) AS {DROPOFF}",
    )
    trips = spark.range(5000).selectExpr(
        f"202401 AS {MONTH}", f"4 AS {ORIGIN}", f"4 AS {DESTINATION}", *time_exprs
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.iterdir())
    legs = collect_rows(chain_tours(trips).select("tour_id", "leg_no", "idle_seconds"))
    assert_same_rows(
        legs, [(1, 1, None), *((1, leg_no, 40) for leg_no in range(2, 5001))]
    )
    new_files = [
        file
        for subdir in set(checkpoint_dir.iterdir()) - existing_dirs
        for file in subdir.glob("*.parquet")
    ]
    assert sum(pq.read_metadata(file).num_rows for file in new_files) < 3 * 5000
