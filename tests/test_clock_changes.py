"""Check elapsed trip durations across daylight saving time (DST) transitions against Python's ``zoneinfo``."""

from datetime import datetime, timedelta
from itertools import product
from zoneinfo import ZoneInfo

import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.samples import make_raw_df, make_trip
from tripflow.quality.clocks import clock_change_trips
from tripflow.schema import DROPOFF, PICKUP


def true_seconds(pickup: datetime, dropoff: datetime, tz: ZoneInfo) -> int:
    start, stop = (
        local_time.replace(tzinfo=tz).timestamp() for local_time in (pickup, dropoff)
    )
    if stop < start:
        stop = max(stop, dropoff.replace(tzinfo=tz, fold=1).timestamp())
    return int(stop - start)


@pytest.mark.parametrize(
    ("time_zone", "nights"),
    [
        ("America/New_York", [datetime(2024, 3, 10), datetime(2024, 11, 3)]),
        ("Australia/Lord_Howe", [datetime(2024, 4, 7), datetime(2024, 10, 6)]),
    ],
)
def test_durations_match_zoneinfo_around_both_dst_transitions(spark, time_zone, nights):
    local_times = [
        midnight + timedelta(minutes=minutes)
        for midnight in nights
        for minutes in range(30, 210, 15)
    ]
    pairs = [
        (start, stop, int((stop - start).total_seconds()))
        for start, stop in product(local_times, repeat=2)
    ]
    raw_df = make_raw_df(
        spark,
        [
            make_trip(None),
            *(
                make_trip(str(pickup), stored_seconds)
                for pickup, _, stored_seconds in pairs
            ),
        ],
    )
    expected = [
        (
            pickup,
            dropoff,
            stored_seconds,
            elapsed_seconds,
            stored_seconds < 30 <= elapsed_seconds,
        )
        for pickup, dropoff, stored_seconds in pairs
        if (elapsed_seconds := true_seconds(pickup, dropoff, ZoneInfo(time_zone)))
        != stored_seconds
    ]
    actual_df = clock_change_trips(raw_df, time_zone).select(
        PICKUP, DROPOFF, "stored_seconds", "true_seconds", "is_recovered"
    )
    assert_same_rows(collect_rows(actual_df), expected)
