"""Per-trip enrichment features, checked against literal expected values at each boundary."""

import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_records, collect_rows
from tests.samples import INFINITY, NAN, make_raw_df, make_trip
from tripflow.functions.features import trip_minutes
from tripflow.functions.numbers import round_to_hundredths
from tripflow.operators import enrichment
from tripflow.rules import CORRECTED_RULES, DEFAULT_RULES
from tripflow.schema import DROPOFF, PICKUP
from tripflow.session import literal_table, overridden

CASES = [
    (
        make_trip(),
        {
            "trip_duration": 10,
            "average_speed": 15,
            "trip_type": "InterZone",
            "Pickup_Zone": "Old Market",
        },
    ),
    (make_trip(seconds=29), {"trip_duration": 0, "average_speed": None}),
    (
        make_trip(seconds=30, trip_distance=1.0),
        {"trip_duration": 1, "average_speed": 60},
    ),
    (make_trip(seconds=150), {"trip_duration": 3}),
    (make_trip(seconds=3600, trip_distance=2.175), {"average_speed": 2.18}),
    (
        make_trip("2024-01-03 12:00:00.9", seconds=29.2),
        {"trip_duration": 1, PICKUP: datetime(2024, 1, 3, 12)},
    ),
    (
        make_trip("1969-12-31 23:59:59.5"),
        {PICKUP: datetime(1970, 1, 1), "pickup_date": date(1970, 1, 1)},
    ),
    (
        make_trip("1969-12-31 23:59:58.5"),
        {"pickup_date": date(1969, 12, 31), "is_night_trip": True},
    ),
    (
        make_trip(None),
        {
            "is_night_trip": False,
            "is_weekend_trip": False,
            "pickup_date": None,
            "trip_duration": None,
        },
    ),
    (make_trip("2024-01-03 06:59:59"), {"is_night_trip": True}),
    (make_trip("2024-01-03 07:00:00"), {"is_night_trip": False}),
    (
        make_trip("2024-01-05 19:59:59"),
        {"is_night_trip": False, "is_weekend_trip": True},
    ),
    (
        make_trip("2024-01-06 20:00:00"),
        {"is_night_trip": True, "is_weekend_trip": True},
    ),
    (make_trip("2024-01-07 12:00:00"), {"is_weekend_trip": False}),
    (make_trip(PULocationID=56, DOLocationID=57), {"trip_type": "IntraZone"}),
    (make_trip(PULocationID=7, DOLocationID=8), {"trip_type": "InterZone"}),
    (
        make_trip(PULocationID=999, DOLocationID=999),
        {"trip_type": "InterZone", "Pickup_Zone": None},
    ),
    (make_trip(PULocationID=None, DOLocationID=140), {"is_airport_trip": True}),
    (make_trip(PULocationID=None), {"is_airport_trip": False}),
    (make_trip(trip_distance=0.0), {"is_zero_distance_trip": True}),
    (make_trip(trip_distance=None), {"is_zero_distance_trip": False}),
    (
        make_trip(payment_type=0, RatecodeID=99),
        {"payment_type": "Flex Fare trip", "RatecodeID": "Null/Unknown"},
    ),
    (
        make_trip(payment_type=7, RatecodeID=7),
        {"payment_type": None, "RatecodeID": None},
    ),
    (
        make_trip(payment_type=2**32 + 1, RatecodeID=None),
        {"payment_type": None, "RatecodeID": None},
    ),
    (make_trip(store_and_fwd_flag="Y"), {"store_and_fwd_flag_bool": True}),
    (make_trip(store_and_fwd_flag="N"), {"store_and_fwd_flag_bool": False}),
    (make_trip(store_and_fwd_flag="y"), {"store_and_fwd_flag_bool": None}),
]


def collect_enriched_trips(spark, zones, trips, rules=DEFAULT_RULES) -> list[dict]:
    indexed_df = make_raw_df(
        spark, [row | {"VendorID": index} for index, row in enumerate(trips)]
    )
    enriched_df = enrichment.enrich(indexed_df, zones, rules)
    return collect_records(
        enrichment.add_speed(enrichment.add_duration(enriched_df)).orderBy("VendorID")
    )


@pytest.fixture(scope="module", params=["UTC", "Pacific/Auckland"])
def outcomes(request, spark, zones):
    with overridden(spark, {"spark.sql.session.timeZone": request.param}):
        return collect_enriched_trips(spark, zones, [row for row, _ in CASES])


@pytest.mark.parametrize("place", range(len(CASES)))
def test_trip_features_match_expected_in_any_session_time_zone(outcomes, place):
    expected = CASES[place][1]
    assert {name: outcomes[place][name] for name in expected} == expected


def test_corrected_rules(spark, zones):
    early_sunday_trip = make_trip("2024-01-07 06:30:00", PULocationID=140)
    first, second = collect_enriched_trips(
        spark,
        zones,
        [early_sunday_trip, make_trip(PULocationID=56, DOLocationID=57)],
        CORRECTED_RULES,
    )
    assert (
        first["is_weekend_trip"],
        first["is_night_trip"],
        first["is_airport_trip"],
    ) == (True, False, False)
    assert second["trip_type"] == "InterZone"


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz"])
def test_decode_times_accepts_timestamp_columns(spark, kind):
    raw_df = make_raw_df(
        spark,
        [
            make_trip("2024-03-10 02:30:00.7"),
            make_trip("1969-12-31 23:59:58.5"),
            make_trip(None),
        ],
    )
    timestamp_df = raw_df.withColumns(
        {name: F.timestamp_micros(name).cast(kind) for name in (PICKUP, DROPOFF)}
    )
    assert_same_rows(
        collect_rows(enrichment.decode_times(timestamp_df)),
        collect_rows(enrichment.decode_times(raw_df)),
    )


def test_audit_columns_accept_explicit_ingestion_time(spark):
    audited_df = enrichment.add_audit_columns(
        spark.range(1), "v2", datetime(2025, 2, 3, 4, tzinfo=UTC)
    )
    assert collect_rows(audited_df) == [(0, "v2", datetime(2025, 2, 3, 4))]


def test_round_to_hundredths_matches_spark_round(spark):
    rng = random.Random(0)
    values = [n / 1000 for n in range(-20_000, 20_000)] + [
        rng.uniform(0, 10 ** (n % 18)) for n in range(20_000)
    ]
    df = literal_table(
        spark, zip([*values, NAN, INFINITY, 1e308, None]), {"value": "double"}
    )
    assert df.where(
        ~round_to_hundredths("value").eqNullSafe(F.round("value", 2))
    ).isEmpty()


def test_trip_minutes_matches_spark_round(spark):
    trips_df = spark.range(-4000, 4000).selectExpr(
        "id", f"timestamp_seconds(0) AS {PICKUP}", f"timestamp_seconds(id) AS {DROPOFF}"
    )
    assert trips_df.where(trip_minutes() != F.round(F.col("id") / 60)).isEmpty()
