"""Tests for how cleaning keeps, quarantines or drops raw rows."""

import random

import pytest

from tests.comparing import (
    assert_same_rows,
    assert_same_trips,
    collect_records,
    collect_rows,
    collect_sorted_values,
)
from tests.samples import NAN, make_edge_case_trips, make_raw_df, make_trip
from tripflow.operators.cleaning import CLEAN_COLUMNS, clean_trips, quarantined_trips
from tripflow.quality.accounting import dispositions
from tripflow.rules import Rules
from tripflow.schema import CLEAN_SCHEMA, ENRICHED_SCHEMA, MEASURES, TRIP_KEY

EDGE_CASE_TRIPS = make_edge_case_trips(seed=3, months=(202405, 202406), count=1500)


@pytest.fixture(scope="module")
def whole_trips(spark, zones):
    return collect_records(clean_trips(make_raw_df(spark, EDGE_CASE_TRIPS), zones))


def test_outputs_match_declared_schemas(spark, zones):
    raw_df = make_raw_df(spark, [make_trip()])
    assert clean_trips(raw_df, zones).dtypes == list(CLEAN_SCHEMA.items())
    assert quarantined_trips(raw_df, zones).dtypes == list(ENRICHED_SCHEMA.items())


def test_rows_are_routed_by_disposition(spark, zones):
    cases = [
        (make_trip(), "clean", ""),
        (make_trip(fare_amount=NAN), "clean", ""),
        (make_trip(seconds=29), "bad_duration", "trip_duration"),
        (make_trip(None), "bad_duration", "trip_duration"),
        (make_trip(passenger_count=None), "null_measure", "passenger_count"),
        (
            make_trip(passenger_count=None, fare_amount=-5.0),
            "quarantined",
            "passenger_count,fare_amount",
        ),
        (
            make_trip(seconds=-120, trip_distance=0.0),
            "quarantined",
            "trip_distance,trip_duration",
        ),
    ]
    raw_df = make_raw_df(
        spark,
        [
            row | {"source_month": 202401 + index}
            for index, (row, *_) in enumerate(cases)
        ],
    )
    expected = [(202401 + index, *outcome) for index, (_, *outcome) in enumerate(cases)]
    assert (
        collect_sorted_values(
            dispositions(raw_df), "source_month", "disposition", "failed_rules"
        )
        == expected
    )
    assert collect_sorted_values(clean_trips(raw_df, zones), "source_month") == [
        202401,
        202402,
    ]
    assert collect_sorted_values(quarantined_trips(raw_df, zones), "source_month") == [
        202406,
        202407,
    ]


@pytest.mark.parametrize(
    ("survivor", "loser"),
    [
        (
            make_trip("2024-01-03 12:00:00.9", seconds=500, total_amount=99.0),
            make_trip(),
        ),
        (make_trip(VendorID=2, total_amount=14.0), make_trip()),
        (make_trip(), make_trip(total_amount=NAN)),
        (make_trip(tip_amount=NAN), make_trip(tip_amount=None)),
        (make_trip(payment_type=2), make_trip(payment_type=1)),
        (make_trip(PULocationID=None), make_trip(PULocationID=None, VendorID=2)),
        (make_trip(seconds=900), make_trip(fare_amount=-12.0)),
    ],
    ids=[
        "dropoff",
        "total",
        "nan-late",
        "null-last",
        "label-not-code",
        "null-key",
        "invalid-twin",
    ],
)
def test_deduplication_keeps_preferred_row_per_key(spark, zones, survivor, loser):
    duplicates_df = make_raw_df(spark, [loser, survivor])
    survivor_df = make_raw_df(spark, [survivor])
    assert_same_trips(
        clean_trips(duplicates_df, zones), clean_trips(survivor_df, zones)
    )


def test_deduplication_is_per_source_month_and_skips_quarantine(spark, zones):
    raw_df = make_raw_df(
        spark,
        [
            make_trip(),
            make_trip(),
            make_trip(source_month=202402),
            *[make_trip(total_amount=0.0)] * 2,
        ],
    )
    assert collect_sorted_values(clean_trips(raw_df, zones), "source_month") == [
        202401,
        202402,
    ]
    assert quarantined_trips(raw_df, zones).count() == 2


@pytest.mark.parametrize("partitions", [1, 13])
def test_output_is_independent_of_row_order_and_partitioning(spark, zones, partitions):
    shuffled_df = make_raw_df(
        spark, random.Random(partitions).sample(EDGE_CASE_TRIPS, len(EDGE_CASE_TRIPS))
    ).repartition(partitions)
    assert_same_trips(
        clean_trips(shuffled_df, zones),
        clean_trips(make_raw_df(spark, EDGE_CASE_TRIPS), zones),
    )


@pytest.mark.parametrize(
    "column",
    [name for name in CLEAN_COLUMNS if name not in (*TRIP_KEY, "ingestion_timestamp")],
)
def test_projected_column_matches_full_output(spark, zones, whole_trips, column):
    columns = (*TRIP_KEY, column)
    projected_df = clean_trips(
        make_raw_df(spark, EDGE_CASE_TRIPS), zones, columns=columns
    )
    assert_same_rows(
        collect_rows(projected_df),
        [[row[name] for name in columns] for row in whole_trips],
    )


def test_rules_can_require_additional_measures(spark, zones):
    raw_df = make_raw_df(spark, [make_trip(), make_trip(tip_amount=1.0)])
    rules = Rules(measures=(*MEASURES, "tip_amount"))
    assert collect_sorted_values(clean_trips(raw_df, zones, rules), "tip_amount") == [
        1.0
    ]
    assert collect_sorted_values(
        quarantined_trips(raw_df, zones, rules), "tip_amount"
    ) == [0.0]


def test_zone_names_require_lookup_table(spark):
    with pytest.raises(ValueError, match="zones"):
        clean_trips(make_raw_df(spark, [make_trip()]))
