"""Models are evaluated on holdout trips or against an equivalent NumPy fit."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.comparing import assert_same_rows, collect_rows, collect_sorted_values
from tests.samples import INFINITY, NAN, make_raw_df, make_trip
from tripflow.models import queries
from tripflow.models.anomalies import score_anomalies
from tripflow.models.duration import backtest_durations
from tripflow.models.forecast import forecast_month
from tripflow.models.rhythms import cluster_locations
from tripflow.models.tariff import fit_tariffs
from tripflow.models.tipping import backtest_tips
from tripflow.operators.cleaning import clean_trips
from tripflow.schema import ORIGIN, PICKUP
from tripflow.sources.dataset import Dataset

CUTOFF = date(2024, 2, 1)
NORMAL_TRIPS = [
    make_trip(f"2024-01-03 12:{n:02d}:00", seconds=540 + n * 3, tip_amount=float(n % 3))
    for n in range(40)
]
ANOMALOUS_OVERRIDES = [
    {"trip_distance": NAN, "fare_amount": NAN},
    {"trip_distance": INFINITY, "fare_amount": INFINITY},
    {"PULocationID": None, "DOLocationID": 999, "VendorID": None, "RatecodeID": None},
]


@pytest.fixture(scope="module")
def trips(spark, medium_dir) -> pd.DataFrame:
    return Dataset(spark, medium_dir).clean_trips().toPandas()


def with_holdout_trips(spark, zones, training_trips: list[dict], **label_overrides):
    holdout_trips = [
        make_trip(f"2024-03-09 0{hour}:00:00", **label_overrides, **overrides)
        for hour, overrides in enumerate(ANOMALOUS_OVERRIDES)
    ]
    return clean_trips(make_raw_df(spark, training_trips + holdout_trips), zones)


def test_duration_model_beats_median_baseline(spark, medium_dir, trips):
    predictions = queries.predict_trip_duration(spark, medium_dir).toPandas()
    is_training = trips.pickup_date < queries.HOLDOUT_START
    assert len(predictions) == (~is_training).sum()
    baseline_error = (
        (predictions.trip_duration - trips.trip_duration[is_training].median())
        .abs()
        .median()
    )
    assert (
        predictions.trip_duration - predictions.predicted_minutes
    ).abs().median() <= 0.6 * baseline_error


def test_tip_model_meets_auc_threshold(spark, medium_dir):
    predictions = queries.predict_card_tip(spark, medium_dir).toPandas()
    tipped_count = predictions.is_tipped.sum()
    untipped_count = (~predictions.is_tipped).sum()
    u_statistic = (
        predictions.tip_probability.rank()[predictions.is_tipped].sum()
        - tipped_count * (tipped_count + 1) / 2
    )
    assert u_statistic / (tipped_count * untipped_count) >= 0.62


def test_duration_model_handles_anomalous_trips_without_label_leakage(spark, zones):
    short_predictions, long_predictions = (
        collect_sorted_values(
            backtest_durations(
                with_holdout_trips(spark, zones, NORMAL_TRIPS, seconds=n), zones, CUTOFF
            ),
            "predicted_minutes",
        )
        for n in (60, 9000)
    )
    assert short_predictions == pytest.approx(long_predictions)
    assert len(short_predictions) == len(ANOMALOUS_OVERRIDES) and all(
        0 < minutes < INFINITY for minutes in short_predictions
    )


def test_duration_model_predicts_long_trips_and_is_robust_to_outliers(spark, zones):
    long_route = {"trip_distance": 260.0, "DOLocationID": 56}
    training_trips = [*NORMAL_TRIPS, make_trip(seconds=9e7, DOLocationID=8)]
    training_trips += [
        make_trip(f"2024-01-04 12:{n:02d}", 18_000, **long_route) for n in range(9)
    ]
    holdout_trips = [
        make_trip("2024-03-06 12:00:00"),
        make_trip("2024-03-06 12:00:00", **long_route),
    ]
    predictions_df = backtest_durations(
        clean_trips(make_raw_df(spark, training_trips + holdout_trips), zones),
        zones,
        CUTOFF,
    )
    assert collect_sorted_values(predictions_df, "predicted_minutes") == pytest.approx(
        [10, 300], rel=0.05
    )


@pytest.mark.parametrize(
    "earlier",
    [NORMAL_TRIPS, NORMAL_TRIPS[::3], []],
    ids=["both-outcomes", "one-outcome", "no-history"],
)
def test_tip_model_handles_anomalous_trips_without_label_leakage(spark, zones, earlier):
    untipped_predictions, tipped_predictions = (
        collect_sorted_values(
            backtest_tips(
                with_holdout_trips(spark, zones, earlier, tip_amount=tip), zones, CUTOFF
            ),
            "tip_probability",
        )
        for tip in (0.0, 5.0)
    )
    assert untipped_predictions == pytest.approx(tipped_predictions)
    assert len(tipped_predictions) == len(ANOMALOUS_OVERRIDES) and all(
        0 <= probability <= 1 for probability in tipped_predictions
    )


def test_tariffs_match_numpy_least_squares(spark, medium_dir, trips):
    trip_filter = "RatecodeID == 'Standard rate' and trip_distance <= 100 and trip_duration <= 180 and fare_amount <= 1000"
    expected = []
    for (month, vendor), group in trips.query(trip_filter).groupby(
        ["source_month", "VendorID"]
    ):
        if len(group) >= 30:
            design_matrix = np.column_stack(
                [np.ones(len(group)), group.trip_distance, group.trip_duration]
            )
            coefficients, (rss,), *_ = np.linalg.lstsq(
                design_matrix, group.fare_amount, rcond=None
            )
            expected.append(
                (
                    int(month),
                    int(vendor),
                    len(group),
                    *coefficients,
                    np.sqrt(rss / len(group)),
                )
            )
    assert_same_rows(collect_rows(queries.fit_fare_tariff(spark, medium_dir)), expected)


@pytest.mark.parametrize("miles_per_minute", [0.0, 0.1])
def test_tariff_is_null_for_collinear_features(spark, zones, miles_per_minute):
    rows = [
        make_trip(
            f"2024-01-03 12:{n:02d}:00",
            60 * n,
            trip_distance=0.3 + miles_per_minute * n,
        )
        for n in range(1, 41)
    ]
    assert collect_rows(fit_tariffs(clean_trips(make_raw_df(spark, rows), zones))) == [
        (202401, 1, 40, *[None] * 4)
    ]


def test_profiles_are_assigned_to_nearest_centroid(spark, medium_dir, trips):
    counts = pd.crosstab(trips[ORIGIN], trips[PICKUP].dt.hour)
    counts = counts[counts.sum(axis=1) >= 20]
    clusters = (
        queries.cluster_zone_profiles(spark, medium_dir).orderBy(ORIGIN).toPandas()
    )
    assert list(clusters[ORIGIN]) == list(counts.index) and list(
        clusters.peak_hour
    ) == list(counts.idxmax(axis=1))

    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    cluster_ids = sorted(set(clusters.cluster_id))
    assert len(cluster_ids) == 4 and cluster_ids == list(
        clusters.groupby("cluster_id")[ORIGIN].min()
    )
    centroids = np.array(
        [
            profiles[clusters.cluster_id == cluster_id].mean(axis=0)
            for cluster_id in cluster_ids
        ]
    )
    min_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2).min(axis=1)
    assert clusters.centre_distance.to_numpy() == pytest.approx(min_distances)
    assert (min_distances**2).sum() <= 0.65 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_cluster_count_is_limited_by_distinct_profiles(spark, zones):
    rows = [
        make_trip(PULocationID=4),
        make_trip(PULocationID=7),
        make_trip("2024-01-03 22:00:00", PULocationID=8),
    ]
    clusters_df = cluster_locations(
        clean_trips(make_raw_df(spark, rows), zones), min_trips=1
    )
    assert collect_sorted_values(clusters_df, "cluster_id", "centre_distance") == [
        (4, 0.0),
        (4, 0.0),
        (8, 0.0),
    ]


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir, trips):
    predictions = queries.forecast_zone_demand(spark, medium_dir).toPandas()
    assert len(predictions) == Dataset(spark, medium_dir).zones.count() * 31 * 24
    hourly_pickups = trips.groupby([ORIGIN, trips[PICKUP].dt.floor("h")]).size()

    def get_pickup_counts(hours: pd.Series) -> np.ndarray:
        return hourly_pickups.reindex(
            pd.MultiIndex.from_arrays([predictions.LocationID, hours]), fill_value=0
        ).to_numpy()

    last_week_start = pd.Timestamp(2024, 11, 24)
    baseline = get_pickup_counts(
        last_week_start
        + (predictions.hour_start - last_week_start) % pd.Timedelta(days=7)
    )
    actual = predictions.actual_pickups.to_numpy()
    forecast = predictions.forecast_pickups.to_numpy()
    assert (actual == get_pickup_counts(predictions.hour_start)).all() and (
        forecast >= 0
    ).all()
    assert ((forecast - actual) ** 2).sum() <= ((baseline - actual) ** 2).sum()
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.3)


def test_forecast_has_no_leakage_from_target_month(spark, zones):
    without_holdout, with_holdout = (
        collect_rows(forecast_month(trips_df, zones, 202403).drop("actual_pickups"))
        for trips_df in (
            clean_trips(make_raw_df(spark, NORMAL_TRIPS), zones),
            with_holdout_trips(spark, zones, NORMAL_TRIPS),
        )
    )
    assert_same_rows(with_holdout, without_holdout)


def test_low_demand_lowers_forecast_but_missing_file_does_not(spark, zones):
    def forecast_daily_pickups(rows: list[dict]) -> float:
        forecast_df = forecast_month(
            clean_trips(make_raw_df(spark, rows), zones), zones, 202403
        )
        return sum(collect_sorted_values(forecast_df, "forecast_pickups")) / 31

    january_trips = [
        make_trip(f"2024-01-{day:02d} {hour:02d}:00")
        for day in range(1, 32)
        for hour in range(20)
    ]
    assert forecast_daily_pickups(
        [*january_trips, make_trip("2024-02-10 12:00")]
    ) == pytest.approx(20, rel=0.05)
    assert (
        forecast_daily_pickups(
            [*january_trips, make_trip("2024-02-10 12:00", source_month=202402)]
        )
        < 7
    )


def test_injected_anomalies_are_flagged_with_reason(spark, zones):
    normal_trips = [
        row | {"total_amount": row["fare_amount"] + row["tip_amount"]}
        for row in NORMAL_TRIPS
    ]
    # The overcharges and meter faults are synthetic test data.
    anomalous_trips = [
        make_trip("2024-01-04 01:00:00", fare_amount=120.0, total_amount=120.0),
        make_trip("2024-01-04 02:00:00", total_amount=500.0),
        make_trip("2024-01-04 03:00:00", trip_distance=NAN, total_amount=12.0),
    ]
    scored_df = score_anomalies(
        clean_trips(make_raw_df(spark, normal_trips + anomalous_trips), zones), zones
    )
    assert scored_df.count() == len(normal_trips) + len(anomalous_trips)
    assert collect_sorted_values(scored_df.where("is_anomaly"), "main_reason") == [
        "high_fare",
        "high_unitemised",
        "not_a_number",
    ]
