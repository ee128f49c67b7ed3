"""Entry points that train and apply this package's models on a dataset directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripflow.models import anomalies, duration, forecast, rhythms, tariff, tipping
from tripflow.schema import MONTH, ORIGIN, PICKUP, TRIP_KEY, VENDOR
from tripflow.sources.dataset import CURRENT_MONTHS, CURRENT_YEAR, Dataset

# Trips on or after this date are held out of training.
HOLDOUT_START = date(CURRENT_YEAR, 11, 1)


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted duration of each holdout trip."""
    dataset = Dataset(spark, data_dir)
    trips = dataset.clean_trips(*TRIP_KEY, "trip_distance", "trip_duration")
    return duration.backtest_durations(trips, dataset.zones, HOLDOUT_START)


def predict_card_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and predicted tip probability of each card-paid holdout trip."""
    dataset = Dataset(spark, data_dir)
    return tipping.backtest_tips(
        dataset.clean_trips(*tipping.NEEDS), dataset.zones, HOLDOUT_START
    )


def fit_fare_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the base fare and the per-mile and per-minute rates for each vendor and month."""
    columns = (
        MONTH,
        VENDOR,
        "RatecodeID",
        "trip_distance",
        "trip_duration",
        "fare_amount",
    )
    return tariff.fit_tariffs(Dataset(spark, data_dir).clean_trips(*columns))


def cluster_zone_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by their hourly demand profile."""
    return rhythms.cluster_locations(
        Dataset(spark, data_dir).clean_trips(ORIGIN, PICKUP)
    )


def forecast_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual pickups for every zone and hour of the last month of the year."""
    dataset = Dataset(spark, data_dir)
    return forecast.forecast_month(
        dataset.clean_trips(MONTH, ORIGIN, PICKUP), dataset.zones, CURRENT_MONTHS[-1]
    )


def score_trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean trip with its anomaly score and the main reason for it."""
    dataset = Dataset(spark, data_dir)
    return anomalies.score_anomalies(
        dataset.stored_clean_trips(*anomalies.NEEDS), dataset.zones
    )
