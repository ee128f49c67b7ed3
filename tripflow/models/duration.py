"""Trip duration prediction from distance, time of day and boroughs."""

import math
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.numbers import finite_or_null, null_as_zero
from tripflow.functions.times import day_of, hour_of, weekday_of
from tripflow.models.encoding import (
    LinearScore,
    category_label,
    fit_linear_model,
    with_boroughs,
)
from tripflow.schema import PICKUP, TRIP_KEY

# Fallback prediction when the training set is empty.
_DEFAULT_DURATION_MINUTES = 15.0

_CATEGORICAL_FEATURES = ("time_slot", "boroughs", "distance_band")
_NUMERIC_FEATURES = ("place_in_band",)


def _build_features(trips: DataFrame, zones: DataFrame) -> DataFrame:
    # Each distance band has its own intercept, so extreme distances from faulty meters do not bias other bands.
    log_distance = F.log2(finite_or_null("trip_distance"))
    return with_boroughs(trips, zones).withColumns(
        {
            "time_slot": category_label(weekday_of(PICKUP).isin(7, 1), hour_of(PICKUP)),
            "boroughs": category_label(
                "from_borough", "to_borough", F.isnull(log_distance)
            ),
            "distance_band": category_label(F.floor(log_distance)),
            "place_in_band": null_as_zero(F.pmod(log_distance, F.lit(1.0))),
        }
    )


@dataclass(frozen=True)
class DurationModel:
    """A ridge regression model of log trip duration."""

    log_minutes: LinearScore

    @classmethod
    def train(cls, trips: DataFrame, zones: DataFrame) -> Self:
        """Train on clean trips, aggregated by time slot, borough pair and third of a distance band.

        Each group's label is its log median duration, which is robust to outliers such as a meter left running.
        """
        training_data = (
            _build_features(trips, zones)
            .groupBy(
                *_CATEGORICAL_FEATURES,
                F.floor(F.col("place_in_band") * 3).alias("third"),
            )
            .agg(
                F.count("*").alias("weight"),
                F.log(F.percentile_approx("trip_duration", 0.5, 1000)).alias("label"),
                *(F.avg(name).alias(name) for name in _NUMERIC_FEATURES),
            )
        )
        regression = LinearRegression(
            weightCol="weight", regParam=1e-3, solver="normal"
        )
        return cls(
            fit_linear_model(
                training_data, _CATEGORICAL_FEATURES, _NUMERIC_FEATURES, regression
            )
            or LinearScore(math.log(_DEFAULT_DURATION_MINUTES))
        )

    def predict(self, trips: DataFrame, zones: DataFrame) -> DataFrame:
        """Add ``predicted_minutes``, which is positive and finite because all features are bounded."""
        minutes = F.exp(self.log_minutes.column()).alias("predicted_minutes")
        return _build_features(trips, zones).select(*trips.columns, minutes)


def backtest_durations(trips: DataFrame, zones: DataFrame, cutoff: date) -> DataFrame:
    """Train on trips picked up before ``cutoff`` and return actual and predicted durations for the rest."""
    is_train = day_of(PICKUP) < cutoff
    model = DurationModel.train(trips.where(is_train), zones)
    return model.predict(trips.where(~is_train), zones).select(
        *TRIP_KEY, "trip_duration", "predicted_minutes"
    )
