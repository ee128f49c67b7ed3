"""Prediction of whether a card payment includes a tip. Cash tips are not recorded."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.codes import CREDIT_CARD
from tripflow.functions.numbers import finite_or_null, is_finite
from tripflow.functions.times import day_of, hour_of
from tripflow.models.encoding import (
    LinearScore,
    category_label,
    fit_linear_model,
    with_boroughs,
)
from tripflow.schema import PICKUP, TRIP_KEY, VENDOR

# Clean trip columns required for a backtest.
NEEDS = (
    *TRIP_KEY,
    VENDOR,
    "RatecodeID",
    "is_airport_trip",
    "fare_amount",
    "payment_type",
    "tip_amount",
)


def _categorical_features() -> dict[str, Column]:
    return {
        "hours": category_label(F.floor(hour_of(PICKUP) / 2)),
        "origin": category_label("from_borough"),
        "destination": category_label("to_borough"),
        "vendor": category_label(VENDOR),
        "tariff": category_label("RatecodeID"),
        "airport": category_label("is_airport_trip"),
        "fare_band": category_label(F.floor(F.log2(finite_or_null("fare_amount")))),
    }


def card_trips(trips: DataFrame) -> DataFrame:
    """Filter to card-paid trips with a finite tip amount and add the ``is_tipped`` label."""
    paid_by_card = trips.where(
        (F.col("payment_type") == CREDIT_CARD) & is_finite("tip_amount")
    )
    return paid_by_card.withColumn("is_tipped", F.col("tip_amount") > 0)


@dataclass(frozen=True)
class TipModel:
    """A logistic regression on time of day, boroughs, vendor, rate code, airport flag and fare band."""

    log_odds: LinearScore

    @classmethod
    def train(cls, trips: DataFrame, zones: DataFrame) -> Self:
        """Train on ``card_trips``. All features are categorical, so pre-aggregating to weighted rows is lossless."""
        features = _categorical_features()
        training_data = (
            with_boroughs(trips, zones)
            .withColumns(features)
            .groupBy(*features, F.col("is_tipped").cast("double").alias("label"))
            .count()
        )
        classifier = LogisticRegression(
            family="binomial", weightCol="count", regParam=0.003, tol=1e-4
        )
        return cls(
            fit_linear_model(training_data, list(features), [], classifier)
            or LinearScore(0.0)
        )

    def predict(self, trips: DataFrame, zones: DataFrame) -> DataFrame:
        """Add ``tip_probability``, which is 0.5 if the training set was empty."""
        probability = 1 / (1 + F.exp(-self.log_odds.column()))
        with_features = with_boroughs(trips, zones).withColumns(_categorical_features())
        return with_features.select(
            *trips.columns, probability.alias("tip_probability")
        )


def backtest_tips(trips: DataFrame, zones: DataFrame, cutoff: date) -> DataFrame:
    """Train on card trips before ``cutoff`` and return labels and predicted probabilities for the rest."""
    labeled_trips = card_trips(trips)
    is_train = day_of(PICKUP) < cutoff
    model = TipModel.train(labeled_trips.where(is_train), zones)
    return model.predict(labeled_trips.where(~is_train), zones).select(
        *TRIP_KEY, "is_tipped", "tip_probability"
    )
