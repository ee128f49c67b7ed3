"""Shared feature encoding for the trip models, and linear model fitting on weighted aggregates."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions import ColumnOrName, as_column
from tripflow.functions.codes import decode
from tripflow.functions.numbers import null_as_zero
from tripflow.operators.joins import look_up_zone
from tripflow.schema import DESTINATION, ORIGIN
from tripflow.scratch import materialize


def category_label(*columns: ColumnOrName) -> Column:
    """Concatenate columns into a single categorical label, treating null as its own category."""
    return F.concat_ws(
        "|",
        *(
            F.coalesce(as_column(column).cast("string"), F.lit("?"))
            for column in columns
        ),
    )


def with_boroughs(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``from_borough`` and ``to_borough``."""
    with_origin = look_up_zone(trips, zones, ORIGIN, from_borough="Borough")
    return look_up_zone(with_origin, zones, DESTINATION, to_borough="Borough")


@dataclass(frozen=True)
class LinearScore:
    """The coefficients of a fitted linear model, which can be inspected, stored and applied without MLlib.

    Attributes:
        effects: The coefficient of each value, per categorical column. Unseen values contribute zero.
        slopes: The coefficient of each numeric column.
    """

    intercept: float
    effects: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    slopes: Mapping[str, float] = field(default_factory=dict)

    def column(self) -> Column:
        """Return the score as a column expression that needs no feature vector and stays in whole-stage codegen."""
        terms = [
            null_as_zero(decode(name, effects))
            for name, effects in self.effects.items()
        ]
        terms += [F.col(name) * slope for name, slope in self.slopes.items()]
        return sum(terms, F.lit(self.intercept))


def fit_linear_model(
    training_data: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    estimator: Estimator,
) -> LinearScore | None:
    """Fit a linear estimator on one-hot encoded and numeric features. Return ``None`` if the input is empty."""
    training_data = materialize(training_data)
    if training_data.isEmpty():
        return None
    index_cols, vector_cols = (
        [f"{name}_{suffix}" for name in categorical_cols]
        for suffix in ("index", "vector")
    )
    stages = [
        # The encoder drops the extra index reserved for unseen values, so every seen value gets a coefficient.
        StringIndexer(
            inputCols=list(categorical_cols),
            outputCols=index_cols,
            handleInvalid="keep",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
        VectorAssembler(inputCols=[*vector_cols, *numeric_cols], outputCol="features"),
        estimator,
    ]
    indexer, _, _, model = Pipeline(stages=stages).fit(training_data).stages
    coefficients = iter(model.coefficients.toArray().tolist())
    effects = {
        name: {value: next(coefficients) for value in values}
        for name, values in zip(categorical_cols, indexer.labelsArray, strict=True)
    }
    return LinearScore(
        model.intercept, effects, dict(zip(numeric_cols, coefficients, strict=True))
    )
