"""Anomaly scoring of trips against per-route baselines, to detect meter faults and overcharging."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.numbers import is_finite
from tripflow.operators.joins import with_zone_names
from tripflow.operators.quantiles import histogram_quantiles, nearest_rank
from tripflow.quality.charges import CHARGES
from tripflow.schema import ROUTE, TRIP_KEY
from tripflow.scratch import materialize

_REPORTED_COLUMNS = ("trip_distance", "trip_duration", "fare_amount", "total_amount")

# Clean trip columns required for scoring.
NEEDS = (*TRIP_KEY, "trip_distance", "trip_duration", "total_amount", *CHARGES)

_CHARGES_SUM_SQL = " + ".join(f"ifnull({name}, 0)" for name in CHARGES)

# Signal name -> (SQL expression on a roughly logarithmic scale, minimum spread).
# The fare is normalized by a mile-equivalent of distance, time and base fare, so a detour is not
# also flagged as overcharging.
_SIGNALS = {
    "distance": ("ln(trip_distance)", 0.15),
    "duration": ("ln(trip_duration)", 0.2),
    "speed": ("ln(trip_distance) - ln(trip_duration)", 0.2),
    "fare": ("ln(fare_amount) - ln(1 + trip_distance + trip_duration / 5)", 0.1),
    "tip": ("asinh(ifnull(tip_amount, 0) / fare_amount)", 0.15),
    "surcharges": (
        f"asinh(({_CHARGES_SUM_SQL} - fare_amount - ifnull(tip_amount, 0)) / 5)",
        0.35,
    ),
    "unitemised": (f"asinh(total_amount - ({_CHARGES_SUM_SQL}))", 0.5),
}

_BINS_PER_UNIT = 50
_IQR_PER_STDDEV = 1.349

# Z-score assigned to a NaN or infinite signal, which only a faulty meter produces.
_NON_FINITE_Z_SCORE = 99.0


def _compute_baselines(signals: DataFrame, min_trips: int) -> DataFrame:
    """Compute each signal's ``centre`` and ``spread``, per route with enough trips and overall (null route)."""
    histogram = (
        signals.unpivot(list(ROUTE), list(_SIGNALS), "signal", "value")
        .where(is_finite("value"))
        .groupBy(
            *ROUTE,
            "signal",
            (F.rint(F.col("value") * _BINS_PER_UNIT) / _BINS_PER_UNIT).alias("value"),
        )
        .count()
        .groupingSets(
            [(*ROUTE, "signal", "value"), ("signal", "value")],
            *ROUTE,
            "signal",
            "value",
        )
        .agg(F.expr("grouping_id() > 0 AS is_overall"), F.sum("count").alias("count"))
    )
    quartiles = {
        "q1": nearest_rank(25),
        "centre": nearest_rank(50),
        "q3": nearest_rank(75),
    }
    return (
        histogram_quantiles(
            histogram, "value", [*ROUTE, "is_overall", "signal"], **quartiles
        )
        .where(F.col("is_overall") | (F.col("group_size") >= min_trips))
        .groupBy(*ROUTE, "is_overall")
        .pivot("signal", list(_SIGNALS))
        .agg(
            F.expr("max(centre) AS centre"),
            F.expr(f"max((q3 - q1) / {_IQR_PER_STDDEV}) AS spread"),
        )
    )


def _robust_z_score(signal: str, overall: dict[str, float | None]) -> Column:
    centre, spread = (
        F.coalesce(name, F.lit(overall.get(name)).cast("double"))
        for name in (f"{signal}_centre", f"{signal}_spread")
    )
    robust_z = (F.col(signal) - centre) / F.greatest(spread, F.lit(_SIGNALS[signal][1]))
    return F.when(is_finite(signal), robust_z).otherwise(_NON_FINITE_Z_SCORE)


def score_anomalies(
    trips: DataFrame, zones: DataFrame, min_trips: int = 12, limit: float = 6.0
) -> DataFrame:
    """Return each clean trip with its ``anomaly_score``, ``main_reason`` and whether the score exceeds ``limit``.

    Each signal is converted to a robust z-score using the median and IQR of the trip's route, or of all
    trips (see ``baseline``) if the route has fewer than ``min_trips``. The score is the L2 norm of the
    z-scores, and the reason names the largest in magnitude, such as ``high_fare`` or ``low_distance``.
    """
    signals = trips.selectExpr(
        *TRIP_KEY,
        *_REPORTED_COLUMNS,
        *(f"{expr} AS {name}" for name, (expr, _) in _SIGNALS.items()),
    )
    baselines = materialize(_compute_baselines(signals, min_trips))
    overall = next(
        (row.asDict() for row in baselines.where("is_overall").collect()), {}
    )
    z_scores = signals.join(
        baselines.where("NOT is_overall"), list(ROUTE), "left"
    ).withColumns({name: _robust_z_score(name, overall) for name in _SIGNALS})
    reasons_sql = ", ".join(
        f"struct(abs({name}) AS size, if({name} < 0, 'low_{name}', 'high_{name}') AS reason)"
        for name in _SIGNALS
    )
    has_non_finite = F.array_contains(F.array(*_SIGNALS), _NON_FINITE_Z_SCORE)
    score = F.expr(f"sqrt({' + '.join(f'{name} * {name}' for name in _SIGNALS)})")
    return with_zone_names(z_scores, zones).select(
        *TRIP_KEY,
        "Pickup_Zone",
        "Dropoff_Zone",
        *_REPORTED_COLUMNS,
        F.expr("if(is_overall IS NULL, 'overall', 'route') AS baseline"),
        score.alias("anomaly_score"),
        F.when(has_non_finite, "not_a_number")
        .otherwise(F.expr(f"greatest({reasons_sql}).reason"))
        .alias("main_reason"),
        (score > limit).alias("is_anomaly"),
    )
