"""Fixed-point iteration over DataFrames."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tripflow.scratch import materialize


class ConvergenceError(RuntimeError):
    """Raised when an iteration does not converge within the maximum number of steps."""


def converge(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    residual: Callable[[DataFrame], DataFrame],
    tolerance: float,
    steps_per_check: int = 8,
    max_steps: int = 10_000,
) -> DataFrame:
    """Apply ``step`` until the state's scalar ``residual`` is within ``tolerance``.

    Several steps are chained into one query, so a step must reference the state only once. The state is
    then materialized to truncate the query plan.
    """
    for _ in range(0, max_steps, steps_per_check):
        for _ in range(steps_per_check):
            state = step(state)
        state = materialize(state)
        if (residual(state).first()[0] or 0) <= tolerance:
            return state
    raise ConvergenceError(f"no fixed point within {tolerance} after {max_steps} steps")
