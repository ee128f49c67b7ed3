"""Profiling of raw columns: summary statistics, unmapped codes, drift, and patterns among rejected rows."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.codes import (
    PAYMENT_LABELS,
    RATE_LABELS,
    STORE_AND_FORWARD_FLAGS,
)
from tripflow.functions.numbers import finite_or_null, null_as_zero
from tripflow.functions.validity import any_non_positive
from tripflow.operators.joins import look_up_zone
from tripflow.operators.reshaping import explode_variants
from tripflow.schema import DESTINATION, FILE_SCHEMA, MONTH, ORIGIN, ROUTE, VENDOR
from tripflow.scratch import materialize

CODED_COLUMNS = (
    VENDOR,
    "passenger_count",
    "RatecodeID",
    "store_and_fwd_flag",
    *ROUTE,
    "payment_type",
)
PATTERN_COLUMNS = (VENDOR, "RatecodeID", "payment_type", *ROUTE)

# Values are unpivoted into one of three typed columns so they can share a histogram without losing precision.
_VALUE_COLUMN_TYPES = {"whole": "bigint", "real": "double", "text": "string"}
_VALUE_COLUMN_BY_TYPE = {
    "int": "whole",
    "bigint": "whole",
    "double": "real",
    "string": "text",
}


def _value_counts(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each value, including null, per month and ``column_name``."""

    def build_stack_args(name: str) -> str:
        target_col = _VALUE_COLUMN_BY_TYPE[FILE_SCHEMA[name]]
        casts = (
            f"CAST({name if col == target_col else 'NULL'} AS {dtype})"
            for col, dtype in _VALUE_COLUMN_TYPES.items()
        )
        return f"'{name}', {', '.join(casts)}"

    stack_sql = f"stack({len(columns)}, {', '.join(map(build_stack_args, columns))}) AS (column_name, {', '.join(_VALUE_COLUMN_TYPES)})"
    return (
        raw.selectExpr(MONTH, stack_sql)
        .groupBy(MONTH, "column_name", *_VALUE_COLUMN_TYPES)
        .count()
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Profile each column by month: null, exact distinct and non-finite counts, and range and mean of finite values."""
    value_counts = _value_counts(raw, list(FILE_SCHEMA)).withColumns(
        {
            "is_null": F.expr("whole IS NULL AND real IS NULL AND text IS NULL"),
            "number": F.coalesce(F.col("whole").cast("double"), finite_or_null("real")),
        }
    )
    return value_counts.groupBy(MONTH, "column_name").agg(
        F.expr("sum(count) AS row_count"),
        F.expr("sum(if(is_null, count, 0)) AS null_count"),
        F.expr("count_if(NOT is_null) AS distinct_count"),
        F.expr(
            "sum(if(real IS NOT NULL AND number IS NULL, count, 0)) AS nonfinite_count"
        ),
        F.expr("min(number) AS min_value"),
        F.expr("max(number) AS max_value"),
        F.expr(
            "sum(number * count) / sum(count) FILTER (WHERE number IS NOT NULL) AS mean_value"
        ),
    )


def unmapped_codes(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Find codes and location IDs that enrichment maps to null, with their row counts and first and last months."""
    enriched = look_up_zone(raw, zones, ORIGIN, known_origin="LocationID")
    enriched = look_up_zone(
        enriched, zones, DESTINATION, known_destination="LocationID"
    )
    known_codes = {
        "payment_type": PAYMENT_LABELS,
        "RatecodeID": RATE_LABELS,
        "store_and_fwd_flag": STORE_AND_FORWARD_FLAGS,
    }
    unmapped_conditions = {
        name: ~F.col(name).isin(*codes) for name, codes in known_codes.items()
    }
    unmapped_conditions |= {
        ORIGIN: F.isnull("known_origin"),
        DESTINATION: F.isnull("known_destination"),
    }
    codes = [
        F.when(condition, F.col(name).cast("string")).alias(name)
        for name, condition in unmapped_conditions.items()
    ]
    return (
        enriched.select(MONTH, *codes)
        .unpivot(MONTH, list(unmapped_conditions), "column_name", "code")
        .where("code IS NOT NULL")
        .groupBy("column_name", "code")
        .agg(
            F.count("*").alias("row_count"),
            F.min(MONTH).alias("first_month"),
            F.max(MONTH).alias("last_month"),
        )
    )


def monthly_drift(raw: DataFrame, columns: Sequence[str] = CODED_COLUMNS) -> DataFrame:
    """Measure each column's distribution drift since the previous file, as total variation distance."""
    # This unpartitioned window has only one row per monthly file.
    month_window = Window.orderBy(MONTH)
    months = (
        raw.groupBy(MONTH)
        .agg(F.count("*").alias("month_rows"))
        .withColumns(
            {
                "earlier": F.lag(MONTH).over(month_window),
                "later": F.lead(MONTH).over(month_window),
            }
        )
    )
    shares = (
        _value_counts(raw, columns)
        .join(months, MONTH)
        .withColumn("share", F.expr("count / month_rows"))
    )
    # Each month is the current period in one comparison and the baseline in the next.
    comparison_rows = explode_variants(
        shares,
        ["column_name", *_VALUE_COLUMN_TYPES],
        [
            {
                MONTH: MONTH,
                "previous_month": "earlier",
                "old": F.lit(0.0),
                "new": "share",
            },
            {
                MONTH: "later",
                "previous_month": MONTH,
                "old": "share",
                "new": F.lit(0.0),
            },
        ],
    ).dropna(subset=[MONTH, "previous_month"])
    group_cols = (MONTH, "column_name", "previous_month")
    return (
        comparison_rows.groupBy(*group_cols, *_VALUE_COLUMN_TYPES)
        .agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
        .groupBy(*group_cols)
        .agg(
            F.expr("least(sum(abs(new - old)) / 2, 1) AS drift"),
            F.expr("count_if(old = 0) AS new_values"),
            F.expr("count_if(new = 0) AS lost_values"),
        )
    )


def reject_patterns(
    raw: DataFrame,
    columns: Sequence[str] = PATTERN_COLUMNS,
    max_conditions: int = 3,
    min_support: float = 0.005,
    min_lift: float = 2.0,
) -> DataFrame:
    """Find value combinations that cover at least ``min_support`` of all rows and have a high quarantine rate.

    ``lift`` is a pattern's quarantine rate divided by the overall rate. Rows are pre-aggregated on all
    ``columns``, so only the aggregated counts are replicated for each grouping set.
    """
    counts = materialize(
        raw.groupBy(*columns).agg(
            F.count("*").alias("rows"), F.count_if(any_non_positive()).alias("rejects")
        )
    )
    total_rows, total_rejects = counts.agg(
        null_as_zero(F.sum("rows")), null_as_zero(F.sum("rejects"))
    ).first()
    grouping_sets = [
        subset
        for size in range(1, max_conditions + 1)
        for subset in combinations(columns, size)
    ]
    conditions = [
        F.expr(
            f"if(grouping({name}) = 0, '{name}=' || ifnull(string({name}), 'null'), NULL)"
        )
        for name in columns
    ]
    patterns = counts.groupingSets(grouping_sets, *columns).agg(
        F.array_compact(F.array(*conditions)).alias("conditions"),
        F.sum("rows").alias("row_count"),
        F.sum("rejects").alias("quarantined_rows"),
    )
    baseline_rate = F.try_divide(F.lit(total_rejects), F.lit(total_rows))
    return patterns.select(
        F.array_join("conditions", ",").alias("pattern"),
        F.size("conditions").alias("condition_count"),
        "row_count",
        "quarantined_rows",
        F.try_divide(F.expr("quarantined_rows / row_count"), baseline_rate).alias(
            "lift"
        ),
    ).where(
        (F.try_divide("row_count", F.lit(total_rows)) >= min_support)
        & (F.col("lift") >= min_lift)
    )
