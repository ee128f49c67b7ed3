"""Accounting for every raw row: what curation keeps, quarantines and silently drops, and why."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.features import null_as_false, trip_minutes
from tripflow.functions.numbers import null_as_zero
from tripflow.functions.times import seconds_between
from tripflow.functions.validity import any_missing, any_non_positive, is_valid
from tripflow.operators.cleaning import (
    DEDUP_KEY,
    clean_trips,
    get_dedup_order,
    filter_valid_trips,
)
from tripflow.operators.enrichment import decode_codes, decode_times
from tripflow.operators.reshaping import aggregate_and_unpivot
from tripflow.operators.survivors import flag_first
from tripflow.rules import DEFAULT_RULES, Rules
from tripflow.schema import DROPOFF, MONTH, PICKUP, ROUTE, TRIP_KEY, VENDOR
from tripflow.scratch import materialize
from tripflow.session import literal_table


def row_counts(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count raw, clean and quarantined rows for each non-empty month, without writing anything."""
    raw_counts = raw.groupBy(MONTH).agg(
        F.count("*").alias("raw_rows"),
        F.count_if(any_non_positive(rules.measures)).alias("quarantined_rows"),
    )
    clean_counts = clean_trips(raw, rules=rules, columns=[MONTH]).groupBy(MONTH).count()
    return raw_counts.join(clean_counts, MONTH, "left").select(
        MONTH, "raw_rows", null_as_zero("count").alias("clean_rows"), "quarantined_rows"
    )


def batch_counts(
    raw: DataFrame, expected_months: Iterable[int], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extend ``row_counts`` with dropped-row counts, filling in zeros for expected months without rows."""
    months = literal_table(raw.sparkSession, zip(set(expected_months)), {MONTH: "int"})
    counts = months.join(row_counts(raw, rules), MONTH, "full").fillna(0)
    return counts.selectExpr(
        MONTH,
        "raw_rows > 0 AS is_present",
        "raw_rows",
        "clean_rows",
        "quarantined_rows",
        "raw_rows - clean_rows - quarantined_rows AS dropped_rows",
    )


def _checked_values(rules: Rules) -> dict[str, Column]:
    """Map each rule name to the column expression that must be positive."""
    return {
        **{measure: F.col(measure) for measure in rules.measures},
        "trip_duration": trip_minutes(),
    }


def dispositions(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Label every raw row with its ``disposition`` and a comma-separated list of ``failed_rules``.

    The disposition is the first match among ``quarantined``, ``null_measure``,
    ``bad_duration``, ``duplicate`` and ``clean``. Only valid rows are shuffled.
    """
    output_cols = [MONTH, VENDOR, PICKUP, DROPOFF, *ROUTE, *rules.measures]
    decoded = decode_codes(decode_times(raw))
    is_valid_row = is_valid(rules.measures)
    accepted = flag_first(
        decoded.where(is_valid_row), DEDUP_KEY, get_dedup_order(output_cols), "survives"
    ).selectExpr(
        *output_cols,
        "if(survives, 'clean', 'duplicate') AS disposition",
        "'' AS failed_rules",
    )
    reject_reason = (
        F.when(any_non_positive(rules.measures), "quarantined")
        .when(any_missing(rules.measures), "null_measure")
        .otherwise("bad_duration")
    )
    failures = [
        F.when(~null_as_false(value > 0), name)
        for name, value in _checked_values(rules).items()
    ]
    rejected = decoded.where(~null_as_false(is_valid_row)).select(
        *output_cols,
        reject_reason.alias("disposition"),
        F.concat_ws(",", *failures).alias("failed_rules"),
    )
    return accepted.unionByName(rejected)


def rule_failures(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """For each month, vendor and rule, count nulls, non-positive values and rows that fail only that rule."""
    checked_values = _checked_values(rules)
    failure_count_sql = " + ".join(
        f"int(`{name}` IS NOT TRUE)" for name in checked_values
    )
    rule_results = (
        decode_times(raw)
        .select(
            MONTH,
            VENDOR,
            *((value > 0).alias(name) for name, value in checked_values.items()),
        )
        .withColumn("failures", F.expr(failure_count_sql))
    )
    aggregations = {
        name: {
            "checked_rows": F.count("*"),
            "null_rows": F.expr(f"count_if(`{name}` IS NULL)"),
            "violating_rows": F.expr(f"count_if(NOT `{name}`)"),
            "sole_failures": F.expr(f"count_if(`{name}` IS NOT TRUE AND failures = 1)"),
        }
        for name in checked_values
    }
    return aggregate_and_unpivot(
        rule_results, [MONTH, VENDOR], "rule_name", aggregations
    )


def duplicate_groups(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find trip keys with multiple valid rows and summarize how those rows differ.

    One distinct row means exact duplicates. Multiple vendors or a wide spread of dropoff times suggest
    that deduplication is merging distinct trips.
    """
    valid = filter_valid_trips(
        raw.withColumns(
            {"pickup_micros": F.col(PICKUP), "dropoff_micros": F.col(DROPOFF)}
        ),
        rules,
    )
    # Duplicate keys are rare, so find their hashes first and compare all columns only for those rows.
    key_hash = F.xxhash64(*TRIP_KEY)
    duplicate_hashes = materialize(
        valid.groupBy(key_hash.alias("_hash"))
        .count()
        .where("count > 1")
        .select("_hash")
    )
    # Pre-aggregate on all columns to spread hot keys across partitions; only partial counts are then merged by key.
    distinct_rows = (
        valid.join(duplicate_hashes, key_hash == F.col("_hash"), "left_semi")
        .groupBy(*valid.columns)
        .count()
    )
    groups = distinct_rows.groupBy(*TRIP_KEY).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.count_distinct(VENDOR).alias("vendor_count"),
        seconds_between(F.min(DROPOFF), F.max(DROPOFF)).alias("dropoff_spread_seconds"),
    )
    return groups.where("row_count > 1")
