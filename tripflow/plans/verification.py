"""Reconcile a curated store with its ledger and validate its rows against the rules.

Folders can be copied, pruned or appended to manually. These checks find the months that need to be re-curated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.features import null_as_false
from tripflow.functions.times import day_of
from tripflow.functions.validity import any_non_positive, is_valid
from tripflow.operators.cleaning import DEDUP_KEY
from tripflow.rules import DEFAULT_RULES, Rules
from tripflow.schema import DAY, MONTH, PICKUP
from tripflow.sinks.ledger import STARTED, entries_to_df
from tripflow.sinks.store import CuratedStore


def _count_misplaced(in_correct_table: Column) -> Column:
    return F.count_if(
        ~null_as_false(in_correct_table & F.col(DAY).eqNullSafe(day_of(PICKUP)))
    )


def _check_clean_table(df: DataFrame, rules: Rules) -> DataFrame:
    # Trips with a different data version, such as those released from quarantine, were validated under other rules.
    in_correct_table = is_valid(rules.measures) | (
        F.col("data_version") != rules.data_version
    )
    key_counts = df.groupBy(*DEDUP_KEY).agg(
        F.count("*").alias("copies"),
        _count_misplaced(in_correct_table).alias("misplaced"),
    )
    return key_counts.groupBy(MONTH).agg(
        F.sum("copies").alias("stored_clean_rows"),
        F.sum(F.col("copies") - 1).alias("repeated_trips"),
        F.sum("misplaced").alias("misplaced_clean"),
    )


def _check_quarantine_table(df: DataFrame, rules: Rules) -> DataFrame:
    return df.groupBy(MONTH).agg(
        F.count("*").alias("stored_quarantined_rows"),
        _count_misplaced(any_non_positive(rules.measures)).alias(
            "misplaced_quarantined"
        ),
    )


def verify(store: CuratedStore, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return recorded and actual row counts for each month in the ledger or either table.

    ``repeated_trips`` counts duplicate clean rows beyond the first per key. ``misplaced_rows`` counts rows
    in the wrong table or date partition. ``is_sound`` is true when both are zero, the row counts match,
    and the month has a ledger entry whose state is not ``STARTED``.
    """
    ledger_df = entries_to_df(store.spark, store.ledger.latest().values()).drop(
        "raw_rows"
    )
    report = (
        ledger_df.join(_check_clean_table(store.clean.read(), rules), MONTH, "full")
        .join(_check_quarantine_table(store.quarantine.read(), rules), MONTH, "full")
        .fillna(0)
        .selectExpr(
            *ledger_df.columns,
            "stored_clean_rows",
            "stored_quarantined_rows",
            "repeated_trips",
            "misplaced_clean + misplaced_quarantined AS misplaced_rows",
        )
    )
    counts_match = F.expr(
        "clean_rows = stored_clean_rows AND quarantined_rows = stored_quarantined_rows"
    )
    no_violations = F.expr("repeated_trips = 0 AND misplaced_rows = 0")
    return report.withColumn(
        "is_sound",
        null_as_false(F.col("state") != STARTED) & counts_match & no_violations,
    )
