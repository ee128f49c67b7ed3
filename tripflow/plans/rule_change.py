"""Re-curate trips under a new version of the rules and measure the impact."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.features import INTRA_ZONE, trip_type
from tripflow.operators.enrichment import rule_flags
from tripflow.operators.reshaping import aggregate_and_unpivot
from tripflow.plans.curate import write_clean
from tripflow.rules import DEFAULT_RULES, Rules
from tripflow.schema import MONTH
from tripflow.sinks.partitioned import PartitionedTable
from tripflow.sources.trip_files import RawTripBatch


def flag_changes(trips: DataFrame, old_rules: Rules) -> DataFrame:
    """Compare the flags on clean trips with their values under ``old_rules``, per month and flag.

    Flags do not affect which trips are clean, so the old values are recomputed on the same rows,
    avoiding a join to the old table. For ``trip_type``, ``IntraZone`` counts as true.
    """
    flags = {
        name: (before, F.col(name)) for name, before in rule_flags(old_rules).items()
    }
    flags["trip_type"] = (
        trip_type(*old_rules.same_zone_by) == INTRA_ZONE,
        F.col("trip_type") == INTRA_ZONE,
    )

    def compare(before: Column, after: Column) -> dict[str, Column]:
        return {
            "trips": F.count("*"),
            "true_before": F.count_if(before),
            "true_after": F.count_if(after),
            "changed_trips": F.count_if(before != after),
        }

    return aggregate_and_unpivot(
        trips,
        [MONTH],
        "column_name",
        {name: compare(*pair) for name, pair in flags.items()},
    )


def recurate(
    delivery: RawTripBatch,
    zones: DataFrame,
    table: PartitionedTable,
    rules: Rules,
    old_rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write clean trips to a separate table using the new rules and return their ``flag_changes``."""
    write_clean(delivery, zones, table, rules)
    return flag_changes(table.read(delivery.months), old_rules)
