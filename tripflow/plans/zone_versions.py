"""Build an SCD Type 2 zone dimension and restate stored trips with the zone names effective on their pickup day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.features import trip_type
from tripflow.functions.times import day_of
from tripflow.operators.joins import broadcast_if_small
from tripflow.plans.star_schema import publish_table
from tripflow.rules import DEFAULT_RULES, Rules
from tripflow.schema import DAY, DESTINATION, MONTH, ORIGIN, PICKUP, TRIP_KEY
from tripflow.scratch import materialize
from tripflow.sinks.partitioned import PartitionedTable
from tripflow.sources.zones import deduplicate_locations, parse_zone_files

_OLD_VALUE_COLUMNS = {
    "Pickup_Zone": "old_pickup_zone",
    "Dropoff_Zone": "old_dropoff_zone",
    "trip_type": "old_trip_type",
}


def zone_versions(zones: DataFrame, zone_files: DataFrame) -> DataFrame:
    """Return one row per location and run of consecutive snapshots with the same borough and zone name.

    ``zones`` is the initial snapshot and ``zone_files`` holds the later ones, each a full snapshot.
    ``valid_from`` is null for the initial snapshot. ``valid_to`` is exclusive, and null for current versions.
    """
    dates = zone_files.select("edition_date").union(
        zones.sparkSession.sql("SELECT CAST(NULL AS date)")
    )
    # One row per snapshot. An empty snapshot still closes the versions from the previous one.
    snapshots = dates.withColumn(
        "next_date", F.lead("edition_date").over(Window.orderBy("edition_date"))
    )
    records = zones.unionByName(parse_zone_files(zone_files), allowMissingColumns=True)
    dated_records = deduplicate_locations(records, "edition_date").join(
        snapshots.withColumnRenamed("edition_date", "valid_from"),
        F.expr("edition_date <=> valid_from"),
    )

    location_window = Window.partitionBy("LocationID").orderBy("valid_from")
    previous = F.lag(
        F.struct("Borough", "Zone", F.col("next_date").alias("valid_from"))
    ).over(location_window)
    is_new_version = ~previous.eqNullSafe(F.struct("Borough", "Zone", "valid_from"))
    return (
        dated_records.withColumns(
            {"step": F.row_number().over(location_window), "starts_run": is_new_version}
        )
        .withColumn(
            "version_no", F.count_if("starts_run").over(location_window).cast("int")
        )
        .groupBy(F.col("LocationID").cast("bigint"), "version_no", "Borough", "Zone")
        .agg(
            F.min_by("valid_from", "step").alias("valid_from"),
            F.max_by("next_date", "step").alias("valid_to"),
        )
        .withColumn("is_current", F.isnull("valid_to"))
    )


def publish_versions(versions: DataFrame, root: str) -> DataFrame:
    """Write the versioned zone dimension as ``dim_zone`` beside the other dimensions, and return the stored table."""
    return publish_table(root, "dim_zone", versions)


def _join_zone_name_as_of(
    trips: DataFrame, versions: DataFrame, location_col: str, output_col: str
) -> DataFrame:
    periods = broadcast_if_small(versions).select(
        "LocationID", "valid_from", "valid_to", F.col("Zone").alias(output_col)
    )
    join_condition = F.expr(
        f"{location_col} = LocationID AND ifnull({DAY} >= valid_from, true) AND ifnull({DAY} < valid_to, true)"
    )
    return trips.join(periods, join_condition, "left").drop(
        "LocationID", "valid_from", "valid_to"
    )


def with_effective_zone_names(
    trips: DataFrame, versions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Set zone names and trip type as of each trip's pickup day, keeping the previous values in ``old_*``."""
    restated = _join_zone_name_as_of(
        trips.withColumnsRenamed(_OLD_VALUE_COLUMNS), versions, ORIGIN, "Pickup_Zone"
    )
    restated = _join_zone_name_as_of(restated, versions, DESTINATION, "Dropoff_Zone")
    return restated.withColumn("trip_type", trip_type(*rules.same_zone_by))


def restate_names(
    clean_table: PartitionedTable, versions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Correct the zone names in a clean table, and return the changed trips with their old and new values.

    Only day partitions containing a changed trip are overwritten. The operation is idempotent.
    """
    restated = with_effective_zone_names(clean_table.read(), versions, rules)
    is_changed = (
        "NOT (Pickup_Zone <=> old_pickup_zone AND Dropoff_Zone <=> old_dropoff_zone)"
    )
    changes = materialize(
        restated.where(is_changed).select(
            *TRIP_KEY, *_OLD_VALUE_COLUMNS, *_OLD_VALUE_COLUMNS.values()
        )
    )
    partitions = materialize(
        changes.select(MONTH, day_of(PICKUP).alias(DAY)).distinct()
    )
    clean_table.overwrite_partitions(
        restated.join(broadcast_if_small(partitions), [MONTH, DAY], "left_semi")
    )
    return changes
