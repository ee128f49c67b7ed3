"""Entry points that run this package's jobs on a dataset folder.

Each writes to new scratch folders and returns its output, so it can be run without affecting
production tables. To keep the outputs, call the underlying job with your own paths.
"""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.numbers import finite_sum
from tripflow.operators.cleaning import clean_trips, count_rows_by_month
from tripflow.plans import (
    compaction,
    gate,
    inventory,
    merge,
    month_folders,
    rule_change,
    star_schema,
    zone_versions,
)
from tripflow.plans.curate import curate, curate_file, write_clean, write_quarantine
from tripflow.plans.daily_summary import BY_LOCATION, DailySummary
from tripflow.plans.load_history import LoadHistory
from tripflow.plans.release import release
from tripflow.plans.retention import archive_before, retention_report
from tripflow.plans.versions import VersionedStore
from tripflow.rules import CORRECTED_RULES
from tripflow.schema import DAY, MONTH, ORIGIN
from tripflow.scratch import materialize, scratch_folder
from tripflow.sinks.partitioned import trip_table
from tripflow.sinks.store import CuratedStore
from tripflow.sinks.warehouse import scratch_table
from tripflow.sources.dataset import CURRENT_MONTHS, Dataset
from tripflow.sources.trip_files import RawTripBatch


def _new_store(spark: SparkSession) -> CuratedStore:
    return CuratedStore.under(spark, scratch_folder(spark, "store"))


def _curated_store(data: Dataset) -> CuratedStore:
    store = _new_store(data.spark)
    curate(RawTripBatch.of(data.raw_trips), data.zones, store, expected=CURRENT_MONTHS)
    return store


def _clean_only_store(data: Dataset) -> CuratedStore:
    store = _new_store(data.spark)
    write_clean(RawTripBatch.of(data.raw_trips), data.zones, store.clean)
    return store


def _quarantine_only_store(data: Dataset) -> CuratedStore:
    store = _new_store(data.spark)
    write_quarantine(RawTripBatch.of(data.raw_trips), data.zones, store.quarantine)
    return store


def curate_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate all monthly files, including quarantine and ledger writes, and return the clean table."""
    return _curated_store(Dataset(spark, data_dir)).clean.read()


def curate_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the latest monthly file and return totals for the partitions written."""
    data = Dataset(spark, data_dir)
    store = _new_store(spark)
    if months := RawTripBatch.of(data.raw_trips).months:
        curate_file(data.path("raw_trips"), max(months), data.zones, store)
    return inventory.partition_totals(store)


def quarantine_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every trip with a zero or negative measure and return the quarantine table."""
    return _quarantine_only_store(Dataset(spark, data_dir)).quarantine.read()


def clean_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the clean table and return its partition totals."""
    return inventory.partition_totals(_clean_only_store(Dataset(spark, data_dir)))


def quarantine_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the quarantine table and return its partition totals."""
    return inventory.partition_totals(_quarantine_only_store(Dataset(spark, data_dir)))


def scan_clean_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table and read back pickups from 2024-07-25 to 2024-09-05, including late-arriving rows."""
    clean_table = _clean_only_store(Dataset(spark, data_dir)).clean
    return inventory.read_days(clean_table, date(2024, 7, 25), date(2024, 9, 5))


def export_month_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate all files, export both outputs as YYYY/MM folders and return the exported clean trips."""
    store = _curated_store(Dataset(spark, data_dir))
    root = scratch_folder(spark, "exported")
    months = store.clean.parts()
    month_folders.export(store, months, f"{root}/clean", f"{root}/quarantine")
    return CuratedStore.in_month_folders(
        spark, f"{root}/clean", f"{root}/quarantine"
    ).clean.read()


def archive_old_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate all files, archive pickups before 2024-06-15 and return the retention report."""
    store = _curated_store(Dataset(spark, data_dir))
    archive = _new_store(spark)
    archive_before(store, archive, date(2024, 6, 15))
    return retention_report(store, archive)


def roll_back_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the original and reissued files, roll back February and August, and summarize all three versions."""
    data = Dataset(spark, data_dir)
    store = VersionedStore(spark, scratch_folder(spark, "versions"))
    initial_version = store.publish(RawTripBatch.of(data.raw_trips), data.zones)
    store.publish(RawTripBatch.of(data.reissued_trips), data.zones)
    store.roll_back([202402, 202408], initial_version)

    def summarize_version(version: int) -> DataFrame:
        totals = inventory.day_totals(
            {name: store.read(name, version) for name in ("clean", "quarantine")}
        )
        return totals.selectExpr(
            f"{version} AS store_version", "output_name", "* EXCEPT (output_name)"
        )

    return reduce(DataFrame.union, map(summarize_version, store.versions()))


def replace_reissued_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the original files, overwrite the reissued months and return the resulting partition totals."""
    data = Dataset(spark, data_dir)
    store = _curated_store(data)
    reissued = RawTripBatch.of(data.reissued_trips)
    curate(reissued, data.zones, store)
    is_reissued = F.col(MONTH).isin(list(reissued.months)).alias("is_reissued")
    return inventory.partition_totals(store).select(
        "output_name", MONTH, DAY, is_reissued, "row_count", "gross_amount"
    )


def recurate_with_new_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a clean table using the corrected rules and count the trips whose flags change."""
    data = Dataset(spark, data_dir)
    table = trip_table(spark, scratch_folder(spark, "recurated"))
    return rule_change.recurate(
        RawTripBatch.of(data.raw_trips), data.zones, table, CORRECTED_RULES
    )


def merge_reissued_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the original files, merge in the reissued months and return the merged table."""
    data = Dataset(spark, data_dir)
    target = merge.merge_target(spark, scratch_folder(spark, "merged"))
    merge.seed_target(target, RawTripBatch.of(data.raw_trips), data.zones)
    merge.merge_delivery(target, RawTripBatch.of(data.reissued_trips), data.zones)
    return target.read()


def dedup_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the original and reissued files as two loads and return the deduplicated table."""
    data = Dataset(spark, data_dir)
    history = LoadHistory(spark, scratch_folder(spark, "loads"))
    history.append(data.clean_trips(), load_no=1)
    history.append(clean_trips(data.reissued_trips, data.zones), load_no=2)
    history.deduplicate()
    return history.read()


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily summary by zone from the original files, refresh it with the reissued months and return it."""
    data = Dataset(spark, data_dir)
    summary = DailySummary(spark, scratch_folder(spark, "summary"), BY_LOCATION)
    clean_for_summary = partial(clean_trips, columns=(*DailySummary.NEEDS, ORIGIN))
    for delivery in (
        RawTripBatch.of(data.raw_trips),
        RawTripBatch.of(data.reissued_trips),
    ):
        summary.refresh(clean_for_summary(delivery.trips), delivery.months)
    return summary.read().drop("source_months")


def release_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate all files, then release and return trips quarantined only for a zero passenger count."""
    return release(_curated_store(Dataset(spark, data_dir)))


def zone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the zone dimension with a validity period for each zone version (SCD Type 2)."""
    data = Dataset(spark, data_dir)
    versions = zone_versions.zone_versions(data.zones, data.zone_files)
    return zone_versions.publish_versions(versions, scratch_folder(spark, "zones"))


def restate_zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table, restate its zone names as of each pickup date and return the changes."""
    clean_table = _clean_only_store(Dataset(spark, data_dir)).clean
    return zone_versions.restate_names(clean_table, zone_history(spark, data_dir))


def compact_by_pickup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table, compact it by pickup date and return statistics for the new partitions."""
    clean_table = _clean_only_store(Dataset(spark, data_dir)).clean
    return compaction.describe_day_partitions(
        compaction.compact_by_day(clean_table, scratch_folder(spark, "compacted"))
    )


def build_trip_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean trips as a star schema and return its fact table."""
    data = Dataset(spark, data_dir)
    trips = data.clean_trips(*star_schema.NEEDS)
    return star_schema.publish_star_schema(
        trips, data.zones, scratch_folder(spark, "star")
    )["fact_trip"]


def gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the months that lose at most 15% of their rows during curation and return the validation results."""
    data = Dataset(spark, data_dir)
    published_table, held_table = (
        trip_table(spark, scratch_folder(spark, label))
        for label in ("published", "held")
    )
    return gate.validate_and_publish(
        data.raw_trips, data.zones, published_table, held_table, max_loss=0.15
    )
