"""Entry points that run the data-quality checks on a dataset folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.cleaning import clean_trips
from tripflow.quality import (
    accounting,
    charges,
    clocks,
    comparison,
    overcounting,
    plausibility,
    profiling,
)
from tripflow.schema import DROPOFF, MONTH, ROUTE, TRIP_KEY, VENDOR
from tripflow.sources.dataset import CURRENT_MONTHS, Dataset
from tripflow.sources.trip_files import RawTripBatch


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each month's file is present, with its clean, quarantined and dropped row counts."""
    return accounting.batch_counts(Dataset(spark, data_dir).raw_trips, CURRENT_MONTHS)


def trip_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each raw row with its curation outcome and the rules it fails."""
    return accounting.dispositions(Dataset(spark, data_dir).raw_trips)


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures of each validation rule per month and vendor."""
    return accounting.rule_failures(Dataset(spark, data_dir).raw_trips)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the duplicate trip keys that deduplication reduces to one row."""
    return accounting.duplicate_groups(Dataset(spark, data_dir).raw_trips)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of every monthly file."""
    return profiling.column_profile(Dataset(spark, data_dir).raw_trips)


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes and location IDs that have no lookup entry."""
    dataset = Dataset(spark, data_dir)
    return profiling.unmapped_codes(dataset.raw_trips, dataset.zones)


def monthly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each coded column's distribution drift between consecutive monthly files."""
    return profiling.monthly_drift(Dataset(spark, data_dir).raw_trips)


def reject_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of vendor, codes and locations with at least twice the overall quarantine rate."""
    return profiling.reject_patterns(Dataset(spark, data_dir).raw_trips)


def out_of_month_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each monthly file's rows by pickup month."""
    return clocks.out_of_month_pickups(Dataset(spark, data_dir).raw_trips)


def vendor_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than six hours in which a vendor reported no trips."""
    return clocks.vendor_silences(Dataset(spark, data_dir).raw_trips)


def clock_change_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that span a daylight-saving transition, with their actual duration."""
    return clocks.clock_change_trips(
        Dataset(spark, data_dir).raw_trips, "America/New_York"
    )


def fare_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile totals against the sum of their charges, per month and vendor."""
    return charges.fare_reconciliation(Dataset(spark, data_dir).raw_trips)


def match_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each record with a negative total to the charge it reverses."""
    return charges.match_reversals(Dataset(spark, data_dir).raw_trips)


def refunded_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue of clean trips, gross and net of reversed charges."""
    dataset = Dataset(spark, data_dir)
    return overcounting.refunded_revenue(
        dataset.raw_trips,
        dataset.clean_trips(*TRIP_KEY, VENDOR, DROPOFF, "total_amount"),
    )


def cross_month_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the clean trips and revenue that are double-counted across monthly files."""
    return overcounting.cross_month_repeats(
        Dataset(spark, data_dir).clean_trips(*TRIP_KEY, "total_amount")
    )


def route_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean trips whose duration is an outlier for their route."""
    return plausibility.route_outliers(
        Dataset(spark, data_dir).stored_clean_trips(*TRIP_KEY, "trip_duration")
    )


def impute_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a distance for every raw trip whose distance is null or non-positive."""
    dataset = Dataset(spark, data_dir)
    return plausibility.impute_distances(
        dataset.raw_trips, dataset.clean_trips(*ROUTE, "trip_distance")
    )


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records that reissued files added or removed."""
    dataset = Dataset(spark, data_dir)
    return comparison.reissue_diff(
        RawTripBatch.of(dataset.raw_trips), RawTripBatch.of(dataset.reissued_trips)
    )


def reconcile_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a warehouse built from the original files against folders built from the latest files, per day."""
    dataset = Dataset(spark, data_dir)
    reissued = RawTripBatch.of(dataset.reissued_trips)
    latest_raw = dataset.raw_trips.where(
        ~F.col(MONTH).isin(list(reissued.months))
    ).unionByName(reissued.trips)
    return comparison.reconcile(
        clean_trips(latest_raw, dataset.zones), dataset.clean_trips()
    )
