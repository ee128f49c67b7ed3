"""Built-in queries that run this package's readers against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.schema import MONTH
from tripflow.sources import raw_folder
from tripflow.sources.dataset import (
    ARCHIVE_MONTHS,
    CURRENT_MONTHS,
    PUBLISHER_URL,
    Dataset,
)
from tripflow.sources.zones import parse_zone_files


def available_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month of the current year with a flag for whether it is present in the raw trips."""
    available_df = raw_folder.with_file_paths(
        Dataset(spark, data_dir).raw_trips.select(MONTH).distinct()
    )
    return raw_folder.with_presence_flag(
        raw_folder.build_manifest(spark, CURRENT_MONTHS), available_df
    ).select(MONTH, "is_present")


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected archive files that are missing from the raw landing directory."""
    manifest_df = raw_folder.build_manifest(spark, ARCHIVE_MONTHS)
    landed_df = Dataset(spark, data_dir).landed_files
    return manifest_df.join(landed_df, "file_path", "left_anti").select(
        MONTH, "file_path"
    )


def scan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trips with the declared schema."""
    return Dataset(spark, data_dir).raw_trips


def scan_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records from every version of the zone lookup CSV."""
    return parse_zone_files(Dataset(spark, data_dir).zone_files)


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report present, empty, missing and unexpected files in the archive's raw landing directory."""
    return raw_folder.audit_manifest(
        raw_folder.build_manifest(spark, ARCHIVE_MONTHS),
        Dataset(spark, data_dir).landed_listing,
    )
