"""Access to the directory of Parquet tables used by the built-in queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripflow import folders
from tripflow.months import month_range
from tripflow.operators.cleaning import CLEAN_COLUMNS, clean_trips
from tripflow.schema import RAW_SCHEMA, ZONE_SCHEMA, Schema, to_ddl
from tripflow.scratch import materialize
from tripflow.session import configure, tune_for_trip_input

# Date ranges that the built-in queries expect a dataset to cover.
CURRENT_YEAR = 2024
CURRENT_MONTHS = month_range(202401, 202412)
ARCHIVE_MONTHS = month_range(202001, 202312)

# Base URL of the responses recorded in a dataset's ``published_files``.
PUBLISHER_URL = "https://files.example.invalid/trip-data"


class Dataset:
    """A directory of tables, each stored as ``<name>.parquet`` and read with an explicit schema."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure(spark)
        self.folder = data_dir
        tune_for_trip_input(spark, folders.total_bytes(spark, self.path("raw_trips")))

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def _table(self, name: str, schema: Schema) -> DataFrame:
        return self.spark.read.schema(to_ddl(schema)).parquet(self.path(name))

    @cached_property
    def raw_trips(self) -> DataFrame:
        """Trips from the monthly files as originally published."""
        return self._table("raw_trips", RAW_SCHEMA)

    @cached_property
    def reissued_trips(self) -> DataFrame:
        """Trips from reissued monthly files, each of which supersedes the original for its month."""
        return self._table("reissued_trips", RAW_SCHEMA)

    @cached_property
    def zones(self) -> DataFrame:
        """The zone lookup, one row per ``LocationID``."""
        return self._table("zones", ZONE_SCHEMA)

    @cached_property
    def zone_files(self) -> DataFrame:
        """Later versions of the zone lookup, each stored as raw CSV text."""
        return self._table("zone_files", {"edition_date": "date", "content": "string"})

    @cached_property
    def published_files(self) -> DataFrame:
        """Recorded HTTP responses from the publisher's server."""
        return self._table(
            "published_files", {"url": "string", "http_status": "int", "body": "binary"}
        )

    @cached_property
    def landed_files(self) -> DataFrame:
        """A snapshot of the raw landing directory, including file contents."""
        return self._table(
            "landed_files",
            {"file_path": "string", "modified_at": "timestamp", "content": "binary"},
        )

    @cached_property
    def landed_listing(self) -> DataFrame:
        """The path, size and modification time of each file in ``landed_files``."""
        return self.landed_files.selectExpr(
            "file_path", "bigint(length(content)) AS file_bytes", "modified_at"
        )

    def clean_trips(self, *columns: str) -> DataFrame:
        """Lazily derive clean trips from ``raw_trips``, selecting the given columns (default: all)."""
        return clean_trips(self.raw_trips, self.zones, columns=columns or CLEAN_COLUMNS)

    def stored_clean_trips(self, *columns: str) -> DataFrame:
        """Materialize ``clean_trips`` to avoid recomputation in jobs that read it multiple times."""
        return materialize(self.clean_trips(*columns))
