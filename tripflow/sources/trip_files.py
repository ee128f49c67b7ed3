"""Read monthly trip files using the declared schema.

Spark's Parquet reader matches names regardless of case and order, fills missing columns with null,
ignores extra ones, widens int to bigint and reads microsecond timestamps as epoch microseconds. Any
other type mismatch fails the read; ``tripflow.sources.archive`` handles such files.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tripflow.operators.cleaning import count_rows_by_month
from tripflow.schema import FILE_SCHEMA, MONTH, RAW_SCHEMA, Schema, to_ddl
from tripflow.session import literal_table
from tripflow.sources import raw_folder


@dataclass(frozen=True)
class RawTripBatch:
    """Raw trips and the months of their source files. A file may contain no trips.

    ``unreadable`` lists additional months whose files exist but cannot be read with the declared schema.
    """

    trips: DataFrame
    months: tuple[int, ...]
    known_row_counts: Mapping[int, int] | None = None
    unreadable: tuple[int, ...] = ()

    @classmethod
    def of(cls, trips_df: DataFrame) -> Self:
        """Create a batch from a DataFrame, treating each ``source_month`` as one complete file."""
        row_counts = dict(count_rows_by_month(trips_df).collect())
        return cls(trips_df, tuple(sorted(row_counts)), row_counts)

    def only(self, months: Iterable[int]) -> Self:
        """Filter the batch to the given months, ignoring any it does not contain."""
        selected_months = tuple(sorted(set(self.months).intersection(months)))
        if selected_months == self.months:
            return self
        return replace(
            self,
            trips=self.trips.where(F.col(MONTH).isin(*selected_months)),
            months=selected_months,
        )

    def row_counts(self) -> dict[int, int]:
        """Return the row count for each source month."""
        counts = self.known_row_counts or dict(
            count_rows_by_month(self.trips).collect()
        )
        return {month: counts.get(month, 0) for month in self.months}


def scan_files(
    spark: SparkSession,
    root: str,
    months: Iterable[int],
    schema: Schema = FILE_SCHEMA,
    ignore_corrupt: bool = False,
) -> DataFrame:
    """Read the given months' files in one scan, deriving ``source_month`` from the path.

    With ``ignore_corrupt``, reading a file stops at its first corrupt page instead of failing the job.
    """
    paths = [f"{root}/{raw_folder.file_path(month)}" for month in months]
    if not paths:
        return literal_table(spark, [], {MONTH: "int", **schema})
    df = (
        spark.read.schema(to_ddl(schema))
        .option("ignoreCorruptFiles", ignore_corrupt)
        .parquet(*paths)
    )
    return df.select(raw_folder.month_of_file(), "*")


def read_month(spark: SparkSession, path: str, month: int) -> RawTripBatch:
    """Read one file as the given month, excluding rows labeled with a different ``source_month``."""
    df = (
        spark.read.schema(to_ddl(RAW_SCHEMA))
        .parquet(path)
        .where(F.isnull(MONTH) | (F.col(MONTH) == month))
    )
    return RawTripBatch(df.withColumn(MONTH, F.lit(month)), (month,))


def read_landed_files(
    spark: SparkSession, root: str, months: Iterable[int]
) -> RawTripBatch:
    """Read the files available in the raw folder for the given months."""
    available_months = raw_folder.list_available_months(spark, root, months)
    return RawTripBatch(
        scan_files(spark, root, available_months), tuple(available_months)
    )


def _load_file_stream(
    reader: DataStreamReader, root: str, files_per_batch: int | None
) -> DataFrame:
    # Copied files can keep an old modification time; by default Spark would skip them.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(f"{root}/{raw_folder.ANY_MONTH_GLOB}").where(
        raw_folder.is_in_expected_folder()
    )


def stream_raw_trips(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw trips from files arriving in the raw folder, ignoring files at unexpected paths.

    A month's part files can span micro-batches. Jobs that need complete months use ``stream_source_months``.
    """
    reader = spark.readStream.format("parquet").schema(to_ddl(FILE_SCHEMA))
    return _load_file_stream(reader, root, files_per_batch).select(
        raw_folder.month_of_file(), "*"
    )


def stream_source_months(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``source_month`` of each file or part file arriving in the raw folder, without opening it."""
    listing_schema = (
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    reader = spark.readStream.format("binaryFile").schema(listing_schema)
    return _load_file_stream(reader, root, files_per_batch).select(
        raw_folder.month_of_file()
    )
