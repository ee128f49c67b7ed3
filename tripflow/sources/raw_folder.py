"""Expected paths and file listings for the monthly files in the raw folder.

A month that is too large for one file may be stored as a folder of part files with the same name.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import folders
from tripflow.functions.times import month_of, month_start
from tripflow.schema import MONTH
from tripflow.session import literal_table
from tripflow.sources.file_tasks import for_each_file, list_files, list_pieces

# Published files are named <prefix>YYYY-MM<suffix>.
FILE_PREFIX = "yellow_tripdata_"
FILE_SUFFIX = ".parquet"


def _path(year: str, month: str) -> str:
    return f"{year}/{month}/{FILE_PREFIX}{year}-{month}{FILE_SUFFIX}"


# Matches the path of any month's file, relative to the raw folder.
ANY_MONTH_GLOB = _path("[0-9]" * 4, "[01][0-9]")


def file_path(month: int) -> str:
    """Return the expected path of a month's file, relative to the raw folder."""
    return _path(f"{month // 100:04d}", f"{month % 100:02d}")


def file_name(month: int) -> str:
    """Return the published file name for a month."""
    return file_path(month).rpartition("/")[2]


def _parse_file_year_and_month() -> tuple[Column, Column]:
    after_prefix = F.substring_index("_metadata.file_path", FILE_PREFIX, -1)
    return F.substring(after_prefix, 1, 4), F.substring(after_prefix, 6, 2)


def month_of_file() -> Column:
    """Parse the month from each row's source file name. Requires a scan of monthly files."""
    return F.concat(*_parse_file_year_and_month()).cast("int").alias(MONTH)


def is_in_expected_folder() -> Column:
    """Check that each row's source file is in the folder for its month. Requires a scan of monthly files."""
    year, month = _parse_file_year_and_month()
    return F.contains(
        "_metadata.file_path", F.concat_ws("/", year, month, F.lit(FILE_PREFIX))
    )


def with_file_paths(months_df: DataFrame) -> DataFrame:
    """Return each ``source_month`` with its published ``file_name`` and expected ``file_path``."""
    path = F.format_string(
        _path("%1$04d", "%2$02d"), F.expr(f"{MONTH} div 100"), F.col(MONTH) % 100
    )
    return months_df.select(
        MONTH,
        F.substring_index(path, "/", -1).alias("file_name"),
        path.alias("file_path"),
    )


def build_manifest(spark: SparkSession, months: Iterable[int]) -> DataFrame:
    """Build a manifest of the expected file names and paths for the given months."""
    return with_file_paths(
        literal_table(spark, zip(sorted(set(months))), {MONTH: "int"})
    )


def build_spanning_manifest(df: DataFrame) -> DataFrame:
    """Build a manifest of every month from the earliest to the latest ``source_month`` in ``df``."""
    month_starts = F.sequence(
        month_start(F.min(MONTH)), month_start(F.max(MONTH)), F.expr("INTERVAL 1 MONTH")
    )
    months_df = df.agg(month_starts.alias("days")).select(
        F.explode("days").alias("day")
    )
    return with_file_paths(months_df.select(month_of("day").alias(MONTH)))


def _list_files_under(
    spark: SparkSession, root: str, paths: Iterable[str]
) -> DataFrame:
    """List the files at or below the given raw folder paths. Runs on executors, one path at a time."""
    paths_df = literal_table(spark, zip(paths), {"file_path": "string"})
    schema = {
        "files": "array<struct<file_path: string, file_bytes: bigint, modified_at: timestamp>>"
    }
    list_fn = partial(list_files, folders.as_uri(spark, root))
    return for_each_file(
        paths_df, list_fn, schema, spark.sparkContext.defaultParallelism
    ).select(F.inline("files"))


def list_raw_files(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per file under the raw folder, or no rows if the folder does not exist yet."""
    paths = []
    for name in folders.list_child_names(spark, root):
        is_year = name.isdigit() and folders.is_folder(spark, f"{root}/{name}")
        paths += (
            [
                f"{name}/{child}"
                for child in folders.list_child_names(spark, f"{root}/{name}")
            ]
            if is_year
            else [name]
        )
    return _list_files_under(spark, root, paths)


def with_part_files(files_df: DataFrame, folder_uri: str, path_col: str) -> DataFrame:
    """Explode each row into one row per part file, listed on executors. ``piece`` is null if none exist."""
    schema = {**dict(files_df.dtypes), "pieces": "array<string>"}
    num_tasks = files_df.sparkSession.sparkContext.defaultParallelism
    listing_df = for_each_file(
        files_df, partial(list_pieces, folder_uri, path_col), schema, num_tasks
    )
    return listing_df.select(
        *files_df.columns, F.explode_outer("pieces").alias("piece")
    )


def list_available_months(
    spark: SparkSession, root: str, months: Iterable[int]
) -> list[int]:
    """Return the requested months whose paths exist. File contents are not validated."""
    return [
        month
        for month in sorted(set(months))
        if folders.exists(spark, f"{root}/{file_path(month)}")
    ]


def build_landed_manifest(
    spark: SparkSession, root: str, months: Iterable[int]
) -> DataFrame:
    """Build a manifest for the given months with one row per existing part file (``piece``)."""
    return with_part_files(
        build_manifest(spark, months), folders.as_uri(spark, root), "file_path"
    ).dropna()


def get_landed_size_bytes(spark: SparkSession, root: str, months: Iterable[int]) -> int:
    """Return the total size in bytes of the existing files for the given months."""
    return sum(
        folders.total_bytes(spark, f"{root}/{file_path(month)}")
        for month in set(months)
    )


def merge_month_parts(files_df: DataFrame) -> DataFrame:
    """Aggregate each month's part files into a single row of the file listing."""
    month_path = F.regexp_replace("file_path", f"^({ANY_MONTH_GLOB})/.*", "$1").alias(
        "file_path"
    )
    return files_df.groupBy(month_path).agg(
        F.sum("file_bytes").alias("file_bytes"),
        F.max("modified_at").alias("modified_at"),
    )


def with_presence_flag(manifest_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Add an ``is_present`` flag to a manifest, based only on whether each file exists."""
    present_df = listing_df.selectExpr("file_path", "true AS is_present")
    return manifest_df.join(present_df, "file_path", "left").fillna(
        {"is_present": False}
    )


def audit_manifest(manifest_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Reconcile a manifest with a listing, marking each path ``present``, ``empty``, ``missing`` or ``stray``."""
    file_state = (
        F.when(F.isnull("file_bytes"), "missing")
        .when(F.isnull(MONTH), "stray")
        .when(F.col("file_bytes") == 0, "empty")
        .otherwise("present")
    )
    joined_df = manifest_df.join(listing_df, "file_path", "full")
    return joined_df.select(
        "file_path", MONTH, file_state.alias("file_state"), "file_bytes", "modified_at"
    )
