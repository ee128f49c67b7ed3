"""Read the zone lookup from CSV files with CR, LF or CRLF line endings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.survivors import keep_first

# A field may start with a quoted section, which can contain commas, line breaks and doubled quotes.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+")*+[^,\r\n]*+'
_CSV_RECORD_PATTERN = rf"(?=[^\r\n]){_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+"


def parse_zone_files(files_df: DataFrame, content_col: str = "content") -> DataFrame:
    """Parse CSV content into one row per record, skipping the header and keeping the other input columns.

    Empty lines are skipped. Empty fields, missing fields and non-integer IDs become null.
    """
    passthrough_cols = [name for name in files_df.columns if name != content_col]
    records = F.regexp_extract_all(content_col, F.lit(_CSV_RECORD_PATTERN), 0)
    fields = F.from_csv(
        "record", "id string, borough string, zone string", {"escape": '"'}
    )
    return (
        files_df.select(
            *passthrough_cols, F.posexplode(records).alias("record_no", "record")
        )
        .where("record_no > 0")
        .withColumn("fields", fields)
        .selectExpr(
            *passthrough_cols,
            "try_cast(fields.id AS int) AS LocationID",
            "nullif(fields.borough, '') AS Borough",
            "nullif(fields.zone, '') AS Zone",
        )
    )


def deduplicate_locations(zones_df: DataFrame, *group_cols: str) -> DataFrame:
    """Drop null IDs and keep the first row per ``LocationID`` and ``group_cols``, ordered by borough and zone."""
    return keep_first(
        zones_df.dropna(subset=["LocationID"]),
        ["LocationID", *group_cols],
        ["Borough", "Zone"],
    )


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup from a CSV file, deduplicating IDs so that joins never duplicate trips."""
    return deduplicate_locations(
        parse_zone_files(spark.read.text(path, wholetext=True), "value")
    )


def read_zone_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``edition_date`` and ``content`` of each ``yyyy-MM-dd.csv`` lookup file in a folder."""
    files_df = spark.read.text(folder, wholetext=True, pathGlobFilter="????-??-??.csv")
    return files_df.selectExpr(
        "date(left(_metadata.file_name, 10)) AS edition_date", "value AS content"
    )
