"""Test data builders. All trips, zones and files here are synthetic."""

import random
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tripflow.schema import (
    DROPOFF,
    FILE_SCHEMA,
    PICKUP,
    RAW_SCHEMA,
    ZONE_SCHEMA,
    Schema,
)
from tripflow.sources import raw_folder
from tripflow.sources.trip_files import RawTripBatch

NAN, INFINITY = float("nan"), float("inf")
MICROS_PER_SECOND = 1_000_000

ZONES = [
    (1, "Harbour", "North Airfield"),
    (4, "Centre", "Old Market"),
    (7, "Centre", "Mill Lane"),
    (8, "Centre", "mill lane "),
    (56, "Hills", "Twin Oaks"),
    (57, "Hills", "Twin Oaks"),
    (132, "Harbour", "Côte Airport"),
    (140, "Centre", "Clock Square"),
    (264, "Unplaced", "Unplaced"),
]

ZONE_FILES = [
    (
        date(2024, 5, 31),
        'LocationID,Borough,Zone\r4,Centre,"Market, Old"\r7,Centre,Mill Lane\r56,Hills,Twin Oaks',
    ),
    (date(2024, 6, 1), "LocationID,Borough,Zone\n"),
    (
        date(2024, 6, 16),
        "LocationID,Borough,Zone\r\n4,Centre,Old Market\r\n\r\n7,Hills,B\r\n7,Hills,A\r\nx,,\r\n56,Hills,\r\n",
    ),
]

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def to_epoch_micros(timestamp: str) -> int:
    """A clock reading such as ``2024-01-03 12:00:00.9`` in epoch microseconds."""
    return (datetime.fromisoformat(timestamp) - datetime(1970, 1, 1)) // timedelta(
        microseconds=1
    )


def make_trip(
    pickup: str | None = "2024-01-03 12:00:00", seconds: float = 600, **overrides
) -> dict:
    """Build a valid ten-minute trip on a Wednesday at noon, then apply any overrides."""
    pickup_micros = None if pickup is None else to_epoch_micros(pickup)
    return {
        **{name: 0.0 for name, dtype in FILE_SCHEMA.items() if dtype == "double"},
        "source_month": 202401,
        "VendorID": 1,
        PICKUP: pickup_micros,
        DROPOFF: (
            None
            if pickup_micros is None
            else pickup_micros + round(seconds * MICROS_PER_SECOND)
        ),
        "passenger_count": 1,
        "trip_distance": 2.5,
        "RatecodeID": 1,
        "store_and_fwd_flag": "N",
        "PULocationID": 4,
        "DOLocationID": 7,
        "payment_type": 1,
        "fare_amount": 12.0,
        "total_amount": 15.0,
        **overrides,
    }


def make_arrow_table(rows: Iterable[dict], schema: Schema = RAW_SCHEMA) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_raw_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows))


def delivery(
    spark: SparkSession, rows: Sequence[dict], *empty_months: int
) -> RawTripBatch:
    """Build a batch that treats ``rows`` as complete monthly files and ``empty_months`` as files with no trips."""
    return RawTripBatch(
        make_raw_df(spark, rows),
        tuple(sorted({row["source_month"] for row in rows}.union(empty_months))),
    )


def to_parquet_bytes(content: Iterable[dict] | pa.Table, **options) -> bytes:
    """Serialize trips as the bytes of a monthly Parquet file."""
    buffer = pa.BufferOutputStream()
    pq.write_table(
        (
            content
            if isinstance(content, pa.Table)
            else make_arrow_table(content, FILE_SCHEMA)
        ),
        buffer,
        **options,
    )
    return buffer.getvalue().to_pybytes()


def write_raw_file(
    root: Path, month: int, content: Iterable[dict] | pa.Table | bytes, part: str = ""
) -> Path:
    """Write a monthly file, or one of its part files, to the raw directory."""
    path = root / raw_folder.file_path(month) / part
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        content if isinstance(content, bytes) else to_parquet_bytes(content)
    )
    return path


def data_file_mtimes(root: str | Path) -> dict[str, int]:
    """Map each Parquet file under ``root`` to its modification time, so tests can detect rewrites."""
    return {
        str(path): path.stat().st_mtime_ns for path in Path(root).rglob("*.parquet")
    }


def make_edge_case_trips(seed: int, months: Sequence[int], count: int) -> list[dict]:
    """Generate random trips with low-cardinality timestamps, locations and values to cover ties and boundary cases."""
    rng = random.Random(seed)

    def sample_value(common_values: Sequence, edge_values: Sequence):
        return rng.choice(common_values if rng.random() < 0.93 else edge_values)

    def random_trip() -> dict:
        pickup = sample_value(
            ["2024-05-31 23:55", "2024-06-15 23:00"],
            ["1969-12-31 23:59", "2024-12-31 23:58", None],
        )
        row = make_trip(
            pickup,
            seconds=sample_value(
                [30, 89, 90, 300, 300, 300, 600, 601],
                [-120, 0, 29.5, 3600, 7500, 200_000, 9e7],
            ),
            source_month=rng.choice(months),
            VendorID=sample_value([1, 2, 2], [None, 7]),
            passenger_count=sample_value([1, 1, 2, 3, 0], [None, -1, 4, 6]),
            trip_distance=sample_value(
                [0.5, 1.0, 2.175, 5.0, 20.0], [None, 0.0, -1.0, NAN, INFINITY, 99999.9]
            ),
            RatecodeID=sample_value([1, 1, 2, 99], [None, 7]),
            store_and_fwd_flag=sample_value(["N", "Y"], [None, "y", "", " N"]),
            PULocationID=sample_value([4, 4, 7, 56, 132], [None, 8, 264, 999]),
            DOLocationID=sample_value([4, 7, 57, 140], [None, 1, 264, 999]),
            payment_type=sample_value([1, 1, 2, 0], [None, 6, 7]),
            fare_amount=sample_value([5.0, 12.0, 40.5], [None, 0.0, -12.0, NAN]),
            tip_amount=sample_value([0.0, 2.0, 3.0], [None, -1.0, NAN]),
            total_amount=sample_value(
                [15.0, 15.0, 42.5, -15.0], [None, 0.0, NAN, INFINITY, -INFINITY]
            ),
            extra=sample_value([0.0, 1.0], [None, -1.0, NAN]),
            airport_fee=sample_value([0.0, 1.75], [None, -1.75, INFINITY]),
        )
        offset_micros = rng.choice(
            [0, 1, 299, 300, 301, 600, 900, 901, 3600, 3900]
        ) * MICROS_PER_SECOND + sample_value([0], [900_000])
        return row | {
            column: row[column] + offset_micros
            for column in (PICKUP, DROPOFF)
            if row[column] is not None
        }

    hot_key_trip = make_trip("2024-06-15 23:00:00", source_month=months[0])
    return [random_trip() for _ in range(count - count // 3)] + [hot_key_trip] * (
        count // 3
    )


def write_dataset(
    data_dir: Path, raw_trips: list[dict], reissued_trips: list[dict]
) -> str:
    """Write the given trips and their supporting tables to ``data_dir`` and return its path."""
    landed_files = [
        (raw_folder.file_path(202001), datetime(2024, 1, 1, tzinfo=UTC), b"abc"),
        (raw_folder.file_path(202002), datetime(2024, 1, 2, tzinfo=UTC), b""),
        ("notes.txt", datetime(2024, 1, 3, 0, 0, 0, 123456, tzinfo=UTC), b""),
    ]
    small_tables = {
        "zones": (ZONES, ZONE_SCHEMA),
        "zone_files": (ZONE_FILES, {"edition_date": "date", "content": "string"}),
        "published_files": (
            [],
            {"url": "string", "http_status": "int", "body": "binary"},
        ),
        "landed_files": (
            landed_files,
            {"file_path": "string", "modified_at": "timestamp", "content": "binary"},
        ),
    }
    for name, (rows, schema) in small_tables.items():
        records = [dict(zip(schema, row, strict=True)) for row in rows]
        pq.write_table(make_arrow_table(records, schema), data_dir / f"{name}.parquet")
    for name, rows in (("raw_trips", raw_trips), ("reissued_trips", reissued_trips)):
        pq.write_table(make_arrow_table(rows), data_dir / f"{name}.parquet")
    return str(data_dir)
