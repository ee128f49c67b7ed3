"""Reading the zone lookup and monthly files, including schema drift and corrupt files.

All file contents, including the deliberately corrupted ones, are synthetic test data.
"""

import pyarrow as pa
import pytest

from tests.comparing import (
    assert_same_rows,
    collect_records,
    collect_rows,
    collect_sorted_values,
)
from tests.samples import (
    NAN,
    make_arrow_table,
    write_raw_file,
    to_parquet_bytes,
    make_trip,
)
from tripflow.months import month_range
from tripflow.plans.backfill import backfill
from tripflow.schema import DROPOFF, FILE_SCHEMA, PICKUP, RAW_SCHEMA
from tripflow.sources import raw_folder
from tripflow.sources.trip_files import read_landed_files, read_month
from tripflow.sources.zones import read_zones

YEAR = month_range(202001, 202012)
TRIPS = [
    make_trip(),
    make_trip("2024-01-03 13:00:00", passenger_count=2),
    make_trip("2024-01-03 14:00:00", fare_amount=-1.0),
]


def make_source_table(**columns: pa.Array | pa.DataType | None) -> pa.Table:
    """Build an Arrow table of TRIPS with the given columns replaced (array), cast (type) or dropped (None)."""
    table = make_arrow_table(TRIPS, FILE_SCHEMA)
    arrays = dict(zip(table.column_names, table.columns, strict=True))
    for name, override in columns.items():
        arrays[name] = (
            arrays[name].cast(override)
            if isinstance(override, pa.DataType)
            else override
        )
    return pa.table(
        {name: column for name, column in arrays.items() if column is not None}
    )


def with_timestamp_unit(unit: str) -> pa.Table:
    table = make_source_table(**dict.fromkeys((PICKUP, DROPOFF), pa.timestamp("us")))
    return make_source_table(
        **{name: table[name].cast(pa.timestamp(unit)) for name in (PICKUP, DROPOFF)}
    )


@pytest.fixture(scope="module")
def archive_root(tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("archive")
    valid_parquet = to_parquet_bytes(TRIPS)
    files = {
        202001: valid_parquet,
        202002: make_source_table(
            airport_fee=None,
            Airport_fee=pa.array([1.0, None, None]),
            note=pa.array("abc"),
            extra=None,
        ),
        202003: make_source_table(
            passenger_count=pa.array([1.0, 1.5, NAN]),
            VendorID=pa.array([1, 2**40, None]),
        ),
        202004: [],
        202005: valid_parquet[:-40],
        202006: b"<html>Not here</html>",
        202007: b"",
        202008: valid_parquet[:4] + bytes(600) + valid_parquet[604:],
    }
    for month, content in files.items():
        write_raw_file(root, month, content)
    parts_dir = root / raw_folder.file_path(202009)
    parts_dir.mkdir(parents=True)
    for name, content in {
        "part-0.parquet": valid_parquet,
        "part-1.parquet": valid_parquet,
        "_SUCCESS": b"",
    }.items():
        (parts_dir / name).write_bytes(content)
    (root / "copy.PARQUET").write_bytes(to_parquet_bytes(with_timestamp_unit("us")))
    return str(root)


@pytest.mark.parametrize("ending", ["\r", "\n", "\r\n"])
def test_zone_lookup_with_any_line_ending(spark, tmp_path, ending):
    records = [
        '"1",Hills,"Oak, ""Upper"""',
        "",
        "2,Côte, Mill ,more",
        "2,Dale,B",
        "x,A,B",
        "3,",
    ]
    (tmp_path / "zones.csv").write_bytes(
        ending.join(["LocationID,Borough,Zone", *records]).encode()
    )
    expected = [(1, "Hills", 'Oak, "Upper"'), (2, "Côte", " Mill "), (3, None, None)]
    assert_same_rows(
        collect_rows(read_zones(spark, str(tmp_path / "zones.csv"))), expected
    )


def test_month_is_derived_from_path_and_missing_files_are_skipped(spark, tmp_path):
    write_raw_file(tmp_path, 202011, with_timestamp_unit("us"))
    batch = read_landed_files(spark, str(tmp_path), YEAR)
    assert batch.months == (202011,)
    assert batch.trips.dtypes == list(RAW_SCHEMA.items())
    assert collect_records(batch.trips) == [
        row | {"source_month": 202011} for row in TRIPS
    ]


def test_missing_raw_folder_returns_empty_batch(spark, tmp_path):
    batch = read_landed_files(spark, str(tmp_path / "absent"), YEAR)
    assert (batch.months, batch.trips.count()) == ((), 0)


def test_strict_read_fails_on_type_drift(spark, archive_root):
    with pytest.raises(Exception, match="passenger_count|VendorID"):
        read_month(
            spark, f"{archive_root}/{raw_folder.file_path(202003)}", 202003
        ).trips.collect()


def test_audit_reports_multipart_month_as_present(spark, archive_root):
    landed_files = raw_folder.merge_month_parts(
        raw_folder.list_raw_files(spark, archive_root)
    )
    states = dict(
        collect_sorted_values(
            raw_folder.audit_manifest(
                raw_folder.build_manifest(spark, YEAR), landed_files
            ),
            "source_month",
            "file_state",
        )
    )
    assert [states[month] for month in (202007, 202009, 202010, None)] == [
        "empty",
        "present",
        "missing",
        "stray",
    ]
