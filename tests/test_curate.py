"""Tests for writing the curated store: partition layout, ledger entries, reruns and restarts."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_trips, collect_sorted_values
from tests.samples import (
    data_file_mtimes,
    delivery,
    write_raw_file,
    to_parquet_bytes,
    make_trip,
)
from tripflow.operators.cleaning import clean_trips, quarantined_trips
from tripflow.plans.curate import curate, curate_file, resume, write_clean
from tripflow.plans.inventory import read_days
from tripflow.plans.verification import verify
from tripflow.schema import PICKUP
from tripflow.session import overridden
from tripflow.sinks.ledger import FINISHED, MISSING, STARTED, LedgerEntry
from tripflow.sinks.store import CuratedStore

JANUARY_TRIPS = [
    make_trip(),
    make_trip(),
    make_trip("2023-12-31 23:00:00"),
    make_trip(None, fare_amount=0.0),
    make_trip(passenger_count=None),
]
FEBRUARY_TRIPS = [
    make_trip("2024-02-01 08:00:00", source_month=202402),
    make_trip(source_month=202402),
]


def list_partitions(root: str) -> list[str]:
    return sorted(
        Path(path).parent.relative_to(root).as_posix()
        for path in data_file_mtimes(root)
    )


@pytest.fixture
def both_months(spark):
    return delivery(spark, JANUARY_TRIPS + FEBRUARY_TRIPS)


def test_output_is_partitioned_by_source_month_and_pickup_date(
    both_months, zones, store
):
    entries = curate(both_months, zones, store, expected=[202403])
    assert entries == [
        LedgerEntry(202401, FINISHED, 5, 2, 1),
        LedgerEntry(202402, FINISHED, 2, 2, 0),
        LedgerEntry(202403, MISSING),
    ]
    assert sorted(store.ledger.latest().values()) == entries
    assert list_partitions(store.clean.root) == [
        "source_month=202401/pickup_date=2023-12-31",
        "source_month=202401/pickup_date=2024-01-03",
        "source_month=202402/pickup_date=2024-01-03",
        "source_month=202402/pickup_date=2024-02-01",
    ]
    assert_same_trips(store.clean.read(), clean_trips(both_months.trips, zones))
    assert_same_trips(
        store.quarantine.read(), quarantined_trips(both_months.trips, zones)
    )
    for path in data_file_mtimes(store.clean.root) | data_file_mtimes(
        store.quarantine.root
    ):
        assert pq.read_schema(path).field("tpep_pickup_datetime").type.unit == "ms"


def test_per_file_curation_matches_single_batch(both_months, zones, store, tmp_path):
    for month, rows in ((202402, FEBRUARY_TRIPS), (202401, JANUARY_TRIPS)):
        curate_file(str(write_raw_file(tmp_path, month, rows)), month, zones, store)
    assert_same_trips(store.clean.read(), clean_trips(both_months.trips, zones))


def test_rerun_fully_overwrites_only_target_month(spark, both_months, zones, store):
    curate(both_months, zones, store)
    february_mtimes = data_file_mtimes(f"{store.clean.root}/source_month=202402")

    curate(delivery(spark, [make_trip(total_amount=20.0)]), zones, store)
    assert collect_sorted_values(
        store.clean.read([202401]), "pickup_date", "total_amount"
    ) == [(date(2024, 1, 3), 20.0)]
    assert store.quarantine.read().isEmpty()

    assert curate(delivery(spark, [], 202401), zones, store) == [
        LedgerEntry(202401, FINISHED, 0, 0, 0)
    ]
    assert data_file_mtimes(store.clean.root) == february_mtimes


def test_missing_source_file_preserves_existing_output(
    spark, both_months, zones, store
):
    curate(both_months, zones, store)
    curate(delivery(spark, FEBRUARY_TRIPS), zones, store, expected=both_months.months)
    assert store.ledger.months(FINISHED) == {202401, 202402}
    assert store.clean.read([202401]).count() == 2


def test_truncated_reissued_file_preserves_existing_output(
    both_months, zones, store, tmp_path
):
    curate(both_months, zones, store)
    mtimes_before = data_file_mtimes(tmp_path / "store")
    # Simulate corruption by truncating the file.
    truncated_path = write_raw_file(
        tmp_path, 202401, to_parquet_bytes(JANUARY_TRIPS)[:-20]
    )
    with pytest.raises(Exception, match=truncated_path.name):
        curate_file(str(truncated_path), 202401, zones, store)
    assert data_file_mtimes(tmp_path / "store") == mtimes_before


def test_multi_month_rerun_job_count_stays_close_to_first_run(spark, zones, store):
    year_batch = delivery(
        spark, [make_trip(source_month=202401 + n) for n in range(12)]
    )
    sc = spark.sparkContext
    job_counts = []
    for run in ("first", "second"):
        sc.setJobGroup(run, run)
        write_clean(year_batch, zones, store.clean)
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(run)))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_counts[1] <= job_counts[0] + 2 < 12


def test_interrupted_run_resumes_from_failed_month(both_months, zones, store):
    fails_in_february = F.when(
        F.col("source_month") == 202402, F.raise_error("stop")
    ).otherwise(F.col("extra"))
    failing_batch = replace(
        both_months,
        trips=both_months.trips.repartition(2).withColumn("extra", fails_in_february),
    )
    with pytest.raises(Exception, match="stop"):
        curate(failing_batch, zones, store, months_at_once=1)
    assert store.ledger.months(STARTED) == {202402}
    assert store.without_unfinished(both_months.months) == [202401]
    january_mtimes = data_file_mtimes(store.clean.root)

    assert [entry.source_month for entry in resume(both_months, zones, store)] == [
        202402
    ]
    assert january_mtimes.items() <= data_file_mtimes(store.clean.root).items()
    assert_same_trips(store.clean.read(), clean_trips(both_months.trips, zones))
    assert resume(both_months, zones, store) == []


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, zones, store):
    skewed_trips = [
        make_trip(PULocationID=origin, DOLocationID=destination)
        for origin in range(120)
        for destination in range(120)
    ]
    table = replace(store.clean, task_bytes=64 * 1024)
    assert write_clean(
        delivery(spark, [*skewed_trips, make_trip("2024-01-09 10:00:00")]), zones, table
    ) == {202401: 14_401}
    file_partitions = list_partitions(table.root)
    assert file_partitions.count("source_month=202401/pickup_date=2024-01-03") > 1
    assert file_partitions.count("source_month=202401/pickup_date=2024-01-09") == 1


def test_date_partition_merged_from_multiple_tasks_is_sorted_by_pickup_time(
    spark, zones, store
):
    trips = [make_trip(f"2024-01-03 12:{minute:02d}:00") for minute in range(60)]
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert write_clean(delivery(spark, trips), zones, store.clean) == {202401: 60}
    (path,) = data_file_mtimes(store.clean.root)
    assert [
        pickup.minute for pickup in pq.ParquetFile(path).read()[PICKUP].to_pylist()
    ] == list(range(60))


def test_read_days_includes_late_arriving_rows_and_prunes_other_partitions(
    both_months, zones, store
):
    write_clean(both_months, zones, store.clean)
    for path in data_file_mtimes(store.clean.root):
        if "2024-01-03" not in path:
            # Deliberately corrupt the file so that any attempt to read it fails.
            Path(path).write_bytes(b"not parquet")
    assert collect_sorted_values(
        read_days(store.clean, date(2024, 1, 1), date(2024, 1, 3)), "source_month"
    ) == [202401, 202402]


def test_verify_detects_rows_appended_without_ledger_entry(both_months, zones, store):
    curate(both_months, zones, store)
    february_df = clean_trips(both_months.only([202402]).trips, zones)
    store.clean.append(february_df.withColumn("pickup_date", F.lit(date(2024, 2, 1))))
    findings = collect_sorted_values(
        verify(store), "source_month", "repeated_trips", "misplaced_rows", "is_sound"
    )
    assert findings == [(202401, 0, 0, True), (202402, 2, 1, False)]


@pytest.mark.parametrize("quarantine", ["", "out/clean", "out/clean/rejected", "out"])
def test_rejects_empty_or_overlapping_output_paths(spark, quarantine):
    with pytest.raises(ValueError, match="folder"):
        CuratedStore(spark, "out/clean", quarantine, "ledger")
