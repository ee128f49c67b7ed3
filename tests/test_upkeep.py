"""Table maintenance jobs are idempotent and leave tables consistent."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparing import (
    assert_same_rows,
    assert_same_trips,
    collect_rows,
    collect_sorted_values,
)
from tests.samples import (
    NAN,
    ZONE_FILES,
    data_file_mtimes,
    delivery,
    make_raw_df,
    make_trip,
)
from tripflow.operators.cleaning import clean_trips
from tripflow.plans import merge, month_folders
from tripflow.plans.compaction import compact_by_day, describe_day_partitions
from tripflow.plans.curate import curate, write_clean
from tripflow.plans.daily_summary import DailySummary
from tripflow.plans.gate import validate_and_publish
from tripflow.plans.load_history import LoadHistory
from tripflow.plans.release import release
from tripflow.plans.retention import archive_before, retention_report
from tripflow.plans.star_schema import publish_star_schema
from tripflow.plans.verification import verify
from tripflow.plans.versions import VersionedStore
from tripflow.plans.zone_versions import restate_names, zone_versions
from tripflow.session import literal_table
from tripflow.sinks.partitioned import trip_table
from tripflow.sinks.store import CuratedStore


def at(hour: int, **overrides) -> dict:
    return make_trip(f"2024-01-03 {hour:02d}:00:00", **overrides)


def test_merge_inserts_updates_and_deletes(spark, zones, tmp_path):
    target = merge.merge_target(spark, str(tmp_path))
    edge_values = {"PULocationID": None, "tip_amount": NAN}
    merge.seed_target(
        target,
        delivery(
            spark, [at(1, **edge_values), at(2), at(3), at(4, source_month=202402)]
        ),
        zones,
    )
    seeded_at = collect_sorted_values(target.read(), "ingestion_timestamp")[0]
    batch = delivery(spark, [at(1, **edge_values), at(2, tip_amount=None), at(5)])

    merge.merge_delivery(target, batch, zones)
    merged = collect_sorted_values(
        target.read(), "tpep_pickup_datetime", "last_action", "ingestion_timestamp"
    )
    assert [
        (pickup.hour, action, ingested_at == seeded_at)
        for pickup, action, ingested_at in merged
    ] == [
        (1, "unchanged", True),
        (2, "updated", False),
        (4, "unchanged", True),
        (5, "inserted", False),
    ]
    rows_before = collect_rows(target.read().drop("last_action"))
    merge.merge_delivery(target, batch, zones)
    assert_same_rows(collect_rows(target.read().drop("last_action")), rows_before)


def make_failing_delivery(batch):
    """Return a copy of the batch with a column that raises an error when evaluated."""
    failing_column = F.when(F.col("extra") >= 0, F.raise_error("stop")).otherwise(
        F.col("extra")
    )
    return replace(
        batch, trips=batch.trips.repartition(2).withColumn("extra", failing_column)
    )


def test_merge_write_failure_leaves_target_unchanged(spark, zones, tmp_path):
    target = merge.merge_target(spark, str(tmp_path))
    batch = delivery(spark, [at(1)])
    merge.seed_target(target, batch, zones)
    rows_before = collect_rows(target.read())
    with pytest.raises(Exception, match="stop"):
        merge.merge_delivery(target, make_failing_delivery(batch), zones)
    merge.merge_delivery(target, batch, zones)
    assert collect_rows(target.read()) == rows_before


def test_archiving_expired_partitions_is_idempotent(spark, zones, store, tmp_path):
    expired = make_trip("2024-01-02 23:59:59")
    undated = make_trip(None, total_amount=-4.0)
    batch = delivery(spark, [expired, at(0), undated])
    archive = CuratedStore.under(spark, str(tmp_path / "archive"))
    for _ in range(2):
        curate(batch, zones, store)
        retained_mtimes = data_file_mtimes(
            f"{store.clean.folder(202401)}/pickup_date=2024-01-03"
        )
        archive_before(store, archive, date(2024, 1, 3))
        assert data_file_mtimes(store.clean.root) == retained_mtimes
        assert collect_sorted_values(verify(store), "clean_rows", "is_sound") == [
            (1, True)
        ]
        assert sorted(collect_rows(retention_report(store, archive))) == [
            (202401, "clean", 1, 1, 15.0, 15.0, date(2024, 1, 3)),
            (202401, "quarantine", 1, 0, 4.0, None, None),
        ]
    mtimes_before = data_file_mtimes(tmp_path)
    archive_before(store, archive, date(2024, 1, 3))
    assert data_file_mtimes(tmp_path) == mtimes_before


def test_rollback_restores_rows_and_failed_write_adds_no_version(
    spark, zones, tmp_path
):
    versioned_store = VersionedStore(spark, str(tmp_path))
    versioned_store.publish(delivery(spark, [at(1), at(2, fare_amount=0.0)]), zones)
    updated_batch = delivery(
        spark, [at(3), at(4, source_month=202402), at(5, source_month=202403)]
    )
    with pytest.raises(Exception, match="stop"):
        versioned_store.publish(make_failing_delivery(updated_batch), zones)
    assert [
        versioned_store.publish(updated_batch, zones),
        versioned_store.roll_back([202401, 202402], 1),
    ] == [2, 3]

    v1_rows, v2_rows, v3_rows = (
        sorted(collect_rows(versioned_store.read("clean", version)))
        for version in versioned_store.versions()
    )
    assert v3_rows == [*v1_rows, v2_rows[2]]
    assert [
        versioned_store.read("quarantine", version).count() for version in (1, 2, 3)
    ] == [1, 0, 1]
    assert collect_sorted_values(
        versioned_store.describe(3), "source_month", "raw_rows"
    ) == [(202401, 2), (202403, 1)]


def test_release_moves_one_quarantined_row_per_new_key(spark, zones, store):
    zero_passenger_trips = [at(hour, passenger_count=0) for hour in (1, 2, 2)]
    curate(
        delivery(
            spark,
            [at(1), *zero_passenger_trips, at(3, passenger_count=0, fare_amount=0.0)],
        ),
        zones,
        store,
    )
    mtimes_before = data_file_mtimes(store.clean.root)

    assert [
        pickup.hour
        for pickup in collect_sorted_values(release(store), "tpep_pickup_datetime")
    ] == [2]
    assert collect_sorted_values(
        store.clean.read(), "passenger_count", "data_version"
    ) == [(0, "v1.1"), (1, "v1.0")]
    assert store.quarantine.read().count() == 3
    assert mtimes_before.items() <= data_file_mtimes(store.clean.root).items()
    assert collect_sorted_values(verify(store), "is_sound") == [True]
    assert release(store).isEmpty()


def test_restate_names_rewrites_only_changed_partitions(spark, zones, store):
    renamed = make_trip("2024-05-31 10:00:00")
    unchanged = make_trip("2024-05-31 11:00:00", PULocationID=56)
    write_clean(delivery(spark, [make_trip(), renamed, unchanged]), zones, store.clean)
    unaffected_mtimes = data_file_mtimes(
        f"{store.clean.root}/source_month=202401/pickup_date=2024-01-03"
    )
    versions = zone_versions(
        zones,
        literal_table(spark, ZONE_FILES, {"edition_date": "date", "content": "string"}),
    )

    assert collect_sorted_values(
        restate_names(store.clean, versions), "old_pickup_zone"
    ) == ["Old Market"]
    assert collect_sorted_values(store.clean.read(), "Pickup_Zone") == [
        "Market, Old",
        "Old Market",
        "Twin Oaks",
    ]
    assert unaffected_mtimes.items() <= data_file_mtimes(store.clean.root).items()
    assert restate_names(store.clean, versions).isEmpty()


def test_compaction_partitions_late_arriving_trips_by_pickup_date(
    spark, zones, store, tmp_path
):
    write_clean(
        delivery(spark, [make_trip(), make_trip(source_month=202402)]),
        zones,
        store.clean,
    )
    compacted = compact_by_day(store.clean, str(tmp_path / "by_day"))
    assert_same_rows(collect_rows(compacted.read()), collect_rows(store.clean.read()))
    assert collect_sorted_values(
        describe_day_partitions(compacted), "trips", "source_months", "file_count"
    ) == [(2, 2, 1)]
    with pytest.raises(ValueError, match="outside"):
        compact_by_day(store.clean, str(tmp_path))


def test_compaction_overwrites_only_its_own_output(spark, zones, store, tmp_path):
    write_clean(delivery(spark, [make_trip()]), zones, store.clean)
    target = tmp_path / "by_day"
    for _ in range(2):
        assert compact_by_day(store.clean, str(target)).read().count() == 1
    (target / "notes.txt").write_text("keep")
    with pytest.raises(ValueError, match="holds notes.txt"):
        compact_by_day(store.clean, str(target))
    assert (target / "notes.txt").read_text() == "keep"


def test_quality_gate_publishes_at_loss_threshold_and_blocks_above_it(
    spark, zones, tmp_path
):
    def make_month_rows(month: int, n_invalid: int) -> list[dict]:
        return [
            at(hour, source_month=month, passenger_count=int(hour >= n_invalid))
            for hour in range(20)
        ]

    published, held = (
        trip_table(spark, str(tmp_path / name)) for name in ("published", "held")
    )
    raw = make_raw_df(spark, make_month_rows(202401, 3) + make_month_rows(202402, 4))
    report = validate_and_publish(raw, zones, published, held, max_loss=0.15)
    assert collect_sorted_values(report, "source_month", "published_rows") == [
        (202401, 17),
        (202402, 0),
    ]
    assert (published.parts(), held.parts(), held.read().count()) == (
        [202401],
        [202402],
        16,
    )

    validate_and_publish(
        make_raw_df(spark, make_month_rows(202402, 0)),
        zones,
        published,
        held,
        max_loss=0.15,
    )
    assert (published.read().count(), held.read().count()) == (37, 0)


def test_summary_refresh_preserves_other_source_months_and_drops_empty_days(
    spark, zones, tmp_path
):
    summary = DailySummary(spark, str(tmp_path), {"PULocationID": "int"})
    initial_batch = delivery(
        spark,
        [
            at(1),
            make_trip("2023-12-31 09:00:00"),
            at(2, source_month=202402, total_amount=7.0),
        ],
    )
    summary.refresh(clean_trips(initial_batch.trips, zones), initial_batch.months)
    for _ in range(2):
        summary.refresh(
            clean_trips(make_raw_df(spark, [at(3), at(4)]), zones), [202401]
        )
        assert collect_rows(summary.read()) == [(date(2024, 1, 3), 4, 3, 3, 37.0, 2)]


def test_copy_count_accumulates_across_deduplication_runs(spark, zones, tmp_path):
    history = LoadHistory(spark, str(tmp_path))
    for load_no, rows in enumerate(
        [[make_trip(), make_trip(source_month=202402)], [make_trip()]], 1
    ):
        history.append(clean_trips(make_raw_df(spark, rows), zones), load_no)
        history.deduplicate()
    assert collect_sorted_values(
        history.read(), "source_month", "load_no", "copies"
    ) == [(202401, 2, 3)]


def test_append_avoids_shuffle_and_deduplication_compacts_files(spark, zones, tmp_path):
    history = LoadHistory(spark, str(tmp_path))
    trips = clean_trips(
        make_raw_df(spark, [at(hour, PULocationID=None) for hour in range(12)]), zones
    )
    history.append(trips.repartition(3), load_no=2)
    assert len(data_file_mtimes(tmp_path)) == 3
    history.append(trips, load_no=1)
    history.deduplicate()
    assert len(data_file_mtimes(tmp_path)) == 1
    assert collect_sorted_values(history.read(), "load_no", "copies") == [(2, 2)] * 12


def test_every_fact_joins_to_exactly_one_row_per_dimension(spark, zones, tmp_path):
    raw = make_raw_df(
        spark, [at(2), at(1, PULocationID=None, payment_type=9), at(1, RatecodeID=None)]
    )
    tables = publish_star_schema(clean_trips(raw, zones), zones, str(tmp_path))
    facts = tables["fact_trip"]
    assert collect_sorted_values(
        facts, "trip_id", "route_id", "payment_key", "rate_key"
    ) == [
        (1, 1, 1, -1),
        (2, 2, -1, 1),
        (3, 1, 1, 1),
    ]
    join_keys = {
        "dim_date": "date_key",
        "dim_route": "route_id",
        "dim_payment": "payment_key",
        "dim_rate": "rate_key",
    }
    for dimension, join_key in join_keys.items():
        assert collect_sorted_values(
            facts.join(tables[dimension], join_key), "trip_id"
        ) == [1, 2, 3]


def test_store_round_trips_through_month_folder_export_and_import(
    spark, zones, store, tmp_path
):
    rows = [at(1), make_trip(None, total_amount=0.0), at(2, source_month=202402)]
    months = (202401, 202402, 202403)
    curate(delivery(spark, rows), zones, store, expected=months)
    clean_root = str(tmp_path / "clean")
    quarantine_root = str(tmp_path / "quarantine")

    assert len(month_folders.export(store, months, clean_root, quarantine_root)) == 2
    january = spark.read.parquet(f"{clean_root}/2024/01")
    assert (len(january.columns), january.columns[-1], january.count()) == (
        31,
        "pickup_date",
        1,
    )

    imported_store = CuratedStore.under(spark, str(tmp_path / "copy"))
    month_folders.import_months(clean_root, quarantine_root, months, imported_store)
    assert_same_rows(
        collect_rows(imported_store.clean.read()), collect_rows(store.clean.read())
    )
    assert_same_trips(imported_store.quarantine.read(), store.quarantine.read())
    assert collect_sorted_values(verify(imported_store), "is_sound") == [True, True]
