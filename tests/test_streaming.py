"""Streaming jobs match batch results regardless of micro-batch boundaries and restarts."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tests.comparing import (
    assert_same_rows,
    assert_same_trips,
    collect_rows,
    collect_sorted_values,
)
from tests.samples import (
    make_edge_case_trips,
    write_raw_file,
    to_parquet_bytes,
    make_raw_df,
    make_trip,
)
from tripflow.functions.numbers import finite_sum
from tripflow.operators.cleaning import (
    clean_trips,
    quarantined_trips,
    filter_valid_trips,
)
from tripflow.operators.joins import with_pickup_borough
from tripflow.schema import DROPOFF, ORIGIN, PICKUP, ROUTE, VENDOR
from tripflow.sinks.ledger import FINISHED, LedgerEntry
from tripflow.sources.trip_files import stream_raw_trips
from tripflow.streaming.batch_log import BatchLog
from tripflow.streaming.live_tables import RejectRates, ZoneDemand
from tripflow.streaming.monthly import DailyTotals, curate_files
from tripflow.streaming.once import ReversalPairs, UniqueTrips
from tripflow.streaming.running import run_available_now, start_with_interval
from tripflow.streaming.spells import BusySpells

TRIPS = make_edge_case_trips(seed=6, months=(202405, 202406), count=600)


@pytest.fixture
def replay(spark, tmp_path, monkeypatch):
    """Return a runner that writes monthly files newest first and restarts the job after each.

    The last micro-batch fails once after all its writes but before its commit, so Spark replays it.
    """
    original_foreach_batch = DataStreamWriter.foreachBatch
    pending_failures = []

    def foreach_batch_with_failures(
        writer: DataStreamWriter, on_batch: Callable
    ) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            on_batch(batch_df, batch_id)
            if pending_failures:
                raise pending_failures.pop()

        return original_foreach_batch(writer, process_batch)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_failures)

    def run(
        job: Callable[[DataFrame], DataStreamWriter], rows: list[dict] = TRIPS
    ) -> None:
        def restart() -> None:
            run_available_now(
                spark,
                job(stream_raw_trips(spark, str(tmp_path / "raw"))),
                str(tmp_path / "progress"),
            )

        months = sorted({row["source_month"] for row in rows}, reverse=True)
        for month in months:
            write_raw_file(
                tmp_path / "raw",
                month,
                [row for row in rows if row["source_month"] == month],
            )
            if month == months[-1]:
                pending_failures.append(RuntimeError("stopped before the commit"))
                with pytest.raises(
                    StreamingQueryException, match="stopped before the commit"
                ):
                    restart()
            restart()

    return run


@pytest.fixture(scope="module")
def raw(spark) -> DataFrame:
    return make_raw_df(spark, TRIPS)


@pytest.fixture(scope="module")
def pickups(raw) -> list[tuple]:
    return collect_sorted_values(
        filter_valid_trips(raw).dropna(subset=[ORIGIN]),
        ORIGIN,
        PICKUP,
        "passenger_count",
    )


def test_curation(replay, raw, zones, store, tmp_path):
    replay(lambda _: curate_files(str(tmp_path / "raw"), zones, store))
    assert_same_trips(store.clean.read(), clean_trips(raw, zones))
    assert_same_trips(store.quarantine.read(), quarantined_trips(raw, zones))


def test_running_stream_ignores_unexpected_files(spark, zones, store, tmp_path):
    january_path = write_raw_file(tmp_path / "raw", 202401, [make_trip()])
    for unexpected_name in (
        january_path.name.replace("2024-01", "2024-02"),
        f"{january_path.name}.part",
    ):
        Path(january_path.parent, unexpected_name).write_bytes(
            to_parquet_bytes([make_trip(PULocationID=1)])
        )
    job = curate_files(str(tmp_path / "raw"), zones, store)
    query = start_with_interval(
        spark, job, str(tmp_path / "progress"), every="1 second"
    )
    query.processAllAvailable()
    query.stop()
    assert collect_sorted_values(store.clean.read(), "source_month", ORIGIN) == [
        (202401, 4)
    ]


def test_daily_totals(spark, replay, raw, zones, tmp_path):
    totals = DailyTotals(spark, str(tmp_path / "totals"))
    replay(lambda _: totals.follow(str(tmp_path / "raw"), zones))
    aggregations = (
        F.count("*"),
        F.sum("passenger_count"),
        finite_sum("total_amount"),
        F.count_distinct("source_month"),
    )
    expected_df = (
        with_pickup_borough(clean_trips(raw, zones), zones)
        .groupBy("pickup_date", "Borough")
        .agg(*aggregations)
    )
    assert_same_rows(collect_rows(totals.read()), collect_rows(expected_df))


@pytest.mark.parametrize(
    ("waves", "files_per_batch"),
    [(["abc"], 1), (["ab", "c"], None)],
    ids=["one-by-one", "late"],
)
def test_month_split_across_micro_batches_is_complete(
    spark, zones, store, tmp_path, waves, files_per_batch
):
    parts = {
        "a": [make_trip(), make_trip(DOLocationID=1)],
        "b": [make_trip(total_amount=14.0), make_trip(fare_amount=0.0)],
        "c": [make_trip(DOLocationID=8)],
    }
    raw_root = tmp_path / "raw"
    totals = DailyTotals(spark, str(tmp_path / "totals"))
    for new_parts in waves:
        for part in new_parts:
            write_raw_file(raw_root, 202401, parts[part], part)
        curation_job = curate_files(
            str(raw_root), zones, store, files_per_batch=files_per_batch
        )
        run_available_now(spark, curation_job, str(tmp_path / "curated"))
        run_available_now(
            spark,
            totals.follow(str(raw_root), zones, files_per_batch),
            str(tmp_path / "summed"),
        )
    assert collect_sorted_values(
        store.clean.read(), "DOLocationID", "total_amount"
    ) == [(1, 15.0), (7, 14.0), (8, 15.0)]
    assert store.ledger.latest() == {202401: LedgerEntry(202401, FINISHED, 5, 3, 1)}
    assert collect_sorted_values(totals.read(), "trips", "revenue") == [(3, 44.0)]


def test_batch_log_prunes_history_by_batch_keys(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), {"id": "bigint"}, key=["id"])
    for batch_id in range(20):
        new_df = spark.range(1000 * batch_id, 1000 * batch_id + 1000, 1, 1)
        late_df = spark.range(7, 1000 * batch_id, 1000, 1)
        log.write(new_df.selectExpr("id", "202401 AS pickup_month"), batch_id)
        if batch_id in (3, 4, 15, 16, 19):
            # The batch has been written already, so this is also what a replay of it would see.
            history_df = log.before(
                batch_id,
                new_df.union(late_df).selectExpr("id", "202401 AS pickup_month"),
            )
            matched_ids = collect_sorted_values(history_df, "id")
            assert (
                set(range(7, 1000 * batch_id, 1000)) <= set(matched_ids)
                and len(matched_ids) <= batch_id + 3
                and max(matched_ids) < 1000 * batch_id
            )
            assert len({Path(file).parent for file in history_df.inputFiles()}) <= 6
    assert log.read().count() == 20_000


def test_deduplicator_emits_each_trip_exactly_once(spark, replay, raw, tmp_path):
    deduplicator = UniqueTrips(spark, str(tmp_path / "unique"))
    replay(deduplicator.follow)
    emitted_rows = collect_rows(deduplicator.read())
    valid_rows = collect_rows(
        filter_valid_trips(raw).select(deduplicator.read().columns)
    )
    assert Counter(row[:3] for row in emitted_rows) == Counter(
        {row[:3] for row in valid_rows}
    )
    assert set(map(repr, emitted_rows)) <= set(map(repr, valid_rows))


def test_reversals_are_matched_once_regardless_of_arrival_order(
    spark, replay, tmp_path
):
    def make_charges(origin: int, *totals: tuple[int, float]) -> Iterable[dict]:
        return (
            make_trip(PULocationID=origin, source_month=month, total_amount=total)
            for month, total in totals
        )

    rows = [
        *make_charges(1, (202402, 15.0), (202401, -15.0)),
        *make_charges(2, (202402, -15.0), (202401, 15.0), (202401, 15.0)),
        *make_charges(
            3, (202402, 15.0), (202402, -15.0), (202401, 15.0), (202401, -15.0)
        ),
        *make_charges(4, (202402, 15.0), (202401, -7.5)),
        *make_charges(None, (202402, 15.0), (202401, -15.0)),
    ]
    pairs = ReversalPairs(spark, str(tmp_path / "pairs"))
    replay(pairs.follow, rows)
    assert pairs.read().columns == [VENDOR, PICKUP, DROPOFF, *ROUTE, "amount"]
    assert collect_sorted_values(pairs.read(), ORIGIN, "amount") == [
        (1, 15.0),
        (2, 15.0),
        (3, 15.0),
    ]


def test_zone_demand(spark, replay, pickups, zones, tmp_path):
    demand = ZoneDemand(spark, str(tmp_path / "demand"))
    replay(lambda stream_df: demand.follow(stream_df, zones))
    passengers_by_window = defaultdict(list)
    for origin, pickup_time, passengers in pickups:
        bucket_start = pickup_time.replace(
            minute=pickup_time.minute // 15 * 15, second=0
        )
        for offset in range(4):
            passengers_by_window[
                bucket_start - timedelta(minutes=15 * offset), origin
            ].append(passengers)
    expected = [
        (*window, len(counts), sum(counts))
        for window, counts in passengers_by_window.items()
    ]
    assert_same_rows(collect_rows(demand.read().drop("Pickup_Zone")), expected)


def test_late_file_can_clear_reject_rate_alert(spark, replay, tmp_path):
    initial_trips = [
        make_trip(source_month=202402, fare_amount=0.0),
        make_trip(None, source_month=202402, VendorID=None),
    ]
    late_trips = [
        *[make_trip()] * 8,
        make_trip(passenger_count=None),
        make_trip(None, VendorID=None, total_amount=-1.0),
    ]
    rates = RejectRates(spark, str(tmp_path / "rates"))
    replay(rates.follow, initial_trips + late_trips)
    actual = collect_sorted_values(
        rates.read(),
        VENDOR,
        "row_count",
        "null_measure_rows",
        "reject_rate",
        "is_alert",
    )
    assert actual == [(None, 2, 0, 0.5, True), (1, 10, 1, 0.1, False)]


def test_pickup_sessions(spark, replay, pickups, tmp_path):
    sessions = BusySpells(spark, str(tmp_path / "spells"))
    replay(sessions.follow)
    expected = []
    for origin, pickup_time, passengers in pickups:
        if (
            not expected
            or expected[-1][0] != origin
            or pickup_time - expected[-1][2] > timedelta(seconds=600)
        ):
            expected.append((origin, pickup_time, pickup_time, 0, 0))
        _, session_start, _, pickup_count, total_passengers = expected[-1]
        expected[-1] = (
            origin,
            session_start,
            pickup_time,
            pickup_count + 1,
            total_passengers + passengers,
        )
    assert_same_rows(collect_rows(sessions.read()), expected)


def test_late_pickup_merges_sessions_across_month_boundary(spark, replay, tmp_path):
    initial_trips = [
        make_trip(pickup_time, source_month=202402)
        for pickup_time in ("2024-01-31 23:50:00", "2024-02-01 00:10:00")
    ]
    sessions = BusySpells(spark, str(tmp_path / "spells"))
    replay(
        sessions.follow,
        [
            *initial_trips,
            make_trip("2024-02-01 00:00:00"),
            make_trip("2024-02-01 00:20:01"),
        ],
    )
    assert collect_sorted_values(sessions.read(), "pickups") == [1, 3]
