"""Physical plans have the properties needed to scale to large inputs."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame

from tests.comparing import assert_same_trips
from tests.samples import ZONES, write_raw_file, make_trip
from tripflow.operators.cleaning import quarantined_trips
from tripflow.operators.enrichment import enrich
from tripflow.plans.curate import write_clean
from tripflow.quality.accounting import duplicate_groups
from tripflow.quality.charges import match_reversals
from tripflow.schema import ROUTE, ZONE_SCHEMA, to_ddl
from tripflow.scratch import materialize
from tripflow.session import overridden
from tripflow.sinks.partitioned import PartitionedTable
from tripflow.sources import queries as sources
from tripflow.sources.dataset import Dataset
from tripflow.sources.trip_files import RawTripBatch, read_landed_files


@pytest.fixture
def data(spark, small_dir) -> Dataset:
    return Dataset(spark, small_dir)


@pytest.fixture
def plan_of(spark, capsys):
    def get_physical_plan(df: DataFrame) -> str:
        with overridden(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_enrichment_uses_no_shuffles_or_python_udfs(data, plan_of):
    plan = plan_of(enrich(data.raw_trips, data.zones))
    assert (count_shuffles(plan), plan.count("BroadcastHashJoin")) == (0, 2)
    assert not re.search("Python|Pandas|Arrow", plan)


def test_deduplication_shuffles_once_and_drops_duplicates_map_side(data, plan_of):
    plan = plan_of(data.clean_trips())
    assert count_shuffles(plan) == 1
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial", plan)


def test_write_clean_sorts_before_lookup_joins(data, store, plan_of):
    with patch.object(
        PartitionedTable, "_save", autospec=True, side_effect=PartitionedTable._save
    ) as mock_save:
        write_clean(
            RawTripBatch.of(data.raw_trips).only([202401, 202402]),
            data.zones,
            store.clean,
        )
    # Spark's writer requires this ordering and adds a sort only if the plan does not already satisfy it.
    plan = plan_of(
        mock_save.call_args.args[1].sortWithinPartitions(*store.clean.partition_by)
    )
    operators_top_down = re.findall(r"\b(BroadcastHashJoin|Sort|Exchange) ", plan)
    assert operators_top_down[:4] == [
        "BroadcastHashJoin",
        "BroadcastHashJoin",
        "Sort",
        "Exchange",
    ]


def test_validation_filters_are_pushed_down_to_parquet(data, plan_of):
    assert "GreaterThan(fare_amount,0.0)" in plan_of(data.clean_trips())
    assert "LessThanOrEqual(fare_amount,0.0)" in plan_of(
        quarantined_trips(data.raw_trips, data.zones)
    )


def test_key_only_projection_prunes_columns_and_skips_sorts_and_joins(data, plan_of):
    plan = plan_of(data.clean_trips(*ROUTE))
    assert not re.search("Sort|Join|tip_amount", plan)


def test_small_lookup_is_broadcast_without_size_estimate(spark, data, plan_of):
    assert (
        count_shuffles(
            plan_of(
                enrich(
                    data.raw_trips, spark.createDataFrame(ZONES, to_ddl(ZONE_SCHEMA))
                )
            )
        )
        == 0
    )


def test_lookup_above_broadcast_threshold_falls_back_to_shuffle_join(
    spark, data, plan_of, monkeypatch
):
    expected_df = materialize(data.clean_trips())
    monkeypatch.setattr("tripflow.operators.joins.MAX_BROADCAST_BYTES", 100)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in plan_of(data.clean_trips())
        assert_same_trips(data.clean_trips(), expected_df)


def test_selecting_one_month_skips_other_files(spark, tmp_path):
    write_raw_file(tmp_path, 202401, [make_trip()])
    # This file is deliberately corrupt, so any attempt to read it would fail.
    write_raw_file(tmp_path, 202402, b"not parquet")
    assert (
        read_landed_files(spark, str(tmp_path), [202401, 202402])
        .only([202401])
        .trips.count()
        == 1
    )


@pytest.mark.parametrize(
    ("check", "exchanges"), [(duplicate_groups, 3), (match_reversals, 3)]
)
def test_semi_join_filters_candidates_before_first_shuffle(
    data, plan_of, check, exchanges
):
    plan = plan_of(check(data.raw_trips))
    assert (
        count_shuffles(plan) == exchanges
        and "LeftSemi" in re.split(r"\bExchange ", plan)[-1]
    )


@pytest.mark.parametrize("query", [sources.available_months, sources.pending_files])
def test_manifest_queries_scan_single_column(spark, small_dir, plan_of, query):
    assert re.search(r"ReadSchema: struct<\w+:\w+>", plan_of(query(spark, small_dir)))
