"""Session configuration, month ranges, and checkpointing of intermediate results."""

from pathlib import Path

import pytest

from tripflow.months import month_range
from tripflow.scratch import materialize, scratch_scope
from tripflow.session import (
    run_concurrently,
    tune_shuffle_partitions,
    tune_for_trip_input,
    overridden,
)

INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_materialize_uses_checkpoint_dir_and_scope_removes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        assert materialize(spark.range(5)).count() == 5
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before and existing_df.count() == 3


def test_shuffle_partitions_scale_with_input_and_never_decrease(spark):
    session = spark.newSession()
    tune_shuffle_partitions(session, 10**6)
    assert session.conf.get(INITIAL_PARTITIONS_KEY, None) is None
    tune_shuffle_partitions(session, 2**40)
    tune_shuffle_partitions(session, 2**32)
    assert session.conf.get(INITIAL_PARTITIONS_KEY) == "16384"


@pytest.mark.parametrize(("split", "expected"), [("1g", 2**24), ("1m", 2**20)])
def test_input_tuning_caps_partition_size_and_keeps_stricter_settings(
    spark, split, expected
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split)
    tune_for_trip_input(session, 2**33)
    tune_for_trip_input(session, 2**30)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == str(expected)
    assert session.conf.get(INITIAL_PARTITIONS_KEY) == "1024"
    assert (
        session.conf.get("spark.sql.adaptive.coalescePartitions.minPartitionNum")
        == "1024"
    )


def test_config_override_is_reverted_on_error(spark):
    with pytest.raises(ZeroDivisionError), overridden(
        spark, {"spark.sql.shuffle.partitions": "3", INITIAL_PARTITIONS_KEY: "5"}
    ):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get(INITIAL_PARTITIONS_KEY, None),
    ) == ("8", None)


def test_month_range_crosses_years():
    assert month_range(202311, 202402) == (202311, 202312, 202401, 202402)


@pytest.mark.parametrize(("first", "last"), [(202402, 202401), (202401, 202413)])
def test_month_range_rejects_invalid_bounds(first, last):
    with pytest.raises(ValueError, match="month"):
        month_range(first, last)
