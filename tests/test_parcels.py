"""Shuffling rows as compressed columnar batches preserves the data and reduces shuffle size."""

from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows, collect_sorted_values
from tests.samples import NAN, make_raw_df, make_trip
from tripflow.operators.cleaning import clean_trips
from tripflow.operators.parcels import rebalance_in_batches
from tripflow.plans.compaction import compact_by_day, describe_day_partitions
from tripflow.schema import DAY, MONTH, ORIGIN


def test_rebalance_preserves_rows_and_colocates_keys(spark):
    edge_cases = [
        {ORIGIN: None},
        {ORIGIN: None, "tip_amount": NAN},
        {"store_and_fwd_flag": None},
        {"store_and_fwd_flag": "Ｙ"},
    ]
    raw_df = make_raw_df(
        spark, [make_trip(**overrides) for overrides in edge_cases * 3]
    ).repartition(4)
    rebalanced_df = rebalance_in_batches(raw_df, ORIGIN)
    assert_same_rows(collect_rows(rebalanced_df), collect_rows(raw_df))
    assert rebalanced_df.select(ORIGIN, F.spark_partition_id()).distinct().count() == 2


def test_compaction_shuffle_size_approximates_size_on_disk(
    spark, zones, store, tmp_path
):
    trips_df = spark.range(100_000, numPartitions=4).crossJoin(
        clean_trips(make_raw_df(spark, [make_trip()]), zones)
    )
    trips_df.withColumn("tip_amount", F.col("id") % 1000 / 4).drop("id").repartition(
        4
    ).write.partitionBy(MONTH, DAY).parquet(store.clean.root)

    def compact_and_count_files(target_bytes: int) -> int:
        compacted = compact_by_day(store.clean, str(tmp_path / "by_day"), target_bytes)
        return collect_sorted_values(describe_day_partitions(compacted), "file_count")[
            0
        ]

    assert compact_and_count_files(500_000) == 1
    assert compact_and_count_files(20_000) > 1
