"""Streaming micro-batches use the session's shuffle partition settings."""

from tests.samples import write_raw_file, make_trip
from tripflow.session import tune_for_trip_input
from tripflow.sources.trip_files import stream_raw_trips
from tripflow.streaming.once import UniqueTrips
from tripflow.streaming.running import run_available_now


def test_micro_batch_shuffle_partitions_scale_with_input_size(spark, tmp_path):
    session, partition_counts = spark.newSession(), []
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")
    deduplicator = UniqueTrips(session, str(tmp_path / "unique"))
    deduplicator.passed.write = lambda df, _: partition_counts.append(
        df.rdd.getNumPartitions()
    )
    target_partitions = 4 * spark.sparkContext.defaultParallelism + 32
    for month, input_bytes in ((202401, 0), (202402, target_partitions * 2**23)):
        write_raw_file(
            tmp_path / "raw",
            month,
            [
                make_trip(PULocationID=location_id)
                for location_id in range(20 * target_partitions)
            ],
        )
        tune_for_trip_input(session, input_bytes)
        run_available_now(
            session,
            deduplicator.follow(stream_raw_trips(session, str(tmp_path / "raw"))),
            str(tmp_path / "progress"),
        )
    assert partition_counts[0] < target_partitions / 2 < partition_counts[1]
