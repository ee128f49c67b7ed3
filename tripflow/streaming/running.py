"""Start streaming queries. A checkpoint folder must be on shared storage and never be reused by another job."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripflow.session import adaptive_settings, is_local, overridden

# Keep state off-heap in RocksDB and upload only the changelog after each batch.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def foreach_stateless_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Pass each micro-batch of a stateless stream to ``handler``, using the session's adaptive execution settings.

    Otherwise every batch, regardless of size, would use the shuffle partition count fixed in the checkpoint.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with overridden(
            batch_df.sparkSession, adaptive_settings(stream_df.sparkSession)
        ):
            handler(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(process_batch)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str
) -> StreamingQuery:
    settings = dict(_STATE_SETTINGS)
    if is_local(spark):
        # Each partition opens a state store, and local mode gains nothing from more partitions than cores.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with overridden(spark, settings):
        return writer.option("checkpointLocation", checkpoint_path).start()


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str
) -> None:
    """Process all input that has arrived since the last checkpoint, then stop."""
    _start_query(
        spark, writer.trigger(availableNow=True), checkpoint_path
    ).awaitTermination()


def start_with_interval(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    every: str = "1 minute",
) -> StreamingQuery:
    """Start the stream with a processing-time trigger and return the running query."""
    return _start_query(spark, writer.trigger(processingTime=every), checkpoint_path)
