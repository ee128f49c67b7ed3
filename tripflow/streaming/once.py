"""Streaming jobs that emit each key once, regardless of how late its rows arrive.

Every key must be retained indefinitely, which is too much data for executor state stores. Keys are
therefore stored in Parquet, and each micro-batch shuffles only the stored keys that may match its own.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripflow.functions.times import day_of, month_of
from tripflow.operators.cleaning import filter_valid_trips
from tripflow.operators.survivors import keep_first
from tripflow.quality.charges import REVERSAL_KEY, postings
from tripflow.schema import (
    CLEAN_SCHEMA,
    DROPOFF,
    FILE_SCHEMA,
    MONTH,
    PICKUP,
    ROUTE,
    VENDOR,
)
from tripflow.scratch import cached
from tripflow.streaming.batch_log import BatchLog
from tripflow.streaming.live_tables import PICKUP_MONTH
from tripflow.streaming.running import foreach_stateless_batch


class UniqueTrips:
    """Deduplicate valid trips by pickup second and route, across all batches and monthly files."""

    _KEY = (PICKUP, *ROUTE)
    _VALUES = (MONTH, VENDOR, DROPOFF, "total_amount")

    def __init__(self, spark: SparkSession, root: str):
        schema = {name: CLEAN_SCHEMA[name] for name in (*self._KEY, *self._VALUES)}
        self.passed = BatchLog(spark, root, schema, self._KEY)

    def follow(self, raw: DataFrame) -> DataStreamWriter:
        """Return a writer that appends the first row per new key. The output also serves as deduplication state."""
        valid_df = filter_valid_trips(raw).select(
            *self.passed.columns, month_of(day_of(PICKUP)).alias(PICKUP_MONTH)
        )
        return foreach_stateless_batch(valid_df, self._on_batch)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Previously seen keys sort before new rows, so one shuffle deduplicates within and across batches.
        seen_df = self.passed.before(batch_id, batch_df).select(
            *self._KEY, F.lit(False).alias("is_new")
        )
        candidates_df = batch_df.withColumn("is_new", F.lit(True)).unionByName(
            seen_df, allowMissingColumns=True
        )
        deduplicated_df = keep_first(
            candidates_df, self._KEY, ["is_new", *self._VALUES]
        )
        self.passed.write(deduplicated_df.where("is_new"), batch_id)

    def read(self) -> DataFrame:
        """Return the deduplicated trips written so far."""
        return self.passed.read()


class ReversalPairs:
    """Match charges with their reversals by trip and amount, regardless of arrival order."""

    def __init__(self, spark: SparkSession, root: str):
        key_schema = {
            name: FILE_SCHEMA[name] for name in (VENDOR, PICKUP, DROPOFF, *ROUTE)
        } | {"amount": "double"}
        posting_schema = {**key_schema, "is_reversal": "boolean"}
        self.seen = BatchLog(
            spark,
            f"{root}/postings",
            posting_schema,
            REVERSAL_KEY,
            remembered=["is_reversal"],
        )
        self.pairs = BatchLog(spark, f"{root}/pairs", key_schema)

    def follow(self, raw: DataFrame) -> DataStreamWriter:
        """Return a writer that appends each pair in the micro-batch that completes it."""
        return foreach_stateless_batch(
            postings(raw).drop(MONTH).dropna(), self._on_batch
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.distinct().withColumn(
            PICKUP_MONTH, month_of(day_of(F.timestamp_micros(PICKUP)))
        )
        with cached(new_df):
            seen_df = self.seen.before(batch_id, new_df)
            postings_df = new_df.withColumn("is_new", F.lit(True)).unionByName(
                seen_df.withColumn("is_new", F.lit(False))
            )
            self.pairs.write(self._newly_complete(postings_df), batch_id)
            self.seen.write(new_df, batch_id)

    @staticmethod
    def _newly_complete(postings_df: DataFrame) -> DataFrame:
        """Return the keys whose charge and reversal pair was first completed by this batch."""
        key_cols = [*REVERSAL_KEY, PICKUP_MONTH]
        reversals_df = (
            postings_df.where("is_reversal")
            .groupBy(*key_cols)
            .agg(F.every("is_new").alias("is_first_reversal"))
        )
        return (
            postings_df.where("NOT is_reversal")
            .join(reversals_df, key_cols)
            .groupBy(*key_cols, "is_first_reversal")
            .agg(F.every("is_new").alias("is_first_charge"))
            .where("is_first_reversal OR is_first_charge")
        )

    def read(self) -> DataFrame:
        """Return the pairs matched so far."""
        return self.pairs.read()
