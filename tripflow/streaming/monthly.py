"""Streaming jobs that process complete months, even when a month's files span micro-batches.

A micro-batch only identifies the months with new files. Those months are read in full from the raw folder and
their output is overwritten, so late part files are included and replays are idempotent. A month with a corrupt
file or schema drift is skipped and keeps its existing output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tripflow.operators.cleaning import clean_trips
from tripflow.operators.joins import with_pickup_borough
from tripflow.plans.curate import curate
from tripflow.plans.daily_summary import DailySummary
from tripflow.rules import DEFAULT_RULES, Rules
from tripflow.schema import ORIGIN
from tripflow.sinks.store import CuratedStore
from tripflow.sources.archive import read_sound
from tripflow.sources.trip_files import RawTripBatch, stream_source_months


def _foreach_new_months(
    spark: SparkSession,
    raw_root: str,
    files_per_batch: int | None,
    handler: Callable[[RawTripBatch], object],
) -> DataStreamWriter:
    def process_batch(months_df: DataFrame, _: int) -> None:
        handler(
            read_sound(
                spark, raw_root, [month for (month,) in months_df.distinct().collect()]
            )
        )

    return stream_source_months(
        spark, raw_root, files_per_batch
    ).writeStream.foreachBatch(process_batch)


def curate_files(
    raw_root: str,
    zones: DataFrame,
    store: CuratedStore,
    rules: Rules = DEFAULT_RULES,
    files_per_batch: int | None = None,
) -> DataStreamWriter:
    """Return a writer that curates each month into the store as its files arrive."""
    return _foreach_new_months(
        store.spark,
        raw_root,
        files_per_batch,
        lambda batch: curate(batch, zones, store, rules),
    )


class DailyTotals:
    """Trip, passenger and revenue totals for clean trips per pickup day and borough, including late arrivals."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.summary = DailySummary(spark, root, {"Borough": "string"})

    def follow(
        self, raw_root: str, zones: DataFrame, files_per_batch: int | None = None
    ) -> DataStreamWriter:
        """Return a writer that refreshes the totals as each month's files arrive."""

        def refresh_totals(batch: RawTripBatch) -> None:
            trips_df = clean_trips(batch.trips, columns=(*DailySummary.NEEDS, ORIGIN))
            self.summary.refresh(with_pickup_borough(trips_df, zones), batch.months)

        return _foreach_new_months(
            self.spark, raw_root, files_per_batch, refresh_totals
        )

    def read(self) -> DataFrame:
        """Return the totals as of the latest batch."""
        return self.summary.read()
