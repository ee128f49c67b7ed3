"""Tables maintained by streaming aggregations, independent of arrival order and batch boundaries.

Spark partially aggregates each micro-batch before the shuffle, merges it into state and emits the new totals
for the groups that changed. Storing totals rather than increments makes batch replays idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripflow.functions.features import null_as_false
from tripflow.functions.numbers import null_as_zero
from tripflow.functions.times import day_of, month_of
from tripflow.functions.validity import any_missing, any_non_positive
from tripflow.operators.cleaning import filter_valid_trips
from tripflow.operators.enrichment import decode_times
from tripflow.operators.joins import look_up_zone
from tripflow.schema import DAY, ORIGIN, PICKUP, VENDOR, Schema
from tripflow.scratch import cached
from tripflow.sinks.partitioned import PartitionedTable

PICKUP_MONTH = "pickup_month"


def create_monthly_table(
    spark: SparkSession, root: str, schema: Schema
) -> PartitionedTable:
    """Create a table partitioned by pickup month, so that a batch rewrites only the affected months."""
    return PartitionedTable(
        spark, root, {**schema, PICKUP_MONTH: "int"}, (PICKUP_MONTH,)
    )


def foreach_update_batch(
    totals_df: DataFrame, handler: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Pass each micro-batch's updated groups to ``handler``, cached so it can read them multiple times."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            handler(batch_df)

    return totals_df.writeStream.outputMode("update").foreachBatch(process_batch)


def _build_upsert_writer(
    totals_df: DataFrame, table: PartitionedTable, key_cols: Sequence[str]
) -> DataStreamWriter:
    return foreach_update_batch(
        totals_df, lambda updates_df: table.upsert(updates_df, key_cols)
    )


class ZoneDemand:
    """Pickup and passenger counts for valid trips, per location and sliding window."""

    def __init__(self, spark: SparkSession, root: str):
        schema = {
            "window_start": "timestamp",
            ORIGIN: "int",
            "Pickup_Zone": "string",
            "pickups": "bigint",
            "passengers": "bigint",
        }
        self.table = create_monthly_table(spark, root, schema)

    def follow(
        self,
        raw: DataFrame,
        zones: DataFrame,
        length: str = "60 minutes",
        slide: str = "15 minutes",
    ) -> DataStreamWriter:
        """Return a writer that upserts window totals. Late rows update the windows they belong to."""
        demand_df = (
            filter_valid_trips(raw)
            .where(F.isnotnull(ORIGIN))
            .select(
                F.window(PICKUP, length, slide)["start"].alias("window_start"),
                ORIGIN,
                "passenger_count",
            )
            .groupBy("window_start", ORIGIN)
            .agg(
                F.count("*").alias("pickups"),
                F.sum("passenger_count").alias("passengers"),
            )
            .withColumn(PICKUP_MONTH, month_of(day_of("window_start")))
        )
        return _build_upsert_writer(
            look_up_zone(demand_df, zones, ORIGIN, Pickup_Zone="Zone"),
            self.table,
            ["window_start", ORIGIN],
        )

    def read(self) -> DataFrame:
        """Return the window totals as of the latest batch."""
        return self.table.read().drop(PICKUP_MONTH)


class RejectRates:
    """Each vendor's daily share of quarantined rows, with an alert flag when it exceeds a threshold."""

    def __init__(self, spark: SparkSession, root: str):
        schema = {
            VENDOR: "int",
            DAY: "date",
            "row_count": "bigint",
            "quarantined_rows": "bigint",
            "null_measure_rows": "bigint",
            "reject_rate": "double",
            "is_alert": "boolean",
        }
        self.table = create_monthly_table(spark, root, schema)

    def follow(self, raw: DataFrame, alert_threshold: float = 0.1) -> DataStreamWriter:
        """Return a writer that upserts daily reject rates. Rows without a pickup time are stored under month 0."""
        is_quarantined = null_as_false(any_non_positive())
        daily_rates_df = (
            decode_times(raw)
            .groupBy(VENDOR, day_of(PICKUP).alias(DAY))
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(is_quarantined).alias("quarantined_rows"),
                F.count_if(~is_quarantined & any_missing()).alias("null_measure_rows"),
            )
            .withColumn("reject_rate", F.expr("quarantined_rows / row_count"))
            .withColumns(
                {
                    "is_alert": F.col("reject_rate") > alert_threshold,
                    PICKUP_MONTH: null_as_zero(month_of(DAY)),
                }
            )
        )
        return _build_upsert_writer(daily_rates_df, self.table, [DAY, VENDOR])

    def read(self) -> DataFrame:
        """Return the reject rates as of the latest batch."""
        return self.table.read().drop(PICKUP_MONTH)
