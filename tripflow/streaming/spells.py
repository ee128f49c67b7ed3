"""Sessionize pickups by location.

Spark's session windows need a watermark to emit results, and would send all pickups for a busy location
to one task. Instead, state holds one row per location and time slot, with the slot length equal to the session
gap. All pickups in a slot belong to the same session, so sessions can be built from slot aggregates alone.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripflow.functions.times import day_of, month_of, period_start, seconds_between
from tripflow.operators.cleaning import filter_valid_trips
from tripflow.schema import ORIGIN, PICKUP
from tripflow.streaming.live_tables import (
    PICKUP_MONTH,
    foreach_update_batch,
    create_monthly_table,
)

_SESSION_SCHEMA = {
    ORIGIN: "int",
    "first_pickup": "timestamp",
    "last_pickup": "timestamp",
    "pickups": "bigint",
    "passengers": "bigint",
}


def merge_sessions(
    intervals_df: DataFrame, group_cols: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Merge non-overlapping activity intervals that are at most ``gap_seconds`` apart into sessions."""
    window_spec = Window.partitionBy(*group_cols).orderBy("first_pickup")
    idle_seconds = seconds_between(
        F.lag("last_pickup").over(window_spec), "first_pickup"
    )
    return (
        intervals_df.withColumn("starts_spell", idle_seconds > gap_seconds)
        .withColumn("spell_no", F.count_if("starts_spell").over(window_spec))
        .groupBy(*group_cols, "spell_no")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("pickups").alias("pickups"),
            F.sum("passengers").alias("passengers"),
        )
        .drop("spell_no")
    )


class BusySpells:
    """Sessions of consecutive valid pickups at most ``gap_seconds`` apart, partitioned by month."""

    def __init__(self, spark: SparkSession, root: str, gap_seconds: int = 600):
        self.gap_seconds = gap_seconds
        self.slots = create_monthly_table(
            spark, f"{root}/slots", {"slot": "timestamp", **_SESSION_SCHEMA}
        )
        self.spells = create_monthly_table(spark, f"{root}/spells", _SESSION_SCHEMA)

    def follow(self, raw: DataFrame) -> DataStreamWriter:
        """Return a writer that updates the sessions. A late row can extend a session or merge two into one."""
        slots_df = (
            filter_valid_trips(raw)
            .where(F.isnotnull(ORIGIN))
            .groupBy(period_start(PICKUP, self.gap_seconds).alias("slot"), ORIGIN)
            .agg(
                F.min(PICKUP).alias("first_pickup"),
                F.max(PICKUP).alias("last_pickup"),
                F.count("*").alias("pickups"),
                F.sum("passenger_count").alias("passengers"),
            )
        )
        return foreach_update_batch(
            slots_df.withColumn(PICKUP_MONTH, month_of(day_of("slot"))), self._store
        )

    def _store(self, updated_slots_df: DataFrame) -> None:
        if months := self.slots.upsert(updated_slots_df, ["slot", ORIGIN]):
            sessions_df = merge_sessions(
                self.slots.read(months), [ORIGIN, PICKUP_MONTH], self.gap_seconds
            )
            self.spells.overwrite_partitions(sessions_df)

    def read(self) -> DataFrame:
        """Return the sessions as of the latest batch, merging those that span a month boundary."""

        def get_month_at_offset(column: str, offset_seconds: int):
            return month_of(
                day_of(F.timestamp_seconds(F.unix_seconds(column) + offset_seconds))
            )

        # A slot can start up to one gap before its pickup, and the next pickup can be up to one gap later.
        margin_seconds = 2 * self.gap_seconds
        near_boundary = get_month_at_offset(
            "first_pickup", -margin_seconds
        ) != get_month_at_offset("last_pickup", margin_seconds)
        df = self.spells.read().drop(PICKUP_MONTH)
        return df.where(~near_boundary).unionByName(
            merge_sessions(df.where(near_boundary), [ORIGIN], self.gap_seconds)
        )
