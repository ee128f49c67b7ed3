"""The curation ledger: an append-only Parquet log of each month's state and row counts."""

import time
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import folders
from tripflow.schema import MONTH, to_ddl
from tripflow.session import literal_table

STARTED = "started"
FINISHED = "finished"
MISSING = "missing"
UNREADABLE = "unreadable"

ENTRY_SCHEMA = {
    MONTH: "int",
    "state": "string",
    "raw_rows": "bigint",
    "clean_rows": "bigint",
    "quarantined_rows": "bigint",
}


class LedgerEntry(NamedTuple):
    """State and row counts for one month. ``raw_rows`` is None for months adopted without reading their source file."""

    source_month: int
    state: str
    raw_rows: int | None = 0
    clean_rows: int = 0
    quarantined_rows: int = 0


def entries_to_df(spark: SparkSession, entries: Iterable[LedgerEntry]) -> DataFrame:
    """Convert ledger entries to a DataFrame sorted by month."""
    return literal_table(spark, sorted(entries), ENTRY_SCHEMA)


@dataclass(frozen=True)
class Ledger:
    """A ledger stored under ``root``. The latest entry for each month determines its current state."""

    spark: SparkSession
    root: str

    def record(self, entries: list[LedgerEntry]) -> None:
        """Append entries, at most one per month, as a single file."""
        if entries:
            timestamped_df = entries_to_df(self.spark, entries).withColumn(
                "recorded_ns", F.lit(time.time_ns())
            )
            timestamped_df.coalesce(1).write.mode("append").parquet(self.root)

    def latest(self) -> dict[int, LedgerEntry]:
        """Return the latest entry for each month."""
        if not folders.exists(self.spark, self.root):
            return {}
        ledger_df = self.spark.read.schema(
            to_ddl({**ENTRY_SCHEMA, "recorded_ns": "bigint"})
        ).parquet(self.root)
        latest_df = ledger_df.groupBy(MONTH).agg(
            F.max_by(F.struct(*ENTRY_SCHEMA), "recorded_ns")
        )
        return {month: LedgerEntry(*entry) for month, entry in latest_df.collect()}

    def months(self, state: str) -> set[int]:
        """Return the months currently in the given state."""
        return {month for month, entry in self.latest().items() if entry.state == state}
