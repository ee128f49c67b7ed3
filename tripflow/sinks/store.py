"""Storage for the curation output tables and their ledger."""

import logging
from collections.abc import Callable, Iterable
from typing import Self

from pyspark.sql import SparkSession

from tripflow import folders
from tripflow.schema import ENRICHED_SCHEMA
from tripflow.sinks.ledger import STARTED, Ledger
from tripflow.sinks.month_folders import month_folders
from tripflow.sinks.partitioned import PartitionedTable, trip_table

log = logging.getLogger(__name__)


class CuratedStore:
    """A clean table, a quarantine table and a ledger that tracks which months are complete.

    Concurrent writes to the same month are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        clean_root: str,
        quarantine_root: str,
        ledger_root: str,
        table: Callable[..., PartitionedTable] = trip_table,
    ):
        folders.require_disjoint_paths(
            spark, clean=clean_root, quarantine=quarantine_root, ledger=ledger_root
        )
        self.spark = spark
        self.clean = table(spark, clean_root)
        self.quarantine = table(spark, quarantine_root, ENRICHED_SCHEMA)
        self.ledger = Ledger(spark, ledger_root)

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> Self:
        """Create a store using the ``clean``, ``quarantine`` and ``ledger`` subdirectories of ``root``."""
        folders.require_disjoint_paths(spark, store=root)
        return cls(spark, f"{root}/clean", f"{root}/quarantine", f"{root}/ledger")

    @classmethod
    def in_month_folders(
        cls, spark: SparkSession, clean_root: str, quarantine_root: str
    ) -> Self:
        """Create a store using ``YYYY/MM`` directories under two separate roots, with its ledger at ``<clean_root>_ledger``."""
        return cls(
            spark,
            clean_root,
            quarantine_root,
            f"{clean_root.rstrip('/')}_ledger",
            month_folders,
        )

    @property
    def outputs(self) -> dict[str, PartitionedTable]:
        """The clean and quarantine tables, keyed by name."""
        return {"clean": self.clean, "quarantine": self.quarantine}

    def without_unfinished(self, months: Iterable[int]) -> list[int]:
        """Filter out months that are partially written by an interrupted or running job."""
        months = set(months)
        if unfinished := months & self.ledger.months(STARTED):
            log.warning(
                "passing over months %s, whose curation has not finished",
                sorted(unfinished),
            )
        return sorted(months - unfinished)
