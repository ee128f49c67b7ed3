"""A versioned store that supports rolling back a bad reissue without the raw files.

Each curation run writes its own immutable ``CuratedStore``, called an *issue*. A version is a small manifest table
with each month's issue and row counts. It is committed by a single rename after both outputs are complete.
"""

import uuid
from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import folders
from tripflow.plans.curate import curate
from tripflow.rules import DEFAULT_RULES, Rules
from tripflow.schema import MONTH, to_ddl
from tripflow.session import literal_table
from tripflow.sinks.ledger import ENTRY_SCHEMA, FINISHED, entries_to_df
from tripflow.sinks.store import CuratedStore
from tripflow.sources.trip_files import RawTripBatch

_VERSION_SCHEMA = {**ENTRY_SCHEMA, "issue": "string"}


class VersionedStore:
    """A store with versions numbered from 1 under one root folder. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        folders.require_disjoint_paths(spark, store=root)
        self.spark = spark
        self.root = root

    def versions(self) -> list[int]:
        """Return all version numbers in ascending order."""
        return sorted(
            int(name)
            for name in folders.list_child_names(self.spark, f"{self.root}/versions")
            if name.isdigit()
        )

    def describe(self, version: int) -> DataFrame:
        """Return a version's manifest: each month's ledger entry and ``issue``. Version 0 is the empty store."""
        if not version:
            return literal_table(self.spark, [], _VERSION_SCHEMA)
        return self.spark.read.schema(to_ddl(_VERSION_SCHEMA)).parquet(
            f"{self.root}/versions/{version:d}"
        )

    def read(self, output_name: str, version: int) -> DataFrame:
        """Read the ``clean`` or ``quarantine`` trips as of a version."""
        issues = self.describe(version).groupBy("issue").agg(
            F.collect_list(MONTH)
        ).collect() or [("none", [])]
        return reduce(
            DataFrame.union,
            [
                self._issue(name).outputs[output_name].read(months)
                for name, months in issues
            ],
        )

    def publish(
        self, batch: RawTripBatch, zones: DataFrame, rules: Rules = DEFAULT_RULES
    ) -> int:
        """Curate a batch, commit a version that replaces or adds its months, and return the version number."""
        issue = uuid.uuid4().hex
        entries = entries_to_df(
            self.spark, curate(batch, zones, self._issue(issue), rules)
        )
        return self._add(
            batch.months,
            entries.where(F.col("state") == FINISHED).withColumn("issue", F.lit(issue)),
        )

    def roll_back(self, months: Collection[int], version: int) -> int:
        """Restore ``months`` from ``version``, dropping any it lacks, and return the new version number."""
        return self._add(
            months, self.describe(version).where(F.col(MONTH).isin(*months))
        )

    def _issue(self, name: str) -> CuratedStore:
        return CuratedStore.under(self.spark, f"{self.root}/issues/{name}")

    def _add(self, changed_months: Collection[int], entries: DataFrame) -> int:
        current_version = max(self.versions(), default=0)
        versions_dir = f"{self.root}/versions"
        unchanged = self.describe(current_version).where(
            ~F.col(MONTH).isin(*changed_months)
        )
        with folders.staging_folder(self.spark, versions_dir) as staging:
            unchanged.unionByName(entries).coalesce(1).write.parquet(
                f"{versions_dir}/{staging}/months"
            )
            folders.move(
                self.spark,
                f"{versions_dir}/{staging}/months",
                f"{versions_dir}/{current_version + 1}",
            )
        return current_version + 1
