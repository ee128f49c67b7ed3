"""An LSM-style index of previously seen line hashes, stored as levels of sorted runs in bucketed Parquet tables."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tripflow import folders
from tripflow.llm.shuffles import STORE_SETTINGS
from tripflow.session import overridden

# Use the bucketing and sort order of stored runs so that merging them needs no shuffle or sort.
MERGE_SETTINGS = STORE_SETTINGS | {
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
}


class SortedRuns:
    """An index of each distinct ``line_hash`` in batches 0, 1, 2, ... and the ``doc_id`` where it was first seen.

    Each batch adds a run at level 0, and every ``fan_in`` runs at a level are compacted into one run at the next.
    A batch therefore reads a logarithmic number of runs, and each hash is rewritten once per level. Batches can be
    replayed because the batch number determines which runs are read and completed runs are immutable.
    Runs no longer in ``live_runs`` are needed only for replays. A folder must always be opened
    with the same ``buckets`` and ``fan_in``.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int, fan_in: int = 3):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self.spark = spark
        self.folder = f"{folder}/buckets-{buckets}-fan-in-{fan_in}"
        self.buckets = buckets
        self.fan_in = fan_in

    def live_runs(self, n_batches: int) -> list[tuple[int, int]]:
        """Return ``(level, run_id)`` for the runs that cover the first ``n_batches`` batches, oldest first."""
        runs, level = [], 0
        while n_batches:
            uncompacted = range(n_batches - n_batches % self.fan_in, n_batches)
            runs = [(level, run_id) for run_id in uncompacted] + runs
            n_batches, level = n_batches // self.fan_in, level + 1
        return runs

    def unseen(self, hashes: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows whose ``line_hash`` does not appear in any batch before ``batch_id``."""
        for run in self.live_runs(batch_id):
            hashes = hashes.join(
                self._read(*run).hint("merge"), "line_hash", "left_anti"
            )
        return hashes

    def add(self, hashes: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the unseen rows of a batch. ``hashes`` must have one ``doc_id`` per ``line_hash``."""
        with overridden(self.spark, MERGE_SETTINGS):
            self._write(self.unseen(hashes, batch_id), 0, batch_id)
            level, n_runs = 0, batch_id + 1
            while n_runs % self.fan_in == 0:
                # The filter makes Spark union the runs bucket by bucket; unfiltered scans would run in separate tasks.
                run_ids = range(n_runs - self.fan_in, n_runs)
                runs_to_compact = [
                    self._read(level, run_id).where("line_hash IS NOT NULL")
                    for run_id in run_ids
                ]
                level, n_runs = level + 1, n_runs // self.fan_in
                self._write(reduce(DataFrame.union, runs_to_compact), level, n_runs - 1)
        return self._read(0, batch_id)

    def _path(self, level: int, run_id: int) -> str:
        return folders.qualify_path(
            self.spark, f"{self.folder}/level-{level}/run-{run_id}"
        )

    def _is_finished(self, level: int, run_id: int) -> bool:
        return folders.exists(self.spark, f"{self._path(level, run_id)}/_SUCCESS")

    # Bucketing metadata lives in the catalog, so use a short-lived external table. Dropping it keeps the files.
    def _write(self, df: DataFrame, level: int, run_id: int) -> None:
        if self._is_finished(level, run_id):
            return
        table = f"line_run_{uuid.uuid4().hex}"
        writer = (
            df.select("line_hash", "doc_id")
            .repartition(self.buckets, "line_hash")
            .write
        )
        writer = (
            writer.bucketBy(self.buckets, "line_hash")
            .sortBy("line_hash")
            .options(**folders.NO_CHECKSUM_OPTIONS)
        )
        writer.saveAsTable(
            table, format="parquet", mode="overwrite", path=self._path(level, run_id)
        )
        self.spark.sql(f"DROP TABLE {table}")

    def _read(self, level: int, run_id: int) -> DataFrame:
        if not self._is_finished(level, run_id):
            raise ValueError(
                f"{self._path(level, run_id)} is missing: batches must be added in order"
            )
        table = f"line_run_{uuid.uuid4().hex}"
        location = self._path(level, run_id).replace("'", r"\'")
        self.spark.sql(
            f"CREATE TABLE {table} (line_hash binary, doc_id bigint) USING parquet "
            f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        run_df = self.spark.table(table)
        self.spark.sql(f"DROP TABLE {table}")
        return run_df
