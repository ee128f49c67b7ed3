"""Parquet tables with Hive-style ``column=value`` partitioning, compatible with any Spark or Hive reader."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripflow import folders
from tripflow.operators.joins import null_safe_join
from tripflow.schema import CLEAN_SCHEMA, DAY, MONTH, PICKUP, Schema, to_ddl
from tripflow.session import run_concurrently, literal_table, overridden

# List all top-level directories in a single job instead of one job per directory.
_LISTING_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "4"}

# Timestamps are stored in milliseconds. Opening a file costs more than writing a few rows, so even
# small writes are parallelized across all cores.
_WRITE_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MILLIS",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}

# Marker files and staging directories that Spark's writer leaves in the table root.
_WRITER_ARTIFACTS = ("_SUCCESS", "._SUCCESS", "_temporary", ".spark-staging")

# Placeholder used in directory names for null partition values.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Adds the remaining table columns after rows have been shuffled and sorted for writing.
DataFrameTransform = Callable[[DataFrame], DataFrame]


class PartitionRevision(NamedTuple):
    """A partition's row count and latest file modification time, used for change detection."""

    row_count: int = 0
    written_ms: int = 0


class WriteResult(NamedTuple):
    """The row count and subpartition directory names written to one top-level partition."""

    row_count: int
    inner_folders: list[str]


@dataclass(frozen=True)
class PartitionedTable:
    """A partitioned table under one root directory. Rows are only ever deleted through Spark's overwrite modes.

    Attributes:
        layout: The table schema, including partition columns.
        partition_by: The partition columns. The first is an integer, usually a month, whose values
            identify the top-level partitions (*parts*) used to read and replace data.
        sort_by: The columns to sort by within each file, so file statistics support data skipping.
        task_bytes: The target shuffle bytes per write task. Each task writes one file per partition, so
            small partitions get a single file and hot partitions get many, written in parallel. Defaults
            to the session's ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
        gather: Whether to shuffle rows by the partition columns before writing. If False, each task
            writes its own rows to one file per partition.
        codec: The Parquet compression codec. Defaults to the session's codec.
    """

    spark: SparkSession
    root: str
    layout: Schema
    partition_by: tuple[str, ...]
    sort_by: tuple[str, ...] = ()
    task_bytes: int | None = None
    gather: bool = True
    codec: str | None = None

    def folder(self, partition: int) -> str:
        """Return the directory path for a top-level partition."""
        return f"{self.root}/{self.partition_by[0]}={partition}"

    def _stored(self) -> list[str]:
        prefix = f"{self.partition_by[0]}="
        names = folders.list_child_names(self.spark, self.root)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def parts(self) -> list[int]:
        """List the top-level partition values with an existing directory, in ascending order."""
        return sorted(int(part) for part in self._stored())

    def _with_folder(self, partitions: Iterable[int]) -> list[int]:
        return [
            part
            for part in sorted(set(partitions))
            if folders.exists(self.spark, self.folder(part))
        ]

    def parts_of(self, df: DataFrame) -> list[int]:
        """Return the distinct top-level partition values in ``df``, in ascending order."""
        return sorted(
            row[0] for row in df.select(self.partition_by[0]).distinct().collect()
        )

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the given top-level partitions (default: all), skipping missing directories."""
        partitions_to_read = (
            self._stored() if partitions is None else self._with_folder(partitions)
        )
        if not partitions_to_read:
            return literal_table(self.spark, [], self.layout)
        reader = self.spark.read.schema(to_ddl(self.layout)).option(
            "basePath", self.root
        )
        with overridden(self.spark, _LISTING_SETTINGS):
            return reader.parquet(*map(self.folder, partitions_to_read)).selectExpr(
                *self.layout
            )

    def revisions(self, partitions: Iterable[int]) -> dict[int, PartitionRevision]:
        """Return the revision of each given partition that exists, without reading column data."""
        existing = self._with_folder(partitions)
        if not existing:
            return {}
        last_modified_ms = F.unix_millis(F.max("file_modification_time"))
        stats = (
            self._file_times(existing)
            .groupBy(self.partition_by[0])
            .agg(F.count("*"), last_modified_ms)
            .collect()
        )
        return dict.fromkeys(existing, PartitionRevision()) | {
            part: PartitionRevision(*revision) for part, *revision in stats
        }

    def _file_times(self, partitions: list[int]) -> DataFrame:
        return self.read(partitions).select(
            self.partition_by[0], "_metadata.file_modification_time"
        )

    def append(self, df: DataFrame, widen: DataFrameTransform | None = None) -> None:
        """Append rows to the table."""
        self._save(self._arranged(df, widen), "append")

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``, which must not read from this table."""
        self._require_only_partitions()
        self._save(self._arranged(df), "overwrite")

    def _require_only_partitions(self) -> None:
        """Raise if the root contains anything but partitions and writer artifacts, as the path is probably mistyped."""
        names = folders.list_child_names(self.spark, self.root)
        if unexpected := [
            name
            for name in names
            if not name.startswith((f"{self.partition_by[0]}=", *_WRITER_ARTIFACTS))
        ]:
            raise ValueError(
                f"not overwriting {self.root}, which holds {unexpected[0]}"
            )

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the leaf partitions present in ``df`` (dynamic partition overwrite).

        Existing files remain until the job commits, so ``df`` may read from this table.
        """
        self._save(self._arranged(df), "overwrite", overwrite_mode="dynamic")

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[int],
        widen: DataFrameTransform | None = None,
    ) -> dict[int, int]:
        """Replace the given top-level partitions with the matching rows of ``df`` and return their row counts.

        A single job stages all partitions and swaps them in on commit, so a failed write changes
        nothing and ``df`` may read from this table. Subpartitions that received no rows are
        truncated afterwards. Columns added by ``widen`` are never shuffled.
        """
        partitions = sorted(set(partitions))
        existing = self._with_folder(partitions)
        results = (
            self._write_parts(
                df, partitions, widen, "overwrite" if existing else "append"
            )
            if partitions
            else {}
        )
        self.empty_folders(
            path for part in existing for path in self._left_over(part, results[part])
        )
        return {part: results[part].row_count for part in partitions}

    def _left_over(self, partition: int, result: WriteResult) -> list[str]:
        if not result.row_count:
            return [self.folder(partition)]
        prefixes = tuple(f"{column}=" for column in self.partition_by[1:2])
        stale_names = set(
            folders.list_child_names(self.spark, self.folder(partition))
        ).difference(result.inner_folders)
        return [
            f"{self.folder(partition)}/{name}"
            for name in stale_names
            if name.startswith(prefixes)
        ]

    def clear(self, partitions: Iterable[int]) -> None:
        """Truncate the given top-level partitions."""
        self.empty_folders(map(self.folder, self._with_folder(partitions)))

    def empty_folders(self, partition_paths: Iterable[str]) -> None:
        """Truncate the given partition directories by overwriting them with an empty DataFrame."""

        def truncate_partition(path: str) -> None:
            # An empty partitioned write creates no data file, unlike an unpartitioned one.
            writer = literal_table(self.spark, [], self.layout).write.partitionBy(
                *self.partition_by
            )
            writer.options(
                partitionOverwriteMode="static", **folders.NO_CHECKSUM_OPTIONS
            ).parquet(path, "overwrite")

        non_empty_paths = [
            path for path in partition_paths if folders.has_data(self.spark, path)
        ]
        run_concurrently(
            self.spark, [partial(truncate_partition, path) for path in non_empty_paths]
        )

    def upsert(self, df: DataFrame, key_columns: Sequence[str]) -> list[int]:
        """Upsert rows by ``key_columns`` and return the affected top-level partitions.

        The key must determine the partition. ``df`` is evaluated more than once.
        """
        partitions = self.parts_of(df)
        if partitions:
            unchanged_df = null_safe_join(
                self.read(partitions), df.select(*key_columns), key_columns, "left_anti"
            )
            self.overwrite_partitions(unchanged_df.unionByName(df))
        return partitions

    def _arranged(
        self, df: DataFrame, widen: DataFrameTransform | None = None
    ) -> DataFrame:
        if self.gather:
            df = df.hint("rebalance", *self.partition_by)
        if sort_columns := (*self.partition_by, *self.sort_by):
            df = df.sortWithinPartitions(*sort_columns)
        if widen:
            # This always-true filter depends on row order, which stops Spark from eliminating the sort below a join.
            # Without it, the writer would sort the widened rows instead, using far more memory.
            df = widen(df.where(F.monotonically_increasing_id() >= 0))
        return df.selectExpr(*self.layout)

    def _write_parts(
        self,
        df: DataFrame,
        partitions: list[int],
        widen: DataFrameTransform | None,
        mode: str,
    ) -> dict[int, WriteResult]:
        return self._write_observed(
            df,
            partitions,
            widen,
            partial(self._save, mode=mode, overwrite_mode="dynamic"),
        )

    def _write_observed(
        self,
        df: DataFrame,
        partitions: list[int],
        widen: DataFrameTransform | None,
        save: Callable[[DataFrame], None],
    ) -> dict[int, WriteResult]:
        partition_col = self.partition_by[0]
        subpartition_col = self.partition_by[:2][-1]
        observation = Observation()
        # Count after the final shuffle so the counts stay exact when tasks are retried.
        count_exprs = [
            F.expr(f"count_if({partition_col} = {part:d}) AS `{part:d}`")
            for part in partitions
        ]
        paths_expr = F.expr(
            f"transform(collect_set(struct({partition_col} AS part, {subpartition_col} AS value)), "
            f"it -> concat(it.part, '/{subpartition_col}=', coalesce(string(it.value), '{_NULL_PARTITION_VALUE}'))) AS folders"
        )
        save(
            self._arranged(
                df.where(F.col(partition_col).isin(partitions)), widen
            ).observe(observation, paths_expr, *count_exprs)
        )
        metrics = observation.get
        subdirs = [path.split("/") for path in metrics["folders"]]
        return {
            part: WriteResult(
                metrics[str(part)],
                [name for parent, name in subdirs if int(parent) == part],
            )
            for part in partitions
        }

    def _save(self, df: DataFrame, mode: str, overwrite_mode: str = "static") -> None:
        size_settings = (
            {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(self.task_bytes)}
            if self.task_bytes
            else {}
        )
        with overridden(df.sparkSession, _WRITE_SETTINGS | size_settings):
            writer = df.write.mode(mode).options(
                partitionOverwriteMode=overwrite_mode, **folders.NO_CHECKSUM_OPTIONS
            )
            writer.partitionBy(*self.partition_by).parquet(
                self.root, compression=self.codec
            )


def trip_table(
    spark: SparkSession, root: str, layout: Schema = CLEAN_SCHEMA
) -> PartitionedTable:
    """Return a trip table partitioned as ``source_month=yyyyMM/pickup_date=yyyy-MM-dd``."""
    return PartitionedTable(
        spark, root, layout, partition_by=(MONTH, DAY), sort_by=(PICKUP,)
    )
