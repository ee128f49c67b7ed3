"""Trip tables in the ``YYYY/MM/pickup_date=...`` directory layout used by many existing pipelines and consumers."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import folders
from tripflow.months import first_day
from tripflow.schema import CLEAN_SCHEMA, DAY, MONTH, PICKUP, Schema, to_ddl
from tripflow.session import run_concurrently, literal_table
from tripflow.sinks.partitioned import PartitionedTable, DataFrameTransform, WriteResult


class MonthFolderTable(PartitionedTable):
    """A table whose ``YYYY/MM`` directories are not Hive-style partitions, so each month is read and written separately."""

    def folder(self, partition: int) -> str:
        """Return the ``YYYY/MM`` directory path for a month."""
        return f"{self.root}/{first_day(partition):%Y/%m}"

    def parts(self) -> list[int]:
        """List the months with an existing directory, in ascending order."""
        years = [
            int(name)
            for name in folders.list_child_names(self.spark, self.root)
            if name.isdigit() and len(name) == 4
        ]
        return self._with_folder(
            100 * year + month for year in years for month in range(1, 13)
        )

    def _scan(self, months: Iterable[int], *columns: str) -> list[DataFrame]:
        reader = self.spark.read.schema(to_ddl(self.layout))
        return [
            reader.parquet(self.folder(month))
            .withColumn(MONTH, F.lit(month))
            .select(*columns)
            for month in months
        ]

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read trips for the given months (default: all), deriving month and day from the paths."""
        monthly_dfs = self._scan(
            self.parts() if partitions is None else self._with_folder(partitions),
            *self.layout,
        )
        return reduce(
            DataFrame.union, monthly_dfs, literal_table(self.spark, [], self.layout)
        )

    def _file_times(self, partitions: list[int]) -> DataFrame:
        return reduce(
            DataFrame.union,
            self._scan(partitions, MONTH, "_metadata.file_modification_time"),
        )

    def _save_month(self, month: int, mode: str, df: DataFrame) -> None:
        month_table = PartitionedTable(
            self.spark,
            self.folder(month),
            self.layout,
            (DAY,),
            task_bytes=self.task_bytes,
        )
        month_table._require_only_partitions()
        month_table._save(df.drop(MONTH), mode, overwrite_mode="dynamic")

    def _write_parts(
        self,
        df: DataFrame,
        partitions: list[int],
        widen: DataFrameTransform | None,
        mode: str,
    ) -> dict[int, WriteResult]:
        def write_month(month: int) -> WriteResult:
            return self._write_observed(
                df, [month], widen, partial(self._save_month, month, mode)
            )[month]

        return dict(
            zip(
                partitions,
                run_concurrently(
                    self.spark, [partial(write_month, month) for month in partitions]
                ),
                strict=True,
            )
        )

    def append(self, df: DataFrame, widen: DataFrameTransform | None = None) -> None:
        """Append rows to the table. ``df`` is re-evaluated for each month it contains."""
        self._write_parts(df, self.parts_of(df), widen, "append")

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.replace(df, {*self.parts(), *self.parts_of(df)})

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the daily partitions present in ``df``."""
        self._write_parts(df, self.parts_of(df), None, "overwrite")


def month_folders(
    spark: SparkSession, root: str, layout: Schema = CLEAN_SCHEMA
) -> MonthFolderTable:
    """Return a trip table stored in ``YYYY/MM`` directories under ``root``."""
    return MonthFolderTable(
        spark, root, layout, partition_by=(MONTH, DAY), sort_by=(PICKUP,)
    )
