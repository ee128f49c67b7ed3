"""An append-only table of numbered loads, with a separate deduplication step."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.times import month_of
from tripflow.schema import CLEAN_SCHEMA, DAY, MONTH, PICKUP, ROUTE
from tripflow.sinks.partitioned import PartitionedTable

_KEY = (PICKUP, *ROUTE)
_HISTORY_SCHEMA = {
    **CLEAN_SCHEMA,
    "load_no": "int",
    "copies": "bigint",
    "pickup_month": "int",
}


class LoadHistory:
    """Loaded clean trips, each with its ``load_no`` and the number of loaded rows it represents (``copies``).

    The table is partitioned by pickup month. Duplicates therefore share a partition and deduplication
    never empties one, so partitions can be overwritten in place. Loads are appended without a shuffle;
    deduplication then compacts each month into a few files sorted by pickup time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = PartitionedTable(
            spark,
            root,
            _HISTORY_SCHEMA,
            ("pickup_month",),
            (PICKUP,),
            gather=False,
            codec="zstd",
        )

    def append(self, trips: DataFrame, load_no: int) -> None:
        """Append a load of clean trips."""
        load_columns = {
            "load_no": F.lit(load_no),
            "copies": F.lit(1).cast("bigint"),
            "pickup_month": month_of(DAY),
        }
        self.table.append(trips.withColumns(load_columns))

    def deduplicate(self) -> None:
        """Keep one row per pickup timestamp and route, preferring the latest load, then the latest source month.

        A single range repartition both co-locates duplicates and distributes the rows for writing.
        Each key occurs at most once per load and monthly file, so there is no key skew.
        """
        latest_first = Window.partitionBy(*_KEY).orderBy(
            F.desc("load_no"), F.desc(MONTH)
        )
        full_window = latest_first.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked = (
            self.table.read()
            .repartitionByRange(*_KEY)
            .withColumns(
                {
                    "_place": F.row_number().over(latest_first),
                    "copies": F.sum("copies").over(full_window),
                }
            )
        )
        self.table.overwrite_partitions(ranked.where("_place = 1"))

    def read(self) -> DataFrame:
        """Return the stored trips."""
        return self.table.read().drop("pickup_month")
