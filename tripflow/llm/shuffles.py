"""Helpers for materializing intermediate results and joining on skewed keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.scratch import materialize
from tripflow.session import overridden

MAX_HOT_KEYS = 10_000
_ROWS_PER_SALT_BUCKET = 256
_MAX_SALT_BUCKETS = 4096

# Shuffle files are unused once a result is materialized, so delete them without waiting for garbage collection.
STORE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def store(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint folder and clean up its upstream shuffle files."""
    with overridden(rows.sparkSession, STORE_SETTINGS):
        return materialize(rows, *partition_by)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def no_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid broadcasting a DataFrame that grows with the corpus.

    Spark can underestimate its size because it uses compressed file sizes and assumes one element per array.
    """
    return rows.hint("merge")


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    size: str,
    spread_by: str = "doc_id",
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a materialized ``table`` with one row per join key, salting hot keys to mitigate skew.

    The ``size`` column of ``table`` gives the approximate row count per key. Rows with a hot key are assigned to salt
    buckets by hashing ``spread_by``, and the matching table row is replicated to every bucket. Only the hashes and
    bucket counts of the ``MAX_HOT_KEYS`` largest keys are broadcast; any other key accounts for at most
    ``1 / MAX_HOT_KEYS`` of the rows and uses a single bucket. The result is the same as an unsalted join.
    """
    n_buckets = F.least(
        F.ceil(F.col(size) / _ROWS_PER_SALT_BUCKET), F.lit(_MAX_SALT_BUCKETS)
    ).cast("int")
    skewed = table.where(F.col(size) > _ROWS_PER_SALT_BUCKET).select(
        F.xxhash64(key).alias("_hash"), size
    )
    hot_keys = (
        skewed.orderBy(F.desc(size), "_hash")
        .limit(MAX_HOT_KEYS)
        .groupBy("_hash")
        .agg(F.max(n_buckets).alias("_lanes"))
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_bucket_counts = df.withColumn("_hash", F.xxhash64(key)).join(
            F.broadcast(hot_keys), "_hash", "left"
        )
        return with_bucket_counts.withColumn("_lane", salt).drop("_hash", "_lanes")

    salt_factor = F.coalesce("_lanes", F.lit(1))
    salted_rows = add_salt(rows, F.pmod(F.hash(spread_by), salt_factor))
    replicated_table = add_salt(table, F.explode(F.sequence(F.lit(0), salt_factor - 1)))
    return salted_rows.join(no_broadcast(replicated_table), [key, "_lane"], how).drop(
        "_lane"
    )
